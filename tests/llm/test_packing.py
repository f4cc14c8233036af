"""Tests that sequence packing uses best fit, preserves all tokens and achieves high utilisation."""

from collections import Counter, defaultdict

import numpy as np
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import spark_partition_id

from rxfield.llm.packing import OpenBins, assemble_sequences, pack_documents
from rxfield.llm.queries import packed_sequences
from rxfield.llm.tokenization import ID_TYPE, vocabulary_file
from tests.llm.corpus import make_edge_case_rows
from tests.llm.test_token_files import WORD_BPE, reference_token_ids
from tests.support import to_pandas


@given(st.lists(st.integers(1, 20), max_size=80), st.integers(1, 5))
def test_bitset_placement_matches_brute_force_best_fit(sizes, max_open_bins):
    bins, free_spaces = OpenBins(20, max_open_bins), []
    for size in sizes:
        best_fit_space = min(
            (space for space in free_spaces if space >= size), default=20
        )
        if best_fit_space < 20:
            free_spaces.remove(best_fit_space)
        free_spaces = sorted(filter(None, [*free_spaces, best_fit_space - size]))[
            -max_open_bins:
        ]
        assert bins.place(size)[1] == 20 - best_fit_space


def test_pieces_preserve_all_tokens_and_are_contiguous(odd_docs, no_docs):
    tokenizer_path = vocabulary_file(WORD_BPE)
    packed_df = pack_documents(
        odd_docs, tokenizer_path, 1, capacity=256, open_bins=3, lane_documents=6
    )
    pieces = sorted(packed_df.collect(), key=lambda piece: piece.offset)

    expected = Counter()
    for doc_id, text, _ in make_edge_case_rows():
        ids = np.array(reference_token_ids(WORD_BPE, text, 1), ID_TYPE)
        starts = range(0, len(ids), 256)
        expected.update(
            (doc_id, s // 256, s, ids[s : s + 256].tobytes()) for s in starts
        )
    assert (
        Counter((p.doc_id, p.piece, p.start, bytes(p.ids)) for p in pieces) == expected
    )

    sequences = defaultdict(bytes)
    for piece in pieces:
        assert 4 * piece.offset == len(sequences[piece.sequence_id])
        assert piece.offset + piece.length <= 256
        sequences[piece.sequence_id] += piece.ids
    assert (
        dict(assemble_sequences(packed_df).select("sequence_id", "ids").collect())
        == sequences
    )
    assert pack_documents(no_docs, tokenizer_path, 1).isEmpty()


def test_few_long_documents_are_balanced_across_partitions(spark):
    docs_df = spark.range(12, numPartitions=1).selectExpr(
        "id doc_id", "repeat('word ', 200000) text"
    )
    packed_df = pack_documents(docs_df, vocabulary_file(WORD_BPE), 1)
    tokens_per_partition = dict(
        packed_df.groupBy(spark_partition_id()).sum("length").collect()
    )

    tokens_per_doc = len(reference_token_ids(WORD_BPE, "word " * 200_000, 1))
    assert list(tokens_per_partition.values()) == [4 * tokens_per_doc] * 3


def test_typical_documents_pack_with_high_utilisation(spark, typical):
    pieces_pdf = to_pandas(packed_sequences(spark, typical))
    assert pieces_pdf.length.sum() / (4096 * pieces_pdf.sequence_id.nunique()) > 0.97
