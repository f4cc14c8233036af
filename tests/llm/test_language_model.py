"""Tests for exact lattice sums over all segmentations and for corpus-wide word counts."""

import math
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import col, lit

from rxfield.llm.language_model import score_documents
from rxfield.llm.lattice import Lattice, Vocabulary
from rxfield.llm.queries import language_model_scores
from rxfield.llm.tokenization import vocabulary_file
from tests.llm.corpus import run_reference_sql, make_edge_case_rows, split_words
from tests.support import assert_same_table

PIECE_MODEL_FILE = "piece_bpe_32k.model"


def segmentations(data: bytes, pieces: list[bytes]) -> Iterator[list[int]]:
    if not data:
        yield []
    for piece_id, piece in enumerate(pieces):
        if data.startswith(piece):
            yield from (
                [piece_id, *rest] for rest in segmentations(data[len(piece) :], pieces)
            )


def test_forward_backward_matches_brute_force_enumeration():
    vocabulary = Vocabulary(
        [b" a", b"ab", b"aba", b" abab", b"ba", "é".encode(), b"a ", b"  "]
    )
    scores = np.log(np.random.default_rng(0).dirichlet(np.ones(len(vocabulary.pieces))))
    words = ["ababa", "a", "béba", "😀"]
    frequencies = np.array([3, 1, 2, 5])

    word_log_probs = []
    expected_counts = np.zeros(len(scores))
    for word, frequency in zip(words, frequencies):
        paths = list(segmentations(f" {word}".encode(), vocabulary.pieces))
        path_probs = [math.exp(scores[path].sum()) for path in paths]
        word_log_probs.append(math.log(sum(path_probs)))
        for path, prob in zip(paths, path_probs):
            np.add.at(expected_counts, path, frequency * prob / sum(path_probs))

    lattice = Lattice(pa.array(words), vocabulary)
    assert lattice.log_probabilities(scores) == pytest.approx(word_log_probs)
    assert lattice.expected_counts(scores, frequencies) == pytest.approx(
        expected_counts
    )


def test_counts_and_base_scores_match_reference_sql(spark, typical):
    docs = pq.read_table(f"{typical}/documents.parquet")
    held_out = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in docs["doc_id"].to_pylist()
    ]
    expected = run_reference_sql(
        "word_count_scores", docs.append_column("held_out", [held_out])
    )
    assert_same_table(language_model_scores(spark, typical).drop("score"), expected)


def test_edge_case_scores_are_independent_of_broadcast_size_and_improve_with_training(
    odd_docs,
):
    def collect_scores(**options) -> list:
        held_out = col("doc_id") == 10
        return score_documents(
            odd_docs, held_out, vocabulary_file(PIECE_MODEL_FILE), **options
        ).collect()

    rows = collect_scores()

    assert Counter(rows) == Counter(collect_scores(frequent_words=20))
    expected_lengths = Counter(
        (doc_id, len(split_words(text)) + 1)
        for doc_id, text, _ in make_edge_case_rows()
    )
    assert Counter((row.doc_id, row.n_tokens) for row in rows) == expected_lengths
    assert all(-math.inf < row.score < 0 for row in rows)
    untrained_score = sum(
        row.score for row in collect_scores(iterations=0) if row.held_out
    )
    assert sum(row.score for row in rows if row.held_out) > 0.7 * untrained_score


def test_scores_fall_back_to_vocabulary_without_training_rows(odd_docs, no_docs):
    rows = score_documents(
        odd_docs.limit(6), lit(True), vocabulary_file(PIECE_MODEL_FILE)
    ).collect()
    assert all(
        row.n_known == row.train_tokens == row.base_score == 0 > row.score
        for row in rows
    )
    assert score_documents(
        no_docs, lit(False), vocabulary_file(PIECE_MODEL_FILE)
    ).isEmpty()
