"""Tests that token IDs match the reference tokenizer and round-trip through Simple-8b and files."""

from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rxfield.llm import simple8b
from rxfield.llm.token_files import read_documents, read_range, write_token_files
from rxfield.llm.tokenization import ID_TYPE, TextEncoder, vocabulary_file
from tests.llm.corpus import make_edge_case_rows

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"


@cache
def library_tokenizer(name: str) -> Tokenizer:
    tokenizer = Tokenizer.from_file(vocabulary_file(name))
    tokenizer.encode_special_tokens = True
    return tokenizer


def reference_token_ids(name: str, text: str | None, end_id: int) -> list[int]:
    return [
        *library_tokenizer(name).encode(text or "", add_special_tokens=False).ids,
        end_id,
    ]


@cache
def encoder_of(name: str) -> TextEncoder:
    return TextEncoder(
        Path(vocabulary_file(name)).read_text(encoding="utf-8"), end_id=2
    )


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@settings(deadline=None, max_examples=400)
@given(st.lists(st.text("  \n\n\t\r.,'stAΣé1́  😀\0<|", max_size=30), max_size=4))
def test_per_word_encoding_matches_reference_tokenizer(name, texts):
    ids, offsets = encoder_of(name).encode(pa.array(texts, pa.string()))
    actual = [ids[start:stop].tolist() for start, stop in zip(offsets, offsets[1:])]
    assert actual == [reference_token_ids(name, text, 2) for text in texts]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(0, 64), st.integers(1, 400)), max_size=8),
    st.integers(0, 2_000),
    st.integers(0, 2_000),
)
def test_simple8b_round_trips_arbitrary_values_and_ranges(runs, start, length):
    rng = np.random.default_rng(0)
    parts = [rng.integers(0, 2**bits, count, np.uint64) for bits, count in runs]
    values = np.concatenate([np.zeros(0, np.uint64), *parts]).view(np.int64)
    packed = simple8b.encode(values)
    stop = start + length
    assert np.array_equal(simple8b.decode(packed), values)
    assert np.array_equal(simple8b.decode(packed, start, stop), values[start:stop])


@pytest.mark.parametrize(
    ("value", "words"), [(0, 1), (1, 2), (32767, 30), (32768, 40), (-1, 240)]
)
def test_smaller_bit_widths_use_fewer_words(value, words):
    assert len(simple8b.encode(np.full(120, value)).words) == words


def test_token_files_form_one_stream_ordered_by_doc_id(
    spark, odd_docs, as_if_large, tmp_path
):
    write_token_files(odd_docs, str(tmp_path), vocabulary_file(BYTE_BPE), end_id=2)

    rows = sorted(
        make_edge_case_rows(),
        key=lambda row: (row[0] is not None, row[0] or 0, row[1] or ""),
    )
    expected = [reference_token_ids(BYTE_BPE, text, 2) for _, text, _ in rows]
    actual = sorted(
        read_documents(spark, str(tmp_path)).collect(), key=lambda row: row.start
    )
    assert len(list(tmp_path.glob("segments/*.parquet"))) > 1
    assert [row.doc_id for row in actual] == [row[0] for row in rows]
    assert [np.frombuffer(row.ids, ID_TYPE).tolist() for row in actual] == expected
    assert [row.start + row.n_tokens for row in actual] == list(
        accumulate(map(len, expected))
    )

    chunks = sorted(read_range(spark, str(tmp_path), 100, 2_000).collect())
    range_ids = np.frombuffer(b"".join(chunk.ids for chunk in chunks), ID_TYPE)
    assert range_ids.tolist() == sum(expected, [])[100:2_000]


def test_empty_input_writes_empty_stream(spark, no_docs, tmp_path):
    write_token_files(no_docs, str(tmp_path), vocabulary_file(BYTE_BPE), end_id=2)
    assert read_documents(spark, str(tmp_path)).isEmpty()
