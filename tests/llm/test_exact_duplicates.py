"""Tests for exact deduplication across micro-batches, restarts and hash collisions."""

from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from rxfield.llm.exact_duplicates import DuplicateStream, drop_exact_duplicates
from rxfield.llm.queries import exact_duplicates
from tests.llm.corpus import run_reference_sql
from tests.support import assert_same_table, create_df, sorted_rows


def test_typical_documents_match_reference_sql(spark, typical):
    expected = run_reference_sql(
        "exact_duplicates", pq.read_table(f"{typical}/documents.parquet")
    )
    assert_same_table(exact_duplicates(spark, typical), expected)


def test_groups_identical_texts_across_batches_despite_collisions(
    spark, tmp_path, monkeypatch
):
    source = tmp_path / "new [docs]"

    def write_batch(*rows: tuple) -> None:
        table = create_df(spark, rows, "doc_id BIGINT, text STRING").toArrow()
        source.mkdir(exist_ok=True)
        pq.write_table(table, source / f"{rows[0][0]}.parquet")

    def hash_by_length(text):
        return length(text).cast("string").cast("binary")

    def inject_failure(*_):
        raise OSError("stopped")

    write_batch((1, "aa"), (2, "bb"), (3, None), (9, "ccc"))
    stream = DuplicateStream(
        spark, str(source), f"{tmp_path}/state", hash_by_length
    ).catch_up()
    write_batch((4, "aa"), (5, "bb"), (6, "AA"), (7, ""), (8, "ccc"))
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(DuplicateStream, "_collisions", inject_failure)
        stream.catch_up()

    groups = (
        stream.catch_up().groups().select("doc_id", "keep_id", "group_size", "first_id")
    )

    assert sorted_rows(groups) == [
        (1, 4, 2, 1),
        (2, 5, 2, 1),
        (3, 7, 2, 3),
        (4, 4, 2, 1),
        (5, 5, 2, 1),
        (6, 6, 1, 1),
        (7, 7, 2, 3),
        (8, 9, 2, 9),
        (9, 9, 2, 9),
    ]
    assert list(
        tmp_path.glob("state/checkpoint/state/**/*.changelog")
    ), "state lies in RocksDB"


def test_keeps_one_complete_row_per_distinct_text(odd_docs, without_broadcasts):
    rows = odd_docs.collect()
    expected = [row for index, row in enumerate(rows) if index not in (0, 9, 10, 14)]
    assert Counter(drop_exact_duplicates(odd_docs).collect()) == Counter(expected)
