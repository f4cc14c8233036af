"""Tests for weighted source targets and the sampling probabilities used to meet them."""

from collections import Counter

import pytest

from rxfield.llm.mixing import MixConfig, allocate_copies, cyclic_weights, mix_sources
from tests.llm.corpus import split_words
from tests.support import create_df, to_pandas

WEIGHTS_SCHEMA = "source STRING, weight DOUBLE"


def test_redistributes_source_shortfall_and_samples_by_priority(spark):
    docs_df = spark.range(10_000).selectExpr(
        "id AS doc_id",
        "'one two' AS text",
        "CASE WHEN id < 1000 THEN 'a' WHEN id < 4000 THEN 'b' END AS source",
        "1 + 2 * (id % 2) AS quality",
    )
    weights_df = create_df(spark, [("a", 5.0), ("b", 2.0), (None, 1.0)], WEIGHTS_SCHEMA)
    config = MixConfig(priority=lambda row, size: row["quality"])

    mix_pdf = to_pandas(
        allocate_copies(docs_df, weights_df, config).select("row.*", "target", "copies")
    )

    # Of the 30,000-word budget, "a" is capped at 4,000 and "b" at 12,000; NULL supplies the rest.
    by_source = mix_pdf.fillna({"source": "c"}).groupby("source")
    assert by_source.target.first().tolist() == pytest.approx([4_000, 12_000, 14_000])
    assert by_source.copies.sum().tolist() == [2_000, 6_000, 7_000]
    sampling_rates = mix_pdf[mix_pdf.source.isna()].groupby("quality").copies.mean() - 1
    assert sampling_rates.tolist() == pytest.approx([1 / 12, 3 / 12], abs=0.02)


def test_edge_case_mix_is_independent_of_partitioning(odd_docs):
    weights_df = cyclic_weights(odd_docs, [5, 2, 1])
    assert dict(weights_df.collect()) == {"books": 5, "web": 2, "Äther": 1, None: 5}

    allocations = allocate_copies(odd_docs, weights_df).collect()

    assert Counter(alloc.row for alloc in allocations) == Counter(odd_docs.collect())
    assert all(
        alloc.size == len(split_words(alloc.row.text)) and alloc.copies <= 2
        for alloc in allocations
    )
    expected = Counter(alloc.row for alloc in allocations for _ in range(alloc.copies))
    assert (
        Counter(mix_sources(odd_docs.repartition(3), weights_df).collect()) == expected
    )
