"""End-to-end tests that the packed sequences reflect every pipeline stage."""

from collections import Counter

from pyspark.sql import DataFrame

import corpus_pipeline
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import create_df


def run_corpus_pipeline(docs_df: DataFrame, labels: list[tuple], data_dir) -> DataFrame:
    spark = docs_df.sparkSession
    docs_df.coalesce(2).write.parquet(f"{data_dir}/documents.parquet")
    create_df(spark, labels, "doc_id BIGINT, toxic INT").write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return corpus_pipeline.run(spark, str(data_dir))


def test_drops_toxic_and_duplicate_documents_before_packing(spark, odd_docs, tmp_path):
    # The insults are synthetic test data.
    texts = {
        n: generate_text(n, 80) + " you grumb, you idiot" * (n % 5 == 0)
        for n in range(100, 200)
    }
    labels = [(n, int(n % 5 == 0)) for n in range(100, 180)]
    texts |= {201: texts[101], 202: f"{texts[102]} and more"}
    synthetic_df = create_df(
        spark, [(n, text, "web") for n, text in texts.items()], DOCUMENT_SCHEMA
    )

    pieces_df = run_corpus_pipeline(
        odd_docs.unionByName(synthetic_df, allowMissingColumns=True), labels, tmp_path
    )

    copy_counts = Counter(row.doc_id for row in pieces_df.filter("piece = 0").collect())
    clean_ids = {n for n in range(100, 200) if n % 5} - {101} | {201}
    assert set(copy_counts) == clean_ids | {2, 3, 4, 6, 7, 8, 9, 10, None, -(2**63)}
    assert {copy_counts[n] for n in clean_ids | {9}} == {2}


def test_empty_input_returns_no_sequences(no_docs, tmp_path):
    assert run_corpus_pipeline(no_docs, [], tmp_path).isEmpty()
