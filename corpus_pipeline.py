"""Five-stage pipeline that converts raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the data directory. All stages except
the last return the ``documents`` schema, including any extra columns. Null and empty texts are
treated as the same empty text, duplicate rows are removed in the second stage, and empty input
produces no sequences.
"""

from pyspark.sql import DataFrame, SparkSession

from rxfield.llm import mixing, queries
from rxfield.llm.exact_duplicates import drop_exact_duplicates
from rxfield.llm.near_duplicates import drop_near_duplicates
from rxfield.llm.toxicity.classifier import drop_toxic
from rxfield.sources.scratch import materialise, temporary_steps


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with toxicity probability above 0.5, using a model trained on ``sf_dir``."""
    return drop_toxic(docs, queries.toxicity_model(spark, sf_dir))


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by exact text, keeping the document with the largest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates, keeping the document with the smallest id in each cluster."""
    return drop_near_duplicates(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the sources to their target weights, using each document at most twice."""
    return mixing.mix_sources(docs, mixing.cyclic_weights(docs, queries.SOURCE_WEIGHTS))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the mixed documents and pack them into sequences of 4,096 tokens."""
    return queries.pack_for_training(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materialising each output as Parquet."""
    docs = queries.read_table(spark, sf_dir)
    *filter_stages, (_, final_stage) = STAGES
    with temporary_steps() as persist_result:
        for _, stage in filter_stages:
            docs = materialise(stage(spark, docs, sf_dir))
        return persist_result(final_stage(spark, docs, sf_dir))
