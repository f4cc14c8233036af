"""Queries that run each corpus operator with production settings on a data directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    expr,
    length,
    sha2,
    size,
    transform,
)

from rxfield.llm import mixing, secret_scan, token_files
from rxfield.llm.batches import limit_batch_bytes
from rxfield.llm.columns import doc_id, in_fold
from rxfield.llm.exact_duplicates import DuplicateStream
from rxfield.llm.html_text import extract_main_text
from rxfield.llm.language_model import score_documents
from rxfield.llm.near_duplicates import near_duplicate_groups
from rxfield.llm.packing import pack_documents
from rxfield.llm.tokenization import vocabulary_file
from rxfield.llm.toxicity import classifier
from rxfield.sources.scratch import new_temporary_path

SOURCE_WEIGHTS = (5, 2, 1)
TOXICITY_TEST_FOLD = 0
LANGUAGE_MODEL_TEST_FOLD = 1


def token_stream(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write documents as Simple-8b token files, read them back and return per-document metadata."""
    output_dir = output_dir or new_temporary_path(spark, "tokens")
    docs = read_table(spark, data_dir)
    tokenizer_path = vocabulary_file("byte_bpe_50k.json")
    token_files.write_token_files(docs, output_dir, tokenizer_path, end_id=2)
    return with_ids_checksum(token_files.read_documents(spark, output_dir)).drop("ids")


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using five-word shingles and a Jaccard threshold of 0.75."""
    return near_duplicate_groups(read_table(spark, data_dir))


def exact_duplicates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group documents by identical text. Reruns with the same ``output_dir`` read only new files."""
    output_dir = output_dir or new_temporary_path(spark, "exact-duplicates")
    groups = (
        DuplicateStream(spark, f"{data_dir}/documents.parquet", output_dir)
        .catch_up()
        .groups()
    )
    return groups.selectExpr(
        "doc_id", "keep_id", "group_size", "kept", "digest AS text_sha256"
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 4,096-token sequences and return the position of each piece."""
    return pack_for_training(read_table(spark, data_dir)).drop("ids")


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it was held out of training."""
    score = toxicity_model(spark, data_dir).score("text")
    return (
        read_table(spark, data_dir)
        .select(
            doc_id(),
            in_fold(TOXICITY_TEST_FOLD).alias("held_out"),
            score.alias("score"),
        )
        .withColumn("predicted", expr("int(score >= 0.5)"))
    )


def secret_findings(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count each document's secrets by kind. Reruns reuse the scan ledger in ``output_dir``, if set."""
    ledger_path = output_dir or new_temporary_path(spark, "secret-ledger")
    findings = secret_scan.scan_versions(
        read_table(spark, data_dir), ledger_path, keys=["doc_id"]
    )
    base_kinds = [rule.kind for rule in secret_scan.BASE_RULES]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        entries = transform(
            spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
        )
        return array_join(entries, ",")

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir).select("doc_id", "text", "source")
    allocations = mixing.allocate_copies(
        docs, mixing.cyclic_weights(docs, SOURCE_WEIGHTS)
    )
    sampled_words = expr("copies * size AS taken")
    return allocations.select(
        "row.doc_id", "size", "source_size", "target", sampled_words, "row.source"
    )


def main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main content of each web page as plain text."""
    texts = extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.withColumn("n_chars", length("text").cast("long"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a subword model trained on 80% of the corpus."""
    held_out = in_fold(LANGUAGE_MODEL_TEST_FOLD)
    vocabulary_path = vocabulary_file("piece_bpe_32k.model")
    return score_documents(read_table(spark, data_dir), held_out, vocabulary_path)


def read_table(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a Parquet table from ``data_dir``, limiting the session's batch size for long texts."""
    limit_batch_bytes(spark)
    return spark.read.parquet(f"{data_dir}/{table_name}.parquet")


def toxicity_model(spark: SparkSession, data_dir: str) -> classifier.ToxicityModel:
    """Train a toxicity classifier on the labels in ``data_dir``, excluding the test fold."""
    train_labels = read_table(spark, data_dir, "labels").filter(
        ~in_fold(TOXICITY_TEST_FOLD)
    )
    return classifier.train(read_table(spark, data_dir), train_labels)


def pack_for_training(docs: DataFrame) -> DataFrame:
    """Pack 4,096-token sequences using word-level BPE. Return pieces with token ids and checksums."""
    pieces = pack_documents(
        docs, vocabulary_file("word_bpe_49k.json"), end_id=1, capacity=4096
    )
    return with_ids_checksum(pieces)


def with_ids_checksum(df: DataFrame) -> DataFrame:
    """Insert an ``ids_crc32`` checksum at the position of ``ids`` and make ``ids`` the last column."""
    checksum = crc32("ids").alias("ids_crc32")
    return df.select(
        *(checksum if name == "ids" else name for name in df.columns), "ids"
    )
