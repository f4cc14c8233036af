"""Incremental exact deduplication of documents, using a stateful streaming query.

State is stored in RocksDB and never expires. It maps each digest to the id of the first document
with that digest and its row locator: the file path and row index. Texts are not stored in the
state. When a digest repeats, both texts are fetched and compared byte by byte, so a hash collision
cannot merge different texts.
"""

import re
from collections.abc import Callable
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    coalesce,
    col,
    count,
    current_timestamp,
    expr,
    lit,
    lower,
    nvl2,
    sha2,
    struct,
    unhex,
)
from pyspark.sql.streaming import StreamingQuery

from rxfield.llm.columns import doc_id, text_or_empty
from rxfield.llm.lookups import LookupTable
from rxfield.operators.joins import salted_left_join
from rxfield.sources import files
from rxfield.sources.scratch import materialise, new_temporary_path, temporary_steps

_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Otherwise every state partition preallocates 4 MB of disk, regardless of its size.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}
_LOCATOR_COLUMNS = ["file", "place"]
# ``variant`` holds the document's text on a hash collision and is null otherwise.
_DEDUP_RESULT_SCHEMA = (
    "doc_id long, file string, place long, digest binary, first_id long, variant string"
)


def sha256(text: Column) -> Column:
    """Return the binary SHA-256 digest of a text's UTF-8 bytes."""
    return unhex(sha2(text, 256))


class DuplicateStream:
    """Deduplicates the Parquet files under ``source``, storing state and results in ``work_dir``.

    Source files must not be moved or modified, since row locators reference them. Each micro-batch
    overwrites its own results, so replaying it after a failure is idempotent. A null text is
    treated as an empty string.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        work_dir: str,
        digest: Callable[[Column], Column] = sha256,
    ) -> None:
        self._spark = spark
        self._source = source.rstrip("/")
        self._folder = work_dir
        self._schema = spark.read.parquet(_escape_glob(source)).schema
        self._digest = digest(text_or_empty()).alias("digest")

    def start(
        self, every: str | None = None, batch_bytes: int = 2**38
    ) -> StreamingQuery:
        """Start the query with trigger interval ``every`` (e.g. '1 hour'), or else availableNow."""
        # A glob pattern lets Spark stream a single file as well as a directory.
        parent, slash, name = _escape_glob(self._source).rpartition("/")
        docs = (
            self._stateful_session()
            .readStream.schema(self._schema)
            .options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")
            .parquet(f"{parent}{slash}{{{name}}}")
        )
        # Order by batch timestamp first, so a later batch never replaces a digest's first document.
        arrival_key = struct(
            current_timestamp().alias("seen_at"), *_LOCATOR_COLUMNS, "doc_id"
        )
        # One state row per file lets each micro-batch identify its input files.
        state = (
            self._arrivals(docs)
            .withColumn("arrival", arrival_key)
            .groupingSets([["digest"], ["file"]], "digest", "file")
            .agg(F.min("arrival").alias("first"), count("*").alias("n_seen"))
        )
        return (
            state.writeStream.outputMode("update")
            .foreachBatch(self._judge_batch)
            .option("checkpointLocation", f"{self._folder}/checkpoint")
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .start()
        )

    def catch_up(self) -> "DuplicateStream":
        """Process every file that has arrived since the last run."""
        self.start().awaitTermination()
        return self

    def groups(self) -> DataFrame:
        """Map each processed document to its duplicate group's canonical row (the largest id).

        Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` (hex), the row locator
        and ``first_id``, the id of the digest's first document, which never changes. Exactly one
        row per group is kept, even among identical rows, and null ids rank lowest.
        """
        results = self._verdicts()
        row_key = struct("doc_id", *_LOCATOR_COLUMNS)
        groups = results.groupBy("digest", "variant").agg(
            F.max(row_key).alias("keeper"), count("*").alias("group_size")
        )
        duplicate_groups = LookupTable(
            groups.filter("group_size > 1"), "digest", "variant"
        )
        canonical_key = coalesce("keeper", row_key)
        return duplicate_groups.onto(results, spread_by="place").select(
            "doc_id",
            canonical_key["doc_id"].alias("keep_id"),
            coalesce("group_size", lit(1)).alias("group_size"),
            canonical_key.eqNullSafe(row_key).alias("kept"),
            lower(F.hex("digest")).alias("digest"),
            *_LOCATOR_COLUMNS,
            "first_id",
        )

    def kept_documents(self) -> DataFrame:
        """Return the deduplicated source rows with all their columns."""
        return self._fetch(self.groups().filter("kept")).select("row.*")

    def _stateful_session(self) -> SparkSession:
        """Copy the session so that the state store settings do not affect the caller's streams."""
        session = self._spark.newSession()
        caller_conf = self._spark.conf
        for key, value in (_STATE_SETTINGS | caller_conf.getAll).items():
            if key in _STATE_SETTINGS or caller_conf.isModifiable(key):
                session.conf.set(key, value)
        return session

    def _judge_batch(self, updates: DataFrame, batch_id: int) -> None:
        with temporary_steps():
            # Writing the updates commits the state; the rest runs with the caller's settings.
            path = new_temporary_path(self._spark, "state-updates")
            updates.filter("digest IS NULL OR n_seen > 1").write.parquet(path)
            updates = self._spark.read.schema(updates.schema).parquet(path)
            repeated_digests = updates.filter("digest IS NOT NULL").selectExpr(
                "digest",
                "first.doc_id AS first_id",
                "struct(first.file, first.place) AS original",
            )
            docs = self._arrivals(self._read_files(updates.filter("digest IS NULL")))
            docs = materialise(
                LookupTable(repeated_digests, "digest").onto(docs, spread_by="place")
            )
            matches = docs.filter(col("original") != struct(*_LOCATOR_COLUMNS))
            results = LookupTable(self._collisions(matches), *_LOCATOR_COLUMNS).onto(
                docs, spread_by="place"
            )
            results = results.withColumn(
                "first_id", nvl2("original", "first_id", "doc_id")
            )
            results.drop("original").write.parquet(
                f"{self._folder}/verdicts/batch={batch_id}", mode="overwrite"
            )

    def _arrivals(self, docs: DataFrame) -> DataFrame:
        return docs.select(doc_id(), *_row_locator(docs), self._digest)

    def _collisions(self, matches: DataFrame) -> DataFrame:
        """Return the digest matches whose bytes differ from the first document with that digest."""
        locators = matches.select(*_LOCATOR_COLUMNS).union(matches.select("original.*"))
        texts = materialise(
            self._fetch(locators).select(*_LOCATOR_COLUMNS, text_or_empty("row.text"))
        )
        originals = texts.selectExpr("struct(file, place) AS original", "text AS known")
        candidates = matches.select(*_LOCATOR_COLUMNS, "original").join(
            texts, _LOCATOR_COLUMNS
        )
        return (
            salted_left_join(candidates, originals, ["original"], spread_by="place")
            .filter("NOT (binary(text) <=> binary(known))")
            .select(*_LOCATOR_COLUMNS, col("text").alias("variant"))
        )

    def _fetch(self, locators: DataFrame) -> DataFrame:
        """Fetch the source ``row`` for each locator, using a bitmap to keep the lookup small."""
        word_index = expr("place >> 6 AS word")
        bit_mask = expr("1L << int(place & 63)")
        bitmap = locators.groupBy("file", word_index).agg(
            bit_or(bit_mask).alias("bits")
        )
        lookup = LookupTable(bitmap, "file", "word")
        docs = self._read_files(lookup.table)
        rows = docs.select(struct("*").alias("row"), *_row_locator(docs)).select(
            "*", word_index
        )
        return lookup.onto(rows, spread_by="word").filter(
            col("bits").bitwiseAND(bit_mask) != 0
        )

    def _read_files(self, df: DataFrame) -> DataFrame:
        """Read only the files in ``df``. The collect is safe: the stream already tracks them."""
        paths = [
            _escape_glob(unquote(row.file))
            for row in df.select("file").distinct().collect()
        ]
        reader = self._spark.read.schema(self._schema)
        return (
            reader.parquet(*paths)
            if paths
            else reader.parquet(_escape_glob(self._source)).limit(0)
        )

    def _verdicts(self) -> DataFrame:
        path = f"{self._folder}/verdicts"
        if not files.exists(self._spark, path):
            return self._spark.createDataFrame([], _DEDUP_RESULT_SCHEMA)
        return self._spark.read.schema(_DEDUP_RESULT_SCHEMA).parquet(path)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate by text, keeping the row with the largest ``doc_id`` and all its columns.

    The DataFrame is staged in the shared scratch directory and streamed from there.
    """
    spark = docs.sparkSession
    work_dir = new_temporary_path(spark, "exact-duplicates")
    docs.write.parquet(f"{work_dir}/documents", compression="zstd")
    return (
        DuplicateStream(spark, f"{work_dir}/documents", work_dir)
        .catch_up()
        .kept_documents()
    )


def _row_locator(docs: DataFrame) -> list[Column]:
    metadata = docs.metadataColumn("_metadata")
    return [metadata["file_path"].alias("file"), metadata["row_index"].alias("place")]


def _escape_glob(path: str) -> str:
    """Escape glob metacharacters so that the path is matched literally."""
    return re.sub(r"([\\*?,\[\]{}])", r"\\\1", path)
