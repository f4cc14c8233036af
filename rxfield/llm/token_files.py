"""Storage for a tokenised corpus: one Simple-8b encoded stream of token ids in ``doc_id`` order.

A corpus directory contains two Parquet tables, so writes go through Spark's commit protocol and
work on any file system.

``segments``
    One file per shard, each covering a range of ids. A row holds consecutive whole documents:
    their ``doc_ids`` and ``doc_lengths``, the little-endian 64-bit ``words`` with their
    ``block_offsets``, ``n_ids``, and ``place``, the segment's token offset within its ``shard``.
``shards``
    One row per shard, with ``shard_start``, the total token count of all preceding shards.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, spark_partition_id, substring

from rxfield.llm import simple8b
from rxfield.llm.batches import Batches, lengths_to_offsets, slice_batches
from rxfield.llm.columns import doc_id, text_or_empty
from rxfield.llm.tokenization import ID_TYPE, TextEncoder, broadcast_encoder

_SEGMENT_SCHEMA = """shard int, place long, n_ids long, doc_ids array<long>, doc_lengths array<long>,
    block_offsets array<long>, words binary"""
_SHARD_SCHEMA = "shard int, shard_start long"
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"

# Segment rows are large, so Parquet must check its buffer sizes after every row.
_PARQUET_OPTIONS = {
    "parquet.block.size": str(2**25),
    "parquet.page.size.row.check.min": "1",
    "parquet.enable.dictionary": "false",
}


def write_token_files(
    docs_df: DataFrame, corpus_dir: str, tokenizer_path: str, end_id: int
) -> None:
    """Tokenise each ``text``, append ``end_id`` and write the token ids to a new directory.

    Null or empty text is encoded as just ``end_id``. Null ``doc_id`` values sort first, ties are
    broken by text, and duplicate rows are preserved.
    """
    sorted_df = (
        docs_df.select(doc_id(), text_or_empty())
        .repartitionByRange("doc_id", substring("text", 1, 32))
        .sortWithinPartitions("doc_id", "text")
        .withColumn("shard", spark_partition_id())
    )
    get_encoder = broadcast_encoder(docs_df.sparkSession, tokenizer_path, end_id)
    segments_df = sorted_df.mapInArrow(
        lambda batches: _encode_segments(batches, get_encoder()), _SEGMENT_SCHEMA
    )
    segments_df.write.options(**_PARQUET_OPTIONS).parquet(f"{corpus_dir}/segments")

    shard_size = F.sum("n_ids")
    shard_start = F.sum(shard_size).over(Window.orderBy("shard")) - shard_size
    written_df = _read_segments(docs_df.sparkSession, corpus_dir)
    written_df.groupBy("shard").agg(shard_start.alias("shard_start")).write.parquet(
        f"{corpus_dir}/shards"
    )


def read_documents(spark: SparkSession, corpus_dir: str) -> DataFrame:
    """Read each document's ``doc_id``, ``start`` offset in the stream, ``n_tokens`` and ``ids``.

    The token ids are little-endian unsigned 32-bit integers.
    """
    return _read_segments_with_offsets(spark, corpus_dir).mapInArrow(
        _decode_documents, _DOCUMENT_SCHEMA
    )


def read_range(
    spark: SparkSession, corpus_dir: str, start: int, stop: int
) -> DataFrame:
    """Read the token ``ids`` in ``[start, stop)`` as chunks, each with its own ``start`` offset."""

    def decode_range(batches: Batches) -> Iterator[pa.RecordBatch]:
        for segment in _iter_segments(batches):
            offset = segment["start"].as_py()
            ids = simple8b.decode(
                _to_packed_blocks(segment), max(start - offset, 0), stop - offset
            )
            yield pa.record_batch(
                {"start": [max(start, offset)], "ids": [ids.astype(ID_TYPE).tobytes()]}
            )

    overlaps_range = f"greatest(start, {start}) < least(start + n_ids, {stop})"
    segments_df = _read_segments_with_offsets(spark, corpus_dir).filter(overlaps_range)
    return segments_df.mapInArrow(decode_range, "start long, ids binary")


def _read_segments(spark: SparkSession, corpus_dir: str) -> DataFrame:
    return spark.read.schema(_SEGMENT_SCHEMA).parquet(f"{corpus_dir}/segments")


def _read_segments_with_offsets(spark: SparkSession, corpus_dir: str) -> DataFrame:
    # Small enough to broadcast: there is at most one shard per shuffle partition.
    shards_df = broadcast(
        spark.read.schema(_SHARD_SCHEMA).parquet(f"{corpus_dir}/shards")
    )
    segments_df = _read_segments(spark, corpus_dir).join(shards_df, "shard")
    return segments_df.withColumn("start", expr("shard_start + place"))


def _encode_segments(
    batches: Batches, encoder: TextEncoder
) -> Iterator[pa.RecordBatch]:
    segment_offset = 0
    for batch in slice_batches(batches):
        ids, doc_offsets = encoder.encode(batch["text"])
        packed = simple8b.encode(ids)
        yield pa.record_batch(
            {
                "shard": batch["shard"][:1],
                "place": [segment_offset],
                "n_ids": [len(ids)],
                "doc_ids": pa.ListArray.from_arrays([0, len(batch)], batch["doc_id"]),
                "doc_lengths": [np.diff(doc_offsets)],
                "block_offsets": [packed.block_offsets],
                "words": [packed.words.tobytes()],
            }
        )
        segment_offset += len(ids)


def _decode_documents(batches: Batches) -> Iterator[pa.RecordBatch]:
    for segment in _iter_segments(batches):
        ids = simple8b.decode(_to_packed_blocks(segment)).astype(ID_TYPE)
        doc_lengths = segment["doc_lengths"].values.to_numpy()
        doc_offsets = lengths_to_offsets(doc_lengths)
        yield pa.record_batch(
            {
                "doc_id": segment["doc_ids"].values,
                "start": segment["start"].as_py() + doc_offsets[:-1],
                "n_tokens": doc_lengths,
                "ids": [
                    doc_tokens.tobytes()
                    for doc_tokens in np.split(ids, doc_offsets[1:-1])
                ],
            }
        )


def _iter_segments(batches: Batches) -> Iterator[pa.StructScalar]:
    for batch in batches:
        yield from batch.to_struct_array()


def _to_packed_blocks(segment: pa.StructScalar) -> simple8b.PackedBlocks:
    words = np.frombuffer(segment["words"].as_py(), simple8b.WORD_TYPE)
    return simple8b.PackedBlocks(words, segment["block_offsets"].values.to_numpy())
