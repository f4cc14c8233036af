"""Pack documents into training sequences using bounded-space online best-fit bin packing.

Follows Csirik and Johnson, "Bounded space on-line bin packing: best is better than first" (2001).
The corpus is split evenly into partitions (lanes), and each is packed in one streaming pass.
"""

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    array_sort,
    col,
    collect_list,
    concat,
    lit,
    spark_partition_id,
    struct,
    xxhash64,
)

from rxfield.llm.batches import Batches, slice_batches
from rxfield.llm.columns import doc_id, text_or_empty
from rxfield.llm.tokenization import TextEncoder, broadcast_encoder

_PIECE_SCHEMA = """doc_id long, piece int, start long, length long, ids binary,
    sequence_id long, offset long"""
_SEQUENCES_PER_LANE = 2**40


class OpenBins:
    """A best-fit bin packer that keeps at most ``max_open`` bins open.

    Bit ``f`` of a bitset is set when some bin has exactly ``f`` free space, so both the best fit and
    the fullest bin can be found with a lowest-set-bit lookup.
    """

    def __init__(self, capacity: int, max_open: int) -> None:
        self._capacity, self._limit = capacity, max_open
        self._free_spaces = 0
        self._bins_by_space: dict[int, list[int]] = defaultdict(list)
        self._n_open = self._n_made = 0

    def place(self, size: int) -> tuple[int, int]:
        """Place an item in the best-fitting bin and return the bin id and the item's offset.

        Opens a new bin if none fits, and closes the fullest bin if that exceeds the limit.
        """
        if fit_mask := self._free_spaces >> size:
            free_space = size + _lowest_set_bit(fit_mask)
            bin_id = self._take(free_space)
        else:
            free_space, bin_id = self._capacity, self._n_made
            self._n_made += 1
        if free_space > size:
            self._keep(bin_id, free_space - size)
        if self._n_open > self._limit:
            self._take(_lowest_set_bit(self._free_spaces))
        return bin_id, self._capacity - free_space

    def _keep(self, bin_id: int, free_space: int) -> None:
        self._bins_by_space[free_space].append(bin_id)
        self._free_spaces |= 1 << free_space
        self._n_open += 1

    def _take(self, free_space: int) -> int:
        bins = self._bins_by_space[free_space]
        if len(bins) == 1:
            self._free_spaces ^= 1 << free_space
        self._n_open -= 1
        return bins.pop()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    end_id: int,
    capacity: int = 4096,
    open_bins: int = 1024,
    lane_documents: int = 10_000,
    lane_bytes: int = 4 * 2**20,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id`` and pack into sequences of ``capacity`` tokens.

    Only documents longer than a sequence are split, into full-length pieces plus any remainder.
    Returns one row per piece: ``doc_id``, ``piece``, ``start`` within the document, ``length``,
    ``ids`` (little-endian uint32), ``sequence_id`` and ``offset``.

    Each partition leaves a few partially filled sequences, so the partition count is limited to one
    per ``lane_bytes`` of text or per ``lane_documents``, whichever gives more, capped at
    ``spark.sql.shuffle.partitions``. Packing is deterministic for the same input files and
    partition count. Null or empty text is encoded as just ``end_id``. Rows with null or duplicate
    ids are packed normally.
    """
    if min(capacity, open_bins, lane_documents, lane_bytes) < 1:
        raise ValueError(
            "capacity, open_bins, lane_documents and lane_bytes must be positive"
        )
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_path, end_id)

    def pack_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        bins = OpenBins(capacity, open_bins)
        for batch in slice_batches(batches):
            yield _place_pieces(batch, get_encoder(), bins, capacity)

    max_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(doc_id(), text_or_empty())
    n_rows, n_bytes = texts.selectExpr(
        "count(*)", "coalesce(sum(octet_length(text)), 0)"
    ).first()
    n_partitions = min(
        max(-(-n_rows // lane_documents), -(-n_bytes // lane_bytes), 1), max_partitions
    )
    return (
        texts.repartition(n_partitions)
        .sortWithinPartitions(xxhash64("doc_id", "text"))
        .withColumn("lane", spark_partition_id())
        .mapInArrow(pack_partition, _PIECE_SCHEMA)
    )


def assemble_sequences(pieces: DataFrame) -> DataFrame:
    """Combine pieces into one row per ``sequence_id`` with ``ids``, ``doc_ids`` and ``offsets``."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids")))
    token_ids = aggregate(
        "parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            token_ids.alias("ids"),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def _place_pieces(
    batch: pa.RecordBatch, encoder: TextEncoder, bins: OpenBins, capacity: int
) -> pa.RecordBatch:
    token_ids, doc_offsets = encoder.encode(batch["text"])
    base_sequence_id = batch["lane"][0].as_py() * _SEQUENCES_PER_LANE
    placements = []
    for row_index in range(len(batch)):
        doc_tokens = token_ids[doc_offsets[row_index] : doc_offsets[row_index + 1]]
        for start in range(0, len(doc_tokens), capacity):
            piece = doc_tokens[start : start + capacity]
            placements.append((row_index, start, piece, *bins.place(len(piece))))
    row_indices, starts, pieces, bin_ids, offsets = zip(*placements)
    return pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(list(row_indices)),
            "piece": pa.array([start // capacity for start in starts], pa.int32()),
            "start": starts,
            "length": [len(piece) for piece in pieces],
            "ids": [piece.tobytes() for piece in pieces],
            "sequence_id": [base_sequence_id + bin_id for bin_id in bin_ids],
            "offset": offsets,
        }
    )


def _lowest_set_bit(bits: int) -> int:
    return (bits & -bits).bit_length() - 1
