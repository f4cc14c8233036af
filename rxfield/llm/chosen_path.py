"""Candidate generation for a set similarity join, using Chosen Path trees.

Follows Christiani, Pagh and Sivertsen, "Scalable and robust set similarity join" (2018). Each node
samples MinHash positions at random and partitions its sets by their token at each position, so
similar sets tend to land in the same child. Small nodes are compared by brute force, and enough
independent trees are built to find a pair at the similarity threshold with the target recall.

Splitting cannot break up a large cluster of near-duplicates, so two rules handle that case. First,
sets that are already known to be connected share a ``label``, and only pairs with different labels
are compared. Second, a node with high mean similarity is not split further; it is merged with the
corresponding nodes of the other trees and compared once, in blocks.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    explode,
    expr,
    isnotnull,
    lit,
    pmod,
    struct,
    substring,
    xxhash64,
)

from rxfield.llm.batches import Batches, to_int64_batches, to_numpy
from rxfield.llm.lookups import LookupTable
from rxfield.operators.joins import union_all
from rxfield.sources.scratch import materialise

# Number of MinHash tokens per sketch. The sketch stores one byte of each.
SKETCH_TOKENS = 128
# Prune a pair only if its sketch matches are this many standard deviations below expectation.
_SKETCH_MARGIN = 5
# Tokens used to estimate a node's mean similarity, and the threshold fraction that makes it dense.
_DENSITY_TOKENS, _DENSE_SHARE = 32, 2 / 3
_MEMBER_COLUMNS = ("set_id", "label", "size", "sketch")


@dataclass(frozen=True)
class ForestConfig:
    """Settings for finding a pair of similarity ``percent`` with probability at least ``recall``.

    The bound holds for a pair that has to traverse all ``max_depth`` levels. Most pairs share a
    leaf on the first level and have a much lower false negative rate.
    """

    percent: int = 75
    recall: float = 0.999
    leaf_size: int = 256
    max_depth: int = 12
    seed: int = 0

    def __post_init__(self) -> None:
        if not (0 < self.percent <= 100 and 0 < self.recall < 1):
            raise ValueError("percent must lie in 1..100, and recall between 0 and 1")
        if min(self.leaf_size, self.max_depth) < 1:
            raise ValueError("leaf_size and max_depth must be positive")

    def fan_out(self, depth: int) -> int:
        """Return the number of children per set at ``depth``, sized to offset separated pairs."""
        return math.ceil((100 / self.percent) ** 2) if depth % 2 == 0 else 1

    @property
    def trees(self) -> int:
        """The number of independent trees needed to reach the target recall."""
        survival = 1.0
        for depth in range(self.max_depth, 0, -1):
            survival = 1 - (1 - survival * self.percent / 100) ** self.fan_out(depth)
        return (
            1 if survival == 1 else math.ceil(math.log(1 - self.recall, 1 - survival))
        )


def find_candidate_groups(sets: DataFrame, config: ForestConfig) -> DataFrame:
    """Expand the trees from their first level and return candidate groups for exact comparison.

    ``sets`` has ``set_id``, ``label``, ``size``, ``sketch`` and the first-level ``nodes``. The
    result has ``group`` and ``set_id``. A group has at most about twice ``leaf_size`` sets, and
    groups are deduplicated across trees. Pairs are never materialised as rows.
    """
    members = sets.withColumn("parities", _parity_bits()).withColumn(
        "node", explode("nodes")
    )
    members = members.select("node", "parities", *_MEMBER_COLUMNS)
    leaves, families = [], []
    for depth in range(1, config.max_depth + 1):
        large_nodes = LookupTable(_find_large_nodes(members, config), "node")
        classified = large_nodes.onto(members, spread_by="set_id")
        should_split = col("is_dense").eqNullSafe(False) & lit(depth < config.max_depth)
        is_last_level = (
            large_nodes.is_empty or large_nodes.table.filter(should_split).isEmpty()
        )
        classified = classified if is_last_level else materialise(classified)
        leaves.append(
            classified.filter("family IS NULL").withColumn("tile", col("node"))
        )
        if not large_nodes.is_empty:
            families.append(classified.filter(isnotnull("family") & ~should_split))
        if is_last_level:
            break
        members = _expand_child_nodes(
            classified.filter(should_split), config.fan_out(depth + 1)
        )
    if families:
        merged = union_all(families).select("family", *_MEMBER_COLUMNS).distinct()
        leaves.append(_assign_tiles(materialise(merged), config.leaf_size))

    def compare_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return to_int64_batches(_compare_tiles(batches, config), "group", "set_id")

    return (
        union_all(df.select("tile", *_MEMBER_COLUMNS) for df in leaves)
        .repartition("tile")
        .sortWithinPartitions("tile", "set_id")
        .mapInArrow(compare_partition, "group long, set_id long")
        .distinct()
    )


def label_connected_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a small graph with the minimum node id in its connected component."""
    labels = np.arange(n_nodes)
    while not np.array_equal(labels[left], labels[right]):
        np.minimum.at(labels, left, labels[right])
        np.minimum.at(labels, right, labels[left])
        labels = labels[labels]
    return labels


def _parity_bits() -> Column:
    """Pack the least significant bits of a sketch's first tokens into one integer."""
    token_sql = "conv(hex(substring(sketch, place, 1)), 16, 10)"
    append_bit_sql = f"(bits, place) -> 2 * bits + bigint({token_sql}) % 2"
    return expr(f"aggregate(sequence(1, {_DENSITY_TOKENS}), 0L, {append_bit_sql})")


def _find_large_nodes(members: DataFrame, config: ForestConfig) -> DataFrame:
    """Return nodes above the leaf size, with ``is_dense`` and their minimum label as ``family``.

    With a token's lowest bit mapped to +1 or -1, its squared mean over a node estimates the
    fraction of pairs that match on the token, so mean similarity needs no pairwise comparison.
    """
    bits = (f"(parities >> {i}) & 1" for i in range(_DENSITY_TOKENS))
    agreement_sql = " + ".join(f"pow(2 * sum({bit}) / count(*) - 1, 2)" for bit in bits)
    is_dense = (
        expr(agreement_sql) / _DENSITY_TOKENS >= _DENSE_SHARE * config.percent / 100
    )
    return (
        members.groupBy("node")
        .agg(
            count("*").alias("n"),
            F.min("label").alias("family"),
            is_dense.alias("is_dense"),
        )
        .filter(col("n") > config.leaf_size)
        .drop("n")
    )


def _expand_child_nodes(members: DataFrame, fan_out: int) -> DataFrame:
    def child_node_id(branch: int) -> Column:
        token_index = pmod(xxhash64("node", lit(branch)), SKETCH_TOKENS).cast("int")
        return xxhash64("node", lit(branch), substring("sketch", token_index + 1, 1))

    nodes = explode(array(*map(child_node_id, range(fan_out))))
    return members.select(nodes.alias("node"), "parities", *_MEMBER_COLUMNS)


def _assign_tiles(members: DataFrame, leaf_size: int) -> DataFrame:
    """Replicate the sets of each ``family`` to every ``tile`` in which they are compared.

    A family is hash-partitioned into blocks, with the blocks of its most frequent label numbered
    last. Each pair of blocks forms a tile, unless both belong to the most frequent label. A family
    of true near-duplicates has a single label and therefore produces no tiles.
    """
    most_frequent = F.max(struct("count", "label"))
    block_counts = (
        members.groupBy("family", "label")
        .count()
        .groupBy("family")
        .agg(
            most_frequent["label"].alias("main_label"),
            ceil(most_frequent["count"] / leaf_size).alias("main_blocks"),
            ceil((F.sum("count") - most_frequent["count"]) / leaf_size).alias(
                "other_blocks"
            ),
        )
    )
    block = """if(label = main_label, other_blocks + pmod(xxhash64(set_id), main_blocks),
        pmod(xxhash64(set_id), other_blocks))"""
    partners = "sequence(0, other_blocks + if(label = main_label, 0, main_blocks) - 1)"
    tile = (
        "partner -> xxhash64(family, least(block, partner), greatest(block, partner))"
    )
    return (
        LookupTable(block_counts, "family")
        .onto(members, spread_by="set_id")
        .filter("other_blocks > 0")
        .withColumn("block", expr(block))
        .withColumn(
            "tile", expr(f"explode(transform(array_remove({partners}, block), {tile}))")
        )
    )


def _compare_tiles(batches: Batches, config: ForestConfig) -> Iterator[tuple[int, int]]:
    rows = (
        row
        for batch in batches
        for row in zip(*(to_numpy(c).tolist() for c in batch.columns))
    )
    for _, tile_rows in groupby(rows, key=itemgetter(0)):
        _, ids, labels, sizes, sketches = zip(*tile_rows)
        if len(set(labels)) == 1:
            continue
        tokens = np.frombuffer(b"".join(sketches), np.uint8).reshape(len(ids), -1)
        left, right = _find_candidate_pairs(
            np.array(labels), np.array(sizes), tokens, config.percent
        )
        if not len(left):
            continue
        components = label_connected_components(len(ids), left, right)
        set_ids = np.array(ids)
        for component in set(components[left].tolist()):
            candidate_ids = set_ids[components == component]
            group_id = xxhash.xxh3_64_intdigest(candidate_ids.tobytes()) - 2**63
            yield from ((group_id, set_id) for set_id in candidate_ids.tolist())


def _find_candidate_pairs(
    labels: np.ndarray, sizes: np.ndarray, tokens: np.ndarray, percent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a tile's index pairs that differ in label and pass the size and sketch filters."""
    is_large_enough = 100 * sizes[:, None] >= percent * sizes
    left, right = np.nonzero(
        is_large_enough & is_large_enough.T & (labels[:, None] < labels)
    )
    match_counts = (tokens[left] == tokens[right]).sum(axis=1, dtype=np.uint8)
    expected_matches = SKETCH_TOKENS * percent / 100
    stddev = math.sqrt(expected_matches * (1 - percent / 100))
    is_candidate = match_counts >= expected_matches - _SKETCH_MARGIN * stddev
    return left[is_candidate], right[is_candidate]
