"""Detect near-duplicate documents by the Jaccard similarity of their word shingles.

1. Compute MinHash sketches in one pass and deduplicate identical shingle sets.
2. Generate small groups of candidate sets with Chosen Path trees.
3. Re-read the candidates' texts and verify matches against the full shingle sets.
4. Group documents by the connected components of the match graph.

Only sketches and candidate texts are shuffled. Each step is materialised to shared storage, so
losing an executor requires recomputing at most that step.
"""

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    expr,
    isnull,
    monotonically_increasing_id,
    struct,
    xxhash64,
)

from rxfield.llm.batches import Batches, to_int64_batches, slice_batches
from rxfield.llm.chosen_path import (
    SKETCH_TOKENS,
    ForestConfig,
    label_connected_components,
    find_candidate_groups,
)
from rxfield.llm.columns import doc_id, text_or_empty
from rxfield.llm.lookups import LookupTable
from rxfield.llm.shingles import (
    intersection_sizes,
    minhash_signature,
    permutation_multipliers,
    shingle_sets,
)
from rxfield.operators.components import find_connected_components
from rxfield.operators.dedup import keep_first
from rxfield.operators.joins import null_safe_join, salted_left_join
from rxfield.sources.scratch import materialise, temporary_steps

# The text hash lets rows be joined back even when their ids are null or duplicated.
_ROW_KEY_COLUMNS = ("doc_id", "text_hash")
_SKETCH_SCHEMA = "doc_id long, text_hash long, size long, digest binary, sketch binary, nodes array<long>"
# Sets in a first-level node larger than this are first compared against a single anchor set.
_LARGE_NODE_THRESHOLD = 4


def near_duplicate_groups(
    docs: DataFrame, shingle_size: int = 5, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    ``component_id`` is the smallest id in the connected component, and rows with that id are kept.
    Texts that are null or have no words never match. Duplicate rows get identical results, and
    ``component_id`` is null only if every id in the component is null.
    """
    grouped = _with_canonical_keys(docs, shingle_size, forest)
    return grouped.selectExpr(
        "doc_id",
        "size AS n_shingles",
        "first.doc_id AS component_id",
        "doc_id <=> first.doc_id AS kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = 5, forest: ForestConfig = ForestConfig()
) -> DataFrame:
    """Keep exactly one row per group, choosing the smallest ``doc_id`` and preserving all columns.

    Rows without words belong to no group and are always kept.
    """
    is_canonical = expr("doc_id <=> first.doc_id AND text_hash = first.text_hash")
    duplicate_keys = (
        _with_canonical_keys(docs, shingle_size, forest)
        .filter("size > 0")
        .groupBy(*_ROW_KEY_COLUMNS, is_canonical.alias("stays"))
        .count()
        .filter("NOT stays OR count > 1")
    )
    keyed_docs = docs.select(struct("*").alias("row"), *_row_key())
    flagged = LookupTable(duplicate_keys.drop("count"), *_ROW_KEY_COLUMNS).onto(
        keyed_docs, spread_by="to_json(row)"
    )
    deduplicated = keep_first(
        flagged.filter("stays"), _ROW_KEY_COLUMNS, ["xxhash64(to_json(row))"]
    )
    return flagged.filter("stays IS NULL").unionByName(deduplicated).select("row.*")


def _with_canonical_keys(
    docs: DataFrame, shingle_size: int, forest: ForestConfig
) -> DataFrame:
    """Return each row's key, its ``size`` and the key of its group's canonical row as ``first``."""
    texts = docs.select(*_row_key(), text_or_empty())
    row_key = struct(isnull("doc_id").alias("has_no_id"), *_ROW_KEY_COLUMNS)
    with temporary_steps() as persist_result:
        sketches = materialise(
            texts.mapInArrow(
                lambda batches: _compute_sketches(batches, shingle_size, forest),
                _SKETCH_SCHEMA,
            )
        )
        distinct_sets = materialise(
            sketches.filter("size > 0")
            .groupBy("digest", "size", "sketch", "nodes")
            .agg(F.min(row_key).alias("first"), count("*").alias("n_rows"))
            .withColumn("set_id", monotonically_increasing_id())
        )
        components = find_connected_components(
            _find_duplicate_edges(texts, distinct_sets, shingle_size, forest)
        ).toDF("set_id", "root")
        labelled_sets = materialise(
            LookupTable(components, "set_id")
            .onto(
                distinct_sets.select("set_id", "digest", "first", "n_rows"),
                spread_by="set_id",
            )
            .withColumn("root", coalesce("root", "set_id"))
        )
        groups = labelled_sets.groupBy("root").agg(
            expr("min(first) first"), expr("sum(n_rows) n")
        )
        canonical_by_root = LookupTable(groups.filter("n > 1").drop("n"), "root")
        canonical_by_digest = canonical_by_root.onto(
            labelled_sets.select("root", "digest"), spread_by="digest"
        ).drop("root")
        return persist_result(
            LookupTable(canonical_by_digest.filter("first IS NOT NULL"), "digest")
            .onto(
                sketches.select(*_ROW_KEY_COLUMNS, "size", "digest"), spread_by="doc_id"
            )
            .select(
                *_ROW_KEY_COLUMNS, "size", coalesce("first", row_key).alias("first")
            )
        )


def _row_key() -> list[Column]:
    return [doc_id(), xxhash64(text_or_empty()).alias("text_hash")]


def _compute_sketches(
    batches: Batches, shingle_size: int, forest: ForestConfig
) -> Iterator[pa.RecordBatch]:
    """Compute MinHash sketches, plus one MinHash value per tree as the set's first-level node id."""
    multipliers = permutation_multipliers(SKETCH_TOKENS + forest.trees, forest.seed)
    for batch in slice_batches(batches):
        doc_shingles = list(shingle_sets(batch["text"], shingle_size))
        signatures = np.array(
            [minhash_signature(shingles, multipliers) for shingles in doc_shingles]
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "text_hash": batch["text_hash"],
                "size": [len(shingles) for shingles in doc_shingles],
                "digest": [
                    xxhash.xxh3_128_digest(shingles.tobytes())
                    for shingles in doc_shingles
                ],
                "sketch": list(
                    map(bytes, (signatures[:, :SKETCH_TOKENS] % 251).astype(np.uint8))
                ),
                "nodes": list(
                    signatures[:, SKETCH_TOKENS:] + (np.arange(forest.trees) << 32)
                ),
            }
        )


def _find_duplicate_edges(
    texts: DataFrame, distinct_sets: DataFrame, shingle_size: int, forest: ForestConfig
) -> DataFrame:
    """Return a sparse list of verified set id pairs that preserves the match graph's connectivity."""
    memberships = distinct_sets.select(explode("nodes").alias("node"), "set_id")
    node_stats = memberships.groupBy("node").agg(
        count("*").alias("n"), F.min("set_id").alias("anchor")
    )
    memberships_with_stats = LookupTable(node_stats.filter("n > 1"), "node").onto(
        memberships, spread_by="set_id"
    )
    large_node_anchor = expr(
        f"if(n > {_LARGE_NODE_THRESHOLD} AND anchor < set_id, anchor, NULL)"
    )
    colliding_sets = materialise(
        memberships_with_stats.filter("n IS NOT NULL")
        .groupBy("set_id")
        .agg(
            collect_list("node").alias("nodes"),
            collect_list(large_node_anchor).alias("anchors"),
        )
    )
    anchor_edges = _verify_candidates(
        _anchor_groups(colliding_sets, forest),
        texts,
        distinct_sets,
        shingle_size,
        forest,
    )
    labelled_sets = materialise(
        colliding_sets.join(distinct_sets.select("set_id", "size", "sketch"), "set_id")
        .join(anchor_edges, "set_id", "left")
        .selectExpr(
            "nodes", "set_id", "coalesce(partner, set_id) AS label", "size", "sketch"
        )
    )
    return anchor_edges.union(
        _verify_candidates(
            find_candidate_groups(labelled_sets, forest),
            texts,
            distinct_sets,
            shingle_size,
            forest,
        )
    )


def _anchor_groups(colliding_sets: DataFrame, forest: ForestConfig) -> DataFrame:
    """Pair each set with the smallest anchor id it collides with often enough to be a likely match."""
    min_collisions = forest.trees * forest.percent / 200
    is_frequent = (
        f"anchor -> size(filter(anchors, other -> other = anchor)) >= {min_collisions}"
    )
    anchor = expr(f"array_min(filter(anchors, {is_frequent}))")
    return colliding_sets.filter(anchor.isNotNull()).select(
        col("set_id").alias("group"), explode(array("set_id", anchor)).alias("set_id")
    )


def _verify_candidates(
    groups: DataFrame,
    texts: DataFrame,
    distinct_sets: DataFrame,
    shingle_size: int,
    forest: ForestConfig,
) -> DataFrame:
    """Verify each group by exact Jaccard similarity. ``partner`` is the smallest connected set id."""

    def verify_partition(batches: Batches) -> Iterator[pa.RecordBatch]:
        return to_int64_batches(
            _compute_exact_edges(batches, shingle_size, forest.percent),
            "set_id",
            "partner",
        )

    groups = materialise(groups)
    candidates = distinct_sets.join(groups.select("set_id").distinct(), "set_id")
    candidate_keys = LookupTable(
        candidates.select("set_id", "first.doc_id", "first.text_hash"),
        *_ROW_KEY_COLUMNS,
    )
    if candidate_keys.is_empty:
        return groups.toDF("set_id", "partner")
    candidate_texts = null_safe_join(
        candidate_keys.prefilter(texts), candidate_keys.table, _ROW_KEY_COLUMNS
    ).select("set_id", "text")
    return materialise(
        salted_left_join(
            groups,
            candidate_texts.dropDuplicates(["set_id"]),
            ["set_id"],
            spread_by="group",
        )
        .repartition("group")
        .sortWithinPartitions("group", "set_id")
        .mapInArrow(verify_partition, "set_id long, partner long")
    )


def _compute_exact_edges(
    batches: Batches, shingle_size: int, threshold_percent: int
) -> Iterator[tuple[int, int]]:
    rows = (
        row
        for batch in slice_batches(batches)
        for row in zip(
            batch["group"].to_numpy(),
            batch["set_id"].to_numpy(),
            shingle_sets(batch["text"], shingle_size),
        )
    )
    for _, group in groupby(rows, key=itemgetter(0)):
        _, set_ids, group_shingles = zip(*group)
        sizes = np.array([len(shingles) for shingles in group_shingles])
        intersections = intersection_sizes(group_shingles)
        is_match = 100 * intersections >= threshold_percent * (
            sizes[:, None] + sizes - intersections
        )
        roots = label_connected_components(len(set_ids), *np.nonzero(is_match))
        yield from (
            (set_ids[i], set_ids[root]) for i, root in enumerate(roots) if i != root
        )
