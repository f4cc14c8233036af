"""Mix sources to target weights using Pareto order sampling.

Follows Rosén, "On sampling with probability proportional to size" (1997). Each source is first
replicated as many whole times as its target allows. To fill the remainder, documents are ranked by
random odds divided by inclusion odds, and those up to a cutoff get one extra copy. The sample size
is measured in words, so a source deviates from its target by at most half the length of the
document at the cutoff.

Random draws are hashes of the id and text, so results are reproducible regardless of partitioning.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    col,
    count_if,
    expr,
    greatest,
    inline,
    least,
    lit,
    log1p,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from rxfield.llm.columns import text_or_empty, word_count
from rxfield.llm.lookups import LookupTable
from rxfield.operators.joins import null_safe_join
from rxfield.operators.ordering import with_position
from rxfield.sources.scratch import materialise


@dataclass(frozen=True)
class MixConfig:
    """Settings for a mix of ``scale`` times the corpus word count, with up to ``max_copies`` per row.

    The probability of an extra copy is proportional to ``priority``, a positive expression of the
    document's row (a struct) and size. The default slightly favours full documents over fragments.
    """

    scale: float = 1.5
    max_copies: int = 2
    seed: int = 0
    priority: Callable[[Column, Column], Column] = lambda row, size: log1p(size)


def cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with nulls last."""
    sources = with_position(
        docs.select("source").distinct(), [asc_nulls_last("source")]
    )
    weight = lit([float(weight) for weight in weights])[
        (col("position") - 1) % len(weights)
    ]
    return sources.select("source", weight.alias("weight"))


def allocate_copies(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Compute the number of copies to include for each row of ``doc_id``, ``text`` and ``source``.

    ``weights`` has one ``weight`` per ``source``. Null is a valid source, and unlisted sources get
    no copies. Any shortfall caused by ``max_copies`` is redistributed to other sources by weight.

    Returns the input ``row`` as a struct, its ``size`` in words, ``source_size``, the source's
    ``target`` and ``copies``. Texts without words get only the guaranteed copies. Rows with the
    same id and text share a random draw and count as one combined document at the rank cutoff.
    """
    sized_docs = docs.select(
        struct("*").alias("row"),
        "source",
        word_count(text_or_empty()).alias("size"),
        _uniform_draw(config.seed).alias("draw"),
    ).withColumn("priority", config.priority(col("row"), col("size")).cast("double"))
    doc_stats = materialise(sized_docs.drop("row"))
    quotas = LookupTable(_quotas(doc_stats, weights, config), "source")
    cutoffs = _compute_rank_cutoffs(quotas.onto(doc_stats, spread_by="draw"))
    sampling_plan = LookupTable(
        null_safe_join(quotas.table, cutoffs, ["source"], "left"), "source"
    )

    is_sampled = (col("size") > 0) & (_pareto_rank() <= col("cut"))
    copies = col("certain") + when(is_sampled, 1).otherwise(0)
    return sampling_plan.onto(sized_docs, spread_by="draw").select(
        "row", "size", "source_size", "target", copies.cast("int").alias("copies")
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, config: MixConfig = MixConfig()
) -> DataFrame:
    """Replicate each row by its count from :func:`allocate_copies`, preserving all columns."""
    return allocate_copies(docs, weights, config).select(
        inline(array_repeat("row", "copies"))
    )


def _uniform_draw(seed: int) -> Column:
    row_hash = xxhash64(lit(seed), col("doc_id").cast("long"), text_or_empty())
    return (shiftrightunsigned(row_hash, 12) + 0.5) / 2**52


def _quotas(doc_stats: DataFrame, weights: DataFrame, config: MixConfig) -> DataFrame:
    """Compute each source's ``target``, guaranteed copies (``certain``) and ``remainder`` in words."""
    source_totals = doc_stats.groupBy("source").agg(
        F.sum("size").alias("source_size"),
        expr("double(sum(cast(priority * size AS decimal(38, 12)))) AS priority_words"),
    )
    sources = materialise(
        null_safe_join(
            source_totals, weights.select("source", "weight"), ["source"], "left"
        )
        .withColumn("weight", expr("greatest(double(weight), 0)"))
        .withColumn("supply", col("source_size") * config.max_copies)
    )
    words_per_weight = _solve_words_per_weight(sources, config.scale)
    return (
        sources.withColumn("target", least(col("weight") * words_per_weight, "supply"))
        .withColumn(
            "certain", expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("remainder", expr("target - certain * source_size"))
        .drop("weight", "supply")
    )


def _solve_words_per_weight(sources: DataFrame, scale: float) -> float:
    """Find the words per unit weight by water-filling, so uncapped sources cover any shortfall."""
    words_per_weight, n_capped = 0.0, None
    while True:
        is_capped = col("supply") < col("weight") * words_per_weight
        totals = sources.agg(
            F.sum("source_size").alias("words"),
            count_if(is_capped).alias("used_up"),
            F.sum(when(is_capped, col("supply")).otherwise(0)).alias("supplied"),
            F.sum(when(~is_capped, col("weight"))).alias("open_weight"),
        ).first()
        if totals.used_up == n_capped or not totals.open_weight:
            return words_per_weight
        n_capped = totals.used_up
        words_per_weight = max(
            words_per_weight,
            (scale * totals.words - totals.supplied) / totals.open_weight,
        )


def _pareto_rank() -> Column:
    """Rank by random odds over inclusion odds (0 if inclusion is certain), with ties broken by draw."""
    inclusion_prob = expr("try_divide(remainder * priority, priority_words)")
    exclusion_odds = when(
        inclusion_prob > 0, greatest(1 / inclusion_prob - 1, lit(0.0))
    )
    rank = expr("draw / (1 - draw)") * exclusion_odds.otherwise(float("inf"))
    return struct(rank.alias("odds"), "draw")


def _compute_rank_cutoffs(doc_stats: DataFrame) -> DataFrame:
    """Find each source's cutoff rank, where the cumulative word count is closest to the remainder."""
    words_by_rank = (
        doc_stats.filter("size > 0 AND remainder > 0")
        .groupBy("source", "remainder", _pareto_rank().alias("rank"))
        .agg(F.sum("size").alias("words"))
    )
    ranked = with_position(
        words_by_rank, ["rank.odds", "rank.draw"], within=["source"], weight="words"
    )
    sampled = ranked.filter("running_weight - words / 2 <= remainder")
    return sampled.groupBy("source").agg(F.max("rank").alias("cut"))
