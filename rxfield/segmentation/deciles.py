"""Potential and volume deciles.

Decile 1 is the highest. Deciles are as equal in size as possible, and ties are broken by ascending
``hcp_id``, so prescribers with equal values may fall on either side of a decile boundary.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, percentile_approx

from rxfield.concurrency import run_concurrently
from rxfield.measures import with_total_trx
from rxfield.operators.medians import SKETCH_ACCURACY
from rxfield.operators.ordering import with_ntile
from rxfield.sources.scratch import materialise

NUM_DECILES = 10


def with_decile(
    hcps: DataFrame, output_column: str, by: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add a decile column ranked by ``by`` descending, nationally or per ``partition_by`` group."""
    return with_ntile(
        hcps, output_column, NUM_DECILES, [desc(by), "hcp_id"], partition_by
    )


def compute_potential_deciles(hcps: DataFrame) -> DataFrame:
    """Return each prescriber's assigned rep and potential ``decile``."""
    scores_df = hcps.select("hcp_id", "assigned_rep_id", "potential_score")
    return with_decile(scores_df, "decile", by="potential_score").drop(
        "potential_score"
    )


def with_segments(
    hcps: DataFrame, rx: DataFrame, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Add ``total_trx``, ``potential_decile`` and ``actual_decile`` to prescribers.

    Ranking by potential does not depend on prescriptions, so it runs while they are aggregated.
    """

    def rank_by_potential() -> DataFrame:
        return with_decile(hcps, "potential_decile", "potential_score", partition_by)

    def rank_by_volume() -> DataFrame:
        totals_df = with_total_trx(hcps.select("hcp_id", *partition_by), rx)
        return with_decile(totals_df, "actual_decile", "total_trx", partition_by).drop(
            *partition_by
        )

    potential_df, volume_df = run_concurrently(
        hcps.sparkSession, [rank_by_potential, rank_by_volume]
    )
    return potential_df.join(volume_df, "hcp_id").select(
        *hcps.columns, "total_trx", "potential_decile", "actual_decile"
    )


def segment_hcps(hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Assign national potential and volume deciles to every prescriber."""
    return with_segments(
        hcps.select("hcp_id", "specialty", "region", "potential_score"), rx
    )


def segment_within_regions(hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Assign potential and volume deciles to every prescriber within their region."""
    return with_segments(
        hcps.select("hcp_id", "region", "potential_score"), rx, ["region"]
    )


def approximate_volume_deciles(hcps: DataFrame, rx: DataFrame) -> DataFrame:
    """Assign volume deciles from approximate percentiles, avoiding a sort. Ties share a decile."""
    totals_df = materialise(with_total_trx(hcps.select("hcp_id"), rx))
    quantiles = [i / NUM_DECILES for i in range(1, NUM_DECILES)]
    boundaries = totals_df.agg(
        percentile_approx("total_trx", quantiles, SKETCH_ACCURACY)
    ).scalar()
    return totals_df.withColumn("cuts", boundaries).selectExpr(
        "hcp_id",
        "total_trx",
        "1 + size(filter(cuts, cut -> cut > total_trx)) AS actual_decile",
    )
