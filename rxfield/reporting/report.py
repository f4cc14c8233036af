"""Run and publish the four core analyses."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc, lit

from rxfield.concurrency import run_concurrently
from rxfield.coverage.cadence import call_plan_gap
from rxfield.etl.load import CleanTables
from rxfield.incentives.payouts import incentive_compensation
from rxfield.lift.channels import channel_lift
from rxfield.operators.joins import union_all
from rxfield.operators.ordering import with_position
from rxfield.segmentation.deciles import segment_hcps
from rxfield.sources.tables import write_table

# Columns plotted for each analysis: one scatter plot and three bar charts.
CHART_COLUMNS = {
    "segmentation": ("hcp_id", "potential_score", "total_trx", "potential_decile"),
    "call_gap": ("decile", "pct_under_served"),
    "incentive": ("rep_id", "rep_name", "payout_inr"),
    "channel_lift": ("channel", "avg_trx_change_after_call"),
}


def core_analyses(
    tables: Mapping[str, DataFrame],
) -> dict[str, Callable[[], DataFrame]]:
    """Return each analysis of the four clean tables as a callable, so they can run concurrently."""
    return {
        "segmentation": partial(segment_hcps, tables["hcps"], tables["rx"]),
        "call_gap": partial(call_plan_gap, tables["hcps"], tables["calls"]),
        "incentive": partial(
            incentive_compensation, tables["reps"], tables["hcps"], tables["rx"]
        ),
        "channel_lift": partial(channel_lift, tables["calls"], tables["rx"]),
    }


def publish_analyses(tables: CleanTables, output_dir: str) -> dict[str, DataFrame]:
    """Overwrite ``results/<name>`` and ``charts/<name>`` for each analysis; return the results."""
    analyses = core_analyses(tables.stored())

    def publish(
        name: str, analysis_fn: Callable[[], DataFrame]
    ) -> tuple[str, DataFrame]:
        result_df = write_table(analysis_fn(), output_dir, f"results/{name}")
        write_table(
            result_df.select(*CHART_COLUMNS[name]), output_dir, f"charts/{name}"
        )
        return name, result_df

    return dict(
        run_concurrently(
            tables.spark, [partial(publish, *item) for item in analyses.items()]
        )
    )


def summarise(results: Mapping[str, DataFrame], top_n: int = 5) -> DataFrame:
    """Build the report summary: the first prescribers by ID, all deciles, top reps and channels."""
    first_hcps_df = results["segmentation"].orderBy("hcp_id").limit(top_n)
    top_reps_df = (
        results["incentive"].orderBy(desc("attainment_pct"), "rep_id").limit(top_n)
    )
    lift_column = "avg_trx_change_after_call"
    sections = {
        "segmentation": first_hcps_df.selectExpr("hcp_id AS id", "total_trx AS metric"),
        "call_gap": results["call_gap"].selectExpr(
            "decile AS id", "pct_under_served AS metric"
        ),
        "incentive": top_reps_df.selectExpr(
            "rep_id AS id", "payout_inr AS metric", "attainment_pct AS merit"
        ),
        "channel_lift": results["channel_lift"].selectExpr(
            "channel AS name", f"{lift_column} AS metric", f"{lift_column} AS merit"
        ),
    }
    summary_df = union_all(
        df.withColumn("section_name", lit(name)) for name, df in sections.items()
    )
    ranked_df = with_position(
        summary_df, [desc("merit"), "id", "name"], ["section_name"]
    )
    return ranked_df.orderBy("section_name", "position").selectExpr(
        "section_name",
        "CAST(position AS INT) AS row_position",
        "coalesce(name, CAST(id AS STRING)) AS label",
        "metric AS metric_value",
    )
