"""Detection of prescription rows that pass cleaning but would inflate totals and payouts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, pmod, xxhash64

from rxfield.functions.dates import month_start
from rxfield.operators.joins import null_safe_join, salt_count, salted_left_join
from rxfield.operators.medians import values_with_group_median
from rxfield.sources.files import input_bytes
from rxfield.sources.scratch import materialise, temporary_steps

# Roughly 700,000 prescription rows in Parquet.
_BYTES_PER_TASK = 2**23


def find_grain_conflicts(rx: DataFrame) -> DataFrame:
    """Find prescriber, product and month combinations recorded under more than one id.

    Most groups have a single row, so map-side aggregation would only waste memory. Rows are
    instead repartitioned first, based on input size, with salting to split large groups.
    """
    parallelism = rx.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, input_bytes(rx) // _BYTES_PER_TASK)
    grain = ["hcp_id", "product", "month"]
    salt = pmod(xxhash64("rx_id"), salt_count(rx))
    return (
        rx.filter("product IS NOT NULL")
        .withColumns({"month": month_start("month"), "salt": salt})
        .repartition(num_partitions, *grain, "trx", "salt")
        .groupBy(*grain, "trx", "salt")
        .count()
        .repartition(num_partitions, *grain)
        .withColumn("row_count", F.sum("count").over(Window.partitionBy(*grain)))
        .filter("row_count > 1")
        .groupBy(*grain, "row_count")
        .agg(
            F.sum(col("trx") * col("count")).alias("total_trx"),
            count_distinct("trx").alias("distinct_trx"),
        )
    )


def find_volume_spikes(
    rx: DataFrame, factor: float = 5, min_history: int = 6
) -> DataFrame:
    """Find rows above ``factor`` times the median positive volume for their prescriber and product.

    Pairs with fewer than ``min_history`` positive rows have no baseline and are skipped.
    """
    columns = ["rx_id", "hcp_id", "product", "month", "trx"]
    keys = ["hcp_id", "product", "trx"]
    is_spike = (col("group_size") >= min_history) & (
        col("trx") > factor * col("median")
    )
    with temporary_steps() as retain:
        positive_rx = materialise(
            rx.filter("product IS NOT NULL AND trx > 0").select(columns)
        )
        spikes = retain(
            values_with_group_median(positive_rx, ["hcp_id", "product"], "trx")
            .filter(is_spike)
            .select(*keys, col("median").alias("usual_trx"))
            .hint("rebalance")
        )
        # The median of positive integers is at least 1, so drop trx <= factor before the shuffle.
        candidates = positive_rx.filter(col("trx") > factor)
        # The salted join needs three shuffles, so pre-filter with a semi join. The materialised
        # spikes have accurate size statistics, so Spark broadcasts them only if they are small.
        flagged = retain(
            null_safe_join(candidates, spikes.select(keys), keys, "left_semi")
        )
    return salted_left_join(flagged, spikes, keys, spread_by="rx_id").select(
        *columns, "usual_trx"
    )
