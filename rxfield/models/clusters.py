"""K-means segmentation of prescribers by potential, volume and channel use."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from rxfield.models.features import LOG_CALL_COLUMNS, with_activity
from rxfield.operators.kmeans import fit_centres, nearest_centre
from rxfield.sources.scratch import materialise

_FEATURES = ["potential_score", "log_trx", *LOG_CALL_COLUMNS]
STANDARDISED_FEATURES = [f"{name}_z" for name in _FEATURES]


def cluster_hcps(
    hcps: DataFrame, calls: DataFrame, rx: DataFrame, k: int = 5
) -> DataFrame:
    """Add standardised features and a ``cluster_id``, numbered by ascending potential."""
    activity = with_activity(hcps, calls, rx).select("hcp_id", "total_trx", *_FEATURES)
    scaled_df = _standardise(materialise(activity))
    centres = fit_centres(scaled_df, STANDARDISED_FEATURES, "hcp_id", k)
    return scaled_df.withColumn(
        "cluster_id", nearest_centre(STANDARDISED_FEATURES, centres)
    )


def describe_clusters(clustered_df: DataFrame) -> DataFrame:
    """Return each cluster's size and centre, with its unscaled mean score and volume."""
    return clustered_df.groupBy("cluster_id").agg(
        count("*").alias("hcp_count"),
        avg("potential_score").alias("mean_potential_score"),
        avg("total_trx").alias("mean_total_trx"),
        *(avg(name).alias(name) for name in STANDARDISED_FEATURES),
    )


def _standardise(activity: DataFrame) -> DataFrame:
    """Add a z-score column for each feature. Constant features and nulls become 0."""
    stat_exprs = [
        expr(f"(avg({n}), stddev_pop({n}), min({n}) < max({n}))") for n in _FEATURES
    ]
    z_scores = [
        f"coalesce(({name} - {mean:.12e}) / {stddev:.12e}, 0)" if has_variance else "0D"
        for name, (mean, stddev, has_variance) in zip(
            _FEATURES, activity.agg(*stat_exprs).first(), strict=True
        )
    ]
    return activity.withColumns(
        dict(zip(STANDARDISED_FEATURES, map(expr, z_scores), strict=True))
    )
