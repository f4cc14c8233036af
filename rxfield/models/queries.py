"""Model jobs that run on a directory of raw exports or loaded tables.

Jobs save models to ``target_dir``, which defaults to a new scratch directory on shared storage.
"""

from pyspark.ml.util import MLWritable
from pyspark.sql import DataFrame, SparkSession

from rxfield.etl.cleaning import deduplicate_by_id
from rxfield.etl.load import CleanTables
from rxfield.models import channel_mix, clusters, forecast, lapse, potential
from rxfield.models.fixed_effects import fit_channel_effects
from rxfield.models.next_best_channel import recommend_channels
from rxfield.models.specialty_response import fit_specialty_response
from rxfield.plans.calendar import PLAN_YEAR, months_in_year
from rxfield.schemas import HCPS
from rxfield.sources.deliveries import Deliveries
from rxfield.sources.scratch import new_scratch_path
from rxfield.sources.tables import is_write_complete, write_table


def channel_effect_two_way(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each channel's effect on monthly volume with prescriber and month fixed effects."""
    tables = CleanTables(spark, data_dir)
    return fit_channel_effects(tables.calls, tables.rx)


def channel_response_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress volume on calls by channel for each specialty, controlling for potential."""
    tables = CleanTables(spark, data_dir)
    return fit_specialty_response(tables.hcps, tables.calls, tables.rx)


def hcp_behaviour_clusters(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Build five prescriber clusters by potential, volume and channel use, and save the centres."""
    tables = CleanTables(spark, data_dir)
    clustered_df = clusters.cluster_hcps(tables.hcps, tables.calls, tables.rx)
    centres = clusters.describe_clusters(clustered_df)
    write_table(
        centres, target_dir or new_scratch_path(spark, "models"), "cluster_centres"
    )
    return clustered_df.select("hcp_id", "total_trx", "cluster_id")


def potential_score_model(
    spark: SparkSession, data_dir: str, target_dir: str | None = None
) -> DataFrame:
    """Predict potential scores, as a more accurate alternative to median imputation.

    Requires the raw prescriber export, as loaded tables no longer show which scores were missing.
    """
    tables = CleanTables(spark, data_dir)
    unimputed_hcps = deduplicate_by_id(
        Deliveries(spark, data_dir).read(HCPS.source), HCPS
    )
    features_df = potential.build_hcp_features(unimputed_hcps, tables.calls, tables.rx)
    model = potential.train(features_df)
    if model:
        model.save(_model_path(spark, target_dir, "potential_model"))
    return potential.predict(model, features_df)


def trx_forecast(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    year: int = PLAN_YEAR,
) -> DataFrame:
    """Return each prescriber's forecast and actual volume for the plan year's last month."""
    tables = CleanTables(spark, data_dir, months_in_year(year))
    history = forecast.build_volume_history(
        tables.hcps, tables.calls, tables.rx, months_in_year(year)
    )
    model = forecast.train(history)
    _save_model(spark, model, target_dir, "forecast_model")
    return forecast.predict(model, history)


def lapse_risk_model(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    year: int = PLAN_YEAR,
) -> DataFrame:
    """Predict each active prescriber's risk of lapsing in the plan year's last quarter."""
    tables = CleanTables(spark, data_dir)
    active_df = lapse.active_hcps(tables.hcps, tables.calls, tables.rx, year, quarter=4)
    model = lapse.train(active_df)
    _save_model(spark, model, target_dir, "lapse_model")
    return lapse.predict(model, active_df)


def channel_mix_model(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    year: int = PLAN_YEAR,
) -> DataFrame:
    """Decompose volume into baseline and channel contributions, with carry-over and saturation."""
    tables = CleanTables(spark, data_dir)
    path = _model_path(spark, target_dir, f"mix_model_{year}")
    return channel_mix.decompose_volume(
        tables.hcps, tables.calls, tables.rx, year, save_to=path
    )


def next_best_channel(
    spark: SparkSession,
    data_dir: str,
    target_dir: str | None = None,
    year: int = PLAN_YEAR,
) -> DataFrame:
    """Recommend the channel with the highest expected TRx gain for each prescriber's next call.

    Reuses the year's mix model from ``target_dir`` if ``channel_mix_model`` has saved it there.
    """
    tables = CleanTables(spark, data_dir, months_in_year(year))
    path = _model_path(spark, target_dir, f"mix_model_{year}")
    model = (
        channel_mix.MixModel.load(spark, path)
        if is_write_complete(spark, path)
        else None
    )
    return recommend_channels(tables.hcps, tables.calls, tables.rx, year, model)


def _model_path(spark: SparkSession, target_dir: str | None, name: str) -> str:
    return f"{target_dir or new_scratch_path(spark, 'models')}/{name}"


def _save_model(
    spark: SparkSession, model: MLWritable | None, target_dir: str | None, name: str
) -> None:
    if model is not None:
        model.write().overwrite().save(_model_path(spark, target_dir, name))
