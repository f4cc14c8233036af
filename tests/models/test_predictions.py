"""Tests that the predictive models outperform baselines on held-out data without target leakage."""

from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, expr

from rxfield.etl.cleaning import deduplicate_by_id
from rxfield.etl.load import CleanTables
from rxfield.models import forecast, lapse, potential, queries
from rxfield.models.linear import Model, feature_vector
from rxfield.plans.calendar import months_in_year
from rxfield.schemas import HCPS
from rxfield.sources.deliveries import Deliveries
from tests.support import (
    assert_same_table,
    reference_pandas_df,
    settings,
    sorted_rows,
    to_pandas,
    write_deliveries,
)


def trx_in_months(data_dir: str, months: range | list[int]) -> pd.Series:
    """Return total TRx in the given months of 2025 for each prescriber in the clean HCP table."""
    volumes_pdf = reference_pandas_df("hcp_month_volumes", data_dir)
    filtered_pdf = volumes_pdf[
        volumes_pdf.month.isin([date(2025, month, 1) for month in months])
    ]
    hcp_ids = reference_pandas_df("clean_hcps", data_dir).hcp_id.sort_values()
    return filtered_pdf.groupby("hcp_id").trx.sum().reindex(hcp_ids, fill_value=0)


def index_by_hcp(df) -> pd.DataFrame:
    return to_pandas(df).set_index("hcp_id").sort_index()


def area_under_roc(scores: pd.Series, is_positive: pd.Series) -> float:
    n_pos = is_positive.sum()
    n_neg = (~is_positive).sum()
    return (scores.rank()[is_positive].sum() - n_pos * (n_pos + 1) / 2) / (
        n_pos * n_neg
    )


@pytest.mark.parametrize(
    "name", ["potential_score_model", "trx_forecast", "lapse_risk_model"]
)
def test_predictions_are_identical_across_partition_counts(
    spark, typical, as_if_large, name
):
    query = getattr(queries, name)
    expected = sorted_rows(query(spark, typical))
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert sorted_rows(query(spark, typical)) == expected


@pytest.mark.parametrize(
    ("name", "score", "prediction"),
    [
        ("potential_score_model", 40.0, 40),
        ("potential_score_model", None, None),
        ("trx_forecast", None, 7),
        ("lapse_risk_model", None, 0),
    ],
)
def test_predicts_constant_target_exactly(spark, tmp_path, name, score, prediction):
    input_dir = write_deliveries(
        tmp_path,
        hcps_export=[(1, 1, None, None, score, None)],
        rx_export=[
            (m, m, 1, "Alpha", f"2025-{m:02}-01", 7.0, 1.0) for m in range(1, 13)
        ],
    )
    assert getattr(queries, name)(spark, input_dir).first()[-1] == prediction


def test_feature_vector_metadata_has_correct_size(spark):
    (field,) = spark.range(1).select(feature_vector(["id", "log1p(id)"])).schema
    assert field.metadata["ml_attr"]["num_attrs"] == 2


class TestPotential:
    def test_specialty_encoding_has_no_collisions(self, spark, tmp_path):
        hcps = [
            (n, n, f"specialty {n % 99}", None, 1.0 + n % 99, None)
            for n in range(4_950)
        ]
        input_dir = write_deliveries(tmp_path, hcps_export=hcps)
        scored_pdf = index_by_hcp(queries.potential_score_model(spark, input_dir))
        assert list(scored_pdf.predicted_score) == pytest.approx(
            list(1 + scored_pdf.index % 99), abs=0.5
        )

    def test_every_prescriber_has_score_in_range(self, spark, data_dir):
        scored_pdf = index_by_hcp(queries.potential_score_model(spark, data_dir))
        source_pdf = (
            reference_pandas_df("first_hcp_lines", data_dir)
            .set_index("hcp_id")
            .sort_index()
        )
        split = np.where(source_pdf.index % 5 == 0, "test", "train")
        assert list(scored_pdf.index) == list(source_pdf.index)
        assert list(scored_pdf.data_split) == list(
            np.where(source_pdf.potential_score.isna(), "missing", split)
        )
        assert scored_pdf.predicted_score.between(1, 99).all()

    def test_outperforms_linear_fit_on_log_volume(self, spark, typical):
        scored_pdf = index_by_hcp(queries.potential_score_model(spark, typical))
        source_scores = (
            reference_pandas_df("first_hcp_lines", typical)
            .set_index("hcp_id")
            .potential_score
        )
        scored_pdf = scored_pdf.assign(
            score=np.trunc(source_scores),
            x=np.log1p(scored_pdf.total_trx.clip(lower=0)),
        )
        train_pdf, test_pdf = (
            scored_pdf[scored_pdf.data_split == split] for split in ("train", "test")
        )
        baseline = np.polyval(np.polyfit(train_pdf.x, train_pdf.score, 1), test_pdf.x)
        assert np.mean((test_pdf.predicted_score - test_pdf.score) ** 2) < np.mean(
            (baseline - test_pdf.score) ** 2
        )

    def test_saved_model_has_no_leakage_from_held_out_scores(
        self, spark, typical, tmp_path
    ):
        queries.potential_score_model(spark, typical, str(tmp_path))
        tables = CleanTables(spark, typical)
        altered_hcps_df = deduplicate_by_id(
            Deliveries(spark, typical).read(HCPS.source), HCPS
        ).withColumn("potential_score", expr("if(hcp_id % 5 = 0, 3, potential_score)"))
        features_df = potential.build_hcp_features(
            altered_hcps_df, tables.calls, tables.rx
        )
        saved_model = potential.PotentialModel.load(
            spark, f"{tmp_path}/potential_model"
        )
        retrained_model = potential.train(features_df)
        assert_same_table(
            *(
                potential.predict(model, features_df)
                for model in (saved_model, retrained_model)
            )
        )


class TestForecast:
    def test_training_includes_first_months_of_year(self, spark):
        trx_expr = "array(id, id, id, id, id, id, id, 0, 0, 0, 0, 0) AS trx"
        history_df = spark.range(50).selectExpr(
            "id hcp_id", trx_expr, "array_repeat(0, 12) all_calls"
        )
        assert forecast.train(history_df) is not None

    def test_every_prescriber_has_forecast_and_actuals(self, spark, data_dir):
        result_pdf = index_by_hcp(queries.trx_forecast(spark, data_dir))
        assert (
            result_pdf.previous_trx.to_dict() == trx_in_months(data_dir, [11]).to_dict()
        )
        assert (
            result_pdf.actual_trx.to_dict() == trx_in_months(data_dir, [12]).to_dict()
        )
        assert result_pdf.forecast_trx.between(0, np.inf, inclusive="left").all()

    def test_outperforms_previous_month_baseline(self, spark, typical):
        result_pdf = index_by_hcp(queries.trx_forecast(spark, typical))
        errors = (
            result_pdf[["forecast_trx", "previous_trx"]]
            .sub(result_pdf.actual_trx, axis=0)
            .abs()
            .sum()
        )
        assert errors.forecast_trx < errors.previous_trx

    def test_saved_model_has_no_leakage_from_forecast_month(
        self, spark, typical, tmp_path
    ):
        expected_df = queries.trx_forecast(spark, typical, str(tmp_path)).drop(
            "actual_trx"
        )
        tables = CleanTables(spark, typical)
        december = date(2025, 12, 1)
        calls_df = tables.calls.where(col("call_date") < december)
        rx_df = tables.rx.where(col("month") < december)
        history_df = forecast.build_volume_history(
            tables.hcps, calls_df, rx_df, months_in_year(2025)
        )
        saved_model = Model.load(f"{tmp_path}/forecast_model")
        for model in (saved_model, forecast.train(history_df)):
            assert_same_table(
                forecast.predict(model, history_df).drop("actual_trx"), expected_df
            )


class TestLapse:
    def test_every_active_prescriber_has_risk_and_outcome(self, spark, data_dir):
        result_pdf = index_by_hcp(queries.lapse_risk_model(spark, data_dir))
        q4_trx = trx_in_months(data_dir, range(10, 13))[
            trx_in_months(data_dir, range(7, 10)) > 0
        ]
        assert result_pdf.lapsed.to_dict() == (q4_trx <= 0).to_dict()
        assert list(result_pdf.is_test) == list(result_pdf.index % 5 == 0)
        assert result_pdf.lapse_risk.between(0, 1).all()

    def test_outperforms_base_rate(self, spark, typical):
        result_pdf = index_by_hcp(queries.lapse_risk_model(spark, typical))
        test_pdf = result_pdf[result_pdf.is_test]
        base_rate = result_pdf[~result_pdf.is_test].lapsed.mean()
        assert np.linalg.norm(test_pdf.lapse_risk - test_pdf.lapsed) < np.linalg.norm(
            base_rate - test_pdf.lapsed
        )
        assert area_under_roc(test_pdf.lapse_risk, test_pdf.lapsed) > 0.7

    def test_saved_model_has_no_leakage_from_held_out_outcomes(
        self, spark, typical, tmp_path
    ):
        expected_df = queries.lapse_risk_model(spark, typical, str(tmp_path)).drop(
            "lapsed"
        )
        tables = CleanTables(spark, typical)
        calls_df = tables.calls.where("call_date < '2025-10-01'")
        rx_df = tables.rx.where("month < '2025-10-01' OR hcp_id % 5 <> 0")
        active_df = lapse.active_hcps(tables.hcps, calls_df, rx_df, 2025, quarter=4)
        saved_model = Model.load(f"{tmp_path}/lapse_model")
        for model in (saved_model, lapse.train(active_df)):
            assert_same_table(
                lapse.predict(model, active_df).drop("lapsed"), expected_df
            )

    def test_generalises_to_later_quarter(self, spark, typical):
        tables = CleanTables(spark, typical)
        q3_df, q4_df = (
            lapse.active_hcps(tables.hcps, tables.calls, tables.rx, 2025, quarter)
            for quarter in (3, 4)
        )
        result_pdf = index_by_hcp(lapse.predict(lapse.train(q3_df), q4_df))
        assert area_under_roc(result_pdf.lapse_risk, result_pdf.lapsed) > 0.7
        assert result_pdf.lapse_risk.mean() == pytest.approx(
            result_pdf.lapsed.mean(), abs=0.05
        )
