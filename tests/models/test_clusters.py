"""Tests that k-means is deterministic and its cost is close to the best of many full restarts."""

import numpy as np
import pytest

from rxfield.models.queries import hcp_behaviour_clusters
from rxfield.operators.kmeans import fit_centres
from rxfield.schemas import CHANNELS
from tests.support import (
    assert_same_table,
    reference_pandas_df,
    executed_plan,
    settings,
    to_pandas,
    write_deliveries,
)


def distances_to_means(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    means = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return ((points[:, None] - means) ** 2).sum(axis=2)


def best_cost(points: np.ndarray, n_restarts: int = 40) -> float:
    rng, costs = np.random.default_rng(5), []
    for _ in range(n_restarts):
        distances = ((points[:, None] - rng.choice(points, 5)) ** 2).sum(axis=2)
        for _ in range(60):
            distances = distances_to_means(points, distances.argmin(axis=1))
        costs.append(distances.min(axis=1).sum())
    return min(costs)


def test_clusters_converge_to_near_optimal_cost(spark, filled_dir, tmp_path):
    assignments_pdf = to_pandas(
        hcp_behaviour_clusters(spark, filled_dir, str(tmp_path))
    )
    activity_pdf = reference_pandas_df("hcp_activity", filled_dir)
    hcps_pdf = activity_pdf.merge(assignments_pdf, on=["hcp_id", "total_trx"])
    features = hcps_pdf[["potential_score", "log_trx", *CHANNELS.values()]].to_numpy()
    points = (features - features.mean(0)) / features.std(0)
    labels = hcps_pdf.cluster_id.to_numpy()
    distances = distances_to_means(points, labels)

    assert len(assignments_pdf) == len(hcps_pdf) == len(activity_pdf)
    assert set(labels) == set(range(5))
    assert np.mean(distances.argmin(axis=1) == labels) >= 0.97
    assert distances[np.arange(len(points)), labels].sum() <= 1.03 * best_cost(points)
    centres = (
        spark.read.parquet(f"{tmp_path}/cluster_centres")
        .orderBy("cluster_id")
        .collect()
    )
    assert [row.hcp_count for row in centres] == list(np.bincount(labels))


def test_clusters_do_not_depend_on_partitioning(spark, typical):
    expected_df = hcp_behaviour_clusters(spark, typical)
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        assert_same_table(hcp_behaviour_clusters(spark, typical), expected_df)


def test_initialisation_does_not_explode_rows_per_restart(spark, monkeypatch):
    points_df = spark.range(300).selectExpr(
        "nullif(id, 0) AS id", "double(id % 3) AS x"
    )
    plans = []
    original_collect = type(points_df).collect

    def record_and_collect(df):
        plans.append(executed_plan(df))
        return original_collect(df)

    monkeypatch.setattr(type(points_df), "collect", record_and_collect)
    assert fit_centres(points_df, ["x"], "id", clusters=3).tolist() == [[0], [1], [2]]
    assert plans and not any("Generate" in plan for plan in plans)


def test_raises_when_fit_does_not_converge(spark):
    points_df = spark.range(500).selectExpr("id", "sin(id) AS x")
    with pytest.raises(ArithmeticError, match="did not converge"):
        fit_centres(points_df, ["x"], "id", clusters=2, max_steps=1)


def test_identical_prescribers_without_scores_form_one_cluster(spark, tmp_path):
    hcps = [(n, n, None, None, None, None) for n in range(3)]
    assignments_df = hcp_behaviour_clusters(
        spark, write_deliveries(tmp_path, hcps_export=hcps)
    )
    assert sorted(assignments_df.collect()) == [(0, 0, 0), (1, 0, 0), (2, 0, 0)]


def test_empty_input_returns_no_clusters(spark, empty):
    assert hcp_behaviour_clusters(spark, empty).isEmpty()
