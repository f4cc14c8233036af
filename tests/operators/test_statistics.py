"""Test distributed medians, regressions and matrix sums against single-machine results."""

import math
import statistics
from random import Random

import numpy as np
import pytest

from rxfield.operators.least_squares import fit_least_squares
from rxfield.operators.matrix_sums import sum_matrices
from rxfield.operators.medians import exact_median, values_with_group_median
from tests.support import create_df, stages_run

pytestmark = pytest.mark.usefixtures("as_if_large")


def median_of(spark, values: list) -> float | None:
    df = create_df(spark, [(value,) for value in values], "x DOUBLE").repartition(5)
    return spark.range(1).select(exact_median(df, "x")).first()[0]


@pytest.mark.parametrize(
    ("values", "median"),
    [
        ([], None),
        ([None, math.nan], None),
        ([3.0, math.nan, math.nan, None], 3.0),
        ([1.0, 2.0, 9.0, -4.0], 1.5),
        ([0.0] * 20_000 + [100.0] * 20_000, 50.0),
    ],
)
def test_median(spark, values, median):
    assert median_of(spark, values) == median


@pytest.mark.parametrize("count", [100_000, 100_001])
def test_median_is_exact_when_quantile_sketch_is_approximate(spark, count):
    values = np.random.default_rng(count).lognormal(size=count).tolist()
    assert median_of(spark, values) == statistics.median(values)


def test_group_medians(spark):
    rng = Random(1)
    groups = {size: [rng.randrange(6) for _ in range(size)] for size in range(1, 40)}
    df = create_df(
        spark, [(g, x) for g, values in groups.items() for x in values], "g INT, x INT"
    )
    assert set(values_with_group_median(df, ["g"], "x").collect()) == {
        (g, x, len(values), statistics.median(values))
        for g, values in groups.items()
        for x in values
    }


def test_group_medians_shuffle_small_groups_once_and_preaggregate_large_groups(spark):
    df = spark.range(30_000).selectExpr(
        "CASE WHEN id < 10000 THEN id div 10 WHEN id < 20000 THEN -1 END AS g",
        "nullif(id % 10, 0) AS x",
    )

    with stages_run(spark) as stages:
        actual = values_with_group_median(df, ["g"], "x").collect()

    group_sizes = {None: 10_000, -1: 10_000} | dict.fromkeys(range(1_000), 10)
    expected = {
        (g, x or None, size, 4.5) for g, size in group_sizes.items() for x in range(10)
    }
    assert len(actual) == len(expected) and set(actual) == expected
    assert sum(stage.shuffleWriteRecords() for stage in stages) < 12_000


def test_least_squares_returns_null_when_fit_is_not_unique(spark):
    points = [(0.1, 1.0), (0.7, 0.0), (0.3, 5.0), (2.0, 3.0)]
    rows = [
        *(("exact", a, b, 1 + 2 * a - 3 * b) for a, b in points),
        *(("flat target", a, b, 0.1) for a, b in points),
        *(("constant feature", 0.1, b, a) for a, b in points),
        *(("collinear", a, 3 * a + 1, b) for a, b in points),
    ]
    df = create_df(spark, rows, "g STRING, a DOUBLE, b DOUBLE, y DOUBLE")
    assert {
        row.g: row[2:]
        for row in fit_least_squares(df, ["a", "b"], "y", ["g"]).collect()
    } == {
        "exact": pytest.approx((1, 2, -3, 1)),
        "flat target": (*map(pytest.approx, (0.1, 0, 0)), None),
        "constant feature": (None,) * 4,
        "collinear": (None,) * 4,
    }


def test_ridge_penalty_shrinks_slope(spark):
    df = create_df(spark, [(0, -1.0, -1.0), (0, 1.0, 1.0)], "g INT, x DOUBLE, y DOUBLE")
    assert fit_least_squares(
        df, ["x"], "y", ["g"], ridge=6
    ).first().x_coef == pytest.approx(0.25)


@pytest.mark.parametrize("count", [0, 30_000])
def test_matrix_sums_include_all_rows(spark, count):
    def compute_moments(batch):
        return np.array([[batch.num_rows, 0], [0, batch["id"].to_numpy().sum()]])

    total = sum_matrices(spark.range(count), compute_moments, (2, 2))
    assert total.tolist() == [[count, 0], [0, sum(range(count))]]
