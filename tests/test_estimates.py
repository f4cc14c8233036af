"""Test the documented error bounds of approximate queries against brute-force results."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql.functions import col, expr

from rxfield.coverage.activity import approximate_reach
from rxfield.coverage.queries import approx_hcp_reach
from rxfield.etl.queries import approx_quota_median_fill
from rxfield.products.queries import approx_trx_percentiles
from rxfield.quality.queries import approx_dominant_ids
from rxfield.segmentation.queries import approx_actual_deciles
from tests.support import reference_rows


def count_below_and_above(sorted_values: list[int], value: int) -> tuple[int, int]:
    return bisect_left(sorted_values, value), len(sorted_values) - bisect_right(
        sorted_values, value
    )


def test_missing_quotas_are_imputed_with_approximate_median(spark, data_dir):
    raw_quotas = {
        row.rep_id: row.quarterly_quota
        for row in reference_rows("first_rep_lines", data_dir)
    }
    known_quotas = {
        rep: int(quota) for rep, quota in raw_quotas.items() if quota is not None
    }

    rows = approx_quota_median_fill(spark, data_dir).collect()

    assert len(rows) == len(raw_quotas)
    assert {
        row.rep_id: row.quarterly_quota for row in rows if not row.was_filled
    } == known_quotas
    imputed_quotas = {row.quarterly_quota for row in rows if row.was_filled}
    assert len(imputed_quotas) == (len(known_quotas) < len(raw_quotas))
    for value in imputed_quotas:
        assert (
            max(count_below_and_above(sorted(known_quotas.values()), value))
            <= 0.501 * len(known_quotas) + 1
        )


def test_volume_deciles_preserve_ties_and_approximate_exact_boundaries(spark, data_dir):
    trx_by_hcp = {
        row.hcp_id: row.total_trx
        for row in reference_rows("hcp_segmentation", data_dir)
    }
    sorted_totals = sorted(trx_by_hcp.values())
    hcp_count = len(trx_by_hcp)

    rows = approx_actual_deciles(spark, data_dir).collect()

    assert sorted((row.hcp_id, row.total_trx) for row in rows) == sorted(
        trx_by_hcp.items()
    )
    trx_deciles = sorted(
        {(row.total_trx, row.actual_decile) for row in rows}, reverse=True
    )
    assert len(trx_deciles) == len(set(sorted_totals))
    assert [decile for _, decile in trx_deciles] == sorted(
        decile for _, decile in trx_deciles
    )
    for total, decile in trx_deciles:
        below, above = count_below_and_above(sorted_totals, total)
        assert 1 <= decile <= 10
        assert above <= (decile / 10 + 0.001) * hcp_count + 1
        assert hcp_count - below >= ((decile - 1) / 10 - 0.001) * hcp_count - 1


def test_reach_is_within_tolerance_at_every_grouping_level(spark, data_dir):
    hcp_ids_by_group = defaultdict(list)
    for call in reference_rows("clean_calls", data_dir):
        month = call.call_date.replace(day=1)
        hcp_ids_by_group["month_channel", month, call.channel].append(call.hcp_id)
        hcp_ids_by_group["month", month, None].append(call.hcp_id)
        hcp_ids_by_group["channel", None, call.channel].append(call.hcp_id)
        hcp_ids_by_group["all", None, None].append(call.hcp_id)

    rows = approx_hcp_reach(spark, data_dir).collect()

    assert Counter(row[:3] for row in rows) == Counter(hcp_ids_by_group.keys())
    for row in rows:
        hcp_ids = hcp_ids_by_group[row[:3]]
        assert row.call_count == len(hcp_ids)
        assert abs(row.hcps_reached - len(set(hcp_ids))) <= max(
            2, 0.03 * len(set(hcp_ids))
        )


def test_reach_is_within_tolerance_at_high_cardinality(spark):
    calls_df = spark.range(600_000).select(
        (col("id") % 200_000).alias("hcp_id"),
        expr("DATE '2025-03-04' AS call_date"),
        expr("if(id < 100000, 'email', 'virtual') AS channel"),
    )
    rows = approximate_reach(calls_df).filter("month IS NULL").collect()
    exact_reach = {"email": 100_000, "virtual": 200_000, None: 200_000}
    assert all(
        abs(row.hcps_reached / exact_reach[row.channel] - 1) < 0.03 for row in rows
    )


def test_percentiles_are_observed_values_within_rank_tolerance(spark, data_dir):
    volumes = defaultdict(Counter)
    for row in reference_rows("clean_rx", data_dir):
        volumes[row.product, row.month.replace(day=1)][row.hcp_id] += row.trx

    rows = approx_trx_percentiles(spark, data_dir).collect()

    assert Counter(row[:2] for row in rows) == Counter(volumes.keys())
    for row in rows:
        sorted_volumes = sorted(volumes[row[:2]].values())
        assert row.hcp_count == len(sorted_volumes)
        for quantile, estimate in {
            0.5: row.p50_trx,
            0.9: row.p90_trx,
            0.99: row.p99_trx,
        }.items():
            below, above = count_below_and_above(sorted_volumes, estimate)
            assert estimate in sorted_volumes
            assert below <= (quantile + 0.002) * len(sorted_volumes) + 1
            assert above <= (1.002 - quantile) * len(sorted_volumes) + 1


def test_dominant_ids_are_exactly_those_meeting_frequency_threshold(spark, data_dir):
    expected = []
    for name in ("rx.hcp_id", "calls.hcp_id", "calls.rep_id"):
        table, column = name.split(".")
        ids = pq.read_table(f"{data_dir}/{table}_export.parquet")[column].to_pylist()
        counts = Counter(ids).items()
        expected += [
            (name, value, n, len(ids)) for value, n in counts if n >= 0.015 * len(ids)
        ]

    assert sorted(approx_dominant_ids(spark, data_dir).collect()) == sorted(expected)
