"""Tests that the mix model and recommendations recover known effects from synthetic data."""

from datetime import date

import numpy as np
import pytest

from rxfield.models import channel_mix, queries
from rxfield.models.channel_mix import ResponseCurve, decompose_volume
from rxfield.models.next_best_channel import recommend_channels
from rxfield.schemas import CALLS, CHANNELS, HCPS, RX
from tests.support import assert_same_table, reference_pandas_df, create_df, to_pandas

# Per channel: (relative value of a repeat call, monthly carry-over rate).
CURVE_PARAMS = {"in-person": (0.4, 0.6), "virtual": (0.8, 0.2), "email": (0.0, 0.0)}


def make_synthetic_market(
    spark, lifts: dict[str, dict[str, float]], hcps_per_specialty: int = 700
):
    """Return tables with the given lifts per specialty, and the incremental TRx per channel.

    High-volume prescribers get more calls and the market grows, which confounds naive comparisons.
    """
    rng = np.random.default_rng(3)
    hcps = []
    calls = []
    rx = []
    incremental_trx = dict.fromkeys(CHANNELS, 0.0)
    for hcp_id, specialty in enumerate(list(lifts) * hcps_per_specialty):
        baseline = rng.uniform(200, 2_000)
        hcps.append((hcp_id, specialty, "North", 50, 1))
        adstock = dict.fromkeys(CHANNELS, 0.0)
        for month in range(1, 13):
            volume = baseline * (1 + 0.01 * month + rng.normal(0, 0.01))
            for channel, (repeat_value, carry_over) in CURVE_PARAMS.items():
                call_count = rng.poisson(baseline / 3_000)
                calls += [(0, 1, hcp_id, date(2025, month, 5), channel)] * call_count
                effective_calls = sum(repeat_value**n for n in range(call_count))
                adstock[channel] = carry_over * adstock[channel] + effective_calls
                effect = baseline * lifts[specialty].get(channel, 0) * adstock[channel]
                incremental_trx[channel] += effect
                volume += effect
            rx.append((0, hcp_id, "Alpha", date(2025, month, 1), round(volume), 0))
    tables = zip((hcps, calls, rx), (HCPS, CALLS, RX), strict=True)
    return [
        create_df(spark, rows, export.clean_schema) for rows, export in tables
    ], incremental_trx


def test_mix_model_recovers_curves_and_contributions(spark):
    tables, incremental_trx = make_synthetic_market(
        spark, {"Oncology": {"in-person": 0.1, "virtual": 0.05}}
    )

    components = {row.component: row for row in decompose_volume(*tables).collect()}

    for channel in ("in-person", "virtual"):
        assert (
            components[channel].repeat_value,
            components[channel].carry_over,
        ) == CURVE_PARAMS[channel]
        assert components[channel].contribution_trx == pytest.approx(
            incremental_trx[channel], rel=0.05
        )
    assert 0 <= components["email"].contribution_trx < 0.02 * incremental_trx["virtual"]


def test_contributions_sum_to_total_volume(spark, data_dir):
    components_pdf = to_pandas(queries.channel_mix_model(spark, data_dir))
    assert list(components_pdf.component) == [*CHANNELS, "baseline", "not_modelled"]
    total_trx = reference_pandas_df("clean_rx", data_dir).trx.sum()
    assert components_pdf.contribution_trx.sum() == pytest.approx(total_trx)
    assert (components_pdf.contribution_trx[: len(CHANNELS)] >= 0).all()


def test_flags_curve_at_grid_edge():
    assert ResponseCurve("email", 0.1, 0.2, 0.9).is_at_grid_edge
    assert not ResponseCurve("email", 0.1, 0.8, 0.8).is_at_grid_edge


def test_recommendations_reuse_saved_mix_model(spark, odd, tmp_path, monkeypatch):
    expected_df = queries.next_best_channel(spark, odd)
    queries.channel_mix_model(spark, odd, str(tmp_path))
    monkeypatch.delattr(channel_mix, "fit")
    assert_same_table(queries.next_best_channel(spark, odd, str(tmp_path)), expected_df)


def test_recommends_effective_channel_for_each_specialty(spark):
    lifts = {"Oncology": {"in-person": 0.1}, "Neurology": {"virtual": 0.1}}
    tables, _ = make_synthetic_market(spark, lifts)

    recommendations_df = (
        recommend_channels(*tables)
        .select("specialty", "recommended_channel")
        .distinct()
    )

    assert sorted(recommendations_df.collect()) == [
        ("Neurology", "virtual"),
        ("Oncology", "in-person"),
    ]


def test_recommends_highest_uplift_channel_for_every_prescriber(spark, data_dir):
    recommendations = queries.next_best_channel(spark, data_dir).collect()

    hcp_ids = reference_pandas_df("clean_hcps", data_dir).hcp_id
    assert sorted(row.hcp_id for row in recommendations) == sorted(hcp_ids)
    for row in recommendations:
        uplifts = {
            channel: row[f"{name}_extra_trx"] for channel, name in CHANNELS.items()
        }
        assert row.expected_extra_trx == max(uplifts.values())
        assert (row.expected_extra_trx or None) == uplifts.get(row.recommended_channel)
        assert min(uplifts.values()) >= 0
