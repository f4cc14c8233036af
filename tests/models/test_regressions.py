"""Tests that the regressions match least squares on the full design matrix."""

from datetime import date

import numpy as np
import pandas as pd
import pytest

from rxfield.models import queries
from rxfield.models.fixed_effects import fit_channel_effects
from rxfield.schemas import CALLS, CHANNELS, RX
from tests.support import reference_pandas_df, reference_rows, create_df


def fit_dummy_regression(data_dir: str) -> list[tuple]:
    """Fit OLS with prescriber and month dummies.

    Return each channel with its number of called prescriber-months and its coefficient.
    """
    panel_pdf = reference_pandas_df("hcp_month_volumes", data_dir)
    call_keys = {row[:3] for row in reference_rows("called_months", data_dir)}
    hcp_months = list(zip(panel_pdf.hcp_id, panel_pdf.month, strict=True))
    flags = np.array(
        [[(*key, channel) in call_keys for channel in CHANNELS] for key in hcp_months]
    )
    design = np.hstack(
        [flags, pd.get_dummies(panel_pdf.hcp_id), pd.get_dummies(panel_pdf.month)]
    )
    coefficients = np.linalg.lstsq(design.astype(float), panel_pdf.trx.to_numpy(float))[
        0
    ]
    return [
        (channel, flags[:, i].sum(), pytest.approx(coefficients[i], rel=1e-7))
        for i, channel in enumerate(CHANNELS)
    ]


def test_channel_effects_match_dummy_regression(spark, odd):
    assert queries.channel_effect_two_way(spark, odd).collect() == fit_dummy_regression(
        odd
    )


def test_empty_input_returns_null_effects(spark, empty):
    effects = queries.channel_effect_two_way(spark, empty).collect()
    assert effects == [(channel, 0, None) for channel in CHANNELS]


@pytest.mark.parametrize(
    ("virtual", "email"),
    [
        pytest.param(
            [(1, 1), (1, 2), (1, 3)], [(1, 2), (2, 2), (3, 2)], id="whole hcp and month"
        ),
        pytest.param([(2, 3)], [(2, 3)], id="always together"),
    ],
)
def test_collinear_channels_are_null_without_affecting_other_estimates(
    spark, virtual, email
):
    calls_by_channel = {"in-person": [(1, 1)], "virtual": virtual, "email": email}
    calls = [
        (0, 0, h, date(2025, m, 9), channel)
        for channel, hcp_months in calls_by_channel.items()
        for h, m in hcp_months
    ]
    rx = [
        (
            0,
            hcp,
            "Alpha",
            date(2025, month, 1),
            10 * hcp + month**2 + 7 * (hcp == month == 1),
            0,
        )
        for hcp in (1, 2, 3)
        for month in (1, 2, 3)
    ]
    effects_df = fit_channel_effects(
        create_df(spark, calls, CALLS.clean_schema),
        create_df(spark, rx, RX.clean_schema),
    )
    assert [row.effect_trx for row in effects_df.collect()] == [
        pytest.approx(7),
        None,
        None,
    ]


def test_specialty_fits_match_ordinary_least_squares(spark, data_dir):
    expected = {}
    for specialty, hcps_pdf in reference_pandas_df("hcp_activity", data_dir).groupby(
        "specialty"
    ):
        design = hcps_pdf.assign(one=1.0)[
            ["one", "potential_score", *CHANNELS.values()]
        ].to_numpy()
        coefficients, residual_ss, rank, _ = np.linalg.lstsq(design, hcps_pdf.log_trx)
        estimates = [None] * 6
        if len(hcps_pdf) >= 30 and rank == 5:
            r_squared = 1 - residual_ss[0] / (
                len(hcps_pdf) * hcps_pdf.log_trx.var(ddof=0)
            )
            estimates = [
                pytest.approx(value, rel=1e-7) for value in (*coefficients, r_squared)
            ]
        expected[specialty] = (len(hcps_pdf), *estimates)

    fits = queries.channel_response_regression(spark, data_dir).collect()

    assert {row.specialty: row[1:] for row in fits} == expected
