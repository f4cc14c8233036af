"""End-to-end CLI tests, from loading CSV exports to publishing the report."""

import pyarrow.csv
import pyarrow.parquet as pq
import pytest

from rxfield import catalog, cli
from rxfield.etl.queries import rx_corrections_upsert
from rxfield.reporting.report import CHART_COLUMNS
from rxfield.schemas import EXPORTS
from tests.support import assert_same_table, reference_table, reference_rows

ANALYSES = {
    "segmentation": "hcp_segmentation",
    "call_gap": "call_plan_gap",
    "incentive": "incentive_compensation",
    "channel_lift": "channel_lift",
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda: spark)


def test_list_prints_all_query_names(capsys):
    cli.main(["list"])
    assert set(catalog.get_all_queries()) <= set(capsys.readouterr().out.split())


def test_loads_csv_exports_and_publishes_report(spark, typical, odd, tmp_path):
    for export in EXPORTS:
        table = pq.read_table(f"{typical}/{export.source}.parquet").sort_by("line_no")
        pyarrow.csv.write_csv(
            table.drop_columns("line_no"), tmp_path / f"{export.source}.csv"
        )
    tables_dir = f"{tmp_path}/tables"
    report_dir = f"{tmp_path}/report"
    cli.main(["run", "analysis_report", odd, "--target", report_dir])

    cli.main(["load", str(tmp_path), tables_dir, "--cluster"])
    cli.main(["run", "analysis_report", tables_dir, "--target", report_dir])

    for section, query in ANALYSES.items():
        expected = reference_table(query, typical)
        assert_same_table(
            spark.read.parquet(f"{report_dir}/results/{section}"), expected
        )
        chart_df = spark.read.parquet(f"{report_dir}/charts/{section}")
        assert_same_table(chart_df, expected.select(CHART_COLUMNS[section]))


def test_corrections_are_printed_and_visible_to_later_queries(
    spark, odd, tmp_path, capsys
):
    cli.main(
        ["run", "rx_corrections_upsert", odd, "--target", str(tmp_path), "--rows", "1"]
    )
    assert "origin" in capsys.readouterr().out

    cli.main(["run", "clean_rx", str(tmp_path), "--output", f"{tmp_path}/result"])

    expected = reference_table("rx_corrections_upsert", odd)
    assert_same_table(
        spark.read.parquet(f"{tmp_path}/result"), expected.drop_columns("origin")
    )
    assert_same_table(rx_corrections_upsert(spark, odd, str(tmp_path)), expected)


def test_sql_joins_clean_tables_on_month_string(spark, typical, tmp_path):
    statement = """
        SELECT count(DISTINCT calls.hcp_id, month, channel) FROM calls
        JOIN rx ON rx.hcp_id = calls.hcp_id AND month = strftime('%Y-%m-01', call_date)
    """
    cli.main(
        ["sql", typical, statement, "--output", f"{tmp_path}/count", "--format", "csv"]
    )

    call_months, rx_months = (
        reference_table(name, typical)
        for name in ("called_months", "monthly_trx_change")
    )
    expected = call_months.join(
        rx_months, ["hcp_id", "month"], join_type="inner"
    ).num_rows
    assert spark.read.csv(f"{tmp_path}/count", header=True).first()[0] == str(expected)


def test_year_option_selects_reporting_year(spark, odd, tmp_path):
    cli.main(
        [
            "run",
            "dense_hcp_month_panel",
            odd,
            "--year",
            "2024",
            "--output",
            f"{tmp_path}/p",
        ]
    )

    hcp_ids = {hcp.hcp_id for hcp in reference_rows("clean_hcps", odd)}
    volumes = reference_rows("hcp_month_volumes", odd)
    expected = [
        row for row in volumes if row.month.year == 2024 and row.hcp_id in hcp_ids
    ]
    with_rx_df = spark.read.parquet(f"{tmp_path}/p").filter("has_rx")
    assert expected and sorted(row[:4] for row in with_rx_df.collect()) == sorted(
        expected
    )


@pytest.mark.parametrize(
    ("extra", "message"),
    [
        ([], "holds neither"),
        (["--target", "unused"], "keeps no tables"),
        (["--year", "2024"], "covers all dates"),
    ],
)
def test_invalid_arguments_exit_with_clear_message(tmp_path, extra, message):
    with pytest.raises(SystemExit, match=message):
        cli.main(["run", "channel_lift", str(tmp_path), *extra])
