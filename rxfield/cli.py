"""The command line: load the exports, list or run the queries, or run SQL on the clean tables."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame

from rxfield import catalog
from rxfield.etl.load import CleanTables, full_load, load_summary
from rxfield.plans.calendar import PLAN_YEAR
from rxfield.reporting.views import create_views
from rxfield.session import build_session
from rxfield.sources.csv_files import MalformedCsvError, write_csv
from rxfield.sources.deliveries import DeliveryError


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (default: ``sys.argv``) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rxfield").setLevel(logging.INFO)
    try:
        options.command(options)
    except (DeliveryError, MalformedCsvError) as error:
        raise SystemExit(f"rxfield: {error}") from error


def _list_queries(_: argparse.Namespace) -> None:
    for area in catalog.AREAS:
        print(area)
        for name, query in catalog.get_area_queries(area).items():
            print(f"  {name:<30}{inspect.getdoc(query).splitlines()[0]}")


def _load(options: argparse.Namespace) -> None:
    dirs = options.export_dir, options.table_dir
    tables = full_load(build_session(), *dirs, options.cluster, options.lenient_dates)
    load_summary(tables).show()


def _run_query(options: argparse.Namespace) -> None:
    query = catalog.get_all_queries()[options.name]
    query_params = inspect.signature(query).parameters
    if options.target and "target_dir" not in query_params:
        raise SystemExit(
            f"rxfield: {options.name} keeps no tables; use --output instead"
        )
    if options.year and "year" not in query_params:
        raise SystemExit(
            f"rxfield: {options.name} covers all dates and takes no --year"
        )
    optional_args = {"target_dir": options.target, "year": options.year}
    query_kwargs = {name: value for name, value in optional_args.items() if value}
    _output_result(query(build_session(), options.data_dir, **query_kwargs), options)


def _run_sql(options: argparse.Namespace) -> None:
    spark = build_session()
    create_views(CleanTables(spark, options.data_dir))
    _output_result(spark.sql(options.statement), options)


def _output_result(result: DataFrame, options: argparse.Namespace) -> None:
    if not options.output:
        result.show(options.rows, truncate=40)
    elif options.format == "csv":
        write_csv(result, options.output, mode="errorifexists")
    else:
        result.write.parquet(options.output, mode="errorifexists")


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument(
        "--output", help="a new folder for the result; without it, rows are shown"
    )
    common.add_argument("--format", choices=["parquet", "csv"], default="parquet")
    common.add_argument("--rows", type=int, default=40, help="how many rows to show")
    data_help = "a folder of CRM deliveries, or of loaded tables"

    parser = argparse.ArgumentParser(prog="rxfield", description=__doc__)
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )

    load = commands.add_parser(
        "load", help="clean the four exports and replace the four tables"
    )
    load.add_argument("export_dir")
    load.add_argument("table_dir")
    load.add_argument(
        "--cluster", action="store_true", help="load slower to analyse faster"
    )
    load.add_argument(
        "--lenient-dates", action="store_true", help="also read dates like 1/5/2025"
    )
    load.set_defaults(command=_load)

    run = commands.add_parser("run", parents=[common], help="run a query by name")
    run.add_argument("name", choices=catalog.get_all_queries(), metavar="NAME")
    run.add_argument("data_dir", help=data_help)
    run.add_argument(
        "--target", help="the folder in which the job keeps its tables or model"
    )
    run.add_argument(
        "--year", type=int, help=f"the year of a dated report (default: {PLAN_YEAR})"
    )
    run.set_defaults(command=_run_query)

    sql = commands.add_parser(
        "sql", parents=[common], help="query reps, hcps, calls and rx"
    )
    sql.add_argument("data_dir", help=data_help)
    sql.add_argument("statement")
    sql.set_defaults(command=_run_sql)
    return parser
