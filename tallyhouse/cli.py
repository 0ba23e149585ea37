"""The command line: run a job, load or query a sales warehouse."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from importlib import import_module
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.plans import SUBJECT_AREAS
from tallyhouse.plans.store import reports
from tallyhouse.plans.store.feed import MasterLists
from tallyhouse.plans.store.loader import ingest_folder, load_folder
from tallyhouse.plans.store.sales import StoredSales
from tallyhouse.plans.store.warehouse import Warehouse
from tallyhouse.session import build_session
from tallyhouse.sources.csv_files import write_csv

WAREHOUSE_REPORTS = {
    report.__name__: report
    for report in (
        reports.monthly_sales_summary,
        reports.lowest_month_per_year,
        reports.unsold_products_by_month,
        reports.top_products,
        reports.lapsed_customers,
        reports.latest_month_buyers,
        reports.top_customer_basket,
        reports.never_purchased_pairs,
        reports.latest_invoice_totals,
        reports.sales_by_state,
        reports.weakest_state_gaps,
    )
}


def collect_jobs(*modules: ModuleType) -> dict[str, Callable[..., DataFrame]]:
    """Return the public functions defined in the given modules, keyed by name."""
    return {
        name: job
        for module in modules
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and name[0] != "_"
    }


def find_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs from all subject areas, keyed by name."""
    return collect_jobs(
        *[
            import_module(f"tallyhouse.plans.{subject}.jobs")
            for subject in SUBJECT_AREAS
        ]
    )


def required_parameters(job: Callable[..., DataFrame]) -> list[str]:
    """Return a job's required parameter names, excluding the session and data directory."""
    parameters = list(inspect.signature(job).parameters.values())[2:]
    return [
        parameter.name
        for parameter in parameters
        if parameter.default is parameter.empty
    ]


def main(argv: Sequence[str] | None = None) -> int:
    """Run a CLI command. Return exit code 1 if a load skipped unreadable files."""
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "jobs":
        for name, job in find_jobs().items():
            param_usage = "".join(
                f" --param {param}=..." for param in required_parameters(job)
            )
            print(f"{name:30} {inspect.getdoc(job).splitlines()[0]}{param_usage}")
        return 0
    if args.command == "run":
        try:
            inspect.signature(find_jobs()[args.job]).bind(
                None, args.data_dir, **dict(args.param)
            )
        except TypeError as exc:
            parser.error(f"{args.job}: {exc}")

    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("tallyhouse").setLevel(logging.INFO)
    spark = build_session(args.master)
    if args.command == "load":
        return 1 if _load(spark, args) else 0

    write_or_show(_compute_result(spark, args), args)
    return 0


def build_output_parser() -> argparse.ArgumentParser:
    """Build the parent parser shared by commands that produce a DataFrame."""
    parser = argparse.ArgumentParser(add_help=False)
    parser.add_argument(
        "--param", type=_parameter, action="append", default=[], metavar="NAME=VALUE"
    )
    output = parser.add_mutually_exclusive_group()
    output.add_argument(
        "--csv", metavar="FOLDER", help="write the result to this new folder"
    )
    output.add_argument(
        "--parquet", metavar="FOLDER", help="write the result to this new folder"
    )
    return parser


def write_or_show(result: DataFrame, args: argparse.Namespace) -> None:
    """Write the result to the ``--csv`` or ``--parquet`` path if set, or show its first rows."""
    if args.csv:
        write_csv(result, args.csv)
    elif args.parquet:
        result.write.parquet(args.parquet)
    else:
        result.show(truncate=False)


def _load(spark: SparkSession, args: argparse.Namespace) -> list[str]:
    master_lists = MasterLists.from_csv(spark, args.lists)
    if args.archive:
        return ingest_folder(
            spark, args.inbox, args.warehouse, master_lists, args.archive
        )
    return load_folder(spark, args.inbox, args.warehouse, master_lists)


def _compute_result(spark: SparkSession, args: argparse.Namespace) -> DataFrame:
    parameters = dict(args.param)
    if args.command == "run":
        return find_jobs()[args.job](spark, args.data_dir, **parameters)
    warehouse = Warehouse(spark, args.warehouse)
    if args.command == "report":
        return WAREHOUSE_REPORTS[args.report](StoredSales(warehouse), **parameters)
    return warehouse.sql(args.query, parameters)


def _parameter(text: str) -> tuple[str, object]:
    """Parse ``name=value``, decoding the value as JSON and falling back to the raw string."""
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    try:
        return name, json.loads(value)
    except json.JSONDecodeError:
        return name, value


def _build_parser() -> argparse.ArgumentParser:
    output_parser = build_output_parser()
    parser = argparse.ArgumentParser(prog="tallyhouse", description=__doc__)
    parser.add_argument("--master", help="Spark master, unless spark-submit sets it")
    commands = parser.add_subparsers(dest="command", required=True)
    commands.add_parser("jobs", help="list the jobs")

    run = commands.add_parser(
        "run", parents=[output_parser], help="run a job on Parquet tables"
    )
    run.add_argument("job", choices=find_jobs(), metavar="job")
    run.add_argument("data_dir", help="folder of the input tables")

    load = commands.add_parser("load", help="load Sales_*.csv files into a warehouse")
    load.add_argument("inbox", help="folder of the sales files")
    load.add_argument("warehouse", help="folder of the warehouse, created if absent")
    load.add_argument(
        "--lists", required=True, help="folder of states.csv, zips.csv, products.csv"
    )
    load.add_argument(
        "--archive", help="read the inbox as a stream and move loaded files here"
    )

    report = commands.add_parser(
        "report", parents=[output_parser], help="report on a warehouse"
    )
    report.add_argument("report", choices=WAREHOUSE_REPORTS)
    report.add_argument("warehouse")

    sql = commands.add_parser("sql", parents=[output_parser], help="query a warehouse")
    sql.add_argument("query", help="Spark SQL with :name parameters")
    sql.add_argument("warehouse")
    return parser
