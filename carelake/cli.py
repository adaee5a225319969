"""Command-line interface to refresh a lake, resume a refresh, erase patients, and run SQL or a predefined query."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime
from importlib import import_module

from pyspark.sql import DataFrame, SparkSession

from carelake.jobs.erasure import erase_patients
from carelake.jobs.journal import Run
from carelake.jobs.refresh import FullRefreshNeeded, refresh, resume
from carelake.serving.adhoc import MAX_ROWS, StatementRefused, query_gold
from carelake.serving.views import register_gold_views
from carelake.session import build_session, tune_shuffle_partitions
from carelake.sources import files
from carelake.sources.deliveries import RawTables, read_archive, read_exports
from carelake.sources.lake import Lake
from carelake.sources.landing import HeaderMismatch

QUERY_PACKAGES = (
    "jobs",
    "plans",
    "serving",
    "audit",
    "analytics",
    "streaming",
    "models",
)


def discover_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions of each package's `queries` module, keyed by name."""
    modules = [
        import_module(f"carelake.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: member
        for module in modules
        for name, member in vars(module).items()
        if inspect.isfunction(member)
        and member.__module__ == module.__name__
        and not name.startswith("_")
    }


def _build_sized_session(*input_dirs: str | None) -> SparkSession:
    """Build a SparkSession with shuffle partitions tuned to the total size of the input directories."""
    spark = build_session()
    tune_shuffle_partitions(
        spark, sum(files.get_total_bytes(spark, path) for path in input_dirs if path)
    )
    return spark


def _read_deliveries(
    spark: SparkSession, options: argparse.Namespace, run_date: date | None
) -> RawTables | None:
    if options.exports:
        if run_date is None:
            raise SystemExit(
                "Exports are the load of one run date, and can't be used for all dates."
            )
        return read_exports(spark, options.exports, run_date)
    return read_archive(spark, options.archive) if options.archive else None


def _create(options: argparse.Namespace) -> None:
    Lake.create(build_session(), options.lake, options.period_months)


def _refresh(options: argparse.Namespace) -> None:
    lake = Lake(
        _build_sized_session(
            f"{options.lake}/bronze", options.exports, options.archive
        ),
        options.lake,
    )
    run_date = (
        None if options.all_dates else options.run_date or datetime.now(UTC).date()
    )
    refresh(
        lake,
        _read_deliveries(lake.spark, options, run_date),
        run_date,
        options.clock,
        incremental=options.incremental,
    )


def _resume(options: argparse.Namespace) -> None:
    lake = Lake(
        _build_sized_session(
            f"{options.lake}/bronze", options.exports, options.archive
        ),
        options.lake,
    )
    resume(lake, _read_deliveries(lake.spark, options, Run.latest(lake).run_date))


def _erase(options: argparse.Namespace) -> None:
    lake = Lake(_build_sized_session(f"{options.lake}/bronze"), options.lake)
    erase_patients(lake, lake.spark.read.text(options.patients).toDF("patient_id"))


def _sql(options: argparse.Namespace) -> None:
    lake = Lake(_build_sized_session(f"{options.lake}/gold"), options.lake)
    register_gold_views(lake)
    query_gold(lake.spark, options.statement).show(MAX_ROWS, truncate=False)


def _query(options: argparse.Namespace) -> None:
    query = discover_queries()[options.name]
    query_kwargs = (
        {"as_of": options.as_of}
        if "as_of" in inspect.signature(query).parameters
        else {}
    )
    result = query(_build_sized_session(options.folder), options.folder, **query_kwargs)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(truncate=60)


def _list(options: argparse.Namespace) -> None:
    for name, query in discover_queries().items():
        print(f"{name:32}{inspect.getdoc(query)}")


def _add_source_options(subparser: argparse.ArgumentParser) -> None:
    source_group = subparser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--exports",
        metavar="FOLDER",
        help="land the files <table>.csv from this folder",
    )
    source_group.add_argument(
        "--archive",
        metavar="FOLDER",
        help="land from the tables raw_<table>.parquet in this folder",
    )


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="carelake", description="A warehouse for encounters and claims."
    )
    subparsers = parser.add_subparsers(required=True)

    subparser = subparsers.add_parser(
        "create", help="start a large lake, with shorter partitions than the default"
    )
    subparser.set_defaults(run=_create)
    subparser.add_argument("lake")
    subparser.add_argument(
        "--period-months",
        type=int,
        default=1,
        help="the months per partition; 1 by default",
    )

    subparser = subparsers.add_parser(
        "refresh", help="land, ingest, clean, model and summarise"
    )
    subparser.set_defaults(run=_refresh)
    subparser.add_argument("lake")
    _add_source_options(subparser)
    date_group = subparser.add_mutually_exclusive_group()
    date_group.add_argument(
        "--run-date",
        type=date.fromisoformat,
        help="yyyy-MM-dd; today in UTC by default",
    )
    date_group.add_argument(
        "--all-dates", action="store_true", help="backfill every date"
    )
    subparser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="the time to record; now by default",
    )
    subparser.add_argument(
        "--incremental",
        action="store_true",
        help="amend silver and gold from this load alone",
    )

    subparser = subparsers.add_parser(
        "resume", help="finish the latest refresh from where it stopped"
    )
    subparser.set_defaults(run=_resume)
    subparser.add_argument("lake")
    _add_source_options(subparser)

    subparser = subparsers.add_parser("erase", help="erase patients from every zone")
    subparser.set_defaults(run=_erase)
    subparser.add_argument("lake")
    subparser.add_argument(
        "patients",
        help="a text file, or a folder of them, with one patient id per line",
    )

    subparser = subparsers.add_parser(
        "sql", help="run one read-only select on the gold views"
    )
    subparser.set_defaults(run=_sql)
    subparser.add_argument("lake")
    subparser.add_argument("statement")

    subparser = subparsers.add_parser(
        "query", help="run a ready-made query on a lake or an archive"
    )
    subparser.set_defaults(run=_query)
    subparser.add_argument("name", choices=discover_queries(), metavar="name")
    subparser.add_argument("folder")
    today = datetime.now(UTC).date()
    subparser.add_argument(
        "--as-of",
        type=date.fromisoformat,
        default=today,
        help="the reporting day; today by default",
    )
    subparser.add_argument(
        "--output",
        metavar="FOLDER",
        help="write all rows to this new folder as Parquet",
    )

    subparsers.add_parser("list", help="list the ready-made queries").set_defaults(
        run=_list
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("carelake").setLevel(logging.INFO)
    try:
        options.run(options)
    except (
        FileNotFoundError,
        FullRefreshNeeded,
        HeaderMismatch,
        StatementRefused,
    ) as exc:
        raise SystemExit(str(exc)) from None
