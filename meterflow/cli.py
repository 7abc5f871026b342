"""Command-line interface: ``python -m meterflow <query> <data_dir> [options]``."""

import argparse
import inspect
import logging
import os
from collections.abc import Callable, Collection, Sequence
from datetime import datetime
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs import databases, staging
from meterflow.jobs.refresh import (
    CAPPED_REPORT,
    RATIO_REPORT,
    SPAN_REPORT,
    YEARLY_HOURS,
    attempt_log,
    refresh_capped,
    refresh_capped_from_delivery,
    refresh_ratio,
    refresh_span,
)
from meterflow.jobs.targets import DatabaseTable, Guarded
from meterflow.operators.feeds import FEEDS
from meterflow.plans.catalog import QUERIES
from meterflow.runlog import LOG
from meterflow.session import build_session
from meterflow.sources.database import Database
from meterflow.sources.schemas import INPUT_SCHEMAS
from meterflow.sources.tables import Table

# argparse settings for each query parameter that is exposed as a CLI option.
_OPTIONS = {
    "as_of": {"type": datetime.fromisoformat, "help": "report time (default: now)"},
    "output_dir": {
        "help": "folder for the job's own tables (default: discarded at the end)"
    },
    "since": {
        "type": datetime.fromisoformat,
        "help": "starting point if nothing is published yet",
    },
    "sweep_days": {
        "type": int,
        "help": "also add late rows dated this long before the last run",
    },
    "hold_ahead": {
        "action": "store_true",
        "help": "keep rows dated ahead for later deliveries",
    },
    "keep_table": {
        "action": "store_true",
        "help": "replace the database table's rows only",
    },
    "windows": {"type": int, "nargs": "+", "metavar": "DAYS", "help": "window lengths"},
    "daily_limit": {"type": float, "metavar": "HOURS", "help": "highest daily average"},
    "service_hours": {
        "type": float,
        "metavar": "HOURS",
        "help": "hours between services",
    },
    "months": {"type": int, "help": "number of month starts to use"},
    "strict": {
        "action": "store_true",
        "help": "fail on unreadable input instead of quarantining",
    },
    "interval": {"help": "keep running, with a batch this often, such as '5 minutes'"},
}
_REFRESH_FUNCTIONS = {
    CAPPED_REPORT: refresh_capped,
    SPAN_REPORT: refresh_span,
    RATIO_REPORT: refresh_ratio,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` and run the selected command."""
    arguments = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    LOG.setLevel(logging.INFO)
    handler = arguments.pop("run")
    handler(build_session(arguments.pop("master")), **arguments)


def _run_query(
    query: Callable[..., DataFrame],
    spark: SparkSession,
    save_as: str | None,
    target_table: str | None,
    keep_table: bool = False,
    **arguments: Any,
) -> None:
    """Run a query, write the result to any requested targets, and show the first rows."""
    result_df = query(spark, **arguments)
    if save_as:
        table = Table(spark, save_as)
        table.replace(result_df)
        result_df = table.read()
    if target_table:
        result_df = databases.push_result(
            result_df, _database_from_env("TARGET"), target_table, keep_table
        )
    result_df.show()


def _refresh(
    spark: SparkSession,
    output_dir: str,
    data_dir: str | None,
    report: str,
    as_of: datetime,
    new_rows: bool,
    overlap: int,
    target_table: str | None,
    max_loss: float | None,
    keep_table: bool = False,
) -> None:
    """Run one refresh attempt. The source and target can each be a directory or a database."""
    job = _REFRESH_FUNCTIONS[report]
    if new_rows and report == CAPPED_REPORT:
        job = partial(refresh_capped_from_delivery, whole_feeds=True, overlap=overlap)
    elif new_rows or overlap:
        raise SystemExit(
            f"--overlap needs --new-rows, and that is only for {CAPPED_REPORT}"
        )
    target = Table(spark, f"{output_dir}/{report}")
    if target_table:
        target = DatabaseTable(
            spark, _database_from_env("TARGET"), target_table, keep_table
        )
    if max_loss is not None:
        target = Guarded(target, max_loss)
    job(
        spark,
        data_dir or _database_from_env("SOURCE"),
        output_dir,
        as_of,
        target=target,
    )


def _pull_inputs(spark: SparkSession, data_dir: str, tables: Sequence[str]) -> None:
    databases.pull_inputs(spark, _database_from_env("SOURCE"), data_dir, tables)


def _refresh_database(spark: SparkSession, **arguments: Any) -> None:
    databases.refresh_database(
        spark, _database_from_env("SOURCE"), _database_from_env("TARGET"), **arguments
    )


def _ingest_delivery(spark: SparkSession, data_dir: str, **arguments: Any) -> None:
    refresh_capped_from_delivery(spark, data_dir, **arguments).show()


def _restage_changes(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    summary_df = staging.restage_changes(spark, data_dir, output_dir)
    summary_df.where("n_removed > 0 OR n_added > 0").show(summary_df.count())


def _list_attempts(
    spark: SparkSession, output_dir: str, report: str, last: int
) -> None:
    attempts_df = (
        attempt_log(spark, output_dir, report)
        .read()
        .orderBy("attempt_no", ascending=False)
    )
    attempts_df.show(last, truncate=False, vertical=True)


def _list_unused_folders(spark: SparkSession, table: str) -> None:
    for folder in Table(spark, table).unused_folders():
        print(folder)


def _database_from_env(role: str) -> Database:
    """Read connection settings from the environment to keep passwords out of process listings."""
    prefix = f"METERFLOW_{role}_"
    if f"{prefix}URL" not in os.environ:
        raise SystemExit(f"set {prefix}URL to a JDBC URL")
    configured_keys = [
        name for name in ("USER", "PASSWORD", "DRIVER") if prefix + name in os.environ
    ]
    properties = {name.lower(): os.environ[prefix + name] for name in configured_keys}
    return Database(os.environ[f"{prefix}URL"], properties)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="meterflow",
        description="Usage metrics from equipment hour meters.",
        epilog="Connections come from METERFLOW_{SOURCE,TARGET}_{URL,USER,PASSWORD,DRIVER}.",
    )
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    for name, query in QUERIES.items():
        description = inspect.getdoc(query)
        query_parser = subparsers.add_parser(
            name, help=description.splitlines()[0], description=description
        )
        query_parser.set_defaults(run=partial(_run_query, query))
        query_parser.add_argument("data_dir", help="folder that holds the input tables")
        query_parser.add_argument(
            "--save-as", metavar="PATH", help="table to replace with the result"
        )
        query_parser.add_argument(
            "--target-table", help="database table to replace with the result"
        )
        _add_options(query_parser, ["keep_table", *inspect.signature(query).parameters])

    refresh_parser = subparsers.add_parser(
        "refresh", help="Refresh a report between folders or databases."
    )
    refresh_parser.set_defaults(run=_refresh)
    refresh_parser.add_argument(
        "output_dir", help="folder of the staging table and the log of attempts"
    )
    refresh_parser.add_argument(
        "--data-dir", help="folder of the four feeds (default: the source database)"
    )
    refresh_parser.add_argument(
        "--report", choices=_REFRESH_FUNCTIONS, default=CAPPED_REPORT
    )
    refresh_parser.add_argument(
        "--target-table", help="database table for the report, in place of the folder"
    )
    refresh_parser.add_argument(
        "--new-rows", action="store_true", help="skip the row numbers taken before"
    )
    refresh_parser.add_argument(
        "--overlap", type=int, default=0, help="row numbers to read again even so"
    )
    refresh_parser.add_argument(
        "--max-loss", type=float, metavar="PERCENT", help="most rows to lose at once"
    )
    _add_options(refresh_parser, ["as_of", "keep_table"])

    pull_parser = subparsers.add_parser(
        "pull", help="Copy input tables from a database to a new folder."
    )
    pull_parser.set_defaults(run=_pull_inputs)
    pull_parser.add_argument("data_dir", help="folder to fill")
    pull_parser.add_argument(
        "--tables",
        nargs="+",
        choices=INPUT_SCHEMAS,
        default=[feed.table for feed in FEEDS],
    )

    db_refresh_parser = subparsers.add_parser(
        "database_refresh", help="Refresh the capped report in a database."
    )
    db_refresh_parser.set_defaults(run=_refresh_database)
    db_refresh_parser.add_argument("--readings-table", default="meter_readings")
    db_refresh_parser.add_argument("--report-table", default=CAPPED_REPORT)
    db_refresh_parser.add_argument(
        "--output-dir", help="folder for the log of attempts (default: none)"
    )
    _add_options(db_refresh_parser, ["as_of", "keep_table"])

    delivery_parser = subparsers.add_parser(
        "take_delivery",
        help="Refresh the capped report from the feeds' new rows alone.",
    )
    delivery_parser.set_defaults(run=_ingest_delivery)
    delivery_parser.add_argument(
        "data_dir", help="folder that holds the new rows of the four feeds"
    )
    delivery_parser.add_argument(
        "output_dir", help="folder of the staging and report tables"
    )
    delivery_parser.add_argument(
        "--whole-feeds",
        action="store_true",
        help="skip the row numbers taken by earlier runs",
    )
    _add_options(delivery_parser, ["as_of"])

    restage_parser = subparsers.add_parser(
        "restage_changes",
        help="Rewrite the staged months in which the feeds have changed.",
    )
    restage_parser.set_defaults(run=_restage_changes)
    restage_parser.add_argument(
        "data_dir", help="folder that holds the four feeds in full"
    )
    restage_parser.add_argument("output_dir", help="folder of the staging table")

    attempts_parser = subparsers.add_parser(
        "attempts", help="Show how the latest refreshes ended."
    )
    attempts_parser.set_defaults(run=_list_attempts)
    attempts_parser.add_argument("output_dir", help="folder of the job's own tables")
    attempts_parser.add_argument(
        "--report", choices=YEARLY_HOURS, default=CAPPED_REPORT
    )
    attempts_parser.add_argument(
        "--last", type=int, default=5, help="how many attempts to show"
    )

    unused_parser = subparsers.add_parser(
        "unused_folders", help="List what a table no longer needs."
    )
    unused_parser.set_defaults(run=_list_unused_folders)
    unused_parser.add_argument("table", help="path of a published table")
    return parser


def _add_options(parser: argparse.ArgumentParser, parameters: Collection[str]) -> None:
    for name, settings in _OPTIONS.items():
        if name in parameters:
            default = datetime.now() if name == "as_of" else argparse.SUPPRESS
            parser.add_argument(
                f"--{name.replace('_', '-')}", default=default, **settings
            )
