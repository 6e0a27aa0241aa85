"""The command line. Commands print their result as JSON, and exit with 1 if the data or request was refused."""

import argparse
import inspect
import json
import logging
import sys
from collections.abc import Callable, Sequence
from dataclasses import asdict, is_dataclass
from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import SparkSession

from ledgerflow.catalog import FEEDS
from ledgerflow.errors import LedgerError, TableError
from ledgerflow.functions.dates import resolve_load_time
from ledgerflow.functions.periods import Period
from ledgerflow.jobs import JOBS
from ledgerflow.runtime import materialize, get_or_create_session
from ledgerflow.sources.archive import Archive, Drop
from ledgerflow.sources.tables import Tables
from ledgerflow.warehouse import upkeep
from ledgerflow.warehouse.daily_run import resume_warehouse, run_warehouse
from ledgerflow.warehouse.database_backed import reporting_tables
from ledgerflow.warehouse.journal import SUCCESS, TaskResult
from ledgerflow.warehouse.loads import load_file
from ledgerflow.warehouse.quarantine import release_quarantine
from ledgerflow.warehouse.repair import repair_facts
from ledgerflow.warehouse.report import write_report
from ledgerflow.warehouse.store import Warehouse
from ledgerflow.warehouse.summary import summarize
from ledgerflow.warehouse.summary_view import (
    SummaryReceipt,
    open_summary,
    publish_summary,
)

# How to read a job's argument from the command line, by its declared type.
_PARSERS_BY_TYPE = {
    int: int,
    float: float,
    Decimal: Decimal,
    date: date.fromisoformat,
    str: str,
    str | None: str,
}


def main(arguments: Sequence[str] | None = None) -> int:
    options = _build_parser().parse_args(arguments)
    logging.basicConfig(format="%(levelname)s %(message)s")
    logging.getLogger("ledgerflow").setLevel(logging.INFO)
    try:
        result = options.command(get_or_create_session(), options)
    except LedgerError as error:
        print(f"error: {error}", file=sys.stderr)
        return 1
    if result is not None:
        print(
            json.dumps(
                result,
                indent=2,
                default=lambda value: (
                    asdict(value) if is_dataclass(value) else str(value)
                ),
            )
        )
    tasks = (
        [item for item in result if isinstance(item, TaskResult)]
        if isinstance(result, list)
        else []
    )
    return int(any(task.outcome != SUCCESS for task in tasks))


def _run(spark: SparkSession, options: argparse.Namespace):
    """Load all seven feeds, then rebuild the summary and the report."""
    return run_warehouse(
        spark, options.feeds, options.warehouse, _resolve_period(options), options.at
    )


def _resume(spark: SparkSession, options: argparse.Namespace):
    """Finish a run that was interrupted."""
    return resume_warehouse(spark, options.warehouse)


def _load(spark: SparkSession, options: argparse.Namespace):
    """Load one feed file on its own."""
    warehouse = Warehouse(spark, options.warehouse)
    return load_file(
        warehouse,
        FEEDS[options.table],
        options.file,
        _resolve_period(options),
        options.at,
    )


def _import(spark: SparkSession, options: argparse.Namespace):
    """Fill a warehouse from a folder of exported Parquet tables."""
    Warehouse(spark, options.warehouse).import_tables(Tables(spark, options.source))


def _archive(spark: SparkSession, options: argparse.Namespace):
    """Keep a delivery's files in the archive, for the jobs that audit, preview and replay deliveries."""
    return Archive(spark, options.warehouse).add(
        Drop(resolve_load_time(options.at), options.feeds)
    )


def _summary(spark: SparkSession, options: argparse.Namespace):
    """Publish the monthly summary, or store the months that have changed since."""
    return SummaryReceipt.of(publish_summary(spark, options.warehouse))


def _query(spark: SparkSession, options: argparse.Namespace):
    """Open the published summary under its name, and show the result of a SQL statement."""
    open_summary(spark, options.warehouse)
    spark.sql(options.sql).show(options.rows, truncate=False)


def _report(spark: SparkSession, options: argparse.Namespace):
    """Write the finance report for a period from the current tables."""
    period = _resolve_period(options)
    summary = materialize(
        summarize(reporting_tables(spark, options.warehouse)), "summary"
    )
    return write_report(summary, options.output, period, options.at)


def _migrate(spark: SparkSession, options: argparse.Namespace):
    """Add missing audit columns to the dimensions, and leave one version of each fact row."""
    warehouse = Warehouse(spark, options.warehouse)
    return {
        "added_columns": upkeep.migrate_dimensions(warehouse),
        "facts": upkeep.migrate_facts(warehouse),
    }


def _repair(spark: SparkSession, options: argparse.Namespace):
    """Set aside the stored facts that repeat an id or lack a parent."""
    return repair_facts(Warehouse(spark, options.warehouse))


def _release(spark: SparkSession, options: argparse.Namespace):
    """Publish the quarantined records whose parents have arrived, and count the outcomes."""
    return dict(
        release_quarantine(Warehouse(spark, options.warehouse))
        .groupBy("outcome")
        .count()
        .collect()
    )


def _audit(spark: SparkSession, options: argparse.Namespace):
    """Check that every stored fact lies in its event month's partition."""
    if (
        misfiled := upkeep.audit_layout(Warehouse(spark, options.warehouse))
        .filter("misfiled_rows > 0")
        .collect()
    ):
        raise TableError(
            "misfiled rows in "
            + ", ".join(f"{row.fact} {row.partition_month}" for row in misfiled)
        )


def _superseded(spark: SparkSession, options: argparse.Namespace):
    """List the folders of old table versions, which are safe to expire once no reader uses them."""
    return upkeep.superseded_paths(Warehouse(spark, options.warehouse))


def _job(spark: SparkSession, options: argparse.Namespace):
    """Run a ready-made job on a data folder, and show or write its result."""
    job = JOBS[options.name]
    parameters = inspect.signature(job).parameters
    arguments = {}
    if (options.date_from, options.date_to, options.lookback_days) != (
        None,
        None,
        None,
    ):
        if "period" not in parameters:
            raise LedgerError(f"{options.name} takes no period")
        arguments["period"] = _resolve_period(options)
    for name, _, text in (setting.partition("=") for setting in options.set):
        try:
            arguments[name] = _PARSERS_BY_TYPE[parameters[name].annotation](text)
        except (KeyError, ValueError, ArithmeticError):
            raise LedgerError(f"{options.name} can't take {name}={text}") from None

    result = job(spark, options.data, **arguments)
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(options.rows, truncate=False)


def _resolve_period(options: argparse.Namespace) -> Period:
    return Period.requested(
        options.date_from,
        options.date_to,
        options.lookback_days,
        resolve_load_time(options.at).date(),
    )


def _build_parser() -> argparse.ArgumentParser:
    warehouse = argparse.ArgumentParser(add_help=False)
    warehouse.add_argument("--warehouse", required=True, help="the warehouse folder")
    feeds = argparse.ArgumentParser(add_help=False)
    feeds.add_argument(
        "--feeds", required=True, help="the folder with the seven CSV files"
    )
    clock = argparse.ArgumentParser(add_help=False)
    clock.add_argument(
        "--at",
        type=datetime.fromisoformat,
        help="the time to use as now; UTC unless it names a zone",
    )
    period = argparse.ArgumentParser(add_help=False, parents=[clock])
    period.add_argument(
        "--date-from", metavar="YYYY-MM-DD", help="the period's first day"
    )
    period.add_argument("--date-to", metavar="YYYY-MM-DD", help="the period's last day")
    period.add_argument(
        "--lookback-days",
        metavar="N",
        help="the last N days instead of dates; 0 means all",
    )

    parser = argparse.ArgumentParser(
        prog="ledgerflow", description="A finance warehouse for online gaming."
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    def add(
        command: Callable, *shared: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        added = commands.add_parser(
            command.__name__.lstrip("_"), parents=shared, help=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    add(_run, warehouse, feeds, period)
    add(_resume, warehouse)
    load = add(_load, warehouse, period)
    load.add_argument("table", choices=FEEDS)
    load.add_argument("file")
    add(_import, warehouse).add_argument(
        "--source", required=True, help="the folder with <table>.parquet"
    )
    add(_archive, warehouse, feeds, clock)
    add(_summary, warehouse)
    query = add(_query, warehouse)
    query.add_argument(
        "sql",
        nargs="?",
        default="SELECT * FROM monthly_summary ORDER BY summary_month, country",
    )
    query.add_argument("--rows", type=int, default=50, help="how many rows to show")
    add(_report, warehouse, period).add_argument(
        "--output", required=True, help="the report's folder"
    )
    add(_migrate, warehouse)
    add(_repair, warehouse)
    add(_release, warehouse)
    add(_audit, warehouse)
    add(_superseded, warehouse)

    job = add(_job, period)
    job.formatter_class = argparse.RawDescriptionHelpFormatter
    job.epilog = "jobs:\n" + "\n".join(
        f"  {name}: {run.__doc__.splitlines()[0]}" for name, run in JOBS.items()
    )
    job.add_argument("name", choices=JOBS, metavar="name")
    job.add_argument(
        "--data", required=True, help="a warehouse, or a folder of exported tables"
    )
    job.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="another argument of the job",
    )
    job.add_argument("--output", help="a new folder to write the result to, as Parquet")
    job.add_argument(
        "--rows", type=int, default=50, help="how many rows to show without --output"
    )
    return parser
