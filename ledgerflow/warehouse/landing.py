"""Bulk ingestion of a directory of raw fact files into typed, month-partitioned tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import FACTS, FEEDS
from ledgerflow.operators.keys import last_per_key
from ledgerflow.operators.validation import (
    describe_violation,
    first_violation_candidates,
    first_violations,
    parse_and_cache,
)
from ledgerflow.runtime import for_each_table, materialize, union_all
from ledgerflow.sources.csv_files import FILE_KEY, Inbox, report_rejected_files
from ledgerflow.sources.csv_text import bind_by_name
from ledgerflow.sources.tables import with_event_month
from ledgerflow.sources.versioned import MonthlyTable
from ledgerflow.specs import FactSpec


def landed_table(spark: SparkSession, folder: str, spec: FactSpec) -> MonthlyTable:
    """Return a fact's landing table, which includes the source ``file_id`` of each row."""
    return MonthlyTable(
        spark,
        f"{folder}/{spec.name}",
        {**spec.columns, "file_id": "bigint"},
        spec.sort_key,
    )


def land_fact_files(
    spark: SparkSession, inbox_folder: str, output_folder: str
) -> DataFrame:
    """Write one table per fact feed from an inbox, and return each rejected file with its first error.

    A file is rejected entirely if it is malformed or has an invalid record or a duplicate id. If an id appears in
    several accepted files, the row with the highest ``file_id`` is kept. Foreign keys aren't checked.
    """
    inbox = Inbox.scan(spark, inbox_folder, [FEEDS[spec.name] for spec in FACTS])
    validation_failures = for_each_table(
        spark, FACTS, lambda spec: _land_feed(inbox, spec, output_folder)
    ).values()
    rejected_files = union_all(
        [inbox.files.filter("refusal IS NOT NULL").drop("header"), *validation_failures]
    )
    return report_rejected_files(rejected_files, output_folder)


def _land_feed(inbox: Inbox, spec: FactSpec, output_folder: str) -> DataFrame:
    feed = FEEDS[spec.name]
    feed_records = inbox.accepted_records().filter(F.col("feed") == feed.name)
    with parse_and_cache(
        bind_by_name(feed_records, F.col("header"), feed.headers).drop("header"),
        feed,
        eager=True,
    ) as parsed:
        first_errors = first_violations(
            first_violation_candidates(parsed, feed, batch=FILE_KEY), FILE_KEY
        )
        rejected_files = materialize(
            first_errors.select(*FILE_KEY, describe_violation().alias("refusal")),
            "refusals",
        )

        accepted = parsed.join(rejected_files, "file_id", "left_anti").select(
            *spec.columns, "file_id"
        )
        latest = last_per_key(accepted, spec.key, ["file_id"])
        landed_table(feed_records.sparkSession, output_folder, spec).replace(
            with_event_month(latest, spec)
        )
    return rejected_files
