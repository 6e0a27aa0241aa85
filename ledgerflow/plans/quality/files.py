"""Structural checks for raw CSV deliveries: headers, record boundaries and field counts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import FEEDS
from ledgerflow.runtime import materialize, new_scratch_path
from ledgerflow.sources import csv_text
from ledgerflow.sources.archive import Archive
from ledgerflow.sources.csv_files import (
    FILE_KEY,
    Inbox,
    declared_headers,
    report_rejected_files,
)


def csv_header_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every file's header against its feed's declared columns, before any value is read."""
    files = csv_text.describe_headers(Archive(spark, data_dir).csv_lines(), FILE_KEY)
    mismatch_cols = (
        F.array_join(name, "|").alias(name)
        for name in ("repeated_names", "missing_names", "extra_names")
    )
    return csv_text.validate_headers(files, declared_headers(FEEDS.values())).select(
        *FILE_KEY, "verdict", *mismatch_cols
    )


def csv_line_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each file's record numbers, as reported in error messages, to physical line ranges."""
    records = csv_text.assemble_records(
        Archive(spark, data_dir).csv_lines(), FILE_KEY
    ).filter("record_no > 1")
    return records.selectExpr(
        *FILE_KEY,
        "record_no",
        "first_position AS first_line_no",
        "last_position AS last_line_no"
    )


def csv_ragged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find records with more fields than their file's header (rejected on load) or fewer (padded on load)."""
    records = csv_text.assemble_records(Archive(spark, data_dir).csv_lines(), FILE_KEY)
    field_count = F.array_size(csv_text.split_fields(F.col("text"))).alias(
        "field_count"
    )
    field_counts = materialize(
        records.select(*FILE_KEY, "record_no", field_count), "csv-widths"
    )
    headers = field_counts.filter("record_no = 1").selectExpr(
        *FILE_KEY, "field_count AS header_fields"
    )
    problem = F.when(
        F.col("field_count") > F.col("header_fields"), "too_many"
    ).otherwise("too_few")
    return (
        field_counts.join(headers, list(FILE_KEY))
        .filter("field_count <> header_fields")
        .withColumn("problem", problem)
    )


def csv_contract_scan(
    spark: SparkSession,
    data_dir: str,
    inbox_dir: str | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Read CSV files against their feeds' declared columns, returning one row per field and skipping malformed files.

    Without an ``inbox_dir``, the archived files are restored and read. Rejection reasons are written to ``output_dir``.
    """
    inbox = Inbox.scan(
        spark,
        inbox_dir or Archive(spark, data_dir).restore_inbox(FEEDS),
        FEEDS.values(),
    )
    report_rejected_files(
        inbox.files, output_dir or new_scratch_path(spark, "refusals")
    )
    cells = inbox.accepted_records().select(
        "*", F.posexplode("header").alias("place", "column_name")
    )
    raw_value = F.coalesce(F.get("fields", "place"), F.lit(""))
    return cells.select(
        *FILE_KEY,
        F.col("line").alias("record_no"),
        "column_name",
        raw_value.alias("raw_value")
    )
