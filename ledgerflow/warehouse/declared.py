"""Bulk loads of typed rows into user-defined tables that have no CSV feed."""

import logging
from collections.abc import Iterator
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerflow.errors import IncompleteBatchError
from ledgerflow.functions.dates import date_literal, datetime_from_micros
from ledgerflow.functions.money import zero_if_null, sum_or_zero
from ledgerflow.operators.facts import MonthRejected
from ledgerflow.operators.joins import is_orphan, preaggregate_and_lookup_parents
from ledgerflow.sources.tables import with_event_month
from ledgerflow.specs import MONTH
from ledgerflow.warehouse.store import WriteResult, Warehouse

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BatchReport:
    """Outcome of a typed batch load: "loaded", "failed" on a month, or "rejected" for nulls in required columns."""

    batch_at: datetime
    source_rows: int
    incomplete_rows: int = 0
    null_columns: str = ""
    outcome: str = "loaded"


def load_batches(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> list[WriteResult]:
    """Load one batch per distinct ``batch_at``, oldest first, using that timestamp as the load time."""
    return [
        warehouse.load(table_name, batch, batch_at)
        for batch_at, batch in _split_batches(df)
    ]


def try_fact_batches(
    warehouse: Warehouse, table_name: str, df: DataFrame
) -> Iterator[BatchReport]:
    """Like ``load_batches``, but continue after a batch with nulls in required columns or a rejected month.

    Each report is yielded before the next batch is loaded.
    """
    for batch_at, batch in _split_batches(df):
        try:
            yield BatchReport(
                batch_at, warehouse.load(table_name, batch, batch_at).source_rows
            )
        except MonthRejected as error:
            log.warning("%s", error)
            yield BatchReport(batch_at, error.receipt.source_rows, outcome="failed")
        except IncompleteBatchError as error:
            log.warning("%s batch of %s rejected: %s", table_name, batch_at, error)
            null_columns = ",".join(error.null_columns)
            yield BatchReport(
                batch_at,
                error.source_rows,
                error.incomplete_rows,
                null_columns,
                "rejected",
            )


def load_and_report(
    warehouse: Warehouse,
    table_name: str,
    batch: DataFrame,
    loaded_at: datetime | None = None,
) -> DataFrame:
    """Load a fact batch, stopping at the first rejected month, and return one report row per month.

    Each row has ``incoming_rows``, the ``orphan_rows`` among them, the ``outcome`` ("published", "failed" or
    "skipped") and ``published_rows``, the table's new row count for a published month.
    """
    spec = warehouse.specs[table_name]
    try:
        result = warehouse.load(table_name, batch, loaded_at)
    except MonthRejected as error:
        log.warning("%s", error)
        result = error.receipt

    with_counts = with_event_month(batch, spec).withColumn("_rows", F.lit(1))
    incoming_counts = (
        preaggregate_and_lookup_parents(
            with_counts, spec.foreign_keys, warehouse, [MONTH], ["_rows"]
        )
        .groupBy(MONTH)
        .agg(
            F.sum("_rows").alias("incoming_rows"),
            sum_or_zero("_rows", is_orphan(*spec.foreign_keys)).alias("orphan_rows"),
        )
    )
    published_counts = (
        warehouse.table(table_name).read(result.replaced_months).groupBy(MONTH).count()
    )

    month = F.col(MONTH)
    failed_month = date_literal(result.failed_month or date.max)
    outcome = (
        F.when(month < failed_month, "published")
        .when(month == failed_month, "failed")
        .otherwise("skipped")
    )
    return incoming_counts.join(published_counts, MONTH, "left").select(
        *incoming_counts.columns,
        outcome.alias("outcome"),
        zero_if_null("count").alias("published_rows")
    )


def _split_batches(df: DataFrame) -> Iterator[tuple[datetime, DataFrame]]:
    batch_at_micros = F.unix_micros("batch_at")
    for micros in sorted(df.agg(F.collect_set(batch_at_micros)).first()[0]):
        yield datetime_from_micros(micros), df.filter(batch_at_micros == micros).drop(
            "batch_at"
        )
