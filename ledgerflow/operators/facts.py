"""Validation and merging of fact batches into monthly partitions."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.errors import LedgerError
from ledgerflow.functions.dates import in_months
from ledgerflow.functions.money import sum_or_zero
from ledgerflow.operators.joins import is_orphan, preaggregate_and_lookup_parents
from ledgerflow.operators.keys import merge_rows
from ledgerflow.runtime import union_all
from ledgerflow.sources.tables import TableSource, with_event_month
from ledgerflow.sources.versioned import MonthlyTable
from ledgerflow.specs import LOADED_AT, MONTH, FactSpec

OK = "ok"
MOVED_ID = "moved_id"


@dataclass(frozen=True)
class FactMergeResult:
    """Summary of a merge. ``published_rows`` counts the retained and incoming rows in the replaced months."""

    table: str
    loaded_at: datetime
    source_rows: int
    published_rows: int
    replaced_months: tuple[date, ...]
    failed_month: date | None
    period_from: date
    period_to: date


class MonthRejected(LedgerError):
    """Raised when a month fails validation. ``receipt`` lists the batch's earlier months, which were published."""

    def __init__(self, reason: str, receipt: FactMergeResult):
        super().__init__(
            f"{receipt.table} stopped at the month of {receipt.failed_month}: {reason}"
        )
        self.receipt = receipt


@dataclass(frozen=True)
class Reach:
    """The distinct months and the min/max id and date of the incoming rows."""

    months: list[date]
    ids: list
    dates: list[date]

    @classmethod
    def of(cls, incoming: DataFrame, spec: FactSpec) -> "Reach":
        ranges = (
            F.array(F.min(column), F.max(column))
            for column in (spec.id_column, spec.date_column)
        )
        return cls(*incoming.agg(F.collect_set(MONTH), *ranges).first())


def validate_months(
    incoming: DataFrame,
    bounds: Reach,
    stored: DataFrame,
    spec: FactSpec,
    parents: TableSource,
) -> DataFrame:
    """Validate the months of one or more batches, treating each batch independently and writing nothing.

    Batches are identified by ``loaded_at`` and must each have unique ids. Returns ``incoming_rows``,
    ``retained_rows``, a ``verdict`` and its ``failing_rows`` per batch and month. The verdict is
    "moved_id" if an incoming id is stored in another month, else "no_<parent>" for the first foreign key
    violated in the merged month, else "ok".
    """
    deltas = _build_merge_deltas(incoming, bounds, stored, spec)
    deltas = preaggregate_and_lookup_parents(
        deltas,
        spec.foreign_keys,
        parents,
        [LOADED_AT, MONTH, MOVED_ID],
        ["weight", "sent"],
    )
    orphan_counts = {
        f"no_{key.name}": sum_or_zero("weight", is_orphan(key))
        for key in spec.foreign_keys
    }
    monthly_counts = deltas.groupBy(LOADED_AT, MONTH).agg(
        sum_or_zero("sent").alias("incoming_rows"),
        F.count_distinct(MOVED_ID).alias(MOVED_ID),
        F.sum("weight").alias("merged_rows"),
        *(count.alias(name) for name, count in orphan_counts.items()),
    )

    is_baseline = F.col(LOADED_AT).isNull()
    month_window = Window.partitionBy(MONTH)
    merged_counts = {
        name: F.col(name)
        + F.sum(F.when(is_baseline, F.col(name)).otherwise(0)).over(month_window)
        for name in ("merged_rows", *orphan_counts)
    }
    checks = [(name, F.col(name)) for name in (MOVED_ID, *orphan_counts)]
    return (
        monthly_counts.withColumns(merged_counts)
        .filter(~is_baseline)
        .select(
            LOADED_AT,
            MONTH,
            "incoming_rows",
            (F.col("merged_rows") - F.col("incoming_rows")).alias("retained_rows"),
            F.coalesce(
                *(F.when(count > 0, name) for name, count in checks), F.lit(OK)
            ).alias("verdict"),
            F.coalesce(
                *(F.when(count > 0, count) for _, count in checks), F.lit(0)
            ).alias("failing_rows"),
        )
    )


def merge_batch(
    table: MonthlyTable,
    spec: FactSpec,
    batch: DataFrame,
    parents: TableSource,
    loaded_at: datetime,
    before_publish: Callable[[], None] = lambda: None,
) -> FactMergeResult:
    """Upsert a batch with unique ids into its monthly partitions, replacing all stored rows with a matching id.

    Months are logically published in ascending order: the first to fail validation raises MonthRejected after
    the earlier ones have been published. Validation is independent for each month, so they are all validated
    and written together.
    """
    incoming = with_event_month(batch.select(*spec.columns), spec).withColumn(
        LOADED_AT, F.lit(loaded_at)
    )
    stored = table.read()
    bounds = Reach.of(incoming, spec)
    validation_results = validate_months(
        incoming, bounds, stored, spec, parents
    ).collect()
    expected_counts = {
        row[MONTH]: row.incoming_rows + row.retained_rows for row in validation_results
    }
    error_suffixes = {
        f"no_{key.name}": f" in {key.parent}" for key in spec.foreign_keys
    }
    failures = {
        row[
            MONTH
        ]: f"{row.verdict} ({row.failing_rows} rows){error_suffixes.get(row.verdict, '')}"
        for row in validation_results
        if row.verdict != OK
    }

    def get_publishable_months() -> list[date]:
        return [
            month
            for month in sorted(expected_counts)
            if month < min(failures, default=date.max)
        ]

    if months := get_publishable_months():
        partition_filter = in_months(MONTH, months)
        merged = merge_rows(
            stored.filter(partition_filter), incoming.filter(partition_filter), spec.key
        )
        with table.stage(merged, loaded_at) as staging:
            staged_counts = dict(staging.rows.groupBy(MONTH).count().collect())
            for month in months:
                if staged_counts.get(month) != expected_counts[month]:
                    failures[month] = (
                        f"staged {staged_counts.get(month, 0)} rows instead of {expected_counts[month]}"
                    )
            if months := get_publishable_months():
                before_publish()
                table.publish(staging, months)

    source_rows = sum(row.incoming_rows for row in validation_results)
    published_rows = sum(expected_counts[month] for month in months)
    failed_month = min(failures, default=None)
    result = FactMergeResult(
        spec.name,
        loaded_at,
        source_rows,
        published_rows,
        tuple(months),
        failed_month,
        *bounds.dates,
    )
    if failed_month:
        raise MonthRejected(failures[failed_month], result)
    return result


def filter_by_incoming_keys(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the stored rows whose key matches an incoming row. ``incoming`` is evaluated twice.

    The first key column is an id. Ids mostly increase over time, so a range filter lets Parquet skip most history.
    """
    min_id, max_id = incoming.agg(F.min(key[0]), F.max(key[0])).first()
    return stored.filter(F.col(key[0]).between(min_id, max_id)).join(
        incoming.select(*key), list(key), "left_semi"
    )


def affected_months(
    stored: DataFrame, incoming: DataFrame, key: Sequence[str]
) -> list[date]:
    """Return the months containing incoming rows or the stored rows they replace."""
    replaced = stored.join(incoming.select(*key), list(key), "left_semi")
    return sorted(
        replaced.select(MONTH)
        .union(incoming.select(MONTH))
        .agg(F.collect_set(MONTH))
        .first()[0]
    )


def apply_changes(
    table: MonthlyTable, changes: DataFrame, key: Sequence[str], keep: Column
) -> None:
    """Upsert changed rows that satisfy ``keep`` and delete the other changed keys. The key must determine the month."""
    if months := changes.agg(F.collect_set(table.month_column)).first()[0]:
        unchanged = table.read(months).join(
            changes.select(*key), list(key), "left_anti"
        )
        table.replace(
            unchanged.unionByName(changes.filter(keep).select(*table.columns)), months
        )


def _build_merge_deltas(
    incoming: DataFrame, bounds: Reach, stored: DataFrame, spec: FactSpec
) -> DataFrame:
    """Represent a merge as delta rows whose signed ``weight`` sums to each month's merged row count.

    Stored rows form a shared baseline with a null ``loaded_at``. Each batch adds its own rows and retracts
    those it replaces, which avoids copying the stored rows per batch. A stored row whose id arrives in a
    different month gets a zero-weight delta that only records the ``moved_id``.
    """
    fk_cols = sorted({column for key in spec.foreign_keys for column in key.columns})
    baseline = stored.filter(in_months(MONTH, bounds.months)).drop(LOADED_AT)
    # Ids mostly increase over time, so the id range filter skips most other months using Parquet statistics.
    other_months_df = stored.filter(
        ~in_months(MONTH, bounds.months) & F.col(spec.id_column).between(*bounds.ids)
    )
    matched = (
        union_all([baseline, other_months_df.select(spec.id_column, MONTH)])
        .withColumnRenamed(MONTH, "stored_month")
        .join(incoming.select(spec.id_column, LOADED_AT, MONTH), spec.id_column)
    )

    is_same_month = F.col("stored_month") == F.col(MONTH)
    retraction_weight = F.when(is_same_month, -1).otherwise(0).alias("weight")
    moved_id = F.when(~is_same_month, F.col(spec.id_column)).alias(MOVED_ID)
    unit_weight = F.lit(1).alias("weight")
    return union_all(
        [
            incoming.select(
                LOADED_AT, MONTH, *fk_cols, unit_weight, F.lit(1).alias("sent")
            ),
            matched.select(LOADED_AT, MONTH, *fk_cols, retraction_weight, moved_id),
            baseline.select(MONTH, *fk_cols, unit_weight),
        ]
    )
