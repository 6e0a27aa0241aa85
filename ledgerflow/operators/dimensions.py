"""Dimension table upserts with change detection."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.errors import BatchRejectedError
from ledgerflow.operators.constraints import count_constraint_failures
from ledgerflow.operators.keys import merge_rows
from ledgerflow.runtime import materialize
from ledgerflow.sources.tables import TableSource
from ledgerflow.sources.versioned import SnapshotTable
from ledgerflow.specs import LOADED_AT, UPDATED_AT, DimensionSpec

INSERTED, UPDATED, UNCHANGED = CHANGE_KINDS = ("inserted", "updated", "unchanged")


@dataclass(frozen=True)
class DimensionUpsertResult:
    """Summary of an upsert. The inserted, updated and unchanged counts sum to ``source_rows``."""

    table: str
    loaded_at: datetime
    source_rows: int
    inserted_rows: int
    updated_rows: int
    unchanged_rows: int


def compare_with_stored(
    batch: DataFrame, stored: DataFrame, spec: DimensionSpec, how: str = "left"
) -> DataFrame:
    """Add ``change_kind``, ``changed_columns`` and a ``stored_row`` struct to each batch row.

    With ``how="full"``, stored rows missing from the batch are also included and marked as unchanged.
    """
    current = stored.select(
        *spec.key, F.struct(*spec.stored_columns).alias("stored_row")
    )
    is_matched = F.expr("in_batch AND stored_row IS NOT NULL")
    changed_cols = (
        F.when(is_matched & F.expr(f"NOT `{name}` <=> stored_row.`{name}`"), name)
        for name in spec.mutable
    )
    change_kind = (
        F.when(F.isnull("stored_row"), INSERTED)
        .when(F.col("changed_columns") != "", UPDATED)
        .otherwise(UNCHANGED)
    )
    return (
        batch.withColumn("in_batch", F.lit(True))
        .join(current, list(spec.key), how)
        .withColumn("changed_columns", F.concat_ws(",", *changed_cols))
        .withColumn("change_kind", change_kind)
    )


def upsert(
    table: SnapshotTable,
    spec: DimensionSpec,
    batch: DataFrame,
    parents: TableSource,
    loaded_at: datetime,
    before_publish: Callable[[], None] = lambda: None,
) -> DimensionUpsertResult:
    """Atomically insert new rows and update changed rows. Keys must be unique within the batch.

    The merged table is staged, and published only if it meets the declared constraints. A batch with no
    changes writes nothing, so reloading a batch is idempotent.
    """
    add_audit_columns(table, loaded_at)
    stored = table.read()
    result = _build_upsert_result(
        compare_with_stored(batch, stored, spec), spec, loaded_at
    )

    if result.inserted_rows or result.updated_rows:
        merged = compare_with_stored(batch, stored, spec, "full").select(
            *_merged_columns(spec, loaded_at)
        )
        with table.stage(merged, loaded_at) as staging:
            _enforce_constraints(staging.rows, spec, parents, result)
            before_publish()
            table.publish(staging)
    return result


def prepare_upsert(
    batch: DataFrame,
    stored: DataFrame,
    spec: DimensionSpec,
    parents: TableSource,
    loaded_at: datetime,
) -> tuple[DataFrame, DimensionUpsertResult]:
    """Return the rows to insert or update, in the stored schema, along with the upsert result.

    Intended for stores that update rows in place. Raises BatchRejectedError if a constraint would be violated.
    """
    diff_df = compare_with_stored(batch, stored, spec).select(
        *_merged_columns(spec, loaded_at), "change_kind"
    )
    diff_df = materialize(diff_df, "changes")
    result = _build_upsert_result(diff_df, spec, loaded_at)
    changes = diff_df.filter(F.col("change_kind") != UNCHANGED).drop("change_kind")
    # Unchanged rows are only needed for uniqueness checks.
    _enforce_constraints(
        merge_rows(stored, changes, spec.key) if spec.uniques else changes,
        spec,
        parents,
        result,
    )
    return changes, result


def add_audit_columns(table: SnapshotTable, now: datetime) -> list[str]:
    """Backfill any audit columns missing from an older schema with ``now``, and return their names."""
    existing_cols = table.written_columns()
    missing_cols = [
        name for name in (LOADED_AT, UPDATED_AT) if name not in existing_cols
    ]
    if missing_cols:
        table.replace(
            table.read().withColumns(dict.fromkeys(missing_cols, F.lit(now))), now
        )
    return missing_cols


def _merged_columns(spec: DimensionSpec, loaded_at: datetime) -> Iterator[Column]:
    """Yield the merge expressions. Inserts set every column; updates set only mutable columns and ``updated_at``."""
    is_new = F.col("change_kind") == INSERTED
    is_changed = F.col("change_kind") != UNCHANGED
    for name in spec.stored_columns:
        incoming_value = (
            F.lit(loaded_at) if name in (LOADED_AT, UPDATED_AT) else F.col(name)
        )
        use_incoming = is_changed if name in (*spec.mutable, UPDATED_AT) else is_new
        yield F.when(use_incoming, incoming_value).otherwise(
            F.col(f"stored_row.`{name}`")
        ).alias(name)


def _build_upsert_result(
    diff_df: DataFrame, spec: DimensionSpec, loaded_at: datetime
) -> DimensionUpsertResult:
    counts = (F.count_if(F.col("change_kind") == kind) for kind in CHANGE_KINDS)
    return DimensionUpsertResult(
        spec.name, loaded_at, *diff_df.agg(F.count("*"), *counts).first()
    )


def _enforce_constraints(
    df: DataFrame,
    spec: DimensionSpec,
    parents: TableSource,
    result: DimensionUpsertResult,
) -> None:
    if not spec.constraint_names:
        return
    checks = count_constraint_failures(
        df, spec, parents, written=F.col(UPDATED_AT) == F.lit(result.loaded_at)
    ).collect()
    if violations := [
        f"{check.check_name} ({check.failing_rows} rows)"
        for check in checks
        if check.failing_rows
    ]:
        raise BatchRejectedError(
            f"{spec.name} would break {', '.join(violations)}", result.source_rows
        )
