"""Table constraint checks, and validation for batches that don't come through a feed."""

from collections.abc import Sequence
from itertools import compress

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.errors import BatchRejectedError, IncompleteBatchError
from ledgerflow.functions.money import sum_or_zero
from ledgerflow.operators.joins import is_orphan, lookup_parents
from ledgerflow.runtime import union_all
from ledgerflow.sources.tables import TableSource
from ledgerflow.specs import DimensionSpec, FactSpec, TableSpec, to_ddl


def validate_batch(df: DataFrame, spec: TableSpec) -> None:
    """Reject a typed batch that is empty or has a schema mismatch, nulls in required columns or duplicate keys."""
    expected_types = {
        field.name: field.dataType for field in StructType.fromDDL(to_ddl(spec.columns))
    }
    if (
        len(df.columns) != len(expected_types)
        or {field.name: field.dataType for field in df.schema} != expected_types
    ):
        raise BatchRejectedError(
            f"{spec.name} takes ({to_ddl(spec.columns)}), not {df.schema.simpleString()}"
        )

    non_nullable = (
        {*spec.key, spec.date_column, *spec.required}
        if isinstance(spec, FactSpec)
        else spec.key
    )
    required_cols = [name for name in spec.columns if name in non_nullable]
    null_checks = [
        F.expr(" OR ".join(f"`{name}` IS NULL" for name in required_cols)),
        *map(F.isnull, required_cols),
    ]
    counts = df.agg(
        F.count("*"), F.count_distinct(*spec.key), *map(F.count_if, null_checks)
    )
    source_rows, distinct_keys, incomplete_rows, *null_counts = counts.first()
    if not source_rows:
        raise BatchRejectedError("the batch has no rows", 0)
    if incomplete_rows:
        raise IncompleteBatchError(
            list(compress(required_cols, null_counts)), incomplete_rows, source_rows
        )
    if distinct_keys < source_rows:
        raise BatchRejectedError(
            f"{source_rows - distinct_keys} rows repeat a key", source_rows
        )


def count_constraint_failures(
    df: DataFrame,
    spec: DimensionSpec,
    parents: TableSource,
    by: Sequence[str] = (),
    written: Column | None = None,
) -> DataFrame:
    """Count ``checked_rows`` and ``failing_rows`` for each declared constraint (``check_name``).

    ``by`` groups ``df`` into separately validated candidate tables. ``written`` limits check and foreign key
    constraints to the rows that a load writes; uniqueness is always checked across all rows. As in SQL, a null
    foreign key is not a violation.
    """
    violations = {
        check.name: F.expr(f"({check.condition}) IS NOT TRUE") for check in spec.checks
    }
    for key in spec.foreign_keys:
        key_not_null = F.expr(
            " AND ".join(f"`{name}` IS NOT NULL" for name in key.columns)
        )
        violations[key.check_name] = key_not_null & is_orphan(key)

    failure_counts = F.map_from_arrays(
        F.lit(list(violations)), F.array(*map(F.count_if, violations.values()))
    )
    checked_df = df if written is None else df.filter(written)
    row_checks = (
        lookup_parents(checked_df, spec.foreign_keys, parents)
        .groupBy(*by)
        .agg(
            F.count("*").alias("checked_rows"),
            failure_counts.cast("map<string,bigint>").alias("counts"),
        )
    )
    results = [
        row_checks.select(
            *by, F.explode("counts").alias("check_name", "failing_rows"), "checked_rows"
        )
    ]
    for constraint in spec.uniques:
        value_counts = df.groupBy(
            *by, F.expr(constraint.expression).alias("value")
        ).count()
        results.append(
            value_counts.groupBy(*by).agg(
                F.lit(constraint.name).alias("check_name"),
                sum_or_zero("count").alias("checked_rows"),
                sum_or_zero("count", F.expr("value IS NOT NULL AND count > 1")).alias(
                    "failing_rows"
                ),
            )
        )
    return union_all(results).select(*by, "check_name", "checked_rows", "failing_rows")
