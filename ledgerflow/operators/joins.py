"""Skew-resistant joins and foreign key lookups."""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegralType

from ledgerflow.sources.tables import TableSource
from ledgerflow.specs import ForeignKey


def join_per_key(
    df: DataFrame, agg_df: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join a DataFrame to an aggregate that has one row per key.

    Adaptive query execution only splits a skewed partition if both sides come directly from a shuffle, which an
    aggregate on the join key doesn't. The rebalance hint adds that shuffle, and also provides runtime size
    statistics so that a small aggregate is broadcast.
    """
    return df.join(agg_df.hint("rebalance"), list(key), how)


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's size estimate for ``df`` is within the session's broadcast threshold."""
    return (
        _estimated_bytes(df)
        <= df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def lookup_parents(
    df: DataFrame, foreign_keys: Iterable[ForeignKey], parents: TableSource
) -> DataFrame:
    """Check multiple foreign keys in one pass over ``df``. Use ``is_orphan`` to find the unmatched rows."""
    for key in foreign_keys:
        df = _join_parent(df, key, parents[key.parent].select(*key.parent_columns))
    return df


def preaggregate_and_lookup_parents(
    df: DataFrame,
    foreign_keys: Iterable[ForeignKey],
    parents: TableSource,
    by: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Check foreign keys like ``lookup_parents``, for callers that then sum ``sum_cols`` grouped by ``by``.

    Parents are joined smallest first. Before joining one that is too large to broadcast, rows are pre-aggregated
    by key to reduce shuffle volume and skew.
    """
    parent_dfs = {
        key: parents[key.parent].select(*key.parent_columns) for key in foreign_keys
    }
    join_order = sorted(parent_dfs, key=lambda key: _estimated_bytes(parent_dfs[key]))
    for i, key in enumerate(join_order):
        if not fits_broadcast(parent_dfs[key]):
            pending_cols = (
                column
                for pending_key in join_order[i:]
                for column in pending_key.columns
            )
            group_cols = dict.fromkeys(
                [*pending_cols, *by, *map(missing_key, join_order[:i])]
            )
            df = df.groupBy(*group_cols).agg(
                *(F.sum(name).alias(name) for name in sum_cols)
            )
        df = _join_parent(df, key, parent_dfs[key])
    return df


def missing_key(key: ForeignKey) -> str:
    """Return the name of the column a lookup adds, which holds the key as a string for orphans and null otherwise."""
    return f"_no_{key.name}"


def is_orphan(*keys: ForeignKey) -> Column:
    """Return a predicate for rows where at least one of these foreign key lookups failed. Null keys never match."""
    return F.expr(
        " OR ".join(f"`{missing_key(key)}` IS NOT NULL" for key in keys) or "false"
    )


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _join_parent(df: DataFrame, key: ForeignKey, parent_df: DataFrame) -> DataFrame:
    """Left join to flag orphans. Join keys are cast to strings unless their types match or are both integral."""
    join_conditions, parent_exprs = [], []
    for i, (column, field) in enumerate(
        zip(key.columns, parent_df.schema, strict=True)
    ):
        types = {df.schema[column].dataType, field.dataType}
        template = (
            "`{}`"
            if len(types) == 1
            or all(isinstance(dtype, IntegralType) for dtype in types)
            else "string(`{}`)"
        )
        join_conditions.append(f"{template.format(column)} = _parent_{i}")
        parent_exprs.append(f"{template.format(field.name)} AS _parent_{i}")

    # Deduplicate small parents without a shuffle. Large ones need the rebalance hint (see ``join_per_key``).
    parent_keys = parent_df.selectExpr(*parent_exprs)
    distinct_keys = (
        parent_keys.coalesce(1).distinct()
        if fits_broadcast(parent_df)
        else parent_keys.distinct().hint("rebalance")
    )
    orphan_key = F.when(F.isnull("_parent_0"), F.concat_ws(":", *key.columns)).alias(
        missing_key(key)
    )
    return df.join(distinct_keys, F.expr(" AND ".join(join_conditions)), "left").select(
        df["*"], orphan_key
    )
