"""Key-based deduplication, duplicate detection and upserts.

These use aggregates and joins rather than windows, so a heavily duplicated key doesn't end up in a single task.
Put the highest-cardinality key column first: Spark sorts much faster when the first column decides most comparisons.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_per_key


def first_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the first row for each key, ordered by ``order_by``; the remaining columns break ties."""
    return _select_per_key(df, key, order_by, F.min)


def last_per_key(
    df: DataFrame, key: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the last row for each key, ordered by ``order_by``; the remaining columns break ties."""
    return _select_per_key(df, key, order_by, F.max)


def find_duplicates(
    df: DataFrame, key: Sequence[str], *extra_aggs: Column
) -> DataFrame:
    """Return rows whose key already occurs on an earlier ``line``, along with the key's ``first_line``.

    ``extra_aggs`` are additional per-key aggregates. Keys containing a null are never treated as duplicates.
    """
    key_stats = df.groupBy(*key).agg(
        F.count("*").alias("copies"), F.min("line").alias("first_line"), *extra_aggs
    )
    duplicate_keys = key_stats.filter("copies > 1").drop("copies")
    return join_per_key(df, duplicate_keys, key).filter("line > first_line")


def merge_rows(stored: DataFrame, incoming: DataFrame, key: Sequence[str]) -> DataFrame:
    """Upsert by key, returning all incoming rows plus the stored rows with no incoming match."""
    retained = stored.join(incoming.select(*key), list(key), "left_anti")
    return retained.unionByName(incoming.select(*stored.columns))


def _select_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        name for name in dict.fromkeys([*order_by, *df.columns]) if name not in key
    ]
    deduplicated = df.groupBy(*key).agg(agg_func(F.struct(*sort_cols)).alias("picked"))
    return deduplicated.select(*key, "picked.*").select(*df.columns)
