"""Consecutive-day runs (gaps and islands) and state transitions in ordered rows."""

from collections.abc import Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.runtime import materialize


def with_day_runs(df: DataFrame, key_col: str, date_col: str) -> DataFrame:
    """Add a ``run`` id shared by each key's consecutive days. Expects one row per key and day."""
    return df.withColumn(
        "run",
        F.unix_date(date_col)
        - F.row_number().over(Window.partitionBy(key_col).orderBy(date_col)),
    )


def count_transitions(
    df: DataFrame, key_col: str, order_cols: Sequence[str], state_col: str
) -> DataFrame:
    """Count state changes between consecutive rows with the same key, returning ``source, target, weight``.

    Rows are ordered by ``order_cols`` and then ``state_col``; none of these may be null. A single range shuffle
    sorts all rows, so a long sequence may span partitions. Each partition counts its own transitions and
    emits its first and last rows, which are used to derive the transitions across partition boundaries.
    """
    # The source partition id acts as a salt, so the shuffle can split even a large group of identical rows.
    salted = df.select(
        key_col, *order_cols, state_col, F.spark_partition_id().alias("origin")
    )
    ordered = salted.repartitionByRange(*salted.columns).sortWithinPartitions(
        *salted.columns
    )
    partials = _partition_transitions(
        ordered.select(F.col(key_col).alias("owner"), F.col(state_col).alias("state"))
    )
    counts = materialize(
        partials.groupBy(*partials.columns).agg(F.count("*").alias("weight")),
        "transitions",
    )

    # A partition's first row follows the previous partition's last row if they have the same key.
    previous_state = F.lag("target").over(Window.partitionBy("owner").orderBy("place"))
    boundaries = counts.filter("place IS NOT NULL").withColumn("source", previous_state)
    transitions = counts.filter("place IS NULL").union(
        boundaries.filter("place % 2 = 0 AND source <> target")
    )
    return transitions.groupBy("source", "target").agg(F.sum("weight").alias("weight"))


def _partition_transitions(df: DataFrame) -> DataFrame:
    """Emit each partition's transitions (``source``, ``target``) and its first and last rows (``owner``, ``target``).

    Only these boundary rows have a ``place``, their zero-based position across all partitions.
    """
    dtypes = dict(df.dtypes)
    columns = ["place", "owner", "source", "target"]

    # Nested so that they are pickled by value and executors don't need this package installed.
    def build_boundary_row(row, position):
        return pa.record_batch(
            [
                pa.array([position]),
                row["owner"],
                pa.nulls(1, row["state"].type),
                row["state"],
            ],
            columns,
        )

    def find_transitions(batches):
        last_row = None
        for batch in batches:
            if last_row is None:
                yield build_boundary_row(batch.slice(0, 1), 0)
            else:
                batch = pa.concat_batches([last_row, batch])
            prev, curr, last_row = (
                batch.slice(0, len(batch) - 1),
                batch.slice(1),
                batch.slice(len(batch) - 1),
            )
            null_arrays = [
                pa.nulls(len(curr), dtype) for dtype in (pa.int64(), curr["owner"].type)
            ]
            changed = pc.and_(
                pc.equal(prev["owner"], curr["owner"]),
                pc.not_equal(prev["state"], curr["state"]),
            )
            yield pa.record_batch(
                [*null_arrays, prev["state"], curr["state"]], columns
            ).filter(changed)
        if last_row is not None:
            yield build_boundary_row(last_row, 1)

    schema = f"place bigint, owner {dtypes['owner']}, source {dtypes['state']}, target {dtypes['state']}"
    return df.mapInArrow(find_transitions, schema).withColumn(
        "place", F.col("place") + F.spark_partition_id() * 2
    )
