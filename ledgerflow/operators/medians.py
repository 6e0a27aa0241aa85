"""Exact medians of groups that may be too large to sort in one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.operators.joins import join_per_key

_BUCKETS_PER_DOUBLING = 16


def lower_medians(
    df: DataFrame, group_cols: Sequence[str], value_col: str, min_rows: int = 1
) -> DataFrame:
    """Return ``group_rows`` and the lower ``median`` (position ceil(n/2)) per group of at least ``min_rows`` rows.

    Values are first counted in logarithmic buckets, at most a few thousand per group. The counts identify
    the bucket that contains the median, so only that bucket's distinct values need to be sorted.
    """
    value = F.col(value_col).cast("double")
    bucket = F.floor(F.signum(value) * F.log2(F.abs(value) + 1) * _BUCKETS_PER_DOUBLING)
    bucketed = df.select(*group_cols, value_col, bucket.alias("band"))

    group_window = Window.partitionBy(*group_cols)
    bucket_counts = (
        bucketed.groupBy(*group_cols, "band")
        .count()
        .withColumns(
            {
                "group_rows": F.sum("count").over(group_window),
                "below": F.sum("count").over(group_window.orderBy("band"))
                - F.col("count"),
            }
        )
    )
    median_buckets = (
        bucket_counts.withColumn("place", F.expr("(group_rows + 1) div 2 - below"))
        .filter(
            F.col("place").between(1, F.col("count"))
            & (F.col("group_rows") >= min_rows)
        )
        .select(*group_cols, "band", "group_rows", "place")
    )

    by_value = join_per_key(bucketed, median_buckets, [*group_cols, "band"]).groupBy(
        *group_cols, "group_rows", "place", value_col
    )
    cumulative = by_value.count().withColumn(
        "through", F.sum("count").over(group_window.orderBy(value_col))
    )
    return (
        cumulative.filter("through >= place")
        .groupBy(*group_cols, "group_rows")
        .agg(F.min(value_col).alias("median"))
    )
