"""Approximate profiling and audit sampling of the stored facts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.functions.dates import month_label
from ledgerflow.runtime import materialize
from ledgerflow.sources.tables import Tables, union_facts
from ledgerflow.specs import MONTH

STRATUM = ["fact", MONTH, "currency"]

# 2^14 registers estimate a distinct count with a standard error of 0.8%.
_HLL_PRECISION = 14
# At this size a KLL sketch typically has a rank error below 0.1%.
_KLL_SIZE = 4096


def approx_active_players(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active players per month and country, merging HLL sketches for the "ALL" subtotals."""
    tables = Tables(spark, data_dir)
    player_months = union_facts(tables).groupBy("player_id", MONTH).count()
    with_country = player_months.join(
        tables["players"].selectExpr("id AS player_id", "country"), "player_id"
    )
    sketches = with_country.groupBy(MONTH, "country").agg(
        F.sum("count").alias("fact_rows"),
        F.hll_sketch_agg("player_id", _HLL_PRECISION).alias("sketch"),
    )
    return (
        sketches.withColumn(
            "month_label", F.explode(F.array(month_label(MONTH), F.lit("ALL")))
        )
        .withColumn("country", F.explode(F.array("country", F.lit("ALL"))))
        .groupBy("month_label", "country")
        .agg(
            F.sum("fact_rows").alias("fact_rows"),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("active_players"),
        )
    )


def approx_amount_quantiles(
    spark: SparkSession, data_dir: str, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of the amounts per fact table, month and currency.

    The sketch stores integer cents, so each estimate is an amount present in the data, even for very large values.
    """
    cents = (F.col("amount") * 100).cast("long")
    sketches = (
        union_facts(Tables(spark, data_dir))
        .groupBy(*STRATUM)
        .agg(
            F.count("*").alias("fact_rows"),
            F.kll_sketch_agg_bigint(cents, _KLL_SIZE).alias("sketch"),
        )
    )
    quantiles = F.kll_sketch_get_quantile_bigint(
        "sketch", F.lit([percent / 100 for percent in percents])
    )
    estimates = F.explode(F.map_from_arrays(F.lit(list(percents)), quantiles)).alias(
        "pct", "cents"
    )
    return sketches.select("*", estimates).selectExpr(
        *STRATUM, "pct", "fact_rows", "CAST(cents * 0.01 AS decimal(18,2)) AS amount"
    )


def audit_sample(
    spark: SparkSession, data_dir: str, size: int = 20, seed: int = 0
) -> DataFrame:
    """Draw a reproducible random sample of ids for manual audit, stratified by fact table, month and currency.

    The ids with the lowest seeded hashes are selected, so row order and duplicates have no effect. To avoid
    sorting a whole stratum, its ids are hashed into ``size`` buckets. If no bucket is empty, the largest of the
    per-bucket minimum hashes is a threshold that keeps at least ``size`` ids and filters out most of the rest.
    """
    id_hash = F.xxhash64(F.lit(seed), *STRATUM, "id").alias("ticket")
    hashed_ids = union_facts(Tables(spark, data_dir)).select(*STRATUM, "id", id_hash)
    buckets = hashed_ids.groupBy(*STRATUM, F.pmod("ticket", F.lit(size))).agg(
        F.count_distinct("id").alias("ids"), F.min("ticket").alias("lowest")
    )
    strata = buckets.groupBy(*STRATUM).agg(
        F.sum("ids").alias("stratum_ids"),
        F.when(F.count("*") == size, F.max("lowest")).alias("bar"),
    )

    candidates = (
        hashed_ids.join(materialize(strata, "strata"), STRATUM)
        .filter("bar IS NULL OR ticket <= bar")
        .distinct()
    )
    rank = F.row_number().over(Window.partitionBy(*STRATUM).orderBy("ticket", "id"))
    weight = (F.col("stratum_ids") / F.least("stratum_ids", F.lit(size))).alias(
        "sample_weight"
    )
    return (
        candidates.withColumn("draw", rank)
        .filter(F.col("draw") <= size)
        .select(*STRATUM, "id", "stratum_ids", weight)
    )
