"""Stateful streaming monitors for fact feed quality and weekly deposit limits.

Both must detect duplicates no matter how late they arrive, so they set no watermark and their on-disk state
grows without bound.
"""

from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.catalog import DEPOSITS
from ledgerflow.functions.dates import month_start, utc_date, week_start
from ledgerflow.functions.money import USD
from ledgerflow.operators.facts import apply_changes
from ledgerflow.operators.feed_records import parse_fact_records, valid_fact_records
from ledgerflow.operators.valuation import convert_to_usd
from ledgerflow.runtime import cached, new_scratch_path, union_all
from ledgerflow.sources.archive import Archive
from ledgerflow.sources.tables import Tables, export_path, to_common_schema
from ledgerflow.sources.versioned import MonthlyTable, SnapshotTable
from ledgerflow.streaming.increments import (
    DEFAULT_INCREMENTS,
    deduplicate_stream,
    replay_as_stream,
    start,
)

LOOKBACK_DAYS = 7
WEEKLY_LIMIT_USD = Decimal(1000)


class FeedQuality:
    """Maintains a table of invalid, duplicate, late and future-dated record counts per fact batch."""

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        count_columns = (
            "source_rows",
            "invalid_rows",
            "repeated_rows",
            "late_rows",
            "future_rows",
        )
        columns = {
            "feed": "string",
            "batch_at": "timestamp",
            **dict.fromkeys(count_columns, "bigint"),
        }
        self.table = SnapshotTable(spark, f"{folder}/counts", columns)
        self.checkpoint_dir = f"{folder}/checkpoint"
        self.state_partitions = state_partitions

    def follow(
        self,
        records: DataFrame,
        lookback_days: int = LOOKBACK_DAYS,
        every: str | None = None,
    ) -> StreamingQuery:
        """Compute quality metrics for a stream of fact records. A record is late if it predates the lookback window."""
        age_days = F.when(
            F.col("valid"), F.datediff(utc_date("batch_at"), "event_date")
        )
        all_records = parse_fact_records(records).select(
            "fact", "batch_at", "valid", age_days.alias("age")
        )
        distinct_ids = deduplicate_stream(
            valid_fact_records(records).select("fact", "batch_at", "id")
        )
        counts = (
            union_all([all_records, distinct_ids])
            .groupBy(F.col("fact").alias("feed"), "batch_at")
            .agg(
                F.count("valid").alias("source_rows"),
                F.count_if(~F.col("valid")).alias("invalid_rows"),
                (F.count_if("valid") - F.count("id")).alias("repeated_rows"),
                F.count_if(F.col("age") >= lookback_days).alias("late_rows"),
                F.count_if(F.col("age") < 0).alias("future_rows"),
            )
        )

        def overwrite_counts(batch: DataFrame, _: int) -> None:
            self.table.replace(batch)

        return start(
            counts,
            overwrite_counts,
            self.checkpoint_dir,
            "complete",
            every,
            self.state_partitions,
        )


class DepositAlerts:
    """Maintains a table with one row per player and week in which total deposits exceed a limit."""

    def __init__(
        self, spark: SparkSession, folder: str, state_partitions: int | None = None
    ):
        self.key = ["player_id", "week_start"]
        columns = {
            "player_id": "bigint",
            "week_start": "date",
            "deposit_rows": "bigint",
            "deposits_usd": USD,
        }
        self.table = MonthlyTable(
            spark, f"{folder}/alerts", columns, self.key, "week_month"
        )
        self.checkpoint_dir = f"{folder}/checkpoint"
        self.state_partitions = state_partitions

    def follow(
        self,
        deposits: DataFrame,
        exchange_rates: DataFrame,
        limit_usd: Decimal = WEEKLY_LIMIT_USD,
        every: str | None = None,
    ) -> StreamingQuery:
        """Aggregate a deposit stream by player and week. Duplicates that differ only in load time count once."""
        usd_deposits = convert_to_usd(
            to_common_schema(
                deduplicate_stream(deposits.select(*DEPOSITS.columns)), DEPOSITS
            ),
            exchange_rates,
        )
        weekly_totals = usd_deposits.groupBy(
            "player_id", week_start("event_date").alias("week_start")
        ).agg(
            F.count("*").alias("deposit_rows"),
            F.sum("amount_usd").alias("deposits_usd"),
        )

        def update_alerts(batch: DataFrame, _: int) -> None:
            with cached(
                batch.withColumn("week_month", month_start("week_start"))
            ) as changes:
                apply_changes(
                    self.table,
                    changes,
                    self.key,
                    keep=F.col("deposits_usd") > F.lit(limit_usd),
                )

        return start(
            weekly_totals,
            update_alerts,
            self.checkpoint_dir,
            "update",
            every,
            self.state_partitions,
        )


def stream_feed_quality(
    spark: SparkSession, data_dir: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream the fact feeds and return invalid, duplicate, late and future-dated record counts per batch."""
    monitor = FeedQuality(spark, new_scratch_path(spark, "feed-quality"))
    records = replay_as_stream(
        Archive(spark, data_dir)["fact_feed"],
        export_path(data_dir, "fact_feed"),
        increments,
    )
    monitor.follow(records).awaitTermination()
    return monitor.table.read()


def stream_deposit_limit_alerts(
    spark: SparkSession,
    data_dir: str,
    limit_usd: Decimal = WEEKLY_LIMIT_USD,
    increments: int = DEFAULT_INCREMENTS,
) -> DataFrame:
    """Stream deposits and return the weeks in which a player exceeded the limit."""
    tables = Tables(spark, data_dir)
    alerts = DepositAlerts(spark, new_scratch_path(spark, "deposit-alerts"))
    deposits = replay_as_stream(
        tables[DEPOSITS.name], export_path(data_dir, DEPOSITS.name), increments
    )
    alerts.follow(deposits, tables["exchange_rates"], limit_usd).awaitTermination()
    return alerts.table.read().drop("week_month")
