"""Player financial reports: lifetime totals, daily statements and turnover before withdrawals."""

from pyspark.sql import DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.catalog import DEPOSITS, WITHDRAWALS
from ledgerflow.functions.money import sum_or_zero
from ledgerflow.operators.valuation import MEASURES, daily_totals, convert_to_usd
from ledgerflow.sources.tables import Tables, union_facts

RECENT_DAYS = 30


def player_lifetime_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored player's total deposits, withdrawals and bets in USD, with first and last activity dates."""
    tables = Tables(spark, data_dir)
    daily = daily_totals(convert_to_usd(union_facts(tables), tables["exchange_rates"]))
    players = tables["players"].withColumnRenamed("id", "player_id")
    return (
        players.join(daily, "player_id", "left")
        .groupBy("player_id", "country", "registration_type")
        .agg(
            *(sum_or_zero(name).alias(name) for name in MEASURES.values()),
            (sum_or_zero("deposits_usd") - sum_or_zero("withdrawals_usd")).alias(
                "net_usd"
            ),
            F.count("event_date").alias("active_days"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
            sum_or_zero(
                "fact_rows", F.col("event_date") < F.col("registration_date")
            ).alias("early_rows"),
        )
    )


def player_running_net(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each player's daily net deposits, their running total, and rolling 30-day deposits."""
    tables = Tables(spark, data_dir)
    daily = daily_totals(
        convert_to_usd(
            union_facts(tables, DEPOSITS, WITHDRAWALS), tables["exchange_rates"]
        )
    )
    net = F.col("deposits_usd") - F.col("withdrawals_usd")
    return daily.select(
        "player_id",
        "event_date",
        net.alias("net_usd"),
        F.sum(net)
        .over(_player_days_window(Window.unboundedPreceding))
        .alias("running_net_usd"),
        F.sum("deposits_usd")
        .over(_player_days_window(1 - RECENT_DAYS))
        .alias("deposits_30d_usd"),
    )


def withdrawal_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare a player's rolling 30-day deposits and bets on each withdrawal date, to flag unwagered funds."""
    tables = Tables(spark, data_dir)
    rolling_window = _player_days_window(1 - RECENT_DAYS)
    daily = daily_totals(
        convert_to_usd(union_facts(tables), tables["exchange_rates"])
    ).withColumns(
        {
            "deposits_30d_usd": F.sum("deposits_usd").over(rolling_window),
            "bets_30d_usd": F.sum("bets_usd").over(rolling_window),
        }
    )
    return daily.filter("withdrawal_rows > 0").selectExpr(
        "player_id",
        "event_date AS withdrawal_date",
        "withdrawals_usd",
        "deposits_30d_usd",
        "bets_30d_usd",
        "bets_30d_usd < deposits_30d_usd AS low_turnover",
    )


def _player_days_window(start_offset: int) -> WindowSpec:
    """Return a per-player range window from ``start_offset``, in calendar days, through the current row's date."""
    return (
        Window.partitionBy("player_id")
        .orderBy(F.unix_date("event_date"))
        .rangeBetween(start_offset, Window.currentRow)
    )
