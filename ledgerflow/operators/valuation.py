"""USD conversion and aggregation of facts in the common fact schema."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerflow.catalog import BETS, DEPOSITS, WITHDRAWALS
from ledgerflow.functions.money import truncate_to_cents, to_usd
from ledgerflow.operators.joins import fits_broadcast

# Output column for each fact table's USD total.
MEASURES = {
    DEPOSITS.name: "deposits_usd",
    WITHDRAWALS.name: "withdrawals_usd",
    BETS.name: "bets_usd",
}
RATE_KEY = ["event_date", "currency"]


def valid_rates(exchange_rates: DataFrame) -> DataFrame:
    """Return the positive rates, with join keys named to match the fact schema."""
    return exchange_rates.filter("rate_to_usd > 0").selectExpr(
        "rate_date AS event_date", "currency", "rate_to_usd"
    )


def convert_to_usd(facts: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Add ``rate_to_usd`` and ``amount_usd`` using each fact's event date. Facts without a rate are dropped."""
    with_rates = facts.join(valid_rates(exchange_rates), RATE_KEY)
    return with_rates.withColumn(
        "amount_usd", to_usd(F.col("amount"), F.col("rate_to_usd"))
    )


def measure_sums() -> list[Column]:
    """Return aggregates that pivot ``amount_usd`` into one column per fact table, with 0 where it has no rows."""
    return [
        F.expr(f"coalesce(sum(amount_usd) FILTER (WHERE fact = '{fact}'), 0) AS {name}")
        for fact, name in MEASURES.items()
    ]


def cut_to_cents(totals: DataFrame) -> DataFrame:
    """Truncate the three measures to 2 decimal places for reporting."""
    return totals.withColumns(
        {name: truncate_to_cents(F.col(name)) for name in MEASURES.values()}
    )


def daily_totals(usd_facts: DataFrame) -> DataFrame:
    """Aggregate USD facts by player and day. This limits skew, as no player has more than one row per day."""
    return usd_facts.groupBy("player_id", "event_date").agg(
        *measure_sums(),
        F.count("*").alias("fact_rows"),
        F.count_if(F.col("fact") == WITHDRAWALS.name).alias("withdrawal_rows"),
    )


def sum_by_country(
    df: DataFrame,
    players: DataFrame,
    group_cols: Sequence[str],
    sum_cols: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Sum ``sum_cols``, grouped by ``group_cols`` and the player's current country.

    Rows with unknown players are dropped, or get a null country with ``how="left"``. If the players table is too
    large to broadcast, rows are pre-aggregated per player, which reduces the join's shuffle and avoids skew
    from highly active players.
    """
    countries = players.selectExpr("id AS player_id", "country")
    sum_exprs = [F.sum(name).alias(name) for name in sum_cols]
    if not fits_broadcast(countries):
        df = df.groupBy("player_id", *group_cols).agg(*sum_exprs)
    return (
        df.join(countries, "player_id", how)
        .groupBy(*group_cols, "country")
        .agg(*sum_exprs)
    )
