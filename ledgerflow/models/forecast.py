"""Daily row count forecasts, used as a baseline for detecting incomplete loads."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from ledgerflow.catalog import FACT_NAMES
from ledgerflow.functions.dates import date_literal
from ledgerflow.functions.money import zero_if_null
from ledgerflow.functions.periods import Period
from ledgerflow.runtime import create_local_df
from ledgerflow.sources.tables import Tables, union_facts

LAST_KNOWN_DAY = date(2025, 6, 2)
# Half-life of the exponential weights used to estimate the trend and weekday seasonality.
HALF_LIFE_WEEKS = 13
LEVEL_DAYS = 4 * 7


def daily_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    last_known_day: date = LAST_KNOWN_DAY,
    horizon_days: int = 28,
) -> DataFrame:
    """Return forecast and actual daily row counts for each fact table after ``last_known_day``.

    The mean of the last four weeks is extrapolated along a linear trend and scaled by a weekday seasonality factor.
    Trend and seasonality are estimated from the full history, with more weight on recent days.
    """
    horizon_end = last_known_day + timedelta(days=horizon_days)
    boundary_rows = [
        (fact, day, 0) for fact in FACT_NAMES for day in (last_known_day, horizon_end)
    ]
    facts = union_facts(Tables(spark, data_dir)).filter(
        Period(end=horizon_end).contains("event_date")
    )
    events = facts.selectExpr("fact", "event_date AS day", "1 AS rows")
    grouped = events.union(
        create_local_df(spark, boundary_rows, "fact string, day date, rows int")
    ).groupBy("fact", "day")

    # Fill date gaps with zero counts. Aggregating first means the windows process one row per table and day.
    fact_window = Window.partitionBy("fact")
    weekday_window = Window.partitionBy("fact", F.weekday("event_date"))
    gap_end = F.coalesce(F.lead("day").over(fact_window.orderBy("day")) - 1, "day")
    daily_counts = (
        grouped.agg(F.sum("rows").alias("rows"))
        .withColumn("until", gap_end)
        .withColumn("event_date", F.explode(F.sequence("day", "until")))
        .selectExpr(
            "fact", "event_date", "if(event_date = day, rows, 0) AS actual_rows"
        )
    )

    # Exclude days before a table's first row (uninformative) and after the last known day (data leakage).
    offset = F.datediff("event_date", date_literal(last_known_day))
    observed = F.col("known")
    has_history = F.sum("actual_rows").over(fact_window.orderBy("event_date")) > 0
    history = daily_counts.withColumn(
        "known", F.when(has_history & (offset <= 0), F.col("actual_rows"))
    )
    week = F.ceil(offset / 7)
    weight = F.when(observed.isNotNull(), F.pow(F.lit(2), week / HALF_LIFE_WEEKS))

    def weighted_mean(value: Column, window: WindowSpec = fact_window) -> Column:
        return F.try_divide(
            F.sum(weight * value).over(window), F.sum(weight).over(window)
        )

    is_recent = observed.isNotNull() & (offset > -LEVEL_DAYS)
    level, level_offset = (
        F.avg(F.when(is_recent, value)).over(fact_window)
        for value in (observed, offset)
    )
    weekly_trend = F.try_divide(
        weighted_mean(week * observed) - weighted_mean(week) * weighted_mean(observed),
        weighted_mean(week * week) - weighted_mean(week) ** 2,
    )
    weekday_factor = F.coalesce(
        F.try_divide(weighted_mean(observed, weekday_window), weighted_mean(observed)),
        F.lit(1.0),
    )
    forecast = (
        level + zero_if_null(weekly_trend) / 7 * (offset - level_offset)
    ) * weekday_factor
    return (
        history.withColumn("forecast_rows", F.greatest(forecast, F.lit(0.0)))
        .filter(offset > 0)
        .drop("known")
    )
