"""Player engagement: conversion funnel, cohort retention and betting streaks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import BETS, DEPOSITS, FACT_NAMES, WITHDRAWALS
from ledgerflow.functions.dates import month_start
from ledgerflow.operators.sequences import with_day_runs
from ledgerflow.sources.tables import Tables, union_facts
from ledgerflow.specs import MONTH


def cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate the share of each monthly registration cohort that bet in each month since registration."""
    tables = Tables(spark, data_dir)
    players = tables["players"].select(
        F.col("id").alias("player_id"),
        "registration_date",
        month_start("registration_date").alias("cohort_month"),
    )
    player_months = (
        union_facts(tables, BETS)
        .groupBy("player_id", MONTH)
        .agg(F.max("event_date").alias("last_bet"))
    )
    months_since = (
        F.months_between(MONTH, "cohort_month").cast("int").alias("months_since")
    )
    active_counts = (
        player_months.join(players, "player_id")
        .filter("last_bet >= registration_date")
        .groupBy("cohort_month", months_since)
        .agg(F.count("*").alias("active_players"))
    )
    cohort_sizes = players.groupBy("cohort_month").agg(
        F.count("*").alias("cohort_players")
    )
    retention = (F.col("active_players") / F.col("cohort_players")).alias("retention")
    return active_counts.join(cohort_sizes, "cohort_month").select(
        "cohort_month", "months_since", "cohort_players", "active_players", retention
    )


def first_deposit_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the players who reach each funnel stage in order: registration, deposit, bet, withdrawal."""
    tables = Tables(spark, data_dir)
    # Each collected set is bounded by the number of calendar days, however many facts a player has.
    active_days = (
        union_facts(tables)
        .groupBy(F.col("player_id").alias("id"))
        .agg(
            *(
                F.collect_set(F.when(F.col("fact") == name, F.col("event_date"))).alias(
                    name
                )
                for name in FACT_NAMES
            )
        )
    )

    def get_earliest_date(dates_col: str, min_date_col: str) -> Column:
        return F.array_min(F.filter(dates_col, lambda day: day >= F.col(min_date_col)))

    stages = (
        tables["players"]
        .join(active_days, "id", "left")
        .withColumn("deposit", get_earliest_date(DEPOSITS.name, "registration_date"))
        .withColumn("bet", get_earliest_date(BETS.name, "deposit"))
        .withColumn("withdrawal", get_earliest_date(WITHDRAWALS.name, "bet"))
    )
    return stages.groupBy("country", "registration_type").agg(
        F.count("*").alias("registered"),
        F.count("deposit").alias("deposited"),
        F.count("bet").alias("placed_bet"),
        F.count("withdrawal").alias("withdrew"),
        F.avg(F.datediff("deposit", "registration_date")).alias("mean_days_to_deposit"),
    )


def betting_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each player's longest daily betting streak, an indicator of intense play. Ties go to the earliest."""
    betting_days = (
        Tables(spark, data_dir)[BETS.name].select("player_id", "game_date").distinct()
    )
    streaks = (
        with_day_runs(betting_days, "player_id", "game_date")
        .groupBy("player_id", "run")
        .agg(
            F.count("*").alias("days"),
            F.min("game_date").alias("first_day"),
            F.max("game_date").alias("last_day"),
        )
    )
    longest_streak = F.min(F.struct(-F.col("days"), "first_day", "last_day"))
    return streaks.groupBy("player_id").agg(
        F.sum("days").alias("betting_days"),
        F.count("*").alias("streak_count"),
        F.max("days").cast("int").alias("longest_days"),
        longest_streak.first_day.alias("longest_from"),
        longest_streak.last_day.alias("longest_to"),
    )
