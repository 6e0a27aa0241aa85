"""Transaction and betting activity reports by game and by provider."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.catalog import BETS, PROVIDER_FK
from ledgerflow.functions.money import sum_or_zero
from ledgerflow.operators.graphs import page_rank
from ledgerflow.operators.joins import is_orphan, lookup_parents
from ledgerflow.operators.sequences import count_transitions
from ledgerflow.operators.valuation import (
    MEASURES,
    cut_to_cents,
    measure_sums,
    convert_to_usd,
    sum_by_country,
)
from ledgerflow.runtime import union_all
from ledgerflow.sources.tables import Tables, union_facts
from ledgerflow.specs import MONTH


def provider_monthly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return active player counts and USD deposit, withdrawal and bet totals per provider and month."""
    tables = Tables(spark, data_dir)
    usd_facts = convert_to_usd(union_facts(tables), tables["exchange_rates"])
    player_totals = usd_facts.groupBy(MONTH, "provider_id", "player_id").agg(
        *measure_sums()
    )
    provider_totals = player_totals.groupBy(MONTH, "provider_id").agg(
        F.count("*").alias("active_players"),
        *(F.sum(name).alias(name) for name in MEASURES.values())
    )
    provider_names = tables["providers"].selectExpr(
        "id AS provider_id", "provider_name"
    )
    enriched = cut_to_cents(provider_totals).join(provider_names, "provider_id", "left")
    return enriched.select(
        MONTH, "provider_id", "provider_name", "active_players", *MEASURES.values()
    )


def top_games_by_country(
    spark: SparkSession, data_dir: str, list_length: int = 5
) -> DataFrame:
    """Return the top games by USD staked for each month and country."""
    tables = Tables(spark, data_dir)
    bets = convert_to_usd(
        union_facts(tables, BETS), tables["exchange_rates"]
    ).selectExpr(
        "player_id", MONTH, "game_id", "1 AS bet_rows", "amount_usd AS bets_usd"
    )
    bet_totals = sum_by_country(
        bets, tables["players"], [MONTH, "game_id"], ["bet_rows", "bets_usd"]
    )
    rank_window = Window.partitionBy(MONTH, "country").orderBy(
        F.desc("bets_usd"), "game_id"
    )
    return (
        bet_totals.join(
            tables["games"].selectExpr("id AS game_id", "game_name"), "game_id"
        )
        .withColumn("list_position", F.row_number().over(rank_window))
        .filter(F.col("list_position") <= list_length)
        .select(
            MONTH,
            "country",
            "list_position",
            "game_id",
            "game_name",
            "bet_rows",
            "bets_usd",
        )
    )


def bet_provider_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize bets booked to a provider that doesn't own the game. This isn't validated at load time."""
    tables = Tables(spark, data_dir)
    game_owners = tables["games"].selectExpr(
        "id AS game_id", "provider_id AS owner_provider_id"
    )
    mismatched_bets = (
        tables[BETS.name]
        .join(game_owners, "game_id")
        .filter("provider_id <> owner_provider_id")
    )
    mismatch_stats = mismatched_bets.groupBy(
        "game_id", "provider_id", "owner_provider_id"
    ).agg(
        F.count("*").alias("bet_rows"),
        F.count_distinct("player_id").alias("player_count"),
        F.min("game_date").alias("first_date"),
        F.max("game_date").alias("last_date"),
    )
    return lookup_parents(mismatch_stats, [PROVIDER_FK], tables).select(
        "game_id",
        F.col("provider_id").alias("booked_provider_id"),
        "owner_provider_id",
        (~is_orphan(PROVIDER_FK)).alias("booked_provider_known"),
        "bet_rows",
        "player_count",
        "first_date",
        "last_date",
    )


def game_switch_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank games by running PageRank on the graph of players' game-to-game transitions."""
    tables = Tables(spark, data_dir)
    games = tables["games"].selectExpr("id AS game_id")
    bets = tables[BETS.name].join(games, "game_id", "left_semi")
    transitions = count_transitions(bets, "player_id", ["game_date", "id"], "game_id")
    metric_dfs = [
        page_rank(games.toDF("node"), transitions),
        transitions.selectExpr("target AS node", "weight AS arriving"),
        transitions.selectExpr("source AS node", "weight AS leaving"),
    ]
    return (
        union_all(metric_dfs)
        .groupBy(F.col("node").alias("game_id"))
        .agg(
            sum_or_zero("arriving").alias("switches_in"),
            sum_or_zero("leaving").alias("switches_out"),
            F.max("score").alias("score"),
        )
    )
