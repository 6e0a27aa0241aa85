"""Anomaly detection for accounts and deposits."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import BETS
from ledgerflow.operators.graphs import connected_components
from ledgerflow.operators.joins import join_per_key
from ledgerflow.operators.medians import lower_medians
from ledgerflow.runtime import materialize
from ledgerflow.sources.tables import Tables, union_facts
from ledgerflow.specs import MONTH


def deposit_outliers(
    spark: SparkSession, data_dir: str, factor: int = 20, min_rows: int = 5
) -> DataFrame:
    """Find deposits above ``factor`` times the player's median in that currency, e.g. misplaced decimal points."""
    deposits = Tables(spark, data_dir)["deposits"]
    group_cols = ["player_id", "currency"]
    medians = lower_medians(deposits, group_cols, "amount", min_rows)
    outliers = join_per_key(deposits, medians, group_cols).filter(
        F.col("amount") > F.col("median") * factor
    )
    return outliers.selectExpr(
        "id",
        "player_id",
        "deposit_date",
        "currency",
        "amount",
        "median AS median_amount",
        "group_rows",
    )


def heavy_bettors(
    spark: SparkSession, data_dir: str, min_percent: float = 1.0
) -> DataFrame:
    """Find accounts that place a large share of a month's bets, such as bots or house accounts. Counts are exact."""
    bets = union_facts(Tables(spark, data_dir), BETS)
    # One row per calendar month, so this is always small enough to broadcast.
    month_counts = F.broadcast(
        bets.groupBy(MONTH).agg(F.count("*").alias("month_rows"))
    )
    player_counts = bets.groupBy(MONTH, "player_id").agg(F.count("*").alias("bet_rows"))
    is_heavy = F.col("bet_rows") * 100 >= F.col("month_rows") * min_percent
    return (
        player_counts.join(month_counts, MONTH)
        .filter(is_heavy)
        .select(MONTH, "player_id", "month_rows", "bet_rows")
    )


def linked_player_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of accounts linked, directly or transitively, by identical withdrawals.

    Whole-number amounts are excluded because they often match by chance. Players who share a withdrawal are linked
    to the lowest player id among them, which yields the same connected components as linking every pair.
    """
    match_cols = ["amount", "withdrawal_date", "provider_id", "currency"]
    withdrawals = Tables(spark, data_dir)["withdrawals"].filter(
        "amount <> floor(amount)"
    )
    id_ranges = withdrawals.groupBy(*match_cols).agg(
        F.min("player_id").alias("target"), F.max("player_id").alias("last")
    )
    edges = join_per_key(withdrawals, id_ranges.filter("target < last"), match_cols)

    members = materialize(
        connected_components(edges.selectExpr("player_id AS source", "target")),
        "members",
    )
    groups = members.groupBy("component").agg(
        F.min("node").alias("group_id"), F.count("*").alias("group_players")
    )
    return join_per_key(members, groups, ["component"]).selectExpr(
        "node AS player_id", "group_id", "group_players"
    )
