"""Recommendations of unplayed games for each player."""

from datetime import date
from math import ceil

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.catalog import BETS, GAME_FK, PLAYER_FK
from ledgerflow.functions.dates import date_literal
from ledgerflow.operators.factors import compute_column_factors, sum_weighted_factors
from ledgerflow.operators.joins import is_orphan, lookup_parents
from ledgerflow.runtime import materialize, union_all
from ledgerflow.sources.tables import Tables, TableSource

HISTORY_END = date(2025, 5, 1)
RANK = 16

# Approximate number of game factor vectors per broadcast. Larger catalogs are scored in multiple slices.
GAMES_PER_SLICE = 50_000
_MAX_SCORES_PER_BATCH = 5_000_000


def game_recommendations(
    spark: SparkSession,
    data_dir: str,
    before: date = HISTORY_END,
    list_length: int = 10,
) -> DataFrame:
    """Recommend the top unplayed games for each player, based on bets dated earlier than ``before``.

    Latent factors come from a truncated singular value decomposition of the player-game interaction matrix.
    Each player's row is L2-normalised so that the most active accounts don't dominate the recommendations.
    """
    interactions = materialize(
        _build_interaction_matrix(Tables(spark, data_dir), before), "plays"
    )
    game_factors = compute_column_factors(interactions, RANK)
    # Each player's collected list is bounded by the catalog size.
    player_factors = (
        interactions.join(game_factors, "column")
        .groupBy(F.col("row").alias("player_id"))
        .agg(sum_weighted_factors(RANK), F.collect_list("column").alias("tried"))
    )

    num_slices = game_factors.count() // GAMES_PER_SLICE + 1
    candidates = union_all(
        _top_unplayed_games(
            player_factors,
            game_factors.where(F.pmod(F.xxhash64("column"), F.lit(num_slices)) == i),
            list_length,
        )
        for i in range(num_slices)
    )
    position = F.row_number().over(
        Window.partitionBy("player_id").orderBy(F.desc("score"), "game_id")
    )
    ranked = candidates.select(
        "player_id", position.alias("list_position"), "game_id", "score"
    )
    return ranked.where(F.col("list_position") <= list_length)


def _build_interaction_matrix(tables: TableSource, before: date) -> DataFrame:
    """Build a sparse player-by-game matrix of log bet counts, L2-normalised per player and excluding orphan bets."""
    counts = (
        tables[BETS.name]
        .where(F.col("game_date") < date_literal(before))
        .groupBy("player_id", "game_id")
        .count()
    )
    valid_counts = lookup_parents(counts, [GAME_FK, PLAYER_FK], tables).where(
        ~is_orphan(GAME_FK, PLAYER_FK)
    )
    log_count = F.log1p("count")
    l2_norm = F.sqrt(F.sum(log_count**2).over(Window.partitionBy("player_id")))
    return valid_counts.select("player_id", "game_id", log_count / l2_norm).toDF(
        "row", "column", "value"
    )


def _top_unplayed_games(
    player_factors: DataFrame, game_factors: DataFrame, list_length: int
) -> DataFrame:
    """Return each player's top unplayed games in one catalog slice, scored by matrix multiplication on executors."""
    games = game_factors.toArrow().sort_by("column").to_pydict()
    broadcast_games = player_factors.sparkSession.sparkContext.broadcast(
        (pd.Index(games["column"]), np.array(games["factors"]))
    )
    chunk_size = ceil(_MAX_SCORES_PER_BATCH / max(len(games["column"]), 1))

    # Nested so that it is pickled by value and executors don't need this package installed.
    def score_batches(batches):
        game_ids, factors = broadcast_games.value
        for batch in batches if len(game_ids) else ():
            for start in range(0, len(batch), chunk_size):
                players = batch.iloc[start : start + chunk_size]
                scores = np.stack(players.factors) @ factors.T
                row_idx = np.repeat(np.arange(len(players)), players.tried.map(len))
                col_idx = game_ids.get_indexer(np.concatenate(players.tried.to_numpy()))
                scores[row_idx[col_idx >= 0], col_idx[col_idx >= 0]] = -np.inf

                top_idx = np.argpartition(-scores, min(list_length, len(game_ids)) - 1)[
                    :, :list_length
                ]
                candidates = {
                    "player_id": players.player_id.to_numpy().repeat(top_idx.shape[1]),
                    "game_id": game_ids[top_idx.ravel()],
                    "score": np.take_along_axis(scores, top_idx, axis=1).ravel(),
                }
                yield pd.DataFrame(candidates)[np.isfinite(candidates["score"])]

    return player_factors.mapInPandas(
        score_batches, "player_id bigint, game_id bigint, score double"
    )
