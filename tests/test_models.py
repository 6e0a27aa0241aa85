"""Evaluate the models on held-out data."""

from collections import Counter, defaultdict
from datetime import date, timedelta

import numpy as np
import pytest

from ledgerflow.catalog import TABLES
from ledgerflow.models import churn, forecast, recommendations
from ledgerflow.models.segments import player_segments
from ledgerflow.sql_statements import SqlStatements
from tests.support.datasets import write_tables
from tests.support.results import as_dicts, as_tuples, read_table, run_sql
from tests.support.row_model import DATE_COLUMNS


def write_snapshot_as_of(cutoff: date, data_dir: str, output_dir) -> str:
    """Write a copy of the stored tables, excluding facts dated after the cutoff."""
    tables = {name: read_table(data_dir, name) for name in TABLES}
    for name, column in DATE_COLUMNS.items():
        tables[name] = [row for row in tables[name] if row[column] <= cutoff]
    return write_tables(output_dir, **tables)


def get_played_games_by_period(data_dir: str) -> tuple[dict[int, set], dict[int, set]]:
    """Return the games each player bet on before and on or after HISTORY_END, ignoring unknown players and games."""
    player_ids, game_ids = (
        {row["id"] for row in read_table(data_dir, name)}
        for name in ("players", "games")
    )
    history = defaultdict(set)
    holdout = defaultdict(set)
    for bet in read_table(data_dir, "game_transactions"):
        if bet["player_id"] in player_ids and bet["game_id"] in game_ids:
            (history if bet["game_date"] < recommendations.HISTORY_END else holdout)[
                bet["player_id"]
            ].add(bet["game_id"])
    return history, holdout


def get_recommendations(spark, data_dir: str) -> dict[int, list]:
    recs_by_player = defaultdict(list)
    for row in sorted(recommendations.game_recommendations(spark, data_dir).collect()):
        recs_by_player[row.player_id].append(row)
    return recs_by_player


def test_churn_candidates_and_labels(spark, data_dir):
    player_ids = {row["id"] for row in read_table(data_dir, "players")}
    day_offsets = defaultdict(set)
    for bet in read_table(data_dir, "game_transactions"):
        day_offsets[bet["player_id"]].add((bet["game_date"] - churn.CUTOFF).days)
    active_players = {
        player for player in player_ids if day_offsets[player] & set(range(-59, 1))
    }

    rows = churn.churn_prediction(spark, data_dir).collect()
    assert sorted(row[:2] for row in rows) == sorted(
        (p, day_offsets[p].isdisjoint(range(1, 61))) for p in active_players
    )
    assert all(0 <= row.churn_probability <= 1 for row in rows)


def test_churn_meets_auc_and_calibration_targets_without_data_leakage(
    spark, sample_dir, tmp_path
):
    rows = churn.churn_prediction(spark, sample_dir).collect()
    churned = np.array([row.churned for row in rows])
    probability = np.array([row.churn_probability for row in rows])
    assert (probability[churned][:, None] > probability[~churned]).mean() >= 0.70
    assert probability.mean() == pytest.approx(churned.mean(), abs=0.1)

    cutoff_predictions_df = churn.churn_prediction(
        spark, write_snapshot_as_of(churn.CUTOFF, sample_dir, tmp_path)
    ).drop("churned")
    assert dict(cutoff_predictions_df.collect()) == pytest.approx(
        {row.player_id: row.churn_probability for row in rows}
    )


def test_segments_cover_active_players(spark, data_dir):
    expected = {
        row["player_id"]: [
            np.log1p(max(float(row[f"{metric}_usd"]), 0))
            for metric in ("deposits", "withdrawals", "bets")
        ]
        for row in as_dicts(
            run_sql(data_dir, SqlStatements()["player_lifetime_totals"])
        )
        if row["active_days"]
    }
    rows = player_segments(spark, data_dir).collect()
    assert sorted(row.player_id for row in rows) == sorted(expected)
    assert all(
        list(row[1:4]) == pytest.approx(expected[row.player_id])
        and 0 <= row.segment_no < 5
        for row in rows
    )


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    rows = np.array(player_segments(spark, sample_dir).collect())
    features = rows[:, 1:4]
    labels = rows[:, 4].astype(int)
    assert set(labels) == set(range(5))
    centroids = np.array([features[labels == label].mean(axis=0) for label in range(5)])
    assert (
        ((features[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == labels
    ).mean() >= 0.95
    assert ((features - centroids[labels]) ** 2).sum() <= 0.3 * (
        (features - features.mean(axis=0)) ** 2
    ).sum()


def test_recommendations_are_ranked_and_exclude_played_games(spark, data_dir):
    history, _ = get_played_games_by_period(data_dir)
    catalog = set().union(*history.values())
    recs_by_player = get_recommendations(spark, data_dir)
    assert set(recs_by_player) <= set(history)
    for player, played_games in history.items():
        rows, expected_count = recs_by_player[player], min(
            10, len(catalog - played_games)
        )
        assert [row.list_position for row in rows] == list(range(1, expected_count + 1))
        assert (
            len({row.game_id for row in rows} & (catalog - played_games))
            == expected_count
        )
        assert [row.score for row in rows] == sorted(
            (row.score for row in rows), reverse=True
        )


def test_recommendations_outperform_popularity_baseline(spark, sample_dir):
    history, holdout = get_played_games_by_period(sample_dir)
    player_counts = Counter(
        game for played_games in history.values() for game in played_games
    )
    popular_games = sorted(player_counts, key=lambda game: (-player_counts[game], game))
    recs_by_player = get_recommendations(spark, sample_dir)
    hits = sum(
        bool(holdout[player] & {row.game_id for row in recs_by_player[player]})
        for player in history
    )
    baseline_hits = sum(
        bool(
            holdout[player].intersection(
                [game for game in popular_games if game not in played_games][:10]
            )
        )
        for player, played_games in history.items()
    )
    assert hits >= 1.1 * baseline_hits > 0


def test_recommendations_are_independent_of_holdout_bets_and_slice_size(
    spark, sample_dir, tmp_path, monkeypatch
):
    def get_scores(data_dir: str) -> dict:
        return {
            row[:3]: row.score
            for rows in get_recommendations(spark, data_dir).values()
            for row in rows
        }

    expected = get_scores(sample_dir)
    monkeypatch.setattr(recommendations, "GAMES_PER_SLICE", 250)
    snapshot_dir = write_snapshot_as_of(
        recommendations.HISTORY_END - timedelta(days=1), sample_dir, tmp_path
    )
    assert get_scores(snapshot_dir) == pytest.approx(expected, abs=1e-5)


def test_forecast_outperforms_trailing_mean_baseline(spark, large_sample_dir):
    statement = f"SELECT fact, event_date, count(*) FROM ({SqlStatements()['all_facts']}) GROUP BY ALL"
    counts = Counter(
        {
            (fact, day): row_count
            for fact, day, row_count in as_tuples(run_sql(large_sample_dir, statement))
        }
    )
    trailing_days = [forecast.LAST_KNOWN_DAY - timedelta(days=n) for n in range(28)]
    trailing_mean = {
        fact: np.mean([counts[fact, day] for day in trailing_days])
        for fact in DATE_COLUMNS
    }

    rows = forecast.daily_volume_forecast(spark, large_sample_dir).collect()
    assert len(rows) == 84 and all(row.actual_rows == counts[row[:2]] for row in rows)
    total_abs_error = sum(abs(row.actual_rows - row.forecast_rows) for row in rows)
    assert total_abs_error <= 0.95 * sum(
        abs(row.actual_rows - trailing_mean[row.fact]) for row in rows
    )


def test_forecast_has_no_data_leakage(spark, data_dir, tmp_path):
    def get_forecasts(folder: str) -> dict:
        return {
            row[:2]: row.forecast_rows
            for row in forecast.daily_volume_forecast(spark, folder).collect()
        }

    full_data_forecasts = get_forecasts(data_dir)
    assert all(
        0 <= row_count < float("inf") for row_count in full_data_forecasts.values()
    )
    assert get_forecasts(
        write_snapshot_as_of(forecast.LAST_KNOWN_DAY, data_dir, tmp_path)
    ) == pytest.approx(full_data_forecasts)
