"""Validate approximate aggregates and samples against exact results."""

from collections import defaultdict
from itertools import product
from math import ceil, floor

import pytest

from ledgerflow.plans.quality.profiles import (
    approx_active_players,
    approx_amount_quantiles,
    audit_sample,
)
from ledgerflow.sql_statements import SqlStatements
from tests.support.results import as_dicts, as_multiset, read_table, run_sql


@pytest.fixture(params=["large_sample_dir", "odd_dir"])
def folder(request) -> str:
    """Return each dataset directory: one large enough for sketches to approximate, and one with edge cases."""
    return request.getfixturevalue(request.param)


def get_values_by_stratum(data_dir: str, column: str) -> dict[tuple, list]:
    """Return the sorted values of a column, grouped by fact table, month and currency."""
    query = f"""
        SELECT fact, event_month, currency, list({column} ORDER BY {column}) AS found
        FROM ({SqlStatements()["all_facts"]}) GROUP BY ALL
    """
    return {
        tuple(row.values())[:3]: row["found"]
        for row in as_dicts(run_sql(data_dir, query))
    }


def test_approx_active_players_are_within_five_percent(spark, folder):
    country_by_player = {
        player["id"]: player["country"] for player in read_table(folder, "players")
    }
    groups = defaultdict(list)
    for (_, month, _), player_ids in get_values_by_stratum(folder, "player_id").items():
        month_labels = (f"{month:%Y-%m}", "ALL")
        for player_id in filter(country_by_player.get, player_ids):
            for group in product(month_labels, (country_by_player[player_id], "ALL")):
                groups[group].append(player_id)

    rows = approx_active_players(spark, folder).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (*group, len(player_ids)) for group, player_ids in groups.items()
    )
    for row in rows:
        assert row.active_players == pytest.approx(
            len(set(groups[row[:2]])), rel=0.05, abs=2
        )


def test_quantiles_are_observed_amounts_within_half_percent_rank_error(spark, folder):
    amounts = get_values_by_stratum(folder, "amount")
    rows = approx_amount_quantiles(spark, folder).collect()
    assert sorted(row[:4] for row in rows) == sorted(
        (*stratum, pct) for stratum in amounts for pct in (50, 90, 99)
    )
    for row in rows:
        sorted_amounts = amounts[row[:3]]
        quantile = row.pct / 100
        min_rank = floor((quantile - 0.005) * len(sorted_amounts))
        max_rank = ceil((quantile + 0.005) * len(sorted_amounts))
        assert (
            row.fact_rows == len(sorted_amounts)
            and row.amount in sorted_amounts[max(min_rank - 1, 0) : max_rank]
        )


def test_every_stratum_is_sampled_without_replacement(spark, folder):
    samples = defaultdict(list)
    for row in audit_sample(spark, folder).collect():
        samples[row[:3]].append(row)
    for stratum, ids in get_values_by_stratum(folder, "id").items():
        rows, distinct_ids = samples.pop(stratum), set(ids)
        assert (
            len({row.id for row in rows} & distinct_ids)
            == len(rows)
            == min(20, len(distinct_ids))
        )
        assert {row[4:] for row in rows} == {
            (len(distinct_ids), len(distinct_ids) / len(rows))
        }
    assert not samples


def test_sample_is_uniform_and_deterministic_per_seed(spark, sample_dir, settings):
    ids = {
        stratum: sorted(set(values))
        for stratum, values in get_values_by_stratum(sample_dir, "id").items()
    }
    rows = audit_sample(spark, sample_dir).collect()
    in_lower_half = [
        row.id < ids[row[:3]][row.stratum_ids // 2]
        for row in rows
        if row.stratum_ids >= 100
    ]
    assert (
        len(in_lower_half) > 1000
        and 0.45 < sum(in_lower_half) / len(in_lower_half) < 0.55
    )

    settings({"spark.sql.shuffle.partitions": "3"})
    assert (
        as_multiset(audit_sample(spark, sample_dir))
        == as_multiset(rows)
        != as_multiset(audit_sample(spark, sample_dir, seed=1))
    )
