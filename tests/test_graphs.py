from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest

from ledgerflow.operators.graphs import connected_components, page_rank
from ledgerflow.plans.games.activity import game_switch_rank
from ledgerflow.runtime import create_local_df
from tests.support.results import read_table


def reference_page_rank(
    nodes: list[int], weights: dict[tuple[int, int], int]
) -> dict[int, float]:
    """Compute PageRank by solving the linear system for the stationary distribution."""
    transitions = np.zeros((len(nodes), len(nodes)))
    node_index = {node: index for index, node in enumerate(nodes)}
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def test_connected_components_of_chain_star_and_pair(spark):
    chain = list(range(600))
    star = list(range(1000, 1200))
    pair = [-(2**63), 2**63 - 1]
    edges = [
        *pairwise(chain),
        *((leaf, star[77]) for leaf in star),
        pair,
        pair[::-1],
        (5000, 5000),
    ]
    Random(0).shuffle(edges)
    members = connected_components(
        create_local_df(spark, edges, "source bigint, target bigint")
    ).collect()
    components = [
        sorted(node for node, label in members if label == component_id)
        for component_id in {label for _, label in members}
    ]
    assert sorted(components) == [pair, chain, star]


def test_page_rank_with_cycle_dangling_node_and_isolated_node(spark):
    weights = {(0, 1): 5, (1, 0): 1, (2, 0): 1, (2, 3): 3, (2, 2): 2}
    edges_df = create_local_df(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "source bigint, target bigint, weight int",
    )
    scores = dict(
        page_rank(spark.range(5).toDF("node"), edges_df, tolerance=1e-5).collect()
    )
    assert scores == pytest.approx(
        reference_page_rank(list(range(5)), weights), abs=1e-4
    )


def test_game_switch_rank_when_sequences_span_partitions(spark, data_dir, settings):
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.execution.arrow.maxRecordsPerBatch": "13",
        }
    )
    game_ids = [game["id"] for game in read_table(data_dir, "games")]
    bets = sorted(
        (bet["player_id"], bet["game_date"], bet["id"], bet["game_id"])
        for bet in read_table(data_dir, "game_transactions")
        if bet["game_id"] in game_ids
    )
    switches = [
        (prev[3], curr[3])
        for prev, curr in pairwise(bets)
        if prev[0] == curr[0] and prev[3] != curr[3]
    ]
    out_degree, in_degree = map(Counter, zip(*switches))

    rows = game_switch_rank(spark, data_dir).collect()
    assert sorted(row[:3] for row in rows) == sorted(
        (game, in_degree[game], out_degree[game]) for game in game_ids
    )
    scores = {row.game_id: row.score for row in rows}
    assert scores == pytest.approx(
        reference_page_rank(game_ids, Counter(switches)), rel=1e-7
    )
