"""Test that replayed loads and runs match the row-by-row reference model of the loading rules."""

import csv
import io
from collections import defaultdict

import pytest

from ledgerflow.catalog import TABLES
from tests.support.results import as_multiset, read_table
from tests.support.row_model import ReferenceModel


def group_rows(rows, key_func) -> dict:
    groups = defaultdict(list)
    for row in rows:
        groups[key_func(row)].append(row)
    return groups


def get_total_amount_and_last_loaded_at(rows) -> tuple:
    return sum(row["amount"] for row in rows), max(row["loaded_at"] for row in rows)


@pytest.mark.parametrize(
    ("job", "table"), [(f"load_{table}", table) for table in TABLES]
)
def test_feed_replay_matches_reference_model(data_dir, result, table):
    model = ReferenceModel(data_dir)
    model.replay(table)
    expected = [
        tuple(row[column] for column in TABLES[table].stored_columns)
        for row in model.tables[table]
    ]
    assert as_multiset(result) == as_multiset(expected)
