"""Test fact repairs and quarantine releases on a small warehouse."""

from datetime import date, timedelta

import pytest

from ledgerflow.catalog import DEPOSITS, TABLES
from ledgerflow.sources.archive import Archive
from ledgerflow.sources.tables import Tables
from ledgerflow.warehouse.quarantine import (
    fact_quarantine,
    load_with_quarantine,
    release_quarantine,
)
from ledgerflow.warehouse.repair import quarantined_rows_table, repair_facts
from ledgerflow.warehouse.store import Warehouse
from tests.support.datasets import STORED_AT, write_tables
from tests.support.results import as_multiset

APRIL, MAY, JUNE = DAYS = [date(2025, month, 30) for month in (4, 5, 6)]
STORED_TABLES = {
    "providers": [{"id": 1, "provider_name": "Acme"}],
    "games": [{"id": 1}],
    "players": [{"id": 1}, {"id": 2}],
    "exchange_rates": [{"rate_date": day} for day in DAYS],
    "deposits": [
        *[{"id": 1, "deposit_date": APRIL}] * 2,
        {"id": 2, "deposit_date": APRIL, "player_id": 9},
        {"id": 3, "deposit_date": MAY, "player_id": 2},
    ],
    "game_transactions": [
        {"id": n, "game_date": day} for n, day in enumerate(DAYS, start=1)
    ],
}


def make_feed_record(feed: str, day_offset: int, line: int, **overrides: str) -> dict:
    defaults = {
        "player_id": "1",
        "event_date": str(JUNE),
        "provider_id": "1",
        "amount": "5",
        "currency": "USD",
    }
    metadata = {
        "feed": feed,
        "batch_at": STORED_AT + timedelta(days=day_offset),
        "line": line,
    }
    return {**metadata, **defaults, "game_id": "1", **overrides}


@pytest.fixture
def warehouse(spark, tmp_path):
    warehouse = Warehouse(spark, tmp_path / "store")
    warehouse.import_tables(
        Tables(spark, write_tables(tmp_path / "export", **STORED_TABLES))
    )
    return warehouse


@pytest.fixture
def load(spark, warehouse, tmp_path_factory):
    def load_row(table_name: str, **row) -> None:
        batch_df = Tables(
            spark, write_tables(tmp_path_factory.mktemp("batch"), **{table_name: [row]})
        )[table_name]
        warehouse.load(table_name, batch_df.select(*TABLES[table_name].columns))

    return load_row


def test_repair_retry_after_crash_does_not_duplicate_rows(warehouse, load, monkeypatch):
    table = warehouse.table("deposits")
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(table, "publish", lambda *_: 1 / 0)
        repair_facts(warehouse)
    load("deposits", id=4, deposit_date=JUNE)
    unaffected_paths = table.current_paths()[1:]

    assert [repair_facts(warehouse)["deposits"] for _ in range(2)] == [2, 0]
    quarantined_df = quarantined_rows_table(warehouse, DEPOSITS).read()
    assert as_multiset(quarantined_df.select("id", "reason")) == as_multiset(
        [(1, "superseded"), (2, "no_player")]
    )
    assert (
        as_multiset(table.read().select("id")) == as_multiset([(1,), (3,), (4,)])
        and table.current_paths()[1:] == unaffected_paths
    )
    load("deposits", id=5, deposit_date=APRIL)


def test_quarantine_release_publishes_latest_orphan_without_overwriting_newer_rows(
    spark, warehouse, load, tmp_path
):
    records = [
        make_feed_record("deposits", 1, 2, id="10", player_id="7", amount="1"),
        make_feed_record("deposits", 2, 3, id="10", player_id="7", amount="2"),
        make_feed_record("deposits", 1, 4, id="11", player_id="7"),
        make_feed_record("deposits", 2, 5, id="11", amount="3"),
        make_feed_record("deposits", 1, 6, id="12", player_id="8"),
        make_feed_record("deposits", 1, 7, id="x"),
    ]
    load_with_quarantine(
        warehouse,
        Archive(spark, write_tables(tmp_path / "feeds", fact_feed=records))[
            "fact_feed"
        ],
    )
    load("players", id=7)

    outcomes = [
        dict(release_quarantine(warehouse).select("line", "outcome").collect())
        for _ in range(2)
    ]
    assert outcomes == [
        {2: "superseded", 3: "released", 4: "outdated", 6: "no_player"},
        {6: "no_player"},
    ]
    assert as_multiset(
        warehouse["deposits"].filter("id >= 10").select("id", "amount")
    ) == as_multiset([(10, 2), (11, 3)])
    quarantined_df = fact_quarantine(warehouse).table.read()
    assert as_multiset(quarantined_df.select("id", "reason")) == as_multiset(
        [("12", "orphan"), ("x", "invalid")]
    )
