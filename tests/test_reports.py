from datetime import date

import pyarrow.parquet as pq
import pytest

from ledgerflow.catalog import EXCHANGE_RATES, PLAYERS
from ledgerflow.sources.database import Database
from ledgerflow.sources.tables import Tables
from tests.support.datasets import write_tables
from tests.support.results import as_multiset

DAYS = ["2025-01-15", "2025-02-25", "2025-04-15"]
TABLES = {
    "players": [
        {"id": 1, "country": "DE"},
        {"id": 2, "country": "FR"},
        {"id": 3, "country": "AT"},
    ],
    "exchange_rates": [{"rate_date": day, "rate_to_usd": "3"} for day in DAYS],
    "deposits": [
        *({"id": n, "player_id": 1, "deposit_date": DAYS[0]} for n in range(1, 4)),
        {"id": 4, "player_id": 2, "deposit_date": DAYS[1], "amount": "30"},
        {"id": 5, "player_id": 3, "deposit_date": DAYS[2], "amount": "30"},
    ],
}


@pytest.fixture
def folder(tmp_path):
    return write_tables(tmp_path / "data", **TABLES)


@pytest.mark.parametrize("spec", [PLAYERS, EXCHANGE_RATES], ids=lambda spec: spec.name)
def test_dimensions_round_trip_through_database_with_partitioned_read(
    spark, sample_dir, spec
):
    database = Database.in_process(spark)
    source_df = Tables(spark, sample_dir)[spec.name]
    database.export(source_df, spec)
    result_df = database.read(spark, spec)
    assert (result_df.dtypes, as_multiset(result_df)) == (
        source_df.dtypes,
        as_multiset(source_df),
    )
    assert result_df.rdd.getNumPartitions() == database.connections
