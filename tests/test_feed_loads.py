"""Tests for file rejection rules and their error messages. The invalid records are synthetic."""

import pytest

from ledgerflow.catalog import FEEDS
from ledgerflow.errors import BatchRejectedError
from ledgerflow.functions.periods import ALL_TIME, Period
from ledgerflow.sources.archive import Archive
from ledgerflow.warehouse.loads import accepted_file
from tests.support.deliveries import write_delivery
from tests.support.results import read_table

FEBRUARY = Period.requested("2025-02-01", "2025-02-28")


def count_accepted_rows(
    spark, tmp_path, feed: str, lines: list[str], period: Period
) -> int:
    folder = write_delivery(tmp_path / "feeds", **{feed: lines})
    with accepted_file(
        spark, folder / FEEDS[feed].file_name, FEEDS[feed], period
    ) as accepted_df:
        return accepted_df.count()


@pytest.mark.parametrize(
    ("feed", "line"),
    [
        ("deposits", "3,nobody,2025-01-10,1,-5,JPY"),
        ("exchange_rates", "2025-01-10,EUR,3"),
        ("exchange_rates", "2025-03-01,euro,0"),
    ],
)
def test_ignores_invalid_records_outside_period(spark, tmp_path, feed, line):
    assert count_accepted_rows(spark, tmp_path, feed, [line], FEBRUARY) == 1


def test_undated_feeds_ignore_period_filter(spark, tmp_path):
    assert count_accepted_rows(spark, tmp_path, "players", [], FEBRUARY) == 2


@pytest.mark.parametrize(
    ("feed", "lines", "period", "reason"),
    [
        (
            "deposits",
            ["01,1,2025-01-11,1,5,EUR"],
            FEBRUARY,
            "line 4, column id: repeats line 2",
        ),
        (
            "deposits",
            ["3,1,2025-01-32,1,5,EUR"],
            FEBRUARY,
            "line 4, column deposit_date",
        ),
        (
            "deposits",
            ["3,x,2025-01-10,1,5,EUR", "4,1,2025-02-10,1,1.005,EUR"],
            FEBRUARY,
            "line 5.*got '1.005'",
        ),
        ("deposits", [], Period.requested("2030-01-01"), "no records in the period"),
        (
            "exchange_rates",
            ["2025-2-10,eur,0"],
            FEBRUARY,
            "line 4, column currency: repeats line 3",
        ),
        (
            "withdrawals",
            ["2,1,2025-02-10,0,0,EUR"],
            ALL_TIME,
            "column provider_id: minimum is 1",
        ),
        (
            "game_transactions",
            ["2,1,2025-02-10,0,EUR,0,1"],
            ALL_TIME,
            "column amount: minimum is 0.01",
        ),
        (
            "providers",
            ["2,Straße", "3,STRASSE"],
            ALL_TIME,
            "line 4, column provider_name: repeats line 3",
        ),
        ("providers", ["1,"], ALL_TIME, "column provider_name: value is required"),
        ("players", ["3,never,gold,Germany"], ALL_TIME, "column registration_type"),
    ],
)
def test_rejects_file_with_first_error_of_first_invalid_record(
    spark, tmp_path, feed, lines, period, reason
):
    with pytest.raises(BatchRejectedError, match=reason):
        count_accepted_rows(spark, tmp_path, feed, lines, period)
