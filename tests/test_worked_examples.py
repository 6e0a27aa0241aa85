"""Test job boundary conditions on small inputs with hand-calculated expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from ledgerflow.jobs import JOBS
from tests.support.datasets import STORED_AT, write_tables
from tests.support.results import as_tuples

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))
FIRST_BATCH, SECOND_BATCH, THIRD_BATCH = (
    STORED_AT + timedelta(days=days) for days in (1, 2, 3)
)


def day(day_number: int) -> date:
    """Convert a day number to a date, where day 1 is 2025-01-01 and day 32 is 2025-02-01."""
    return JANUARY + timedelta(days=day_number - 1)


def make_deposit(day_number: int, amount: str = "1", **overrides) -> dict:
    return {"id": 1, "deposit_date": day(day_number), "amount": amount, **overrides}


def make_withdrawal(day_number: int, amount: str = "1", **overrides) -> dict:
    return {"id": 1, "withdrawal_date": day(day_number), "amount": amount, **overrides}


def make_bet(day_number: int, amount: str = "1", **overrides) -> dict:
    return {"id": 1, "game_date": day(day_number), "amount": amount, **overrides}


def make_exchange_rates(rates_by_day: dict[int, str]) -> list[dict]:
    return [
        {"rate_date": day(day_number), "rate_to_usd": rate}
        for day_number, rate in rates_by_day.items()
    ]


def make_rate_feed_record(batch_at, line: int, day_number: int, rate: str) -> dict:
    return {
        "batch_at": batch_at,
        "line": line,
        "rate_date": str(day(day_number)),
        "currency": "usd",
        "rate_to_usd": rate,
    }


def make_player_feed_record(
    batch_at, line: int, country: str, player_id: str = "1"
) -> dict:
    fields = {
        "id": player_id,
        "registration_date": "2020-1-1",
        "registration_type": "Standard",
        "country": country,
    }
    return {"batch_at": batch_at, "line": line, **fields}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a job runner that returns sorted rows. Inputs default to one player and an exchange rate of 1."""
    default_tables = {
        "players": [{"id": 1}],
        "exchange_rates": make_exchange_rates(dict.fromkeys(range(-400, 100), "1")),
    }

    def run_job(
        job_name: str, columns: str = "*", job_args: tuple = (), **tables: list[dict]
    ) -> list[tuple]:
        result_df = JOBS[job_name](
            spark, write_tables(tmp_path, **default_tables | tables), *job_args
        )
        return sorted(as_tuples(result_df.select(*columns.split())))

    return run_job


def test_rate_jumps_are_flagged_only_above_threshold(run):
    actual = run(
        "rate_jumps",
        "rate_date delivered previous_date",
        exchange_rates=make_exchange_rates(
            {1: "100", 2: "102", 5: "99.999999", 6: "1"}
        ),
        rate_feed=[
            make_rate_feed_record(FIRST_BATCH, 2, 6, "100"),
            make_rate_feed_record(FIRST_BATCH, 3, 7, "0.01"),
        ],
    )
    assert actual == [(day(5), False, day(2)), (day(7), True, day(6))]


def test_duplicate_ids_are_classified_by_type(run):
    deposits = [
        *(make_deposit(1, id=1), make_deposit(1, id=1, loaded_at=FIRST_BATCH)),
        *(make_deposit(1, id=2), make_deposit(1, "1.01", id=2)),
        *(make_deposit(31, id=3), make_deposit(32, id=3), make_deposit(1, id=4)),
    ]
    actual = run(
        "repeated_fact_ids",
        "id repeat_kind stored_rows",
        deposits=deposits,
        withdrawals=[make_withdrawal(1, id=4)],
    )
    assert actual == [(1, "copies", 2), (2, "versions", 2), (3, "several_months", 2)]


def test_rate_coverage_gap_spans_month_boundary(run):
    deposits = [
        make_deposit(29),
        make_deposit(31, "2"),
        make_deposit(33, "3"),
        make_deposit(35, "7"),
    ]
    assert run(
        "rate_coverage_gaps",
        deposits=deposits,
        exchange_rates=make_exchange_rates({29: "1", 34: "1"}),
    ) == [
        ("USD", day(30), day(33), 4, 2, 5),
        ("USD", day(35), day(35), 1, 1, 7),
    ]


def test_rates_are_filled_forward_but_not_backward(run):
    deposits = [make_deposit(day_number, "12") for day_number in (1, 2, 4, 9)]
    actual = run(
        "usd_with_carried_rates",
        deposits=deposits,
        exchange_rates=make_exchange_rates({2: "2", 5: "3"}),
    )
    assert actual == [("deposits", JANUARY, "USD", 1, 2, 1, 6 + 6 + 4, 6 + 4)]


def test_restatement_uses_only_latest_valid_changed_rates(run):
    rate_updates = [
        (FIRST_BATCH, 2, 1, "9"),
        (SECOND_BATCH, 2, 1, "3"),
        (THIRD_BATCH, 2, 1, "0"),
        (FIRST_BATCH, 3, 2, "2.0"),
    ]
    actual = run(
        "rate_restatement",
        deposits=[make_deposit(day_number, "12") for day_number in (1, 2, 3)],
        exchange_rates=make_exchange_rates({1: "2", 2: "2"}),
        rate_feed=[
            make_rate_feed_record(*update)
            for update in [*rate_updates, (FIRST_BATCH, 4, 3, "4")]
        ],
    )
    assert actual == [("deposits", JANUARY, "USD", 2, 1, 6, 4 + 3, 1)]


def test_negative_balance_is_revalued_at_closing_rate_and_truncated_toward_zero(run):
    actual = run(
        "currency_revaluation",
        deposits=[make_deposit(1, "4")],
        withdrawals=[make_withdrawal(1, "6")],
        exchange_rates=make_exchange_rates({1: "2", 30: "3", 32: "9"}),
    )
    assert actual == [
        (JANUARY, "USD", -2, -1, 3, Decimal("-0.666666"), Decimal("0.333334"))
    ]


def test_recent_deposits_use_30_day_rolling_window(run):
    actual = run(
        "player_running_net",
        deposits=[make_deposit(1, "10"), make_deposit(30)],
        withdrawals=[make_withdrawal(31, "20")],
    )
    assert actual == [
        (1, day(1), 10, 10, 10),
        (1, day(30), 1, 11, 11),
        (1, day(31), -20, -9, 1),
    ]


def test_low_turnover_is_flagged_only_below_recent_deposits(run):
    withdrawals = [make_withdrawal(30), make_withdrawal(31)]
    actual = run(
        "withdrawal_turnover",
        deposits=[make_deposit(2, "5")],
        game_transactions=[make_bet(1, "5")],
        withdrawals=withdrawals,
    )
    assert actual == [(1, day(30), 1, 5, 5, False), (1, day(31), 1, 5, 0, True)]


def test_outliers_exceed_twenty_times_lower_median(run):
    eligible_group = [
        make_deposit(1, amount) for amount in ("1", "1", "2", "3", "40", "40.01")
    ]
    undersized_group = [
        make_deposit(1, amount, player_id=2) for amount in ("1", "1", "1", "999")
    ]
    actual = run(
        "deposit_outliers",
        "amount median_amount group_rows",
        deposits=eligible_group + undersized_group,
    )
    assert actual == [(Decimal("40.01"), 2, 6)]


def test_retention_uses_calendar_months_and_excludes_bets_before_registration(run):
    players = [{"id": n, "registration_date": day(31)} for n in (1, 2)]
    bets = [
        make_bet(30),
        make_bet(32),
        make_bet(33),
        make_bet(31, player_id=2),
        make_bet(59, player_id=2),
    ]
    actual = run("cohort_retention", players=players, game_transactions=bets)
    assert actual == [(JANUARY, 0, 2, 1, 0.5), (JANUARY, 1, 2, 2, 1.0)]


def test_funnel_counts_same_day_steps_but_not_out_of_order_steps(run):
    actual = run(
        "first_deposit_funnel",
        players=[{"id": n, "registration_date": day(5)} for n in (1, 2, 3)],
        deposits=[
            make_deposit(5),
            make_deposit(4, player_id=2),
            make_deposit(8, player_id=2),
        ],
        game_transactions=[make_bet(5), make_bet(7, player_id=2)],
        withdrawals=[make_withdrawal(5), make_withdrawal(9, player_id=2)],
    )
    assert actual == [("DE", "standard", 3, 2, 1, 1, 1.5)]


def test_longest_streak_tie_resolves_to_earliest(run):
    bets = [make_bet(day_number) for day_number in (1, 31, 32, 32, 34, 35)]
    assert run("betting_streaks", game_transactions=bets) == [
        (1, 5, 3, 2, day(31), day(32))
    ]


def test_id_is_unchanged_if_feed_record_matches_any_stored_version(run):
    fields = {
        "player_id": "1",
        "event_date": "2025-1-1",
        "provider_id": "1",
        "amount": "1",
        "currency": "usd",
    }
    feed_records = [
        {
            "feed": "deposits",
            "batch_at": FIRST_BATCH,
            "line": n + 1,
            "id": f"0{n}",
            **fields,
        }
        for n in (1, 2, 3)
    ]
    deposits = [
        make_deposit(1, id=1),
        make_deposit(1, "9", id=1),
        make_deposit(32, id=2),
        make_deposit(32, id=4),
    ]
    assert run(
        "feed_store_diff",
        "event_month diff_kind id_count",
        deposits=deposits,
        fact_feed=feed_records,
    ) == [
        (JANUARY, "changed", 1),
        (JANUARY, "new", 1),
        (JANUARY, "same", 1),
        (FEBRUARY, "not_sent", 1),
    ]
