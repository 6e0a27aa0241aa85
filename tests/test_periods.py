from datetime import UTC, date, datetime

import pytest

from ledgerflow.errors import PeriodError
from ledgerflow.functions.periods import ALL_TIME, Period


def test_lookback_includes_today():
    assert Period.requested(lookback_days=7, today=date(2025, 3, 3)) == Period(
        date(2025, 2, 25), date(2025, 3, 3)
    )
    assert Period.requested(lookback_days="1", today=date(2025, 3, 3)).start == date(
        2025, 3, 3
    )
    assert (
        Period.requested(lookback_days=10**9, today=date(2025, 3, 3)).start == date.min
    )


def test_today_defaults_to_utc_date():
    before = datetime.now(UTC).date()
    assert before <= Period.requested(lookback_days=1).end <= datetime.now(UTC).date()


@pytest.mark.parametrize("nothing", [0, None, "", " "])
def test_blank_requests_are_unbounded(nothing):
    assert Period.requested(" ", None, nothing) == ALL_TIME


def test_bounds_accept_strings_and_datetimes():
    period = Period.requested(" 2025-1-5 ", datetime(2025, 2, 1, 23, 59))
    assert period == Period(date(2025, 1, 5), date(2025, 2, 1))


@pytest.mark.parametrize(
    "request_",
    [
        ("2025-02-01", "2025-01-31", 0),
        ("2025-01-01", None, 7),
        (None, None, -1),
        (None, None, "week"),
        ("5.1.2025",),
    ],
)
def test_invalid_requests_raise_period_error(request_):
    with pytest.raises(PeriodError):
        Period.requested(*request_)


def test_whole_months_and_overlap():
    months = Period.requested("2024-01-20", "2024-02-10").whole_months()
    assert months == Period(date(2024, 1, 1), date(2024, 2, 29))
    assert months.overlap(Period.requested("2024-02-29")) == Period(
        date(2024, 2, 29), date(2024, 2, 29)
    )
    assert months.overlap(Period.requested("2024-03-01")) is None
    assert ALL_TIME.whole_months() == ALL_TIME
