"""Exact monetary arithmetic. Spark rounds on decimal division and casts, but the ledger requires truncation."""

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

USD = "decimal(38,6)"
CENTS_TYPE = "decimal(38,2)"
MILLIONTH = Decimal("0.000001")

# Below this limit, the amount in cents times 10^10 fits in a 64-bit integer.
_LONG_DIVISION_LIMIT = 9_000_000


def to_usd(amount: Column, rate: Column) -> Column:
    """Return ``amount / rate`` truncated toward zero to scale 6, given a scale-2 amount and a positive scale-6 rate.

    Typical amounts use 64-bit integer division, which is several times faster than decimal division. For larger
    amounts, the remainder is subtracted first so that the decimal quotient needs no rounding.
    """
    scaled_amount = (amount * 100).cast("long") * 10**10
    usd_micros = F.call_function("div", scaled_amount, (rate * 10**6).cast("long"))
    fast_usd = usd_micros.cast("decimal(19,0)") * F.lit(MILLIONTH)

    widened_amount = amount.cast("decimal(27,2)")
    fallback_usd = (widened_amount - widened_amount % (rate * F.lit(MILLIONTH))) / rate
    return F.when(F.abs(amount) < _LONG_DIVISION_LIMIT, fast_usd.cast(USD)).otherwise(
        fallback_usd.cast(USD)
    )


def truncate_to_cents(usd: Column) -> Column:
    """Truncate a USD value toward zero to 2 decimal places."""
    return F.when(usd < 0, F.ceil(usd, 2)).otherwise(F.floor(usd, 2)).cast(CENTS_TYPE)


def zero_if_null(value: Column | str) -> Column:
    """Replace null with a zero of the same type."""
    return F.coalesce(value, F.lit(0))


def sum_or_zero(value: Column | str, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if there are none."""
    value = F.col(value) if isinstance(value, str) else value
    return zero_if_null(F.sum(value if where is None else F.when(where, value)))
