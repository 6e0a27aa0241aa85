"""Strict parsers for feed fields, implemented as native Spark expressions.

A plain cast is too permissive for financial data: it rounds "1.005" and parses "2025" as a date. Each rule therefore
validates the format before casting. Rules expect trimmed, non-null strings.
"""

from dataclasses import dataclass
from decimal import Decimal
from typing import Protocol

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerflow.functions.text import matches_fully

LONG_MAX = 2**63 - 1

# Validation error messages reported to upstream producers.
REQUIRED = "value is required"
NOT_INTEGER = "expected integer"
NOT_DECIMAL = "expected decimal"
NOT_FINITE = "value must be finite"
NOT_DATE = "expected YYYY-MM-DD"
NOT_ALLOWED = "expected one of {}"
TOO_SMALL = "minimum is {}"
TOO_LARGE = "maximum is {}"
TOO_PRECISE = "maximum scale is {}"
TOO_LONG = "maximum length is {}"
OUT_OF_RANGE = "out of range"

_INTEGER = r"[+-]?[0-9]++"
_DECIMAL = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?"
_NOT_POSITIVE = r"-.*|\+?[0.]*+(?:[eE].*)?"
_NON_FINITE = r"(?i)[+-]?(?:nan|inf|infinity)"
_DATE = r"(?!0000)[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}"


class FieldRule(Protocol):
    """A parsing and validation rule for a single field."""

    def value(self, text: Column) -> Column:
        """Return the parsed value, or null if the text fails validation."""

    def message(self, text: Column) -> Column:
        """Return the validation error message. Only meaningful where ``value`` is null."""


@dataclass(frozen=True)
class IntegerRule:
    """Accepts an optionally signed integer in ASCII digits, within inclusive bounds."""

    minimum: int = 1
    maximum: int = LONG_MAX

    def value(self, text: Column) -> Column:
        parsed = F.when(matches_fully(text, _INTEGER), text).try_cast("long")
        return F.when(parsed.between(self.minimum, self.maximum), parsed)

    def message(self, text: Column) -> Column:
        is_below_minimum = F.coalesce(
            text.try_cast("long") < self.minimum, text.startswith("-")
        )
        return (
            F.when(~matches_fully(text, _INTEGER), NOT_INTEGER)
            .when(is_below_minimum, TOO_SMALL.format(self.minimum))
            .otherwise(TOO_LARGE.format(self.maximum))
        )


@dataclass(frozen=True)
class DecimalRule:
    """Accepts a number that fits ``decimal(precision, scale)`` as written, so it may be padded but is never rounded.

    ``minimum`` is a positive lower bound, or None to allow zero and negative numbers as well.
    """

    precision: int
    scale: int
    minimum: Decimal | None = None

    def __post_init__(self):
        if self.minimum is not None and self.minimum <= 0:
            raise ValueError("a decimal rule's minimum must be positive, or None")

    def value(self, text: Column) -> Column:
        is_plain_format = matches_fully(text, rf"[0-9]++\.?[0-9]{{0,{self.scale}}}")
        is_general_format = matches_fully(text, _DECIMAL) & _parse_scale(text).between(
            -self.precision, self.scale
        )
        parsed = F.when(is_plain_format | is_general_format, text).try_cast(
            f"decimal({self.precision},{self.scale})"
        )
        max_value = Decimal(f"{'9' * self.precision}E-{self.scale}")
        return F.when(
            parsed.between(self.minimum or max_value.copy_negate(), max_value), parsed
        )

    def message(self, text: Column) -> Column:
        message = F.when(matches_fully(text, _NON_FINITE), NOT_FINITE).when(
            ~matches_fully(text, _DECIMAL), NOT_DECIMAL
        )
        if self.minimum is not None:
            message = message.when(
                _is_below(text, self.minimum), TOO_SMALL.format(f"{self.minimum:f}")
            )
        exceeds_scale = _parse_scale(text) > self.scale
        return message.when(exceeds_scale, TOO_PRECISE.format(self.scale)).otherwise(
            OUT_OF_RANGE
        )


@dataclass(frozen=True)
class DateRule:
    """Accepts a valid Gregorian date in YYYY-MM-DD format; month and day may be a single digit."""

    def value(self, text: Column) -> Column:
        return F.when(matches_fully(text, _DATE), text.try_cast("date"))

    def message(self, text: Column) -> Column:
        return F.lit(NOT_DATE)


@dataclass(frozen=True)
class TextRule:
    """Accepts a non-empty string, limited to ``max_length`` code points if set."""

    max_length: int | None = None

    def value(self, text: Column) -> Column:
        is_valid_length = (
            F.lit(True)
            if self.max_length is None
            else F.length(text) <= self.max_length
        )
        return F.when((text != "") & is_valid_length, text)

    def message(self, text: Column) -> Column:
        return F.when(text == "", REQUIRED).otherwise(TOO_LONG.format(self.max_length))


@dataclass(frozen=True)
class EnumRule:
    """Accepts one of the ``allowed`` values after normalizing to uppercase, or to lowercase if ``upper`` is false."""

    allowed: tuple[str, ...]
    upper: bool = True

    def value(self, text: Column) -> Column:
        normalized = F.upper(text) if self.upper else F.lower(text)
        return F.when(text.isin(*self.allowed), text).when(
            normalized.isin(*self.allowed), normalized
        )

    def message(self, text: Column) -> Column:
        return F.when(text == "", REQUIRED).otherwise(
            NOT_ALLOWED.format(sorted(self.allowed))
        )


@dataclass(frozen=True)
class LetterCodeRule:
    """Accepts a fixed-length code of Unicode letters and uppercases it. ``complaint`` is the error message."""

    length: int
    complaint: str

    def value(self, text: Column) -> Column:
        code = F.upper(text)
        return F.when(matches_fully(code, rf"\p{{L}}{{{self.length}}}"), code)

    def message(self, text: Column) -> Column:
        return F.when(text == "", REQUIRED).otherwise(self.complaint)


def _parse_scale(text: Column) -> Column:
    """Return the scale (fractional digits minus exponent) as a double, since the exponent can be arbitrarily long."""
    fraction_digits = F.length(F.regexp_extract(text, r"\.([0-9]*)", 1))
    exponent = F.regexp_extract(F.concat(text, F.lit("e0")), r"[eE]([+-]?[0-9]+)", 1)
    return fraction_digits - exponent.cast("double")


def _is_below(text: Column, bound: Decimal) -> Column:
    """Check whether a decimal string of any length is below a positive bound, comparing magnitude and then digits."""
    digits = F.regexp_replace(text, r"\A[+-]?[0.]*|\.|[eE].*", "")
    magnitude = F.length(digits) - _parse_scale(text) - 1
    bound_digits = "".join(map(str, bound.as_tuple().digits)).rstrip("0")
    is_smaller = F.struct(magnitude, digits) < F.struct(
        F.lit(float(bound.adjusted())), F.lit(bound_digits)
    )
    return matches_fully(text, _NOT_POSITIVE) | is_smaller
