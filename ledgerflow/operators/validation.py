"""Validation of feed records against their feed spec.

Records have one string column per feed field, plus their line number in ``line``. Functions that take
``batch`` validate multiple batches at once, using those columns as the batch key.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Iterable, Sequence
from contextlib import AbstractContextManager
from functools import cache, lru_cache
from itertools import starmap

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.functions.periods import ALL_TIME, Period
from ledgerflow.functions.rules import FieldRule
from ledgerflow.functions.text import casefold_key, trim_whitespace
from ledgerflow.operators.keys import first_per_key, find_duplicates
from ledgerflow.runtime import cached, materialize, union_all
from ledgerflow.specs import Feed, Field, UniqueInBatch


def parse(records: DataFrame, fields: Iterable[Field]) -> DataFrame:
    """Replace each field's text with its typed value, or with null if the text is invalid."""
    trim_exprs, parse_exprs = _parsing_steps(tuple(fields))
    return records.withColumns(trim_exprs).withColumns(parse_exprs)


def parse_with_raw(records: DataFrame, feed: Feed) -> DataFrame:
    """Parse a feed's records, preserving the original field values in the ``raw`` struct."""
    return parse(records.withColumn("raw", F.struct(*feed.headers)), feed.fields)


def parse_and_cache(
    records: DataFrame, feed: Feed, eager: bool = False
) -> AbstractContextManager[DataFrame]:
    """Parse a feed's records and cache them within a ``with`` block. Only invalid records retain ``raw``."""
    parsed = parse_with_raw(records, feed)
    return cached(
        parsed.withColumn("raw", F.when(~all_valid(feed.headers), F.col("raw"))), eager
    )


def all_valid(columns: Iterable[str]) -> Column:
    """Return whether all the given fields of a parsed record are valid."""
    return F.expr(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def where_parsed(
    parsed: DataFrame, condition: Column, columns: Collection[str]
) -> DataFrame:
    """Filter records on their parsed ``columns`` while blocking predicate pushdown.

    Spark would push a plain filter, and any later filter on these columns, below the parsing projection and
    parse twice. Predicates on generator output aren't pushed down, so the columns go through a generator.
    """
    filtered_cols = F.inline(F.when(condition, F.array(F.struct(*columns))))
    return parsed.select(
        *(name for name in parsed.columns if name not in columns), filtered_cols
    )


def valid_records(records: DataFrame, fields: Sequence[Field]) -> DataFrame:
    """Parse the given fields and return the records where all are valid. Does not check for duplicates."""
    columns = [field.column for field in fields]
    return where_parsed(parse(records, fields), all_valid(columns), columns)


def validate_fields(
    records: DataFrame, fields: Sequence[Field], batch: Sequence[str] = ()
) -> DataFrame:
    """Return one row per record and field, with ``column_name`` and a ``parsed`` value or an error ``message``."""
    field_structs = (
        F.struct(
            F.lit(field.column).alias("column_name"),
            trim_whitespace(F.col(field.column)).alias("text"),
        )
        for field in fields
    )
    return (
        records.select(*batch, "line", F.inline(F.array(*field_structs)))
        .withColumn("parsed", _by_rule(fields, lambda rule: rule.value(F.col("text"))))
        .withColumn(
            "message", F.when(F.col("parsed").isNull(), _error_message(tuple(fields)))
        )
        .drop("text")
    )


def in_period(feed: Feed, period: Period) -> Column:
    """Return whether a parsed record falls within the period. Always true for feeds without a period column."""
    if feed.period_column is None or period == ALL_TIME:
        return F.lit(True)
    return F.coalesce(period.contains(feed.period_column), F.lit(False))


def validate_batches(
    parsed: DataFrame, feed: Feed, period: Period = ALL_TIME, batch: Sequence[str] = ()
) -> DataFrame:
    """Return each batch's ``source_rows`` and ``period_rows`` counts and its validity flag, ``sound``.

    A batch is valid if and only if ``find_violations`` returns nothing for it, but this check needs neither
    raw text nor line numbers.
    """
    always_checked_cols = [
        field.column for field in feed.fields if not feed.skips_outside_period(field)
    ]
    is_in_period = in_period(feed, period)
    is_invalid_record = ~all_valid(always_checked_cols) | (
        is_in_period & ~all_valid(feed.headers)
    )
    is_valid_batch = F.count_if(is_invalid_record) == 0
    for check in feed.no_repeats:
        key = (
            *check.per,
            F.when(_check_applies(check, feed, period), _comparison_key(check)),
        )
        is_valid_batch &= F.count_distinct(*key) == F.count_if(
            _in_uniqueness_scope(check, feed, period)
        )
    return parsed.groupBy(*batch).agg(
        F.count("*").alias("source_rows"),
        F.count_if(is_in_period).alias("period_rows"),
        is_valid_batch.alias("sound"),
    )


def find_violations(
    parsed: DataFrame, feed: Feed, period: Period = ALL_TIME, batch: Sequence[str] = ()
) -> DataFrame:
    """Return every failed check for records from ``parse_with_raw`` or ``parse_and_cache``.

    The result has ``line``, ``check_no`` (the check's index in the feed), ``column_name``, ``problem`` ("invalid" or
    "repeated"), the original ``raw_value`` and a ``message``. A duplicate without ``raw`` reports its parsed value.
    """
    candidates = materialize(
        _violation_candidates(parsed, feed, period, batch), "violations"
    )
    duplicates = find_duplicates(
        candidates.filter("is_key"), ["key", "check_no", *batch]
    )
    return _format_violations(
        union_all([candidates.filter("NOT is_key"), duplicates]), feed, batch
    )


def first_violation_candidates(
    parsed: DataFrame, feed: Feed, period: Period = ALL_TIME, batch: Sequence[str] = ()
) -> DataFrame:
    """Return each field's first invalid value and each key's first duplicate: a batch's possible first violations.

    Nothing is materialized, and each task emits only the two lowest line numbers per key, however frequent the key.
    """
    # The hash is only there to speed up the sort.
    candidates = _violation_candidates(parsed, feed, period, batch).withColumn(
        "hash", F.xxhash64("key")
    )
    key_window = Window.partitionBy("hash", "key", "check_no", *batch).orderBy("line")
    first_line = F.first("line").over(
        key_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    ranked = candidates.withColumns(
        {"place": F.row_number().over(key_window), "first_line": first_line}
    )
    return _format_violations(
        ranked.filter("place <= 2 AND place = if(is_key, 2, 1)"), feed, batch
    )


def first_violations(violations: DataFrame, batch: Sequence[str] = ()) -> DataFrame:
    """Return the violation that aborts each batch's load: the first failed check of its first invalid record."""
    return first_per_key(violations, batch, ["line", "check_no"]).filter(
        "line IS NOT NULL"
    )


def describe_violation() -> Column:
    """Format a violation as a one-line message for logs or the feed's sender."""
    value = F.coalesce("raw_value", F.lit(""))
    return F.format_string(
        "line %d, column %s: %s (got '%s')", "line", "column_name", "message", value
    )


@cache
def _parsing_steps(
    fields: tuple[Field, ...],
) -> tuple[dict[str, Column], dict[str, Column]]:
    """Build separate trim and parse projections so that each field is trimmed only once. Cached per feed."""
    trim_exprs = {
        field.column: trim_whitespace(F.col(field.column)) for field in fields
    }
    return trim_exprs, {
        field.column: field.rule.value(F.col(field.column)) for field in fields
    }


@cache
def _error_message(fields: tuple[Field, ...]) -> Column:
    return _by_rule(fields, lambda rule: rule.message(F.col("text")))


def _by_rule(
    fields: Iterable[Field], build_expr: Callable[[FieldRule], Column]
) -> Column:
    """Apply ``build_expr`` to the rule of the field named in each row's ``column_name``."""
    cols_by_rule = defaultdict(list)
    for field in fields:
        cols_by_rule[field.rule].append(field.column)
    if len(cols_by_rule) == 1:
        return build_expr(*cols_by_rule)
    return F.coalesce(
        *(
            F.when(F.col("column_name").isin(names), build_expr(rule))
            for rule, names in cols_by_rule.items()
        )
    )


def _violation_candidates(
    parsed: DataFrame, feed: Feed, period: Period, batch: Sequence[str]
) -> DataFrame:
    """Emit a row per invalid field and an ``is_key`` row per value that must be unique, in a single pass."""
    return parsed.select(*batch, "line", _explode_check_results(feed, period)).filter(
        "check_no IS NOT NULL"
    )


@lru_cache
def _explode_check_results(feed: Feed, period: Period) -> Column:
    def build_check_result(check_no: int, check: Field | UniqueInBatch) -> Column:
        if is_key := isinstance(check, UniqueInBatch):
            value = (
                F.to_json(F.struct(*check.per, _comparison_key(check)))
                if check.per
                else _comparison_key(check)
            )
            is_candidate = _in_uniqueness_scope(check, feed, period)
            key = value.cast("string")
        else:
            is_candidate = F.isnull(check.column) & _check_applies(check, feed, period)
            key = F.lit("")
        raw_value = F.expr(
            f"coalesce(raw.`{check.column}`, string(`{check.column}`))"
        ).alias("raw_value")
        check_metadata = F.lit(check_no).alias("check_no"), F.lit(is_key).alias(
            "is_key"
        )
        return F.when(
            is_candidate, F.struct(key.alias("key"), *check_metadata, raw_value)
        )

    return F.inline(F.array(*starmap(build_check_result, enumerate(feed.checks))))


def _format_violations(
    violations: DataFrame, feed: Feed, batch: Sequence[str]
) -> DataFrame:
    column_name = F.lit([check.column for check in feed.checks])[F.col("check_no")]
    enriched = violations.withColumns(
        {"column_name": column_name, "text": trim_whitespace(F.col("raw_value"))}
    )
    problem = (
        F.when(F.col("is_key"), UniqueInBatch.problem)
        .otherwise(Field.problem)
        .alias("problem")
    )
    duplicate_message = F.when(
        F.col("is_key"), F.format_string("repeats line %d", "first_line")
    )
    message = duplicate_message.otherwise(_error_message(tuple(feed.fields))).alias(
        "message"
    )
    return enriched.select(
        *batch, "line", "check_no", "column_name", problem, "raw_value", message
    )


def _check_applies(check: Field | UniqueInBatch, feed: Feed, period: Period) -> Column:
    return in_period(feed, period) if feed.skips_outside_period(check) else F.lit(True)


def _in_uniqueness_scope(check: UniqueInBatch, feed: Feed, period: Period) -> Column:
    """Return whether a record is subject to the uniqueness check."""
    return all_valid(check.columns) & _check_applies(check, feed, period)


def _comparison_key(check: UniqueInBatch) -> Column:
    return casefold_key(F.col(check.column)) if check.caseless else F.col(check.column)
