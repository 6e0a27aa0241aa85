"""Helpers that convert query results to Python rows for order-independent comparison."""

from collections import Counter
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame


def as_dicts(result: DataFrame | pa.Table) -> list[dict]:
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in _as_table(result).to_pylist()
    ]


def as_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    return [tuple(row.values()) for row in as_dicts(result)]


def as_multiset(rows: DataFrame | pa.Table | Iterable[tuple]) -> Counter:
    """Count the occurrences of each row, rounding floats to 9 decimal places."""
    tuples = as_tuples(rows) if isinstance(rows, DataFrame | pa.Table) else rows
    return Counter(
        tuple(round(value, 9) if isinstance(value, float) else value for value in row)
        for row in tuples
    )


def read_table(data_dir: str, name: str) -> list[dict]:
    return as_dicts(pq.read_table(f"{data_dir}/{name}.parquet"))


def run_sql(data_dir: str, statement: str) -> pa.Table:
    with duckdb.connect() as connection:
        for file in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(file)).create_view(file.stem)
        return connection.sql(statement).to_arrow_table()


def assert_matches_sql(
    result: DataFrame | pa.Table, data_dir: str, statement: str
) -> None:
    actual = _as_table(result)
    expected = run_sql(data_dir, statement)
    assert _normalized_schema(actual) == _normalized_schema(expected)
    unexpected = as_multiset(actual) - as_multiset(expected)
    missing = as_multiset(expected) - as_multiset(actual)
    assert (
        not unexpected and not missing
    ), f"surplus {list(unexpected)[:3]}, missing {list(missing)[:3]}"


def final_plan(df: DataFrame) -> str:
    """Run the query and return its final physical plan after adaptive query execution (AQE)."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def _as_table(result: DataFrame | pa.Table) -> pa.Table:
    return result if isinstance(result, pa.Table) else result.toArrow()


def _normalize_value(value):
    return (
        value.astimezone(UTC) if isinstance(value, datetime) and value.tzinfo else value
    )


def _normalized_schema(table: pa.Table) -> list[tuple[str, str]]:
    """Return column names and types, ignoring the unit and display time zone of timestamps."""
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]
