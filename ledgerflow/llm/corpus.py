"""Shared utilities for corpus operators: row locators and skew-resistant joins."""

from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.runtime import materialize, new_scratch_path

# Row limit for broadcasting ids, digests or locators. Each row is at most a few hundred bytes.
MAX_BROADCAST_ROWS = 250_000

ROW_LOCATOR_TYPE = "struct<file:string,row:bigint>"


def empty_if_null(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return F.coalesce(F.col(column).cast("string"), F.lit(""))


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only. Pure ASCII text uses ``lower``, which is much faster than ``translate``."""
    is_ascii = F.octet_length(text) == F.length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Count a narrow, materialized DataFrame and add a broadcast hint if it is small. Larger ones use a shuffle join."""
    return F.broadcast(df) if df.count() <= MAX_BROADCAST_ROWS else df


def salted_left_join(
    df: DataFrame, lookup_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Left-join a narrow DataFrame to a lookup with one row per key, salting to spread hot keys across partitions.

    Lookup rows are replicated only for the salts that occur with their key, so rare keys don't fan out.
    """
    salt = F.pmod(
        F.xxhash64(*df.columns), F.lit(get_shuffle_partitions(df.sparkSession))
    )
    salted_df = df.withColumn("salt", salt)
    replicated_df = (
        salted_df.select(*join_keys, "salt").distinct().join(lookup_df, list(join_keys))
    )
    return salted_df.join(replicated_df, [*join_keys, "salt"], "left").drop("salt")


def get_row_locator(scan_df: DataFrame) -> Column:
    """Return a struct of the ``file`` path and ``row`` index for each row of a Parquet scan."""
    metadata = scan_df.metadataColumn("_metadata")
    return F.struct(
        metadata["file_path"].alias("file"), metadata["row_index"].alias("row")
    )


@dataclass(frozen=True)
class StoredRows:
    """Parquet-backed rows. Locators are unique even with null or duplicate ids, and are stable across task retries."""

    path: str
    rows: DataFrame

    @classmethod
    def of(cls, df: DataFrame) -> "StoredRows":
        """Reuse the source file or directory if ``df`` is a plain Parquet scan, otherwise write it to scratch space."""
        spark = df.sparkSession
        if not (path := _get_scan_path(df)):
            path = new_scratch_path(spark, "documents")
            df.write.parquet(path)
        return cls(path, spark.read.schema(df.schema).parquet(path))

    def located(self, *columns: Column | str) -> DataFrame:
        """Select each row's ``locator`` followed by the given columns."""
        return self.rows.select(get_row_locator(self.rows).alias("locator"), *columns)

    def without(self, excluded_df: DataFrame) -> DataFrame:
        """Anti-join the rows against the ``locator`` column of ``excluded_df``, preserving all columns."""
        locators_df = broadcast_if_small(
            materialize(excluded_df.select("locator"), "dropped")
        )
        return self.rows.join(
            locators_df,
            get_row_locator(self.rows) == locators_df["locator"],
            "left_anti",
        )


def _get_scan_path(df: DataFrame) -> str | None:
    """Return the source path if ``df`` is a plain ``spark.read.parquet(path)``, otherwise None."""
    plan = df._jdf.queryExecution().analyzed()
    if (
        plan.nodeName() != "LogicalRelation"
        or plan.relation().toString().lower() != "parquet"
    ):
        return None
    root_paths = plan.relation().location().rootPaths()
    options = plan.relation().options()
    return (
        root_paths.head().toString()
        if root_paths.size() == 1 and options.size() <= options.contains("path")
        else None
    )
