"""Parsed views of the archived feed records, validated per record rather than per batch."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerflow.catalog import BETS
from ledgerflow.functions.dates import month_start
from ledgerflow.operators.keys import last_per_key
from ledgerflow.operators.validation import (
    all_valid,
    parse,
    valid_records,
    where_parsed,
)
from ledgerflow.sources.archive import ARCHIVED_FEEDS, Archive
from ledgerflow.sources.tables import FACT_KEY
from ledgerflow.specs import LOADED_AT, MONTH

# Later batches take precedence, then later lines within a batch.
ARRIVAL_ORDER = ("batch_at", "line")

# The fact feeds use the same rules for shared columns, and the bets feed has every column.
WIDEST_FACT_FEED = ARCHIVED_FEEDS[BETS.name]


def to_widest_feed_schema(records: DataFrame) -> DataFrame:
    """Set a valid placeholder ``game_id`` on payments so that all three fact feeds can be validated in one pass."""
    return records.withColumn(
        "game_id", F.when(F.col("feed") == BETS.name, F.col("game_id")).otherwise("1")
    )


def parse_fact_records(records: DataFrame) -> DataFrame:
    """Parse the records of all three fact feeds and add a ``valid`` flag.

    The result uses the common fact table schema, with ``feed`` as ``fact`` and ``batch_at`` as the load time.
    """
    derived_cols = {
        "valid": all_valid(WIDEST_FACT_FEED.headers),
        "game_id": F.when(F.col("feed") == BETS.name, F.col("game_id")),
        MONTH: month_start("event_date"),
        LOADED_AT: F.col("batch_at"),
    }
    parsed = parse(to_widest_feed_schema(records), WIDEST_FACT_FEED.fields)
    return parsed.withColumns(derived_cols).withColumnRenamed("feed", "fact")


def valid_fact_records(records: DataFrame) -> DataFrame:
    return where_parsed(
        parse_fact_records(records), F.col("valid"), [*WIDEST_FACT_FEED.headers, MONTH]
    ).drop("valid")


def latest_fact_records(records: DataFrame) -> DataFrame:
    """Return the latest valid record for each fact table and id."""
    return last_per_key(valid_fact_records(records), FACT_KEY, ARRIVAL_ORDER)


def valid_feed_records(archive: Archive, feed: str) -> DataFrame:
    return valid_records(archive.records(feed), ARCHIVED_FEEDS[feed].fields).drop(
        "feed"
    )


def deduplicate_within_batch(records: DataFrame, *key: str) -> DataFrame:
    """Keep the record with the lowest line number for each key and batch; the other columns break ties.

    Most keys are unique, so ranking avoids the struct packing and unpacking that an aggregate would need. Spark
    also applies the limit in each task before the shuffle, so a heavily duplicated key doesn't cause skew.
    """
    partition_cols = [*key, "batch_at"]
    sort_cols = [
        name
        for name in dict.fromkeys(["line", *records.columns])
        if name not in partition_cols
    ]
    row_number = F.row_number().over(
        Window.partitionBy(*partition_cols).orderBy(*sort_cols)
    )
    return records.withColumn("_place", row_number).filter("_place = 1").drop("_place")
