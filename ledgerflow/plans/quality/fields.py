"""Field-level validation of archived feed records. Each result row has a ``parsed`` value or an error ``message``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import BETS
from ledgerflow.functions.rules import TextRule
from ledgerflow.operators.feed_records import WIDEST_FACT_FEED
from ledgerflow.operators.validation import validate_fields
from ledgerflow.runtime import union_all
from ledgerflow.sources.archive import ARCHIVED_FEEDS, BATCH, Archive
from ledgerflow.specs import Field


def validate_int(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and range-check every id field of the fact feeds."""
    results = _validate_fact_fields(
        Archive(spark, data_dir), "id", "player_id", "provider_id", "game_id"
    )
    return results.filter(
        (F.col("column_name") != "game_id") | (F.col("feed") == BETS.name)
    )


def validate_decimal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse amounts and rates as exact decimals, rejecting any value that would need rounding."""
    archive = Archive(spark, data_dir)
    results = _validate_fact_fields(archive, "amount").union(
        _validate_feed_field(archive, "exchange_rates", "rate_to_usd")
    )
    return results.withColumn("parsed", F.col("parsed").cast("decimal(38,6)"))


def validate_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every date field of the feeds strictly as year-month-day."""
    archive = Archive(spark, data_dir)
    return union_all(
        [
            _validate_fact_fields(archive, "event_date"),
            _validate_feed_field(archive, "players", "registration_date"),
            _validate_feed_field(archive, "exchange_rates", "rate_date"),
        ]
    )


def validate_required(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim provider and game names, and flag the blank ones."""
    catalog_records = Archive(spark, data_dir)["catalog_feed"]
    return validate_fields(
        catalog_records, [Field("entry_name", TextRule())], BATCH
    ).drop("column_name")


def validate_choice(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise fact currencies and registration types, and check them against their allowed values."""
    archive = Archive(spark, data_dir)
    return _validate_fact_fields(archive, "currency").union(
        _validate_feed_field(archive, "players", "registration_type")
    )


def validate_letter_code(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalise country and rate currency codes, and check that they are alphabetic and of the expected length."""
    archive = Archive(spark, data_dir)
    return _validate_feed_field(archive, "players", "country").union(
        _validate_feed_field(archive, "exchange_rates", "currency")
    )


def _validate_feed_field(archive: Archive, feed: str, column: str) -> DataFrame:
    return validate_fields(
        archive.records(feed), ARCHIVED_FEEDS[feed].fields_named(column), BATCH
    )


def _validate_fact_fields(archive: Archive, *columns: str) -> DataFrame:
    return validate_fields(
        archive["fact_feed"], WIDEST_FACT_FEED.fields_named(*columns), BATCH
    )
