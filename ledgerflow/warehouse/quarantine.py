"""Fact loading with record-level validation: publish accepted records and quarantine the rest with a reason."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerflow.catalog import BETS, FACTS, GAME_FK
from ledgerflow.functions.dates import month_start, utc_date
from ledgerflow.operators.facts import apply_changes, filter_by_incoming_keys
from ledgerflow.operators.feed_records import (
    deduplicate_within_batch,
    parse_fact_records,
    valid_fact_records,
)
from ledgerflow.operators.joins import is_orphan, lookup_parents
from ledgerflow.runtime import run_concurrently, for_each_table, materialize, union_all
from ledgerflow.sources.archive import SCHEMAS
from ledgerflow.sources.tables import (
    FACT_KEY,
    TableSource,
    union_facts,
    to_table_schema,
)
from ledgerflow.sources.versioned import MonthlyTable
from ledgerflow.specs import LOADED_AT, MONTH, FactSpec
from ledgerflow.warehouse.store import Warehouse

INVALID = "invalid"
REPEATED = "repeated"
MOVED_ID = "moved_id"
ORPHAN = "orphan"
SUPERSEDED, PUBLISHED = "superseded", "published"
OUTDATED, RELEASED = "outdated", "released"


class Quarantine:
    """A table of raw rejected records and their rejection ``reason``, partitioned by arrival month."""

    def __init__(self, spark: SparkSession, path: str, record_schema: StructType):
        columns = {field.name: field.dataType.simpleString() for field in record_schema}
        self.key = [name for name in ("feed", "batch_at", "line") if name in columns]
        self.table = MonthlyTable(
            spark, path, {**columns, "reason": "string"}, self.key, "batch_month"
        )

    def update(self, records: DataFrame) -> None:
        """Idempotently upsert records that have a ``reason``, and delete those whose ``reason`` is null."""
        changes = records.withColumn("batch_month", month_start(utc_date("batch_at")))
        apply_changes(self.table, changes, self.key, keep=F.col("reason").isNotNull())


def fact_quarantine(warehouse: Warehouse) -> Quarantine:
    schema = StructType.fromDDL(SCHEMAS["fact_feed"])
    return Quarantine(
        warehouse.spark, f"{warehouse.folder.path}/fact_quarantine", schema
    )


def load_with_quarantine(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Merge accepted fact records, quarantine the rest, and return every record's parsed ``id`` and ``outcome``.

    Only month partitions with a published record are overwritten. The load is idempotent.
    """
    classified = materialize(
        _classify_first_occurrences(records, warehouse), "judged-records"
    )
    record_key = ["line", "batch_at", "feed"]
    outcomes = classified.withColumnRenamed("fact", "feed").select(
        *record_key, "id", "outcome"
    )
    is_accepted = F.col("outcome").isin(SUPERSEDED, PUBLISHED)

    # Only rejected records are parsed again, to distinguish duplicates from invalid records.
    rejected = records.join(outcomes.drop("id"), record_key, "left").filter(
        F.col("outcome").isNull() | ~is_accepted
    )
    outcome = F.coalesce(
        "outcome", F.when(F.col("valid"), REPEATED).otherwise(INVALID)
    ).alias("outcome")
    parsed = parse_fact_records(rejected.withColumn("raw", F.struct(*records.columns)))
    quarantined = materialize(parsed.select("raw", "id", outcome), "held-records")

    updates = union_all(
        [
            quarantined.selectExpr("raw.*", "outcome AS reason"),
            outcomes.filter(is_accepted).select(*record_key),
        ]
    )
    publish = partial(
        _publish, warehouse, classified.filter(F.col("outcome") == PUBLISHED)
    )
    run_concurrently(
        warehouse.spark, partial(fact_quarantine(warehouse).update, updates), publish
    )
    return quarantined.select(
        "raw.feed", "raw.batch_at", "raw.line", "id", "outcome"
    ).unionByName(outcomes.filter(is_accepted))


def release_quarantine(warehouse: Warehouse) -> DataFrame:
    """Retry the records that were quarantined as orphans, and return each one's parsed ``id`` and ``outcome``.

    A record is "outdated" if its id has been loaded from a later batch. Records classified as "moved_id" or
    "no_<parent>" stay in quarantine. Of the others, the latest per id is "released" into its table and the rest are
    "superseded". Records are removed from quarantine only after the fact tables are written, so retrying after a crash
    causes no data loss or duplicates.
    """
    quarantine = fact_quarantine(warehouse)
    orphans = valid_fact_records(
        quarantine.table.read().filter(F.col("reason") == ORPHAN)
    )
    checked, missing_parent = _with_integrity_checks(
        materialize(orphans, "retried-records"), warehouse
    )
    rejection_reason = F.when(F.col("last_loaded") > F.col("batch_at"), OUTDATED).when(
        F.col("moved"), MOVED_ID
    )
    outcome = _outcome(rejection_reason.otherwise(missing_parent), RELEASED)
    classified = materialize(
        checked.select(*orphans.columns, outcome), "judged-records"
    )

    _publish(warehouse, classified.filter(F.col("outcome") == RELEASED))
    outcomes = classified.selectExpr(
        "fact AS feed", "batch_at", "line", "id", "outcome"
    )
    resolved_keys = outcomes.filter(
        F.col("outcome").isin(OUTDATED, SUPERSEDED, RELEASED)
    ).select(*quarantine.key)
    quarantine.update(union_all([quarantine.table.empty(), resolved_keys]))
    return outcomes


def _publish(warehouse: Warehouse, records: DataFrame) -> None:
    def merge(spec: FactSpec) -> None:
        apply_changes(
            warehouse.table(spec.name),
            to_table_schema(records, spec),
            spec.key,
            keep=F.lit(True),
        )

    with warehouse.changing():
        for_each_table(warehouse.spark, FACTS, merge)


def _classify_first_occurrences(records: DataFrame, tables: TableSource) -> DataFrame:
    """Keep only the first valid record per id in each batch, and assign it an outcome."""
    deduplicated = materialize(
        deduplicate_within_batch(valid_fact_records(records), *FACT_KEY),
        "first-records",
    )
    checked, missing_parent = _with_integrity_checks(deduplicated, tables)
    rejection_reason = F.when(F.col("moved"), MOVED_ID).when(
        missing_parent.isNotNull(), ORPHAN
    )
    return checked.select(*deduplicated.columns, _outcome(rejection_reason, PUBLISHED))


def _with_integrity_checks(
    records: DataFrame, tables: TableSource
) -> tuple[DataFrame, Column]:
    """Add ``moved`` (id stored in another month) and ``last_loaded``; also return a Column naming a missing parent."""
    existing = (
        filter_by_incoming_keys(union_facts(tables), records, FACT_KEY)
        .groupBy(*FACT_KEY)
        .agg(
            F.min(MONTH).alias("earliest"),
            F.max(MONTH).alias("latest"),
            F.max(LOADED_AT).alias("last_loaded"),
        )
    )
    month_changed = (F.col("earliest") != F.col(MONTH)) | (
        F.col("latest") != F.col(MONTH)
    )
    enriched = records.join(existing, FACT_KEY, "left").withColumns(
        {"moved": month_changed, BETS.date_column: F.col("event_date")}
    )

    # The bets table has all four foreign keys, and only bets reference a game.
    required_by_key = {
        key: F.col("game_id").isNotNull() if key == GAME_FK else F.lit(True)
        for key in BETS.foreign_keys
    }
    orphan_reasons = (
        F.when(is_required & is_orphan(key), f"no_{key.name}")
        for key, is_required in required_by_key.items()
    )
    return lookup_parents(enriched, BETS.foreign_keys, tables), F.coalesce(
        *orphan_reasons
    )


def _outcome(rejection_reason: Column, success_outcome: str) -> Column:
    """Return the rejection reason if set, ``success_outcome`` for an id's latest accepted record, else SUPERSEDED."""
    latest_accepted_at = F.max(
        F.when(rejection_reason.isNull(), F.col("batch_at"))
    ).over(Window.partitionBy(*FACT_KEY))
    return F.coalesce(
        rejection_reason,
        F.when(F.col("batch_at") < latest_accepted_at, SUPERSEDED).otherwise(
            success_outcome
        ),
    ).alias("outcome")
