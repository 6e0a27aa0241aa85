"""Streaming upserts of feed records into the fact and player tables.

Each table stores the source batch and line of its rows. The latest record therefore takes precedence regardless
of arrival order, and reprocessing a micro-batch is idempotent.
"""

from collections.abc import Callable
from contextlib import AbstractContextManager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ledgerflow.catalog import FACTS, FEEDS, PLAYERS
from ledgerflow.operators.facts import affected_months, filter_by_incoming_keys
from ledgerflow.operators.feed_records import ARRIVAL_ORDER, parse_fact_records
from ledgerflow.operators.keys import last_per_key, merge_rows
from ledgerflow.operators.validation import all_valid, parse
from ledgerflow.runtime import cached, run_concurrently, new_scratch_path
from ledgerflow.sources.archive import Archive
from ledgerflow.sources.tables import (
    FACT_COLUMNS,
    Tables,
    TableSource,
    export_path,
    union_facts,
    to_table_schema,
)
from ledgerflow.sources.versioned import SnapshotTable
from ledgerflow.specs import MONTH, FactSpec
from ledgerflow.streaming.increments import DEFAULT_INCREMENTS, replay_as_stream, start
from ledgerflow.warehouse.quarantine import INVALID, Quarantine
from ledgerflow.warehouse.store import Warehouse

# Source batch and line of each row. Both are null for rows from the initial load.
_LINEAGE_COLUMNS = {"batch_at": "timestamp", "line": "bigint"}


class StreamingFacts:
    """Maintains the three month-partitioned fact tables from a stream of fact records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        specs = [
            replace(spec, columns={**spec.columns, **_LINEAGE_COLUMNS})
            for spec in FACTS
        ]
        self.tables = Warehouse(spark, folder, specs)

    def start_from(self, source: TableSource) -> None:
        self.tables.import_tables(
            {name: _with_null_lineage(source[name]) for name in self.tables.specs}
        )

    def follow(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Upsert the latest valid record per id across all month partitions, and quarantine invalid records."""
        spark = self.tables.spark
        quarantine = Quarantine(spark, f"{self.folder}/quarantine", records.schema)

        def merge_batch(batch: DataFrame, _: int) -> None:
            with _parse_and_cache(batch, parse_fact_records) as parsed:
                merge_tasks = (
                    partial(self._merge, spec, parsed)
                    for spec in self.tables.specs.values()
                )
                run_concurrently(
                    spark,
                    partial(_quarantine_invalid, parsed, quarantine),
                    *merge_tasks,
                )

        return start(records, merge_batch, f"{self.folder}/checkpoint", every=every)

    def _merge(self, spec: FactSpec, parsed: DataFrame) -> None:
        table = self.tables.table(spec.name)
        records = to_table_schema(parsed.filter("valid"), spec).select(*table.columns)
        with cached(
            filter_by_incoming_keys(table.read(), records, spec.key).select(
                "id", MONTH, *_LINEAGE_COLUMNS
            )
        ) as existing:
            # Rebalance: leaving the records partitioned by id would stop Spark from splitting a skewed stored id.
            with cached(
                _newer_than_stored(records, existing).hint("rebalance"), eager=True
            ) as updates:
                if months := affected_months(existing, updates, spec.key):
                    table.replace(
                        merge_rows(table.read(months), updates, spec.key), months
                    )


class StreamingPlayers:
    """Maintains the players table from a stream of player records."""

    def __init__(self, spark: SparkSession, folder: str):
        self.folder = folder
        self.table = SnapshotTable(
            spark, f"{folder}/{PLAYERS.name}", {**PLAYERS.columns, **_LINEAGE_COLUMNS}
        )

    def start_from(self, source: TableSource) -> None:
        self.table.replace(_with_null_lineage(source[PLAYERS.name]))

    def follow(self, records: DataFrame, every: str | None = None) -> StreamingQuery:
        """Upsert the latest valid record per player, and quarantine invalid records."""
        spark = self.table.spark
        quarantine = Quarantine(spark, f"{self.folder}/quarantine", records.schema)

        def upsert_batch(batch: DataFrame, _: int) -> None:
            with _parse_and_cache(batch, _parse_player_records) as parsed:
                run_concurrently(
                    spark,
                    partial(_quarantine_invalid, parsed, quarantine),
                    partial(self._upsert, parsed),
                )

        return start(records, upsert_batch, f"{self.folder}/checkpoint", every=every)

    def _upsert(self, parsed: DataFrame) -> None:
        candidates = (
            parsed.filter("valid").select(*self.table.columns).union(self.table.read())
        )
        self.table.replace(last_per_key(candidates, PLAYERS.key, ARRIVAL_ORDER))


def stream_fact_merge(
    spark: SparkSession, data_dir: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream the fact feeds, merge them by id into the monthly tables and return all rows."""
    live = StreamingFacts(spark, new_scratch_path(spark, "live-facts"))
    _replay_feed(spark, data_dir, live, "fact_feed", increments)
    return union_facts(live.tables).select(*FACT_COLUMNS)


def stream_player_upsert(
    spark: SparkSession, data_dir: str, increments: int = DEFAULT_INCREMENTS
) -> DataFrame:
    """Stream the player feed, upsert it into the players table and return all rows."""
    live = StreamingPlayers(spark, new_scratch_path(spark, "live-players"))
    _replay_feed(spark, data_dir, live, "player_feed", increments)
    return live.table.read().select(
        *PLAYERS.columns, F.col("batch_at").alias("last_batch_at")
    )


def _replay_feed(
    spark: SparkSession,
    data_dir: str,
    live: StreamingFacts | StreamingPlayers,
    feed: str,
    increments: int,
) -> None:
    stream, _ = run_concurrently(
        spark,
        partial(
            replay_as_stream,
            Archive(spark, data_dir)[feed],
            export_path(data_dir, feed),
            increments,
        ),
        partial(live.start_from, Tables(spark, data_dir)),
    )
    live.follow(stream).awaitTermination()


def _with_null_lineage(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {
            name: F.lit(None).cast(data_type)
            for name, data_type in _LINEAGE_COLUMNS.items()
        }
    )


def _parse_player_records(records: DataFrame) -> DataFrame:
    feed = FEEDS[PLAYERS.name]
    return parse(records, feed.fields).withColumn("valid", all_valid(feed.headers))


def _parse_and_cache(
    records: DataFrame, parser: Callable[[DataFrame], DataFrame]
) -> AbstractContextManager[DataFrame]:
    """Parse a micro-batch and cache it within a ``with`` block. Invalid records keep their source fields in ``raw``."""
    parsed = parser(records.withColumn("raw", F.struct(*records.columns)))
    return cached(
        parsed.withColumn("raw", F.when(~F.col("valid"), F.col("raw"))), eager=True
    )


def _quarantine_invalid(parsed: DataFrame, quarantine: Quarantine) -> None:
    quarantine.update(
        parsed.filter("NOT valid")
        .select("raw.*", F.lit(INVALID).alias("reason"))
        .distinct()
    )


def _newer_than_stored(records: DataFrame, existing: DataFrame) -> DataFrame:
    """Return the latest record per id, unless the table already contains that record or a newer one."""
    lineage = F.struct(*ARRIVAL_ORDER)
    applied = existing.filter("batch_at IS NOT NULL").select(
        "id", lineage.alias("applied")
    )
    latest = last_per_key(records, ["id"], ARRIVAL_ORDER).join(applied, "id", "left")
    return latest.filter(F.col("applied").isNull() | (lineage > F.col("applied"))).drop(
        "applied"
    )
