"""The archive of past deliveries: four tables of unparsed feed records and one of raw CSV lines."""

from collections.abc import Collection
from dataclasses import dataclass
from datetime import datetime
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import FACTS, FEEDS
from ledgerflow.errors import BatchRejectedError, TableError
from ledgerflow.functions.dates import datetime_from_micros
from ledgerflow.runtime import new_scratch_path, create_local_df, union_all
from ledgerflow.sources.csv_files import Delivery
from ledgerflow.sources.csv_text import BYTE_ORDER_MARK, format_record
from ledgerflow.sources.folders import Folder
from ledgerflow.sources.tables import export_path
from ledgerflow.specs import Feed

# A batch is one delivered file; its arrival time is also its load time.
BATCH = ("feed", "batch_at")

SCHEMAS = {
    "catalog_feed": "batch_at timestamp, feed string, line bigint, id string, entry_name string, "
    "provider_id string",
    "player_feed": "batch_at timestamp, line bigint, id string, registration_date string, "
    "registration_type string, country string",
    "rate_feed": "batch_at timestamp, line bigint, rate_date string, currency string, rate_to_usd string",
    "fact_feed": "batch_at timestamp, feed string, line bigint, id string, player_id string, "
    "event_date string, provider_id string, amount string, currency string, game_id string",
    "csv_lines": "file_id bigint, feed string, line_no bigint, line_text string",
}

# The archive table that stores each feed's records.
_TABLE_BY_FEED = {
    "providers": "catalog_feed",
    "games": "catalog_feed",
    "players": "player_feed",
    "exchange_rates": "rate_feed",
    **{spec.name: "fact_feed" for spec in FACTS},
}
# Feeds that share a table map their feed-specific column to a common name.
_COLUMN_RENAMES = {
    "providers": ("provider_name", "entry_name"),
    "games": ("game_name", "entry_name"),
    **{spec.name: (spec.date_column, "event_date") for spec in FACTS},
}

# Feed definitions using the archive's column names.
ARCHIVED_FEEDS: dict[str, Feed] = {
    name: feed.renamed(*_COLUMN_RENAMES[name]) if name in _COLUMN_RENAMES else feed
    for name, feed in FEEDS.items()
}

_LINES_PER_PIECE = 500_000


@dataclass(frozen=True)
class Drop:
    """A folder of files that share an arrival time."""

    arrived_at: datetime
    folder: str


class Archive:
    """The archive tables of a data folder, each stored as ``<name>.parquet``."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def __getitem__(self, table: str) -> DataFrame:
        path = export_path(self.folder, table)
        if not Folder(self.spark, path).exists():
            raise TableError(f"{self.folder} has no archive table {table}")
        return self.spark.read.schema(SCHEMAS[table]).parquet(path)

    def add(self, delivery_folder: Drop) -> dict[str, str]:
        """Archive a delivery folder's files, skipping any already archived, and return each file's archive table.

        A file is stored as records, valid or not. If it is too malformed for that, its raw lines are stored
        instead, with the arrival time in microseconds as ``file_id``.
        """
        for table in SCHEMAS:
            Folder(self.spark, export_path(self.folder, table)).create()
        file_names = Folder(self.spark, delivery_folder.folder).names()
        delivered_feeds = [
            feed for feed in ARCHIVED_FEEDS.values() if feed.file_name in file_names
        ]
        return {
            feed.file_name: self._add_file(delivery_folder, feed)
            for feed in delivered_feeds
        }

    def records(self, *feeds: str) -> DataFrame:
        """Return the records of one feed, or of several that share a table, with a ``feed`` column."""
        records = self[_TABLE_BY_FEED[feeds[0]]]
        if "feed" in records.columns:
            return records.filter(F.col("feed").isin(*feeds))
        return records.withColumn("feed", F.lit(feeds[0]))

    def arrivals(self, *feeds: str) -> list[tuple[datetime, str]]:
        """Return an (arrival time, feed) pair for each delivered file of the given feeds, oldest first."""
        batches = union_all(
            self.records(feed).select(F.unix_micros("batch_at"), "feed")
            for feed in feeds
        )
        return sorted(
            (datetime_from_micros(micros), feed)
            for micros, feed in batches.distinct().collect()
        )

    def csv_lines(self) -> DataFrame:
        """Return the raw lines in the schema ``assemble_records`` expects, stripping each file's byte order mark."""
        lines = self["csv_lines"].withColumnsRenamed(
            {"line_no": "position", "line_text": "text"}
        )
        has_bom = F.col("text").startswith(BYTE_ORDER_MARK)
        file_starts = lines.groupBy("file_id", "feed").agg(
            F.min("position").alias("start")
        )
        text = F.when(
            F.col("position") == F.col("start"), F.substr("text", F.lit(2))
        ).otherwise(F.col("text"))
        stripped = (
            lines.filter(has_bom)
            .join(file_starts, ["file_id", "feed"])
            .withColumn("text", text)
        )
        cleaned = lines.filter(~has_bom).unionByName(stripped.drop("start"))
        # Block size grows with position, which keeps both block size and block count moderate in very large files.
        return cleaned.withColumn(
            "block", F.expr("coalesce(floor(sqrt(position) / 8), 0)")
        )

    def restore_inbox(self, feeds: Collection[str]) -> str:
        """Restore the given feeds' original files from their raw lines, and return the output folder."""
        folder = new_scratch_path(self.spark, "inbox")
        lines = self["csv_lines"].filter(F.col("feed").isin(*feeds))
        partitioned = lines.repartitionByRange(
            "feed", "file_id", F.expr(f"greatest(line_no, 0) div {_LINES_PER_PIECE}")
        )
        _write_files(
            partitioned.withColumnsRenamed({"line_no": "line", "line_text": "text"}),
            folder,
            "feed",
            "file_id",
        )
        return folder

    def restore_drops(self, *feeds: str) -> list[Drop]:
        """Restore the given feeds' batches as CSV files, and return one folder per arrival time, oldest first."""
        arrival = F.unix_micros("batch_at").alias("arrival")
        line_dfs = []
        for name in feeds:
            record = format_record(F.array(*ARCHIVED_FEEDS[name].headers))
            line_dfs.append(
                self.records(name).select(arrival, "feed", "line", record.alias("text"))
            )

        root = Folder(self.spark, new_scratch_path(self.spark, "drops"))
        _write_files(
            _partition_batch_lines(union_all(line_dfs)), root.path, "arrival", "feed"
        )

        delivery_folders = []
        for micros in sorted(map(int, root.partition_values("arrival"))):
            folder = root / f"arrival={micros}"
            for name in folder.partition_values("feed"):
                (folder / f"feed={name}").move_to(folder / FEEDS[name].file_name)
            delivery_folders.append(Drop(datetime_from_micros(micros), folder.path))
        return delivery_folders

    def _add_file(self, delivery_folder: Drop, feed: Feed) -> str:
        delivery = Delivery(
            self.spark, f"{delivery_folder.folder}/{feed.file_name}", feed
        )
        arrived_at = F.lit(delivery_folder.arrived_at)
        try:
            records = delivery.numbered_records()
        except BatchRejectedError:
            with delivery.physical_lines() as lines:
                file_key = {
                    "feed": F.lit(feed.name),
                    "file_id": F.unix_micros(arrived_at),
                }
                return self._append_once(
                    "csv_lines", lines.toDF("line_no", "line_text"), **file_key
                )
        return self._append_once(
            _TABLE_BY_FEED[feed.name],
            records,
            feed=F.lit(feed.name),
            batch_at=arrived_at,
        )

    def _append_once(self, table: str, rows: DataFrame, **batch_key: Column) -> str:
        existing = self[table]
        for column in batch_key.keys() & existing.columns:
            existing = existing.filter(F.col(column) == batch_key[column])
        if existing.isEmpty():
            aligned = union_all(
                [existing.limit(0), rows.withColumns(batch_key)]
            ).select(*existing.columns)
            aligned.write.mode("append").parquet(export_path(self.folder, table))
        return table


def _partition_batch_lines(records: DataFrame) -> DataFrame:
    """Add a header to each batch and assign its lines to dedicated partitions, numbered in line order.

    Partition boundaries are derived from line numbers alone. Range partitioning would format every record a second
    time, just for sampling.
    """
    spark = records.sparkSession
    file_key = ["arrival", "feed"]
    headers, bounds, num_partitions = [], [], 0
    batch_stats = records.groupBy(*file_key).agg(
        F.count("*"), F.min("line"), F.max("line")
    )
    for arrival, feed, line_count, min_line, max_line in batch_stats.collect():
        batch_partitions = ceil(line_count / _LINES_PER_PIECE)
        headers.append(
            (arrival, feed, ",".join(FEEDS[feed].headers.values()), num_partitions)
        )
        bounds.append(
            (arrival, feed, min_line, max_line, batch_partitions, num_partitions)
        )
        num_partitions += batch_partitions

    key_schema = "arrival bigint, feed string"
    layout = create_local_df(
        spark,
        bounds,
        f"{key_schema}, low bigint, high bigint, pieces bigint, opening int",
    )
    partition_id = F.expr(
        "int(opening + least(coalesce(width_bucket(line, low, high, pieces), 1), pieces) - 1)"
    )
    data_lines = records.join(F.broadcast(layout), file_key).select(
        *records.columns, partition_id.alias("piece")
    )
    lines = union_all(
        [
            create_local_df(spark, headers, f"{key_schema}, text string, piece int"),
            data_lines,
        ]
    )
    return lines.repartitionById(max(num_partitions, 1), "piece")


def _write_files(lines: DataFrame, folder: str, *file: str) -> None:
    """Write ``text`` in ``line`` order, nulls first, to one subfolder per file.

    A large file is written as part files by several tasks. Its partitions must be numbered in line order, because
    a delivery's part files are read in name order.
    """
    sorted_lines = lines.sortWithinPartitions(*file, "line")
    sorted_lines.select(*file, "text").write.partitionBy(*file).text(folder)
