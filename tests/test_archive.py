"""Tests for archiving and restoring deliveries. The invalid records are synthetic."""

from datetime import UTC, datetime

import pytest
from pyspark.sql import functions as F

from ledgerflow.catalog import FEEDS
from ledgerflow.plans.quality.files import csv_ragged_rows
from ledgerflow.sources.archive import ARCHIVED_FEEDS, Archive, Drop
from ledgerflow.sources.csv_files import Delivery
from tests.support.results import as_multiset

ARRIVED_AT = datetime(2025, 2, 11, 1, tzinfo=UTC)


def test_archive_round_trip_preserves_records(spark, tmp_path):
    feed = FEEDS["games"]

    def read_records(folder):
        return as_multiset(
            Delivery(spark, f"{folder}/{feed.file_name}", feed).numbered_records()
        )

    (tmp_path / feed.file_name).write_text(
        'provider_id,id,game_name\n1, 007 ,"A, ""B""\n\nC"\n,,\n2\n'
    )
    archive = Archive(spark, str(tmp_path / "store"))
    archive.add(Drop(ARRIVED_AT, tmp_path))
    (restored,) = archive.restore_drops(*FEEDS)
    assert (restored.arrived_at, read_records(restored.folder)) == (
        ARRIVED_AT,
        read_records(tmp_path),
    )


def test_large_batch_is_restored_as_ordered_part_files(
    spark, odd_dir, settings, monkeypatch
):
    monkeypatch.setattr("ledgerflow.sources.archive._LINES_PER_PIECE", 10)
    settings(
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": "20",
        }
    )
    archive = Archive(spark, odd_dir)
    feed = ARCHIVED_FEEDS["deposits"]
    delivery = archive.restore_drops(feed.name)[1]
    path = f"{delivery.folder}/{feed.file_name}"
    assert len(spark.read.text(path).inputFiles()) > 2

    archived_df = (
        archive.records(feed.name)
        .filter(F.col("batch_at") == delivery.arrived_at)
        .fillna("")
    )
    restored_df = Delivery(spark, path, feed).numbered_records()
    ordered_rows = [
        df.orderBy("line").select(*feed.headers).collect()
        for df in (restored_df, archived_df)
    ]
    assert ordered_rows[0] == ordered_rows[1]
