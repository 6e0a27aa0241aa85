from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from ledgerflow.errors import TableError
from ledgerflow.runtime import create_local_df
from ledgerflow.sources.versioned import MonthlyTable, SnapshotTable

JANUARY, FEBRUARY, MARCH = (date(2025, month, 1) for month in (1, 2, 3))


@pytest.fixture
def snapshots(spark, tmp_path):
    return SnapshotTable(spark, str(tmp_path), {"id": "bigint"})


@pytest.fixture
def monthly(spark, tmp_path):
    return MonthlyTable(spark, str(tmp_path), {"id": "bigint"}, ["id"])


def ids(df) -> list[int]:
    return sorted(row.id for row in df.collect())


def make_event_month_df(spark, *rows):
    return create_local_df(spark, rows, "id bigint, event_month date")


def test_reader_keeps_its_snapshot_after_table_is_replaced(spark, snapshots, tmp_path):
    assert ids(snapshots.read()) == []
    snapshots.replace(spark.range(2))
    previous_df = snapshots.read()
    snapshots.replace(previous_df.select((F.col("id") + 10).alias("id")))
    assert (ids(previous_df), ids(snapshots.read())) == ([0, 1], [10, 11])
    assert snapshots.superseded_paths() == [f"{tmp_path}/_versions/table_version=1"]


def test_unpublished_rows_are_invisible_and_cleaned_up(spark, snapshots):
    snapshots.replace(spark.range(1))
    with snapshots.stage(spark.range(5)) as staging:
        assert (staging.rows.count(), ids(snapshots.read())) == (5, [0])
    with pytest.raises(ZeroDivisionError), snapshots.stage(spark.range(5)):
        raise ZeroDivisionError
    assert snapshots.history.names() == ["table_version=1"]


def test_concurrent_write_is_detected(spark, snapshots):
    with pytest.raises(TableError, match="another writer"), snapshots.stage(
        spark.range(1)
    ) as staging:
        snapshots.replace(spark.range(3))
        snapshots.publish(staging)
    assert ids(snapshots.read()) == [0, 1, 2]


def test_only_specified_partitions_are_overwritten(spark, monthly, tmp_path):
    monthly.replace(make_event_month_df(spark, (1, JANUARY), (2, FEBRUARY), (3, MARCH)))
    march_partition = monthly.partitions()[MARCH]
    monthly.replace(
        make_event_month_df(spark, (4, JANUARY), (5, MARCH)), [JANUARY, FEBRUARY]
    )
    assert ids(monthly.read()) == [3, 4]
    assert ids(monthly.read([FEBRUARY])) == ids(monthly.read([date(2030, 1, 1)])) == []
    assert monthly.partitions()[MARCH] == march_partition
    replaced_paths = [
        f"{tmp_path}/_versions/table_version=1/event_month={month}"
        for month in (JANUARY, FEBRUARY)
    ]
    assert monthly.superseded_paths() == replaced_paths


def test_full_overwrite_drops_partitions_missing_from_input(spark, monthly):
    monthly.replace(make_event_month_df(spark, (1, JANUARY), (2, FEBRUARY)))
    monthly.replace(
        make_event_month_df(spark, (3, date(1, 1, 1)), (4, date(9999, 12, 1)))
    )
    assert sorted(monthly.read().collect()) == [
        (3, date(1, 1, 1)),
        (4, date(9999, 12, 1)),
    ]


def test_reading_selected_months_prunes_other_partitions(spark, monthly):
    monthly.replace(make_event_month_df(spark, (1, JANUARY), (2, FEBRUARY)))
    assert [
        Path(file).parent.name for file in monthly.read([FEBRUARY]).inputFiles()
    ] == [f"event_month={FEBRUARY}"]


def test_large_partition_is_written_as_multiple_sorted_files(
    spark, monthly, settings, tmp_path
):
    settings({"spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k"})
    df = spark.range(0, 100_000, numPartitions=8).select(F.xxhash64("id").alias("id"))
    monthly.replace(df.withColumn("event_month", F.lit(JANUARY)))
    ids_per_file = [
        pq.ParquetFile(file).read()["id"].to_pylist()
        for file in tmp_path.rglob("*.parquet")
    ]
    assert len(ids_per_file) > 1 and all(
        file_ids == sorted(file_ids) for file_ids in ids_per_file
    )


def test_table_without_month_partitions_is_rejected(spark, snapshots, monthly):
    snapshots.replace(spark.range(1))
    with pytest.raises(TableError, match="not partitioned by event_month"):
        monthly.read()


def test_unversioned_parquet_in_table_directory_is_rejected(spark, monthly):
    spark.range(1).write.mode("append").parquet(monthly.folder.path)
    with pytest.raises(TableError, match="not a versioned table"):
        monthly.replace(make_event_month_df(spark, (1, JANUARY)))


def test_direct_parquet_read_fails_instead_of_combining_versions(spark, monthly):
    for _ in range(2):
        monthly.replace(make_event_month_df(spark, (1, JANUARY)))
    with pytest.raises(AnalysisException):
        spark.read.parquet(monthly.folder.path)


def test_branch_writes_only_replaced_partitions(spark, monthly, tmp_path_factory):
    monthly.replace(make_event_month_df(spark, (1, JANUARY), (2, FEBRUARY)))
    branch_dir = tmp_path_factory.mktemp("branch")
    MonthlyTable(spark, branch_dir, {"id": "bigint"}).branch_from(monthly)
    branch = MonthlyTable(spark, branch_dir, {"id": "bigint"})
    branch.replace(make_event_month_df(spark, (3, FEBRUARY)), [FEBRUARY])
    assert (sorted(branch.read().collect()), ids(monthly.read())) == (
        [(1, JANUARY), (3, FEBRUARY)],
        [1, 2],
    )
    assert [file.parent.name for file in branch_dir.rglob("*.parquet")] == [
        f"event_month={FEBRUARY}"
    ]
    assert branch.superseded_paths() == []
