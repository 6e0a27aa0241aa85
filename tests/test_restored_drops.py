from datetime import UTC, datetime
from pathlib import Path

from pyspark.sql import functions as F

from ledgerflow.catalog import FEEDS
from ledgerflow.runtime import create_local_df, union_all
from ledgerflow.sources import archive


def test_records_are_formatted_once_and_part_files_preserve_line_order(
    spark, tmp_path, monkeypatch
):
    lines_by_day = {1: range(2, 42), 2: [7], 3: [-5, *range(1000, 1015), 2**62]}
    rows = [
        (datetime(2025, 1, day, tzinfo=UTC), line, str(line))
        for day in lines_by_day
        for line in lines_by_day[day]
    ]
    records_df = create_local_df(
        spark, rows[::-1], "batch_at timestamp, line bigint, id string"
    )
    feed_df = union_all(
        [create_local_df(spark, [], archive.SCHEMAS["player_feed"]), records_df]
    )
    feed_df.write.parquet(f"{tmp_path}/player_feed.parquet")

    format_calls = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        archive, "format_record", F.udf(lambda fields: format_calls.add(1) or fields[0])
    )
    monkeypatch.setattr(archive, "_LINES_PER_PIECE", 10)
    drops = archive.Archive(spark, str(tmp_path)).restore_drops("players")
    assert format_calls.value == len(rows)

    feed = FEEDS["players"]
    files_per_drop = [
        sorted(Path(drop.folder, feed.file_name).glob("part-*")) for drop in drops
    ]
    assert list(map(len, files_per_drop)) == [4, 1, 2]
    for part_files, line_numbers in zip(
        files_per_drop, lines_by_day.values(), strict=True
    ):
        text = "".join(map(Path.read_text, part_files))
        assert text.splitlines() == [
            ",".join(feed.headers.values()),
            *map(str, line_numbers),
        ]
