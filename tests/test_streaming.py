"""Test that streaming results match a single batch run after stops, crashes and restarts."""

from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from ledgerflow.sources.archive import Archive
from ledgerflow.sources.tables import FACT_COLUMNS, Tables, union_facts
from ledgerflow.sources.versioned import MonthlyTable, SnapshotTable
from ledgerflow.sql_statements import SqlStatements
from ledgerflow.streaming.increments import replay_as_stream, start
from ledgerflow.streaming.monitors import DepositAlerts, FeedQuality
from ledgerflow.streaming.upserts import StreamingFacts, StreamingPlayers
from ledgerflow.warehouse.quarantine import Quarantine
from tests.support.datasets import write_tables
from tests.support.results import as_dicts, assert_matches_sql, as_multiset, run_sql

STATEMENTS = SqlStatements()


class StreamSourceDirectory:
    """A file source directory that tests append to between streaming query runs."""

    def __init__(self, base_dir: Path, rows):
        self.folder = str(base_dir / "spool")
        self.deliver(rows)
        self.stream = rows.sparkSession.readStream.schema(rows.schema).parquet(
            self.folder
        )

    def deliver(self, rows) -> None:
        rows.write.mode("append").parquet(self.folder)


@pytest.fixture
def crash_then_restart(monkeypatch):
    """Return a runner that fails a query between publishing and checkpointing a micro-batch, then restarts it."""

    def inject_failure(replace):
        def replace_and_crash(*args):
            replace(*args)
            raise OSError("power cut")

        return replace_and_crash

    def run(start_query) -> None:
        with monkeypatch.context() as patch, pytest.raises(
            StreamingQueryException, match="power cut"
        ):
            for table_cls in (SnapshotTable, MonthlyTable):
                patch.setattr(table_cls, "replace", inject_failure(table_cls.replace))
            start_query().awaitTermination()
        start_query().awaitTermination()

    return run


def split_in_half(rows):
    in_first_half = F.hash(*rows.columns) < 0
    return rows.filter(in_first_half), rows.filter(~in_first_half)


def get_quarantined_record_keys(spark, base_dir, feed_df):
    return as_multiset(
        Quarantine(spark, f"{base_dir}/quarantine", feed_df.schema)
        .table.read()
        .select("batch_at", "line")
    )


def get_invalid_record_keys(data_dir, *feeds):
    records = as_dicts(run_sql(data_dir, STATEMENTS["parsed_records"]))
    return as_multiset(
        (row["batch_at"], row["line"])
        for row in records
        if row["feed"] in feeds and not row["valid"]
    )


def test_replay_as_stream_splits_table_into_micro_batches(spark, tmp_path):
    batch_sizes = []
    stream_df = replay_as_stream(spark.range(0, 100, numPartitions=1), increments=4)
    start(
        stream_df, lambda rows, _: batch_sizes.append(rows.count()), str(tmp_path)
    ).awaitTermination()
    assert batch_sizes == [25] * 4
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


def test_streaming_facts_handle_out_of_order_and_duplicate_records(
    spark, odd_dir, tmp_path, crash_then_restart
):
    feed_df = Archive(spark, odd_dir)["fact_feed"]
    sink = StreamingFacts(spark, tmp_path)
    first_df, second_df = split_in_half(feed_df)
    sink.start_from(Tables(spark, odd_dir))
    source = StreamSourceDirectory(tmp_path, first_df)
    sink.follow(source.stream).awaitTermination()
    source.deliver(second_df.union(second_df).union(first_df.filter("line < 40")))
    crash_then_restart(lambda: StreamingFacts(spark, tmp_path).follow(source.stream))

    assert_matches_sql(
        union_facts(sink.tables).select(*FACT_COLUMNS),
        odd_dir,
        STATEMENTS["stream_fact_merge"],
    )
    assert (
        get_quarantined_record_keys(spark, tmp_path, feed_df)
        == get_invalid_record_keys(odd_dir, *sink.tables.specs)
        != {}
    )


def test_streaming_players_ignore_late_arriving_stale_records(
    spark, sample_dir, tmp_path, crash_then_restart
):
    feed_df = Archive(spark, sample_dir)["player_feed"]
    sink = StreamingPlayers(spark, tmp_path)
    sink.start_from(Tables(spark, sample_dir))
    source = StreamSourceDirectory(
        tmp_path, feed_df.filter("batch_at >= '2025-07-05T00:00:00Z'")
    )
    sink.follow(source.stream).awaitTermination()
    source.deliver(feed_df.filter("batch_at < '2025-07-06T00:00:00Z'"))
    crash_then_restart(lambda: StreamingPlayers(spark, tmp_path).follow(source.stream))

    players_df = (
        sink.table.read().drop("line").withColumnRenamed("batch_at", "last_batch_at")
    )
    assert_matches_sql(players_df, sample_dir, STATEMENTS["stream_player_upsert"])
    assert (
        get_quarantined_record_keys(spark, tmp_path, feed_df)
        == get_invalid_record_keys(sample_dir, "players")
        != {}
    )


def test_feed_quality_matches_sql_after_restart(
    spark, odd_dir, tmp_path, crash_then_restart
):
    first_df, second_df = split_in_half(Archive(spark, odd_dir)["fact_feed"])
    source = StreamSourceDirectory(tmp_path, first_df)
    FeedQuality(spark, tmp_path).follow(source.stream).awaitTermination()
    source.deliver(second_df)
    crash_then_restart(lambda: FeedQuality(spark, tmp_path).follow(source.stream))
    assert_matches_sql(
        FeedQuality(spark, tmp_path).table.read(),
        odd_dir,
        STATEMENTS["stream_feed_quality"],
    )


def test_deposit_alert_ignores_redelivery_and_clears_on_reversal(
    spark, tmp_path, crash_then_restart
):
    days = ["2025-06-02", "2025-06-08", "2025-06-08"]
    amounts = ["1000.00", "0.01", "-0.01"]
    rows = [{"id": n, "deposit_date": days[n], "amount": amounts[n]} for n in range(3)]
    rates = [{"rate_date": day} for day in set(days)]
    tables = Tables(
        spark, write_tables(tmp_path / "data", deposits=rows, exchange_rates=rates)
    )
    deposits_df = tables["deposits"]
    alerts = DepositAlerts(spark, tmp_path)
    source = StreamSourceDirectory(tmp_path, deposits_df.filter("id = 0"))

    def start_query():
        return alerts.follow(source.stream, tables["exchange_rates"])

    start_query().awaitTermination()
    assert alerts.table.read().isEmpty()

    source.deliver(
        deposits_df.filter("id < 2").withColumn("loaded_at", F.current_timestamp())
    )
    crash_then_restart(start_query)
    assert [row[:3] for row in alerts.table.read().collect()] == [
        (1, date(2025, 6, 2), 2)
    ]

    source.deliver(deposits_df)
    start_query().awaitTermination()
    assert alerts.table.read().isEmpty()
