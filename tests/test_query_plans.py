"""Test physical plan properties that only matter on large tables."""

import re

import pytest
from pyspark.sql import functions as F

from ledgerflow.jobs import JOBS
from ledgerflow.operators.keys import find_duplicates
from ledgerflow.runtime import new_scratch_path
from ledgerflow.sql_statements import SqlStatements
from tests.support.results import assert_matches_sql, final_plan

BROADCAST_DISABLED_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def find_fact_scans(plan: str) -> list[str]:
    return [
        line for line in plan.splitlines() if "FileScan" in line and "amount" in line
    ]


@pytest.mark.parametrize("name", ["top_games_by_country"])
def test_facts_are_preaggregated_by_player_when_players_cannot_be_broadcast(
    spark, odd_dir, settings, name
):
    settings(BROADCAST_DISABLED_CONF)
    result_df = JOBS[name](spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, SqlStatements()[name])
    plan = final_plan(result_df)
    assert "HashAggregate(keys=[player_id" in plan and "Python" not in plan


@pytest.mark.parametrize("name", ["orphan_facts", "month_publish_verdicts"])
def test_rows_are_counted_per_key_before_joining_large_parent_table(
    spark, odd_dir, settings, name
):
    settings(BROADCAST_DISABLED_CONF)
    result_df = JOBS[name](spark, odd_dir)
    assert_matches_sql(result_df, odd_dir, SqlStatements()[name])
    plan = result_df._jdf.queryExecution().optimizedPlan().toString()
    join_inputs = re.findall(r"Join LeftOuter, \(player_id.*\n(.*)", plan)
    assert len(join_inputs) == 3 and all(
        "Aggregate [player_id" in line for line in join_inputs
    )


def test_csv_line_numbering_avoids_extra_scans_and_windows(spark, odd_dir):
    plan = final_plan(JOBS["csv_line_numbers"](spark, odd_dir))
    assert plan.count("FileScan") <= 4 and "Window" not in plan


def test_moved_ids_pushes_down_id_range_filter(spark, odd_dir, settings):
    settings({"spark.sql.maxMetadataStringLength": "1000"})
    scans = re.findall(
        r"FileScan.*(?:deposit|withdrawal|game)_date.*",
        final_plan(JOBS["moved_ids"](spark, odd_dir)),
    )
    assert len(scans) == 3 and all("GreaterThanOrEqual(id," in scan for scan in scans)


def test_find_duplicates_uses_skew_join_for_hot_key(spark, settings):
    settings(
        {
            **BROADCAST_DISABLED_CONF,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "64",
        }
    )
    skewed_key = F.when(F.col("id") % 3 == 0, -1).otherwise(F.col("id")).alias("key")
    duplicates_df = find_duplicates(
        spark.range(0, 90_000, numPartitions=8).select(
            skewed_key, F.col("id").alias("line")
        ),
        ["key"],
    )
    assert "skew=true" in final_plan(duplicates_df)
    assert duplicates_df.count() == 29_999


@pytest.mark.parametrize(
    "name",
    [
        "csv_line_numbers",
        "table_constraints",
        "month_publish_verdicts",
        "rate_coverage_gaps",
        "usd_with_carried_rates",
        "withdrawal_turnover",
        "deposit_outliers",
    ],
)
def test_plan_has_no_python_udfs_or_cross_joins(spark, odd_dir, name):
    assert not re.search(
        "Python|CartesianProduct|NestedLoopJoin", final_plan(JOBS[name](spark, odd_dir))
    )


def test_scratch_paths_are_unique_and_under_session_checkpoint_dir(spark):
    first_path, second_path = (new_scratch_path(spark, "test") for _ in range(2))
    assert first_path != second_path and first_path.startswith(
        spark.conf.get("spark.checkpoint.dir")
    )
