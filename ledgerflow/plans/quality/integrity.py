"""Integrity checks for stored and incoming rows: foreign keys, duplicates, constraints and late arrivals."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.catalog import FACTS, GAMES, ID, PROVIDERS, TABLES
from ledgerflow.functions.dates import month_start, utc_date
from ledgerflow.functions.money import sum_or_zero
from ledgerflow.functions.text import trim_whitespace
from ledgerflow.operators.constraints import count_constraint_failures
from ledgerflow.operators.facts import filter_by_incoming_keys
from ledgerflow.operators.feed_records import (
    WIDEST_FACT_FEED,
    deduplicate_within_batch,
    valid_feed_records,
)
from ledgerflow.operators.joins import (
    join_per_key,
    missing_key,
    preaggregate_and_lookup_parents,
)
from ledgerflow.operators.keys import merge_rows
from ledgerflow.operators.validation import parse, valid_records
from ledgerflow.runtime import materialize, create_local_df, union_all
from ledgerflow.sources.archive import BATCH, Archive
from ledgerflow.sources.tables import (
    FACT_KEY,
    FACT_VALUES,
    Tables,
    union_facts,
    with_event_month,
)
from ledgerflow.specs import LOADED_AT, MONTH, DimensionSpec, FactSpec, Field


def orphan_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orphan rows and distinct missing keys per month for every foreign key of the stored facts."""
    tables = Tables(spark, data_dir)

    def count_by_missing_key(spec: FactSpec) -> DataFrame:
        facts = with_event_month(tables[spec.name], spec).withColumn("count", F.lit(1))
        joined = preaggregate_and_lookup_parents(
            facts, spec.foreign_keys, tables, [MONTH], ["count"]
        )
        missing_cols = [
            F.col(missing_key(key)).alias(key.parent) for key in spec.foreign_keys
        ]
        # Aggregate first, so a month's valid rows collapse into one group before the unpivot repeats it per parent.
        counts = joined.groupBy(
            F.lit(spec.name).alias("fact"), MONTH, *missing_cols
        ).agg(F.sum("count").alias("count"))
        return counts.unpivot(
            ["fact", MONTH, "count"], None, "parent_table", "missing_key"
        )

    return (
        union_all(map(count_by_missing_key, FACTS))
        .groupBy("fact", MONTH, "parent_table")
        .agg(
            F.sum("count").alias("fact_rows"),
            sum_or_zero("count", F.col("missing_key").isNotNull()).alias("orphan_rows"),
            F.count_distinct("missing_key").alias("missing_keys"),
        )
    )


def orphan_games(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find delivered games with no stored provider, and flag whether the providers feed had delivered it by then."""
    archive = Archive(spark, data_dir)
    stored_providers = Tables(spark, data_dir)["providers"].selectExpr(
        "id AS provider_id"
    )
    games = valid_records(archive.records(GAMES.name), [Field("provider_id", ID)])
    orphans = parse(
        games.join(stored_providers, "provider_id", "left_anti"), [Field("id", ID)]
    )
    first_seen = (
        valid_feed_records(archive, PROVIDERS.name)
        .groupBy(F.col("id").alias("provider_id"))
        .agg(F.min("batch_at").alias("announced_at"))
    )
    return join_per_key(orphans, first_seen, ["provider_id"], "left").selectExpr(
        "batch_at",
        "line",
        "id AS game_id",
        "provider_id",
        "(announced_at <= batch_at) IS TRUE AS announced",
    )


def moved_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find incoming fact records whose id is already stored in another month, which a monthly merge must reject."""
    join_keys = ["id", "feed"]
    required_fields = WIDEST_FACT_FEED.fields_named("id", "event_date")
    records = valid_records(Archive(spark, data_dir)["fact_feed"], required_fields)
    incoming = materialize(
        records.select(*BATCH, "line", "id", "event_date"), "incoming"
    )
    stored = union_facts(Tables(spark, data_dir)).selectExpr(
        "fact AS feed", "id", f"{MONTH} AS stored_month"
    )
    matched = filter_by_incoming_keys(stored, incoming, join_keys)
    stored_months = matched.groupBy(*join_keys, "stored_month").agg(
        F.count("*").alias("stored_rows")
    )
    return (
        join_per_key(
            incoming.withColumn("incoming_month", month_start("event_date")),
            stored_months,
            join_keys,
        )
        .filter("incoming_month <> stored_month")
        .select(*BATCH, "line", "stored_month", "id", "incoming_month", "stored_rows")
    )


def repeated_fact_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate ids in each fact table. The summary counts every occurrence.

    ``repeat_kind`` indicates the fix. "copies" differ only in load time, and the migration deduplicates them.
    Conflicting "versions" are replaced when the id is redelivered. An id in "several_months" can't be
    redelivered, because the monthly merge rejects it.
    """
    stored = union_facts(Tables(spark, data_dir))
    duplicate_keys = materialize(
        stored.groupBy(*FACT_KEY).count().filter("count > 1"), "repeated-ids"
    )
    payload = F.struct(*FACT_VALUES)
    duplicate_type = (
        F.when(F.min(MONTH) != F.max(MONTH), "several_months")
        .when(F.min(payload) != F.max(payload), "versions")
        .otherwise("copies")
    )
    return (
        stored.join(duplicate_keys, FACT_KEY, "left_semi")
        .groupBy("fact", "id")
        .agg(
            duplicate_type.alias("repeat_kind"),
            F.count("*").alias("stored_rows"),
            F.min("event_date").alias("first_date"),
            F.max("event_date").alias("last_date"),
        )
    )


def table_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that would violate each constraint if a catalog batch were merged as is."""
    tables = Tables(spark, data_dir)
    archive = Archive(spark, data_dir)
    arrivals = archive.arrivals(PROVIDERS.name, GAMES.name)

    def count_violations(spec: DimensionSpec, name_column: str) -> DataFrame:
        deduped = deduplicate_within_batch(
            valid_records(archive.records(spec.name), [Field("id", ID)]), "id"
        )
        incoming = parse(deduped, [Field("provider_id", ID)]).withColumn(
            name_column, trim_whitespace(F.col("entry_name"))
        )
        batch_times = F.lit(
            [batch_at for batch_at, feed in arrivals if feed == spec.name]
        ).cast("array<timestamp>")
        stored_per_batch = tables[spec.name].select(
            *spec.columns, F.explode(batch_times).alias("batch_at")
        )
        merged = merge_rows(stored_per_batch, incoming, ["id", "batch_at"]).withColumn(
            "feed", F.lit(spec.name)
        )
        return count_constraint_failures(merged, spec, tables, by=BATCH)

    # Report every check for every batch, even if its merged table is empty.
    checks = [
        (feed, batch_at, name)
        for batch_at, feed in arrivals
        for name in TABLES[feed].constraint_names
    ]
    all_checks = create_local_df(
        spark, checks, "feed string, batch_at timestamp, check_name string"
    )
    violations = count_violations(PROVIDERS, "provider_name").union(
        count_violations(GAMES, "game_name")
    )
    return all_checks.join(violations, all_checks.columns, "left").fillna(0)


def late_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the distribution of event-to-load delays in days, to size the lookback window for late-arriving facts."""
    load_date = utc_date(LOADED_AT)
    delay = F.datediff(load_date, "event_date").alias("delay_days")
    delays = (
        union_facts(Tables(spark, data_dir))
        .groupBy("fact", delay)
        .agg(
            F.count("*").alias("fact_rows"),
            F.count_if(month_start(load_date) != F.col(MONTH)).alias(
                "other_month_rows"
            ),
        )
    )
    fact_window = Window.partitionBy("fact")
    cumulative_share = F.sum("fact_rows").over(
        fact_window.orderBy("delay_days")
    ) / F.sum("fact_rows").over(fact_window)
    return delays.withColumn("covered_share", cumulative_share)
