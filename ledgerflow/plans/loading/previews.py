"""Dry runs that preview loading the archived batches without modifying any table."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.catalog import FACTS, PLAYERS
from ledgerflow.errors import TableError
from ledgerflow.functions.dates import in_months, datetime_from_micros, month_key
from ledgerflow.functions.periods import Period
from ledgerflow.operators.dimensions import compare_with_stored
from ledgerflow.operators.facts import OK, Reach, validate_months
from ledgerflow.operators.feed_records import (
    WIDEST_FACT_FEED,
    to_widest_feed_schema,
    deduplicate_within_batch,
    latest_fact_records,
    valid_fact_records,
    valid_feed_records,
)
from ledgerflow.operators.keys import merge_rows
from ledgerflow.operators.validation import validate_batches, parse
from ledgerflow.runtime import (
    for_each_table,
    materialize,
    new_scratch_path,
    create_local_df,
    union_all,
)
from ledgerflow.sources.archive import BATCH, Archive
from ledgerflow.sources.tables import (
    FACT_KEY,
    FACT_VALUES,
    Tables,
    union_facts,
    to_table_schema,
    with_event_month,
)
from ledgerflow.specs import LOADED_AT, MONTH, FactSpec
from ledgerflow.warehouse.store import Warehouse

log = logging.getLogger(__name__)

RELOAD_PERIOD = Period.requested("2025-04-10")


def classify_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each batch's player records as inserts, updates or unchanged, and list the changed columns."""
    incoming = deduplicate_within_batch(
        valid_feed_records(Archive(spark, data_dir), PLAYERS.name), "id"
    )
    compared = compare_with_stored(
        incoming, Tables(spark, data_dir)[PLAYERS.name], PLAYERS
    )
    return compared.select("batch_at", "id", "change_kind", "changed_columns")


def prepare_facts_for_period(
    spark: SparkSession, data_dir: str, period: Period = RELOAD_PERIOD
) -> DataFrame:
    """Return the typed rows each fact batch would load for a period, logging batches that would load none."""
    records = Archive(spark, data_dir)["fact_feed"]
    results = validate_batches(
        parse(to_widest_feed_schema(records), WIDEST_FACT_FEED.fields),
        WIDEST_FACT_FEED,
        period,
        BATCH,
    )
    accepted = []
    for result in results.withColumn("batch_at", F.unix_micros("batch_at")).collect():
        batch = (result.feed, datetime_from_micros(result.batch_at))
        if not result.sound:
            log.warning(
                "%s batch of %s is rejected; the first_violation job names its error",
                *batch,
            )
        elif not result.period_rows:
            log.warning("%s batch of %s has no record in the period %s", *batch, period)
        else:
            accepted.append(batch)

    accepted_df = create_local_df(spark, accepted, "feed string, batch_at timestamp")
    facts = valid_fact_records(records.join(accepted_df, list(BATCH), "left_semi"))
    return facts.filter(period.contains("event_date")).select(
        F.col("fact").alias("feed"),
        LOADED_AT,
        "id",
        *FACT_VALUES,
        month_key("event_date").alias("month_key"),
    )


def month_publish_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run each fact batch against the stored tables, reporting whether each month would publish, or why not."""
    tables = Tables(spark, data_dir)
    records = valid_fact_records(Archive(spark, data_dir)["fact_feed"])
    all_incoming = materialize(deduplicate_within_batch(records, *FACT_KEY), "incoming")

    def validate_table(spec: FactSpec) -> DataFrame:
        incoming = to_table_schema(all_incoming, spec)
        stored = with_event_month(tables[spec.name], spec)
        results = validate_months(
            incoming, Reach.of(incoming, spec), stored, spec, tables
        )
        return results.select(F.lit(spec.name).alias("feed"), "*").withColumnRenamed(
            LOADED_AT, "batch_at"
        )

    would_publish = F.bool_and(F.col("verdict") == OK).over(
        Window.partitionBy(*BATCH).orderBy(MONTH)
    )
    return union_all(for_each_table(spark, FACTS, validate_table).values()).withColumn(
        "would_publish", would_publish
    )


def feed_store_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size a reload by counting ids that are new, changed, unchanged or absent in the latest feed records."""
    incoming = materialize(
        latest_fact_records(Archive(spark, data_dir)["fact_feed"]), "incoming"
    )
    stored = union_facts(Tables(spark, data_dir))

    def pack_values(df: DataFrame) -> DataFrame:
        return df.select(*FACT_KEY, F.struct(*FACT_VALUES).alias("values"))

    # Only months present in the incoming data can contain an identical row. Other months need only id and month.
    candidates = stored.filter(
        in_months(MONTH, incoming.agg(F.collect_set(MONTH)).first()[0])
    )
    diff_inputs = [
        incoming.selectExpr(*FACT_KEY, f"{MONTH} AS sent_month"),
        stored.selectExpr(*FACT_KEY, f"{MONTH} AS stored_month"),
        pack_values(candidates)
        .join(pack_values(incoming), [*FACT_KEY, "values"])
        .selectExpr(*FACT_KEY, "true AS equal"),
    ]
    incoming_month = F.min("sent_month")
    stored_month = F.min("stored_month")
    diff_kind = (
        F.when(stored_month.isNull(), "new")
        .when(incoming_month.isNull(), "not_sent")
        .when(F.bool_or("equal"), "same")
        .otherwise("changed")
    )
    diff_by_id = (
        union_all(diff_inputs)
        .groupBy(*FACT_KEY)
        .agg(
            F.coalesce(incoming_month, stored_month).alias(MONTH),
            diff_kind.alias("diff_kind"),
        )
    )
    return diff_by_id.groupBy(F.col("fact").alias("feed"), MONTH, "diff_kind").agg(
        F.count("*").alias("id_count")
    )


def staging_count_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the months affected by the latest feed records and reconcile counts to detect lost or duplicated rows."""
    tables = Tables(spark, data_dir)
    all_incoming = materialize(
        latest_fact_records(Archive(spark, data_dir)["fact_feed"]), "incoming"
    )
    scratch_warehouse = Warehouse(spark, new_scratch_path(spark, "rehearsal"), FACTS)

    def audit_table(spec: FactSpec) -> list[Row]:
        incoming = to_table_schema(all_incoming, spec)
        stored = with_event_month(tables[spec.name], spec).join(
            incoming.select(MONTH).distinct(), MONTH, "left_semi"
        )
        merge_key = [spec.id_column, MONTH]
        joined = stored.join(
            incoming.select(*merge_key, F.lit(True).alias("resent")), merge_key, "left"
        )
        with scratch_warehouse.table(spec.name).stage(
            merge_rows(stored, incoming, merge_key)
        ) as staging:
            flagged_dfs = [
                incoming.selectExpr(MONTH, "true AS incoming"),
                joined.selectExpr(
                    MONTH, "resent IS NULL AS retained", "resent AS replaced"
                ),
                staging.rows.selectExpr(MONTH, "true AS staged", "amount"),
            ]
            count_exprs = (
                F.count_if(flag).alias(flag)
                for flag in ("incoming", "retained", "replaced", "staged")
            )
            monthly_totals = (
                union_all(flagged_dfs)
                .groupBy(MONTH)
                .agg(*count_exprs, F.sum("amount"))
                .collect()
            )
        if mismatched_months := [
            row[MONTH]
            for row in monthly_totals
            if row.staged != row.incoming + row.retained
        ]:
            raise TableError(
                f"{spec.name} was staged with a wrong row count for {min(mismatched_months)}"
            )
        return monthly_totals

    audits = for_each_table(spark, FACTS, audit_table)
    schema = (
        "feed string, event_month date, incoming_rows bigint, retained_rows bigint, replaced_rows bigint, "
        "staged_rows bigint, staged_amount decimal(38,2)"
    )
    return create_local_df(
        spark, [(feed, *row) for feed, rows in audits.items() for row in rows], schema
    )
