"""The monthly summary: deposits, withdrawals and bets in USD per month and country."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgerflow.functions.dates import in_months
from ledgerflow.functions.money import CENTS_TYPE
from ledgerflow.functions.periods import ALL_TIME, Period
from ledgerflow.operators.valuation import (
    MEASURES,
    cut_to_cents,
    measure_sums,
    convert_to_usd,
    sum_by_country,
)
from ledgerflow.sources.tables import TableSource, union_facts
from ledgerflow.sources.versioned import MonthlyTable
from ledgerflow.specs import MONTH

SUMMARY = "monthly_summary"
SUMMARY_MONTH = "summary_month"
SUMMARY_KEY = [SUMMARY_MONTH, "country"]


def exact_totals(facts_df: DataFrame, dimensions: TableSource) -> DataFrame:
    """Aggregate facts by month and country without truncating to cents, so the totals remain additive."""
    usd_df = convert_to_usd(facts_df, dimensions["exchange_rates"]).withColumnRenamed(
        MONTH, SUMMARY_MONTH
    )
    fact_totals_df = sum_by_country(
        usd_df, dimensions["players"], ["fact", SUMMARY_MONTH], ["amount_usd"]
    )
    return fact_totals_df.groupBy(*SUMMARY_KEY).agg(*measure_sums())


def summarize(tables: TableSource, period: Period = ALL_TIME) -> DataFrame:
    """Compute the summary for every month that overlaps the period.

    Each fact is truncated to 6 decimal places and each total to 2. Facts without a player or a rate are excluded.
    """
    months = period.whole_months()
    period_facts_df = union_facts(tables).filter(
        months.contains(MONTH) & months.contains("event_date")
    )
    return cut_to_cents(exact_totals(period_facts_df, tables))


def summary_table(spark: SparkSession, warehouse_folder: str) -> MonthlyTable:
    columns = {
        SUMMARY_MONTH: "date",
        "country": "string",
        **dict.fromkeys(MEASURES.values(), CENTS_TYPE),
    }
    return MonthlyTable(
        spark, f"{warehouse_folder}/{SUMMARY}", columns, ["country"], SUMMARY_MONTH
    )


def summarize_months(
    months: Collection[date], facts_df: DataFrame, dimensions: TableSource
) -> DataFrame:
    """Compute the summary for one or more months, reading only those months' facts."""
    period = Period(min(months), max(months)).whole_months()
    month_filter = in_months(MONTH, months) & period.contains("event_date")
    return cut_to_cents(exact_totals(facts_df.filter(month_filter), dimensions))
