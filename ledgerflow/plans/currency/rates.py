"""Impact of corrected, missing and month-end rates on the USD value of stored facts."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.catalog import DEPOSITS, EXCHANGE_RATES, WITHDRAWALS
from ledgerflow.functions.dates import month_start
from ledgerflow.functions.money import CENTS_TYPE, to_usd, sum_or_zero
from ledgerflow.operators.feed_records import ARRIVAL_ORDER, valid_feed_records
from ledgerflow.operators.keys import last_per_key, merge_rows
from ledgerflow.operators.sequences import with_day_runs
from ledgerflow.operators.valuation import RATE_KEY, convert_to_usd, valid_rates
from ledgerflow.sources.archive import Archive
from ledgerflow.sources.tables import Tables, union_facts
from ledgerflow.specs import MONTH


def rate_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Calculate how corrected and new rates from the feed would change the USD value of stored facts."""
    tables = Tables(spark, data_dir)
    incoming = _latest_feed_rates(Archive(spark, data_dir))
    stored = valid_rates(tables["exchange_rates"]).withColumnRenamed(
        "rate_to_usd", "old_rate"
    )
    revisions = incoming.join(stored, RATE_KEY, "left").filter(
        "rate_to_usd IS DISTINCT FROM old_rate"
    )

    restated = (
        union_facts(tables)
        .join(revisions, RATE_KEY)
        .groupBy("fact", MONTH, "currency")
        .agg(
            F.count("*").alias("affected_rows"),
            F.count_if(F.col("old_rate").isNull()).alias("newly_priced_rows"),
            sum_or_zero(to_usd(F.col("amount"), F.col("old_rate"))).alias("old_usd"),
            sum_or_zero(to_usd(F.col("amount"), F.col("rate_to_usd"))).alias("new_usd"),
        )
    )
    return restated.withColumn("change_usd", F.col("new_usd") - F.col("old_usd"))


def rate_jumps(spark: SparkSession, data_dir: str, max_percent: int = 2) -> DataFrame:
    """Find rates that differ sharply from the currency's previous rate after merging in the rates feed.

    Validation accepts any positive rate, so an inverted or misplaced one would silently restate a day's amounts.
    ``delivered`` is true if the rate comes from the feed rather than the stored table.
    """
    stored = valid_rates(Tables(spark, data_dir)["exchange_rates"]).withColumn(
        "delivered", F.lit(False)
    )
    incoming = _latest_feed_rates(Archive(spark, data_dir)).withColumn(
        "delivered", F.lit(True)
    )
    currency_window = Window.partitionBy("currency").orderBy("event_date")
    with_previous = merge_rows(stored, incoming, RATE_KEY).select(
        "currency",
        F.col("event_date").alias("rate_date"),
        "rate_to_usd",
        "delivered",
        F.lag("event_date").over(currency_window).alias("previous_date"),
        F.lag("rate_to_usd").over(currency_window).alias("previous_rate"),
    )
    rate_cols = ("rate_to_usd", "previous_rate")
    return with_previous.filter(
        F.greatest(*rate_cols) * 100 > F.least(*rate_cols) * (100 + max_percent)
    )


def rate_coverage_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find date ranges with no rate for a currency in use, and total the facts the summary drops as a result."""
    tables = Tables(spark, data_dir)
    daily = (
        union_facts(tables)
        .groupBy("currency", F.col("event_date").alias("active_day"))
        .agg(F.count("*").alias("fact_rows"), F.sum("amount").alias("amount"))
    )

    # Build a full date spine per currency by expanding each active day to cover the inactive days up to the
    # next one. These windows process only one row per currency and day.
    global_window = Window.partitionBy()
    currency_window = Window.partitionBy("currency").orderBy("active_day")
    is_first = F.lag("active_day").over(currency_window).isNull()
    start_date = F.when(is_first, F.min("active_day").over(global_window)).otherwise(
        F.col("active_day")
    )
    end_date = F.coalesce(
        F.lead("active_day").over(currency_window) - 1,
        F.max("active_day").over(global_window),
    )
    date_spine = daily.withColumn("days", F.sequence(start_date, end_date)).withColumn(
        "event_date", F.explode("days")
    )

    missing_rates = date_spine.drop("days").join(
        valid_rates(tables["exchange_rates"]), RATE_KEY, "left_anti"
    )
    is_active_day = F.col("event_date") == F.col("active_day")
    gaps = (
        with_day_runs(missing_rates, "currency", "event_date")
        .groupBy("currency", "run")
        .agg(
            F.min("event_date").alias("gap_from"),
            F.max("event_date").alias("gap_to"),
            F.count("*").cast("int").alias("gap_days"),
            sum_or_zero("fact_rows", is_active_day).alias("fact_rows"),
            sum_or_zero("amount", is_active_day).alias("amount_sum"),
        )
    )
    return gaps.drop("run")


def usd_with_carried_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert facts to USD at the last known rate, recovering rows that a missing daily rate would drop.

    Rates are forward-filled up to each currency's last rate date, and later facts look up that date. This
    turns the as-of join into an equi-join against a table whose size doesn't depend on the facts.
    """
    tables = Tables(spark, data_dir)
    rates = valid_rates(tables["exchange_rates"]).withColumnRenamed(
        "event_date", "rate_date"
    )
    next_rate_date = F.lead("rate_date").over(
        Window.partitionBy("currency").orderBy("rate_date")
    )
    rate_intervals = rates.withColumn(
        "until", F.coalesce(next_rate_date - 1, "rate_date")
    )
    filled_rates = rate_intervals.withColumn(
        "lookup_date", F.explode(F.sequence("rate_date", "until"))
    ).drop("until")
    last_dates = rates.groupBy("currency").agg(F.max("rate_date").alias("last_date"))

    with_rates = (
        union_facts(tables)
        .join(last_dates, "currency", "left")
        .withColumn("lookup_date", F.least("event_date", "last_date"))
        .join(filled_rates, ["currency", "lookup_date"], "left")
    )
    is_forward_filled = F.col("rate_date") < F.col("event_date")
    by_rate_source = with_rates.groupBy(
        "fact", MONTH, "currency", is_forward_filled.alias("carried")
    ).agg(
        F.count("*").alias("rows"),
        F.sum(to_usd(F.col("amount"), F.col("rate_to_usd"))).alias("usd"),
    )
    return by_rate_source.groupBy("fact", MONTH, "currency").agg(
        sum_or_zero("rows", ~F.col("carried")).alias("exact_rows"),
        sum_or_zero("rows", F.col("carried")).alias("carried_rows"),
        sum_or_zero("rows", F.col("carried").isNull()).alias("unpriced_rows"),
        sum_or_zero("usd").alias("amount_usd"),
        sum_or_zero("usd", F.col("carried")).alias("carried_usd"),
    )


def currency_revaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare monthly net deposits per currency as booked at daily rates and as revalued at the closing rate."""
    tables = Tables(spark, data_dir)
    rates = tables["exchange_rates"]
    signed_amount = F.when(
        F.col("fact") == WITHDRAWALS.name, -F.col("amount")
    ).otherwise(F.col("amount"))
    payments = convert_to_usd(
        union_facts(tables, DEPOSITS, WITHDRAWALS).withColumn("amount", signed_amount),
        rates,
    )
    booked = payments.groupBy(MONTH, "currency").agg(
        F.sum("amount").cast(CENTS_TYPE).alias("net_amount"),
        F.sum("amount_usd").alias("booked_usd"),
    )
    closing_rates = (
        valid_rates(rates)
        .groupBy(month_start("event_date").alias(MONTH), "currency")
        .agg(F.max_by("rate_to_usd", "event_date").alias("closing_rate"))
    )
    return (
        booked.join(closing_rates, [MONTH, "currency"])
        .withColumn("closing_usd", to_usd(F.col("net_amount"), F.col("closing_rate")))
        .withColumn("revaluation_usd", F.col("closing_usd") - F.col("booked_usd"))
    )


def _latest_feed_rates(archive: Archive) -> DataFrame:
    """Return the latest valid record in the rates feed for each date and currency."""
    records = valid_feed_records(archive, EXCHANGE_RATES.name)
    return valid_rates(last_per_key(records, EXCHANGE_RATES.key, ARRIVAL_ORDER))
