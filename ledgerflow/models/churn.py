"""Churn prediction for recently active bettors."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.catalog import BETS, DEPOSITS, FACT_NAMES, WITHDRAWALS
from ledgerflow.functions.dates import date_literal
from ledgerflow.functions.periods import Period
from ledgerflow.runtime import materialize
from ledgerflow.sources.tables import Tables, TableSource, union_facts

CUTOFF = date(2025, 5, 1)
# Candidates have a bet within this many days up to the cutoff. They churn if they have none in as many days after it.
HORIZON_DAYS = 60


def churn_prediction(
    spark: SparkSession, data_dir: str, cutoff: date = CUTOFF
) -> DataFrame:
    """Return each recent bettor's probability of churning after the cutoff, along with the actual outcome.

    A logistic regression is trained as of one horizon earlier, so all labels are known by the cutoff and
    no future data leaks into the predictions. Features cover a player's recent and lifetime activity.
    """
    tables = Tables(spark, data_dir)
    train_df = materialize(
        build_labeled_features(tables, cutoff - timedelta(days=HORIZON_DAYS)),
        "churn-training",
    )

    num_examples, num_churned = train_df.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if num_churned in (0, num_examples):
        # A classifier needs both classes, so fall back to the Laplace-smoothed churn rate.
        probability = F.lit((num_churned + 1) / (num_examples + 2))
    else:
        label = F.col("churned").cast("double")
        estimator = LogisticRegression(regParam=0.01, maxIter=25, tol=1e-4)
        model = estimator.fit(
            train_df.withColumns(
                {"features": array_to_vector(F.col("features")), "label": label}
            )
        )
        terms = (
            F.col("features")[i] * weight
            for i, weight in enumerate(model.coefficients.tolist())
        )
        probability = 1 / (1 + F.exp(-(model.intercept + sum(terms))))
    return build_labeled_features(tables, cutoff).select(
        "player_id", "churned", probability.alias("churn_probability")
    )


def build_labeled_features(tables: TableSource, cutoff: date) -> DataFrame:
    """Build ``features`` as of the cutoff and the ``churned`` label for each stored player with a recent bet."""
    period = Period(end=cutoff + timedelta(days=HORIZON_DAYS))
    days_ago = F.datediff(date_literal(cutoff), "event_date").alias("days_ago")
    daily_counts = (
        union_facts(tables)
        .filter(period.contains("event_date"))
        .groupBy("player_id", "fact", days_ago)
        .count()
    )

    def up_to_cutoff(fact: str) -> Column:
        return (F.col("fact") == fact) & (F.col("days_ago") >= 0)

    def in_lookback(fact: str, days: int) -> Column:
        return up_to_cutoff(fact) & (F.col("days_ago") < days)

    days_since_last_bet = F.min(F.when(up_to_cutoff(BETS.name), F.col("days_ago")))
    deposit_recency = F.max(
        F.when(
            up_to_cutoff(DEPOSITS.name), F.exp(-F.col("days_ago") / HORIZON_DAYS)
        ).otherwise(0)
    )
    count_features = [
        days_since_last_bet,
        *(F.count_if(in_lookback(BETS.name, days)) for days in (7, 30, HORIZON_DAYS)),
        F.sum(
            F.when(in_lookback(BETS.name, HORIZON_DAYS), F.col("count")).otherwise(0)
        ),
        F.count_if(in_lookback(DEPOSITS.name, HORIZON_DAYS)),
        F.count_if(in_lookback(WITHDRAWALS.name, HORIZON_DAYS)),
        *(F.count_if(up_to_cutoff(fact)) for fact in FACT_NAMES),
    ]
    activity = daily_counts.groupBy("player_id").agg(
        F.array(
            days_since_last_bet / HORIZON_DAYS,
            deposit_recency,
            *map(F.log1p, count_features)
        ).alias("behaviour"),
        F.bool_or(in_lookback(BETS.name, HORIZON_DAYS)).alias("is_candidate"),
        (~F.bool_or((F.col("fact") == BETS.name) & (F.col("days_ago") < 0))).alias(
            "churned"
        ),
    )

    tenure = F.greatest(F.datediff(date_literal(cutoff), "registration_date"), F.lit(0))
    tier_flags = (
        (F.col("registration_type") == tier).cast("double")
        for tier in ("premium", "vip")
    )
    features = F.concat("behaviour", F.array(F.log1p(tenure), *tier_flags)).alias(
        "features"
    )
    players = tables["players"].withColumnRenamed("id", "player_id")
    return (
        activity.filter("is_candidate")
        .join(players, "player_id")
        .select("player_id", "churned", features)
    )
