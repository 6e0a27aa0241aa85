from decimal import Decimal
from random import Random

from pyspark.sql import functions as F

from ledgerflow.functions.money import truncate_to_cents, to_usd
from ledgerflow.runtime import create_local_df


def test_to_usd_matches_integer_division_across_magnitudes(spark):
    rng = Random(0)
    boundary_values = [1, 2, 3, 899_999_999, 900_000_000, 922_337_204, 10**18 - 1]
    numbers = boundary_values + [
        rng.randrange(1, 10 ** rng.randint(1, 18)) for _ in range(60)
    ]
    cases = [
        (sign, cents, rate_micros)
        for sign in "+-"
        for cents in numbers
        for rate_micros in numbers
    ]
    rows = [
        (
            Decimal(f"{sign}{cents}e-2"),
            Decimal(f"{rate_micros}e-6"),
            Decimal(f"{sign}{cents * 10**10 // rate_micros}e-6"),
        )
        for sign, cents, rate_micros in cases
    ]
    df = create_local_df(
        spark, rows, "amount decimal(18,2), rate decimal(18,6), expected decimal(38,6)"
    )
    mismatched_df = df.repartition(2).filter(
        ~to_usd(F.col("amount"), F.col("rate")).eqNullSafe(F.col("expected"))
    )
    assert mismatched_df.collect() == []


def test_truncate_to_cents_rounds_toward_zero(spark):
    cases = {"0.666666": "0.66", "-0.666666": "-0.66", "-0.009999": "0", "5.01": "5.01"}
    df = create_local_df(spark, zip(map(Decimal, cases)), "usd decimal(38,6)")
    assert [
        cents for (cents,) in df.select(truncate_to_cents(F.col("usd"))).collect()
    ] == list(map(Decimal, cases.values()))
