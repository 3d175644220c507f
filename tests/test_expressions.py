from decimal import Decimal
from fractions import Fraction

from lodgeflow.functions.expressions import band, exact_ratio, mean, price_tier, rounded_product
from lodgeflow.plans.silver import RESPONSE_RATE_CATEGORIES


def _round_half_away(fr: Fraction, places: int) -> Decimal:
    x = abs(fr) * 10 ** places
    q = int(x) + (1 if x - int(x) >= Fraction(1, 2) else 0)
    return Decimal(q if fr >= 0 else -q).scaleb(-places)


def test_exact_ratio_matches_exact_rounding(spark):
    rows = [(1, 200), (1, 8), (-1, 8), (3, 7), (2, 3), (-2, 3), (0, 5), (5, 0), (None, 3),
            (3, None), (10 ** 12 + 5, 10 ** 7), (49999995, 10 ** 7)]
    df = spark.createDataFrame(rows, "n long, d long")
    got = df.select("n", "d", exact_ratio("n", "d").alias("r")).collect()
    for r in got:
        if r.n is None or r.d is None or r.d == 0:
            assert r.r is None
        else:
            assert r.r == _round_half_away(Fraction(r.n, r.d), 2), r


def test_exact_ratio_on_money_and_scale(spark):
    df = spark.createDataFrame([(Decimal("10.05"), 2), (Decimal("-0.05"), 2)],
                               "m decimal(18,2), n long")
    got = df.select(exact_ratio("m", "n").alias("r2"), exact_ratio("m", "n", 1).alias("r1"),
                    exact_ratio("m", "n", 0).alias("r0")).collect()
    assert [tuple(r) for r in got] == [(Decimal("5.03"), Decimal("5.0"), Decimal("5")),
                                       (Decimal("-0.03"), Decimal("-0.0"), Decimal("0"))]


def test_rounded_product_halves_away_and_nulls(spark):
    df = spark.createDataFrame([(3, Decimal("1.115")), (None, Decimal("1.00")), (-1, Decimal("2.345"))],
                               "n int, a decimal(18,3)")
    got = [r[0] for r in df.select(rounded_product("n", "a", 2)).collect()]
    assert got == [Decimal("3.35"), None, Decimal("-2.35")]


def test_bands_send_null_to_default(spark):
    df = spark.createDataFrame([(Decimal(x) if x is not None else None,) for x in
                                ["99.99", "100", "199.99", "200", None]], "p decimal(18,2)")
    assert [r[0] for r in df.select(price_tier("p")).collect()] == [
        "budget", "mid-range", "mid-range", "premium", "premium"]


def test_response_rate_boundaries(spark):
    vals = ["95", "94.99", "80.01", "80", "60.01", "60", None]
    df = spark.createDataFrame([(Decimal(v) if v else None,) for v in vals], "r decimal(5,2)")
    got = [r[0] for r in df.select(band("r", RESPONSE_RATE_CATEGORIES, "Poor")).collect()]
    assert got == ["Excellent", "Good", "Good", "Average", "Average", "Poor", "Poor"]


def test_mean_is_exact_sum_over_count(spark):
    df = spark.createDataFrame([(Decimal("0.01"),), (Decimal("0.02"),), (None,)], "x decimal(18,2)")
    assert df.agg(mean("x")).first()[0] == 0.015
    assert spark.createDataFrame([(None,)], "x decimal(18,2)").agg(mean("x")).first()[0] is None
