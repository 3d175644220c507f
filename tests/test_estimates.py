"""Approximate and statistical queries against exact computations."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import month_start
from lodgeflow.plans import gold
from lodgeflow.plans.analyses import estimates
from lodgeflow.plans.warehouse import WarehouseFrames


@pytest.fixture(scope="module")
def frames(spark, data_root):
    return WarehouseFrames(spark, f"{data_root}/sf0.01")


def test_distinct_estimates_within_five_percent(frames):
    b = frames.obt
    approx = {r.booking_month: r for r in estimates.approx_monthly_distinct_counts(frames.listing_months).collect()}
    exact = (b.groupBy(month_start("booking_date").alias("m"))
              .agg(F.countDistinct("listing_id").alias("l"), F.countDistinct("host_id").alias("h"))
              .collect())
    for r in exact:
        a = approx[r.m]
        assert abs(a.approx_listings - r.l) <= 0.05 * r.l
        assert abs(a.approx_hosts - r.h) <= 0.05 * r.h


def test_totals_before_the_join_equal_those_of_the_fact_table(frames):
    of_fact = gold.revenue_totals(frames.fact, "total_revenue", "listing_id", "host_id")
    again = (frames.fact_totals.groupBy("listing_id", "host_id", "booking_status")   # unknown listings share a group
             .agg(F.sum("bookings"), F.sum("total_revenue")))
    rows = lambda df: sorted(str(tuple(r)) for r in df.collect())
    assert rows(again) == rows(of_fact)


def test_quantiles_within_rank_error(frames):
    b = frames.obt.where(F.col("total_booking_amount").isNotNull())
    got = {r.booking_month: r for r in estimates.approx_booking_value_quantiles(frames.obt).collect()}
    values = {}
    for r in b.select(month_start("booking_date").alias("m"), "total_booking_amount").collect():
        values.setdefault(r.m, []).append(float(r.total_booking_amount))
    for m, vs in values.items():
        arr = np.sort(np.array(vs))
        for q, v in ((0.5, got[m].p50), (0.9, got[m].p90), (0.99, got[m].p99)):
            below = np.searchsorted(arr, v, "left") / len(arr)
            at_or_below = np.searchsorted(arr, v, "right") / len(arr)
            assert below <= q + 0.01 and at_or_below >= q - 0.01


def test_top_listings_include_heavy_ones(frames):
    b = frames.obt.where(F.col("listing_id").isNotNull())
    total = b.count()
    exact = {r.listing_id: r["count"] for r in b.groupBy("listing_id").count().collect()}
    got = {r.listing_id: r.est_bookings for r in estimates.approx_top_listings(frames.obt).collect()}
    assert len(got) <= 20
    for lid, c in exact.items():
        if c >= 0.02 * total:
            assert lid in got
    for lid, est in got.items():
        assert abs(est - exact[lid]) <= 0.005 * total


def test_sample_is_stratified_and_repeatable(frames):
    silver = frames.silver_booking
    f = 0.2
    s1 = estimates.booking_sample(silver, f, seed=5)
    s2 = estimates.booking_sample(silver.repartition(3), f, seed=5)
    assert sorted(r.booking_id for r in s1.collect()) == sorted(r.booking_id for r in s2.collect())
    sizes = {r.booking_status: r["count"] for r in s1.groupBy("booking_status").count().collect()}
    for r in silver.groupBy("booking_status").count().collect():
        n = r["count"]
        assert abs(sizes.get(r.booking_status, 0) - f * n) <= 4 * math.sqrt(f * n) + 1
    assert s1.groupBy("booking_id").count().where("count > 1").count() == 0


@pytest.mark.parametrize("months", [12, None])
def test_forecast_is_the_least_squares_trend(frames, spark, months):
    fc = estimates.monthly_revenue_forecast(frames.obt, horizon=2, basis_months=months).collect()
    monthly = (frames.obt.where(F.col("booking_date").isNotNull())
                     .groupBy(month_start("booking_date").alias("m"))
                     .agg(F.sum("total_booking_amount").cast("double").alias("rev"))
                     .orderBy("m").collect())
    basis = monthly[:-1][-(months or 0):]   # all complete months by default
    xs = np.arange(-len(basis) + 1, 1)
    slope, intercept = np.polyfit(xs, [r.rev for r in basis], 1)
    assert len(fc) == 2
    assert fc[0].trend_forecast == pytest.approx(intercept + slope, rel=1e-9)
    assert fc[1].moving_average_forecast == pytest.approx(np.mean([r.rev for r in basis[-3:]]))


def test_salted_top_k_equals_plain_ranking(spark):
    from lodgeflow.plans.analyses.listings import top_k_per_group
    # Made-up groups: one holds most rows, ties on value broken by id.
    rows = [("hot", i, i % 17) for i in range(2000)] + [("cold", i, i % 3) for i in range(5)]
    df = spark.createDataFrame(rows, "g string, id long, v long")
    got = {(r.g, r.rank): r.id for r in top_k_per_group(
        df, ["g"], [F.desc("v"), F.asc("id")], 10, "id", salts=8).collect()}
    expected = {}
    for g in ("hot", "cold"):
        ordered = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[2], r[1]))[:10]
        expected.update({(g, i + 1): r[1] for i, r in enumerate(ordered)})
    assert got == expected
