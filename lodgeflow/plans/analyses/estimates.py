"""Approximate and statistical analyses: sketches for distinct counts,
quantiles and heavy hitters, a stratified sample, a price-response fit and a
revenue forecast."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import month_start
from lodgeflow.plans.gold import WAREHOUSE_CTES

AMOUNT = "total_booking_amount"

# HLL sketch size (2^14 buckets: about 0.8% relative standard error) and the
# rank accuracy of approximate percentiles (rank error about 1/10000).
HLL_LG_K = 14
PERCENTILE_ACCURACY = 10000


def approx_monthly_distinct_counts(m: DataFrame) -> DataFrame:
    """Distinct listings and hosts booked per month from HLL sketches (which
    could be stored per month and unioned later), with the exact row count.
    ``m`` holds booking totals per listing and month."""
    return (m.groupBy("booking_month")
             .agg(F.sum("bookings").alias("total_bookings"),
                  F.hll_sketch_estimate(F.hll_sketch_agg("listing_id", HLL_LG_K))
                  .cast("double").alias("approx_listings"),
                  F.hll_sketch_estimate(F.hll_sketch_agg("host_id", HLL_LG_K))
                  .cast("double").alias("approx_hosts")))


def approx_booking_value_quantiles(b: DataFrame) -> DataFrame:
    """Median, 90th and 99th percentile of booking value per month."""
    q = F.percentile_approx(F.col(AMOUNT).cast("double"), [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (b.where(F.col(AMOUNT).isNotNull())
             .groupBy(month_start("booking_date").alias("booking_month"))
             .agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
             .select("booking_month", "n_values", F.col("_q")[0].alias("p50"),
                     F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99")))


def approx_top_listings(b: DataFrame, top: int = 20) -> DataFrame:
    """The most booked listings.  Counts are combined before the shuffle, so
    exact ones cost no more than estimates would."""
    return (b.where(F.col("listing_id").isNotNull()).groupBy("listing_id")
             .agg(F.count(F.lit(1)).cast("double").alias("est_bookings"))
             .orderBy(F.desc("est_bookings"), "listing_id").limit(top))


def booking_sample(silver_booking: DataFrame, fraction: float = 0.01, seed: int = 17
                   ) -> DataFrame:
    """Stratified sample of current bookings: each booking is kept
    independently with probability ``fraction`` in every status stratum.

    The draw is a hash of the seed and the booking id, so the same seed and
    input give the same sample however the data is partitioned.
    """
    u = (F.pmod(F.xxhash64(F.lit(seed), F.col("booking_id")), F.lit(1 << 53)).cast("double")
         / float(1 << 53))
    return silver_booking.where(u < F.lit(fraction))


def price_elasticity(l: DataFrame, b: DataFrame, min_listings: int = 3) -> DataFrame:
    """Per property type, the log-log least-squares fit of a listing's
    bookings against its nightly price (one point per booked listing)."""
    n = (b.where(F.col("listing_id").isNotNull()).groupBy("listing_id")
          .agg(F.count(F.lit(1)).alias("n")))
    pts = (l.where((F.col("price_per_night") > 0) & F.col("property_type").isNotNull())
            .join(n, "listing_id")
            .select("property_type", "price_per_night",
                    F.ln(F.col("price_per_night").cast("double")).alias("x"),
                    F.ln(F.col("n").cast("double")).alias("y")))
    fit = (pts.groupBy("property_type")
              .agg(F.count(F.lit(1)).alias("listings"),
                   F.countDistinct("price_per_night").alias("_prices"),
                   F.regr_slope("y", "x").alias("elasticity"),
                   F.regr_intercept("y", "x").alias("intercept"),
                   F.regr_r2("y", "x").alias("_r2"),
                   F.regr_syy("y", "x").alias("_syy"))
              .where((F.col("listings") >= min_listings) & (F.col("_prices") >= 2)))
    return fit.select("property_type", "listings", "elasticity", "intercept",
                      F.when(F.col("_syy") > 0, F.col("_r2")).alias("r_squared"))


PRICE_ELASTICITY_FIT_SQL = f"""{WAREHOUSE_CTES},
n AS (SELECT listing_id, count(*) AS n FROM obt WHERE listing_id IS NOT NULL GROUP BY 1),
p AS (SELECT l.property_type, l.price_per_night, ln(CAST(l.price_per_night AS DOUBLE)) AS x,
             ln(CAST(n.n AS DOUBLE)) AS y
      FROM silver_listing l JOIN n ON l.listing_id = n.listing_id
      WHERE l.price_per_night > 0 AND l.property_type IS NOT NULL)
SELECT property_type, count(*) AS listings, regr_slope(y, x) AS elasticity,
       regr_intercept(y, x) AS intercept,
       CASE WHEN regr_syy(y, x) > 0 THEN regr_r2(y, x) END AS r_squared
FROM p GROUP BY 1 HAVING count(*) >= 3 AND count(DISTINCT price_per_night) >= 2"""


def monthly_revenue_forecast(b: DataFrame, horizon: int = 3, basis_months: int | None = None,
                             as_of: dt.date | None = None) -> DataFrame:
    """Forecast booking revenue for the ``horizon`` months after the last
    complete month before ``as_of`` (default: the latest booking month, the
    final, possibly partial, month being left out).

    Two forecasts from all complete months, or the last ``basis_months``: a
    least-squares linear trend of monthly revenue on the month index, and the
    mean of the last three months.  All work after the monthly aggregate runs
    over one row per month.
    """
    monthly = (b.where(F.col("booking_date").isNotNull())
                .groupBy(month_start("booking_date").alias("m"))
                .agg(F.sum(AMOUNT).cast("double").alias("rev")))
    if as_of is not None:
        last = F.add_months(month_start(F.lit(as_of)), -1)
    else:
        # The latest month, as a scalar subquery over the monthly rows.
        last = monthly.agg(F.add_months(F.max("m"), -1)).scalar()
    basis = (monthly.withColumn("last", last)
                    .withColumn("i", F.months_between("m", "last").cast("int"))
                    .where((F.col("i") <= 0) & (F.lit(basis_months is None) | (F.col("i") > -(basis_months or 0)))))
    fit = basis.agg(F.regr_slope("rev", "i").alias("slope"),
                    F.regr_intercept("rev", "i").alias("intercept"),
                    F.avg(F.when(F.col("i") > -3, F.col("rev"))).alias("recent_mean"),
                    F.count(F.lit(1)).alias("basis_months"),
                    F.first("last").alias("last"))
    steps = F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("h")
    return (fit.select("*", steps)
               .select(F.add_months("last", F.col("h")).alias("forecast_month"),
                       (F.col("intercept") + F.col("slope") * F.col("h")).alias("trend_forecast"),
                       F.col("recent_mean").alias("moving_average_forecast"),
                       "basis_months"))
