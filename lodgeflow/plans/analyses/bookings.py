"""Booking trend analyses over the wide table ``b`` (one row per booking).

Conventions: ``ROWS`` counts rows, ``REV`` sums ``total_booking_amount``
(NULL when there is none), averages ignore NULLs, a month is the first day of
``booking_date``'s month with NULL dates as their own group, and ratios are
rounded half away from zero from their exact value.  Status text is compared
exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import exact_ratio, mean, month_start
from lodgeflow.functions.sqltext import r2_sql
from lodgeflow.plans.gold import WAREHOUSE_CTES

AMOUNT = "total_booking_amount"


def _rev(col: str = AMOUNT):
    return F.sum(col).cast("decimal(38,2)")


def _avg(col: str = AMOUNT):
    return mean(col)


def monthly_booking_trends(m: DataFrame) -> DataFrame:
    """Bookings, revenue, average value and distinct listings and hosts per
    month, from the totals ``m`` per listing and month."""
    return (m.groupBy("booking_month")
             .agg(F.sum("bookings").alias("total_bookings"),
                  _rev("amount").alias("total_revenue"),
                  F.try_divide(F.sum("amount").cast("double"), F.sum("n_amounts").cast("double"))
                  .alias("avg_booking_value"),
                  F.countDistinct("listing_id").alias("unique_listings_booked"),
                  F.countDistinct("host_id").alias("unique_hosts_with_bookings"))
             .orderBy(F.desc_nulls_first("booking_month")))


MONTHLY_BOOKING_TRENDS_SQL = f"""{WAREHOUSE_CTES}
SELECT CAST(date_trunc('month', booking_date) AS DATE) AS booking_month,
       count(*) AS total_bookings,
       CAST(sum(total_booking_amount) AS DECIMAL(38,2)) AS total_revenue,
       avg(total_booking_amount) AS avg_booking_value,
       count(DISTINCT listing_id) AS unique_listings_booked,
       count(DISTINCT host_id) AS unique_hosts_with_bookings
FROM obt GROUP BY 1 ORDER BY 1 DESC NULLS FIRST"""


def monthly_status_share(b: DataFrame) -> DataFrame:
    """Share of each booking status (NULL a status) within each month."""
    counts = (b.groupBy(month_start("booking_date").alias("booking_month"), "booking_status")
               .agg(F.count(F.lit(1)).alias("booking_count")))
    # The window runs over the per-(month, status) counts, a few rows per month.
    month_total = F.sum("booking_count").over(Window.partitionBy("booking_month"))
    return (counts.withColumn("status_percentage",
                              exact_ratio(F.col("booking_count") * 100, month_total))
                  .orderBy(F.desc_nulls_first("booking_month"), F.desc("booking_count")))


MONTHLY_STATUS_SHARE_SQL = f"""{WAREHOUSE_CTES}
SELECT booking_month, booking_status, booking_count,
       {r2_sql("100 * booking_count", "sum(booking_count) OVER (PARTITION BY booking_month)")}
         AS status_percentage
FROM (SELECT CAST(date_trunc('month', booking_date) AS DATE) AS booking_month, booking_status,
             count(*) AS booking_count
      FROM obt GROUP BY 1, 2)
ORDER BY booking_month DESC NULLS FIRST, booking_count DESC"""


def seasonal_bookings(b: DataFrame) -> DataFrame:
    """Bookings and revenue per calendar month, all years pooled."""
    return (b.groupBy(F.month("booking_date").alias("booking_month"),
                      F.monthname("booking_date").alias("month_name"))
             .agg(F.count(F.lit(1)).alias("total_bookings"),
                  _rev().alias("total_revenue"),
                  _avg().alias("avg_booking_value"),
                  exact_ratio(F.sum(AMOUNT), F.count(AMOUNT)).alias("avg_booking_value_rounded"))
             .orderBy(F.asc_nulls_last("booking_month")))


SEASONAL_BOOKINGS_SQL = f"""{WAREHOUSE_CTES}
SELECT CAST(month(booking_date) AS INT) AS booking_month,
       left(monthname(booking_date), 3) AS month_name,
       count(*) AS total_bookings,
       CAST(sum(total_booking_amount) AS DECIMAL(38,2)) AS total_revenue,
       avg(total_booking_amount) AS avg_booking_value,
       {r2_sql("sum(total_booking_amount)", "count(total_booking_amount)")}
         AS avg_booking_value_rounded
FROM obt GROUP BY 1, 2 ORDER BY 1 NULLS LAST"""

# Day numbers (Spark's dayofweek: 1 = Sunday .. 7 = Saturday) counted as the weekend.
WEEKEND_DAYS = (1, 7)


def weekend_vs_weekday(b: DataFrame, weekend_days: tuple[int, ...] = WEEKEND_DAYS) -> DataFrame:
    """Bookings and revenue made on weekend days against weekdays (NULL dates
    count as weekdays)."""
    day_type = (F.when(F.dayofweek("booking_date").isin(*weekend_days), "Weekend")
                 .otherwise("Weekday"))
    return (b.groupBy(day_type.alias("day_type"))
             .agg(F.count(F.lit(1)).alias("booking_count"),
                  _rev().alias("total_revenue"),
                  _avg().alias("avg_booking_value")))


WEEKEND_VS_WEEKDAY_SQL = f"""{WAREHOUSE_CTES}
SELECT CASE WHEN dayofweek(booking_date) IN (0, 6) THEN 'Weekend' ELSE 'Weekday' END AS day_type,
       count(*) AS booking_count,
       CAST(sum(total_booking_amount) AS DECIMAL(38,2)) AS total_revenue,
       avg(total_booking_amount) AS avg_booking_value
FROM obt GROUP BY 1"""


def monthly_cancellation_rate(b: DataFrame) -> DataFrame:
    """Monthly count and rate of cancelled bookings and the revenue they carry."""
    cancelled = F.col("booking_status") == "cancelled"
    return (b.groupBy(month_start("booking_date").alias("booking_month"))
             .agg(F.count(F.lit(1)).alias("bookings"),
                  F.count(F.when(cancelled, 1)).alias("cancelled"),
                  F.count(F.when(F.col("booking_status") == "completed", 1)).alias("completed"),
                  F.coalesce(F.sum(F.when(cancelled, F.col(AMOUNT))),
                             F.lit(0)).cast("decimal(38,2)").alias("cancelled_revenue"))
             .select("booking_month", "bookings", "cancelled", "completed",
                     exact_ratio(F.col("cancelled") * 100, "bookings").alias("cancellation_rate"),
                     "cancelled_revenue")
             .orderBy(F.desc_nulls_first("booking_month")))


MONTHLY_CANCELLATION_RATE_SQL = f"""{WAREHOUSE_CTES}
SELECT booking_month, bookings, cancelled, completed,
       {r2_sql("100 * cancelled", "bookings")} AS cancellation_rate, cancelled_revenue
FROM (SELECT CAST(date_trunc('month', booking_date) AS DATE) AS booking_month,
             count(*) AS bookings,
             count(*) FILTER (WHERE booking_status = 'cancelled') AS cancelled,
             count(*) FILTER (WHERE booking_status = 'completed') AS completed,
             CAST(coalesce(sum(total_booking_amount) FILTER (WHERE booking_status = 'cancelled'), 0)
                  AS DECIMAL(38,2)) AS cancelled_revenue
      FROM obt GROUP BY 1)
ORDER BY booking_month DESC NULLS FIRST"""


def daily_booking_activity(b: DataFrame) -> DataFrame:
    """Bookings made per day and status, with revenue and distinct listings."""
    return (b.where(F.col("booking_date").isNotNull())
             .groupBy("booking_date", "booking_status")
             .agg(F.count(F.lit(1)).alias("bookings"),
                  _rev().alias("revenue"),
                  F.countDistinct("listing_id").alias("listings")))


DAILY_BOOKING_ACTIVITY_SQL = f"""{WAREHOUSE_CTES}
SELECT booking_date, booking_status, count(*) AS bookings,
       CAST(sum(total_booking_amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT listing_id) AS listings
FROM obt WHERE booking_date IS NOT NULL GROUP BY 1, 2"""


def city_monthly_revenue(m: DataFrame) -> DataFrame:
    """Monthly bookings and revenue per country and city as stored (variant
    spellings stay separate groups; NULL is a group), from the totals ``m``
    per listing and month."""
    return (m.groupBy("country", "city", "booking_month")
             .agg(F.sum("bookings").alias("bookings"),
                  _rev("amount").alias("revenue"),
                  F.countDistinct("listing_id").alias("listings_booked")))


CITY_MONTHLY_REVENUE_SQL = f"""{WAREHOUSE_CTES}
SELECT country, city, CAST(date_trunc('month', booking_date) AS DATE) AS booking_month,
       count(*) AS bookings, CAST(sum(total_booking_amount) AS DECIMAL(38,2)) AS revenue,
       count(DISTINCT listing_id) AS listings_booked
FROM obt GROUP BY 1, 2, 3"""


def listing_monthly_activity(b: DataFrame) -> DataFrame:
    """Bookings, cancellations and revenue of every listing in every month it
    was booked.  The aggregate combines map-side, so a very popular listing
    never reaches one reducer as raw rows."""
    return (b.where(F.col("listing_id").isNotNull() & F.col("booking_date").isNotNull())
             .groupBy("listing_id", month_start("booking_date").alias("booking_month"))
             .agg(F.count(F.lit(1)).alias("bookings"),
                  F.count(F.when(F.col("booking_status") == "cancelled", 1)).alias("cancelled"),
                  _rev().alias("revenue")))


LISTING_MONTHLY_ACTIVITY_SQL = f"""{WAREHOUSE_CTES}
SELECT listing_id, CAST(date_trunc('month', booking_date) AS DATE) AS booking_month,
       count(*) AS bookings, count(*) FILTER (WHERE booking_status = 'cancelled') AS cancelled,
       CAST(sum(total_booking_amount) AS DECIMAL(38,2)) AS revenue
FROM obt WHERE listing_id IS NOT NULL AND booking_date IS NOT NULL GROUP BY 1, 2"""


def hot_listing_profile(b: DataFrame) -> DataFrame:
    """Month-by-month profile of the most booked listing (ties: smallest id):
    its bookings, share of the month's bookings and revenue."""
    per_listing = (b.where(F.col("listing_id").isNotNull())
                    .groupBy("listing_id").agg(F.count(F.lit(1)).alias("n")))
    # A top-1 over per-listing counts: one row, so the broadcast is bounded.
    hot = per_listing.orderBy(F.desc("n"), F.asc("listing_id")).limit(1).select("listing_id")
    month = month_start("booking_date").alias("booking_month")
    month_totals = b.groupBy(month).agg(F.count(F.lit(1)).alias("month_rows"))
    hot_months = (b.join(F.broadcast(hot), "listing_id")
                   .groupBy("listing_id", month)
                   .agg(F.count(F.lit(1)).alias("bookings"), _rev().alias("revenue")))
    return (hot_months.join(month_totals, hot_months.booking_month.eqNullSafe(
                month_totals.booking_month))
            .select("listing_id", hot_months.booking_month, "bookings",
                    exact_ratio(F.col("bookings") * 100, "month_rows").alias("share_of_month"),
                    "revenue")
            .orderBy(F.asc_nulls_last(hot_months.booking_month)))


HOT_LISTING_PROFILE_SQL = f"""{WAREHOUSE_CTES},
hot AS (SELECT listing_id FROM obt WHERE listing_id IS NOT NULL
        GROUP BY listing_id ORDER BY count(*) DESC, listing_id LIMIT 1),
m AS (SELECT CAST(date_trunc('month', booking_date) AS DATE) AS booking_month,
             count(*) AS month_rows FROM obt GROUP BY 1),
hm AS (SELECT o.listing_id, CAST(date_trunc('month', o.booking_date) AS DATE) AS booking_month,
              count(*) AS bookings, CAST(sum(o.total_booking_amount) AS DECIMAL(38,2)) AS revenue
       FROM obt o JOIN hot ON o.listing_id = hot.listing_id GROUP BY 1, 2)
SELECT hm.listing_id, hm.booking_month, hm.bookings,
       {r2_sql("100 * hm.bookings", "m.month_rows")} AS share_of_month, hm.revenue
FROM hm JOIN m ON hm.booking_month IS NOT DISTINCT FROM m.booking_month
ORDER BY hm.booking_month NULLS LAST"""
