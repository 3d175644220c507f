"""Revenue analyses over the wide table ``b`` and the fact table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import band, exact_ratio, month_start
from lodgeflow.functions.sqltext import r2_sql
from lodgeflow.plans.gold import WAREHOUSE_CTES

AMOUNT = "total_booking_amount"


def revenue_category(status: str = "booking_status"):
    """Revenue label of a status: cancelled is lost, completed realized, the
    rest (NULL and other spellings) potential."""
    return (F.when(F.col(status) == "cancelled", "Lost Revenue")
             .when(F.col(status) == "completed", "Realized Revenue")
             .otherwise("Potential Revenue"))


def revenue_by_status(b: DataFrame) -> DataFrame:
    """Revenue per booking status with its share of all revenue."""
    per_status = (b.groupBy("booking_status")
                   .agg(F.count(F.lit(1)).alias("booking_count"),
                        F.sum(AMOUNT).cast("decimal(38,2)").alias("total_amount"),
                        F.count(AMOUNT).alias("_n")))
    # The grand total is taken over the per-status rows, a handful of them.
    grand = F.sum("total_amount").over(Window.partitionBy())
    return (per_status.select(
                "booking_status", "booking_count", "total_amount",
                exact_ratio(F.col("total_amount") * 100, grand).alias("revenue_percentage"),
                exact_ratio("total_amount", "_n").alias("avg_booking_value"),
                revenue_category().alias("revenue_category"))
            .orderBy(F.desc_nulls_first("total_amount")))


REVENUE_BY_STATUS_SQL = f"""{WAREHOUSE_CTES}
SELECT booking_status, booking_count, total_amount,
       {r2_sql("100 * total_amount", "sum(total_amount) OVER ()")} AS revenue_percentage,
       {r2_sql("total_amount", "n_")} AS avg_booking_value,
       CASE WHEN booking_status = 'cancelled' THEN 'Lost Revenue'
            WHEN booking_status = 'completed' THEN 'Realized Revenue'
            ELSE 'Potential Revenue' END AS revenue_category
FROM (SELECT booking_status, count(*) AS booking_count,
             CAST(sum(total_booking_amount) AS DECIMAL(38,2)) AS total_amount,
             count(total_booking_amount) AS n_
      FROM obt GROUP BY 1)
ORDER BY total_amount DESC NULLS FIRST"""

# Host value segments by booking revenue: 10,000 and up VIP, 5,000 and up
# High, 1,000 and up Medium, everything else (NULL included) Low.
VALUE_SEGMENTS = [(">=", 10000, "VIP (>$10K)"), (">=", 5000, "High Value ($5K-$10K)"),
                  (">=", 1000, "Medium Value ($1K-$5K)")]


def value_segments(m: DataFrame) -> DataFrame:
    """Segment hosts (the NULL host is one group) by booking revenue, from the
    totals ``m`` per listing and month."""
    per_host = (m.groupBy("host_id")
                 .agg(F.sum("bookings").alias("n"),
                      F.sum("amount").cast("decimal(38,2)").alias("rev"),
                      F.datediff(F.max("last_booking"), F.min("first_booking")).alias("lifespan")))
    return (per_host.groupBy(band("rev", VALUE_SEGMENTS, "Low Value (<$1K)")
                             .alias("customer_segment"))
            .agg(F.count(F.lit(1)).alias("customer_count"),
                 F.sum("n").alias("total_bookings"),
                 F.sum("rev").cast("decimal(38,2)").alias("total_revenue"),
                 exact_ratio(F.sum("rev"), F.count("rev")).alias("avg_revenue_per_customer"),
                 exact_ratio(F.sum("n"), F.count("n")).alias("avg_bookings_per_customer"),
                 exact_ratio(F.sum("lifespan"), F.count("lifespan"), 0)
                 .alias("avg_customer_lifespan_days"))
            .orderBy(F.desc_nulls_first("total_revenue")))


VALUE_SEGMENTS_SQL = f"""{WAREHOUSE_CTES},
per_host AS (SELECT host_id, count(*) AS n,
                    CAST(sum(total_booking_amount) AS DECIMAL(38,2)) AS rev,
                    datediff('day', min(booking_date), max(booking_date)) AS lifespan
             FROM obt GROUP BY host_id)
SELECT CASE WHEN rev >= 10000 THEN 'VIP (>$10K)' WHEN rev >= 5000 THEN 'High Value ($5K-$10K)'
            WHEN rev >= 1000 THEN 'Medium Value ($1K-$5K)' ELSE 'Low Value (<$1K)' END
         AS customer_segment,
       count(*) AS customer_count, CAST(sum(n) AS BIGINT) AS total_bookings,
       CAST(sum(rev) AS DECIMAL(38,2)) AS total_revenue,
       {r2_sql("sum(rev)", "count(rev)")} AS avg_revenue_per_customer,
       {r2_sql("sum(n)", "count(n)")} AS avg_bookings_per_customer,
       {r2_sql("sum(lifespan)", "count(lifespan)", 0)} AS avg_customer_lifespan_days
FROM per_host GROUP BY 1 ORDER BY total_revenue DESC NULLS FIRST"""


# The regular trend report covers the twelve months before this date.
TREND_AS_OF = dt.date(2025, 1, 1)


def revenue_trend(b: DataFrame, as_of: dt.date = TREND_AS_OF, months: int = 12) -> DataFrame:
    """Monthly revenue since ``as_of`` minus ``months``, with
    month-over-month growth and three-row moving averages.  Months without
    bookings are not filled in; the window runs over the per-month rows only."""
    monthly = (b.where(F.col("booking_date") >= F.add_months(F.lit(as_of), -months))
                .groupBy(month_start("booking_date").alias("revenue_month"))
                .agg(F.sum(AMOUNT).cast("decimal(38,2)").alias("monthly_revenue"),
                     F.count(F.lit(1)).alias("monthly_bookings")))
    order = Window.orderBy("revenue_month")
    last3 = order.rowsBetween(-2, 0)
    prev = F.lag("monthly_revenue").over(order)
    with_growth = monthly.withColumn(
        "month_over_month_growth",
        exact_ratio((F.col("monthly_revenue") - prev) * 100, prev))
    return (with_growth.select(
                "revenue_month", "monthly_revenue", "monthly_bookings", "month_over_month_growth",
                exact_ratio(F.sum("monthly_revenue").over(last3),
                            F.count("monthly_revenue").over(last3)).alias("moving_avg_3month"),
                exact_ratio(F.sum("month_over_month_growth").over(last3),
                            F.count("month_over_month_growth").over(last3))
                .alias("avg_growth_rate_3month"))
            .orderBy(F.desc("revenue_month")))


REVENUE_TREND_SQL = f"""{WAREHOUSE_CTES},
monthly AS (SELECT CAST(date_trunc('month', booking_date) AS DATE) AS revenue_month,
                   CAST(sum(total_booking_amount) AS DECIMAL(38,2)) AS monthly_revenue,
                   count(*) AS monthly_bookings
            FROM obt WHERE booking_date >= DATE '{TREND_AS_OF}' - INTERVAL 12 MONTH GROUP BY 1),
growth AS (SELECT *, {r2_sql("100 * (monthly_revenue - lag(monthly_revenue) OVER (ORDER BY revenue_month))",
                             "lag(monthly_revenue) OVER (ORDER BY revenue_month)")}
                       AS month_over_month_growth
           FROM monthly)
SELECT revenue_month, monthly_revenue, monthly_bookings, month_over_month_growth,
       {r2_sql("sum(monthly_revenue) OVER w", "count(monthly_revenue) OVER w")} AS moving_avg_3month,
       {r2_sql("sum(month_over_month_growth) OVER w", "count(month_over_month_growth) OVER w")}
         AS avg_growth_rate_3month
FROM growth
WINDOW w AS (ORDER BY revenue_month ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
ORDER BY revenue_month DESC"""


def fee_revenue_breakdown(fact: DataFrame) -> DataFrame:
    """Monthly fact revenue split into stay amount, cleaning and service fees."""
    return (fact.groupBy(month_start("booking_date").alias("booking_month"))
                .agg(F.count(F.lit(1)).alias("bookings"),
                     F.sum("booking_amount").cast("decimal(38,2)").alias("stay_amount"),
                     F.sum("cleaning_fee").cast("decimal(38,2)").alias("cleaning_fees"),
                     F.sum("service_fee").cast("decimal(38,2)").alias("service_fees"),
                     F.sum("total_revenue").cast("decimal(38,2)").alias("total_revenue"))
                .orderBy(F.desc_nulls_first("booking_month")))


def _fact_sql_body() -> str:
    return """fact AS (
SELECT b.booking_id, l.listing_id, l.host_id, b.total_booking_amount AS booking_amount,
       b.cleaning_fee, b.service_fee,
       CAST(b.total_booking_amount + coalesce(b.cleaning_fee, 0) + coalesce(b.service_fee, 0)
            AS DECIMAL(38,2)) AS total_revenue,
       b.booking_date, b.booking_status, b.created_at AS booking_created_at
FROM silver_booking b LEFT JOIN silver_listing l ON b.listing_id = l.listing_id)"""


# The fact table as a DuckDB common table expression, after the warehouse ones.
FACT_CTE = _fact_sql_body()

FEE_REVENUE_BREAKDOWN_SQL = f"""{WAREHOUSE_CTES}, {FACT_CTE}
SELECT CAST(date_trunc('month', booking_date) AS DATE) AS booking_month, count(*) AS bookings,
       CAST(sum(booking_amount) AS DECIMAL(38,2)) AS stay_amount,
       CAST(sum(cleaning_fee) AS DECIMAL(38,2)) AS cleaning_fees,
       CAST(sum(service_fee) AS DECIMAL(38,2)) AS service_fees,
       CAST(sum(total_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM fact GROUP BY 1 ORDER BY 1 DESC NULLS FIRST"""
