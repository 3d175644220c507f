"""How the monthly figures changed from one report to the next."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import month_start, rounded_product
from lodgeflow.plans.audits import run_number
from lodgeflow.plans.silver import BOOKING_VALUES, silver_booking_sql

MONEY = "decimal(38,2)"


def revenue_restatements(staged_bookings: DataFrame, report_times: list[dt.datetime]) -> DataFrame:
    """Bookings and revenue per booking month as known at each report time.

    A booking's current version is followed from report to report, and only
    its changes are passed on: what it adds to a month and what it takes from
    the month that it stood in before.  Reports are then running sums of these
    changes, so the work grows with the versions of a booking and not with the
    number of reports.
    """
    order = ["created_at", "loaded_at", *BOOKING_VALUES]
    seen = (staged_bookings.where(F.col("booking_id").isNotNull())
            .withColumn("report", run_number(F.col("loaded_at"), report_times)).where(F.col("report").isNotNull())
            .groupBy("booking_id", "report").agg(F.max(F.struct(*order)).alias("version")))
    reports = Window.partitionBy("booking_id").orderBy("report")
    known = seen.select("report", F.max("version").over(reports).alias("now"), F.max("version").over(
        reports.rowsBetween(Window.unboundedPreceding, -1)).alias("before")).where(~F.col("now").eqNullSafe(F.col("before")))

    def change(version: str, sign: int):
        v = F.col(version)
        amount = F.coalesce(rounded_product(v.nights_booked, v.booking_amount), F.lit(0)).cast(MONEY) * sign
        return F.when(v.isNotNull(), F.struct(
            month_start(v.booking_date).alias("booking_month"), F.lit(sign).alias("bookings"), amount.alias("revenue"),
            F.when(v.booking_status == "completed", amount).otherwise(0).alias("realized_revenue")))

    sums = ["bookings", "revenue", "realized_revenue"]
    changes = (known.select("report", F.explode(F.array_compact(F.array(change("now", 1), change("before", -1)))).alias("c"))
               .groupBy("report", "c.booking_month").agg(*[F.sum(f"c.{s}").alias(s) for s in sums]))
    # Every month has a row for each report from its first one on; months are few.
    months = changes.groupBy("booking_month").agg(F.min("report").alias("first")).select(
        "booking_month", F.explode(F.sequence("first", F.lit(len(report_times)))).alias("report"))
    c, m = changes.alias("c"), months.alias("m")
    filled = m.join(c, (F.col("m.report") == F.col("c.report")) & F.col("m.booking_month").eqNullSafe(F.col("c.booking_month")),
                    "left").select("m.booking_month", "m.report", *sums)
    upto = Window.partitionBy("booking_month").orderBy("report")
    totals = filled.select("booking_month", "report", *[F.coalesce(F.sum(s).over(upto), F.lit(0)).alias(s) for s in sums])
    times = F.array(*[F.lit(t.isoformat(" ")).cast("timestamp_ntz") for t in report_times])
    # A month that no booking stands in any more has a revenue of 0 and no row.
    return totals.withColumn("previous", F.coalesce(F.lag("revenue").over(upto), F.lit(0))).where("bookings > 0").select(
        F.element_at(times, F.col("report")).alias("reported_at"), "booking_month", F.col("bookings").cast("bigint").alias("bookings"),
        *[F.col(s).cast(MONEY).alias(s) for s in sums[1:]],
        (F.col("revenue") - F.col("previous")).cast(MONEY).alias("revenue_change"))


# Reference SQL for the default monthly reports: silver anew at each report time.
REVENUE_RESTATEMENTS_SQL = f"""
WITH times AS (SELECT unnest(generate_series(TIMESTAMP '2022-02-01', TIMESTAMP '2025-07-01', INTERVAL 1 MONTH)) AS t),
known AS (SELECT t, b.* REPLACE (CAST(t AS VARCHAR) || '|' || b.booking_id AS booking_id)
          FROM times JOIN bookings b ON b.loaded_at <= t WHERE b.booking_id IS NOT NULL),
silver AS ({silver_booking_sql("known")}),
sums AS (SELECT CAST(split_part(booking_id, '|', 1) AS TIMESTAMP) AS reported_at,
                CAST(date_trunc('month', booking_date) AS DATE) AS booking_month, count(*) AS bookings,
                coalesce(sum(total_booking_amount), 0) AS revenue,
                coalesce(sum(total_booking_amount) FILTER (WHERE booking_status = 'completed'), 0) AS realized_revenue
         FROM silver GROUP BY 1, 2)
SELECT s.*, s.revenue - coalesce(p.revenue, 0) AS revenue_change
FROM sums s LEFT JOIN sums p ON p.reported_at = s.reported_at - INTERVAL 1 MONTH
  AND p.booking_month IS NOT DISTINCT FROM s.booking_month"""
