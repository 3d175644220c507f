"""Reconciling the gold layer: the same bookings and amounts must show up in
silver, in the fact table and in the wide table, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import month_start
from lodgeflow.plans.gold import FACT_SQL, WAREHOUSE_CTES

COUNTS = ["silver_bookings", "fact_bookings", "obt_bookings"]
AMOUNTS = ["silver_amount", "fact_amount", "obt_amount"]


def gold_reconciliation(silver_booking: DataFrame, fact: DataFrame, obt: DataFrame) -> DataFrame:
    """Per month: bookings and amounts of the three tables, fact rows whose
    total is not the amount plus fees, and whether all of it agrees.

    Each table is added up by month first, so only months are shuffled.
    """
    fees = F.coalesce("cleaning_fee", F.lit(0)) + F.coalesce("service_fee", F.lit(0))
    wrong = ~F.col("total_revenue").eqNullSafe(F.col("booking_amount") + fees)

    def by_month(table: DataFrame, name: str, amount: str, *more) -> DataFrame:
        return table.groupBy(month_start("booking_date").alias("booking_month")).agg(
            F.count("*").alias(f"{name}_bookings"), F.sum(amount).alias(f"{name}_amount"), *more)

    months = (by_month(silver_booking, "silver", "total_booking_amount")
              .unionByName(by_month(fact, "fact", "booking_amount", F.count_if(wrong).alias("wrong_totals")), True)
              .unionByName(by_month(obt, "obt", "total_booking_amount"), True)
              .groupBy("booking_month")
              .agg(*[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in COUNTS],
                   *[F.sum(c).cast("decimal(38,2)").alias(c) for c in AMOUNTS],
                   F.coalesce(F.sum("wrong_totals"), F.lit(0)).alias("wrong_totals")))
    agree = [F.col(columns[0]).eqNullSafe(F.col(c)) for columns in (COUNTS, AMOUNTS) for c in columns[1:]]
    balanced = F.col("wrong_totals") == 0
    for equal in agree:
        balanced = balanced & equal
    return months.withColumn("balanced", balanced).orderBy("booking_month")


# Reference SQL (DuckDB, over the staging feeds).
GOLD_RECONCILIATION_SQL = f"""{WAREHOUSE_CTES}, fact AS ({FACT_SQL}),
s AS (SELECT date_trunc('month', booking_date) AS m, count(*) AS n, sum(total_booking_amount) AS a
      FROM silver_booking GROUP BY 1),
f AS (SELECT date_trunc('month', booking_date) AS m, count(*) AS n, sum(booking_amount) AS a,
             count(*) FILTER (WHERE total_revenue IS DISTINCT FROM
                 booking_amount + coalesce(cleaning_fee, 0) + coalesce(service_fee, 0)) AS wrong
      FROM fact GROUP BY 1),
o AS (SELECT date_trunc('month', booking_date) AS m, count(*) AS n, sum(total_booking_amount) AS a
      FROM obt GROUP BY 1)
SELECT CAST(s.m AS DATE) AS booking_month, s.n AS silver_bookings, f.n AS fact_bookings, o.n AS obt_bookings,
       s.a AS silver_amount, f.a AS fact_amount, o.a AS obt_amount, f.wrong AS wrong_totals,
       s.n = f.n AND s.n = o.n AND s.a IS NOT DISTINCT FROM f.a AND s.a IS NOT DISTINCT FROM o.a
           AND f.wrong = 0 AS balanced
FROM s JOIN f ON s.m IS NOT DISTINCT FROM f.m JOIN o ON s.m IS NOT DISTINCT FROM o.m
"""
