"""Analyses over the star schema: the booking-grain fact and its dimensions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.plans.analyses.revenue import FACT_CTE
from lodgeflow.plans.gold import WAREHOUSE_CTES, booking_outcome


def size_outcome_matrix(totals: DataFrame, dim_listings: DataFrame) -> DataFrame:
    """Bookings and fact revenue per listing size category and booking outcome.

    ``totals`` are the fact's, per listing and status.  The outcome depends on
    the status alone, so the booking dimension isn't joined.  Bookings of
    listings that the fact doesn't know ('Unknown') keep their own group.
    """
    per_listing = (totals.groupBy("listing_id", booking_outcome().alias("booking_outcome"))
                         .agg(F.sum("bookings").alias("n"), F.sum("total_revenue").alias("rev")))
    sized = per_listing.join(dim_listings.select("listing_id", "size_category"),
                             "listing_id", "left")
    size = F.when(F.col("listing_id").isNull(), "Unknown").otherwise(F.col("size_category"))
    return (sized.groupBy(size.alias("size_category"), "booking_outcome")
                 .agg(F.sum("n").alias("bookings"),
                      F.sum("rev").cast("decimal(38,2)").alias("total_revenue")))


SIZE_OUTCOME_MATRIX_SQL = f"""{WAREHOUSE_CTES}, {FACT_CTE},
dim_bookings AS (SELECT booking_id,
                        CASE WHEN booking_status = 'completed' THEN 'Successful'
                             WHEN booking_status = 'cancelled' THEN 'Cancelled'
                             ELSE 'Pending/Other' END AS booking_outcome
                 FROM silver_booking),
dim_listings AS (SELECT listing_id,
                        CASE WHEN bedrooms >= 3 THEN 'Large' WHEN bedrooms = 2 THEN 'Medium'
                             ELSE 'Small' END AS size_category
                 FROM silver_listing)
SELECT CASE WHEN f.listing_id IS NULL THEN 'Unknown' ELSE dl.size_category END AS size_category,
       db.booking_outcome, count(*) AS bookings,
       CAST(sum(f.total_revenue) AS DECIMAL(38,2)) AS total_revenue
FROM fact f JOIN dim_bookings db ON f.booking_id = db.booking_id
LEFT JOIN dim_listings dl ON f.listing_id = dl.listing_id
GROUP BY 1, 2"""


def host_experience_revenue(totals: DataFrame, dim_hosts: DataFrame) -> DataFrame:
    """Revenue and bookings by host experience level; bookings whose host is
    not in the dimension count as 'Unknown'.  ``totals`` are the fact's, per
    listing, host and status, and are added up per host before the join."""
    completed = F.when(F.col("booking_status") == "completed", F.col("bookings")).otherwise(0)
    per_host = (totals.groupBy("host_id")
                      .agg(F.sum("bookings").alias("n"), F.sum("total_revenue").alias("rev"),
                           F.sum(completed).alias("ok")))
    leveled = per_host.join(dim_hosts.select("host_id", "host_experience_level"),
                            "host_id", "left")
    level = F.coalesce("host_experience_level", F.lit("Unknown"))
    return (leveled.groupBy(level.alias("host_experience_level"))
                   .agg(F.count("host_id").alias("hosts"),
                        F.sum("n").alias("bookings"),
                        F.sum("rev").cast("decimal(38,2)").alias("total_revenue"),
                        F.sum("ok").alias("successful_bookings")))


HOST_EXPERIENCE_REVENUE_SQL = f"""{WAREHOUSE_CTES}, {FACT_CTE},
dim_hosts AS (SELECT host_id,
                     CASE WHEN year(current_date) - year(host_since) >= 5 THEN 'Veteran'
                          WHEN year(current_date) - year(host_since) >= 2 THEN 'Experienced'
                          ELSE 'New' END AS host_experience_level
              FROM silver_hosts)
SELECT coalesce(d.host_experience_level, 'Unknown') AS host_experience_level,
       count(DISTINCT f.host_id) AS hosts, count(*) AS bookings,
       CAST(sum(f.total_revenue) AS DECIMAL(38,2)) AS total_revenue,
       count(*) FILTER (WHERE f.booking_status = 'completed') AS successful_bookings
FROM fact f LEFT JOIN dim_hosts d ON f.host_id = d.host_id
GROUP BY 1"""
