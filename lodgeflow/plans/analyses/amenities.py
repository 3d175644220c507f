"""Bookings and revenue of listings with and without each amenity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import exact_ratio
from lodgeflow.functions.sqltext import r2_sql
from lodgeflow.operators.upsert import latest_per_key
from lodgeflow.plans.analyses.listings import per_listing_bookings
from lodgeflow.plans.silver import LISTING_VALUES, SILVER_CTES, latest_sql


def amenity_revenue(staged_listings: DataFrame, b: DataFrame) -> DataFrame:
    """Per amenity: listings that have it or not, with their mean bookings and revenue.

    Takes each listing's latest staged row, as silver keeps no amenities.
    Listings with unknown (NULL) amenities are left out.  Every listing also
    counts under a NULL amenity, which gives the totals in the same pass; the
    window that hands them out sees one row per amenity.
    """
    current = latest_per_key(staged_listings, "listing_id", [*LISTING_VALUES, "amenities"])
    known = F.array_distinct(F.array_compact("amenities"))
    per = (current.where(F.col("amenities").isNotNull()).select("listing_id", known.alias("amenities"))
           .join(per_listing_bookings(b).select("listing_id", "n", "rev"), "listing_id", "left")
           .select(F.explode(F.concat("amenities", F.array(F.lit(None).cast("string")))).alias("amenity"),
                   F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("rev", F.lit(0)).alias("rev"))
           .groupBy("amenity").agg(F.count("*").alias("listings"), F.sum("n").alias("bookings"),
                                   F.sum("rev").cast("decimal(38,2)").alias("revenue")))
    everything = Window.partitionBy()
    for c in ("listings", "bookings", "revenue"):
        total = F.max(F.when(F.col("amenity").isNull(), F.col(c))).over(everything)
        per = per.withColumn(f"other_{c}", total - F.col(c))
    return per.where("amenity is not null").select(
        "amenity", F.col("listings").alias("listings_with"), F.col("other_listings").alias("listings_without"),
        exact_ratio("bookings", "listings").alias("bookings_per_listing_with"),
        exact_ratio("other_bookings", "other_listings").alias("bookings_per_listing_without"),
        exact_ratio("revenue", "listings").alias("revenue_per_listing_with"),
        exact_ratio("other_revenue", "other_listings").alias("revenue_per_listing_without")).orderBy("amenity")


# Reference SQL (DuckDB, over the staging feeds).
AMENITY_REVENUE_SQL = f"""WITH {SILVER_CTES},
l AS (SELECT listing_id, amenities FROM ({latest_sql("listings", "listing_id", [*LISTING_VALUES, "amenities"])})
      WHERE amenities IS NOT NULL),
p AS (SELECT l.listing_id, l.amenities, count(b.booking_id) AS n, coalesce(sum(b.total_booking_amount), 0) AS rev
      FROM l LEFT JOIN silver_booking b ON b.listing_id = l.listing_id GROUP BY ALL),
a AS (SELECT DISTINCT unnest(amenities) AS amenity FROM l),
m AS (SELECT a.amenity, list_contains(p.amenities, a.amenity) AS has, p.n, p.rev FROM a, p WHERE a.amenity IS NOT NULL),
s AS (SELECT amenity, count(*) FILTER (has) AS w, count(*) FILTER (NOT has) AS wo,
             coalesce(sum(n) FILTER (has), 0) AS nw, coalesce(sum(n) FILTER (NOT has), 0) AS nwo,
             coalesce(sum(rev) FILTER (has), 0) AS rw, coalesce(sum(rev) FILTER (NOT has), 0) AS rwo
      FROM m GROUP BY amenity)
SELECT amenity, w AS listings_with, wo AS listings_without,
       {r2_sql("nw", "w")} AS bookings_per_listing_with, {r2_sql("nwo", "wo")} AS bookings_per_listing_without,
       {r2_sql("rw", "w")} AS revenue_per_listing_with, {r2_sql("rwo", "wo")} AS revenue_per_listing_without
FROM s
"""
