"""Host performance analyses: silver hosts ``h`` left-joined to booking totals
``m`` per listing and month (and silver listings ``l`` where stated).

Booking rows are first aggregated per listing and month, which combines
map-side, and only then joined to the listing and host rows.  Silver host and listing keys
are unique, so the result equals aggregating the joined rows, while a host
holding a large share of all bookings never lands in one task as raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import band, exact_ratio, mean
from lodgeflow.functions.sqltext import r2_sql
from lodgeflow.plans.gold import WAREHOUSE_CTES

AMOUNT = "total_booking_amount"


def host_status(flag: str = "is_superhost"):
    """'Superhost' when the flag is true, else 'Regular Host' (false or NULL)."""
    return F.when(F.col(flag), "Superhost").otherwise("Regular Host")


def bookings_per_host(m: DataFrame) -> DataFrame:
    """Per non-NULL host of the totals ``m``: booking count ``n``, revenue sum ``rev``,
    count of non-NULL amounts ``n_amounts``, distinct listings ``listings``."""
    return (m.where(F.col("host_id").isNotNull())
             .groupBy("host_id")
             .agg(F.sum("n").alias("n"),
                  F.sum("amount").cast("decimal(38,2)").alias("rev"),
                  F.sum("n_amounts").alias("n_amounts"),
                  F.countDistinct("listing_id").alias("listings")))


def _hosts_with_bookings(h: DataFrame, m: DataFrame) -> DataFrame:
    joined = h.join(bookings_per_host(m), "host_id", "left")
    return joined.withColumn("n", F.coalesce("n", F.lit(0))) \
                 .withColumn("n_amounts", F.coalesce("n_amounts", F.lit(0))) \
                 .withColumn("listings", F.coalesce("listings", F.lit(0)))


def top_hosts_by_revenue(h: DataFrame, m: DataFrame, k: int = 20,
                         nulls_first: bool = True) -> DataFrame:
    """The ``k`` hosts with the highest booking revenue (hosts without any
    revenue lead, as a descending sort with NULLs first puts them), ties by
    ``host_id``."""
    hb = _hosts_with_bookings(h, m)
    rev_order = F.desc_nulls_first("total_revenue") if nulls_first else F.desc_nulls_last(
        "total_revenue")
    return (hb.select(
                "host_id", "host_name", F.col("n").alias("total_bookings"),
                F.col("rev").alias("total_revenue"),
                F.try_divide(F.col("rev").cast("double"), F.col("n_amounts").cast("double")).alias("avg_booking_value"),
                F.col("listings").alias("unique_listings"),
                F.round("response_rate", 1).cast("decimal(38,1)").alias("response_rate_percent"),
                host_status().alias("host_status"))
            .orderBy(rev_order, F.asc("host_id"))
            .limit(k))


TOP_HOSTS_BY_REVENUE_SQL = f"""{WAREHOUSE_CTES}
SELECT h.host_id, h.host_name, count(b.booking_id) AS total_bookings,
       CAST(sum(b.total_booking_amount) AS DECIMAL(38,2)) AS total_revenue,
       avg(b.total_booking_amount) AS avg_booking_value,
       count(DISTINCT b.listing_id) AS unique_listings,
       CAST(round(h.response_rate, 1) AS DECIMAL(38,1)) AS response_rate_percent,
       CASE WHEN h.is_superhost THEN 'Superhost' ELSE 'Regular Host' END AS host_status
FROM silver_hosts h LEFT JOIN obt b ON h.host_id = b.host_id
GROUP BY h.host_id, h.host_name, h.response_rate, h.is_superhost
ORDER BY total_revenue DESC NULLS FIRST, h.host_id LIMIT 20"""

# Response bands on the rate as a fraction: 0.95 and up Excellent, 0.90 Very
# Good, 0.80 Good, 0.70 Fair, everything else (NULL included) Poor.
RESPONSE_BANDS = [(">=", 0.95, "Excellent (95%+)"), (">=", 0.90, "Very Good (90-94%)"),
                  (">=", 0.80, "Good (80-89%)"), (">=", 0.70, "Fair (70-79%)")]


def host_response_bands(h: DataFrame, m: DataFrame, rate_scale: int = 100) -> DataFrame:
    """Booking volume and revenue of hosts grouped into response-rate bands;
    the stored 0-100 rate is divided by ``rate_scale`` first."""
    hb = _hosts_with_bookings(h, m).withColumn("rev0", F.coalesce("rev", F.lit(0)))
    rate = F.col("response_rate") / F.lit(rate_scale)
    bands = [(op, F.lit(bound).cast("decimal(3,2)"), label) for op, bound, label in RESPONSE_BANDS]
    return (hb.groupBy(band(rate, bands, "Poor (<70%)").alias("response_category"))
              .agg(F.count(F.lit(1)).alias("host_count"),
                   mean("n").alias("avg_bookings_per_host"),
                   mean("rev0").alias("avg_revenue_per_host"),
                   F.sum("n").alias("total_bookings_in_category"),
                   F.sum("rev0").cast("decimal(38,2)").alias("total_revenue_in_category"))
              .orderBy(F.desc_nulls_first("avg_revenue_per_host")))


HOST_RESPONSE_BANDS_SQL = f"""{WAREHOUSE_CTES},
per_host AS (SELECT h.host_id, h.response_rate, count(b.booking_id) AS n,
                    coalesce(sum(b.total_booking_amount), 0) AS rev
             FROM silver_hosts h LEFT JOIN obt b ON h.host_id = b.host_id
             GROUP BY h.host_id, h.response_rate)
SELECT CASE WHEN response_rate / 100 >= 0.95 THEN 'Excellent (95%+)'
            WHEN response_rate / 100 >= 0.90 THEN 'Very Good (90-94%)'
            WHEN response_rate / 100 >= 0.80 THEN 'Good (80-89%)'
            WHEN response_rate / 100 >= 0.70 THEN 'Fair (70-79%)' ELSE 'Poor (<70%)' END
         AS response_category,
       count(*) AS host_count, avg(n) AS avg_bookings_per_host, avg(rev) AS avg_revenue_per_host,
       CAST(sum(n) AS BIGINT) AS total_bookings_in_category,
       CAST(sum(rev) AS DECIMAL(38,2)) AS total_revenue_in_category
FROM per_host GROUP BY 1 ORDER BY avg_revenue_per_host DESC NULLS FIRST"""


def superhost_comparison(h: DataFrame, m: DataFrame) -> DataFrame:
    """Superhosts against regular hosts.  The average response rate is taken
    over the joined rows: a host weighs once per booking, once if unbooked.
    Each listing of ``m`` belongs to exactly one host, so distinct listings per
    host add up to distinct listings per host type."""
    hb = _hosts_with_bookings(h, m).withColumn("w", F.greatest(F.col("n"), F.lit(1)))
    rate_w = F.col("response_rate") * F.col("w")
    return (hb.groupBy(host_status().alias("host_type"))
              .agg(F.countDistinct("host_id").alias("total_hosts"),
                   F.sum("n").alias("total_bookings"),
                   F.sum("rev").cast("decimal(38,2)").alias("total_revenue"),
                   F.try_divide(F.sum("rev").cast("double"), F.sum("n_amounts").cast("double")).alias("avg_booking_value"),
                   F.sum("listings").alias("unique_listings_booked"),
                   exact_ratio(F.sum(rate_w), F.sum(F.when(F.col("response_rate").isNotNull(),
                                                          F.col("w"))), 1)
                   .alias("avg_response_rate"))
              .orderBy(F.desc_nulls_first("total_revenue")))


SUPERHOST_COMPARISON_SQL = f"""{WAREHOUSE_CTES}
SELECT CASE WHEN h.is_superhost THEN 'Superhost' ELSE 'Regular Host' END AS host_type,
       count(DISTINCT h.host_id) AS total_hosts, count(b.booking_id) AS total_bookings,
       CAST(sum(b.total_booking_amount) AS DECIMAL(38,2)) AS total_revenue,
       avg(b.total_booking_amount) AS avg_booking_value,
       count(DISTINCT b.listing_id) AS unique_listings_booked,
       {r2_sql("sum(h.response_rate)", "count(h.response_rate)", 1)} AS avg_response_rate
FROM silver_hosts h LEFT JOIN obt b ON h.host_id = b.host_id
GROUP BY 1 ORDER BY total_revenue DESC NULLS FIRST"""


def listing_bookings(b: DataFrame) -> DataFrame:
    """Per non-NULL listing of ``b``: bookings ``n`` and revenue ``rev``."""
    return (b.where(F.col("listing_id").isNotNull())
             .groupBy("listing_id")
             .agg(F.count("booking_id").alias("n"),
                  F.sum(AMOUNT).cast("decimal(38,2)").alias("rev")))


def host_occupancy(h: DataFrame, l: DataFrame, b: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` hosts with the most bookings per listing."""
    per_listing = l.select("listing_id", "host_id").join(listing_bookings(b), "listing_id", "left")
    per_host = (per_listing.where(F.col("host_id").isNotNull()).groupBy("host_id")
                .agg(F.countDistinct("listing_id").alias("total_listings"),
                     F.coalesce(F.sum("n"), F.lit(0)).alias("total_bookings"),
                     F.sum("rev").cast("decimal(38,2)").alias("total_revenue")))
    return (h.select("host_id", "host_name").join(per_host, "host_id")
             .where(F.col("total_listings") > 0)
             .select("host_id", "host_name", "total_listings", "total_bookings",
                     exact_ratio("total_bookings", "total_listings").alias("bookings_per_listing"),
                     "total_revenue",
                     exact_ratio("total_revenue", "total_listings").alias("revenue_per_listing"))
             .orderBy(F.desc_nulls_first("bookings_per_listing"), F.asc("host_id"))
             .limit(k))


HOST_OCCUPANCY_SQL = f"""{WAREHOUSE_CTES},
per_host AS (SELECT h.host_id, h.host_name, count(DISTINCT l.listing_id) AS total_listings,
                    count(b.booking_id) AS total_bookings,
                    CAST(sum(b.total_booking_amount) AS DECIMAL(38,2)) AS total_revenue
             FROM silver_hosts h LEFT JOIN silver_listing l ON h.host_id = l.host_id
             LEFT JOIN obt b ON l.listing_id = b.listing_id
             GROUP BY h.host_id, h.host_name)
SELECT host_id, host_name, total_listings, total_bookings,
       {r2_sql("total_bookings", "total_listings")} AS bookings_per_listing, total_revenue,
       {r2_sql("total_revenue", "total_listings")} AS revenue_per_listing
FROM per_host WHERE total_listings > 0
ORDER BY bookings_per_listing DESC NULLS FIRST, host_id LIMIT 20"""


def host_scorecard(h: DataFrame, l: DataFrame, m: DataFrame) -> DataFrame:
    """One row per silver host: listings, bookings, cancellations, revenue and
    first and last booking dates."""
    listings = (l.where(F.col("host_id").isNotNull()).groupBy("host_id")
                 .agg(F.count(F.lit(1)).alias("listings")))
    bookings = (m.where(F.col("host_id").isNotNull()).groupBy("host_id")
                 .agg(F.sum("bookings").alias("bookings"),
                      F.sum("cancelled").alias("cancelled"),
                      F.sum("amount").cast("decimal(38,2)").alias("rev"),
                      F.min("first_booking").alias("first_booking"),
                      F.max("last_booking").alias("last_booking")))
    out = (h.select("host_id", "host_name", "is_superhost", "response_rate_category")
            .join(listings, "host_id", "left").join(bookings, "host_id", "left"))
    return out.select(
        "host_id", "host_name", "is_superhost", "response_rate_category",
        F.coalesce("listings", F.lit(0)).alias("listings"),
        F.coalesce("bookings", F.lit(0)).alias("bookings"),
        F.coalesce("cancelled", F.lit(0)).alias("cancelled"),
        exact_ratio(F.col("cancelled") * 100, "bookings").alias("cancellation_rate"),
        F.coalesce("rev", F.lit(0)).cast("decimal(38,2)").alias("revenue"),
        "first_booking", "last_booking")


HOST_SCORECARD_SQL = f"""{WAREHOUSE_CTES}
SELECT h.host_id, h.host_name, h.is_superhost, h.response_rate_category,
       coalesce(ls.listings, 0) AS listings, coalesce(bs.bookings, 0) AS bookings,
       coalesce(bs.cancelled, 0) AS cancelled,
       {r2_sql("100 * bs.cancelled", "bs.bookings")} AS cancellation_rate,
       CAST(coalesce(bs.rev, 0) AS DECIMAL(38,2)) AS revenue, bs.first_booking, bs.last_booking
FROM silver_hosts h
LEFT JOIN (SELECT host_id, count(*) AS listings FROM silver_listing GROUP BY 1) ls
  ON h.host_id = ls.host_id
LEFT JOIN (SELECT host_id, count(*) AS bookings,
                  count(*) FILTER (WHERE booking_status = 'cancelled') AS cancelled,
                  sum(total_booking_amount) AS rev, min(booking_date) AS first_booking,
                  max(booking_date) AS last_booking
           FROM obt GROUP BY 1) bs ON h.host_id = bs.host_id"""


def host_cohort_retention(listing_months: DataFrame) -> DataFrame:
    """How many hosts of each cohort, by the month of their first booking, are
    booked in later months, and for how much."""
    months = (listing_months.where("host_id IS NOT NULL AND booking_month IS NOT NULL").groupBy("host_id", "booking_month")
              .agg(F.sum("bookings").alias("bookings"), F.sum("amount").alias("amount")))
    cohort = F.min("booking_month").over(Window.partitionBy("host_id"))
    per = (months.withColumn("cohort_month", cohort)
           .groupBy("cohort_month", F.months_between("booking_month", "cohort_month").cast("int").alias("months_since"))
           .agg(F.count("*").alias("active_hosts"), F.sum("bookings").alias("bookings"),
                F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue")))
    # In its first month every host of a cohort is active.
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_hosts"))).over(Window.partitionBy("cohort_month"))
    return per.withColumn("cohort_hosts", everyone).select(
        "cohort_month", "months_since", "cohort_hosts", "active_hosts",
        exact_ratio(F.col("active_hosts") * 100, "cohort_hosts").alias("retention_percent"), "bookings", "revenue")


HOST_COHORT_RETENTION_SQL = f"""{WAREHOUSE_CTES},
b AS (SELECT *, date_trunc('month', booking_date) AS m FROM obt WHERE host_id IS NOT NULL AND booking_date IS NOT NULL),
c AS (SELECT host_id, min(m) AS cohort FROM b GROUP BY 1),
n AS (SELECT cohort, count(*) AS hosts FROM c GROUP BY 1)
SELECT CAST(cohort AS DATE) AS cohort_month, CAST(date_diff('month', cohort, m) AS INT) AS months_since,
       any_value(hosts) AS cohort_hosts, count(DISTINCT host_id) AS active_hosts,
       {r2_sql("100 * count(DISTINCT host_id)", "any_value(hosts)")} AS retention_percent, count(*) AS bookings,
       coalesce(sum(total_booking_amount), 0) AS revenue
FROM b JOIN c USING (host_id) JOIN n USING (cohort) GROUP BY 1, 2"""
