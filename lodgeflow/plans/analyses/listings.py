"""Listing analyses: silver listings ``l`` joined to the wide table ``b`` on
``listing_id`` (left join unless stated).

Measures: ``N`` counts joined bookings, ``L`` counts distinct listings,
``REV`` sums ``total_booking_amount`` and ``avg_price`` is the mean listing
price over the joined rows (a listing weighs once per booking, once if
unbooked in a left join).  Bookings are aggregated per listing (or per listing
and month) before the join; silver listing keys are unique, so this equals
aggregating the joined rows while keeping a hot listing out of a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import band, exact_ratio, month_start
from lodgeflow.functions.sqltext import r2_sql
from lodgeflow.plans.gold import WAREHOUSE_CTES

AMOUNT = "total_booking_amount"


def per_listing_bookings(b: DataFrame, *keys) -> DataFrame:
    """Per non-NULL listing (and ``keys``) of ``b``: ``n`` bookings, ``rev``
    revenue, ``n_amounts`` non-NULL amounts and ``cancelled`` bookings."""
    return (b.where(F.col("listing_id").isNotNull())
             .groupBy("listing_id", *keys)
             .agg(F.count("booking_id").alias("n"),
                  F.sum(AMOUNT).cast("decimal(38,2)").alias("rev"),
                  F.count(AMOUNT).alias("n_amounts"),
                  F.count(F.when(F.col("booking_status") == "cancelled", 1)).alias("cancelled"),
                  F.sum(F.when(F.col("booking_status") == "cancelled", F.col(AMOUNT)))
                  .cast("decimal(38,2)").alias("lost")))


def _left(l: DataFrame, b: DataFrame) -> DataFrame:
    joined = l.join(per_listing_bookings(b), "listing_id", "left")
    return (joined.withColumn("n", F.coalesce("n", F.lit(0)))
                  .withColumn("n_amounts", F.coalesce("n_amounts", F.lit(0)))
                  .withColumn("w", F.greatest(F.col("n"), F.lit(1))))


def _weighted_avg_price(weight: str = "w"):
    price = F.col("price_per_night")
    return F.try_divide(F.sum(price * F.col(weight)).cast("double"),
                        F.sum(F.when(price.isNotNull(), F.col(weight))).cast("double"))


def _activity_level(n: str = "total_bookings"):
    return (F.when(F.col(n) == 0, "No Bookings").when(F.col(n) <= 5, "Low Activity")
             .when(F.col(n) <= 20, "Moderate Activity").otherwise("High Activity"))


def listing_utilization(l: DataFrame, b: DataFrame) -> DataFrame:
    """Per silver listing: bookings, active months, revenue, activity level."""
    months = (b.where(F.col("listing_id").isNotNull()).groupBy("listing_id")
               .agg(F.countDistinct(month_start("booking_date")).alias("active_months")))
    per = _left(l, b).join(months, "listing_id", "left")
    active = F.coalesce("active_months", F.lit(0))
    return (per.select(
                "listing_id", "price_per_night", F.col("n").alias("total_bookings"),
                active.alias("active_months"),
                exact_ratio(F.col("n"), active).alias("avg_bookings_per_active_month"),
                F.col("rev").alias("total_revenue"),
                exact_ratio("rev", "n_amounts").alias("avg_booking_value"))
            .withColumn("activity_level", _activity_level())
            .orderBy(F.desc("total_bookings")))


LISTING_UTILIZATION_SQL = f"""{WAREHOUSE_CTES},
per AS (SELECT l.listing_id, l.price_per_night, count(b.booking_id) AS n,
               count(DISTINCT CAST(date_trunc('month', b.booking_date) AS DATE)) AS active_months,
               CAST(sum(b.total_booking_amount) AS DECIMAL(38,2)) AS rev,
               count(b.total_booking_amount) AS n_amounts
        FROM silver_listing l LEFT JOIN obt b ON l.listing_id = b.listing_id
        GROUP BY l.listing_id, l.price_per_night)
SELECT listing_id, price_per_night, n AS total_bookings, active_months,
       {r2_sql("n", "active_months")} AS avg_bookings_per_active_month, rev AS total_revenue,
       {r2_sql("rev", "n_amounts")} AS avg_booking_value,
       CASE WHEN n = 0 THEN 'No Bookings' WHEN n <= 5 THEN 'Low Activity'
            WHEN n <= 20 THEN 'Moderate Activity' ELSE 'High Activity' END AS activity_level
FROM per ORDER BY total_bookings DESC"""

# Nightly price bands: under 50 Budget, under 100 Economy, under 200
# Mid-range, under 500 Premium, everything else (NULL included) Luxury.
PRICE_BANDS = [("<", 50, "Budget (<$50)"), ("<", 100, "Economy ($50-$99)"),
               ("<", 200, "Mid-range ($100-$199)"), ("<", 500, "Premium ($200-$499)")]


def price_band_frequency(l: DataFrame, b: DataFrame) -> DataFrame:
    """Booking frequency and revenue of listings per nightly price band."""
    per = _left(l, b)
    return (per.groupBy(band("price_per_night", PRICE_BANDS, "Luxury ($500+)")
                        .alias("price_category"))
               .agg(F.countDistinct("listing_id").alias("total_listings"),
                    F.sum("n").alias("total_bookings"),
                    _weighted_avg_price().alias("avg_price"),
                    F.sum("rev").cast("decimal(38,2)").alias("total_revenue"))
               .select("price_category", "total_listings", "total_bookings",
                       exact_ratio("total_bookings", "total_listings")
                       .alias("avg_bookings_per_listing"),
                       "avg_price", "total_revenue",
                       exact_ratio("total_revenue", "total_listings")
                       .alias("avg_revenue_per_listing"))
               .orderBy(F.desc_nulls_first("avg_bookings_per_listing")))


PRICE_BAND_FREQUENCY_SQL = f"""{WAREHOUSE_CTES},
per AS (SELECT CASE WHEN l.price_per_night < 50 THEN 'Budget (<$50)'
                    WHEN l.price_per_night < 100 THEN 'Economy ($50-$99)'
                    WHEN l.price_per_night < 200 THEN 'Mid-range ($100-$199)'
                    WHEN l.price_per_night < 500 THEN 'Premium ($200-$499)'
                    ELSE 'Luxury ($500+)' END AS price_category,
               count(DISTINCT l.listing_id) AS total_listings, count(b.booking_id) AS total_bookings,
               avg(l.price_per_night) AS avg_price,
               CAST(sum(b.total_booking_amount) AS DECIMAL(38,2)) AS total_revenue
        FROM silver_listing l LEFT JOIN obt b ON l.listing_id = b.listing_id GROUP BY 1)
SELECT price_category, total_listings, total_bookings,
       {r2_sql("total_bookings", "total_listings")} AS avg_bookings_per_listing, avg_price,
       total_revenue, {r2_sql("total_revenue", "total_listings")} AS avg_revenue_per_listing
FROM per ORDER BY avg_bookings_per_listing DESC NULLS FIRST"""


def property_seasonality(l: DataFrame, b: DataFrame) -> DataFrame:
    """Bookings and revenue per property type and calendar month of booked
    listings (inner join)."""
    per = per_listing_bookings(
        b.withColumn("booking_month", F.month("booking_date"))
         .withColumn("month_name", F.monthname("booking_date")),
        "booking_month", "month_name")
    joined = per.join(l.select("listing_id", "property_type"), "listing_id")
    return (joined.groupBy("property_type", "booking_month", "month_name")
                  .agg(F.countDistinct("listing_id").alias("active_listings"),
                       F.sum("n").alias("total_bookings"),
                       F.sum("rev").cast("decimal(38,2)").alias("monthly_revenue"))
                  .select("property_type", "booking_month", "month_name", "active_listings",
                          "total_bookings",
                          exact_ratio("total_bookings", "active_listings")
                          .alias("avg_bookings_per_listing"), "monthly_revenue")
                  .orderBy(F.asc_nulls_last("property_type"), F.asc_nulls_last("booking_month")))


PROPERTY_SEASONALITY_SQL = f"""{WAREHOUSE_CTES},
per AS (SELECT l.property_type, CAST(month(b.booking_date) AS INT) AS booking_month,
               left(monthname(b.booking_date), 3) AS month_name,
               count(DISTINCT l.listing_id) AS active_listings, count(b.booking_id) AS total_bookings,
               CAST(sum(b.total_booking_amount) AS DECIMAL(38,2)) AS monthly_revenue
        FROM silver_listing l JOIN obt b ON l.listing_id = b.listing_id GROUP BY 1, 2, 3)
SELECT property_type, booking_month, month_name, active_listings, total_bookings,
       {r2_sql("total_bookings", "active_listings")} AS avg_bookings_per_listing, monthly_revenue
FROM per ORDER BY property_type NULLS LAST, booking_month NULLS LAST"""


def room_config_performance(l: DataFrame, b: DataFrame, min_listings: int = 5) -> DataFrame:
    """Bookings and revenue per bedroom/bathroom configuration held by at least
    ``min_listings`` listings."""
    per = _left(l.where(F.col("bedrooms").isNotNull() & F.col("bathrooms").isNotNull()), b)
    return (per.groupBy("bedrooms", "bathrooms")
               .agg(F.countDistinct("listing_id").alias("total_listings"),
                    F.sum("n").alias("total_bookings"),
                    _weighted_avg_price().alias("avg_price"),
                    F.sum("rev").cast("decimal(38,2)").alias("total_revenue"))
               .where(F.col("total_listings") >= min_listings)
               .select("bedrooms", "bathrooms",
                       F.concat(F.col("bedrooms").cast("string"), F.lit("BR/"),
                                F.col("bathrooms").cast("string"), F.lit("BA"))
                       .alias("room_config"),
                       "total_listings", "total_bookings",
                       exact_ratio("total_bookings", "total_listings").alias("bookings_per_listing"),
                       "avg_price", "total_revenue",
                       exact_ratio("total_revenue", "total_listings").alias("revenue_per_listing"))
               .orderBy(F.desc_nulls_first("bookings_per_listing")))


ROOM_CONFIG_PERFORMANCE_SQL = f"""{WAREHOUSE_CTES},
per AS (SELECT l.bedrooms, l.bathrooms, count(DISTINCT l.listing_id) AS total_listings,
               count(b.booking_id) AS total_bookings, avg(l.price_per_night) AS avg_price,
               CAST(sum(b.total_booking_amount) AS DECIMAL(38,2)) AS total_revenue
        FROM silver_listing l LEFT JOIN obt b ON l.listing_id = b.listing_id
        WHERE l.bedrooms IS NOT NULL AND l.bathrooms IS NOT NULL
        GROUP BY 1, 2 HAVING count(DISTINCT l.listing_id) >= 5)
SELECT bedrooms, bathrooms, CAST(bedrooms AS VARCHAR) || 'BR/' || CAST(bathrooms AS VARCHAR) || 'BA'
         AS room_config,
       total_listings, total_bookings,
       {r2_sql("total_bookings", "total_listings")} AS bookings_per_listing, avg_price,
       total_revenue, {r2_sql("total_revenue", "total_listings")} AS revenue_per_listing
FROM per ORDER BY bookings_per_listing DESC NULLS FIRST"""


def listing_consistency(l: DataFrame, b: DataFrame) -> DataFrame:
    """Per booked listing: active months, monthly booking average and
    volatility (sample standard deviation), and a consistency rating."""
    monthly = (per_listing_bookings(b.withColumn("m_", month_start("booking_date")), "m_")
               .join(l.select("listing_id"), "listing_id"))
    per = (monthly.groupBy("listing_id")
                  .agg(F.countDistinct("m_").alias("active_months"),
                       F.sum("n").alias("total_bookings"),
                       F.sum("rev").cast("decimal(38,2)").alias("total_revenue"),
                       exact_ratio(F.sum("n"), F.count("n")).alias("avg_monthly_bookings"),
                       F.round(F.stddev_samp("n"), 2).cast("decimal(38,2)")
                       .alias("booking_volatility"))
                  .where(F.col("active_months") >= 1))
    rating = (F.when(F.col("active_months") >= 6, "Consistent")
               .when(F.col("active_months") >= 3, "Moderate").otherwise("Inconsistent"))
    return (per.withColumn("consistency_rating", rating)
               .orderBy(F.desc_nulls_first("avg_monthly_bookings")))


LISTING_CONSISTENCY_SQL = f"""{WAREHOUSE_CTES},
monthly AS (SELECT l.listing_id, CAST(date_trunc('month', b.booking_date) AS DATE) AS m_,
                   count(b.booking_id) AS n, sum(b.total_booking_amount) AS r
            FROM silver_listing l JOIN obt b ON l.listing_id = b.listing_id GROUP BY 1, 2),
per AS (SELECT listing_id, count(DISTINCT m_) AS active_months, CAST(sum(n) AS BIGINT) AS total_bookings,
               CAST(sum(r) AS DECIMAL(38,2)) AS total_revenue,
               {r2_sql("sum(n)", "count(n)")} AS avg_monthly_bookings,
               CAST(round(stddev_samp(n), 2) AS DECIMAL(38,2)) AS booking_volatility
        FROM monthly GROUP BY 1)
SELECT *, CASE WHEN active_months >= 6 THEN 'Consistent' WHEN active_months >= 3 THEN 'Moderate'
               ELSE 'Inconsistent' END AS consistency_rating
FROM per WHERE active_months >= 1 ORDER BY avg_monthly_bookings DESC NULLS FIRST"""


def price_point_revenue(l: DataFrame, b: DataFrame, min_listings: int = 3) -> DataFrame:
    """Bookings and revenue per exact nightly price held by at least
    ``min_listings`` listings (NULL price a group)."""
    per = _left(l, b)
    return (per.groupBy("price_per_night")
               .agg(F.countDistinct("listing_id").alias("L"), F.sum("n").alias("booking_count"),
                    F.sum("rev").cast("decimal(38,2)").alias("total_revenue"))
               .where(F.col("L") >= min_listings)
               .select("price_per_night", "booking_count",
                       exact_ratio("booking_count", "L").alias("bookings_per_listing"),
                       "total_revenue",
                       exact_ratio("total_revenue", "L").alias("revenue_per_listing"),
                       exact_ratio("total_revenue", "booking_count").alias("avg_booking_value"))
               .orderBy(F.desc_nulls_first("revenue_per_listing")))


PRICE_POINT_REVENUE_SQL = f"""{WAREHOUSE_CTES},
per AS (SELECT l.price_per_night, count(DISTINCT l.listing_id) AS L, count(b.booking_id) AS booking_count,
               CAST(sum(b.total_booking_amount) AS DECIMAL(38,2)) AS total_revenue
        FROM silver_listing l LEFT JOIN obt b ON l.listing_id = b.listing_id GROUP BY 1
        HAVING count(DISTINCT l.listing_id) >= 3)
SELECT price_per_night, booking_count, {r2_sql("booking_count", "L")} AS bookings_per_listing,
       total_revenue, {r2_sql("total_revenue", "L")} AS revenue_per_listing,
       {r2_sql("total_revenue", "booking_count")} AS avg_booking_value
FROM per ORDER BY revenue_per_listing DESC NULLS FIRST"""


def cancellation_by_property(l: DataFrame, b: DataFrame) -> DataFrame:
    """Cancellation rate and lost revenue per property type of booked listings
    (inner join; a listing's price weighs once per booking)."""
    per = per_listing_bookings(b).join(l.select("listing_id", "property_type",
                                                "price_per_night"), "listing_id")
    return (per.groupBy("property_type")
               .agg(F.sum("n").alias("total_bookings"),
                    F.sum("cancelled").alias("cancelled_bookings"),
                    _weighted_avg_price("n").alias("avg_price"),
                    F.sum("rev").cast("decimal(38,2)").alias("total_booking_value"),
                    F.coalesce(F.sum("lost"), F.lit(0)).cast("decimal(38,2)").alias("lost_revenue"))
               .select("property_type", "total_bookings", "cancelled_bookings",
                       exact_ratio(F.col("cancelled_bookings") * 100, "total_bookings")
                       .alias("cancellation_rate"),
                       "avg_price", "total_booking_value", "lost_revenue")
               .orderBy(F.desc_nulls_first("cancellation_rate")))


CANCELLATION_BY_PROPERTY_SQL = f"""{WAREHOUSE_CTES},
per AS (SELECT l.property_type, count(*) AS total_bookings,
               count(*) FILTER (WHERE b.booking_status = 'cancelled') AS cancelled_bookings,
               avg(l.price_per_night) AS avg_price,
               CAST(sum(b.total_booking_amount) AS DECIMAL(38,2)) AS total_booking_value,
               CAST(coalesce(sum(b.total_booking_amount) FILTER (WHERE b.booking_status = 'cancelled'), 0)
                    AS DECIMAL(38,2)) AS lost_revenue
        FROM obt b JOIN silver_listing l ON b.listing_id = l.listing_id GROUP BY 1)
SELECT property_type, total_bookings, cancelled_bookings,
       {r2_sql("100 * cancelled_bookings", "total_bookings")} AS cancellation_rate,
       avg_price, total_booking_value, lost_revenue
FROM per ORDER BY cancellation_rate DESC NULLS FIRST"""

# Bedroom categories: 3 and up, exactly 2, exactly 1, else (0, NULL) Studio.
BEDROOM_CATEGORIES = [(">=", 3, "3+ Bedrooms"), ("==", 2, "2 Bedrooms"), ("==", 1, "1 Bedroom")]


def bedroom_revenue(l: DataFrame, b: DataFrame) -> DataFrame:
    """Bookings and revenue per listing for bedroom-count categories."""
    per = _left(l, b)
    return (per.groupBy(band("bedrooms", BEDROOM_CATEGORIES, "Studio").alias("bedroom_category"))
               .agg(F.countDistinct("listing_id").alias("listing_count"),
                    F.sum("n").alias("total_bookings"),
                    _weighted_avg_price().alias("avg_price"),
                    F.sum("rev").cast("decimal(38,2)").alias("total_revenue"))
               .select("bedroom_category", "listing_count", "total_bookings",
                       exact_ratio("total_bookings", "listing_count").alias("bookings_per_listing"),
                       "avg_price", "total_revenue",
                       exact_ratio("total_revenue", "listing_count").alias("revenue_per_listing"),
                       exact_ratio("total_revenue", "total_bookings").alias("avg_booking_value"))
               .orderBy(F.desc_nulls_first("revenue_per_listing")))


BEDROOM_REVENUE_SQL = f"""{WAREHOUSE_CTES},
per AS (SELECT CASE WHEN l.bedrooms >= 3 THEN '3+ Bedrooms' WHEN l.bedrooms = 2 THEN '2 Bedrooms'
                    WHEN l.bedrooms = 1 THEN '1 Bedroom' ELSE 'Studio' END AS bedroom_category,
               count(DISTINCT l.listing_id) AS listing_count, count(b.booking_id) AS total_bookings,
               avg(l.price_per_night) AS avg_price,
               CAST(sum(b.total_booking_amount) AS DECIMAL(38,2)) AS total_revenue
        FROM silver_listing l LEFT JOIN obt b ON l.listing_id = b.listing_id GROUP BY 1)
SELECT bedroom_category, listing_count, total_bookings,
       {r2_sql("total_bookings", "listing_count")} AS bookings_per_listing, avg_price, total_revenue,
       {r2_sql("total_revenue", "listing_count")} AS revenue_per_listing,
       {r2_sql("total_revenue", "total_bookings")} AS avg_booking_value
FROM per ORDER BY revenue_per_listing DESC NULLS FIRST"""


def top_k_per_group(df: DataFrame, group: list[str], order: list, k: int, id_col: str,
                    rank_col: str = "rank", salts: int = 32) -> DataFrame:
    """The first ``k`` rows of each group by ``order`` (which must end in a
    unique tie-breaker), ranked 1..k.

    Ranking runs in two rounds so that no group is sorted whole in one task:
    rows are first ranked within (group, salt) buckets, where the salt is a
    hash of ``id_col``, keeping ``k`` per bucket; the final ranking sees at
    most ``k * salts`` candidates per group.  A group holding a large share of
    the rows is thereby split ``salts`` ways.
    """
    salt = F.pmod(F.xxhash64(id_col), F.lit(salts))
    bucketed = df.withColumn("_salt", salt)
    first = (bucketed.withColumn("_r", F.row_number().over(
                 Window.partitionBy(*group, "_salt").orderBy(*order)))
                     .where(F.col("_r") <= k).drop("_r", "_salt"))
    return (first.withColumn(rank_col, F.row_number().over(
                Window.partitionBy(*group).orderBy(*order)))
                 .where(F.col(rank_col) <= k))


def listing_revenue_rank_in_city(m: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest-revenue listings in each country and city (as stored,
    NULL a group), ties by ``listing_id``.  ``m`` holds totals per listing and
    month.  Ranking runs over per-listing totals, in two salted rounds (``top_k_per_group``)."""
    per = (m.where(F.col("listing_id").isNotNull())
            .groupBy("listing_id", "country", "city")
            .agg(F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(38,2)").alias("revenue"),
                 F.sum("bookings").alias("bookings")))
    ranked = top_k_per_group(per, ["country", "city"], [F.desc("revenue"), F.asc("listing_id")],
                             k, "listing_id", "rank_in_city")
    return ranked.select("country", "city", "listing_id", "revenue", "bookings", "rank_in_city")


LISTING_REVENUE_RANK_IN_CITY_SQL = f"""{WAREHOUSE_CTES},
per AS (SELECT listing_id, country, city,
               CAST(coalesce(sum(total_booking_amount), 0) AS DECIMAL(38,2)) AS revenue,
               count(*) AS bookings
        FROM obt WHERE listing_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT country, city, listing_id, revenue, bookings, CAST(rank_in_city AS INT) AS rank_in_city
FROM (SELECT *, row_number() OVER (PARTITION BY country, city ORDER BY revenue DESC, listing_id)
                AS rank_in_city FROM per)
WHERE rank_in_city <= 10"""
