"""Gold layer: the star schema (three dimensions and a booking-grain fact)
and the one wide reporting table (``obt``) that every analysis reads."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import band, month_start
from lodgeflow.plans.silver import SILVER_CTES

# Booking outcome by exact status text: completed is Successful, cancelled is
# Cancelled, anything else (NULL, other spellings) Pending/Other.
# Listing size by bedrooms: 3 and up Large, exactly 2 Medium, else Small.
SIZE_CATEGORIES = [(">=", 3, "Large"), ("==", 2, "Medium")]
# Host experience by years as host: 5 and up Veteran, 2 and up Experienced, else New.
EXPERIENCE_LEVELS = [(">=", 5, "Veteran"), (">=", 2, "Experienced")]



def booking_outcome(status: str = "booking_status"):
    return (F.when(F.col(status) == "completed", "Successful")
             .when(F.col(status) == "cancelled", "Cancelled")
             .otherwise("Pending/Other"))


def dim_bookings(silver_booking: DataFrame) -> DataFrame:
    """Booking dimension: silver bookings with outcome, month and year."""
    return silver_booking.select(
        "booking_id", "listing_id", "booking_date", "total_booking_amount", "cleaning_fee",
        "service_fee", "booking_status", F.col("created_at").alias("booking_created_at"),
        booking_outcome().alias("booking_outcome"),
        F.month("booking_date").alias("booking_month"),
        F.year("booking_date").alias("booking_year"))


def dim_listings(silver_listing: DataFrame) -> DataFrame:
    """Listing dimension: silver listings with a size category."""
    cols = [c if c != "created_at" else F.col(c).alias("listing_created_at")
            for c in silver_listing.columns]
    return silver_listing.select(
        *cols, band("bedrooms", SIZE_CATEGORIES, "Small").alias("size_category"))


def dim_hosts(silver_hosts: DataFrame, as_of: dt.date | None = None) -> DataFrame:
    """Host dimension: silver hosts with calendar years as host at ``as_of``
    (default: the run date) and an experience level."""
    ref = F.lit(as_of) if as_of is not None else F.current_date()
    cols = [c if c != "created_at" else F.col(c).alias("host_created_at")
            for c in silver_hosts.columns]
    years = (F.year(ref) - F.year("host_since")).cast("int")
    return (silver_hosts.select(*cols, years.alias("years_as_host"))
            .withColumn("host_experience_level",
                        band("years_as_host", EXPERIENCE_LEVELS, "New")))


def booking_revenue():
    """A booking's amount with its fees, unknown fees counting as none."""
    return (F.col("total_booking_amount") + F.coalesce(F.col("cleaning_fee"), F.lit(0))
            + F.coalesce(F.col("service_fee"), F.lit(0))).cast("decimal(38,2)")


def fact(dim_bookings: DataFrame, dim_listings: DataFrame, dim_hosts: DataFrame | None = None
         ) -> DataFrame:
    """Booking-grain fact: ids from the matched listing, revenue with fees.

    The star joins each booking to its listing and that listing's host.  The
    host contributes no column and dimension keys are unique, so the host join
    cannot change a row; it is left out rather than paying a shuffle for it.
    ``dim_hosts`` is accepted for symmetry with the schema.
    """
    b = dim_bookings.alias("b")
    l = dim_listings.select("listing_id", "host_id").alias("l")
    joined = b.join(l, F.col("b.listing_id") == F.col("l.listing_id"), "left")
    return joined.select(
        F.col("b.booking_id").alias("booking_id"),
        F.col("l.listing_id").alias("listing_id"),
        F.col("l.host_id").alias("host_id"),
        F.col("b.total_booking_amount").alias("booking_amount"),
        F.col("b.cleaning_fee").alias("cleaning_fee"),
        F.col("b.service_fee").alias("service_fee"),
        booking_revenue().alias("total_revenue"),
        F.col("b.booking_date").alias("booking_date"),
        F.col("b.booking_status").alias("booking_status"),
        F.col("b.booking_created_at").alias("booking_created_at"))


OBT_COLUMNS = [
    "booking_id", "listing_id", "booking_date", "total_booking_amount", "cleaning_fee",
    "service_fee", "booking_status", "created_at", "list_id", "h_id", "property_type",
    "room_type", "city", "country", "bedrooms", "bathrooms", "price_per_night",
    "price_category", "listing_created_at", "host_id", "host_name", "host_since",
    "is_superhost", "response_rate", "response_rate_category", "host_created_at",
]


def denormalize(base: DataFrame, *sides: tuple[DataFrame, str, str, str]) -> DataFrame:
    """Left-join ``sides`` onto ``base`` in order.

    Each side is ``(df, alias, left_key, right_key)``; ``left_key`` is a
    qualified column of anything already joined (``"b.listing_id"``) and the
    join is on explicit columns, so equally named keys stay separate.
    """
    out = base
    for df, alias, left_key, right_key in sides:
        out = out.join(df.alias(alias), F.col(left_key) == F.col(f"{alias}.{right_key}"), "left")
    return out


def listing_months(b: DataFrame, *kept: str) -> DataFrame:
    """Booking totals per listing and booking month of ``b`` (NULL a group of
    its own in both), and per ``kept`` columns that depend on the listing."""
    return (b.groupBy("listing_id", *kept, month_start("booking_date").alias("booking_month"))
             .agg(F.count(F.lit(1)).alias("bookings"),
                  F.count("booking_id").alias("n"),
                  F.sum("total_booking_amount").alias("amount"),
                  F.count("total_booking_amount").alias("n_amounts"),
                  F.count(F.when(F.col("booking_status") == "cancelled", 1)).alias("cancelled"),
                  F.min("booking_date").alias("first_booking"),
                  F.max("booking_date").alias("last_booking")))


def located_months(silver_booking: DataFrame, silver_listing: DataFrame, silver_hosts: DataFrame
                   ) -> DataFrame:
    """``listing_months`` with each listing's place and known host.

    Bookings are added up before the joins, so a listing with very many of
    them meets its listing and host as one row per month.
    """
    joined = denormalize(listing_months(silver_booking).alias("m"),
                         (silver_listing, "l", "m.listing_id", "listing_id"),
                         (silver_hosts, "h", "l.host_id", "host_id"))
    return joined.select("m.*", "h.host_id", "l.country", "l.city")


def revenue_totals(rows: DataFrame, revenue, *keys: str) -> DataFrame:
    """Bookings and revenue of ``rows`` per ``keys`` and booking status."""
    return (rows.groupBy(*keys, "booking_status")
                .agg(F.count(F.lit(1)).alias("bookings"),
                     F.sum(revenue).cast("decimal(38,2)").alias("total_revenue")))


def fact_totals(silver_booking: DataFrame, silver_listing: DataFrame) -> DataFrame:
    """The fact table's bookings and revenue per listing, host and status.

    As in ``located_months``, bookings are added up before the join, so the
    most booked listing meets its record as one row per status.
    """
    joined = denormalize(revenue_totals(silver_booking, booking_revenue(), "listing_id").alias("t"),
                         (silver_listing, "l", "t.listing_id", "listing_id"))
    return joined.select("l.listing_id", "l.host_id", "t.booking_status", "t.bookings", "t.total_revenue")


def obt(silver_booking: DataFrame, silver_listing: DataFrame, silver_hosts: DataFrame
        ) -> DataFrame:
    """The wide table: each silver booking with its listing and host.

    ``listing_id`` comes from the booking and ``host_id`` from the host, so an
    orphan booking keeps its listing id but has NULL listing and host columns.
    """
    joined = denormalize(
        silver_booking.alias("b"),
        (silver_listing, "l", "b.listing_id", "listing_id"),
        (silver_hosts, "h", "l.host_id", "host_id"),
    )
    return joined.select(
        *[F.col(f"b.{c}").alias(c) for c in (
            "booking_id", "listing_id", "booking_date", "total_booking_amount", "cleaning_fee",
            "service_fee", "booking_status", "created_at")],
        F.col("l.listing_id").alias("list_id"), F.col("l.host_id").alias("h_id"),
        *[F.col(f"l.{c}").alias(c) for c in (
            "property_type", "room_type", "city", "country", "bedrooms", "bathrooms",
            "price_per_night", "price_category")],
        F.col("l.created_at").alias("listing_created_at"),
        *[F.col(f"h.{c}").alias(c) for c in (
            "host_id", "host_name", "host_since", "is_superhost", "response_rate",
            "response_rate_category")],
        F.col("h.created_at").alias("host_created_at"))


def obt_bookings(obt_df: DataFrame) -> DataFrame:
    """Booking columns of the wide table, one row per booking, not stored."""
    return obt_df.select("booking_id", "booking_date", "booking_status", "created_at")


def obt_listings(obt_df: DataFrame) -> DataFrame:
    """Listing columns of the wide table, one row per booking, not stored."""
    return obt_df.select("listing_id", "property_type", "city", "country", "price_category",
                         "listing_created_at")


def obt_hosts(obt_df: DataFrame) -> DataFrame:
    """Host columns of the wide table, one row per booking, not stored."""
    return obt_df.select("host_id", "host_name", "host_since", "is_superhost",
                         "response_rate_category", "host_created_at")


# Reference SQL (DuckDB) for the wide table, over the silver expressions.
OBT_SQL = """
SELECT b.booking_id, b.listing_id, b.booking_date, b.total_booking_amount, b.cleaning_fee,
       b.service_fee, b.booking_status, b.created_at,
       l.listing_id AS list_id, l.host_id AS h_id, l.property_type, l.room_type, l.city,
       l.country, l.bedrooms, l.bathrooms, l.price_per_night, l.price_category,
       l.created_at AS listing_created_at,
       h.host_id, h.host_name, h.host_since, h.is_superhost, h.response_rate,
       h.response_rate_category, h.created_at AS host_created_at
FROM silver_booking b
LEFT JOIN silver_listing l ON b.listing_id = l.listing_id
LEFT JOIN silver_hosts h ON l.host_id = h.host_id
"""

# Silver tables and the wide table as DuckDB common table expressions.
WAREHOUSE_CTES = f"WITH {SILVER_CTES}, obt AS ({OBT_SQL})"

DIM_BOOKINGS_SQL = f"""{WAREHOUSE_CTES}
SELECT booking_id, listing_id, booking_date, total_booking_amount, cleaning_fee, service_fee,
       booking_status, created_at AS booking_created_at,
       CASE WHEN booking_status = 'completed' THEN 'Successful'
            WHEN booking_status = 'cancelled' THEN 'Cancelled' ELSE 'Pending/Other' END
         AS booking_outcome,
       CAST(month(booking_date) AS INT) AS booking_month,
       CAST(year(booking_date) AS INT) AS booking_year
FROM silver_booking"""

DIM_LISTINGS_SQL = f"""{WAREHOUSE_CTES}
SELECT listing_id, host_id, property_type, room_type, city, country, bedrooms, bathrooms,
       price_per_night, price_category, created_at AS listing_created_at,
       CASE WHEN bedrooms >= 3 THEN 'Large' WHEN bedrooms = 2 THEN 'Medium' ELSE 'Small' END
         AS size_category
FROM silver_listing"""

FACT_SQL = f"""{WAREHOUSE_CTES}
SELECT b.booking_id, l.listing_id, l.host_id, b.total_booking_amount AS booking_amount,
       b.cleaning_fee, b.service_fee,
       CAST(b.total_booking_amount + coalesce(b.cleaning_fee, 0) + coalesce(b.service_fee, 0)
            AS DECIMAL(38,2)) AS total_revenue,
       b.booking_date, b.booking_status, b.created_at AS booking_created_at
FROM silver_booking b
LEFT JOIN silver_listing l ON b.listing_id = l.listing_id
LEFT JOIN silver_hosts h ON l.host_id = h.host_id"""

OBT_BUILD_SQL = f"{WAREHOUSE_CTES} SELECT * FROM obt"
OBT_BOOKINGS_SQL = f"{WAREHOUSE_CTES} SELECT booking_id, booking_date, booking_status, created_at FROM obt"
OBT_LISTINGS_SQL = (f"{WAREHOUSE_CTES} SELECT listing_id, property_type, city, country, "
                    "price_category, listing_created_at FROM obt")
OBT_HOSTS_SQL = (f"{WAREHOUSE_CTES} SELECT host_id, host_name, host_since, is_superhost, "
                 "response_rate_category, host_created_at FROM obt")

DIM_HOSTS_SQL = f"""{WAREHOUSE_CTES}
SELECT host_id, host_name, host_since, is_superhost, response_rate, response_rate_category,
       created_at AS host_created_at,
       CAST(year(current_date) - year(host_since) AS INT) AS years_as_host,
       CASE WHEN year(current_date) - year(host_since) >= 5 THEN 'Veteran'
            WHEN year(current_date) - year(host_since) >= 2 THEN 'Experienced' ELSE 'New' END
         AS host_experience_level
FROM silver_hosts"""

SILVER_BOOKING_ONLY_SQL = f"{WAREHOUSE_CTES} SELECT * FROM silver_booking"
SILVER_LISTING_ONLY_SQL = f"{WAREHOUSE_CTES} SELECT * FROM silver_listing"
SILVER_HOSTS_ONLY_SQL = f"{WAREHOUSE_CTES} SELECT * FROM silver_hosts"
