"""Silver layer: one current row per business key, with derived columns.

Each builder takes the bronze rows (every staged version) and keeps, per key,
the latest version by ``created_at`` (NULL earliest), then ``loaded_at``.
Text is kept exactly as staged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.functions.expressions import band, price_tier, rounded_product
from lodgeflow.operators.upsert import latest_per_key

# Raw columns each silver table is built from, in the order used to break
# ties between versions that share created_at and loaded_at.
BOOKING_VALUES = ["listing_id", "booking_date", "nights_booked", "booking_amount",
                  "cleaning_fee", "service_fee", "booking_status"]
LISTING_VALUES = ["host_id", "property_type", "room_type", "city", "country",
                  "bedrooms", "bathrooms", "price_per_night"]
HOST_VALUES = ["host_name", "host_since", "is_superhost", "response_rate"]

SILVER_BOOKING_COLUMNS = ["booking_id", "listing_id", "booking_date", "total_booking_amount",
                          "cleaning_fee", "service_fee", "booking_status", "created_at"]
SILVER_LISTING_COLUMNS = ["listing_id", "host_id", "property_type", "room_type", "city",
                          "country", "bedrooms", "bathrooms", "price_per_night",
                          "price_category", "created_at"]
SILVER_HOSTS_COLUMNS = ["host_id", "host_name", "host_since", "is_superhost", "response_rate",
                        "response_rate_category", "created_at"]

# Response-rate categories on the 0-100 rate: 95 and up Excellent, above 80
# Good, above 60 Average, everything else (NULL included) Poor.
RESPONSE_RATE_CATEGORIES = [(">=", 95, "Excellent"), (">", 80, "Good"), (">", 60, "Average")]


def _derived(feed: str) -> dict[str, Column]:
    """Columns each silver table derives from its latest raw row."""
    if feed == "bookings":
        return {"total_booking_amount": rounded_product("nights_booked", "booking_amount", 2)
                .cast("decimal(38,2)")}
    if feed == "listings":
        return {"price_category": price_tier("price_per_night")}
    return {"response_rate_category": band("response_rate", RESPONSE_RATE_CATEGORIES, "Poor")}


# Per feed: key, the raw values a version is chosen by, and the silver columns.
FEEDS = {
    "bookings": ("booking_id", BOOKING_VALUES, SILVER_BOOKING_COLUMNS),
    "listings": ("listing_id", LISTING_VALUES, SILVER_LISTING_COLUMNS),
    "hosts": ("host_id", HOST_VALUES, SILVER_HOSTS_COLUMNS),
}


def silver_columns(latest: DataFrame, feed: str, *kept: str) -> DataFrame:
    """The silver columns of latest raw rows: the stay total for bookings,
    the price tier for listings, the response-rate category for hosts (rate
    kept on its staged scale, names and text unchanged), and ``kept`` ones."""
    derived = _derived(feed)
    return latest.select(*[derived[c].alias(c) if c in derived else F.col(c)
                           for c in (*FEEDS[feed][2], *kept)])


def silver_booking(bronze_bookings: DataFrame) -> DataFrame:
    """Current booking rows with the stay total."""
    return silver_columns(latest_per_key(bronze_bookings, "booking_id", BOOKING_VALUES),
                          "bookings")


def silver_listing(bronze_listings: DataFrame) -> DataFrame:
    """Current listing rows with a price tier."""
    return silver_columns(latest_per_key(bronze_listings, "listing_id", LISTING_VALUES),
                          "listings")


def silver_hosts(bronze_hosts: DataFrame) -> DataFrame:
    """Current host rows with a response-rate category."""
    return silver_columns(latest_per_key(bronze_hosts, "host_id", HOST_VALUES), "hosts")


def merge_versions(stored: DataFrame | None, new_rows: DataFrame, feed: str) -> DataFrame:
    """Keyed upsert of newly staged versions into a stored silver table.

    A key's row is replaced only by a later version (``created_at``, NULL
    earliest, then ``loaded_at``), new keys are inserted and keys without new
    versions keep their row.  The stored form keeps, beside the silver
    columns, ``loaded_at`` and every raw value the choice is made on, so the
    stored row is the latest of all earlier versions under the same order and
    merging only the new versions equals rebuilding from all of them.
    """
    key, values, _ = FEEDS[feed]
    raw = [key, "created_at", "loaded_at", *values]
    rows = new_rows.select(*raw)
    if stored is None:
        latest = latest_per_key(rows, key, values).select(*raw)
    else:
        # Only rows that meet new versions are compared; the others pass as they are.
        stored, keys = stored.select(*raw), rows.select(key)
        met = stored.join(keys, key, "left_semi").unionByName(rows)
        latest = stored.join(keys, key, "left_anti").unionByName(latest_per_key(met, key, values).select(*raw))
    derived = _derived(feed)
    return latest.select(*raw, *[e.alias(n) for n, e in derived.items()])


def public_silver(stored: DataFrame, feed: str) -> DataFrame:
    """The silver columns of a stored silver table."""
    return stored.select(*FEEDS[feed][2])


def latest_sql(table: str, key: str, values: list[str]) -> str:
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["created_at", "loaded_at", *values])
    return (f"SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) "
            f"AS rn_ FROM {table} WHERE {key} IS NOT NULL) WHERE rn_ = 1")


def silver_booking_sql(table: str = "bookings") -> str:
    """Reference SQL for silver bookings over the versions in ``table``."""
    return f"""
SELECT booking_id, listing_id, booking_date,
       CAST(round(nights_booked * booking_amount, 2) AS DECIMAL(38,2)) AS total_booking_amount,
       cleaning_fee, service_fee, booking_status, created_at
FROM ({latest_sql(table, "booking_id", BOOKING_VALUES)})
"""


# Reference SQL (DuckDB, over the staging feeds) for the three silver tables.
SILVER_BOOKING_SQL = silver_booking_sql()

SILVER_LISTING_SQL = f"""
SELECT listing_id, host_id, property_type, room_type, city, country, bedrooms, bathrooms,
       price_per_night,
       CASE WHEN price_per_night < 100 THEN 'budget' WHEN price_per_night < 200 THEN 'mid-range'
            ELSE 'premium' END AS price_category,
       created_at
FROM ({latest_sql("listings", "listing_id", LISTING_VALUES)})
"""

SILVER_HOSTS_SQL = f"""
SELECT host_id, host_name, host_since, is_superhost, response_rate,
       CASE WHEN response_rate >= 95 THEN 'Excellent' WHEN response_rate > 80 THEN 'Good'
            WHEN response_rate > 60 THEN 'Average' ELSE 'Poor' END AS response_rate_category,
       created_at
FROM ({latest_sql("hosts", "host_id", HOST_VALUES)})
"""

# The three silver tables as DuckDB common table expressions, for analyses.
SILVER_CTES = (f"silver_booking AS ({SILVER_BOOKING_SQL}), "
               f"silver_listing AS ({SILVER_LISTING_SQL}), "
               f"silver_hosts AS ({SILVER_HOSTS_SQL})")

