"""Staging feeds: the raw hosts, listings and bookings tables an upstream
loader leaves, one Parquet dataset per feed under a common folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

# Columns the warehouse needs from each feed, with their staging types.  Feeds
# may carry more columns; bronze keeps those too.
BOOKINGS_SCHEMA = T.StructType([
    T.StructField("booking_id", T.LongType()),
    T.StructField("listing_id", T.LongType()),
    T.StructField("booking_date", T.DateType()),
    T.StructField("nights_booked", T.IntegerType()),
    T.StructField("booking_amount", T.DecimalType(18, 2)),
    T.StructField("cleaning_fee", T.DecimalType(18, 2)),
    T.StructField("service_fee", T.DecimalType(18, 2)),
    T.StructField("booking_status", T.StringType()),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("guest_count", T.IntegerType()),
    T.StructField("special_requests", T.StringType()),
])

LISTINGS_SCHEMA = T.StructType([
    T.StructField("listing_id", T.LongType()),
    T.StructField("host_id", T.LongType()),
    T.StructField("property_type", T.StringType()),
    T.StructField("room_type", T.StringType()),
    T.StructField("city", T.StringType()),
    T.StructField("country", T.StringType()),
    T.StructField("bedrooms", T.IntegerType()),
    T.StructField("bathrooms", T.IntegerType()),
    T.StructField("price_per_night", T.DecimalType(18, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("title", T.StringType()),
    T.StructField("amenities", T.ArrayType(T.StringType())),
])

HOSTS_SCHEMA = T.StructType([
    T.StructField("host_id", T.LongType()),
    T.StructField("host_name", T.StringType()),
    T.StructField("host_since", T.DateType()),
    T.StructField("is_superhost", T.BooleanType()),
    T.StructField("response_rate", T.DecimalType(5, 2)),
    T.StructField("created_at", T.TimestampNTZType()),
    T.StructField("loaded_at", T.TimestampNTZType()),
    T.StructField("host_about", T.StringType()),
    T.StructField("languages", T.ArrayType(T.StringType())),
])

BOOKING_DROPS_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_number", T.IntegerType()),
    T.StructField("line", T.StringType()),
    T.StructField("landed_at", T.TimestampNTZType()),
])

SCHEMAS = {
    "bookings": BOOKINGS_SCHEMA,
    "listings": LISTINGS_SCHEMA,
    "hosts": HOSTS_SCHEMA,
    "booking_drops": BOOKING_DROPS_SCHEMA,
}

# Business key of each feed.
KEYS = {"bookings": "booking_id", "listings": "listing_id", "hosts": "host_id"}


def staging_path(root: str, name: str) -> str:
    """Location of one staging feed under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_staging(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one staging feed as stored, every column included.

    The Parquet footer carries the schema, so nothing is inferred; the
    columns the warehouse relies on are checked against ``SCHEMAS``.
    """
    df = spark.read.parquet(staging_path(root, name))
    expected = SCHEMAS.get(name)
    if expected is not None:
        have = {f.name: f.dataType for f in df.schema.fields}
        for field in expected.fields:
            if field.name not in have:
                raise ValueError(f"staging {name} lacks column {field.name}")
        casts = [
            (df[f.name].cast(expected[f.name].dataType).alias(f.name)
             if f.name in expected.names and have[f.name] != expected[f.name].dataType
             else df[f.name])
            for f in df.schema.fields
        ]
        df = df.select(*casts)
    return df


class Staging:
    """The three staging feeds (and landed files) under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def table(self, name: str) -> DataFrame:
        return read_staging(self.spark, self.root, name)

    @property
    def bookings(self) -> DataFrame:
        return self.table("bookings")

    @property
    def listings(self) -> DataFrame:
        return self.table("listings")

    @property
    def hosts(self) -> DataFrame:
        return self.table("hosts")

    @property
    def booking_drops(self) -> DataFrame:
        return self.table("booking_drops")
