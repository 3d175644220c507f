"""The warehouse's models as one lazily built set of DataFrames.

``WarehouseFrames`` reads the three staging feeds and exposes every model
(bronze, silver, dimensions, fact, wide table) as a lazy DataFrame.  Nothing
runs until an action; Catalyst prunes each analysis down to the columns and
joins it needs.  Jobs that must store a layer use ``lodgeflow.plans.build``.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans import gold, silver
from lodgeflow.sources.staging import Staging


class WarehouseFrames:
    """Lazy models over the staging feeds under ``staging_dir`` (or over given
    bronze DataFrames)."""

    def __init__(self, spark: SparkSession, staging_dir: str | None = None,
                 as_of: dt.date | None = None, *, bronze: dict[str, DataFrame] | None = None):
        self.spark = spark
        self.staging = Staging(spark, staging_dir) if staging_dir is not None else None
        self.as_of = as_of
        self._bronze = bronze or {}

    def bronze(self, name: str) -> DataFrame:
        """Bronze rows of a feed: after a full build, every staged row."""
        if name in self._bronze:
            return self._bronze[name]
        return self.staging.table(name)

    @cached_property
    def silver_booking(self) -> DataFrame:
        return silver.silver_booking(self.bronze("bookings"))

    @cached_property
    def silver_listing(self) -> DataFrame:
        return silver.silver_listing(self.bronze("listings"))

    @cached_property
    def silver_hosts(self) -> DataFrame:
        return silver.silver_hosts(self.bronze("hosts"))

    @cached_property
    def dim_bookings(self) -> DataFrame:
        return gold.dim_bookings(self.silver_booking)

    @cached_property
    def dim_listings(self) -> DataFrame:
        return gold.dim_listings(self.silver_listing)

    @cached_property
    def dim_hosts(self) -> DataFrame:
        return gold.dim_hosts(self.silver_hosts, self.as_of)

    @cached_property
    def fact(self) -> DataFrame:
        return gold.fact(self.dim_bookings, self.dim_listings, self.dim_hosts)

    @cached_property
    def obt(self) -> DataFrame:
        return gold.obt(self.silver_booking, self.silver_listing, self.silver_hosts)

    @cached_property
    def listing_months(self) -> DataFrame:
        """Booking totals per listing and month, with the listing's place and host."""
        return gold.located_months(self.silver_booking, self.silver_listing, self.silver_hosts)

    @cached_property
    def fact_totals(self) -> DataFrame:
        """The fact table's bookings and revenue per listing, host and status."""
        return gold.fact_totals(self.silver_booking, self.silver_listing)

    @property
    def booking_rows(self) -> DataFrame:
        """The wide table's booking columns, one row per booking.

        Silver listing and host keys are unique, so the wide table's left
        joins neither drop nor repeat a booking: for analyses that read only
        booking columns these rows are the wide table's rows, without paying
        for the two joins."""
        return self.silver_booking


class StoredFrames:
    """The same models read back from a stored build (``WarehouseBuild``), so
    every analysis reads the written wide table instead of recomputing it."""

    def __init__(self, build):
        self._build = build

    def bronze(self, name: str) -> DataFrame:
        from lodgeflow.plans.build import SUBJECTS
        return self._build.read("bronze", SUBJECTS[name].bronze)

    @property
    def listing_months(self) -> DataFrame:
        return gold.listing_months(self.obt, "host_id", "country", "city")

    @property
    def fact_totals(self) -> DataFrame:
        return gold.revenue_totals(self.fact, "total_revenue", "listing_id", "host_id")

    def __getattr__(self, name: str) -> DataFrame:
        layer = "silver" if name.startswith("silver_") else "gold"
        df = self._build.read(layer, name)
        if df is None:
            raise AttributeError(f"the build stores no {name}")
        return df
