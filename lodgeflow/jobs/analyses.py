"""Analysis jobs: build the warehouse models from the staging feeds and
answer one question over them.

Each job reads the staging folder, derives silver and the wide table lazily
and returns the analysis as a DataFrame; the caller's action runs the plan.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans import locations
from lodgeflow.plans.analyses import (amenities, bookings, cancellations, estimates, hosts, listings, restatements,
                                      revenue, star)
from lodgeflow.plans.build import monthly_runs
from lodgeflow.plans.warehouse import WarehouseFrames
from lodgeflow.session import new_job_dir
from lodgeflow.sources.tables import TableStore


def _w(spark: SparkSession, staging_dir: str, as_of: dt.date | None = None) -> WarehouseFrames:
    return WarehouseFrames(spark, staging_dir, as_of)


def monthly_booking_trends(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Monthly bookings, revenue, average value, distinct listings and hosts."""
    return bookings.monthly_booking_trends(_w(spark, staging_dir).listing_months)


def monthly_status_share(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Share of each booking status within each month."""
    return bookings.monthly_status_share(_w(spark, staging_dir).booking_rows)


def seasonal_bookings(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings and revenue per calendar month, all years pooled."""
    return bookings.seasonal_bookings(_w(spark, staging_dir).booking_rows)


def weekend_vs_weekday(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings and revenue made on weekends against weekdays."""
    return bookings.weekend_vs_weekday(_w(spark, staging_dir).booking_rows)


def monthly_cancellation_rate(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Monthly cancelled bookings, their rate and revenue."""
    return bookings.monthly_cancellation_rate(_w(spark, staging_dir).booking_rows)


def daily_booking_activity(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Daily bookings made per status, with revenue and listings."""
    return bookings.daily_booking_activity(_w(spark, staging_dir).booking_rows)


def city_monthly_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Monthly bookings and revenue per country and city."""
    return bookings.city_monthly_revenue(_w(spark, staging_dir).listing_months)


def listing_monthly_activity(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings and revenue of each listing in each month it was booked."""
    return bookings.listing_monthly_activity(_w(spark, staging_dir).booking_rows)


def hot_listing_profile(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Month-by-month profile of the most booked listing."""
    return bookings.hot_listing_profile(_w(spark, staging_dir).booking_rows)


def revenue_by_status(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Revenue per booking status with its share of all revenue."""
    return revenue.revenue_by_status(_w(spark, staging_dir).booking_rows)


def value_segments(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Hosts segmented by booking revenue."""
    return revenue.value_segments(_w(spark, staging_dir).listing_months)


def revenue_trend(spark: SparkSession, staging_dir: str, as_of: dt.date = revenue.TREND_AS_OF
                  ) -> DataFrame:
    """Twelve months of revenue before ``as_of`` with growth and moving averages."""
    return revenue.revenue_trend(_w(spark, staging_dir).booking_rows, as_of)


def listing_price_benchmark(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Every listing's price and bookings beside those of comparable listings."""
    w = _w(spark, staging_dir)
    return locations.price_benchmark(w.silver_listing, w.silver_booking)


def revenue_restatements(spark: SparkSession, staging_dir: str, report_times: list[dt.datetime] | None = None
                         ) -> DataFrame:
    """Monthly figures as each monthly report gave them, and how they changed."""
    return restatements.revenue_restatements(_w(spark, staging_dir).bronze("bookings"), report_times or monthly_runs())


def host_cohort_retention(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Hosts by the month of their first booking, followed through later months."""
    return hosts.host_cohort_retention(_w(spark, staging_dir).listing_months)


def cancellation_risk(spark: SparkSession, staging_dir: str) -> DataFrame:
    """How likely each open booking is to be cancelled.

    What the model sees of each booking is stored first: learning and
    predicting read it several times, and the wide table is built once.
    """
    store = TableStore(spark, new_job_dir(spark, "cancellation-risk"), new=True)
    seen = store.replace("analysis.booking_attributes", cancellations.booking_attributes(_w(spark, staging_dir).obt))
    return cancellations.likely_cancelled(seen)


def fee_revenue_breakdown(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Monthly fact revenue split into stay amount and fees."""
    return revenue.fee_revenue_breakdown(_w(spark, staging_dir).fact)


def top_hosts_by_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The twenty hosts with the highest booking revenue."""
    w = _w(spark, staging_dir)
    return hosts.top_hosts_by_revenue(w.silver_hosts, w.listing_months)


def host_response_bands(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Host booking volume and revenue per response-rate band."""
    w = _w(spark, staging_dir)
    return hosts.host_response_bands(w.silver_hosts, w.listing_months)


def superhost_comparison(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Superhosts against regular hosts."""
    w = _w(spark, staging_dir)
    return hosts.superhost_comparison(w.silver_hosts, w.listing_months)


def host_occupancy(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The twenty hosts with the most bookings per listing."""
    w = _w(spark, staging_dir)
    return hosts.host_occupancy(w.silver_hosts, w.silver_listing, w.obt)


def host_scorecard(spark: SparkSession, staging_dir: str) -> DataFrame:
    """One row per host with listings, bookings, cancellations and revenue."""
    w = _w(spark, staging_dir)
    return hosts.host_scorecard(w.silver_hosts, w.silver_listing, w.listing_months)


def listing_utilization(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Per listing bookings, active months, revenue and activity level."""
    w = _w(spark, staging_dir)
    return listings.listing_utilization(w.silver_listing, w.booking_rows)


def price_band_frequency(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Booking frequency and revenue per nightly price band."""
    w = _w(spark, staging_dir)
    return listings.price_band_frequency(w.silver_listing, w.booking_rows)


def property_seasonality(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings and revenue per property type and calendar month."""
    w = _w(spark, staging_dir)
    return listings.property_seasonality(w.silver_listing, w.booking_rows)


def room_config_performance(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings and revenue per bedroom/bathroom configuration."""
    w = _w(spark, staging_dir)
    return listings.room_config_performance(w.silver_listing, w.booking_rows)


def listing_consistency(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Monthly booking consistency of booked listings."""
    w = _w(spark, staging_dir)
    return listings.listing_consistency(w.silver_listing, w.booking_rows)


def price_point_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings and revenue per exact nightly price point."""
    w = _w(spark, staging_dir)
    return listings.price_point_revenue(w.silver_listing, w.booking_rows)


def cancellation_by_property(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Cancellation rate and lost revenue per property type."""
    w = _w(spark, staging_dir)
    return listings.cancellation_by_property(w.silver_listing, w.booking_rows)


def bedroom_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings and revenue per listing for bedroom-count categories."""
    w = _w(spark, staging_dir)
    return listings.bedroom_revenue(w.silver_listing, w.booking_rows)


def listing_revenue_rank_in_city(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The ten highest-revenue listings in each country and city."""
    return listings.listing_revenue_rank_in_city(_w(spark, staging_dir).listing_months)


def size_outcome_matrix(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Listing size category against booking outcome over the star schema."""
    w = _w(spark, staging_dir)
    return star.size_outcome_matrix(w.fact_totals, w.dim_listings)


def host_experience_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Revenue and bookings by host experience level over the star schema."""
    w = _w(spark, staging_dir)
    return star.host_experience_revenue(w.fact_totals, w.dim_hosts)


def approx_monthly_distinct_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Distinct listings and hosts booked per month, from HLL sketches."""
    return estimates.approx_monthly_distinct_counts(_w(spark, staging_dir).listing_months)


def approx_booking_value_quantiles(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of booking value per month."""
    return estimates.approx_booking_value_quantiles(_w(spark, staging_dir).booking_rows)


def approx_top_listings(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Most booked listings with approximate counts, in one pass."""
    return estimates.approx_top_listings(_w(spark, staging_dir).booking_rows)


def booking_sample_by_status(spark: SparkSession, staging_dir: str, fraction: float = 0.01,
                             seed: int = 17) -> DataFrame:
    """Stratified random sample of current bookings, by booking status."""
    return estimates.booking_sample(_w(spark, staging_dir).silver_booking, fraction, seed)


def price_elasticity_fit(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Log-log fit of listing bookings against nightly price per property type."""
    w = _w(spark, staging_dir)
    return estimates.price_elasticity(w.silver_listing, w.booking_rows)


def monthly_revenue_forecast(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Revenue forecast for the next three months from the monthly trend."""
    return estimates.monthly_revenue_forecast(_w(spark, staging_dir).obt)


def amenity_revenue(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bookings and revenue per listing with and without each amenity."""
    w = _w(spark, staging_dir)
    return amenities.amenity_revenue(w.bronze("listings"), w.booking_rows)
