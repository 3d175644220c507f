"""Data-quality and audit jobs over the staging feeds and a full build."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators import quality as q
from lodgeflow.plans import audits
from lodgeflow.plans import quality as checks
from lodgeflow.plans.build import WarehouseBuild, monthly_runs
from lodgeflow.plans.trusted import build_trusted
from lodgeflow.plans.warehouse import WarehouseFrames
from lodgeflow.session import new_job_dir
from lodgeflow.sources.staging import Staging


def check_not_null(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staging bookings rows without a booking date."""
    b = Staging(spark, staging_dir).bookings
    return q.check_not_null(b, "booking_date").select("booking_id", "created_at", "loaded_at")


def check_unique(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Booking ids staged more than once, with their row counts."""
    return q.check_unique(Staging(spark, staging_dir).bookings, "booking_id")


def check_accepted_values(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged booking statuses outside the accepted list, with their counts."""
    return q.check_accepted_values(Staging(spark, staging_dir).bookings, "booking_status",
                                   checks.BOOKING_STATUSES)


def check_relationships(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged bookings naming a listing that was never staged."""
    s = Staging(spark, staging_dir)
    return q.check_relationships(s.bookings, "listing_id", s.listings, "listing_id").select(
        "booking_id", "listing_id", "loaded_at")


def source_amount_warning(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Warning (never a failure) for staged bookings priced under 200 a night."""
    return checks.source_amount_warning(Staging(spark, staging_dir).bookings)


def _checked_build(spark: SparkSession, staging_dir: str, through: str, *layers: str) -> DataFrame:
    """Build up to a layer once and run the checks of ``layers`` on what is stored."""
    build = WarehouseBuild(spark, staging_dir, new_job_dir(spark, "checked"), through=through, new=True)
    build.load_new()
    chosen = checks.select_checks(layers)
    return checks.quality_report(checks.stored_tables(build, chosen), chosen)


def bronze_quality_checks(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The bronze layer's checks after a full build."""
    return _checked_build(spark, staging_dir, "bronze", "bronze").drop("layer")


def silver_quality_checks(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The silver layer's checks after a full build."""
    return _checked_build(spark, staging_dir, "silver", "silver").drop("layer")


def gold_quality_checks(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The gold layer's checks after a full build."""
    return _checked_build(spark, staging_dir, "gold", "gold").drop("layer")


def quality_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """All 63 checks over every layer, one row each with its status."""
    return _checked_build(spark, staging_dir, "gold")


def quality_gated_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build the star schema from the records that pass the silver checks, and
    list the others with every reason."""
    build = WarehouseBuild(spark, staging_dir, new_job_dir(spark, "gated"), through="silver", new=True)
    build.load_new()
    return build_trusted(build)


def staging_duplicate_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Re-sent, repeated and conflicting rows of each staging feed."""
    s = Staging(spark, staging_dir)
    return audits.staging_duplicate_report({
        "bookings": (s.bookings, "booking_id"), "listings": (s.listings, "listing_id"),
        "hosts": (s.hosts, "host_id")})


def late_arrival_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Staged rows the monthly high-water-mark loads skip, per feed."""
    s = Staging(spark, staging_dir)
    return audits.late_arrival_report(
        {"bookings": s.bookings, "listings": s.listings, "hosts": s.hosts}, monthly_runs())


def orphan_bookings_report(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Silver bookings whose listing or host is missing, by category."""
    w = WarehouseFrames(spark, staging_dir)
    return audits.orphan_bookings_report(w.silver_booking, w.silver_listing, w.silver_hosts)


def enforce(report: DataFrame) -> DataFrame:
    """Stop the run (raise) when a report holds a failed check."""
    return q.enforce(report)
