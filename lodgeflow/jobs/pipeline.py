"""The warehouse as a data team runs it: build (or advance) the stored
layers, check them, and write every analysis from the stored wide table."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.jobs.files import read_landed_lines
from lodgeflow.operators.quality import enforce
from lodgeflow.plans import quality as checks
from lodgeflow.plans.analyses import bookings, estimates, hosts, listings, revenue, star
from lodgeflow.plans.build import WarehouseBuild, monthly_runs
from lodgeflow.plans.reconciliation import gold_reconciliation
from lodgeflow.plans.warehouse import StoredFrames
from lodgeflow.session import new_job_dir

# Every analysis as a function of the stored models.
ANALYSES = {
    "monthly_booking_trends": lambda w: bookings.monthly_booking_trends(w.listing_months),
    "monthly_status_share": lambda w: bookings.monthly_status_share(w.obt),
    "seasonal_bookings": lambda w: bookings.seasonal_bookings(w.obt),
    "weekend_vs_weekday": lambda w: bookings.weekend_vs_weekday(w.obt),
    "monthly_cancellation_rate": lambda w: bookings.monthly_cancellation_rate(w.obt),
    "daily_booking_activity": lambda w: bookings.daily_booking_activity(w.obt),
    "city_monthly_revenue": lambda w: bookings.city_monthly_revenue(w.listing_months),
    "listing_monthly_activity": lambda w: bookings.listing_monthly_activity(w.obt),
    "hot_listing_profile": lambda w: bookings.hot_listing_profile(w.obt),
    "revenue_by_status": lambda w: revenue.revenue_by_status(w.obt),
    "value_segments": lambda w: revenue.value_segments(w.listing_months),
    "revenue_trend": lambda w: revenue.revenue_trend(w.obt),
    "fee_revenue_breakdown": lambda w: revenue.fee_revenue_breakdown(w.fact),
    "top_hosts_by_revenue": lambda w: hosts.top_hosts_by_revenue(w.silver_hosts, w.listing_months),
    "host_response_bands": lambda w: hosts.host_response_bands(w.silver_hosts, w.listing_months),
    "superhost_comparison": lambda w: hosts.superhost_comparison(w.silver_hosts, w.listing_months),
    "host_occupancy": lambda w: hosts.host_occupancy(w.silver_hosts, w.silver_listing, w.obt),
    "host_scorecard": lambda w: hosts.host_scorecard(w.silver_hosts, w.silver_listing, w.listing_months),
    "listing_utilization": lambda w: listings.listing_utilization(w.silver_listing, w.obt),
    "price_band_frequency": lambda w: listings.price_band_frequency(w.silver_listing, w.obt),
    "property_seasonality": lambda w: listings.property_seasonality(w.silver_listing, w.obt),
    "room_config_performance": lambda w: listings.room_config_performance(w.silver_listing, w.obt),
    "listing_consistency": lambda w: listings.listing_consistency(w.silver_listing, w.obt),
    "price_point_revenue": lambda w: listings.price_point_revenue(w.silver_listing, w.obt),
    "cancellation_by_property": lambda w: listings.cancellation_by_property(w.silver_listing, w.obt),
    "bedroom_revenue": lambda w: listings.bedroom_revenue(w.silver_listing, w.obt),
    "listing_revenue_rank_in_city": lambda w: listings.listing_revenue_rank_in_city(w.listing_months),
    "size_outcome_matrix": lambda w: star.size_outcome_matrix(w.fact_totals, w.dim_listings),
    "host_experience_revenue": lambda w: star.host_experience_revenue(w.fact_totals, w.dim_hosts),
    "approx_monthly_distinct_counts": lambda w: estimates.approx_monthly_distinct_counts(w.listing_months),
    "approx_booking_value_quantiles": lambda w: estimates.approx_booking_value_quantiles(w.obt),
    "price_elasticity_fit": lambda w: estimates.price_elasticity(w.silver_listing, w.obt),
    "monthly_revenue_forecast": lambda w: estimates.monthly_revenue_forecast(w.obt),
}

# The analyses of the regular report.
REPORT = [
    "monthly_booking_trends", "monthly_status_share", "seasonal_bookings", "weekend_vs_weekday",
    "top_hosts_by_revenue", "host_response_bands", "superhost_comparison", "host_occupancy",
    "listing_utilization", "price_band_frequency", "property_seasonality", "room_config_performance",
    "listing_consistency", "price_point_revenue", "revenue_by_status", "value_segments",
    "cancellation_by_property", "revenue_trend", "bedroom_revenue",
]


def build_warehouse(spark: SparkSession, staging_dir: str, root: str, kind: str = "build",
                    runs: list[dt.datetime] | None = None, as_of: dt.date | None = None,
                    quality_gate: bool = False) -> WarehouseBuild:
    """Advance the stored warehouse under ``root`` by a run of some kind:
    'build' loads all staging rows above the marks, 'schedule' follows the
    monthly schedule up to the present (resuming after the last committed
    run), 'refresh' rebuilds from every staged row and 'files' loads new
    landed partner files.  With ``quality_gate``
    a run whose tables fail a data-quality check is not committed."""
    build = WarehouseBuild(spark, staging_dir, root, as_of=as_of, quality_gate=quality_gate)
    if kind == "schedule":
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        build.run_schedule(runs or monthly_runs(last=now))
    elif kind == "refresh":
        build.refresh()
    elif kind == "files":
        build.load_files(read_landed_lines(spark, staging_dir))
    else:
        build.load_new()
    return build


def check_warehouse(build: WarehouseBuild, fail: bool = True, layers: Sequence[str] = (), tables: Sequence[str] = (),
                    kinds: Sequence[str] = ()) -> DataFrame:
    """The data-quality checks over the stored layers: all, or those of some
    layers, tables or kinds; with ``fail`` a failed check raises (warnings
    never do)."""
    chosen = checks.select_checks(layers, tables, kinds)
    if not chosen:
        raise ValueError("no check has this layer, table and kind")
    report = checks.quality_report(checks.stored_tables(build, chosen), chosen)
    return enforce(report) if fail else report


def write_analyses(build: WarehouseBuild, names: list[str] | None = None) -> dict[str, DataFrame]:
    """Write each analysis from the stored wide table into ``reports.<name>``
    and return the written results."""
    frames = StoredFrames(build)
    out = {}
    for name in names or list(ANALYSES):
        out[name] = build.store.replace(f"reports.{name}", ANALYSES[name](frames))
    return out


def _gold_build(spark: SparkSession, staging_dir: str, job: str) -> WarehouseBuild:
    build = WarehouseBuild(spark, staging_dir, new_job_dir(spark, job), through="gold", new=True)
    build.run(1)
    return build


def analyses_full_run(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build the warehouse once, write every analysis of the report from it as
    a table of its own, and tell how many rows each has."""
    build = _gold_build(spark, staging_dir, "report")
    write_analyses(build, REPORT)
    return spark.createDataFrame([(name, build.store.row_count(f"reports.{name}")) for name in REPORT],
                                 "analysis string, row_count long")


def stored_gold_reconciliation(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Compare monthly bookings and amounts of the silver, fact and wide tables as one build stored them."""
    tables = StoredFrames(_gold_build(spark, staging_dir, "reconciliation"))
    return gold_reconciliation(tables.silver_booking, tables.fact, tables.obt)
