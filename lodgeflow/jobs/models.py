"""Jobs that build and store warehouse layers from the staging feeds.

Each job writes into a fresh warehouse folder under the session's shared
checkpoint root (``spark.checkpoint.dir``) and returns what it stored, read
back from the written files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.operators.incremental import full_refresh, read_history
from lodgeflow.plans import gold, locations
from lodgeflow.plans.build import SUBJECTS, WarehouseBuild, monthly_runs
from lodgeflow.session import new_job_dir, short_lived_shuffles
from lodgeflow.sources.staging import Staging
from lodgeflow.sources.tables import TableStore
from lodgeflow.streaming.pipelines import stream_run


def _build(spark: SparkSession, staging_dir: str, job: str, subjects=("bookings", "listings",
           "hosts"), through: str = "history", as_of: dt.date | None = None,
           track_changes: bool = False, star: bool = True) -> WarehouseBuild:
    return WarehouseBuild(spark, staging_dir, new_job_dir(spark, job), as_of=as_of,
                          subjects=subjects, through=through, track_changes=track_changes,
                          new=True, star=star)


def _full(spark, staging_dir, job, subjects, through, as_of=None) -> WarehouseBuild:
    b = _build(spark, staging_dir, job, subjects, through, as_of)
    b.run(1)
    return b


# -- silver -----------------------------------------------------------------------

def silver_bookings_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Silver bookings after a full build: bronze holds every staged row, and
    the current row per booking is merged into the silver table."""
    return _full(spark, staging_dir, "silver-bookings", ("bookings",), "silver").read(
        "silver", "silver_booking")


def silver_listings_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Silver listings after a full build, merged on listing_id."""
    return _full(spark, staging_dir, "silver-listings", ("listings",), "silver").read(
        "silver", "silver_listing")


def silver_hosts_upsert(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Silver hosts after a full build, merged on host_id."""
    return _full(spark, staging_dir, "silver-hosts", ("hosts",), "silver").read(
        "silver", "silver_hosts")


# -- gold -------------------------------------------------------------------------

def dim_bookings_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The stored booking dimension after a full build."""
    return _full(spark, staging_dir, "dim-bookings", ("bookings",), "gold").read(
        "gold", "dim_bookings")


def dim_listings_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The stored listing dimension after a full build."""
    return _full(spark, staging_dir, "dim-listings", ("listings",), "gold").read(
        "gold", "dim_listings")


def dim_hosts_build(spark: SparkSession, staging_dir: str, as_of: dt.date | None = None
                    ) -> DataFrame:
    """The stored host dimension after a full build (tenure at ``as_of``)."""
    return _full(spark, staging_dir, "dim-hosts", ("hosts",), "gold", as_of).read(
        "gold", "dim_hosts")


def fact_bookings_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The stored booking-grain fact table after a full build."""
    return _full(spark, staging_dir, "fact", tuple(SUBJECTS), "gold").read("gold", "fact")


def obt_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """The stored wide reporting table after a full build."""
    return _full(spark, staging_dir, "obt", tuple(SUBJECTS), "gold").read("gold", "obt")


def obt_bookings_view(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Booking columns of the stored wide table, one row per booking."""
    return gold.obt_bookings(obt_build(spark, staging_dir))


def obt_listings_view(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Listing columns of the stored wide table, one row per booking."""
    return gold.obt_listings(obt_build(spark, staging_dir))


def obt_hosts_view(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Host columns of the stored wide table, one row per booking."""
    return gold.obt_hosts(obt_build(spark, staging_dir))


def dim_locations_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Write the location dimension and, beside it, the place of every stored
    pair of country and city text."""
    b = _full(spark, staging_dir, "locations", ("listings",), "silver")
    spellings = b.store.replace("gold.location_spellings", locations.place_spellings(b.read("silver", "silver_listing")))
    return b.store.replace("gold.dim_locations", locations.dim_locations(spellings))


# -- whole builds -----------------------------------------------------------------

def warehouse_full_build(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Build every layer once, in order, and report each stored table's rows."""
    b = _full(spark, staging_dir, "full-build", tuple(SUBJECTS), "history")
    return spark.createDataFrame(b.row_counts(), "layer string, table_name string, row_count long")


def warehouse_scheduled_runs(spark: SparkSession, staging_dir: str,
                             runs: list[dt.datetime] | None = None) -> DataFrame:
    """Run the monthly schedule as staging grows; rows per table after each run."""
    b = _build(spark, staging_dir, "scheduled", tuple(SUBJECTS), "history")
    b.run_schedule(runs or monthly_runs())
    return spark.createDataFrame(b.row_counts_by_run(),
                                 "run_number int, table_name string, row_count long")


def warehouse_full_refresh(spark: SparkSession, staging_dir: str,
                           runs: list[dt.datetime] | None = None) -> DataFrame:
    """Rebuild the warehouse from all staged rows after the monthly schedule,
    which has skipped late ones, and keep its histories; rows per table before
    and after."""
    b = _build(spark, staging_dir, "refresh", tuple(SUBJECTS), "history")
    b.run_schedule(runs or monthly_runs())
    before = {name: rows for _, name, rows in b.row_counts()}
    with short_lived_shuffles(spark):
        b.refresh()
    b.store.drop_superseded()
    return spark.createDataFrame([(name, before[name], rows) for _, name, rows in b.row_counts()],
                                 "table_name string, rows_before long, rows_after long")


def warehouse_mixed_runs(spark: SparkSession, staging_dir: str,
                         runs: list[dt.datetime] | None = None) -> DataFrame:
    """The wide table after runs that load above the high-water mark and
    streams that bring every new row have taken turns on the same tables."""
    b = _build(spark, staging_dir, "mixed", tuple(SUBJECTS), "history")
    runs = runs or monthly_runs()
    with short_lived_shuffles(spark):
        for i, until in enumerate(runs, start=1):
            if i % 2:
                b.run(i, until)
            else:
                stream_run(b, i, runs[i - 2], until)
            b.store.drop_superseded()
    return b.read("gold", "obt")


def _history(spark, staging_dir, feed, runs=None) -> DataFrame:
    s = SUBJECTS[feed]
    b = _build(spark, staging_dir, f"history-{feed}", (feed,), "history")
    b.run_schedule(runs or monthly_runs())
    cols = b.store.read(f"gold.{s.dim}").columns
    return b.read("gold", s.history).select(
        *cols, "updated_at", "valid_from", "valid_to", "scd_id")


def dim_bookings_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Type 2 history of the booking dimension after the monthly schedule."""
    return _history(spark, staging_dir, "bookings")


def dim_listings_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Type 2 history of the listing dimension after the monthly schedule."""
    return _history(spark, staging_dir, "listings")


def dim_hosts_history(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Type 2 history of the host dimension after the monthly schedule."""
    return _history(spark, staging_dir, "hosts")


# -- bronze -----------------------------------------------------------------------

def _bronze(spark, staging_dir, feed, runs=None) -> DataFrame:
    s = SUBJECTS[feed]
    b = _build(spark, staging_dir, f"bronze-{feed}", (feed,), "bronze")
    b.run_schedule(runs or monthly_runs())
    return b.read("bronze", s.bronze)


def bronze_bookings_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bronze bookings after the monthly high-water-mark appends."""
    return _bronze(spark, staging_dir, "bookings")


def bronze_listings_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bronze listings after the monthly high-water-mark appends."""
    return _bronze(spark, staging_dir, "listings")


def bronze_hosts_load(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Bronze hosts after the monthly high-water-mark appends."""
    return _bronze(spark, staging_dir, "hosts")


def bronze_full_refresh(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Replace the three bronze tables with every staged row; rows per table."""
    store = TableStore(spark, new_job_dir(spark, "bronze-refresh"), new=True)
    staging = Staging(spark, staging_dir)
    out = []
    for s in SUBJECTS.values():
        table = f"bronze.{s.bronze}"
        full_refresh(store, table, staging.table(s.feed))
        out.append((s.bronze, store.row_count(table)))
    return spark.createDataFrame(out, "table_name string, row_count long")


def upsert_change_counts(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Keys the silver bookings merge inserted, changed or left alone, per run."""
    b = _build(spark, staging_dir, "upsert-counts", ("bookings",), "silver", track_changes=True)
    b.run_schedule(monthly_runs())
    rows = []
    for run, c in sorted(b.change_counts.items()):
        rows.append((run, c["inserted"], c["updated"], c["unchanged"],
                     c["inserted"] + c["updated"] + c["unchanged"]))
    return spark.createDataFrame(
        rows, "run_number int, inserted long, updated long, unchanged long, silver_rows long")


VIEW_TABLES = [("silver_booking", "silver"), ("silver_listing", "silver"),
               ("silver_hosts", "silver"), ("dim_bookings", "gold"), ("dim_listings", "gold"),
               ("dim_hosts", "gold"), ("fact", "gold"), ("obt", "gold")]


def register_views(build: WarehouseBuild) -> list[str]:
    """Expose the stored silver and gold tables to SQL under their names."""
    for name, layer in VIEW_TABLES:
        build.read(layer, name).createOrReplaceTempView(name)
    return [name for name, _ in VIEW_TABLES]


def sql_views_register(spark: SparkSession, staging_dir: str) -> DataFrame:
    """Register the eight silver and gold views of a full build; rows per view
    as a full scan of each view returns them."""
    b = _full(spark, staging_dir, "views", tuple(SUBJECTS), "gold")
    names = register_views(b)
    counts = [spark.sql(f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}")
              for n in names]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def history_tables(spark: SparkSession, staging_dir: str, runs=None) -> dict[str, DataFrame]:
    """The three history tables after the monthly schedule (the fact and wide
    tables, which no history reads, are not written)."""
    b = _build(spark, staging_dir, "histories", tuple(SUBJECTS), "history", star=False)
    b.run_schedule(runs or monthly_runs())
    return {s.history: read_history(b.store, f"gold.{s.history}") for s in SUBJECTS.values()}


