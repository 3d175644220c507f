"""Streaming jobs over the staging feeds.

Each reads a staging feed's files as a stream (with ``feed_dir`` a folder
that receives new files as they land, the same job keeps up with arrivals),
processes every available micro-batch and returns the resulting table.
Checkpoints and tables live in a fresh folder under the session's shared
checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lodgeflow.plans.warehouse import WarehouseFrames
from lodgeflow.session import new_job_dir
from lodgeflow.sources.tables import TableStore
from lodgeflow.streaming import pipelines


def _stream(spark: SparkSession, staging_dir: str, feed_dir: str | None, feed: str,
            max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed as a stream: from ``feed_dir`` (every Parquet dataset landing
    there as a sub-folder) when given, else the feed's file in the staging
    folder."""
    if feed_dir:
        return pipelines.feed_stream(spark, f"{feed_dir}/*", feed, "*.parquet",
                                     max_files_per_trigger)
    return pipelines.feed_stream(spark, staging_dir, feed, None, max_files_per_trigger)


def _setup(spark: SparkSession, job: str) -> tuple[TableStore, str]:
    root = new_job_dir(spark, job)
    return TableStore(spark, root, new=True), f"{root}/_checkpoints/{job}"


def bookings_stream_ingest(spark: SparkSession, staging_dir: str,
                           feed_dir: str | None = None) -> DataFrame:
    """Ingest staging bookings continuously into bronze, exactly once."""
    store, ckpt = _setup(spark, "stream-ingest")
    stream = _stream(spark, staging_dir, feed_dir, "bookings")
    return pipelines.ingest_to_bronze(stream, store, ckpt)


def streaming_silver_bookings_merge(spark: SparkSession, staging_dir: str,
                                    feed_dir: str | None = None) -> DataFrame:
    """Keep silver bookings current from the booking stream."""
    store, ckpt = _setup(spark, "stream-silver")
    stream = _stream(spark, staging_dir, feed_dir, "bookings")
    return pipelines.merge_into_silver(stream, store, ckpt)


def streaming_monthly_trends(spark: SparkSession, staging_dir: str,
                             feed_dir: str | None = None) -> DataFrame:
    """Maintain monthly booking trends as booking versions stream in; listings
    and hosts are the silver tables of a full build."""
    store, ckpt = _setup(spark, "stream-trends")
    w = WarehouseFrames(spark, staging_dir)
    listing = store.replace("silver.silver_listing", w.silver_listing)
    hosts = store.replace("silver.silver_hosts", w.silver_hosts)
    stream = _stream(spark, staging_dir, feed_dir, "bookings")
    return pipelines.maintain_monthly_trends(stream, store, ckpt, listing, hosts)


def streaming_hosts_history(spark: SparkSession, staging_dir: str,
                            feed_dir: str | None = None) -> DataFrame:
    """Advance type 2 host history from the host stream, a step per batch."""
    store, ckpt = _setup(spark, "stream-hosts")
    stream = _stream(spark, staging_dir, feed_dir, "hosts")
    return pipelines.advance_host_history(stream, store, ckpt)


def streaming_late_booking_windows(spark: SparkSession, staging_dir: str,
                                   feed_dir: str | None = None) -> DataFrame:
    """Hourly booking counts by record time, with a watermark dropping rows
    that arrive after their window closed.

    Files in ``feed_dir`` count as arriving one after the other.  Those of the
    staging folder are parts of one table in no order of time, so they are
    counted together and none makes the rows of another late.
    """
    store, ckpt = _setup(spark, "stream-windows")
    stream = _stream(spark, staging_dir, feed_dir, "bookings", max_files_per_trigger=1 if feed_dir else None)
    return pipelines.late_booking_windows(stream, store, ckpt)
