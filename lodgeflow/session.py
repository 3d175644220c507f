"""Session helpers: build a session with the settings the warehouse expects
and find the shared folder where jobs write their tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

# Settings every job relies on: UTC for timestamp_ntz/date arithmetic, AQE for
# runtime re-planning (broadcast conversion, partition coalescing, skew splits)
# with post-shuffle partitions sized by bytes rather than by core count.
DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128m",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.ansi.enabled": "true",
    "spark.ui.enabled": "false",
}


def create_session(master: str | None = None, app_name: str = "lodgeflow",
                   conf: dict[str, str] | None = None) -> SparkSession:
    """Build (or reuse) a session with the warehouse defaults plus ``conf``."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Jobs write their tables and streaming checkpoints under it, so that every
    executor sees them and a lost executor loses nothing.  The setting belongs
    to the cluster; this function only reads it.
    """
    root = (spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir())
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every "
            "executor can reach before running jobs that write tables")
    return root.rstrip("/")


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let each query inside remove its shuffle files when it ends.

    They otherwise stay until the driver happens to collect its garbage, which
    in a long row of writes can fill the executors' disks.
    """
    setting = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(setting)
    spark.conf.set(setting, "true")
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def new_job_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint root."""
    return f"{checkpoint_root(spark)}/lodgeflow/{job}-{uuid.uuid4().hex[:12]}"
