"""Reading corpus tables and storing intermediate ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.session import new_job_dir


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The Parquet table ``name`` of a corpus folder."""
    return spark.read.parquet(f"{folder}/{name}.parquet")


def stored(df: DataFrame, name: str, partition_by: str | None = None) -> DataFrame:
    """Write ``df`` under the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs at most a re-read.  It also
    gives the optimizer the real size of the table, so a later join broadcasts
    it only when that size is under the session's threshold.
    """
    path = new_job_dir(df.sparkSession, name)
    writer = df.write.option("compression", "zstd")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    writer.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, column: str) -> DataFrame:
    """``df`` with a number in ``column`` that no two rows share, stored so that each row keeps its own."""
    return stored(df.withColumn(column, F.monotonically_increasing_id()), "numbered")


def join_large_keys(rows: DataFrame, lookup: DataFrame, key: str, size: str) -> DataFrame:
    """``rows`` left-joined to ``lookup``, whose column ``size`` says how many rows have each ``key``.

    Keys with more than a thousandth of all rows are joined where the rows
    are; there are fewer than a thousand of them.  Only the others are
    shuffled, so no task gets a large key.  ``rows`` and ``lookup`` are read
    repeatedly and should be stored or cheap.
    """
    most = rows.count() // 1000
    large = F.broadcast(lookup.where(F.col(size) > most))
    small = rows.where(F.col(key).isNotNull()).join(large.select(key), key, "left_anti")
    return (rows.join(large, key)
            .unionByName(small.join(lookup.where(F.col(size) <= most), key, "left"))
            .unionByName(rows.where(F.col(key).isNull()), allowMissingColumns=True))


def bound_batches(spark: SparkSession, megabytes: int = 4) -> None:
    """Limit the Arrow batches that Python functions get by their bytes.

    The usual limit counts rows only, and thousands of very long texts in one
    batch would not fit a worker's memory.
    """
    spark.conf.set("spark.sql.execution.arrow.maxBytesPerBatch", str(megabytes << 20))
