"""Audits of the staging feeds and of silver: duplicates and conflicts before
merging, rows the high-water-mark loads skip, and bookings whose listing or
host is missing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.operators.incremental import EMPTY_MARK
from lodgeflow.plans.gold import WAREHOUSE_CTES


def duplicate_profile(df: DataFrame, table: str, key: str) -> DataFrame:
    """Re-sent, repeated and conflicting rows of one staging feed.

    ``exact_repeat_rows`` is rows minus distinct rows (every column, NULLs
    equal); ``conflicting_keys`` counts keys with two different rows sharing
    one non-NULL ``created_at``.  Rows are told apart by 128 bits of hashes,
    so no free text is shuffled.
    """
    values = [F.col(c) for c in df.columns]
    values += [v.isNull() for v in values]   # hashes skip NULLs
    df = df.select(key, "created_at", F.xxhash64(*values).alias("hash_1"),
                   F.xxhash64(F.lit(1), *values).alias("hash_2"))
    distinct_rows = df.agg(F.countDistinct("hash_1", "hash_2").alias("distinct_rows"))
    per_key = (df.where(F.col(key).isNotNull()).groupBy(key)
                 .agg(F.count(F.lit(1)).alias("n")))
    conflicts = (df.where(F.col(key).isNotNull() & F.col("created_at").isNotNull())
                   .groupBy(key, "created_at")
                   .agg(F.countDistinct("hash_1", "hash_2").alias("variants"))
                   .where(F.col("variants") > 1)
                   .agg(F.countDistinct(key).alias("conflicting_keys")))
    # Each measure is a one-value aggregate attached as a scalar subquery.
    return df.agg(
        F.lit(table).alias("table_name"),
        F.count(F.lit(1)).alias("total_rows"),
        F.count(F.when(F.col(key).isNull(), 1)).alias("null_key_rows"),
    ).select(
        "table_name", "total_rows", "null_key_rows",
        per_key.agg(F.count(F.lit(1))).scalar().alias("distinct_keys"),
        per_key.agg(F.count(F.when(F.col("n") > 1, 1))).scalar().alias("multi_version_keys"),
        (F.col("total_rows") - distinct_rows.scalar()).alias("exact_repeat_rows"),
        conflicts.scalar().alias("conflicting_keys"))


def staging_duplicate_report(feeds: dict[str, tuple[DataFrame, str]]) -> DataFrame:
    """``duplicate_profile`` of each feed ``name -> (df, key)``, one row each."""
    parts = [duplicate_profile(df, name, key) for name, (df, key) in feeds.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _dup_sql(table: str, key: str) -> str:
    return f"""SELECT '{table}' AS table_name, count(*) AS total_rows,
       count(*) FILTER (WHERE {key} IS NULL) AS null_key_rows,
       count(DISTINCT {key}) AS distinct_keys,
       (SELECT count(*) FROM (SELECT {key} FROM {table} WHERE {key} IS NOT NULL
                              GROUP BY 1 HAVING count(*) > 1)) AS multi_version_keys,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {table})) AS exact_repeat_rows,
       (SELECT count(DISTINCT {key}) FROM (SELECT {key}, created_at FROM (SELECT DISTINCT * FROM {table})
          WHERE {key} IS NOT NULL AND created_at IS NOT NULL
          GROUP BY 1, 2 HAVING count(*) > 1)) AS conflicting_keys
FROM {table}"""


STAGING_DUPLICATE_REPORT_SQL = "\nUNION ALL\n".join(
    _dup_sql(t, k) for t, k in (("bookings", "booking_id"), ("listings", "listing_id"),
                                ("hosts", "host_id")))


def run_number(loaded_at: Column, runs: list[dt.datetime]) -> Column:
    """Number of the first run at or after ``loaded_at`` (NULL if there is none)."""
    number = F.lit(None).cast("int")
    for i in range(len(runs), 0, -1):
        number = F.when(loaded_at <= F.lit(runs[i - 1].isoformat(" ")).cast("timestamp_ntz"), i).otherwise(number)
    return number


def load_outcomes(df: DataFrame, runs: list[dt.datetime], cursor: str = "created_at") -> DataFrame:
    """What the high-water-mark schedule does with each staged row, in one
    pass: ``outcome`` is 'loaded', 'skipped_late', 'skipped_null_time' or
    'unseen'.

    A row is seen by the first run whose time is at or after its
    ``loaded_at``.  The mark before run r is the largest cursor of all rows
    seen by earlier runs (every such row is loaded or lies at or below that
    mark), so it is a running maximum over the per-run maxima: a window over
    as many rows as there are runs.
    """
    seen = df.withColumn("run", run_number(F.col("loaded_at"), runs))
    per_run = (seen.where(F.col("run").isNotNull()).groupBy("run")
                   .agg(F.max(cursor).alias("run_max")))
    numbers = df.sparkSession.range(1, len(runs) + 1).select(F.col("id").cast("int").alias("run"))
    marks = (numbers.join(per_run, "run", "left")
                 .withColumn("mark_before", F.max("run_max").over(
                     Window.orderBy("run").rowsBetween(Window.unboundedPreceding, -1)))
                 .select("run", "mark_before"))
    c = F.col(cursor)
    mark = F.coalesce(F.col("mark_before"), F.lit(EMPTY_MARK).cast("timestamp_ntz"))
    outcome = (F.when(F.col("run").isNull(), "unseen")
                .when(F.col("run") == 1, "loaded")
                .when(c.isNull(), "skipped_null_time")
                .when(c > mark, "loaded")
                .otherwise("skipped_late"))
    return seen.join(F.broadcast(marks), "run", "left").withColumn("outcome", outcome)


def late_arrival_report(feeds: dict[str, DataFrame], runs: list[dt.datetime]) -> DataFrame:
    """Per staging feed: rows staged, loaded, skipped as late, skipped for a
    NULL record time and not yet seen by any run."""
    parts = []
    for name, df in feeds.items():
        o = load_outcomes(df.select("loaded_at", "created_at"), runs)
        parts.append(o.agg(
            F.lit(name).alias("table_name"),
            F.count(F.lit(1)).alias("staged_rows"),
            F.count(F.when(F.col("outcome") == "loaded", 1)).alias("loaded_rows"),
            F.count(F.when(F.col("outcome") == "skipped_late", 1)).alias("skipped_late"),
            F.count(F.when(F.col("outcome") == "skipped_null_time", 1)).alias("skipped_null_time"),
            F.count(F.when(F.col("outcome") == "unseen", 1)).alias("unseen")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def orphan_bookings_report(silver_booking: DataFrame, silver_listing: DataFrame,
                           silver_hosts: DataFrame) -> DataFrame:
    """Silver bookings per completeness category: NULL listing, unknown
    listing, NULL host, unknown host, or complete.

    Bookings are first counted per listing (map-side), so only one row per
    listing meets the listing and host tables."""
    per_listing = silver_booking.groupBy("listing_id").agg(F.count(F.lit(1)).alias("n"))
    l = silver_listing.select("listing_id", F.col("host_id").alias("l_host"),
                              F.lit(True).alias("l_found"))
    h = silver_hosts.select(F.col("host_id").alias("h_host"), F.lit(True).alias("h_found"))
    j = (per_listing.join(l, "listing_id", "left")
                    .join(h, F.col("l_host") == F.col("h_host"), "left"))
    category = (F.when(F.col("listing_id").isNull(), "null_listing_id")
                 .when(F.col("l_found").isNull(), "unknown_listing")
                 .when(F.col("l_host").isNull(), "null_host_id")
                 .when(F.col("h_found").isNull(), "unknown_host")
                 .otherwise("complete"))
    return j.groupBy(category.alias("category")).agg(F.sum("n").alias("bookings"))


ORPHAN_BOOKINGS_REPORT_SQL = f"""{WAREHOUSE_CTES}
SELECT CASE WHEN b.listing_id IS NULL THEN 'null_listing_id'
            WHEN l.listing_id IS NULL THEN 'unknown_listing'
            WHEN l.host_id IS NULL THEN 'null_host_id'
            WHEN h.host_id IS NULL THEN 'unknown_host' ELSE 'complete' END AS category,
       count(*) AS bookings
FROM silver_booking b LEFT JOIN silver_listing l ON b.listing_id = l.listing_id
LEFT JOIN silver_hosts h ON l.host_id = h.host_id GROUP BY 1"""


def _late_sql(table: str) -> str:
    from lodgeflow.plans.build import load_outcome_sql
    return (load_outcome_sql(table) + f"""
SELECT '{table}' AS table_name, count(*) AS staged_rows,
       count(*) FILTER (WHERE outcome_ = 'loaded') AS loaded_rows,
       count(*) FILTER (WHERE outcome_ = 'skipped_late') AS skipped_late,
       count(*) FILTER (WHERE outcome_ = 'skipped_null_time') AS skipped_null_time,
       count(*) FILTER (WHERE outcome_ = 'unseen') AS unseen
FROM outcome""")


LATE_ARRIVAL_REPORT_SQL = "\nUNION ALL\n".join(f"({_late_sql(t)})"
                                               for t in ("bookings", "listings", "hosts"))
