"""Merges by key write only the buckets they touch and equal a whole rewrite."""

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from lodgeflow.jobs import streams
from lodgeflow.operators.incremental import advance_history, merge_history, read_history
from lodgeflow.operators.upsert import upsert_latest
from lodgeflow.plans import silver
from lodgeflow.sources.staging import SCHEMAS
from lodgeflow.sources.tables import TableStore
from tests.helpers import multiset

SCHEMA = "id long, created_at timestamp_ntz, loaded_at timestamp_ntz, value string"


def _merge(store, rows, table="silver.t"):
    batch = store.spark.createDataFrame(rows, SCHEMA)
    return store.merge(table, batch.where("id is not null"), "id", lambda old, new: upsert_latest(old, new, "id"))


def _time(day):
    return None if day is None else dt.datetime(2024, 1, 1) + dt.timedelta(days=day)


def test_a_small_batch_writes_only_its_own_buckets(spark, store_root):
    store = TableStore(spark, store_root)
    _merge(store, [(i, _time(1), _time(1), "first") for i in range(2000)])
    before, after = _merge(store, [(7, _time(2), _time(2), "second"), (7, _time(0), _time(3), "late")])
    assert before.count() == after.count() < 2000 / 8
    last = store.commits("silver.t")[-1]
    assert (last.kind, last.row_count, len(json.loads(last.buckets)["rows"])) == ("merge", after.count(), 1)
    table = TableStore(spark, store_root).read("silver.t")   # as another job sees it
    assert table.columns == ["id", "created_at", "loaded_at", "value"]
    assert table.groupBy("value").count().orderBy("value").collect() == [("first", 1999), ("second", 1)]


def test_random_merges_equal_the_latest_row_of_each_key(spark, store_root, monkeypatch):
    monkeypatch.setattr(TableStore, "BUCKET_ROWS", 2)   # the table outgrows its buckets
    store, rng, want, buckets = TableStore(spark, store_root), random.Random(3), {}, set()
    for size in (0, 5, 300, 0, 40, 3):
        rows = [(rng.choice([None, *range(400)]), _time(rng.choice([None, 1, 2, 3])), _time(rng.randrange(3)),
                 rng.choice(["a", "b", ""])) for _ in range(size)]
        rows += rows[:2]   # repeated rows
        _merge(store, rows)
        for row in rows:
            order = lambda r: (r[1] is not None, r[1], r[2], r[3])
            if row[0] is not None and (row[0] not in want or order(row) > order(want[row[0]])):
                want[row[0]] = row
        assert multiset(store.read("silver.t").collect()) == multiset(want.values())
        assert store.row_count("silver.t") == len(want)
        buckets.add(store.bucket_count("silver.t"))
    assert len(buckets) > 1


def test_replacing_and_merging_take_turns(spark, store_root):
    store = TableStore(spark, store_root)
    store.replace("silver.t", spark.createDataFrame([(1, None, None, "x"), (2, None, None, "x")], SCHEMA))
    _merge(store, [(2, _time(1), None, "y")])
    position = store.position("silver.t")
    _merge(store, [(3, _time(1), None, "z")])
    assert store.read_since("silver.t", position) is None   # changed rows can't be told from kept ones
    assert {r.id: r.value for r in store.read("silver.t").collect()} == {1: "x", 2: "y", 3: "z"}
    store.replace("silver.t", spark.createDataFrame([(9, None, None, "w")], SCHEMA))
    assert [r.id for r in store.read("silver.t").collect()] == [9]


def test_history_merged_by_touched_keys_equals_whole_steps(spark, store_root):
    store = TableStore(spark, store_root)
    dim = lambda rows: spark.createDataFrame(rows, "k long, name string, at timestamp_ntz")
    steps = [[(i, "a", _time(1)) for i in range(50)] + [(99, "untimed", None)],
             [(3, "b", _time(2)), (4, "older", _time(0)), (60, "new", _time(2))],
             [(3, "c", _time(5)), (99, "timed", _time(5))]]
    current = {}
    for n, rows in enumerate(steps):
        merge_history(store, "gold.merged", dim(rows), "k", "at", f"m{n}")
        current |= {r[0]: r for r in rows}
        advance_history(store, "gold.whole", dim(list(current.values())), "k", "at", f"w{n}")
    whole, merged = (read_history(store, f"gold.{name}") for name in ("whole", "merged"))
    assert multiset(merged.select(*whole.columns).collect()) == multiset(whole.collect())
    assert merged.where("k = 3").count() == 3


@pytest.fixture()
def hourly(spark, tmp_path):
    """Bookings made at given minutes, one file per arrival (made up for the test)."""
    def land(number, minutes):
        rows = spark.createDataFrame([(m,) for m in minutes], "m long")
        made = F.lit(dt.datetime(2024, 1, 1)).cast("timestamp_ntz") + F.make_dt_interval(mins=F.col("m").cast("int"))
        rows.select(*[(made if f.name == "created_at" else F.lit(None)).cast(f.dataType).alias(f.name)
                      for f in SCHEMAS["bookings"].fields]).coalesce(1).write.parquet(f"{tmp_path}/feed/{number}.parquet")
    return land


def test_parts_of_one_staging_table_do_not_make_each_other_late(spark, tmp_path):
    for hour in (20, 3, 11):   # one file each, the latest hour first
        rows = spark.createDataFrame([(dt.datetime(2024, 1, 1, hour),)], "created_at timestamp_ntz").coalesce(1)
        rows.write.mode("append").parquet(f"{tmp_path}/bookings.parquet")
    windows = streams.streaming_late_booking_windows(spark, str(tmp_path))
    assert {r.window_start.hour: r.bookings for r in windows.collect()} == {3: 1, 11: 1, 20: 1}


def test_history_steps_and_merges_take_turns(spark, store_root):
    T, schema = dt.datetime, "k long, v string, at timestamp_ntz"
    store = TableStore(spark, store_root)
    days = [[(1, "a", T(2024, 1, 1)), (2, "a", T(2024, 1, 1)), (3, "no time", None)],
            [(1, "b", T(2024, 1, 2)), (4, "a", T(2024, 1, 2))],
            [(1, "c", T(2024, 1, 3)), (2, "late", T(2023, 1, 1))],
            [(1, "d", T(2024, 1, 4)), (3, "a", T(2024, 1, 4))],
            [(1, "e", T(2024, 1, 5)), (4, "same time", T(2024, 1, 2))],
            [(2, "b", T(2024, 1, 6))]]
    for n, rows in enumerate(days):
        step = merge_history if n in (2, 3, 5) else advance_history
        step(store, "gold.h", spark.createDataFrame(rows, schema), "k", "at", f"r{n}")
    got = sorted((r.k, r.v, r.valid_from.day, r.valid_to.day if r.valid_to.year < 9999 else None)
                 for r in read_history(store, "gold.h").collect())
    assert got == [(1, "a", 1, 2), (1, "b", 2, 3), (1, "c", 3, 4), (1, "d", 4, 5), (1, "e", 5, None),
                   (2, "a", 1, 6), (2, "b", 6, None), (3, "a", 4, None), (4, "a", 2, None)]
    assert store.row_count("gold.h_open") + store.row_count("gold.h_closed") == len(got)


def test_silver_rows_without_new_versions_are_not_rearranged(spark, store_root):
    T, schema = dt.datetime, spark.createDataFrame([], SCHEMAS["hosts"]).schema
    row = lambda i, name, day: (i, name, None, None, None, T(2024, 1, day), T(2024, 1, day), None, None)
    store = TableStore(spark, store_root)
    write = lambda table, *rows: store.replace(table, spark.createDataFrame(list(rows), schema).coalesce(1))
    stored = write("silver.old", *[row(i, "old", 5) for i in (5, 3, 4, 1, 2)])
    new = write("bronze.new", row(3, "new", 6), row(4, "late", 1), row(6, "new", 6))
    merged = silver.merge_versions(stored, new, "hosts").collect()
    assert [r.host_id for r in merged][:3] == [5, 1, 2]
    assert {r.host_id: r.host_name for r in merged} == {1: "old", 2: "old", 3: "new", 4: "old", 5: "old", 6: "new"}
