"""The scheduled build against brute-force replays of its rules, on a short
schedule over the small staging folder."""

import datetime as dt

import pandas as pd
import pytest

from lodgeflow.jobs import models
from lodgeflow.plans import audits
from lodgeflow.plans.build import WarehouseBuild, monthly_runs
from lodgeflow.plans.warehouse import WarehouseFrames
from lodgeflow.sources.tables import TableStore

RUNS = monthly_runs(dt.datetime(2022, 4, 1), dt.datetime(2025, 4, 1))[::6]


def _replay_loads(df: pd.DataFrame, runs) -> pd.DataFrame:
    """Plain-Python replay of the high-water-mark rule."""
    loaded = []
    mark = None
    seen = pd.Series(False, index=df.index)
    for i, t in enumerate(runs):
        visible = (df.loaded_at <= t)
        if i == 0:
            batch = df[visible]
        else:
            bound = mark if mark is not None else pd.Timestamp(1900, 1, 1)
            batch = df[visible & df.created_at.notna() & (df.created_at > bound)]
        batch = batch[~seen[batch.index]]
        seen[batch.index] = True
        loaded.append(batch)
        all_loaded = pd.concat(loaded)
        m = all_loaded.created_at.max()
        mark = None if pd.isna(m) else m
    return pd.concat(loaded)


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def test_bronze_loads_match_replay_and_late_report(spark, small):
    bronze = models._bronze(spark, small, "hosts", RUNS)
    staged = spark.read.parquet(f"{small}/hosts.parquet").toPandas()
    expected = _replay_loads(staged, RUNS)
    got = bronze.toPandas()
    key = ["host_id", "created_at", "loaded_at"]
    assert sorted(map(tuple, got[key].astype(str).values)) == sorted(
        map(tuple, expected[key].astype(str).values))
    report = audits.late_arrival_report({"hosts": spark.read.parquet(f"{small}/hosts.parquet")}, RUNS).first()
    assert report.loaded_rows == len(got)
    assert (report.loaded_rows + report.skipped_late + report.skipped_null_time
            + report.unseen) == report.staged_rows


def _replay_history(snapshots, key, version_col):
    """Brute-force type 2 history over a list of dimension snapshots."""
    open_rows, closed = {}, []
    for snap in snapshots:
        for row in snap.to_dict("records"):
            k, v = row[key], row[version_col]
            if pd.isna(v):
                continue
            cur = open_rows.get(k)
            if cur is None:
                open_rows[k] = {**row, "valid_from": v}
            elif v > cur[version_col]:
                closed.append({**cur, "valid_to": v})
                open_rows[k] = {**row, "valid_from": v}
    return closed, open_rows


def test_scheduled_history_matches_replay(spark, small, tmp_path):
    build = WarehouseBuild(spark, small, str(tmp_path / "wh"), subjects=("listings",),
                           as_of=dt.date(2025, 1, 1))
    snapshots = []
    for i, t in enumerate(RUNS, start=1):
        build.run(i, t)
        snapshots.append(build.read("gold", "dim_listings").toPandas())
    closed, open_rows = _replay_history(snapshots, "listing_id", "listing_created_at")
    hist = [r.asDict() for r in build.read("gold", "dim_listings_snapshot").collect()]
    open_end = dt.datetime(9999, 12, 31)
    assert len(hist) == len(closed) + len(open_rows)
    got_open = [r for r in hist if r["valid_to"] == open_end]
    assert {r["listing_id"] for r in got_open} == set(open_rows)
    for r in got_open:
        want = open_rows[r["listing_id"]]
        assert pd.Timestamp(r["valid_from"]) == want["valid_from"]
        assert r["price_per_night"] == want["price_per_night"] or (
            r["price_per_night"] is None and pd.isna(want["price_per_night"]))
    got_closed = sorted((r["listing_id"], pd.Timestamp(r["valid_from"]), pd.Timestamp(r["valid_to"]))
                        for r in hist if r["valid_to"] != open_end)
    assert got_closed == sorted((c["listing_id"], c["valid_from"], c["valid_to"]) for c in closed)


def test_scheduled_runs_write_each_version_of_a_history_once(spark, small, tmp_path):
    build = WarehouseBuild(spark, small, str(tmp_path / "wh"), subjects=("listings",), as_of=dt.date(2025, 1, 1))
    build.run_schedule(RUNS)
    written = [c.row_count for part in ("open", "closed") for c in build.store.commits(f"gold.dim_listings_snapshot_{part}")]
    history = build.read("gold", "dim_listings_snapshot")
    assert len(written) > 2 and sum(written) == history.count() == history.select("scd_id").distinct().count()


def test_restarted_schedule_equals_uninterrupted(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    first = WarehouseBuild(spark, small, root, as_of=dt.date(2025, 1, 1))
    first.run_schedule(RUNS, stop_after=2)
    # A run that stops partway: its bronze batches are written, never committed.
    first.store.begin()
    for subject in first.subjects:
        bronze_source = first.source(subject.feed, RUNS[2])
        first.store.append(f"bronze.{subject.bronze}", bronze_source, version=3, mark=None)
    resumed = WarehouseBuild(spark, small, root, as_of=dt.date(2025, 1, 1))
    resumed.run_schedule(RUNS)
    straight = WarehouseBuild(spark, small, str(tmp_path / "other"), as_of=dt.date(2025, 1, 1))
    straight.run_schedule(RUNS)
    assert resumed.row_counts() == straight.row_counts()
    assert resumed.row_counts_by_run() == straight.row_counts_by_run()
    again = WarehouseBuild(spark, small, root, as_of=dt.date(2025, 1, 1))
    again.run_schedule(RUNS)
    assert again.row_counts() == straight.row_counts()


def test_full_build_counts_match_models(spark, small):
    counts = {r.table_name: r.row_count for r in models.warehouse_full_build(spark, small).collect()}
    w = WarehouseFrames(spark, small)
    assert counts["bronze_bookings"] == spark.read.parquet(f"{small}/bookings.parquet").count()
    assert counts["silver_booking"] == w.silver_booking.count()
    assert counts["obt"] == counts["fact"] == counts["dim_bookings"] == counts["silver_booking"]
    assert counts["dim_hosts_snapshot"] == w.silver_hosts.where("created_at IS NOT NULL").count()
    views = {r.view_name: r.row_count for r in models.sql_views_register(spark, small).collect()}
    assert views["obt"] == counts["obt"] and views["silver_listing"] == counts["silver_listing"]


def test_upsert_change_counts_add_up(spark, small):
    b = WarehouseBuild(spark, small, f"{spark.conf.get('spark.checkpoint.dir')}/chg",
                       subjects=("bookings",), through="silver", track_changes=True)
    b.run_schedule(RUNS)
    rows = sorted(b.change_counts.items())
    silver_rows = 0
    for _, c in rows:
        assert c["updated"] + c["unchanged"] == silver_rows
        silver_rows += c["inserted"]
    assert silver_rows == b.read("silver", "silver_booking").count()


def test_tracked_runs_write_only_the_bookings_that_they_merge(spark, small, tmp_path):
    build = WarehouseBuild(spark, small, str(tmp_path / "wh"), subjects=("bookings",), through="silver",
                           track_changes=True)
    build.run_schedule(RUNS)
    written = {c.run_id: c.row_count for c in build.store.commits("silver.silver_booking")}
    loaded = {c.run_id: c.row_count for c in build.store.commits("bronze.bronze_bookings")}
    assert len(written) > 2 and all(rows <= loaded[run] for run, rows in written.items())
    plain = WarehouseBuild(spark, small, str(tmp_path / "plain"), subjects=("bookings",), through="silver")
    plain.run_schedule(RUNS)
    assert build.row_counts_by_run() == plain.row_counts_by_run()
    got, want = build.read("silver", "silver_booking"), plain.read("silver", "silver_booking")
    assert got.exceptAll(want).isEmpty() and want.exceptAll(got).isEmpty()


def test_rebuild_over_unchanged_staging_is_a_no_op(spark, small, tmp_path):
    root = str(tmp_path / "wh")
    build = WarehouseBuild(spark, small, root, as_of=dt.date(2025, 1, 1))
    build.run(1)
    first = {t: len(build.store.commits(f"{layer}.{t}")) for layer, t, _ in build.row_counts()
             if not t.endswith("_snapshot")}
    counts = build.row_counts()
    build.run(2)
    assert build.row_counts() == counts
    # Only the empty bronze batches were added; no silver or gold version.
    after = {t: len(build.store.commits(f"{layer}.{t}")) for layer, t, _ in build.row_counts()
             if not t.endswith("_snapshot")}
    assert all(after[t] == first[t] for t in after if not t.startswith("bronze"))


def test_quality_gate_stops_a_run_before_commit(spark, small, tmp_path):
    from lodgeflow.operators.quality import DataQualityError
    build = WarehouseBuild(spark, small, str(tmp_path / "wh"), as_of=dt.date(2025, 1, 1),
                           quality_gate=True)
    with pytest.raises(DataQualityError):
        build.run(1)   # the staged feeds repeat keys, so uniqueness checks fail
    assert build.row_counts() == []
    reopened = WarehouseBuild(spark, small, str(tmp_path / "wh"))
    assert reopened.row_counts() == [] and not reopened.store.run_ids()


def test_analyses_from_the_stored_build_equal_the_lazy_ones(spark, small, tmp_path):
    from lodgeflow.jobs import pipeline
    from lodgeflow.plans.warehouse import WarehouseFrames
    from tests.helpers import multiset

    build = pipeline.build_warehouse(spark, small, str(tmp_path / "wh"))
    names = ["monthly_booking_trends", "host_occupancy", "price_band_frequency",
             "size_outcome_matrix", "revenue_by_status"]
    written = pipeline.write_analyses(build, names)
    lazy = WarehouseFrames(spark, small)
    for name in names:
        want = pipeline.ANALYSES[name](lazy)
        assert multiset(written[name].collect()) == multiset(want.collect())
    report = pipeline.check_warehouse(build, fail=False)
    assert report.count() == 63


def test_silver_follows_bronze_after_growth_and_refresh(spark, small, tmp_path):
    """A second build loads new rows, and silver equals a rebuild from bronze even after a refresh."""
    from lodgeflow.jobs.pipeline import build_warehouse
    from lodgeflow.operators.incremental import full_refresh
    from lodgeflow.plans import silver
    from pyspark.sql import functions as F
    staging, root = str(tmp_path / "staging"), str(tmp_path / "root")
    feeds = {f: spark.read.parquet(f"{small}/{f}.parquet") for f in ("bookings", "listings", "hosts")}
    for name, df in feeds.items():
        df.where("created_at < '2023-06-01'").write.parquet(f"{staging}/{name}.parquet")
    first = build_warehouse(spark, staging, root)
    before = first.store.row_count("bronze.bronze_bookings")
    for name, df in feeds.items():
        df.where("created_at >= '2023-06-01'").withColumn("added_later", F.lit(1)).write.mode("append").parquet(f"{staging}/{name}.parquet")
    spark.catalog.clearCache()
    second = build_warehouse(spark, staging, root)
    assert second.store.row_count("bronze.bronze_bookings") > before
    full_refresh(second.store, "bronze.bronze_bookings", feeds["bookings"])
    third = build_warehouse(spark, staging, root)
    want = silver.public_silver(silver.merge_versions(None, third.store.read("bronze.bronze_bookings"), "bookings"), "bookings")
    got = third.read("silver", "silver_booking")
    assert want.exceptAll(got).isEmpty() and got.exceptAll(want).isEmpty()


def test_a_schedule_keeps_only_the_versions_in_use_and_reads_staging_once(spark, small, tmp_path, monkeypatch):
    reads = []
    monkeypatch.setattr(WarehouseBuild, "source", lambda *args: reads.append(args))
    found = tmp_path / "wh" / "gold" / "dim_hosts" / "found"   # not written by this build
    found.mkdir(parents=True)
    build = WarehouseBuild(spark, small, str(tmp_path / "wh"), subjects=("hosts",), as_of=dt.date(2025, 1, 1))
    build.run_schedule(RUNS)
    folders = lambda table: [p.name for p in (tmp_path / "wh" / table).glob("g0000/v*")]
    assert len(build.store.commits("gold.dim_hosts")) > 1
    assert len(folders("silver/silver_hosts")) == len(folders("gold/dim_hosts")) == 1
    assert len(folders("bronze/bronze_hosts")) == len(RUNS)
    assert found.exists() and not reads
    assert not list((tmp_path / "wh" / "_arrivals").glob("*/hosts/_run=*"))
    reopened = WarehouseBuild(spark, small, str(tmp_path / "wh"))
    assert reopened.read("gold", "dim_hosts_snapshot").count() == sum(n for _, t, n in build.row_counts() if t == "dim_hosts_snapshot")
    reopened.store.drop_superseded()
    assert reopened.read("gold", "dim_hosts").count() == reopened.store.row_count("gold.dim_hosts")


def test_a_full_refresh_leaves_no_replaced_versions(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "new_job_dir", lambda *_: str(tmp_path / "wh"))
    assert models.warehouse_full_refresh(spark, small, RUNS[:2]).count() == 14
    for table in ("bronze/bronze_bookings", "silver/silver_booking", "gold/fact", "gold/obt"):
        assert len(list((tmp_path / "wh" / table).glob("g*/v*"))) == 1


def test_builds_and_streams_in_turn_leave_no_replaced_versions(spark, small, tmp_path, monkeypatch):
    monkeypatch.setattr(models, "new_job_dir", lambda *_: str(tmp_path / "wh"))
    rows = models.warehouse_mixed_runs(spark, small, RUNS[:3]).count()
    assert rows == TableStore(spark, str(tmp_path / "wh")).row_count("gold.obt") > 0
    for table in ("silver/silver_booking", "gold/dim_bookings", "gold/fact", "gold/obt"):
        assert len(list((tmp_path / "wh" / table).glob("g*/v*"))) == 1
