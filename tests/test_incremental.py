import datetime as dt
from pathlib import Path

from lodgeflow.operators.incremental import (
    OPEN_END, full_refresh, load_above_mark, scd2_step, write_batches)
from lodgeflow.sources.tables import TableStore

T = dt.datetime
SCHEMA = "k long, v string, created_at timestamp_ntz, loaded_at timestamp_ntz"


def _source(spark, until):
    rows = [
        (1, "a", T(2024, 1, 1), T(2024, 1, 1)),
        (2, "b", T(2024, 1, 5), T(2024, 1, 5)),
        (3, "late", T(2024, 1, 3), T(2024, 2, 10)),    # arrives after the mark passed it
        (4, "no time", None, T(2024, 2, 10)),          # NULL cursor after the first run
        (5, "c", T(2024, 2, 7), T(2024, 2, 8)),
        (5, "c", T(2024, 2, 7), T(2024, 2, 8)),        # exact repeat stays
        (6, "on mark", T(2024, 2, 7), T(2024, 3, 2)),  # equal to the mark: skipped
    ]
    df = spark.createDataFrame(rows, SCHEMA)
    return df.where(df.loaded_at <= until)


def test_high_water_mark_runs(spark, store_root):
    store = TableStore(spark, store_root)
    runs = [T(2024, 2, 1), T(2024, 3, 1), T(2024, 4, 1)]
    added = [load_above_mark(store, "bronze.t", _source(spark, t), i + 1)
             for i, t in enumerate(runs)]
    assert added == [2, 2, 0]
    rows = sorted((r.k, r.v) for r in store.read("bronze.t").collect())
    assert rows == [(1, "a"), (2, "b"), (5, "c"), (5, "c")]
    assert store.mark("bronze.t") == T(2024, 2, 7)


def test_rerun_and_restart_load_nothing_twice(spark, store_root):
    store = TableStore(spark, store_root)
    load_above_mark(store, "bronze.t", _source(spark, T(2024, 2, 1)), 1)
    load_above_mark(store, "bronze.t", _source(spark, T(2024, 3, 1)), 2)
    assert load_above_mark(store, "bronze.t", _source(spark, T(2024, 3, 1)), 2) == 0
    # A restarted job reopens the store from its commit records.
    reopened = TableStore(spark, store_root)
    assert load_above_mark(reopened, "bronze.t", _source(spark, T(2024, 3, 1)), 2) == 0
    assert reopened.read("bronze.t").count() == 4


def test_stopped_run_is_redone_cleanly(spark, store_root):
    store = TableStore(spark, store_root)
    load_above_mark(store, "bronze.t", _source(spark, T(2024, 2, 1)), 1)
    store.begin()
    load_above_mark(store, "bronze.t", _source(spark, T(2024, 3, 1)), 2)
    # The job stops before committing: the written batch is never seen.
    reopened = TableStore(spark, store_root)
    assert reopened.read("bronze.t").count() == 2
    load_above_mark(reopened, "bronze.t", _source(spark, T(2024, 3, 1)), 2)
    assert reopened.read("bronze.t").count() == 4


def test_full_refresh_takes_every_row_and_resets_mark(spark, store_root):
    store = TableStore(spark, store_root)
    load_above_mark(store, "bronze.t", _source(spark, T(2024, 2, 1)), 1)
    full_refresh(store, "bronze.t", _source(spark, T(2024, 4, 1)))
    assert store.read("bronze.t").count() == 7
    assert load_above_mark(store, "bronze.t", _source(spark, T(2024, 4, 1)), 5) == 0


DIM = "k long, v string, t timestamp_ntz"


def test_scd2_step_rules(spark):
    first = spark.createDataFrame([(1, "a", T(2024, 1, 1)), (2, "b", T(2024, 1, 1)),
                                   (3, "no time", None)], DIM)
    step1 = scd2_step(None, first, "k", "t")
    open1 = step1.where("state = 'open'").drop("state")
    assert sorted(r.k for r in open1.collect()) == [1, 2]
    second = spark.createDataFrame([(1, "a2", T(2024, 2, 1)),      # later: new version
                                    (2, "b-same-time", T(2024, 1, 1))], DIM)  # equal: nothing
    step2 = {(r.state, r.k): r for r in scd2_step(open1, second, "k", "t").collect()}
    assert step2[("open", 1)].v == "a2" and step2[("open", 1)].valid_to == OPEN_END
    assert step2[("closed", 1)].valid_to == T(2024, 2, 1)
    assert step2[("open", 2)].v == "b" and ("closed", 2) not in step2


def test_batches_of_several_runs_are_written_at_once_and_equal_separate_loads(spark, store_root):
    runs = {"run-1": T(2023, 12, 1), "run-2": T(2024, 2, 1), "run-3": T(2024, 3, 1), "run-4": T(2024, 4, 1)}
    staged = _source(spark, T(2024, 4, 1))
    apart, together = TableStore(spark, f"{store_root}/apart"), TableStore(spark, f"{store_root}/together")
    added = [load_above_mark(apart, "bronze.t", _source(spark, t), run) for run, t in runs.items()]
    stored = write_batches(together, "bronze.t", staged, runs)
    assert not together.exists("bronze.t")             # nothing is visible before the runs take their rows
    files = sorted(p for p in Path(store_root, "together").rglob("*.parquet"))
    for _ in range(2):                                 # a repeated run adds nothing
        got = [load_above_mark(together, "bronze.t", b.source, run, stored=b) for run, b in stored.items()]
        assert got in (added, [0] * 4)
    assert added == [0, 2, 2, 0]
    assert sorted(together.read("bronze.t").collect()) == sorted(apart.read("bronze.t").collect())
    assert [c.mark for c in together.commits("bronze.t")] == [c.mark for c in apart.commits("bronze.t")]
    # Loading wrote no row again.
    assert {f for f in Path(store_root, "together", "bronze").rglob("*.parquet")
            if spark.read.parquet(str(f)).count()} == set(files)


def test_a_stored_batch_is_not_taken_once_the_mark_has_moved(spark, store_root):
    store = TableStore(spark, store_root)
    runs = {"run-1": T(2024, 2, 1), "run-2": T(2024, 3, 1)}
    stored = write_batches(store, "bronze.t", _source(spark, T(2024, 4, 1)), runs)
    load_above_mark(store, "bronze.t", stored["run-1"].source, "run-1", stored=stored["run-1"])
    full_refresh(store, "bronze.t", _source(spark, T(2024, 4, 1)))
    assert load_above_mark(store, "bronze.t", stored["run-2"].source, "run-2", stored=stored["run-2"]) == 0
    assert store.read("bronze.t").count() == 7
