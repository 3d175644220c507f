"""High-water-mark loads and type 2 history, over a ``TableStore``.

``load_above_mark`` appends the source rows whose cursor is strictly above
the largest cursor already loaded (the first run copies everything), and
``write_batches`` writes the rows of several such loads in one pass;
``full_refresh`` replaces a table with every source row.  ``scd2_step``
advances a type 2 history by one snapshot of a dimension.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lodgeflow.sources.tables import EMPTY_MARK, TableStore

# valid_to of the open (current) version of a history row.
OPEN_END = dt.datetime(9999, 12, 31)


def _above(mark: dt.datetime, cursor: str) -> Column:
    return F.col(cursor) > F.lit(mark).cast("timestamp_ntz")


def rows_above_mark(source: DataFrame, mark: dt.datetime | None, cursor: str = "created_at"
                    ) -> DataFrame:
    """Source rows with ``cursor > mark``; the literal bound reaches the
    Parquet scan as a pushed filter.  NULL cursors never pass."""
    bound = mark if mark is not None else EMPTY_MARK
    return source.where(_above(bound, cursor))


def next_batch(store: TableStore, table: str, source: DataFrame, cursor: str = "created_at"
               ) -> DataFrame:
    """The rows the next high-water-mark load of ``table`` appends: every
    source row at the first load, later the rows above the stored mark."""
    mark = store.mark(table)
    return source if mark is None else rows_above_mark(source, mark, cursor)


@dataclass(frozen=True)
class StoredBatch:
    """The rows that a run will load, written but not yet part of the table."""
    source: DataFrame               # the source as the run sees it
    after: dt.datetime | None       # the table's mark before the run
    mark: dt.datetime               # and after it
    rows: int
    path: str


def write_batches(store: TableStore, table: str, source: DataFrame, times: dict[str, dt.datetime],
                  cursor: str = "created_at") -> dict[str, StoredBatch]:
    """Write what the next high-water-mark loads of ``table`` append, for ``load_above_mark`` to take.

    ``times`` holds the load time of each run by its id, ascending; a run sees
    the rows loaded by then.  Those that an earlier run has seen are loaded or
    at or below the mark, so only the first run to see a row can load it, and
    the newest cursor value among the rows new to each run gives all marks.
    Each row is thus written once, and ``source`` isn't read anew in every run.
    """
    def loaded_by(t: dt.datetime) -> Column:
        return F.col("loaded_at") <= F.lit(t).cast("timestamp_ntz")

    def of_first_run(values: list[Column]) -> Column:
        return reduce(lambda case, run: case.when(loaded_by(run[0]), run[1]), zip(times.values(), values), F)

    numbers = [F.lit(n) for n in range(len(times))]
    newest = dict(source.groupBy(of_first_run(numbers)).agg(F.max(cursor)).collect())
    marks = [store.mark(table)]
    for n in range(len(times)):
        marks.append(max((m for m in (marks[-1], newest.get(n)) if m is not None), default=EMPTY_MARK))
    number = of_first_run([n if mark is None else F.when(_above(mark, cursor), n) for n, mark in zip(numbers, marks)])
    rows = dict(source.groupBy(number).count().collect())
    path = store.write_batches(table, source, number)
    return {run_id: StoredBatch(source.where(loaded_by(t)), marks[n], marks[n + 1], rows.get(n, 0), path(n))
            for n, (run_id, t) in enumerate(times.items())}


def load_above_mark(store: TableStore, table: str, source: DataFrame, run_id: str | int,
                    cursor: str = "created_at", stored: StoredBatch | None = None) -> int:
    """Append one run's new rows of ``source`` to ``table``; returns rows added.

    The first run copies every row (NULL cursors too); later runs append rows
    above the stored mark, which streamed rows raise as well.  Rows are not
    deduplicated.  A run is known by its id, whatever else has written to the
    table since: one whose batch is already committed adds nothing, so
    rerunning or restarting a run never loads twice.

    ``stored`` may hold the run's rows as ``write_batches`` has written them.
    They are taken as they are, unless the mark has moved in the meantime.
    """
    if store.has_run(table, str(run_id)):
        return 0
    mark, before = store.mark(table), store.row_count(table)
    if stored is not None and stored.after == mark and stored.rows:
        store.append_written(table, stored.path, rows=stored.rows, schema=source.schema, mark=stored.mark,
                             run_id=str(run_id))
    else:
        nothing_new = stored is not None and stored.after == mark
        batch = source.where(F.lit(False)) if nothing_new else next_batch(store, table, source, cursor)
        store.append(table, batch, mark=mark, run_id=str(run_id), mark_column=cursor)
    return store.row_count(table) - before


def full_refresh(store: TableStore, table: str, source: DataFrame, cursor: str = "created_at",
                 run_id: str | None = None) -> DataFrame:
    """Replace ``table`` with every source row (late rows and NULL cursors
    included) as a new generation; later loads resume from its new mark."""
    return store.refresh(table, source, mark_column=cursor, run_id=run_id)


def scd2_step(open_rows: DataFrame | None, dim: DataFrame, key: str, version_col: str
              ) -> DataFrame:
    """One snapshot step of type 2 history.

    ``open_rows`` holds the current version of each key (dimension columns
    plus ``updated_at``, ``valid_from``, ``valid_to``, ``scd_id``); ``dim`` is
    the dimension now, one row per key, versioned by ``version_col``.

    Returns the rows that change, with a ``state`` column: ``'open'`` rows
    are the new set of current versions (kept, inserted or replacing), and
    ``'closed'`` rows are superseded versions with their ``valid_to`` set.
    A key is inserted when new (and its version time is not NULL) or when its
    version time is strictly later than the open row's; equal, earlier or NULL
    version times change nothing, and keys missing from ``dim`` stay open.

    One full outer join on the (unique) key does all of it.
    """
    dim_cols = dim.columns
    hist_cols = [*dim_cols, "updated_at", "valid_from", "valid_to", "scd_id"]
    d = dim.select(key, F.struct(*[F.col(c) for c in dim_cols]).alias("d"))
    if open_rows is None:
        o = d.select(key, F.lit(None).cast(
            "struct<" + ",".join(f"`{f.name}`:{f.dataType.simpleString()}"
                                 for f in dim.select(*dim_cols).schema.fields)
            + ",updated_at:timestamp_ntz,valid_from:timestamp_ntz,valid_to:timestamp_ntz,"
              "scd_id:string>").alias("o")).where(F.lit(False))
    else:
        o = open_rows.select(key, F.struct(*[F.col(c) for c in hist_cols]).alias("o"))
    j = o.join(d, key, "full_outer")
    new_v = F.col(f"d.{version_col}")
    old_v = F.col("o.updated_at")
    supersede = F.col("o").isNotNull() & new_v.isNotNull() & (new_v > old_v)
    insert = (F.col("o").isNull() & F.col("d").isNotNull() & new_v.isNotNull()) | supersede
    inserted = F.struct(
        *[F.col(f"d.{c}").alias(c) for c in dim_cols],
        new_v.alias("updated_at"), new_v.alias("valid_from"),
        F.lit(OPEN_END).cast("timestamp_ntz").alias("valid_to"),
        F.md5(F.concat_ws("|", F.col(f"d.{key}").cast("string"),
                          F.date_format(new_v, "yyyy-MM-dd HH:mm:ss.SSSSSS")))
        .alias("scd_id"))
    closed = F.struct(*[F.col(f"o.{c}").alias(c) for c in hist_cols if c != "valid_to"],
                      new_v.alias("valid_to"))
    closed = F.struct(*[closed[c].alias(c) for c in hist_cols])
    open_now = F.when(insert, inserted).otherwise(F.col("o"))
    rows = F.array(
        F.struct(F.lit("open").alias("state"), open_now.alias("r")),
        F.when(supersede, F.struct(F.lit("closed").alias("state"), closed.alias("r"))))
    return (j.select(F.explode(rows).alias("x"))
             .where(F.col("x").isNotNull() & F.col("x.r").isNotNull())
             .select(F.col("x.state").alias("state"),
                     *[F.col(f"x.r.{c}").alias(c) for c in hist_cols]))


def advance_history(store: TableStore, name: str, dim: DataFrame, key: str, version_col: str,
                    run_id: str | int, made_from: str | None = None, changed: DataFrame | None = None) -> None:
    """Advance history ``name`` by one snapshot of ``dim``, under the rules of ``scd2_step``.

    Only the versions that begin are written, appended to ``<name>_open``: a
    version ends when the next one of its key begins, so ``read_history`` can
    tell its end and no stored row has to be written again.  ``changed`` may
    hold the keys whose rows in ``dim`` can differ from those of the last
    step; all others are then left out of the comparison.
    """
    open_table = f"{name}_open"
    if store.has_run(open_table, str(run_id)):
        return
    versions = _stored_versions(store, name)
    if versions is not None:
        latest = versions.select(key, "updated_at")
        if changed is not None:
            dim, latest = (df.join(changed.select(key), key, "left_semi") for df in (dim, latest))
        dim = (dim.join(latest.groupBy(key).agg(F.max("updated_at").alias("_latest")), key, "left")
                  .where(F.col("_latest").isNull() | (F.col(version_col) > F.col("_latest"))).drop("_latest"))
    begun = scd2_step(None, _key_first(dim, key), key, version_col).drop("state")
    store.append(open_table, begun, mark=None, run_id=str(run_id), made_from=made_from)


def _key_first(dim: DataFrame, key: str) -> DataFrame:
    return dim.select(key, *[c for c in dim.columns if c != key])


def _stored_versions(store: TableStore, name: str) -> DataFrame | None:
    """Every version of history ``name`` once, its key in the first column.
    ``valid_to`` is as it was when the version was written."""
    parts = [df for df in (store.read(f"{name}_closed"), store.read(f"{name}_open")) if df is not None]
    return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0] if parts else None


def _with_ends(versions: DataFrame) -> DataFrame:
    """``versions`` with each one's ``valid_to``: when the next of its key begins."""
    of_key = Window.partitionBy(versions.columns[0]).orderBy("valid_from")
    end = F.coalesce(F.lead("valid_from").over(of_key), F.lit(OPEN_END).cast("timestamp_ntz"))
    return versions.withColumn("valid_to", end)


def merge_history(store: TableStore, name: str, dim: DataFrame, key: str, version_col: str, run_id: str) -> None:
    """Advance history ``name`` for the keys in ``dim`` only.

    As ``advance_history``, but of the open versions only the key buckets that
    ``dim`` touches are read and written: the step for small micro-batches.
    Versions that have ended move from ``<name>_open`` to ``<name>_closed``.
    """
    open_table, closed_table = f"{name}_open", f"{name}_closed"
    version = store.next_version(open_table)
    dim = _key_first(dim, key)
    is_open = F.col("valid_to") == F.lit(OPEN_END).cast("timestamp_ntz")

    def step(stored: DataFrame | None, state: str) -> DataFrame:
        open_rows = None if stored is None else _with_ends(stored).where(is_open)
        return scd2_step(open_rows, dim, key, version_col).where(F.col("state") == state).drop("state")

    before, _ = store.merge(open_table, dim, key, lambda stored, _: step(stored, "open"), run_id=run_id)
    if before is not None:
        ended = step(before, "closed").unionByName(_with_ends(before).where(~is_open))
        store.append(closed_table, ended, version=version, mark=None, run_id=run_id)


def read_history(store: TableStore, name: str) -> DataFrame | None:
    """All versions of history ``name`` with their validity; the key is the first column."""
    versions = _stored_versions(store, name)
    return None if versions is None else _with_ends(versions)
