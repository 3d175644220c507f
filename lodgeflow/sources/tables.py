"""Warehouse table storage on Parquet, safe to rerun and to restart.

Layout under a warehouse root folder (any file system Spark can write)::

    <root>/<layer>/<name>/g<generation>/v<version>/    one stored version
    <root>/_commits/                                   commit records

A table is *replaced* by writing a new version folder, or *appended* to by
writing a batch folder; either becomes visible only when a commit record
naming it is written.  Readers see committed versions only, so a job stopped
halfway leaves folders that nothing reads, and rerunning the same step writes
the same folder again (``mode("overwrite")``) before committing it.  Tables
that are inputs of their own next version (silver upserts, history) are
therefore never overwritten in place.  ``drop_superseded`` removes versions that
this writer has stored and replaced since.  Batches of several runs can be
written in one pass (``write_batches``) and committed one by one.

A table can also be *merged* into by key: its rows are then kept in buckets by
a hash of the key, and a merge writes only the buckets that the incoming keys
fall into.  Readers take each bucket from the last commit that wrote it.

Commit records are a small Parquet table (one row per committed version); a
step that writes several tables commits them together in one record file, so
a scheduled run becomes visible all at once.

A commit also records which versions of other tables its rows were made from.
A table is out of date when these have moved on, no matter who wrote them: a
scheduled run, a stream or a refresh.
"""

from __future__ import annotations

import datetime as dt
import json
import threading
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

# The mark of a table whose loads have brought no cursor value yet.
EMPTY_MARK = dt.datetime(1900, 1, 1)

COMMIT_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("kind", T.StringType()),          # 'replace', 'append' or 'merge'
    T.StructField("generation", T.IntegerType()),
    T.StructField("version", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("mark", T.TimestampNTZType()),    # high-water mark after this commit
    T.StructField("row_count", T.LongType()),
    T.StructField("run_id", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("columns", T.StringType()),       # the stored rows' schema as JSON
    T.StructField("made_from", T.StringType()),     # positions of the tables the rows come from
    T.StructField("buckets", T.StringType()),       # number of key buckets and rows of those written, as JSON
])


@dataclass(frozen=True)
class Commit:
    table_name: str
    kind: str
    generation: int
    version: int
    path: str
    mark: dt.datetime | None
    row_count: int
    run_id: str | None
    committed_at: dt.datetime
    columns: str | None = None
    made_from: str | None = None
    buckets: str | None = None


class TableStore:
    """Committed tables under ``root``.

    The store assumes one writer at a time.  Commit records are read once
    when the store opens (so a restarted job sees what finished before) and
    kept in memory afterwards.
    """

    #: Rows per key bucket that a merged table aims at; buckets are split when they hold four times as many.
    BUCKET_ROWS = 250_000
    LEAST_BUCKETS = 16

    def __init__(self, spark: SparkSession, root: str, new: bool = False):
        """Open the store at ``root``; ``new`` says the folder was just created
        for this job, so there are no commit records to read."""
        self.spark = spark
        self.root = root.rstrip("/")
        self._commits: list[Commit] = [] if new else self._load()
        self._pending: list[Commit] | None = None
        # Streams into different tables may commit at the same time.
        self._recording = threading.Lock()
        # Folders of each table that this writer has stored, as against those it found.
        self._stored: dict[str, set[str]] = {}

    # -- commit records -------------------------------------------------------

    @property
    def commit_dir(self) -> str:
        return f"{self.root}/_commits"

    def _load(self) -> list[Commit]:
        try:
            rows = self.spark.read.schema(COMMIT_SCHEMA).parquet(self.commit_dir).collect()
        except AnalysisException as err:
            if err.getCondition() != "PATH_NOT_FOUND":
                raise
            return []
        return sorted((Commit(**r.asDict()) for r in rows),
                      key=lambda c: (c.table_name, c.generation, c.version))

    def _record(self, commits: list[Commit]) -> None:
        if not commits:
            return
        rows = pa.table({f.name: [getattr(c, f.name) for c in commits] for f in COMMIT_SCHEMA.fields},
                        schema=to_arrow_schema(COMMIT_SCHEMA))
        with self._recording:
            # A handful of rows held by the Spark driver: one local relation, one
            # file.  Spark reads an Arrow table itself; a list would start a Python worker.
            (self.spark.createDataFrame(rows, COMMIT_SCHEMA).coalesce(1)
                 .write.mode("append").parquet(self.commit_dir))
            self._commits.extend(commits)

    def begin(self) -> None:
        """Collect the following commits and write them together at ``commit``."""
        self._pending = []

    def abort(self) -> None:
        """Forget the collected commits: what they wrote is never read."""
        self._pending = None

    def commit(self) -> None:
        pending, self._pending = self._pending or [], None
        self._record(pending)

    def _add(self, c: Commit) -> None:
        if self._pending is not None:
            self._pending.append(c)
        else:
            self._record([c])

    def discard(self, tables, version: int) -> None:
        """Drop not yet recorded commits of ``version`` of ``tables``; their
        folders stay unread."""
        names = set(tables)
        if self._pending is not None:
            self._pending = [c for c in self._pending
                             if not (c.table_name in names and c.version == version)]

    def commits(self, table: str) -> list[Commit]:
        """Commits of ``table``, including this writer's not yet recorded ones."""
        return [c for c in (*self._commits, *(self._pending or ())) if c.table_name == table]

    def run_ids(self) -> set[str]:
        """Runs with at least one recorded commit."""
        return {c.run_id for c in self._commits if c.run_id}

    def has_run(self, table: str, run_id: str) -> bool:
        """Whether run ``run_id`` has already written ``table``."""
        return any(c.run_id == run_id for c in self.commits(table))

    def run_end(self, run_id: str) -> dt.datetime:
        """When a recorded run wrote its last table."""
        return max(c.committed_at for c in self._commits if c.run_id == run_id)

    # -- reading ----------------------------------------------------------------

    def _current(self, table: str, at: dt.datetime | None = None) -> list[Commit]:
        """The commits that make up ``table``, now or as it was ``at`` some time."""
        cs = [c for c in self.commits(table) if at is None or c.committed_at <= at]
        if not cs:
            return []
        gen = max(c.generation for c in cs)
        cs = [c for c in cs if c.generation == gen]
        replaces = [c for c in cs if c.kind == "replace"]
        if replaces:
            last = max(replaces, key=lambda c: c.version)
            return [last] + [c for c in cs if c.kind != "replace" and c.version > last.version]
        return cs

    def _parts(self, current: list[Commit]) -> dict[tuple[int, int | None], tuple[str, int]]:
        """Folder and number of rows of each part of a table: whole commits,
        and of every key bucket the version written last."""
        parts = {}
        for c in current:
            if c.buckets is None:
                parts |= {(c.version, None): (c.path, c.row_count)} if c.row_count else {}
            else:
                parts |= {(-1, int(b)): (f"{c.path}/_bucket={b}", n)
                          for b, n in json.loads(c.buckets)["rows"].items()}
        return parts

    def bucket_count(self, table: str) -> int | None:
        """Number of key buckets of ``table``; None if it isn't stored in buckets."""
        counts = {c.buckets and json.loads(c.buckets)["of"] for c in self._current(table)}
        return counts.pop() if len(counts) == 1 else None

    def has_batches(self, table: str, at: dt.datetime | None = None) -> bool:
        """Whether batches have been appended to ``table`` since it was last written as a whole."""
        return any(c.kind == "append" for c in self._current(table, at))

    def exists(self, table: str, at: dt.datetime | None = None) -> bool:
        return bool(self._current(table, at))

    def read(self, table: str, schema: T.StructType | None = None) -> DataFrame | None:
        """The committed contents of ``table``, or None when it was never written."""
        current = self._current(table)
        if not current:
            return None
        schema = schema or self._schema(current)
        return self._read_parts([path for path, _ in self._parts(current).values()], schema)

    def _read_parts(self, paths: list[str], schema: T.StructType) -> DataFrame:
        return self.spark.read.schema(schema).parquet(*paths) if paths else self.spark.createDataFrame([], schema)

    def _schema(self, commits: list[Commit]) -> T.StructType:
        """The columns of all ``commits``: those that came later follow, and are NULL in older rows."""
        fields: dict[str, T.StructField] = {}
        for c in commits:
            schema = (T.StructType.fromJson(json.loads(c.columns)) if c.columns
                      else self.spark.read.parquet(c.path).schema)
            for field in schema.fields:
                fields.setdefault(field.name, field)
        return T.StructType(list(fields.values()))

    def position(self, table: str) -> str | None:
        """Names the last commit that changed ``table``: its generation and version."""
        current = self._current(table)
        changes = [c for c in current if c.kind == "replace" or c.row_count] or current[:1]
        return f"{changes[-1].generation}.{changes[-1].version}" if changes else None

    def made_from(self, table: str) -> str | None:
        """What the last commit of ``table`` says its rows were made from."""
        current = self._current(table)
        return current[-1].made_from if current else None

    def read_since(self, table: str, position: str | None) -> DataFrame | None:
        """The rows appended to ``table`` after ``position``; None if they can't be
        told apart, because ``table`` has been replaced or merged into since or ``position`` is None."""
        if position is None:
            return None
        generation, version = map(int, position.split("."))
        new = [c for c in self._current_generation(table) if c.version > version]
        if not new or any(c.kind != "append" or c.generation != generation for c in new):
            return None
        return self.spark.read.schema(self._schema(new)).parquet(*[c.path for c in new])

    def mark(self, table: str) -> dt.datetime | None:
        """High-water mark after the last commit of ``table`` (None before its first load)."""
        current = self._current(table)
        return max((c.mark for c in current if c.mark is not None), default=None)

    def row_count(self, table: str, at: dt.datetime | None = None) -> int:
        return sum(rows for _, rows in self._parts(self._current(table, at)).values())

    # -- writing ----------------------------------------------------------------

    def _path(self, table: str, generation: int, version: int) -> str:
        layer_name = table.replace(".", "/")
        return f"{self.root}/{layer_name}/g{generation:04d}/v{version:06d}"

    def _next(self, table: str, new_generation: bool) -> tuple[int, int]:
        cs = self.commits(table)
        if not cs:
            return 0, 0
        gen = max(c.generation for c in cs)
        if new_generation:
            return gen + 1, 0
        return gen, max(c.version for c in cs if c.generation == gen) + 1

    def _write(self, table: str, df: DataFrame, kind: str, *, version: int | None,
               new_generation: bool, mark: dt.datetime | None, run_id: str | None,
               mark_column: str | None = None, made_from: str | None = None) -> DataFrame:
        generation, next_version = self._next(table, new_generation)
        version = next_version if version is None else version
        path = self._path(table, generation, version)
        # Row count and high-water mark are gathered while the write runs, so
        # committing costs no second pass over the data.
        metrics = [F.count(F.lit(1)).alias("rows")]
        if mark_column is not None:
            metrics.append(F.max(mark_column).alias("mark"))
        obs = Observation(f"write-{uuid.uuid4().hex[:8]}")
        df.observe(obs, *metrics).write.mode("overwrite").option("compression", "zstd").parquet(path)
        stats = obs.get
        if mark_column is not None:
            mark = max((m for m in (mark, stats.get("mark")) if m is not None), default=EMPTY_MARK)
        return self.register(table, path, kind, generation=generation, version=version, mark=mark,
                             run_id=run_id, rows=stats["rows"], schema=df.schema, made_from=made_from)

    def register(self, table: str, path: str, kind: str, *, generation: int, version: int,
                 mark: dt.datetime | None = None, run_id: str | None = None,
                 rows: int | None = None, schema: T.StructType | None = None,
                 made_from: str | None = None) -> DataFrame:
        """Commit a folder that the caller has just written as a version of ``table``."""
        self._stored.setdefault(table, set()).add(path)
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        written = reader.parquet(path)
        if rows is None:
            rows = written.count()
        self._add(Commit(table, kind, generation, version, path, mark, rows, run_id,
                         dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), written.schema.json(), made_from))
        return written

    def replace(self, table: str, df: DataFrame, *, run_id: str | None = None,
                mark: dt.datetime | None = None, version: int | None = None,
                made_from: str | None = None) -> DataFrame:
        """Store ``df`` as the new contents of ``table``; returns the stored rows."""
        return self._write(table, df, "replace", version=version, new_generation=False,
                           mark=mark, run_id=run_id, made_from=made_from)

    def refresh(self, table: str, df: DataFrame, *, mark_column: str | None = None,
                run_id: str | None = None) -> DataFrame:
        """Start a new generation of ``table`` holding exactly ``df``."""
        return self._write(table, df, "replace", version=0, new_generation=True,
                           mark=None, run_id=run_id, mark_column=mark_column)

    def append(self, table: str, df: DataFrame, *, version: int | None = None, mark: dt.datetime | None,
               run_id: str | None = None, mark_column: str | None = None,
               made_from: str | None = None) -> DataFrame:
        """Add batch ``version`` to ``table``.  Rewriting an uncommitted batch
        of the same number replaces what a stopped attempt left behind.  With
        ``mark_column`` the new mark is the larger of ``mark`` and the batch's
        maximum of that column."""
        return self._write(table, df, "append", version=version, new_generation=False,
                           mark=mark, run_id=run_id, mark_column=mark_column, made_from=made_from)

    def write_batches(self, table: str, df: DataFrame, number: Column) -> Callable[[int], str]:
        """Write the rows of ``df`` into one folder per ``number``, in one pass, for ``append_written``
        to commit; rows without a number are left out.  Returns the folder of a number that has rows."""
        generation, _ = self._next(table, False)
        folder = self._path(table, generation, 0).rpartition("/")[0]
        # A name of its own, as a stopped attempt may have left folders here.
        name = f"version_{uuid.uuid4().hex[:12]}"
        (df.withColumn(name, number).where(F.col(name).isNotNull())
           .write.mode("append").option("compression", "zstd").partitionBy(name).parquet(folder))
        return lambda n: f"{folder}/{name}={n}"

    def append_written(self, table: str, path: str, *, rows: int, schema: T.StructType,
                       mark: dt.datetime | None, run_id: str | None = None) -> DataFrame:
        """Add a batch to ``table`` that ``write_batches`` has stored."""
        generation, version = self._next(table, False)
        return self.register(table, path, "append", generation=generation, version=version, mark=mark,
                             run_id=run_id, rows=rows, schema=schema)

    def merge(self, table: str, incoming: DataFrame, key: str,
              combine: Callable[[DataFrame | None, DataFrame], DataFrame], *, run_id: str | None = None,
              made_from: str | None = None) -> tuple[DataFrame | None, DataFrame]:
        """Merge ``incoming`` into ``table``, writing only the key buckets that it touches.

        ``combine(stored, incoming)`` returns the new rows, given the stored
        ones of the touched buckets (None before the first write); it may add
        and change keys but not remove any.  Returns the rows of the touched
        buckets before and after.  A table that isn't in buckets yet, or whose
        buckets have grown too large, is written as a whole once.
        """
        current, rows = self._current(table), self.row_count(table)
        of = self.bucket_count(table)
        bucket = lambda of: F.pmod(F.xxhash64(key), F.lit(of)).cast("int")
        if of is None or rows > 4 * of * self.BUCKET_ROWS:
            kind, of = "replace", self.LEAST_BUCKETS
            expected = rows + incoming.count()
            while of * self.BUCKET_ROWS < expected:
                of *= 2
            before = self.read(table)
        else:
            kind = "merge"
            touched = {r[0] for r in incoming.select(bucket(of)).distinct().collect()}
            before = self._read_parts([path for (_, b), (path, _) in self._parts(current).items() if b in touched],
                                      self._schema(current))
        generation, version = self._next(table, False)
        path = self._path(table, generation, version)
        merged = combine(before, incoming)
        (merged.withColumn("_bucket", bucket(of)).repartition("_bucket")
               .write.mode("overwrite").option("compression", "zstd").partitionBy("_bucket").parquet(path))
        # Counting by folder reads the files' footers only.
        written = {r[0]: r[1] for r in self.spark.read.schema("_bucket int").parquet(path)
                   .groupBy("_bucket").count().collect()}
        self._stored.setdefault(table, set()).update(f"{path}/_bucket={b}" for b in written)
        self._add(Commit(table, kind, generation, version, path, None, sum(written.values()), run_id,
                         dt.datetime.now(dt.timezone.utc).replace(tzinfo=None), merged.schema.json(), made_from,
                         json.dumps({"of": of, "rows": written})))
        return before, self._read_parts([f"{path}/_bucket={b}" for b in written], merged.schema)

    def drop_superseded(self) -> None:
        """Remove what this writer has stored and committed replacements for.

        A table that is written anew in every run then takes the room of one
        version, not of all.  Frames read from earlier versions can't be used
        afterwards.  Versions found when the store was opened always stay.
        """
        for table, stored in self._stored.items():
            current = self._current(table)
            used = {c.path for c in current if c.buckets is None} | {path for path, _ in self._parts(current).values()}
            for path in stored - used:
                remove_folder(self.spark, path)
            stored &= used

    def next_version(self, table: str) -> int:
        return self._next(table, False)[1]

    def _current_generation(self, table: str) -> list[Commit]:
        cs = self.commits(table)
        if not cs:
            return []
        gen = max(c.generation for c in cs)
        return [c for c in cs if c.generation == gen]


def remove_folder(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller has written itself, on any file system that Spark can write."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()).delete(folder, True)


def new_run_id() -> str:
    return uuid.uuid4().hex[:12]
