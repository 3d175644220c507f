"""The warehouse build: staging to bronze, silver, gold and history, stored.

``WarehouseBuild`` runs the layers in their fixed order against a
``TableStore``.  A *run* brings rows into bronze and then lets every later
table follow: silver merges the bronze batches it hasn't seen on the business
key (or is rebuilt after a refresh), gold tables are overwritten and the
histories advance once, each only if what it is made from has changed.  Runs
differ in how bronze gets its rows: above the high-water mark (``run`` and
``load_new``), all of them (``refresh``), from landed files (``load_files``) or
from a stream (``follow``).  They may be mixed in any order.

All tables of a run are committed together under the run's id, so a run that
stops partway is simply run again, and a run already committed is skipped: a
restarted schedule resumes where it stopped and loads nothing twice.
"""

from __future__ import annotations

import datetime as dt
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.operators.incremental import (
    StoredBatch, advance_history, full_refresh, load_above_mark, read_history, write_batches)
from lodgeflow.plans import gold, silver
from lodgeflow.plans.analyses.revenue import FACT_CTE
from lodgeflow.sources.landed import PARSED_LINES_SQL, load_new_files
from lodgeflow.session import short_lived_shuffles
from lodgeflow.sources.staging import Staging
from lodgeflow.sources.tables import TableStore


def monthly_runs(first: dt.datetime = dt.datetime(2022, 2, 1),
                 last: dt.datetime = dt.datetime(2025, 7, 1)) -> list[dt.datetime]:
    """Load times of a monthly schedule: the first instant of each month."""
    runs, t = [], first
    while t <= last:
        runs.append(t)
        t = dt.datetime(t.year + t.month // 12, t.month % 12 + 1, 1)
    return runs


@dataclass(frozen=True)
class Subject:
    """One staging feed and the tables built from it."""
    feed: str
    key: str
    bronze: str
    silver: str
    dim: str
    history: str
    version_col: str


SUBJECTS = {
    "bookings": Subject("bookings", "booking_id", "bronze_bookings", "silver_booking",
                        "dim_bookings", "dim_bookings_snapshot", "booking_created_at"),
    "listings": Subject("listings", "listing_id", "bronze_listings", "silver_listing",
                        "dim_listings", "dim_listings_snapshot", "listing_created_at"),
    "hosts": Subject("hosts", "host_id", "bronze_hosts", "silver_hosts",
                     "dim_hosts", "dim_hosts_snapshot", "host_created_at"),
}

LAYERS = ["bronze", "silver", "gold", "history"]

# Fixed build order of the stored tables, with their layers.
TABLE_ORDER = [
    ("bronze", "bronze_bookings"), ("bronze", "bronze_listings"), ("bronze", "bronze_hosts"),
    ("silver", "silver_booking"), ("silver", "silver_listing"), ("silver", "silver_hosts"),
    ("gold", "dim_bookings"), ("gold", "dim_listings"), ("gold", "dim_hosts"),
    ("gold", "fact"), ("gold", "obt"),
    ("gold", "dim_bookings_snapshot"), ("gold", "dim_listings_snapshot"),
    ("gold", "dim_hosts_snapshot"),
]



class WarehouseBuild:
    """Builds and stores the warehouse from the staging feeds.

    ``subjects`` limits a build to some feeds (and the tables that need only
    them); the fact and wide tables need all three.
    """

    def __init__(self, spark: SparkSession, staging_dir: str, root: str,
                 as_of: dt.date | None = None,
                 subjects: tuple[str, ...] = ("bookings", "listings", "hosts"),
                 track_changes: bool = False, through: str = "history", new: bool = False,
                 star: bool = True, quality_gate: bool = False):
        self.spark = spark
        self.staging = Staging(spark, staging_dir)
        self.store = TableStore(spark, root, new=new)
        self.as_of = as_of
        self.subjects = [SUBJECTS[s] for s in subjects]
        # Whether silver keeps the rows that each run merged, so that ``change_counts`` can compare them.
        self.track_changes = track_changes
        # Last layer a run builds: 'bronze', 'silver', 'gold' or 'history'.
        self.through = LAYERS.index(through)
        # Whether runs write the fact and wide tables (they need all three feeds).
        self.star = star
        # Whether a failed data-quality check stops a run before its commit.
        self.quality_gate = quality_gate
        # Keys that the present run merges, by feed, where the histories hold all that came before.
        self._changed: dict[str, DataFrame] = {}

    # -- single layers ----------------------------------------------------------

    def table(self, layer: str, name: str) -> str:
        return f"{layer}.{name}"

    def read(self, layer: str, name: str) -> DataFrame | None:
        if name.endswith("_snapshot"):
            return read_history(self.store, self.table(layer, name))
        df = self.store.read(self.table(layer, name))
        if layer == "silver" and df is not None:
            feed = next(s.feed for s in SUBJECTS.values() if s.silver == name)
            if self.store.has_batches(self.table(layer, name)):
                df = silver.merge_versions(None, df, feed)
            return silver.public_silver(df, feed)
        return df

    def source(self, feed: str, until: dt.datetime | None) -> DataFrame:
        """The staging feed as it stood at ``until``: rows loaded by then."""
        df = self.staging.table(feed)
        if until is None:
            return df
        return df.where(F.col("loaded_at") <= F.lit(until).cast("timestamp_ntz"))

    def _dims(self, silvers: dict[str, DataFrame]) -> dict[str, DataFrame]:
        out = {}
        if "bookings" in silvers:
            out["bookings"] = gold.dim_bookings(silvers["bookings"])
        if "listings" in silvers:
            out["listings"] = gold.dim_listings(silvers["listings"])
        if "hosts" in silvers:
            out["hosts"] = gold.dim_hosts(silvers["hosts"], self.as_of)
        return out

    # -- a scheduled run ----------------------------------------------------------

    def run(self, run: int, until: dt.datetime | None = None,
            stored: dict[str, dict[str, StoredBatch]] | None = None) -> bool:
        """Perform scheduled run number ``run`` (1 first) seeing the staging
        rows loaded by ``until`` (all rows when None).  ``stored`` may hold the
        rows that it loads, by feed and run id.  Returns False when the run had
        already been committed."""
        run_id = f"run-{run:06d}"

        def load(s: Subject) -> None:
            batch = stored[s.feed][run_id] if stored else None
            load_above_mark(self.store, self.table("bronze", s.bronze),
                            batch.source if batch else self.source(s.feed, until), run_id, stored=batch)

        return self._perform(run_id, load)

    def load_new(self, lines: DataFrame | None = None) -> None:
        """Load all staging rows above the high-water marks, outside the schedule,
        and with them the landed partner booking files in ``lines`` that are new."""
        run_id = self._next_id("load")

        def load(s: Subject) -> None:
            table = self.table("bronze", s.bronze)
            load_above_mark(self.store, table, self.source(s.feed, None), run_id)
            if lines is not None and s.feed == "bookings":
                load_new_files(self.store, lines, table, run_id)

        self._perform(run_id, load)

    def refresh(self) -> None:
        """Rebuild bronze, silver and gold from every staging row.

        This brings in what the loads above the mark have skipped, such as
        rows that arrived late.  The histories keep their versions and advance
        once; later runs go on from the new marks.
        """
        run_id = self._next_id("refresh")
        self._perform(run_id, lambda s: full_refresh(
            self.store, self.table("bronze", s.bronze), self.source(s.feed, None), run_id=run_id))

    def load_files(self, lines: DataFrame) -> None:
        """Load landed partner booking files that haven't been loaded yet into bronze bookings."""
        run_id = self._next_id("files")
        self._perform(run_id, lambda s: s.feed == "bookings" and load_new_files(
            self.store, lines, self.table("bronze", s.bronze), run_id))

    def follow(self, run_id: str) -> bool:
        """Bring every later table up to date with rows that others have written to bronze."""
        return self._perform(run_id, None)

    def _next_id(self, kind: str) -> str:
        return f"{kind}-{sum(i.startswith(f'{kind}-') for i in self.store.run_ids()) + 1:06d}"

    def _perform(self, run_id: str, load) -> bool:
        """``load`` each feed into bronze and bring all other tables up to date, as one commit.

        Tables of one layer do not depend on each other, so each layer's
        writes are submitted together as concurrent Spark jobs; a layer starts
        only when the previous one has finished, and any failure stops the
        run before its commit.
        """
        if run_id in self.store.run_ids():
            return False
        self.store.begin()
        self._changed = {}
        try:
            if load is not None:
                parallel([lambda s=s: load(s) for s in self.subjects])
            changed = self.through == 0
            if self.through >= 1:
                changed = any(parallel([lambda s=s: self._merge(s, run_id) for s in self.subjects]))
            if self.through >= 2:
                changed = self._write_gold(run_id) or changed
            if self.quality_gate and changed:
                self._gate()
        except Exception:
            self.store.abort()
            raise
        self.store.commit()
        return True

    def _merge(self, s: Subject, run_id: str) -> bool:
        """Merge the bronze batches that the feed's silver table hasn't seen; False if there are none."""
        store, bronze, table = self.store, self.table("bronze", s.bronze), self.table("silver", s.silver)
        seen, now = store.made_from(table), store.position(bronze)
        if now is None or seen == now:
            return False
        new = store.read_since(bronze, seen)
        # After a refresh silver is built from the new bronze alone.  Silver that
        # only a stream has written so far names no bronze rows, and takes them all.
        stored = None if new is None and seen is not None else store.read(table)
        rows = store.read(bronze) if new is None else new
        if new is not None and self._history_follows(s):
            self._changed[s.feed] = new.select(s.key)
        if self.track_changes and not store.bucket_count(table):
            merged = silver.merge_versions(None, rows, s.feed).withColumn("merge_number", F.lit(store.next_version(table)))
            write = store.replace if stored is None else store.append
            write(table, merged, mark=None, run_id=run_id, made_from=now)
        elif stored is not None and store.bucket_count(table):   # a stream keeps this table
            store.merge(table, rows.where(F.col(s.key).isNotNull()), s.key,
                        lambda old, new: silver.merge_versions(old, new, s.feed), run_id=run_id, made_from=now)
        else:
            store.replace(table, silver.merge_versions(stored, rows, s.feed), run_id=run_id, made_from=now)
        return True

    def _history_follows(self, s: Subject) -> bool:
        """Whether the feed's history was made from the dimension, and that from silver, as they are stored."""
        store, dim = self.store, self.table("gold", s.dim)
        made = store.made_from(dim), store.made_from(f"{self.table('gold', s.history)}_open")
        return None not in made and made == (store.position(self.table("silver", s.silver)), store.position(dim))

    def _write_gold(self, run_id: str) -> bool:
        """Write the dimensions, then the fact and wide tables, then the histories,
        where what they are made from has changed; False if nothing has."""
        store = self.store
        silvers = {s.feed: self.read("silver", s.silver) for s in self.subjects}
        ready = {feed for feed, df in silvers.items() if df is not None}
        dims = self._dims({feed: silvers[feed] for feed in ready})

        def write(name: str, build, sources: list[str]) -> bool:
            now = " ".join(store.position(source) for source in sources)
            if store.made_from(self.table("gold", name)) == now:
                return False
            store.replace(self.table("gold", name), build(), run_id=run_id, made_from=now)
            return True

        def advance(s: Subject) -> bool:
            dim, history = self.table("gold", s.dim), self.table("gold", s.history)
            now = store.position(dim)
            if store.made_from(f"{history}_open") == now:
                return False
            advance_history(store, history, store.read(dim), s.key, s.version_col, run_id, made_from=now,
                            changed=self._changed.get(s.feed))
            return True

        subjects = [s for s in self.subjects if s.feed in ready]
        changed = parallel([lambda s=s: write(s.dim, lambda: dims[s.feed], [self.table("silver", s.silver)])
                             for s in subjects])
        if self.star and len(ready) == 3:
            feeds = ("bookings", "listings", "hosts")
            stored = {s.feed: store.read(self.table("gold", s.dim)) for s in subjects}
            changed += parallel([
                lambda: write("fact", lambda: gold.fact(*(stored[f] for f in feeds)),
                              [self.table("gold", SUBJECTS[f].dim) for f in feeds]),
                lambda: write("obt", lambda: gold.obt(*(silvers[f] for f in feeds)),
                              [self.table("silver", SUBJECTS[f].silver) for f in feeds])])
        if self.through >= 3:
            changed += parallel([lambda s=s: advance(s) for s in subjects])
        return any(changed)

    def _gate(self) -> None:
        """Run the data-quality checks over this run's tables before they are
        committed; a failed check raises, the run's writes stay invisible and
        nothing downstream sees them.  Warnings never stop a run."""
        from lodgeflow.operators.quality import enforce
        from lodgeflow.plans import quality
        from lodgeflow.plans.warehouse import StoredFrames
        frames = StoredFrames(self)
        tables = {"bookings": self.staging.bookings}
        for s in self.subjects:
            tables[s.bronze] = self.read("bronze", s.bronze)
            if self.through >= 1:
                tables[s.silver] = self.read("silver", s.silver)
            if self.through >= 2:
                tables[s.dim] = getattr(frames, s.dim)
        if self.through >= 2 and self.star and len(self.subjects) == 3:
            tables["fact"], tables["obt"] = frames.fact, frames.obt
        checks = [c for layer in ("source", "bronze", "silver", "gold")
                  for c in quality.LAYER_CHECKS[layer]
                  if c.table in tables and (c.parent is None or c.parent in tables)]
        enforce(quality.run_checks(tables, checks))

    def run_schedule(self, runs: list[dt.datetime] | None = None,
                     stop_after: int | None = None) -> None:
        """Run the schedule in order; runs already committed are skipped.
        ``stop_after`` ends the job after that many runs of this call, as an
        operator stopping it would.  Table versions that a later run replaces
        are removed, so frames read before or between the runs don't last."""
        recorded = self.store.run_ids()
        due = {i: t for i, t in enumerate(runs or monthly_runs(), start=1) if f"run-{i:06d}" not in recorded}
        due = dict(list(due.items())[:stop_after])
        if not due:
            return
        with short_lived_shuffles(self.spark):
            times = {f"run-{i:06d}": t for i, t in due.items()}
            stored = {s.feed: write_batches(self.store, self.table("bronze", s.bronze), self.staging.table(s.feed), times)
                      for s in self.subjects}
            for i, t in due.items():
                self.run(i, t, stored)
                self.store.drop_superseded()

    def row_counts(self, at: dt.datetime | None = None) -> list[tuple[str, str, int]]:
        """(layer, table, rows) of every stored table, in build order, now or as it was ``at`` some time."""
        out = []
        for layer, name in TABLE_ORDER:
            table = self.table(layer, name)
            parts = [f"{table}_open", f"{table}_closed"] if name.endswith("_snapshot") else [table]
            if self.store.exists(parts[0], at):
                if layer == "silver" and self.store.has_batches(table, at):
                    rows = sum(c["inserted"] for c in self._merges(name, at).values())
                else:
                    rows = sum(self.store.row_count(part, at) for part in parts)
                out.append((layer, name, rows))
        return out

    @property
    def change_counts(self) -> dict[int, dict[str, int]]:
        """Booking keys that each scheduled run inserted into silver, changed or left alone,
        since silver was last written as a whole (by the first run or a refresh)."""
        commits = self.store.commits(self.table("silver", "silver_booking"))
        if not commits:
            return {}
        since = max(c.committed_at for c in commits if c.kind == "replace")
        merges, number = self._merges("silver_booking"), {c.run_id: c.version for c in commits}
        out, rows = {}, 0
        for run_id in sorted(self.store.run_ids(), key=self.store.run_end):
            new = merges.get(number.get(run_id), {"inserted": 0, "updated": 0})
            if run_id.startswith("run-") and self.store.run_end(run_id) >= since:
                out[int(run_id.removeprefix("run-"))] = {**new, "unchanged": rows - new["updated"]}
            rows += new["inserted"]
        return out

    def _merges(self, name: str, at: dt.datetime | None = None) -> dict[int, dict[str, int]]:
        """Keys that each merge into a silver table inserted and changed, by the merge's number."""
        s = next(s for s in SUBJECTS.values() if s.silver == name)
        table = self.table("silver", name)
        commits = [c for c in self.store.commits(table) if at is None or c.committed_at <= at]
        # Rows stored before changes were tracked belong to the last full write.
        number = F.coalesce("merge_number", F.lit(max(c.version for c in commits if c.kind == "replace")))
        merged = (self.store.read(table).withColumn("merge_number", number)
                      .where(F.col("merge_number") <= max(c.version for c in commits)))
        return {r.merge_number: {"inserted": r.inserted, "updated": r.updated}
                for r in merge_changes(merged, s.feed).collect()}

    def row_counts_by_run(self) -> list[tuple[int, str, int]]:
        """(run, table, rows after that run) for every committed scheduled run."""
        runs = sorted(i for i in self.store.run_ids() if i.startswith("run-"))
        return [(int(i.removeprefix("run-")), name, rows)
                for i in runs for _, name, rows in self.row_counts(self.store.run_end(i))]


def parallel(jobs: list) -> list:
    """Run independent table writes as concurrent Spark jobs; results in order.
    The first failure is raised once all submitted jobs have ended."""
    if len(jobs) <= 1:
        return [j() for j in jobs]
    with ThreadPoolExecutor(max_workers=len(jobs)) as pool:
        futures = [pool.submit(j) for j in jobs]
        wait(futures)
        return [f.result() for f in futures]


def merge_changes(merged: DataFrame, feed: str) -> DataFrame:
    """Keys that each merge into a silver table inserted or changed (any column
    differs, NULLs equal).

    ``merged`` holds the latest row per key of each merge's input and its
    ``merge_number``.  A key's silver row after a merge is the latest that it
    has had up to then, so one pass over all merges compares every row with the
    one before; no merge has to read the whole table again.
    """
    key, values, columns = silver.FEEDS[feed]
    merges = Window.partitionBy(key).orderBy("merge_number")
    latest = F.max(F.struct("created_at", "loaded_at", *values)).over(merges.rowsBetween(Window.unboundedPreceding, 0))
    rows = merged.select(key, "merge_number", latest.alias("latest")).select(key, "merge_number", "latest.*")
    rows = silver.silver_columns(rows, feed, "merge_number").select(
        key, "merge_number", F.struct(*[c for c in columns if c != key]).alias("now"))
    before = F.lag("now").over(merges)
    return (rows.select("merge_number", "now", before.alias("before"))
                .groupBy("merge_number")
                .agg(F.count(F.when(F.col("before").isNull(), 1)).alias("inserted"),
                     F.count(F.when(F.col("before").isNotNull() & ~F.col("now").eqNullSafe(F.col("before")), 1))
                      .alias("updated")))


def load_outcome_sql(table: str, streamed_runs: str = "FALSE") -> str:
    """Reference SQL (DuckDB): every staged row of ``table`` with the outcome
    of the default monthly high-water-mark schedule ('loaded', 'skipped_late',
    'skipped_null_time' or 'unseen').  Runs for which ``streamed_runs`` holds load all new rows."""
    return f"""
WITH runs AS (SELECT row_number() OVER (ORDER BY t) AS run, t
              FROM (SELECT unnest(generate_series(TIMESTAMP '2022-02-01', TIMESTAMP '2025-07-01',
                                                  INTERVAL 1 MONTH)) AS t)),
seen AS (SELECT s.*, (SELECT min(run) FROM runs WHERE runs.t >= s.loaded_at) AS run_ FROM {table} s),
per_run AS (SELECT run_, max(created_at) AS run_max FROM seen WHERE run_ IS NOT NULL GROUP BY run_),
marks AS (SELECT r.run AS run_, max(p.run_max) OVER (ORDER BY r.run ROWS BETWEEN UNBOUNDED PRECEDING
                                                      AND 1 PRECEDING) AS mark_before
          FROM runs r LEFT JOIN per_run p ON r.run = p.run_),
outcome AS (
  SELECT s.*, CASE WHEN s.run_ IS NULL THEN 'unseen' WHEN s.run_ = 1 OR {streamed_runs} THEN 'loaded'
                   WHEN s.created_at IS NULL THEN 'skipped_null_time'
                   WHEN s.created_at > coalesce(m.mark_before, TIMESTAMP '1900-01-01') THEN 'loaded'
                   ELSE 'skipped_late' END AS outcome_
  FROM seen s LEFT JOIN marks m ON s.run_ = m.run_)"""


# Reference SQL for the bronze tables after the default schedule.
BRONZE_BOOKINGS_LOAD_SQL = (load_outcome_sql("bookings")
                            + " SELECT * EXCLUDE (run_, outcome_) FROM outcome WHERE outcome_ = 'loaded'")
BRONZE_LISTINGS_LOAD_SQL = (load_outcome_sql("listings")
                            + " SELECT * EXCLUDE (run_, outcome_) FROM outcome WHERE outcome_ = 'loaded'")
BRONZE_HOSTS_LOAD_SQL = (load_outcome_sql("hosts")
                         + " SELECT * EXCLUDE (run_, outcome_) FROM outcome WHERE outcome_ = 'loaded'")

BRONZE_FULL_REFRESH_SQL = """
SELECT 'bronze_bookings' AS table_name, count(*) AS row_count FROM bookings
UNION ALL SELECT 'bronze_listings', count(*) FROM listings
UNION ALL SELECT 'bronze_hosts', count(*) FROM hosts"""


def _full_build_sql() -> str:
    from lodgeflow.plans.quality import LAYER_CTES
    parts = [
        ("bronze", "bronze_bookings", "bookings"), ("bronze", "bronze_listings", "listings"),
        ("bronze", "bronze_hosts", "hosts"),
        ("silver", "silver_booking", "silver_booking"), ("silver", "silver_listing", "silver_listing"),
        ("silver", "silver_hosts", "silver_hosts"),
        ("gold", "dim_bookings", "dim_bookings"), ("gold", "dim_listings", "dim_listings"),
        ("gold", "dim_hosts", "dim_hosts"), ("gold", "fact", "fact"), ("gold", "obt", "obt"),
    ]
    union = " UNION ALL ".join(f"SELECT '{layer}' AS layer, '{name}' AS table_name, "
                               f"count(*) AS row_count FROM {src}" for layer, name, src in parts)
    snaps = " UNION ALL ".join(
        f"SELECT 'gold', '{d}_snapshot', count(*) FROM {d} WHERE {v} IS NOT NULL"
        for d, v in (("dim_bookings", "booking_created_at"), ("dim_listings", "listing_created_at"),
                     ("dim_hosts", "host_created_at")))
    return f"{LAYER_CTES}\n{union} UNION ALL {snaps}"


# Reference SQL for the row counts of one full build (history after a single run).
WAREHOUSE_FULL_BUILD_SQL = _full_build_sql()


def _views_sql() -> str:
    from lodgeflow.plans.quality import LAYER_CTES
    names = ["silver_booking", "silver_listing", "silver_hosts", "dim_bookings", "dim_listings",
             "dim_hosts", "fact", "obt"]
    return f"{LAYER_CTES}\n" + " UNION ALL ".join(
        f"SELECT '{n}' AS view_name, count(*) AS row_count FROM {n}" for n in names)


# Reference SQL for the rows behind each registered view of a full build.
SQL_VIEWS_REGISTER_SQL = _views_sql()


# Per feed: key, raw value columns in tie-break order, and the dimension's
# columns as SQL over a latest raw row (DuckDB dialect).
_HISTORY_SQL_PARTS = {
    "bookings": ("booking_id", ["listing_id", "booking_date", "nights_booked", "booking_amount",
                                "cleaning_fee", "service_fee", "booking_status"], """
  booking_id, listing_id, booking_date,
  CAST(round(nights_booked * booking_amount, 2) AS DECIMAL(38,2)) AS total_booking_amount,
  cleaning_fee, service_fee, booking_status, created_at AS booking_created_at,
  CASE WHEN booking_status = 'completed' THEN 'Successful'
       WHEN booking_status = 'cancelled' THEN 'Cancelled' ELSE 'Pending/Other' END AS booking_outcome,
  CAST(month(booking_date) AS INT) AS booking_month, CAST(year(booking_date) AS INT) AS booking_year"""),
    "listings": ("listing_id", ["host_id", "property_type", "room_type", "city", "country",
                                "bedrooms", "bathrooms", "price_per_night"], """
  listing_id, host_id, property_type, room_type, city, country, bedrooms, bathrooms,
  price_per_night,
  CASE WHEN price_per_night < 100 THEN 'budget' WHEN price_per_night < 200 THEN 'mid-range'
       ELSE 'premium' END AS price_category,
  created_at AS listing_created_at,
  CASE WHEN bedrooms >= 3 THEN 'Large' WHEN bedrooms = 2 THEN 'Medium' ELSE 'Small' END
    AS size_category"""),
    "hosts": ("host_id", ["host_name", "host_since", "is_superhost", "response_rate"], """
  host_id, host_name, host_since, is_superhost, response_rate,
  CASE WHEN response_rate >= 95 THEN 'Excellent' WHEN response_rate > 80 THEN 'Good'
       WHEN response_rate > 60 THEN 'Average' ELSE 'Poor' END AS response_rate_category,
  created_at AS host_created_at,
  CAST(year(current_date) - year(host_since) AS INT) AS years_as_host,
  CASE WHEN year(current_date) - year(host_since) >= 5 THEN 'Veteran'
       WHEN year(current_date) - year(host_since) >= 2 THEN 'Experienced' ELSE 'New' END
    AS host_experience_level"""),
}


def _history_versions_sql(feed: str) -> str:
    """CTEs ending in ``versions``: per key, the latest loaded row after each
    run in which the key received rows (``r_``), kept where created_at rose."""
    key, values, _ = _HISTORY_SQL_PARTS[feed]
    order = ", ".join(f"{c} DESC NULLS LAST" for c in ["created_at", "loaded_at", *values])
    return load_outcome_sql(feed) + f""",
loaded AS (SELECT * FROM outcome WHERE outcome_ = 'loaded' AND {key} IS NOT NULL),
key_runs AS (SELECT DISTINCT {key} AS k_, run_ AS r_ FROM loaded),
latest AS (
  SELECT * FROM (
    SELECT kr.r_, l.*, row_number() OVER (PARTITION BY kr.k_, kr.r_ ORDER BY {order}) AS rn_
    FROM key_runs kr JOIN loaded l ON l.{key} = kr.k_ AND l.run_ <= kr.r_)
  WHERE rn_ = 1),
steps AS (SELECT *, lag(created_at) OVER (PARTITION BY {key} ORDER BY r_) AS prev_c FROM latest),
versions AS (SELECT * FROM steps
             WHERE created_at IS NOT NULL AND (prev_c IS NULL OR created_at > prev_c))"""


def history_sql(feed: str) -> str:
    """Reference SQL (DuckDB) for a dimension's type 2 history after the
    default schedule, derived without replaying runs: a key's latest row
    after run r is the latest of its rows loaded by then, and a version is
    added exactly when that row's created_at rises."""
    key, _, dim_cols = _HISTORY_SQL_PARTS[feed]
    return _history_versions_sql(feed) + f"""
SELECT {dim_cols},
  created_at AS updated_at, created_at AS valid_from,
  coalesce(lead(created_at) OVER (PARTITION BY {key} ORDER BY created_at),
           TIMESTAMP '9999-12-31 00:00:00') AS valid_to,
  md5(CAST({key} AS VARCHAR) || '|' || strftime(created_at, '%Y-%m-%d %H:%M:%S.%f')) AS scd_id
FROM versions"""


def _scheduled_runs_sql() -> str:
    feeds = [("bookings", "booking_id", "bronze_bookings", "silver_booking", "dim_bookings"),
             ("listings", "listing_id", "bronze_listings", "silver_listing", "dim_listings"),
             ("hosts", "host_id", "bronze_hosts", "silver_hosts", "dim_hosts")]
    ctes = ["runs AS (SELECT unnest(range(1, 43)) AS run)"]
    for feed, key, *_ in feeds:
        ctes.append(f"l_{feed} AS (SELECT * FROM ({load_outcome_sql(feed)} "
                    f"SELECT run_, {key} AS k_ FROM outcome WHERE outcome_ = 'loaded'))")
        ctes.append(f"v_{feed} AS (SELECT * FROM ({_history_versions_sql(feed)} "
                    f"SELECT r_ FROM versions))")
    parts = []
    for feed, key, bronze, silver_name, dim in feeds:
        distinct = f"(SELECT count(DISTINCT k_) FROM l_{feed} WHERE run_ <= run)"
        parts += [f"SELECT run, '{bronze}', (SELECT count(*) FROM l_{feed} WHERE run_ <= run) FROM runs",
                  f"SELECT run, '{silver_name}', {distinct} FROM runs",
                  f"SELECT run, '{dim}', {distinct} FROM runs",
                  f"SELECT run, '{dim}_snapshot', (SELECT count(*) FROM v_{feed} WHERE r_ <= run) "
                  f"FROM runs"]
    booked = "(SELECT count(DISTINCT k_) FROM l_bookings WHERE run_ <= run)"
    parts += [f"SELECT run, 'fact', {booked} FROM runs", f"SELECT run, 'obt', {booked} FROM runs"]
    union = "\nUNION ALL\n".join(parts)
    return (f"WITH {', '.join(ctes)}\nSELECT CAST(run AS INT) AS run_number, table_name, "
            f"CAST(row_count AS BIGINT) AS row_count FROM ({union}) AS t(run, table_name, row_count)")


# Reference SQL for the row counts of every table after each scheduled run.
WAREHOUSE_SCHEDULED_RUNS_SQL = _scheduled_runs_sql()


DIM_BOOKINGS_HISTORY_SQL = history_sql("bookings")
DIM_LISTINGS_HISTORY_SQL = history_sql("listings")
DIM_HOSTS_HISTORY_SQL = history_sql("hosts")


def _integrity_sql(feed: str, table: str) -> str:
    key = _HISTORY_SQL_PARTS[feed][0]
    return f"""SELECT '{table}' AS table_name, n_keys AS "keys", versions, open_rows, bad_open_keys,
       n_overlaps AS "overlaps", bad_open_keys = 0 AND n_overlaps = 0 AS passed
FROM (SELECT count(DISTINCT {key}) AS n_keys, count(*) AS versions,
             count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31') AS open_rows,
             (SELECT count(*) FROM (SELECT {key} FROM h_{feed} GROUP BY 1
                HAVING count(*) FILTER (WHERE valid_to = TIMESTAMP '9999-12-31') <> 1)) AS bad_open_keys,
             (SELECT count(*) FROM h_{feed} a JOIN h_{feed} b ON a.{key} = b.{key}
                AND a.scd_id < b.scd_id AND a.valid_from < b.valid_to AND b.valid_from < a.valid_to)
               AS n_overlaps
      FROM h_{feed})"""


# Reference SQL for the integrity of the three histories (pairs are
# enumerated here only because this reference query runs on small test tables).
_INTEGRITY_FEEDS = (("bookings", "dim_bookings_snapshot"), ("listings", "dim_listings_snapshot"),
                    ("hosts", "dim_hosts_snapshot"))
HISTORY_INTEGRITY_CHECK_SQL = (
    "WITH " + ", ".join(f"h_{f} AS ({history_sql(f)})" for f, _ in _INTEGRITY_FEEDS) + "\n"
    + "\nUNION ALL\n".join(_integrity_sql(f, t) for f, t in _INTEGRITY_FEEDS))


def _change_counts_sql() -> str:
    row = ("ROW(listing_id, booking_date, CAST(round(nights_booked * booking_amount, 2) "
           "AS DECIMAL(38,2)), cleaning_fee, service_fee, booking_status, created_at)")
    return (_history_versions_sql("bookings") + f""",
rows_ AS (SELECT booking_id, r_, {row} AS silver_row FROM latest),
steps_ AS (SELECT *, lag(silver_row) OVER (PARTITION BY booking_id ORDER BY r_) AS prev_row,
                  min(r_) OVER (PARTITION BY booking_id) AS first_r FROM rows_),
runs_ AS (SELECT unnest(range(1, 43)) AS run)
SELECT CAST(run AS INT) AS run_number,
       (SELECT count(*) FROM steps_ WHERE r_ = run AND first_r = run) AS inserted,
       (SELECT count(*) FROM steps_ WHERE r_ = run AND first_r < run
          AND silver_row IS DISTINCT FROM prev_row) AS updated,
       (SELECT count(DISTINCT booking_id) FROM steps_ WHERE first_r < run)
         - (SELECT count(*) FROM steps_ WHERE r_ = run AND first_r < run
              AND silver_row IS DISTINCT FROM prev_row) AS unchanged,
       (SELECT count(DISTINCT booking_id) FROM steps_ WHERE first_r <= run) AS silver_rows
FROM runs_""")


# Reference SQL for the keys each scheduled silver merge inserts, changes or keeps.
UPSERT_CHANGE_COUNTS_SQL = _change_counts_sql()


def _full_refresh_sql() -> str:
    """Row counts before and after a refresh that follows the default schedule:
    bronze to gold as after a full build, and one more step for each history."""
    steps = []
    for s in SUBJECTS.values():
        steps.append(f"""SELECT '{s.history}', (SELECT count(*) FROM h_{s.feed}),
  (SELECT count(*) FROM h_{s.feed}) + (SELECT count(*) FROM {s.silver} s
     LEFT JOIN (SELECT {s.key} AS k_, max(valid_from) AS newest FROM h_{s.feed} GROUP BY 1) ON k_ = s.{s.key}
     WHERE s.created_at IS NOT NULL AND (newest IS NULL OR s.created_at > newest))""")
    histories = ", ".join(f"h_{s.feed} AS (SELECT * FROM ({history_sql(s.feed)}))" for s in SUBJECTS.values())
    return f"""{gold.WAREHOUSE_CTES}, {histories},
before_ AS (SELECT table_name, row_count FROM ({WAREHOUSE_SCHEDULED_RUNS_SQL}) WHERE run_number = 42),
after_ AS (SELECT table_name, row_count FROM ({WAREHOUSE_FULL_BUILD_SQL}))
SELECT table_name, b.row_count AS rows_before, a.row_count AS rows_after
FROM before_ b JOIN after_ a USING (table_name) WHERE table_name NOT LIKE '%snapshot'
UNION ALL {" UNION ALL ".join(steps)}"""


# Reference SQL for the row counts around a full refresh after the default schedule.
WAREHOUSE_FULL_REFRESH_SQL = _full_refresh_sql()


def _mixed_runs_sql() -> str:
    """The wide table when every other run of the default schedule is a stream."""
    feeds = ", ".join(
        f"""{feed} AS (SELECT * EXCLUDE (run_, outcome_) FROM (
{load_outcome_sql(f"main.{feed}", "s.run_ % 2 = 0")} SELECT * FROM outcome WHERE outcome_ = 'loaded'))"""
        for feed in SUBJECTS)
    return f"WITH {feeds}, {gold.OBT_BUILD_SQL.strip().removeprefix('WITH ')}"


# Reference SQL for the wide table after alternating builds and streams.
WAREHOUSE_MIXED_RUNS_SQL = _mixed_runs_sql()

# Reference SQL for the fact table of the feed's bookings and those of landed files.
PARTNER_BOOKINGS_TO_FACT_SQL = f"""{PARSED_LINES_SQL},
feed_and_files AS (
  SELECT booking_id, listing_id, booking_date, nights_booked, booking_amount, cleaning_fee, service_fee,
         booking_status, created_at, loaded_at FROM bookings
  UNION ALL
  SELECT CAST(v[1] AS BIGINT), CAST(v[2] AS BIGINT), CAST(strptime(v[3], '%Y-%m-%d') AS DATE), CAST(v[4] AS INTEGER),
         CAST(v[5] AS DECIMAL(18,2)), CAST(v[6] AS DECIMAL(18,2)), CAST(v[7] AS DECIMAL(18,2)), v[8],
         CAST(strptime(v[9], '%Y-%m-%d %H:%M:%S') AS TIMESTAMP), landed_at FROM k WHERE kind = 'valid'),
silver_booking AS ({silver.silver_booking_sql("feed_and_files")}),
silver_listing AS ({silver.SILVER_LISTING_SQL}), {FACT_CTE}
SELECT * FROM fact"""
