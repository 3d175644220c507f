"""The star schema from trusted records alone, and the reasons why others are set aside.

A silver row is trusted if it passes every data-quality check declared for its
table and, where it names a parent, the parent is trusted too.  Tables are
therefore judged from parents to children: hosts, listings, bookings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.quality import Check
from lodgeflow.plans import gold
from lodgeflow.plans.build import SUBJECTS, WarehouseBuild, parallel
from lodgeflow.plans.gold import WAREHOUSE_CTES
from lodgeflow.plans.quality import BOOKING_STATUSES, SILVER_CHECKS

QUARANTINE = "quarantine.silver_rows"
_REASONS = "array<struct<column_name: string, check_kind: string, value: string>>"


def judged(df: DataFrame, checks: list[Check], parents: dict[str, DataFrame]) -> DataFrame:
    """``df`` with a column reasons: the checks that each row fails, and the failing value.

    ``parents`` holds the trusted rows of other tables by name.  Uniqueness
    concerns no single row and isn't judged here.
    """
    reasons, columns = [], df.columns
    for i, c in enumerate(checks):
        held = F.col(c.column)
        if c.kind == "relationships":
            known = parents[c.parent].select(F.col(c.parent_field).alias(f"_parent{i}"))
            df = df.join(known, held == known[f"_parent{i}"], "left")
            fails = held.isNotNull() & F.col(f"_parent{i}").isNull()
        elif c.kind == "accepted_values":
            fails = held.isNotNull() & ~held.isin(list(c.values))
        elif c.kind == "not_null":
            fails = held.isNull()
        else:
            continue
        reasons.append(F.when(fails, F.struct(F.lit(c.column).alias("column_name"), F.lit(c.kind).alias("check_kind"),
                                              held.cast("string").alias("value"))))
    return df.select(*columns, F.array_compact(F.array(*reasons)).cast(_REASONS).alias("reasons"))


def build_trusted(build: WarehouseBuild) -> DataFrame:
    """Write trusted silver tables, the star schema and the wide table made from
    them as ``trusted.<name>``, and every failing row with its reasons to
    quarantine; returns the quarantine.  All become visible together."""
    store = build.store
    store.begin()
    trusted: dict[str, DataFrame] = {}
    failing = None
    for feed in ("hosts", "listings", "bookings"):
        s = SUBJECTS[feed]
        checks = [c for c in SILVER_CHECKS if c.table == s.silver]
        rows = store.replace(f"trusted._judged_{s.silver}", judged(build.read("silver", s.silver), checks, trusted))
        trusted[s.silver] = store.replace(f"trusted.{s.silver}", rows.where(F.size("reasons") == 0).drop("reasons"))
        failed = rows.select(F.lit(s.silver).alias("table_name"), F.col(s.key).alias("record_id"),
                             F.explode("reasons").alias("reason")).select("table_name", "record_id", "reason.*")
        failing = failed if failing is None else failing.unionByName(failed)
    silvers = [trusted[SUBJECTS[f].silver] for f in ("bookings", "listings", "hosts")]
    dims = [gold.dim_bookings(silvers[0]), gold.dim_listings(silvers[1]), gold.dim_hosts(silvers[2], build.as_of)]
    tables = {"dim_bookings": dims[0], "dim_listings": dims[1], "dim_hosts": dims[2],
              "fact": gold.fact(*dims), "obt": gold.obt(*silvers)}
    quarantine, *_ = parallel([lambda: store.replace(QUARANTINE, failing),
                               *[lambda n=n, df=df: store.replace(f"trusted.{n}", df) for n, df in tables.items()]])
    store.commit()
    return quarantine


def _sql() -> str:
    statuses = ", ".join(f"'{s}'" for s in BOOKING_STATUSES)

    def fails(table: str, key: str, required: list[str], others: dict[tuple[str, str], str]) -> str:
        rules = {(c, "not_null"): f"{c} IS NULL" for c in required} | others
        return " UNION ALL ".join(
            f"SELECT '{table}' AS table_name, {key} AS record_id, '{c}' AS column_name, '{kind}' AS check_kind, "
            f"CAST({'NULL' if kind == 'not_null' else c} AS VARCHAR) AS value FROM {table} WHERE {rule}"
            for (c, kind), rule in rules.items())

    unknown = lambda c, table, key: (f"{c} IS NOT NULL AND {c} NOT IN (SELECT {key} FROM {table} "
                                     f"WHERE {key} NOT IN (SELECT record_id FROM failed_{table}))")
    return f"""{WAREHOUSE_CTES},
failed_silver_hosts AS ({fails("silver_hosts", "host_id", ["host_id", "host_name"], {})}),
failed_silver_listing AS ({fails(
    "silver_listing", "listing_id", ["listing_id", "host_id", "property_type", "price_per_night", "bedrooms", "bathrooms"],
    {("host_id", "relationships"): unknown("host_id", "silver_hosts", "host_id")})}),
failed_silver_booking AS ({fails(
    "silver_booking", "booking_id", ["booking_id", "listing_id", "booking_date", "total_booking_amount"],
    {("listing_id", "relationships"): unknown("listing_id", "silver_listing", "listing_id"),
     ("booking_status", "accepted_values"): f"booking_status NOT IN ({statuses})"})})
SELECT * FROM failed_silver_hosts UNION ALL SELECT * FROM failed_silver_listing UNION ALL SELECT * FROM failed_silver_booking"""


# Reference SQL for the quarantined rows of a full build.
QUALITY_GATED_BUILD_SQL = _sql()
