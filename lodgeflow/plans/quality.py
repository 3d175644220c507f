"""The warehouse's declared data-quality checks, layer by layer.

Bronze checks run over every staged row, silver and gold checks over the
tables of a full build, and one source check warns (without failing) about
bookings with a nightly amount under 200.  63 checks in all.
"""

from __future__ import annotations

from collections.abc import Sequence
from typing import TYPE_CHECKING

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.operators.quality import Check, run_checks
from lodgeflow.plans import gold
from lodgeflow.plans.analyses.revenue import FACT_CTE
from lodgeflow.plans.warehouse import StoredFrames

if TYPE_CHECKING:
    from lodgeflow.plans.build import WarehouseBuild

# Accepted booking statuses.
BOOKING_STATUSES = ("confirmed", "cancelled", "pending", "completed")


def _key_and_required(table: str, key: str, required: list[str]) -> list[Check]:
    """Unique and not-NULL on the key, not-NULL on each required column."""
    return [Check(table, key, "unique"), Check(table, key, "not_null"),
            *[Check(table, c, "not_null") for c in required]]


BRONZE_CHECKS = [
    *_key_and_required("bronze_bookings", "booking_id",
                       ["listing_id", "booking_date", "booking_amount", "created_at"]),
    *_key_and_required("bronze_listings", "listing_id",
                       ["host_id", "property_type", "price_per_night", "created_at"]),
    *_key_and_required("bronze_hosts", "host_id", ["host_name", "created_at"]),
]

SILVER_CHECKS = [
    *_key_and_required("silver_booking", "booking_id",
                       ["listing_id", "booking_date", "total_booking_amount"]),
    Check("silver_booking", "listing_id", "relationships", parent="silver_listing",
          parent_field="listing_id"),
    Check("silver_booking", "booking_status", "accepted_values", values=BOOKING_STATUSES),
    *_key_and_required("silver_hosts", "host_id", ["host_name"]),
    Check("silver_hosts", "is_superhost", "accepted_values", values=(True, False)),
    *_key_and_required("silver_listing", "listing_id",
                       ["host_id", "property_type", "price_per_night", "bedrooms", "bathrooms"]),
    Check("silver_listing", "host_id", "relationships", parent="silver_hosts",
          parent_field="host_id"),
]

GOLD_CHECKS = [
    *_key_and_required("fact", "booking_id",
                       ["listing_id", "host_id", "booking_amount", "total_revenue"]),
    *_key_and_required("obt", "booking_id",
                       ["listing_id", "host_id", "total_booking_amount", "price_per_night",
                        "bedrooms", "bathrooms"]),
    *_key_and_required("dim_listings", "listing_id",
                       ["host_id", "property_type", "price_per_night"]),
    *_key_and_required("dim_hosts", "host_id", ["host_name"]),
    Check("dim_hosts", "is_superhost", "accepted_values", values=(True, False)),
    *_key_and_required("dim_bookings", "booking_id", ["listing_id"]),
    Check("dim_bookings", "booking_status", "accepted_values", values=BOOKING_STATUSES),
]

SOURCE_CHECKS = [
    Check("bookings", "booking_amount", "predicate", predicate="booking_amount < 200",
          severity="warn"),
]

LAYER_CHECKS = {"source": SOURCE_CHECKS, "bronze": BRONZE_CHECKS, "silver": SILVER_CHECKS,
                "gold": GOLD_CHECKS}


def select_checks(layers: Sequence[str] = (), tables: Sequence[str] = (), kinds: Sequence[str] = ()) -> list[Check]:
    """The declared checks of the given layers, tables and kinds; an empty choice takes all."""
    return [c for layer, checks in LAYER_CHECKS.items() if not layers or layer in layers for c in checks
            if (not tables or c.table in tables) and (not kinds or c.kind in kinds)]


def stored_tables(build: WarehouseBuild, checks: Sequence[Check]) -> dict[str, DataFrame]:
    """The tables that ``checks`` read, as ``build`` has stored them."""
    from lodgeflow.plans.build import SUBJECTS
    frames = StoredFrames(build)
    bronze = {s.bronze: s.feed for s in SUBJECTS.values()}
    names = {c.table for c in checks} | {c.parent for c in checks if c.parent}
    return {name: build.staging.bookings if name == "bookings" else
            frames.bronze(bronze[name]) if name in bronze else getattr(frames, name) for name in sorted(names)}


def quality_report(tables: dict[str, DataFrame], checks: Sequence[Check] | None = None) -> DataFrame:
    """The chosen checks (by default all), with the layer named on each row."""
    checks = select_checks() if checks is None else checks
    layer_of = F.create_map(*[x for layer, declared in LAYER_CHECKS.items() for t in sorted({c.table for c in declared})
                              for x in (F.lit(t), F.lit(layer))])
    report = run_checks(tables, checks)
    return report.select(layer_of[F.col("table_name")].alias("layer"), *report.columns)


def source_amount_warning(bookings: DataFrame) -> DataFrame:
    """Warning-only check: staging bookings with a nightly amount below 200."""
    return (bookings.agg(F.count(F.when(F.col("booking_amount") < 200, 1)).alias("violations"))
                    .select(F.lit("bookings").alias("table_name"),
                            F.lit("booking_amount_below_200").alias("check_name"),
                            "violations",
                            F.when(F.col("violations") > 0, "warn").otherwise("pass")
                            .alias("status")))


SOURCE_AMOUNT_WARNING_SQL = """
SELECT 'bookings' AS table_name, 'booking_amount_below_200' AS check_name,
       count(*) FILTER (WHERE booking_amount < 200) AS violations,
       CASE WHEN count(*) FILTER (WHERE booking_amount < 200) > 0 THEN 'warn' ELSE 'pass' END
         AS status
FROM bookings"""


def _body(sql: str) -> str:
    return sql.split(gold.WAREHOUSE_CTES, 1)[1]


# Reference SQL: the layer tables as DuckDB common table expressions.
LAYER_CTES = (f"{gold.WAREHOUSE_CTES}, {FACT_CTE}, "
              f"dim_bookings AS ({_body(gold.DIM_BOOKINGS_SQL)}), "
              f"dim_listings AS ({_body(gold.DIM_LISTINGS_SQL)}), "
              f"dim_hosts AS ({_body(gold.DIM_HOSTS_SQL)}), "
              "bronze_bookings AS (SELECT * FROM bookings), "
              "bronze_listings AS (SELECT * FROM listings), "
              "bronze_hosts AS (SELECT * FROM hosts)")


def _check_sql(c: Check) -> str:
    head = f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, '{c.kind}' AS check_kind"
    if c.kind == "not_null":
        return f"{head}, count(*) FILTER (WHERE {c.column} IS NULL) AS failures FROM {c.table}"
    if c.kind == "unique":
        return (f"{head}, (SELECT count(*) FROM (SELECT {c.column} FROM {c.table} "
                f"WHERE {c.column} IS NOT NULL GROUP BY 1 HAVING count(*) > 1)) AS failures")
    if c.kind == "accepted_values":
        vals = ", ".join(f"'{v}'" if isinstance(v, str) else str(v).lower() for v in c.values)
        return (f"{head}, (SELECT count(DISTINCT {c.column}) FROM {c.table} "
                f"WHERE {c.column} IS NOT NULL AND {c.column} NOT IN ({vals})) AS failures")
    if c.kind == "relationships":
        return (f"{head}, (SELECT count(*) FROM {c.table} t WHERE t.{c.column} IS NOT NULL AND "
                f"NOT EXISTS (SELECT 1 FROM {c.parent} p WHERE p.{c.parent_field} = t.{c.column}))"
                f" AS failures")
    raise ValueError(c.kind)


def _layer_sql(checks: list[Check]) -> str:
    union = "\nUNION ALL\n".join(_check_sql(c) for c in checks)
    return (f"{LAYER_CTES}\nSELECT table_name, column_name, check_kind, "
            f"CAST(failures AS BIGINT) AS failures, "
            f"CASE WHEN failures = 0 THEN 'pass' ELSE 'fail' END AS status FROM ({union})")


BRONZE_QUALITY_CHECKS_SQL = _layer_sql(BRONZE_CHECKS)
SILVER_QUALITY_CHECKS_SQL = _layer_sql(SILVER_CHECKS)
GOLD_QUALITY_CHECKS_SQL = _layer_sql(GOLD_CHECKS)

# Reference SQL for the single checks, shown on the staging bookings feed.
CHECK_NOT_NULL_SQL = "SELECT booking_id, created_at, loaded_at FROM bookings WHERE booking_date IS NULL"
CHECK_UNIQUE_SQL = """SELECT booking_id, count(*) AS occurrences FROM bookings
WHERE booking_id IS NOT NULL GROUP BY 1 HAVING count(*) > 1"""
CHECK_ACCEPTED_VALUES_SQL = """SELECT booking_status AS value, count(*) AS occurrences FROM bookings
WHERE booking_status IS NOT NULL
  AND booking_status NOT IN ('confirmed', 'cancelled', 'pending', 'completed')
GROUP BY 1"""
CHECK_RELATIONSHIPS_SQL = """SELECT b.booking_id, b.listing_id, b.loaded_at FROM bookings b
WHERE b.listing_id IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM listings l WHERE l.listing_id = b.listing_id)"""


def _report_sql() -> str:
    layer_of = {c.table: layer for layer, cs in LAYER_CHECKS.items() for c in cs}
    rows = []
    for layer in ("source", "bronze", "silver", "gold"):
        for c in LAYER_CHECKS[layer]:
            if c.kind == "predicate":
                rows.append(f"SELECT '{c.table}' AS table_name, '{c.column}' AS column_name, "
                            f"'{c.kind}' AS check_kind, count(*) FILTER (WHERE {c.predicate}) "
                            f"AS failures FROM {c.table}")
            else:
                rows.append(_check_sql(c))
    cases = " ".join(f"WHEN '{t}' THEN '{layer}'" for t, layer in layer_of.items())
    union = "\nUNION ALL\n".join(rows)
    return (f"{LAYER_CTES}\nSELECT CASE table_name {cases} END AS layer, table_name, column_name, "
            f"check_kind, CAST(failures AS BIGINT) AS failures, "
            f"CASE WHEN failures = 0 THEN 'pass' WHEN check_kind = 'predicate' THEN 'warn' "
            f"ELSE 'fail' END AS status FROM ({union})")


QUALITY_REPORT_SQL = _report_sql()
