"""Data-quality checks: each check returns its violations as a DataFrame, and
``run_checks`` turns a list of checks into one summary report.

The report reads every table once, whatever the number of its checks.  A row
names the checks that it breaks or whose values must be compared with other
rows; one aggregate over all tables counts these, and only the report's rows
(one per check) ever reach the Spark driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


class DataQualityError(RuntimeError):
    """Raised when a check of severity 'error' finds violations."""


def check_not_null(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` is NULL (empty strings are values)."""
    return df.where(F.col(col).isNull())


def check_unique(df: DataFrame, col: str) -> DataFrame:
    """Each non-NULL value of ``col`` held by more than one row, with its
    number of rows as ``occurrences``.  Counting combines map-side, so a value
    repeated across a large share of the rows costs one row per task."""
    return (df.where(F.col(col).isNotNull()).groupBy(col)
              .agg(F.count(F.lit(1)).alias("occurrences"))
              .where(F.col("occurrences") > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence) -> DataFrame:
    """Each distinct non-NULL value of ``col`` outside ``values`` (compared
    exactly), as ``value`` with ``occurrences``."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
              .groupBy(F.col(col).alias("value"))
              .agg(F.count(F.lit(1)).alias("occurrences")))


def check_relationships(child: DataFrame, col: str, parent: DataFrame, field: str
                        ) -> DataFrame:
    """Child rows whose non-NULL ``col`` matches no ``field`` of ``parent``."""
    keys = parent.select(F.col(field).alias("_parent_key")).where(
        F.col("_parent_key").isNotNull())
    return (child.where(F.col(col).isNotNull())
                 .join(keys, F.col(col) == F.col("_parent_key"), "left_anti"))


def check_predicate(df: DataFrame, violation) -> DataFrame:
    """Rows for which the business rule ``violation`` (a Column) holds."""
    return df.where(violation)


@dataclass(frozen=True)
class Check:
    """One declared check of a table column.

    ``kind`` is ``not_null``, ``unique``, ``accepted_values``,
    ``relationships`` or ``predicate``; ``severity`` is ``error`` (a failing
    check fails the run) or ``warn``.
    """
    table: str
    column: str
    kind: str
    values: tuple = ()
    parent: str | None = None
    parent_field: str | None = None
    predicate: str | None = None
    severity: str = "error"


def _entries(df: DataFrame, table: str, checks: Sequence[Check]) -> DataFrame | None:
    """What one pass over ``df`` says on each check: its number, the value in
    question and whether the row is a parent that makes this value valid."""
    found = []
    for i, c in enumerate(checks):
        def entry(of: str | None, when, parent: bool = False, i=i):
            value = F.lit(None).cast("string") if of is None else F.col(of).cast("string")
            return F.when(when, F.struct(F.lit(i).alias("check"), value.alias("value"), F.lit(parent).alias("parent")))

        if c.kind == "relationships" and c.parent == table:
            found.append(entry(c.parent_field, F.col(c.parent_field).isNotNull(), parent=True))
        if c.table == table:
            held = F.col(c.column)
            found.append({
                "not_null": lambda: entry(None, held.isNull()),
                "unique": lambda: entry(c.column, held.isNotNull()),
                "accepted_values": lambda: entry(c.column, held.isNotNull() & ~held.isin(list(c.values))),
                "relationships": lambda: entry(c.column, held.isNotNull()),
                "predicate": lambda: entry(None, F.expr(c.predicate)),
            }[c.kind]())
    return df.select(F.explode(F.array_compact(F.array(*found))).alias("e")).select("e.*") if found else None


def run_checks(tables: dict[str, DataFrame], checks: Sequence[Check]) -> DataFrame:
    """Summary report: one row per check, in the order given, with
    ``failures`` and ``status`` ('pass'; 'fail' for errors, 'warn' for
    warnings).  Failures are rows, but for unique and accepted_values values."""
    parts = [part for name, df in tables.items() if (part := _entries(df, name, checks)) is not None]
    entries = parts[0]
    for part in parts[1:]:
        entries = entries.unionByName(part)
    # Counting by value combines map-side, so a value held by many rows costs one row per task.
    by_value = entries.groupBy("check", "value").agg(F.count_if(~F.col("parent")).alias("n"), F.max("parent").alias("known"))
    counts = by_value.groupBy("check").agg(
        F.sum("n").alias("rows"), F.count_if(F.col("n") > 1).alias("repeated"), F.count_if(F.col("n") > 0).alias("values"),
        F.sum(F.when(~F.col("known"), F.col("n"))).alias("orphans"))
    declared = entries.sparkSession.createDataFrame(
        [(i, c.table, c.column, c.kind, c.severity) for i, c in enumerate(checks)],
        "check int, table_name string, column_name string, check_kind string, severity string")
    kind = F.col("check_kind")
    failures = F.coalesce(F.when(kind == "unique", F.col("repeated")).when(kind == "accepted_values", F.col("values"))
                          .when(kind == "relationships", F.col("orphans")).otherwise(F.col("rows")), F.lit(0))
    status = (F.when(F.col("failures") == 0, "pass").when(F.col("severity") == "warn", "warn").otherwise("fail"))
    return (declared.join(counts, "check", "left").withColumn("failures", failures.cast("bigint"))
            .withColumn("status", status).orderBy("check")
            .select("table_name", "column_name", "check_kind", "failures", "status"))


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``DataQualityError`` when the report holds a failed check;
    warnings never stop a run.  Returns the report for chaining."""
    failed = report.where(F.col("status") == "fail").collect()
    if failed:
        names = ", ".join(f"{r.table_name}.{r.column_name} {r.check_kind} ({r.failures})"
                          for r in failed)
        raise DataQualityError(f"{len(failed)} data-quality checks failed: {names}")
    return report
