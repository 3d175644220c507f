"""Latest row per key and keyed upsert (replace matching keys, insert new
ones, keep keys the input does not mention)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str, value_cols: Sequence[str],
                   order_cols: Sequence[str] = ("created_at", "loaded_at")) -> DataFrame:
    """One row per non-NULL ``key``: the row latest by ``order_cols`` (NULL
    counts as earliest), remaining ties broken by the value columns so the
    choice is deterministic.

    Implemented as ``max`` of a struct per key rather than a window: the
    aggregate combines map-side, so a key holding a large share of the rows
    collapses to one row per task before the shuffle instead of landing whole
    in one reducer.  Output columns: ``key``, ``order_cols``, ``value_cols``.
    """
    rest = [c for c in value_cols if c not in order_cols and c != key]
    packed = F.struct(*[F.col(c) for c in (*order_cols, *rest)])
    return (df.where(F.col(key).isNotNull())
              .groupBy(key)
              .agg(F.max(packed).alias("_latest"))
              .select(key, *[F.col(f"_latest.{c}").alias(c) for c in (*order_cols, *rest)]))


def upsert(existing: DataFrame | None, incoming: DataFrame, key: str) -> DataFrame:
    """Merge ``incoming`` (one row per key) into ``existing`` on ``key``.

    Matching keys take the incoming row, new keys are inserted and keys absent
    from ``incoming`` keep their stored row.  Rows with a NULL key are refused,
    since they would be re-inserted on every run.
    """
    incoming = incoming.where(F.col(key).isNotNull())
    if existing is None:
        return incoming
    kept = existing.join(incoming.select(key), on=key, how="left_anti")
    return kept.unionByName(incoming.select(*existing.columns))


def upsert_latest(existing: DataFrame | None, incoming: DataFrame, key: str,
                  order_cols: Sequence[str] = ("created_at", "loaded_at")) -> DataFrame:
    """Merge where a stored row is replaced only by a row that is later by
    ``order_cols`` (NULL earliest): a late, older version never overwrites a
    newer one.  Both inputs carry ``order_cols``; the result is one row per key.
    """
    incoming = incoming.where(F.col(key).isNotNull())
    both = incoming if existing is None else existing.unionByName(incoming.select(*existing.columns))
    cols = [c for c in both.columns if c != key]
    return latest_per_key(both, key, cols, order_cols).select(*both.columns)
