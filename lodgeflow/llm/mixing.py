"""Mixing sources to target weights by Poisson replication.

Every source gets a repetition rate, the mean number of copies of each of its
documents that gives the source its target share.  A document's number of
copies is the Poisson quantile, at that mean, of a number between 0 and 1
drawn from a seeded hash of the document.  So the mix needs no coordination
between tasks and a rerun gives the same copies.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.tables import read_table, stored


def poisson_limits(mean: Column) -> Column:
    """Cumulative Poisson probabilities of 0, 1, 2, ... copies, far into the tail."""
    tail = F.ceil(mean + 12 * F.sqrt(mean) + 20).cast("int")
    start = F.struct((-mean).alias("log"), F.array(F.exp(-mean)).alias("sums"))
    step = lambda sums, log: F.struct(log.alias("log"), F.concat(
        sums, F.array(F.element_at(sums, -1) + F.exp(log))).alias("sums"))
    return F.aggregate(F.sequence(F.lit(1), tail), start,
                       lambda state, k: step(state["sums"], state["log"] + F.ln(mean) - F.ln(k)),
                       lambda state: state["sums"])


def source_rates(docs: DataFrame, weights: dict[str, float] | None = None, power: float = 0.7,
                 volume: float = 1.0, source_column: str = "source", text_column: str = "text") -> DataFrame:
    """(source, rate): copies per document that bring each source to its weight.

    Shares are counted in characters, and the mix has ``volume`` times the
    characters of the input.  Without ``weights`` a source weighs its size to
    the power of ``power``, which favours small sources.  Sources that
    ``weights`` doesn't name, and sources without text, keep one copy.
    """
    sizes = stored(docs.groupBy(F.col(source_column).alias("source"))
                   .agg(F.coalesce(F.sum(F.length(text_column)), F.lit(0)).alias("chars")), "sources")
    if weights is None:
        weight = F.when(F.col("chars") > 0, F.pow("chars", F.lit(power)))
    else:
        weight = F.element_at(F.create_map(*[F.lit(x) for pair in weights.items() for x in pair]), F.col("source"))
        weight = F.when(F.col("chars") > 0, weight.cast("double"))
    sizes = sizes.withColumn("weight", weight)
    total = sizes.where("weight is not null").agg(F.sum("chars"), F.sum("weight")).first()
    if not total[1]:
        return sizes.select("source", F.lit(1.0).alias("rate"))
    rate = F.col("weight") / total[1] * total[0] * volume / F.col("chars")
    return sizes.select("source", F.coalesce(rate, F.lit(1.0)).alias("rate"))


def mix_sources(docs: DataFrame, rates: DataFrame, seed: int = 1, id_column: str = "doc_id",
                source_column: str = "source", text_column: str = "text") -> DataFrame:
    """Repeat documents at their source's rate and shuffle the copies over all partitions.

    Returns the columns of ``docs`` plus copy (from 0), which replaces one of that name.  A null source is a
    source like others; repeated rows get as many copies each.  Sources are
    joined by name: Spark sends the rates to all tasks if their stored size
    permits, and else splits a source that holds many documents.
    """
    limits = stored(rates.select(F.col("source").alias("_source"), F.when(
        F.col("rate") > 0, poisson_limits(F.col("rate"))).otherwise(F.array(F.lit(1.0))).alias("_limits")), "rates")
    number = F.xxhash64(F.lit(seed), F.col(id_column), F.col(text_column))
    drawn = F.shiftrightunsigned(number, 11) / F.lit(2.0**53)
    packed = docs.select(F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("_doc"),
                         F.col(source_column).alias("_own"), drawn.alias("_drawn"), number.alias("_number"))
    joined = packed.join(limits, F.col("_own").eqNullSafe(F.col("_source")))
    copies = F.size(F.filter("_limits", lambda limit: limit <= F.col("_drawn")))
    place = F.xxhash64(F.lit(seed + 1), F.col("_number"), F.col("_copy"))
    return (joined.select("_doc", "_number", F.posexplode(F.array_repeat(F.lit(0), copies)).alias("_copy", "_zero"))
            .withColumn("_place", place).repartition("_place").sortWithinPartitions("_place")
            .select(*[F.col("_doc").getField(c).alias(c) for c in docs.columns if c != "copy"], F.col("_copy").alias("copy")))


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """``documents`` mixed so that a source's share follows its size to the power of 0.7."""
    docs = read_table(spark, folder, "documents")
    return mix_sources(docs, source_rates(docs))
