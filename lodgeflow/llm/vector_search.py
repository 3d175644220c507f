"""Exact search for the vectors with the highest inner product.

Candidates are indexed in blocks.  Within a block every dimension's postings
are grouped into segments of nearly equal value, so that all entries of a
segment add nearly the same amount (their impact) to a query's scores.  A
query works through the segments from the largest impact to the smallest.  It
stops only once the bounds on what is still missing prove that few candidates
can be among the best, and then scores exactly these.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.tables import bound_batches, read_table

#: Candidates and queries that meet in one task.
CANDIDATES, QUERIES = 8192, 1024
#: Values that share a segment.
WIDTH = 4


class ImpactIndex:
    """Postings of the rows of a whole-number matrix, in segments of equal impact."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        levels = vectors // WIDTH
        order = np.lexsort((levels.T.ravel(), np.repeat(np.arange(vectors.shape[1]), len(vectors))))
        dimensions, self.members = np.divmod(order, len(vectors))
        values = levels.T.ravel()[order]
        new = np.flatnonzero(np.concatenate(([True], (np.diff(values) != 0) | (np.diff(dimensions) != 0))))
        self.starts, self.ends = new, np.concatenate((new[1:], [len(order)]))
        self.dimensions, self.values = dimensions[new], values[new] * WIDTH + (WIDTH - 1) / 2

    def best(self, query: np.ndarray, count: int) -> np.ndarray:
        """Rows that may have one of the ``count`` highest scores; all others are proven not to."""
        impacts = query[self.dimensions] * self.values
        order = np.argsort(-np.abs(impacts))
        sizes = (self.ends - self.starts)[order]
        done = np.cumsum(sizes)
        slack = np.abs(query).sum() * (WIDTH - 1) / 2   # segments hold values up to this far from theirs
        scores, at = np.zeros(len(self.vectors)), 0
        possible = np.arange(len(self.vectors))
        for share in (0.3, 0.5, 0.7, 0.85, 1.0):
            upto = int(np.searchsorted(done, share * done[-1], "left")) + 1
            some, length = order[at:upto], sizes[at:upto]
            offsets = np.repeat(self.starts[some] - np.cumsum(length) + length, length) + np.arange(length.sum())
            scores += np.bincount(self.members[offsets], np.repeat(impacts[some], length), len(scores))
            at = upto
            most, least = np.zeros(len(query)), np.zeros(len(query))
            np.maximum.at(most, self.dimensions[order[at:]], impacts[order[at:]])
            np.minimum.at(least, self.dimensions[order[at:]], impacts[order[at:]])
            if len(scores) > count:
                surely = np.partition(scores, -count)[-count] + least.sum() - slack
                possible = np.flatnonzero(scores + most.sum() + slack >= surely)
            if len(possible) <= len(scores) // 50 or at >= len(order):
                break
        return possible


def _search(count: int):
    def run(block: pd.DataFrame) -> pd.DataFrame:
        width = max(map(len, block["vector"]))
        vectors = np.zeros((len(block), width), np.int64)   # shorter vectors lack the last dimensions
        for row, vector in zip(vectors, block["vector"]):
            row[:len(vector)] = vector
        asks = block["asks"].to_numpy()
        ids, found = block["vec_id"].to_numpy()[~asks], []
        if len(ids) and width:
            index = ImpactIndex(vectors[~asks])
            for query_id, query in zip(block["vec_id"].to_numpy()[asks], vectors[asks]):
                rows = index.best(query, count + 1)   # one more, as the query may find itself
                rows = rows[ids[rows] != query_id]
                scores = index.vectors[rows] @ query
                for i in np.lexsort((ids[rows], -scores))[:count]:
                    found.append((query_id, ids[rows[i]], scores[i]))
        return pd.DataFrame(found, columns=["query_id", "vec_id", "score"], dtype="int64")
    return run


def nearest_vectors(vectors: DataFrame, is_query, count: int = 5, id_column: str = "vec_id",
                    vector_column: str = "embedding", scale: int = 256) -> DataFrame:
    """The ``count`` best matches of every row for which ``is_query`` holds, among all other rows.

    Components count as floor(``scale`` * x).  Returns query_id, rank (from 1),
    vec_id and score, ties going to the smaller id.  Rows without an id, null
    vectors and vectors with a null or non-finite component take no part;
    equal rows count once.  Queries and candidates meet in blocks of bounded
    size, and a block returns no more than ``count`` rows for each query.
    """
    bound_batches(vectors.sparkSession)
    usable = F.forall(vector_column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.where(F.col(id_column).isNotNull() & usable).select(
        F.col(id_column).cast("long").alias("vec_id"),
        F.transform(vector_column, lambda x: F.floor(x.cast("double") * scale)).alias("vector"),
        F.coalesce(is_query, F.lit(False)).alias("asks")).distinct()
    sizes = vectors.agg(F.count("*"), F.count_if(is_query)).first()
    blocks, groups = (max(1, math.ceil(n / most)) for n, most in zip(sizes, (CANDIDATES, QUERIES)))
    deal = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    spread = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    candidates = rows.withColumn("asks", F.lit(False)).withColumn("block", deal(blocks)).withColumn("group", spread(groups))
    queries = rows.where("asks").withColumn("group", deal(groups)).withColumn("block", spread(blocks))
    found = (candidates.unionByName(queries).groupBy("block", "group")
             .applyInPandas(_search(count), "query_id long, vec_id long, score long"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five best matches in ``embeddings`` of every fiftieth vector."""
    return nearest_vectors(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)
