"""Groups of near-duplicate documents, found with SetSketch registers.

1. Each text becomes a set of word shingles and a sketch of it.  Texts with
   equal sets form one class; from here on only classes are compared.
2. Bands of register values are hashed.  In each band bucket every class is
   paired with the bucket's first class only, never with all others.
3. The most likely similarity, given both sketches and set sizes, drops pairs
   that are far below the threshold; the others are confirmed on full sets.
4. Buckets that still hold several components may hide links between members
   that both differ from the first class.  Two sets at the threshold always
   share one of their rarest shingles, so members that share none of these
   with another component are done: pages of one template, for instance, which
   have only the template in common.  The rest outside the largest component
   are compared with all others, exactly, in blocks of bounded size.

The registers' bands miss a pair that is just at the threshold with a
probability of less than one in a million.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.components import connected_components, joined_components
from lodgeflow.llm.shingles import SetSketch, jaccard_counts, shingle_set
from lodgeflow.llm.tables import bound_batches, join_large_keys, numbered, read_table, stored

REGISTERS = 120
#: Standard deviations of the estimate within which a pair is still confirmed on full sets.
MARGIN = 5
#: Members on either side of a block in the exact comparison.
BLOCK = 1000
#: Shingles are counted in 2**COUNTER_BITS counters, which tell common ones from rare ones.
COUNTER_BITS = 16


def band_width(percent: int) -> int:
    """The widest band for which fewer than one in a million pairs at the threshold are missed."""
    share = percent / 100
    return next(r for r in (12, 10, 8, 6, 5, 4, 3, 2, 1)
                if (1 - share ** r) ** (REGISTERS // r) < 1e-6 or r == 1)


def _sketches(words: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = SetSketch(REGISTERS)
        for batch in batches:
            sizes, nodes, registers = [], [], []
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                sizes.append(len(shingles))
                nodes.append(xxhash.xxh3_64_intdigest(shingles.tobytes()) - 2**63 if len(shingles) else None)
                registers.append(sketch.registers(shingles).tobytes() if len(shingles) else None)
            yield pd.DataFrame({"row": batch["row"], "id": batch["id"], "has_id": batch["has_id"], "n_shingles": sizes,
                                "node": pd.array(nodes, "Int64"), "registers": registers})
    return run


def _likely(percent: int):
    """Drop pairs whose sketches make a similarity at the threshold implausible."""
    least = percent / 100 - MARGIN * math.sqrt(percent / 100 * (1 - percent / 100) / REGISTERS)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sketch = SetSketch(REGISTERS)
        for batch in batches:
            if len(batch):
                a, b = (np.frombuffer(b"".join(batch[c]), np.uint16).reshape(-1, REGISTERS) for c in ("ra", "rb"))
                found = sketch.similarity(a, b, batch["na"].to_numpy(float), batch["nb"].to_numpy(float))
                yield batch.loc[found >= least, ["a", "b", "row_a", "row_b"]]
    return run


def _confirmed(words: int, percent: int):
    """Keep pairs whose full shingle sets reach the threshold."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        last, first_set = None, None
        for batch in batches:
            keep = []
            for b, text_a, text_b in zip(batch["b"], batch["text_a"], batch["text_b"]):
                if b != last:
                    last, first_set = b, shingle_set(text_b, words)
                common, union = jaccard_counts(shingle_set(text_a, words), first_set)
                keep.append(100 * common >= percent * union)
            yield batch.loc[keep, ["a", "b"]]
    return run


def _counters(shingles: np.ndarray) -> np.ndarray:
    return (shingles >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def _shingle_counts(words: int):
    """How many texts of a task have a shingle in each counter."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch["text"]:
                np.add.at(counts, _counters(shingle_set(text, words)), 1)
        used = np.flatnonzero(counts)
        yield pd.DataFrame({"counter": used, "n": counts[used]})
    return run


def _rarest(words: int, percent: int, counts: np.ndarray):
    """The rarest shingles of each text, as many as must hold a common one.

    Of two sets at the threshold, the larger has a common shingle among its
    first n - ceil(t * n) + 1, and the smaller the same one among its first
    n - ceil(2 * t / (1 + t) * n) + 1 (``short``), in any order of all shingles.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found, short = [np.empty(0, np.uint64)], [np.empty(0, bool)]
            for text in batch["text"]:
                shingles = shingle_set(text, words)
                n = len(shingles)
                first = np.lexsort((shingles, counts[_counters(shingles)]))[:n + (-percent * n) // 100 + 1]
                found.append(shingles[first])
                short.append(np.arange(len(first)) <= n + (-2 * percent * n) // (100 + percent))
            sizes = [len(f) for f in found[1:]]
            yield pd.DataFrame({"shingle": np.concatenate(found).view(np.int64),
                                "node": np.repeat(batch["node"].to_numpy(np.int64), sizes),
                                "component": np.repeat(batch["component"].to_numpy(np.int64), sizes),
                                "short": np.concatenate(short)})
    return run


def _cross_links(words: int, percent: int):
    """Exact links from a block's probes to its other members, one per component."""
    def run(block: pd.DataFrame) -> pd.DataFrame:
        probes, others = block[block["probe"]], block[~block["probe"]]
        links = []
        if len(probes) and len(others):
            sets = [shingle_set(text, words) for text in others["text"]]
            sizes = np.array([len(s) for s in sets])
            values, owners = np.concatenate(sets), np.repeat(np.arange(len(sets)), sizes)
            order = np.argsort(values, kind="stable")
            values, owners = values[order], owners[order]
            nodes, components = others["node"].to_numpy(), others["component"].to_numpy()
            for node, component, text in zip(probes["node"], probes["component"], probes["text"]):
                shingles = shingle_set(text, words)
                low, high = np.searchsorted(values, shingles), np.searchsorted(values, shingles, "right")
                counts = high - low
                hits = np.repeat(low - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                common = np.bincount(owners[hits], minlength=len(sets))
                near = (100 * common >= percent * (sizes + len(shingles) - common)) & (components != component)
                for i in np.flatnonzero(near)[np.unique(components[near], return_index=True)[1]]:
                    links.append((node, nodes[i]))
        return pd.DataFrame(links, columns=["a", "b"], dtype="int64")
    return run


def near_duplicate_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                          words: int = 5, percent: int = 80, row_column: str | None = None) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard
    similarity of at least ``percent`` / 100, and number their components.

    Returns one row per document: row (its number in ``row_column``, which must
    be stored and unique; without that column, rows are numbered here), doc_id,
    n_shingles, component_id (the smallest id of the component; null if no
    member has one) and kept, true for one row of each component: that with the
    smallest id and, of several such rows, the smallest number.  Empty and null
    texts have empty sets and stay alone.  Repeated rows are near duplicates of
    each other, and rows that share an id may belong to different components.
    """
    bound_batches(docs.sparkSession)
    ident = F.col(id_column).cast("long")
    columns = [F.coalesce(ident, F.lit(0)).alias("id"), ident.isNotNull().alias("has_id"), F.col(text_column).alias("text")]
    docs = docs.select(F.col(row_column).alias("row"), *columns) if row_column else numbered(docs.select(*columns), "row")
    sketched = stored(docs.mapInPandas(
        _sketches(words), "row long, id long, has_id boolean, n_shingles long, node long, registers binary"), "sketches")
    classes = stored(sketched.where("node is not null").groupBy("node").agg(
        F.min("row").alias("row"), F.min_by("registers", "row").alias("registers"), F.first("n_shingles").alias("n"),
        F.min(F.struct((~F.col("has_id")).alias("anonymous"), "id", "row")).alias("first"),
        F.count("*").alias("copies")), "classes")

    width = band_width(percent)
    bands = F.array(*[F.xxhash64(F.lit(b), F.expr(f"substring(registers, {2 * width * b + 1}, {2 * width})"))
                      for b in range(REGISTERS // width)])
    banded = classes.select("node", "row", F.explode(bands).alias("band"))
    leaders = (banded.groupBy("band").agg(F.min(F.struct("row", "node")).alias("first"), F.count("*").alias("n"))
               .where("n > 1").select("band", "first"))
    pairs = (banded.join(leaders, "band").where("node <> first.node")
             .select(F.col("node").alias("a"), F.col("first.node").alias("b"),
                     F.col("row").alias("row_a"), F.col("first.row").alias("row_b")).distinct())
    pairs = stored(pairs, "pairs")

    side = lambda s: classes.select(F.col("node").alias(s), F.col("registers").alias(f"r{s}"), F.col("n").alias(f"n{s}"))
    likely = stored(pairs.join(side("a"), "a").join(side("b"), "b").mapInPandas(
        _likely(percent), "a long, b long, row_a long, row_b long"), "likely")
    members = pairs.select(F.col("a").alias("node"), F.col("row_a").alias("row")).unionByName(
        pairs.select(F.col("b").alias("node"), F.col("row_b").alias("row"))).distinct()
    # The members grow with the corpus, so they are never broadcast.
    texts = stored(docs.select("row", "text").join(members.hint("merge"), "row").select("node", "text"), "texts")
    side = lambda s: texts.select(F.col("node").alias(s), F.col("text").alias(f"text_{s}"))
    links = stored(likely.select("a", "b").join(side("a"), "a").join(side("b"), "b")
                   .mapInPandas(_confirmed(words, percent), "a long, b long"), "confirmed")
    found = connected_components(links)
    found = joined_components(found, _remaining_links(pairs, found, texts, words, percent))

    # A component may hold many classes and a class many rows, so both joins spread large keys.
    placed = stored(classes.select("node", "first", "copies").join(found, "node", "left").select(
        "node", "copies", "first", F.coalesce("component", "node").alias("component")), "placed")
    firsts = placed.groupBy("component").agg(F.min("first").alias("first"), F.count("*").alias("size"))
    led = stored(join_large_keys(placed.drop("first"), firsts, "component", "size").select("node", "first", "copies"), "led")
    whole = join_large_keys(sketched.drop("registers"), led, "node", "copies")
    doc_id = F.when(F.col("has_id"), F.col("id"))
    return whole.select(
        "row", doc_id.alias("doc_id"), "n_shingles",
        F.when(F.col("first").isNull(), doc_id).when(~F.col("first.anonymous"), F.col("first.id")).alias("component_id"),
        F.coalesce(F.col("first.row") == F.col("row"), F.lit(True)).alias("kept"))


def _remaining_links(pairs: DataFrame, found: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Links between members of the same buckets that the pairs with the first member didn't show."""
    members = (pairs.select(F.col("b").alias("leader"), F.col("a").alias("node"))
               .unionByName(pairs.select(F.col("b").alias("leader"), F.col("b").alias("node")).distinct())
               .join(found, "node", "left").withColumn("component", F.coalesce("component", "node")))
    # Of two members, one is the first, and these have been compared.
    members = stored(members.join(_mixed(members).where("n > 2").select("leader"), "leader"), "mixed")
    near = _sharing_rare_shingles(members.select("node", "component").distinct().join(texts, "node"), words, percent)
    members = members.join(near, "node", "left_semi")
    split = _mixed(members).select("leader", "largest", F.ceil(F.col("n") / BLOCK).alias("rows"),
                                   F.ceil((F.col("n") - F.col("most")) / BLOCK).alias("columns"))
    members = stored(members.join(split, "leader"), "split")
    cell = lambda count, seed: F.pmod(F.xxhash64("node", F.lit(seed)), F.col(count))
    spread = lambda count: F.explode(F.sequence(F.lit(0), F.col(count) - 1))
    others = members.withColumn("i", cell("rows", 1)).withColumn("j", spread("columns")).withColumn("probe", F.lit(False))
    probes = (members.where("component <> largest").withColumn("j", cell("columns", 2))
              .withColumn("i", spread("rows")).withColumn("probe", F.lit(True)))
    blocks = others.unionByName(probes).select("leader", "i", "j", "node", "component", "probe").join(texts, "node")
    return blocks.groupBy("leader", "i", "j").applyInPandas(_cross_links(words, percent), "a long, b long")


def _mixed(members: DataFrame) -> DataFrame:
    """Buckets with members of several components: their size, and their largest component with its own."""
    return (members.groupBy("leader", "component").agg(F.count("*").alias("n"))
            .groupBy("leader").agg(F.sum("n").alias("n"), F.max("n").alias("most"), F.count("*").alias("parts"),
                                   F.max_by("component", "n").alias("largest"))
            .where("parts > 1"))


def _sharing_rare_shingles(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The nodes of ``texts`` (node, component, text) that may reach the threshold with one of another component."""
    texts = stored(texts.select("node", "component", "text"), "mixed-texts")
    counted = (texts.select("text").mapInPandas(_shingle_counts(words), "counter long, n long")
               .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())   # at most 2**COUNTER_BITS rows
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[counted["counter"].to_numpy(np.int64)] = counted["n"]
    rare = stored(texts.mapInPandas(_rarest(words, percent, counts),
                                    "shingle long, node long, component long, short boolean"), "rare-shingles")
    shared = (rare.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high"),
                                          F.max("short").alias("short"))
              .where("low <> high and short").select("shingle"))
    return rare.join(shared, "shingle", "left_semi").select("node").distinct()


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Components of ``documents`` that share 85 % of their three-word shingles."""
    return near_duplicate_groups(read_table(spark, folder, "documents"), words=3, percent=85).select(
        "doc_id", "n_shingles", "component_id", F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))
