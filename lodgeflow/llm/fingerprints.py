"""Context-triggered piecewise fingerprints of documents.

A rolling hash over the last eight bytes decides where a chunk ends, so an
edit moves only the boundaries near it.  A fingerprint lists two symbols of
every chunk's checksum at a block size chosen by the text's length and at the
next larger one: ``level:chunks:chunks of double size``.  Two fingerprints are
compared at a block size that both have, by the edit distance of their chunks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.tables import bound_batches, read_table

_LETTERS = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/"
_SYMBOLS = [a + b for a in _LETTERS for b in _LETTERS]
_FACTOR = 0x9E3779B1
#: Chunks have 2**level bytes on average; a text has 32 to 64 of them.
_LEAST_LEVEL, _MOST_LEVEL = 2, 30


def _boundaries(data: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Ends of possible chunks, and the hash that says up to which level each holds."""
    rolled = np.frombuffer(data, np.uint8).astype(np.uint32) + np.uint32(1)
    for width in (1, 2, 4):   # windows of 2, 4 and then 8 bytes
        if len(rolled) <= width:
            return np.empty(0, np.int64), np.empty(0, np.uint32)
        rolled = rolled[width:] + rolled[:-width] * np.uint32(pow(_FACTOR, width, 2**32))
    rolled ^= rolled >> np.uint32(15)
    rolled *= np.uint32(0x85EBCA6B)
    rolled ^= rolled >> np.uint32(13)
    ends = np.flatnonzero((rolled & np.uint32((1 << _LEAST_LEVEL) - 1)) == 0)
    return ends + 8, rolled[ends]


def fingerprint(text: str | None) -> str:
    """The fingerprint of a whole text; null counts as empty."""
    data = (text or "").encode("utf-8", "surrogatepass")
    ends, hashes = _boundaries(data)

    def cuts(level: int) -> np.ndarray:
        return ends[(hashes & np.uint32((1 << level) - 1)) == 0]

    level = max(_LEAST_LEVEL, (len(data) // 64).bit_length())
    # Texts that repeat themselves can have far too many or too few boundaries.
    while level < _MOST_LEVEL and len(cuts(level)) > 256:
        level += 1
    while level > _LEAST_LEVEL and len(cuts(level)) < 8:
        level -= 1

    def chunks(at: np.ndarray) -> str:
        edges = [0, *at.tolist()]
        if edges[-1] < len(data):
            edges.append(len(data))
        return "".join(_SYMBOLS[crc32(data[a:b]) & 4095] for a, b in zip(edges, edges[1:]))

    return f"{level}:{chunks(cuts(level))}:{chunks(cuts(level + 1))}"


def _common_chunks(a: list[str], b: list[str]) -> int:
    """Length of the longest common subsequence, all of ``a`` at a time as bits of a number."""
    places: dict[str, int] = {}
    for i, chunk in enumerate(a):
        places[chunk] = places.get(chunk, 0) | 1 << i
    everything = (1 << len(a)) - 1
    rest = everything
    for chunk in b:
        if chunk in places:
            met = rest & places[chunk]
            rest = (rest + met | rest - met) & everything
    return len(a) - rest.bit_count()


def likeness(a: str, b: str) -> float:
    """1 - (inserted + deleted chunks) / all chunks, at a block size both have; 0 if there is none."""
    if a == b:
        return 1.0
    (level_a, fine_a, coarse_a), (level_b, fine_b, coarse_b) = a.split(":"), b.split(":")
    step = int(level_a) - int(level_b)
    if abs(step) > 1:
        return 0.0
    x, y = {0: (fine_a, fine_b), 1: (fine_a, coarse_b), -1: (coarse_a, fine_b)}[step]
    if not x or not y:
        return 0.0
    x, y = ([s[i:i + 2] for i in range(0, len(s), 2)] for s in (x, y))
    return 2 * _common_chunks(x, y) / (len(x) + len(y))


def fingerprinted(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a column fingerprint of the whole texts."""
    return docs.withColumn("fingerprint", F.pandas_udf(
        lambda texts: texts.map(fingerprint), "string")(F.col(text_column)))


def with_successors(docs: DataFrame, id_column: str, ranges: int) -> DataFrame:
    """Deal documents into ``ranges`` ranges of ascending ids, each closed by its successor.

    Adds range (int) and visiting (boolean).  The first document of every
    range also visits the range before it (the first of all visits the last),
    so that every document's successor is in its own range.  Only the ranges'
    limits, one id each, come to the driver.
    """
    ident = F.coalesce(F.col(id_column).cast("long"), F.lit(-2**63))
    limits = docs.select(ident.alias("i")).agg(
        F.min("i"), F.percentile_approx("i", [k / ranges for k in range(1, ranges)] or [0.5], 100 * ranges)).first()
    starts = sorted({limits[0], *limits[1]}) if limits[0] is not None else [0]
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(starts).bit_length()))])
    known = F.lit(starts).cast("array<long>")

    def further(at: Column, step: Column) -> Column:   # binary search for the last start not above the id
        return F.when((at + step <= len(starts)) & (F.get(known, at + step - 1) <= ident), at + step).otherwise(at)

    own = F.aggregate(steps, F.lit(0), further) - 1
    here = F.struct(own.alias("range"), F.lit(False).alias("visiting"))
    before = F.struct(F.pmod(own - 1, F.lit(len(starts))).alias("range"), F.lit(True).alias("visiting"))
    places = F.when(F.get(known, own) == ident, F.array(here, before)).otherwise(F.array(here))
    return docs.select("*", F.explode(places).alias("place")).select("*", "place.range", "place.visiting").drop("place")


def _compared_with_next(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For rows sorted by range: fingerprints of each text, of its edited text, and their likeness."""
    held = None   # the last document, whose successor is still to come: range, visiting, id, text, fingerprint
    for batch in batches:
        rows = []
        for place, visiting, ident, text in zip(batch["range"], batch["visiting"], batch["doc_id"], batch["text"]):
            text = text or ""
            now = (place, visiting, ident, text, fingerprint(text))
            if held and held[0] == place and not held[1]:
                _, _, before, old, mark = held
                cut = len(old) // 4
                edited = old[:len(old) - cut] + text[:cut]
                edited_mark = fingerprint(edited)
                rows.append((before, len(old), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
                             mark, edited_mark, likeness(mark, edited_mark), likeness(mark, now[4])))
            held = now
        yield pd.DataFrame(rows, columns=["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint",
                                          "near_edited", "near_next"]).astype({"doc_id": "Int64"})


def compare_with_successors(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Fingerprint every text and an edited copy of it, and tell how alike they are.

    The edited copy has its last quarter of characters replaced by the first
    as many of the next document in the order of ids; the first follows the
    last.  near_next compares a text with that next document.  Null texts
    count as empty; rows without an id come first; rows with the same id
    follow each other in the order of their texts' hashes.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    docs = docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
    return (with_successors(docs, "doc_id", 4 * partitions)
            .repartition(partitions, "range")
            .sortWithinPartitions("range", "visiting", "doc_id", F.xxhash64("text"))
            .mapInPandas(_compared_with_next, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
                         "edited_fingerprint string, near_edited double, near_next double"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of ``documents`` and how they stand an edit of a quarter of the text."""
    return compare_with_successors(read_table(spark, folder, "documents"))
