"""How much the sources of a language differ in the words they use.

Every source of a language is compared with every other one over the
language's common terms.  The comparison is a cube with two axes of sources
and one of terms, cut into cells.  A task gets the slices of a cell: the term
shares of its two blocks of sources within its block of terms.  It adds up
what these terms contribute to the divergence of each pair, and the parts are
then summed along the axis of terms.  No task holds a whole source or the
whole vocabulary, and a large source only means larger counts.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lodgeflow.llm.tables import bound_batches, read_table, stored

#: Sources and terms along the edges of a cell.
SOURCES, TERMS = 64, 1024
#: Distinct terms that a task counts before it hands on their sums.
HELD = 400_000

# Letters and everything beyond ASCII form terms; A-Z become lower case, all else separates.
_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c > 127 else 32 for c in range(256))


def _count_terms(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Partial sums of each source's terms; an empty term stands for the source itself."""
    held: dict[tuple[str, str], tuple[Counter, Counter]] = {}

    def sums() -> Iterator[pd.DataFrame]:
        for (lang, source), (uses, documents) in held.items():
            yield pd.DataFrame({"lang": lang, "source": source, "term": list(uses), "uses": list(uses.values()),
                                "documents": [documents[term] for term in uses]})
        held.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"]):
            uses, documents = held.setdefault((lang, source), (Counter({b"": 0}), Counter()))
            terms = text.translate(_TERM_BYTES).split()
            uses.update(terms)
            documents.update(set(terms))
        if sum(len(uses) for uses, _ in held.values()) > HELD:
            yield from sums()
    yield from sums()


def _share(uses: str, total: str) -> Column:
    """A term's smoothed share in billionths, exactly: 1 + floor(10^9 (uses + 2) / (total + 2 terms))."""
    whole = lambda name: f"cast({name} AS decimal(28, 0))"
    return F.when(F.col("terms") > 0, F.expr(
        f"1 + 1000000000BD * ({whole(uses)} + 2) div nullif({whole(total)} + 2 * terms, 0)")).otherwise(1).cast("long")


def _difference(p, q):
    return (p - q) ** 2 // (p + q)


def _cell(cell: pd.DataFrame) -> pd.DataFrame:
    """What the terms of a cell contribute to the divergence of its pairs of sources.

    Terms that neither block uses aren't listed.  Their contribution depends on
    the pair alone: one cell of each pair adds it for the whole vocabulary, and
    every cell takes it off for the terms that it lists.
    """
    is_source = (cell["term"].str.len() == 0).to_numpy()
    sources, entries = cell[is_source], cell[~is_source]
    codes, terms = pd.factorize(entries["term"])
    unused = sources["share"].to_numpy()
    shares = np.repeat(unused[:, None], len(terms), axis=1)
    shares[pd.Index(sources["source"]).get_indexer(entries["source"]), codes] = entries["share"]
    names, blocks = sources["source"].to_numpy(), sources["block"].to_numpy()
    row, column = cell["row"].iloc[0], cell["column"].iloc[0]
    unlisted = sources["vocabulary"].iloc[0] - len(terms)
    found = []
    for i in np.flatnonzero(blocks == row):
        others = np.flatnonzero(blocks == column)
        others = others[others > i] if row == column else others
        values = _difference(shares[i], shares[others]).sum(axis=1) + unlisted * _difference(unused[i], unused[others])
        found.append(pd.DataFrame({"lang": cell["lang"].iloc[0], "source": names[i], "item": names[others], "value": values}))
    return pd.concat(found) if found else pd.DataFrame(columns=["lang", "source", "item", "value"])


def source_divergences(docs: DataFrame, min_documents: int = 10, top_terms: int = 10) -> DataFrame:
    """Divergences between the sources of each language, and each source's most telling terms.

    Takes text, lang and source, of which null counts as ''.  A language keeps
    the terms that at least ``min_documents`` of its rows use; repeated rows
    count as often as they occur.  Returns lang, source, part, item, value and
    rank (from 1, the highest value first, ties by item):

    - part 'pair': every other source of the language with its divergence, a
      symmetric chi-square distance of the smoothed term shares.  It is 0 for
      all pairs if the language keeps no terms.
    - part 'term': the ``top_terms`` terms that the source uses more than its
      language does.

    Sources without terms take part.  An empty table gives no rows.
    """
    bound_batches(docs.sparkSession)
    text = lambda name: F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name)
    rows = docs.select(text("lang"), text("source"), text("text").cast("binary").alias("text"))
    counts = stored(rows.mapInPandas(_count_terms, "lang string, source string, term binary, uses long, documents long")
                    .groupBy("lang", "source", "term").agg(F.sum("uses").alias("uses"), F.sum("documents").alias("documents")),
                    "term-counts")
    is_source = F.length("term") == 0
    vocabulary = (counts.where(~is_source).groupBy("lang", "term")
                  .agg(F.sum("uses").alias("lang_uses"), F.sum("documents").alias("documents"))
                  .where(F.col("documents") >= min_documents).drop("documents"))
    kept = stored(counts.drop("documents").where(~is_source).join(vocabulary, ["lang", "term"]), "kept-terms")

    totals = kept.groupBy("lang", "source").agg(F.sum("uses").alias("total"))
    languages = (kept.groupBy("lang", "term").agg(F.max("lang_uses").alias("uses"))
                 .groupBy("lang").agg(F.count("*").alias("terms"), F.sum("uses").alias("lang_total")))
    sources = counts.where(is_source).select("lang", "source")
    blocks = lambda count, most: F.greatest(F.ceil(count / most), F.lit(1)).cast("int")
    sources = stored(
        sources.join(sources.groupBy("lang").agg(F.count("*").alias("sources")), "lang")
        .join(totals, ["lang", "source"], "left").join(languages, "lang", "left")
        .na.fill(0, ["total", "terms", "lang_total"])
        .withColumns({"blocks": blocks(F.col("sources"), SOURCES), "term_blocks": blocks(F.col("terms"), TERMS)})
        .withColumn("block", F.pmod(F.xxhash64("source"), "blocks").cast("int")), "sources")
    shares = kept.join(sources, ["lang", "source"]).withColumn("share", _share("uses", "total"))

    entries = shares.select("lang", "source", "block", "blocks", "term", "share", F.lit(0).cast("long").alias("vocabulary"),
                            F.pmod(F.xxhash64("term"), "term_blocks").cast("int").alias("term_block"))
    marks = (sources.withColumn("uses", F.lit(0)).withColumn("share", _share("uses", "total"))
             .withColumn("term_block", F.explode(F.sequence(F.lit(0), F.col("term_blocks") - 1)))
             .select("lang", "source", "block", "blocks", F.lit(b"").alias("term"), "share",
                     F.when(F.col("term_block") == 0, F.col("terms")).otherwise(0).alias("vocabulary"), "term_block"))
    pairs = (entries.unionByName(marks).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
             .withColumns({"row": F.least("block", "other"), "column": F.greatest("block", "other")}).drop("blocks", "other")
             .groupBy("lang", "row", "column", "term_block")
             .applyInPandas(_cell, "lang string, source string, item string, value long")
             .groupBy("lang", "source", "item").agg(F.sum("value").alias("value")))
    both = F.explode(F.array(F.struct("source", "item"), F.struct(F.col("item").alias("source"), F.col("source").alias("item"))))
    pairs = pairs.select("lang", both.alias("pair"), "value").select("lang", "pair.*", "value")

    terms = (shares.withColumn("lang_share", _share("lang_uses", "lang_total")).where("share > lang_share")
             .select("lang", "source", F.col("term").cast("string").alias("item"),
                     F.expr("(share - lang_share) * (share - lang_share) div (share + lang_share)").alias("value")))
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    ranked = lambda found, part: found.withColumns({"part": F.lit(part), "rank": rank})
    return (ranked(pairs, "pair").unionByName(ranked(terms, "term").where(F.col("rank") <= top_terms))
            .select("lang", "source", "part", "item", "value", "rank"))


def document_source_divergences(spark: SparkSession, folder: str) -> DataFrame:
    """Divergences between the sources of ``documents``, and their most telling terms."""
    return source_divergences(read_table(spark, folder, "documents"))
