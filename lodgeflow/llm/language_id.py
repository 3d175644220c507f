"""Language identification that weighs a text against what is said about it.

For each language, the log-likelihood of a text's letter sequences is added to
those of its declared language and of its address's suffix, and to a prior
from its host.  All but the first come from grouped counts over the whole
table.  A host's prior is smoothed towards that of its domain, and a domain's
towards that of the table, so that few pages say little and many say much.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.tables import bound_batches, read_table, stored

FEATURES = 1 << 14
#: Letter sequences depend on each other; more than this many count no further.
INDEPENDENT = 60
#: Documents that a host or domain must have to outweigh the level above it.
STRENGTH = 10.0
#: Labels that a model may tell apart; each takes a row of FEATURES numbers in every task.
MOST_LANGUAGES = 1000


@dataclass(frozen=True)
class TextModel:
    """Log-probabilities of hashed three-byte sequences, one row per language."""

    languages: list[str]
    scores: np.ndarray


_KIND = np.arange(256, dtype=np.uint32)
_KIND[65:91] += 32                      # one case for ASCII letters
_KIND[[*range(0, 65), *range(91, 97), *range(123, 128)]] = 32   # anything else in ASCII parts words


def features(text: str | None) -> np.ndarray:
    """Hashed three-byte sequences of the letters of a whole text; none if it has no letters."""
    data = _KIND[np.frombuffer(f" {text or ''} ".encode("utf-8", "surrogatepass"), np.uint8)]
    data = data[np.concatenate(([True], (data[1:] != 32) | (data[:-1] != 32)))]
    if len(data) < 3:
        return np.empty(0, np.int64)
    mixed = (data[:-2] * np.uint32(65536) + data[1:-1] * np.uint32(256) + data[2:]) * np.uint32(0x9E3779B1)
    return (mixed >> np.uint32(18)).astype(np.int64)


def fit_text_model(labelled: DataFrame, language_column: str = "lang", text_column: str = "text",
                   sample: int = 2000) -> TextModel:
    """Count letter sequences by language in labelled documents.

    Every language that any document with a text is labelled with takes part,
    with all its distinct texts or, if it has more, with about ``sample`` of
    them, chosen by a hash of the text.  Labels are compared in lower case and
    without outer blanks.  More than ``MOST_LANGUAGES`` of them stop the job:
    such a column holds something else than languages.
    """
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for language, text in zip(batch["language"], batch["text"]):
                counts.setdefault(language, np.zeros(FEATURES, np.int64)).__iadd__(np.bincount(features(text), minlength=FEATURES))
        for language, all_ in counts.items():
            seen = np.flatnonzero(all_)
            yield pd.DataFrame({"language": language, "feature": seen, "n": all_[seen]})

    bound_batches(labelled.sparkSession)
    label = F.nullif(F.lower(F.trim(language_column)), F.lit(""))
    texts = (labelled.where(label.isNotNull() & F.col(text_column).isNotNull())
             .select(label.alias("language"), F.col(text_column).alias("text"))
             .withColumn("hash", F.xxhash64("text", F.lit(3))))
    sizes = {r.language: r.n for r in texts.groupBy("language").agg(
        F.approx_count_distinct("hash").alias("n")).limit(MOST_LANGUAGES + 1).collect()}
    if len(sizes) > MOST_LANGUAGES:
        raise ValueError(f"{language_column} has more than {MOST_LANGUAGES} different labels; clean it before learning from it")
    languages = sorted(sizes)
    # Hashes are spread evenly, so a limit on them takes the same share of a language's distinct texts.
    limits = {language: int(2**64 * sample / n) - 2**63 for language, n in sizes.items() if n > 1.1 * sample}
    chosen = texts
    if limits:
        limit = F.create_map(*[F.lit(x) for pair in limits.items() for x in pair])
        chosen = texts.where(F.coalesce(F.col("hash") < F.try_element_at(limit, F.col("language")), F.lit(True)))
    chosen = chosen.groupBy("language", "hash").agg(F.first("text").alias("text")).select("language", "text")
    found = (chosen.mapInPandas(count, "language string, feature int, n long").groupBy("language", "feature")
             .agg(F.sum("n").alias("n")).groupBy("language").agg(F.collect_list(F.struct("feature", "n")).alias("seen"))
             .select("language", "seen.feature", "seen.n"))
    counts = np.full((len(languages), FEATURES), 0.1)
    for row in found.collect():
        counts[languages.index(row.language), row.feature] += row.n
    return TextModel(languages, np.log(counts / counts.sum(axis=1, keepdims=True)))


def _text_scores(model: TextModel):
    def score(texts: pd.Series) -> pd.Series:
        found = []
        for text in texts:
            seen = features(text)
            if len(seen):
                counts = np.bincount(seen, minlength=FEATURES)
                mean = model.scores @ counts / len(seen)
                found.append((mean - mean.max()) * min(len(seen), INDEPENDENT))
            else:
                found.append(None)
        return pd.Series(found)
    return F.pandas_udf(score, "array<double>")


def identify(docs: DataFrame, model: TextModel, key: Column, text: Column, declared: Column | None = None,
             suffix: Column | None = None, host: Column | None = None, domain: Column | None = None,
             confidence: float = 0.5) -> DataFrame:
    """Find the most probable language of every row of ``docs``.

    Evidence that is null says nothing.  Returns key, language, probability
    and accepted.  Texts without a single letter have no language (null) and
    aren't accepted, nor are those whose best language is less probable than
    ``confidence``.  Repeated rows are judged alike.
    """
    bound_batches(docs.sparkSession)
    if not model.languages:
        return docs.select(key.alias("key"), F.lit(None).cast("string").alias("language"),
                           F.lit(None).cast("double").alias("probability"), F.lit(False).alias("accepted"))
    value = lambda c: (F.lit(None) if c is None else c).cast("string")
    rows = stored(docs.select(key.alias("key"), value(declared).alias("declared"), value(suffix).alias("suffix"),
                              value(host).alias("host"), value(domain).alias("domain"),
                              _text_scores(model)(text).alias("scores")), "language-scores")
    best = F.array_position("scores", F.array_max("scores"))
    counts = F.array(*[F.count_if(best == i + 1).cast("double") for i in range(len(model.languages))])
    total = rows.agg(counts.alias("n")).first().n
    share = F.array(*[F.lit((n + 1) / (sum(total) + len(total))) for n in total])

    def smoothed(counted: Column, above: Column) -> Column:
        size = F.aggregate(counted, F.lit(0.0), lambda a, b: a + b)
        return F.zip_with(counted, above, lambda n, p: (n + STRENGTH * p) / (size + STRENGTH))

    for name in ("declared", "suffix"):   # how often each language's documents say this
        said = rows.where(f"{name} is not null").groupBy(name).agg(counts.alias("n"))
        likely = F.zip_with("n", F.array(*map(F.lit, total)), lambda n, all_: F.ln((n + 0.1) / (all_ + 1.0)))
        rows = rows.join(said.select(name, likely.alias(f"by_{name}")), name, "left")
    domains = rows.where("domain is not null").groupBy("domain").agg(counts.alias("n"))
    hosts = rows.where("host is not null").groupBy("host").agg(counts.alias("n"))
    rows = (rows.join(domains.select("domain", smoothed(F.col("n"), share).alias("of_domain")), "domain", "left")
            .join(hosts.withColumnRenamed("n", "of_host"), "host", "left"))
    prior = F.coalesce("of_domain", share)
    prior = F.when(F.col("of_host").isNotNull(), smoothed(F.col("of_host"), prior)).otherwise(prior)
    fused = F.zip_with("scores", prior, lambda a, p: a + F.ln(p))
    for name in ("by_declared", "by_suffix"):
        fused = F.when(F.col(name).isNotNull(), F.zip_with(fused, F.col(name), lambda a, b: a + b)).otherwise(fused)
    rows = rows.select("key", fused.alias("fused")).withColumn("most", F.array_max("fused"))
    spread = F.aggregate("fused", F.lit(0.0), lambda a, b: a + F.exp(b - F.col("most")))
    names = F.array(*map(F.lit, model.languages))
    return rows.select(
        "key", F.get(names, (F.array_position("fused", F.col("most")) - 1).cast("int")).alias("language"),
        (1 / spread).alias("probability")).withColumn(
        "accepted", F.coalesce(F.col("probability") >= confidence, F.lit(False)))


def identify_documents(docs: DataFrame, sample: int = 2000, key: Column | None = None) -> DataFrame:
    """Languages of documents (doc_id, text, lang, source): lang is what they declare, source their host.

    ``key`` tells the result's rows apart and is by default the id.
    """
    model = fit_text_model(docs, sample=sample)
    return identify(docs, model, F.col("doc_id") if key is None else key, F.col("text"),
                    declared=F.col("lang"), host=F.col("source"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every one of ``documents``, and whether it is clear enough to keep the document."""
    return identify_documents(read_table(spark, folder, "documents")).withColumnRenamed("key", "doc_id")


def web_page_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every one of ``pages``, from its visible text, html attribute and address."""
    pages = read_table(spark, folder, "pages")
    host = F.nullif(F.regexp_extract("url", "^[a-z]+://([^/:?#]+)", 1), F.lit(""))
    visible = F.regexp_replace(F.regexp_replace("html", "(?is)<(script|style)\\b.*?</\\1>|<!--.*?-->", " "), "<[^>]*>|&\\w+;", " ")
    found = identify(
        pages, fit_text_model(read_table(spark, folder, "documents")), F.col("page_id"), visible,
        declared=F.nullif(F.lower(F.regexp_extract("html", "(?i)<html[^>]*\\blang=\"?([a-z]+)", 1)), F.lit("")),
        suffix=F.substring_index(host, ".", -1), host=host, domain=F.substring_index(host, ".", -2))
    return found.withColumnRenamed("key", "page_id")
