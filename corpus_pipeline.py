"""Prepare a corpus of documents for training, stage by stage.

Each stage takes what the one before it kept (doc_id, text, lang, source,
n_chars) and is stored before the next begins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.bpe import decode_ids, encode_texts, tokenizer_file
from lodgeflow.llm.language_id import identify_documents
from lodgeflow.llm.mixing import mix_sources, source_rates
from lodgeflow.llm.near_duplicates import near_duplicate_groups
from lodgeflow.llm.tables import numbered, read_table, stored


def _without(docs: DataFrame, dropped: DataFrame) -> DataFrame:
    """``docs`` less the rows whose number (_row) is in ``dropped``."""
    return docs.join(stored(dropped, "dropped"), "_row", "left_anti").drop("_row")


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without a recognisable language."""
    docs = numbered(docs, "_row")
    found = identify_documents(docs, key=F.col("_row"))
    return _without(docs, found.where("not accepted").select(F.col("key").alias("_row")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group that shares 80 % of its five-word shingles."""
    docs = numbered(docs, "_row")
    found = near_duplicate_groups(docs, row_column="_row")
    return _without(docs, found.where("not kept").select(F.col("row").alias("_row")))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more than their size, and shuffle them."""
    return mix_sources(docs, source_rates(docs)).drop("copy")


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, with a check that they decode to its text."""
    definition = tokenizer_file()
    encoded = encode_texts(docs, definition)
    return decode_ids(encoded, definition).select("doc_id", "ids", F.size("ids").alias("n_tokens"),
                                                  F.sha2("text", 256).alias("text_sha256"))


STAGES = [
    ("identify languages", identify_languages),
    ("drop near duplicates", drop_near_duplicates),
    ("mix sources", mix),
    ("encode", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
