"""Finding the licence of every file of a source tree.

Whole comments and texts, and single statements in them, are compared with full
licence texts, standard headers and short statements by the cosine of their
TF-IDF vectors, each distinct one once.  Identifiers are taken as they are.  A
file that declares no licence itself inherits that of the licence file in the
nearest directory above it.
"""

from __future__ import annotations

import re
from pathlib import Path

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.tables import stored

#: Statements by which common licences are declared.
TEMPLATES = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0"],
    "BSD-3-Clause": ["Redistribution and use in source and binary forms, with or without modification, are permitted",
                     "Licensed under the BSD 3-Clause License"],
    "CC-BY-4.0": ["This work is licensed under a Creative Commons Attribution 4.0 International License",
                  "Licensed under CC BY 4.0"],
    "CC-BY-NC-4.0": ["This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License",
                     "Licensed under CC BY-NC 4.0"],
    "GPL-3.0": ["This work is licensed under the GNU General Public License, version 3"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT License",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"],
}
for _file in sorted((Path(__file__).parent / "licenses").glob("*.txt")):   # full texts and standard headers
    TEMPLATES.setdefault(_file.name.removesuffix(".txt").removesuffix(".header"), []).append(_file.read_text("utf-8"))
#: A statement without any of these words declares nothing.
CUES = "(?i)licen[cs]e|permission|redistribut"
#: An SPDX expression, up to the end of its line or comment.
IDENTIFIER = r"SPDX-License-Identifier:[ \t]*([\w.+:()-]+(?:[ \t]+(?:AND|OR|WITH)[ \t]+[\w.+:()-]+)*)"
_LINE_COMMENT = r"[ \t]*(?:#|//|--|;|%)"
LICENSE_FILE = r"(?i)^(un)?(licen[cs]e|copying)([.-].*)?$"


def _terms(text: Column) -> Column:
    return F.explode(F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.]+|\.(?!\d)"), lambda t: t != ""))


def _blocks(text: Column) -> Column:
    """The comments of a text and what stands between them; a text without comments is one block."""
    text = F.regexp_replace(text, rf"(?m)^({_LINE_COMMENT}[^\n]*\n)(?!{_LINE_COMMENT})", "$1\u0001")
    text = F.regexp_replace(text, rf"(?m)^(?!{_LINE_COMMENT})([^\n]*\n)(?={_LINE_COMMENT})", "$1\u0001")
    return F.split(text, "\u0001|/\\*|\\*/|<!--|-->|\"\"\"|'''")


def statement_licenses(statements: DataFrame, templates: dict[str, list[str]], least: float) -> DataFrame:
    """(key, license, similarity) of the distinct ``statements`` (key, statement, n: files with it) that match."""
    spark = statements.sparkSession
    total = statements.agg(F.sum("n")).first()[0] or 0
    weigh = lambda df: df.groupBy("key", "term").agg(F.count("*").alias("times"), F.first("n").alias("n"))
    terms = weigh(statements.select("key", "n", _terms(F.col("statement")).alias("term")))
    known = spark.range(1).select(F.inline(F.array(*[
        F.struct(F.lit(name).alias("license"), F.lit(text).alias("template"))
        for name, texts in templates.items() for text in texts])))
    wanted = (known.select("license", F.md5("template").alias("template"), _terms(F.col("template")).alias("term"))
              .groupBy("license", "template", "term").agg(F.count("*").alias("uses")))
    rarity = F.ln((total + 1) / (F.coalesce("files", F.lit(0)) + 1)) + 1
    files = terms.groupBy("term").agg(F.sum("n").alias("files"))
    terms = terms.join(files, "term").select("key", "term", (F.col("times") * rarity).alias("weight"))
    wanted = wanted.join(files, "term", "left").select("license", "template", "term", (F.col("uses") * rarity).alias("worth"))
    norm = lambda df, keys, value: df.groupBy(*keys).agg(F.sqrt(F.sum(F.col(value) ** 2)).alias(f"{value}_norm"))
    return (terms.join(wanted, "term").groupBy("key", "license", "template")
            .agg(F.sum(F.col("weight") * F.col("worth")).alias("product"))
            .join(norm(terms, ["key"], "weight"), "key")
            .join(norm(wanted, ["license", "template"], "worth"), ["license", "template"])
            .withColumn("similarity", F.round(F.col("product") / F.col("weight_norm") / F.col("worth_norm"), 6))
            .where(F.col("similarity") >= least)
            .groupBy("key").agg(F.min(F.struct((-F.col("similarity")).alias("far"), "license")).alias("best"))
            .select("key", "best.license", (-F.col("best.far")).alias("similarity")))


def scan_licenses(files: DataFrame, templates: dict[str, list[str]] | None = None, least: float = 0.7) -> DataFrame:
    """The licence of every file (file_id, path, text).

    Returns file_id, path, license, similarity (of the statement found in the
    file) and inherited_from, the directory whose licence file applies if the
    file has no statement that is at least ``least`` similar to a template.
    Whole texts are searched.  An SPDX identifier or a line like "License: MIT"
    counts before a comment or text as a whole, and that before single lines
    and sentences.  All three are null where
    no licence is found.  Null texts declare nothing, null paths inherit
    nothing, and repeated rows get the same answer.  Ties go to the first
    licence by name.
    """
    # Ids may be missing or repeated, so a file is known by all that it holds.
    files = files.select("file_id", "path", "text", F.xxhash64("file_id", "path", "text").alias("file"))
    named = files.select("file", "file_id", "path", F.regexp_extract("path", "^(.*)/", 1).alias("directory"),
                         F.substring_index("path", "/", -1).alias("name"))
    templates = TEMPLATES if templates is None else templates
    speaking = files.where(F.col("text").rlike(CUES))
    names = "|".join(re.escape(name) for name in sorted(templates, key=len, reverse=True))
    stated = F.concat(F.regexp_extract_all("text", F.lit(IDENTIFIER), 1),
                      F.regexp_extract_all("text", F.lit(rf"(?m)^\W*[Ll]icen[cs]e:[ \t]*({names})\W*$"), 1))
    named_outright = speaking.select("file", F.explode(stated).alias("license"), F.lit(0).alias("rank"), F.lit(-1.0).alias("far"))
    ranked = lambda rank, parts: F.transform(F.array_distinct(parts), lambda part: F.struct(F.lit(rank).alias("rank"), part.alias("statement")))
    cited = stored(speaking.select("file", F.inline(F.concat(
        ranked(1, _blocks(F.col("text"))), ranked(2, F.split("text", r"\n|(?<=[.;!?])\s+|(?<=:)(?<!(?i:licen[cs]e|identifier):)\s+")))))
        .where(F.col("statement").rlike(CUES)).withColumn("key", F.md5("statement")), "statements")
    matches = stored(statement_licenses(cited.groupBy("key").agg(F.first("statement").alias("statement"), F.count_distinct("file").alias("n")),
                                        templates, least), "licenses")
    own = stored(cited.join(matches, "key").select("file", "license", "rank", (-F.col("similarity")).alias("far"))
                 .unionByName(named_outright).groupBy("file").agg(F.min(F.struct("rank", "far", "license")).alias("best"))
                 .select("file", "best.license", (-F.col("best.far")).alias("similarity")), "declared")
    granted = (named.where(F.col("name").rlike(LICENSE_FILE)).join(own, "file").groupBy("directory")
               .agg(F.min(F.struct((-F.col("similarity")).alias("far"), "license")).alias("best"))
               .select(F.col("directory").alias("above"), F.col("best.license").alias("granted")))
    parts = F.split("directory", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(parts)), lambda i: F.array_join(F.slice(parts, 1, i), "/"))
    nearest = (named.select("directory").where("directory is not null").distinct()
               .select("directory", F.posexplode(F.array_distinct(above)).alias("depth", "above"))
               .join(granted, "above").groupBy("directory")
               .agg(F.max(F.struct("depth", "above", "granted")).alias("found")))
    found = named.join(own, "file", "left").join(nearest, "directory", "left")
    return found.select("file_id", "path", F.coalesce("license", "found.granted").alias("license"), "similarity",
                        F.when(F.col("license").isNull(), F.col("found.above")).alias("inherited_from"))
