"""Secrets in texts: known forms, and strings that compression can't explain.

Three patterns find assigned passwords and tokens, cloud access keys and long
hexadecimal strings.  Other keys have no form to look for, but they are random:
a compressor primed with the surrounding text and the corpus's identifiers
still needs a byte for nearly every character of a key, while names, paths and
words that only look cryptic cost far less.  A string is reported for its
novelty if it stands close behind a word such as ``key`` or ``auth`` and its
marginal compressed size stays high.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import pandas as pd
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lodgeflow.llm.tables import bound_batches, read_table, stored

#: Kinds of findings, in the order in which those with the same start are listed.
KINDS = ("assign", "access", "hex", "novel")
#: Characters around a candidate that the compressor knows before it sees it.
CONTEXT = 256
#: Marginal compressed bytes per character from which a candidate is reported.
NOVELTY = 0.9
#: Bytes of the dictionary of identifiers.
DICTIONARY = 32768

_ASSIGNED = re.compile(r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
                       re.IGNORECASE | re.ASCII)
_ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
# Strings that may be keys, and words after which a key may stand on the same line.
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=~-]{16,}")
_SENSITIVE = re.compile(r"(?:key|auth|bearer|credential|passphrase|pass|pwd|private|secret|signature|token)[^\n]{0,40}$",
                        re.IGNORECASE | re.ASCII)
_PART = re.compile(r"[A-Z]?[a-z]{3,}|[A-Z]{4,}")

_FOUND = "struct<kind: string, start: int, end: int>"
_CANDIDATES = "array<struct<start: int, end: int, value: string, around: string>>"


def _place(span: tuple[str, int, int]) -> tuple[int, int]:
    return span[1], KINDS.index(span[0])


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """Kind, start and end of every secret of a known form, by start and kind."""
    spans = [("assign", *m.span()) for m in _ASSIGNED.finditer(text) if len(m[1]) >= 6]
    spans += [(kind, *m.span()) for kind, form in (("access", _ACCESS), ("hex", _HEX)) for m in form.finditer(text)]
    return sorted(spans, key=_place)


def _examine(text: str) -> tuple[list, list, list]:
    """A text's secrets of known forms, its candidates, and the words that its long strings are made of."""
    spans = base_spans(text)
    candidates, parts, at = [], set(), 0
    for m in _CANDIDATE.finditer(text):
        start, end = m.span()
        parts.update(_PART.findall(m[0]))
        while at < len(spans) and spans[at][2] <= start:
            at += 1
        known = any(span[1] < end and span[2] > start for span in spans[at:at + len(KINDS)])
        mixed = any(c.isdigit() for c in m[0]) and any(c.isalpha() for c in m[0])
        if mixed and not known and _SENSITIVE.search(text, max(0, start - 60), start):
            candidates.append((start, end, m[0], text[max(0, start - CONTEXT):start] + text[end:end + CONTEXT]))
    return spans, candidates, sorted(parts)


def novelty(value: str, around: str, identifiers: bytes = b"") -> float:
    """Bytes per character of ``value`` that remain for a compressor primed with its surroundings and ``identifiers``."""
    known = zstandard.ZstdCompressionDict(identifiers + around.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
    compressor = zstandard.ZstdCompressor(level=19, dict_data=known)
    return (len(compressor.compress(value.encode())) - len(compressor.compress(b""))) / len(value)


def find_secrets(docs: DataFrame, min_documents: int = 10, text_column: str = "text") -> DataFrame:
    """``docs`` without the text, with a column secrets: what each whole text gives away.

    secrets is an array of kind, start and end (in characters, the end
    excluded), ordered by start and then kind: 'assign', 'access', 'hex' or
    'novel'.  Spans of different kinds may overlap, but a novel one covers no
    other.  Null and empty texts have none.  Every row is judged by itself, so
    repeated rows get equal results.  A column of ``docs`` that is already
    called secrets is replaced.

    The dictionary of identifiers holds the words that the long strings of at
    least ``min_documents`` rows are made of, counted over the whole table,
    as many of the most common ones as fit its size.
    """
    bound_batches(docs.sparkSession)

    def examine(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_examine(text or "") for text in texts], columns=["spans", "candidates", "parts"])

    form = f"spans array<{_FOUND}>, candidates {_CANDIDATES}, parts array<string>"
    kept = F.struct(*[F.col(c) for c in docs.columns if c not in (text_column, "secrets")])
    found = stored(docs.select(kept.alias("row"), F.pandas_udf(examine, form)(F.col(text_column)).alias("found")), "secrets")
    common = (found.select(F.explode("found.parts").alias("word")).groupBy("word").count()
              .where(F.col("count") >= min_documents).orderBy(F.desc("count"), "word").limit(DICTIONARY // 5).collect())
    # The most common words come last, next to the surroundings, where matches are cheapest.
    identifiers = " ".join(row.word for row in reversed(common)).encode()[-DICTIONARY:]

    def judge(spans: pd.Series, candidates: pd.Series) -> pd.Series:
        return pd.Series([sorted(
            [tuple(span.values()) for span in known] + [
                ("novel", c["start"], c["end"]) for c in some if novelty(c["value"], c["around"], identifiers) >= NOVELTY],
            key=_place) for known, some in zip(spans, candidates)])

    secrets = F.pandas_udf(judge, f"array<{_FOUND}>")("found.spans", "found.candidates")
    return found.select("row.*", secrets.alias("secrets"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in the texts of ``documents``: their number by kind, and all places as kind:start:end.

    base_sha256 is the hash of the places of known forms, without the novel ones.
    """
    found = find_secrets(read_table(spark, folder, "documents").select("doc_id", "text"))
    number = lambda kind: F.size(F.filter("secrets", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")
    places = lambda secrets: F.array_join(F.transform(secrets, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")
    return found.select("doc_id", number("assign"), number("access"), number("hex"),
                        F.sha2(places(F.filter("secrets", lambda s: s.kind != "novel")), 256).alias("base_sha256"),
                        places("secrets").alias("spans"))
