"""Byte-level BPE through a table of distinct words.

Texts are split into words in blocks, at spaces that follow anything but white
space: no token crosses these, whatever stands around them.  A block keeps its distinct words and,
for its texts, the words' places in that list.  The words of all blocks meet
by their hash, where each distinct word is encoded once; the ids go back to
the blocks and take the places of the words.  Only packed lists travel, a few
rows for each block, so a word that every text has costs no more than others.
The texts are split twice, once for the words and once for their places, which
is cheaper than storing either; a block is known by a hash of its content.

Decoding looks every id up in the vocabulary's table of pieces and joins them.
"""

from __future__ import annotations

import os
import re
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import count
from zlib import crc32

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from lodgeflow.llm.tables import bound_batches, read_table

#: How the byte-level vocabulary's tokens are bounded.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
_LATER_SPACE = re.compile(r"\s ")
_WORD_BORDER = re.compile(r"(?<=\S)(?= )")
#: Characters after which a block ends.
BLOCK_CHARS = 16_000_000
#: Distinct words whose ids a task remembers.
KNOWN_WORDS = 2_000_000
_PART = "block long, bucket int, words binary, places binary, doc_ids array<long>, texts binary"


def tokenizer_file(path: str | None = None) -> str:
    """The tokenizer's JSON text; ``path`` defaults to the byte-level one in TOKENIZER_DIR."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@lru_cache(2)
def _load(definition: str) -> Tokenizer:
    return Tokenizer.from_str(definition)


def split_words(text: str, special: re.Pattern | None = None) -> list[str]:
    """Parts of a text that are encoded alike wherever they stand; special tokens are parts of their own."""
    if special is not None and special.search(text):
        return [word for i, part in enumerate(special.split(text))
                for word in ([part] if i % 2 else split_words(part))]
    if _LATER_SPACE.search(text):
        return _WORD_BORDER.split(text)
    first, *others = text.split(" ")
    return [first, *[" " + word for word in others]] if first else [" " + word for word in others]


def special_pattern(definition: str) -> re.Pattern | None:
    """Finds the tokenizer's special tokens in a text."""
    tokens = [t.content for t in _load(definition).get_added_tokens_decoder().values()]
    return re.compile("(" + "|".join(map(re.escape, sorted(tokens, key=len, reverse=True))) + ")") if tokens else None


class WordEncoder:
    """Ids of words, as little-endian 32-bit numbers.

    The vocabulary's ids must rise in the order of its merges, as those of
    byte-level vocabularies do.
    """

    def __init__(self, table: list[bytes], special: dict[str, int]):
        self._special = special
        self._encoding = tiktoken.Encoding("words", pat_str=PATTERN, special_tokens={}, mergeable_ranks={
            piece: i for i, piece in enumerate(table) if i not in special.values()})
        self._lengths = np.fromiter(map(len, table), np.int64, len(table))

    def encode(self, words: list[str]) -> dict[str, bytes]:
        """Encode distinct words; those with a space before them go many at a time."""
        known, joined = {}, []
        for word in words:
            if word in self._special:
                known[word] = np.array([self._special[word]], "<u4").tobytes()
            elif word[:1] == " " and not word[-1].isspace():
                joined.append(word)
            else:
                known[word] = np.array(self._encoding.encode_ordinary(word), "<u4").tobytes()
        for start in range(0, len(joined), 10_000):
            some = joined[start:start + 10_000]
            ids = np.array(self._encoding.encode_ordinary("".join(some)), "<u4")
            ends = np.cumsum(np.fromiter((len(word.encode()) for word in some), np.int64, len(some)))
            cuts = (4 * (np.searchsorted(np.cumsum(self._lengths[ids]), ends) + 1)).tolist()
            data = ids.tobytes()
            known.update((word, data[a:b]) for word, a, b in zip(some, [0, *cuts], cuts))
        return known


def _pack(numbers: np.ndarray) -> bytes:
    """Whole numbers below 2**32, byte by byte of equal weight, compressed."""
    planes = np.ascontiguousarray(numbers.astype("<u4")).view(np.uint8).reshape(-1, 4).T
    return zstandard.compress(planes.tobytes(), 3)


def _unpack(data: bytes) -> np.ndarray:
    planes = np.frombuffer(zstandard.decompress(data), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _pack_words(words: list[str]) -> bytes:
    lengths = np.fromiter(map(len, words), np.uint32, len(words))
    text = "".join(words).encode("utf-8", "surrogatepass")
    return zstandard.compress(len(words).to_bytes(8, "little") + lengths.tobytes() + text, 3)


def _unpack_words(data: bytes) -> list[str]:
    data = zstandard.decompress(data)
    count = int.from_bytes(data[:8], "little")
    ends = np.cumsum(np.frombuffer(data, np.uint32, count, 8), dtype=np.int64).tolist()
    text = data[8 + 4 * count:].decode("utf-8", "surrogatepass")
    return [text[a:b] for a, b in zip([0, *ends], ends)]


def _blocks(special: re.Pattern | None, buckets: int):
    """Split texts into words; per block one row with the texts and one for each bucket of its words."""
    def finished(known: dict[str, int], ids: list, lengths: list[int], places: array) -> pd.DataFrame:
        content = xxhash.xxh3_64("".join(known).encode("utf-8", "surrogatepass"))
        content.update(places.tobytes())
        content.update(repr((ids, lengths)))
        block = content.intdigest() - 2**63
        by_bucket: dict[int, tuple[list[str], list[int]]] = {}
        for word, place in known.items():
            words, at = by_bucket.setdefault(crc32(word.encode("utf-8", "surrogatepass")) % buckets, ([], []))
            words.append(word)
            at.append(place)
        rows = [(block, bucket, _pack_words(words), _pack(np.diff(at, prepend=0)), None, None)
                for bucket, (words, at) in by_bucket.items()]
        texts = _pack(np.concatenate(([len(lengths)], lengths, np.frombuffer(places, np.uint32))))
        rows.append((block, -1, None, None, ids, texts))
        return pd.DataFrame(rows, columns=["block", "bucket", "words", "places", "doc_ids", "texts"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known, ids, lengths, places, chars = defaultdict(count().__next__), [], [], array("I"), 0
        for batch in batches:
            for ident, text in zip(batch["doc_id"], batch["text"]):
                words = split_words(text or "", special)
                places.extend(map(known.__getitem__, words))
                ids.append(None if pd.isna(ident) else int(ident))
                lengths.append(len(words))
                chars += len(text or "")
                if chars >= BLOCK_CHARS:
                    yield finished(known, ids, lengths, places)
                    known, ids, lengths, places, chars = defaultdict(count().__next__), [], [], array("I"), 0
        if ids:
            yield finished(known, ids, lengths, places)
    return run


def _encoded_words(table: list[bytes], special: dict[str, int]):
    """For rows sorted by bucket: encode each distinct word of a bucket once.

    A bucket with more than ``KNOWN_WORDS`` of them is forgotten on the way,
    so that its size doesn't bound the memory; later words are encoded anew.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = WordEncoder(table, special)
        current, known = None, {}
        for batch in batches:
            rows = []
            for block, bucket, packed, places in zip(batch["block"], batch["bucket"], batch["words"], batch["places"]):
                if bucket != current or len(known) > KNOWN_WORDS:
                    current, known = bucket, {}
                words = _unpack_words(packed)
                known.update(encoder.encode([word for word in words if word not in known]))
                ids = [known[word] for word in words]
                lengths = np.fromiter(map(len, ids), np.uint32, len(ids)) // 4
                flat = np.frombuffer(b"".join(ids), "<u4")
                rows.append((block, bucket, _pack(np.concatenate((lengths, flat))), places, None, None))
            yield pd.DataFrame(rows, columns=["block", "bucket", "words", "places", "doc_ids", "texts"])
    return run


def _gather(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices of consecutive runs that begin at ``starts``."""
    ends = np.cumsum(lengths)
    return np.repeat(starts - ends + lengths, lengths) + np.arange(ends[-1] if len(ends) else 0)


def _assembled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each block, its words' ids first and then its texts: put ids in the places of words."""
    current, parts = None, []
    for batch in batches:
        for row in batch.to_pylist():
            if row["block"] != current:
                current, parts = row["block"], []
            if row["texts"] is None:
                places, packed = np.cumsum(_unpack(row["places"]), dtype=np.int64), _unpack(row["words"])
                parts.append((places, packed[:len(places)], packed[len(places):]))
                continue
            texts = _unpack(row["texts"]).astype(np.int64)
            count = int(texts[0])
            ends, words = np.cumsum(texts[1:count + 1]), texts[count + 1:]
            if len(words) and not parts:
                raise ValueError("the documents came in another order the second time; store them before encoding")
            if parts:
                places, lengths, ids = (np.concatenate(column).astype(np.int64) for column in zip(*parts))
                length, start = np.zeros(len(places), np.int64), np.zeros(len(places), np.int64)
                length[places], start[places] = lengths, np.cumsum(lengths) - lengths
            first = 0
            while first < count:   # some 250,000 words at a time
                begin = int(ends[first - 1]) if first else 0
                last = max(first + 1, int(np.searchsorted(ends, begin + 250_000)))
                some = words[begin:int(ends[last - 1])]
                if len(some):
                    values = ids[_gather(start[some], length[some])]
                    upto = np.concatenate(([0], np.cumsum(length[some])))[np.concatenate(([begin], ends[first:last])) - begin]
                else:
                    values, upto = np.empty(0, np.int64), np.zeros(last - first + 1, np.int64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(row["doc_ids"][first:last], pa.int64()),
                     pa.ListArray.from_arrays(pa.array(upto, pa.int32()), pa.array(values, pa.int32()))],
                    ["doc_id", "ids"])
                first = last


def encode_texts(docs: DataFrame, definition: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Token ids (doc_id, ids: array<int>) of every whole text.

    ``definition`` is the tokenizer's JSON text.  Null texts count as empty
    and get an empty list; repeated rows and null ids are kept as they are.
    ``docs`` is read twice and must come in the same order both times, as
    stored tables do; otherwise the job fails.
    """
    spark = docs.sparkSession
    bound_batches(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    split = (docs.select(F.col(id_column).cast("long").alias("doc_id"), F.col(text_column).alias("text"))
             .mapInPandas(_blocks(special_pattern(definition), 2 * partitions), _PART))
    encoded = (split.where("bucket >= 0").repartition(partitions, "bucket").sortWithinPartitions("bucket")
               .mapInPandas(_encoded_words(pieces(definition), special_ids(definition)), _PART))
    return (encoded.unionByName(split.where("bucket < 0")).repartition(partitions, "block")
            .sortWithinPartitions("block", F.col("bucket").desc())
            .mapInArrow(_assembled, "doc_id long, ids array<int>"))


def special_ids(definition: str) -> dict[str, int]:
    return {t.content: i for i, t in _load(definition).get_added_tokens_decoder().items()}


def pieces(definition: str) -> list[bytes]:
    """Bytes of every id, by id."""
    tokenizer = _load(definition)
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]   # bytes that stand for themselves
    hidden = [b for b in range(256) if b not in shown]
    byte_of = {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}
    special, vocabulary = special_ids(definition), tokenizer.get_vocab()
    table = [b""] * (max(vocabulary.values()) + 1)
    for token, i in vocabulary.items():
        table[i] = token.encode() if token in special else bytes(map(byte_of.__getitem__, token))
    return table


def _decoded(table: list[bytes]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array(table, pa.binary())
        for batch in batches:
            ids = batch.column("ids")
            lists = pa.ListArray.from_arrays(
                pc.subtract(ids.offsets, ids.offsets[0]), known.take(ids.flatten()))
            texts = pc.binary_join(lists, b"")
            try:
                texts = texts.cast(pa.string())
            except pa.ArrowInvalid:   # ids that cut a character in two
                texts = pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, texts], [*batch.schema.names, "text"])
    return run


def decode_ids(encoded: DataFrame, definition: str) -> DataFrame:
    """``encoded`` (doc_id, ids) with a column text, by a join of ids with the vocabulary's pieces.

    The table of pieces has one entry for each id of the tokenizer, about
    50,000, whatever the number of texts.
    """
    return encoded.select("doc_id", "ids").mapInArrow(
        _decoded(pieces(definition)), "doc_id long, ids array<int>, text string")


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Number and digests of every document's token ids and of the text decoded from them."""
    definition = tokenizer_file()
    decoded = decode_ids(encode_texts(read_table(spark, folder, "documents"), definition), definition)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("text", 256).alias("decoded_sha256"))
