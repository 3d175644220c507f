"""Token counts of documents that are edited, without encoding them anew.

A document's text is cut into leaves at spaces that follow anything but white
space, where no token can cross.  A segment tree holds the number of
characters and tokens under each node.  An edit re-encodes only the leaves it
touches, together with the character before and after it, and adds the
difference to the sums above them.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lodgeflow.llm.bpe import PATTERN, pieces, special_ids
from lodgeflow.llm.tables import bound_batches

#: Characters of a leaf, up to the next place where a leaf may end.
LEAF = 512
_BORDER = re.compile(r"(?<=\S)(?= )")

EDIT = "struct<start: int, removed: int, inserted: string>"


def leaves(text: str, size: int = LEAF) -> list[str]:
    """Cut a text into parts of at least ``size`` characters that are encoded independently."""
    parts, start = [], 0
    while start < len(text):
        border = _BORDER.search(text, start + size)
        end = border.start() if border else len(text)
        parts.append(text[start:end])
        start = end
    return parts or [""]


class CountTree:
    """Sums of characters and tokens over a document's leaves: node i has the children 2i and 2i + 1."""

    def __init__(self, chars: np.ndarray, tokens: np.ndarray):
        self.chars, self.tokens = chars, tokens
        self.width = len(chars) // 2

    @classmethod
    def of(cls, text: str, count) -> CountTree:
        parts = leaves(text)
        width = 1 << (len(parts) - 1).bit_length()
        tree = cls(np.zeros(2 * width, np.int64), np.zeros(2 * width, np.int64))
        tree.chars[width:width + len(parts)] = [len(part) for part in parts]
        tree.tokens[width:width + len(parts)] = [count(part) for part in parts]
        for node in range(width - 1, 0, -1):
            tree._add_up(node)
        return tree

    def _add_up(self, node: int) -> None:
        for sums in (self.chars, self.tokens):
            sums[node] = sums[2 * node] + sums[2 * node + 1]

    def find(self, place: int) -> tuple[int, int]:
        """The leaf that holds the character at ``place``, and where the leaf begins."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if place >= start + self.chars[node] and self.chars[node + 1]:
                start += int(self.chars[node])
                node += 1
        return node, start

    def edit(self, text: str, start: int, removed: int, inserted: str, count) -> tuple[str, int]:
        """Replace ``removed`` characters at ``start``; returns the new text and how much of it was encoded."""
        start = min(max(start, 0), len(text))
        end = min(start + max(removed, 0), len(text))
        first, begin = self.find(max(start - 1, 0))
        last, last_begin = self.find(min(end, max(len(text) - 1, 0)))
        close = last_begin + int(self.chars[last])
        middle = text[begin:start] + inserted + text[end:close]
        room = last - first + 1
        parts = leaves(middle, max(LEAF, -(-len(middle) // room))) if middle else [""]
        self.chars[first:last + 1], self.tokens[first:last + 1] = 0, 0
        self.chars[first:first + len(parts)] = [len(part) for part in parts[:room]]
        self.tokens[first:first + len(parts)] = [count(part) for part in parts[:room]]
        low, high = first // 2, last // 2
        while low:
            for node in range(low, high + 1):
                self._add_up(node)
            low, high = low // 2, high // 2
        return text[:start] + inserted + text[end:], len(middle)


class TokenCounter:
    """Counts the tokens of a text; special tokens' names count as ordinary text."""

    def __init__(self, definition: str):
        special = special_ids(definition).values()
        self._ranks = {piece: i for i, piece in enumerate(pieces(definition)) if i not in special}
        self._encoding = None

    def __call__(self, text: str) -> int:
        if self._encoding is None:   # built in the task, as it can't be sent there
            self._encoding = tiktoken.Encoding("counts", pat_str=PATTERN, special_tokens={}, mergeable_ranks=self._ranks)
        return len(self._encoding.encode_ordinary(text))


_TREE = "chars array<long>, tokens array<long>"


def token_trees(docs: DataFrame, definition: str, text_column: str = "text") -> DataFrame:
    """``docs`` with a column tree: the sums that later edits update.  Null texts count as empty."""
    bound_batches(docs.sparkSession)
    count = TokenCounter(definition)

    def build(texts: pd.Series) -> pd.DataFrame:
        trees = [CountTree.of(text or "", count) for text in texts]
        return pd.DataFrame({"chars": [t.chars for t in trees], "tokens": [t.tokens for t in trees]})

    return docs.withColumn("tree", F.pandas_udf(build, _TREE)(F.col(text_column)))


def apply_edits(trees: DataFrame, definition: str) -> DataFrame:
    """Apply each document's edits, in order, to its text and tree.

    Takes doc_id, text, tree and edits (an array of start, removed, inserted,
    counted in characters of the text as the edits before left it).  Places
    beyond the text's end mean its end; null edits change nothing, and null places
    and numbers count as 0.  Returns
    doc_id, text, tree, n_tokens before, edited_tokens after all edits, and
    encoded_chars, the characters that were encoded again.
    """
    bound_batches(trees.sparkSession)
    count = TokenCounter(definition)

    def whole(number: float | None) -> int:
        return 0 if pd.isna(number) else int(number)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for ident, text, chars, tokens, edits in zip(*(batch[c] for c in ("doc_id", "text", "chars", "tokens", "edits"))):
                text, encoded = text or "", 0
                tree = CountTree(np.array(chars), np.array(tokens))
                before = int(tree.tokens[1])
                for edit in edits if edits is not None else ():
                    if edit is not None:
                        text, more = tree.edit(text, whole(edit["start"]), whole(edit["removed"]), edit["inserted"] or "", count)
                        encoded += more
                        if tree.chars[tree.width:].max() > 16 * LEAF and len(text) > 16 * LEAF * 2:
                            tree = _balanced(tree, text, count)
                rows.append((ident, text, tree.chars, tree.tokens, before, int(tree.tokens[1]), encoded))
            yield pd.DataFrame(rows, columns=["doc_id", "text", "chars", "tokens", "n_tokens", "edited_tokens",
                                              "encoded_chars"]).astype({"doc_id": "Int64"})

    flat = trees.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "tree.chars", "tree.tokens", "edits")
    return flat.mapInPandas(run, f"doc_id long, text string, {_TREE}, n_tokens long, edited_tokens long, "
                            "encoded_chars long").select(
        "doc_id", "text", F.struct("chars", "tokens").alias("tree"), "n_tokens", "edited_tokens", "encoded_chars")


def _balanced(tree: CountTree, text: str, count) -> CountTree:
    """A tree with leaves of the usual size again, if the text has places to cut it."""
    return CountTree.of(text, count) if len(leaves(text)) > tree.width else tree
