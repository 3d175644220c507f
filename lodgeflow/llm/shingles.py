"""Word shingles of a text as 64-bit hashes, and SetSketch registers of them."""

from __future__ import annotations

import numpy as np

#: A random number per byte; capital and small ASCII letters share theirs.
_BYTE_VALUES = np.random.default_rng(7).integers(0, 2**63, 256, np.uint64)
_BYTE_VALUES[65:91] = _BYTE_VALUES[97:123]
_IS_SPACE = np.isin(np.arange(256), [9, 10, 11, 12, 13, 32])

#: Powers of an odd number and of its inverse modulo 2**64: a word's hash is a
#: difference of prefix sums, shifted back to the word's own start.
_BASE = 0x9E3779B97F4A7C15
_STEP = 1 << 16


def _powers(base: int) -> np.ndarray:
    factors = np.full(_STEP + 1, base, np.uint64)
    factors[0] = 1
    return np.multiply.accumulate(factors)


_UP, _DOWN = _powers(_BASE), _powers(pow(_BASE, -1, 2**64))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


def word_hashes(text: str | None) -> np.ndarray:
    """Hashes of the words of ``text``: runs of anything but ASCII white space,
    with A-Z in lower case."""
    data = np.frombuffer((text or "").encode("utf-8", "surrogatepass"), np.uint8)
    found, start = [], 0
    while start < len(data):
        end = min(start + _STEP, len(data))
        if end < len(data):   # cut long texts at white space
            spaces = np.flatnonzero(_IS_SPACE[data[start:end]])
            if not len(spaces):
                return _one_by_one(data)
            end = start + int(spaces[-1]) + 1
        piece = data[start:end]
        edges = np.flatnonzero(np.diff(np.concatenate(([True], _IS_SPACE[piece], [True]))))
        sums = np.zeros(len(piece) + 1, np.uint64)
        np.cumsum(_BYTE_VALUES[piece] * _UP[:len(piece)], out=sums[1:])
        found.append((sums[edges[1::2]] - sums[edges[::2]]) * _DOWN[edges[::2]])
        start = end
    return np.concatenate(found) if found else np.empty(0, np.uint64)


def _one_by_one(data: np.ndarray) -> np.ndarray:
    """The same hashes for texts with words longer than a piece."""
    hashes = []
    for word in data.tobytes().split():
        total, factor = 0, 1
        for start in range(0, len(word), _STEP):
            part = np.frombuffer(word[start:start + _STEP], np.uint8)
            total += factor * int((_BYTE_VALUES[part] * _UP[:len(part)]).sum())
            factor = factor * int(_UP[_STEP]) % 2**64
        hashes.append(total % 2**64)
    return np.array(hashes, np.uint64)


def shingle_set(text: str | None, width: int) -> np.ndarray:
    """Sorted distinct hashes of the ``width``-word shingles of ``text``.

    A text of fewer words counts as one shingle; without words the set is empty.
    Word hashes are sums over letters, so they are mixed before they are summed
    again; else a letter could make up for one in the next word.
    """
    hashes = mix(word_hashes(text))
    if not len(hashes):
        return hashes
    width = min(width, len(hashes))
    last = len(hashes) - width + 1
    rolled = np.full(last, width, np.uint64)
    for i in range(width):
        rolled = rolled * np.uint64(_BASE) + hashes[i:i + last]
    rolled = mix(rolled)
    rolled.sort()
    return rolled[np.concatenate(([True], rolled[1:] != rolled[:-1]))]


def jaccard_counts(a: np.ndarray, b: np.ndarray) -> tuple[int, int]:
    """Sizes of the intersection and of the union of two sorted sets."""
    if not len(a) or not len(b):
        return 0, len(a) + len(b)
    both = np.concatenate((a, b))
    both.sort(kind="stable")
    common = int(np.count_nonzero(both[1:] == both[:-1]))
    return common, len(both) - common


class SetSketch:
    """SetSketch registers: exponentially spaced, truncated minima.

    Register i of a set is ``floor(1 - log_base(E_i))``, E_i being the least of
    one exponential value per element (rate 20), cut to 0..65535.  Sketches of
    a union are the registers' maxima, and two sets agree in a register with a
    probability close to their Jaccard similarity.
    """

    BASE, RATE, TOP = 1.001, 20.0, 65535

    def __init__(self, registers: int, seed: int = 1):
        rng = np.random.default_rng(seed)
        self.size = registers
        self._factors = (rng.integers(0, 2**31, registers, np.uint32) * np.uint32(2) + np.uint32(1))[:, None]
        self._offsets = rng.integers(0, 2**32, registers, np.uint32)[:, None]

    def registers(self, elements: np.ndarray) -> np.ndarray:
        """Registers of a non-empty set of well-mixed 64-bit hashes."""
        least = np.full(self.size, 2**32 - 1, np.uint32)
        elements = (elements >> np.uint64(32)).astype(np.uint32)
        for start in range(0, len(elements), 2048):   # bounded memory for long texts
            values = elements[start:start + 2048] * self._factors
            values += self._offsets
            np.minimum(least, values.min(axis=1), out=least)
        uniform = (least + 0.5) / 2.0**32
        exponential = -np.log1p(-uniform) / self.RATE
        levels = np.floor(1.0 - np.log(exponential) / np.log(self.BASE))
        return np.clip(levels, 0, self.TOP).astype(np.uint16)

    def merge(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Registers of the union of two sets."""
        return np.maximum(a, b)

    def similarity(self, a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
        """Most likely Jaccard similarity per row of register matrices ``a``, ``b``.

        Jointly fits how many registers are larger, smaller and equal, given
        both set sizes; the likelihood is concave, so a ternary search finds
        its maximum.
        """
        more = (a > b).sum(axis=1)
        less = (a < b).sum(axis=1)
        same = self.size - more - less
        u = size_a / (size_a + size_b)
        v = 1.0 - u

        def share(x: np.ndarray) -> np.ndarray:
            return -np.log1p(-x * (self.BASE - 1) / self.BASE) / np.log(self.BASE)

        def likelihood(j: np.ndarray) -> np.ndarray:
            above = np.maximum(share(np.maximum(u - v * j, 0)), 1e-12)
            below = np.maximum(share(np.maximum(v - u * j, 0)), 1e-12)
            equal = np.maximum(1 - above - below, 1e-12)
            return more * np.log(above) + less * np.log(below) + same * np.log(equal)

        low, high = np.zeros(len(u)), np.minimum(u / v, v / u)
        for _ in range(30):
            left, right = low + (high - low) / 3, high - (high - low) / 3
            up = likelihood(left) < likelihood(right)
            low, high = np.where(up, left, low), np.where(up, high, right)
        return (low + high) / 2
