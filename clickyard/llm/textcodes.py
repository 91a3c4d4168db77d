"""Numpy hashes of words, word shingles and text ranges, for whole batches of texts.

A batch is laid out as one array of symbols.  The hash of any range of it comes
from prefix sums of a polynomial modulo 2**64, so a million words cost a few
array operations instead of a million Python steps.  Such a polynomial gives some
long patterned ranges equal values, so long ranges get a digest of their own.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
INVERSE = pow(BASE, -1, 2**64)
SPACES = b" \t\n\x0b\x0c\r"
BATCH_CHARS = 500_000
LONG = 256  # symbols from which a range is digested by itself


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class RangeHasher:
    """Hashes ranges of a symbol array; keeps the powers of the base between batches."""

    def __init__(self):
        self.up = self.down = np.ones(0, np.uint64)

    def __call__(self, values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        n = len(values)
        if n > len(self.up):
            n = max(n, 2 * len(self.up))
            self.up = np.cumprod(np.full(n, BASE, np.uint64))
            self.down = np.cumprod(np.full(n, INVERSE, np.uint64))
            n = len(values)
        total = np.zeros(n + 1, np.uint64)
        np.cumsum(values * self.up[:n], out=total[1:])
        hashes = mix((total[ends] - total[starts]) * self.down[starts] + (ends - starts).astype(np.uint64))
        for i in np.flatnonzero(ends - starts >= LONG):
            digest = hashlib.blake2b(values[starts[i]:ends[i]].tobytes(), digest_size=8).digest()
            hashes[i] = int.from_bytes(digest, "little")
        return hashes


def byte_values() -> np.ndarray:
    """A scrambled 64-bit value for each byte."""
    return mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(BASE))


class WordHasher:
    """Hashes the words of texts; words are runs of non-blank characters, A-Z lower-cased."""

    def __init__(self):
        lower = np.arange(256)
        lower[65:91] += 32
        self.values = byte_values()[lower]
        self.blank = np.zeros(256, bool)
        self.blank[list(SPACES)] = True
        self.ranges = RangeHasher()

    def words(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """(hashes of all words, index of each text's first word and, last, the number of words)."""
        parts = [t.encode() for t in texts]
        data = np.frombuffer(b"\n".join(parts) + b"\n", np.uint8)
        blank = np.concatenate([[True], self.blank[data]])
        edges = np.flatnonzero(blank[1:] != blank[:-1])
        starts, ends = edges[0::2], edges[1::2]
        begins = np.cumsum([0] + [len(p) + 1 for p in parts])
        return self.ranges(self.values[data], starts, ends), np.searchsorted(starts, begins)

    def shingles(self, texts: list[str], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(hashes of ``size`` consecutive words, each text's first one, word offset in its text).

        A text of fewer words has its whole sequence as one shingle, a text
        without words none.
        """
        words, first = self.words(texts)
        count = np.diff(first)
        padded = np.concatenate([words, np.zeros(size, np.uint64)])
        folded = np.zeros(len(words), np.uint64)
        with_words: list[np.ndarray] = []
        for j in range(size):
            folded = mix(folded * np.uint64(BASE) + padded[j:j + len(words)])
            with_words.append(folded)
        for m in range(1, size):
            heads = first[:-1][count == m]
            folded[heads] = mix(with_words[m - 1][heads] + np.uint64(m))
        number = np.maximum(count - size + 1, np.minimum(count, 1))
        offsets = np.concatenate([[0], np.cumsum(number)])
        within = np.arange(offsets[-1]) - np.repeat(offsets[:-1], number)
        return folded[np.repeat(first[:-1], number) + within], offsets, within


def text_slices(texts: pa.Array, most: int = BATCH_CHARS):
    """(start, end, texts) of runs of a column that ``slices`` makes, null read as the empty text.

    Only the texts of one run become Python strings at a time.
    """
    for start, end in slices([range(n or 0) for n in pc.utf8_length(texts).to_pylist()], most):
        yield start, end, [t or "" for t in texts.slice(start, end - start).to_pylist()]


def slices(texts: list, most: int = BATCH_CHARS):
    """Cut a list of texts into (start, end) runs of at most ``most`` characters, or one text."""
    start = size = 0
    for i, text in enumerate(texts):
        if i > start and size + len(text) > most:
            yield start, i
            start, size = i, 0
        size += len(text)
    if start < len(texts):
        yield start, len(texts)


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Indices start, start + 1, ... of every range, one range after the other."""
    ends = np.cumsum(lengths)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + lengths, lengths)
