"""Words of whole Arrow text columns, found and hashed with numpy.

A column of texts is one run of UTF-8 bytes.  Word edges are where the byte
class changes or a text begins, and a word's 64-bit key is a polynomial hash
taken from prefix sums, so no Python string is made per word.  A-Z and a-z
share their hash values: keys are those of the lower-cased words.
"""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Bytes hashed at a time; keeps the 8-byte working arrays in the cache.
BLOCK = 1 << 19
# Bytes of text handed on at a time; a longer text goes alone.
SLICE = 1 << 19
PRIME = 0x9E3779B97F4A7C55
M1, M2 = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * M1
    x = (x ^ (x >> np.uint64(27))) * M2
    return x ^ (x >> np.uint64(31))


def spaced_words() -> np.ndarray:
    """Byte class of words parted by white space: all but 0x20 and 0x09-0x0D."""
    return ~np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])


def plain_words() -> np.ndarray:
    """Byte class of words made of letters, digits and everything outside ASCII."""
    code = np.arange(256)
    return (code >= 0x80) | np.isin(code, [ord(c) for c in "0123456789abcdefghijklmnopqrstuvwxyzABCDEFGHIJKLMNOPQRSTUVWXYZ"])


def byte_values() -> np.ndarray:
    """A random 64-bit value per byte, equal for both cases of an ASCII letter."""
    code = np.arange(256, dtype=np.uint64)
    return mix(np.where((code >= 65) & (code <= 90), code + np.uint64(32), code) + np.uint64(1))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash's multiplier and of its inverse, modulo 2**64."""
    out = []
    for base in (PRIME, pow(PRIME, -1, 1 << 64)):
        p = np.full(n, base, dtype=np.uint64)
        p[:1] = 1
        out.append(np.cumprod(p, dtype=np.uint64))
    return out[0], out[1]


@dataclass
class Words:
    """``start``/``end`` are byte offsets into ``data``; text i has words ``first[i]:first[i + 1]``.

    ``stem`` keys the first bytes of each word, as many as were asked for.
    """

    data: np.ndarray
    offsets: np.ndarray
    start: np.ndarray
    end: np.ndarray
    key: np.ndarray
    first: np.ndarray
    stem: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def runs(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """First word and key of every run of ``length`` consecutive words within one text."""
        n = len(self.key) - length + 1
        if n <= 0:
            return np.empty(0, np.int64), np.empty(0, np.uint64)
        at = np.flatnonzero(np.repeat(self.first[1:], self.counts())[:n] >= np.arange(length, n + length))
        return at, run_keys(self.key, at, length)


def run_keys(key: np.ndarray, at: np.ndarray, length: int) -> np.ndarray:
    """Key of the ``length`` words from each position ``at``."""
    total = np.full(len(at), length, dtype=np.uint64)
    for j in range(length):
        total = total * np.uint64(PRIME) + key[at + j]
    return mix(total)


def member(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Which values are among the sorted ``known`` ones."""
    if not len(known):
        return np.zeros(len(values), bool)
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bytes of a text column, one text after another, and where each begins (nulls are empty)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    texts = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(texts):
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    if offsets[-1] == offsets[0]:
        return np.empty(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    return np.frombuffer(texts.buffers()[2], np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def split_words(column: pa.Array, is_word: np.ndarray, stem: int = 0) -> Words:
    data, offsets = text_bytes(column)
    n = len(data)
    inside = is_word[data]
    before, after = np.zeros(n, bool), np.zeros(n, bool)
    before[1:], after[:-1] = inside[:-1], inside[1:]
    before[offsets[offsets < n]] = False
    after[offsets[offsets > 0] - 1] = False
    start, end = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    key, stems = np.empty(len(start), np.uint64), np.empty(len(start) if stem else 0, np.uint64)
    values, at = byte_values(), 0
    up, down = powers(min(n, BLOCK))
    while at < len(start):
        # As many words as fit into a block, one at least.
        stop = max(at + 1, int(np.searchsorted(end, start[at] + BLOCK, "right")))
        a, z = start[at], end[stop - 1]
        if z - a > len(up):
            up, down = powers(int(z - a))
        sums = np.zeros(z - a + 1, np.uint64)
        np.cumsum(values[data[a:z]] * up[: z - a], out=sums[1:])
        s, e = start[at:stop] - a, end[at:stop] - a
        key[at:stop] = mix((sums[e] - sums[s]) * down[s] + (e - s).astype(np.uint64))
        if stem:
            e = np.minimum(e, s + stem)
            stems[at:stop] = mix((sums[e] - sums[s]) * down[s])
        at = stop
    return Words(data, offsets, start, end, key, np.searchsorted(start, offsets), stems)


def slices(batches: Iterator[pa.RecordBatch], text: str = "text", most: int = SLICE) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each holds about ``most`` bytes of text, or one longer text."""
    for batch in batches:
        _, offsets = text_bytes(batch.column(text))
        at = 0
        while at < batch.num_rows:
            stop = max(at + 1, int(np.searchsorted(offsets, offsets[at] + most, "right")) - 1)
            yield batch.slice(at, stop - at)
            at = stop


Work = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def tidy(work: Work) -> Work:
    """A task's function that gives its memory back to the system when it is done.

    Spark's Python workers outlive their tasks.  What they keep for reuse
    would add up beside the memory of the stages that follow.
    """
    @wraps(work)
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from work(batches)
        pa.default_memory_pool().release_unused()
        if trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
            trim(0)

    return run
