"""Periodic runs of words ("again and again and again ..."), exact and in near-linear time.

A run is a stretch of words that repeats with a period and that no neighbouring
word continues.  The words of many texts, parted by separators, become one
run-length grammar by recompression: in turn, each block of equal symbols and
each of many pairs of neighbours is replaced by one new symbol, until every
text is a single symbol.  Equal stretches are compressed alike except at their
edges, so the common extension of two places is found by climbing the grammar
while both agree and descending where they part.

A run of four or more periods covers four places in a row that are multiples
of the period and hold the same word.  Only such places are extended, to both
sides, which gives the run's exact edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strata.llm.words import mix, slices, text_bytes, tidy

# A run has this many periods and this many words, at least.
PERIODS, WORDS = 4, 6
# Bytes of text that share a grammar; a longer text has its own.
PART = 1 << 20
# Places tested or extended at a time, which bounds the working arrays.
AT_ONCE = 1 << 18


@dataclass
class Level:
    """Symbols, the phrase each belongs to, and where phrases start (with the end); phrases are the next level's symbols."""

    symbol: np.ndarray
    phrase: np.ndarray
    start: np.ndarray
    blocks: bool

    def mirrored(self) -> Level:
        return Level(self.symbol[::-1], len(self.start) - 2 - self.phrase[::-1], len(self.symbol) - self.start[::-1], self.blocks)


def compress(symbol: np.ndarray) -> list[Level]:
    """Grammar levels of a sequence whose separators are negative and all different."""
    levels, fresh, attempt, blocks = [], int(symbol.max(initial=0)) + 1, 0, True
    while ((symbol[1:] >= 0) & (symbol[:-1] >= 0)).any():
        if blocks:
            joined = symbol[1:] == symbol[:-1]
        else:
            # Symbols fall on one of two sides at random; a left one joins a right one after it.
            attempt += 1
            right = mix(symbol.astype(np.uint64) ^ mix(np.array([attempt], np.uint64))) & np.uint64(1) == 1
            joined = ~right[:-1] & right[1:] & (symbol[:-1] >= 0) & (symbol[1:] >= 0)
        if joined.any():
            first = np.append(True, ~joined)
            start = np.flatnonzero(first)
            length = np.diff(np.append(start, len(symbol)))
            name, long = symbol[start], length > 1
            rest = length[long] if blocks else symbol[start[long] + 1]
            kinds, number = np.unique(name[long] << 32 | rest, return_inverse=True)
            name[long] = fresh + number
            fresh += len(kinds)
            levels.append(Level(symbol, np.cumsum(first) - 1, np.append(start, len(symbol)), blocks))
            symbol = name
        blocks = not blocks
    return levels


def extend(levels: list[Level], a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """How many symbols agree from each place ``a`` and its partner ``b`` onwards, within one text."""
    begin, a, b = a, a.copy(), b.copy()
    parted, live = np.full(len(a), len(levels)), np.arange(len(a))
    for height, level in enumerate(levels):
        x, y = a[live], b[live]
        p, q = level.phrase[x], level.phrase[y]
        aligned = (level.start[p] == x) & (level.start[q] == y)
        left, right = level.start[p + 1] - x, level.start[q + 1] - y
        same = ~aligned & (level.symbol[x] == level.symbol[y])
        step = np.where(same, np.minimum(left, right), 0)
        a[live], b[live] = x + step, y + step
        up = aligned | (same & (left == right))
        parted[live[~up]] = height
        live = live[up]
        a[live], b[live] = level.phrase[a[live]], level.phrase[b[live]]
    for height in range(len(levels) - 1, -1, -1):
        level, down = levels[height], np.flatnonzero(parted > height)
        p, q = a[down], b[down]
        x, y = level.start[p], level.start[q]
        shared = np.minimum(level.start[p + 1] - x, level.start[q + 1] - y) if level.blocks else 1
        step = np.where(level.symbol[x] == level.symbol[y], shared, 0)
        a[down], b[down] = x + step, y + step
    return a - begin


def candidates(word: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Places (multiples of a period) with the period, where four words a period apart are equal."""
    last = len(word) - 1
    period = np.arange(1, len(word) // PERIODS + 1)
    places = last // period - (PERIODS - 2)
    ends, at = np.cumsum(places), 0
    while at < len(period):
        stop = max(at + 1, int(np.searchsorted(ends, ends[at] + AT_ONCE)))
        p, n = period[at:stop], places[at:stop]
        step = np.repeat(p, n)
        place = (np.arange(len(step)) - np.repeat(np.cumsum(n) - n, n)) * step
        for times in range(1, PERIODS):
            same = word[place] == word[place + times * step]
            place, step = place[same], step[same]
        if len(place):
            yield place, step
        at = stop


def find(words: list[np.ndarray]) -> list[np.ndarray]:
    """Runs of each text (numbered words) as rows of start, length and least period, by start and period."""
    none = np.empty((0, 3), np.int64)
    out, chosen, places = [none] * len(words), [], []
    for i, word in enumerate(words):
        if len(word) >= WORDS and (found := list(candidates(word))):
            chosen.append(i)
            places.append(found)
    if not chosen:
        return out
    parts, offset, at = [np.array([-1])], [], 1
    for number, i in enumerate(chosen, 2):
        offset.append(at)
        parts += [words[i].astype(np.int64), np.array([-number])]
        at += len(words[i]) + 1
    levels = compress(np.concatenate(parts))
    back = [level.mirrored() for level in levels]
    for i, base, found in zip(chosen, offset, places, strict=True):
        runs = none
        for place, period in found:
            for k in range(0, len(place), AT_ONCE):
                a, p = place[k : k + AT_ONCE] + base, period[k : k + AT_ONCE]
                before, after = extend(back, at - a, at - a - p), extend(levels, a, a + p)
                rows = np.column_stack([a - base - before, before + after + p, p])
                rows = np.concatenate([runs, rows[rows[:, 1] >= np.maximum(WORDS, PERIODS * p)]])
                # Multiples of a run's period give the same edges; the least period stays.
                rows = rows[np.lexsort((rows[:, 2], rows[:, 1], rows[:, 0]))]
                runs = rows[np.append(True, (rows[1:, :2] != rows[:-1, :2]).any(1))[: len(rows)]]
        out[i] = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return out


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by blanks, of each run only its first period."""
    if not len(runs):
        return b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0).tolist()])


def find_runs(docs: DataFrame) -> DataFrame:
    """Periodic runs of each whole text, and the text with every run cut to its first period.

    Words are parted by ASCII white space and compared exactly.  A run has at
    least six words and four periods; ``period`` is its least one.  Needs
    ``doc_id`` and ``text``; other columns are ignored.  Returns one row per
    row of ``docs``: doc_id, n_words, ``runs`` (start and length in words,
    period; by start, then period) and ``collapsed`` (the remaining words,
    joined by one blank).  A null, empty or blank text has no words and
    collapses to an empty text.  Rows that repeat a doc_id stand for themselves.
    """
    @tidy
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fields = [("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]
        for batch in slices(batches, most=PART):
            data, offsets = text_bytes(batch.column("text"))
            raw = data.tobytes()
            words = [raw[a:z].split() for a, z in zip(offsets.tolist(), offsets[1:].tolist(), strict=False)]
            edges = np.cumsum([0, *map(len, words)])
            number = pa.array([w for text in words for w in text], pa.binary()).dictionary_encode().indices.to_numpy()
            found = find([number[a:z] for a, z in zip(edges, edges[1:], strict=False)])
            rows = np.concatenate(found)
            runs = pa.ListArray.from_arrays(
                pa.array(np.cumsum([0, *map(len, found)]), pa.int32()),
                pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], fields=[pa.field(*f) for f in fields]))
            texts = pa.array([collapse(w, r) for w, r in zip(words, found, strict=True)], pa.binary()).cast(pa.string())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.diff(edges)), runs, texts],
                                             names=["doc_id", "n_words", "runs", "collapsed"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, "
              "runs array<struct<start:long,length:long,period:long>>, collapsed string")
