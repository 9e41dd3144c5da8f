"""Benchmark decontamination: find and remove benchmark passages in training texts.

Every benchmark item is cut into windows of consecutive words.  The windows'
keys form a hash set that is broadcast to the tasks, which look up every
word window of every text, compare hits word by word and mark the words
inside them.  An item shorter than a window is one window as a whole.

A benchmark larger than ``PART_WORDS`` words is looked up in several passes,
each with a broadcast of bounded size, whose marks are joined per text.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import Words, member, plain_words, run_keys, slices, split_words, tidy

WINDOW_WORDS = 10
# Benchmark words in one broadcast: about 60 MB of keys and words in a task.
PART_WORDS = 2_000_000


def window_index(items: list[tuple[str, str]], window: int) -> SimpleNamespace:
    """The distinct word windows of some benchmark items, by length and sorted by key."""
    words = split_words(pa.array([text for _, text in items], pa.string()), plain_words())
    counts, by_length = words.counts(), {}
    for length in sorted({min(int(n), window) for n in counts if n}):
        whole = counts >= window if length == window else counts == length
        at, key = words.runs(length)
        own = words.text_of_word()[at]
        keep = whole[own]
        at, key, own = at[keep], key[keep], own[keep]
        order = np.argsort(key, kind="stable")
        by_length[length] = (key[order], at[order], own[order])
    return SimpleNamespace(items=[item for item, _ in items], words=words.key,
                           vocabulary=np.unique(words.key), by_length=by_length)


def window_hits(index: SimpleNamespace, words: Words) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per window length: the first words and the item numbers of all occurrences."""
    known = np.concatenate([[0], np.cumsum(member(words.key, index.vocabulary))])
    text = words.text_of_word()
    for length, (keys, at, own) in index.by_length.items():
        n = len(words.key) - length + 1
        if n <= 0:
            continue
        # Only runs made of benchmark words within one text can be windows.
        start = np.flatnonzero((known[length:] - known[:-length] == length) & (text[length - 1 :] == text[:n]))
        key = run_keys(words.key, start, length)
        low, high = np.searchsorted(keys, key, "left"), np.searchsorted(keys, key, "right")
        found = high > low
        start, low, high = start[found], low[found], high[found]
        times = high - low
        hit = np.repeat(start, times)
        entry = np.repeat(low, times) + np.arange(times.sum()) - np.repeat(np.cumsum(times) - times, times)
        same = np.ones(len(hit), bool)
        for j in range(length):
            same &= words.key[hit + j] == index.words[at[entry] + j]
        yield length, hit[same], own[entry[same]]


def _parts(benchmark: DataFrame) -> Iterator[list[tuple[str, str]]]:
    """Benchmark items as (id, text), in parts of a bounded number of words."""
    part, size = [], 0
    rows = benchmark.where(F.col("text").isNotNull()).select(F.col("item_id").cast("string"), "text")
    for item, text in rows.toLocalIterator():
        part.append((item, text))
        size += len(text) // 2 + 1
        if size >= PART_WORDS:
            yield part
            part, size = [], 0
    if part:
        yield part


def find_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Words of each text that lie inside an occurrence of a benchmark window.

    ``docs`` has ``doc_id`` and ``text``, ``benchmark`` has ``item_id`` and
    ``text``; other columns are ignored.  Returns one row per row of ``docs``:
    doc_id, n_words, n_hit, ``items`` (ids of the items found, sorted as
    strings) and ``spans`` (start and end of each run of hit words, as byte
    offsets in the text's UTF-8 form).  A null or empty text has no words, and
    an item without words or id finds nothing under that id.  With an empty
    benchmark no word is hit.
    """
    found = _marked(docs.select("text", F.struct("doc_id").alias("row")), benchmark, window)
    return found.select("row.doc_id", *[name for name, _ in RESULT])


# What a scan adds to each row.
RESULT = [("n_words", "bigint"), ("n_hit", "bigint"), ("items", "array<string>"),
          ("spans", "array<struct<s:bigint,e:bigint>>")]


def _marked(texts: DataFrame, benchmark: DataFrame, window: int) -> DataFrame:
    """``texts`` (text and a struct ``row`` that is carried along) with the columns of ``RESULT``."""
    empty = {"n_words": F.lit(0), "n_hit": F.lit(0), "items": F.array(), "spans": F.array()}
    found = texts.select("text", "row", *[empty[name].cast(kind).alias(name) for name, kind in RESULT])
    for part in list(_parts(benchmark)) or [[]]:
        index = texts.sparkSession.sparkContext.broadcast(window_index(part, window))

        @tidy
        def mark(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                yield _mark(batch, index.value)

        found = found.mapInArrow(mark, found.schema)
    return found


def _mark(batch: pa.RecordBatch, index: SimpleNamespace) -> pa.RecordBatch:
    words = split_words(batch.column("text"), plain_words())
    text, n = words.text_of_word(), len(words.key)
    edge = np.zeros(n + 1, np.int64)
    items = [set(x) for x in batch.column("items").to_pylist()]
    for length, hit, item in window_hits(index, words):
        np.add.at(edge, hit, 1)
        np.add.at(edge, hit + length, -1)
        for t, i in set(zip(text[hit].tolist(), item.tolist(), strict=True)):
            if index.items[i] is not None:
                items[t].add(index.items[i])
    inside = np.cumsum(edge[:-1]) > 0
    for t, spans in enumerate(batch.column("spans").to_pylist()):  # marks of earlier passes
        for span in spans:
            a, z = words.first[t], words.first[t + 1]
            inside[a:z] |= (words.start[a:z] >= words.offsets[t] + span["s"]) & (words.end[a:z] <= words.offsets[t] + span["e"])
    total = np.concatenate([[0], np.cumsum(inside)])
    same = np.zeros(n, bool)
    same[1:] = inside[1:] & inside[:-1] & (text[1:] == text[:-1])
    first = np.flatnonzero(inside & ~same)
    last = np.flatnonzero(inside & ~np.append(same[1:], False))
    spans: list[list[dict]] = [[] for _ in range(batch.num_rows)]
    for a, z in zip(first.tolist(), last.tolist(), strict=True):
        base = words.offsets[text[a]]
        spans[text[a]].append({"s": int(words.start[a] - base), "e": int(words.end[z] - base)})
    return pa.RecordBatch.from_arrays([
        batch.column("text"), batch.column("row"), pa.array(words.counts(), pa.int64()),
        pa.array(np.diff(total[words.first]), pa.int64()), pa.array([sorted(x) for x in items], pa.list_(pa.string())),
        pa.array(spans, pa.list_(pa.struct([("s", pa.int64()), ("e", pa.int64())]))),
    ], names=["text", "row", *[name for name, _ in RESULT]])


def remove_contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS,
                         most: float = 0.5) -> DataFrame:
    """``docs`` with its benchmark passages cut out of ``text``, other columns as they are.

    A text of which more than the share ``most`` of all words is benchmark
    text goes as a whole.  Texts without a passage come back unchanged.
    """
    others = [name for name in docs.columns if name != "text"]
    found = _marked(docs.select("text", F.struct(*others).alias("row")), benchmark, window)
    found = found.where(F.col("n_hit") <= F.lit(most) * F.col("n_words")).select("text", "row", "spans")

    def cut(text: Column, spans: Column) -> Column:
        raw, starts = text.cast("binary"), F.concat(F.array(F.lit(0).cast("bigint")), spans["e"])
        ends = F.concat(spans["s"], F.array(F.octet_length(raw).cast("bigint")))
        kept = F.transform(ends, lambda end, i: F.substring(
            raw, (F.get(starts, i) + 1).cast("int"), (end - F.get(starts, i)).cast("int")).cast("string"))
        return F.when(F.size(spans) > 0, F.array_join(kept, "")).otherwise(text)

    # Cut by Spark: a second Python worker beside each that marks texts would stay and hold memory.
    cleaned = found.select(cut(F.col("text"), F.col("spans")).alias("text"), "row")
    return cleaned.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
