"""Licence notices in texts, found through a positional index of rare words.

Each template is a notice with a mandatory key phrase.  How many documents
hold each template word gives the words' inverse document frequency.  A text
is looked up by the rarest word of every key phrase; the places where the
phrase's next rarest word stands at the right distance remain, and there the
whole phrase is verified.  A template's score is the share of its words, by
weight, that stand at their places around the phrase.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import member, plain_words, slices, split_words, tidy

# Label, key phrase and notice; the phrase is part of the notice.
BASE_TEMPLATES = [
    ("mit", "under the mit license", "released under the mit license"),
    ("apache-2", "apache license version 2", "licensed under the apache license version 2 0"),
    ("cc-by-nc", "cc by nc", "licensed under cc by nc 4 0"),
]
MORE_TEMPLATES = [
    ("mit", "permission is hereby granted free of charge to any person obtaining a copy",
     "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files"),
    ("gpl-2", "gnu general public license version 2", "licensed under the gnu general public license version 2"),
    ("gpl-3", "gnu general public license version 3", "licensed under the gnu general public license version 3"),
    ("lgpl", "gnu lesser general public license", "licensed under the gnu lesser general public license version"),
    ("agpl-3", "gnu affero general public license", "licensed under the gnu affero general public license version 3"),
    ("mpl-2", "mozilla public license", "subject to the terms of the mozilla public license v 2 0"),
    ("bsd", "redistribution and use in source and binary forms",
     "redistribution and use in source and binary forms with or without modification are permitted"),
    ("cc-by-sa", "cc by sa", "licensed under cc by sa 4 0"),
    ("cc0", "cc0 1 0 universal", "dedicated to the public domain under cc0 1 0 universal"),
    ("unlicense", "free and unencumbered software released into the public domain",
     "this is free and unencumbered software released into the public domain"),
]


def _vocabulary(templates: list[tuple[str, str, str]]) -> np.ndarray:
    return np.unique(split_words(pa.array([notice for _, _, notice in templates]), plain_words()).key)


def document_frequency(docs: DataFrame, vocabulary: np.ndarray) -> tuple[int, dict[int, int]]:
    """The number of texts, and for each word key how many texts hold it."""
    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(vocabulary) + 1, np.int64)
        for batch in slices(batches):
            words = split_words(batch.column("text"), plain_words())
            at = np.flatnonzero(member(words.key, vocabulary))
            pairs = np.unique(words.text_of_word()[at] * len(vocabulary) + np.searchsorted(vocabulary, words.key[at]))
            total[:-1] += np.bincount(pairs % len(vocabulary), minlength=len(vocabulary))
            total[-1] += batch.num_rows
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), pa.array(total)], names=["word", "texts"])

    rows = docs.select("text").mapInArrow(count, "word long, texts long").groupBy("word").agg(F.sum("texts").alias("texts"))
    found = {row.word: row.texts for row in rows.collect()}
    return found.get(len(vocabulary), 0), {int(k): found.get(i, 0) for i, k in enumerate(vocabulary)}


def build_index(docs: DataFrame, templates: list[tuple[str, str, str]]) -> SimpleNamespace:
    """Templates as word keys with weights; key phrases with their words' positions, rarest first."""
    vocabulary = _vocabulary(templates)
    texts, holding = document_frequency(docs, vocabulary)
    entries = []
    for label, phrase, notice in templates:
        key = split_words(pa.array([phrase]), plain_words()).key
        whole = split_words(pa.array([notice]), plain_words()).key
        offset = next(i for i in range(len(whole)) if (whole[i : i + len(key)] == key).all())
        weight = np.array([math.log((1 + texts) / (1 + holding[int(k)])) + 0.01 for k in whole])
        order = sorted(range(len(key)), key=lambda i: (-weight[offset + i], i))
        entries.append(SimpleNamespace(label=label, phrase=key, order=order, notice=whole, offset=offset, weight=weight))
    return SimpleNamespace(entries=entries, anchors=np.unique([e.phrase[e.order[0]] for e in entries]))


def find_licenses(docs: DataFrame, base: list[tuple[str, str, str]] = BASE_TEMPLATES,
                  more: list[tuple[str, str, str]] = MORE_TEMPLATES) -> DataFrame:
    """Licence labels of every whole text.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns, one
    row per row of ``docs``: doc_id, n_words, ``places`` (first words, counted
    from 0, of all key phrases of the ``base`` templates), ``base_labels`` and
    ``labels`` (of all templates; both distinct and sorted) and ``score``, the
    best template's (0 to 1).  A text without a key phrase, also a null or
    empty one, has no labels and scores 0.
    """
    shared = docs.sparkSession.sparkContext.broadcast((build_index(docs, base + more), len(base)))

    @tidy
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, n_base = shared.value
        for batch in slices(batches):
            words = split_words(batch.column("text"), plain_words())
            places, base_labels, labels, score = ([[] for _ in range(batch.num_rows)], [set() for _ in range(batch.num_rows)],
                                                  [set() for _ in range(batch.num_rows)], np.zeros(batch.num_rows))
            text = words.text_of_word()
            rare = np.flatnonzero(member(words.key, index.anchors))
            for number, entry in enumerate(index.entries):
                for start in _phrases(entry, words.key, text, rare):
                    own = text[start]
                    if number < n_base:
                        places[own].append(int(start - words.first[own]))
                        base_labels[own].add(entry.label)
                    labels[own].add(entry.label)
                    score[own] = max(score[own], _fit(entry, words.key, start, words.first[own], words.first[own + 1]))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(words.counts(), pa.int64()), pa.array([sorted(p) for p in places], pa.list_(pa.int64())),
                 *[pa.array([sorted(x) for x in of], pa.list_(pa.string())) for of in (base_labels, labels)], pa.array(score)],
                names=["doc_id", "n_words", "places", "base_labels", "labels", "score"])

    return docs.select("doc_id", "text").mapInArrow(
        scan, f"doc_id {dict(docs.dtypes)['doc_id']}, n_words long, places array<long>, base_labels array<string>, "
              "labels array<string>, score double")


def _phrases(entry: SimpleNamespace, key: np.ndarray, text: np.ndarray, rare: np.ndarray) -> np.ndarray:
    """First words of the entry's key phrase, from the places of rare words."""
    start = rare[key[rare] == entry.phrase[entry.order[0]]] - entry.order[0]
    start = start[(start >= 0) & (start + len(entry.phrase) <= len(key))]
    for i in entry.order[1:]:
        start = start[key[start + i] == entry.phrase[i]]
    return start[text[start] == text[start + len(entry.phrase) - 1]]


def _fit(entry: SimpleNamespace, key: np.ndarray, start: int, first: int, end: int) -> float:
    """Weighted share of the notice's words that stand in their places."""
    at = start - entry.offset + np.arange(len(entry.notice))
    inside = (at >= first) & (at < end)
    same = np.zeros(len(at), bool)
    same[inside] = key[at[inside]] == entry.notice[inside]
    return float(min(1.0, entry.weight[same].sum() / entry.weight.sum()))
