import re

import numpy as np

from strata.llm import near_duplicates as near
from corpus_samples import documents, empty, low, texts


def expected(rows, width, percent):
    sets = {}
    for i, text in rows:
        words = re.findall(r"[^\x20\x09-\x0D]+", low(text))
        sets[i] = {tuple(words[j : j + width]) for j in range(max(1, len(words) - width + 1))} if words else set()
    group = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and group[a] < group[b] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                    group[b], changed = group[a], True
    return {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_groups_match_brute_force(spark):
    for width, percent in ((3, 85), (5, 80)):
        rows = texts()
        found = near.near_duplicates(documents(spark, rows), width, percent).collect()
        assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows, width, percent)


def test_odd_rows(spark):
    text = "some words that two rows have in common"
    docs = documents(spark, [(5, text), (5, text), (None, text), (7, text.upper()), (8, ""), (9, None)])
    found = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near.near_duplicates(docs).collect())
    assert found == [(0, 0, True), (5, 5, True), (5, 5, True), (7, 5, False), (8, 8, True), (9, 9, True)]
    assert sorted(r.doc_id or 0 for r in near.drop_near_duplicates(docs).collect()) == [0, 5, 5, 8, 9]
    assert near.near_duplicates(empty(spark)).count() == 0


def test_sketch_fills_every_bin_and_estimates_similarity():
    keys = np.random.default_rng(1).integers(0, 1 << 63, 3000).astype(np.uint64)
    for size in (1, 2, 40, 3000):
        assert near.sketch(keys[:size], 120).max() < np.iinfo(np.uint64).max
    same = np.mean(near.sketch(keys[:2000], 4000) == near.sketch(keys[500:2500], 4000))
    assert abs(same - 1500 / 2500) < 0.04


def test_large_buckets_are_compared_in_blocks(spark, monkeypatch):
    monkeypatch.setattr(near, "FEW", 2)
    monkeypatch.setattr(near, "BLOCK_SETS", 7)
    monkeypatch.setattr(near, "ANCHOR_ROUNDS", 0)
    rng = np.random.default_rng(3)
    base = [f"w{i}" for i in range(60)]
    rows = []
    for i in range(40):
        words = list(base)
        for at in rng.choice(60, rng.integers(0, 4), replace=False):
            words[at] = f"x{i}y{at}"
        rows.append((i, " ".join(words)))
    found = near.near_duplicates(documents(spark, rows), 3, 85).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == expected(rows, 3, 85)
