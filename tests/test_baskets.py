"""Basket analysis against brute-force answers computed in Python."""

import itertools
import math
import os
from collections import Counter

import numpy as np
import pandas as pd
import pytest

from strata.plans import baskets


@pytest.fixture(scope="module")
def lines(small_dir):
    items = pd.read_parquet(os.path.join(small_dir, "order_items_raw.parquet"))
    return items.dropna()


@pytest.fixture(scope="module")
def carts(lines):
    return {o: frozenset(g.product_id) for o, g in lines.groupby("order_id")}


def test_pairs_match_brute_force(spark, small_dir, carts):
    expected = Counter(p for cart in carts.values() for p in itertools.combinations(sorted(cart), 2))
    got = {(r.product_a, r.product_b): r.orders for r in baskets.product_pair_copurchase(spark, small_dir).collect()}
    assert got == dict(expected)


def test_itemsets_and_rules_match_brute_force(spark, small_dir, carts):
    total = len(carts)
    need = math.ceil(0.0005 * total)
    counts = Counter()
    for cart in carts.values():
        items = sorted(cart)
        for k in range(1, len(items) + 1):
            for subset in itertools.combinations(items, k):
                counts[subset] += 1
    expected = {s: c for s, c in counts.items() if c >= need}
    got = {tuple(r["items"]): r for r in baskets.frequent_itemsets(spark, small_dir).collect()}
    assert {s: r.baskets for s, r in got.items()} == expected
    assert all(r.size == len(s) and math.isclose(r.support, r.baskets / total) for s, r in got.items())
    rules = {(tuple(r.antecedent), r.consequent): r for r in baskets.association_rules(spark, small_dir).collect()}
    for s, c in expected.items():
        if len(s) < 2:
            continue
        for y in s:
            x = tuple(v for v in s if v != y)
            confidence = c / expected[x]
            if confidence >= 0.1:
                r = rules.pop((x, y))
                assert r.baskets == c and math.isclose(r.confidence, confidence)
                assert math.isclose(r.lift, confidence / (expected[(y,)] / total))
    assert not rules


def test_components_match_union_find(spark, small_dir, carts):
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for cart in carts.values():
        items = sorted(cart)
        for p in items:
            find(p)
        for p in items[1:]:
            ra, rb = find(items[0]), find(p)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for p in parent:
        groups.setdefault(find(p), []).append(p)
    expected = {p: (min(g), len(g)) for g in groups.values() for p in g}
    got = {r.product_id: (r.component, r.component_size)
           for r in baskets.product_copurchase_components(spark, small_dir).collect()}
    assert got == expected


def test_pagerank_matches_power_iteration(spark, small_dir, carts):
    pairs = Counter(p for cart in carts.values() for p in itertools.combinations(sorted(cart), 2))
    nodes = sorted({p for pair in pairs for p in pair})
    index = {p: i for i, p in enumerate(nodes)}
    w = np.zeros((len(nodes), len(nodes)))
    for (a, b), c in pairs.items():
        w[index[a], index[b]] = w[index[b], index[a]] = c
    share = w / w.sum(axis=1, keepdims=True)
    r = np.full(len(nodes), 1 / len(nodes))
    for _ in range(1000):
        r = 0.15 / len(nodes) + 0.85 * share.T @ r
    got = {row.product_id: row for row in baskets.product_copurchase_pagerank(spark, small_dir).collect()}
    assert set(got) == set(nodes)
    for p in nodes:
        assert math.isclose(got[p].rank, r[index[p]], rel_tol=1e-4)
        assert got[p].degree == int((w[index[p]] > 0).sum())
