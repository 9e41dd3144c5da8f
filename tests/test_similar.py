"""Near-duplicate review messages against all pairs of texts."""

import itertools
import re

from pyspark.sql import functions as F

from strata.operators.similar import pairs_apart, similar_groups
from strata.plans import reviews
from strata.sources.tables import read_table
from tests.conftest import data_dir


def test_groups_hold_nearly_all_similar_pairs(spark):
    folder = data_dir("sf0.01")
    rows = read_table(spark, folder, "order_reviews_raw").where("review_id is not null").select(
        reviews.normalized_message().alias("m")).where("m != ''").distinct()
    sets = {r.m: frozenset(r.s) for r in rows.select("m", reviews.shingles(rows.m).alias("s")).collect() if r.s}
    group = {r.message: r.group for r in reviews.review_near_duplicates(spark, folder).collect()}
    holding = {}
    for text, items in sets.items():
        for item in items:
            holding.setdefault(item, []).append(text)
    pairs = {p for texts in holding.values() for p in itertools.combinations(sorted(texts), 2)}
    similar = [(a, b) for a, b in pairs if len(sets[a] & sets[b]) >= 0.5 * len(sets[a] | sets[b])]
    together = sum(a in group and group[a] == group.get(b) for a, b in similar)
    assert len(similar) > 1000 and together >= 0.99 * len(similar)
    assert set(group) <= {t for pair in similar for t in pair}
    assert all(re.fullmatch(r"\S.*", t, re.S) for t in group)


def test_a_large_group_is_not_compared_with_itself(spark):
    placed = spark.range(3000).select(F.lit(1).alias("band"), "id", F.when(F.col("id") < 2998, 4).otherwise(F.col("id") - 2990).alias("size"),
                                      F.when(F.col("id") < 2998, 0).otherwise(F.col("id")).alias("label"))
    found = {tuple(r) for r in pairs_apart(placed, 0.5).collect()}
    assert found == {(i, 2998) for i in range(2998)} | {(2998, 2999)}
    plan = pairs_apart(placed.where("label = 0"), 0.5)
    assert plan.isEmpty()


def test_equal_sets_are_compared_once(spark, monkeypatch):
    from strata.operators import similar

    sizes = []
    monkeypatch.setattr(similar, "connected_components", lambda nodes, links, real=similar.connected_components: sizes.append(nodes.count()) or real(nodes, links))
    words = [["a", "b", "c"], ["c", "b", "a"], ["a", "b", "c", "d"], ["x", "y"]]
    sets = spark.createDataFrame([(f"{i:03}", words[i % 4]) for i in range(200)], "id string, items array<string>")
    labels = {r.id: r.label for r in similar_groups(sets, 0.5).collect()}
    assert labels == {f"{i:03}": "003" if i % 4 == 3 else "000" for i in range(200)}
    assert sizes and set(sizes) == {3}
