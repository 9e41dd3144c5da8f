"""The tree of shared first turns against one built from all prefixes, with shards small enough to cut through it."""

import hashlib
import random
from collections import defaultdict

import pytest

from strata.llm import prefix_tree

SCHEMA = "conv_id long, turns array<struct<role:string,text:string>>, depth int, place string"


def all_prefixes(convs: dict[int, tuple]) -> dict[tuple[int, int], tuple]:
    members, children = defaultdict(list), defaultdict(set)
    for conv, turns in convs.items():
        for depth in range(len(turns) + 1):
            members[turns[:depth]].append(conv)
            if depth:
                children[turns[: depth - 1]].add(turns[:depth])
    out, leaves, saved = {}, {}, {}
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = sum(leaves[c] for c in children[node]) or 1
        saved[node] = sum(saved[c] for c in children[node]) + (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        ends = ",".join(str(c) for c in sorted(members[node]) if len(convs[c]) == len(node))
        out[min(members[node]), len(node)] = (
            min(members[node[:-1]]) if node else None, len(members[node]), len(children[node]), leaves[node], saved[node],
            hashlib.sha256(ends.encode()).hexdigest() if ends else None)
    return out


def grown(frame) -> dict[tuple[int, int], tuple]:
    nodes, ends = prefix_tree.prefix_tree(frame)
    rows = nodes.join(prefix_tree.digest_ends(ends), ["conv_id", "depth"], "left").collect()
    found = {(r.conv_id, r.depth): (r.parent_conv_id, r.n_convs, r.n_children, r.n_leaves, r.saved_tokens, r.ends_sha256) for r in rows}
    assert len(found) == len(rows)
    return found


@pytest.mark.parametrize("shard", [1, 3, 4096])
def test_tree_equals_all_prefixes(spark, monkeypatch, shard):
    monkeypatch.setattr(prefix_tree, "SHARD", shard)
    rng = random.Random(shard)
    # Made-up turns of one or two letters.
    convs = {3 * i: tuple((rng.choice("ua"), rng.choice("xy") * rng.randint(0, 2)) for _ in range(rng.choice([0, 1, 2, 3, 9]))) for i in range(150)}
    convs |= {1000 + i: (("u", "same"),) * 4 for i in range(40)} | {5000: (("u", "same"),) * 700}
    rows = [(c, [{"role": r or None, "text": t or None} for r, t in turns] or None, 1, "x") for c, turns in convs.items()]
    assert grown(spark.createDataFrame([*rows, (None, [], 1, "x")], SCHEMA)) == all_prefixes(convs)


def test_no_conversations(spark):
    assert grown(spark.createDataFrame([], SCHEMA)) == {}


def test_turns_are_gathered_in_order(spark):
    rows = [(1, 2, "u", "c"), (1, None, None, "a"), (1, 0, "u", None), (1, 0, "u", None), (2, 5, "a", "z"), (None, 1, "u", "x")]
    found = prefix_tree.gather_turns(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r.conv_id: [tuple(t) for t in r.turns] for r in found} == {1: [("", "a"), ("u", ""), ("u", ""), ("u", "c")], 2: [("a", "z")]}
