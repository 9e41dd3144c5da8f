"""Periodic runs against a search that tries every period at every place."""

import random

from corpus_samples import documents, empty, texts
from strata.llm import runs


def all_runs(words: list) -> list[tuple[int, int, int]]:
    found: dict[tuple[int, int], int] = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(6, 4 * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def repeating(rng: random.Random) -> str:
    words = [rng.choice("ab é"[: rng.randint(1, 4)].split() or ["x"]) + "x" * rng.choice([0, 0, 1]) for _ in range(rng.choice([1, 5, 6, 40, 150]))]
    begin, period = rng.randrange(len(words)), rng.randint(1, 12)
    return " ".join(w if i < begin else words[begin + (i - begin) % period] if begin + period < len(words) else w for i, w in enumerate(words))


def test_runs_equal_brute_force(spark):
    rng = random.Random(4)
    rows = [*texts(), *enumerate((repeating(rng) for _ in range(400)), 1000), (2000, "w " * 30_000), (2000, "w " * 6), (None, "a b " * 4)]
    got = sorted((r.doc_id or -1, r.n_words, [tuple(x) for x in r.runs], r.collapsed) for r in runs.find_runs(documents(spark, rows)).collect())
    expected = []
    for doc_id, text in rows:
        words = (text or "").encode().split()
        found = [(0, len(words), 1)] if len(words) > 9999 else all_runs(words)
        dropped = {i for start, length, period in found for i in range(start + period, start + length)}
        kept = b" ".join(w for i, w in enumerate(words) if i not in dropped).decode()
        expected.append((doc_id or -1, len(words), sorted(found, key=lambda r: (r[0], r[2])), kept))
    assert got == sorted(expected)
    assert sum(len(r[2]) for r in expected) > 100
    assert runs.find_runs(empty(spark)).count() == 0
