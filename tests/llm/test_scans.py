"""Scans that look at one text at a time: benchmark passages, licences, secrets and toxicity."""

import random
import re

from strata.llm import decontamination, licenses, secrets, toxicity
from corpus_samples import documents, empty, low, prose, texts

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def benchmark(spark, items):
    return spark.createDataFrame(items, "item_id long, text string")


def test_benchmark_windows_match_brute_force(spark):
    rng = random.Random(4)
    rows = [(i, t) for i, t in texts()]
    long = [t for _, t in rows if t and len(t.split()) > 40]
    items = [(i, " ".join(rng.choice(long).split()[5:25])) for i in range(6)]
    items += [(20, "ja ku"), (21, ""), (22, None), (20, items[0][1]), (23, prose(rng, 30))]
    windows = {}
    for item, text in items:
        words = re.findall(WORD, low(text))
        for j in range(max(1, len(words) - 9) if words else 0):
            windows.setdefault(tuple(words[j : j + 10]), set()).add(str(item))
    expected = {}
    for i, text in rows:
        words, hit, found = re.findall(WORD, low(text)), set(), set()
        for size in {len(w) for w in windows}:
            for j in range(len(words) - size + 1):
                if (w := tuple(words[j : j + size])) in windows:
                    hit |= set(range(j, j + size))
                    found |= windows[w]
        expected[i] = (len(words), len(hit), sorted(found))
    found = decontamination.find_contamination(documents(spark, rows), benchmark(spark, items)).collect()
    assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == expected
    assert any(r.n_hit for r in found)


def test_large_benchmarks_are_looked_up_in_parts(spark, monkeypatch):
    docs = documents(spark, [(1, "x one two three, FOUR y five six"), (2, None)])
    items = benchmark(spark, [(1, "one two three"), (2, "three four"), (3, "five")])
    whole = decontamination.find_contamination(docs, items).collect()
    monkeypatch.setattr(decontamination, "PART_WORDS", 1)
    assert sorted(decontamination.find_contamination(docs, items).collect()) == sorted(whole)
    assert {r.doc_id: r.n_hit for r in whole} == {1: 5, 2: 0}


def test_passages_are_cut_out(spark):
    docs = documents(spark, [(1, "é before; one two three. after that and more"), (2, "One, two, three"), (3, None), (4, "clean")])
    left = decontamination.remove_contamination(docs, benchmark(spark, [(1, "one two three")]))
    assert sorted((r.doc_id, r.text) for r in left.collect() if r.text) == [(1, "é before; . after that and more"), (4, "clean")]
    assert left.columns == docs.columns and left.count() == 3
    assert decontamination.remove_contamination(empty(spark), benchmark(spark, [])).count() == 0


def test_cutting_keeps_other_characters_and_takes_no_python_worker_of_its_own(spark):
    rows = [(1, "é日 one two three ü🎉, one two three end of it all here"), (2, "one two three"), (3, None), (4, "né")]
    left = decontamination.remove_contamination(documents(spark, rows), benchmark(spark, [(1, "one two three")]))
    assert {r.doc_id: r.text for r in left.collect()} == {1: "é日  ü🎉,  end of it all here", 3: None, 4: "né"}
    assert left._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1


def test_licence_labels_and_places(spark):
    docs = documents(spark, [
        (1, "Text. Released under the MIT License. Licensed under CC BY-NC 4.0. CC BY-NC"), (2, "under the mit and license"), (3, None),
        (4, "Licensed under the GNU General Public License, version 3, not the Apache License, Version 2.0."), (5, "")])
    found = {r.doc_id: r for r in licenses.find_licenses(docs).collect()}
    assert (found[1].places, found[1].base_labels, found[1].labels) == ([2, 8, 13], ["cc-by-nc", "mit"], ["cc-by-nc", "mit"])
    assert (found[4].base_labels, found[4].labels) == (["apache-2"], ["apache-2", "gpl-3"])
    assert found[1].score > 0.9 and all(found[i].labels == [] and found[i].score == 0 for i in (2, 3, 5))
    assert licenses.find_licenses(empty(spark)).count() == 0


def test_secrets_match_a_plain_scan(spark):
    # All credentials here are made up for the test.
    rng = random.Random(3)
    pieces = ["password: ", "Token='", "api_key=", "secret=token:", "AKIA", "é", "\n", " ", "abcdef0123456789" * 2, "0" * 40, "ABCDEFGHIJKL12345", "short", '"', "PASSWD = "]
    rows = [(i, "".join(rng.choices(pieces, k=rng.randint(0, 30)))) for i in range(200)] + [(900, None), (900, "AKIA" + "Z" * 16)]
    rules = [(re.compile(secrets.BASE_RULES[0].pattern, re.A), "assign", 2, 8), (re.compile("AKIA[A-Z0-9]+"), "access", 0, 16), (re.compile("[0-9a-f]+"), "hex", 0, 32)]
    expected = []
    for i, text in rows:
        spans = sorted((m.start(), n, k, m.end()) for n, (p, k, g, least) in enumerate(rules) for m in p.finditer(text or "") if len(m[g]) >= least)
        expected.append((i, [(a, k, z) for a, _, k, z in spans]))
    found = secrets.find_secrets(documents(spark, rows), secrets.BASE_RULES).collect()
    assert sorted((r.doc_id, [tuple(s) for s in r.spans]) for r in found) == sorted(expected)
    assert secrets.find_secrets(empty(spark)).count() == 0


def test_trigram_queries_follow_from_the_patterns():
    assert secrets.trigram_query("[0-9a-f]{32,}") == []
    assert secrets.trigram_query("AKIA[A-Z0-9]{12,}") == [["aki", "kia"]]
    assert ["ken", "oke", "tok"] in secrets.trigram_query(secrets.BASE_RULES[0].pattern)


def test_toxicity_learns_from_labels(spark):
    # Insults are invented words; the labels follow from them.
    rng = random.Random(5)
    insults = ["zargle", "zargon", "zargite", "plonkus"]
    rows, labels = [], []
    for i in range(600):
        words, toxic = prose(rng, 60).split(" "), int(i % 4 == 0)
        for at in rng.sample(range(len(words)), 4 * toxic):
            words[at] = rng.choice(insults)
        rows.append((i, " ".join(words)))
        labels.append((i, toxic))
    docs = documents(spark, [*rows, (None, "zargle " * 5), (700, None), (701, "")])
    model = toxicity.fit(docs, spark.createDataFrame([(i, t) for i, t in labels if i < 400] + [(None, 1), (3, None)], "doc_id long, toxic int"))
    scores = {r.row.doc_id: r.toxicity for r in toxicity.score(docs, model).collect()}
    assert sum((scores[i] >= 0.5) == bool(t) for i, t in labels if i >= 400) >= 196
    assert scores[700] == scores[701] < 0.5 < scores[None]
    assert toxicity.drop_toxic(docs, model).columns == docs.columns
    none = toxicity.fit(empty(spark), spark.createDataFrame([], "doc_id long, toxic int"))
    assert {r.toxicity for r in toxicity.score(docs, none).collect()} == {0.0}


def test_grammar_labels_contexts():
    machine = toxicity.compose()

    def labels(*symbols):
        state, out = (0, 0, 0), []
        for symbol in symbols:
            state, label = machine[state, symbol]
            out += [] if label is None else [label]
        return out

    assert labels(toxicity.INSULT) == [toxicity.PLAIN]
    assert labels(toxicity.TARGET, toxicity.OTHER, toxicity.INSULT) == [toxicity.TARGETED]
    assert labels(toxicity.NEGATION, toxicity.INSULT, *[toxicity.OTHER] * 3, toxicity.THREAT) == [toxicity.DENIED, 4 + toxicity.PLAIN]
    assert labels(toxicity.REPORT, toxicity.INSULT) == [toxicity.REPORTED]
