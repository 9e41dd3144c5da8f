"""Round trips: token ids, web archives; and the vector search against brute force."""

import random

import numpy as np

from strata.llm import bpe, neighbours, warc
from corpus_samples import documents, empty, texts


def test_encoding_equals_the_library(spark):
    tokenizer = bpe.load_tokenizer(bpe.read_vocabulary())
    rows = [*texts(), (900, "it's <|endoftext|> x1234 İß ŉ"), (901, "naïve,é, ...!?")]
    found = bpe.decode(bpe.encode(documents(spark, rows))).collect()
    expected = {i: tokenizer.encode(t or "", add_special_tokens=False).ids for i, t in rows}
    assert {r.doc_id: r["ids"] for r in found} == expected
    assert {r.doc_id: r.text for r in found} == {i: tokenizer.decode(ids, skip_special_tokens=False) for i, ids in expected.items()}
    assert bpe.decode(bpe.encode(empty(spark))).count() == 0


def test_decoding_starts_no_python_workers_of_its_own(spark):
    coded = bpe.encode(documents(spark, texts()))
    steps = [frame._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") for frame in (coded, bpe.decode(coded))]
    assert steps == [1, 1]


def test_long_runs_are_joined_exactly():
    vocabulary, rng = bpe.read_vocabulary(), random.Random(2)
    tokenizer, encoder = bpe.load_tokenizer(vocabulary), bpe.TextEncoder(vocabulary, leaf=16)
    for letters in ("etaoinshrdlu", "éèaŝ中文字ü", "日本語テキスト", ".,!?#$", "ab.1é", "a"):
        for size in (17, 40, 1000):
            run = "".join(rng.choices(letters, k=size))
            for text in (run, f"{run}<|endoftext|>{run}"):
                assert encoder.encode([text])[0].as_py() == tokenizer.encode(text, add_special_tokens=False).ids


def pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string, file string, digest string")


def test_archives_return_every_page(spark, monkeypatch):
    monkeypatch.setattr(warc, "FILE_BYTES", 3000)
    rows = [(i, f"http://host/{i}\r\nX: y", t, "f", "d") for i, t in texts()] + [(None, None, "no id", "f", "d"), (7000, None, "no id", "f", "d")]
    files, folder = warc.archive_pages(pages(spark, rows).repartition(2))
    found = {r.page_id: r for r in warc.read_archives(files, folder).collect()}
    payload = {i: (t or "").encode() for i, _, t, _, _ in rows}
    holder = {}
    for i, p in payload.items():
        holder[p] = max(i or -1, holder.get(p, -1))
    assert len(found) == len(rows) and files.count() > 2
    for i, p in payload.items():
        r = found[i]
        assert (r.payload_bytes, r.payload_digest) == (len(p), warc.payload_digest(p))
        if i is None or holder[p] == i:
            assert (r.record_type, r.refers_to, bytes(r.payload)) == ("response", None, p)
        else:
            assert (r.record_type, r.refers_to, r.payload) == ("revisit", holder[p], None)


def test_archives_of_no_pages(spark):
    files, folder = warc.archive_pages(pages(spark, []))
    assert warc.read_archives(files, folder).count() == 0


def test_exact_search_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "SHARD", 150)
    monkeypatch.setattr(neighbours, "BLOCK", 20)
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(500, 8)).astype(np.float32)
    vectors[100:200] = vectors[100]
    rows = [(i, v.tolist(), 1) for i, v in enumerate(vectors)]
    odd = [(900, None, 1), (901, [0.0] * 8, 1), (902, [float("nan")] * 8, 1), (903, [None] * 8, 1), (None, [1.0] * 8, 1), (904, [9.0] * 3, 1)]
    frame = spark.createDataFrame(rows + odd, "vec_id long, embedding array<float>, rank int")
    found = neighbours.nearest_neighbours(frame, frame.where("vec_id % 10 = 0"), k=7).collect()
    got = {}
    for r in sorted(found, key=lambda r: (r.query_id, r.rank)):
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    exact = vectors.astype(float)
    for q in range(0, 500, 10):
        score = (exact * exact[q]).sum(1)
        best = [i for i in np.lexsort((np.arange(500), -score)) if i != q][:7]
        assert got[q] == [(i, score[i]) for i in best]
    assert set(got) == set(range(0, 500, 10))
    assert neighbours.nearest_neighbours(frame.limit(0), frame, k=7).count() == 0


def best_by_brute_force(vectors, queries, k):
    out = []
    for q in queries:
        score = (vectors * vectors[q]).sum(1)
        out += [(q, i, score[i]) for i in np.lexsort((np.arange(len(vectors)), -score)) if i != q][:k]
    return out


def test_search_is_exact_with_many_ties_and_extreme_lengths():
    rng = np.random.default_rng(3)
    binary = rng.integers(0, 2, size=(3000, 12)).astype(float)
    binary[:, 0] = 1
    wide = (rng.random(size=(3000, 64)) < 0.1).astype(float)
    wide[:, 0] = 1
    one_hot = np.eye(600)
    unit = rng.normal(size=(3000, 16))
    unit /= np.sqrt((unit**2).sum(1))[:, None]
    long, mixed = unit.copy(), unit * 10.0 ** rng.integers(-200, 100, size=(3000, 1))
    long[1234] *= 1e8
    for vectors in (binary, wide, one_hot, 0.1 * wide, unit, long, mixed):
        queries = np.append(np.arange(0, len(vectors), 50), min(1234, len(vectors) - 1))
        order = rng.permutation(len(vectors))
        found = neighbours.search_shard(order, vectors[order], queries, vectors[queries], 20, 1.0)
        assert list(zip(*(part.tolist() for part in found), strict=True)) == best_by_brute_force(vectors, queries.tolist(), 20)


def test_relaxed_search_keeps_most_neighbours(spark):
    rng = np.random.default_rng(2)
    rows = [(i, (rng.normal(size=4) + 5 * (i % 9)).tolist()) for i in range(2000)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    queries = frame.where("vec_id % 50 = 0")
    exact, fast = ({(r.query_id, r.vec_id) for r in neighbours.nearest_neighbours(frame, queries, 10, f).collect()} for f in (1.0, 0.5))
    assert len(exact & fast) >= 0.9 * len(exact)
