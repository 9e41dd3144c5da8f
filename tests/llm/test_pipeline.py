"""Every stage of the corpus pipeline on documents made for it, and the whole run."""

import random

import pytest

import corpus_pipeline
from corpus_samples import prose
from strata.llm import bpe

STAGES = dict(corpus_pipeline.STAGES)
DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Made-up documents: ordinary, abusive and copied ones, with a shared line and a benchmark passage."""
    folder, rng = str(tmp_path_factory.mktemp("corpus")), random.Random(8)
    plain = {i: prose(rng, 120) for i in range(300)}
    abusive = {i: " ".join(["you", rng.choice(["glorp", "snarv"]), prose(rng, 3)] * 12) for i in range(300, 400)}
    item = " ".join(f"benchword{i}" for i in range(30))
    special = {
        400: plain[7] + " one more", 401: "Shared line of a footer\n" + plain[8][:200], 402: "Shared line of a footer\n" + plain[9][:200],
        403: f"{prose(rng, 100)} {item} {prose(rng, 100)}", 404: None, 405: ""}
    rows = [(i, t, "en", "web", len(t or "")) for i, t in (plain | abusive | special).items()]
    tables = {
        "documents": spark.createDataFrame(rows, DOCS), "benchmark": spark.createDataFrame([("b1", item)], "item_id string, text string"),
        "labels": spark.createDataFrame([(i, 1, int(i >= 300)) for i in range(390)], "doc_id long, quality int, toxic int")}
    for name, table in tables.items():
        table.coalesce(1).write.parquet(f"{folder}/{name}.parquet")
    return folder


def stage(spark, corpus, name, docs=None):
    docs = docs if docs is not None else spark.read.parquet(f"{corpus}/documents.parquet")
    kept = STAGES[name](spark, docs, corpus)
    if name != "encode":
        assert kept.columns == docs.columns
    return {r.doc_id: r for r in kept.collect()}


def test_toxic_documents_go(spark, corpus):
    kept = stage(spark, corpus, "drop_toxic")
    assert not set(range(300, 400)) & set(kept) and set(range(300)) < set(kept) and {400, 401, 403, 404, 405} < set(kept)


def test_repeated_lines_go(spark, corpus):
    kept = stage(spark, corpus, "drop_repeated_lines")
    assert kept[401].text.startswith("Shared line") and not kept[402].text.startswith("Shared line")
    assert kept[402].n_chars == len(kept[402].text)


def test_one_of_near_copies_stays(spark, corpus):
    kept = stage(spark, corpus, "drop_near_duplicates")
    assert 7 in kept and 400 not in kept and set(range(300)) < set(kept)


def test_benchmark_text_goes(spark, corpus):
    kept = stage(spark, corpus, "drop_benchmark_text")
    assert "benchword" not in kept[403].text and kept[403].n_chars == len(kept[403].text) > 300
    assert set(range(300)) < set(kept)


def test_texts_are_encoded(spark, corpus):
    tokenizer = bpe.load_tokenizer(bpe.read_vocabulary())
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{corpus}/documents.parquet").collect()}
    coded = stage(spark, corpus, "encode")
    assert {i: r["ids"] for i, r in coded.items()} == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in texts.items()}


def test_stages_follow_each_other(spark, corpus):
    kept = {r.doc_id: r for r in corpus_pipeline.run(spark, corpus).collect()}
    assert set(range(300)) < set(kept) and not set(range(300, 400)) & set(kept)
    assert "benchword" not in kept[403].text and "shared line" not in kept[402].text
