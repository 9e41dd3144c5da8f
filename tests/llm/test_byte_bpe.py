"""Byte-level tokens against the tiktoken library, and back to the text's bytes."""

import random
import string
import tracemalloc

import pyarrow as pa
import tiktoken

from corpus_samples import documents, empty, texts
from strata.llm import byte_bpe

# The split pattern that comes with the vocabulary.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
PARTS = ["a", "b", "th", "er", " ", "  ", "\n", " \t", "é", "«", "“", "ế", "日", "1", "٣", ".", "'s", " ", " ", "　", "\x1f", "\x00", "🎉"]


def test_tokens_equal_the_library(spark):
    ranks, rng = byte_bpe.read_ranks(), random.Random(5)
    library = tiktoken.Encoding("own", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = [*texts(), (900, "a" * 20_000), (901, "".join(rng.choices("acgt", k=3000))), (902, "日本語テキスト" * 60), (None, "it's we'll '' 's")]
    rows += enumerate(("".join(rng.choices(PARTS, k=rng.randint(1, 60))) for _ in range(500)), 1000)
    for frequent in (0, 200, byte_bpe.FREQUENT):
        found = byte_bpe.decode(byte_bpe.encode(documents(spark, rows), ranks, frequent)).collect()
        assert len(found) == len(rows)
        expected = {i: (text or "") for i, text in rows}
        for row in found:
            assert row.ids == library.encode_ordinary(expected[row.doc_id])
            assert bytes(row.bytes) == expected[row.doc_id].encode()


def test_no_texts(spark):
    assert byte_bpe.decode(byte_bpe.encode(empty(spark))).count() == 0


def test_frequent_words_are_held_as_they_stand_in_texts(spark):
    ranks = byte_bpe.read_ranks()
    single = {token: rank for token, rank in ranks.items() if len(token) == 1}
    docs = documents(spark, [(1, "rain rain \u00e9t\u00e9"), (2, "rain \u00e9t\u00e9")]).select("doc_id", "text")
    words, tokens = byte_bpe._frequent(docs, single, byte_bpe.merge_map(ranks), 10)
    assert sorted(words.to_pylist()) == [" \u00e9t\u00e9", "rain"]
    spelled = {rank: token for token, rank in ranks.items()}
    assert [b"".join(map(spelled.get, ids)).decode() for ids in tokens.to_pylist()] == words.to_pylist()


def test_distinct_words_are_not_kept_as_python_objects():
    rng = random.Random(7)
    text = " ".join("".join(rng.choices(string.ascii_lowercase, k=9)) for _ in range(50_000))
    batch = pa.RecordBatch.from_pydict({"doc_id": [1], "text": [text]})
    tracemalloc.start()
    blocks = list(byte_bpe._blocks(iter([batch])))
    held, _ = tracemalloc.get_traced_memory()
    tracemalloc.stop()
    assert sum(len(block.words) for block in blocks) == 50_000
    assert held < 4 * len(text)
