"""Byte-pair encoding by ranks over bytes, equal to the tiktoken library's, folded by Spark's own functions.

A word starts as its bytes, each written as the character of its token.  A
higher-order function folds it: step by step, the neighbouring tokens whose
joint bytes have the least rank are merged, until no neighbours form a token.
Ranks come from a literal map.  Merging is a replacement within a string.

Only distinct words are folded.  The most frequent ones of all texts are folded
first, as many as every task can hold.  The others are listed once for each
block of texts and folded beside them, so texts are never shuffled.
"""

from __future__ import annotations

import base64
import binascii
import json
import os
import string
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices, text_bytes, tidy

RANKS = "byte_bpe_50k.tiktoken"
# Contractions; letters, digits or other signs with a blank before them; white space.
PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\p{White_Space}\p{L}\p{N}]+|\p{White_Space}+(?!\P{White_Space})|\p{White_Space}+"
# A blank and plain letters are one word by that pattern.
PLAIN = "^ ?[A-Za-z]+$"
# Bytes of text whose words are listed together; a longer text has its own list.
BLOCK = 8 << 20
# Frequent words that every task knows, at most.  Others take longer and come out the same.
FREQUENT = 1 << 20
# Texts written out at a time.
TEXTS = 256
# Places of the literal map, and bytes of each: three tokens.
PLACES, WIDTH = 1 << 18, 12
# Marks a word without further merges.
DONE = "\0"


def read_ranks(folder: str | None = None, name: str = RANKS) -> dict[bytes, int]:
    """Ranks of byte strings from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}


def letter(rank: int) -> str:
    """The character of a token: always four bytes long, and ordered like ranks."""
    return chr(rank + 0x10000)


def in_letters(words: pa.Array, ranks: dict[bytes, int]) -> pa.Array:
    """Words with each byte written as the character of its token."""
    letters = np.frombuffer("".join(letter(ranks[bytes([i])]) for i in range(256)).encode(), np.uint32)
    data, offsets = text_bytes(words)
    return pa.Array.from_buffers(pa.string(), len(words), [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(letters[data])])


def token_ids(words: pa.Array) -> pa.ListArray:
    """Ranks of the tokens of words written in token characters."""
    data, offsets = text_bytes(words)
    first, second, third, fourth = data.reshape(-1, 4).T.astype(np.int32) & np.array([[7], [63], [63], [63]], np.int32)
    code = (first << 18) + (second << 12) + (third << 6) + fourth
    return pa.ListArray.from_arrays(pa.array(offsets // 4, pa.int32()), pa.array(code - 0x10000))


def merge_map(ranks: dict[bytes, int]) -> bytes:
    """Hash map of all merges: each is in one of the two places that its pair's checksum names.

    An entry is the joint token followed by the two that it joins.  A new
    entry takes its place from an older one, which moves to its other place.
    """
    table: dict[int, tuple[str, int]] = {}
    for token, rank in ranks.items():
        for i in range(1, len(token)):
            if token[:i] not in ranks or token[i:] not in ranks:
                continue
            pair = letter(ranks[token[:i]]) + letter(ranks[token[i:]])
            entry = letter(rank) + pair, binascii.crc32(pair.encode())
            place = entry[1] % PLACES
            while entry:
                entry, table[place] = table.get(place), entry
                if entry:
                    both = entry[1] % PLACES, entry[1] >> 14
                    place = both[place == both[0]]
    flat = bytearray(PLACES * WIDTH)
    for place, (text, _) in table.items():
        flat[place * WIDTH : (place + 1) * WIDTH] = text.encode()
    return bytes(flat)


def merge_all(words: Column, merges: bytes) -> Column:
    """An array of words in token characters with all merges done, those of least rank first."""
    def let(value: Column, body) -> Column:
        return F.get(F.transform(F.array(value), body), F.lit(0))

    def merge(word: Column, table: Column) -> Column:
        def joined(pair: Column) -> Column:
            def found(place: Column) -> Column:
                entry = F.substring(table, place.cast("int") * WIDTH + 1, F.lit(WIDTH)).cast("string")
                return F.when(F.endswith(entry, pair), entry)

            return F.coalesce(found(F.crc32(pair).bitwiseAND(PLACES - 1)), found(F.shiftright(F.crc32(pair), 14)))

        def least(word: Column) -> Column:
            # A place in a short string is found at once; a long one is taken apart first.
            places = F.sequence(F.lit(1), F.length(word) - 1)
            near = F.transform(places, lambda i: F.substring(word, i, 2))
            far = let(F.split(word, ""), lambda parts: F.transform(places, lambda i: F.concat(F.get(parts, i - 1), F.get(parts, i))))
            # Pairs are listed before they are looked up, as each look-up names its pair several times.
            return F.array_min(F.transform(F.when(F.length(word) < 100, near).otherwise(far), joined))

        def step(word: Column, _: Column) -> Column:
            return F.when((F.length(word) < 2) | F.endswith(word, F.lit(DONE)), word).otherwise(let(least(word), lambda best: F.when(
                best.isNull(), F.concat(word, F.lit(DONE))).otherwise(F.replace(word, F.substring(best, 2, 2), F.substring(best, 1, 1)))))

        return F.aggregate(F.sequence(F.lit(1), F.length(word)), word, step, lambda word: F.replace(word, F.lit(DONE), F.lit("")))

    return let(F.lit(merges), lambda table: F.transform(words, lambda word: merge(word, table)))


def among(characters: bytes) -> np.ndarray:
    """For each byte, whether it is one of these."""
    return np.isin(np.arange(256), list(characters))


# Beyond ASCII, white space begins with one of these bytes; other characters that do are left uncut.
WIDE = among(b"\xc2\xe1\xe2\xe3")
HIDDEN = among(bytes(range(0x21)))
LETTERS = among(string.ascii_letters.encode())
# An apostrophe may begin a contraction.
MARKS = among(string.punctuation.replace("'", "").encode())


def cut_texts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where texts can be cut without changing how the pattern splits them.

    These are blanks and line breaks between two visible characters, and signs after a letter.
    """
    blank = np.flatnonzero((data == 0x20) | (data == 0x0A))
    before, after = data[np.maximum(blank - 1, 0)], data[np.minimum(blank + 1, len(data) - 1)]
    hidden = HIDDEN[before] | HIDDEN[after] | WIDE[after]
    for back in (2, 3):
        hidden |= (before >= 0x80) & WIDE[data[np.maximum(blank - back, 0)]]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = LETTERS[data[:-1]] & MARKS[data[1:]]
    blank = blank[~hidden]
    cut[blank] = True
    # A blank belongs to the word after it, a line break doesn't.
    cut[blank + (data[blank] == 0x0A)] = True
    cut[offsets] = True
    return np.flatnonzero(cut)


@dataclass
class Block:
    """Some texts as numbers of their distinct words; text i has ``numbers[ends[i]:ends[i + 1]]``."""

    ids: pa.Array
    words: pa.Array
    numbers: np.ndarray
    ends: np.ndarray


def split_texts(batches: list[pa.RecordBatch]) -> Block:
    """Split texts by the pattern.  Each distinct piece between cuts is split once, and plain ones not at all."""
    import regex

    rows = pa.Table.from_batches(batches)
    data, offsets = text_bytes(rows.column("text"))
    cuts = cut_texts(data, offsets)
    pieces = pa.Array.from_buffers(
        pa.large_string(), len(cuts) - 1, [None, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data)]).dictionary_encode()
    plain = pc.match_substring_regex(pieces.dictionary, PLAIN)
    pattern = regex.compile(PATTERN)
    split = [pattern.findall(piece) for piece in pieces.dictionary.filter(pc.invert(plain)).to_pylist()]
    whole = pieces.dictionary.filter(plain)
    words = pa.concat_arrays([whole, pa.array(chain.from_iterable(split), pa.large_string())]).dictionary_encode()
    # Plain pieces come first in the list of words, so each piece is looked up by its place there.
    lengths = np.concatenate([np.ones(len(whole), np.int64), np.fromiter(map(len, split), np.int64, len(split))])
    spelled = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(lengths)), pa.int32()), words.indices)
    place = np.argsort(np.argsort(~plain.to_numpy(zero_copy_only=False), kind="stable"))
    found = spelled.take(pa.array(place[pieces.indices.to_numpy()]))
    ends = np.append(0, np.cumsum(found.value_lengths().to_numpy()))[np.searchsorted(cuts, offsets)]
    return Block(rows.column("doc_id").combine_chunks(), words.dictionary, found.flatten().to_numpy(), ends)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Block]:
    held, size = [], 0
    for batch in slices(batches):
        if held and size + batch.column("text").nbytes > BLOCK:
            yield split_texts(held)
            held, size = [], 0
        held.append(batch)
        size += batch.column("text").nbytes
    if held:
        yield split_texts(held)


def _frequent(texts: DataFrame, single: dict[bytes, int], merges: bytes, most: int) -> tuple[pa.Array, pa.ListArray]:
    """The most frequent words of all texts with their tokens, at most ``most``.

    Words are counted, sent and held as they stand in the texts: in token characters they are four times as long.
    """
    @tidy
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            times = np.bincount(block.numbers, minlength=len(block.words))
            yield pa.RecordBatch.from_arrays([block.words.cast(pa.string()), pa.array(times)], names=["word", "times"])

    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("word"), in_letters(batch.column("word"), single)], names=["word", "letters"])

    counted = texts.mapInArrow(count, "word string, times long").groupBy("word").agg(F.sum("times").alias("times")).where("times > 1").cache()
    # How many words are as frequent as that: one row per power of a tenth more.
    level = F.floor(F.log("times") / F.log(F.lit(1.1)))
    sizes = sorted(counted.groupBy(level.alias("level")).count().collect(), reverse=True)
    held = np.cumsum([0, *(r["count"] for r in sizes)]) <= most
    lowest = [r["level"] for r, fits in zip(sizes, held[1:], strict=True) if fits]
    known = counted.where(level >= (lowest[-1] if lowest else F.lit(None)))
    # Counting leaves few partitions, as words are short; folding them is work for all tasks.
    known = known.repartition(texts.sparkSession.sparkContext.defaultParallelism).select("word").mapInArrow(spell, "word string, letters string")
    known = known.select("word", F.get(merge_all(F.array("letters"), merges), F.lit(0)).alias("tokens")).toArrow()
    counted.unpersist()
    words, tokens = (known.column(c).combine_chunks() for c in ("word", "tokens"))
    return words, token_ids(tokens)


def encode(docs: DataFrame, ranks: dict[bytes, int] | None = None, frequent: int = FREQUENT) -> DataFrame:
    """Token ids of every whole text, without special tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id
    and ``ids``, one row per row of ``docs``.  A null or empty text has no
    ids.  ``ranks`` must hold every single byte (``read_ranks``).
    """
    ranks, kind = ranks or read_ranks(), dict(docs.dtypes)["doc_id"]
    merges, single = merge_map(ranks), {token: rank for token, rank in ranks.items() if len(token) == 1}
    texts = docs.select("doc_id", "text")
    # Two lists, as each is held by every Python worker that uses it.
    known_words, known_tokens = map(docs.sparkSession.sparkContext.broadcast, _frequent(texts, single, merges, frequent))

    @tidy
    def number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = known_words.value
        for block in _blocks(batches):
            number = pc.fill_null(pc.index_in(block.words.cast(pa.string()), value_set=known), -1).to_numpy()
            new = number < 0
            number = np.where(new, len(known) + np.cumsum(new) - 1, number).astype(np.int32)
            texts = pa.Array.from_buffers(
                pa.binary(), len(block.ids), [None, pa.py_buffer((block.ends * 4).astype(np.int32)), pa.py_buffer(number[block.numbers])])
            columns = block.ids, texts, in_letters(block.words.filter(pa.array(new)), single)
            yield pa.RecordBatch.from_arrays(
                [pa.ListArray.from_arrays(pa.array([0, len(c)], pa.int32()), c) for c in columns], names=["doc_id", "texts", "words"])

    @tidy
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                ids, texts, words = (batch.column(c)[row].values for c in ("doc_id", "texts", "words"))
                tokens = pa.concat_arrays([known_tokens.value, token_ids(words)])
                for at in range(0, len(ids), TEXTS):
                    numbers = [np.frombuffer(t.as_buffer(), np.int32) for t in texts[at : at + TEXTS]]
                    found = tokens.take(pa.array(np.concatenate(numbers)))
                    ends = np.append(0, np.cumsum(found.value_lengths().to_numpy()))[np.cumsum([0, *map(len, numbers)])]
                    coded = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), found.flatten())
                    yield pa.RecordBatch.from_arrays([ids[at : at + TEXTS], coded], names=["doc_id", "ids"])

    blocks = texts.mapInArrow(number_words, f"doc_id array<{kind}>, texts array<binary>, words array<string>")
    folded = blocks.withColumn("words", merge_all(F.col("words"), merges))
    return folded.mapInArrow(spell, f"doc_id {kind}, ids array<int>")


def decode(coded: DataFrame, ranks: dict[bytes, int] | None = None) -> DataFrame:
    """``coded`` (doc_id, ids) with ``bytes``, the joined bytes of the tokens; no ids give none."""
    ranks = ranks or read_ranks()
    spelled = [""] * (max(ranks.values()) + 1)
    for token, rank in ranks.items():
        spelled[rank] = token.hex()
    literal = F.from_json(F.lit(json.dumps(spelled)), "array<string>")
    joined = F.array_join(F.transform(F.coalesce("ids", F.array().cast("array<int>")), lambda i: F.get(literal, i)), "")
    return coded.select("doc_id", "ids", F.unhex(joined).alias("bytes"))
