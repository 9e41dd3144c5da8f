"""Byte-pair encoding of whole texts, equal to the tokenizers library's.

A text is cut at ASCII white space, which no token crosses, and each distinct
piece is encoded once per task.  A long piece without white space is encoded
as a tree: its halves are encoded on their own, all leaves side by side, and
two encoded neighbours are joined by re-encoding a window around the seam.
The window grows until its first and last tokens are tokens that the two
sides already have there.  Every pair of neighbouring tokens then comes from
a valid encoding, which makes the whole the one encoding of the text.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import slices, tidy

VOCABULARY = "word_bpe_49k.json"
# Characters of a leaf; a run that is longer is encoded as a tree.
LEAF = 2048
# Distinct pieces that a task remembers at a time.
REMEMBERED = 150_000


def read_vocabulary(folder: str | None = None, name: str = VOCABULARY) -> str:
    """A tokenizer file from ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def load_tokenizer(vocabulary: str):
    """The tokenizer without truncation and padding."""
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class TreeEncoder:
    """Encodes one long run of characters that the tokenizer's rules do not split."""

    def __init__(self, vocabulary: str):
        from tokenizers.normalizers import Sequence

        # Runs are normalised before; inside a run no token carries the mark of a word's end.
        self.last, self.inner = load_tokenizer(vocabulary), load_tokenizer(vocabulary)
        self.last.normalizer = self.inner.normalizer = Sequence([])
        model = self.inner.model
        model.end_of_word_suffix = None
        self.inner.model = model

    def encode(self, run: str, leaf: int = LEAF) -> list[int]:
        nodes = self._halves(0, len(run), leaf)
        inner = self.inner.encode_batch([run[a:z] for a, z in nodes[:-1]], add_special_tokens=False)
        last = self.last.encode(run[slice(*nodes[-1])], add_special_tokens=False)
        coded = [_tokens(c, a) for c, (a, _) in zip([*inner, last], nodes, strict=True)]
        while len(coded) > 1:
            coded = [self._join(run, *coded[i : i + 2]) if i + 1 < len(coded) else coded[i] for i in range(0, len(coded), 2)]
        return [token for token, _, _ in coded[0]]

    def _halves(self, start: int, end: int, leaf: int) -> list[tuple[int, int]]:
        if end - start <= leaf:
            return [(start, end)]
        middle = (start + end) // 2
        return self._halves(start, middle, leaf) + self._halves(middle, end, leaf)

    def _join(self, run: str, left: list, right: list) -> list:
        reach = 8
        while True:
            a, z = max(0, len(left) - reach), min(len(right), reach)
            # A character of several bytes may span tokens; a window never cuts one.
            while a and left[a][1] < left[a - 1][2]:
                a -= 1
            while z < len(right) and right[z][1] < right[z - 1][2]:
                z += 1
            start, end = left[a][1], right[z - 1][2]
            coder = self.last if end == len(run) else self.inner
            window = _tokens(coder.encode(run[start:end], add_special_tokens=False), start)
            if (not a or window[0] == left[a]) and (z == len(right) or window[-1] == right[z - 1]):
                return left[:a] + window + right[z:]
            reach *= 2


def _tokens(coded, start: int) -> list[tuple[int, int, int]]:
    """Tokens as (id, first character, end)."""
    return [(i, start + a, start + z) for i, (a, z) in zip(coded.ids, coded.offsets, strict=True)]


class TextEncoder:
    """Encodes texts piece by piece and remembers the pieces."""

    def __init__(self, vocabulary: str, leaf: int = LEAF):
        self.vocabulary, self.leaf = vocabulary, leaf
        self.tokenizer, self.tree, self.known = load_tokenizer(vocabulary), None, {}
        self.special = {t.content: i for i, t in self.tokenizer.get_added_tokens_decoder().items()}
        self.model, self.words = self.tokenizer.model, {}
        self.letters, self.word = self._plain_words()

    def _split(self, text: str) -> list[str]:
        """The runs, in the model's own letters, that the tokenizer's rules make of a text."""
        if self.tokenizer.normalizer:
            text = self.tokenizer.normalizer.normalize_str(text)
        return [run for run, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(text)]

    def _plain_words(self) -> tuple[dict[int, str], re.Pattern | None]:
        """Letters with the form that the model has for them, and the pattern of words that can go to it directly.

        That holds for rules that keep a run of these letters whole and split off a full stop or comma.
        """
        letters = {}
        for letter in filter(str.isalpha, map(chr, range(0x41, 0x180))):
            if len(letter.lower()) == 1 and len(run := self._split(letter)) == 1:
                letters[ord(letter)] = run[0]
        text, forms = "".join(map(chr, letters)), "".join(letters.values())
        direct = self._split(text) == [forms] and all(self._split(f"{text}{c}") == [forms, c] for c in ".,")
        return letters, re.compile(f"([{text}]+)([.,]?)") if direct else None

    def _ids(self, piece: str) -> bytes:
        if len(piece) > self.leaf:
            return array("i", self._long(piece)).tobytes()
        plain = self.word.fullmatch(piece) if self.word else None
        if not plain:
            return array("i", self.tokenizer.encode(piece, add_special_tokens=False).ids).tobytes()
        ids = b""
        for run in (plain[1].translate(self.letters), plain[2]):
            if run and run not in self.words:
                self.words[run] = array("i", [token.id for token in self.model.tokenize(run)]).tobytes()
            ids += self.words[run] if run else b""
        return ids

    def encode(self, texts: list[str]) -> pa.ListArray:
        if len(self.known) > REMEMBERED:
            self.known.clear()
            self.words.clear()
        for blank in "\t\n\x0b\f\r":
            texts = [text.replace(blank, " ") for text in texts]
        coded = []
        for text in texts:
            pieces = text.split(" ")
            for piece in set(pieces).difference(self.known):
                self.known[piece] = self._ids(piece)
            coded.append(b"".join(map(self.known.__getitem__, pieces)))
        offsets = np.cumsum([0, *(len(c) // 4 for c in coded)])
        return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(np.frombuffer(b"".join(coded), np.int32)))

    def _long(self, piece: str) -> list[int]:
        ids: list[int] = []
        pattern = "|".join(map(re.escape, self.special))
        for part in re.split(f"({pattern})", piece) if pattern else [piece]:
            if part in self.special:
                ids.append(self.special[part])
                continue
            text = self.tokenizer.normalizer.normalize_str(part)
            for _, (a, z) in self.tokenizer.pre_tokenizer.pre_tokenize_str(text):
                self.tree = self.tree or TreeEncoder(self.vocabulary)
                ids += self.tree.encode(text[a:z], self.leaf)
        return ids


def encode(docs: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """Token ids of every whole text, without added special tokens.

    Needs ``doc_id`` and ``text``; other columns are ignored.  Returns doc_id
    and ``ids``, one row per row of ``docs``.  A null or empty text has no
    ids.  ``vocabulary`` is the content of a tokenizer file
    (``read_vocabulary``).  Special tokens written out in a text count as
    such, as the tokenizers library has it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary or read_vocabulary())

    @tidy
    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder(shared.value)
        for batch in slices(batches):
            ids = encoder.encode([text or "" for text in batch.column("text").to_pylist()])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), ids], names=["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(code, f"doc_id {dict(docs.dtypes)['doc_id']}, ids array<int>")


def _joined(coded: DataFrame, tokens: list[str | None]) -> DataFrame:
    """``coded`` with the texts of a vocabulary that spells them as tokens with blanks between."""
    spelled = F.from_json(F.lit(json.dumps(tokens)), "array<string>")
    ids = F.coalesce("ids", F.array().cast("array<int>"))
    return coded.withColumn("text", F.array_join(F.transform(ids, lambda i: F.get(spelled, i)), " "))


def decode(coded: DataFrame, vocabulary: str | None = None) -> DataFrame:
    """``coded`` (doc_id, ids) with ``text``, what the ids decode to; special tokens are kept.  No ids give an empty text."""
    coded, vocabulary = coded.select("doc_id", "ids"), vocabulary or read_vocabulary()
    tokenizer = load_tokenizer(vocabulary)
    if tokenizer.decoder is None:
        # Joining needs no tokenizer, so no further Python workers hold one beside those that encode.
        return _joined(coded, [tokenizer.id_to_token(i) for i in range(tokenizer.get_vocab_size())])
    shared = coded.sparkSession.sparkContext.broadcast(vocabulary)

    @tidy
    def spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = load_tokenizer(shared.value)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids = pc.fill_null(part.column("ids"), [])
                texts = pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, texts], names=["doc_id", "ids", "text"])

    return coded.mapInArrow(spell, coded.withColumn("text", F.lit("")).schema)
