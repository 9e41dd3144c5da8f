"""Toxicity scores from a weighted finite-state grammar over clauses.

Words are read as symbols: insult, threat, target (who is spoken of), negation
and reporting verb.  Small transducers follow negation, reported speech and
targets through a clause; their composition labels every insult or threat
with the context it stands in.  A document's score weighs the labelled
matches, so that an insult that is denied or quoted counts for what such
cases are worth, and clauses without a match cost nothing.

The insult lexicon and all weights are learned from labelled documents.  A
word counts once per neighbour it is seen with, so that many copies of one
toxic document do not make all of its words insults.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import member, mix, plain_words, slices, split_words, tidy

# Labelled documents that a model is fitted on, at most.
SAMPLE = 20_000
# A lexicon entry's least number of different neighbours in toxic texts, and its least weight.
LEAST_SEEN, LEAST_WEIGHT = 4, 2.0
# Leading bytes that words of one coinage share.
STEM = 4

OTHER, INSULT, THREAT, TARGET, NEGATION, REPORT = range(6)
GRAMMAR = {
    THREAT: "kill hurt destroy beat burn shoot töte töten schlagen verbrennen tuer frapper détruire matar golpear quemar",
    TARGET: "you your yours he she they du dich dein ihr euch tu toi ton vous votre tú ti tu usted ustedes",
    NEGATION: "not never no none nicht kein keine nie pas jamais aucun nunca jamás ningún",
    REPORT: "said says wrote called claimed quoted sagte schrieb nannte dit écrit appelé dijo escribió llamó",
}
# Contexts in which a match can stand.
PLAIN, TARGETED, DENIED, REPORTED = range(4)


def follow_negation(state: int, symbol: int) -> int:
    """Reaches over the three words after a negation."""
    return 4 if symbol == NEGATION else max(0, state - 1)


def follow_report(state: int, symbol: int) -> int:
    return 1 if symbol == REPORT else state


def follow_target(state: int, symbol: int) -> int:
    return 1 if symbol == TARGET else state


def compose() -> dict[tuple[tuple[int, int, int], int], tuple[tuple[int, int, int], int | None]]:
    """The product of the transducers: (state, symbol) to (next state, label of a match or None)."""
    table = {}
    for state in product(range(5), range(2), range(2)):
        for symbol in range(6):
            denied, reported, targeted = after = (
                follow_negation(state[0], symbol), follow_report(state[1], symbol), follow_target(state[2], symbol))
            context = DENIED if denied else REPORTED if reported else TARGETED if targeted else PLAIN
            match = {INSULT: context, THREAT: 4 + context}.get(symbol)
            table[state, symbol] = after, match
    return table


def grammar_words() -> tuple[np.ndarray, np.ndarray]:
    """Sorted keys of the grammar's fixed words, and their symbols."""
    words = split_words(pa.array(list(GRAMMAR.values())), plain_words())
    symbols = np.repeat(list(GRAMMAR), words.counts()).astype(np.int8)
    keys, first = np.unique(words.key, return_index=True)
    return keys, symbols[first]


def _scan(column: pa.Array, model: SimpleNamespace) -> np.ndarray:
    """Per text, what the grammar finds: weight by label, weight per word and number of matches."""
    words = split_words(column, plain_words(), STEM)
    symbol = np.zeros(len(words.key), np.int8)
    weight = np.zeros(len(words.key))
    for keys, kinds, weights in ((words.stem, INSULT, model.stems), (words.key, INSULT, model.words)):
        if len(weights[0]):
            hit = np.flatnonzero(member(keys, weights[0]))
            symbol[hit] = kinds
            weight[hit] = np.maximum(weight[hit], weights[1][np.searchsorted(weights[0], keys[hit])])
    grammar_keys, grammar_symbols = model.grammar
    hit = np.flatnonzero(member(words.key, grammar_keys) & (symbol == OTHER))
    symbol[hit] = grammar_symbols[np.searchsorted(grammar_keys, words.key[hit])]
    weight[symbol == THREAT] = 1.0

    out = np.zeros((len(words.first) - 1, 10))
    text = words.text_of_word()
    match = np.flatnonzero((symbol == INSULT) | (symbol == THREAT))
    if len(match):
        # A colon or quotation mark leads into what is said, so the clause goes on.
        breaks = np.cumsum(np.isin(words.data, np.frombuffer(b".,;!?()\n", np.uint8)))[words.start]
        new = np.ones(len(text), bool)
        new[1:] = (breaks[1:] != breaks[:-1]) | (text[1:] != text[:-1])
        clause = np.cumsum(new) - 1
        begin = np.append(np.flatnonzero(new), len(text))
        for c in np.unique(clause[match]):
            a, z = begin[c], begin[c + 1]
            # Whoever is addressed may be named after the match too.
            state = (0, 0, int((symbol[a:z] == TARGET).any()))
            # Words without a symbol only let a negation fade.
            for i in range(a, z):
                state, label = model.machine[state, int(symbol[i])]
                if label is not None:
                    out[text[i], label] += weight[i]
                    out[text[i], 9] += 1
    out[:, 8] = 100 * out[:, :8].sum(1) / np.maximum(words.counts(), 20)
    return out


def _inputs(found: np.ndarray) -> np.ndarray:
    return np.column_stack([np.log1p(found), np.ones(len(found))])


def _lexicon(texts: DataFrame) -> tuple[tuple, tuple]:
    """Words and stems that mark toxic texts, each as sorted keys with their weights."""
    @tidy
    def neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words = split_words(batch.column("text"), plain_words(), STEM)
            text = words.text_of_word()
            toxic = np.array(batch.column("toxic").to_pylist(), np.int32)[text]
            after = np.append(words.key[1:], 0).astype(np.uint64)
            for stem, keys in ((False, words.key), (True, words.stem)):
                pair = mix(keys + after * np.uint64(3) + toxic.astype(np.uint64))
                _, once = np.unique(pair, return_index=True)
                yield pa.RecordBatch.from_arrays([
                    pa.array(np.full(len(once), stem)), pa.array(keys[once].view(np.int64)),
                    pa.array(after[once].view(np.int64)), pa.array(toxic[once])], names=["stem", "key", "after", "toxic"])

    seen = texts.mapInArrow(neighbours, "stem boolean, key long, after long, toxic int").distinct()
    seen = seen.groupBy("stem", "key").agg(F.sum("toxic").alias("bad"), F.sum(1 - F.col("toxic")).alias("good")).cache()
    bad, good = seen.where("not stem").agg(F.sum("bad"), F.sum("good")).first()
    weight = F.log((F.col("bad") + 0.1) / (bad or 1)) - F.log((F.col("good") + 0.5) / (good or 1))
    found = seen.withColumn("weight", weight).where((F.col("bad") >= LEAST_SEEN) & (F.col("weight") >= LEAST_WEIGHT))
    # The sample bounds the lexicon.
    found = found.toPandas()
    seen.unpersist()
    out = []
    for stem in (True, False):
        part = found[found.stem == stem]
        keys = part.key.to_numpy(np.int64).view(np.uint64)
        order = np.argsort(keys)
        out.append((keys[order], part.weight.to_numpy(float)[order]))
    return out[0], out[1]


def fit(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE) -> SimpleNamespace:
    """Learn the lexicon and the weights from at most ``sample`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1); rows with a null in
    either are ignored, and of repeated ids the highest label counts.  The
    lexicon comes from one half of the sample and the weights from the other.
    Without toxic or without harmless examples all scores are 0.
    """
    chosen = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").cast("int").alias("toxic"))
    chosen = chosen.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.select("doc_id", "text").where("text is not null").join(F.broadcast(chosen), "doc_id")
    half = F.pmod(F.xxhash64("doc_id", F.lit("half")), F.lit(2))
    stems, words = _lexicon(texts.where(half == 0))

    model = SimpleNamespace(stems=stems, words=words, grammar=grammar_words(), machine=compose(), weights=None)

    @tidy
    def inputs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = _scan(batch.column("text"), model)
            yield pa.RecordBatch.from_arrays([batch.column("toxic"), pa.array(found.tolist(), pa.list_(pa.float64()))], names=["toxic", "found"])

    rows = texts.where(half == 1).mapInArrow(inputs, "toxic int, found array<double>").toPandas()
    toxic = rows.toxic.to_numpy(float)
    if len(rows) and 0 < toxic.sum() < len(toxic):
        model.weights = _logistic(_inputs(np.vstack(rows.found.to_list())), toxic)
    return model


def _logistic(x: np.ndarray, y: np.ndarray, penalty: float = 0.1, steps: int = 50) -> np.ndarray:
    """Weights of a logistic regression by damped Newton steps."""
    w, ridge = np.zeros(x.shape[1]), penalty * np.eye(x.shape[1])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ w)
        w += step * min(1.0, 5 / max(np.abs(step).max(), 1e-12))
        if np.abs(step).max() < 1e-6:
            break
    return w


def score(docs: DataFrame, model: SimpleNamespace) -> DataFrame:
    """``docs`` as struct ``row`` with ``toxicity``, the probability (0 to 1) that its text is toxic.

    A null or empty text matches nothing and gets the score of such texts.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @tidy
    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = shared.value
        for batch in slices(batches):
            if model.weights is None:
                toxicity = np.zeros(batch.num_rows)
            else:
                toxicity = 1 / (1 + np.exp(-np.clip(_inputs(_scan(batch.column("text"), model)) @ model.weights, -30, 30)))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(toxicity)], names=["text", "row", "toxicity"])

    others = [name for name in docs.columns if name != "text"]
    rows = docs.select("text", F.struct(*others).alias("row"))
    return rows.mapInArrow(weigh, rows.withColumn("toxicity", F.lit(0.0)).schema)


def drop_toxic(docs: DataFrame, model: SimpleNamespace, threshold: float = 0.5) -> DataFrame:
    """``docs`` without the rows whose score reaches the threshold."""
    kept = score(docs, model).where(F.col("toxicity") < threshold)
    return kept.select(*[F.col("text") if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
