"""Near-duplicate documents by MinHash sketches, banding and exact comparison.

Sketch: the distinct word shingles of a text are placed into the bins of a
sketch in rounds, each with a fresh hash; the first round in which a bin is
hit decides it, and the least hash value within that round.  After as many
rounds as there are bins, every bin still empty takes the least value of a
hash of its own, so each coordinate is filled.  Texts agree in a coordinate
with a probability equal to the Jaccard similarity of their sets.

Banding: texts whose sketches agree in all rows of a band meet in a bucket.
Copies with equal sets are one class and enter once.  In each bucket all
classes are first compared with one anchor; classes found similar are joined
into components, and only classes of one bucket that are still in different
components are compared with each other, so a large group of near copies
costs one comparison per member rather than one per pair.

Comparison: the full shingle sets decide every link.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix, run_keys, slices, spaced_words, split_words, tidy
from strata.operators.graph import connected_components
from strata.session import scratch_folder, written

# With 24 bands of 5 rows, two sets at similarity 0.85 share no bucket once in a million, at 0.8 once in 14,000.
BANDS, ROWS = 24, 5
# Rounds in which each bucket compares its classes with one anchor only.
ANCHOR_ROUNDS = 2
# Members up to which a bucket's remaining pairs are listed; larger ones are compared in blocks.
FEW = 16
# Sets and shingle keys in a block, at most: 8 MB.
BLOCK_SETS, BLOCK_KEYS = 1024, 1 << 20


def sketch(elements: np.ndarray, size: int) -> np.ndarray:
    """Fast similarity sketch of a non-empty set of 64-bit keys."""
    # A value holds its round in the upper bits, so that earlier rounds win.
    out = np.full(size, np.iinfo(np.uint64).max, dtype=np.uint64)
    rounds, at_once = 0, max(1, 1024 // len(elements))
    while rounds < size:
        number = np.arange(rounds, min(size, rounds + at_once), dtype=np.uint64)[:, None]
        value = mix(elements[None, :] ^ mix(number + np.uint64(1)))
        np.minimum.at(out, (value % np.uint64(size)).astype(np.int64), (number << np.uint64(48)) | (value >> np.uint64(16)))
        rounds += at_once
        if out.max() >> np.uint64(48) < size:
            return out
    holes = np.flatnonzero(out == np.iinfo(np.uint64).max)
    own = mix((holes + size + 1).astype(np.uint64))
    for hole, seed in zip(holes, own, strict=True):
        out[hole] = np.uint64(size << 48) | (mix(elements ^ seed) >> np.uint64(16)).min()
    return out


def shingle_sets(column: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Distinct keys of each text's runs of ``width`` words; a shorter text is one run."""
    words = split_words(column, spaced_words())
    at, keys = words.runs(width)
    edges = np.searchsorted(at, words.first)
    for i, n in enumerate(words.counts()):
        if 0 < n < width:
            yield run_keys(words.key, words.first[i : i + 1], int(n))
        else:
            yield np.unique(keys[edges[i] : edges[i + 1]])


def _signatures(texts: DataFrame, width: int, bands: int, rows: int) -> DataFrame:
    @tidy
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            count, low, high, banded = [], [], [], []
            for keys in shingle_sets(batch.column("text"), width):
                count.append(len(keys))
                low.append(int(keys.sum(dtype=np.uint64).view(np.int64)) if len(keys) else None)
                high.append(int(mix(keys ^ np.uint64(7)).sum(dtype=np.uint64).view(np.int64)) if len(keys) else None)
                if len(keys):
                    rows_of = sketch(keys, bands * rows).reshape(bands, rows)
                    banded.append(run_keys(np.append(rows_of, np.arange(bands, dtype=np.uint64)[:, None], 1).ravel(),
                                           np.arange(bands) * (rows + 1), rows + 1).view(np.int64))
                else:
                    banded.append(None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(count, pa.int64()), pa.array(low, pa.int64()),
                 pa.array(high, pa.int64()), pa.array(banded, pa.list_(pa.int64()))],
                names=["doc_id", "n_shingles", "low", "high", "bands"])

    kind = dict(texts.dtypes)["doc_id"]
    return texts.select("doc_id", "text").mapInArrow(
        sign, f"doc_id {kind}, n_shingles long, low long, high long, bands array<long>")


def _linked(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those pairs (a, b) whose shingle sets reach the similarity."""
    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left, right = (batch.column(c) for c in ("left", "right"))
            same = []
            for x, y in zip(left, right, strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (x, y))
                both = len(np.intersect1d(x, y, assume_unique=True))
                same.append(100 * both >= percent * (len(x) + len(y) - both))
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], names=["a", "b"]).filter(pa.array(same, pa.bool_()))

    joined = pairs.join(sets.select(F.col("id").alias("a"), F.col("keys").alias("left")), "a").join(
        sets.select(F.col("id").alias("b"), F.col("keys").alias("right")), "b")
    return joined.select("a", "b", "left", "right").mapInArrow(compare, pairs.select("a", "b").schema)


def common(sets: list[np.ndarray], columns: int = 4096) -> np.ndarray:
    """How many keys each two of the sets share."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    _, key, times = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    # Keys of one set only can't be shared; the others are counted some columns at a time.
    number = np.cumsum(times > 1) - 1
    owner, key = owner[times[key] > 1], number[key[times[key] > 1]]
    order = np.argsort(key, kind="stable")
    owner, key = owner[order], key[order]
    shared = np.zeros((len(sets), len(sets)), np.float32)
    for begin in range(0, int(key[-1]) + 1 if len(key) else 0, columns):
        a, z = np.searchsorted(key, [begin, begin + columns])
        held = np.zeros((len(sets), columns), np.float32)
        held[owner[a:z], key[a:z] - begin] = 1
        shared += held @ held.T
    return shared


def _linked_in_crowds(placed: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Links between different components within large buckets, one for each two components that a block joins.

    A bucket's members are dealt into blocks of bounded size, and every two
    blocks are compared as a whole, so no row is made for a pair without link.
    """
    size = placed.groupBy("band").agg(F.greatest(F.ceil(F.count("*") / BLOCK_SETS), F.ceil(F.sum("n") / BLOCK_KEYS)).cast("int").alias("blocks"))
    dealt = placed.join(size, "band").withColumn("own", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    cell = F.xxhash64("band", F.least("own", "other"), F.greatest("own", "other"))
    rows = dealt.select("id", "label", cell.alias("cell")).join(sets, "id").select("cell", "id", "label", "keys")

    @tidy
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in cells(batches):
            label = table.column("label").combine_chunks().dictionary_encode().indices.to_numpy()
            keys = [np.frombuffer(v.as_buffer(), np.uint64) for v in table.column("keys")]
            shared, count = common(keys), np.array([len(k) for k in keys])
            a, b = np.nonzero(100 * shared >= percent * (count[:, None] + count[None, :] - shared))
            a, b = a[label[a] < label[b]], b[label[a] < label[b]]
            _, one = np.unique(label[a].astype(np.int64) * len(label) + label[b], return_index=True)
            ids = table.column("id").combine_chunks()
            yield pa.RecordBatch.from_arrays([ids.take(pa.array(a[one])), ids.take(pa.array(b[one]))], names=["a", "b"])

    return rows.repartition("cell").sortWithinPartitions("cell").mapInArrow(
        compare, rows.select(F.col("id").alias("a"), F.col("id").alias("b")).schema)


def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each ``cell`` from batches sorted by it."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cell = batch.column("cell").to_numpy()
        edges = [0, *(np.flatnonzero(cell[1:] != cell[:-1]) + 1), len(cell)]
        for a, z in zip(edges, edges[1:], strict=False):
            if held and held[-1].column("cell")[0] != batch.column("cell")[a]:
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(a, z - a))
    if held:
        yield pa.Table.from_batches(held)


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80, bands: int = BANDS, rows: int = ROWS) -> DataFrame:
    """Groups of documents linked by similar word shingle sets.

    Words are parted by ASCII white space and compared without regard to the
    case of A-Z.  Two documents are linked if their distinct ``width``-word
    shingles have a Jaccard similarity of at least ``percent`` hundredths; a
    text of fewer words is one shingle.  Needs ``doc_id`` and ``text``; other
    columns are ignored.  Returns one row per row of ``docs``: doc_id,
    n_shingles, ``component_id`` (the least doc_id reachable over links) and
    ``kept`` (whether it is that document).

    Null, empty and blank texts are linked with nothing.  Rows that repeat a
    doc_id are one document, linked by any of its texts.  A row without
    doc_id is linked with nothing, has no component and is kept.
    """
    folder = scratch_folder(docs.sparkSession, "near-duplicates")
    signed = written(_signatures(docs, width, bands, rows), f"{folder}/signatures")
    with_set = signed.where("doc_id is not null and n_shingles > 0")
    classes = with_set.groupBy("low", "high", "n_shingles").agg(F.min("doc_id").alias("id"), F.count("*").alias("copies"))
    heads = classes.select(F.col("id").alias("doc_id"), "low", "high")
    buckets = with_set.join(heads, ["doc_id", "low", "high"]).select(
        F.col("doc_id").alias("id"), F.col("n_shingles").alias("n"), F.explode("bands").alias("band")).distinct()
    shared = buckets.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    buckets = written(buckets.join(shared.select("band"), "band"), f"{folder}/buckets")

    members = written(buckets.select("id").distinct(), f"{folder}/members")

    @tidy
    def shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            keys = [k.tobytes() for k in shingle_sets(batch.column("text"), width)]
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(keys, pa.binary())], names=["id", "keys"])

    texts = docs.select(F.col("doc_id").alias("id"), "text").where("text is not null")
    sets = texts.join(members, "id", "left_semi").mapInArrow(shingles, f"id {dict(docs.dtypes)['doc_id']}, keys binary")
    sets = written(sets, f"{folder}/sets")

    labels, links = members.select("id", F.col("id").alias("label")), None

    def joined(found: DataFrame, name: str) -> None:
        nonlocal labels, links
        found = written(found, f"{folder}/links-{name}")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = connected_components(members, links.select(F.col("a").alias("src"), F.col("b").alias("dst")))

    def apart(left: DataFrame, right: DataFrame) -> DataFrame:
        """Pairs within a bucket that are in different components and near enough in size to be similar."""
        left = left.select("band", F.col("id").alias("a"), F.col("n").alias("m"), F.col("label").alias("l"))
        pairs = left.join(right, "band").where(
            (F.col("l") != F.col("label")) & (100 * F.least("n", "m") >= percent * F.greatest("n", "m")))
        return pairs.select(F.least("a", "id").alias("a"), F.greatest("a", "id").alias("b")).distinct()

    for number in range(ANCHOR_ROUNDS):
        placed = buckets.join(labels, "id")
        order = F.struct(F.xxhash64("id", F.lit(number)).alias("order"), "id", "n", "label")
        anchors = placed.groupBy("band").agg(F.min(order).alias("anchor"), F.min("label").alias("least"), F.max("label").alias("most"))
        joined(_linked(apart(anchors.where("least < most").select("band", "anchor.*"), placed), sets, percent), f"anchor-{number}")
    placed = buckets.join(labels, "id")
    mixed = placed.groupBy("band").agg(F.min("label").alias("least"), F.max("label").alias("most"), F.count("*").alias("size"))
    placed = written(placed.join(mixed.where("least < most").select("band", "size"), "band"), f"{folder}/mixed")
    few, many = placed.where(F.col("size") <= FEW).drop("size"), placed.where(F.col("size") > FEW).drop("size")
    joined(_linked(apart(few, few), sets, percent).union(_linked_in_crowds(many, sets, percent)), "rest")

    # Copies follow their class; a document that repeats joins the classes of all its texts.
    of_class = classes.where("copies > 1").select("low", "high", F.col("id").alias("head"))
    member_of = with_set.join(of_class, ["low", "high"], "left").select("doc_id", F.coalesce("head", "doc_id").alias("id"))
    member_of = member_of.join(labels, "id", "left").select("doc_id", F.coalesce("label", "id").alias("label"))
    component = member_of.groupBy("doc_id").agg(F.min("label").alias("component_id"))
    return signed.join(component, "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id")).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(True)))


def drop_near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with only the first document of each group of near copies."""
    dropped = near_duplicates(docs, width, percent).where("not kept").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
