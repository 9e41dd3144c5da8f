"""Passages that texts repeat, byte for byte, found without comparing texts pairwise.

Every string of the least length is assigned to an anchor inside it: the
short gram with the least hash value.  Equal strings have equal anchors, so a
text falls into cells of neighbouring strings with one anchor, and only cells
with equal anchors can share a string.

Cells whose anchors occur once are left out by a filter of fixed size.  The
others meet by anchor.  Where all cells of an anchor are equal, the first is
kept.  Otherwise the different cells are put one after another, and intervals of the Burrows-Wheeler transform of that text are extended
backwards, breadth first, which yields the common prefixes of neighbouring
suffixes in order of increasing length; it stops at the least length.
Suffixes not parted by then begin with the same string, of which all but the
first place are repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.llm.words import mix, powers, slices, text_bytes, tidy

LEAST = 100
GRAM = 32
# Bytes of text whose cells are found at a time, and of cells that are indexed at a time.
PART = 2 << 20
# Each filter has 2**27 bits, 16 MB; a fuller one lets more cells through and changes no result.
FILTER_BITS = 27
# Cells of one anchor whose texts are brought together.  Beyond it, they are cut into single strings, each with its own key.
CROWD = 20_000
END = b"\xff"


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray, int]]:
    """Texts of about ``PART`` bytes; a longer one in overlapping parts, each with its first byte's place."""
    for batch in slices(batches, most=PART):
        data, offsets = text_bytes(batch.column("text"))
        for begin in range(0, max(1, len(data) - LEAST + 1), PART) if batch.num_rows == 1 else (0,):
            part = data[begin : begin + PART + LEAST - 1] if batch.num_rows == 1 else data
            yield batch, part, np.array([0, len(part)]) if batch.num_rows == 1 else offsets, begin


def find_cells(data: np.ndarray, offsets: np.ndarray, least: int, gram: int) -> SimpleNamespace:
    """Cells of all strings of ``least`` bytes: text, first start, number of starts and anchor key; ``sums`` hash any range."""
    n = len(data)
    empty = np.empty(0, np.int64)
    if n < least:
        return SimpleNamespace(text=empty, start=empty, count=empty, key=empty.astype(np.uint64), range_key=None)
    up, down = powers(n + 1)
    sums = np.zeros(n + 1, np.uint64)
    np.cumsum(mix(np.arange(1, 257, dtype=np.uint64))[data] * up[:n], out=sums[1:])
    keys = mix((sums[gram:] - sums[:-gram]) * down[: n - gram + 1])
    # The least hash of each window: 40 bits of it, then the place, so that the leftmost wins.
    ranked = (keys & ~np.uint64((1 << 24) - 1)) | np.arange(len(keys), dtype=np.uint64)
    span, width = least - gram + 1, 1
    while 2 * width <= span:
        ranked = np.minimum(ranked[:-width], ranked[width:])
        width *= 2
    if width < span:
        ranked = np.minimum(ranked[: len(ranked) - (span - width)], ranked[span - width :])
    anchor = (ranked & np.uint64((1 << 24) - 1)).astype(np.int64)
    text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[: len(anchor)]
    inside = np.arange(len(anchor)) + least <= offsets[text + 1]
    new = inside.copy()
    new[1:] &= (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1]) | ~inside[:-1]
    start = np.flatnonzero(new)
    count = np.diff(np.append(np.cumsum(inside)[start] - 1, inside.sum()))

    def range_key(a: np.ndarray, z: np.ndarray) -> np.ndarray:
        return mix((sums[z] - sums[a]) * down[a] + (z - a).astype(np.uint64))

    return SimpleNamespace(text=text[start], start=start, count=count, key=keys[anchor[start]], range_key=range_key)


def _filters(texts: DataFrame, least: int, gram: int) -> np.ndarray:
    """Bit sets of the anchors that occur repeatedly, that have different cells, and that crowd."""
    @tidy
    def anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, data, offsets, _ in _parts(batches):
            found = find_cells(data, offsets, least, gram)
            if not len(found.key):
                continue
            content = found.range_key(found.start, found.start + found.count + least - 1).view(np.int64)
            order = np.lexsort((content, found.key))
            key, content = found.key[order], content[order]
            new = np.flatnonzero(np.append(True, (key[1:] != key[:-1]) | (content[1:] != content[:-1])))
            yield pa.RecordBatch.from_arrays([pa.array(key[new].view(np.int64)), pa.array(content[new]),
                                              pa.array(np.diff(np.append(new, len(key))))], names=["key", "content", "times"])

    rows = texts.select("text").mapInArrow(anchors, "key long, content long, times long").groupBy("key").agg(
        F.sum("times").alias("times"), (F.min("content") != F.max("content")).alias("differ"))
    slot = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    bit = F.expr("shiftleft(1L, cast(slot & 63 as int))")
    names = {"repeated": F.lit(True), "differ": F.col("differ"), "crowded": F.col("differ") & (F.col("times") > CROWD)}
    words = rows.where("times > 1").withColumn("slot", slot).groupBy(F.shiftright("slot", 6).alias("word")).agg(
        *[F.bit_or(F.when(held, bit).otherwise(0)).alias(name) for name, held in names.items()]).toPandas()
    out = np.zeros((len(names), 1 << (FILTER_BITS - 6)), np.uint64)
    for i, name in enumerate(names):
        out[i, words["word"].to_numpy(np.int64)] = words[name].to_numpy(np.int64).view(np.uint64)
    return out


def _passes(bits: np.ndarray, key: np.ndarray) -> np.ndarray:
    slot = key >> np.uint64(64 - FILTER_BITS)
    return (bits[(slot >> np.uint64(6)).astype(np.int64)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


COLUMNS = ["key", "doc_id", "text_hash", "start", "count"]


def _cells(texts: DataFrame, least: int, gram: int) -> DataFrame:
    """Cells with a repeated anchor; ``bytes`` only where an anchor has different cells.

    Of equal cells met together, all but the first are ``settled`` as repeats.
    """
    filters = texts.sparkSession.sparkContext.broadcast(_filters(texts, least, gram))

    @tidy
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        repeated, differ, crowded = filters.value
        for batch, data, offsets, begin in _parts(batches):
            found = find_cells(data, offsets, least, gram)
            keep = _passes(repeated, found.key)
            text, start, count, key = found.text[keep], found.start[keep], found.count[keep], found.key[keep]
            if not len(key):
                continue
            alone = _passes(crowded, key)
            copies = np.where(alone, count, 1)
            step = np.arange(copies.sum()) - np.repeat(np.cumsum(copies) - copies, copies)
            text, start, count, key, alone = (np.repeat(x, copies) for x in (text, start, np.where(alone, 1, count), key, alone))
            start = start + step
            content = found.range_key(start, start + count + least - 1)
            spelled = _passes(differ, key) & ~alone
            key = np.where(spelled, key, content)
            ids, hashes = (batch.column(c).to_numpy(zero_copy_only=False).astype(np.int64)[text] for c in ("doc_id", "text_hash"))
            place = start - offsets[text] + begin
            settled, itself = _later(content, ids, hashes, place)
            spelled &= ~settled
            # Neighbouring settled cells of a text become one row.
            lead = np.ones(len(key), bool)
            lead[1:] = ~(settled[1:] & settled[:-1] & ~itself[1:] & ~itself[:-1] & (text[1:] == text[:-1]) & (start[1:] == (start + count)[:-1]))
            count = np.add.reduceat(count, np.flatnonzero(lead))
            start, key, ids, hashes, place, settled, itself, spelled = (
                x[lead] for x in (start, key, ids, hashes, place, settled, itself, spelled))
            raw = data.tobytes()
            spelling = np.full(len(key), None, object)
            spelling[spelled] = [raw[a:z] for a, z in zip(start[spelled].tolist(), (start + count + least - 1)[spelled].tolist(), strict=True)]
            # Settled cells need no meeting: their key spreads them.
            key = np.where(settled, mix((ids + place).astype(np.uint64)), key)
            yield pa.RecordBatch.from_arrays([
                pa.array(key.view(np.int64)), pa.array(ids), pa.array(hashes), pa.array(place), pa.array(count),
                pa.array(settled), pa.array(spelling, pa.binary())], names=[*COLUMNS, "settled", "bytes"]).filter(pa.array(~itself))

    return texts.mapInArrow(cells, ", ".join(f"{c} long" for c in COLUMNS) + ", settled boolean, bytes binary")


def _later(content: np.ndarray, ids: np.ndarray, hashes: np.ndarray, place: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which rows have an earlier one of equal content, and which of them are that one again, from an equal text row."""
    order = np.lexsort((place, hashes, ids, content))
    again = np.append(False, content[order][1:] == content[order][:-1])
    first = order[np.maximum.accumulate(np.where(again, 0, np.arange(len(order))))]
    same = again & (ids[order] == ids[first]) & (hashes[order] == hashes[first]) & (place[order] == place[first])
    later, itself = np.zeros(len(order), bool), np.zeros(len(order), bool)
    later[order], itself[order] = again, same
    return later, itself


def suffix_order(text: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes sorted by at least their first ``depth`` bytes, by doubling the compared length."""
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    key = np.zeros(len(text), np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i : i + len(text)]
    length = 8
    while True:
        order = np.argsort(key, kind="stable")
        if length >= depth:
            return order
        rank = np.zeros(len(text), np.uint64)
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        after = np.zeros(len(text), np.uint64)
        after[:-length] = rank[length:] + np.uint64(1)
        key, length = (rank << np.uint64(32)) | after, 2 * length


def equal_starts(text: np.ndarray, least: int) -> np.ndarray:
    """For each place of a text the number of its class; places of one class begin with the same ``least`` bytes."""
    n = len(text)
    order = suffix_order(text, least + 1)
    before = text[order - 1]
    # Where each suffix goes when its preceding byte is put before it, and the neighbours with the same such byte.
    by_byte = np.argsort(before, kind="stable")
    moved = np.empty(n, np.int64)
    moved[by_byte] = np.arange(n)
    same = before[by_byte][1:] == before[by_byte][:-1]
    following, preceding = np.full(n, n), np.full(n, -1)
    following[by_byte[:-1][same]] = by_byte[1:][same]
    preceding[by_byte[1:][same]] = by_byte[:-1][same]
    parted = np.zeros(n + 1, bool)
    low, high = np.array([0]), np.array([n])
    for _ in range(least):
        size = high - low
        at = np.arange(size.sum()) + np.repeat(low - (np.cumsum(size) - size), size)
        # Extended intervals are disjoint, so their sorted ends belong together.
        new_low = np.sort(moved[at[preceding[at] < np.repeat(low, size)]])
        new_high = np.sort(moved[at[following[at] >= np.repeat(high, size)]]) + 1
        fresh = ~parted[new_high]
        parted[new_high] = True
        low, high = new_low[fresh], new_high[fresh]
        if not len(low):
            break
    number = np.empty(n, np.int64)
    number[order] = np.cumsum(parted[:n])
    return number


def _resolve(rows: SimpleNamespace, least: int) -> Iterator[tuple[np.ndarray, ...]]:
    """Repeats among cells that share anchors, as (doc_id, text_hash, start, end)."""
    # Equal cells are indexed once; all but the first are repeats as a whole.
    order = np.lexsort((rows.start, rows.text_hash, rows.doc_id))
    held: dict[tuple[int, bytes], int] = {}
    first = np.array([held.setdefault((rows.key[i], rows.bytes[i]), i) for i in order.tolist()])
    again = order[first != order]
    origin = first[first != order]
    other = (rows.doc_id[again] != rows.doc_id[origin]) | (rows.text_hash[again] != rows.text_hash[origin]) | (rows.start[again] != rows.start[origin])
    again = again[other]
    yield rows.doc_id[again], rows.text_hash[again], rows.start[again], rows.start[again] + rows.count[again] + least - 1

    kept = np.array(list(held.values()))
    _, group, members = np.unique(rows.key[kept], return_inverse=True, return_counts=True)
    kept = kept[members[group] > 1]
    if not len(kept):
        return
    content = [rows.bytes[i] for i in kept.tolist()]
    text = np.frombuffer(END.join([b"", *content, b""]), np.uint8)
    count = rows.count[kept]
    begin = np.cumsum([1, *(len(c) + 1 for c in content[:-1])])
    cell = np.repeat(np.arange(len(kept)), count)
    step = np.arange(count.sum()) - np.repeat(np.cumsum(count) - count, count)
    number = equal_starts(text, least)[begin[cell] + step]
    doc, text_hash, start = rows.doc_id[kept][cell], rows.text_hash[kept][cell], rows.start[kept][cell] + step
    order = np.lexsort((start, text_hash, doc, number))
    repeat = order[1:][number[order[1:]] == number[order[:-1]]]
    repeat = np.sort(repeat)
    # Neighbouring strings of a cell come back as one range.
    new = np.ones(len(repeat), bool)
    new[1:] = (np.diff(repeat) != 1) | (cell[repeat[1:]] != cell[repeat[:-1]])
    edge = np.flatnonzero(new)
    if len(edge):
        yield doc[repeat[edge]], text_hash[repeat[edge]], start[repeat[edge]], start[repeat[np.append(edge[1:], len(repeat)) - 1]] + least


def short_hash(text: str) -> Column:
    """Tells the texts of one doc_id apart."""
    return F.xxhash64(text).bitwiseAND(0x7FFFFFFF)


def repeated_ranges(docs: DataFrame, least: int = LEAST, gram: int = GRAM) -> DataFrame:
    """Byte ranges covered by strings of ``least`` bytes that start earlier too.

    Earlier is a smaller doc_id, or the same text at a smaller place; rows
    that repeat a doc_id with another text follow each other in the order of
    their texts' hashes.  Returns doc_id, text_hash and ``ranges`` (start and
    end, unordered and overlapping) for texts that have any.
    """
    texts = docs.where("doc_id is not null and text is not null").select(
        F.col("doc_id").cast("long").alias("doc_id"), short_hash("text").alias("text_hash"), "text")

    @tidy
    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _groups(batches):
            rows = SimpleNamespace(**{c: table.column(c).to_numpy() for c in COLUMNS})
            settled, spelled = table.column("settled").to_numpy(), table.column("bytes").is_valid().to_numpy()
            plain = np.flatnonzero(~settled & ~spelled)
            later, itself = _later(*(getattr(rows, c)[plain] for c in ("key", "doc_id", "text_hash", "start")))
            whole = np.concatenate([np.flatnonzero(settled), plain[later & ~itself]])
            found = [(rows.doc_id[whole], rows.text_hash[whole], rows.start[whole], rows.start[whole] + rows.count[whole] + least - 1)]
            if spelled.any():
                found += _resolve(SimpleNamespace(bytes=table.column("bytes").filter(pa.array(spelled)).to_pylist(), **{
                    c: getattr(rows, c)[spelled] for c in COLUMNS}), least)
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*found, strict=True)],
                                             names=["doc_id", "text_hash", "start", "end"])

    cells = _cells(texts, least, gram).repartition("key").sortWithinPartitions("key")
    found = cells.mapInArrow(resolve, "doc_id long, text_hash long, start long, end long")
    return found.groupBy("doc_id", "text_hash").agg(F.collect_list(F.struct("start", "end")).alias("ranges"))


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Rows sorted by key, in portions of about ``PART`` bytes that never part a key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        for at in range(0, batch.num_rows, 4096):
            held.append(batch.slice(at, 4096))
            if sum(b.nbytes for b in held) < PART:
                continue
            table = pa.Table.from_batches(held)
            key = table.column("key").to_numpy()
            cut = int(np.searchsorted(key, key[-1], "left"))
            if cut:
                yield table.slice(0, cut)
                held = table.slice(cut).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def remove_repeats(docs: DataFrame, least: int = LEAST) -> DataFrame:
    """Each text's bytes without those covered by strings that start earlier too.

    Needs ``doc_id`` (integer) and ``text``; other columns are ignored.
    Strings have ``least`` bytes of UTF-8, never cross texts and are judged on
    the input.  Returns, one row per row of ``docs``: doc_id, n_bytes,
    ``removed`` (the maximal removed ranges) and ``kept`` (the remaining
    bytes).  A null or empty text has no bytes.  Of equal rows none repeats
    the other, and a row without doc_id neither loses bytes nor costs others any.
    """
    ranges = repeated_ranges(docs, least).select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), "ranges")
    rows = docs.select("doc_id", "text").join(
        ranges, (F.col("doc_id") == F.col("of")) & (short_hash("text") == F.col("hash")), "left").select("doc_id", "text", "ranges")

    @tidy
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            size, removed, kept = [], [], []
            for text, ranges in zip(batch.column("text"), batch.column("ranges").to_pylist(), strict=True):
                raw = (text.as_py() or "").encode()
                merged: list[list[int]] = []
                for start, end in sorted((r["start"], r["end"]) for r in ranges or []):
                    if merged and start <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], end)
                    else:
                        merged.append([start, end])
                edges = [0, *(x for r in merged for x in r), len(raw)]
                size.append(len(raw))
                removed.append([{"start": a, "end": z} for a, z in merged])
                kept.append(b"".join(raw[a:z] for a, z in zip(edges[::2], edges[1::2], strict=True)))
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(size, pa.int64()),
                pa.array(removed, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary())],
                names=["doc_id", "n_bytes", "removed", "kept"])

    return rows.mapInArrow(cut, f"doc_id {dict(docs.dtypes)['doc_id']}, n_bytes long, "
                                "removed array<struct<start:long,end:long>>, kept binary")
