"""Removal of lines that an earlier document holds, in DataFrame functions only.

Lines are compared by a 128-bit hash of their trimmed, lower-cased form.  The
hashes are range-partitioned and sorted by document and position within, so
that one pass over a sorted partition sees the first occurrence of a line
before its repeats.  A line that very many documents hold is cut into slices
of documents: each slice finds its own first document, and only those meet in
a second pass.  What comes back is no text but, per document, the runs of
lines to keep: a run-length compressed bitmap.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

MIN_LENGTH = 10
WHITE_SPACE = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def _lines(text: Column | str) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def _ascii_lower(text: Column) -> Column:
    # lower() is much faster than translate(), and the same where all is ASCII.
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _line(line: Column, position: Column) -> Column:
    trimmed = F.btrim(line, F.lit(WHITE_SPACE))
    key = _ascii_lower(trimmed)
    return F.when(F.char_length(trimmed) >= MIN_LENGTH, F.struct(
        position.alias("pos"), F.xxhash64(key).alias("h1"), F.xxhash64(key, F.lit(1)).alias("h2")))


def keep_bitmaps(docs: DataFrame) -> DataFrame:
    """The lines to keep of every document that loses one.

    A line of at least ``MIN_LENGTH`` characters, white space at its ends not
    counted, is dropped from all documents but the one with the least doc_id
    that holds it; repeats within that document stay.  Needs ``doc_id`` and
    ``text``; other columns are ignored.  Returns doc_id, ``text_hash`` (of
    the text the bitmap is for) and ``keep``: runs of kept lines as first and
    last line number from 0.  Documents without a row keep all lines.

    Rows that repeat a doc_id count as one document, each text with its own
    bitmap.  A row without doc_id neither loses lines nor holds any.
    """
    spark = docs.sparkSession
    slices = int(spark.conf.get("spark.sql.shuffle.partitions"))
    found = docs.where("doc_id is not null and text is not null").select(
        "doc_id", F.xxhash64("text").alias("text_hash"), _lines(F.col("text")).alias("lines"))
    found = found.select("doc_id", "text_hash", F.size("lines").alias("n"),
                         F.inline(F.filter(F.transform("lines", _line), lambda x: x.isNotNull())))
    found = found.withColumn("slice", F.pmod(F.xxhash64("doc_id"), F.lit(slices)).cast("int"))
    in_slice = Window.partitionBy("h1", "h2", "slice").orderBy("doc_id", "pos").rowsBetween(Window.unboundedPreceding, 0)
    found = found.repartitionByRange("h1", "h2", "slice").withColumn("first_in_slice", F.first("doc_id").over(in_slice))
    # Repeats within a slice are settled and stay apart from the slices' first documents.
    settled = F.when(F.col("doc_id") != F.col("first_in_slice"), F.xxhash64("doc_id", "pos"))
    overall = Window.partitionBy("h1", "h2", "settled").orderBy("doc_id", "pos").rowsBetween(Window.unboundedPreceding, 0)
    found = found.withColumn("settled", settled).withColumn("first", F.first("doc_id").over(overall))
    dropped = found.where("settled is not null or doc_id != first").groupBy("doc_id", "text_hash").agg(
        F.array_sort(F.collect_set("pos")).alias("gone"), F.max("n").alias("n"))
    # Kept runs lie between dropped lines that are not neighbours, with the text's ends as further borders.
    borders = dropped.select("doc_id", "text_hash", F.concat(F.array(F.lit(-1)), "gone", F.array("n")).alias("b"))
    runs = F.expr("""filter(transform(b, (x, i) -> named_struct('first', x + 1, 'last', coalesce(try_element_at(b, i + 2), x) - 1)),
                            r -> r.first <= r.last)""")
    return borders.select("doc_id", "text_hash", runs.alias("keep"))


def keep_lines(docs: DataFrame) -> DataFrame:
    """``docs`` as struct ``row``, with ``n_lines``, ``n_dropped`` and the remaining text as ``kept``.

    A null or empty text has one empty line; a text that loses all lines is empty.
    """
    bitmaps = keep_bitmaps(docs).select(F.col("doc_id").alias("of"), F.col("text_hash").alias("hash"), "keep")
    rows = docs.select(F.struct(*docs.columns).alias("row"))
    rows = rows.join(bitmaps, (F.col("row.doc_id") == F.col("of")) & (F.xxhash64("row.text") == F.col("hash")), "left")
    rows = rows.withColumn("lines", _lines(F.col("row.text")))
    left = F.when(F.col("keep").isNull(), F.col("lines")).otherwise(
        F.flatten(F.transform("keep", lambda r: F.slice("lines", r["first"] + 1, r["last"] - r["first"] + 1))))
    rows = rows.withColumn("left", left)
    return rows.select(
        "row", F.size("lines").cast("long").alias("n_lines"), (F.size("lines") - F.size("left")).cast("long").alias("n_dropped"),
        F.when(F.col("keep").isNull(), F.col("row.text")).otherwise(F.array_join("left", "\n")).alias("kept"))


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """``docs`` with ``text`` freed of lines that an earlier document holds.

    A text that loses lines and keeps only blank ones goes as a whole.  Short
    lines are never found repeated, so a text that keeps any of them stays.  A
    text that loses nothing stays too, also an empty one.
    """
    something = F.btrim("kept", F.lit(WHITE_SPACE)) != ""
    kept = keep_lines(docs).where((F.col("n_dropped") == 0) | something)
    return kept.select(*[F.col("kept").alias(c) if c == "text" else F.col("row").getField(c).alias(c) for c in docs.columns])
