"""Incremental loads: new landing files appended to raw tables, each file once.

Every streamed feed is its own Structured Streaming query over its landing
folder, with its own checkpoint and stored schema (all below the store's
state folder).  A run processes the files present when it starts
(``availableNow``) and stops; all feed queries run concurrently and the run
ends when every one has ended, re-raising the first failure.

Exactly once: each micro-batch overwrites its own folder
``stream/batch_id=<n>``, so a batch replayed after a crash (written, but
its commit not yet saved) replaces its earlier output instead of adding to it.

Schemas: every file is read with the columns of its own header, so older and
newer files can arrive in any order and mix, and a replayed batch reads the
same rows after the table has been widened.  Trailing columns that a file
adds widen the stored schema; any other header (reordered, renamed, narrower
than the feed) fails the feed before its batch is written.  Values of added
columns are stored as text beside the kinds of value seen so far, which decide
the column's type when it is read: it is the same however files arrive.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import DataType, StructType

from strata.plans.bronze import load_feed_batch, summary
from strata.sources import fs
from strata.sources.csv import landing_files, read_csv, read_mixed_csv, type_for, value_kinds
from strata.sources.feeds import FEEDS, STREAMED_FEEDS, Feed
from strata.sources.store import VALUE_KINDS, TableStore

BatchHook = Callable[[str, int], None]


def _state(store: TableStore, feed: Feed) -> str:
    return store.state_dir("bronze", feed.table)


def _widened(feed: Feed, known: StructType | None, gained: dict[str, set[str]]) -> StructType:
    """The feed's schema with its added columns, typed by the kinds of value in these and all earlier files."""
    seen = {f.name: set(f.metadata[VALUE_KINDS]) for f in known.fields if VALUE_KINDS in f.metadata} if known else {}
    schema = feed.schema
    for name in {**seen, **gained}:
        kinds = sorted(seen.get(name, set()) | gained.get(name, set()))
        schema = schema.add(name, DataType.fromDDL(type_for(set(kinds))), True, {VALUE_KINDS: kinds})
    return schema


def _batch_writer(store: TableStore, feed: Feed, on_batch: BatchHook | None):
    table_dir = store.stream_dir("bronze", feed.table)
    progress = f"{_state(store, feed)}/files"

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = store.spark
        # The batch lists files; their rows are read here, each file with its own columns.
        paths = [r.path for r in batch.select("path").collect()]
        if not paths:
            return
        known = store.stream_schema("bronze", feed.table)
        rows = read_mixed_csv(spark, paths, feed.schema, known.names if known else None, feed.multiline)
        # Stored before the rows, so that readers never meet a value that the schema can't hold.
        schema = _widened(feed, known, value_kinds(rows, rows.columns[len(feed.columns) :]))
        if schema != known:
            fs.write_text(spark, f"{_state(store, feed)}/schema.json", json.dumps(schema.jsonValue()))
        rows.write.mode("overwrite").parquet(f"{table_dir}/batch_id={batch_id}")
        names = spark.createDataFrame([(p.rsplit("/", 1)[-1],) for p in paths], "file string")
        names.coalesce(1).write.mode("overwrite").json(f"{progress}/batch_id={batch_id}")
        if on_batch is not None:
            on_batch(feed.name, batch_id)

    return write


def start_feed(store: TableStore, feed: Feed, landing_root: str, on_batch: BatchHook | None = None,
               max_files_per_batch: int | None = None) -> StreamingQuery | None:
    """Start the incremental load of one feed; None if its folder has no files yet."""
    spark = store.spark
    landing_dir = f"{landing_root.rstrip('/')}/{feed.name}"
    store.claim_load_mode("bronze", feed.table, "stream")
    if not landing_files(spark, landing_dir):
        return None
    # Only the path is selected, so the stream itself reads no file's content.
    reader = spark.readStream.format("binaryFile").schema("path string, modificationTime timestamp, length long, content binary")
    if max_files_per_batch:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_batch))
    stream = reader.load(landing_dir).select("path")
    writer = stream.writeStream.foreachBatch(_batch_writer(store, feed, on_batch))
    writer = writer.option("checkpointLocation", f"{_state(store, feed)}/checkpoint")
    return writer.trigger(availableNow=True).queryName(f"load_{feed.name}_{store.namespace or 'main'}").start()


def await_all(queries: list[StreamingQuery]) -> None:
    """Wait for every query to end, then re-raise the first failure."""
    failures = []
    for q in queries:
        try:
            q.awaitTermination()
        except Exception as exc:
            failures.append(exc)
        if q.exception() is not None and not failures:
            failures.append(RuntimeError(str(q.exception())))
    if failures:
        raise failures[0]


BATCH_FEEDS = tuple(f for f in FEEDS if not f.streamed)


def load_incremental(store: TableStore, landing_root: str, feeds: tuple[Feed, ...] = STREAMED_FEEDS,
                     on_batch: BatchHook | None = None, max_files_per_batch: int | None = None,
                     batch_feeds: tuple[Feed, ...] = BATCH_FEEDS) -> DataFrame:
    """Append new landing files of the streamed feeds to their raw tables, then stop.

    ``batch_feeds`` (by default the feeds that are not streamed, i.e. the
    category translation) are loaded in full in the same run.  Returns
    (feed, rows, columns) for every feed loaded.
    """
    queries, failures = [], []
    for feed in feeds:
        try:
            q = start_feed(store, feed, landing_root, on_batch, max_files_per_batch)
        except Exception as exc:
            failures.append(exc)
            continue
        if q is not None:
            queries.append(q)
    try:
        for feed in batch_feeds:
            load_feed_batch(store, landing_root, feed)
    except Exception as exc:
        failures.append(exc)
    try:
        await_all(queries)
    except Exception as exc:
        failures.append(exc)
    if failures:
        raise failures[0]
    return summary(store, [*feeds, *batch_feeds])


def files_done(store: TableStore, feed: Feed) -> DataFrame:
    """Distinct landing files recorded as written by the feed's batches."""
    progress = f"{_state(store, feed)}/files"
    if not fs.exists(store.spark, progress):
        return store.spark.createDataFrame([], "file string")
    return store.spark.read.schema("file string, batch_id long").json(progress).select("file").distinct()


def batch_summary(store: TableStore, feed: Feed) -> DataFrame:
    """(batch_id, files, rows) of every micro-batch the feed's incremental load wrote."""
    spark = store.spark
    folder = store.stream_dir("bronze", feed.table)
    progress = f"{_state(store, feed)}/files"
    if not fs.exists(spark, progress):
        return spark.createDataFrame([], "batch_id long, files long, rows long")
    files = spark.read.schema("file string, batch_id long").json(progress).groupBy("batch_id").agg(
        F.countDistinct("file").alias("files"))
    rows = spark.read.parquet(folder).groupBy("batch_id").agg(F.count(F.lit(1)).alias("rows"))
    return files.join(rows, "batch_id", "left").select(
        "batch_id", "files", F.coalesce("rows", F.lit(0)).alias("rows"))


def read_landing(spark: SparkSession, landing_root: str, feed: Feed) -> DataFrame:
    """Read a feed's landing folder in full with its declared schema (header checked)."""
    return read_csv(spark, f"{landing_root.rstrip('/')}/{feed.name}", feed.schema, multiline=feed.multiline)


def stored_schemas(store: TableStore, feeds: tuple[Feed, ...] = STREAMED_FEEDS) -> DataFrame:
    """(feed, position, column_name, data_type) of every stored feed schema."""
    rows = []
    for feed in feeds:
        schema = store.stream_schema("bronze", feed.table)
        for i, field in enumerate(schema.fields if schema else [], start=1):
            rows.append((feed.name, i, field.name, field.dataType.simpleString()))
    return store.spark.createDataFrame(rows, "feed string, position int, column_name string, data_type string")
