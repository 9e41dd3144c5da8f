"""Full (batch) load of the landing feeds into raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import run_concurrently
from strata.sources.csv import landing_files, read_mixed_csv, type_for, value_kinds
from strata.sources.feeds import FEEDS, Feed
from strata.sources.store import TableStore


def load_feed_batch(store: TableStore, landing_root: str, feed: Feed) -> None:
    """Replace ``<feed>_raw`` with every file of the feed's landing folder.

    Files are read with the feed's declared schema and each header is checked
    against it; trailing columns that newer files have gained are added, with
    the first type of int, bigint, double and string that keeps all their values.
    Columns the previous version had and the feed lacks are kept as nulls.  A
    rerun writes the same rows again, never more.
    """
    store.claim_load_mode("bronze", feed.table, "batch")
    paths = [f.path for f in landing_files(store.spark, f"{landing_root.rstrip('/')}/{feed.name}")]
    df = read_mixed_csv(store.spark, paths, feed.schema, multiline=feed.multiline)
    gained = value_kinds(df, df.columns[len(feed.columns) :])
    df = df.withColumns({name: F.col(name).cast(type_for(kinds)) for name, kinds in gained.items()})
    store.write(df, "bronze", feed.table, merge_schema=True)


def summary(store: TableStore, feeds: tuple[Feed, ...] | list[Feed]) -> DataFrame:
    """(feed, rows, columns) per loaded raw table, read back from the store."""
    parts = []
    for feed in feeds:
        table = store.table("bronze", feed.table)
        parts.append(table.agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(feed.name).alias("feed"), "rows", F.lit(len(table.columns)).alias("columns")))
    return reduce(DataFrame.unionByName, parts)


def load_batch(store: TableStore, landing_root: str, feeds: tuple[Feed, ...] = FEEDS) -> DataFrame:
    """Load every feed in full, several side by side; returns (feed, rows, columns) per raw table."""
    run_concurrently([lambda feed=feed: load_feed_batch(store, landing_root, feed) for feed in feeds])
    return summary(store, feeds)
