"""Table maintenance: cluster a stored table by key, compact its files."""

from __future__ import annotations

import math
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators import layout
from strata.plans.sales import warehouse
from strata.session import scratch_folder
from strata.sources import fs
from strata.sources.store import TableStore


def cluster_table(store: TableStore, layer: str, name: str, keys: list[str] | str,
                  target_file_bytes: int = layout.TARGET_FILE_BYTES) -> str:
    """Record ``keys`` as the table's cluster key and rewrite it in key order.

    Rows do not change; files come out sorted with disjoint key ranges.
    """
    keys = [keys] if isinstance(keys, str) else list(keys)
    current = store.read(layer, name)
    total = sum(f.size for f in fs.data_files(store.spark, store.current(layer, name)))
    num_files = max(1, math.ceil(total / target_file_bytes))
    return store.write(current, layer, name, cluster_by=keys, target_file_bytes=target_file_bytes, num_files=num_files, stored_bytes=total)


def compact_table(store: TableStore, layer: str, name: str,
                  target_file_bytes: int = layout.TARGET_FILE_BYTES, slack: int = 1) -> str | None:
    """Rewrite many small files into ``ceil(bytes / target)`` files.

    A clustered table is rewritten by its cluster key so the key ranges stay
    disjoint; an unclustered one is merged without a shuffle.  The new files
    form a new version that replaces the old one at once.  Returns the new
    version, or None when the table already has no more files than needed, or no
    more than ``slack`` times as many.
    """
    path = store.current(layer, name)
    files = fs.data_files(store.spark, path)
    total = sum(f.size for f in files)
    wanted = max(1, math.ceil(total / target_file_bytes))
    if len(files) <= slack * wanted:
        return None
    df = store.read(layer, name)
    keys = store.cluster_key(layer, name)
    if keys:
        # The keys recorded with the table, and how it is laid out by them, stay.
        return store.write(df, layer, name, target_file_bytes=target_file_bytes, num_files=wanted, stored_bytes=total)
    return store.write(df.coalesce(wanted), layer, name)


def layout_report(store: TableStore, layer: str, name: str, key: str) -> DataFrame:
    """Per data file of the current version: key range and row count."""
    df = store.read(layer, name)
    return df.groupBy(F.col("_metadata.file_name").alias("file")).agg(
        F.min(key).alias("lo"), F.max(key).alias("hi"), F.count(F.lit(1)).alias("rows")
    )


def ranges_disjoint(report: DataFrame) -> bool:
    """True when no two files' [lo, hi] key ranges overlap (one row per file)."""
    w = Window.orderBy("lo", "hi")
    prev_hi = F.lag("hi").over(w)
    overlaps = report.select(F.when(prev_hi.isNotNull() & (F.col("lo") <= prev_hi), 1).alias("o"))
    return overlaps.where("o = 1").limit(1).count() == 0


def cluster_orders_by_time(spark: SparkSession, source, num_files: int = 64) -> DataFrame:
    """Store the order fact clustered by order id and purchase time; per data file, its rows and the range of both keys."""
    store = TableStore(spark, scratch_folder(spark, "two-keys"), namespace=f"t{uuid.uuid4().hex[:10]}_")
    store.write(warehouse(spark, source).fact_orders, "gold", "fact_orders",
                cluster_by=["order_id", "order_purchase_timestamp"], num_files=num_files, two_keys=True)
    per_file = store.read("gold", "fact_orders").groupBy(F.col("_metadata.file_name").alias("name")).agg(
        F.count("*").alias("rows"), F.min("order_id").alias("min_order_id"), F.max("order_id").alias("max_order_id"),
        F.min("order_purchase_timestamp").alias("min_purchase"), F.max("order_purchase_timestamp").alias("max_purchase"))
    # One row per file.
    return per_file.select(F.row_number().over(Window.orderBy("name")).alias("file"), "*").drop("name")
