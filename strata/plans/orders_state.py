"""Current state of every order: keyed merge of order rows and reports on it.

The orders feed sends a new row whenever an order changes, so the current
state of an order is its last row in stored order.  ``merge_orders`` keeps a
keyed table of current rows up to date from batches of new rows; the table
is hash-bucketed by order id, so a merge rewrites only the buckets its batch
touches.
"""

from __future__ import annotations

import json
import math
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.session import scratch_folder, written
from strata.sources import fs
from strata.plans.sales import month_of, warehouse

# Stored bytes that a bucket should hold: what a merge rewrites for a single changed key.
BUCKET_BYTES = 128 * 1024 * 1024


def with_position(df: DataFrame) -> DataFrame:
    """Add ``_pos`` = (file path, row index): the stored order of a Parquet table."""
    return df.withColumn("_pos", F.struct(F.col("_metadata.file_path").alias("f"),
                                          F.col("_metadata.row_index").alias("i")))


def last_row_per_key(df: DataFrame, key: str, position: str = "_pos") -> DataFrame:
    """The row with the greatest position per key (a partial aggregate, so hot keys fold map-side)."""
    cols = [c for c in df.columns if c != position]
    picked = df.groupBy(key).agg(F.max_by(F.struct(*[F.col(c) for c in cols]), F.col(position)).alias("_row"))
    return picked.select("_row.*")


def current_orders(orders_raw: DataFrame) -> DataFrame:
    """One row per order id: its last row in stored order."""
    return last_row_per_key(with_position(orders_raw), "order_id")


def _bucket(key: str, buckets: int) -> F.Column:
    return F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")


def _manifest(spark: SparkSession, target: str) -> dict:
    """The newest published state: bucket count, and each bucket's folder and bytes."""
    found = [f.name for f in fs.data_files(spark, f"{target}/manifests", ".json")]
    text = fs.read_text(spark, f"{target}/manifests/{max(found)}") if found else None
    return {"number": 0, "buckets": 1, "folders": {}} if text is None else json.loads(text)


def _publish(spark: SparkSession, target: str, manifest: dict) -> None:
    """Make a new state visible at once: its file appears under its final name when complete."""
    path = f"{target}/manifests/{manifest['number']:010d}.json"
    draft = f"{target}/manifests/_{uuid.uuid4().hex}"
    fs.mkdirs(spark, f"{target}/manifests")
    fs.write_text(spark, draft, json.dumps(manifest))
    if not fs.rename(spark, draft, path):
        raise RuntimeError(f"another merge has published {path}")


def merge_orders(spark: SparkSession, target: str, batch: DataFrame, key: str = "order_id",
                 position: str = "_pos", bucket_bytes: int = BUCKET_BYTES) -> None:
    """Upsert ``batch`` into the bucketed table at ``target``.

    Per key, the batch's last row (greatest ``position``) replaces the current
    row or is inserted.  The buckets that the batch touches are written to a
    new folder and become visible together when the manifest that names them
    is published; until then readers see the old ones, and a crash loses
    nothing.  Merging the same batch again changes nothing.

    Once buckets hold more than twice ``bucket_bytes`` on average, the merge
    deals all rows into more of them.
    """
    state = _manifest(spark, target)
    folders, buckets = state["folders"], state["buckets"]
    folder = f"{target}/merge-{uuid.uuid4().hex}"
    latest = written(last_row_per_key(batch, key, position), f"{folder}/batch")
    size = sum(f["bytes"] for f in folders.values()) + sum(f.size for f in fs.data_files(spark, f"{folder}/batch"))
    if size > 2 * bucket_bytes * buckets:
        buckets = math.ceil(size / bucket_bytes)
    latest = latest.withColumn("bucket", _bucket(key, buckets))
    if buckets == state["buckets"]:
        # One row per bucket at most.
        touched = {str(r.bucket) for r in latest.select("bucket").distinct().collect()}
    else:
        touched = set(folders)
    read = [folders[b]["path"] for b in folders if b in touched]
    merged = latest
    if read:
        current = spark.read.parquet(*read).withColumn("bucket", _bucket(key, buckets))
        merged = current.join(latest.select(key), key, "left_anti").unionByName(latest)
    merged.repartition("bucket").write.partitionBy("bucket").parquet(f"{folder}/buckets")
    new = {entry.name.removeprefix("bucket="): {"path": entry.path, "bytes": sum(f.size for f in fs.data_files(spark, entry.path))}
           for entry in fs.list_dir(spark, f"{folder}/buckets") if entry.is_dir and entry.name.startswith("bucket=")}
    kept = folders if buckets == state["buckets"] else {}
    _publish(spark, target, {"number": state["number"] + 1, "buckets": buckets, "folders": {**kept, **new}})


def read_merged(spark: SparkSession, target: str) -> DataFrame:
    """The table's current rows."""
    folders = _manifest(spark, target)["folders"]
    if not folders:
        raise FileNotFoundError(f"nothing has been merged into {target}")
    return spark.read.parquet(*[f["path"] for f in folders.values()])


def orders_merge_upsert(spark: SparkSession, source) -> DataFrame:
    """Merge the second half of the orders feed into a table built from the first half.

    The halves are cut by stored position (file, then row index); the cut
    is found from per-file row counts, so no global sort is needed.
    """
    wh = warehouse(spark, source)
    rows = with_position(wh.raw_table("orders_raw"))
    per_file = rows.groupBy(F.col("_pos.f").alias("f")).agg(F.count(F.lit(1)).alias("n"))
    files = per_file.orderBy("f").collect()  # one row per file: metadata, not data
    total = sum(r["n"] for r in files)
    half, seen, cut = total // 2, 0, None
    for r in files:
        if seen + r["n"] > half:
            cut = (r["f"], half - seen)
            break
        seen += r["n"]
    if cut is None:
        first, second = rows, rows.limit(0)
    else:
        before = (F.col("_pos.f") < cut[0]) | ((F.col("_pos.f") == cut[0]) & (F.col("_pos.i") < cut[1]))
        first, second = rows.where(before), rows.where(~before)
    target = scratch_folder(spark, "orders-merge")
    merge_orders(spark, target, first)
    merge_orders(spark, target, second)
    merge_orders(spark, target, second)
    return read_merged(spark, target).drop("_pos")


def order_status_funnel(spark: SparkSession, source) -> DataFrame:
    """Current orders per raw status label and how many reached approval, carrier and delivery."""
    wh = warehouse(spark, source)
    cur = current_orders(wh.raw_table("orders_raw"))
    return cur.groupBy("order_status").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count("order_approved_at").alias("approved"),
        F.count("order_delivered_carrier_date").alias("handed_to_carrier"),
        F.count("order_delivered_customer_date").alias("delivered"))


def cancellation_rate_monthly(spark: SparkSession, source) -> DataFrame:
    """Share of current orders canceled or unavailable per purchase month."""
    wh = warehouse(spark, source)
    cur = current_orders(wh.raw_table("orders_raw"))
    status = F.lower(F.regexp_replace(F.col("order_status"), r"(?U)^\s+|\s+$", ""))
    per_month = cur.select(month_of("order_purchase_timestamp").alias("month"), status.alias("s")).groupBy(
        "month").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("s") == "canceled", 1)).alias("canceled"),
        F.count(F.when(F.col("s") == "unavailable", 1)).alias("unavailable"))
    return per_month.withColumn("rate", (F.col("canceled") + F.col("unavailable")) / F.col("orders"))


def seller_cancellation_share(spark: SparkSession, source) -> DataFrame:
    """Per seller: orders with a line of theirs, how many are currently canceled or unavailable, and the share.

    The current state of an order is its last row in stored order; labels
    are compared after trimming and lower-casing.  Lines are reduced to
    distinct (order, seller) pairs before the join, so a seller holding a
    large share of all lines meets each order once.
    """
    wh = warehouse(spark, source)
    status = F.lower(F.regexp_replace(F.col("order_status"), r"(?U)^\s+|\s+$", ""))
    cur = current_orders(wh.raw_table("orders_raw")).select("order_id", status.alias("s"))
    pairs = wh.raw_table("order_items_raw").select("order_id", "seller_id").distinct()
    per_seller = pairs.join(cur, "order_id").groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("s") == "canceled", 1)).alias("canceled"),
        F.count(F.when(F.col("s") == "unavailable", 1)).alias("unavailable"))
    return per_seller.withColumn("share", (F.col("canceled") + F.col("unavailable")) / F.col("orders"))
