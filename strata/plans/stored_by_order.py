"""Facts stored by order, so that joining them on ``order_id`` moves no rows.

Each fact is a table bucketed by the hash of ``order_id``.  All rows of an
order lie in buckets of the same number, and Spark joins and aggregates such
tables by ``order_id`` bucket by bucket, without a shuffle.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import FACTS
from strata.plans.layers import new_store
from strata.plans.sales import warehouse
from strata.session import run_concurrently
from strata.sources.store import TableStore

# Choose as many as the largest fact needs for buckets that fit a task.
BUCKETS = 64


def store_by_order(store: TableStore, tables: dict[str, DataFrame], buckets: int = BUCKETS) -> dict[str, DataFrame]:
    """Write tables with an ``order_id`` into buckets beside the store's own, and return them as stored.

    A table that exists already is an error: changing one table's buckets would part it from the others.
    """
    database = f"{store.namespace}by_order"
    store.spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")

    def write(name: str) -> DataFrame:
        # The shuffle deals rows as buckets do, so each task writes whole buckets.
        tables[name].repartition(buckets, "order_id").write.bucketBy(buckets, "order_id").sortBy("order_id").option(
            "path", f"{store.root}/by_order/{name}").saveAsTable(f"{database}.{name}")
        return store.spark.table(f"{database}.{name}")

    return dict(zip(tables, run_concurrently([lambda name=name: write(name) for name in tables]), strict=True))


def stored_bucket() -> F.Column:
    """The bucket that a row was read from, which Spark writes into the file's name."""
    return F.regexp_extract("_metadata.file_name", r"_(\d+)\.c\d+", 1).cast("int")


def facts_stored_by_order(spark: SparkSession, source) -> DataFrame:
    """Store the four facts by order; per order, its bucket and its rows in each fact."""
    wh = warehouse(spark, source)
    stored = store_by_order(new_store(spark, "by-order"), {name: getattr(wh, name) for name in FACTS})
    counts = ("order_rows", "item_rows", "payment_rows", "review_rows")
    per_order = [stored[name].groupBy("order_id").agg(F.min(stored_bucket()).alias(f"{count}_bucket"), F.count("*").alias(count))
                 for name, count in zip(FACTS, counts, strict=True)]
    joined = reduce(lambda a, b: a.join(b, "order_id", "full"), per_order)
    return joined.select("order_id", F.coalesce(*[f"{count}_bucket" for count in counts]).alias("group_no"),
                         *[F.coalesce(count, F.lit(0)).alias(count) for count in counts])
