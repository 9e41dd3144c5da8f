"""Check that two loads of the same landing files produced the same raw tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.sources.feeds import Feed
from strata.sources.store import TableStore


def same_bag(a: DataFrame, b: DataFrame) -> DataFrame:
    """One-row frame: true when both hold every distinct row equally often (nulls equal).

    Rows of one side count up and those of the other down, per distinct value:
    one shuffle, with repeats folded before it, and no join on all columns.
    """
    both = a.withColumn("_n", F.lit(1)).unionAll(b.select(*a.columns, F.lit(-1).alias("_n")))
    mismatches = both.groupBy(*a.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0)
    return mismatches.agg(F.count(F.lit(1)).alias("n")).select((F.col("n") == 0).alias("same"))


def compare_loads(batch: TableStore, stream: TableStore, feeds: tuple[Feed, ...]) -> DataFrame:
    """(feed, batch_rows, stream_rows, same) per feed of two stores' raw tables."""
    spark = batch.spark
    parts = []
    for feed in feeds:
        a = batch.read("bronze", feed.table)
        b = stream.read("bronze", feed.table)
        same_schema = [(f.name, f.dataType) for f in a.schema.fields] == [(f.name, f.dataType) for f in b.schema.fields]
        same = same_bag(a, b.select(*a.columns)) if same_schema else spark.range(1).select(F.lit(False).alias("same"))
        parts.append(spark.range(1).select(
            F.lit(feed.name).alias("feed"),
            a.select(F.count(F.lit(1))).scalar().alias("batch_rows"),
            b.select(F.count(F.lit(1))).scalar().alias("stream_rows"),
            same.select("same").scalar().alias("same")))
    return reduce(DataFrame.unionByName, parts)
