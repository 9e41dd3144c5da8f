"""Publish the star schema only if every table keeps its grain.

New versions of all ten tables are written to a draft and checked there.  A
draft that holds a missing or repeated key is thrown away, so that readers
keep the versions they had.
"""

from __future__ import annotations

from collections.abc import Collection
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans import silver
from strata.plans.layers import new_store
from strata.plans.refresh import dealt_tables, sorted_tables, write_star_schema
from strata.session import run_concurrently
from strata.sources.store import TableStore
from strata.sources.tables import RawTables

# Columns that identify a row of each published table; zip samples have no key.
GRAIN = {
    "dim_customers": ["customer_unique_id"],
    "dim_products": ["product_id"],
    "dim_sellers": ["seller_id"],
    "dim_payment_type": ["payment_type_id"],
    "dim_order_status": ["order_status_id"],
    "dim_location": [],
    "fact_orders": ["order_id"],
    "fact_order_items": ["order_id", "order_item_id"],
    "fact_payments": ["order_id", "payment_sequential"],
    "fact_reviews": ["review_id"],
}


def grain_report(df: DataFrame, key: list[str]) -> DataFrame:
    """One row: rows, repeated_keys (values of the key that occur more than once) and rows_without_key."""
    if not key:
        return df.agg(F.count("*").alias("rows"), F.lit(0).cast("bigint").alias("repeated_keys"), F.lit(0).cast("bigint").alias("rows_without_key"))
    missing = reduce(lambda a, b: a | b, [F.col(k).isNull() for k in key])
    return df.groupBy(*key).agg(F.count("*").alias("n")).agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("rows"), F.count_if(F.col("n") > 1).alias("repeated_keys"),
        F.coalesce(F.sum(F.when(missing, F.col("n"))), F.lit(0)).alias("rows_without_key"))


def publish_checked(store: TableStore, clean: dict[str, DataFrame], laid_out: Collection[str] = ()) -> list[tuple]:
    """Build the star schema from cleaned tables and publish it if its grain holds.

    ``laid_out`` names cleaned tables of which each partition holds a sorted range of the key.

    Returns (name, rows, repeated_keys, published, current_rows) per table;
    ``current_rows`` is null for a table that has never been published.
    """
    draft = store.draft()
    write_star_schema(draft, clean, laid_out)
    found = run_concurrently([lambda name=name: grain_report(draft.read("gold", name), GRAIN[name]).first() for name in GRAIN])
    sound = all(r.repeated_keys == r.rows_without_key == 0 for r in found)
    if sound:
        draft.publish()
    else:
        draft.discard()
    now = store.snapshot()
    return [(name, r.rows, r.repeated_keys, sound, now.row_count("gold", name) if now.exists("gold", name) else None)
            for name, r in zip(GRAIN, found, strict=True)]


def gold_checked_publish(spark: SparkSession, source: str) -> DataFrame:
    """Offer the star schema without exact repeats of raw rows, then the one from the raw rows as they are.

    Returns the outcome per candidate (1 or 2) and table.
    """
    store = new_store(spark, "checked")
    # Exact repeats share the key, so they are found where the rows were dealt.
    raw, laid_out = dealt_tables(RawTables(spark, source).all())
    candidates = [{name: df.distinct() for name, df in raw.items()}, raw]
    rows = [(number, *row) for number, tables in enumerate(candidates, 1)
            for row in publish_checked(store, sorted_tables(silver.cleaned_tables(spark, tables), laid_out), laid_out)]
    return spark.createDataFrame(
        rows, "candidate int, name string, rows bigint, repeated_keys bigint, published boolean, current_rows bigint")
