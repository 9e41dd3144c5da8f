"""Data retention: remove persons who stopped buying from every layer.

The five raw tables that hold their data are rewritten, and the cleaned and
published tables rebuilt from what remains.  All layers switch together: a run
that stops before that changes nothing, and can be started again.  Last, the
table versions that still hold removed rows go.
"""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.refresh import gold_refresh, silver_refresh, write_star_schema
from strata.session import run_concurrently, scratch_folder, written
from strata.sources.feeds import RAW_TABLES
from strata.sources.store import TableStore
from strata.sources.tables import read_table

CUTOFF = datetime(2017, 7, 1)
PERSONAL_TABLES = ("customers_raw", "orders_raw", "order_items_raw", "order_payments_raw", "order_reviews_raw")


def without_inactive_persons(raw: dict[str, DataFrame], cutoff: datetime) -> dict[str, DataFrame]:
    """The personal tables without persons who have orders, all purchased before ``cutoff``.

    Lines, payments and reviews go with the last row of their order.  Rows
    without an order id, or whose order or customer is unknown, stay.
    """
    customers, orders = raw["customers_raw"], raw["orders_raw"]
    ids = customers.select("customer_id", "customer_unique_id")
    last = orders.groupBy("customer_id").agg(F.max("order_purchase_timestamp").alias("last"))
    persons = ids.join(last, "customer_id").groupBy("customer_unique_id").agg(F.max("last").alias("last"))
    inactive = persons.where(F.col("last") < F.lit(cutoff).cast("timestamp_ntz")).select("customer_unique_id")
    gone = written(ids.join(inactive, "customer_unique_id", "left_semi"), f"{scratch_folder(customers.sparkSession, 'inactive')}/ids")
    of_gone = gone.select("customer_id").distinct()
    left = orders.join(of_gone, "customer_id", "left_anti").select(*orders.columns)
    # An order is lost if none of its rows stays.  Three tables are compared with these ids, so they are found once.
    marked = orders.select("order_id", "customer_id").join(of_gone.withColumn("_gone", F.lit(True)), "customer_id", "left")
    lost = written(marked.groupBy("order_id").agg(F.every(F.coalesce("_gone", F.lit(False))).alias("_lost")).where("_lost").select("order_id"),
                   f"{scratch_folder(orders.sparkSession, 'lost')}/ids")
    kept = {name: raw[name].join(lost, "order_id", "left_anti").select(*raw[name].columns) for name in PERSONAL_TABLES[2:]}
    kept["customers_raw"] = customers.join(gone.select("customer_unique_id").distinct(), "customer_unique_id", "left_anti").select(*customers.columns)
    return {**kept, "orders_raw": left}


def purge_inactive_customers(store: TableStore, cutoff: datetime = CUTOFF) -> DataFrame:
    """Remove inactive persons from the raw, cleaned and published tables of a store.

    Raw tables must be loaded in full: one that is loaded incrementally keeps
    its files, and is refused.  Returns table_name, rows_removed and rows_left
    per personal raw table.  Versions that an earlier run wrote are not
    deleted here; ``store.old_versions()`` lists them for their owner, who also
    has to clear the landing files before the next load.
    """
    streamed = [name for name in PERSONAL_TABLES if store.load_mode("bronze", name) == "stream"]
    if streamed:
        raise RuntimeError(f"{streamed} are loaded incrementally; reload them in full before a purge")
    raw = {name: store.read("bronze", name) for name in PERSONAL_TABLES}
    before = {name: df.count() for name, df in raw.items()}
    kept = without_inactive_persons(raw, cutoff)
    draft = store.draft()
    run_concurrently([lambda name=name: draft.write(kept[name], "bronze", name) for name in PERSONAL_TABLES])
    silver_refresh(draft)
    write_star_schema(draft)
    draft.publish()
    store.drop_own_old_versions()
    return reduce(DataFrame.unionByName, [
        store.read("bronze", name).agg(F.count("*").alias("rows_left")).select(
            F.lit(name).alias("table_name"), (F.lit(before[name]) - F.col("rows_left")).alias("rows_removed"), "rows_left")
        for name in PERSONAL_TABLES])


def inactive_customer_purge(spark: SparkSession, source: str, cutoff: datetime = CUTOFF) -> DataFrame:
    """Load the raw tables of a folder into a store with all layers, and purge it."""
    root = scratch_folder(spark, "purge")
    store = TableStore(spark, root, namespace=f"p{root.rsplit('-', 1)[-1]}_")
    run_concurrently([lambda name=name: store.write(read_table(spark, source, name), "bronze", name) for name in RAW_TABLES])
    silver_refresh(store)
    gold_refresh(store)
    return purge_inactive_customers(store, cutoff)
