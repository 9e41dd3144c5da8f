"""Entry points that build one cleaned or published table and read it back.

Each takes ``(spark, source_dir)`` where ``source_dir`` holds the raw feed
tables as ``<table>.parquet``.  The table is written to a fresh store below
the session's work folder (see ``strata.session.work_root``) and the result
is read back from there, so the write path itself is exercised.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.plans.refresh import gold_refresh as _gold_refresh
from strata.plans.refresh import silver_refresh as _silver_refresh
from strata.session import scratch_folder
from strata.sources.store import TableStore
from strata.sources.tables import RawTables


def new_store(spark: SparkSession, label: str) -> TableStore:
    """A store in a fresh folder below the work root, with its own catalog namespace."""
    return TableStore(spark, scratch_folder(spark, label), namespace=f"t{uuid.uuid4().hex[:10]}_")


def _clean(spark: SparkSession, source_dir: str, profile: str = silver.INTENDED) -> dict[str, DataFrame]:
    return silver.cleaned_tables(spark, RawTables(spark, source_dir).all(), profile)


# A lookup and the cleaned table whose codes it explains are written by one job, so they agree.
LOOKUP_FEEDS = {"dim_order_status": ("orders_clean",), "payment_type_lookup": ("payment_clean",)}


def write_clean_table(spark: SparkSession, source_dir: str, name: str,
                      profile: str = silver.INTENDED) -> DataFrame:
    """Clean one raw table, write it (clustered if it has a key) and read it back."""
    store = new_store(spark, name)
    tables = _clean(spark, source_dir, profile)
    for table in (*LOOKUP_FEEDS.get(name, ()), name):
        key = silver.CLEAN_CLUSTER_KEYS.get(table)
        store.write(tables[table], "silver", table, cluster_by=[key] if key else None)
    return store.table("silver", name)


def write_gold_table(spark: SparkSession, source_dir: str, name: str,
                     profile: str = silver.INTENDED) -> DataFrame:
    """Publish one dimension or fact from the cleaned raw tables and read it back."""
    store = new_store(spark, name)
    clean = _clean(spark, source_dir, profile)
    lookup = {"dim_order_status": "dim_order_status", "dim_payment_type": "payment_type_lookup"}.get(name)
    if lookup:
        clean[lookup] = write_clean_table(spark, source_dir, lookup, profile)
    store.write(gold.star_schema(clean)[name], "gold", name, cluster_by=[gold.GOLD_CLUSTER_KEYS[name]])
    return store.table("gold", name)


def write_gold_view(spark: SparkSession, source_dir: str, name: str,
                    profile: str = silver.INTENDED) -> DataFrame:
    """Publish the tables a view reads, define the view and read it."""
    needs = {
        "fct_product_sales": ("fact_order_items", "dim_products"),
        "fct_customer_orders": ("fact_orders", "dim_customers", "fact_order_items"),
    }[name]
    store = new_store(spark, name)
    tables = gold.star_schema(_clean(spark, source_dir, profile))
    for table in needs:
        store.write(tables[table], "gold", table, cluster_by=[gold.GOLD_CLUSTER_KEYS[table]])
    store.define_view("gold", name, gold.VIEW_SQL[name])
    return store.table("gold", name)


# ---- cleaned tables ---------------------------------------------------------

def silver_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed order status lookup, written as dim_order_status in the cleaned layer."""
    return write_clean_table(spark, source_dir, "dim_order_status")


def silver_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fixed payment type lookup, written as payment_type_lookup."""
    return write_clean_table(spark, source_dir, "payment_type_lookup")


def silver_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_clean_table(spark, source_dir, "orders_clean")


def silver_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_clean_table(spark, source_dir, "customers_clean")


def silver_geolocation(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_clean_table(spark, source_dir, "geolocation_clean")


def silver_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_clean_table(spark, source_dir, "orders_items_clean")


def silver_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_clean_table(spark, source_dir, "payment_clean")


def silver_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_clean_table(spark, source_dir, "order_reviews_clean")


def silver_category_translation(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_clean_table(spark, source_dir, "product_category_name_translation_clean")


def silver_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_clean_table(spark, source_dir, "products_clean")


def silver_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_clean_table(spark, source_dir, "sellers_clean")


# ---- published tables and views --------------------------------------------

def dim_customers(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_gold_table(spark, source_dir, "dim_customers")


def dim_products(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_gold_table(spark, source_dir, "dim_products")


def dim_sellers(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_gold_table(spark, source_dir, "dim_sellers")


def dim_payment_type(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_gold_table(spark, source_dir, "dim_payment_type")


def dim_order_status(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_gold_table(spark, source_dir, "dim_order_status")


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_gold_table(spark, source_dir, "dim_location")


def fact_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_gold_table(spark, source_dir, "fact_orders")


def fact_order_items(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_gold_table(spark, source_dir, "fact_order_items")


def fact_payments(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_gold_table(spark, source_dir, "fact_payments")


def fact_reviews(spark: SparkSession, source_dir: str) -> DataFrame:
    return write_gold_table(spark, source_dir, "fact_reviews")


def fct_product_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Items sold and revenue per product and English category, as a stored view."""
    return write_gold_view(spark, source_dir, "fct_product_sales")


def fct_customer_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Orders and spend per customer and city, as a stored view (ids matched as-is)."""
    return write_gold_view(spark, source_dir, "fct_customer_orders")


# ---- whole layers -----------------------------------------------------------

def silver_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild all eleven cleaned tables in a new store; (table_name, rows) per table."""
    store = new_store(spark, "silver")
    return _silver_refresh(store, RawTables(spark, source_dir).all())


def gold_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    """Clean the raw tables, then rebuild the star schema and views; one row per object."""
    store = new_store(spark, "gold")
    _silver_refresh(store, RawTables(spark, source_dir).all())
    return _gold_refresh(store)
