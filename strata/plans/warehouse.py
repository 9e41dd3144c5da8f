"""Lazy access to every layer of the warehouse.

``Warehouse.from_raw`` derives the cleaned and published tables from raw
tables as one lazy plan (nothing is written); ``Warehouse.from_store`` reads
the published tables a refresh wrote.  Analytics jobs take a warehouse, so
they run the same way over either.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from strata.plans import gold, silver
from strata.sources.tables import RawTables


class Warehouse:
    def __init__(self, spark: SparkSession, raw: RawTables | None, profile: str = silver.INTENDED, store=None):
        self.spark = spark
        self.raw = raw
        self.profile = profile
        self.store = store

    @classmethod
    def from_raw(cls, spark: SparkSession, source_dir: str, profile: str = silver.INTENDED) -> "Warehouse":
        return cls(spark, RawTables(spark, source_dir), profile)

    @classmethod
    def from_store(cls, store) -> "Warehouse":
        return cls(store.spark, None, store=store.snapshot())

    @cached_property
    def clean(self) -> dict[str, DataFrame]:
        if self.store is not None:
            return {name: self.store.read("silver", name) for name in silver.CLEAN_TABLES}
        return silver.cleaned_tables(self.spark, self.raw.all(), self.profile)

    @cached_property
    def star(self) -> dict[str, DataFrame]:
        if self.store is not None:
            return {name: self.store.read("gold", name) for name in gold.DIMENSIONS + gold.FACTS}
        return gold.star_schema(self.clean)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        if name in gold.DIMENSIONS or name in gold.FACTS:
            return self.star[name]
        if name in silver.CLEAN_TABLES:
            return self.clean[name]
        raise AttributeError(name)

    def with_tables(self, tables: dict[str, DataFrame]) -> "Warehouse":
        """The same warehouse with some published tables read from elsewhere."""
        other = Warehouse(self.spark, self.raw, self.profile, self.store)
        other.star = {**self.star, **tables}
        return other

    def raw_table(self, name: str) -> DataFrame:
        if self.raw is None:
            return self.store.read("bronze", name)
        return self.raw[name]

    @cached_property
    def id_map(self) -> DataFrame:
        """Distinct (customer_id, customer_unique_id) pairs of the raw customers."""
        return self.raw_table("customers_raw").select("customer_id", "customer_unique_id").distinct()

    @cached_property
    def product_sales(self) -> DataFrame:
        return gold.product_sales(self.fact_order_items, self.dim_products)

    @cached_property
    def customer_orders(self) -> DataFrame:
        return gold.customer_orders(self.fact_orders, self.dim_customers, self.fact_order_items)
