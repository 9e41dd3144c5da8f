"""The customer dimension with history: every address a person has ordered from, and when."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.operators.sequence import previous_in_order
from strata.plans.layers import new_store
from strata.plans.orders_state import current_orders
from strata.plans.sales import warehouse

ADDRESS = ["customer_zip_code_prefix", "customer_city", "customer_state"]


def address_versions(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """One row per person and period with an unchanged address.

    A person's orders are followed by purchase time, then order id.  A version
    begins where the address differs from that of the order before (null
    equals null) and lasts until the next one begins.
    """
    people = customers.select("customer_id", "customer_unique_id", *ADDRESS).distinct()
    placed = orders.select("order_id", "customer_id", "order_purchase_timestamp").join(people, "customer_id")
    followed = previous_in_order(placed, "customer_unique_id", ["order_purchase_timestamp", "order_id"], carry=["order_id", *ADDRESS])
    moved = F.col("prev_order_id").isNull()
    for column in ADDRESS:
        moved = moved | ~F.col(column).eqNullSafe(F.col(f"prev_{column}"))
    order = Window.partitionBy("customer_unique_id").orderBy("order_purchase_timestamp", "order_id")
    until = F.lead("order_purchase_timestamp").over(order)
    return followed.where(moved).select(
        "customer_unique_id", F.row_number().over(order).alias("version"), *ADDRESS,
        F.col("order_purchase_timestamp").alias("valid_from"), until.alias("valid_to"), until.isNull().alias("is_current"))


def dim_customers_history(spark: SparkSession, source) -> DataFrame:
    """Publish the address versions of all persons from the current orders, clustered by person."""
    wh = warehouse(spark, source)
    store = new_store(spark, "dim_customers_history")
    versions = address_versions(current_orders(wh.raw_table("orders_raw")), wh.raw_table("customers_raw"))
    store.write(versions, "gold", "dim_customers_history", cluster_by=["customer_unique_id"])
    return store.table("gold", "dim_customers_history")
