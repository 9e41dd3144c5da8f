"""Single steps of the layered job, each run on its own over whole raw tables.

The cleaning and publishing jobs chain these steps.  Running one alone lets
it be checked against an independent engine and timed apart from the rest:
projection, column removal, missing-value handling, label encoding, date
parsing, derived measures, the three join shapes of the star schema,
one-row-per-key, grouped counts and sums, lookups, and reading and
replacing a stored table.

Every function takes ``(spark, source_dir)`` where ``source_dir`` holds the
raw feed tables as ``<table>.parquet``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import (
    NO_COMMENT,
    ORDER_STATUS_CODES,
    PAYMENT_TYPE_CODES,
    drop_incomplete,
    encode_label,
    fill_missing,
    parse_wall_clock,
)
from strata.functions.money import exact_sum
from strata.operators.dedup import first_row_per_key
from strata.operators.joins import broadcast_if_small
from strata.plans import silver
from strata.plans.layers import new_store
from strata.sources.tables import read_table


def select_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """The four location columns of every raw customer row, in dimension order.

    Only these columns reach the Parquet scan (its read schema), so the
    projection costs no more than the columns it keeps.
    """
    return read_table(spark, source_dir, "customers_raw").select(*silver.CUSTOMER_COLUMNS)


def drop_columns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders with the status label replaced by its code: encode, then drop the label."""
    orders = read_table(spark, source_dir, "orders_raw")
    coded = orders.withColumn("order_status_id", encode_label("order_status", ORDER_STATUS_CODES))
    return coded.drop("order_status")


def drop_nulls_any(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines without a null or NaN in any column (empty strings stay)."""
    return drop_incomplete(read_table(spark, source_dir, "order_items_raw"))


def drop_nulls_subset(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews that have a review id, an order id and a score; other gaps stay."""
    return drop_incomplete(read_table(spark, source_dir, "order_reviews_raw"), subset=silver.REVIEW_REQUIRED)


def encode_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw payments with ``payment_type_id`` appended; labels outside the code list give null."""
    payments = read_table(spark, source_dir, "order_payments_raw")
    return payments.withColumn("payment_type_id", encode_label("payment_type", PAYMENT_TYPE_CODES))


def fill_nulls(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews with a missing title or message replaced by the no-comment text."""
    reviews = read_table(spark, source_dir, "order_reviews_raw")
    return fill_missing(reviews, {"review_comment_title": NO_COMMENT, "review_comment_message": NO_COMMENT})


def cast_timestamps(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw reviews with both date texts parsed in place; junk and impossible dates become null."""
    reviews = read_table(spark, source_dir, "order_reviews_raw")
    return reviews.withColumns({
        "review_creation_date": parse_wall_clock("review_creation_date"),
        "review_answer_timestamp": parse_wall_clock("review_answer_timestamp"),
    })


def derived_measure(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines with ``total_item_value`` = price plus freight, null if either is null."""
    items = read_table(spark, source_dir, "order_items_raw")
    return items.withColumn("total_item_value", F.col("price") + F.col("freight_value"))


def left_lookup_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every raw product with its English category name, null when untranslated.

    The translation is a fixed lookup and is broadcast when its measured
    size allows; a category listed twice gives its products twice, as an
    exact-match left join does.
    """
    products = read_table(spark, source_dir, "products_raw").select("product_id", "product_category_name")
    translation = broadcast_if_small(read_table(spark, source_dir, "product_category_translation_raw"))
    return products.join(translation, "product_category_name", "left").select(
        "product_id", "product_category_name", "product_category_name_english")


def inner_dimension_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw order lines joined to their product; lines whose product is unknown or null drop out.

    One product can hold a tenth of all lines.  The product side has one row
    per key, so the join is broadcast when that side is small enough and
    otherwise left to adaptive execution, which splits an oversized key
    partition of the lines and replicates the single matching product row.
    """
    items = read_table(spark, source_dir, "order_items_raw").select(
        "order_id", "order_item_id", "product_id", "price")
    products = broadcast_if_small(
        read_table(spark, source_dir, "products_raw").select("product_id", "product_category_name"))
    return items.join(products, "product_id").select(
        "order_id", "order_item_id", "product_id", "product_category_name", "price")


def multiway_join(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw orders joined to their customer rows, then to their lines (inner joins, repeats multiply)."""
    orders = read_table(spark, source_dir, "orders_raw").select("order_id", "customer_id")
    customers = read_table(spark, source_dir, "customers_raw").select(
        "customer_id", "customer_unique_id", "customer_state")
    items = read_table(spark, source_dir, "order_items_raw").select("order_id", "order_item_id", "price")
    return orders.join(customers, "customer_id").join(items, "order_id").select(
        "order_id", "customer_id", "customer_unique_id", "customer_state", "order_item_id", "price")


def dedup_by_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """One raw order row per order id: the smallest by the other columns in order, nulls last."""
    return first_row_per_key(read_table(spark, source_dir, "orders_raw"), ["order_id"])


def group_count(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines and priced lines per (product, seller); a null product is a group of its own."""
    items = read_table(spark, source_dir, "order_items_raw")
    return items.groupBy("product_id", "seller_id").agg(
        F.count(F.lit(1)).alias("lines"), F.count("price").alias("priced_lines"))


def group_sum(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact price and freight sums per seller; null when every value of the seller is null."""
    items = read_table(spark, source_dir, "order_items_raw")
    return items.groupBy("seller_id").agg(
        exact_sum("price").alias("revenue"), exact_sum("freight_value").alias("freight"))


def group_count_distinct(spark: SparkSession, source_dir: str) -> DataFrame:
    """Distinct orders (exact) beside the exact price sum, per seller."""
    items = read_table(spark, source_dir, "order_items_raw")
    return items.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("orders"), exact_sum("price").alias("revenue"))


def literal_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """The payment type lookup built from its code list, with the raw payments carrying each label.

    Labels are matched exactly, as the encoding does; the counts are
    aggregated before the join, so the lookup meets one row per label.
    """
    lookup = silver.payment_type_lookup(spark)
    per_label = read_table(spark, source_dir, "order_payments_raw").groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payments"))
    joined = lookup.join(per_label, "payment_type", "left")
    return joined.select("payment_type_id", "payment_type", F.coalesce("payments", F.lit(0)).alias("payments"))


def table_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store the raw orders as a table and read it back through the catalog by its qualified name."""
    store = new_store(spark, "table-scan")
    store.write(read_table(spark, source_dir, "orders_raw"), "bronze", "orders_raw")
    return spark.table(store.qualified("bronze", "orders_raw"))


def table_overwrite(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replace a table's rows with the cleaned sellers twice; the rerun leaves one copy."""
    store = new_store(spark, "table-overwrite")
    sellers = silver.clean_sellers(read_table(spark, source_dir, "sellers_raw"))
    store.write(sellers, "silver", "sellers")
    store.write(sellers, "silver", "sellers")
    return store.table("silver", "sellers")
