"""Cleaning jobs: raw feed tables to typed, cleaned tables.

Two cleaning profiles are supported:

* ``intended`` (default) applies every cleaning step of the design: null
  drops on every table, review filling/parsing and one row per key for
  orders, customers and reviews.
* ``literal`` applies only the steps the original notebooks actually wrote
  to their tables: no dedup, no review cleaning, no null drop on items,
  products and sellers.

Each function is a pure ``DataFrame -> DataFrame`` transform; writing is the
table store's job.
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
from strata.operators.dedup import first_row_per_key
from strata.sources.feeds import RAW_TABLES, feed

INTENDED = "intended"
LITERAL = "literal"
PROFILES = (INTENDED, LITERAL)

# Cleaned table name for each cleaning step, in the order they are written.
CLEAN_TABLES = (
    "dim_order_status",
    "orders_clean",
    "customers_clean",
    "geolocation_clean",
    "orders_items_clean",
    "payment_type_lookup",
    "payment_clean",
    "order_reviews_clean",
    "product_category_name_translation_clean",
    "products_clean",
    "sellers_clean",
)

# Cluster key of the cleaned tables that are laid out after writing.
CLEAN_CLUSTER_KEYS = {
    "customers_clean": "customer_unique_id",
    "orders_items_clean": "order_id",
    "order_reviews_clean": "review_id",
    "orders_clean": "order_id",
    "payment_clean": "order_id",
    "products_clean": "product_id",
    "sellers_clean": "seller_id",
}

# The raw table whose rows each of them holds.
CLEAN_SOURCES = {
    "customers_clean": "customers_raw",
    "orders_items_clean": "order_items_raw",
    "order_reviews_clean": "order_reviews_raw",
    "orders_clean": "orders_raw",
    "payment_clean": "order_payments_raw",
    "products_clean": "products_raw",
    "sellers_clean": "sellers_raw",
}


def _check(profile: str) -> None:
    if profile not in PROFILES:
        raise ValueError(f"unknown cleaning profile {profile!r}; use one of {PROFILES}")


def code_lookup(spark: SparkSession, codes: dict[str, int], id_col: str, label_col: str) -> DataFrame:
    """A small relation of (code, label) rows, ordered by code."""
    rows = sorted(((code, label) for label, code in codes.items()))
    return spark.createDataFrame(rows, f"{id_col} int, {label_col} string")


def order_status_lookup(spark: SparkSession) -> DataFrame:
    return code_lookup(spark, ORDER_STATUS_CODES, "order_status_id", "order_status")


def payment_type_lookup(spark: SparkSession) -> DataFrame:
    return code_lookup(spark, PAYMENT_TYPE_CODES, "payment_type_id", "payment_type")


def clean_orders(raw: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Encode the status, drop the label, drop incomplete rows, one row per order.

    An unknown or differently written status gives a null code, so the row
    falls to the null drop.  The surviving row of an order is the least by
    the remaining columns in output order.
    """
    _check(profile)
    df = raw.withColumn("order_status_id", encode_label("order_status", ORDER_STATUS_CODES))
    df = drop_incomplete(df.drop("order_status"))
    if profile == INTENDED:
        df = first_row_per_key(df, ["order_id"])
    return df


CUSTOMER_COLUMNS = ["customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"]


def clean_customers(raw: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Drop rows missing any raw column, keep the location columns, one row per person."""
    _check(profile)
    df = drop_incomplete(raw).select(*CUSTOMER_COLUMNS)
    if profile == INTENDED:
        df = first_row_per_key(df, ["customer_unique_id"])
    return df


def clean_geolocation(raw: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Drop incomplete samples; repeated samples stay."""
    _check(profile)
    return drop_incomplete(raw)


def clean_order_items(raw: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Drop lines with a missing value; repeated lines stay."""
    _check(profile)
    return drop_incomplete(raw) if profile == INTENDED else raw


def clean_payments(raw: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Drop incomplete rows, then encode the payment type (unknown gives null)."""
    _check(profile)
    df = drop_incomplete(raw)
    df = df.withColumn("payment_type_id", encode_label("payment_type", PAYMENT_TYPE_CODES))
    return df.drop("payment_type")


REVIEW_REQUIRED = ["review_id", "order_id", "review_score"]


def clean_reviews(raw: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Fill missing comments, require id/order/score, parse dates, one row per review.

    Unparseable dates become null and the row stays.
    """
    _check(profile)
    if profile == LITERAL:
        return raw
    df = fill_missing(raw, {"review_comment_title": NO_COMMENT, "review_comment_message": NO_COMMENT})
    df = drop_incomplete(df, subset=REVIEW_REQUIRED)
    df = df.withColumn("review_creation_date", parse_wall_clock("review_creation_date"))
    df = df.withColumn("review_answer_timestamp", parse_wall_clock("review_answer_timestamp"))
    return first_row_per_key(df, ["review_id"])


def clean_category_translation(raw: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Copied unchanged."""
    _check(profile)
    return raw


def clean_products(raw: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Drop products with any missing column."""
    _check(profile)
    return drop_incomplete(raw) if profile == INTENDED else raw


def clean_sellers(raw: DataFrame, profile: str = INTENDED) -> DataFrame:
    """Drop sellers with any missing column."""
    _check(profile)
    return drop_incomplete(raw) if profile == INTENDED else raw


def cleaned_tables(spark: SparkSession, raw: dict[str, DataFrame], profile: str = INTENDED) -> dict[str, DataFrame]:
    """All eleven cleaned tables from the raw tables, keyed by cleaned table name.

    Only the columns that the feeds declare take part: one that newer files
    have added is null in older rows and would make them incomplete.
    """
    raw = {name: raw[name].select(*feed(name).columns) for name in RAW_TABLES}
    return {
        "dim_order_status": order_status_lookup(spark),
        "orders_clean": clean_orders(raw["orders_raw"], profile),
        "customers_clean": clean_customers(raw["customers_raw"], profile),
        "geolocation_clean": clean_geolocation(raw["geolocation_raw"], profile),
        "orders_items_clean": clean_order_items(raw["order_items_raw"], profile),
        "payment_type_lookup": payment_type_lookup(spark),
        "payment_clean": clean_payments(raw["order_payments_raw"], profile),
        "order_reviews_clean": clean_reviews(raw["order_reviews_raw"], profile),
        "product_category_name_translation_clean": clean_category_translation(
            raw["product_category_translation_raw"], profile
        ),
        "products_clean": clean_products(raw["products_raw"], profile),
        "sellers_clean": clean_sellers(raw["sellers_raw"], profile),
    }
