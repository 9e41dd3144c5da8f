"""Star-schema jobs: cleaned tables to dimensions, facts and two views.

Dimensions and facts are projections of the cleaned tables (plus the English
category name for products and the line total for items).  The two views
aggregate over the published tables; as stored views they are SQL over
table names, and as frames they are the same logic in DataFrame form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.money import line_total
from strata.operators.joins import broadcast_if_small

DIMENSIONS = ("dim_customers", "dim_products", "dim_sellers", "dim_payment_type", "dim_order_status", "dim_location")
FACTS = ("fact_orders", "fact_order_items", "fact_payments", "fact_reviews")
VIEWS = ("fct_product_sales", "fct_customer_orders")

# The cleaned table whose rows each published table holds.
GOLD_SOURCES = {
    "dim_customers": "customers_clean",
    "dim_products": "products_clean",
    "dim_sellers": "sellers_clean",
    "dim_payment_type": "payment_type_lookup",
    "dim_order_status": "dim_order_status",
    "dim_location": "geolocation_clean",
    "fact_orders": "orders_clean",
    "fact_order_items": "orders_items_clean",
    "fact_payments": "payment_clean",
    "fact_reviews": "order_reviews_clean",
}

# The one cluster key of every published table.
GOLD_CLUSTER_KEYS = {
    "dim_customers": "customer_unique_id",
    "dim_products": "product_id",
    "dim_sellers": "seller_id",
    "dim_payment_type": "payment_type_id",
    "dim_order_status": "order_status_id",
    "dim_location": "geolocation_zip_code_prefix",
    "fact_orders": "order_id",
    "fact_order_items": "order_id",
    "fact_payments": "order_id",
    "fact_reviews": "review_id",
}

# Published tables that read no other table than their source, row by row.
PROJECTIONS = tuple(name for name in GOLD_SOURCES if name != "dim_products")


def dim_customers(customers_clean: DataFrame) -> DataFrame:
    return customers_clean.select(
        "customer_unique_id", "customer_zip_code_prefix", "customer_city", "customer_state"
    )


def dim_products(products_clean: DataFrame, translation_clean: DataFrame) -> DataFrame:
    """Products with their English category name (null when untranslated).

    A category listed twice in the translation gives two rows per product,
    as an exact-match left join does.  The translation is a fixed lookup, so
    it is broadcast when its size estimate allows.
    """
    translation = broadcast_if_small(
        translation_clean.select("product_category_name", "product_category_name_english")
    )
    p = products_clean.alias("p")
    t = translation.alias("t")
    joined = p.join(t, F.col("p.product_category_name") == F.col("t.product_category_name"), "left")
    return joined.select(
        F.col("p.product_id").alias("product_id"),
        F.col("p.product_category_name").alias("product_category_name"),
        F.col("t.product_category_name_english").alias("product_category_name_english"),
        F.col("p.product_weight_g").alias("product_weight_g"),
        F.col("p.product_length_cm").alias("product_length_cm"),
        F.col("p.product_height_cm").alias("product_height_cm"),
        F.col("p.product_width_cm").alias("product_width_cm"),
    )


def dim_sellers(sellers_clean: DataFrame) -> DataFrame:
    return sellers_clean.select("seller_id", "seller_zip_code_prefix", "seller_city", "seller_state")


def dim_payment_type(payment_type_lookup: DataFrame) -> DataFrame:
    return payment_type_lookup.select("payment_type_id", "payment_type")


def dim_order_status(order_status_lookup: DataFrame) -> DataFrame:
    return order_status_lookup.select("*")


def dim_location(geolocation_clean: DataFrame) -> DataFrame:
    return geolocation_clean.select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng",
        "geolocation_city", "geolocation_state",
    )


def fact_orders(orders_clean: DataFrame) -> DataFrame:
    return orders_clean.select(
        "order_id", "customer_id", "order_status_id", "order_purchase_timestamp",
        "order_approved_at", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date",
    )


def fact_order_items(items_clean: DataFrame) -> DataFrame:
    return items_clean.select(
        "order_id", "order_item_id", "product_id", "seller_id", "price", "freight_value",
        (F.col("price") + F.col("freight_value")).alias("total_item_value"),
        "shipping_limit_date",
    )


def fact_payments(payments_clean: DataFrame) -> DataFrame:
    return payments_clean.select(
        "order_id", "payment_sequential", "payment_type_id", "payment_installments", "payment_value"
    )


def fact_reviews(reviews_clean: DataFrame) -> DataFrame:
    return reviews_clean.select(
        "review_id", "order_id", "review_score", "review_comment_title",
        "review_comment_message", "review_creation_date", "review_answer_timestamp",
    )


def product_sales(fact_items: DataFrame, dim_prod: DataFrame) -> DataFrame:
    """Items sold and revenue per product and English category.

    Lines are pre-aggregated per product before the join, so a best-selling
    product collapses to one row per map task and the join never sees its
    lines.  A product with n dimension rows counts its lines n times, exactly
    as joining every line to every dimension row would.
    """
    per_product = fact_items.groupBy("product_id").agg(
        F.count("order_item_id").alias("items_sold"),
        F.sum(F.col("price").cast("decimal(18,2)")).alias("revenue"),
    )
    joined = per_product.join(dim_prod.select("product_id", "product_category_name_english"), "product_id")
    return joined.groupBy("product_id", "product_category_name_english").agg(
        F.sum("items_sold").cast("bigint").alias("items_sold"),
        F.sum("revenue").cast("double").alias("revenue"),
    )


def customer_orders(
    fact_ord: DataFrame, dim_cust: DataFrame, fact_items: DataFrame, id_map: DataFrame | None = None
) -> DataFrame:
    """Orders and spend per customer and city.

    Without ``id_map`` the order's customer id is matched to the person id
    directly, exactly as the published view does.  With ``id_map``
    (customer_id, customer_unique_id) each order's customer id is translated
    first.  Lines are pre-aggregated per order, so the joins carry one row
    per order instead of one per line.
    """
    per_order = fact_items.groupBy("order_id").agg(F.sum(line_total()).alias("spent"))
    orders = fact_ord.select("order_id", "customer_id")
    if id_map is not None:
        orders = orders.join(id_map, "customer_id").select(
            "order_id", F.col("customer_unique_id").alias("person")
        )
    else:
        orders = orders.select("order_id", F.col("customer_id").alias("person"))
    paired = orders.join(per_order, "order_id").join(
        dim_cust.select(F.col("customer_unique_id").alias("person"), "customer_city"), "person"
    )
    return paired.groupBy(F.col("person").alias("customer_unique_id"), "customer_city").agg(
        F.countDistinct("order_id").alias("total_orders"),
        F.sum("spent").cast("double").alias("total_spent"),
    )


# Stored view definitions; ``{gold}`` is the gold database name.
# Both views fold lines to one row per product (per order) before joining,
# which gives the same sums and counts as joining every line while keeping
# a best-selling product or a huge order out of the joins.
PRODUCT_SALES_VIEW_SQL = """
WITH per_product AS (
    SELECT product_id,
           COUNT(order_item_id) AS items_sold,
           SUM(CAST(price AS DECIMAL(18,2))) AS revenue
    FROM {gold}.fact_order_items
    GROUP BY product_id
)
SELECT p.product_id,
       p.product_category_name_english,
       CAST(SUM(s.items_sold) AS BIGINT) AS items_sold,
       CAST(SUM(s.revenue) AS DOUBLE) AS revenue
FROM per_product s
JOIN {gold}.dim_products p ON s.product_id = p.product_id
GROUP BY p.product_id, p.product_category_name_english
"""

CUSTOMER_ORDERS_VIEW_SQL = """
WITH per_order AS (
    SELECT order_id,
           SUM(CAST(price AS DECIMAL(18,2)) + CAST(freight_value AS DECIMAL(18,2))) AS spent
    FROM {gold}.fact_order_items
    GROUP BY order_id
)
SELECT c.customer_unique_id,
       c.customer_city,
       COUNT(DISTINCT o.order_id) AS total_orders,
       CAST(SUM(s.spent) AS DOUBLE) AS total_spent
FROM {gold}.fact_orders o
JOIN {gold}.dim_customers c ON o.customer_id = c.customer_unique_id
JOIN per_order s ON o.order_id = s.order_id
GROUP BY c.customer_unique_id, c.customer_city
"""

VIEW_SQL = {"fct_product_sales": PRODUCT_SALES_VIEW_SQL, "fct_customer_orders": CUSTOMER_ORDERS_VIEW_SQL}


def star_schema(clean: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The ten published tables from the cleaned tables."""
    return {
        "dim_customers": dim_customers(clean["customers_clean"]),
        "dim_products": dim_products(clean["products_clean"], clean["product_category_name_translation_clean"]),
        "dim_sellers": dim_sellers(clean["sellers_clean"]),
        "dim_payment_type": dim_payment_type(clean["payment_type_lookup"]),
        "dim_order_status": dim_order_status(clean["dim_order_status"]),
        "dim_location": dim_location(clean["geolocation_clean"]),
        "fact_orders": fact_orders(clean["orders_clean"]),
        "fact_order_items": fact_order_items(clean["orders_items_clean"]),
        "fact_payments": fact_payments(clean["payment_clean"]),
        "fact_reviews": fact_reviews(clean["order_reviews_clean"]),
    }
