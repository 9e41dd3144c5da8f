"""The nine marketplace feeds: names, declared schemas and load modes.

A feed is a landing folder of headed CSV files named after the feed; it is
loaded into the raw table ``<feed>_raw``.  Schemas are declared, never
inferred: zip prefixes and review date texts must stay strings, and ids must
not lose leading zeros.  Feeds with free text are read as ``multiline``, since
such a field may hold a quoted line break.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Feed:
    name: str
    ddl: str
    key: str
    streamed: bool = True
    multiline: bool = False

    @property
    def table(self) -> str:
        return f"{self.name}_raw"

    @property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.ddl)

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]


FEEDS: tuple[Feed, ...] = (
    Feed(
        "orders",
        "order_id string, customer_id string, order_status string, "
        "order_purchase_timestamp timestamp_ntz, order_approved_at timestamp_ntz, "
        "order_delivered_carrier_date timestamp_ntz, "
        "order_delivered_customer_date timestamp_ntz, "
        "order_estimated_delivery_date timestamp_ntz",
        key="order_id",
    ),
    Feed(
        "order_items",
        "order_id string, order_item_id int, product_id string, seller_id string, "
        "price double, freight_value double, shipping_limit_date timestamp_ntz",
        key="order_id",
    ),
    Feed(
        "order_payments",
        "order_id string, payment_sequential int, payment_type string, "
        "payment_installments int, payment_value double",
        key="order_id",
    ),
    Feed(
        "order_reviews",
        "review_id string, order_id string, review_score int, "
        "review_comment_title string, review_comment_message string, "
        "review_creation_date string, review_answer_timestamp string",
        key="review_id",
        multiline=True,
    ),
    Feed(
        "customers",
        "customer_id string, customer_unique_id string, "
        "customer_zip_code_prefix string, customer_city string, customer_state string",
        key="customer_id",
        multiline=True,
    ),
    Feed(
        "products",
        "product_id string, product_category_name string, product_name_lenght int, "
        "product_description_lenght int, product_photos_qty int, product_weight_g int, "
        "product_length_cm int, product_height_cm int, product_width_cm int",
        key="product_id",
        multiline=True,
    ),
    Feed(
        "sellers",
        "seller_id string, seller_zip_code_prefix string, seller_city string, "
        "seller_state string",
        key="seller_id",
        multiline=True,
    ),
    Feed(
        "geolocation",
        "geolocation_zip_code_prefix string, geolocation_lat double, "
        "geolocation_lng double, geolocation_city string, geolocation_state string",
        key="geolocation_zip_code_prefix",
        multiline=True,
    ),
    Feed(
        "product_category_translation",
        "product_category_name string, product_category_name_english string",
        key="product_category_name",
        streamed=False,
        multiline=True,
    ),
)

FEEDS_BY_NAME = {f.name: f for f in FEEDS}
FEEDS_BY_TABLE = {f.table: f for f in FEEDS}
RAW_TABLES = tuple(f.table for f in FEEDS)
STREAMED_FEEDS = tuple(f for f in FEEDS if f.streamed)


def feed(name: str) -> Feed:
    """Look a feed up by feed name or raw table name."""
    if name in FEEDS_BY_NAME:
        return FEEDS_BY_NAME[name]
    return FEEDS_BY_TABLE[name]
