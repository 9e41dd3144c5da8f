"""The two published views, computed anew from the feeds' frames in pandas."""

from decimal import Decimal

import pandas as pd

from strata.plans import layers


def test_product_sales_view(spark, odd_dir, small_dir):
    for folder in (odd_dir, small_dir):
        lines = layers.fact_order_items(spark, folder).toPandas()
        products = layers.dim_products(spark, folder).toPandas()
        expected = {}
        sold = {p: (len(g), sum(Decimal(str(round(x, 2))) for x in g.price)) for p, g in lines.groupby("product_id")}
        for product, category in zip(products.product_id, products.product_category_name_english, strict=True):
            if product in sold:
                key = (product, None if pd.isna(category) else category)
                items, revenue = expected.get(key, (0, Decimal(0)))
                expected[key] = (items + sold[product][0], revenue + sold[product][1])
        found = {(r.product_id, r.product_category_name_english): (r.items_sold, r.revenue)
                 for r in layers.fct_product_sales(spark, folder).collect()}
        assert found and found == {k: (n, float(r)) for k, (n, r) in expected.items()}


def test_customer_orders_view_matches_ids_as_they_are(spark, small_dir, tmp_path):
    # In the given tables no order carries a person id, so that one order gets one here.
    orders = pd.read_parquet(f"{small_dir}/orders_raw.parquet")
    assert layers.fct_customer_orders(spark, small_dir).count() == 0
    persons = layers.dim_customers(spark, small_dir).toPandas()
    clean = layers.fact_orders(spark, small_dir).toPandas()
    lines = layers.fact_order_items(spark, small_dir).toPandas()
    order = clean[clean.order_id.isin(lines.order_id)].order_id.iloc[0]
    person = persons.iloc[0]
    for table in ("customers_raw", "order_items_raw", "products_raw", "product_category_translation_raw", "order_payments_raw",
                  "order_reviews_raw", "sellers_raw", "geolocation_raw"):
        (tmp_path / f"{table}.parquet").symlink_to(f"{small_dir}/{table}.parquet")
    changed = spark.read.parquet(f"{small_dir}/orders_raw.parquet").toPandas()
    assert len(changed) == len(orders)
    from pyspark.sql import functions as F

    spark.read.parquet(f"{small_dir}/orders_raw.parquet").withColumn(
        "customer_id", F.when(F.col("order_id") == order, person.customer_unique_id).otherwise(F.col("customer_id"))).write.parquet(
        str(tmp_path / "orders_raw.parquet"))
    own = lines[lines.order_id == order]
    spent = sum(Decimal(str(round(x, 2))) for x in [*own.price, *own.freight_value])
    rows = [tuple(r) for r in layers.fct_customer_orders(spark, str(tmp_path)).collect()]
    assert rows == [(person.customer_unique_id, person.customer_city, 1, float(spent))]


def test_lookups_are_written_with_their_feed(spark, small_dir):
    assert {r.order_status_id: r.order_status for r in layers.silver_order_status(spark, small_dir).collect()} == {
        1: "shipped", 2: "canceled", 3: "approved", 4: "invoiced", 5: "created", 6: "delivered", 7: "unavailable", 8: "processing"}
    assert layers.dim_order_status(spark, small_dir).count() == 8
    assert layers.silver_payment_type(spark, small_dir).count() == layers.dim_payment_type(spark, small_dir).count() == 5
