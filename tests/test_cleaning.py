import datetime as dt
import math

from pyspark.sql import functions as F

from strata.functions.cleaning import parse_wall_clock
from strata.operators.dedup import first_row_per_key
from strata.plans import gold, silver
from strata.sources.feeds import feed

T = dt.datetime


def frame(spark, feed_name, rows):
    return spark.createDataFrame(rows, feed(feed_name).schema)


def test_orders_encode_drop_and_dedup(spark):
    base = (T(2017, 1, 1), T(2017, 1, 1, 2), T(2017, 1, 3), T(2017, 1, 9), T(2017, 1, 20))
    rows = [
        ("o1", "c1", "delivered", *base),
        ("o1", "c1", "shipped", base[0], base[1], base[2], None, base[4]),  # earlier state, missing date
        ("o2", "c2", "Delivered", *base),  # other case: unknown label
        ("o3", "c3", "delivered ", *base),  # trailing blank
        ("o4", "c4", None, *base),
        ("o5", "c5", "lost", *base),
        ("o6", "c6", "canceled", *base),
        ("o6", "c6", "canceled", *base),  # exact repeat
        ("o7", "c7", "invoiced", *base),
        ("o7", "c0", "invoiced", *base),  # conflicting repeat: least customer wins
    ]
    out = silver.clean_orders(frame(spark, "orders", rows)).collect()
    got = sorted((r.order_id, r.customer_id, r.order_status_id) for r in out)
    assert got == [("o1", "c1", 6), ("o6", "c6", 2), ("o7", "c0", 4)]
    assert silver.clean_orders(frame(spark, "orders", rows)).columns[-1] == "order_status_id"


def test_orders_literal_profile_keeps_repeats(spark):
    base = (T(2017, 1, 1), T(2017, 1, 1, 2), T(2017, 1, 3), T(2017, 1, 9), T(2017, 1, 20))
    rows = [("o6", "c6", "canceled", *base)] * 2
    assert silver.clean_orders(frame(spark, "orders", rows), silver.LITERAL).count() == 2


def test_payments_keep_unknown_type_with_null_code(spark):
    rows = [
        ("o1", 1, "barter", 1, 10.0),
        ("o1", 2, None, 1, 10.0),
        ("o2", 1, "Credit_Card", 2, 5.0),
        ("o3", 1, "credit_card", 0, 7.5),
        ("o4", 1, "voucher", 1, float("nan")),
    ]
    out = silver.clean_payments(frame(spark, "order_payments", rows))
    assert out.columns == ["order_id", "payment_sequential", "payment_installments", "payment_value", "payment_type_id"]
    got = sorted((r.order_id, r.payment_type_id) for r in out.collect())
    assert got == [("o1", None), ("o2", None), ("o3", 3)]


def test_geolocation_drops_nan_keeps_empty_and_repeats(spark):
    rows = [
        ("01037", -23.5, -46.6, "sao paulo", "SP"),
        ("01037", -23.5, -46.6, "sao paulo", "SP"),
        ("01038", float("nan"), -46.6, "x", "SP"),
        ("01039", None, -46.6, "x", "SP"),
        ("01040", -23.5, -46.6, "", "SP"),
    ]
    out = silver.clean_geolocation(frame(spark, "geolocation", rows)).collect()
    assert sorted(r.geolocation_zip_code_prefix for r in out) == ["01037", "01037", "01040"]


def test_customers_one_row_per_person(spark):
    rows = [
        ("c1", "u1", "01037", "sao paulo", "SP"),
        ("c2", "u1", "01037", "Sao Paulo", "SP"),
        ("c3", "u2", "02000", None, "SP"),
        (None, "u3", "03000", "rio", "RJ"),
    ]
    out = silver.clean_customers(frame(spark, "customers", rows)).collect()
    assert [tuple(r) for r in out] == [("u1", "01037", "Sao Paulo", "SP")]


def test_parse_wall_clock(spark):
    texts = ["2018-02-03 01:02:03", "2018-02-03", "2018-02-30 00:00:00", "13/05/2018", "", "not a date",
             "2018-2-3 01:02:03", " 2018-02-03", "2018-02-03 10:00:60", "2018-02-03 24:00:00", None]
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    out = df.select("s", parse_wall_clock("s").alias("t"))
    assert dict(out.dtypes)["t"] == "timestamp_ntz"
    got = {r.s: r.t for r in out.collect()}
    assert got["2018-02-03 01:02:03"] == T(2018, 2, 3, 1, 2, 3)
    assert got["2018-02-03"] == T(2018, 2, 3)
    for bad in texts[2:]:
        assert got[bad] is None


def test_reviews_fill_require_parse_dedup(spark):
    rows = [
        ("r1", "o1", 5, None, None, "2018-01-01 00:00:00", "2018-01-02 10:00:00"),
        ("r1", "o2", 4, "t", "m", "2018-01-01 00:00:00", "2018-01-02 10:00:00"),  # id shared by two orders
        ("r2", "o3", None, "t", "m", "2018-01-01", "2018-01-02 10:00:00"),
        ("r3", "o3", 1, "", " ", "not a date", "2018-01-02 10:00:00"),
        (None, "o4", 1, "t", "m", "2018-01-01", "2018-01-02 10:00:00"),
    ]
    out = silver.clean_reviews(frame(spark, "order_reviews", rows))
    got = {r.review_id: r for r in out.collect()}
    assert set(got) == {"r1", "r3"}
    assert got["r1"].order_id == "o1" and got["r1"].review_comment_title == "no comment"
    assert got["r3"].review_comment_title == "" and got["r3"].review_creation_date is None
    assert got["r3"].review_answer_timestamp == T(2018, 1, 2, 10)


def test_first_row_per_key_nulls_last_and_order_free(spark):
    rows = [("k", None, 1), ("k", "b", 2), ("k", "a", 3), ("j", None, 1)]
    df = spark.createDataFrame(rows, "k string, s string, n int")
    a = first_row_per_key(df, ["k"]).orderBy("k").collect()
    b = first_row_per_key(df.orderBy(F.desc("n")).repartition(3), ["k"]).orderBy("k").collect()
    assert [tuple(r) for r in a] == [("j", None, 1), ("k", "a", 3)]
    assert a == b


def test_dim_products_duplicate_translation_doubles_rows(spark):
    products = frame(spark, "products", [
        ("p1", "cama", 1, 1, 1, 100, 10, 10, 10),
        ("p2", "sem_traducao", 1, 1, 1, 100, 10, 10, 10),
    ])
    translation = frame(spark, "product_category_translation", [("cama", "bed"), ("cama", "bed")])
    dim = gold.dim_products(products, translation)
    assert sorted((r.product_id, r.product_category_name_english) for r in dim.collect()) == [
        ("p1", "bed"), ("p1", "bed"), ("p2", None)]
    items = frame(spark, "order_items", [
        ("o1", 1, "p1", "s1", 10.10, 1.0, T(2018, 1, 1)),
        ("o1", 2, "p2", "s1", 0.20, 1.0, T(2018, 1, 1)),
        ("o2", 1, "p9", "s1", 5.0, 1.0, T(2018, 1, 1)),
    ])
    sales = {r.product_id: r for r in gold.product_sales(gold.fact_order_items(items), dim).collect()}
    assert set(sales) == {"p1", "p2"}
    assert sales["p1"].items_sold == 2 and math.isclose(sales["p1"].revenue, 20.20)
    assert sales["p2"].product_category_name_english is None


def test_customer_orders_matches_ids_as_is_unless_mapped(spark):
    orders = spark.createDataFrame([("o1", "a", 6)], "order_id string, customer_id string, order_status_id int")
    dim = spark.createDataFrame([("u", "01037", "city", "SP")], ", ".join(
        f"{c} string" for c in silver.CUSTOMER_COLUMNS))
    items = spark.createDataFrame([("o1", 10.0, 2.0)], "order_id string, price double, freight_value double")
    assert gold.customer_orders(orders, dim, items).count() == 0
    id_map = spark.createDataFrame([("a", "u")], "customer_id string, customer_unique_id string")
    got = gold.customer_orders(orders, dim, items, id_map).collect()
    assert [(r.customer_unique_id, r.total_orders, r.total_spent) for r in got] == [("u", 1, 12.0)]
