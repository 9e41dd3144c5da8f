import os

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.plans import orders_state


def test_merge_upsert_equals_last_row_per_order(spark, small_dir):
    raw = pd.read_parquet(os.path.join(small_dir, "orders_raw.parquet"))
    expected = raw.groupby("order_id", sort=False).tail(1)
    got = orders_state.orders_merge_upsert(spark, small_dir).toPandas()
    assert len(got) == raw.order_id.nunique()
    merged = got.merge(expected, on=list(expected.columns), how="inner")
    assert len(merged) == len(expected)


def test_funnel_counts_current_orders(spark, small_dir):
    raw = pd.read_parquet(os.path.join(small_dir, "orders_raw.parquet"))
    current = raw.groupby("order_id", sort=False).tail(1)
    got = {r.order_status: r for r in orders_state.order_status_funnel(spark, small_dir).collect()}
    assert sum(r.orders for r in got.values()) == len(current)
    delivered = current[current.order_status == "delivered"]
    assert got["delivered"].delivered == delivered.order_delivered_customer_date.notna().sum()


def rows(spark, values):
    # Made-up order rows: id, status and position in the feed.
    return spark.createDataFrame(values, "order_id string, s string, p int").withColumn("_pos", F.col("p"))


def current(spark, target):
    return {r.order_id: r.s for r in orders_state.read_merged(spark, target).collect()}


def test_a_stop_before_publishing_loses_nothing(spark, tmp_path, monkeypatch):
    target = str(tmp_path / "orders")
    orders_state.merge_orders(spark, target, rows(spark, [(f"k{i}", "created", i) for i in range(10)]))
    before = current(spark, target)
    second = rows(spark, [("k3", "shipped", 19), ("k3", "delivered", 20), ("k42", "created", 21)])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patched:
        patched.setattr(orders_state, "_publish", stop)
        with pytest.raises(RuntimeError):
            orders_state.merge_orders(spark, target, second)
    assert current(spark, target) == before
    for _ in range(2):
        orders_state.merge_orders(spark, target, second)
        assert current(spark, target) == {**before, "k3": "delivered", "k42": "created"}


def test_a_growing_table_gets_more_buckets(spark, tmp_path):
    target = str(tmp_path / "orders")
    for step in range(3):
        batch = rows(spark, [(f"k{i}", f"s{step}", 100 * step + i) for i in range(50 * step, 50 * step + 60)])
        orders_state.merge_orders(spark, target, batch, bucket_bytes=500)
    assert len(orders_state._manifest(spark, target)["folders"]) > 2
    assert current(spark, target) == {f"k{i}": f"s{min(2, i // 50)}" for i in range(160)}


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_seller_cancellation_share_matches_pandas(spark, scale):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    raw = pd.read_parquet(os.path.join(folder, "orders_raw.parquet"))
    current = raw.groupby("order_id", sort=False).tail(1)
    status = current.set_index("order_id").order_status.str.strip().str.lower()
    pairs = pd.read_parquet(os.path.join(folder, "order_items_raw.parquet"))[["order_id", "seller_id"]]
    pairs = pairs.drop_duplicates()
    pairs = pairs[pairs.order_id.isin(status.index)]
    pairs = pairs.assign(s=pairs.order_id.map(status))
    expected = {}
    for seller, g in pairs.groupby("seller_id"):
        canceled, unavailable = int((g.s == "canceled").sum()), int((g.s == "unavailable").sum())
        expected[seller] = (len(g), canceled, unavailable, (canceled + unavailable) / len(g))
    got = {r.seller_id: (r.orders, r.canceled, r.unavailable, r.share)
           for r in orders_state.seller_cancellation_share(spark, folder).collect()}
    assert got == expected
