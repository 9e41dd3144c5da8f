"""Checked publication, facts stored by order, two cluster keys and buyers over any period."""

from datetime import timedelta

import pandas as pd
import pytest
from pyspark.sql import functions as F

from strata.operators.layout import cluster_by_two
from strata.plans import activity, gold, publication, sales, silver, stored_by_order
from strata.plans.customers import person_orders
from strata.plans.maintenance import cluster_orders_by_time
from strata.plans.warehouse import Warehouse
from strata.sources import fs
from strata.sources.tables import RawTables
from tests.conftest import data_dir


def test_only_a_candidate_that_keeps_its_grain_is_published(spark, small_dir):
    rows = publication.gold_checked_publish(spark, small_dir).toPandas()
    tables = {n: gold.star_schema(silver.cleaned_tables(spark, RawTables(spark, small_dir).all()))[n].toPandas() for n in publication.GRAIN}
    first, second = (rows[rows.candidate == c].set_index("name") for c in (1, 2))
    assert len(first) == len(second) == 10
    for name, key in publication.GRAIN.items():
        counts = tables[name].groupby(key, dropna=False).size() if key else pd.Series([1])
        assert second.rows[name] == len(tables[name]) and second.repeated_keys[name] == (counts > 1).sum()
    assert second.repeated_keys.sum() > 0 and not second.published.any()
    assert first.published.nunique() == 1 and first.published.iloc[0] == (first.repeated_keys.sum() == 0)
    if first.published.all():
        assert (second.current_rows == first.rows).all() and (first.current_rows == first.rows).all()


def test_refused_draft_leaves_readers_their_version(spark, small_dir, tmp_store):
    clean = silver.cleaned_tables(spark, {n: df.distinct() for n, df in RawTables(spark, small_dir).all().items()})
    clean = {**clean, "sellers_clean": clean["sellers_clean"].dropDuplicates(["seller_id"]),
             "products_clean": clean["products_clean"].dropDuplicates(["product_id"])}
    assert all(published for _, _, _, published, _ in publication.publish_checked(tmp_store, clean))
    before = tmp_store.current("gold", "dim_sellers")
    twice = {**clean, "sellers_clean": clean["sellers_clean"].union(clean["sellers_clean"])}
    outcome = {name: (repeats, published) for name, _, repeats, published, _ in publication.publish_checked(tmp_store, twice)}
    assert outcome["dim_sellers"] == (clean["sellers_clean"].count(), False) and outcome["fact_orders"] == (0, False)
    assert tmp_store.current("gold", "dim_sellers") == before and fs.exists(spark, before)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_facts_by_order_hold_every_row(spark, folder):
    source = data_dir(folder)
    found = stored_by_order.facts_stored_by_order(spark, source).toPandas().set_index("order_id")
    assert found.index.is_unique and found.group_no.between(0, 63).all()
    wh = Warehouse.from_raw(spark, source)
    for name, count in zip(gold.FACTS, ("order_rows", "item_rows", "payment_rows", "review_rows")):
        expected = getattr(wh, name).toPandas().groupby("order_id").size()
        assert found[count][found[count] > 0].to_dict() == expected.to_dict()


def test_joins_of_stored_facts_do_not_shuffle(spark, small_dir, tmp_store):
    wh = Warehouse.from_raw(spark, small_dir)
    stored = stored_by_order.store_by_order(tmp_store, {name: getattr(wh, name) for name in gold.FACTS}, buckets=8)
    by_order = wh.with_tables(stored)
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        joined = stored["fact_orders"].join(stored["fact_order_items"], "order_id").join(stored["fact_payments"], "order_id")
        assert "Exchange" not in joined._jdf.queryExecution().executedPlan().toString()
        revenue = sales.monthly_revenue(spark, by_order)
        plan = revenue._jdf.queryExecution().executedPlan().toString()
        assert "SortMergeJoin" in plan and "Exchange" not in plan[plan.index("SortMergeJoin"):]
        assert sorted(revenue.collect()) == sorted(sales.monthly_revenue(spark, wh).collect())
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)


def test_two_cluster_keys_both_skip_files(spark):
    source = data_dir("sf0.01")
    files = cluster_orders_by_time(spark, source).toPandas()
    orders = Warehouse.from_raw(spark, source).fact_orders.toPandas()
    assert len(files) == 64 and files.rows.sum() == len(orders) and files.rows.max() - files.rows.min() <= 1
    for low, high, column in (("min_order_id", "max_order_id", "order_id"), ("min_purchase", "max_purchase", "order_purchase_timestamp")):
        inside = sum(((orders[column] > f[low]) & (orders[column] < f[high])).sum() for _, f in files.iterrows())
        assert inside / len(orders) <= 9


def test_two_cluster_keys_with_few_rows_and_one_frequent_value(spark):
    few = cluster_by_two(spark.range(5).selectExpr("id as a", "-id as b"), "a", "b", 64)
    assert [len(part) for part in few.rdd.glom().collect()] == [1] * 5
    same = spark.range(3000).selectExpr("if(id % 3 = 0, null, 7) as a", "id as b")
    parts = cluster_by_two(same, "a", "b", 10).rdd.glom().collect()
    assert [len(part) for part in parts] == [300] * 10 and sorted(r.b for part in parts for r in part) == list(range(3000))
    assert cluster_by_two(same.limit(0), "a", "b", 4).count() == 0


def test_rolling_buyers_are_near_the_exact_number(spark):
    source = data_dir("sf0.1")
    rows = activity.active_buyers_rolling(spark, source).toPandas().sort_values("day")
    orders = person_orders(Warehouse.from_raw(spark, source)).select(
        F.to_date("order_purchase_timestamp").alias("day"), F.col("customer_unique_id").alias("person")).toPandas()
    assert list(rows.day) == list(pd.date_range(orders.day.min(), orders.day.max()).date)
    for row in rows.itertuples():
        period = orders[(orders.day <= row.day) & (orders.day > row.day - timedelta(days=30))]
        exact = period.person.nunique()
        assert row.orders == len(period) and abs(row.buyers - exact) <= (1 if exact < 20 else exact * 0.05)


def test_summaries_answer_any_period(spark):
    orders = spark.sql("""SELECT * FROM VALUES ('a', TIMESTAMP_NTZ '2018-01-01 10:00:00'), ('a', TIMESTAMP_NTZ '2018-01-04 10:00:00'),
        ('b', TIMESTAMP_NTZ '2018-01-04 11:00:00') AS t(customer_unique_id, order_purchase_timestamp)""")
    days = activity.daily_buyers(orders)
    day = orders.selectExpr("DATE '2018-01-01' AS d").first().d
    assert tuple(activity.buyers_between(days, day, day + timedelta(days=3)).first()) == (3, 2)
    assert tuple(activity.buyers_between(days, day + timedelta(days=1), day + timedelta(days=2)).first()) == (0, 0)
    assert [(r.orders, r.buyers) for r in activity.rolling_buyers(days, 2).orderBy("day").collect()] == [(1, 1), (1, 1), (0, 0), (2, 2)]
    assert activity.rolling_buyers(days.limit(0)).count() == 0
