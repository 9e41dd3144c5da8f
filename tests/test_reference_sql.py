"""Every query with reference SQL returns the same bag of rows as DuckDB running that SQL."""

import math
import os

import duckdb
import pytest

from strata.plans import customers, delivery, layers, overview, quality, reviews, sales, steps
from strata.plans.reference_sql import names, reference_sql
from strata.sources.feeds import RAW_TABLES

JOBS = {
    "select_columns": steps.select_columns,
    "drop_columns": steps.drop_columns,
    "drop_nulls_any": steps.drop_nulls_any,
    "drop_nulls_subset": steps.drop_nulls_subset,
    "encode_category": steps.encode_category,
    "fill_nulls": steps.fill_nulls,
    "cast_timestamps": steps.cast_timestamps,
    "derived_measure": steps.derived_measure,
    "left_lookup_join": steps.left_lookup_join,
    "inner_dimension_join": steps.inner_dimension_join,
    "multiway_join": steps.multiway_join,
    "dedup_by_key": steps.dedup_by_key,
    "group_count": steps.group_count,
    "group_sum": steps.group_sum,
    "group_count_distinct": steps.group_count_distinct,
    "literal_lookup": steps.literal_lookup,
    "table_scan": steps.table_scan,
    "table_overwrite": steps.table_overwrite,
    "silver_orders": layers.silver_orders,
    "silver_customers": layers.silver_customers,
    "silver_geolocation": layers.silver_geolocation,
    "silver_order_items": layers.silver_order_items,
    "silver_payments": layers.silver_payments,
    "silver_reviews": layers.silver_reviews,
    "silver_category_translation": layers.silver_category_translation,
    "silver_products": layers.silver_products,
    "silver_sellers": layers.silver_sellers,
    "dim_customers": layers.dim_customers,
    "dim_products": layers.dim_products,
    "dim_sellers": layers.dim_sellers,
    "dim_location": layers.dim_location,
    "fact_orders": layers.fact_orders,
    "fact_order_items": layers.fact_order_items,
    "fact_payments": layers.fact_payments,
    "fact_reviews": layers.fact_reviews,
    "fct_product_sales": layers.fct_product_sales,
    "fct_customer_orders": layers.fct_customer_orders,
    "monthly_revenue": sales.monthly_revenue,
    "daily_revenue_running_total": sales.daily_revenue_running_total,
    "orders_moving_average": sales.orders_moving_average,
    "revenue_rollup_state_month": sales.revenue_rollup_state_month,
    "revenue_cube_category_state": sales.revenue_cube_category_state,
    "state_flow_matrix": sales.state_flow_matrix,
    "freight_per_kilogram_by_route": sales.freight_per_kilogram_by_route,
    "seller_monthly_activity": sales.seller_monthly_activity,
    "seller_first_sale_cohorts": sales.seller_first_sale_cohorts,
    "payment_mix": sales.payment_mix,
    "installments_distribution": sales.installments_distribution,
    "freight_share_by_category": sales.freight_share_by_category,
    "product_dimension_outliers": sales.product_dimension_outliers,
    "product_size_outliers": sales.product_size_outliers,
    "category_price_bands": sales.category_price_bands,
    "category_seasonality": sales.category_seasonality,
    "payment_item_reconciliation": sales.payment_item_reconciliation,
    "payment_voucher_split": sales.payment_voucher_split,
    "seller_shipping_sla_monthly": sales.seller_shipping_sla_monthly,
    "top_sellers_by_state": sales.top_sellers_by_state,
    "top_products_per_category": sales.top_products_per_category,
    "top_categories_per_month": sales.top_categories_per_month,
    "customer_rfm": customers.customer_rfm,
    "customer_order_gaps": customers.customer_order_gaps,
    "repeat_purchase_interval_by_category": customers.repeat_purchase_interval_by_category,
    "repeat_customer_rate": customers.repeat_customer_rate,
    "customer_cohort_retention": customers.customer_cohort_retention,
    "distinct_buyers_per_category": customers.distinct_buyers_per_category,
    "delivery_times": delivery.delivery_times,
    "late_delivery_by_seller": delivery.late_delivery_by_seller,
    "seller_lead_time": delivery.seller_lead_time,
    "delivery_days_by_state": delivery.delivery_days_by_state,
    "delivery_promise_accuracy_by_state": delivery.delivery_promise_accuracy_by_state,
    "zip_centroids": delivery.zip_centroids,
    "geolocation_outliers": delivery.geolocation_outliers,
    "review_response_time": reviews.review_response_time,
    "review_reply_speed_by_seller_state": reviews.review_reply_speed_by_seller_state,
    "review_score_after_late_delivery": reviews.review_score_after_late_delivery,
    "review_score_by_category": reviews.review_score_by_category,
    "seller_review_scores": reviews.seller_review_scores,
    "review_duplicate_messages": reviews.review_duplicate_messages,
    "order_overview": overview.order_overview,
    "seller_review_trend_monthly": overview.seller_review_trend_monthly,
    "seller_score_at_purchase": overview.seller_score_at_purchase,
    "order_payment_sequence_check": quality.order_payment_sequence_check,
}


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    return tuple((x is None, round(x, 4) if isinstance(x, float) else str(x)) for x in row)


def _same(a, b):
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
    return a == b


def _compare(spark_rows, duck_rows):
    left = sorted((tuple(_norm(x) for x in r) for r in spark_rows), key=_sort_key)
    right = sorted((tuple(_norm(x) for x in r) for r in duck_rows), key=_sort_key)
    assert len(left) == len(right)
    for a, b in zip(left, right):
        assert len(a) == len(b) and all(_same(x, y) for x, y in zip(a, b)), (a, b)


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def scale(request):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], request.param)
    con = duckdb.connect()
    for table in RAW_TABLES:
        con.execute(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{folder}/{table}.parquet')")
    return folder, con


def test_every_sql_has_a_job():
    assert set(names()) <= set(JOBS)


@pytest.mark.parametrize("name", sorted(JOBS))
def test_matches_reference_sql(spark, scale, name):
    if name not in names():
        pytest.skip("no reference SQL")
    folder, con = scale
    df = JOBS[name](spark, folder)
    cur = con.execute(reference_sql(name))
    assert df.columns == [d[0] for d in cur.description]
    _compare(df.collect(), cur.fetchall())
