"""Reports that bring orders, sellers, payments and reviews together."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import ORDER_STATUS_CODES, PAYMENT_TYPE_CODES
from strata.functions.money import as_money
from strata.plans.sales import month_of, warehouse


def _label(code: str, codes: dict[str, int]) -> F.Column:
    return F.create_map(*[x for label, number in codes.items() for x in (F.lit(number), F.lit(label))])[F.col(code)]


def order_overview(spark: SparkSession, source) -> DataFrame:
    """One wide row per published order: customer, lines, payments and reviews.

    Lines, payments and reviews are each folded to one row per order before
    they are joined, so none multiplies another.
    """
    wh = warehouse(spark, source)
    customers = wh.raw_table("customers_raw").groupBy("customer_id").agg(
        F.min("customer_unique_id").alias("customer_unique_id"), F.min("customer_state").alias("customer_state"))
    lines = wh.fact_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.countDistinct("seller_id").alias("sellers"),
        F.sum(as_money("price") + as_money("freight_value")).cast("double").alias("items_total"))
    payments = wh.fact_payments.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("payments"), F.array_sort(F.collect_set(_label("payment_type_id", PAYMENT_TYPE_CODES))).alias("payment_types"),
        F.sum(as_money("payment_value")).cast("double").alias("paid_total"))
    reviews = wh.fact_reviews.groupBy("order_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score"))
    orders = wh.fact_orders.join(customers, "customer_id", "left")
    for part in (lines, payments, reviews):
        orders = orders.join(part, "order_id", "left")

    def count(name: str) -> F.Column:
        return F.coalesce(name, F.lit(0).cast("long")).alias(name)

    return orders.select(
        "order_id", "customer_unique_id", "customer_state", _label("order_status_id", ORDER_STATUS_CODES).alias("order_status"),
        "order_purchase_timestamp", count("items"), count("sellers"), "items_total", count("payments"),
        F.coalesce("payment_types", F.array().cast("array<string>")).alias("payment_types"), "paid_total", count("reviews"), "mean_score")


def seller_review_trend_monthly(spark: SparkSession, source) -> DataFrame:
    """Each seller's reviews and mean score per purchase month, with the change since the previous month that has any."""
    wh = warehouse(spark, source)
    sellers = wh.fact_order_items.select("order_id", "seller_id").distinct()
    orders = wh.fact_orders.select("order_id", month_of("order_purchase_timestamp").alias("month"))
    monthly = wh.fact_reviews.select("order_id", "review_score").join(orders, "order_id").join(sellers, "order_id").groupBy(
        "seller_id", "month").agg(F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score"))
    # One row per seller and month, so a seller's window is bounded by the calendar.
    order = Window.partitionBy("seller_id").orderBy("month")
    return monthly.select("seller_id", "month", "reviews", "mean_score", F.lag("month").over(order).alias("previous_month"),
                          (F.col("mean_score") - F.lag("mean_score").over(order)).alias("score_change"))


def seller_score_at_purchase(spark: SparkSession, source) -> DataFrame:
    """For every order and seller, the seller's reviews created before the purchase, and their mean score.

    Reviews of earlier days come from running totals with one row per seller
    and day, and those of the day itself from the few times at which reviews
    were created on it; a seller with very many orders is spread over days.
    """
    wh = warehouse(spark, source)
    sellers = wh.fact_order_items.select("order_id", "seller_id").distinct()
    created = wh.fact_reviews.where(F.col("review_creation_date").isNotNull()).join(sellers, "order_id").groupBy(
        "seller_id", F.col("review_creation_date").alias("created")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("review_score").alias("total")).withColumn("day", F.to_date("created"))
    bought = wh.fact_orders.select("order_id", "order_purchase_timestamp").join(sellers, "order_id").withColumn(
        "day", F.to_date("order_purchase_timestamp"))
    none = F.lit(0).cast("long")
    days = created.select("seller_id", "day", "n", "total").union(
        bought.select("seller_id", "day", none, none)).groupBy("seller_id", "day").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    before = Window.partitionBy("seller_id").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    earlier = days.select("seller_id", "day", F.sum("n").over(before).alias("n0"), F.sum("total").over(before).alias("t0"))
    times = bought.select("seller_id", "day", "order_purchase_timestamp").distinct()
    same_day = times.join(created, ["seller_id", "day"]).where(F.col("created") < F.col("order_purchase_timestamp")).groupBy(
        "seller_id", "order_purchase_timestamp").agg(F.sum("n").alias("n1"), F.sum("total").alias("t1"))
    joined = bought.join(earlier, ["seller_id", "day"]).join(same_day, ["seller_id", "order_purchase_timestamp"], "left")
    prior = F.coalesce("n0", none) + F.coalesce("n1", none)
    total = F.coalesce("t0", none) + F.coalesce("t1", none)
    return joined.select("order_id", "seller_id", "order_purchase_timestamp", prior.alias("prior_reviews"),
                         F.when(prior > 0, total / prior).alias("prior_mean_score"))
