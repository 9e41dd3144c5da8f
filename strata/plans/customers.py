"""Person-level analytics: spend, recency/frequency/monetary, gaps, cohorts.

An order carries an order-level ``customer_id``; the person behind it is the
``customer_unique_id`` found through the id map (the distinct pairs of the
raw customers).  Orders whose customer id is not in the map drop out.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.clock import micros_between
from strata.functions.money import line_total
from strata.functions.text import squash_spaces
from strata.functions.unicode import fold_accents
from strata.operators.quantiles import exact_median
from strata.operators.sequence import previous_in_order
from strata.plans import gold
from strata.plans.sales import product_categories, warehouse


def person_orders(wh) -> DataFrame:
    """Published orders with their person id (``customer_unique_id``)."""
    return wh.fact_orders.join(wh.id_map, "customer_id")


def customer_orders_by_person(spark: SparkSession, source) -> DataFrame:
    """Orders and spend per person and city, translating order customer ids to person ids first."""
    wh = warehouse(spark, source)
    return gold.customer_orders(wh.fact_orders, wh.dim_customers, wh.fact_order_items, wh.id_map)


def customer_rfm(spark: SparkSession, source) -> DataFrame:
    """Recency (days to the day after the last purchase), frequency and exact monetary value per person.

    Only orders with at least one line count.  The reference day comes from
    a scalar subquery over all published orders.
    """
    wh = warehouse(spark, source)
    per_order = wh.fact_order_items.groupBy("order_id").agg(F.sum(line_total()).alias("spent"))
    orders = person_orders(wh).join(per_order, "order_id")
    reference_day = wh.fact_orders.select(
        F.date_add(F.max(F.to_date("order_purchase_timestamp")), 1)).scalar()
    per_person = orders.groupBy("customer_unique_id").agg(
        F.max("order_purchase_timestamp").alias("last_purchase"),
        F.countDistinct("order_id").alias("frequency"),
        F.sum("spent").cast("double").alias("monetary"))
    return per_person.select(
        "customer_unique_id", "last_purchase",
        F.datediff(reference_day, F.to_date("last_purchase")).cast("int").alias("recency_days"),
        "frequency", "monetary")


def customer_order_gaps(spark: SparkSession, source) -> DataFrame:
    """For every order of a person, the previous order and the days since it.

    Orders are sequenced per person by purchase time, then order id, with a
    range-partitioned ordered pass, so a person with a huge share of all
    orders is spread over many tasks instead of one window partition.
    """
    wh = warehouse(spark, source)
    orders = person_orders(wh).select("customer_unique_id", "order_id", "order_purchase_timestamp")
    seq = previous_in_order(orders, "customer_unique_id", ["order_purchase_timestamp", "order_id"],
                            carry=["order_id", "order_purchase_timestamp"])
    elapsed = micros_between("prev_order_purchase_timestamp", "order_purchase_timestamp")
    return seq.select(
        "customer_unique_id", "order_id", "order_purchase_timestamp",
        F.col("prev_order_id").alias("previous_order_id"),
        (elapsed / F.lit(86_400_000_000.0)).alias("days_since_previous"))


def repeat_customer_rate(spark: SparkSession, source) -> DataFrame:
    """Buying persons, those with two or more distinct orders, and their share."""
    wh = warehouse(spark, source)
    per_person = person_orders(wh).groupBy("customer_unique_id").agg(F.countDistinct("order_id").alias("n"))
    summary = per_person.agg(
        F.count(F.lit(1)).alias("persons"),
        F.count(F.when(F.col("n") >= 2, 1)).alias("repeat_persons"))
    return summary.select("persons", "repeat_persons",
                          (F.col("repeat_persons") / F.col("persons")).alias("repeat_rate"))


def customer_cohort_retention(spark: SparkSession, source) -> DataFrame:
    """Share of each first-purchase-month cohort still buying k months later."""
    wh = warehouse(spark, source)
    active = person_orders(wh).select(
        "customer_unique_id", F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month")).distinct()
    cohorts = active.groupBy("customer_unique_id").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    offsets = active.join(cohorts, "customer_unique_id").select(
        "cohort", F.months_between("month", "cohort").cast("int").alias("offset"), "customer_unique_id")
    counts = offsets.groupBy("cohort", "offset").agg(F.countDistinct("customer_unique_id").alias("active"))
    return counts.join(sizes, "cohort").select(
        "cohort", "offset", "cohort_size", "active", (F.col("active") / F.col("cohort_size")).alias("retention"))


def distinct_buyers_per_category(spark: SparkSession, source) -> DataFrame:
    """Exact distinct persons and orders per English category (null is its own category)."""
    wh = warehouse(spark, source)
    lines = wh.fact_order_items.select("order_id", "product_id").distinct()
    cats = wh.dim_products.select("product_id", F.col("product_category_name_english").alias("category")).distinct()
    orders = person_orders(wh).select("order_id", "customer_unique_id")
    per_order_cat = lines.join(cats, "product_id").select("order_id", "category").distinct()
    paired = per_order_cat.join(orders, "order_id")
    return paired.groupBy("category").agg(
        F.countDistinct("customer_unique_id").alias("buyers"), F.countDistinct("order_id").alias("orders"))


# Relative standard deviation asked of the distinct-count sketch.  The
# HyperLogLog++ sketch counts exactly below its sparse threshold and stays
# well inside 5% above it at this setting.
BUYERS_SKETCH_RSD = 0.01


def distinct_buyers_per_day_approx(spark: SparkSession, source) -> DataFrame:
    """Orders (exact) and distinct buying persons (HyperLogLog++ sketch) per purchase day."""
    wh = warehouse(spark, source)
    orders = person_orders(wh).select(F.to_date("order_purchase_timestamp").alias("day"), "customer_unique_id")
    return orders.groupBy("day").agg(
        F.count(F.lit(1)).alias("orders"),
        F.approx_count_distinct("customer_unique_id", BUYERS_SKETCH_RSD).alias("buyers"))


def normalized_city(column: str) -> F.Column:
    """City key: trimmed, inner blanks squashed, lower case, accents removed."""
    return fold_accents(F.lower(squash_spaces(F.col(column))))


def customers_by_city_normalized(spark: SparkSession, source) -> DataFrame:
    """Distinct persons per state and normalised city, so spelling variants do not split a city."""
    wh = warehouse(spark, source)
    customers = wh.raw_table("customers_raw").where(
        F.col("customer_city").isNotNull() & F.col("customer_state").isNotNull())
    keyed = customers.select("customer_state", "customer_unique_id",
                             normalized_city("customer_city").alias("city")).distinct()
    return keyed.groupBy("customer_state", "city").agg(F.countDistinct("customer_unique_id").alias("persons"))


_MICROS_PER_DAY = 86_400_000_000.0


def repeat_purchase_interval_by_category(spark: SparkSession, source) -> DataFrame:
    """Days until a person buys again in the same English category: count, mean and exact median.

    Per (person, category) the distinct orders are sequenced by purchase
    time, then order id, with the range-partitioned ordered pass, so a
    person or category holding a large share of orders is split over many
    tasks; the median comes from ``exact_median``, which never gathers a
    category in one task.  Gaps are whole microseconds, so the mean and
    median are exact before the conversion to days.  Products without an
    English category are left out.
    """
    wh = warehouse(spark, source)
    buys = person_orders(wh).select("customer_unique_id", "order_id", "order_purchase_timestamp").join(
        wh.fact_order_items.select("order_id", "product_id"), "order_id").join(
        product_categories(wh).where(F.col("category").isNotNull()), "product_id").select(
        "customer_unique_id", "category", "order_id", "order_purchase_timestamp").distinct()
    keyed = buys.withColumn("_key", F.to_json(F.struct("customer_unique_id", "category")))
    seq = previous_in_order(keyed, "_key", ["order_purchase_timestamp", "order_id"],
                            carry=["order_purchase_timestamp"])
    gaps = seq.where(F.col("prev_order_purchase_timestamp").isNotNull()).select(
        "category", micros_between("prev_order_purchase_timestamp", "order_purchase_timestamp").alias("gap_us"))
    sums = gaps.groupBy("category").agg(F.sum("gap_us").alias("total_us"))
    medians = exact_median(gaps, "category", "gap_us")
    return medians.join(sums, "category").select(
        "category", F.col("n").alias("repeats"),
        (F.col("total_us") / F.col("n") / F.lit(_MICROS_PER_DAY)).alias("mean_days"),
        (F.col("median") / F.lit(_MICROS_PER_DAY)).alias("median_days"))
