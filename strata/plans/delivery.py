"""Delivery analytics: lifecycle durations, lateness, distances and zip centroids."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.clock import micros_between
from strata.functions.geo import haversine_km, has_point, inside_country
from strata.operators.joins import broadcast_if_small
from strata.operators.quantiles import exact_median
from strata.plans.sales import order_states, warehouse

DELIVERED = 6
_MICROS_PER_HOUR = 3_600_000_000.0
_MICROS_PER_DAY = 86_400_000_000.0

# Rank accuracy of the percentile sketch: rank error at most n / accuracy.
QUANTILE_ACCURACY = 10_000


def elapsed(start: str, end: str, unit_micros: float) -> F.Column:
    """Fractional time from ``start`` to ``end`` (negative if inverted), from wall clocks."""
    return micros_between(start, end) / F.lit(unit_micros)


def delivery_times_frame(wh) -> DataFrame:
    """Per delivered order: approval hours, carrier/delivery/estimate days and lateness."""
    delivered = wh.fact_orders.where(F.col("order_status_id") == DELIVERED)
    return delivered.select(
        "order_id", "customer_id",
        elapsed("order_purchase_timestamp", "order_approved_at", _MICROS_PER_HOUR).alias("approval_hours"),
        elapsed("order_purchase_timestamp", "order_delivered_carrier_date", _MICROS_PER_DAY).alias("carrier_days"),
        elapsed("order_purchase_timestamp", "order_delivered_customer_date", _MICROS_PER_DAY).alias("delivery_days"),
        elapsed("order_purchase_timestamp", "order_estimated_delivery_date", _MICROS_PER_DAY).alias("estimate_days"),
        (F.to_date("order_delivered_customer_date") > F.to_date("order_estimated_delivery_date")).alias("late"),
    )


def delivery_times(spark: SparkSession, source) -> DataFrame:
    """Lifecycle durations and lateness of every delivered order."""
    return delivery_times_frame(warehouse(spark, source)).drop("customer_id")


def late_delivery_by_seller(spark: SparkSession, source) -> DataFrame:
    """Per seller: delivered orders with a line of theirs, how many were late, and the share."""
    wh = warehouse(spark, source)
    times = delivery_times_frame(wh).select("order_id", "late")
    sellers = wh.fact_order_items.select("order_id", "seller_id").distinct()
    per = sellers.join(times, "order_id")
    return per.groupBy("seller_id").agg(
        F.countDistinct("order_id").alias("delivered_orders"),
        F.countDistinct(F.when(F.col("late"), F.col("order_id"))).alias("late_orders"),
    ).withColumn("late_rate", F.col("late_orders") / F.col("delivered_orders"))


def _delivered_by_state(wh) -> DataFrame:
    times = delivery_times_frame(wh).select("order_id", "customer_id", "delivery_days")
    return times.join(order_states(wh), "customer_id")


def delivery_days_by_state(spark: SparkSession, source) -> DataFrame:
    """Delivered orders, exact mean and exact median delivery days per customer state.

    The median comes from ``exact_median``, which never gathers a whole state
    (one state may hold most orders) into one task.
    """
    wh = warehouse(spark, source)
    delivered = _delivered_by_state(wh)
    means = delivered.groupBy("customer_state").agg(F.avg("delivery_days").alias("mean_days"))
    medians = exact_median(delivered, "customer_state", "delivery_days")
    return medians.join(means, "customer_state").select(
        "customer_state", F.col("n").alias("orders"), "mean_days", F.col("median").alias("median_days"))


def delivery_days_approx_quantiles(spark: SparkSession, source) -> DataFrame:
    """Exact order count and sketched 50th/90th/99th delivery-day percentiles per state.

    ``percentile_approx`` keeps a bounded-size summary per state, so a state
    with most of the orders costs no more memory than a small one; each
    returned value is an observed value within n / 10000 ranks of the target.
    """
    wh = warehouse(spark, source)
    q = F.percentile_approx("delivery_days", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    agg = _delivered_by_state(wh).groupBy("customer_state").agg(F.count(F.lit(1)).alias("orders"), q.alias("q"))
    return agg.select("customer_state", "orders", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def zip_centroids_frame(geolocation_raw: DataFrame) -> DataFrame:
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    points = geolocation_raw.where(has_point(lat, lng) & inside_country(lat, lng)).select(
        "geolocation_zip_code_prefix", "geolocation_lat", "geolocation_lng").distinct()
    return points.groupBy("geolocation_zip_code_prefix").agg(
        F.count(F.lit(1)).alias("points"), F.avg("geolocation_lat").alias("lat"),
        F.avg("geolocation_lng").alias("lng"))


def zip_centroids(spark: SparkSession, source) -> DataFrame:
    """Mean coordinate per zip prefix over distinct in-country sample points."""
    return zip_centroids_frame(warehouse(spark, source).raw_table("geolocation_raw"))


def geolocation_outlier_rows(geolocation_raw: DataFrame) -> DataFrame:
    lat, lng = F.col("geolocation_lat"), F.col("geolocation_lng")
    return geolocation_raw.where(has_point(lat, lng) & ~inside_country(lat, lng))


def customer_seller_distance(spark: SparkSession, source) -> DataFrame:
    """Great-circle km between customer and seller zip centroids for every order line."""
    wh = warehouse(spark, source)
    centroids = zip_centroids_frame(wh.raw_table("geolocation_raw")).select(
        F.col("geolocation_zip_code_prefix").alias("zip"), "lat", "lng")
    customer_zip = wh.raw_table("customers_raw").select(
        "customer_id", F.col("customer_zip_code_prefix").alias("zip")).distinct()
    customer_at = customer_zip.join(centroids, "zip").select(
        "customer_id", F.col("lat").alias("c_lat"), F.col("lng").alias("c_lng"))
    seller_at = wh.dim_sellers.select("seller_id", F.col("seller_zip_code_prefix").alias("zip")).join(
        centroids, "zip").select("seller_id", F.col("lat").alias("s_lat"), F.col("lng").alias("s_lng"))
    lines = wh.fact_order_items.select("order_id", "order_item_id", "seller_id")
    orders = wh.fact_orders.select("order_id", "customer_id").join(customer_at, "customer_id")
    paired = lines.join(orders, "order_id").join(broadcast_if_small(seller_at), "seller_id")
    return paired.select(
        "order_id", "order_item_id", "seller_id",
        haversine_km(F.col("c_lat"), F.col("c_lng"), F.col("s_lat"), F.col("s_lng")).alias("distance_km"))


def geolocation_outliers(spark: SparkSession, source) -> DataFrame:
    """Quarantine geolocation samples outside the country's bounding box; returns the quarantine table."""
    from strata.plans.layers import new_store

    wh = warehouse(spark, source)
    store = new_store(spark, "geo-quarantine")
    store.write(geolocation_outlier_rows(wh.raw_table("geolocation_raw")), "silver", "geolocation_outliers")
    return store.table("silver", "geolocation_outliers")


def seller_lead_time(spark: SparkSession, source) -> DataFrame:
    """Per seller: how fast approved orders reach the carrier, and how often past the shipping limit.

    Each (order, seller) pair counts once.  Its limit is the earliest
    shipping limit among the seller's lines of that order; the hand-over is
    late when the carrier date is after that limit.  Lines are folded to one
    row per pair before the join, so a seller holding a large share of all
    lines reaches the join as one row per order.  Hours are summed as whole
    seconds, so the mean does not depend on the order of addition.
    """
    wh = warehouse(spark, source)
    pairs = wh.fact_order_items.groupBy("order_id", "seller_id").agg(
        F.min("shipping_limit_date").alias("limit_date"))
    orders = wh.fact_orders.select(
        "order_id",
        F.floor(micros_between("order_approved_at", "order_delivered_carrier_date") / 1_000_000).alias("secs"),
        "order_delivered_carrier_date")
    joined = pairs.join(orders, "order_id")
    late = F.col("order_delivered_carrier_date") > F.col("limit_date")
    per_seller = joined.groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("orders"),
        F.sum("secs").alias("secs"),
        F.max("secs").alias("max_secs"),
        F.count(F.when(late, 1)).alias("late_handovers"))
    return per_seller.select(
        "seller_id", "orders",
        (F.col("secs") / F.col("orders") / F.lit(3600.0)).alias("mean_handover_hours"),
        (F.col("max_secs") / F.lit(3600.0)).alias("max_handover_hours"),
        "late_handovers",
        (F.col("late_handovers") / F.col("orders")).alias("late_handover_rate"))


def delivery_promise_accuracy_by_state(spark: SparkSession, source) -> DataFrame:
    """Delivered orders per customer state and whole days between the estimated and actual delivery day.

    ``days_late`` is negative for early arrivals.  Per state this is the full
    distribution of how far the promise was missed, one row per day value.
    """
    wh = warehouse(spark, source)
    orders = wh.fact_orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "customer_id",
        F.datediff(F.to_date("order_delivered_customer_date"),
                   F.to_date("order_estimated_delivery_date")).alias("days_late"))
    return orders.join(order_states(wh), "customer_id").groupBy("customer_state", "days_late").agg(
        F.countDistinct("order_id").alias("orders"))
