"""Different buyers over any period, from one stored summary per day.

A person who buys on several days must count once, so daily counts can't be
added up.  Each day keeps a sketch of its buyers instead, of at most 16 KB;
sketches of any days merge into one with the same error (0.8% standard
deviation).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F

from strata.plans.customers import person_orders
from strata.plans.sales import warehouse
from strata.session import scratch_folder, written

# The sketch has 2 ** 14 registers.
SKETCH_BITS = 14


def daily_buyers(orders: DataFrame) -> DataFrame:
    """Per purchase day: its orders, and a sketch of the persons who placed them."""
    return orders.groupBy(F.to_date("order_purchase_timestamp").alias("day")).agg(
        F.count("*").alias("orders"), F.hll_sketch_agg("customer_unique_id", SKETCH_BITS).alias("people"))


def buyers_between(days: DataFrame, first: date, last: date) -> DataFrame:
    """One row: orders and estimated different buyers from ``first`` to ``last``, both included."""
    return _merged(days.where(F.col("day").between(first, last)).groupBy())


def _merged(days: GroupedData) -> DataFrame:
    return days.agg(F.coalesce(F.sum("orders"), F.lit(0)).alias("orders"),
                    F.coalesce(F.hll_sketch_estimate(F.hll_union_agg("people")), F.lit(0)).alias("buyers"))


def rolling_buyers(days: DataFrame, length: int = 30) -> DataFrame:
    """For every calendar day between the first and the last: orders and buyers of the ``length`` days that end there."""
    span = days.agg(F.min("day").alias("first"), F.max("day").alias("last"))
    calendar = span.where("first IS NOT NULL").select(F.explode(F.sequence("first", "last")).alias("day"))
    # A summary counts for its own day and those after it: ``length`` small rows a day, whatever the number of orders.
    counted = days.select(F.explode(F.sequence("day", F.date_add("day", length - 1))).alias("day"), "orders", "people")
    return _merged(calendar.join(counted, "day", "left").groupBy("day"))


def active_buyers_rolling(spark: SparkSession, source) -> DataFrame:
    """Orders and different buyers of the last 30 days, for every day."""
    days = written(daily_buyers(person_orders(warehouse(spark, source))), f"{scratch_folder(spark, 'buyers')}/days")
    return rolling_buyers(days)
