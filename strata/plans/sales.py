"""Sales analytics over the published star schema.

Every job takes ``(spark, source)``: ``source`` is a folder of raw tables
(the warehouse is derived lazily from it) or a ``Warehouse`` over a store.

Order lines are skewed: one best-selling product or seller may hold a large
share of all lines.  Jobs therefore aggregate lines to the grain they need
(per order, per product, per seller) before joining, so a hot key is folded
to one row per map task by partial aggregation instead of flowing through a
join.  Money is summed exactly as two-decimal amounts (see
``strata.functions.money``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from strata.functions.money import MONEY, as_money, line_total
from strata.operators.joins import broadcast_if_small
from strata.operators.quantiles import exact_median
from strata.plans.warehouse import Warehouse


def warehouse(spark: SparkSession, source) -> Warehouse:
    return source if isinstance(source, Warehouse) else Warehouse.from_raw(spark, source)


def month_of(ts: str) -> F.Column:
    return F.trunc(F.to_date(F.col(ts)), "month")


def order_months(wh: Warehouse) -> DataFrame:
    return wh.fact_orders.select("order_id", "customer_id", month_of("order_purchase_timestamp").alias("month"),
                                 F.to_date("order_purchase_timestamp").alias("day"))


def order_states(wh: Warehouse) -> DataFrame:
    """(customer_id, customer_state) from the raw customers, repeats removed.

    Orders whose customer id has no row, or only null states, find no state.
    """
    customers = wh.raw_table("customers_raw")
    return customers.where(F.col("customer_state").isNotNull()).select(
        "customer_id", "customer_state").distinct()


def product_categories(wh: Warehouse) -> DataFrame:
    """Distinct (product_id, English category) rows of the product dimension."""
    return wh.dim_products.select("product_id", F.col("product_category_name_english").alias("category")).distinct()


def monthly_revenue(spark: SparkSession, source) -> DataFrame:
    """Orders, lines, revenue and freight per purchase month (lines without an order drop out)."""
    wh = warehouse(spark, source)
    per_order = wh.fact_order_items.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(as_money("price")).alias("revenue"),
        F.sum(as_money("freight_value")).alias("freight"),
    )
    joined = per_order.join(order_months(wh), "order_id")
    return joined.groupBy("month").agg(
        F.countDistinct("order_id").alias("orders"),
        F.sum("items").cast("bigint").alias("items"),
        F.sum("revenue").cast("double").alias("revenue"),
        F.sum("freight").cast("double").alias("freight"),
    )


def daily_revenue_running_total(spark: SparkSession, source) -> DataFrame:
    """Revenue (price plus freight) per purchase day and its running total.

    The running total is a window over days; its single partition holds one
    row per calendar day, a size set by the calendar rather than the data.
    """
    wh = warehouse(spark, source)
    per_order = wh.fact_order_items.groupBy("order_id").agg(F.sum(line_total()).alias("revenue"))
    daily = per_order.join(order_months(wh), "order_id").groupBy("day").agg(F.sum("revenue").alias("revenue"))
    running = F.sum("revenue").over(Window.orderBy("day").rowsBetween(Window.unboundedPreceding, 0))
    return daily.select(
        "day", F.col("revenue").cast("double").alias("revenue"), running.cast("double").alias("running_revenue")
    )


def orders_moving_average(spark: SparkSession, source) -> DataFrame:
    """Orders per day from the first to the last purchase day, empty days as 0, with a 7-day trailing mean."""
    wh = warehouse(spark, source)
    per_day = wh.fact_orders.groupBy(F.to_date("order_purchase_timestamp").alias("day")).agg(
        F.count(F.lit(1)).alias("orders"))
    span = per_day.agg(F.min("day").alias("lo"), F.max("day").alias("hi"))
    calendar = span.select(F.explode(F.sequence("lo", "hi", F.expr("INTERVAL 1 DAY"))).alias("day"))
    days = calendar.join(per_day, "day", "left").select("day", F.coalesce("orders", F.lit(0)).cast("bigint").alias("orders"))
    trailing = Window.orderBy("day").rowsBetween(-6, 0)
    return days.select("day", "orders", F.avg("orders").over(trailing).alias("avg_7d"))


def _lines_with_state(wh: Warehouse) -> DataFrame:
    """Order lines joined to their order (month, customer) and the customer's state."""
    lines = wh.fact_order_items.select("order_id", "product_id", "seller_id", "price", "freight_value")
    return lines.join(order_months(wh), "order_id").join(order_states(wh), "customer_id")


def revenue_rollup_state_month(spark: SparkSession, source) -> DataFrame:
    """Revenue and distinct orders per customer state and month, with state subtotals and a grand total.

    ``level`` is 0 for (state, month), 1 for state subtotals, 2 for the total.
    """
    wh = warehouse(spark, source)
    per_order = wh.fact_order_items.groupBy("order_id").agg(F.sum(line_total()).alias("revenue"))
    orders = per_order.join(order_months(wh), "order_id").join(order_states(wh), "customer_id")
    rolled = orders.rollup("customer_state", "month").agg(
        F.grouping_id().alias("gid"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.select(level.cast("int").alias("level"), "customer_state", "month", "orders", "revenue")


def revenue_cube_category_state(spark: SparkSession, source) -> DataFrame:
    """Lines and revenue (price) over every combination of English category and customer state.

    Lines are first folded to (state, product) so the cube runs over a small
    aggregate; ``by_category``/``by_state`` tell which columns are grouped.
    """
    wh = warehouse(spark, source)
    lines = _lines_with_state(wh)
    per_product = lines.groupBy("customer_state", "product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(as_money("price")).alias("revenue"))
    with_cat = per_product.join(product_categories(wh), "product_id")
    cubed = with_cat.cube("category", "customer_state").agg(
        F.grouping("category").alias("gc"), F.grouping("customer_state").alias("gs"),
        F.sum("items").cast("bigint").alias("items"), F.sum("revenue").cast("double").alias("revenue"))
    return cubed.select(
        (F.col("gc") == 0).alias("by_category"), (F.col("gs") == 0).alias("by_state"),
        "category", "customer_state", "items", "revenue")


def state_flow_matrix(spark: SparkSession, source) -> DataFrame:
    """Lines, distinct orders and revenue from each seller state to each customer state."""
    wh = warehouse(spark, source)
    lines = _lines_with_state(wh)
    per_seller_order = lines.groupBy("seller_id", "customer_state", "order_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(line_total()).alias("revenue"))
    sellers = broadcast_if_small(wh.dim_sellers.select("seller_id", "seller_state"))
    flows = per_seller_order.join(sellers, "seller_id")
    return flows.groupBy("seller_state", "customer_state").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.countDistinct("order_id").alias("orders"),
        F.sum("revenue").cast("double").alias("revenue"))


def seller_monthly_activity(spark: SparkSession, source) -> DataFrame:
    """Each seller's lines and revenue (price) per active month, with the previous active month.

    The window per seller holds one row per active month, bounded by the
    calendar however many lines a seller has.
    """
    wh = warehouse(spark, source)
    lines = wh.fact_order_items.select("order_id", "seller_id", "price").join(
        order_months(wh).select("order_id", "month"), "order_id")
    monthly = lines.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("items"), F.sum(as_money("price")).cast("double").alias("revenue"))
    prev = F.lag("month").over(Window.partitionBy("seller_id").orderBy("month"))
    return monthly.select("seller_id", "month", "items", "revenue", prev.alias("previous_month"))


def payment_mix(spark: SparkSession, source) -> DataFrame:
    """Payments, distinct orders and value per payment type, with each type's share of all value."""
    wh = warehouse(spark, source)
    per_type = wh.fact_payments.groupBy("payment_type_id").agg(
        F.count(F.lit(1)).alias("payments"),
        F.countDistinct("order_id").alias("orders"),
        F.sum(as_money("payment_value")).alias("value"))
    total = per_type.select(F.sum("value")).scalar()
    return per_type.select(
        "payment_type_id", "payments", "orders", F.col("value").cast("double").alias("value"),
        (F.col("value").cast("double") / total.cast("double")).alias("share"))


def installments_distribution(spark: SparkSession, source) -> DataFrame:
    """Credit card payments per number of installments: count, mean and exact total value."""
    wh = warehouse(spark, source)
    card = wh.fact_payments.where(F.col("payment_type_id") == 3)
    return card.groupBy("payment_installments").agg(
        F.count(F.lit(1)).alias("payments"),
        F.avg("payment_value").alias("mean_value"),
        F.sum(as_money("payment_value")).cast("double").alias("value"))


def freight_share_by_category(spark: SparkSession, source) -> DataFrame:
    """Lines, price, freight and freight's share of price plus freight per English category."""
    wh = warehouse(spark, source)
    per_product = wh.fact_order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum(as_money("price")).alias("price"),
        F.sum(as_money("freight_value")).alias("freight"))
    per_cat = per_product.join(product_categories(wh), "product_id").groupBy("category").agg(
        F.sum("items").cast("bigint").alias("items"),
        F.sum("price").alias("price"), F.sum("freight").alias("freight"))
    whole = F.col("price") + F.col("freight")
    return per_cat.select(
        "category", "items", F.col("price").cast("double").alias("price"),
        F.col("freight").cast("double").alias("freight"),
        F.when(whole == 0, None).otherwise(F.col("freight").cast("double") / whole.cast("double")).alias("freight_share"))


def payment_item_reconciliation(spark: SparkSession, source) -> DataFrame:
    """Per order in lines or payments: line total, paid total and their difference (exact)."""
    wh = warehouse(spark, source)
    items = wh.fact_order_items.groupBy("order_id").agg(F.sum(line_total()).alias("items_total"))
    paid = wh.fact_payments.groupBy("order_id").agg(F.sum(as_money("payment_value")).alias("paid_total"))
    both = items.join(paid, "order_id", "full")
    return both.select(
        "order_id", F.col("items_total").cast("double").alias("items_total"),
        F.col("paid_total").cast("double").alias("paid_total"),
        (F.col("paid_total") - F.col("items_total")).cast("double").alias("difference"))


def _top_n(df: DataFrame, group: str, order: list, n: int) -> DataFrame:
    """The first ``n`` rows per group.  Spark folds ``row_number() <= n`` into a
    per-partition group limit before the shuffle, so a large group sends at
    most ``n`` rows per map task."""
    rank = F.row_number().over(Window.partitionBy(group).orderBy(*order))
    return df.withColumn("rank", rank).where(F.col("rank") <= n)


def top_sellers_by_state(spark: SparkSession, source) -> DataFrame:
    """The ten sellers with the highest revenue (price) in each seller state."""
    wh = warehouse(spark, source)
    per_seller = wh.fact_order_items.groupBy("seller_id").agg(
        F.sum(as_money("price")).alias("revenue"), F.count(F.lit(1)).alias("items"))
    ranked = _top_n(per_seller.join(wh.dim_sellers.select("seller_id", "seller_state"), "seller_id"),
                    "seller_state", [F.desc("revenue"), F.asc("seller_id")], 10)
    return ranked.select("seller_state", F.col("rank").cast("int").alias("rank"), "seller_id",
                         F.col("revenue").cast("double").alias("revenue"), "items")


def top_products_per_category(spark: SparkSession, source) -> DataFrame:
    """The five products with most lines in each English category (ties: revenue, then id)."""
    wh = warehouse(spark, source)
    per_product = wh.fact_order_items.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("items"), F.sum(as_money("price")).alias("revenue"))
    with_cat = per_product.join(product_categories(wh), "product_id")
    ranked = _top_n(with_cat, "category", [F.desc("items"), F.desc("revenue"), F.asc("product_id")], 5)
    return ranked.select("category", F.col("rank").cast("int").alias("rank"), "product_id", "items",
                         F.col("revenue").cast("double").alias("revenue"))


def top_categories_per_month(spark: SparkSession, source) -> DataFrame:
    """The three English categories with the highest revenue (price) per purchase month."""
    wh = warehouse(spark, source)
    lines = wh.fact_order_items.select("order_id", "product_id", "price").join(
        order_months(wh).select("order_id", "month"), "order_id")
    per_product = lines.groupBy("month", "product_id").agg(F.sum(as_money("price")).alias("revenue"))
    cats = product_categories(wh).where(F.col("category").isNotNull())
    per_cat = per_product.join(cats, "product_id").groupBy("month", "category").agg(
        F.sum("revenue").alias("revenue"))
    ranked = _top_n(per_cat, "month", [F.desc("revenue"), F.asc("category")], 3)
    return ranked.select("month", F.col("rank").cast("int").alias("rank"), "category",
                         F.col("revenue").cast("double").alias("revenue"))


__all__ = [
    "monthly_revenue", "daily_revenue_running_total", "orders_moving_average", "revenue_rollup_state_month",
    "revenue_cube_category_state", "state_flow_matrix", "seller_monthly_activity", "payment_mix",
    "installments_distribution", "freight_share_by_category", "payment_item_reconciliation",
    "top_sellers_by_state", "top_products_per_category", "top_categories_per_month", "MONEY",
]


VOUCHER = 4  # payment type code of vouchers


def payment_voucher_split(spark: SparkSession, source) -> DataFrame:
    """Orders paid at least partly by voucher: voucher count and value against the line total.

    Payments and lines are each folded to one row per order before the
    join; money is summed exactly.  ``gap`` is all paid value minus the
    order's price plus freight (null when the order has no published line).
    """
    wh = warehouse(spark, source)
    voucher = F.col("payment_type_id") == VOUCHER
    paid = wh.fact_payments.groupBy("order_id").agg(
        F.count(F.when(voucher, 1)).alias("voucher_payments"),
        F.sum(F.when(voucher, as_money("payment_value"))).alias("voucher_value"),
        F.sum(F.when(~voucher, as_money("payment_value"))).alias("other_value"),
        F.sum(as_money("payment_value")).alias("paid")).where(F.col("voucher_payments") > 0)
    items = wh.fact_order_items.groupBy("order_id").agg(F.sum(line_total()).alias("line_total"))
    joined = paid.join(items, "order_id", "left")
    return joined.select(
        "order_id", "voucher_payments", F.col("voucher_value").cast("double").alias("voucher_value"),
        F.coalesce(F.col("other_value"), F.lit(0)).cast("double").alias("other_value"),
        F.col("line_total").cast("double").alias("line_total"),
        (F.col("paid") - F.col("line_total")).cast("double").alias("gap"))


def seller_shipping_sla_monthly(spark: SparkSession, source) -> DataFrame:
    """Per seller and purchase month: lines, lines handed to the carrier after their shipping limit, and the rate.

    Each row also carries the seller's previous active month and its late
    rate.  Lines are joined to their order (an evenly spread key) and folded
    to (seller, month) by partial aggregation, so a seller with a large
    share of all lines is one row per month before the window; the window
    then holds one row per active month of a seller.
    """
    wh = warehouse(spark, source)
    orders = wh.fact_orders.select("order_id", month_of("order_purchase_timestamp").alias("month"),
                                   "order_delivered_carrier_date")
    lines = wh.fact_order_items.select("order_id", "seller_id", "shipping_limit_date").join(orders, "order_id")
    late = F.col("order_delivered_carrier_date") > F.col("shipping_limit_date")
    monthly = lines.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.count(F.when(late, 1)).alias("late_lines"))
    rated = monthly.withColumn("late_rate", F.col("late_lines") / F.col("lines"))
    before = Window.partitionBy("seller_id").orderBy("month")
    return rated.select("seller_id", "month", "lines", "late_lines", "late_rate",
                        F.lag("month").over(before).alias("previous_month"),
                        F.lag("late_rate").over(before).alias("previous_late_rate"))


def freight_per_kilogram_by_route(spark: SparkSession, source) -> DataFrame:
    """Freight per kilogram of product weight from each seller state to each customer state.

    Lines whose product has a positive weight count.  Lines are first folded
    to (seller, customer state, product) with their count and exact freight
    (a hot product is one row per map task), then meet the product weight and
    the seller state, each one row per key.
    """
    wh = warehouse(spark, source)
    folded = _lines_with_state(wh).groupBy("seller_id", "customer_state", "product_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(as_money("freight_value")).alias("freight"))
    weights = broadcast_if_small(wh.dim_products.where(F.col("product_weight_g") > 0).select(
        "product_id", "product_weight_g").distinct())
    sellers = broadcast_if_small(wh.dim_sellers.select("seller_id", "seller_state"))
    routes = folded.join(weights, "product_id").join(sellers, "seller_id").groupBy(
        "seller_state", "customer_state").agg(
        F.sum("lines").cast("bigint").alias("lines"),
        F.sum("freight").cast("double").alias("freight"),
        (F.sum(F.col("lines") * F.col("product_weight_g")) / F.lit(1000.0)).alias("weight_kg"))
    return routes.withColumn("freight_per_kg", F.col("freight") / F.col("weight_kg"))


def seller_first_sale_cohorts(spark: SparkSession, source) -> DataFrame:
    """Sellers grouped by the purchase month of their first sale, with their activity in each later month.

    Per (cohort month, month): active sellers of the cohort, their lines and
    exact price revenue.  Lines are folded to one row per (seller, month)
    first, so a seller with a large share of all lines is a handful of rows
    by the time cohorts are formed.
    """
    wh = warehouse(spark, source)
    lines = wh.fact_order_items.select("order_id", "seller_id", "price").join(
        order_months(wh).select("order_id", "month"), "order_id")
    seller_months = lines.groupBy("seller_id", "month").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(as_money("price")).alias("revenue"))
    first = seller_months.groupBy("seller_id").agg(F.min("month").alias("cohort_month"))
    cohorts = seller_months.join(first, "seller_id").groupBy("cohort_month", "month").agg(
        F.count(F.lit(1)).alias("sellers"), F.sum("lines").cast("bigint").alias("lines"),
        F.sum("revenue").cast("double").alias("revenue"))
    return cohorts.select(
        "cohort_month", "month", F.months_between("month", "cohort_month").cast("int").alias("months_since"),
        "sellers", "lines", "revenue")


# Lower limits of the price bands, in currency units; the last band is open.
PRICE_BAND_LIMITS = (0.0, 50.0, 100.0, 200.0, 500.0)


def price_band(price: str = "price") -> F.Column:
    """Label of the band a price falls in, e.g. ``50-100`` or ``500+``; null for a null price."""
    col = F.col(price)
    expr = None
    for low, high in zip(PRICE_BAND_LIMITS[:-1], PRICE_BAND_LIMITS[1:]):
        cond = col < F.lit(high)
        label = F.lit(f"{low:g}-{high:g}")
        expr = F.when(cond, label) if expr is None else expr.when(cond, label)
    return expr.when(col.isNotNull(), F.lit(f"{PRICE_BAND_LIMITS[-1]:g}+"))


def category_price_bands(spark: SparkSession, source) -> DataFrame:
    """Lines and exact revenue per English category and price band.

    Lines are folded to (product, band) first, so a best-selling product is
    one row per map task before it meets its category.
    """
    wh = warehouse(spark, source)
    folded = wh.fact_order_items.select("product_id", price_band().alias("band"), "price").groupBy(
        "product_id", "band").agg(F.count(F.lit(1)).alias("lines"), F.sum(as_money("price")).alias("revenue"))
    banded = folded.join(product_categories(wh), "product_id").groupBy("category", "band").agg(
        F.sum("lines").cast("bigint").alias("lines"), F.sum("revenue").cast("double").alias("revenue"))
    return banded


# A product is an outlier when its weight is more than this many median
# absolute deviations from its category's median weight.
OUTLIER_DEVIATIONS = 5.0


def _median_outliers(values: DataFrame, group: list[str]) -> DataFrame:
    """Rows of ``values`` (``value`` column) far from their group's exact median, in MADs.

    Adds ``median``, ``mad`` and ``deviations``; keeps rows whose group has
    a positive MAD and that lie more than ``OUTLIER_DEVIATIONS`` MADs away.
    """
    keyed = values.withColumn("_group", F.struct(*group))
    medians = exact_median(keyed, "_group", "value").select("_group", F.col("median"))
    deviations = keyed.join(medians, "_group").withColumn("_dev", F.abs(F.col("value") - F.col("median")))
    mads = exact_median(deviations, "_group", "_dev").select("_group", F.col("median").alias("mad"))
    scored = deviations.join(mads, "_group").where(F.col("mad") > 0).withColumn(
        "deviations", F.col("_dev") / F.col("mad"))
    return scored.where(F.col("deviations") > OUTLIER_DEVIATIONS).drop("_group", "_dev")


def _categorised_products(wh) -> DataFrame:
    return wh.dim_products.where(F.col("product_category_name_english").isNotNull()).select(
        "product_id", F.col("product_category_name_english").alias("category"), "product_weight_g",
        "product_length_cm", "product_height_cm", "product_width_cm").distinct()


def product_dimension_outliers(spark: SparkSession, source) -> DataFrame:
    """Products whose weight is far from their English category's typical weight.

    Typical is the category's exact median weight, spread its median
    absolute deviation (MAD); a product is returned when the MAD is positive
    and its weight lies more than ``OUTLIER_DEVIATIONS`` MADs from the
    median.  Both medians come from ``exact_median``, so a category holding
    most products is never gathered in one task.
    """
    products = _categorised_products(warehouse(spark, source)).where(F.col("product_weight_g").isNotNull())
    out = _median_outliers(products.select("product_id", "category", F.col("product_weight_g").alias("value")),
                           ["category"])
    return out.select("product_id", "category", F.col("value").alias("weight_g"),
                      F.col("median").alias("median_g"), F.col("mad").alias("mad_g"), "deviations")


def product_size_outliers(spark: SparkSession, source) -> DataFrame:
    """Products whose length, height or width is far from their category's typical value.

    The weight test of ``product_dimension_outliers`` applied per
    (category, dimension): one row per product and outlying dimension.
    """
    products = _categorised_products(warehouse(spark, source))
    long = products.select("product_id", "category", F.explode(F.array(
        F.struct(F.lit("length_cm").alias("dimension"), F.col("product_length_cm").alias("value")),
        F.struct(F.lit("height_cm").alias("dimension"), F.col("product_height_cm").alias("value")),
        F.struct(F.lit("width_cm").alias("dimension"), F.col("product_width_cm").alias("value")),
    )).alias("d")).select("product_id", "category", "d.dimension", "d.value").where(F.col("value").isNotNull())
    out = _median_outliers(long, ["category", "dimension"])
    return out.select("product_id", "category", "dimension", "value", "median", "mad", "deviations")


def category_seasonality(spark: SparkSession, source) -> DataFrame:
    """Share of each English category's revenue (price) that falls in each calendar month, over all years.

    Lines are folded to (product, calendar month) before meeting their
    category; the share is computed over at most twelve rows per category.
    """
    wh = warehouse(spark, source)
    lines = wh.fact_order_items.select("order_id", "product_id", "price").join(
        wh.fact_orders.select("order_id", F.month("order_purchase_timestamp").alias("calendar_month")), "order_id")
    folded = lines.groupBy("product_id", "calendar_month").agg(F.sum(as_money("price")).alias("revenue"))
    monthly = folded.join(product_categories(wh), "product_id").groupBy("category", "calendar_month").agg(
        F.sum("revenue").alias("revenue"))
    total = F.sum("revenue").over(Window.partitionBy("category")).cast("double")
    return monthly.select("category", "calendar_month", F.col("revenue").cast("double").alias("revenue"),
                          (F.col("revenue").cast("double") / total).alias("share"))
