"""Basket analysis: products bought together.

A basket is the set of distinct products among one order's published lines.
Pair counts are output-sized (every pair that shares a basket is a result
row); frequent itemsets and association rules use Spark ML's parallel
FP-growth; the co-purchase graph feeds PageRank and connected components.
"""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.operators.graph import connected_components, pagerank
from strata.plans.sales import warehouse
from strata.session import scratch_folder, written

# Share of baskets a set of products must appear in to be frequent.
MIN_SUPPORT = 0.0005
# Least confidence of a reported association rule.
MIN_CONFIDENCE = 0.1


def basket_items(wh) -> DataFrame:
    """Distinct (order_id, product_id) of the published lines."""
    return wh.fact_order_items.select("order_id", "product_id").distinct()


def pair_counts(items: DataFrame) -> DataFrame:
    """Baskets per unordered pair of different products (product_a < product_b)."""
    a = items.select("order_id", F.col("product_id").alias("product_a"))
    b = items.select("order_id", F.col("product_id").alias("product_b"))
    pairs = a.join(b, "order_id").where(F.col("product_a") < F.col("product_b"))
    return pairs.groupBy("product_a", "product_b").agg(F.count(F.lit(1)).alias("orders"))


def product_pair_copurchase(spark: SparkSession, source) -> DataFrame:
    """How many orders contain each pair of different products."""
    return pair_counts(basket_items(warehouse(spark, source)))


def _mined(spark: SparkSession, wh, min_support: float = MIN_SUPPORT) -> tuple[DataFrame, int]:
    """Frequent sets with their basket counts, mined once and written, and the number of baskets."""
    folder = scratch_folder(spark, "itemsets")
    baskets = written(basket_items(wh).groupBy("order_id").agg(F.collect_set("product_id").alias("items")), f"{folder}/baskets")
    total = baskets.count()
    if not total:
        return baskets.select("items", F.lit(0).cast("long").alias("baskets")), 0
    # A set is frequent when it is in at least ceil(min_support * B) baskets;
    # the threshold is handed over half a basket below that count so float
    # rounding cannot move it.
    min_count = max(1, math.ceil(min_support * total))
    model = FPGrowth(itemsCol="items", minSupport=(min_count - 0.5) / total).fit(baskets)
    sets = model.freqItemsets.select(F.array_sort("items").alias("items"), F.col("freq").alias("baskets"))
    return written(sets, f"{folder}/frequent"), total


def frequent_itemsets(spark: SparkSession, source) -> DataFrame:
    """Every set of products in at least 0.05% of baskets, with its basket count and support."""
    sets, total = _mined(spark, warehouse(spark, source))
    return sets.select("items", F.size("items").cast("int").alias("size"), "baskets",
                       (F.col("baskets") / F.lit(total)).alias("support"))


def association_rules(spark: SparkSession, source) -> DataFrame:
    """Rules X -> y from frequent sets, with basket count of X plus y, confidence and lift.

    Every subset of a frequent set is frequent too, so the counts of X and of
    y are found among the same sets.
    """
    sets, total = _mined(spark, warehouse(spark, source))
    rules = sets.where(F.size("items") > 1).select("baskets", "items", F.explode("items").alias("consequent")).select(
        F.array_remove("items", F.col("consequent")).alias("antecedent"), "consequent", "baskets")
    antecedents = sets.select(F.col("items").alias("antecedent"), F.col("baskets").alias("with_antecedent"))
    consequents = sets.where(F.size("items") == 1).select(
        F.col("items")[0].alias("consequent"), F.col("baskets").alias("with_consequent"))
    confidence = F.col("baskets") / F.col("with_antecedent")
    return rules.join(antecedents, "antecedent").join(consequents, "consequent").where(confidence >= MIN_CONFIDENCE).select(
        "antecedent", "consequent", "baskets", confidence.alias("confidence"),
        (confidence * F.lit(total) / F.col("with_consequent")).alias("lift"))


def product_copurchase_pagerank(spark: SparkSession, source) -> DataFrame:
    """PageRank and degree of products in the graph of pairs weighted by shared orders."""
    pairs = pair_counts(basket_items(warehouse(spark, source)))
    edges = pairs.select(F.col("product_a").alias("src"), F.col("product_b").alias("dst"),
                         F.col("orders").cast("double").alias("weight"))
    ranks = pagerank(edges)
    degree = edges.select(F.col("src").alias("id")).union(edges.select(F.col("dst").alias("id"))).groupBy(
        "id").agg(F.count(F.lit(1)).alias("degree"))
    return ranks.join(degree, "id").select(F.col("id").alias("product_id"), "rank", "degree")


def product_copurchase_components(spark: SparkSession, source) -> DataFrame:
    """Connected groups of products linked by shared baskets, labelled by their least product id.

    Within a basket every product is linked to the basket's least product
    (a star), which connects the same products as linking every pair while
    producing one edge per line instead of one per pair.
    """
    items = basket_items(warehouse(spark, source))
    anchor = items.groupBy("order_id").agg(F.min("product_id").alias("dst"))
    edges = items.join(anchor, "order_id").select(F.col("product_id").alias("src"), "dst")
    nodes = items.select(F.col("product_id").alias("id")).distinct()
    labels = connected_components(nodes, edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("component_size"))
    return labels.join(sizes, "label").select(
        F.col("id").alias("product_id"), F.col("label").alias("component"), "component_size")
