"""Review analytics: response times, scores by category and seller, text statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.clock import micros_between
from strata.functions.text import squash_spaces, words
from strata.operators.joins import broadcast_if_small
from strata.operators.quantiles import exact_median
from strata.operators.similar import similar_groups
from strata.plans.delivery import elapsed
from strata.plans.sales import product_categories, warehouse


def review_response_time(spark: SparkSession, source) -> DataFrame:
    """Per review score: answered reviews, mean and max hours to answer, and negative durations."""
    wh = warehouse(spark, source)
    answered = wh.fact_reviews.where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull())
    hours = elapsed("review_creation_date", "review_answer_timestamp", 3_600_000_000.0)
    timed = answered.select("review_score", hours.alias("hours"))
    return timed.groupBy("review_score").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("hours").alias("mean_hours"),
        F.max("hours").alias("max_hours"), F.count(F.when(F.col("hours") < 0, 1)).alias("negative"))


def _score_summary(reviews_by_group: DataFrame, group: str) -> DataFrame:
    """Distinct reviews, mean score and low-score share per group.

    Input rows are distinct (group, review_id, review_score), so a review in
    two groups counts once in each.
    """
    return reviews_by_group.groupBy(group).agg(
        F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("mean_score"),
        (F.count(F.when(F.col("review_score") <= 2, 1)) / F.count(F.lit(1))).alias("low_share"))


def review_score_by_category(spark: SparkSession, source) -> DataFrame:
    """Mean score, review count and low-score share per English category of the reviewed order's lines."""
    wh = warehouse(spark, source)
    order_cats = wh.fact_order_items.select("order_id", "product_id").distinct().join(
        product_categories(wh), "product_id").select("order_id", "category").distinct()
    reviews = wh.fact_reviews.select("review_id", "order_id", "review_score")
    per = reviews.join(order_cats, "order_id").select("category", "review_id", "review_score").distinct()
    return _score_summary(per, "category")


def seller_review_scores(spark: SparkSession, source) -> DataFrame:
    """Mean score and low-score share per seller with a line in the reviewed order."""
    wh = warehouse(spark, source)
    order_sellers = wh.fact_order_items.select("order_id", "seller_id").distinct()
    reviews = wh.fact_reviews.select("review_id", "order_id", "review_score")
    per = reviews.join(order_sellers, "order_id").select("seller_id", "review_id", "review_score").distinct()
    return _score_summary(per, "seller_id")


def normalized_message(column: str = "review_comment_message") -> F.Column:
    """Lower case, surrounding white space removed, inner runs made one space."""
    return F.lower(squash_spaces(F.col(column)))


def review_duplicate_messages(spark: SparkSession, source) -> DataFrame:
    """Normalised messages written under two or more review ids, with their review and order counts."""
    wh = warehouse(spark, source)
    raw = wh.raw_table("order_reviews_raw").where(
        F.col("review_id").isNotNull() & F.col("review_comment_message").isNotNull())
    texts = raw.select(normalized_message().alias("message"), "review_id", "order_id").where(F.col("message") != "")
    grouped = texts.groupBy("message").agg(
        F.countDistinct("review_id").alias("reviews"), F.countDistinct("order_id").alias("orders"))
    return grouped.where(F.col("reviews") >= 2)


def review_word_frequency(spark: SparkSession, source) -> DataFrame:
    """Per word of the review messages: occurrences, reviews using it and their mean score.

    Words are runs of Unicode letters and combining marks, lower-cased;
    repeated whole rows count once.  Occurrences and per-review presence are
    counted by two explodes, so no row identifier is needed.
    """
    wh = warehouse(spark, source)
    rows = wh.raw_table("order_reviews_raw").where(F.col("review_comment_message").isNotNull()).distinct()
    tokens = rows.select("review_score", words(F.col("review_comment_message")).alias("w"))
    occurrences = tokens.select(F.explode("w").alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("occurrences"))
    presence = tokens.select("review_score", F.explode(F.array_distinct("w")).alias("word")).groupBy("word").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("review_score").alias("mean_score"))
    return occurrences.join(presence, "word").select("word", "occurrences", "reviews", "mean_score")


# Least share of common shingles of two messages that count as nearly the same.
SAME_TEXT = 0.5


def shingles(text: F.Column) -> F.Column:
    """Distinct word bigrams of a text (single words for one-word texts)."""
    w = words(text)
    pairs = F.transform(F.arrays_zip(F.slice(w, 1, F.greatest(F.size(w) - 1, F.lit(0))),
                                     F.slice(w, 2, F.size(w))), lambda p: F.concat_ws(" ", p["0"], p["1"]))
    return F.array_distinct(F.when(F.size(w) >= 2, pairs).otherwise(w))


def review_near_duplicates(spark: SparkSession, source) -> DataFrame:
    """Groups of review messages that are nearly the same text.

    Messages are normalised (case, blanks) and deduplicated first, so exact
    copies are one text.  Texts whose word bigrams have a Jaccard similarity
    of at least ``SAME_TEXT`` are linked, and linked texts form a group named
    by its least text.  One row per review whose text is in a group of two or
    more distinct texts.
    """
    wh = warehouse(spark, source)
    raw = wh.raw_table("order_reviews_raw").where(
        F.col("review_id").isNotNull() & F.col("review_comment_message").isNotNull())
    reviews = raw.select("review_id", "order_id", normalized_message().alias("message")).where(F.col("message") != "")
    texts = reviews.select(F.col("message").alias("id")).distinct()
    groups = similar_groups(texts.withColumn("items", shingles(F.col("id"))), SAME_TEXT)
    sizes = groups.groupBy("label").agg(F.count(F.lit(1)).alias("group_texts")).where("group_texts > 1")
    labelled = groups.join(sizes, "label").select(F.col("id").alias("message"), F.col("label").alias("group"), "group_texts")
    return reviews.join(labelled, "message").select("review_id", "order_id", "message", "group", "group_texts")


def review_score_after_late_delivery(spark: SparkSession, source) -> DataFrame:
    """Mean review score by whole days between the estimated and the actual delivery day.

    ``days_late`` is negative for early arrivals and zero on the estimated
    day.  Each published review counts once, joined to its published order;
    the number of distinct orders is reported beside the reviews.
    """
    wh = warehouse(spark, source)
    orders = wh.fact_orders.where(F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", F.datediff(F.to_date("order_delivered_customer_date"),
                               F.to_date("order_estimated_delivery_date")).alias("days_late"))
    scored = wh.fact_reviews.select("order_id", "review_score").join(orders, "order_id")
    return scored.groupBy("days_late").agg(
        F.countDistinct("order_id").alias("orders"), F.count(F.lit(1)).alias("reviews"),
        F.avg("review_score").alias("mean_score"))


def review_reply_speed_by_seller_state(spark: SparkSession, source) -> DataFrame:
    """Reviews answered and hours from creation to answer (exact mean and median) per seller state.

    A review counts once in each state of the sellers of its order.  Lines
    are reduced to distinct (order, seller) pairs before the join, and the
    median comes from ``exact_median``, so a state holding most sellers is
    never gathered in one task.  Times are whole seconds, so mean and median
    are exact before the conversion to hours.
    """
    wh = warehouse(spark, source)
    reviews = wh.fact_reviews.where(
        F.col("review_creation_date").isNotNull() & F.col("review_answer_timestamp").isNotNull()).select(
        "review_id", "order_id",
        F.floor(micros_between("review_creation_date", "review_answer_timestamp") / 1_000_000).alias("secs"))
    sellers = wh.fact_order_items.select("order_id", "seller_id").distinct().join(
        broadcast_if_small(wh.dim_sellers.select("seller_id", "seller_state")), "seller_id")
    pairs = reviews.join(sellers, "order_id").select("review_id", "seller_state", "secs").distinct()
    sums = pairs.groupBy("seller_state").agg(F.sum("secs").alias("total"))
    medians = exact_median(pairs, "seller_state", "secs")
    return medians.join(sums, "seller_state").select(
        "seller_state", F.col("n").alias("reviews"),
        (F.col("total") / F.col("n") / F.lit(3600.0)).alias("mean_hours"),
        (F.col("median") / F.lit(3600.0)).alias("median_hours"))
