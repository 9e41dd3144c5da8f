"""Data-quality reports over the raw tables and quarantine of rejected rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import NO_COMMENT, ORDER_STATUS_CODES, encode_label, parse_wall_clock
from strata.functions.text import is_blank
from strata.operators.dedup import first_row_per_key
from strata.plans.silver import REVIEW_REQUIRED
from strata.sources.feeds import RAW_TABLES
from strata.plans.sales import warehouse
from strata.session import run_concurrently


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def null_profile(name: str, df: DataFrame) -> DataFrame:
    """Per column: rows, nulls, NaNs (double columns) and blanks (string columns), in one scan."""
    types = dict(df.dtypes)
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(df.columns):
        col = F.col(c)
        aggs.append(F.count(F.when(col.isNull(), 1)).alias(f"n{i}"))
        nan = F.count(F.when(F.isnan(col), 1)) if types[c] in ("double", "float") else F.lit(0).cast("bigint")
        aggs.append(nan.alias(f"x{i}"))
        blank = F.count(F.when(is_blank(col), 1)) if types[c] == "string" else F.lit(0).cast("bigint")
        aggs.append(blank.alias(f"b{i}"))
    wide = df.agg(*aggs)
    rows = [F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("nulls"),
                     F.col(f"x{i}").alias("nans"), F.col(f"b{i}").alias("blanks"))
            for i, c in enumerate(df.columns)]
    long = wide.select("rows", F.explode(F.array(*rows)).alias("c"))
    return long.select(F.lit(name).alias("table_name"), "c.column_name", "rows", "c.nulls", "c.nans", "c.blanks")


def raw_null_profile(spark: SparkSession, source) -> DataFrame:
    """Missing, NaN and blank counts per column of every raw table."""
    wh = warehouse(spark, source)
    return _union([null_profile(name, wh.raw_table(name)) for name in RAW_TABLES])


def duplicate_profile(name: str, df: DataFrame) -> DataFrame:
    """Rows, distinct rows, distinct/null keys and keys with conflicting rows (key = first column).

    One scan and two partial aggregations: whole rows are folded to distinct
    rows with their copy counts, those to one row per key with its variant
    count, and a final global aggregate reads every figure off the keys.
    """
    key = df.columns[0]
    distinct_rows = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
    per_key = distinct_rows.groupBy(key).agg(
        F.count(F.lit(1)).alias("_variants"), F.sum("_copies").alias("_rows"))
    has_key = F.col(key).isNotNull()
    totals = per_key.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.sum("_variants"), F.lit(0)).cast("bigint").alias("distinct_rows"),
        F.count(F.when(has_key, 1)).alias("distinct_keys"),
        F.coalesce(F.sum(F.when(~has_key, F.col("_rows"))), F.lit(0)).cast("bigint").alias("null_keys"),
        F.count(F.when(has_key & (F.col("_variants") >= 2), 1)).alias("conflicting_keys"),
    )
    return totals.select(F.lit(name).alias("table_name"), F.lit(key).alias("key_column"), "rows",
                         "distinct_rows", "distinct_keys", "null_keys", "conflicting_keys")


def raw_duplicate_profile(spark: SparkSession, source) -> DataFrame:
    """Repeated rows and conflicting repeated keys in every raw table."""
    wh = warehouse(spark, source)
    return _union([duplicate_profile(name, wh.raw_table(name)) for name in RAW_TABLES])


# References between raw tables: (child table, column, parent table, column).
RELATIONS = (
    ("order_items_raw", "order_id", "orders_raw", "order_id"),
    ("order_items_raw", "product_id", "products_raw", "product_id"),
    ("order_items_raw", "seller_id", "sellers_raw", "seller_id"),
    ("order_payments_raw", "order_id", "orders_raw", "order_id"),
    ("order_reviews_raw", "order_id", "orders_raw", "order_id"),
    ("orders_raw", "customer_id", "customers_raw", "customer_id"),
    ("products_raw", "product_category_name", "product_category_translation_raw", "product_category_name"),
    ("customers_raw", "customer_zip_code_prefix", "geolocation_raw", "geolocation_zip_code_prefix"),
    ("sellers_raw", "seller_zip_code_prefix", "geolocation_raw", "geolocation_zip_code_prefix"),
)


def orphan_references(spark: SparkSession, source) -> DataFrame:
    """Per relation: child rows, null references and references matching no parent value.

    Child references are counted per distinct value first (a partial
    aggregate, so a value held by a large share of rows is one row per map
    task), then matched against the parent's distinct values with one left
    join; each relation scans its child and parent once.
    """
    wh = warehouse(spark, source)
    parts = []
    for child, col, parent, pcol in RELATIONS:
        refs = wh.raw_table(child).groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
        known = wh.raw_table(parent).select(F.col(pcol).alias(col)).where(F.col(col).isNotNull()).distinct()
        matched = refs.join(known.withColumn("_found", F.lit(True)), col, "left")
        parts.append(matched.agg(
            F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("child_rows"),
            F.coalesce(F.sum(F.when(F.col(col).isNull(), F.col("_n"))), F.lit(0)).cast("bigint").alias("null_refs"),
            F.coalesce(F.sum(F.when(F.col(col).isNotNull() & F.col("_found").isNull(), F.col("_n"))),
                       F.lit(0)).cast("bigint").alias("dangling"),
        ).select(F.lit(f"{child}.{col}").alias("relation"), "child_rows", "null_refs", "dangling"))
    return _union(parts)


# ---- rejected rows ------------------------------------------------------------

def _all_present(df: DataFrame, cols: list[str]) -> F.Column:
    types = dict(df.dtypes)
    cond = F.lit(True)
    for c in cols:
        ok = F.col(c).isNotNull()
        if types[c] in ("double", "float"):
            ok = ok & ~F.isnan(F.col(c))
        cond = cond & ok
    return cond


def _missing(df: DataFrame, present: F.Column) -> tuple[DataFrame, DataFrame]:
    flagged = df.withColumn("_ok", present)
    return flagged.where("_ok").drop("_ok"), flagged.where(~F.col("_ok")).drop("_ok")


def _with_reason(df: DataFrame, reason: str) -> DataFrame:
    return df.withColumn("reason", F.lit(reason))


def _copied(df: DataFrame) -> DataFrame:
    """Each row as often as its ``copies`` says, built in short lists so that no row needs one of all its copies."""
    step = 10_000
    blocks = df.withColumn("_from", F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("copies") - 1, F.lit(step).cast("bigint"))))
    size = F.least(F.lit(step), F.col("copies") - F.col("_from")).cast("int")
    return blocks.withColumn("_copy", F.explode(F.array_repeat(F.lit(0), size))).drop("copies", "_from", "_copy")


def _duplicates(complete: DataFrame, raw_cols: list[str], key: str, order: list[str]) -> DataFrame:
    """Complete raw rows that are not their key's survivor.

    The survivor is chosen by the cleaning's own rule over ``order``; one
    copy of the surviving raw row is kept back, every other copy and row of
    the key is removed.  Rows are counted per distinct value first, so a row
    repeated a million times is one row here.
    """
    survivor = first_row_per_key(complete, [key], order).select(
        key, F.struct(*[F.col(c) for c in raw_cols]).alias("_kept"))
    bag = complete.groupBy(*raw_cols).agg(F.count(F.lit(1)).alias("copies"))
    marked = bag.join(survivor, key, "left")
    is_kept = reduce(lambda a, b: a & b, [F.col(c).eqNullSafe(F.col(f"_kept.{c}")) for c in raw_cols])
    out = marked.withColumn("copies", F.col("copies") - F.when(is_kept, 1).otherwise(0)).drop("_kept")
    return _with_reason(_copied(out.where(F.col("copies") > 0).select(*raw_cols, "copies")), "duplicate")


def rejected_rows(raw: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Raw rows the default cleaning removes, per raw table, each with its ``reason``.

    ``missing`` rows fail a missing-value step (an unknown order status
    counts, as its code is null); ``duplicate`` rows are complete but lose
    the one-row-per-key step.  Per table, raw rows = cleaned rows + these.
    """
    out: dict[str, DataFrame] = {}
    for name in ("geolocation_raw", "order_items_raw", "order_payments_raw", "products_raw", "sellers_raw"):
        df = raw[name]
        _, missing = _missing(df, _all_present(df, df.columns))
        out[name] = _with_reason(missing, "missing")

    orders = raw["orders_raw"]
    cols = orders.columns
    coded = orders.withColumn("_code", encode_label("order_status", ORDER_STATUS_CODES))
    kept, missing = _missing(coded, _all_present(coded, [c for c in coded.columns if c != "order_status"]))
    order = [c for c in cols if c not in ("order_id", "order_status")] + ["_code"]
    out["orders_raw"] = _with_reason(missing.drop("_code"), "missing").unionByName(
        _duplicates(kept, cols, "order_id", order))

    customers = raw["customers_raw"]
    cols = customers.columns
    kept, missing = _missing(customers, _all_present(customers, cols))
    order = ["customer_zip_code_prefix", "customer_city", "customer_state", "customer_id"]
    out["customers_raw"] = _with_reason(missing, "missing").unionByName(
        _duplicates(kept, cols, "customer_unique_id", order))

    reviews = raw["order_reviews_raw"]
    cols = reviews.columns
    kept, missing = _missing(reviews, _all_present(reviews, REVIEW_REQUIRED))
    # Order exactly as the cleaning does (filled texts, parsed dates), with
    # the raw texts as final tiebreakers so one raw row is the survivor.
    prepared = kept.select(
        *cols,
        F.coalesce("review_comment_title", F.lit(NO_COMMENT)).alias("_t"),
        F.coalesce("review_comment_message", F.lit(NO_COMMENT)).alias("_m"),
        parse_wall_clock("review_creation_date").alias("_c"),
        parse_wall_clock("review_answer_timestamp").alias("_a"))
    order = ["order_id", "review_score", "_t", "_m", "_c", "_a", "review_comment_title",
             "review_comment_message", "review_creation_date", "review_answer_timestamp"]
    out["order_reviews_raw"] = _with_reason(missing, "missing").unionByName(
        _duplicates(prepared, cols, "review_id", order))
    return out


def rejected_rows_quarantine(spark: SparkSession, source) -> DataFrame:
    """Write removed rows with their reason to quarantine tables; count them per table and reason.

    The eight quarantine tables are written side by side.
    """
    from strata.plans.layers import new_store

    wh = warehouse(spark, source)
    raw = {name: wh.raw_table(name) for name in RAW_TABLES}
    store = new_store(spark, "quarantine")
    rejected = rejected_rows(raw)
    run_concurrently([lambda name=name, df=df: store.write(df, "silver", f"{name}_rejected")
                      for name, df in rejected.items()])
    parts = [store.table("silver", f"{name}_rejected").groupBy("reason").agg(
        F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "reason", "rows")
        for name in rejected]
    return _union(parts)


def order_payment_sequence_check(spark: SparkSession, source) -> DataFrame:
    """Orders whose raw payment sequence numbers do not run 1..n once each.

    Exact repeated rows count once.  ``has_gap``: some number between 1 and
    the highest is missing (or numbering does not start at 1);
    ``has_conflict``: one number carries two different payment rows.  Only
    orders with a gap or a conflict are returned.  Rows are folded to
    distinct rows, then to one row per (order, number), then per order,
    each a partial aggregate.
    """
    wh = warehouse(spark, source)
    payments = wh.raw_table("order_payments_raw").where(
        F.col("order_id").isNotNull() & F.col("payment_sequential").isNotNull()).distinct()
    per_number = payments.groupBy("order_id", "payment_sequential").agg(F.count(F.lit(1)).alias("variants"))
    per_order = per_number.groupBy("order_id").agg(
        F.sum("variants").cast("bigint").alias("payments"),
        F.count(F.lit(1)).alias("sequences"),
        F.min("payment_sequential").alias("first_sequence"),
        F.max("payment_sequential").alias("last_sequence"),
        F.max("variants").alias("most_variants"))
    flagged = per_order.select(
        "order_id", "payments", "sequences", "first_sequence", "last_sequence",
        ((F.col("first_sequence") != 1) | (F.col("last_sequence") != F.col("sequences"))).alias("has_gap"),
        (F.col("most_variants") > 1).alias("has_conflict"))
    return flagged.where(F.col("has_gap") | F.col("has_conflict"))
