"""Exact medians per group without holding a whole group in one task.

Spark's exact ``median`` keeps every distinct value of a group in one
aggregation buffer, so a group holding a third of the data would need a third
of the data in one task's memory.  Here a percentile sketch first brackets
the middle ranks of each group: with rank accuracy A, the sketch values at
ranks 0.5 - 2/A and 0.5 + 2/A are guaranteed to enclose the middle position(s).
Only values inside the bracket (about 4/A of the group) are counted per
distinct value and ranked with a running sum; values below it are just
counted.  Every pass is a partial aggregate or a streaming window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

SKETCH_ACCURACY = 10_000


def exact_median(df: DataFrame, group: str, value: str, accuracy: int = SKETCH_ACCURACY) -> DataFrame:
    """(group, n, median) with the exact median of non-null ``value`` per group.

    The median is the middle value, or the mean of the two middle values for
    an even count.
    """
    data = df.select(group, value).where(F.col(value).isNotNull())
    margin = 2.0 / accuracy
    bracket = data.groupBy(group).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(value, [max(0.0, 0.5 - margin), min(1.0, 0.5 + margin)], accuracy).alias("b"),
        F.min(value).alias("lo_all"), F.max(value).alias("hi_all"))
    # Widen to the group's extremes when the bracket is not strict enough for
    # a tiny group; the guarantee only needs lo <= rank k1 <= k2 <= hi.
    bounds = bracket.select(
        group, "n",
        F.when(F.col("n") * margin < 1, F.col("lo_all")).otherwise(F.col("b")[0]).alias("lo"),
        F.when(F.col("n") * margin < 1, F.col("hi_all")).otherwise(F.col("b")[1]).alias("hi"))
    joined = data.join(bounds, group)
    # Values above the bracket are dropped; values below it collapse into one
    # leading tier-0 row per group, and values inside are counted per
    # distinct value (partial aggregates: a value repeated a billion times is
    # one row per map task).  A running sum over (tier, value) then gives
    # every inside value its global rank range, streaming through a sort
    # instead of holding the bracket in one aggregation buffer.
    v = F.col(value)
    tiered = joined.where(v <= F.col("hi")).select(
        group, "n", F.when(v < F.col("lo"), 0).otherwise(1).alias("_tier"),
        F.when(v >= F.col("lo"), v).alias(value))
    counts = tiered.groupBy(group, "n", "_tier", value).agg(F.count(F.lit(1)).alias("c"))
    running = Window.partitionBy(group).orderBy("_tier", value).rowsBetween(Window.unboundedPreceding, 0)
    ranked = counts.withColumn("upto", F.sum("c").over(running))
    k1 = F.floor((F.col("n") + 1) / 2)
    k2 = F.ceil((F.col("n") + 1) / 2)

    def hit(k: F.Column) -> F.Column:
        return (F.col("_tier") == 1) & (F.col("upto") - F.col("c") < k) & (k <= F.col("upto"))

    picks = ranked.where(hit(k1) | hit(k2)).groupBy(group, "n").agg(
        F.max(F.when(hit(k1), v)).alias("_v1"), F.max(F.when(hit(k2), v)).alias("_v2"))
    return picks.select(group, "n", ((F.col("_v1") + F.col("_v2")) / 2).alias("median"))
