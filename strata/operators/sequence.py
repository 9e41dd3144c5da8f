"""Ordered "previous row" per key that stays balanced under key skew.

A window ``lag`` partitioned by key sends every row of a key to one task.
Here rows are range-partitioned on (key, order columns) instead, so a hot
key is cut into several contiguous ranges.  Each task sequences its own
range; the first row of a range then takes its predecessor from the last
row of the nearest non-empty earlier range (one small row per partition).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir


def previous_in_order(
    df: DataFrame, key: str, order: list[str], carry: list[str], num_partitions: int | None = None
) -> DataFrame:
    """Add ``prev_<c>`` for each ``c`` in ``carry``: the value on the row just
    before, within the same ``key``, in ascending ``order`` (null for the
    first row of a key).  ``order`` must make rows of a key distinct.
    """
    spark = df.sparkSession
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_cols = [key, *order]
    ensure_checkpoint_dir(spark)
    # Range bounds are sampled each time a range shuffle runs, so the ranged
    # rows are checkpointed once and both branches below read the same
    # partitioning (this also cuts lineage for retries).
    ranged = df.repartitionByRange(n, *sort_cols).withColumn("_part", F.spark_partition_id()).checkpoint()
    # Within a range partition, rows of one key are contiguous: the window
    # below is partitioned by (range, key), so even a hot key is split
    # across as many tasks as it has ranges.
    within = Window.partitionBy("_part", key).orderBy(*order)
    seq = ranged
    for c in carry:
        seq = seq.withColumn(f"prev_{c}", F.lag(c).over(within))
    seq = seq.withColumn("_first", F.row_number().over(within) == 1)
    # Last row of every range: at most one row per partition.
    last = F.max(F.struct(*[F.col(c) for c in sort_cols], *[F.col(c).alias(f"_c_{c}") for c in carry]))
    tails = ranged.groupBy("_part").agg(last.alias("_tail"))
    prior = Window.orderBy("_part")
    tails = tails.select(F.col("_part"), F.lag("_tail").over(prior).alias("_before"))
    # A range whose predecessor range is empty simply has no row before it.
    fixed = seq.join(F.broadcast(tails), "_part", "left")
    same_key = F.col("_first") & (F.col(f"_before.{key}") == F.col(key))
    for c in carry:
        fixed = fixed.withColumn(
            f"prev_{c}", F.when(same_key, F.col(f"_before._c_{c}")).otherwise(F.col(f"prev_{c}")))
    return fixed.drop("_part", "_first", "_before")
