"""Dense integer ids for the distinct values of a column, computed without the driver.

Spark ML's string indexers gather every distinct value on the driver, which
breaks once a column holds hundreds of millions of ids.  Here the distinct
values stay distributed: they are checkpointed in the shared work folder
(so partitions are fixed and a retried task numbers its rows the same way),
each partition numbers its own rows, and per-partition offsets come from a
running sum over one row per partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir, scratch_folder, written

# monotonically_increasing_id packs the partition index above bit 33 and the
# row's position within its partition below it.
_ROW_BITS = 33


def dense_ids(df: DataFrame, column: str, id_col: str) -> DataFrame:
    """(``column``, ``id_col``): ids 0..n-1, one per distinct non-null value of ``column``.

    The offsets table holds one row per partition of the distinct values, so
    broadcasting it is bounded by the partition count, not by the data.
    Ids are ints, as Spark ML's recommenders require.
    """
    ensure_checkpoint_dir(df.sparkSession)
    values = df.select(column).where(F.col(column).isNotNull()).distinct().checkpoint()
    numbered = values.withColumn("_mono", F.monotonically_increasing_id())
    return _joined_up(numbered, id_col).select(column, F.col(id_col).cast("int"))


def _joined_up(numbered: DataFrame, id_col: str) -> DataFrame:
    """Turn ``_mono``, which numbers the rows of each partition, into numbers without gaps."""
    parts = numbered.withColumn("_part", F.shiftright("_mono", _ROW_BITS))
    sizes = parts.groupBy("_part").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset"))
    row = F.col("_mono").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    return parts.join(F.broadcast(offsets), "_part").withColumn(id_col, F.col("_offset") + row).drop("_part", "_mono", "_offset")


def ranked(df: DataFrame, order: list[str], rank_col: str) -> DataFrame:
    """Add each row's place (0..n-1) in the order of some columns; equal rows take any order.

    The ordered rows are stored once, so that later reads see the same places.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # A hash of the whole row lets frequent values spread over several ranges.
    spread = df.withColumn("_tie", F.xxhash64(*df.columns))
    sorted_rows = spread.repartitionByRange(n, *order, "_tie").sortWithinPartitions(*order, "_tie").drop("_tie")
    numbered = sorted_rows.withColumn("_mono", F.monotonically_increasing_id())
    return _joined_up(written(numbered, f"{scratch_folder(df.sparkSession, 'ranked')}/rows"), rank_col)
