"""File layout: cluster a table by key and size its files.

Clustering range-partitions rows by the cluster key and sorts each
partition, so every written file holds a sorted, disjoint key range and
readers skip files with Parquet min/max statistics.  Rows of one key stay in
one file, except a key that alone holds more rows than a file should: such
hot keys are found first and split over several files by a salt, so no single
task has to write a third of the table.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.index import ranked
from strata.operators.joins import estimated_bytes
from strata.session import scratch_folder, written
from strata.sources import fs

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Of stored tables: ids are random text, which takes half the space this way.
COMPRESSION = "zstd"

# Rows written on trial to measure how many bytes a row takes in a file.
TRIAL_ROWS = 50_000

# Groups of keys whose rows are counted together, to find keys that are larger than a file.
KEY_GROUPS = 4096


def stored_row_bytes(df: DataFrame) -> float:
    """Bytes that a row of ``df`` takes in a Parquet file, measured on a trial write of its first rows."""
    spark = df.sparkSession
    path = f"{scratch_folder(spark, 'trial')}/rows"
    rows = written(df.limit(TRIAL_ROWS), path).count()
    size = sum(f.size for f in fs.data_files(spark, path, ".parquet"))
    fs.delete(spark, path)
    return max(1.0, size / max(1, rows))


def fits_one_file(df: DataFrame, target_bytes: int = TARGET_FILE_BYTES) -> bool:
    """Whether ``df`` is far below the size of one file, even if the optimizer's estimate is some way off."""
    return estimated_bytes(df) <= target_bytes // 4


def rows_by_key_group(df: DataFrame, keys: list[str]) -> dict[int, int]:
    """Rows per group of keys.  Only the key columns are read, and few numbers are shuffled."""
    return {r["_group"]: r["count"] for r in df.groupBy(_key_group(keys).alias("_group")).count().collect()}


def _key_group(keys: list[str]) -> Column:
    return F.pmod(F.xxhash64(*keys), F.lit(KEY_GROUPS))


def large_keys(df: DataFrame, keys: list[str], groups: dict[int, int], rows_per_file: int) -> DataFrame | None:
    """Keys with more rows than a file, as ``_hot_<key>``, and ``_splits``, the files each needs; None if no group is that large.

    Each of these keys fills a file of its own, so the list is bounded by the
    file count, not by the data.
    """
    large = [g for g, rows in groups.items() if rows > rows_per_file]
    if not large:
        return None
    counts = df.where(_key_group(keys).isin(large)).groupBy(*keys).agg(F.count(F.lit(1)).alias("_rows")).where(F.col("_rows") > rows_per_file)
    return counts.select(*[F.col(k).alias(f"_hot_{k}") for k in keys], F.ceil(F.col("_rows") / F.lit(rows_per_file)).cast("int").alias("_splits"))


def dealt_by_key(df: DataFrame, key: str, target_bytes: int = TARGET_FILE_BYTES) -> DataFrame | None:
    """Stored rows in partitions of one key range each, as large as a file.

    Steps that filter, project or keep one row per key leave such partitions in
    place, so their result can be written as a clustered table without moving
    rows again.  None if the rows fit one file, or if a key is larger than one.
    """
    if fits_one_file(df, target_bytes):
        return None
    total_bytes, groups = estimated_bytes(df), rows_by_key_group(df, [key])
    rows_per_file = max(1, math.ceil(sum(groups.values()) * target_bytes / total_bytes))
    hot = large_keys(df, [key], groups, rows_per_file)
    if hot is not None and not hot.isEmpty():
        return None
    return df.repartitionByRange(math.ceil(total_bytes / target_bytes), key)


def cluster(
    df: DataFrame,
    keys: list[str],
    num_files: int | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    total_bytes: int | None = None,
) -> DataFrame:
    """Range-partition ``df`` by ``keys`` into sorted, key-disjoint partitions.

    ``num_files`` defaults to what ``target_bytes`` allows, using
    ``total_bytes`` when the caller knows the stored size and the measured
    size of some rows otherwise.
    """
    if num_files is None and total_bytes is None and fits_one_file(df, target_bytes):
        # One sorted file needs neither key statistics nor range sampling.
        return df.repartition(1).sortWithinPartitions(*keys)
    groups = rows_by_key_group(df, keys)
    total_rows = sum(groups.values())
    if total_rows == 0:
        return df.coalesce(1)
    if total_bytes is None:
        total_bytes = total_rows * stored_row_bytes(df)
    num_files = num_files or math.ceil(total_bytes / target_bytes)
    rows_per_file = max(1, math.ceil(total_rows * target_bytes / total_bytes))
    hot = large_keys(df, keys, groups, rows_per_file)
    found = hot.collect() if hot is not None else []
    if not found:
        return df.repartitionByRange(num_files, *keys).sortWithinPartitions(*keys)
    hot = df.sparkSession.createDataFrame(found, hot.schema)
    same = reduce(lambda a, b: a & b, [df[k].eqNullSafe(hot[f"_hot_{k}"]) for k in keys])
    salt = F.when(F.col("_splits").isNull(), F.lit(0)).otherwise(F.pmod(F.xxhash64(*[df[c] for c in df.columns]), F.col("_splits")))
    laid = df.join(F.broadcast(hot), same, "left").withColumn("_salt", salt)
    return laid.repartitionByRange(num_files, *keys, "_salt").sortWithinPartitions(*keys, "_salt").select(*df.columns)


def cluster_by_two(df: DataFrame, first: str, second: str, num_files: int) -> DataFrame:
    """Deal rows into ``num_files`` equal partitions so that filters on either column skip most of them.

    The rows are cut into about sqrt(num_files) strips by ``first``, and each
    strip into files by ``second``.  A value of ``first`` then lies in the files
    of one strip, and a value of ``second`` in one file of each strip.  Both cuts
    use exact ranks, so frequent values don't make a file larger.  With fewer
    rows than files, each row gets its own.
    """
    total = df.count()
    files = max(1, min(num_files, total))
    strips = max(1, round(math.sqrt(files)))

    def slot(rank: str) -> F.Column:
        return F.floor(F.col(rank) * files / F.lit(max(1, total))).cast("int")

    # Strips end where files end, so ranks within (strip, second) never put two strips into a file.
    by_first = ranked(df, [first], "_rank").withColumn("_strip", F.floor(slot("_rank") * strips / F.lit(files))).drop("_rank")
    placed = ranked(by_first, ["_strip", second], "_rank").withColumn("_file", slot("_rank"))
    return placed.repartitionById(files, "_file").sortWithinPartitions("_rank").select(*df.columns)
