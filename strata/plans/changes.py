"""Bring the published tables up to date by changing only what differs.

A refresh rebuilds the star schema from the cleaned tables, but most of its
rows are those of the day before.  Here each published table is compared with
its new contents; files without a changed key stay as they are, and the
changed keys are listed for jobs that follow the tables.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.plans.gold import GOLD_CLUSTER_KEYS
from strata.session import run_concurrently
from strata.sources.kept_table import KeptTable


def update_published(spark: SparkSession, root: str, tables: dict[str, DataFrame]) -> DataFrame:
    """Update the tables below ``root`` to new contents, side by side, each by its cluster key.

    Returns (name, key, change, rows_before, rows_after) per changed key.  In a
    first run the tables are written whole, and every key is an insert.
    """
    def update(name: str, df: DataFrame) -> DataFrame:
        table = KeptTable(spark, f"{root}/{name}", GOLD_CLUSTER_KEYS[name])
        if not table.versions():
            table.replace(df.limit(0))
        changes = table.update_to(df)
        return changes.select(F.lit(name).alias("name"), F.col(table.key).cast("string").alias("key"), "change", "rows_before", "rows_after")

    return reduce(DataFrame.unionAll, run_concurrently([lambda name=name, df=df: update(name, df) for name, df in tables.items()]))
