"""Reading raw tables stored as one Parquet dataset per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.sources.feeds import RAW_TABLES


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Read ``<source_dir>/<name>.parquet`` (a file or a folder of files)."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


class RawTables:
    """Lazy access to the nine raw feed tables under one folder."""

    def __init__(self, spark: SparkSession, source_dir: str):
        self.spark = spark
        self.source_dir = source_dir
        self._frames: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._frames:
            self._frames[name] = read_table(self.spark, self.source_dir, name)
        return self._frames[name]

    def all(self) -> dict[str, DataFrame]:
        return {name: self[name] for name in RAW_TABLES}
