"""The training corpus from raw documents: filter, deduplicate, decontaminate, encode.

``STAGES`` lists the stages in order.  Each takes the session, the documents
that the stage before kept and the folder of the tables, and returns a
DataFrame that is written as Parquet and read again as the next one's input.
All but the last return the columns of ``documents``; ``n_chars`` follows the
text wherever a stage changes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, decontamination, lines, near_duplicates, queries, toxicity
from strata.session import scratch_folder
from strata.sources.tables import read_table


def _counted(docs: DataFrame, columns: list[str]) -> DataFrame:
    if "n_chars" in columns:
        docs = docs.withColumn("n_chars", F.coalesce(F.char_length("text"), F.lit(0)).cast("long"))
    return docs.select(*columns)


def drop_toxic(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove documents whose toxicity score reaches one half."""
    return toxicity.drop_toxic(docs, queries.fit_toxicity(spark, source_dir))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Remove lines that an earlier document holds."""
    return _counted(lines.drop_repeated_lines(docs), docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_text(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Cut benchmark passages out of the texts."""
    return _counted(decontamination.remove_contamination(docs, read_table(spark, source_dir, "benchmark")), docs.columns)


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of each text, and the text that they decode to."""
    return bpe.decode(bpe.encode(docs))


STAGES = [
    ("drop_toxic", drop_toxic),
    ("drop_repeated_lines", drop_repeated_lines),
    ("drop_near_duplicates", drop_near_duplicates),
    ("drop_benchmark_text", drop_benchmark_text),
    ("encode", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is a Parquet table in the shared work folder."""
    docs, folder = read_table(spark, source_dir, "documents"), scratch_folder(spark, "corpus")
    for number, (name, stage) in enumerate(STAGES, 1):
        path = f"{folder}/{number}-{name}"
        stage(spark, docs, source_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
