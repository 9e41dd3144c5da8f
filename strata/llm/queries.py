"""The corpus operators applied to the corpus tables, each over all its rows.

Every function takes the session and the folder of the tables and returns one
row per document, page or query with digests of what the operator found.
"""

from __future__ import annotations

from types import SimpleNamespace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import bpe, byte_bpe, decontamination, lines
from strata.llm import licenses as licence
from strata.llm import near_duplicates as near
from strata.llm import neighbours, repeats
from strata.llm import secrets as secret
from strata.llm import toxicity as toxic
from strata.llm import warc
from strata.sources.tables import read_table


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents linked by 3-word shingle sets of similarity 0.85 or more, with their group's least id."""
    return near.near_duplicates(read_table(spark, source_dir, "documents"), width=3, percent=85)


def benchmark_contamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words of each document inside benchmark windows of 10 words, and the items they come from."""
    found = decontamination.find_contamination(
        read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def repeated_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Lines of each document, those dropped because an earlier document holds them, and the digest of the rest."""
    kept = lines.keep_lines(read_table(spark, source_dir, "documents").select("doc_id", "text"))
    return kept.select("row.doc_id", "n_lines", "n_dropped",
                       F.sha2(F.coalesce("kept", F.lit("")), 256).alias("kept_sha256"))


def subword_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's token ids, and the digest of the text they decode to."""
    coded = bpe.decode(bpe.encode(read_table(spark, source_dir, "documents")))
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"),
                        F.sha2("text", 256).alias("decoded_sha256"))


def byte_tokens(spark: SparkSession, source_dir: str) -> DataFrame:
    """Number and digest of each document's byte-level token ids, and the digest of the bytes they decode to."""
    ranks = byte_bpe.read_ranks()
    coded = byte_bpe.decode(byte_bpe.encode(read_table(spark, source_dir, "documents"), ranks), ranks)
    return coded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"),
                        F.sha2(F.array_join("ids", " "), 256).alias("ids_sha256"), F.sha2("bytes", 256).alias("decoded_sha256"))


def held_out(doc_id: Column) -> Column:
    """The fifth of all documents whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 5 == 0


def fit_toxicity(spark: SparkSession, source_dir: str) -> SimpleNamespace:
    labels = read_table(spark, source_dir, "labels").where(~held_out(F.col("doc_id")))
    return toxic.fit(read_table(spark, source_dir, "documents"), labels)


def toxicity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Toxicity score of each document, and whether its label was held out of the training."""
    scored = toxic.score(read_table(spark, source_dir, "documents").select("doc_id", "text"), fit_toxicity(spark, source_dir))
    return scored.select("row.doc_id", F.coalesce(held_out(F.col("row.doc_id")), F.lit(False)).alias("held_out"),
                         F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licence labels of each document and where the phrases behind the base labels stand."""
    found = licence.find_licenses(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_words", F.size("places").cast("long").alias("n_base"),
                        F.array_min("places").alias("first_word"), F.array_max("places").alias("last_word"),
                        F.array_join("base_labels", ",").alias("base_labels"), F.array_join("labels", ",").alias("labels"), "score")


def secrets(spark: SparkSession, source_dir: str) -> DataFrame:
    """Secrets of each document: counts and digest of those by the base rules, and the spans by all rules."""
    found = secret.find_secrets(read_table(spark, source_dir, "documents"))
    kinds = [rule.kind for rule in secret.BASE_RULES]

    def joined(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(*wanted: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*wanted))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in kinds]
    return found.select("doc_id", *counts, F.sha2(joined(of(*kinds)), 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))


def web_archives(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each page's record as read back from the archives that hold all pages."""
    files, folder = warc.archive_pages(read_table(spark, source_dir, "pages"))
    return warc.read_archives(files.repartition(max(1, files.count())), folder).drop("payload")


def nearest_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 20 nearest vectors, by inner product, of every twentieth vector."""
    vectors = read_table(spark, source_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 20 == 0))


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes of each document removed as repeats of 100 bytes or more, and the digest of the rest."""
    found = repeats.remove_repeats(read_table(spark, source_dir, "documents"))
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda total, r: total + r["end"] - r["start"])
    return found.select("doc_id", "n_bytes", gone.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))
