"""Groups of similar sets, linked by Jaccard similarity."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.operators.graph import connected_components
from strata.operators.index import ranked
from strata.session import scratch_folder, written

# At similarity 0.5, two sets share none of 20 bands of 2 values three times in a thousand.
BANDS, ROWS = 20, 2
# Rounds in which a bucket's sets are compared with one of them only.
ANCHOR_ROUNDS = 3


def jaccard(a: Column, b: Column) -> Column:
    shared = F.size(F.array_intersect(a, b))
    return shared / (F.size(a) + F.size(b) - shared)


def band_keys(items: Column) -> Column:
    """One bucket key per band: a hash of the band's MinHash values."""
    def value(number: int) -> Column:
        return F.array_min(F.transform(items, lambda x: F.xxhash64(x, F.lit(number))))

    return F.array(*[F.xxhash64(F.lit(b), *[value(b * ROWS + r) for r in range(ROWS)]) for b in range(BANDS)])


def pairs_apart(placed: DataFrame, threshold: float) -> DataFrame:
    """(src, dst): sets of one bucket with different labels whose sizes allow a similarity of ``threshold``.

    ``placed`` has ``band``, ``id``, ``size`` and ``label``.  A bucket's most
    frequent label is never compared with itself, so that a large group costs
    its size times the number of sets outside it.
    """
    counts = placed.groupBy("band", "label").agg(F.count("*").alias("sets"))
    main = counts.groupBy("band").agg(F.max_by("label", F.struct("sets", "label")).alias("main"), F.count("*").alias("labels")).where("labels > 1")
    rest = placed.join(main, "band").where("label != main").select("band", F.col("id").alias("a"), F.col("size").alias("s"), F.col("label").alias("l"))
    near = F.least("s", "size") >= F.lit(threshold) * F.greatest("s", "size")
    return rest.join(placed, "band").where((F.col("l") != F.col("label")) & near).select(
        F.least("a", "id").alias("src"), F.greatest("a", "id").alias("dst")).distinct()


def similar_groups(sets: DataFrame, threshold: float) -> DataFrame:
    """Label every set with the least id reachable over links of at least ``threshold``.

    ``sets`` has distinct ``id`` and ``items``, an array without repeats.
    Equal sets are one, and sets are numbered in the order of their ids.  Sets
    that share a bucket are candidates.  Each round compares the members of a
    bucket with one anchor and joins what is similar, which settles large
    groups of near copies at one comparison per member; what then is still
    apart within a bucket is compared pair by pair.  Returns (id, label).
    """
    folder = scratch_folder(sets.sparkSession, "similar")
    hashed = F.array_sort(F.transform("items", lambda x: F.xxhash64(x)))
    every = written(sets.where(F.size("items") > 0).select("id", hashed.alias("items"), F.col("items").alias("words")), f"{folder}/sets")
    names = ranked(every.groupBy("items").agg(F.min("id").alias("name"), F.min_by("words", "id").alias("words")), ["name"], "id")
    sets = names.select("id", "items")
    buckets = names.select("id", F.size("items").alias("size"), F.explode(band_keys(F.col("words"))).alias("band"))
    shared = buckets.groupBy("band").agg(F.min("id").alias("least"), F.max("id").alias("most")).where("least < most")
    buckets = written(buckets.join(shared.select("band"), "band"), f"{folder}/buckets")
    nodes, links = sets.select("id"), None
    labels = nodes.withColumn("label", F.col("id"))
    for number in range(ANCHOR_ROUNDS + 1):
        placed = buckets.join(labels, "id")
        if number < ANCHOR_ROUNDS:
            order = F.struct(F.xxhash64("id", F.lit(number)).alias("order"), F.col("id").alias("a"), F.col("label").alias("l"))
            anchors = placed.groupBy("band").agg(F.min(order).alias("first")).select("band", "first.a", "first.l")
            pairs = placed.join(anchors, "band").where(F.col("l") != F.col("label")).select(
                F.least("a", "id").alias("src"), F.greatest("a", "id").alias("dst")).distinct()
        else:
            pairs = pairs_apart(placed, threshold)
        left, right = (sets.select(F.col("id").alias(c), F.col("items").alias(f"{c}_items")) for c in ("src", "dst"))
        found = written(pairs.join(left, "src").join(right, "dst").where(
            jaccard(F.col("src_items"), F.col("dst_items")) >= threshold).select("src", "dst"), f"{folder}/links-{number}")
        if not found.isEmpty():
            links = found if links is None else links.union(found)
            labels = connected_components(nodes, links)
    least = labels.join(names.select(F.col("id").alias("label"), F.col("name").alias("least")), "label").select("id", "least")
    return every.join(names.join(least, "id").select("items", "least"), "items").select("id", F.col("least").alias("label"))
