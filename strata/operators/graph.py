"""Iterative graph algorithms on edge DataFrames.

Both algorithms keep one row per node and one per directed edge, join them
once per iteration and aggregate by node (a partial aggregate, so a node with
a huge degree is pre-summed map-side).  Each iteration's state is written to
the shared work folder, so lineage stays short and a lost executor only
recomputes the current iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.session import ensure_checkpoint_dir, scratch_folder, written
from strata.sources.fs import delete

# Iterations between checkpoints of iterative state (the rest are cached).
CHECKPOINT_EVERY = 10


def connected_components(nodes: DataFrame, edges: DataFrame, max_iterations: int = 1000) -> DataFrame:
    """Label every node with the least node id reachable from it.

    ``nodes`` has column ``id``; ``edges`` has ``src`` and ``dst`` (taken as
    undirected).  Labels propagate along edges by min until none changes;
    ids compare in code point order.  Each round also lets a node adopt its
    label's own label (pointer jumping), which is still a node it reaches,
    so long chains collapse in a logarithmic number of rounds.
    """
    spark = nodes.sparkSession
    folder = scratch_folder(spark, "components")
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    both = written(both.where(F.col("src") != F.col("dst")).distinct(), f"{folder}/edges")
    labels = written(nodes.select("id", F.col("id").alias("label")).distinct(), f"{folder}/labels-0")
    for i in range(1, max_iterations + 1):
        offered = both.join(labels.withColumnRenamed("id", "src"), "src").groupBy(
            F.col("dst").alias("id")).agg(F.min("label").alias("offer"))
        stepped = labels.join(offered, "id", "left").select(
            "id", F.least("label", F.coalesce("offer", "label")).alias("label"), F.col("label").alias("old"))
        hop = stepped.select(F.col("id").alias("label"), F.col("label").alias("hop"))
        updated = written(stepped.join(hop, "label", "left").select(
            "id", F.least("label", F.coalesce("hop", "label")).alias("label"), "old"), f"{folder}/labels-{i}")
        changed = updated.where(F.col("label") != F.col("old")).limit(1).count()
        delete(spark, f"{folder}/labels-{i - 1}")
        labels = updated.select("id", "label")
        if changed == 0:
            delete(spark, f"{folder}/edges")
            return labels
    raise RuntimeError("connected components did not converge")


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-6,
             max_iterations: int = 1000) -> DataFrame:
    """PageRank over an undirected weighted graph (``src``, ``dst``, ``weight``).

    Each node passes its rank to its neighbours in proportion to edge weight;
    every node has at least one edge, so every node receives rank each step
    and ranks sum to 1.  One step reads the previous ranks once, so steps
    chain linearly; every ``CHECKPOINT_EVERY`` steps the ranks are
    checkpointed and compared with the last checkpoint, stopping once no
    node's rank moved by more than ``tolerance`` relative to itself.  Returns
    (id, rank), no rows without edges; raises if the ranks do not settle.
    """
    spark = edges.sparkSession
    ensure_checkpoint_dir(spark)
    both = edges.select("src", "dst", "weight").union(
        edges.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    out_weight = both.groupBy("src").agg(F.sum("weight").alias("total"))
    links = both.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("total")).alias("share"))
    links = links.checkpoint()
    nodes = links.select(F.col("src").alias("id")).distinct()
    n = nodes.count()
    if not n:
        return nodes.select("id", F.lit(0.0).alias("rank"))
    ranks = nodes.select("id", F.lit(1.0 / n).alias("rank")).checkpoint()
    base = (1.0 - damping) / n
    for i in range(1, max_iterations + 1):
        ranks = links.join(ranks.withColumnRenamed("id", "src"), "src").groupBy(F.col("dst").alias("id")).agg(
            (F.lit(base) + F.lit(damping) * F.sum(F.col("rank") * F.col("share"))).alias("rank"))
        if i % CHECKPOINT_EVERY == 0:
            ranks = ranks.checkpoint()
            if i > CHECKPOINT_EVERY:
                moved = ranks.join(previous.withColumnRenamed("rank", "old"), "id").agg(
                    F.max(F.abs(F.col("rank") - F.col("old")) / F.col("rank"))).first()[0]
                if moved < tolerance:
                    return ranks
            previous = ranks
    raise RuntimeError("page ranks did not converge")
