import random
import pytest
import statistics

from pyspark.sql import functions as F

from strata.operators import layout
from strata.operators.layout import cluster, stored_row_bytes
from strata.operators.quantiles import exact_median
from strata.operators.sequence import previous_in_order


def test_exact_median_matches_statistics_with_a_hot_group(spark):
    rng = random.Random(3)
    rows = [("hot", rng.random() * 50) for _ in range(20000)]
    rows += [("hot", 7.25)] * 500                      # repeated values
    rows += [("one", 4.0), ("two", 1.0), ("two", 2.0)]
    rows += [("even", float(v)) for v in range(10)]
    rows += [("nul", None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: (r.n, r.median) for r in exact_median(df, "g", "v").collect()}
    for g in ("hot", "one", "two", "even"):
        values = [v for k, v in rows if k == g]
        assert got[g] == (len(values), statistics.median(values))
    assert "nul" not in got


def test_previous_in_order_splits_a_hot_key(spark):
    rows = [("hot", i, f"o{i:05d}") for i in range(3000)] + [("cold", 5, "c1"), ("cold", 1, "c0")]
    df = spark.createDataFrame(rows, "k string, t int, id string")
    out = previous_in_order(df, "k", ["t", "id"], carry=["id"], num_partitions=7)
    got = {r.id: r.prev_id for r in out.collect()}
    assert got["o00000"] is None and got["c0"] is None and got["c1"] == "c0"
    assert all(got[f"o{i:05d}"] == f"o{i - 1:05d}" for i in range(1, 3000))


@pytest.mark.parametrize("hot", ["a", None])
def test_cluster_splits_only_a_key_larger_than_a_file(spark, hot):
    rows = [(hot, i) for i in range(9000)] + [(f"k{i:03d}", i) for i in range(300)]
    df = spark.createDataFrame(rows, "k string, v int").repartition(3)
    size = stored_row_bytes(df) * len(rows)
    laid = cluster(df, ["k"], target_bytes=int(size / 6)).withColumn("p", F.spark_partition_id()).cache()
    per_part = laid.groupBy("p").agg(F.min("k").alias("lo"), F.max("k").alias("hi")).collect()
    spans = sorted((r.lo or "", r.hi or "") for r in per_part)
    assert all(first[1] <= second[0] for first, second in zip(spans, spans[1:]))
    parts = {r.k: r.parts for r in laid.groupBy("k").agg(F.countDistinct("p").alias("parts")).collect()}
    assert parts.pop(hot) > 1 and set(parts.values()) == {1}
    assert sorted((r.k or "", r.v) for r in laid.collect()) == sorted((k or "", v) for k, v in rows)
    # A key that fits a file stays whole, however many files are asked for.
    whole = cluster(df, ["k"], num_files=6).withColumn("p", F.spark_partition_id())
    assert whole.where(F.col("k").eqNullSafe(hot)).select("p").distinct().count() == 1


def test_dense_ids_number_distinct_values_from_zero(spark):
    from strata.operators.index import dense_ids

    # Made-up keys: repeats, a null and an empty string, spread over several partitions.
    rows = [(f"k{i % 37}",) for i in range(500)] + [(None,), ("",), ("k1",)]
    df = spark.createDataFrame(rows, "key string").repartition(7)
    got = dense_ids(df, "key", "id").collect()
    values = {r.key for r in got}
    assert values == {f"k{i}" for i in range(37)} | {""}
    assert sorted(r.id for r in got) == list(range(len(values)))


def test_exact_median_with_heavily_repeated_values(spark):
    # Made-up whole-day values: group "a" is mostly one repeated value, group
    # "b" has an even count whose two middle values differ, "c" is one value.
    rows = [("a", 8.0)] * 3000 + [("a", float(d)) for d in range(20)] * 7
    rows += [("b", float(d)) for d in (1, 2, 2, 3, 5, 9)] * 11 + [("b", 4.0)] * 11
    rows += [("c", 42.0), ("c", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r.g: (r.n, r.median) for r in exact_median(df, "g", "v").collect()}
    for g in ("a", "b", "c"):
        values = [v for k, v in rows if k == g and v is not None]
        assert got[g] == (len(values), statistics.median(values))


def test_pagerank_without_edges_is_empty_and_must_settle(spark):
    from strata.operators.graph import pagerank

    assert pagerank(spark.createDataFrame([], "src string, dst string, weight double")).count() == 0
    with pytest.raises(RuntimeError):
        pagerank(spark.createDataFrame([("a", "b", 1.0), ("b", "c", 2.0)], "src string, dst string, weight double"), max_iterations=5)


def test_large_key_is_found_among_others_of_its_group(spark, monkeypatch):
    monkeypatch.setattr(layout, "KEY_GROUPS", 1)
    df = spark.range(6000).selectExpr("if(id % 2 = 0, 7, id) as k", "id as v")
    laid = cluster(df, ["k"], num_files=6, target_bytes=1000, total_bytes=6000).withColumn("p", F.spark_partition_id())
    files = laid.groupBy("k").agg(F.countDistinct("p").alias("n"), F.count("*").alias("rows")).where("n > 1 or rows > 1").collect()
    assert [(r.k, r.rows) for r in files] == [(7, 3001)] and files[0].n > 1
