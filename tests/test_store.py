import pytest
from pyspark.sql import functions as F

from strata.operators.dedup import first_row_per_key
from strata.operators.layout import dealt_by_key
from strata.plans.maintenance import cluster_table, compact_table, layout_report, ranges_disjoint
from strata.sources import fs
from strata.sources.store import file_key_ranges


def test_failed_write_leaves_previous_version_readable(spark, tmp_store):
    tmp_store.write(spark.createDataFrame([(1, "a")], "id int, v string"), "silver", "t")
    # A version folder without a commit marker, as a crashed writer leaves it.
    broken = f"{tmp_store.table_dir('silver', 't')}/v00000002"
    spark.createDataFrame([(9, "z")], "id int, v string").write.parquet(broken)
    fs.delete(spark, f"{broken}/_SUCCESS")
    assert [tuple(r) for r in tmp_store.read("silver", "t").collect()] == [(1, "a")]
    tmp_store.write(spark.createDataFrame([(2, "b")], "id int, v string"), "silver", "t")
    assert [tuple(r) for r in tmp_store.table("silver", "t").collect()] == [(2, "b")]


def test_merge_schema_keeps_old_columns_as_nulls(spark, tmp_store):
    tmp_store.write(spark.createDataFrame([(1, "x", "y")], "a int, b string, c string"), "bronze", "t")
    tmp_store.write(spark.createDataFrame([(2, "n")], "a int, d string"), "bronze", "t", merge_schema=True)
    out = tmp_store.read("bronze", "t")
    assert out.columns == ["a", "b", "c", "d"]
    assert [tuple(r) for r in out.collect()] == [(2, None, None, "n")]


def test_cluster_key_is_recorded_and_kept_by_rewrites(spark, tmp_store):
    df = spark.range(0, 5000).select(F.format_string("k%05d", (F.col("id") * 7919) % 5000).alias("k"), "id")
    tmp_store.write(df, "gold", "t", cluster_by=["k"], num_files=20)
    assert tmp_store.cluster_key("gold", "t") == ["k"]
    assert tmp_store.file_count("gold", "t") == 20
    assert ranges_disjoint(layout_report(tmp_store, "gold", "t", "k"))
    compact_table(tmp_store, "gold", "t", target_file_bytes=1 << 30)
    assert tmp_store.file_count("gold", "t") == 1
    assert tmp_store.cluster_key("gold", "t") == ["k"]
    assert tmp_store.read("gold", "t").exceptAll(df).count() == 0 and tmp_store.read("gold", "t").count() == 5000


def test_view_reads_current_contents(spark, tmp_store):
    tmp_store.write(spark.createDataFrame([("a",), ("b",), ("b",)], "s string"), "silver", "o")
    tmp_store.define_view("silver", "v", "SELECT s, COUNT(*) AS n FROM {silver}.o GROUP BY s")
    assert sorted(tuple(r) for r in tmp_store.table("silver", "v").collect()) == [("a", 1), ("b", 2)]
    tmp_store.write(spark.createDataFrame([("b",)], "s string"), "silver", "o")
    assert [tuple(r) for r in tmp_store.table("silver", "v").collect()] == [("b", 1)]


def test_load_mode_switch_needs_reset(spark, tmp_store):
    tmp_store.claim_load_mode("bronze", "orders_raw", "batch")
    with pytest.raises(RuntimeError):
        tmp_store.claim_load_mode("bronze", "orders_raw", "stream")
    tmp_store.reset("bronze", "orders_raw")
    tmp_store.claim_load_mode("bronze", "orders_raw", "stream")
    assert tmp_store.load_mode("bronze", "orders_raw") == "stream"


def test_open_registers_tables_in_a_new_namespace(spark, tmp_store):
    from strata.sources.store import TableStore

    tmp_store.write(spark.createDataFrame([(1,)], "x int"), "gold", "t")
    tmp_store.define_view("gold", "v", "SELECT x + 1 AS y FROM {gold}.t")
    reopened = TableStore(spark, tmp_store.root, namespace=tmp_store.namespace + "re_").open()
    assert [tuple(r) for r in reopened.table("gold", "v").collect()] == [(2,)]


def test_refreshes_write_every_table_whole(spark, small_dir):
    from strata.plans import gold, layers, silver
    from strata.sources.tables import RawTables

    clean = silver.cleaned_tables(spark, RawTables(spark, small_dir).all())
    star = gold.star_schema(clean)
    got = {r.table_name: r.rows for r in layers.silver_refresh(spark, small_dir).collect()}
    assert got == {name: clean[name].count() for name in silver.CLEAN_TABLES}
    published = {r.name: r.rows for r in layers.gold_refresh(spark, small_dir).collect() if r.kind == "table"}
    assert published == {name: star[name].count() for name in gold.DIMENSIONS + gold.FACTS}


def test_clustered_write_runs_its_plan_once(spark, tmp_store):
    read = spark.sparkContext.accumulator(0)

    def count(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    # One key holds a third of the rows, so it has to be spread over several files.
    source = spark.range(30_000).selectExpr("if(id % 3 = 0, 7, id) as key", "uuid() as text").mapInPandas(count, "key long, text string")
    path = tmp_store.write(source, "gold", "t", cluster_by="key", target_file_bytes=200_000)
    assert read.value == 30_000
    files = file_key_ranges(spark, path, "key").collect()
    assert sum(f.rows for f in files) == 30_000 and sum(f.lo == f.hi == 7 for f in files) >= 1
    assert max(f.rows for f in files) < 12_000
    laid = cluster_table(tmp_store, "gold", "t", "key", target_file_bytes=200_000)
    assert len(file_key_ranges(spark, laid, "key").collect()) > 3


def test_draft_switches_all_tables_at_once(spark, tmp_store):
    for name in ("a", "b"):
        tmp_store.write(spark.range(1), "gold", name)
    reader, draft = tmp_store.snapshot(), tmp_store.draft()
    draft.write(spark.range(2), "gold", "a")
    draft.write(spark.range(3), "gold", "b")

    def rows(store):
        return [store.read("gold", name).count() for name in ("a", "b")]

    assert rows(draft) == [2, 3] and rows(tmp_store) == [1, 1]
    abandoned = tmp_store.draft()
    abandoned.write(spark.range(9), "gold", "a")
    draft.publish()
    assert rows(tmp_store) == rows(tmp_store.snapshot()) == [2, 3]
    assert tmp_store.table("gold", "b").count() == 3
    # A reader that began before the publication keeps the old contents of both.
    assert rows(reader) == [1, 1]
    tmp_store.drop_own_old_versions()
    assert rows(tmp_store) == [2, 3] and tmp_store.old_versions() == []


def test_cleaned_table_moves_rows_once_and_published_table_keeps_its_files(spark, tmp_store, tmp_path):
    rows = spark.range(0, 4000, numPartitions=4).select(F.sha2((F.col("id") % 3000).cast("string"), 256).alias("k"), (F.col("id") * 7 % 11).alias("v"))
    rows.write.parquet(str(tmp_path / "raw"))
    raw = spark.read.parquet(str(tmp_path / "raw"))
    dealt = dealt_by_key(raw, "k", target_bytes=40_000)
    clean = first_row_per_key(dealt, ["k"]).sortWithinPartitions("k")
    clean.collect()
    assert clean._jdf.queryExecution().executedPlan().toString().split("Initial Plan")[0].count("Exchange ") == 1
    tmp_store.write(clean, "silver", "t", cluster_by=["k"], laid_out=True)
    files = tmp_store.file_count("silver", "t")
    assert files > 2 and ranges_disjoint(layout_report(tmp_store, "silver", "t", "k"))
    tmp_store.write(tmp_store.read_by_file("silver", "t").select("k"), "gold", "t", cluster_by=["k"], laid_out=True)
    assert tmp_store.file_count("gold", "t") == files and ranges_disjoint(layout_report(tmp_store, "gold", "t", "k"))
    expected = {(r.k, r.v) for r in first_row_per_key(raw, ["k"]).collect()}
    assert {(r.k, r.v) for r in tmp_store.read("silver", "t").collect()} == expected and tmp_store.row_count("gold", "t") == 3000


def test_rows_of_a_key_larger_than_a_file_are_not_dealt_to_one_task(spark, tmp_path):
    spark.range(4000).select(F.when(F.col("id") < 3000, "same").otherwise(F.sha2(F.col("id").cast("string"), 256)).alias("k"),
                             F.sha2(F.col("id").cast("string"), 512).alias("v")).write.parquet(str(tmp_path / "raw"))
    assert dealt_by_key(spark.read.parquet(str(tmp_path / "raw")), "k", target_bytes=40_000) is None
