"""Tables of kept files: arriving rows, changes by key, versions and their clean-up."""

import pytest

from strata.sources import fs
from strata.sources.kept_table import KeptTable
from strata.streaming.parity import same_bag


@pytest.fixture()
def table(spark, tmp_path):
    return KeptTable(spark, str(tmp_path / "kept"), "k", target_file_bytes=4_000)


def bag(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def numbers(spark, first, last):
    return spark.range(first, last).selectExpr("md5(cast(id % 1900 as string)) as k", "id as v")


def test_arriving_rows_stay_clustered_without_rewriting_all(spark, table):
    pieces, total = 20, 2000
    written = 0
    for piece in range(pieces):
        written += table.append(numbers(spark, piece * 100, (piece + 1) * 100))
        assert table.read().count() == (piece + 1) * 100 and table.overlap() <= 6
    assert written <= 6 * total
    assert bag(table.read()) == bag(numbers(spark, 0, total))
    assert len(table.state()["runs"]) > 1 and table.state()["key"] == "k"


def test_update_rewrites_only_files_with_changed_keys(spark, table):
    schema = "k string, v long"
    rows = [(f"{i:05d}", i) for i in range(3000)] + [("00007", 7), (None, 1), (None, None)]
    table.replace(spark.createDataFrame(rows, schema))
    before = {f["path"] for run in table.state()["runs"] for f in run}
    assert len(before) > 3
    new = [r for r in rows if r[0] != "00010"] + [("00011a", 5), (None, None)]
    new.remove(("00007", 7))
    changes = table.update_to(spark.createDataFrame(new, schema))
    assert bag(changes) == sorted([("00007", "update", 2, 1), ("00010", "delete", 1, 0), ("00011a", "insert", 0, 1), (None, "update", 2, 3)], key=repr)
    after = {f["path"] for run in table.state()["runs"] for f in run}
    assert bag(table.read()) == sorted(new, key=repr) and len(before & after) >= len(before) - 2
    assert table.update_to(spark.createDataFrame(new, schema)).isEmpty() and table.versions() == [1, 2]
    everything_gone = table.update_to(spark.createDataFrame([], schema))
    assert everything_gone.count() == 3001 and table.read().count() == 0


def test_versions_stay_until_the_clean_up_and_share_files(spark, table):
    for last in (10, 20, 30, 40):
        table.replace(numbers(spark, 0, last))
    assert table.roll_back(2) == 5
    assert [table.read(n).count() for n in table.versions()] == [10, 20, 30, 40, 20]
    assert table.read().count() == 20
    later = KeptTable(spark, table.root, "k")
    assert later.keep_newest(1) == []  # another object's versions are not deleted
    assert table.keep_newest(2) == [1, 2, 3] and table.keep_newest(2) == []
    # Version 5 still reads the files that it shares with the removed version 2.
    assert [table.read(n).count() for n in (4, 5)] == [40, 20]
    with pytest.raises(FileNotFoundError):
        table.read(2)
    left = [f for folder in fs.list_dir(spark, f"{table.root}/data") for f in fs.data_files(spark, folder.path, ".parquet")]
    assert len(left) == sum(len({f["path"] for run in table.state(n)["runs"] for f in run}) for n in (4, 5))


def test_a_stopped_write_changes_nothing(spark, table, monkeypatch):
    table.append(numbers(spark, 0, 10))
    monkeypatch.setattr(fs, "rename", lambda *a: False)
    with pytest.raises(RuntimeError, match="another writer"):
        table.append(numbers(spark, 10, 20))
    assert table.versions() == [1] and table.read().count() == 10


def test_first_rows_are_inserts_and_written_without_a_comparison(spark, table):
    rows = numbers(spark, 0, 2000)
    table.replace(rows.limit(0))
    changes = table.update_to(rows)
    assert bag(changes.groupBy("change", "rows_before", "rows_after").count()) == [("insert", 0, 1, 1800), ("insert", 0, 2, 100)]
    assert bag(table.read()) == bag(rows) and table.overlap() <= 1
    assert table.update_to(rows).isEmpty()


def test_loads_are_compared_without_a_join(spark):
    a = spark.createDataFrame([(1, None), (1, None), (2, "x")], "k int, v string")
    same = same_bag(a, a.orderBy("k"))
    assert same.first().same and "Join" not in same._jdf.queryExecution().optimizedPlan().toString()
    assert not same_bag(a, a.distinct()).first().same


def test_overlap_looks_through_each_file_once(spark, tmp_path, monkeypatch):
    table = KeptTable(spark, str(tmp_path / "t"), "k")
    read, looked = KeptTable._read_files, []
    table.append(spark.range(0, 100).withColumnRenamed("id", "k"))
    assert table.overlap() == 1
    table.append(spark.range(10, 20).withColumnRenamed("id", "k"))
    monkeypatch.setattr(KeptTable, "_read_files", lambda self, schema, files: looked.append(len(files)) or read(self, schema, files))
    assert table.overlap() == 2
    # One new file, then the whole table to look for a key where files overlap.
    assert looked == [1, 2]
