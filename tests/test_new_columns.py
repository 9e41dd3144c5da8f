"""Landing files that gain columns: values survive, however files are spread over loads."""

from itertools import permutations

import pytest

from strata.plans.bronze import load_batch
from strata.sources import csv as landing
from strata.sources import fs
from strata.sources.feeds import feed
from strata.streaming.ingest import load_incremental

SELLERS = feed("sellers")
COLUMNS = ["seller_id", "seller_zip_code_prefix", "seller_city", "seller_state"]
HEADER = ",".join(COLUMNS)
# Made-up rows: each file has its own values in the two columns that the feed gained.
FILES = {
    "a.csv": f"{HEADER}\ns1,01000,x,SP\n",
    "b.csv": f"{HEADER},code,size\ns2,01000,x,SP,7,3\ns3,01000,x,SP,12,\n",
    "c.csv": f"{HEADER},code,size\ns4,01000,x,SP,00123,5000000000\n",
    "d.csv": f"{HEADER},code,size\ns5,01000,x,SP,A7,2.5\n",
}
ROWS = {("s1", None, None), ("s2", "7", 3.0), ("s3", "12", None), ("s4", "00123", 5e9), ("s5", "A7", 2.5)}


def loaded(store):
    df = store.read("bronze", SELLERS.table)
    assert df.columns == [*COLUMNS, "code", "size"] and dict(df.dtypes)["size"] == "double"
    return {(r.seller_id, r.code, r["size"]) for r in df.collect()}


@pytest.mark.parametrize("runs", [[["a.csv", "b.csv", "c.csv", "d.csv"]], [["b.csv"], ["a.csv", "c.csv"], ["d.csv"]], [["d.csv"], ["c.csv"], ["b.csv", "a.csv"]]])
@pytest.mark.parametrize("load", ["batch", "stream"])
def test_any_spread_of_files_gives_the_same_rows(spark, tmp_store, tmp_path, runs, load):
    for run in runs:
        for name in run:
            fs.write_text(spark, f"{tmp_path}/landing/sellers/{name}", FILES[name])
        if load == "batch":
            load_batch(tmp_store, f"{tmp_path}/landing", feeds=(SELLERS,))
        else:
            load_incremental(tmp_store, f"{tmp_path}/landing", feeds=(SELLERS,), batch_feeds=())
    assert loaded(tmp_store) == ROWS


def test_types_keep_all_values(spark):
    expected = {
        ("1", "-20"): "int", ("1", "3000000000"): "bigint", ("1", "1.5"): "double", ("3000000000", "0.1"): "double", ("1", "1.0E10"): "double",
        ("9007199254740993",): "bigint", ("9007199254740993", "0.5"): "string", ("007",): "string", ("-0",): "string", (" 1",): "string",
        ("",): "string", ("1", "x"): "string", ("99999999999999999999",): "string", ("0.12345678901234567890",): "string", (None,): "string"}
    for values, kind in expected.items():
        for order in permutations(values):
            df = spark.createDataFrame([(v,) for v in order], "v string")
            assert landing.type_for(landing.value_kinds(df, ["v"])["v"]) == kind, values


def test_headers_are_found_without_reading_the_files(spark, tmp_path, monkeypatch):
    for name, text in FILES.items():
        fs.write_text(spark, f"{tmp_path}/{name}", "﻿" + text.replace("\n", "\r\n"))
    monkeypatch.setattr(type(spark), "read", property(lambda _: pytest.fail("a header check read whole files")))
    groups = landing.files_by_header(spark, [f"{tmp_path}/{name}" for name in FILES])
    assert {len(header): len(files) for header, files in groups.items()} == {4: 1, 6: 3}
