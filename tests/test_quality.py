import os

import pandas as pd
import pytest

from strata.plans import quality
from strata.sources.feeds import RAW_TABLES


def _raw(folder, table):
    return pd.read_parquet(os.path.join(folder, f"{table}.parquet"))


@pytest.fixture(params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


def test_duplicate_profile_matches_pandas(spark, folder):
    got = {r.table_name: r for r in quality.raw_duplicate_profile(spark, folder).collect()}
    for table in RAW_TABLES:
        df = _raw(folder, table)
        key = df.columns[0]
        distinct = df.drop_duplicates()
        keyed = distinct[distinct[key].notna()]
        row = got[table]
        assert row.key_column == key
        assert row.rows == len(df)
        assert row.distinct_rows == len(distinct)
        assert row.distinct_keys == keyed[key].nunique()
        assert row.null_keys == df[key].isna().sum()
        assert row.conflicting_keys == (keyed.groupby(key).size() >= 2).sum()


def test_orphan_references_match_pandas(spark, folder):
    got = {r.relation: r for r in quality.orphan_references(spark, folder).collect()}
    for child, col, parent, pcol in quality.RELATIONS:
        c = _raw(folder, child)[col]
        known = set(_raw(folder, parent)[pcol].dropna())
        row = got[f"{child}.{col}"]
        assert row.child_rows == len(c)
        assert row.null_refs == c.isna().sum()
        assert row.dangling == (c.notna() & ~c.isin(known)).sum()


CLEANED_FROM = {
    "orders_raw": "orders_clean",
    "customers_raw": "customers_clean",
    "geolocation_raw": "geolocation_clean",
    "order_items_raw": "orders_items_clean",
    "order_payments_raw": "payment_clean",
    "order_reviews_raw": "order_reviews_clean",
    "products_raw": "products_clean",
    "sellers_raw": "sellers_clean",
}


def test_quarantine_accounts_for_every_removed_row(spark, folder):
    from strata.plans import silver
    from strata.sources.tables import RawTables

    clean = silver.cleaned_tables(spark, RawTables(spark, folder).all())
    removed = {}
    for r in quality.rejected_rows_quarantine(spark, folder).collect():
        removed.setdefault(r.table_name, {})[r.reason] = r.rows
    for raw_name, clean_name in CLEANED_FROM.items():
        by_reason = removed.get(raw_name, {})
        assert set(by_reason) <= {"missing", "duplicate"}
        assert len(_raw(folder, raw_name)) == clean[clean_name].count() + sum(by_reason.values()), raw_name


def test_quarantine_holds_the_rows_themselves(spark, folder):
    from strata.sources.tables import RawTables

    for name, df in quality.rejected_rows(RawTables(spark, folder).all()).items():
        raw = RawTables(spark, folder)[name]
        assert df.columns == [*raw.columns, "reason"]
        # Every rejected row is a raw row, and no more often than there.
        assert df.drop("reason").exceptAll(raw).isEmpty(), name


def test_a_row_is_copied_as_often_as_stated(spark):
    df = spark.createDataFrame([("a", 1), ("b", 25_001)], "k string, copies bigint")
    assert {r.k: r["count"] for r in quality._copied(df).groupBy("k").count().collect()} == {"a": 1, "b": 25_001}


def test_payment_sequence_check_flags_gaps_and_conflicts(spark, tmp_path):
    # Made-up payments: o1 is clean (with an exact repeat), o2 skips number 2,
    # o3 has two different rows under number 1, o4 starts at 2.
    rows = [
        ("o1", 1, "credit_card", 1, 10.0), ("o1", 2, "voucher", 1, 5.0), ("o1", 2, "voucher", 1, 5.0),
        ("o2", 1, "voucher", 1, 3.0), ("o2", 3, "voucher", 1, 4.0),
        ("o3", 1, "boleto", 1, 7.0), ("o3", 1, "boleto", 1, 8.0),
        ("o4", 2, "debit_card", 1, 9.0),
    ]
    schema = "order_id string, payment_sequential int, payment_type string, payment_installments int, payment_value double"
    spark.createDataFrame(rows, schema).write.parquet(str(tmp_path / "order_payments_raw.parquet"))
    got = {r.order_id: (r.payments, r.sequences, r.has_gap, r.has_conflict)
           for r in quality.order_payment_sequence_check(spark, str(tmp_path)).collect()}
    assert got == {"o2": (2, 2, True, False), "o3": (2, 1, False, True), "o4": (1, 1, True, False)}
