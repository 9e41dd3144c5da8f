"""Address versions against a plain walk over each person's orders."""

import pandas as pd

from strata.plans import history


def plain(value):
    return None if pd.isna(value) else value


def test_versions_match_a_walk_over_orders(spark, small_dir, odd_dir):
    for folder in (small_dir, odd_dir):
        orders = pd.read_parquet(f"{folder}/orders_raw.parquet").groupby("order_id", sort=False).tail(1)
        customers = pd.read_parquet(f"{folder}/customers_raw.parquet").drop_duplicates()
        placed = orders.merge(customers, on="customer_id").sort_values(["order_purchase_timestamp", "order_id"])
        expected = {}
        for r in placed.itertuples():
            address = tuple(plain(getattr(r, c)) for c in history.ADDRESS)
            versions = expected.setdefault(r.customer_unique_id, [])
            if not versions or versions[-1][0] != address:
                versions.append((address, r.order_purchase_timestamp))
        got = {}
        for r in sorted(history.dim_customers_history(spark, folder).collect(), key=lambda r: r.version):
            got.setdefault(r.customer_unique_id, []).append(r)
        assert set(got) == set(expected)
        for person, versions in expected.items():
            ends = [start for _, start in versions[1:]] + [None]
            assert [(tuple(r[c] for c in history.ADDRESS), r.valid_from, r.valid_to, r.version, r.is_current) for r in got[person]] == [
                (address, start, end, i, end is None) for i, ((address, start), end) in enumerate(zip(versions, ends), 1)]


def test_a_returning_address_is_a_new_version(spark):
    # Made-up moves: home, away, home again, with a repeated customer row.
    orders = spark.createDataFrame([(f"o{i}", f"c{i}", i) for i in range(4)], "order_id string, customer_id string, d int").selectExpr(
        "order_id", "customer_id", "date_add(date'2018-01-01', d)::timestamp_ntz AS order_purchase_timestamp")
    zips = ["1", "1", "2", "1"]
    customers = spark.createDataFrame([(f"c{i}", "p", z, None, "SP") for i, z in enumerate(zips)] * 2,
                                      "customer_id string, customer_unique_id string, customer_zip_code_prefix string, customer_city string, customer_state string")
    rows = history.address_versions(orders, customers).orderBy("version").collect()
    assert [(r.customer_zip_code_prefix, r.valid_from.day, r.is_current) for r in rows] == [("1", 1, False), ("2", 3, False), ("1", 4, True)]
