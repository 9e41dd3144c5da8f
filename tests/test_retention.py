"""Removal of inactive persons: against pandas, and across a run that stops midway."""

import os
from datetime import datetime

import pandas as pd
import pytest

from strata.plans import refresh, retention, silver
from strata.plans.warehouse import Warehouse
from strata.sources import fs
from strata.sources.feeds import RAW_TABLES
from strata.sources.tables import read_table

CUTOFF = datetime(2017, 7, 1)


def expected_rows(folder: str) -> dict[str, pd.DataFrame]:
    raw = {name: pd.read_parquet(os.path.join(folder, f"{name}.parquet")) for name in retention.PERSONAL_TABLES}
    customers, orders = raw["customers_raw"], raw["orders_raw"]
    person = dict(zip(customers.customer_id, customers.customer_unique_id))
    last = orders.assign(person=orders.customer_id.map(person)).groupby("person").order_purchase_timestamp.max()
    inactive = set(last[last < CUTOFF].index)
    gone = orders.customer_id.map(person).isin(inactive)
    lost = set(orders.order_id[gone]) - set(orders.order_id[~gone])
    kept = {name: raw[name][~raw[name].order_id.isin(lost)] for name in retention.PERSONAL_TABLES[2:]}
    return {"customers_raw": customers[~customers.customer_unique_id.isin(inactive)], "orders_raw": orders[~gone], **kept}


def bag(df: pd.DataFrame) -> list[tuple]:
    return sorted((tuple(None if pd.isna(v) else str(v) for v in row) for row in df.itertuples(index=False)), key=repr)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_rows_left_equal_pandas(spark, small_dir, folder):
    source = small_dir.replace("sf0.001", folder)
    raw = {name: read_table(spark, source, name) for name in RAW_TABLES}
    kept = retention.without_inactive_persons(raw, CUTOFF)
    for name, rows in expected_rows(source).items():
        assert bag(kept[name].toPandas()) == bag(rows), name
        assert len(rows) < raw[name].count()


def test_purge_survives_a_stop_and_leaves_no_old_version(spark, small_dir, tmp_store, monkeypatch):
    for name in RAW_TABLES:
        tmp_store.write(read_table(spark, small_dir, name), "bronze", name)
    refresh.silver_refresh(tmp_store)
    refresh.gold_refresh(tmp_store)
    before = {(layer, name): bag(tmp_store.read(layer, name).toPandas())
              for layer, name in (("bronze", "orders_raw"), ("silver", "orders_clean"), ("gold", "fact_orders"))}
    with monkeypatch.context() as patch:
        patch.setattr(retention, "write_star_schema", lambda store: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            retention.purge_inactive_customers(tmp_store, CUTOFF)
    for (layer, name), rows in before.items():
        assert bag(tmp_store.read(layer, name).toPandas()) == rows

    left = {r.table_name: (r.rows_removed, r.rows_left) for r in retention.purge_inactive_customers(tmp_store, CUTOFF).collect()}
    expected = expected_rows(small_dir)
    assert left == {name: (read_table(spark, small_dir, name).count() - len(rows), len(rows)) for name, rows in expected.items()}
    people = set(tmp_store.read("gold", "dim_customers").toPandas().customer_unique_id)
    assert people and people <= set(expected["customers_raw"].customer_unique_id)
    clean = silver.cleaned_tables(spark, {name: tmp_store.read("bronze", name) for name in RAW_TABLES})
    for table in ("orders_clean", "customers_clean"):
        assert bag(tmp_store.read("silver", table).toPandas()) == bag(clean[table].toPandas())
    assert tmp_store.old_versions() == []
    assert Warehouse.from_store(tmp_store).fact_orders.count() == tmp_store.read("gold", "fact_orders").count()


def test_versions_of_earlier_runs_are_only_listed(spark, tmp_store):
    for _ in range(2):
        tmp_store.write(spark.range(3), "silver", "t")
    later = type(tmp_store)(spark, tmp_store.root, tmp_store.namespace)
    later.write(spark.range(4), "silver", "t")
    later.drop_own_old_versions()
    assert len(later.old_versions()) == 2 and all(fs.exists(spark, path) for path in later.old_versions())
