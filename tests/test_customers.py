import os
import unicodedata

import pandas as pd

from strata.functions.unicode import fold_text
from strata.plans import customers
from strata.plans.sales import warehouse


def _brute_force(raw: pd.DataFrame) -> dict:
    rows = raw.dropna(subset=["customer_city", "customer_state"])
    counts = {}
    for state, city, person in zip(rows.customer_state, rows.customer_city, rows.customer_unique_id):
        key = " ".join(city.split()).lower()
        key = "".join(ch for ch in unicodedata.normalize("NFD", key) if not unicodedata.combining(ch))
        counts.setdefault((state, key), set()).add(person)
    return {k: len(v) for k, v in counts.items()}


def _as_dict(df) -> dict:
    return {(r.customer_state, r.city): r.persons for r in df.collect()}


def test_city_counts_match_brute_force(spark, small_dir):
    raw = pd.read_parquet(os.path.join(small_dir, "customers_raw.parquet"))
    assert _as_dict(customers.customers_by_city_normalized(spark, small_dir)) == _brute_force(raw)


def test_spelling_variants_share_a_city(spark, tmp_path):
    # Made-up customers: one city spelt five ways, a decomposed accent, a null
    # city, a repeated row and the same person under two order-level ids.
    rows = [
        ("c1", "p1", "01000", "  São Paulo ", "SP"),
        ("c2", "p2", "01000", "SAO PAULO", "SP"),
        ("c3", "p3", "01000", "sa\u0303o\tpaulo", "SP"),
        ("c4", "p4", "01000", "São  Paulo", "SP"),
        ("c5", "p1", "01000", "são paulo", "SP"),
        ("c5", "p1", "01000", "são paulo", "SP"),
        ("c6", "p6", "20000", None, "RJ"),
        ("c7", "p7", "20000", "Niterói", "RJ"),
        ("c8", "p8", "01000", "São Paulo", "RJ"),
    ]
    raw = pd.DataFrame(rows, columns=["customer_id", "customer_unique_id", "customer_zip_code_prefix",
                                      "customer_city", "customer_state"])
    raw.to_parquet(tmp_path / "customers_raw.parquet", index=False)
    got = _as_dict(customers.customers_by_city_normalized(spark, str(tmp_path)))
    assert got == {("SP", "sao paulo"): 4, ("RJ", "niteroi"): 1, ("RJ", "sao paulo"): 1}
    assert got == _brute_force(raw)


def test_fold_text_drops_marks_only():
    assert fold_text("Açaí Ñandú") == "Acai Nandu"
    assert fold_text("é") == "e"
    assert fold_text("plain") == "plain"


def test_orders_by_person_match_the_joined_tables(spark, small_dir):
    wh = warehouse(spark, small_dir)
    orders, people, lines, ids = (df.toPandas() for df in (wh.fact_orders, wh.dim_customers, wh.fact_order_items, wh.id_map))
    spent, placed = {}, {}
    person = dict(zip(ids.customer_id, ids.customer_unique_id))
    city = dict(zip(people.customer_unique_id, people.customer_city))
    buyer = {o: person[c] for o, c in zip(orders.order_id, orders.customer_id) if person.get(c) in city}
    for order, price, freight in zip(lines.order_id, lines.price, lines.freight_value):
        if order in buyer:
            key = buyer[order], city[buyer[order]]
            spent[key] = spent.get(key, 0) + round(100 * price) + round(100 * freight)
            placed.setdefault(key, set()).add(order)
    rows = customers.customer_orders_by_person(spark, small_dir).collect()
    assert {(r.customer_unique_id, r.customer_city): (r.total_orders, round(100 * r.total_spent)) for r in rows} == {
        key: (len(placed[key]), cents) for key, cents in spent.items()}
