"""The 29 checks on a clean five-line fixture, then one defect at a time."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwise.operators import analytics as a
from cartwise.operators.build import build_model
from cartwise.plans.report import check_counts, quality_gate, quality_report
from tests import fixture as fx


def counts(model) -> dict[int, int]:
    return {r["check_no"]: r["nombre_anomalies"] for r in check_counts(model).collect()}


def nonzero(model) -> dict[int, int]:
    return {k: v for k, v in counts(model).items() if v}


def test_clean_fixture_passes_with_one_warning(spark):
    model = build_model(fx.feeds(spark))
    report = quality_report(spark, model, clock="2026-07-29 10:43:21")
    rows = report.collect()
    assert [r["check_no"] for r in rows] == list(range(1, 30))
    assert {r["check_no"]: r["nombre_anomalies"] for r in rows if r["nombre_anomalies"]} == {28: 1}
    assert rows[27]["statut"] == "AVERTISSEMENT"
    assert rows[28]["commentaire"].startswith("1 couples panier-produit figurent sur plusieurs lignes, 2 lignes")
    assert {r["date_execution"] for r in rows} == {"2026-07-29 10:43:21"}
    gate = quality_gate(report).first()
    assert gate["status"] == "SUCCÈS" and gate["blocking_checks"] == 0 and gate["blocking_list"] == []


def test_clean_fixture_revenue(spark):
    model = build_model(fx.feeds(spark))
    cum = [(r["chiffre_affaires_journalier"], r["chiffre_affaires_cumule"])
           for r in a.cumulative_revenue(model).orderBy("date").collect()]
    assert cum == [(156.5, 156.5), (40.0, 196.5)]
    by_status = {r["status"]: r["nombre_clients"] for r in a.sales_by_status(model).collect()}
    buyers = {r["status"]: r["nombre_clients"] for r in a.buyers_by_status(model).collect()}
    assert by_status["active"] == 2 and buyers["active"] == 1


C, I, E, L = fx.CLIENTS, fx.INTERNAL, fx.EXTERNAL, fx.LINES

MUTATIONS = {
    "age null": (dict(clients=[("CLI0001", "Ada North", None, "F", "2021-03-04", "active")] + C[1:]),
                 {1: 1}),
    "age unreadable": (dict(clients=[("CLI0001", "Ada North", "abc", "F", "2021-03-04", "active")] + C[1:]),
                       {1: 1}),
    "client row twice": (dict(clients=C + [C[1]]), {5: 1, 9: 1}),
    "two null client ids": (dict(clients=C + [(None, "X", "30", "F", "2021-01-01", "active"),
                                              (None, "Y", "31", "M", "2021-01-01", "active")]),
                            {1: 2, 9: 3}),
    "product row twice": (dict(internal=I + [I[1]]), {6: 1, 10: 1, 28: 2}),
    "product price zero": (dict(internal=[("PRD0001", "Lamp", "0", "2026-01-01")] + I[1:]),
                           {26: 1, 27: 3}),
    "external price null": (dict(external=[("PRD0003", "Cable", None, "2026-01-01")]), {2: 1, 26: 1}),
    "unknown client": (dict(lines=fx.set_line(L, 2, "client_id", "CLI9999")), {13: 1}),
    "null client": (dict(lines=fx.set_line(L, 2, "client_id", None)), {3: 1, 13: 1}),
    "null cart": (dict(lines=fx.set_line(L, 2, "cart_id", None)), {3: 1, 4: 1, 11: 1, 22: 1}),
    "unknown product": (dict(lines=fx.set_line(L, 2, "product_id", "PRD9999")), {15: 1}),
    "second client": (dict(lines=fx.set_line(L, 1, "client_id", "CLI0002")), {16: 1}),
    "second date": (dict(lines=fx.set_line(L, 4, "date", "2026-02-06")), {17: 1}),
    "zero quantity": (dict(lines=fx.set_line(L, 2, "amount", "0")), {18: 1, 20: 1}),
    "negative price": (dict(lines=fx.set_line(L, 2, "price", "-4")), {19: 1, 20: 1}),
    "null line total": (dict(lines=fx.set_line(L, 2, "products_price", None)), {4: 1, 20: 1, 22: 1}),
    "line total off by half a cent": (dict(lines=fx.set_line(L, 2, "products_price", "16.005")),
                                      {20: 1, 22: 1}),
    "second line's cart total": (dict(lines=fx.set_line(L, 1, "cart_price", "141")), {21: 1}),
    "first line's cart total": (dict(lines=fx.set_line(L, 0, "cart_price", "141")), {21: 1, 22: 1}),
    "line twice": (dict(lines=L + [L[2]]), {8: 1, 12: 1, 22: 1}),
}


@pytest.mark.parametrize("name", sorted(MUTATIONS))
def test_one_defect(spark, name):
    kwargs, expected = MUTATIONS[name]
    expected = dict(expected)
    expected.setdefault(28, 1)
    model = build_model(fx.feeds(spark, **kwargs))
    assert nonzero(model) == {k: v for k, v in expected.items() if v}


@pytest.mark.parametrize("column,value,expected", [
    ("currency_original", "GBP", {23: 1, 25: 1, 28: 1}),
    ("product_source", "AUTRE", {24: 1, 28: 1}),
])
def test_catalogue_label_defects(spark, column, value, expected):
    model = build_model(fx.feeds(spark))
    bad = model.product.withColumn(
        column, F.when(F.col("product_id") == "PRD0001", F.lit(value)).otherwise(F.col(column)))
    m = type(model)(client=model.client, product=bad, cart_line=model.cart_line, cart=model.cart)
    assert nonzero(m) == expected


def test_hand_built_cart_table_checks(spark):
    model = build_model(fx.feeds(spark))
    doubled = model.cart.unionByName(model.cart.filter(F.col("cart_id") == "CRT00001"))
    m = type(model)(client=model.client, product=model.product, cart_line=model.cart_line, cart=doubled)
    got = nonzero(m)
    assert got[7] == 1 and got[11] == 1
    missing = model.cart.filter(F.col("cart_id") != "CRT00002")
    m = type(model)(client=model.client, product=model.product, cart_line=model.cart_line, cart=missing)
    assert nonzero(m)[14] == 1


def test_fused_report_counts_equal_rule_operators(spark, sf001):
    """The report's fused aggregates give the same counts as the single rules."""
    from cartwise.operators import quality as q
    from cartwise.plans import jobs

    m = jobs._model(spark, sf001)
    got = counts(m)
    want = {}
    for df, col, base in ((q.missing_cells(m), "null_cells", 1), (q.duplicate_count(m), "surplus_rows", 5),
                          (q.primary_key_violations(m), "violations", 9)):
        for i, r in enumerate(df.collect()):
            want[base + i] = r[col]
    for i, r in enumerate(q.foreign_key_orphans(m).collect()):
        want[13 + i] = r["orphans"]
    c = q.cart_conflict_counts(m.cart_line).first()
    want.update({16: c["multi_client"], 17: c["multi_date"], 21: c["multi_total"]})
    lr = q.line_rule_counts(m.cart_line).first()
    want.update({18: lr["invalid_quantity"], 19: lr["invalid_unit_price"], 20: lr["line_total_mismatch"]})
    want[22] = q.cart_total_mismatch(m.cart, m.cart_line).first()["carts"]
    pr = q.product_rule_counts(m.product).first()
    want.update({23: pr["invalid_currency"], 24: pr["invalid_source"], 25: pr["source_currency_mismatch"],
                 26: pr["invalid_catalogue_price"]})
    want[27] = q.catalogue_price_gap(m.cart_line, m.product).first()["pairs"]
    want[28] = q.sale_before_price_date(m.cart_line, m.product).first()["pairs"]
    assert got == want
