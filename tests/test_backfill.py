"""The report after each delivery, against the report run over the lines delivered by then."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cartwise.operators.build import Model, build_cart, build_cart_line, build_client, build_product
from cartwise.plans.backfill import report_by_delivery
from cartwise.plans.report import quality_report
from cartwise.sources.feeds import load_feeds


@pytest.fixture(scope="module")
def feeds(spark, sf0001):
    return load_feeds(spark, sf0001)


def test_each_delivery_has_the_report_of_its_day(spark, feeds):
    clients, products = build_client(feeds.shopper_feed), build_product(feeds.catalogue_internal, feeds.catalogue_external)
    # Three deliveries that share carts, keys and copies: lines are dealt to them by position, the last lines first.
    dealt = feeds.cart_line_feed.withColumn("src_file", F.concat(F.lit("f"), 2 - F.col("line_pos") % 3))
    lines = build_cart_line(dealt, ("src_file",)).cache()
    found = report_by_delivery(clients, products, lines).collect()
    assert len(found) == 3 * 29
    before = dict.fromkeys(range(1, 30), 0)
    for name in ("f0", "f1", "f2"):
        sofar = lines.where(F.col("src_file") <= name).drop("src_file")
        want = {r["check_no"]: r for r in quality_report(spark, Model(clients, products, sofar, build_cart(sofar), True)).collect()}
        got = {r["check_no"]: r for r in found if r["src_file"] == name}
        for no, r in want.items():
            assert (no, got[no]["nombre_anomalies"]) == (no, r["nombre_anomalies"])
            assert got[no]["new_anomalies"] == r["nombre_anomalies"] - before[no]
            assert (got[no]["statut"], got[no]["criticite"]) == (r["statut"], r["criticite"])
            before[no] = r["nombre_anomalies"]
    lines.unpersist()


def test_no_lines_give_no_rows(feeds):
    clients, products = build_client(feeds.shopper_feed), build_product(feeds.catalogue_internal, feeds.catalogue_external)
    assert report_by_delivery(clients, products, build_cart_line(feeds.cart_line_feed.limit(0), ("src_file",))).count() == 0
