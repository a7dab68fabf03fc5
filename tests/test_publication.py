"""Clean publication, tables known by name and amounts of any size; feeds made up for the tests unless read from a folder."""

from __future__ import annotations

import os
import re

import pytest
from pyspark.sql import functions as F

from cartwise.operators import analytics as a
from cartwise.operators.baskets import bought_together
from cartwise.operators.build import build_model
from cartwise.plans import jobs
from cartwise.plans.report import quality_report, table_constraints
from tests import fixture as fx


def test_huge_amounts_count_in_every_total(spark):
    lines = fx.set_line(fx.set_line(fx.LINES, 2, "cart_price", "1e29"), 2, "products_price", "1e29")
    m = build_model(fx.feeds(spark, lines=lines))
    assert a.revenue_summary(m).first()["chiffre_affaires_total"] == 1e29
    assert a.cumulative_revenue(m).orderBy(F.desc("date")).first()["chiffre_affaires_cumule"] == 1e29
    assert {r["status"]: r["chiffre_affaires"] for r in a.sales_by_status(m).collect()} == {"active": 180.5, "inactive": 1e29}
    assert {r["status"]: r["part_ca_pct"] for r in a.status_shares(m).collect()} == {"active": 0.0, "inactive": 100.0}
    assert a.top_products_revenue(m).first()["chiffre_affaires"] == 1e29
    failing = {r["check_no"] for r in quality_report(spark, m).filter("nombre_anomalies > 0").collect()}
    assert failing == {20, 28}


def test_large_carts_are_split(spark, sf0001):
    lines = jobs._model(spark, sf0001).cart_line.withColumn("cart_id", F.when(F.col("line_pos") % 9 > 0, F.col("cart_id")).otherwise("one"))
    whole, split = (sorted(map(tuple, bought_together(lines, block=size).collect())) for size in (10 ** 6, 7))
    assert whole == split and len(whole) > 100


def test_pairs_are_counted_by_as_many_tasks_as_they_need(spark, sf0001):
    lines = jobs._model(spark, sf0001).cart_line
    few, many = (bought_together(lines, pairs_per_task=size) for size in (10 ** 6, 100))
    tasks = [{int(n) for n in re.findall(r"hashpartitioning\([^()]*, (\d+)\), REPARTITION_BY_NUM", df._jdf.queryExecution().executedPlan().toString())}
             for df in (few, many)]
    assert not tasks[0] and min(tasks[1]) > 10
    assert sorted(map(tuple, few.collect())) == sorted(map(tuple, many.collect()))


def test_the_report_reads_the_lines_rarely(spark, sf0001):
    plan = jobs.quality_report(spark, sf0001)._jdf.queryExecution().executedPlan().toString()
    # Two more readings went into the staged groupings.
    assert plan.count("cart_line_feed.parquet") <= 2
