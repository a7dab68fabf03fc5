"""Rounding at the edges, exact CSV numbers and the refusal of repeated catalogue keys; all values made up for the tests."""

import pytest
from pyspark.sql import functions as F

from cartwise.functions.numeric import exact_mean, percent
from cartwise.operators.profile import cart_size_stats
from cartwise.operators.quality import RepeatedCatalogueKeyError, assert_unique_products
from cartwise.sources.export import plain_decimal


def test_ratios_are_rounded_once(spark):
    row = spark.range(1).select(
        percent(F.lit(1234499999), F.lit(10000000000)).alias("a"), percent(F.lit(1), F.lit(8)).alias("b"),
        percent(F.lit(-1), F.lit(800)).alias("c"), percent(F.lit(1), F.lit(0)).alias("d"),
        exact_mean(F.lit("100000000.4999999999").cast("decimal(38,10)"), F.lit(100000000)).alias("e"),
        exact_mean(F.lit("2.01").cast("decimal(38,10)"), F.lit(2)).alias("f")).first()
    assert tuple(row) == (12.34, 12.5, -0.13, None, 1.0, 1.01)


def test_cart_size_deviation_keeps_its_sixth_place(spark):
    lines = [(c, p) for c in range(5) for p in (1, 2)] + [(5, 1)]
    frame = spark.createDataFrame([(str(c), str(p)) for c, p in lines], "cart_id string, product_id string")
    assert cart_size_stats(frame).first()["stddev"] == 0.408248


def test_exported_numbers_lose_nothing(spark):
    values = [0.1234567890123456, 1e27, 1.5e-7, 12.0, 0.0, -3.25, 100.0, 1e7, 123456789.125, 5e-324, None]
    found = [r[0] for r in spark.createDataFrame([(v,) for v in values], "v double").select(plain_decimal(F.col("v"))).collect()]
    assert [None if t is None else float(t) for t in found] == values
    assert not any("E" in t or t.endswith(".") for t in found if t)
    assert found[1] == "1" + "0" * 27 and found[3] == "12" and found[4] == "0" and found[6] == "100"


def test_all_repeated_products_are_listed(spark):
    products = spark.createDataFrame([(f"P{i % 30}",) for i in range(60)] + [("Q",)], "product_id string")
    with pytest.raises(RepeatedCatalogueKeyError, match="30 values") as error:
        assert_unique_products(products)
    path = str(error.value).split("; ")[1].removesuffix(" lists them")
    assert {r["product_id"] for r in spark.read.parquet(path).collect()} == {f"P{i}" for i in range(30)}
    assert_unique_products(products.distinct())
