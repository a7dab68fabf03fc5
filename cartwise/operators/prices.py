"""Catalogue prices over time: each product's history, and the price that held when a line was sold.

A product's catalogue rows collapse to one entry per price date before anything is joined,
so its list is no longer than the calendar. Lines meet that list in a salted join: no pair
of line and catalogue row is ever written, and a product with a large share of all lines is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import CENT_ATOL, CENT_RTOL, is_close, money_difference
from cartwise.operators.joins import salted_join


def price_history(products: DataFrame) -> DataFrame:
    """Periods of equal price per catalogue and product, without gaps or overlaps.

    The first catalogue row of a date gives that date's price. A period ends the day before
    the next one starts; the last has no end.
    """
    key = ["product_source", "product_id"]
    dated = products.filter(F.col("product_id").isNotNull() & F.col("product_price_original").isNotNull()
                            & F.col("price_date").isNotNull())
    daily = dated.groupBy(*key, "price_date").agg(
        F.min_by(F.struct("product_price_original", "currency_original"), "record_pos").alias("first"))
    in_time = Window.partitionBy(*key).orderBy("price_date")
    price = F.col("first.product_price_original")
    starts = daily.withColumn("before", F.lag(price).over(in_time)).filter(F.col("before").isNull() | (price != F.col("before")))
    return starts.select(
        *key, F.col("price_date").alias("valid_from"),
        F.date_sub(F.lead("price_date").over(in_time), 1).alias("valid_to"),
        "first.currency_original", price.alias("price"), F.col("before").alias("previous_price"))


def dated_prices(products: DataFrame) -> DataFrame:
    """Per product id, ``prices``: date, price and currency in date order, from both catalogues together.

    Of several rows for one date the first in file order counts, internal before external.
    """
    dated = products.filter(F.col("product_id").isNotNull() & F.col("product_price_original").isNotNull()
                            & F.col("price_date").isNotNull())
    daily = dated.groupBy("product_id", "price_date").agg(F.min_by(
        F.struct("product_price_original", "currency_original"), F.struct("catalogue_order", "record_pos")).alias("row"))
    return daily.groupBy("product_id").agg(F.sort_array(F.collect_list(F.struct(
        "price_date", F.col("row.product_price_original").alias("price"),
        F.col("row.currency_original").alias("currency")))).alias("prices"))


def sale_price_at_date(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Every line with the catalogue price in force on its date, the difference and whether that is a gap.

    In force is the product's latest price dated on or before the sale. ``is_gap`` allows a
    cent plus a hundred-thousandth of the catalogue price; without a price on either side it
    is true. Currencies are labels and are never converted.
    """
    lines = cart_lines.select("line_pos", "product_id", "date", "price")
    known = salted_join(lines, dated_prices(products), ["product_id"], salt_on=["line_pos"], how="left")
    past = F.filter("prices", lambda p: p["price_date"] <= F.col("date"))
    held = known.withColumn("held", F.get(past, F.size(past) - 1))
    return held.select(
        "line_pos", "product_id", "date", "price", F.col("held.price").alias("catalogue_price"), F.col("held.price_date"),
        F.col("held.currency").alias("currency_original"), money_difference("price", "held.price").alias("delta"),
        (~is_close("price", "held.price", CENT_RTOL, CENT_ATOL)).alias("is_gap"))


def later_price_counts(products: DataFrame) -> DataFrame:
    """Per product id (null included), ``later``: each price date with the number of catalogue rows from it on."""
    onwards = Window.partitionBy("product_id").orderBy(F.desc("price_date"))
    counts = products.filter(F.col("price_date").isNotNull()).groupBy("product_id", "price_date").agg(F.count(F.lit(1)).alias("n"))
    return counts.withColumn("rows", F.sum("n").over(onwards)).groupBy("product_id").agg(
        F.sort_array(F.collect_list(F.struct("price_date", "rows"))).alias("later"))


def line_rule_rows(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """The lines that break a line rule, with the values and the file needed to trace each fault.

    The rules are those of the quality report: quantity, unit price, line total, and sales
    dated before a catalogue row of their product (``later_prices`` counts those rows).
    ``cart_lines`` needs ``src_file`` beside the line columns.
    """
    lines = cart_lines.select("line_pos", "src_file", "trsx_id", "cart_id", "product_id", "date", "amount", "price", "products_price")
    dated = salted_join(lines, later_price_counts(products), ["product_id"], salt_on=["line_pos"], how="left", null_safe=True)
    expected = F.col("amount") * F.col("price")
    after = F.filter("later", lambda p: p["price_date"] > F.col("date"))
    judged = dated.select(
        *lines.columns, F.round(expected, 2).alias("expected_total"),
        (F.col("amount").isNull() | (F.col("amount") <= 0)).alias("bad_quantity"),
        (F.col("price").isNull() | (F.col("price") < 0)).alias("bad_unit_price"),
        (~is_close("products_price", expected)).alias("bad_line_total"),
        F.coalesce(F.get(after, F.lit(0))["rows"], F.lit(0)).cast("long").alias("later_prices"))
    return judged.filter(F.col("bad_quantity") | F.col("bad_unit_price") | F.col("bad_line_total") | (F.col("later_prices") > 0))
