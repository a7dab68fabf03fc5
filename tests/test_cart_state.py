"""Cart headers and daily sales kept from batches of lines; the lines are made up for the tests."""

from __future__ import annotations

import datetime as dt
import os
import time

from pyspark.sql import functions as F

from cartwise.model import FEED_COLUMNS
from cartwise.streaming.carts import append_headers, current_carts, current_daily_sales, start_cart_stream

LINES = "cart_id string, line_pos long, date date, cart_price double, client_id string"
DAY = dt.date(2025, 3, 1)


def carts_of(spark, table):
    return {r["cart_id"]: (r["first_line_pos"], r["cart_price"]) for r in current_carts(spark, table).collect()}


def test_batches_in_any_order_and_again_give_the_first_lines(spark, tmp_path):
    table = str(tmp_path / "carts")
    assert carts_of(spark, table) == {}
    first = spark.createDataFrame([("A", 5, DAY, 10.0, "c"), ("A", 7, DAY, 12.0, "c"), ("B", 6, DAY, 20.0, "c"), (None, 8, DAY, 1.0, "c")], LINES)
    second = spark.createDataFrame([("A", 2, DAY, 11.0, "c"), ("C", 9, DAY, 5.0, "d")], LINES)
    append_headers(first, table)
    assert spark.read.parquet(table).count() == 3
    for _ in range(2):
        append_headers(second, table)
        assert carts_of(spark, table) == {"A": (2, 11.0), "B": (6, 20.0), "C": (9, 5.0), None: (8, 1.0)}
        assert [tuple(r) for r in current_daily_sales(spark, table).collect()] == [(DAY, 3, 36.0)]


def test_a_stream_takes_a_file_a_batch_and_goes_on_after_a_stop(spark, tmp_path):
    landing, table, checkpoint = (str(tmp_path / n) for n in ("landing", "carts", "checkpoint"))

    def deliver(day, cart_ids):
        cells = {"date": f"2025-03-{day:02d}", "cart_price": "10", "client_id": "c"}
        rows = spark.createDataFrame([(c, i) for i, c in enumerate(cart_ids, 100 * day)], "cart_id string, line_pos long").select(
            *[F.col(c) if c == "cart_id" else F.lit(cells.get(c)).cast("string").alias(c) for c in FEED_COLUMNS["cart_line_feed"]],
            F.lit(f"txn_{day}.csv").alias("src_file"), F.lit(None).cast("timestamp_ntz").alias("received_at"), "line_pos")
        rows.coalesce(1).write.mode("append").parquet(landing)
        time.sleep(0.01)

    def run():
        query = start_cart_stream(spark, landing, table, checkpoint, max_files_per_trigger=1)
        query.awaitTermination()
        return len(os.listdir(f"{checkpoint}/commits")) // 2

    deliver(1, ["A", "B"])
    deliver(2, ["B", "C"])
    assert run() == 2
    deliver(3, ["A", "D"])
    assert run() == 3 and run() == 3
    assert carts_of(spark, table) == {"A": (100, 10.0), "B": (101, 10.0), "C": (201, 10.0), "D": (301, 10.0)}
    assert spark.read.parquet(table).count() == 6
