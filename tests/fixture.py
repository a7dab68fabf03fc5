"""A five-line retail fixture as raw feeds, and helpers to mutate it.

All names and values are made up for the tests.
"""

from __future__ import annotations

from pyspark.sql import SparkSession

from cartwise.sources.feeds import Feeds, bind_feed

CLIENTS = [
    ("CLI0001", "Ada North", "34", "F", "2021-03-04", "active"),
    ("CLI0002", "Ben East", "58", "M", "2022-10-30", "inactive"),
    ("CLI0003", "Cy West", "27", "M", "2020-06-01", "active"),
]
INTERNAL = [
    ("PRD0001", "Lamp", "10.00", "2026-01-01"),
    ("PRD0002", "Desk", "120.50", "2026-02-01"),
]
EXTERNAL = [
    ("PRD0003", "Cable", "4.25", "2026-01-01"),
]
LINES = [
    ("TRX000001", "2026-01-10", "CLI0001", "CRT00001", "PRD0001", "2", "10.00", "20.00", "140.50"),
    ("TRX000002", "2026-01-10", "CLI0001", "CRT00001", "PRD0002", "1", "120.50", "120.50", "140.50"),
    ("TRX000003", "2026-01-10", "CLI0002", "CRT00002", "PRD0003", "4", "4.00", "16.00", "16.00"),
    ("TRX000004", "2026-02-05", "CLI0001", "CRT00003", "PRD0001", "1", "10.00", "10.00", "40.00"),
    ("TRX000005", "2026-02-05", "CLI0001", "CRT00003", "PRD0001", "3", "10.00", "30.00", "40.00"),
]
LINE_FIELDS = ("trsx_id", "date", "client_id", "cart_id", "product_id", "amount", "price",
               "products_price", "cart_price")


def feeds(spark: SparkSession, clients=None, internal=None, external=None, lines=None) -> Feeds:
    clients = CLIENTS if clients is None else clients
    internal = INTERNAL if internal is None else internal
    external = EXTERNAL if external is None else external
    lines = LINES if lines is None else lines
    shopper = spark.createDataFrame(
        [c + (i,) for i, c in enumerate(clients)],
        "client_id string, name string, age string, sexe string, opening_date string, status string, "
        "record_pos bigint")
    cat = "product_id string, product_name string, product_price string, price_date string, record_pos bigint"
    ci = spark.createDataFrame([p + (i,) for i, p in enumerate(internal)], cat)
    ce = spark.createDataFrame([p + (i,) for i, p in enumerate(external)], cat)
    cl = spark.createDataFrame(
        [line + (f"txn_{line[1] or 'x'}.csv", None, i) for i, line in enumerate(lines)],
        ", ".join(f"{c} string" for c in LINE_FIELDS)
        + ", src_file string, received_at timestamp_ntz, line_pos bigint")
    return Feeds(shopper_feed=bind_feed(shopper, "shopper_feed"),
                 catalogue_internal=bind_feed(ci, "catalogue_internal"),
                 catalogue_external=bind_feed(ce, "catalogue_external"),
                 cart_line_feed=bind_feed(cl, "cart_line_feed"))


def set_line(lines, index: int, field: str, value):
    out = [list(x) for x in lines]
    out[index][LINE_FIELDS.index(field)] = value
    return [tuple(x) for x in out]
