"""CSV export round trip, versioned publication, report history and the daily batch."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from cartwise.operators.build import build_model
from cartwise.plans.report import table_constraints
from cartwise.sources.export import BOM, current_export, export_tables
from tests import fixture as fx


def test_export_round_trip_keeps_awkward_values(spark, scratch):
    # Made-up values chosen to stress quoting, spaces, large money and nulls.
    clients = [("CLI0001", ' Ada, "the" North ', "34", "F", "2021-03-04", "active"),
               ("CLI0002", None, None, "M", "2022-10-30", "inactive"),
               ("CLI0003", "", "27", "M", "2020-06-01", "active")]
    lines = fx.set_line(fx.LINES, 0, "cart_price", "123456789.12")
    model = build_model(fx.feeds(spark, clients=clients, lines=lines))
    out = export_tables(spark, model, scratch, "first").collect()
    assert all(r["same_rows"] and r["rows_written"] == r["rows_read"] for r in out)
    first = sorted(glob.glob(os.path.join(current_export(spark, scratch), "CLIENT", "part-*.csv")))[0]
    raw = open(first, "rb").read()
    assert raw.startswith(BOM.encode("utf-8") + b"client_id,")
    panier = b"".join(open(p, "rb").read() for p in glob.glob(os.path.join(scratch, "export", "first", "PANIER", "*.csv")))
    assert b"123456789.12" in panier and b"E" not in panier.replace(b"PANIER", b"")
