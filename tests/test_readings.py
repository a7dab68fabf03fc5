"""Reading rules: bad cells read as null, never as errors."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from cartwise.functions.readings import read_date, read_integer, read_number, read_text


def _read(spark, values, fn):
    df = spark.createDataFrame([(v,) for v in values], "v string")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_integer_reading(spark):
    got = _read(spark, ["3.0", "2.5", "abc", " 2 ", "1e3", "-1", "0", None, "", "+7", "9" * 30],
                read_integer)
    assert got == [3, None, None, 2, 1000, -1, 0, None, None, 7, None]


def test_number_reading(spark):
    got = _read(spark, [" 2 ", "NaN", "1,5", "1d", "inf", "12,90", "9.99 EUR", ".5", "5.", "-0.25",
                        "1e-2", "12\n", None], read_number)
    assert got == [2.0, None, None, None, None, None, None, 0.5, 5.0, -0.25, 0.01, None, None]


def test_date_reading(spark):
    got = _read(spark, ["2026-02-30", "2026", "2026-1-5 junk", "2025/03/04", "2025-03-04", "2024-02-29",
                        " 2025-03-04", None], read_date)
    assert got == [None, None, None, None, dt.date(2025, 3, 4), dt.date(2024, 2, 29), None, None]


def test_missing_tokens_are_exact(spark):
    tokens = ("", "NA", "N/A", "NULL", "null", "None", "nan")
    got = _read(spark, ["NA", " NA", "na", "", "None", "007", "x"], lambda c: read_text(c, tokens))
    assert got == [None, " NA", "na", None, None, "007", "x"]
