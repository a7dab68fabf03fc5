"""CSV export of the model tables and its read-back check.

Files are UTF-8 with a byte-order mark, comma separated, with a header and no
index column; dates are YYYY-MM-DD, strings are untrimmed, money is written as
plain decimals and null as an empty cell. Each table is a folder of part files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.model import MODEL_COLUMNS, MODEL_DDL, MODEL_TABLES
from cartwise.operators.build import Model

BOM = "﻿"
_CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "dateFormat": "yyyy-MM-dd", "nullValue": "", "emptyValue": '""',
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
}


def plain_decimal(c: F.Column) -> F.Column:
    """A double's shortest exact digits as plain text: no exponent, no trailing zeros, none lost."""
    text = c.cast("string")
    # Most numbers have no exponent and at most a ".0" too many; only the others are taken apart.
    return F.when(~text.contains("E"), F.when(text.endswith(".0"), text.substr(F.lit(1), F.length(text) - 2)).otherwise(text)).when(
        text.rlike(r"\d"), _without_exponent(text)).otherwise(text)


def _without_exponent(text: F.Column) -> F.Column:
    """``-1.25E7`` and the like, written out. Java writes one digit before the point."""
    sign, number = F.when(text.startswith("-"), "-").otherwise(""), F.translate(text, "-", "")
    small = text.contains("E-")
    digits = F.regexp_replace(F.translate(F.substring_index(number, "E", 1), ".", ""), "0+$", "")
    power = F.substring_index(number, "E", -1).cast("int")
    behind = F.concat(F.lit("0."), F.repeat(F.lit("0"), power - 1), digits)
    before = F.concat(digits, F.repeat(F.lit("0"), power + 1 - F.length(digits)))
    cut = F.when(F.length(digits) > power + 1, F.concat(digits.substr(F.lit(1), power + 1), F.lit("."), digits.substr(power + 2, F.length(digits))))
    return F.concat(sign, F.when(small, behind).otherwise(F.coalesce(cut, before)))


def _as_csv_columns(df: DataFrame, table: str) -> DataFrame:
    types = dict(df.dtypes)
    cols = []
    for i, name in enumerate(MODEL_COLUMNS[table]):
        c = F.col(name)
        if types[name] == "double":
            c = plain_decimal(c)
        elif types[name] == "date":
            c = F.date_format(c, "yyyy-MM-dd")
        cols.append(c.alias(BOM + name if i == 0 else name))
    return df.select(*cols)


def write_csv_table(df: DataFrame, table: str, folder: str) -> None:
    _as_csv_columns(df, table).write.options(**_CSV_OPTIONS).csv(folder)


def read_csv_table(spark: SparkSession, table: str, folder: str) -> DataFrame:
    """Read an exported table back with the model schema (bound by position)."""
    return (spark.read.schema(MODEL_DDL[table]).options(**_CSV_OPTIONS)
            .option("multiLine", "true").option("mode", "FAILFAST").csv(folder))


class ExportMismatch(RuntimeError):
    """An exported table doesn't read back as it was written."""


def export_tables(spark: SparkSession, model: Model, root: str, version: str) -> DataFrame:
    """Write the four model tables as CSV, read them back and compare as multisets.

    Each table has a folder of its own under ``root/export/<version>``. The newest export
    whose tables all read back alike is the current one (see :func:`current_export`).
    Returns one row per table: rows written, rows read and whether the rows match.
    """
    folder = f"{root.rstrip('/')}/export/{version}"
    for t in MODEL_TABLES:
        write_csv_table(model.table(t).select(*MODEL_COLUMNS[t]), t, f"{folder}/{t}")
    # Four rows; the comparison must have run before the export counts.
    found = _compare(spark, model, folder).collect()
    if all(r["same_rows"] for r in found):
        spark.createDataFrame([(version,)], "version string").coalesce(1).write.mode("append").parquet(f"{root.rstrip('/')}/export/commits")
    return spark.createDataFrame(found, "table_name string, rows_written bigint, rows_read bigint, same_rows boolean")


def current_export(spark: SparkSession, root: str) -> str:
    """The folder of the newest complete export, which replaces all earlier ones."""
    newest = spark.read.parquet(f"{root.rstrip('/')}/export/commits").agg(F.max("version")).first()[0]
    return f"{root.rstrip('/')}/export/{newest}"


def _compare(spark: SparkSession, model: Model, out_dir: str) -> DataFrame:
    """Per table: counts of written and read rows, and whether every distinct row
    occurs equally often on both sides (a full join of per-row counts)."""
    parts = []
    for t in MODEL_TABLES:
        cols = list(MODEL_COLUMNS[t])
        written = model.table(t).select(*cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("w"))
        back = read_csv_table(spark, t, f"{out_dir.rstrip('/')}/{t}").groupBy(*cols).agg(
            F.count(F.lit(1)).alias("r"))
        cond = [written[c].eqNullSafe(back[c]) for c in cols]
        j = written.join(back, cond, "full")
        parts.append(j.agg(
            F.coalesce(F.sum("w"), F.lit(0)).cast("long").alias("rows_written"),
            F.coalesce(F.sum("r"), F.lit(0)).cast("long").alias("rows_read"),
            F.coalesce(F.count_if(~F.coalesce(F.col("w") == F.col("r"), F.lit(False))), F.lit(0))
            .alias("differing_groups"))
            .select(F.lit(t).alias("table_name"), "rows_written", "rows_read",
                    (F.col("differing_groups") == 0).alias("same_rows")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
