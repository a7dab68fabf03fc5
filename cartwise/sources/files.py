"""Scans of raw feed files: CSV and XML, all cells as text, bound by column name.

Landing columns are derived from the files: a record position in file order
(file path, then offset in the file) and, for cart lines, the file name and the
file's modification time as arrival time.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartwise.model import FEED_COLUMNS, FEEDS
from cartwise.sources.feeds import Feeds, MissingInputError
from cartwise.sources.storage import data_files, exists, read_ends

CSV_OPTIONS = {
    "header": "true", "sep": ",", "quote": '"', "escape": '"', "encoding": "UTF-8",
    "nullValue": None, "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
    "mode": "FAILFAST", "enforceSchema": "false",
}


def with_file_position(df: DataFrame, name: str) -> DataFrame:
    """Add ``name``: the 0-based position of each row in file order (file path,
    then offset), without sending rows to one task.

    Rows of one file split are read in order and get consecutive
    ``monotonically_increasing_id`` values, so a small table of splits (one row
    per split with its first id and row count) gives each split's starting
    position by a running sum; every row then adds its offset in its split. That table
    is broadcast, so the rows themselves are never shuffled.
    """
    tagged = df.select("*", F.col("_metadata.file_path").alias("__file"),
                       F.col("_metadata.file_block_start").alias("__block"),
                       F.spark_partition_id().alias("__part"),
                       F.monotonically_increasing_id().alias("__id"))
    splits = tagged.groupBy("__part", "__file", "__block").agg(
        F.min("__id").alias("__first"), F.count(F.lit(1)).alias("__n"))
    order = Window.orderBy("__file", "__block", "__part").rowsBetween(
        Window.unboundedPreceding, -1)
    starts = splits.select("__part", "__file", "__block", "__first",
                           F.coalesce(F.sum("__n").over(order), F.lit(0)).alias("__start"))
    positioned = tagged.join(F.broadcast(starts), ["__part", "__file", "__block"])
    return positioned.withColumn(name, F.col("__start") + F.col("__id") - F.col("__first")) \
        .drop("__part", "__file", "__block", "__id", "__first", "__start")


def _text_schema(columns: Sequence[str]) -> StructType:
    return StructType([StructField(c, StringType()) for c in columns])


def read_csv_feed(spark: SparkSession, path: str, feed: str, multiline: bool = False) -> DataFrame:
    """A CSV feed with a header, every source column read as text and bound by name.

    Doubled quotes are unescaped, a leading byte-order mark is dropped, and a
    row with more or fewer fields than the header fails the read.
    """
    opts = {k: v for k, v in CSV_OPTIONS.items() if v is not None}
    raw = spark.read.options(**opts).option("multiLine", str(multiline).lower()) \
        .option("inferSchema", "false").csv(path)
    missing = [c for c in FEED_COLUMNS[feed] if c not in raw.columns]
    if missing:
        raise ValueError(f"{path}: header lacks {', '.join(missing)}")
    # Re-read with an all-text schema in header order so fields bind by name.
    typed = spark.read.options(**opts).option("multiLine", str(multiline).lower()) \
        .schema(_text_schema(raw.columns)).csv(path)
    return _with_landing(typed.select(*FEED_COLUMNS[feed], "_metadata"), feed)


def read_xml_feed(spark: SparkSession, path: str, feed: str, row_tag: str) -> DataFrame:
    """An XML feed: one row per ``row_tag`` element, one text column per child tag.

    Whitespace is kept, an empty or missing tag reads as null, attributes are
    ignored and a malformed record fails the read.
    """
    reader = (spark.read.format("xml").option("rowTag", row_tag)
              .option("ignoreSurroundingSpaces", "false").option("nullValue", "")
              .option("mode", "FAILFAST").option("excludeAttribute", "true")
              .schema(_text_schema(FEED_COLUMNS[feed])))
    return _with_landing(reader.load(path).select(*FEED_COLUMNS[feed], "_metadata"), feed)


def _with_landing(df: DataFrame, feed: str) -> DataFrame:
    if feed == "cart_line_feed":
        df = df.withColumn("src_file", F.col("_metadata.file_name")) \
            .withColumn("received_at", F.col("_metadata.file_modification_time").cast("timestamp_ntz"))
        out = with_file_position(df, "line_pos")
    else:
        out = with_file_position(df, "record_pos")
    return out.drop("_metadata")


def xml_is_complete(spark: SparkSession, path: str) -> bool:
    """Whether every file under ``path`` ends with its root's closing tag.

    A file cut off between two records would otherwise be read as a complete one. Only both
    ends of a file are read.
    """
    return not cut_off_files(spark, path)


def cut_off_files(spark: SparkSession, path: str) -> list[str]:
    """The XML files under ``path`` that don't end with the closing tag of their root."""
    def cut_off(file: str) -> bool:
        head, tail = read_ends(spark, file)
        root = re.search(rb"<([^\s<>/!?]+)", re.sub(rb"<!--.*?-->", b"", head, flags=re.S))
        closing = re.sub(rb"<!--.*?-->|\s+$", b"", tail, flags=re.S).rstrip()
        empty = root and re.search(rb"<" + re.escape(root[1]) + rb"(\s[^<>]*)?/>$", closing)
        return not (root and (empty or re.search(rb"</" + re.escape(root[1]) + rb"\s*>$", closing)))

    return [file for file in data_files(spark, path) if cut_off(file)]


@dataclass(frozen=True)
class FeedFile:
    """Where a feed was delivered: a file or folder, and for XML the tag of its records."""

    path: str
    row_tag: str | None = None


class IncompleteFileError(RuntimeError):
    """XML files that were cut off."""


def load_files(spark: SparkSession, files: dict[str, FeedFile]) -> Feeds:
    """The four feeds from their delivered files, refused before any is read.

    One error names all missing files, another all XML files that are cut off. Cells of CSV
    files may hold line breaks, so each file is read by one task; large feeds come as several.
    """
    missing = {f: "not delivered" if f not in files else f"no file at {files[f].path}"
               for f in FEEDS if f not in files or not exists(spark, files[f].path) or not data_files(spark, files[f].path)}
    if missing:
        raise MissingInputError(missing)
    cut = [file for f in FEEDS if files[f].row_tag for file in cut_off_files(spark, files[f].path)]
    if cut:
        raise IncompleteFileError("cut off before the closing root tag: " + ", ".join(cut))
    return Feeds(**{name: read_xml_feed(spark, file.path, name, file.row_tag) if file.row_tag
                    else read_csv_feed(spark, file.path, name, multiline=True) for name, file in files.items()})
