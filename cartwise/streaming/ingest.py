"""Continuous ingestion of daily cart-line files into the typed LIGNE_PANIER table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampNTZType

from cartwise.model import FEED_COLUMNS
from cartwise.operators.build import build_cart_line
from cartwise.sources.feeds import bind_feed

CART_LINE_FEED_SCHEMA = StructType(
    [StructField(c, StringType()) for c in FEED_COLUMNS["cart_line_feed"]]
    + [StructField("src_file", StringType()), StructField("received_at", TimestampNTZType()),
       StructField("line_pos", LongType())])


def cart_line_stream(spark: SparkSession, landing_dir: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """The raw cart-line files of ``landing_dir`` as a stream, oldest files first.

    With ``max_files_per_trigger`` 1, every delivered file is a batch of its own.
    """
    reader = spark.readStream.schema(CART_LINE_FEED_SCHEMA).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return bind_feed(reader.parquet(landing_dir), "cart_line_feed")


def start_cart_line_ingest(spark: SparkSession, landing_dir: str, table_dir: str,
                           checkpoint_dir: str, available_now: bool = True,
                           max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Type each arriving line and append it to the Parquet table at ``table_dir``.

    The file sink commits each micro-batch atomically with the source offsets
    in ``checkpoint_dir``, so a restart neither loses nor doubles a line. No
    watermark is set: late lines are accepted like any other.
    """
    typed = build_cart_line(cart_line_stream(spark, landing_dir, max_files_per_trigger))
    return run_stream(typed.writeStream.format("parquet").outputMode("append"), checkpoint_dir, available_now).start(table_dir)


def run_stream(writer: DataStreamWriter, checkpoint_dir: str, available_now: bool) -> DataStreamWriter:
    """The writer set to go through all files there are and stop, or to look for new ones every minute."""
    writer = writer.option("checkpointLocation", checkpoint_dir)
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
