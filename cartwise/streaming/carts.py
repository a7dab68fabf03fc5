"""Cart headers and daily sales kept current as line batches arrive.

Each batch appends the headers of its own carts to a Parquet table, and nothing else. A cart
may so have several headers there; reading takes the one with the smallest line_pos, the
cart's first line in file order, whenever that line arrived. A batch that comes again after a
crash adds rows that change nothing, and no day is ever closed to late lines.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cartwise.operators.analytics import daily_sales_of
from cartwise.operators.build import CART_COLUMNS, build_cart, build_cart_line
from cartwise.sources.location import is_missing
from cartwise.streaming.ingest import cart_line_stream, run_stream

CART_SCHEMA = "cart_id string, first_line_pos bigint, date date, cart_price double, client_id string"


def append_headers(lines: DataFrame, table_dir: str) -> None:
    """Add the headers of a batch of typed lines, one row per cart of the batch."""
    build_cart(lines).select(*CART_COLUMNS).write.mode("append").parquet(table_dir)


def current_carts(spark: SparkSession, table_dir: str) -> DataFrame:
    """The cart table as of now: one header per cart, the null cart included."""
    try:
        headers = spark.read.schema(CART_SCHEMA).parquet(table_dir)
    except AnalysisException as error:
        if not is_missing(error):
            raise
        return spark.createDataFrame([], CART_SCHEMA)
    return build_cart(headers.withColumnRenamed("first_line_pos", "line_pos"))


def current_daily_sales(spark: SparkSession, table_dir: str) -> DataFrame:
    """Carts and revenue per day with sales, as of now."""
    return daily_sales_of(current_carts(spark, table_dir))


def start_cart_stream(spark: SparkSession, landing_dir: str, table_dir: str, checkpoint_dir: str,
                      available_now: bool = True, max_files_per_trigger: int | None = None) -> StreamingQuery:
    """Stream arriving lines into the cart table at ``table_dir``."""
    lines = build_cart_line(cart_line_stream(spark, landing_dir, max_files_per_trigger))
    return run_stream(lines.writeStream.foreachBatch(lambda batch, _: append_headers(batch, table_dir)), checkpoint_dir, available_now).start()
