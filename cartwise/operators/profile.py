"""Profiling of raw feeds and model tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartwise.functions.readings import read_text
from cartwise.model import FEED_COLUMNS, FEEDS, MODEL_COLUMNS, MODEL_TABLES, missing_tokens
from cartwise.operators.analytics import carts, ranked
from cartwise.operators.build import Model
from cartwise.operators.quality import union_all
from cartwise.sources.feeds import Feeds


def _zero(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("long")


def column_profile(spark: SparkSession, feeds: Feeds) -> DataFrame:
    """Per feed column: type, rows, missing cells, missing share and distinct values
    (all missing cells counting together as one value).

    The feed is unpivoted to (column, value) pairs and reduced per pair with a
    map-side partial aggregate, then per column; no per-column distinct over the
    raw rows is ever materialised in one task.
    """
    parts = []
    for name in FEEDS:
        df = feeds.get(name)
        cols = list(FEED_COLUMNS[name])
        tokens = missing_tokens(name)
        typed = {c: dict(df.dtypes)[c] for c in cols}
        values = df.select(*[read_text(c, tokens).alias(c) for c in cols]).unpivot(
            [], cols, "column_name", "value")
        per_value = values.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
        per_column = per_value.groupBy("column_name").agg(
            F.count(F.lit(1)).cast("long").alias("distinct_values"),
            _zero(F.sum("n")).alias("rows"),
            _zero(F.sum(F.when(F.col("value").isNull(), F.col("n")))).alias("missing"))
        # Every column gets a row, also for an empty feed.
        names = spark.createDataFrame([(c, typed[c]) for c in cols],
                                      "column_name string, data_type string")
        p = names.join(per_column, "column_name", "left").select(
            F.lit(name).alias("dataset"), "column_name", "data_type",
            _zero(F.col("rows")).alias("rows"), _zero(F.col("missing")).alias("missing"),
            F.when(F.coalesce(F.col("rows"), F.lit(0)) > 0,
                   F.round(F.col("missing").cast("decimal(38,10)") * 100
                           / F.col("rows").cast("decimal(20,0)"), 2))
            .otherwise(F.lit(0)).cast("double").alias("missing_pct"),
            _zero(F.col("distinct_values")).alias("distinct_values"))
        parts.append(p)
    return union_all(parts)


def table_dimensions(model: Model) -> DataFrame:
    return union_all([
        model.table(t).agg(F.count(F.lit(1)).cast("long").alias("rows")).select(
            F.lit(t).alias("table_name"), "rows",
            F.lit(len(MODEL_COLUMNS[t])).cast("int").alias("columns"))
        for t in MODEL_TABLES
    ])


def value_counts(model: Model) -> DataFrame:
    """Frequency of each sexe and status text, missing included, largest first."""
    parts = [
        model.client.groupBy(F.col(a).alias("value"))
        .agg(F.count(F.lit(1)).cast("long").alias("frequency"))
        .select(F.lit(a).alias("attribute"), "value", "frequency")
        for a in ("sexe", "status")
    ]
    return union_all(parts).orderBy("attribute", F.col("frequency").desc(), "value")


def products_per_cart(cart_lines: DataFrame) -> DataFrame:
    """Per non-null cart: distinct non-null product ids (0 possible)."""
    return (cart_lines.filter(F.col("cart_id").isNotNull()).groupBy("cart_id")
            .agg(F.count_distinct("product_id").cast("long").alias("products")))


def cart_size_stats(cart_lines: DataFrame) -> DataFrame:
    """Distribution of distinct products per cart.

    The per-cart sizes are reduced to a histogram (size -> carts) first; the
    moments and exact interpolated quartiles are then computed from it, so the
    final step holds one row per distinct size, not one per cart.
    """
    hist = products_per_cart(cart_lines).groupBy(F.col("products").alias("x")).agg(
        F.count(F.lit(1)).alias("w"))
    x, w = F.col("x").cast("decimal(38,0)"), F.col("w").cast("decimal(38,0)")
    g = hist.agg(
        _zero(F.sum("w")).alias("carts"),
        F.sum(x * w).alias("sx"), F.sum(x * x * w).alias("sxx"),
        F.min("x").alias("min"), F.max("x").alias("max"),
        _zero(F.sum(F.when(F.col("x") > 1, F.col("w")))).alias("multi_product_carts"),
        F.percentile(F.col("x"), [0.25, 0.5, 0.75], F.col("w")).alias("q"))
    n = F.col("carts").cast("decimal(38,0)")
    var = (n * F.col("sxx") - F.col("sx") * F.col("sx")).cast("double") / (n * (n - 1)).cast("double")
    return g.select(
        "carts",
        F.round(F.col("sx") / F.when(n > 0, n), 6).cast("double").alias("mean"),
        F.when(n > 1, F.round(F.sqrt(var), 6)).alias("stddev"),
        F.col("min").cast("long").alias("min"),
        F.col("q")[0].alias("q25"), F.col("q")[1].alias("median"), F.col("q")[2].alias("q75"),
        F.col("max").cast("long").alias("max"), "multi_product_carts")


def largest_carts(cart_lines: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` carts with the most distinct products, ties by cart_id."""
    return ranked(products_per_cart(cart_lines),
                  [F.col("products").desc(), F.col("cart_id").asc()], k).select(
        "rank", "cart_id", "products")


def price_history_profile(products: DataFrame, k: int = 20) -> DataFrame:
    """Products with the most catalogue rows, prices and dates, and how many
    products have more than one of each."""
    per = (products.filter(F.col("product_id").isNotNull()).groupBy("product_id").agg(
        F.count(F.lit(1)).cast("long").alias("rows"),
        F.count_distinct("product_price_original").cast("long").alias("distinct_prices"),
        F.count_distinct("price_date").cast("long").alias("distinct_dates")))
    totals = per.agg(
        _zero(F.count_if(F.col("rows") > 1)).alias("multi_row_products"),
        _zero(F.count_if(F.col("distinct_prices") > 1)).alias("multi_price_products"),
        _zero(F.count_if(F.col("distinct_dates") > 1)).alias("multi_date_products"))
    top = ranked(per, [F.col("rows").desc(), F.col("distinct_prices").desc(),
                       F.col("distinct_dates").desc(), F.col("product_id").asc()], k)
    return top.crossJoin(totals).select(
        "rank", "product_id", "rows", "distinct_prices", "distinct_dates",
        "multi_row_products", "multi_price_products", "multi_date_products")


def table_preview(model: Model, n: int = 5) -> DataFrame:
    """First and last ``n`` carts of PANIER by cart key (byte order)."""
    c = carts(model).select("cart_id", "date", "cart_price", "client_id")
    head = c.orderBy(F.col("cart_id").asc()).limit(n).withColumn("end", F.lit("head"))
    tail = c.orderBy(F.col("cart_id").desc()).limit(n).withColumn("end", F.lit("tail"))
    return head.unionByName(tail).select("end", "cart_id", "date", "cart_price", "client_id")
