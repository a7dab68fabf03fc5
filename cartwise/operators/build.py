"""Normalise the typed feeds into the four model tables.

CLIENT, PRODUIT and LIGNE_PANIER are row-for-row projections of their feeds
(nothing is dropped, merged or deduplicated). PANIER holds one header per cart,
taken from the cart's first line in file order (smallest ``line_pos``).
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.readings import read_date, read_integer, read_number, read_text
from cartwise.model import EUR, EXTERNAL, INTERNAL, USD, missing_tokens
from cartwise.sources.feeds import Feeds

CLIENT_COLUMNS = ("record_pos", "client_id", "name", "age", "sexe", "opening_date", "status")
PRODUCT_COLUMNS = (
    "catalogue_order", "record_pos", "product_id", "product_name", "product_price_original",
    "currency_original", "price_date", "product_source",
)
CART_LINE_COLUMNS = (
    "line_pos", "trsx_id", "date", "client_id", "cart_id", "product_id",
    "amount", "price", "products_price", "cart_price",
)
CART_COLUMNS = ("cart_id", "first_line_pos", "date", "cart_price", "client_id")


def build_client(shopper_feed: DataFrame) -> DataFrame:
    """CLIENT: every shopper record, typed; record_pos identifies the row."""
    tokens = missing_tokens("shopper_feed")
    return shopper_feed.select(
        F.col("record_pos").cast("long").alias("record_pos"),
        read_text("client_id", tokens).alias("client_id"),
        read_text("name", tokens).alias("name"),
        read_integer(read_text("age", tokens)).alias("age"),
        read_text("sexe", tokens).alias("sexe"),
        read_date(read_text("opening_date", tokens)).alias("opening_date"),
        read_text("status", tokens).alias("status"),
    )


def _catalogue(df: DataFrame, feed: str, order: int, currency: str, source: str) -> DataFrame:
    tokens = missing_tokens(feed)
    return df.select(
        F.lit(order).cast("int").alias("catalogue_order"),
        F.col("record_pos").cast("long").alias("record_pos"),
        read_text("product_id", tokens).alias("product_id"),
        read_text("product_name", tokens).alias("product_name"),
        read_number(read_text("product_price", tokens)).alias("product_price_original"),
        F.lit(currency).alias("currency_original"),
        read_date(read_text("price_date", tokens)).alias("price_date"),
        F.lit(source).alias("product_source"),
    )


def build_product(catalogue_internal: DataFrame, catalogue_external: DataFrame) -> DataFrame:
    """PRODUIT: both catalogues typed and tagged with currency and origin, internal first.

    Repeated product ids, price-history rows and exact copies all stay. Currencies
    are labels only and are never converted.
    """
    internal = _catalogue(catalogue_internal, "catalogue_internal", 0, EUR, INTERNAL)
    external = _catalogue(catalogue_external, "catalogue_external", 1, USD, EXTERNAL)
    return internal.unionByName(external)


def build_cart_line(cart_line_feed: DataFrame, landing: tuple[str, ...] = ()) -> DataFrame:
    """LIGNE_PANIER: every cart line typed, identified by line_pos, no deduplication.

    ``landing`` names columns of the delivery, such as ``src_file``, to keep beside them.
    """
    tokens = missing_tokens("cart_line_feed")
    return cart_line_feed.select(
        F.col("line_pos").cast("long").alias("line_pos"),
        read_text("trsx_id", tokens).alias("trsx_id"),
        read_date(read_text("date", tokens)).alias("date"),
        read_text("client_id", tokens).alias("client_id"),
        read_text("cart_id", tokens).alias("cart_id"),
        read_text("product_id", tokens).alias("product_id"),
        read_integer(read_text("amount", tokens)).alias("amount"),
        read_number(read_text("price", tokens)).alias("price"),
        read_number(read_text("products_price", tokens)).alias("products_price"),
        read_number(read_text("cart_price", tokens)).alias("cart_price"),
        *landing,
    )


def build_cart(cart_lines: DataFrame) -> DataFrame:
    """PANIER: one header per cart_id (null cart_id included as one group)."""
    # One aggregate per column: unused ones are pruned, and the rest can be hashed.
    first = lambda c: F.min_by(c, "line_pos").alias(c)
    return cart_lines.groupBy("cart_id").agg(
        F.min("line_pos").alias("first_line_pos"), first("date"), first("cart_price"), first("client_id"))


@dataclass(frozen=True)
class Model:
    """The four model tables. ``derived`` tells that PANIER was built from these very lines."""

    client: DataFrame
    product: DataFrame
    cart_line: DataFrame
    cart: DataFrame
    derived: bool = False

    def table(self, name: str) -> DataFrame:
        return getattr(self, {"CLIENT": "client", "PRODUIT": "product", "PANIER": "cart", "LIGNE_PANIER": "cart_line"}[name])


def build_model(feeds: Feeds) -> Model:
    lines = build_cart_line(feeds.cart_line_feed)
    return Model(
        client=build_client(feeds.shopper_feed),
        product=build_product(feeds.catalogue_internal, feeds.catalogue_external),
        cart_line=lines,
        cart=build_cart(lines),
        derived=True,
    )


class FeedModel:
    """The four model tables, each built from its feeds when first asked for.

    ``feed`` loads a feed by name, so a job reads (and needs) only the feeds it uses.
    """

    derived = True

    def __init__(self, feed: Callable[[str], DataFrame]):
        self.feed = feed

    @cached_property
    def client(self) -> DataFrame:
        return build_client(self.feed("shopper_feed"))

    @cached_property
    def product(self) -> DataFrame:
        return build_product(self.feed("catalogue_internal"), self.feed("catalogue_external"))

    @cached_property
    def cart_line(self) -> DataFrame:
        return build_cart_line(self.feed("cart_line_feed"))

    @cached_property
    def cart(self) -> DataFrame:
        return build_cart(self.cart_line)

    table = Model.table
