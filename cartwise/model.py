"""Schemas, keys and constraints of the feeds and of the model, kept as data."""

from __future__ import annotations

# Raw feeds: source columns (all text, as delivered) and typed landing columns.
FEED_COLUMNS: dict[str, tuple[str, ...]] = {
    "shopper_feed": ("client_id", "name", "age", "sexe", "opening_date", "status"),
    "catalogue_internal": ("product_id", "product_name", "product_price", "price_date"),
    "catalogue_external": ("product_id", "product_name", "product_price", "price_date"),
    "cart_line_feed": (
        "trsx_id", "date", "client_id", "cart_id", "product_id",
        "amount", "price", "products_price", "cart_price",
    ),
}

LANDING_COLUMNS: dict[str, tuple[str, ...]] = {
    "shopper_feed": ("record_pos",),
    "catalogue_internal": ("record_pos",),
    "catalogue_external": ("record_pos",),
    "cart_line_feed": ("src_file", "received_at", "line_pos"),
}

FEEDS: tuple[str, ...] = tuple(FEED_COLUMNS)

# Feeds delivered as CSV treat these exact cell texts as missing; XML feeds only "".
CSV_MISSING_TOKENS: tuple[str, ...] = ("", "NA", "N/A", "NULL", "null", "None", "nan")
XML_MISSING_TOKENS: tuple[str, ...] = ("",)

FEED_FORMAT: dict[str, str] = {
    "shopper_feed": "xml",
    "catalogue_internal": "csv",
    "catalogue_external": "xml",
    "cart_line_feed": "csv",
}

# Date columns of each feed (checked by the raw audit).
FEED_DATE_COLUMN: dict[str, str] = {
    "shopper_feed": "opening_date",
    "catalogue_internal": "price_date",
    "catalogue_external": "price_date",
    "cart_line_feed": "date",
}


def missing_tokens(feed: str) -> tuple[str, ...]:
    return CSV_MISSING_TOKENS if FEED_FORMAT[feed] == "csv" else XML_MISSING_TOKENS


# Model tables, in report order, with their mandatory model columns.
CLIENT, PRODUIT, PANIER, LIGNE_PANIER = "CLIENT", "PRODUIT", "PANIER", "LIGNE_PANIER"
MODEL_TABLES: tuple[str, ...] = (CLIENT, PRODUIT, PANIER, LIGNE_PANIER)

MODEL_COLUMNS: dict[str, tuple[str, ...]] = {
    CLIENT: ("client_id", "name", "age", "sexe", "opening_date", "status"),
    PRODUIT: (
        "product_id", "product_name", "product_price_original",
        "currency_original", "price_date", "product_source",
    ),
    PANIER: ("cart_id", "date", "cart_price", "client_id"),
    LIGNE_PANIER: ("trsx_id", "amount", "price", "products_price", "cart_id", "product_id"),
}

MODEL_DDL: dict[str, str] = {
    CLIENT: "client_id string, name string, age bigint, sexe string, opening_date date, status string",
    PRODUIT: (
        "product_id string, product_name string, product_price_original double, "
        "currency_original string, price_date date, product_source string"
    ),
    PANIER: "cart_id string, date date, cart_price double, client_id string",
    LIGNE_PANIER: (
        "trsx_id string, amount bigint, price double, products_price double, "
        "cart_id string, product_id string"
    ),
}

PRIMARY_KEYS: dict[str, str] = {
    CLIENT: "client_id",
    PRODUIT: "product_id",
    PANIER: "cart_id",
    LIGNE_PANIER: "trsx_id",
}

# (child table, child column, parent table, parent column), in report order.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    (PANIER, "client_id", CLIENT, "client_id"),
    (LIGNE_PANIER, "cart_id", PANIER, "cart_id"),
    (LIGNE_PANIER, "product_id", PRODUIT, "product_id"),
)

# Catalogue origin labels and their currencies.
INTERNAL, EXTERNAL = "INTERNE", "EXTERNE"
EUR, USD = "EUR", "USD"
SOURCE_CURRENCY: dict[str, str] = {INTERNAL: EUR, EXTERNAL: USD}
ALLOWED_CURRENCIES: tuple[str, ...] = (EUR, USD)
ALLOWED_SOURCES: tuple[str, ...] = (INTERNAL, EXTERNAL)

# Allowed shopper attribute values.
ALLOWED_SEXE: tuple[str, ...] = ("F", "M")
ALLOWED_STATUS: tuple[str, ...] = ("active", "inactive")
AGE_MIN, AGE_MAX = 0, 120

# Identifier formats: prefix and digit count of each key.
ID_FORMATS: dict[str, tuple[str, int]] = {
    "client_id": ("CLI", 9),
    "product_id": ("PRD", 8),
    "trsx_id": ("TRX", 11),
    "cart_id": ("CRT", 10),
}
