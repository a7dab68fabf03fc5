"""Sales analytics over the model.

Revenue is always taken from cart headers (PANIER), once per cart: cart_price
repeats on every line of a cart, so it is never summed after joining to lines.
Amounts in different catalogue currencies are added as they are (no rates are
known). Sums are exact decimals, rounded half away from zero at the end.
Rankings break ties on the entity id, ascending.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import (
    mean_money, money_percent, money_sum, percent, round_money, sum_money,
)
from cartwise.operators.build import Model


def _zero(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("long")


def _revenue(total) -> F.Column:
    """A rounded total, 0 where there was nothing to add."""
    return F.coalesce(round_money(total), F.lit(0.0))


def carts(model: Model) -> DataFrame:
    """PANIER rows with a non-null cart_id."""
    return model.cart.filter(F.col("cart_id").isNotNull())


def dated_carts(model: Model) -> DataFrame:
    return carts(model).filter(F.col("date").isNotNull())


def ranked(df: DataFrame, order, k: int) -> DataFrame:
    """Top ``k`` rows by ``order`` with a 1-based rank; the window sees only k rows."""
    top = df.orderBy(*order).limit(k)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))


def first_client_rows(clients: DataFrame) -> DataFrame:
    """One row per non-null client_id: attributes of its first record (record_pos)."""
    return (clients.filter(F.col("client_id").isNotNull()).groupBy("client_id")
            .agg(F.min(F.struct("record_pos", "name", "status", "sexe", "age")).alias("c"))
            .select("client_id", "c.name", "c.status", "c.sexe", "c.age"))


def first_product_rows(products: DataFrame) -> DataFrame:
    """One row per non-null product_id: attributes of its first PRODUIT row
    (internal before external, then record_pos)."""
    return (products.filter(F.col("product_id").isNotNull()).groupBy("product_id")
            .agg(F.min(F.struct("catalogue_order", "record_pos", "product_name",
                                "product_source", "currency_original")).alias("p"))
            .select("product_id", "p.product_name", "p.product_source", "p.currency_original"))


# ---------------------------------------------------------------- period and revenue

def sales_period(model: Model) -> DataFrame:
    return carts(model).agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count_distinct("date").cast("long").alias("days_with_sales"))


def revenue_summary(model: Model) -> DataFrame:
    g = carts(model).agg(
        money_sum("cart_price").alias("s"), F.count(F.lit(1)).alias("n"),
        F.count("cart_price").alias("np"),
        F.min("cart_price").alias("panier_minimum"), F.max("cart_price").alias("panier_maximum"))
    return g.select(
        round_money("s").alias("chiffre_affaires_total"),
        F.col("n").cast("long").alias("nombre_paniers"),
        mean_money("s", "np").alias("panier_moyen"),
        "panier_minimum", "panier_maximum")


def _daily(dated: DataFrame) -> DataFrame:
    return dated.groupBy("date").agg(
        F.count(F.lit(1)).cast("long").alias("nombre_paniers"),
        money_sum("cart_price").alias("s"))


def daily_sales(model: Model) -> DataFrame:
    """Carts and revenue per day with sales; days without carts are absent."""
    return daily_sales_of(model.cart)


def daily_sales_of(headers: DataFrame) -> DataFrame:
    """:func:`daily_sales` from cart headers alone."""
    return _daily(headers.filter(F.col("cart_id").isNotNull() & F.col("date").isNotNull())).select("date", "nombre_paniers", _revenue("s").alias("chiffre_affaires"))


def cumulative_revenue(model: Model) -> DataFrame:
    """Daily revenue and its running total, rounded only after accumulating.

    The running window runs over the per-day aggregate (one row per calendar
    day), never over carts or lines.
    """
    w = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    d = _daily(dated_carts(model))
    return d.select(
        "date",
        _revenue("s").alias("chiffre_affaires_journalier"),
        _revenue(sum_money("s", w)).alias("chiffre_affaires_cumule"))


def monthly_sales(model: Model) -> DataFrame:
    g = dated_carts(model).groupBy(F.date_format("date", "yyyy-MM").alias("mois")).agg(
        F.count(F.lit(1)).cast("long").alias("nombre_paniers"),
        money_sum("cart_price").alias("s"), F.count("cart_price").alias("np"))
    return g.select("mois", "nombre_paniers",
                    _revenue("s").alias("chiffre_affaires"),
                    mean_money("s", "np").alias("panier_moyen"))


# ---------------------------------------------------------------- products

def product_sales(model: Model) -> DataFrame:
    """Per known product: units, distinct carts and exact revenue of its lines,
    with the attributes of its first catalogue row. Lines are aggregated per
    product before the join, so the hot product is one row by then."""
    per_product = (model.cart_line.filter(F.col("product_id").isNotNull())
                   .groupBy("product_id").agg(
                       _zero(F.sum("amount")).alias("quantite_vendue"),
                       F.count_distinct("cart_id").cast("long").alias("nombre_paniers"),
                       money_sum("products_price").alias("s")))
    return per_product.join(first_product_rows(model.product), "product_id", "inner").select(
        "product_id", "product_name", "product_source", "currency_original",
        "quantite_vendue", "nombre_paniers",
        _revenue("s").alias("chiffre_affaires"))


def top_products_quantity(model: Model, k: int = 10) -> DataFrame:
    return ranked(product_sales(model),
                  [F.col("quantite_vendue").desc(), F.col("product_id").asc()], k).select(
        "rank", "product_id", "product_name", "quantite_vendue", "nombre_paniers",
        "chiffre_affaires")


def top_products_with_source(model: Model, k: int = 10) -> DataFrame:
    return ranked(product_sales(model),
                  [F.col("quantite_vendue").desc(), F.col("product_id").asc()], k).select(
        "rank", "product_id", "product_name", "product_source", "currency_original",
        "quantite_vendue", "nombre_paniers", "chiffre_affaires")


def top_products_revenue(model: Model, k: int = 10) -> DataFrame:
    return ranked(product_sales(model),
                  [F.col("chiffre_affaires").desc(), F.col("product_id").asc()], k).select(
        "rank", "product_id", "product_name", "quantite_vendue", "chiffre_affaires")


# ---------------------------------------------------------------- clients

def carts_per_client(model: Model) -> DataFrame:
    """Per client_id with carts: cart count, exact revenue and priced-cart count.

    Aggregating before any join collapses the hot shopper to one row."""
    return (carts(model).filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.count(F.lit(1)).alias("n_carts"), money_sum("cart_price").alias("s"),
        F.count("cart_price").alias("n_priced")))


def top_clients(model: Model, k: int = 10) -> DataFrame:
    per_client = carts_per_client(model).join(first_client_rows(model.client), "client_id", "inner")
    scored = per_client.select(
        "client_id", "name", "status", F.col("n_carts").cast("long").alias("nombre_paniers"),
        _revenue("s").alias("chiffre_affaires"),
        mean_money("s", "n_priced").alias("panier_moyen"))
    return ranked(scored, [F.col("chiffre_affaires").desc(), F.col("client_id").asc()], k).select(
        "rank", "client_id", "name", "status", "nombre_paniers", "chiffre_affaires", "panier_moyen")


def _clients_with_carts(model: Model, buyers_only: bool) -> DataFrame:
    how = "inner" if buyers_only else "left"
    return first_client_rows(model.client).join(carts_per_client(model), "client_id", how)


def _by_group(df: DataFrame, group: F.Column) -> DataFrame:
    g = df.groupBy(group.alias("g")).agg(
        F.count(F.lit(1)).cast("long").alias("nombre_clients"),
        _zero(F.sum("n_carts")).alias("nombre_paniers"),
        sum_money("s").alias("s"), _zero(F.sum("n_priced")).alias("np"))
    return g.select(
        "g", "nombre_clients", "nombre_paniers",
        F.when(F.col("np") > 0, round_money("s")).alias("chiffre_affaires"),
        mean_money("s", "np").alias("panier_moyen"), "s")


def sales_by_status(model: Model) -> DataFrame:
    """Clients, carts and revenue per status, clients without carts included."""
    return _by_group(_clients_with_carts(model, False), F.col("status")).select(
        F.col("g").alias("status"), "nombre_clients", "nombre_paniers", "chiffre_affaires",
        "panier_moyen")


def buyers_by_status(model: Model) -> DataFrame:
    """As :func:`sales_by_status`, counting only clients with at least one cart."""
    return _by_group(_clients_with_carts(model, True), F.col("status")).select(
        F.col("g").alias("status"), "nombre_clients", "nombre_paniers", "chiffre_affaires",
        "panier_moyen")


def status_shares(model: Model) -> DataFrame:
    """Each status's percentage of clients and of revenue.

    The totals window runs over the per-status aggregate, one row per status.
    """
    g = _by_group(_clients_with_carts(model, False), F.col("status"))
    everything = Window.partitionBy()
    return g.select(
        F.col("g").alias("status"), "nombre_clients", "nombre_paniers", "chiffre_affaires",
        "panier_moyen",
        percent("nombre_clients", F.sum("nombre_clients").over(everything)).alias("part_clients_pct"),
        money_percent("s", sum_money("s", everything))
        .alias("part_ca_pct"))


def age_band(age: F.Column) -> F.Column:
    """Decade of an age as text, e.g. ``40-49``; null for a null age."""
    lo = F.floor(age / 10) * 10
    return F.concat(lo.cast("string"), F.lit("-"), (lo + 9).cast("string"))


def sales_by_client_attribute(model: Model) -> DataFrame:
    """Clients, carts and revenue by sexe and by ten-year age band."""
    base = _clients_with_carts(model, False)
    parts = []
    for name, group in (("sexe", F.col("sexe")), ("age_band", age_band(F.col("age")))):
        parts.append(_by_group(base, group).select(
            F.lit(name).alias("attribute"), F.col("g").cast("string").alias("value"),
            "nombre_clients", "nombre_paniers", "chiffre_affaires", "panier_moyen"))
    return parts[0].unionByName(parts[1])


# ---------------------------------------------------------------- catalogue

def products_by_source(model: Model) -> DataFrame:
    return (model.product.groupBy("product_source")
            .agg(F.count(F.lit(1)).cast("long").alias("nombre_produits"))
            .orderBy(F.col("nombre_produits").desc(), "product_source"))


def products_by_currency(model: Model) -> DataFrame:
    return (model.product.groupBy("currency_original")
            .agg(F.count(F.lit(1)).cast("long").alias("nombre_produits"))
            .orderBy(F.col("nombre_produits").desc(), "currency_original"))


def catalogue_summary(model: Model) -> DataFrame:
    g = model.product.groupBy("product_source", "currency_original").agg(
        F.count(F.lit(1)).cast("long").alias("nombre_produits"),
        money_sum("product_price_original").alias("s"),
        F.count("product_price_original").alias("np"),
        F.min("product_price_original").alias("prix_minimum"),
        F.max("product_price_original").alias("prix_maximum"))
    return g.select("product_source", "currency_original", "nombre_produits",
                    mean_money("s", "np").alias("prix_moyen"), "prix_minimum", "prix_maximum")


# ---------------------------------------------------------------- dashboard and sketches

def dashboard_kpis(model: Model) -> DataFrame:
    """Revenue, clients, carts and units, each aggregated on its own table and
    then put side by side (every part is a single row)."""
    revenue = carts(model).agg(
        _revenue(money_sum("cart_price")).alias("chiffre_affaires"),
        F.count(F.lit(1)).cast("long").alias("nombre_paniers"))
    clients = model.client.agg(F.count_distinct("client_id").cast("long").alias("nombre_clients"))
    units = model.cart_line.agg(_zero(F.sum("amount")).alias("unites_vendues"))
    return revenue.crossJoin(clients).crossJoin(units).select(
        "chiffre_affaires", "nombre_clients", "nombre_paniers", "unites_vendues")


QUANTILE_LEVELS = (0.25, 0.5, 0.75, 0.9, 0.99)


def cart_value_quantiles_approx(model: Model, accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of cart value with relative rank error 1/accuracy.

    ``percentile_approx`` merges per-partition sketches, so no task holds the
    cart values of the whole table.
    """
    q = F.percentile_approx("cart_price", list(QUANTILE_LEVELS), accuracy)
    g = carts(model).filter(F.col("cart_price").isNotNull()).agg(
        F.count(F.lit(1)).cast("long").alias("carts"), q.alias("q"))
    names = ["q25", "q50", "q75", "q90", "q99"]
    return g.select("carts", *[F.col("q")[i].alias(n) for i, n in enumerate(names)])


def distinct_buyers_by_month_approx(model: Model, rsd: float = 0.01) -> DataFrame:
    """Approximate distinct buyers per month (HyperLogLog++), exact cart count."""
    return (dated_carts(model).filter(F.col("client_id").isNotNull())
            .groupBy(F.date_format("date", "yyyy-MM").alias("mois"))
            .agg(F.approx_count_distinct("client_id", rsd).cast("long").alias("buyers"),
                 F.count(F.lit(1)).cast("long").alias("carts")))
