"""Clients, currencies and cart values over time.

Carts and lines are first reduced to one row per client, product or day, so that neither a
busy client nor a popular product sends its rows to one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import money_sum, percent, round_money, sum_money
from cartwise.model import AGE_MAX, AGE_MIN, EUR, USD
from cartwise.operators.analytics import age_band, carts, dated_carts, first_client_rows, first_product_rows
from cartwise.operators.build import Model, build_cart


def _month(date) -> F.Column:
    return F.date_format(date, "yyyy-MM")


def _revenue(total) -> F.Column:
    return F.coalesce(round_money(total), F.lit(0.0))


def cart_value_bands(model: Model) -> DataFrame:
    """Carts, revenue and share of the month's carts per month and cart-value band; carts without a total have a null band."""
    v = F.col("cart_price")
    band = F.when(v < 50, "under 50").when(v < 200, "50-200").when(v <= 1000, "200-1000").when(v > 1000, "over 1000")
    found = dated_carts(model).groupBy(_month("date").alias("mois"), band.alias("band")).agg(
        F.count(F.lit(1)).alias("nombre_paniers"), money_sum("cart_price").alias("s"))
    whole = F.sum("nombre_paniers").over(Window.partitionBy("mois"))
    return found.select("mois", "band", "nombre_paniers", _revenue("s").alias("chiffre_affaires"),
                        percent("nombre_paniers", whole).alias("part_paniers_pct"))


def client_activity(model: Model) -> DataFrame:
    """Per client: status, first and last purchase, carts, revenue and days from the last purchase to the feed's last sale."""
    own = carts(model).filter(F.col("client_id").isNotNull()).groupBy("client_id").agg(
        F.min("date").alias("first_date"), F.max("date").alias("last_date"),
        F.count(F.lit(1)).alias("nombre_paniers"), money_sum("cart_price").alias("s"))
    last = carts(model).agg(F.max("date").alias("last_sale"))
    return first_client_rows(model.client).select("client_id", "status").join(own, "client_id", "left").crossJoin(last).select(
        "client_id", "status", "first_date", "last_date", F.coalesce("nombre_paniers", F.lit(0)).alias("nombre_paniers"),
        round_money("s").alias("chiffre_affaires"), F.date_diff("last_sale", "last_date").alias("days_since_last"))


def client_cohorts(model: Model) -> DataFrame:
    """Clients by the month of their first purchase: who buys again how many months later, and for how much."""
    months = lambda date: F.year(date) * 12 + F.month(date)
    monthly = dated_carts(model).filter(F.col("client_id").isNotNull()).groupBy(
        "client_id", F.trunc("date", "month").alias("month")).agg(F.count(F.lit(1)).alias("n"), money_sum("cart_price").alias("s"))
    since = monthly.withColumn("first", F.min("month").over(Window.partitionBy("client_id")))
    found = since.groupBy("first", (months("month") - months("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_clients"), F.sum("n").alias("nombre_paniers"), sum_money("s").alias("s"))
    everyone = F.max(F.when(F.col("months_since") == 0, F.col("active_clients"))).over(Window.partitionBy("first"))
    return found.withColumn("cohort_clients", everyone).select(
        _month("first").alias("cohort"), "months_since", "cohort_clients", "active_clients", "nombre_paniers",
        _revenue("s").alias("chiffre_affaires"), percent("active_clients", "cohort_clients").alias("retention_pct"))


def _currency_sales(model: Model, when: F.Column, *measures: F.Column) -> DataFrame:
    """Measures of the lines per ``period`` and the currency of their product's first catalogue row (null if unknown)."""
    sold = model.cart_line.groupBy("product_id", when.alias("period")).agg(*measures)
    return sold.join(first_product_rows(model.product).select("product_id", "currency_original"), "product_id", "left")


def revenue_by_currency(model: Model) -> DataFrame:
    """Lines, units and revenue per month and currency; nothing is converted."""
    sold = _currency_sales(model, _month("date"), F.count(F.lit(1)).alias("n"), F.sum("amount").alias("units"),
                           money_sum("products_price").alias("s"))
    return sold.groupBy(F.col("period").alias("mois"), "currency_original").agg(
        F.sum("n").alias("lines"), F.coalesce(F.sum("units"), F.lit(0)).alias("unites_vendues"),
        _revenue(sum_money("s")).alias("chiffre_affaires"))


def revenue_in_euro(model: Model, rates: DataFrame) -> DataFrame:
    """Monthly sales in euro, dollar lines at the rate of their day.

    ``rates`` has ``day`` and ``rate``, the euros for one dollar; a day without a rate takes
    the latest one before it. Lines that have an amount but no currency or rate are counted
    in ``unconverted_lines`` and add nothing. Exact as long as rates have up to six decimals.
    """
    sold = _currency_sales(model, F.col("date"), F.count(F.lit(1)).alias("n"), F.count("products_price").alias("priced"),
                           money_sum("products_price").alias("s"))
    daily = sold.groupBy("period", "currency_original").agg(
        F.sum("n").alias("n"), F.sum("priced").alias("priced"), sum_money("s").alias("s"))
    # One row per day and currency from here on: the window sees a calendar, not sales.
    known = daily.unionByName(rates.select(F.col("day").alias("period"), F.col("rate").cast("decimal(12,6)").alias("rate")), True)
    latest = F.last("rate", True).over(Window.orderBy("period").rangeBetween(Window.unboundedPreceding, Window.currentRow))
    priced = known.withColumn("latest", latest).filter(F.col("n").isNotNull()).withColumn(
        "rate", F.when(F.col("currency_original") == EUR, F.lit(1).cast("decimal(12,6)")).when(
            (F.col("currency_original") == USD) & F.col("period").isNotNull(), F.col("latest")))
    euros = F.struct((F.col("s.exact").cast("decimal(30,10)") * F.col("rate")).cast("decimal(38,12)").alias("exact"),
                     (F.col("s.large") * F.col("rate")).alias("large"))
    total = F.struct(F.sum("euros.exact").alias("exact"), F.sum("euros.large").alias("large"))
    return priced.withColumn("euros", euros).groupBy(_month("period").alias("mois")).agg(
        F.sum("n").alias("lines"), _revenue(total).alias("chiffre_affaires_eur"),
        F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("priced"))), F.lit(0)).alias("unconverted_lines"))


FILTERS = ("mois", "sexe", "status", "age_band")


def dashboard_figures(model: Model) -> DataFrame:
    """Clients, carts, units and revenue for every combination of the dashboard's filters.

    ``filters`` names the ones in use; the others are null. Clients have one value per
    attribute, so they are counted once per client and month, and once per client for all
    months together, and added up from there.
    """
    units = model.cart_line.filter(F.col("cart_id").isNotNull()).groupBy("cart_id").agg(F.sum("amount").alias("units"))
    held = build_cart(model.cart_line).filter(F.col("cart_id").isNotNull()).join(units, "cart_id")
    monthly = held.groupBy("client_id", _month("date").alias("mois")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("units").alias("units"), money_sum("cart_price").alias("s"))
    overall = monthly.groupBy("client_id").agg(F.sum("n").alias("n"), F.sum("units").alias("units"), sum_money("s").alias("s"))
    age = F.when(F.col("age").between(AGE_MIN, AGE_MAX), F.col("age"))
    known = first_client_rows(model.client).select("client_id", "sexe", "status", age_band(age).alias("age_band"))

    def figures(rows: DataFrame, month: list[str]) -> DataFrame:
        own = [*month, "sexe", "status", "age_band"]
        small = rows.join(known, "client_id", "left").groupBy(*own).agg(
            F.count("client_id").alias("clients"), F.sum("n").alias("n"), F.sum("units").alias("units"), sum_money("s").alias("s"))
        # Months stay in every grouping here; the cube runs over the few rows of all value combinations.
        cube = small.withColumn("period", F.lit(None).cast("string") if not month else F.col("mois")).drop("mois")
        sets = [[c for i, c in enumerate(FILTERS[1:]) if k >> i & 1] for k in range(8)]
        grouped = cube.groupingSets([[F.col("period"), *map(F.col, s)] for s in sets], "period", *FILTERS[1:]).agg(
            F.concat_ws(",", F.lit("mois") if month else F.lit(None), *[F.when(F.grouping(c) == 0, c) for c in FILTERS[1:]]).alias("filters"),
            F.sum("clients").alias("nombre_clients"), F.sum("n").alias("nombre_paniers"),
            F.coalesce(F.sum("units"), F.lit(0)).alias("unites_vendues"), _revenue(sum_money("s")).alias("chiffre_affaires"))
        return grouped.withColumnRenamed("period", "mois")

    return figures(monthly, ["mois"]).unionByName(figures(overall, [])).select(
        "filters", *FILTERS, "nombre_clients", "nombre_paniers", "unites_vendues", "chiffre_affaires")


def late_arrivals(lines: DataFrame) -> DataFrame:
    """Lines and carts per arrival day and number of days late, and over the whole day.

    ``lines`` needs ``received_at`` beside the line columns. One grouping by day, cart and
    lag serves both levels: a cart counts for its day at one of its lags only.
    """
    day = F.to_date("received_at")
    late = lines.filter(F.date_diff(day, "date") >= 1).groupBy(
        day.alias("arrival_day"), "cart_id", F.date_diff(day, "date").alias("lag_days")).agg(F.count(F.lit(1)).alias("n"))
    first = F.row_number().over(Window.partitionBy("arrival_day", "cart_id").orderBy("lag_days")) == 1
    per_lag = late.withColumn("first", first & F.col("cart_id").isNotNull()).groupBy("arrival_day", "lag_days").agg(
        F.sum("n").alias("lines"), F.count("cart_id").alias("carts"), F.count_if("first").alias("new"))
    whole = Window.partitionBy("arrival_day")
    return per_lag.select("arrival_day", "lag_days", "lines", "carts", F.sum("lines").over(whole).alias("day_late_lines"),
                          F.sum("new").over(whole).alias("day_late_carts"))
