"""The graded quality report, its gate and its summaries.

The cart lines are grouped once by cart and once by what was sold; both groupings are
written, and nearly all of the 29 checks read them instead of the lines. Every check runs;
none stops the others. Only the 29 report rows reach the driver.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartwise.model import CLIENT, FOREIGN_KEYS, LIGNE_PANIER, MODEL_COLUMNS, PANIER, PRIMARY_KEYS, PRODUIT
from cartwise.operators import quality as q
from cartwise.operators.build import CART_COLUMNS, Model
from cartwise.operators.joins import salted_join
from cartwise.operators.prices import dated_prices
from cartwise.sources.feeds import Feeds
from cartwise.sources.storage import staged

BLOCKING, WARNING, INFORMATION = "Bloquante", "Avertissement", "Information"
CONFORMING, SUCCESS, FAILURE = "CONFORME", "SUCCÈS", "ÉCHEC"
STATUS_FOR_SEVERITY = {BLOCKING: "ANOMALIE", WARNING: "AVERTISSEMENT", INFORMATION: "INFORMATION"}

_MISSING = "Nombre de cellules vides, toutes colonnes de la table confondues."
_DUPLICATE = "Nombre de copies en trop parmi les lignes identiques sur toutes les colonnes."

# The report's rule catalogue, in report order: check number, label (controle),
# category (categorie), severity (criticite) and comment (commentaire). These
# texts are output data of the report.
RULES: tuple[tuple[int, str, str, str, str], ...] = (
    (1, "Valeurs manquantes dans CLIENT", "Complétude", BLOCKING, _MISSING),
    (2, "Valeurs manquantes dans PRODUIT", "Complétude", BLOCKING, _MISSING),
    (3, "Valeurs manquantes dans PANIER", "Complétude", BLOCKING, _MISSING),
    (4, "Valeurs manquantes dans LIGNE_PANIER", "Complétude", BLOCKING, _MISSING),
    (5, "Doublons complets dans CLIENT", "Unicité", BLOCKING, _DUPLICATE),
    (6, "Doublons complets dans PRODUIT", "Unicité", BLOCKING, _DUPLICATE),
    (7, "Doublons complets dans PANIER", "Unicité", BLOCKING, _DUPLICATE),
    (8, "Doublons complets dans LIGNE_PANIER", "Unicité", BLOCKING, _DUPLICATE),
    (9, "Unicité de client_id", "Clé primaire", BLOCKING, "Clients sans identifiant, plus les lignes en trop par identifiant."),
    (10, "Unicité de product_id", "Clé primaire", BLOCKING, "Produits sans identifiant, plus les lignes en trop par identifiant."),
    (11, "Unicité de cart_id", "Clé primaire", BLOCKING, "Paniers sans identifiant, plus les lignes en trop par identifiant."),
    (12, "Unicité de trsx_id", "Clé primaire", BLOCKING, "Transactions sans identifiant, plus les lignes en trop par identifiant."),
    (13, "PANIER vers CLIENT", "Intégrité référentielle", BLOCKING,
     "Paniers dont le client manque dans la table CLIENT."),
    (14, "LIGNE_PANIER vers PANIER", "Intégrité référentielle", BLOCKING,
     "Lignes dont le panier manque dans la table PANIER."),
    (15, "LIGNE_PANIER vers PRODUIT", "Intégrité référentielle", BLOCKING,
     "Lignes dont le produit manque dans les deux catalogues."),
    (16, "Un seul client par panier", "Cohérence métier", BLOCKING,
     "Paniers dont les lignes nomment plusieurs clients."),
    (17, "Une seule date par panier", "Cohérence métier", BLOCKING,
     "Paniers dont les lignes portent plusieurs dates d'achat."),
    (18, "Quantités strictement positives", "Validité métier", BLOCKING,
     "Lignes dont la quantité est absente, illisible, nulle ou négative."),
    (19, "Prix unitaires valides", "Validité métier", BLOCKING, "Lignes dont le prix unitaire est absent, illisible ou négatif ; zéro est admis."),
    (20, "Calcul de products_price", "Exactitude", BLOCKING,
     "Lignes dont le montant s'écarte du produit quantité par prix."),
    (21, "Un seul cart_price par panier", "Cohérence métier", BLOCKING,
     "Paniers dont les lignes annoncent des totaux différents."),
    (22, "Calcul du total du panier", "Exactitude", BLOCKING,
     "Paniers dont le total annoncé s'écarte de la somme des lignes."),
    (23, "Validité des devises produit", "Homogénéisation", BLOCKING,
     "Produits dont la devise est absente ou n'est ni EUR ni USD."),
    (24, "Validité des sources produit", "Homogénéisation", BLOCKING,
     "Produits dont l'origine est absente ou inconnue."),
    (25, "Cohérence source-devise", "Homogénéisation", BLOCKING,
     "Produits dont la devise n'est pas celle de leur catalogue d'origine."),
    (26, "Validité des prix catalogue", "Validité métier", BLOCKING,
     "Produits dont le prix catalogue est absent, illisible, nul ou négatif."),
    (27, "Écart entre prix transactionnel et catalogue interne EUR", "Cohérence tarifaire", WARNING,
     "Ventes dont le prix unitaire diffère du catalogue interne en EUR : remise, ancien tarif ou "
     "erreur de saisie. Le catalogue en USD n'est pas comparé, faute de taux de change."),
    (28, "Transaction antérieure à price_date", "Cohérence temporelle", WARNING,
     "Ventes datées d'avant l'entrée en vigueur du prix catalogue ; le prix de vente fait foi."),
    (29, "Répétition du couple cart_id-product_id", "Information", INFORMATION, ""),
)
# Comment of check 29, filled with the repeated pairs and the lines involved.
REPEATED_PAIRS_COMMENT = (
    "%d couples panier-produit figurent sur plusieurs lignes, %d lignes en tout ; "
    "leurs transactions diffèrent, ce ne sont donc pas des copies."
)

REPORT_COLUMNS = ("check_no", "date_execution", "controle", "categorie", "nombre_anomalies",
                  "statut", "criticite", "commentaire")


def run_clock(now: datetime | None = None) -> str:
    """The run's timestamp as report text; one value for every row of a run."""
    return (now or datetime.now()).strftime("%Y-%m-%d %H:%M:%S")


def wide_counts(df: DataFrame, mapping: dict[str, int]) -> DataFrame:
    """One row of counts as (check_no, nombre_anomalies) rows."""
    long = df.select(*[F.col(c).cast("long") for c in mapping]).unpivot([], list(mapping), "rule", "n")
    check = F.create_map(*[x for k, v in mapping.items() for x in (F.lit(k), F.lit(v))])
    return long.select(check[F.col("rule")].cast("int").alias("check_no"), F.coalesce("n", F.lit(0)).alias("nombre_anomalies"))


def null_count(c: str) -> str:
    return f"null_{c}"


@dataclass(frozen=True)
class LineFacts:
    """The cart lines grouped once by cart and once by what was sold, for all checks to read.

    ``by_cart`` has the cart's header, its lines' conflicts, faults, null cells and totals;
    ``by_sale`` the number of lines per product, price and date.
    """

    by_cart: DataFrame
    by_sale: DataFrame


def line_faults() -> list[F.Column]:
    """Aggregates over lines that count their null cells, but for cart_id, and those that break a line rule."""
    return [
        *[F.count_if(F.col(c).isNull()).alias(null_count(c)) for c in MODEL_COLUMNS[LIGNE_PANIER] if c != "cart_id"],
        F.count_if(F.col("amount").isNull() | (F.col("amount") <= 0)).alias("invalid_quantity"),
        F.count_if(F.col("price").isNull() | (F.col("price") < 0)).alias("invalid_unit_price"),
        F.count_if(~q.is_close("products_price", F.col("amount") * F.col("price"))).alias("line_total_mismatch"),
    ]


def line_facts(lines: DataFrame) -> LineFacts:
    """Group the lines and write both results, so that the raw lines are read twice in all."""
    first = lambda c: F.min_by(c, "line_pos").alias(c)
    differ = lambda c: F.coalesce(F.min(c) != F.max(c), F.lit(False))
    expected = F.col("amount") * F.col("price")
    declared = F.min_by("cart_price", F.when(F.col("cart_price").isNotNull(), F.col("line_pos")))
    by_cart = lines.groupBy("cart_id").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_pos").alias("first_line_pos"), first("date"), first("cart_price"), first("client_id"),
        differ("client_id").alias("multi_client"), differ("date").alias("multi_date"), differ("cart_price").alias("multi_total"),
        q.money_sum("products_price").alias("computed"), declared.alias("declared"),
        *line_faults(),
        F.count_if(~q.is_close("products_price", expected, q.CENT_RTOL, q.CENT_ATOL)).alias("line_total_off_a_cent"))
    by_sale = lines.groupBy("product_id", "price", "date").agg(F.count(F.lit(1)).alias("n"))
    return LineFacts(staged(by_cart, "carts"), staged(by_sale, "sales"))


def table_counts(df: DataFrame, table: str, first: dict[str, int]) -> DataFrame:
    """Null cells, surplus identical rows and key violations of one table, from one grouping
    by all model columns that is then regrouped by key."""
    cols, key = MODEL_COLUMNS[table], PRIMARY_KEYS[table]
    nulls = sum((F.col(c).isNull().cast("long") for c in cols), F.lit(0))
    rows = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    keys = rows.groupBy(key).agg(F.sum("n").alias("n"), F.sum(F.col("n") - 1).alias("surplus"), F.sum(F.col("n") * nulls).alias("nulls"))
    return wide_counts(keys.agg(
        F.sum("nulls").alias("nulls"), F.sum("surplus").alias("duplicates"),
        F.sum(F.col("n") - 1 + F.when(F.col(key).isNull(), F.col("n")).otherwise(0)).alias("key")), first)


def check_counts(model: Model, facts: LineFacts | None = None) -> DataFrame:
    """(check_no, nombre_anomalies) for checks 1-28, one row each.

    The line table, by far the largest, is read three times: for the two groupings of
    ``facts``, and by all model columns (checks 4, 8 and 12). Each shuffle follows a map-side
    partial aggregate.
    """
    facts = facts or line_facts(model.cart_line)
    products, clients = model.product, model.client
    carts = facts.by_cart.select(*CART_COLUMNS) if model.derived else model.cart
    tables = {CLIENT: clients, PRODUIT: products, PANIER: carts, LIGNE_PANIER: model.cart_line}
    parts = [table_counts(df, t, {"nulls": 1 + i, "duplicates": 5 + i, "key": 9 + i}) for i, (t, df) in enumerate(tables.items())]

    known = F.col("cart_id").isNotNull()
    count = lambda c: F.count_if(known & F.col(c)).alias(c)
    parts.append(wide_counts(facts.by_cart.agg(
        *[F.sum(c).alias(c) for c in ("invalid_quantity", "invalid_unit_price", "line_total_mismatch")],
        *map(count, ("multi_client", "multi_date", "multi_total"))),
        {"invalid_quantity": 18, "invalid_unit_price": 19, "line_total_mismatch": 20,
         "multi_client": 16, "multi_date": 17, "multi_total": 21}))

    # References: cart headers to clients (13), lines to headers (14) and to products (15).
    def orphans(check: int, child: DataFrame, key: str, parent: DataFrame, weight: str | None = None) -> DataFrame:
        rows = child.groupBy(F.col(key).alias("k")).agg((F.sum(weight) if weight else F.count(F.lit(1))).alias("n"))
        keys = parent.select(F.col(key).alias("pk")).distinct()
        return wide_counts(rows.join(keys.hint("merge"), F.col("k").eqNullSafe(F.col("pk")), "left_anti").agg(F.sum("n").alias("n")), {"n": check})

    parts += [orphans(13, carts, "client_id", clients), orphans(14, facts.by_cart, "cart_id", carts, "n"),
              orphans(15, facts.by_sale, "product_id", products, "n")]

    totals = facts.by_cart.filter(known).select("cart_id", "computed")
    declared = carts.select("cart_id", "cart_price").join(totals, "cart_id", "left")
    computed = F.coalesce(q.money_value("computed"), F.lit(0.0))
    parts.append(wide_counts(declared.agg(F.count_if(F.col("cart_id").isNull() | ~q.is_close("cart_price", computed)).alias("n")), {"n": 22}))

    # Catalogue pairings (27, 28) multiply the counts of both sides.
    def pairs(check: int, catalogue: DataFrame, theirs: str, ours: str, fails: F.Column) -> DataFrame:
        sold = facts.by_sale.groupBy(F.col("product_id").alias("pid"), F.col(ours).alias("ours")).agg(F.sum("n").alias("nl"))
        listed = catalogue.groupBy("product_id", F.col(theirs).alias("theirs")).agg(F.count(F.lit(1)).alias("nc"))
        met = sold.join(listed, F.col("pid").eqNullSafe(F.col("product_id")))
        return wide_counts(met.agg(F.sum(F.when(fails, F.col("nl") * F.col("nc"))).alias("n")), {"n": check})

    parts += [pairs(27, q.internal_eur(products), "product_price_original", "price", ~q.is_close("ours", "theirs")),
              pairs(28, products, "price_date", "date", F.col("ours") < F.col("theirs"))]
    parts.append(wide_counts(q.product_rule_counts(products),
                              {"invalid_currency": 23, "invalid_source": 24,
                               "source_currency_mismatch": 25, "invalid_catalogue_price": 26}))
    return q.union_all(parts)


def graded() -> F.Column:
    """A check's status, from its count and its severity; a check without a count conforms to nothing and only informs."""
    status = F.when(F.col("nombre_anomalies") == 0, F.lit(CONFORMING))
    for severity, label in STATUS_FOR_SEVERITY.items():
        status = status.when(F.col("criticite") == severity, F.lit(label))
    return status.otherwise(F.lit("INFORMATION"))


def quality_report(spark: SparkSession, model: Model, clock: str | None = None) -> DataFrame:
    """The 29 report rows: count, status and severity of every check."""
    clock = clock or run_clock()
    rules = spark.createDataFrame(
        [r for r in RULES],
        "check_no int, controle string, categorie string, criticite string, rule_comment string")
    pairs = q.repeated_pairs(model.cart_line)
    info = pairs.select(
        F.lit(29).alias("check_no"), F.lit(0).cast("long").alias("nombre_anomalies"),
        F.format_string(REPEATED_PAIRS_COMMENT, "repeated_pairs", "rows_involved").alias("c29"))
    counts = check_counts(model).withColumn("c29", F.lit(None).cast("string")).unionByName(info)
    return (F.broadcast(rules).join(counts, "check_no", "left")
            .select(
                F.col("check_no").cast("int"), F.lit(clock).alias("date_execution"),
                "controle", "categorie", F.coalesce("nombre_anomalies", F.lit(0)).cast("long")
                .alias("nombre_anomalies"),
                graded().alias("statut"), "criticite",
                F.coalesce("c29", "rule_comment").alias("commentaire"))
            .orderBy("check_no"))


def quality_gate(report: DataFrame) -> DataFrame:
    """One row: SUCCÈS when no blocking check has a count above zero, else ÉCHEC,
    with the number and the sorted list of blocking checks."""
    blocking = report.filter((F.col("criticite") == BLOCKING) & (F.col("nombre_anomalies") > 0))
    g = blocking.agg(F.count(F.lit(1)).cast("long").alias("blocking_checks"),
                     F.sort_array(F.collect_list(F.col("check_no").cast("int"))).alias("blocking_list"))
    return g.select(
        F.when(F.col("blocking_checks") == 0, F.lit(SUCCESS)).otherwise(F.lit(FAILURE)).alias("status"),
        "blocking_checks",
        F.coalesce("blocking_list", F.array().cast("array<int>")).alias("blocking_list"))


def status_summary(report: DataFrame) -> DataFrame:
    """Checks per status, with total, conforming and failing counts on every row."""
    g = report.groupBy("statut").agg(F.count(F.lit(1)).cast("long").alias("checks"))
    everything = Window.partitionBy()
    conforming = F.sum(F.when(F.col("statut") == CONFORMING, F.col("checks")).otherwise(0))
    return g.select(
        "statut", "checks",
        F.sum("checks").over(everything).cast("long").alias("total_checks"),
        conforming.over(everything).cast("long").alias("conforming"),
        (F.sum("checks").over(everything) - conforming.over(everything)).cast("long").alias("failing"))


def raw_data_audit(feeds: Feeds, model: Model) -> DataFrame:
    """Audit rules over the raw records, one row per rule; nothing is written or gated."""
    def named(df: DataFrame, prefix: str, label: str, value: str) -> DataFrame:
        return df.select(F.concat(F.lit(prefix + "."), F.col(label)).alias("rule"),
                         F.col(value).cast("long").alias("anomalies"))

    return q.union_all([
        q.age_range(model.client).select(F.lit("age_range").alias("rule"),
                                         F.col("rows").cast("long").alias("anomalies")),
        named(q.client_domains(model.client), "client_domains", "attribute", "rows"),
        named(q.sign_checks(model.cart_line, model.product), "sign_checks", "measure", "rows"),
        named(q.id_formats(feeds), "id_formats", "id_column", "invalid"),
        named(q.invalid_dates(feeds), "invalid_dates", "source", "invalid"),
    ])


def table_constraints(model: Model) -> DataFrame:
    """One row per stored-table constraint with its violations: not-null on every
    model column, primary keys, foreign keys and value checks (a null check
    condition passes, as in SQL).

    Each table is grouped once by its key for both its null cells and its key, and once by
    each reference. PANIER is written first where it comes from the lines.
    """
    tables = {CLIENT: model.client, PRODUIT: model.product, LIGNE_PANIER: model.cart_line,
              PANIER: staged(model.cart, "cart-headers") if model.derived else model.cart}
    parts = []
    for t, df in tables.items():
        cols, key = MODEL_COLUMNS[t], PRIMARY_KEYS[t]
        others = [c for c in cols if c != key]
        keys = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"), *[F.count_if(F.col(c).isNull()).alias(null_count(c)) for c in others])
        lost = F.col(key).isNull()
        found = keys.agg(F.sum(F.when(lost, F.col("n"))).alias(null_count(key)), *[F.sum(null_count(c)).alias(null_count(c)) for c in others],
                         F.sum(F.when(lost | (F.col("n") > 1), F.col("n"))).alias("key"))
        names = {null_count(c): (f"{t}.{c}.not_null", "not_null") for c in cols} | {"key": (f"{t}.{key}.primary_key", "primary_key")}
        parts.append(_constraint_rows(found, names))
    for child, fk, parent, pk in FOREIGN_KEYS:
        found = q.foreign_key_violations(tables[child], fk, tables[parent], pk)
        parts.append(_constraint_rows(found, {"violations": (f"{child}.{fk}.foreign_key", "foreign_key")}))
    cur, src = F.col("currency_original"), F.col("product_source")
    checks = {
        "product_price_original": F.col("product_price_original") > 0,
        "currency_original": cur.isin("EUR", "USD"),
        "product_source": src.isin("INTERNE", "EXTERNE"),
        "source_currency": ((src == "INTERNE") & (cur == "EUR")) | ((src == "EXTERNE") & (cur == "USD")),
    }
    found = model.product.agg(*[F.count_if(~holds).alias(c) for c, holds in checks.items()])
    parts.append(_constraint_rows(found, {c: (f"{PRODUIT}.{c}.check", "check") for c in checks}))
    return q.union_all(parts)


def _constraint_rows(found: DataFrame, names: dict[str, tuple[str, str]]) -> DataFrame:
    """One row of violations as a row per constraint; ``names`` gives each column's constraint and kind."""
    label = F.create_map(*[x for c, (name, kind) in names.items() for x in (F.lit(c), F.struct(F.lit(name).alias("name"), F.lit(kind).alias("kind")))])
    long = found.select(*[F.col(c).cast("long") for c in names]).unpivot([], list(names), "slot", "n")
    return long.select(label[F.col("slot")]["name"].alias("constraint_name"), label[F.col("slot")]["kind"].alias("kind"),
                       F.coalesce("n", F.lit(0)).alias("violations"))


def diagnostic_summary(model: Model) -> DataFrame:
    """The drill-downs in numbers: ``family``, ``diagnostic``, what it counts (``unit``) and ``anomalies``.

    Structural: columns holding nulls, identical lines, rows with a null or shared key and
    unknown references. Business: conflicting carts, invalid lines, totals off by more than a
    cent, sales unlike the catalogue price or dated before it, and repeated pairs. Each family
    has a total per unit, as columns, rows and carts don't add up.
    """
    facts = line_facts(model.cart_line)
    lines, products = model.cart_line, model.product
    carts = facts.by_cart.select(*CART_COLUMNS) if model.derived else model.cart
    nulls, keys = [], []
    for t, df in {CLIENT: model.client, PRODUIT: products, PANIER: carts}.items():
        nulls.append(df.agg(*[F.max(F.col(c).isNull().cast("int")).alias(c) for c in MODEL_COLUMNS[t]]))
        keys.append(_key_problems(df.groupBy(PRIMARY_KEYS[t]).agg(F.count(F.lit(1)).alias("n")), PRIMARY_KEYS[t]))
    nulls.append(facts.by_cart.agg(F.max(F.col("cart_id").isNull().cast("int")).alias("cart_id"), *[
        F.max((F.col(null_count(c)) > 0).cast("int")).alias(c) for c in MODEL_COLUMNS[LIGNE_PANIER] if c != "cart_id"]))
    # Lines grouped by all columns, then by key: identical lines and key problems from one reading.
    same = lines.groupBy(*q.DUPLICATE_LINE_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    per_key = same.groupBy("trsx_id").agg(F.sum("n").alias("n"), F.sum(F.when(F.col("n") > 1, F.col("n"))).alias("identical"))
    key_lines = per_key.agg(F.sum("identical").alias("identical_lines"),
                            F.sum(F.when(F.col("trsx_id").isNull() | (F.col("n") > 1), F.col("n"))).alias("n"))
    unknown = [sold.join(known.select(key).hint("merge"), key, "left_anti").agg(F.count(key).alias("n")) for key, sold, known in (
        ("client_id", lines.select("client_id").distinct(), model.client), ("product_id", facts.by_sale.select("product_id").distinct(), products))]
    held = F.col("cart_id").isNotNull()
    computed = F.coalesce(q.round_money("computed"), F.lit(0.0))
    per_cart = facts.by_cart.agg(
        F.count_if(held & (F.col("multi_client") | F.col("multi_date") | F.col("multi_total"))).alias("conflicting_carts"),
        F.count_if(held & ~q.is_close("declared", computed, q.CENT_RTOL, q.CENT_ATOL)).alias("cart_total_off_by_more_than_a_cent"),
        F.sum("invalid_quantity").alias("invalid_quantity"), F.sum("invalid_unit_price").alias("invalid_unit_price"),
        F.sum("line_total_off_a_cent").alias("line_total_off_by_more_than_a_cent"))
    sales = facts.by_sale.select("product_id", "price", "date", "n")
    prices = dated_prices(products).select("product_id", "prices")
    matched = salted_join(sales, prices, ["product_id"], salt_on=["price", "date"], how="left")
    past = F.filter("prices", lambda p: p["price_date"] <= F.col("date"))
    unlike = ~q.is_close("price", F.get(past, F.size(past) - 1)["price"], q.CENT_RTOL, q.CENT_ATOL)

    def rows(df: DataFrame, family: str, units: dict[str, str]) -> DataFrame:
        unit = F.create_map(*[F.lit(x) for pair in units.items() for x in pair])
        long = df.select(*[F.col(c).cast("long") for c in units]).unpivot([], list(units), "diagnostic", "n")
        return long.select(F.lit(family).alias("family"), "diagnostic", unit[F.col("diagnostic")].alias("unit"), F.coalesce("n", F.lit(0)).alias("n"))

    one = lambda frames, name: [df.select(sum((F.col(c) for c in df.columns), F.lit(0)).alias(name)) for df in frames]
    detail = q.union_all([
        *[rows(df, "structural", {"columns_with_nulls": "columns"}) for df in one(nulls, "columns_with_nulls")],
        *[rows(df, "structural", {"key_problem_rows": "rows"}) for df in one([*keys, key_lines.select("n")], "key_problem_rows")],
        *[rows(df, "structural", {"unknown_references": "keys"}) for df in one(unknown, "unknown_references")],
        rows(key_lines, "structural", {"identical_lines": "lines"}),
        rows(per_cart, "business", {
            "conflicting_carts": "carts", "cart_total_off_by_more_than_a_cent": "carts", "invalid_quantity": "lines",
            "invalid_unit_price": "lines", "line_total_off_by_more_than_a_cent": "lines"}),
        rows(matched.agg(F.sum(F.when(unlike, F.col("n"))).alias("price_unlike_catalogue")), "business", {"price_unlike_catalogue": "lines"}),
        rows(q.sale_before_price_date(lines, products), "business", {"pairs": "pairs"}).withColumn("diagnostic", F.lit("sale_before_price_date")),
        rows(q.repeated_pairs(lines), "business", {"rows_involved": "lines"}).withColumn("diagnostic", F.lit("repeated_pair_lines")),
    ]).groupBy("family", "diagnostic", "unit").agg(F.sum("n").alias("anomalies"))
    totals = detail.groupBy("family", "unit").agg(F.sum("anomalies").alias("anomalies"))
    return detail.unionByName(totals.select("family", F.lit("total").alias("diagnostic"), "unit", "anomalies"))


def _key_problems(groups: DataFrame, key: str) -> DataFrame:
    return groups.agg(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))).alias("n"))
