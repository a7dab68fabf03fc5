"""Data-quality rules over the model tables.

Each rule yields a count (or a few counts) as a small DataFrame, and the
drill-down rules return the offending rows. Counting rules pre-aggregate on
their key before any join, so a hot key (one shopper, one product, the null
cart) is collapsed map-side and never sent whole to one task.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwise.functions.numeric import (
    CENT_ATOL, CENT_RTOL, is_close, money_difference, money_sum, money_value, round_money,
)
from cartwise.functions.readings import read_date, read_text
from cartwise.model import (
    AGE_MAX, AGE_MIN, ALLOWED_CURRENCIES, ALLOWED_SEXE, ALLOWED_SOURCES, ALLOWED_STATUS,
    CLIENT, EUR, FEED_DATE_COLUMN, FEEDS, FOREIGN_KEYS, ID_FORMATS, INTERNAL, LIGNE_PANIER,
    MODEL_COLUMNS, MODEL_TABLES, PRIMARY_KEYS, PRODUIT, SOURCE_CURRENCY, missing_tokens,
)
from cartwise.operators.build import Model
from cartwise.operators.joins import salted_join
from cartwise.sources.location import new_run_id, output_root
from cartwise.sources.feeds import Feeds


def union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _zero(c) -> F.Column:
    return F.coalesce(c, F.lit(0)).cast("long")


# ---------------------------------------------------------------- completeness

def null_cells(df: DataFrame, columns) -> F.Column:
    """Aggregate counting null cells (not rows) over ``columns``."""
    return _zero(reduce(lambda a, b: a + b, [F.count_if(F.col(c).isNull()) for c in columns]))


def missing_cells(model: Model) -> DataFrame:
    """Null cells per model table over its model columns (checks 1-4)."""
    return union_all([
        model.table(t).agg(null_cells(model.table(t), MODEL_COLUMNS[t]).alias("null_cells"))
        .select(F.lit(t).alias("table_name"), "null_cells")
        for t in MODEL_TABLES
    ])


def missing_by_column(model: Model) -> DataFrame:
    """Null count of each model column, listing only columns with at least one null."""
    parts = []
    for t in MODEL_TABLES:
        cols = MODEL_COLUMNS[t]
        counts = model.table(t).agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
        long = counts.unpivot([], list(cols), "column_name", "nulls")
        parts.append(long.select(F.lit(t).alias("table_name"), "column_name",
                                 F.col("nulls").cast("long").alias("nulls")))
    return union_all(parts).filter(F.col("nulls") > 0)


# ---------------------------------------------------------------- uniqueness

def surplus_rows(df: DataFrame, columns) -> DataFrame:
    """One row: surplus copies of identical rows over ``columns`` (nulls equal nulls)."""
    groups = df.groupBy(*columns).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(_zero(F.sum(F.col("n") - 1)).alias("surplus_rows"))


def duplicate_count(model: Model) -> DataFrame:
    """Surplus copies of fully identical rows in each model table (checks 5-8)."""
    return union_all([
        surplus_rows(model.table(t), MODEL_COLUMNS[t]).select(F.lit(t).alias("table_name"),
                                                              "surplus_rows")
        for t in MODEL_TABLES
    ])


DUPLICATE_LINE_COLUMNS = (
    "trsx_id", "date", "client_id", "cart_id", "product_id",
    "amount", "price", "products_price", "cart_price",
)


def duplicate_rows(cart_lines: DataFrame) -> DataFrame:
    """Every line of a group of two or more lines identical in all columns but line_pos."""
    cols = list(DUPLICATE_LINE_COLUMNS)
    groups = (cart_lines.groupBy(*cols).agg(F.count(F.lit(1)).alias("group_size"))
              .filter(F.col("group_size") > 1))
    members = salted_join(cart_lines.select("line_pos", *cols), groups, cols,
                          salt_on=["line_pos"], null_safe=True)
    return members.select("line_pos", "trsx_id", "cart_id", "product_id",
                          F.col("group_size").cast("long"))


def _key_groups(df: DataFrame, key: str) -> DataFrame:
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))


def primary_key_violations(model: Model) -> DataFrame:
    """Surplus copies of each key plus null keys (checks 9-12).

    All null keys form one group: k > 0 null keys add (k - 1) + k.
    """
    parts = []
    for t in MODEL_TABLES:
        key = PRIMARY_KEYS[t]
        g = _key_groups(model.table(t), key)
        v = g.agg(_zero(F.sum(F.col("n") - 1) + F.coalesce(
            F.sum(F.when(F.col(key).isNull(), F.col("n"))), F.lit(0))).alias("violations"))
        parts.append(v.select(F.lit(t).alias("table_name"), F.lit(key).alias("key_column"),
                              "violations"))
    return union_all(parts)


def key_diagnostics(model: Model) -> DataFrame:
    """Per model key: null keys, rows sharing a non-null key, distinct keys, validity."""
    parts = []
    for t in MODEL_TABLES:
        key = PRIMARY_KEYS[t]
        g = _key_groups(model.table(t), key)
        d = g.agg(
            _zero(F.sum(F.when(F.col(key).isNull(), F.col("n")))).alias("null_keys"),
            _zero(F.sum(F.when(F.col(key).isNotNull() & (F.col("n") >= 2), F.col("n"))))
            .alias("shared_rows"),
            F.count(F.col(key)).cast("long").alias("distinct_keys"),
        )
        parts.append(d.select(
            F.lit(t).alias("table_name"), F.lit(key).alias("key_column"),
            "null_keys", "shared_rows", "distinct_keys",
            ((F.col("null_keys") == 0) & (F.col("shared_rows") == 0)).alias("is_valid")))
    return union_all(parts)


def shared_key_rows(table: DataFrame, name: str, source: F.Column | str, position: str) -> DataFrame:
    """The rows of a model table whose key is null or on several rows, first ones included.

    ``key_rows`` counts the key's rows, ``identical_rows`` those equal in every model column,
    so 1 means a record that conflicts with the others instead of copying one.
    """
    key, cols = PRIMARY_KEYS[name], list(MODEL_COLUMNS[name])
    distinct = table.groupBy(*cols).agg(F.count(F.lit(1)).alias("identical_rows"))
    keys = distinct.groupBy(F.col(key).alias("shared")).agg(F.sum("identical_rows").alias("key_rows"))
    keys = keys.filter(F.col("shared").isNull() | (F.col("key_rows") > 1))
    facts = salted_join(distinct, keys.withColumnRenamed("shared", key), [key], salt_on=cols, null_safe=True)
    rows = table.select(F.lit(source).alias("source") if isinstance(source, str) else source.alias("source"),
                        F.col(position).alias("position"), *cols)
    return salted_join(rows, facts, cols, salt_on=["position"], null_safe=True).select(
        "source", "position", F.lit(name).alias("table_name"), F.col(key).alias("key_value"), "key_rows", "identical_rows")


def all_shared_key_rows(model: Model) -> DataFrame:
    """:func:`shared_key_rows` of clients, products and cart lines."""
    catalogue = F.when(F.col("product_source") == INTERNAL, "catalogue_internal").otherwise("catalogue_external")
    return union_all([shared_key_rows(model.client, CLIENT, "shopper_feed", "record_pos"),
                      shared_key_rows(model.product, PRODUIT, catalogue, "record_pos"),
                      shared_key_rows(model.cart_line, LIGNE_PANIER, "cart_line_feed", "line_pos")])


# ---------------------------------------------------------------- referential integrity

def relation_name(child: str, fk: str, parent: str, pk: str) -> str:
    return f"{child}.{fk} to {parent}.{pk}"


def orphan_count(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row: child rows whose key matches no parent key; null matches null.

    Both sides are reduced to one row per key before the anti join, so the join
    never sees more than the distinct keys, whatever the skew of the child.
    """
    child_keys = child.groupBy(F.col(fk).alias("k")).agg(F.count(F.lit(1)).alias("n"))
    parent_keys = parent.select(F.col(pk).alias("pk")).distinct()
    orphans = child_keys.join(parent_keys, F.col("k").eqNullSafe(F.col("pk")), "left_anti")
    return orphans.agg(_zero(F.sum("n")).alias("orphans"))


def foreign_key_orphans(model: Model) -> DataFrame:
    """Orphan child rows of each relation (checks 13-15)."""
    return union_all([
        orphan_count(model.table(c), fk, model.table(p), pk)
        .select(F.lit(relation_name(c, fk, p, pk)).alias("relation"), "orphans")
        for c, fk, p, pk in FOREIGN_KEYS
    ])


def orphan_values(model: Model) -> DataFrame:
    """Distinct unknown client and product references of the lines, nulls skipped."""
    parts = []
    for col, parent in (("client_id", model.client), ("product_id", model.product)):
        lines = (model.cart_line.filter(F.col(col).isNotNull())
                 .groupBy(F.col(col).alias("key_value")).agg(F.count(F.lit(1)).alias("lines")))
        known = parent.filter(F.col(col).isNotNull()).select(F.col(col).alias("pk")).distinct()
        unknown = lines.join(known, F.col("key_value") == F.col("pk"), "left_anti")
        parts.append(unknown.select(F.lit(col).alias("relation"), "key_value",
                                    F.col("lines").cast("long")))
    return union_all(parts)


def foreign_key_violations(child: DataFrame, fk: str, parent: DataFrame, pk: str) -> DataFrame:
    """One row: child rows with a non-null key absent from the parent's non-null keys."""
    child_keys = (child.filter(F.col(fk).isNotNull())
                  .groupBy(F.col(fk).alias("k")).agg(F.count(F.lit(1)).alias("n")))
    parent_keys = parent.filter(F.col(pk).isNotNull()).select(F.col(pk).alias("pk")).distinct()
    orphans = child_keys.join(parent_keys.hint("merge"), F.col("k") == F.col("pk"), "left_anti")
    return orphans.agg(_zero(F.sum("n")).alias("violations"))


# ---------------------------------------------------------------- cart consistency

def cart_conflicts(cart_lines: DataFrame) -> DataFrame:
    """Per non-null cart: whether its lines hold two or more distinct non-null
    clients, dates or declared totals. ``min != max`` ignores nulls, so a null
    is never a second value."""
    g = cart_lines.filter(F.col("cart_id").isNotNull()).groupBy("cart_id").agg(
        F.min("client_id").alias("c0"), F.max("client_id").alias("c1"),
        F.min("date").alias("d0"), F.max("date").alias("d1"),
        F.min("cart_price").alias("p0"), F.max("cart_price").alias("p1"),
    )
    return g.select(
        "cart_id",
        F.coalesce(F.col("c0") != F.col("c1"), F.lit(False)).alias("multi_client"),
        F.coalesce(F.col("d0") != F.col("d1"), F.lit(False)).alias("multi_date"),
        F.coalesce(F.col("p0") != F.col("p1"), F.lit(False)).alias("multi_total"),
    )


def cart_conflict_counts(cart_lines: DataFrame) -> DataFrame:
    """One row with the carts failing each consistency rule (checks 16, 17, 21)."""
    return cart_conflicts(cart_lines).agg(
        _zero(F.count_if("multi_client")).alias("multi_client"),
        _zero(F.count_if("multi_date")).alias("multi_date"),
        _zero(F.count_if("multi_total")).alias("multi_total"),
    )


def cart_single_client(cart_lines: DataFrame) -> DataFrame:
    return cart_conflict_counts(cart_lines).select(F.col("multi_client").alias("carts"))


def cart_single_date(cart_lines: DataFrame) -> DataFrame:
    return cart_conflict_counts(cart_lines).select(F.col("multi_date").alias("carts"))


def cart_single_total(cart_lines: DataFrame) -> DataFrame:
    return cart_conflict_counts(cart_lines).select(F.col("multi_total").alias("carts"))


def cart_conflict_rows(cart_lines: DataFrame) -> DataFrame:
    """Every line of the carts that disagree on client, date or declared total."""
    bad = cart_conflicts(cart_lines).filter(
        F.col("multi_client") | F.col("multi_date") | F.col("multi_total"))
    rows = cart_lines.filter(F.col("cart_id").isNotNull()).select("line_pos", "cart_id")
    return salted_join(rows, bad, ["cart_id"], salt_on=["line_pos"])


# ---------------------------------------------------------------- line validity

def line_rule_counts(cart_lines: DataFrame) -> DataFrame:
    """One row: invalid quantities, invalid unit prices and line-total mismatches
    (checks 18-20), fused into one pass over the lines."""
    expected = F.col("amount") * F.col("price")
    return cart_lines.agg(
        _zero(F.count_if(F.col("amount").isNull() | (F.col("amount") <= 0))).alias("invalid_quantity"),
        _zero(F.count_if(F.col("price").isNull() | (F.col("price") < 0))).alias("invalid_unit_price"),
        _zero(F.count_if(~is_close("products_price", expected))).alias("line_total_mismatch"),
    )


def invalid_quantity(cart_lines: DataFrame) -> DataFrame:
    return line_rule_counts(cart_lines).select(F.col("invalid_quantity").alias("lines"))


def invalid_unit_price(cart_lines: DataFrame) -> DataFrame:
    return line_rule_counts(cart_lines).select(F.col("invalid_unit_price").alias("lines"))


def line_total_mismatch(cart_lines: DataFrame) -> DataFrame:
    return line_rule_counts(cart_lines).select(F.col("line_total_mismatch").alias("lines"))


def cart_line_totals(cart_lines: DataFrame) -> DataFrame:
    """Per non-null cart: exact sum of the non-null line totals (null when none)."""
    return (cart_lines.filter(F.col("cart_id").isNotNull()).groupBy("cart_id")
            .agg(money_sum("products_price").alias("computed")))


def cart_total_mismatch(carts: DataFrame, cart_lines: DataFrame) -> DataFrame:
    """Carts whose declared total is not close to the sum of their line totals (check 22).

    A PANIER row with a null cart_id always counts as one failure.
    """
    totals = cart_line_totals(cart_lines)
    joined = carts.select("cart_id", "cart_price").join(totals, "cart_id", "left")
    computed = F.coalesce(money_value("computed"), F.lit(0.0))
    fails = F.col("cart_id").isNull() | ~is_close("cart_price", computed)
    return joined.agg(_zero(F.count_if(fails)).alias("carts"))


def cart_reconciliation(cart_lines: DataFrame) -> DataFrame:
    """Per cart: first non-null declared total, computed total to the cent,
    their difference and a mismatch flag (cent tolerance)."""
    priced_pos = F.when(F.col("cart_price").isNotNull(), F.col("line_pos"))
    g = cart_lines.filter(F.col("cart_id").isNotNull()).groupBy("cart_id").agg(
        F.min_by("cart_price", priced_pos).alias("declared_total"),
        money_sum("products_price").alias("total"),
    )
    computed = F.coalesce(round_money("total"), F.lit(0.0))
    return g.select(
        "cart_id",
        F.col("declared_total"),
        computed.alias("computed_total"),
        money_difference("declared_total", computed).alias("ecart"),
        (~is_close("declared_total", computed, CENT_RTOL, CENT_ATOL))
        .alias("mismatch"),
    )


# ---------------------------------------------------------------- sales against catalogue

def internal_eur(products: DataFrame) -> DataFrame:
    return products.filter((F.col("product_source") == INTERNAL)
                           & (F.col("currency_original") == EUR))


def catalogue_price_gap(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs (line, internal EUR catalogue row of the same product) whose prices are
    not close (warning check 27). Null product ids pair with each other.

    Lines are first reduced to (product, price) counts and catalogue rows to
    (product, price) counts, so the pairing multiplies counts instead of rows.
    """
    lines = cart_lines.groupBy(F.col("product_id").alias("pid"), F.col("price").alias("p")) \
        .agg(F.count(F.lit(1)).alias("nl"))
    cat = internal_eur(products).groupBy(
        F.col("product_id").alias("cid"), F.col("product_price_original").alias("cp")) \
        .agg(F.count(F.lit(1)).alias("nc"))
    pairs = lines.join(cat, F.col("pid").eqNullSafe(F.col("cid")))
    return pairs.agg(_zero(F.sum(F.when(~is_close("p", "cp"), F.col("nl") * F.col("nc"))))
                     .alias("pairs"))


def sale_before_price_date(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Pairs (line, catalogue row of the same product) where the sale is dated
    strictly before the catalogue price date; null dates skipped (check 28)."""
    lines = cart_lines.filter(F.col("date").isNotNull()).groupBy(
        F.col("product_id").alias("pid"), F.col("date").alias("d")).agg(
        F.count(F.lit(1)).alias("nl"))
    cat = products.filter(F.col("price_date").isNotNull()).groupBy(
        F.col("product_id").alias("cid"), F.col("price_date").alias("cd")).agg(
        F.count(F.lit(1)).alias("nc"))
    pairs = lines.join(cat, F.col("pid").eqNullSafe(F.col("cid")) & (F.col("d") < F.col("cd")))
    return pairs.agg(_zero(F.sum(F.col("nl") * F.col("nc"))).alias("pairs"))


class RepeatedCatalogueKeyError(ValueError):
    """A catalogue lookup needs one PRODUIT row per product id."""


def assert_unique_products(products: DataFrame) -> None:
    """Fail if product ids occur in more than one row.

    The error gives their number and the table under the output folder that lists them
    all, with their row counts; the keys themselves never reach the driver.
    """
    repeated = (products.filter(F.col("product_id").isNotNull())
                .groupBy("product_id").agg(F.count(F.lit(1)).alias("n"))
                .filter(F.col("n") > 1))
    if repeated.isEmpty():
        return
    path = f"{output_root(products.sparkSession)}/repeated_products/{new_run_id()}"
    repeated.write.parquet(path)
    n = products.sparkSession.read.parquet(path).count()
    raise RepeatedCatalogueKeyError(f"{n} values of product_id are repeated in PRODUIT; {path} lists them")


def catalogue_price_delta(cart_lines: DataFrame, products: DataFrame,
                          check_unique: bool = True) -> DataFrame:
    """Each sale with its catalogue price, price date and rounded difference.

    Refuses a catalogue with repeated product ids (the lookup must be
    many-to-one). The per-product catalogue is salted, so the hot product
    does not put its lines in a single task.
    """
    if check_unique:
        assert_unique_products(products)
    cat = products.filter(F.col("product_id").isNotNull()).select(
        "product_id", F.col("product_price_original").alias("catalogue_price"),
        F.col("price_date"), F.lit(True).alias("known"))
    rows = cart_lines.select("line_pos", "product_id", "price")
    j = salted_join(rows, cat, ["product_id"], salt_on=["line_pos"], how="left")
    delta = money_difference("price", "catalogue_price")
    far = F.abs(F.col("price") - F.col("catalogue_price")) > (
        F.lit(CENT_ATOL) + F.lit(CENT_RTOL) * F.abs(F.col("catalogue_price")))
    return j.select(
        "line_pos", "product_id", "price", "catalogue_price", "price_date",
        delta.alias("delta"),
        (F.col("known").isNull() | delta.isNull() | F.coalesce(far, F.lit(True))).alias("is_gap"),
    )


# ---------------------------------------------------------------- repeated pairs

def _pair_groups(cart_lines: DataFrame) -> DataFrame:
    return (cart_lines.filter(F.col("cart_id").isNotNull() & F.col("product_id").isNotNull())
            .groupBy("cart_id", "product_id").agg(F.count(F.lit(1)).alias("pair_lines"))
            .filter(F.col("pair_lines") > 1))


def repeated_pairs(cart_lines: DataFrame) -> DataFrame:
    """(cart, product) pairs on more than one line, the lines involved and the surplus."""
    return _pair_groups(cart_lines).agg(
        _zero(F.count(F.lit(1))).alias("repeated_pairs"),
        _zero(F.sum("pair_lines")).alias("rows_involved"),
    ).select("repeated_pairs", "rows_involved",
             (F.col("rows_involved") - F.col("repeated_pairs")).alias("surplus_rows"))


def repeated_pair_rows(cart_lines: DataFrame) -> DataFrame:
    """The lines of repeated (cart, product) pairs, in cart, product, line-id order."""
    rows = cart_lines.filter(F.col("cart_id").isNotNull() & F.col("product_id").isNotNull()) \
        .select("line_pos", "cart_id", "product_id", "trsx_id", "amount")
    j = salted_join(rows, _pair_groups(cart_lines), ["cart_id", "product_id"], salt_on=["line_pos"])
    return j.select("line_pos", "cart_id", "product_id", "trsx_id", "amount",
                    F.col("pair_lines").cast("long")) \
        .orderBy("cart_id", "product_id", "trsx_id", "line_pos")


# ---------------------------------------------------------------- catalogue rules

def product_rule_counts(products: DataFrame) -> DataFrame:
    """One row: invalid currencies, sources, source-currency mismatches and catalogue
    prices (checks 23-26), fused into one pass over PRODUIT."""
    cur, src = F.col("currency_original"), F.col("product_source")
    mismatch = reduce(lambda a, b: a | b, [
        (src == s) & ~cur.eqNullSafe(F.lit(c)) for s, c in SOURCE_CURRENCY.items()])
    price = F.col("product_price_original")
    return products.agg(
        _zero(F.count_if(~F.coalesce(cur.isin(*ALLOWED_CURRENCIES), F.lit(False)))).alias("invalid_currency"),
        _zero(F.count_if(~F.coalesce(src.isin(*ALLOWED_SOURCES), F.lit(False)))).alias("invalid_source"),
        _zero(F.count_if(F.coalesce(mismatch, F.lit(False)))).alias("source_currency_mismatch"),
        _zero(F.count_if(price.isNull() | (price <= 0))).alias("invalid_catalogue_price"),
    )


def invalid_currency(products: DataFrame) -> DataFrame:
    return product_rule_counts(products).select(F.col("invalid_currency").alias("rows"))


def invalid_source(products: DataFrame) -> DataFrame:
    return product_rule_counts(products).select(F.col("invalid_source").alias("rows"))


def source_currency_mismatch(products: DataFrame) -> DataFrame:
    return product_rule_counts(products).select(F.col("source_currency_mismatch").alias("rows"))


def invalid_catalogue_price(products: DataFrame) -> DataFrame:
    return product_rule_counts(products).select(F.col("invalid_catalogue_price").alias("rows"))


# ---------------------------------------------------------------- audit rules (raw data)

def age_range(clients: DataFrame) -> DataFrame:
    """Shopper records whose age is missing or outside 0 to 120."""
    ok = F.coalesce(F.col("age").between(AGE_MIN, AGE_MAX), F.lit(False))
    return clients.agg(_zero(F.count_if(~ok)).alias("rows"))


def client_domains(clients: DataFrame) -> DataFrame:
    """Shopper records whose sexe or status lies outside its allowed values."""
    bad_sexe = ~F.coalesce(F.col("sexe").isin(*ALLOWED_SEXE), F.lit(False))
    bad_status = ~F.coalesce(F.col("status").isin(*ALLOWED_STATUS), F.lit(False))
    counts = clients.agg(_zero(F.count_if(bad_sexe)).alias("sexe"),
                         _zero(F.count_if(bad_status)).alias("status"))
    return counts.unpivot([], ["sexe", "status"], "attribute", "rows")


def sign_checks(cart_lines: DataFrame, products: DataFrame) -> DataFrame:
    """Five sign counts; nulls pass and a zero unit price fails."""
    line_counts = cart_lines.agg(
        _zero(F.count_if(F.col("amount") <= 0)).alias("quantity"),
        _zero(F.count_if(F.col("price") <= 0)).alias("unit_price"),
        _zero(F.count_if(F.col("products_price") < 0)).alias("line_total"),
        _zero(F.count_if(F.col("cart_price") < 0)).alias("cart_total"),
    ).unpivot([], ["quantity", "unit_price", "line_total", "cart_total"], "measure", "rows")
    cat = products.agg(_zero(F.count_if(F.col("product_price_original") <= 0)).alias("rows")) \
        .select(F.lit("catalogue_price").alias("measure"), "rows")
    return line_counts.unionByName(cat)


def id_pattern(column: str) -> str:
    prefix, digits = ID_FORMATS[column]
    return rf"\A{prefix}[0-9]{{{digits}}}\z"


def id_formats(feeds: Feeds) -> DataFrame:
    """Identifiers that do not fully match their format; null counts as invalid."""
    def invalid(df: DataFrame, column: str) -> DataFrame:
        bad = ~F.coalesce(F.col(column).rlike(id_pattern(column)), F.lit(False))
        return df.agg(_zero(F.count_if(bad)).alias("invalid")).select(
            F.lit(column).alias("id_column"), "invalid")

    catalogues = feeds.catalogue_internal.select("product_id").unionByName(
        feeds.catalogue_external.select("product_id"))
    return union_all([
        invalid(feeds.shopper_feed, "client_id"),
        invalid(catalogues, "product_id"),
        invalid(feeds.cart_line_feed, "trsx_id"),
        invalid(feeds.cart_line_feed, "cart_id"),
    ])


def invalid_dates(feeds: Feeds) -> DataFrame:
    """Per raw feed, the date cells that are null after reading."""
    parts = []
    for name in FEEDS:
        col = FEED_DATE_COLUMN[name]
        bad = read_date(read_text(col, missing_tokens(name))).isNull()
        parts.append(feeds.get(name).agg(_zero(F.count_if(bad)).alias("invalid"))
                     .select(F.lit(name).alias("source"), "invalid"))
    return union_all(parts)
