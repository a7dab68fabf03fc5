"""The quality report as it stood after each delivered file of cart lines.

No report is run again. The lines are grouped once by what a check needs and by file, and
each check's count is followed as changes: a line counts from its file on, a group of equal
lines from the file of its first one, and a cart may change its state with every file that
brings lines of it. Changes then add up over the files, of which there are as many as days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartwise.functions.numeric import sum_money
from cartwise.model import CLIENT, LIGNE_PANIER, MODEL_COLUMNS, PANIER, PRIMARY_KEYS, PRODUIT
from cartwise.operators import quality as q
from cartwise.plans.report import RULES, graded, line_faults, null_count, table_counts, wide_counts
from cartwise.sources.storage import staged

HEADER = ("date", "cart_price", "client_id")


def _changes(df: DataFrame, checks: dict[int, Column]) -> DataFrame:
    """The sum of some columns per file, as rows of ``src_file``, ``check_no`` and ``change``."""
    sums = df.groupBy("src_file").agg(*[F.sum(c).cast("long").alias(str(check)) for check, c in checks.items()])
    long = sums.unpivot("src_file", [str(check) for check in checks], "check_no", "change")
    return long.select("src_file", F.col("check_no").cast("int").alias("check_no"), "change")


def _cart_changes(by_cart: DataFrame, clients: DataFrame) -> list[DataFrame]:
    """Changes of the checks on carts; ``by_cart`` has a row per cart and file that brings lines of it."""
    files = Window.partitionBy("cart_id").orderBy("src_file")
    so_far = files.rowsBetween(Window.unboundedPreceding, 0)
    differ = lambda c: F.coalesce(F.min(f"least_{c}").over(so_far) != F.max(f"most_{c}").over(so_far), F.lit(False))
    states = by_cart.select(
        "cart_id", "src_file", F.min(F.struct("line_pos", *HEADER)).over(so_far).alias("header"),
        sum_money("paid", so_far).alias("computed"), *[differ(c).alias(f"multi_{c}") for c in HEADER])
    known = F.col("cart_id").isNotNull()
    computed = F.coalesce(q.money_value("computed"), F.lit(0.0))
    header = lambda c: F.col("cart_id") if c == "cart_id" else F.col(f"header.{c}")
    counts = {
        3: sum((header(c).isNull().cast("int") for c in MODEL_COLUMNS[PANIER]), F.lit(0)),
        11: ~known,
        16: known & F.col("multi_client_id"), 17: known & F.col("multi_date"), 21: known & F.col("multi_cart_price"),
        22: ~known | ~q.is_close("header.cart_price", computed),
    }
    before = lambda c: F.lag(c).over(files)
    moved = states.select(
        "src_file", F.col("header.client_id").alias("client"), before(F.col("header.client_id")).alias("client_before"),
        before(F.lit(1)).alias("seen"), *[n.cast("int").alias(f"now_{check}") for check, n in counts.items()],
        *[F.coalesce(before(n.cast("int")), F.lit(0)).alias(f"before_{check}") for check, n in counts.items()])
    # A cart leaves its client before and joins the present one; carts of a client collapse before the join.
    stays = F.array(F.struct(F.col("client").alias("k"), F.lit(1).alias("n")),
                    F.struct(F.col("client_before").alias("k"), F.when(F.col("seen") == 1, -1).otherwise(0).alias("n")))
    buyers = moved.select("src_file", F.inline(stays)).groupBy("src_file", "k").agg(F.sum("n").alias("n")).where("n != 0")
    return [_changes(moved, {check: F.col(f"now_{check}") - F.col(f"before_{check}") for check in counts}),
            _changes(_unknown(buyers, clients, "client_id"), {13: F.col("n")})]


def _unknown(rows: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """The rows whose ``k`` is no key of the parent table; nulls equal each other."""
    return rows.join(parent.select(F.col(key).alias("pk")).distinct(), F.col("k").eqNullSafe(F.col("pk")), "left_anti")


def _sale_changes(by_sale: DataFrame, products: DataFrame) -> list[DataFrame]:
    """Changes of the checks that compare lines with the catalogue, by counts of equal sales and catalogue rows."""
    def pairs(check: int, catalogue: DataFrame, theirs: str, ours: str, fails: Column) -> DataFrame:
        sold = by_sale.groupBy("src_file", F.col("product_id").alias("k"), F.col(ours).alias("ours")).agg(F.sum("n").alias("sold"))
        listed = catalogue.groupBy("product_id", F.col(theirs).alias("theirs")).agg(F.count(F.lit(1)).alias("listed"))
        # Compared once for all files; a product may have many prices on both sides.
        met = sold.select("k", "ours").distinct().join(listed, F.col("k").eqNullSafe(F.col("product_id"))).where(fails)
        faults = met.groupBy(F.col("k").alias("fk"), F.col("ours").alias("fo")).agg(F.sum("listed").alias("faults"))
        found = sold.join(faults, F.col("k").eqNullSafe(F.col("fk")) & F.col("ours").eqNullSafe(F.col("fo")))
        return _changes(found, {check: F.col("sold") * F.col("faults")})

    sold = by_sale.groupBy("src_file", F.col("product_id").alias("k")).agg(F.sum("n").alias("n"))
    return [_changes(_unknown(sold, products, "product_id"), {15: F.col("n")}),
            pairs(27, q.internal_eur(products), "product_price_original", "price", ~q.is_close("ours", "theirs")),
            pairs(28, products, "price_date", "date", F.col("ours") < F.col("theirs"))]


def report_by_delivery(clients: DataFrame, products: DataFrame, lines: DataFrame) -> DataFrame:
    """The report's 29 counts after each file, and what the file added to them.

    ``lines`` are typed cart lines with their ``src_file``; files follow each other by name.
    Shopper and catalogue records count in full from the first file on. A row per file and
    check: ``src_file``, ``check_no``, ``nombre_anomalies``, ``new_anomalies`` (negative if
    the file mended more than it brought), ``statut`` and ``criticite``. No lines, no rows.
    """
    first = lambda c: F.min_by(c, "line_pos").alias(c)
    by_cart = staged(lines.groupBy("cart_id", "src_file").agg(
        F.count(F.lit(1)).alias("n"), F.min("line_pos").alias("line_pos"), *map(first, HEADER),
        *[f(c).alias(f"{name}_{c}") for c in HEADER for f, name in ((F.min, "least"), (F.max, "most"))],
        q.money_sum("products_price").alias("paid"), *line_faults()), "carts-by-file")
    by_sale = staged(lines.groupBy("product_id", "price", "date", "src_file").agg(F.count(F.lit(1)).alias("n")), "sales-by-file")

    # All copies but the first of a group are surplus: a file's lines, less the groups that begin in it.
    columns, key = MODEL_COLUMNS[LIGNE_PANIER], PRIMARY_KEYS[LIGNE_PANIER]
    groups = lines.groupBy(*columns).agg(F.min("src_file").alias("src_file"))
    groups = groups.groupBy(key, "src_file").agg(F.count(F.lit(1)).alias("groups"))
    begins = groups.withColumn("keys", (F.row_number().over(Window.partitionBy(key).orderBy("src_file")) == 1).cast("int"))
    cells = [F.when(F.col("cart_id").isNull(), F.col("n")).otherwise(0), *[F.col(null_count(c)) for c in columns if c != "cart_id"]]
    changes = q.union_all([
        _changes(by_cart, {4: sum(cells, F.lit(0)), 8: F.col("n"), 12: F.col("n") + F.col(null_count(key)), 18: F.col("invalid_quantity"),
                           19: F.col("invalid_unit_price"), 20: F.col("line_total_mismatch")}),
        _changes(begins, {8: -F.col("groups"), 12: -F.col("keys")}),
        *_cart_changes(by_cart, clients), *_sale_changes(by_sale, products),
    ]).groupBy("src_file", "check_no").agg(F.sum("change").alias("change"))

    records = q.union_all([
        table_counts(clients, CLIENT, {"nulls": 1, "duplicates": 5, "key": 9}),
        table_counts(products, PRODUIT, {"nulls": 2, "duplicates": 6, "key": 10}),
        wide_counts(q.product_rule_counts(products), {
            "invalid_currency": 23, "invalid_source": 24, "source_currency_mismatch": 25, "invalid_catalogue_price": 26}),
    ]).withColumnRenamed("nombre_anomalies", "always")
    rules = F.array(*[F.struct(F.lit(no).alias("check_no"), F.lit(severity).alias("criticite")) for no, _, _, severity, _ in RULES])
    files = Window.partitionBy("check_no").orderBy("src_file")
    zero = lambda c: F.coalesce(c, F.lit(0))
    counts = (by_cart.select("src_file").distinct().select("src_file", F.inline(rules))
              .join(changes, ["src_file", "check_no"], "left").join(records, "check_no", "left")
              .withColumn("nombre_anomalies", zero("always") + F.sum(zero("change")).over(files)))
    return counts.select("src_file", "check_no", "nombre_anomalies",
                         (F.col("nombre_anomalies") - F.lag("nombre_anomalies", 1, 0).over(files)).alias("new_anomalies"),
                         graded().alias("statut"), "criticite")
