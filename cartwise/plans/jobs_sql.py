"""Reference SQL (DuckDB dialect) stating what each query of :mod:`cartwise.plans.jobs`
returns, over the four feed tables registered as views under their names.

The SQL restates the reading rules and the model build from scratch, then each
query on top, so it is an independent statement of the expected result. Tests
run it in DuckDB and compare with the Spark job.
"""

from __future__ import annotations

_CSV_MISSING = "('', 'NA', 'N/A', 'NULL', 'null', 'None', 'nan')"
_XML_MISSING = "('')"
_NUMBER = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"


def _txt(c: str, csv: bool) -> str:
    tokens = _CSV_MISSING if csv else _XML_MISSING
    return f"(CASE WHEN {c} IN {tokens} THEN NULL ELSE {c} END)"


def _num(c: str, csv: bool) -> str:
    t = f"trim({_txt(c, csv)}, ' ')"
    return f"(CASE WHEN regexp_full_match({t}, '{_NUMBER}') THEN TRY_CAST({t} AS DOUBLE) END)"


def _int(c: str, csv: bool) -> str:
    n = _num(c, csv)
    return f"(CASE WHEN {n} = floor({n}) AND abs({n}) < 9.2e18 THEN CAST({n} AS BIGINT) END)"


def _date(c: str, csv: bool) -> str:
    t = _txt(c, csv)
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN CAST(try_strptime({t}, '%Y-%m-%d') AS DATE) END)")


def _round2_ratio(num: str, den: str, scale_factor: str = "1") -> str:
    """round(scale_factor * num / den, 2) half away from zero, computed exactly on
    integers for decimal operands with at most 10 decimals."""
    un = f"CAST(round(CAST({num} AS DECIMAL(38,10)) * 10000000000) AS HUGEINT)"
    ud = f"CAST(round(CAST({den} AS DECIMAL(38,10)) * 10000000000) AS HUGEINT)"
    return (f"(CASE WHEN {den} IS NULL OR {den} = 0 OR {num} IS NULL THEN NULL "
            f"ELSE CAST(sign({un}) * sign({ud}) * ((2 * {scale_factor} * 100 * abs({un}) + abs({ud})) "
            f"// (2 * abs({ud}))) AS DOUBLE) / 100 END)")


def _money(c: str) -> str:
    return f"CAST({c} AS DECIMAL(38,10))"


def _r2(c: str) -> str:
    return f"CAST(round({c}, 2) AS DOUBLE)"


MODEL = f"""
WITH client AS (
  SELECT record_pos,
    {_txt('client_id', False)} AS client_id, {_txt('name', False)} AS name,
    {_int('age', False)} AS age, {_txt('sexe', False)} AS sexe,
    {_date('opening_date', False)} AS opening_date, {_txt('status', False)} AS status
  FROM shopper_feed),
produit AS (
  SELECT 0 AS catalogue_order, record_pos, {_txt('product_id', True)} AS product_id,
    {_txt('product_name', True)} AS product_name,
    {_num('product_price', True)} AS product_price_original, 'EUR' AS currency_original,
    {_date('price_date', True)} AS price_date, 'INTERNE' AS product_source
  FROM catalogue_internal
  UNION ALL
  SELECT 1, record_pos, {_txt('product_id', False)}, {_txt('product_name', False)},
    {_num('product_price', False)}, 'USD', {_date('price_date', False)}, 'EXTERNE'
  FROM catalogue_external),
ligne AS (
  SELECT line_pos, {_txt('trsx_id', True)} AS trsx_id, {_date('date', True)} AS date,
    {_txt('client_id', True)} AS client_id, {_txt('cart_id', True)} AS cart_id,
    {_txt('product_id', True)} AS product_id, {_int('amount', True)} AS amount,
    {_num('price', True)} AS price, {_num('products_price', True)} AS products_price,
    {_num('cart_price', True)} AS cart_price
  FROM cart_line_feed),
panier AS (
  SELECT cart_id, line_pos AS first_line_pos, date, cart_price, client_id FROM (
    SELECT *, row_number() OVER (PARTITION BY cart_id ORDER BY line_pos) AS rn FROM ligne)
  WHERE rn = 1),
carts AS (SELECT * FROM panier WHERE cart_id IS NOT NULL),
first_client AS (
  SELECT client_id, name, status, sexe, age FROM (
    SELECT *, row_number() OVER (PARTITION BY client_id ORDER BY record_pos) AS rn
    FROM client WHERE client_id IS NOT NULL) WHERE rn = 1),
first_product AS (
  SELECT product_id, product_name, product_source, currency_original FROM (
    SELECT *, row_number() OVER (PARTITION BY product_id ORDER BY catalogue_order, record_pos) AS rn
    FROM produit WHERE product_id IS NOT NULL) WHERE rn = 1),
client_carts AS (
  SELECT client_id, count(*) AS n_carts, sum({_money('cart_price')}) AS s,
    count(cart_price) AS n_priced
  FROM carts WHERE client_id IS NOT NULL GROUP BY client_id)
"""


def _q(body: str) -> str:
    return MODEL + body


def _nulls(cols) -> str:
    return " + ".join(f"count(*) FILTER (WHERE {c} IS NULL)" for c in cols)


_MODEL_COLS = {
    "CLIENT": ("client", ("client_id", "name", "age", "sexe", "opening_date", "status")),
    "PRODUIT": ("produit", ("product_id", "product_name", "product_price_original",
                            "currency_original", "price_date", "product_source")),
    "PANIER": ("panier", ("cart_id", "date", "cart_price", "client_id")),
    "LIGNE_PANIER": ("ligne", ("trsx_id", "amount", "price", "products_price", "cart_id", "product_id")),
}
_KEYS = {"CLIENT": "client_id", "PRODUIT": "product_id", "PANIER": "cart_id", "LIGNE_PANIER": "trsx_id"}

MISSING_CELLS = _q(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({_nulls(cols)} AS BIGINT) AS null_cells FROM {v}"
    for t, (v, cols) in _MODEL_COLS.items()))

MISSING_BY_COLUMN = _q("SELECT * FROM (" + " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, "
    f"CAST(count(*) FILTER (WHERE {c} IS NULL) AS BIGINT) AS nulls FROM {v}"
    for t, (v, cols) in _MODEL_COLS.items() for c in cols) + ") WHERE nulls > 0")

DUPLICATE_COUNT = _q(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS surplus_rows "
    f"FROM (SELECT count(*) AS n FROM {v} GROUP BY {', '.join(cols)})"
    for t, (v, cols) in _MODEL_COLS.items()))

_NINE = "trsx_id, date, client_id, cart_id, product_id, amount, price, products_price, cart_price"
DUPLICATE_ROWS = _q(f"""
SELECT line_pos, trsx_id, cart_id, product_id, group_size FROM (
  SELECT *, count(*) OVER (PARTITION BY {_NINE}) AS group_size FROM ligne) WHERE group_size > 1""")

PRIMARY_KEY_VIOLATIONS = _q(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{_KEYS[t]}' AS key_column, "
    f"CAST(coalesce(sum(n - 1), 0) + coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS violations "
    f"FROM (SELECT {_KEYS[t]} AS k, count(*) AS n FROM {v} GROUP BY {_KEYS[t]})"
    for t, (v, _) in _MODEL_COLS.items()))

KEY_DIAGNOSTICS = _q(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{_KEYS[t]}' AS key_column, "
    f"CAST(coalesce(sum(n) FILTER (WHERE k IS NULL), 0) AS BIGINT) AS null_keys, "
    f"CAST(coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n >= 2), 0) AS BIGINT) AS shared_rows, "
    f"CAST(count(k) AS BIGINT) AS distinct_keys, "
    f"coalesce(sum(n) FILTER (WHERE k IS NULL), 0) = 0 "
    f"AND coalesce(sum(n) FILTER (WHERE k IS NOT NULL AND n >= 2), 0) = 0 AS is_valid "
    f"FROM (SELECT {_KEYS[t]} AS k, count(*) AS n FROM {v} GROUP BY {_KEYS[t]})"
    for t, (v, _) in _MODEL_COLS.items()))

FOREIGN_KEY_ORPHANS = _q("""
SELECT 'PANIER.client_id to CLIENT.client_id' AS relation,
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM client c WHERE c.client_id IS NOT DISTINCT FROM p.client_id)) AS BIGINT) AS orphans
FROM panier p
UNION ALL
SELECT 'LIGNE_PANIER.cart_id to PANIER.cart_id',
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM panier c WHERE c.cart_id IS NOT DISTINCT FROM l.cart_id)) AS BIGINT)
FROM ligne l
UNION ALL
SELECT 'LIGNE_PANIER.product_id to PRODUIT.product_id',
  CAST(count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM produit c WHERE c.product_id IS NOT DISTINCT FROM l.product_id)) AS BIGINT)
FROM ligne l""")

ORPHAN_VALUES = _q("""
SELECT 'client_id' AS relation, client_id AS key_value, CAST(count(*) AS BIGINT) AS lines FROM ligne
WHERE client_id IS NOT NULL AND client_id NOT IN (SELECT client_id FROM client WHERE client_id IS NOT NULL)
GROUP BY client_id
UNION ALL
SELECT 'product_id', product_id, CAST(count(*) AS BIGINT) FROM ligne
WHERE product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM produit WHERE product_id IS NOT NULL)
GROUP BY product_id""")

_CART_FLAGS = """cart_flags AS (
  SELECT cart_id, count(DISTINCT client_id) > 1 AS multi_client, count(DISTINCT date) > 1 AS multi_date,
    count(DISTINCT cart_price) > 1 AS multi_total
  FROM ligne WHERE cart_id IS NOT NULL GROUP BY cart_id)"""


def _flag_count(flag: str) -> str:
    return _q(f", {_CART_FLAGS} SELECT CAST(count(*) FILTER (WHERE {flag}) AS BIGINT) AS carts FROM cart_flags")


CART_SINGLE_CLIENT = _flag_count("multi_client")
CART_SINGLE_DATE = _flag_count("multi_date")
CART_SINGLE_TOTAL = _flag_count("multi_total")

CART_CONFLICT_ROWS = _q(f""", {_CART_FLAGS}
SELECT l.line_pos, l.cart_id, f.multi_client, f.multi_date, f.multi_total
FROM ligne l JOIN cart_flags f ON l.cart_id = f.cart_id
WHERE f.multi_client OR f.multi_date OR f.multi_total""")

INVALID_QUANTITY = _q("SELECT CAST(count(*) FILTER (WHERE amount IS NULL OR amount <= 0) AS BIGINT) AS lines FROM ligne")
INVALID_UNIT_PRICE = _q("SELECT CAST(count(*) FILTER (WHERE price IS NULL OR price < 0) AS BIGINT) AS lines FROM ligne")
LINE_TOTAL_MISMATCH = _q("""
SELECT CAST(count(*) FILTER (WHERE NOT coalesce(
  abs(products_price - amount * price) <= 1e-8 + 1e-5 * abs(amount * price), false)) AS BIGINT) AS lines
FROM ligne""")

CART_TOTAL_MISMATCH = _q(f"""
, totals AS (SELECT cart_id, sum({_money('products_price')}) AS s FROM ligne WHERE cart_id IS NOT NULL GROUP BY cart_id)
SELECT CAST(count(*) FILTER (WHERE p.cart_id IS NULL OR NOT coalesce(
  abs(p.cart_price - CAST(coalesce(t.s, 0) AS DOUBLE)) <= 1e-8 + 1e-5 * abs(CAST(coalesce(t.s, 0) AS DOUBLE)), false))
  AS BIGINT) AS carts
FROM panier p LEFT JOIN totals t ON p.cart_id = t.cart_id""")

CART_RECONCILIATION = _q(f"""
, declared AS (
  SELECT cart_id, cart_price AS declared_total FROM (
    SELECT cart_id, cart_price, row_number() OVER (PARTITION BY cart_id ORDER BY line_pos) AS rn
    FROM ligne WHERE cart_id IS NOT NULL AND cart_price IS NOT NULL) WHERE rn = 1),
totals AS (
  SELECT cart_id, round(coalesce(sum({_money('products_price')}), 0), 2) AS computed
  FROM ligne WHERE cart_id IS NOT NULL GROUP BY cart_id)
SELECT t.cart_id, d.declared_total, CAST(t.computed AS DOUBLE) AS computed_total,
  CAST(round({_money('d.declared_total')} - t.computed, 2) AS DOUBLE) AS ecart,
  NOT coalesce(abs(d.declared_total - CAST(t.computed AS DOUBLE)) <= 0.01 + 1e-5 * abs(CAST(t.computed AS DOUBLE)), false) AS mismatch
FROM totals t LEFT JOIN declared d ON t.cart_id = d.cart_id""")

CATALOGUE_PRICE_GAP = _q("""
SELECT CAST(count(*) FILTER (WHERE NOT coalesce(
  abs(l.price - p.product_price_original) <= 1e-8 + 1e-5 * abs(p.product_price_original), false)) AS BIGINT) AS pairs
FROM ligne l JOIN produit p ON l.product_id IS NOT DISTINCT FROM p.product_id
WHERE p.product_source = 'INTERNE' AND p.currency_original = 'EUR'""")

SALE_BEFORE_PRICE_DATE = _q("""
SELECT CAST(count(*) AS BIGINT) AS pairs
FROM ligne l JOIN produit p ON l.product_id IS NOT DISTINCT FROM p.product_id
WHERE l.date IS NOT NULL AND p.price_date IS NOT NULL AND l.date < p.price_date""")

_PAIRS = """pair_groups AS (
  SELECT cart_id, product_id, count(*) AS pair_lines FROM ligne
  WHERE cart_id IS NOT NULL AND product_id IS NOT NULL GROUP BY cart_id, product_id HAVING count(*) > 1)"""

REPEATED_PAIRS = _q(f""", {_PAIRS}
SELECT CAST(count(*) AS BIGINT) AS repeated_pairs, CAST(coalesce(sum(pair_lines), 0) AS BIGINT) AS rows_involved,
  CAST(coalesce(sum(pair_lines), 0) - count(*) AS BIGINT) AS surplus_rows FROM pair_groups""")

REPEATED_PAIR_ROWS = _q(f""", {_PAIRS}
SELECT l.line_pos, l.cart_id, l.product_id, l.trsx_id, l.amount, CAST(g.pair_lines AS BIGINT) AS pair_lines
FROM ligne l JOIN pair_groups g ON l.cart_id = g.cart_id AND l.product_id = g.product_id
ORDER BY l.cart_id, l.product_id, l.trsx_id, l.line_pos""")

INVALID_CURRENCY = _q("""SELECT CAST(count(*) FILTER (WHERE currency_original IS NULL
  OR currency_original NOT IN ('EUR', 'USD')) AS BIGINT) AS rows FROM produit""")
INVALID_SOURCE = _q("""SELECT CAST(count(*) FILTER (WHERE product_source IS NULL
  OR product_source NOT IN ('INTERNE', 'EXTERNE')) AS BIGINT) AS rows FROM produit""")
SOURCE_CURRENCY_MISMATCH = _q("""SELECT CAST(count(*) FILTER (WHERE
  (product_source = 'INTERNE' AND currency_original IS DISTINCT FROM 'EUR')
  OR (product_source = 'EXTERNE' AND currency_original IS DISTINCT FROM 'USD')) AS BIGINT) AS rows FROM produit""")
INVALID_CATALOGUE_PRICE = _q("""SELECT CAST(count(*) FILTER (WHERE product_price_original IS NULL
  OR product_price_original <= 0) AS BIGINT) AS rows FROM produit""")

AGE_RANGE = _q("""SELECT CAST(count(*) FILTER (WHERE age IS NULL OR age < 0 OR age > 120) AS BIGINT) AS rows FROM client""")
CLIENT_DOMAINS = _q("""
SELECT 'sexe' AS attribute, CAST(count(*) FILTER (WHERE sexe IS NULL OR sexe NOT IN ('F', 'M')) AS BIGINT) AS rows FROM client
UNION ALL
SELECT 'status', CAST(count(*) FILTER (WHERE status IS NULL OR status NOT IN ('active', 'inactive')) AS BIGINT) FROM client""")

SIGN_CHECKS = _q("""
SELECT 'quantity' AS measure, CAST(count(*) FILTER (WHERE amount <= 0) AS BIGINT) AS rows FROM ligne
UNION ALL SELECT 'unit_price', CAST(count(*) FILTER (WHERE price <= 0) AS BIGINT) FROM ligne
UNION ALL SELECT 'catalogue_price', CAST(count(*) FILTER (WHERE product_price_original <= 0) AS BIGINT) FROM produit
UNION ALL SELECT 'line_total', CAST(count(*) FILTER (WHERE products_price < 0) AS BIGINT) FROM ligne
UNION ALL SELECT 'cart_total', CAST(count(*) FILTER (WHERE cart_price < 0) AS BIGINT) FROM ligne""")

ID_FORMATS = """
SELECT 'client_id' AS id_column, CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(client_id, 'CLI[0-9]{9}'), false)) AS BIGINT) AS invalid FROM shopper_feed
UNION ALL SELECT 'product_id', CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(product_id, 'PRD[0-9]{8}'), false)) AS BIGINT)
  FROM (SELECT product_id FROM catalogue_internal UNION ALL SELECT product_id FROM catalogue_external)
UNION ALL SELECT 'trsx_id', CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(trsx_id, 'TRX[0-9]{11}'), false)) AS BIGINT) FROM cart_line_feed
UNION ALL SELECT 'cart_id', CAST(count(*) FILTER (WHERE NOT coalesce(regexp_full_match(cart_id, 'CRT[0-9]{10}'), false)) AS BIGINT) FROM cart_line_feed"""

INVALID_DATES = f"""
SELECT 'shopper_feed' AS source, CAST(count(*) FILTER (WHERE {_date('opening_date', False)} IS NULL) AS BIGINT) AS invalid FROM shopper_feed
UNION ALL SELECT 'catalogue_internal', CAST(count(*) FILTER (WHERE {_date('price_date', True)} IS NULL) AS BIGINT) FROM catalogue_internal
UNION ALL SELECT 'catalogue_external', CAST(count(*) FILTER (WHERE {_date('price_date', False)} IS NULL) AS BIGINT) FROM catalogue_external
UNION ALL SELECT 'cart_line_feed', CAST(count(*) FILTER (WHERE {_date('date', True)} IS NULL) AS BIGINT) FROM cart_line_feed"""

LOAD_SOURCES = """
SELECT 'shopper_feed' AS source, CAST(count(*) AS BIGINT) AS rows FROM shopper_feed
UNION ALL SELECT 'catalogue_internal', CAST(count(*) AS BIGINT) FROM catalogue_internal
UNION ALL SELECT 'catalogue_external', CAST(count(*) AS BIGINT) FROM catalogue_external
UNION ALL SELECT 'cart_line_feed', CAST(count(*) AS BIGINT) FROM cart_line_feed"""

BUILD_CLIENT = _q("SELECT record_pos, client_id, name, age, sexe, opening_date, status FROM client")
BUILD_PRODUCT = _q("""SELECT CAST(catalogue_order AS INTEGER) AS catalogue_order, record_pos, product_id, product_name,
  product_price_original, currency_original, price_date, product_source FROM produit""")
BUILD_CART_LINE = _q("SELECT * FROM ligne")
BUILD_CART = _q("SELECT * FROM panier")

TABLE_DIMENSIONS = _q(" UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST(count(*) AS BIGINT) AS rows, CAST({len(cols)} AS INTEGER) AS columns FROM {v}"
    for t, (v, cols) in _MODEL_COLS.items()))

VALUE_COUNTS = _q("""
SELECT 'sexe' AS attribute, sexe AS value, CAST(count(*) AS BIGINT) AS frequency FROM client GROUP BY sexe
UNION ALL SELECT 'status', status, CAST(count(*) AS BIGINT) FROM client GROUP BY status""")

_PER_CART = """per_cart AS (
  SELECT cart_id, count(DISTINCT product_id) AS x FROM ligne WHERE cart_id IS NOT NULL GROUP BY cart_id)"""

CART_SIZE_STATS = _q(f""", {_PER_CART}
SELECT CAST(count(*) AS BIGINT) AS carts, round(avg(x), 6) AS mean, round(stddev_samp(x), 6) AS stddev,
  CAST(min(x) AS BIGINT) AS min, quantile_cont(x, 0.25) AS q25, quantile_cont(x, 0.5) AS median,
  quantile_cont(x, 0.75) AS q75, CAST(max(x) AS BIGINT) AS max,
  CAST(count(*) FILTER (WHERE x > 1) AS BIGINT) AS multi_product_carts FROM per_cart""")

LARGEST_CARTS = _q(f""", {_PER_CART}
SELECT CAST(row_number() OVER (ORDER BY x DESC, cart_id) AS INTEGER) AS rank, cart_id, CAST(x AS BIGINT) AS products
FROM per_cart ORDER BY x DESC, cart_id LIMIT 10""")

PRICE_HISTORY_PROFILE = _q("""
, per AS (
  SELECT product_id, CAST(count(*) AS BIGINT) AS rows,
    CAST(count(DISTINCT product_price_original) AS BIGINT) AS distinct_prices,
    CAST(count(DISTINCT price_date) AS BIGINT) AS distinct_dates
  FROM produit WHERE product_id IS NOT NULL GROUP BY product_id),
tot AS (
  SELECT CAST(count(*) FILTER (WHERE rows > 1) AS BIGINT) AS multi_row_products,
    CAST(count(*) FILTER (WHERE distinct_prices > 1) AS BIGINT) AS multi_price_products,
    CAST(count(*) FILTER (WHERE distinct_dates > 1) AS BIGINT) AS multi_date_products FROM per)
SELECT CAST(row_number() OVER (ORDER BY rows DESC, distinct_prices DESC, distinct_dates DESC, product_id) AS INTEGER) AS rank,
  product_id, rows, distinct_prices, distinct_dates, multi_row_products, multi_price_products, multi_date_products
FROM per, tot ORDER BY rank LIMIT 20""")

TABLE_PREVIEW = _q("""
SELECT * FROM (SELECT 'head' AS "end", cart_id, date, cart_price, client_id FROM carts ORDER BY cart_id LIMIT 5)
UNION ALL
SELECT * FROM (SELECT 'tail' AS "end", cart_id, date, cart_price, client_id FROM carts ORDER BY cart_id DESC LIMIT 5)""")

_PRODUCT_SALES = f"""product_sales AS (
  SELECT l.product_id, p.product_name, p.product_source, p.currency_original,
    CAST(coalesce(sum(l.amount), 0) AS BIGINT) AS quantite_vendue,
    CAST(count(DISTINCT l.cart_id) AS BIGINT) AS nombre_paniers,
    {_r2(f"coalesce(sum({_money('l.products_price')}), 0)")} AS chiffre_affaires
  FROM ligne l JOIN first_product p ON l.product_id = p.product_id
  GROUP BY l.product_id, p.product_name, p.product_source, p.currency_original)"""

TOP_PRODUCTS_QUANTITY = _q(f""", {_PRODUCT_SALES}
SELECT CAST(row_number() OVER (ORDER BY quantite_vendue DESC, product_id) AS INTEGER) AS rank, product_id, product_name,
  quantite_vendue, nombre_paniers, chiffre_affaires FROM product_sales ORDER BY rank LIMIT 10""")

TOP_PRODUCTS_WITH_SOURCE = _q(f""", {_PRODUCT_SALES}
SELECT CAST(row_number() OVER (ORDER BY quantite_vendue DESC, product_id) AS INTEGER) AS rank, product_id, product_name,
  product_source, currency_original, quantite_vendue, nombre_paniers, chiffre_affaires
FROM product_sales ORDER BY rank LIMIT 10""")

TOP_PRODUCTS_REVENUE = _q(f""", {_PRODUCT_SALES}
SELECT CAST(row_number() OVER (ORDER BY chiffre_affaires DESC, product_id) AS INTEGER) AS rank, product_id, product_name,
  quantite_vendue, chiffre_affaires FROM product_sales ORDER BY rank LIMIT 10""")

TOP_CLIENTS = _q(f"""
, scored AS (
  SELECT c.client_id, f.name, f.status, CAST(c.n_carts AS BIGINT) AS nombre_paniers,
    {_r2('coalesce(c.s, 0)')} AS chiffre_affaires, {_round2_ratio('c.s', 'c.n_priced')} AS panier_moyen
  FROM client_carts c JOIN first_client f ON c.client_id = f.client_id)
SELECT CAST(row_number() OVER (ORDER BY chiffre_affaires DESC, client_id) AS INTEGER) AS rank, client_id, name, status,
  nombre_paniers, chiffre_affaires, panier_moyen FROM scored ORDER BY rank LIMIT 10""")


def _by_status(join: str, group: str = "f.status", extra: str = "") -> str:
    return f"""
SELECT {group} AS g, CAST(count(*) AS BIGINT) AS nombre_clients,
  CAST(coalesce(sum(c.n_carts), 0) AS BIGINT) AS nombre_paniers,
  CASE WHEN coalesce(sum(c.n_priced), 0) > 0 THEN {_r2('sum(c.s)')} END AS chiffre_affaires,
  {_round2_ratio('sum(c.s)', 'sum(c.n_priced)')} AS panier_moyen, sum(c.s) AS s {extra}
FROM first_client f {join} client_carts c ON f.client_id = c.client_id GROUP BY {group}"""


SALES_BY_STATUS = _q(f"""
SELECT g AS status, nombre_clients, nombre_paniers, chiffre_affaires, panier_moyen FROM ({_by_status('LEFT JOIN')})""")
BUYERS_BY_STATUS = _q(f"""
SELECT g AS status, nombre_clients, nombre_paniers, chiffre_affaires, panier_moyen FROM ({_by_status('JOIN')})""")
STATUS_SHARES = _q(f"""
, b AS ({_by_status('LEFT JOIN')})
SELECT g AS status, nombre_clients, nombre_paniers, chiffre_affaires, panier_moyen,
  {_round2_ratio('nombre_clients', '(SELECT sum(nombre_clients) FROM b)', '100')} AS part_clients_pct,
  {_round2_ratio('s', '(SELECT sum(coalesce(s, 0)) FROM b)', '100')} AS part_ca_pct
FROM b""")

SALES_BY_CLIENT_ATTRIBUTE = _q(f"""
SELECT 'sexe' AS attribute, g AS value, nombre_clients, nombre_paniers, chiffre_affaires, panier_moyen
FROM ({_by_status('LEFT JOIN', 'f.sexe')})
UNION ALL
SELECT 'age_band', g, nombre_clients, nombre_paniers, chiffre_affaires, panier_moyen
FROM ({_by_status('LEFT JOIN', "CAST(floor(f.age / 10) * 10 AS BIGINT)::VARCHAR || '-' || CAST(floor(f.age / 10) * 10 + 9 AS BIGINT)::VARCHAR")})""")

PRODUCTS_BY_SOURCE = _q("SELECT product_source, CAST(count(*) AS BIGINT) AS nombre_produits FROM produit GROUP BY product_source")
PRODUCTS_BY_CURRENCY = _q("SELECT currency_original, CAST(count(*) AS BIGINT) AS nombre_produits FROM produit GROUP BY currency_original")
CATALOGUE_SUMMARY = _q(f"""
SELECT product_source, currency_original, CAST(count(*) AS BIGINT) AS nombre_produits,
  {_round2_ratio(f"sum({_money('product_price_original')})", 'count(product_price_original)')} AS prix_moyen,
  min(product_price_original) AS prix_minimum, max(product_price_original) AS prix_maximum
FROM produit GROUP BY product_source, currency_original""")

SALES_PERIOD = _q("""SELECT min(date) AS first_date, max(date) AS last_date,
  CAST(count(DISTINCT date) AS BIGINT) AS days_with_sales FROM carts""")
REVENUE_SUMMARY = _q(f"""
SELECT {_r2(f"sum({_money('cart_price')})")} AS chiffre_affaires_total, CAST(count(*) AS BIGINT) AS nombre_paniers,
  {_round2_ratio(f"sum({_money('cart_price')})", 'count(cart_price)')} AS panier_moyen,
  min(cart_price) AS panier_minimum, max(cart_price) AS panier_maximum FROM carts""")
DAILY_SALES = _q(f"""
SELECT date, CAST(count(*) AS BIGINT) AS nombre_paniers, {_r2(f"coalesce(sum({_money('cart_price')}), 0)")} AS chiffre_affaires
FROM carts WHERE date IS NOT NULL GROUP BY date""")
CUMULATIVE_REVENUE = _q(f"""
, d AS (SELECT date, coalesce(sum({_money('cart_price')}), 0) AS s FROM carts WHERE date IS NOT NULL GROUP BY date)
SELECT date, {_r2('s')} AS chiffre_affaires_journalier,
  {_r2('sum(s) OVER (ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)')} AS chiffre_affaires_cumule
FROM d""")
MONTHLY_SALES = _q(f"""
SELECT strftime(date, '%Y-%m') AS mois, CAST(count(*) AS BIGINT) AS nombre_paniers,
  {_r2(f"coalesce(sum({_money('cart_price')}), 0)")} AS chiffre_affaires,
  {_round2_ratio(f"sum({_money('cart_price')})", 'count(cart_price)')} AS panier_moyen
FROM carts WHERE date IS NOT NULL GROUP BY strftime(date, '%Y-%m')""")
DASHBOARD_KPIS = _q(f"""
SELECT (SELECT {_r2(f"coalesce(sum({_money('cart_price')}), 0)")} FROM carts) AS chiffre_affaires,
  (SELECT CAST(count(DISTINCT client_id) AS BIGINT) FROM client) AS nombre_clients,
  (SELECT CAST(count(*) AS BIGINT) FROM carts) AS nombre_paniers,
  (SELECT CAST(coalesce(sum(amount), 0) AS BIGINT) FROM ligne) AS unites_vendues""")

_DATED_PRICES = """prices AS (
  SELECT * FROM produit WHERE product_id IS NOT NULL AND product_price_original IS NOT NULL AND price_date IS NOT NULL)"""

PRICE_HISTORY = _q(f""", {_DATED_PRICES},
daily AS (SELECT * FROM prices QUALIFY row_number() OVER (PARTITION BY product_source, product_id, price_date ORDER BY record_pos) = 1),
changes AS (SELECT *, lag(product_price_original) OVER w AS before FROM daily WINDOW w AS (PARTITION BY product_source, product_id ORDER BY price_date))
SELECT product_source, product_id, price_date AS valid_from,
  CAST(lead(price_date) OVER (PARTITION BY product_source, product_id ORDER BY price_date) - INTERVAL 1 DAY AS DATE) AS valid_to,
  currency_original, product_price_original AS price, before AS previous_price
FROM changes WHERE before IS DISTINCT FROM product_price_original""")

SALE_PRICE_AT_DATE = _q(f""", {_DATED_PRICES},
found AS (
  SELECT l.line_pos, l.product_id, l.date, l.price, p.product_price_original AS catalogue_price, p.price_date, p.currency_original
  FROM ligne l LEFT JOIN prices p ON l.product_id = p.product_id AND p.price_date <= l.date
  QUALIFY row_number() OVER (PARTITION BY l.line_pos ORDER BY p.price_date DESC NULLS LAST, p.catalogue_order, p.record_pos) = 1)
SELECT *, {_r2(f"{_money('price')} - {_money('catalogue_price')}")} AS delta,
  NOT coalesce(abs(price - catalogue_price) <= 0.01 + 1e-5 * abs(catalogue_price), false) AS is_gap
FROM found""")

LINE_RULE_ROWS = _q("""
, later AS (
  SELECT l.line_pos, count(*) AS n FROM ligne l JOIN produit p
  ON l.product_id IS NOT DISTINCT FROM p.product_id AND l.date < p.price_date GROUP BY l.line_pos),
judged AS (
  SELECT l.line_pos, f.src_file, l.trsx_id, l.cart_id, l.product_id, l.date, l.amount, l.price, l.products_price,
    round(l.amount * l.price, 2) AS expected_total,
    l.amount IS NULL OR l.amount <= 0 AS bad_quantity, l.price IS NULL OR l.price < 0 AS bad_unit_price,
    NOT coalesce(abs(l.products_price - l.amount * l.price) <= 1e-8 + 1e-5 * abs(l.amount * l.price), false) AS bad_line_total,
    coalesce(n, 0) AS later_prices
  FROM ligne l JOIN cart_line_feed f USING (line_pos) LEFT JOIN later USING (line_pos))
SELECT * FROM judged WHERE bad_quantity OR bad_unit_price OR bad_line_total OR later_prices > 0""")

SHARED_KEY_ROWS = _q(" UNION ALL ".join(
    f"SELECT {source} AS source, {position} AS position, '{t}' AS table_name, {_KEYS[t]} AS key_value, "
    f"count(*) OVER (PARTITION BY {_KEYS[t]}) AS key_rows, count(*) OVER (PARTITION BY {', '.join(_MODEL_COLS[t][1])}) AS identical_rows "
    f"FROM {_MODEL_COLS[t][0]} QUALIFY key_value IS NULL OR key_rows > 1"
    for t, source, position in (
        ("CLIENT", "'shopper_feed'", "record_pos"),
        ("PRODUIT", "CASE catalogue_order WHEN 0 THEN 'catalogue_internal' ELSE 'catalogue_external' END", "record_pos"),
        ("LIGNE_PANIER", "'cart_line_feed'", "line_pos"))))

BOUGHT_TOGETHER = _q("""
, held AS (SELECT DISTINCT cart_id, product_id FROM ligne WHERE cart_id IS NOT NULL AND product_id IS NOT NULL),
per_product AS (SELECT product_id, count(*) AS n FROM held GROUP BY product_id),
pairs AS (
  SELECT a.product_id, b.product_id AS companion_id, count(*) AS carts_together
  FROM held a JOIN held b ON a.cart_id = b.cart_id AND a.product_id <> b.product_id GROUP BY ALL)
SELECT product_id, CAST(row_number() OVER (PARTITION BY product_id ORDER BY carts_together DESC, companion_id) AS INTEGER) AS rank,
  companion_id, carts_together, p.n AS product_carts,
  carts_together * (SELECT count(DISTINCT cart_id) FROM held) / (CAST(p.n AS DOUBLE) * c.n) AS lift
FROM pairs JOIN per_product p USING (product_id) JOIN per_product c ON c.product_id = companion_id
QUALIFY rank <= 5""")

LATE_ARRIVAL_PROFILE = _q("""
, late AS (
  SELECT CAST(received_at AS DATE) AS arrival_day, CAST(CAST(received_at AS DATE) - l.date AS INTEGER) AS lag_days, l.cart_id
  FROM ligne l JOIN cart_line_feed USING (line_pos) WHERE CAST(received_at AS DATE) - l.date >= 1),
days AS (SELECT arrival_day, count(*) AS n, count(DISTINCT cart_id) AS c FROM late GROUP BY arrival_day)
SELECT arrival_day, lag_days, count(*) AS lines, count(DISTINCT cart_id) AS carts, any_value(n) AS day_late_lines, any_value(c) AS day_late_carts
FROM late JOIN days USING (arrival_day) GROUP BY arrival_day, lag_days""")

CART_VALUE_BANDS = _q(f"""
, banded AS (
  SELECT strftime(date, '%Y-%m') AS mois, cart_price AS v, CASE WHEN v < 50 THEN 'under 50' WHEN v < 200 THEN '50-200'
    WHEN v <= 1000 THEN '200-1000' WHEN v > 1000 THEN 'over 1000' END AS band FROM carts WHERE date IS NOT NULL),
found AS (SELECT mois, band, count(*) AS n, sum({_money('v')}) AS s FROM banded GROUP BY mois, band)
SELECT mois, band, n AS nombre_paniers, {_r2("coalesce(s, 0)")} AS chiffre_affaires,
  {_round2_ratio("n", "(sum(n) OVER (PARTITION BY mois))", "100")} AS part_paniers_pct FROM found""")

CLIENT_ACTIVITY = _q(f"""
SELECT c.client_id, any_value(c.status) AS status, min(p.date) AS first_date, max(p.date) AS last_date,
  count(p.cart_id) AS nombre_paniers, {_r2(f"sum({_money('p.cart_price')})")} AS chiffre_affaires,
  CAST((SELECT max(date) FROM carts) - max(p.date) AS INTEGER) AS days_since_last
FROM first_client c LEFT JOIN carts p ON c.client_id = p.client_id GROUP BY c.client_id""")

CLIENT_COHORTS = _q(f"""
, own AS (SELECT *, min(date) OVER (PARTITION BY client_id) AS first FROM carts WHERE client_id IS NOT NULL AND date IS NOT NULL),
sizes AS (SELECT strftime(first, '%Y-%m') AS cohort, count(DISTINCT client_id) AS cohort_clients FROM own GROUP BY 1),
found AS (
  SELECT strftime(first, '%Y-%m') AS cohort, CAST(datediff('month', first, date) AS INTEGER) AS months_since,
    count(DISTINCT client_id) AS active_clients, count(*) AS nombre_paniers, {_r2(f"coalesce(sum({_money('cart_price')}), 0)")} AS chiffre_affaires
  FROM own GROUP BY 1, 2)
SELECT cohort, months_since, cohort_clients, active_clients, nombre_paniers, chiffre_affaires,
  {_round2_ratio("active_clients", "cohort_clients", "100")} AS retention_pct FROM found JOIN sizes USING (cohort)""")

REVENUE_BY_CURRENCY = _q(f"""
SELECT strftime(l.date, '%Y-%m') AS mois, p.currency_original, count(*) AS lines,
  CAST(coalesce(sum(l.amount), 0) AS BIGINT) AS unites_vendues, {_r2(f"coalesce(sum({_money('l.products_price')}), 0)")} AS chiffre_affaires
FROM ligne l LEFT JOIN first_product p ON l.product_id = p.product_id GROUP BY 1, 2""")

# The source rows that a clean publication leaves out, without their reasons.
REJECTED_ROWS = _q(f"""
, kept_client AS (
  SELECT * FROM client WHERE {" AND ".join(f"{c} IS NOT NULL" for c in _MODEL_COLS["CLIENT"][1])}
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY record_pos) = 1),
kept_product AS (
  SELECT * FROM produit WHERE product_price_original > 0 AND {" AND ".join(f"{c} IS NOT NULL" for c in _MODEL_COLS["PRODUIT"][1])}
  QUALIFY row_number() OVER (PARTITION BY product_id ORDER BY catalogue_order, record_pos) = 1),
remaining AS (SELECT *, amount * price AS expected FROM ligne QUALIFY row_number() OVER (PARTITION BY {_NINE} ORDER BY line_pos) = 1),
judged AS (
  SELECT *, {" AND ".join(f"{c} IS NOT NULL" for c in _NINE.split(", "))}
    AND count(*) OVER (PARTITION BY trsx_id) = 1 AND client_id IN (SELECT client_id FROM kept_client)
    AND product_id IN (SELECT product_id FROM kept_product) AND amount > 0 AND price >= 0
    AND abs(products_price - expected) <= 1e-8 + 1e-5 * abs(expected) AS sound
  FROM remaining),
kept_cart AS (
  SELECT cart_id FROM judged GROUP BY cart_id
  HAVING bool_and(coalesce(sound, false)) AND min(client_id) = max(client_id) AND min(date) = max(date) AND min(cart_price) = max(cart_price)
    AND abs(min(cart_price) - CAST(sum({_money("products_price")}) AS DOUBLE)) <= 1e-8 + 1e-5 * abs(CAST(sum({_money("products_price")}) AS DOUBLE)))
SELECT 'shopper_feed' AS source, record_pos AS position FROM client ANTI JOIN kept_client USING (record_pos)
UNION ALL SELECT CASE catalogue_order WHEN 0 THEN 'catalogue_internal' ELSE 'catalogue_external' END, record_pos
  FROM produit ANTI JOIN kept_product USING (catalogue_order, record_pos)
UNION ALL SELECT 'cart_line_feed', line_pos FROM ligne ANTI JOIN (SELECT line_pos FROM remaining SEMI JOIN kept_cart USING (cart_id)) USING (line_pos)""")

# The dashboard's figures: one grouping of the carts for each set of filters in use.
DASHBOARD_FIGURES = _q(f"""
, units AS (SELECT cart_id, sum(amount) AS units FROM ligne WHERE cart_id IS NOT NULL GROUP BY cart_id),
known AS (
  SELECT p.*, units, strftime(date, '%Y-%m') AS mois, sexe, status,
    CASE WHEN age BETWEEN 0 AND 120 THEN (age // 10 * 10) || '-' || (age // 10 * 10 + 9) END AS age_band
  FROM carts p JOIN units USING (cart_id) LEFT JOIN first_client c ON p.client_id = c.client_id)
SELECT concat_ws(',', CASE grouping(mois) WHEN 0 THEN 'mois' END, CASE grouping(sexe) WHEN 0 THEN 'sexe' END,
    CASE grouping(status) WHEN 0 THEN 'status' END, CASE grouping(age_band) WHEN 0 THEN 'age_band' END) AS filters,
  mois, sexe, status, age_band, count(DISTINCT client_id) AS nombre_clients, count(*) AS nombre_paniers,
  CAST(coalesce(sum(units), 0) AS BIGINT) AS unites_vendues, {_r2(f"coalesce(sum({_money('cart_price')}), 0)")} AS chiffre_affaires
FROM known GROUP BY CUBE (mois, sexe, status, age_band)""")

ORACLE_SQL: dict[str, str] = {
    "load_sources": LOAD_SOURCES,
    "build_client": BUILD_CLIENT,
    "build_product": BUILD_PRODUCT,
    "build_cart_line": BUILD_CART_LINE,
    "build_cart": BUILD_CART,
    "missing_cells": MISSING_CELLS,
    "missing_by_column": MISSING_BY_COLUMN,
    "duplicate_count": DUPLICATE_COUNT,
    "duplicate_rows": DUPLICATE_ROWS,
    "primary_key_violations": PRIMARY_KEY_VIOLATIONS,
    "key_diagnostics": KEY_DIAGNOSTICS,
    "foreign_key_orphans": FOREIGN_KEY_ORPHANS,
    "orphan_values": ORPHAN_VALUES,
    "cart_single_client": CART_SINGLE_CLIENT,
    "cart_single_date": CART_SINGLE_DATE,
    "cart_single_total": CART_SINGLE_TOTAL,
    "cart_conflict_rows": CART_CONFLICT_ROWS,
    "invalid_quantity": INVALID_QUANTITY,
    "invalid_unit_price": INVALID_UNIT_PRICE,
    "line_total_mismatch": LINE_TOTAL_MISMATCH,
    "cart_total_mismatch": CART_TOTAL_MISMATCH,
    "cart_reconciliation": CART_RECONCILIATION,
    "catalogue_price_gap": CATALOGUE_PRICE_GAP,
    "sale_before_price_date": SALE_BEFORE_PRICE_DATE,
    "repeated_pairs": REPEATED_PAIRS,
    "repeated_pair_rows": REPEATED_PAIR_ROWS,
    "invalid_currency": INVALID_CURRENCY,
    "invalid_source": INVALID_SOURCE,
    "source_currency_mismatch": SOURCE_CURRENCY_MISMATCH,
    "invalid_catalogue_price": INVALID_CATALOGUE_PRICE,
    "age_range": AGE_RANGE,
    "client_domains": CLIENT_DOMAINS,
    "sign_checks": SIGN_CHECKS,
    "id_formats": ID_FORMATS,
    "invalid_dates": INVALID_DATES,
    "table_dimensions": TABLE_DIMENSIONS,
    "value_counts": VALUE_COUNTS,
    "cart_size_stats": CART_SIZE_STATS,
    "largest_carts": LARGEST_CARTS,
    "price_history_profile": PRICE_HISTORY_PROFILE,
    "table_preview": TABLE_PREVIEW,
    "top_products_quantity": TOP_PRODUCTS_QUANTITY,
    "top_products_with_source": TOP_PRODUCTS_WITH_SOURCE,
    "top_products_revenue": TOP_PRODUCTS_REVENUE,
    "top_clients": TOP_CLIENTS,
    "sales_by_status": SALES_BY_STATUS,
    "buyers_by_status": BUYERS_BY_STATUS,
    "status_shares": STATUS_SHARES,
    "sales_by_client_attribute": SALES_BY_CLIENT_ATTRIBUTE,
    "products_by_source": PRODUCTS_BY_SOURCE,
    "products_by_currency": PRODUCTS_BY_CURRENCY,
    "catalogue_summary": CATALOGUE_SUMMARY,
    "sales_period": SALES_PERIOD,
    "revenue_summary": REVENUE_SUMMARY,
    "daily_sales": DAILY_SALES,
    "cumulative_revenue": CUMULATIVE_REVENUE,
    "monthly_sales": MONTHLY_SALES,
    "dashboard_kpis": DASHBOARD_KPIS,
    "price_history": PRICE_HISTORY,
    "sale_price_at_date": SALE_PRICE_AT_DATE,
    "line_rule_rows": LINE_RULE_ROWS,
    "shared_key_rows": SHARED_KEY_ROWS,
    "bought_together": BOUGHT_TOGETHER,
    "late_arrival_profile": LATE_ARRIVAL_PROFILE,
    "cart_value_bands": CART_VALUE_BANDS,
    "client_activity": CLIENT_ACTIVITY,
    "client_cohorts": CLIENT_COHORTS,
    "revenue_by_currency": REVENUE_BY_CURRENCY,
    "dashboard_refresh": DASHBOARD_FIGURES,
}
