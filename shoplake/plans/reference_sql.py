"""Reference SQL (DuckDB dialect) for the queries, over the entity tables
registered as views under their own names.

These state each query's result in plain SQL - plain joins with the full
fan-out, no eager aggregation - and the tests compare the Spark jobs with
them.  Names are the queries they compute.
"""

from __future__ import annotations

from shoplake.schema import ENTITIES, FOREIGN_KEYS

# White space trimmed around date texts, and blanks trimmed for "not blank" rules.
WS = "' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)"
BLANKS = "' ' || chr(9) || chr(13) || chr(10)"


def iso_date(x: str) -> str:
    t = f"trim({x}, {WS})"
    return (f"(CASE WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
            f"THEN try_strptime({t}, '%Y-%m-%d')::DATE END)")


def not_blank(x: str) -> str:
    return f"coalesce(length(trim({x}, {BLANKS})) > 0, false)"


def full(x: str, pattern: str) -> str:
    return f"coalesce(regexp_full_match({x}, '{pattern}'), false)"


def between(x: str, lo=None, hi=None) -> str:
    parts = [f"{x} IS NOT NULL"]
    if lo is not None:
        parts.append(f"{x} >= {lo}")
    if hi is not None:
        parts.append(f"{x} <= {hi}")
    return "coalesce(" + " AND ".join(parts) + ", false)"


# Rule predicates per entity, in rule order: (name, SQL that is true on pass).
RULES: dict[str, list[tuple[str, str]]] = {
    "shoppers": [
        ("email", full("email", r"[A-Za-z0-9._&%+-]+@[A-Za-z0-9.-]+\.com")),
        ("phone", full("contact_number", "044-[0-9]{11}")),
        ("card", full("card_number", "[0-9]{16}")),
        ("names", f"({not_blank('first_name')} AND {not_blank('last_name')})"),
    ],
    "sellers": [
        ("email", full("email", r"[A-Za-z0-9._&%+-]+@[A-Za-z0-9.-]+\.com")),
        ("phone", full("contact", "44-[0-9]{11}")),
    ],
    "products": [
        ("name", not_blank("product_name")),
        ("name_length", "coalesce(length(product_name) < 50, false)"),
        ("description_length", "coalesce(length(product_description) < 100, false)"),
        ("brand", not_blank("brand")),
        ("price", between("price", hi=10000)),
        ("date", f"({iso_date('registration_date')} IS NOT NULL)"),
    ],
    "purchases": [
        ("date", f"({iso_date('order_date')} IS NOT NULL)"),
        ("quantity", between("quantity", 1, 10)),
        ("product", not_blank("product_id")),
    ],
    "promotions": [
        ("code", "coalesce(regexp_matches(promotion_id, '[A-Z]{2}[0-9]{2}'), false)"),
        ("multiplier", between("promotion_price", 0.1, 1.0)),
    ],
    "categories": [
        ("name", not_blank("category_name")),
        ("description_length", "coalesce(length(category_description) < 50, false)"),
    ],
    "reviews": [("score", between("review_score", 1, 5))],
    "shipments": [("status", "coalesce(shipment_status IN ('In-Transit', 'Shipped', "
                             "'Delivered', 'Out for Delivery'), false)")],
    "subcategories": [("name", not_blank("sub_category_name"))],
    "addresses": [("postcode", full("postal_code", r"[^\r\n]{3} [^\r\n]{3}"))],
}

CHECK_COLUMNS = {
    "shoppers": "*", "products": "*", "purchases": "*",
    "sellers": "seller_id, seller_name, contact, email",
    "promotions": "promotion_id, promotion_price, category_id",
    "categories": "category_id, category_name",
    "reviews": "review_id, review_score, customer_id, product_id",
    "shipments": "shipping_id, billing_id, shipment_status",
    "subcategories": "sub_category_id, sub_category_name, category_id",
    "addresses": "address_id, customer_id, postal_code",
}


def nonempty(table: str) -> str:
    cols = ENTITIES[table].business_columns
    return "(" + " OR ".join(f"{c} IS NOT NULL" for c in cols) + ")"


def failed_list(table: str) -> str:
    items = ", ".join(f"CASE WHEN NOT {ok} THEN '{name}' END" for name, ok in RULES[table])
    return f"list_filter([{items}], lambda x: x IS NOT NULL)"


def checked(table: str) -> str:
    where = f" WHERE {nonempty(table)}" if table in ("products", "purchases") else ""
    return f"SELECT {CHECK_COLUMNS[table]}, {failed_list(table)} AS failed_rules FROM {table}{where}"


VALIDATE = {t: checked(t) for t in RULES}


def validation_summary() -> str:
    parts = []
    for t, rules in RULES.items():
        for name, _ in rules:
            parts.append(
                f"SELECT '{t}' AS entity, '{name}' AS rule, count(*) AS rows_checked, "
                f"count_if(list_contains(failed_rules, '{name}')) AS rows_failed "
                f"FROM ({checked(t)})")
    u = " UNION ALL ".join(parts)
    return (f"SELECT entity, rule, rows_checked, rows_failed, rows_failed = 0 AS rule_passed, "
            f"bool_and(rows_failed = 0) OVER (PARTITION BY entity) AS entity_passed FROM ({u})")


def first_seen(table: str, rows_where: str = "TRUE") -> str:
    """Rows stored by an insert-only load of ``table`` restricted to ``rows_where``."""
    spec = ENTITIES[table]
    key, biz = spec.key, ", ".join(spec.business_columns)
    batch = spec.batch_by or "0"
    src = f"(SELECT *, {batch} AS _b FROM {table} WHERE {nonempty(table)} AND {key} IS NOT NULL AND ({rows_where}))"
    order = ", ".join(spec.upload_columns) or key
    return f"""(SELECT * EXCLUDE (_b, _rn) FROM (
  SELECT r.*, row_number() OVER (PARTITION BY r.{key} ORDER BY {order}) AS _rn
  FROM {src} r JOIN (
    SELECT {key}, min(_b) AS sb FROM (
      SELECT {key}, _b, count(DISTINCT ({biz})) AS v FROM {src} GROUP BY ALL)
    WHERE v = 1 GROUP BY ALL) s ON r.{key} = s.{key} AND r._b = s.sb)
  WHERE _rn = 1)"""


def typed_orders(src: str) -> str:
    return (f"(SELECT order_id, quantity, {iso_date('order_date')} AS order_date, "
            f"order_date AS order_date_text, customer_id, product_id, upload_file, uploaded_at "
            f"FROM {src})")


def typed_products(src: str) -> str:
    return (f"(SELECT product_id, category_id, product_name, product_description, price, brand, "
            f"{iso_date('registration_date')} AS registration_date, "
            f"registration_date AS registration_date_text, upload_file FROM {src})")


def passes_all(table: str) -> str:
    return "(" + " AND ".join(ok for _, ok in RULES[table]) + ")"


FIRST_SEEN_ORDERS = typed_orders(first_seen("purchases"))
FIRST_SEEN_PRODUCTS = typed_products(first_seen("products"))
FIRST_SEEN_SHOPPERS = first_seen("shoppers")

STORED = f"""o AS {FIRST_SEEN_ORDERS}, p AS {FIRST_SEEN_PRODUCTS}, c AS {FIRST_SEEN_SHOPPERS},
rv AS (SELECT DISTINCT * FROM reviews)"""


def with_stored(body: str) -> str:
    return f"WITH {STORED} {body}"


TOP_ORDERS_BY_VALUE = with_stored("""
SELECT o.order_id, o.customer_id, CAST(sum(o.quantity * p.price) AS DECIMAL(38,4)) AS total_value
FROM o JOIN p ON o.product_id = p.product_id GROUP BY ALL
ORDER BY total_value DESC NULLS LAST, order_id LIMIT 10""")

TOP_CUSTOMERS_BY_ORDERS = with_stored("""
SELECT c.customer_id, c.first_name, c.last_name, count(*) AS number_of_orders
FROM o JOIN c ON o.customer_id = c.customer_id GROUP BY ALL
ORDER BY number_of_orders DESC, customer_id LIMIT 5""")

TOP_PRODUCTS_BY_REVENUE = with_stored("""
SELECT p.product_name, CAST(sum(o.quantity * p.price) AS DECIMAL(38,4)) AS total_amount_sold
FROM o JOIN p ON o.product_id = p.product_id GROUP BY ALL
ORDER BY total_amount_sold DESC NULLS LAST, product_name NULLS FIRST LIMIT 5""")

TOP_RATED_PRODUCTS = with_stored("""
SELECT min(rv.product_id) AS product_id, p.product_name, avg(rv.review_score) AS avg_review_rating
FROM rv JOIN p ON rv.product_id = p.product_id GROUP BY p.product_name
ORDER BY avg_review_rating DESC NULLS LAST, product_name NULLS FIRST LIMIT 5""")

PRODUCT_SALES_RANK = with_stored("""
SELECT p.product_id, p.product_name, CAST(sum(o.quantity) AS BIGINT) AS quantity_sold
FROM o JOIN p ON o.product_id = p.product_id GROUP BY ALL
ORDER BY quantity_sold DESC NULLS LAST, product_id""")

ALSO_BOUGHT_PRODUCTS = with_stored("""
SELECT a.product_id, CAST(row_number() OVER (PARTITION BY a.product_id ORDER BY count(*) DESC, b.product_id) AS INT) AS position,
  b.product_id AS other_product_id, count(*) AS common_buyers, count(*) / any_value(a.buyers) AS share
FROM (SELECT *, count(*) OVER (PARTITION BY product_id) AS buyers
      FROM (SELECT DISTINCT product_id, customer_id FROM o WHERE customer_id IS NOT NULL AND product_id IN (SELECT product_id FROM p))) a
JOIN (SELECT DISTINCT product_id, customer_id FROM o WHERE product_id IN (SELECT product_id FROM p)) b
  ON a.customer_id = b.customer_id AND a.product_id <> b.product_id
GROUP BY a.product_id, b.product_id QUALIFY position <= 5""")

CATEGORY_SALES = with_stored("""
SELECT k.category_id, k.category_name, count(o.quantity) AS total_sold_unit
FROM o JOIN p ON o.product_id = p.product_id JOIN categories k ON p.category_id = k.category_id
GROUP BY ALL ORDER BY total_sold_unit DESC, category_id""")

CATEGORY_UNITS = with_stored("""
SELECT k.category_id, k.category_name, CAST(sum(o.quantity) AS BIGINT) AS units_sold
FROM o JOIN p ON o.product_id = p.product_id JOIN categories k ON p.category_id = k.category_id
GROUP BY ALL ORDER BY units_sold DESC NULLS LAST, category_id""")

PARENT_CATEGORY_UNITS = with_stored("""
SELECT k.category_id AS parent_category_id, k.category_name AS parent_category_name,
       min(s.sub_category_id) AS sub_category_id,
       arg_min(s.sub_category_name, s.sub_category_id) AS sub_category_name,
       count(o.quantity) AS total_sold_units
FROM o JOIN p ON o.product_id = p.product_id
JOIN subcategories s ON p.category_id = s.category_id
JOIN categories k ON s.category_id = k.category_id
GROUP BY k.category_id, k.category_name ORDER BY total_sold_units DESC, parent_category_id""")

DAILY_CATEGORY_UNITS = with_stored("""
SELECT o.order_date, k.category_id, k.category_name, CAST(sum(o.quantity) AS BIGINT) AS units_sold
FROM o JOIN p ON o.product_id = p.product_id JOIN categories k ON p.category_id = k.category_id
GROUP BY ALL ORDER BY order_date NULLS FIRST, category_id""")

_BUCKETS = " ".join(
    f"WHEN price BETWEEN {lo} AND {lo + 99} THEN '{lo}-{lo + 99}'" for lo in range(0, 1000, 100))

PRICE_DISTRIBUTION = with_stored(f"""
SELECT CASE {_BUCKETS} ELSE '1000+' END AS price_range, count(*) AS product_count
FROM p GROUP BY 1 ORDER BY 1""")

PRICE_DISTRIBUTION_CONTIGUOUS = with_stored("""
SELECT price_range, count(*) AS product_count FROM (
  SELECT CASE WHEN price IS NULL THEN NULL WHEN price < 0 THEN 'negative'
              WHEN price >= 1000 THEN '1000+'
              ELSE CAST(CAST(floor(price / 100) * 100 AS BIGINT) AS VARCHAR) || '-' ||
                   CAST(CAST(floor(price / 100) * 100 + 99 AS BIGINT) AS VARCHAR) END AS price_range,
         CASE WHEN price IS NULL THEN NULL WHEN price < 0 THEN -1 WHEN price >= 1000 THEN 1000
              ELSE CAST(floor(price / 100) * 100 AS BIGINT) END AS pos
  FROM p) GROUP BY price_range, pos ORDER BY pos NULLS LAST""")

CUSTOMERS_PER_CITY = with_stored("""
SELECT a.city, count(*) AS num_customer_id FROM c JOIN addresses a ON c.customer_id = a.customer_id
GROUP BY ALL ORDER BY num_customer_id DESC, city NULLS FIRST""")

_AMOUNT = ("CAST(CAST(p.price * o.quantity AS DECIMAL(20,4)) * "
           "CAST(coalesce(pr.promotion_price, 1) AS DECIMAL(5,4)) AS DECIMAL(38,8))")

WIDE_ROWS = f"""w AS (
SELECT c.customer_id, a.city, a.country, o.quantity, sh.shipment_status, p.price, p.brand,
       sc.sub_category_name, rv.review_score, k.category_name, p.product_name, p.product_id,
       pr.promotion_price, o.order_date, {_AMOUNT} AS sales_amount
FROM c JOIN addresses a ON a.customer_id = c.customer_id
JOIN o ON o.customer_id = c.customer_id
LEFT JOIN p ON o.product_id = p.product_id
LEFT JOIN categories k ON p.category_id = k.category_id
LEFT JOIN billings b ON b.order_id = o.order_id
LEFT JOIN shipments sh ON sh.billing_id = b.billing_id
LEFT JOIN subcategories sc ON sc.category_id = k.category_id
LEFT JOIN rv ON rv.customer_id = c.customer_id
LEFT JOIN promotions pr ON pr.category_id = k.category_id)"""

ORDER_ROWS = f"""g AS (
SELECT o.order_id, o.customer_id, a.city, a.country, o.quantity, sh.shipment_status, p.price, p.brand,
       r2.review_score, k.category_name, p.product_name, p.product_id, pr.promotion_price,
       o.order_date, {_AMOUNT} AS sales_amount
FROM o JOIN c ON o.customer_id = c.customer_id
JOIN (SELECT * FROM (SELECT customer_id, city, country,
        row_number() OVER (PARTITION BY customer_id ORDER BY address_id) AS n FROM addresses) WHERE n = 1) a
  ON a.customer_id = o.customer_id
LEFT JOIN p ON o.product_id = p.product_id
LEFT JOIN categories k ON p.category_id = k.category_id
LEFT JOIN (SELECT order_id, min(billing_id) AS billing_id FROM billings GROUP BY 1) b ON b.order_id = o.order_id
LEFT JOIN (SELECT * FROM (SELECT billing_id, shipment_status,
        row_number() OVER (PARTITION BY billing_id ORDER BY shipping_id) AS n FROM shipments) WHERE n = 1) sh
  ON sh.billing_id = b.billing_id
LEFT JOIN (SELECT category_id, min(promotion_price) AS promotion_price FROM promotions GROUP BY 1) pr
  ON pr.category_id = k.category_id
LEFT JOIN (SELECT customer_id, product_id, avg(review_score) AS review_score FROM rv GROUP BY ALL) r2
  ON r2.customer_id = o.customer_id AND r2.product_id = o.product_id)"""


def over_wide(body: str) -> str:
    return f"WITH {STORED}, {WIDE_ROWS} {body}"


def over_orders(body: str) -> str:
    return f"WITH {STORED}, {ORDER_ROWS} {body}"


SALES_WIDE = over_wide("SELECT * FROM w")
SALES_ORDER_GRAIN = over_orders("SELECT * FROM g")

SELLER_CATALOGUE = with_stored("""
SELECT k.category_name, p.product_name, s.seller_id, rv.review_score
FROM p LEFT JOIN provides v ON v.product_id = p.product_id
LEFT JOIN sellers s ON s.seller_id = v.seller_id
LEFT JOIN categories k ON k.category_id = p.category_id
LEFT JOIN rv ON rv.product_id = p.product_id""")


def _revenue_by_category(rows: str) -> str:
    return f"""SELECT category_name, sales_amount, avg(CAST(sales_amount AS DOUBLE)) OVER () AS mean_sales
FROM (SELECT category_name, CAST(sum(sales_amount) AS DECIMAL(38,8)) AS sales_amount FROM {rows} GROUP BY 1)"""


def _city_stats(rows: str) -> str:
    return f"""SELECT avg(t) AS mean, stddev_samp(t) AS sd FROM (
SELECT city, CAST(sum(sales_amount) AS DOUBLE) AS t FROM {rows} GROUP BY city) WHERE t IS NOT NULL"""


def _city_bands(rows: str) -> str:
    return f"""SELECT country, city, sales_amount,
  CASE WHEN coalesce(CAST(sales_amount AS DOUBLE) > m.mean, false) THEN '1. Over the average'
       WHEN coalesce(CAST(sales_amount AS DOUBLE) > m.mean - m.sd, false) THEN '2. Slightly below the average'
       WHEN coalesce(CAST(sales_amount AS DOUBLE) > m.mean - 2 * m.sd, false) THEN '3. Below the average'
  END AS color_condition
FROM (SELECT country, city, CAST(sum(sales_amount) AS DECIMAL(38,8)) AS sales_amount FROM {rows} GROUP BY ALL)
CROSS JOIN ({_city_stats(rows)}) m"""


def _by_country(rows: str) -> str:
    return (f"SELECT country, CAST(sum(sales_amount) AS DECIMAL(38,8)) AS total_sales_amount "
            f"FROM {rows} GROUP BY 1")


def _reviews_vs_sales(rows: str) -> str:
    return f"""SELECT category_name, average_review_score, sales_amount,
  CASE WHEN sales_amount IS NULL THEN NULL
       WHEN CAST(sales_amount AS DOUBLE) > avg(CAST(sales_amount AS DOUBLE)) OVER ()
       THEN '1. Over the average sales by category' ELSE '2. Below the average sales by category' END AS color
FROM (SELECT category_name, avg(review_score) AS average_review_score,
             CAST(sum(sales_amount) AS DECIMAL(38,8)) AS sales_amount FROM {rows} GROUP BY 1)"""


def _daily(rows: str) -> str:
    return f"""SELECT order_date, category_name, CAST(sum(sales_amount) AS DECIMAL(38,8)) AS sales_amount,
  CAST(year(order_date) AS INTEGER) AS year, CAST(month(order_date) AS INTEGER) AS month,
  strftime(order_date, '%Y-%m') AS year_month FROM {rows} GROUP BY order_date, category_name"""


def _monthly(rows: str) -> str:
    return (f"SELECT year_month, CAST(sum(sales_amount) AS DECIMAL(38,8)) AS sales_amount "
            f"FROM ({_daily(rows)}) GROUP BY 1")


_T_TABLE = ", ".join(f"({i}, {t!r})" for i, t in enumerate((
    12.706204736175, 4.302652729749, 3.182446305284, 2.776445105198, 2.570581835636,
    2.446911851145, 2.364624251593, 2.306004135204, 2.262157162798, 2.228138851986,
    2.200985160092, 2.178812829667, 2.160368656463, 2.144786687918, 2.131449545560,
    2.119905299221, 2.109815577833, 2.100922040241, 2.093024054408, 2.085963447266,
    2.079613844728, 2.073873067904, 2.068657610419, 2.063898561628, 2.059538552753,
    2.055529438643, 2.051830516480, 2.048407141795, 2.045229642133), start=1))


def _trend(rows: str) -> str:
    z = 1.959963984540054
    g = [(z ** 3 + z) / 4, (5 * z ** 5 + 16 * z ** 3 + 3 * z) / 96,
         (3 * z ** 7 + 19 * z ** 5 + 17 * z ** 3 - 15 * z) / 384,
         (79 * z ** 9 + 776 * z ** 7 + 1482 * z ** 5 - 1920 * z ** 3 - 945 * z) / 92160]
    series = f"({z} + {g[0]} / v + {g[1]} / v^2 + {g[2]} / v^3 + {g[3]} / v^4)"
    return f"""WITH pts AS (SELECT order_date, CAST(date_diff('day', DATE '1970-01-01', order_date) AS DOUBLE) AS x,
        CAST(sales_amount AS DOUBLE) AS y FROM ({_daily(rows)})
        WHERE order_date IS NOT NULL AND sales_amount IS NOT NULL),
st AS (SELECT count(*) AS n, avg(x) AS xb, avg(y) AS yb, regr_sxx(y, x) AS sxx,
        regr_syy(y, x) AS syy, regr_sxy(y, x) AS sxy FROM pts),
fit AS (SELECT *, CASE WHEN sxx <> 0 THEN sxy / sxx END AS slope,
        CASE WHEN n > 2 THEN sqrt(greatest((syy - sxy * sxy / sxx) / (n - 2), 0)) END AS s,
        CAST(n - 2 AS DOUBLE) AS v FROM st),
tq AS (SELECT fit.*, yb - slope * xb AS intercept,
        CASE WHEN n > 2 THEN coalesce((SELECT t FROM (VALUES {_T_TABLE}) tt(d, t) WHERE d = n - 2), {series}) END AS t
        FROM fit)
SELECT d.order_date, intercept + slope * d.x AS fit,
  CASE WHEN n > 2 AND sxx <> 0 THEN intercept + slope * d.x - t * s * sqrt(1.0 / n + (d.x - xb)^2 / sxx) END AS lower,
  CASE WHEN n > 2 AND sxx <> 0 THEN intercept + slope * d.x + t * s * sqrt(1.0 / n + (d.x - xb)^2 / sxx) END AS upper,
  slope, intercept, CAST(n AS BIGINT) AS n, yb AS mean_sales
FROM (SELECT DISTINCT order_date, x FROM pts) d CROSS JOIN tq"""


REVENUE_BY_CATEGORY = over_wide(_revenue_by_category("w"))
CITY_SALES_STATS = over_wide(_city_stats("w"))
CITY_SALES_BANDS = over_wide(_city_bands("w"))
REVENUE_BY_COUNTRY = over_wide(_by_country("w"))
CATEGORY_REVIEWS_VS_SALES = over_wide(_reviews_vs_sales("w"))
DAILY_CATEGORY_REVENUE = over_wide(_daily("w"))
MONTHLY_REVENUE = over_wide(_monthly("w"))
SALES_TREND = f"WITH {STORED}, {WIDE_ROWS}, " + _trend("w")[len("WITH "):]

REVENUE_BY_CATEGORY_ORDER_GRAIN = over_orders(_revenue_by_category("g"))
CITY_SALES_BANDS_ORDER_GRAIN = over_orders(_city_bands("g"))
REVENUE_BY_COUNTRY_ORDER_GRAIN = over_orders(_by_country("g"))
CATEGORY_REVIEWS_VS_SALES_ORDER_GRAIN = over_orders(_reviews_vs_sales("g"))
DAILY_CATEGORY_REVENUE_ORDER_GRAIN = over_orders(_daily("g"))
MONTHLY_REVENUE_ORDER_GRAIN = over_orders(_monthly("g"))
SALES_TREND_ORDER_GRAIN = f"WITH {STORED}, {ORDER_ROWS}, " + _trend("g")[len("WITH "):]

PRODUCT_REVENUE_AFTER_PROMOTION = over_orders("""
SELECT product_id, product_name, count(*) AS orders,
       CAST(sum(price * quantity) AS DECIMAL(38,4)) AS gross_amount,
       CAST(sum(sales_amount) AS DECIMAL(38,8)) AS net_amount
FROM g GROUP BY ALL ORDER BY net_amount DESC NULLS LAST, product_id""")

JOIN_FANOUT_REPORT = f"""WITH {STORED}, {WIDE_ROWS}, {ORDER_ROWS}
SELECT category_name, CAST(sum(ob) AS BIGINT) AS orders, CAST(sum(wr) AS BIGINT) AS wide_rows,
  CASE WHEN sum(ob) <> 0 THEN CAST(sum(wr) AS DOUBLE) / sum(ob) END AS fanout
FROM (SELECT category_name, 1 AS ob, 0 AS wr FROM g UNION ALL SELECT category_name, 0, 1 FROM w)
GROUP BY category_name"""

SALES_TOTAL_RECONCILIATION = f"""WITH {STORED}, {WIDE_ROWS}, {ORDER_ROWS}
SELECT (SELECT count(*) FROM w) AS wide_rows,
       (SELECT CAST(sum(sales_amount) AS DECIMAL(38,8)) FROM w) AS wide_total,
       (SELECT count(*) FROM g) AS order_rows,
       (SELECT CAST(sum(sales_amount) AS DECIMAL(38,8)) FROM g) AS order_total,
       CASE WHEN (SELECT sum(sales_amount) FROM g) <> 0
            THEN CAST((SELECT sum(sales_amount) FROM w) AS DOUBLE) / CAST((SELECT sum(sales_amount) FROM g) AS DOUBLE)
       END AS inflation,
       true AS charts_agree"""


# --- quality ------------------------------------------------------------------

NAMES_LETTERS_ONLY = with_stored(f"""
SELECT customer_id, {full('first_name', '[A-Za-z]+')} AS first_name_ok,
       {full('last_name', '[A-Za-z]+')} AS last_name_ok FROM c""")

CARD_FORMAT_AUDIT = """
SELECT format, count(*) AS row_count, count(DISTINCT customer_id) AS distinct_customers FROM (
  SELECT customer_id, CASE WHEN card_number IS NULL THEN 'missing'
    WHEN regexp_full_match(card_number, '[1-9][0-9]{15}') THEN 'digits16'
    WHEN regexp_full_match(card_number, '0[0-9]{15}') THEN 'leading_zero16'
    WHEN regexp_full_match(card_number, '[0-9]+(\\.[0-9]+)?[Ee][+-]?[0-9]+') THEN 'scientific'
    ELSE 'other_text' END AS format FROM shoppers) GROUP BY 1"""


def _date_class(x: str) -> str:
    t = f"trim({x}, {WS})"
    return f"""CASE WHEN {x} IS NULL THEN 'missing'
  WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND try_strptime({t}, '%Y-%m-%d') IS NOT NULL THEN 'iso'
  WHEN regexp_full_match({t}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') THEN 'iso_shape_only'
  WHEN regexp_full_match({t}, '[0-9]{{2}}-[0-9]{{2}}-[0-9]{{4}}') AND try_strptime({t}, '%d-%m-%Y') IS NOT NULL THEN 'day_first'
  ELSE 'other' END"""


DATE_FORMAT_AUDIT = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {_date_class(c)} AS format, count(*) AS row_count "
    f"FROM {t} WHERE {nonempty(t)} GROUP BY ALL"
    for t, c in (("purchases", "order_date"), ("products", "registration_date"),
                 ("promotions", "promo_expiration_date")))

DUPLICATE_KEYS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, CAST({s.key} AS VARCHAR) AS key_value, count(*) AS row_count "
    f"FROM {t} WHERE {s.key} IS NOT NULL GROUP BY ALL HAVING count(*) > 1"
    for t, s in ENTITIES.items())


def _conflicts(t: str) -> str:
    s = ENTITIES[t]
    biz = ", ".join(s.business_columns)
    files = ("min(upload_file) AS first_upload, max(upload_file) AS last_upload"
             if "upload_file" in s.column_names else
             "CAST(NULL AS VARCHAR) AS first_upload, CAST(NULL AS VARCHAR) AS last_upload")
    return (f"SELECT '{t}' AS table_name, CAST({s.key} AS VARCHAR) AS key_value, "
            f"count(DISTINCT ({biz})) AS versions, count(*) AS row_count, {files} "
            f"FROM {t} WHERE {s.key} IS NOT NULL GROUP BY {s.key} HAVING count(DISTINCT ({biz})) > 1")


CONFLICTING_KEYS = " UNION ALL ".join(_conflicts(t) for t in
                                      ("shoppers", "products", "purchases", "reviews"))

REQUIRED_COLUMNS = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, count(*) AS rows_checked, "
    f"count_if({c} IS NULL) AS null_rows FROM {t} WHERE {nonempty(t)}"
    for t in ("shoppers", "categories", "products", "promotions", "sellers", "provides",
              "reviews", "addresses", "subcategories", "billings")
    for c in ENTITIES[t].required)

ORPHAN_KEYS = " UNION ALL ".join(
    f"SELECT '{ch}' AS child_table, '{col}' AS child_column, '{pa}' AS parent_table, "
    f"count(*) FILTER (WHERE pp.v IS NULL) AS orphan_rows, "
    f"count(DISTINCT cc.v) FILTER (WHERE pp.v IS NULL) AS orphan_values, count(*) AS child_rows "
    f"FROM (SELECT {col} AS v FROM {ch} WHERE {col} IS NOT NULL) cc "
    f"LEFT JOIN (SELECT DISTINCT {pcol} AS v FROM {pa} WHERE {pcol} IS NOT NULL) pp ON cc.v = pp.v"
    for ch, col, pa, pcol in FOREIGN_KEYS)


# --- audits -------------------------------------------------------------------

IGNORED_UPDATES = with_stored("""
SELECT s.customer_id, s.upload_file,
  list_filter([CASE WHEN s.email IS DISTINCT FROM c.email THEN 'email' END,
               CASE WHEN s.first_name IS DISTINCT FROM c.first_name THEN 'first_name' END,
               CASE WHEN s.last_name IS DISTINCT FROM c.last_name THEN 'last_name' END,
               CASE WHEN s.contact_number IS DISTINCT FROM c.contact_number THEN 'contact_number' END,
               CASE WHEN s.card_number IS DISTINCT FROM c.card_number THEN 'card_number' END],
              lambda x: x IS NOT NULL) AS changed_columns,
  c.card_number AS stored_card_number, s.card_number AS new_card_number
FROM shoppers s JOIN c ON s.customer_id = c.customer_id
WHERE s.uploaded_at > c.uploaded_at AND (s.email IS DISTINCT FROM c.email
  OR s.first_name IS DISTINCT FROM c.first_name OR s.last_name IS DISTINCT FROM c.last_name
  OR s.contact_number IS DISTINCT FROM c.contact_number OR s.card_number IS DISTINCT FROM c.card_number)""")

LATE_ORDERS_REPORT = with_stored("""
SELECT strftime(uploaded_at, '%Y-%m') AS upload_month, count(*) AS orders,
  count(order_date) AS dated_orders,
  count_if(date_diff('day', order_date, CAST(uploaded_at AS DATE)) > 30) AS late_orders,
  CAST(max(date_diff('day', order_date, CAST(uploaded_at AS DATE))) AS INTEGER) AS max_lag_days
FROM o GROUP BY 1""")


def _bad_dates(t: str) -> str:
    cols = ENTITIES[t].date_columns
    if not cols:
        return "0"
    return " + ".join(f"count_if({c} IS NOT NULL AND {iso_date(c)} IS NULL)" for c in cols)


INGEST_UPLOADS = " UNION ALL ".join(
    f"SELECT '{t}' AS entity, count(*) AS rows_read, count_if(NOT {nonempty(t)}) AS rows_empty, "
    f"CAST({_bad_dates(t)} AS BIGINT) AS bad_dates FROM {t}"
    for t in ENTITIES)

APPROX_TOP_PRODUCTS_BY_UNITS = with_stored("""
SELECT product_id, CAST(sum(quantity) AS BIGINT) AS est_units FROM o
WHERE product_id IS NOT NULL AND quantity > 0 GROUP BY 1
ORDER BY est_units DESC, product_id LIMIT 20""")


# --- loads --------------------------------------------------------------------

BATCH_GATE = f"""
SELECT upload_file, count_if({nonempty('purchases')}) AS rows,
  count_if({nonempty('purchases')} AND (order_id IS NULL OR NOT {passes_all('purchases')})) AS failed_rows,
  count_if({nonempty('purchases')} AND (order_id IS NULL OR NOT {passes_all('purchases')})) = 0 AS accepted
FROM purchases GROUP BY 1"""

QUARANTINE_ROWS = f"""
SELECT * FROM (SELECT *, list_filter([CASE WHEN order_id IS NULL THEN 'key' END,
  {", ".join(f"CASE WHEN NOT {ok} THEN '{n}' END" for n, ok in RULES['purchases'])}],
  lambda x: x IS NOT NULL) AS reasons FROM purchases WHERE {nonempty('purchases')})
WHERE len(reasons) > 0"""

_ORDERS_STATUS = f"""WITH r AS (SELECT *, NOT {nonempty('purchases')} AS e FROM purchases),
grp AS (SELECT order_id, uploaded_at, count(DISTINCT (quantity, order_date, customer_id, product_id)) AS v
        FROM r WHERE NOT e AND order_id IS NOT NULL GROUP BY ALL),
sb AS (SELECT order_id, min(uploaded_at) AS b FROM grp WHERE v = 1 GROUP BY 1),
cls AS (SELECT r.*, sb.b,
  row_number() OVER (PARTITION BY r.order_id, r.uploaded_at ORDER BY r.upload_file) AS rn FROM r
  LEFT JOIN sb ON r.order_id = sb.order_id)
SELECT upload_file, count(*) AS rows_read, count_if(e) AS rows_empty,
  count_if(NOT e AND order_id IS NULL) AS rows_null_key,
  count_if(NOT e AND order_id IS NOT NULL AND b < uploaded_at) AS rows_existing,
  count_if(NOT e AND order_id IS NOT NULL AND (b IS NULL OR uploaded_at < b)) AS rows_conflicting,
  count_if(NOT e AND order_id IS NOT NULL AND uploaded_at = b AND rn > 1) AS rows_repeated,
  count_if(NOT e AND order_id IS NOT NULL AND uploaded_at = b AND rn = 1) AS rows_inserted
FROM cls GROUP BY 1"""

UPLOAD_FILE_STATUS = _ORDERS_STATUS

_ACCEPTED_BATCHES = f"""(uploaded_at IN (SELECT uploaded_at FROM purchases GROUP BY 1
  HAVING count_if({nonempty('purchases')} AND (order_id IS NULL OR NOT {passes_all('purchases')})) = 0))"""

FIRST_SEEN_ORDERS_QUERY = f"SELECT * FROM {FIRST_SEEN_ORDERS}"
FIRST_SEEN_PRODUCTS_QUERY = f"SELECT * FROM {FIRST_SEEN_PRODUCTS}"
FIRST_SEEN_SHOPPERS_QUERY = f"SELECT * FROM {FIRST_SEEN_SHOPPERS}"
GATED_LOAD_PURCHASES = f"SELECT * FROM {typed_orders(first_seen('purchases', _ACCEPTED_BATCHES))}"
QUARANTINE_LOAD_SHOPPERS = f"SELECT * FROM {first_seen('shoppers', passes_all('shoppers'))}"
_RELEASED = "(" + " AND ".join([full("email", r"[A-Za-z0-9._&%+-]+@[A-Za-z0-9.-]+\.(com|org|net)"),
                                *[ok for name, ok in RULES["shoppers"] if name != "email"]]) + ")"
RELEASE_QUARANTINE = f"""SELECT * FROM {first_seen('shoppers', f"{_RELEASED} AND NOT coalesce({passes_all('shoppers')}, FALSE)")}
WHERE customer_id NOT IN (SELECT customer_id FROM ({QUARANTINE_LOAD_SHOPPERS}))"""
