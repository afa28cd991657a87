"""Reference SQL (DuckDB dialect) stating what the pricing and invoice jobs return.

Product matching here is the plain definition, every line against every product with a
literal containment test, which checks the blocked join used by the Spark jobs.
"""

_N = "regexp_replace(lower({c}), '3 *[x*] *3( *kg)?', '3x3', 'g')"
_CK = "lower(regexp_replace(customer_name, '^\\s+|\\s+$', '', 'g'))"


def _ratio2(total_cents: str, n: str) -> str:
    """total_cents / n in currency units, rounded half away from zero to 2 places, exactly."""
    return (f"(sign({total_cents}) * ((2 * abs({total_cents}) + ({n})) // (2 * ({n}))) / 100.0)")


def _cents(c: str) -> str:
    return f"sum(CAST(round({c} * 100) AS HUGEINT))"

_MATCH = f"""
m AS (SELECT DISTINCT l.line_id, c.item_id FROM invoice_lines l JOIN cost_sheet c
      ON l.item_name IS NOT NULL AND contains({_N.format(c='l.item_name')}, {_N.format(c='c.product')})),
ml AS (SELECT l.*, m.item_id AS matched_item_id FROM invoice_lines l JOIN m ON m.line_id = l.line_id)
"""

NORMALIZE_PRODUCT_NAMES = f"""
SELECT DISTINCT item_name, {_N.format(c='item_name')} AS normalized FROM invoice_lines
WHERE item_name IS NOT NULL
"""

EXCLUDE_NAMES = """
SELECT DISTINCT customer_name FROM invoice_lines
WHERE customer_name IS NOT NULL AND NOT (lower(customer_name) LIKE '%staff%'
  OR lower(customer_name) LIKE '%sample%' OR lower(customer_name) LIKE '%test%'
  OR lower(customer_name) LIKE '%misc%')
"""

MATCH_PRODUCTS = f"WITH {_MATCH} SELECT line_id, item_id FROM m"

COST_INPUTS = """
SELECT * FROM cost_sheet WHERE item_id IN (SELECT item_id FROM invoice_lines WHERE item_id IS NOT NULL)
"""

MARGIN_CHECK = """
SELECT l.line_id, l.item_id, c.unit, l.unit_price, c.landed_cost, c.min_margin_pct,
  round(CASE WHEN c.landed_cost <> 0 THEN (l.unit_price - c.landed_cost) / c.landed_cost * 100 END, 2) AS profit_pct,
  CASE WHEN l.unit_price IS NULL THEN 'skipped'
       WHEN c.landed_cost IS NULL OR c.landed_cost = 0 THEN NULL
       WHEN (l.unit_price - c.landed_cost) / c.landed_cost * 100 >= c.min_margin_pct THEN 'pass'
       ELSE 'needs_approval' END AS verdict
FROM invoice_lines l JOIN cost_sheet c ON c.item_id = l.item_id
"""

LAST_INVOICED_PRICE = f"""
WITH {_MATCH}
SELECT {_CK} AS customer_key, matched_item_id AS item_id, txn_date AS last_invoiced_date,
  unit_price AS last_invoiced_price, line_id, item_name
FROM ml WHERE unit_price IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY {_CK}, matched_item_id
                           ORDER BY txn_date DESC, unit_price DESC, line_id DESC) = 1
"""

PEER_LAST_PRICES = f"""
WITH {_MATCH}
SELECT matched_item_id AS item_id,
  row_number() OVER (PARTITION BY matched_item_id ORDER BY txn_date DESC, line_id DESC) AS rank,
  txn_date, unit_price, customer_name, line_id
FROM ml WHERE unit_price IS NOT NULL
QUALIFY rank <= 3
"""

PEER_MEDIAN = f"""
WITH {_MATCH},
r AS (SELECT matched_item_id, unit_price FROM ml
      WHERE unit_price IS NOT NULL AND txn_date >= DATE '2025-11-15' - INTERVAL 180 DAY),
g AS (SELECT matched_item_id, count(*) AS n, quantile_disc(unit_price, 0.5) AS med FROM r GROUP BY 1)
SELECT i.item_id, coalesce(g.n, 0) AS n_lines, g.med AS median_unit_price
FROM (SELECT DISTINCT item_id FROM cost_sheet) i LEFT JOIN g ON g.matched_item_id = i.item_id
"""

INVOICE_HISTORY = f"""
SELECT {_CK} AS customer_key,
  row_number() OVER (PARTITION BY {_CK} ORDER BY txn_date DESC, line_id DESC) AS rank,
  line_id, invoice, txn_date, item_name, qty, unit_price, amt
FROM invoice_lines WHERE txn_date >= DATE '2024-11-15'
QUALIFY rank <= 200
"""

INVOICE_STATS = f"""
SELECT {_CK} AS customer_key, {_N.format(c='item_name')} AS item, count(*) AS rows,
  {_ratio2(_cents('unit_price'), 'count(unit_price)')} AS avg_unit_price,
  count(DISTINCT date_trunc('month', txn_date)) AS months,
  {_ratio2(_cents('qty'), "count(DISTINCT date_trunc('month', txn_date))")} AS qty_per_month
FROM invoice_lines WHERE item_name IS NOT NULL GROUP BY 1, 2
"""

PRICE_TREND = f"""
WITH r AS (SELECT {_CK} AS customer_key, {_N.format(c='item_name')} AS item, unit_price,
    row_number() OVER (PARTITION BY {_CK}, {_N.format(c='item_name')} ORDER BY txn_date, line_id) AS i,
    count(*) OVER (PARTITION BY {_CK}, {_N.format(c='item_name')}) AS n
  FROM invoice_lines WHERE item_name IS NOT NULL AND unit_price IS NOT NULL),
g AS (SELECT customer_key, item, max(n) AS n,
    avg(unit_price) FILTER (WHERE i <= ceil(n / 2)) AS older_avg,
    avg(unit_price) FILTER (WHERE i > ceil(n / 2)) AS newer_avg,
    sum(CAST(round(unit_price * 1000000) AS HUGEINT)) FILTER (WHERE i <= ceil(n / 2)) * count(*) FILTER (WHERE i > ceil(n / 2)) AS o,
    sum(CAST(round(unit_price * 1000000) AS HUGEINT)) FILTER (WHERE i > ceil(n / 2)) * count(*) FILTER (WHERE i <= ceil(n / 2)) AS w
  FROM r GROUP BY 1, 2)
SELECT customer_key, item, n, older_avg, newer_avg,
  CASE WHEN newer_avg IS NULL THEN 'stable' WHEN w * 100 > o * 105 THEN 'rising'
       WHEN w * 100 < o * 95 THEN 'declining' ELSE 'stable' END AS trend
FROM g
"""

TOP_BY_AMOUNT = f"""
WITH g AS (SELECT {_CK} AS customer_key, {_N.format(c='item_name')} AS item,
    round(sum(amt::DECIMAL(24,6)), 2)::DOUBLE AS total_amt, round(sum(qty::DECIMAL(24,6)), 2)::DOUBLE AS total_qty,
    {_ratio2(_cents('unit_price'), 'count(unit_price)')} AS avg_price
  FROM invoice_lines WHERE item_name IS NOT NULL GROUP BY 1, 2)
SELECT customer_key, row_number() OVER (PARTITION BY customer_key ORDER BY total_amt DESC, item) AS rank,
  item, total_amt, total_qty, avg_price
FROM g QUALIFY rank <= 5
"""

_PRODUCT_LINES = f"""
WITH {_MATCH.strip()},
l AS (SELECT l.* EXCLUDE (item_id), m.item_id, {_CK} AS customer_key FROM invoice_lines l JOIN m USING (line_id))
"""

CUSTOMER_PRODUCT_HISTORY = _PRODUCT_LINES + """
SELECT customer_key, item_id, row_number() OVER (PARTITION BY customer_key, item_id ORDER BY txn_date DESC, line_id DESC) AS rank,
  line_id, invoice, txn_date, item_name, qty, unit_price, amt
FROM l QUALIFY rank <= 10
"""

PRODUCT_HISTORY = _PRODUCT_LINES + """
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY txn_date DESC, line_id DESC) AS rank,
  line_id, customer_name, invoice, txn_date, item_name, qty, unit_price, amt
FROM l WHERE txn_date >= DATE '2024-11-15' QUALIFY rank <= 200
"""

TOP_CUSTOMERS = _PRODUCT_LINES + """,
g AS (SELECT item_id, customer_key, round(sum(amt::DECIMAL(24,6)), 2)::DOUBLE AS total_amt,
    round(sum(qty::DECIMAL(24,6)), 2)::DOUBLE AS total_qty, avg(unit_price) AS avg_price
  FROM l WHERE txn_date >= DATE '2024-11-15' GROUP BY 1, 2)
SELECT item_id, row_number() OVER (PARTITION BY item_id ORDER BY total_amt DESC, customer_key) AS rank,
  customer_key, total_amt, total_qty, avg_price
FROM g
"""

COST_SEARCH = """
WITH texts AS (
    SELECT DISTINCT regexp_replace(lower(trim(product_name)) || ' ' || regexp_replace(lower(trim(name)), '3 *[x*] *3( *kg)?', '3x3', 'g'),
        '\\s+', ' ', 'g') AS search_text FROM variant_versions)
SELECT search_text, cost_sheet.* FROM texts JOIN cost_sheet
ON contains(lower(product), search_text) OR contains(lower(unit), search_text)
"""
