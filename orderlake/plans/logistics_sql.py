"""Reference SQL (DuckDB dialect) stating what the logistics jobs return."""

CONTAINER_COSTS = """
WITH t AS (SELECT container_number, charge_type, sum(amount::DECIMAL(24,6)) AS a
           FROM container_charges GROUP BY 1, 2)
SELECT container_number, round(sum(a), 2)::DOUBLE AS total,
  list({'charge_type': charge_type, 'amount': round(a, 2)::DOUBLE} ORDER BY charge_type) AS charges
FROM t GROUP BY 1
"""

TOP_CHARGES = """
WITH t AS (SELECT container_number, charge_type, sum(amount::DECIMAL(24,6)) AS a
           FROM container_charges GROUP BY 1, 2)
SELECT container_number, row_number() OVER (PARTITION BY container_number ORDER BY a DESC, charge_type) AS rank,
  charge_type, round(a, 2)::DOUBLE AS amount
FROM t QUALIFY rank <= 3
"""

LANDED_COST = """
WITH b AS (SELECT * FROM shipment_lines WHERE item_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY item_id, container_number ORDER BY txn_date DESC NULLS LAST,
    landed_cost DESC NULLS LAST, unit_price DESC NULLS LAST, item_name DESC NULLS LAST,
    shipping_agreement DESC NULLS LAST, unit_name DESC NULLS LAST) = 1),
r AS (SELECT *, row_number() OVER (PARTITION BY item_id ORDER BY txn_date DESC, container_number DESC) AS rank
      FROM b QUALIFY rank <= 3),
c AS (SELECT container_number, round(sum(amount::DECIMAL(24,6)), 2)::DOUBLE AS t FROM container_charges GROUP BY 1)
SELECT r.item_id, r.rank, r.container_number, r.txn_date, r.item_name, r.unit_price, r.landed_cost,
  r.shipping_agreement, c.t AS container_charges
FROM r LEFT JOIN c ON c.container_number = r.container_number
"""

CONTAINER_BREAKDOWN = """
WITH k AS (SELECT container_number FROM shipment_lines UNION SELECT container_number FROM container_charges),
s AS (SELECT container_number, count(*) AS n, min(txn_date) AS f, max(txn_date) AS l FROM shipment_lines GROUP BY 1),
a AS (SELECT container_number, shipping_agreement AS agreement FROM shipment_lines
      WHERE regexp_replace(shipping_agreement, '^\\s+|\\s+$', '', 'g') <> ''
      QUALIFY row_number() OVER (PARTITION BY container_number ORDER BY txn_date DESC, item_name,
                                 shipping_agreement) = 1),
c AS (SELECT container_number, round(sum(amount::DECIMAL(24,6)), 2)::DOUBLE AS t FROM container_charges GROUP BY 1)
SELECT k.container_number, coalesce(s.n, 0) AS item_rows, s.f AS first_date, s.l AS last_date,
  a.agreement, c.t AS charges_total
FROM k LEFT JOIN s USING (container_number) LEFT JOIN a USING (container_number)
  LEFT JOIN c USING (container_number)
"""

AGREEMENT_CHANGES = """
WITH d AS (SELECT DISTINCT coalesce(CAST(item_id AS VARCHAR), lower(item_name)) AS item_key, txn_date,
             shipping_agreement FROM shipment_lines WHERE txn_date >= DATE '2024-03-31'),
s AS (SELECT item_key, txn_date, shipping_agreement AS t,
        lag(shipping_agreement) OVER w AS f, row_number() OVER w AS seq
      FROM d WINDOW w AS (PARTITION BY item_key ORDER BY txn_date NULLS FIRST, shipping_agreement NULLS FIRST)),
c AS (SELECT * FROM s WHERE f IS NOT NULL AND t IS NOT NULL AND f <> t),
v AS (SELECT item_key, f AS x FROM c UNION SELECT item_key, t FROM c),
g AS (SELECT item_key, count(*) AS change_count, max(txn_date) AS last_change_date,
        list(f || ' -> ' || t ORDER BY seq DESC) AS l FROM c GROUP BY 1)
SELECT g.item_key, change_count, last_change_date,
  (SELECT list(x ORDER BY x) FROM v WHERE v.item_key = g.item_key) AS agreements,
  l[1:3] AS latest_changes
FROM g ORDER BY last_change_date DESC, item_key LIMIT 100
"""
