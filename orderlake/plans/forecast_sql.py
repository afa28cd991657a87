"""Reference SQL (DuckDB dialect) stating what the forecast reports return."""

FISCAL_CALENDAR = """
WITH f AS (SELECT line_id, year(txn_date + INTERVAL 6 MONTH) AS fy,
                  quarter(txn_date + INTERVAL 6 MONTH) AS fq FROM invoice_lines)
SELECT line_id, fy AS fiscal_year, fq AS fiscal_quarter,
  CASE WHEN fq = 1 THEN 4 ELSE fq - 1 END AS prior_quarter,
  CASE WHEN fq = 1 THEN fy - 1 ELSE fy END AS prior_quarter_year,
  'Q' || fq || ' ' || fy AS label
FROM f
"""

FISCAL_ACTUALS = """
SELECT customer_id, min(customer_name) AS customer_name,
  round(coalesce(sum(amt) FILTER (WHERE txn_fy = 2026 AND txn_fqtr = 2), 0), 2) AS current_qtr_revenue,
  round(coalesce(sum(amt) FILTER (WHERE txn_fy = 2026 AND txn_fqtr = 1), 0), 2) AS prior_qtr_revenue
FROM invoice_lines WHERE txn_fy = 2026 AND txn_fqtr IN (1, 2) GROUP BY 1
"""

FORECAST_VS_ACTUAL = """
WITH a AS (SELECT customer_id, min(customer_name) AS name,
    sum(amt) FILTER (WHERE txn_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31') AS ca,
    sum(amt) FILTER (WHERE txn_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30') AS pa
  FROM invoice_lines WHERE txn_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' GROUP BY 1),
f AS (SELECT customer_id, min(customer_name) AS name,
    sum(forecast_qty) FILTER (WHERE forecast_month BETWEEN DATE '2025-10-01' AND DATE '2025-12-31') AS cq,
    sum(forecast_revenue) FILTER (WHERE forecast_month BETWEEN DATE '2025-10-01' AND DATE '2025-12-31') AS cr,
    sum(forecast_qty) FILTER (WHERE forecast_month BETWEEN DATE '2025-07-01' AND DATE '2025-09-30') AS pq,
    sum(forecast_revenue) FILTER (WHERE forecast_month BETWEEN DATE '2025-07-01' AND DATE '2025-09-30') AS pr
  FROM forecast_months WHERE forecast_month BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' GROUP BY 1)
SELECT coalesce(a.customer_id, f.customer_id) AS customer_id, coalesce(a.name, f.name) AS customer_name,
  round(coalesce(ca, 0), 2) AS current_actual_revenue, round(coalesce(cq, 0), 2) AS current_forecast_qty,
  round(coalesce(cr, 0), 2) AS current_forecast_revenue, round(coalesce(pa, 0), 2) AS prior_actual_revenue,
  round(coalesce(pq, 0), 2) AS prior_forecast_qty, round(coalesce(pr, 0), 2) AS prior_forecast_revenue
FROM a FULL OUTER JOIN f ON a.customer_id = f.customer_id
"""

FORECAST_VS_ACTUAL_BY_PRODUCT = """
WITH a AS (SELECT customer_id, item_name, sum(qty_kg) AS kg FROM invoice_lines
           WHERE txn_date BETWEEN DATE '2025-07-01' AND DATE '2025-09-30' GROUP BY 1, 2),
f AS (SELECT customer_id, item_name, sum(forecast_qtykg) AS kg FROM forecast_months
      WHERE forecast_month BETWEEN DATE '2025-07-01' AND DATE '2025-09-30' GROUP BY 1, 2)
SELECT a.customer_id, a.item_name, 'Q1 2026' AS quarter_label, round(a.kg, 3) AS actual_kg,
  round(coalesce(f.kg, 0), 3) AS forecast_kg
FROM a LEFT JOIN f ON a.customer_id = f.customer_id AND a.item_name = f.item_name
"""

QUARTER_REVIEW = """
WITH a AS (SELECT customer_id, item_name,
    sum(qty_kg) FILTER (WHERE txn_date >= DATE '2025-10-01') AS ca,
    sum(qty_kg) FILTER (WHERE txn_date < DATE '2025-10-01') AS pa
  FROM invoice_lines WHERE txn_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' GROUP BY 1, 2),
f AS (SELECT customer_id, item_name,
    sum(forecast_qtykg) FILTER (WHERE forecast_month >= DATE '2025-10-01') AS cf,
    sum(forecast_qtykg) FILTER (WHERE forecast_month < DATE '2025-10-01') AS pf
  FROM forecast_months WHERE forecast_month BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' GROUP BY 1, 2),
j AS (SELECT coalesce(a.customer_id, f.customer_id) AS customer_id, coalesce(a.item_name, f.item_name) AS item_name,
    coalesce(ca, 0) ca, coalesce(cf, 0) cf, coalesce(pa, 0) pa, coalesce(pf, 0) pf
  FROM a FULL OUTER JOIN f ON a.customer_id = f.customer_id AND a.item_name = f.item_name)
SELECT customer_id, item_name, 'Oct - Dec ''25' AS current_label, 'Jul - Sep ''25' AS prior_label,
  round(ca, 3) AS current_actual_kg, round(cf, 3) AS current_forecast_kg,
  round(pa, 3) AS prior_actual_kg, round(pf, 3) AS prior_forecast_kg
FROM j WHERE ca + cf + pa + pf > 0
"""

FORECAST_ACTUAL_LEDGER = """
WITH r AS (
  SELECT customer_name, lower(regexp_replace(item_name, '^\\s+|\\s+$', '', 'g')) AS item,
    CAST(date_trunc('quarter', txn_date) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE) AS quarter_end,
    'actual' AS type, qty_kg AS kg
  FROM invoice_lines WHERE txn_date BETWEEN DATE '2025-07-01' AND DATE '2025-12-31' AND qty_kg > 0
  UNION ALL
  SELECT customer_name, lower(regexp_replace(item_name, '^\\s+|\\s+$', '', 'g')),
    CAST(date_trunc('quarter', forecast_month) + INTERVAL 3 MONTH - INTERVAL 1 DAY AS DATE),
    'forecast', forecast_qtykg
  FROM forecast_months WHERE forecast_month BETWEEN DATE '2025-07-01' AND DATE '2025-12-31'
    AND forecast_qtykg IS NOT NULL)
SELECT customer_name, item, quarter_end, type, round(sum(kg), 3) AS kg FROM r GROUP BY 1, 2, 3, 4
"""

FORECAST_ACCURACY = """
WITH kg AS (
    SELECT customer_id, item_name, txn_date AS day, 0 AS forecast, qty_kg::DECIMAL(24, 6) AS actual FROM invoice_lines WHERE qty_kg > 0
    UNION ALL
    SELECT customer_id, item_name, forecast_month, forecast_qtykg::DECIMAL(24, 6), 0 FROM forecast_months WHERE forecast_qtykg IS NOT NULL),
named AS (
    SELECT customer_id, lower(trim(item_name)) AS name, (date_trunc('quarter', day) + INTERVAL 3 MONTH - INTERVAL 1 DAY)::DATE AS quarter_end,
        forecast, actual FROM kg)
SELECT customer_id, CASE WHEN name LIKE 'coconut cream%' THEN 'coconut cream 20kg' ELSE name END AS item, quarter_end,
    round(sum(forecast), 3)::DOUBLE AS forecast_kg, round(sum(actual), 3)::DOUBLE AS actual_kg,
    round(sum(actual) - sum(forecast), 3)::DOUBLE AS gap_kg
FROM named GROUP BY ALL
"""
