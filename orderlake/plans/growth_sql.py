"""Reference SQL for customer growth."""

CUSTOMER_GROWTH = """
WITH s AS (
    SELECT customer_id,
        coalesce(sum(amt::DECIMAL(24, 6)) FILTER (txn_date BETWEEN DATE '2026-01-01' AND DATE '2026-03-31'), 0) AS q,
        coalesce(sum(amt::DECIMAL(24, 6)) FILTER (txn_date BETWEEN DATE '2025-10-01' AND DATE '2025-12-31'), 0) AS b,
        coalesce(sum(amt::DECIMAL(24, 6)) FILTER (txn_date BETWEEN DATE '2025-01-01' AND DATE '2025-03-31'), 0) AS y
    FROM invoice_lines GROUP BY customer_id)
SELECT customer_id, round(q, 2)::DOUBLE AS sold_quarter, round(b, 2)::DOUBLE AS sold_quarter_before, round(y, 2)::DOUBLE AS sold_year_before,
    CASE WHEN y > 0 THEN round((q - y)::DOUBLE / y::DOUBLE * 100, 1) END AS yearly_change_pct
FROM s
"""
