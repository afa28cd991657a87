"""Reference SQL for the margin jobs."""

SALES_MARGIN = """
WITH costs AS (
    SELECT item_id, txn_date, max(landed_cost) AS unit_cost FROM shipment_lines
    WHERE item_id IS NOT NULL AND landed_cost IS NOT NULL GROUP BY ALL),
lines AS (
    SELECT l.*, c.unit_cost FROM invoice_lines l
    ASOF LEFT JOIN costs c ON l.item_id = c.item_id AND l.txn_date >= c.txn_date),
sums AS (
    SELECT customer_id, txn_fy, txn_fqtr,
        round(coalesce(sum(amt::DECIMAL(24, 6)), 0), 2) AS revenue,
        round(coalesce(sum(amt::DECIMAL(24, 6)) FILTER (unit_cost IS NOT NULL), 0), 2) AS costed_revenue,
        round(coalesce(sum((qty * unit_cost)::DECIMAL(24, 6)), 0), 2) AS cost,
        round(coalesce(sum(amt::DECIMAL(24, 6)) FILTER (unit_cost IS NOT NULL), 0)
              - coalesce(sum((qty * unit_cost)::DECIMAL(24, 6)), 0), 2) AS profit,
        count(*) FILTER (unit_cost IS NULL) AS uncosted_lines
    FROM lines GROUP BY ALL)
SELECT customer_id, txn_fy, txn_fqtr, revenue::DOUBLE AS revenue, costed_revenue::DOUBLE AS costed_revenue,
    cost::DOUBLE AS cost, profit::DOUBLE AS profit,
    CASE WHEN cost <> 0 THEN profit::DOUBLE / cost::DOUBLE * 100 END AS profit_pct, uncosted_lines
FROM sums
"""
