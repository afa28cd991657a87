"""Reference SQL for the order book at month ends: the current-state rules, run anew on the rows known at each."""

from orderlake.plans.orderbook_sql import latest

_KNOWN = "FROM m JOIN {t} v ON v.synced_at < m.closed QUALIFY {newest}"

MONTH_END_ORDERS = f"""
WITH m AS (
    SELECT last_day(d::DATE) AS month_end, (strftime(d + INTERVAL 1 MONTH, '%Y-%m-%d') || ' 00:00:00+00')::TIMESTAMPTZ AS closed
    FROM range(TIMESTAMP '2024-07-01', TIMESTAMP '2026-05-01', INTERVAL 1 MONTH) t(d)),
o AS (SELECT m.month_end, v.id, v.updated_at, lower(trim(v.state)) AS state
      {_KNOWN.format(t='order_versions', newest=latest('order_versions', keys=('month_end', 'id'), tiebreak=('state',)))}),
l AS (SELECT m.month_end, v.id, v.order_id, v.synced_at, v.total_amount
      {_KNOWN.format(t='line_versions', newest=latest('line_versions', keys=('month_end', 'id'), tiebreak=('order_id', 'total_amount')))}),
s AS (SELECT o.month_end, o.id, count(*) AS n, sum(l.total_amount) AS cents
      FROM o JOIN l ON l.month_end = o.month_end AND l.order_id = o.id AND l.synced_at >= o.updated_at GROUP BY ALL)
SELECT o.month_end, CASE WHEN state IN ('open', 'confirmed', 'complete', 'cancelled', 'draft') THEN state END AS state,
    count(*) AS order_count, coalesce(sum(s.n), 0)::BIGINT AS line_count, (coalesce(sum(s.cents), 0) / 100.0)::DECIMAL(18, 2) AS line_total
FROM o LEFT JOIN s ON s.month_end = o.month_end AND s.id = o.id GROUP BY 1, 2
"""
