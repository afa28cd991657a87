"""Reference SQL for the check of the order export."""

from orderlake.plans.orderbook_sql import CURRENT_ORDERS

EXPORT_CHECK = f"""
WITH o AS (SELECT *, (opened_at AT TIME ZONE 'Australia/Sydney')::DATE AS opened_on FROM ({CURRENT_ORDERS}))
SELECT id AS order_id, order_number, state, opened_on, line_items_count, total::DOUBLE AS total,
    list_filter([CASE WHEN trim(order_number) = '' THEN 'missing order_number' END, CASE WHEN state IS NULL THEN 'missing state' END,
                 CASE WHEN coalesce(trim(customer_id), '') = '' THEN 'missing customer_id' END,
                 CASE WHEN fulfillment_date IS NULL THEN 'missing fulfillment_date' END], lambda x: x IS NOT NULL) AS problems
FROM o WHERE coalesce(opened_on, fulfillment_date) >= DATE '2026-02-01' AND coalesce(opened_on, fulfillment_date) < DATE '2026-03-01'
    AND state IS DISTINCT FROM 'cancelled'
"""
