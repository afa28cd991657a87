"""Reference SQL for recalls."""

from orderlake.plans.orderbook_sql import latest

LOT_RECALL = f"""
WITH sent AS (
    SELECT DISTINCT upper(trim(sku)) AS sku, trim(lot) AS lot, order_id FROM picks WHERE lower(trim(status)) = 'dispatched'),
o AS (SELECT * FROM order_versions QUALIFY {latest('order_versions', tiebreak=('customer_id',))}),
c AS (SELECT * FROM customer_versions QUALIFY {latest('customer_versions', tiebreak=('name', 'billing_contact_email', 'billing_contact_phone'))}),
g AS (
    SELECT sku, lot, customer_id, count(*) AS order_count, list_sort(list(order_id)) AS order_ids
    FROM sent LEFT JOIN o ON o.id = sent.order_id GROUP BY ALL)
SELECT sku, lot, customer_id, c.name AS customer_name, billing_contact_email, billing_contact_phone, order_count, order_ids
FROM g LEFT JOIN c ON c.id = g.customer_id
"""
