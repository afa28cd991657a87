"""Reference SQL for invoice drafts and the gap between orders and invoices."""

from orderlake.plans.orderbook_sql import CURRENT_CUSTOMERS, CURRENT_FEE_ITEMS, CURRENT_LINE_ITEMS, CURRENT_ORDERS, latest


def _trimmed(c: str) -> str:
    return f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"


_BOOK = f"""
l AS ({CURRENT_LINE_ITEMS}), f AS ({CURRENT_FEE_ITEMS}), c AS ({CURRENT_CUSTOMERS})
"""

BILLING_GAP = f"""
WITH {_BOOK},
o AS (SELECT id, lower({_trimmed('state')}) AS state, customer_id, fulfillment_date FROM order_versions
      QUALIFY {latest('order_versions', tiebreak=('state', 'customer_id', 'fulfillment_date'))}),
items AS (SELECT order_id, subtotal AS amount FROM l UNION ALL SELECT order_id, amount FROM f),
worth AS (SELECT order_id, sum(amount) AS amount FROM items GROUP BY ALL),
sent AS (
    SELECT CASE WHEN regexp_full_match({_trimmed('c.accounting_customer_id')}, '[0-9]+') THEN {_trimmed('c.accounting_customer_id')}::BIGINT END AS cid,
        strftime(o.fulfillment_date, '%Y-%m') AS month, count(*) AS n, coalesce(sum(worth.amount), 0) AS ordered
    FROM o LEFT JOIN worth ON worth.order_id = o.id LEFT JOIN c ON c.id = o.customer_id
    WHERE o.state = 'complete' AND o.fulfillment_date IS NOT NULL GROUP BY ALL),
billed AS (
    SELECT customer_id AS cid, strftime(txn_date, '%Y-%m') AS month, round(sum(amt::DECIMAL(24, 6)), 2) AS invoiced
    FROM invoice_lines GROUP BY ALL)
SELECT coalesce(sent.cid, billed.cid) AS accounting_customer_id, coalesce(sent.month, billed.month) AS month, coalesce(n, 0) AS order_count,
    coalesce(ordered, 0)::DOUBLE AS ordered, coalesce(invoiced, 0)::DOUBLE AS invoiced,
    (coalesce(invoiced, 0) - coalesce(ordered, 0))::DOUBLE AS gap
FROM sent FULL JOIN billed ON sent.cid = billed.cid AND sent.month = billed.month
"""

INVOICE_DRAFTS = f"""
WITH {_BOOK}, o AS ({CURRENT_ORDERS}),
items AS (
    SELECT order_id, 0 AS part, {{'kind': 'product', 'id': id, 'sku': variant_sku, 'description': product_name || ' ' || variant_name,
        'quantity': unit_quantity, 'subtotal': subtotal, 'tax': tax}} AS line FROM l
    UNION ALL
    SELECT f.order_id, 1, {{'kind': 'fee', 'id': f.id, 'sku': NULL, 'description': f.description, 'quantity': NULL, 'subtotal': f.amount,
        'tax': ((v.total_amount - v.subtotal_amount) / 100.0)::DECIMAL(18, 2)}}
    FROM f JOIN (SELECT DISTINCT id, synced_at, updated_at, total_amount, subtotal_amount FROM fee_versions) v
        ON v.id = f.id AND v.synced_at = f.synced_at AND v.updated_at = f.updated_at),
g AS (SELECT order_id, list(line ORDER BY part, line.id) AS lines, sum(line.subtotal + line.tax) AS total FROM items GROUP BY ALL)
SELECT o.id AS order_id, o.order_number, c.accounting_customer_id, coalesce(g.lines, []) AS lines, coalesce(g.total, 0)::DECIMAL(18, 2) AS total,
    list_filter([CASE WHEN {_trimmed("coalesce(c.accounting_customer_id, '')")} = '' THEN 'customer' END, CASE WHEN g.order_id IS NULL THEN 'lines' END],
                lambda x: x IS NOT NULL) AS missing
FROM o LEFT JOIN g ON g.order_id = o.id LEFT JOIN c ON c.id = o.customer_id
WHERE o.state = 'complete' AND {_trimmed("coalesce(o.accounting_invoice_id, '')")} = ''
"""
