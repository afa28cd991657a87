"""Reference SQL (DuckDB dialect) stating what the order-book jobs return.

Each constant is an independent formulation of one job over the landed tables,
registered as views under their own names; the tests compare the Spark jobs with them.
"""

from orderlake.plans.orderbook import (CONTACT_COLUMNS, LINE_TOTAL_COLUMNS, LOCATION_FIELDS,
                                       MONTH_ORDER_COLUMNS)
from orderlake.sources.tables import column_names


def latest(table: str, clocks=("synced_at", "updated_at"), keys=("id",), alias: str = "",
           tiebreak=None) -> str:
    """QUALIFY condition keeping the newest row per key; equal clocks fall to the other columns
    (all of them in table order, or the ``tiebreak`` columns a job reads)."""
    p = f"{alias}." if alias else ""
    rest = list(tiebreak) if tiebreak is not None else [
        c for c in column_names(table) if c not in set(clocks) | set(keys)]
    order = ", ".join(f"{p}{c} DESC NULLS LAST" for c in list(clocks) + rest)
    part = ", ".join(p + k for k in keys)
    return f"row_number() OVER (PARTITION BY {part} ORDER BY {order}) = 1"


def latest_attr() -> str:
    return latest("attribute_versions", ("updated_at", "synced_at"), ("owner_id", "key"))


_UPD = ("updated_at", "synced_at")
_ENUM = "lower(regexp_replace({c}, '^\\s+|\\s+$', '', 'g'))"
_NUM = "'^[+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?$'"
_JSON = ("CASE WHEN json_valid({c}) THEN CASE WHEN json_type({c}::JSON) IN ('OBJECT','ARRAY') "
         "THEN json({c})::VARCHAR WHEN json_type({c}::JSON) = 'NULL' THEN NULL "
         "ELSE json_extract_string({c}::JSON, '$') END END")


def _local(c: str) -> str:
    off = f"round(epoch(({c}) AT TIME ZONE 'Australia/Sydney') - epoch({c}))"
    return (f"CASE WHEN {c} IS NOT NULL THEN strftime(({c}) AT TIME ZONE 'Australia/Sydney', "
            f"'%Y-%m-%dT%H:%M:%S') || printf('+%02d:%02d', CAST(floor({off} / 3600) AS INT), "
            f"CAST(floor(({off} % 3600) / 60) AS INT)) END")


MONTHLY_TOTALS = f"""
WITH lo AS (SELECT * FROM order_versions QUALIFY {latest('order_versions', tiebreak=('state', 'fulfillment_date'))}),
o AS (SELECT id, updated_at, strftime(fulfillment_date, '%Y-%m') AS month FROM lo
      WHERE {_ENUM.format(c='state')} NOT IN ('cancelled', 'draft') AND fulfillment_date IS NOT NULL),
ll AS (SELECT * FROM line_versions QUALIFY {latest('line_versions', tiebreak=LINE_TOTAL_COLUMNS)}),
lf AS (SELECT * FROM fee_versions QUALIFY {latest('fee_versions', tiebreak=LINE_TOTAL_COLUMNS)}),
li AS (SELECT o.id AS order_id, sum(ll.total_amount) AS c FROM ll JOIN o ON ll.order_id = o.id
       WHERE ll.synced_at >= o.updated_at GROUP BY 1),
fe AS (SELECT o.id AS order_id, sum(lf.total_amount) AS c FROM lf JOIN o ON lf.order_id = o.id GROUP BY 1),
po AS (SELECT coalesce(li.order_id, fe.order_id) AS order_id, coalesce(li.c, 0) AS li,
              coalesce(fe.c, 0) AS fe FROM li FULL OUTER JOIN fe ON li.order_id = fe.order_id)
SELECT o.month, count(*) AS order_count, round(sum(li) / 100.0, 2) AS li_total_aud,
       round(sum(fe) / 100.0, 2) AS fee_total_aud, round(sum(li + fe) / 100.0, 2) AS total_aud
FROM po JOIN o ON po.order_id = o.id GROUP BY 1
"""

ORDER_ROLLUP = f"""
WITH o AS (SELECT * FROM order_versions QUALIFY {latest('order_versions', tiebreak=('total_amount',))}),
ll AS (SELECT * FROM line_versions QUALIFY {latest('line_versions', tiebreak=(
    'order_id', 'subtotal_amount', 'tax_amount', 'total_amount'))}),
lf AS (SELECT * FROM fee_versions QUALIFY {latest('fee_versions', tiebreak=LINE_TOTAL_COLUMNS)}),
li AS (SELECT ll.order_id, sum(ll.subtotal_amount) s, sum(ll.tax_amount) t, sum(ll.total_amount) tot
       FROM ll JOIN o ON ll.order_id = o.id WHERE ll.synced_at >= o.updated_at GROUP BY 1),
fe AS (SELECT order_id, sum(total_amount) tot FROM lf GROUP BY 1)
SELECT o.id AS order_id,
  CAST(coalesce(li.s, 0) / 100.0 AS DECIMAL(18,2)) AS lines_subtotal,
  CAST(coalesce(li.t, 0) / 100.0 AS DECIMAL(18,2)) AS lines_tax,
  CAST(coalesce(li.tot, 0) / 100.0 AS DECIMAL(18,2)) AS lines_total,
  CAST(coalesce(fe.tot, 0) / 100.0 AS DECIMAL(18,2)) AS fees_total,
  CAST((coalesce(li.tot, 0) + coalesce(fe.tot, 0)) / 100.0 AS DECIMAL(18,2)) AS order_total,
  CAST(o.total_amount / 100.0 AS DECIMAL(18,2)) AS header_total
FROM o LEFT JOIN li ON li.order_id = o.id LEFT JOIN fe ON fe.order_id = o.id
"""

_MARCH_ORDERS = f"""
lo AS (SELECT * FROM order_versions QUALIFY {latest('order_versions', _UPD, tiebreak=MONTH_ORDER_COLUMNS)}),
o AS (SELECT id, order_number, location_name, updated_at, total_amount FROM lo
      WHERE fulfillment_date BETWEEN DATE '2026-03-01' AND DATE '2026-03-31'
        AND {_ENUM.format(c='state')} NOT IN ('cancelled', 'draft')),
fl AS (SELECT l.* FROM line_versions l JOIN o ON l.order_id = o.id WHERE l.synced_at >= o.updated_at
       QUALIFY {latest('line_versions', alias='l', tiebreak=LINE_TOTAL_COLUMNS)})
"""

GHOST_AUDIT = f"""
WITH {_MARCH_ORDERS},
al AS (SELECT * FROM line_versions QUALIFY {latest('line_versions', _UPD, tiebreak=LINE_TOTAL_COLUMNS)}),
a AS (SELECT order_id, count(*) n, sum(total_amount) c FROM al GROUP BY 1),
f AS (SELECT order_id, count(*) n, sum(total_amount) c FROM fl GROUP BY 1)
SELECT o.id AS order_id, o.order_number, o.location_name AS customer,
  round(o.total_amount / 100.0, 2) AS order_total,
  a.n AS all_li_count, round(a.c / 100.0, 2) AS all_li_total,
  f.n AS filtered_li_count, round(f.c / 100.0, 2) AS filtered_li_total,
  round((coalesce(f.c, 0) - o.total_amount) / 100.0, 2) AS remaining_diff
FROM o LEFT JOIN a ON a.order_id = o.id LEFT JOIN f ON f.order_id = o.id
WHERE o.total_amount <> coalesce(a.c, 0)
"""

GHOST_AUDIT_TOTALS = f"""
WITH {_MARCH_ORDERS}
SELECT (SELECT count(*) FROM o) AS order_count,
       (SELECT round(sum(total_amount) / 100.0, 2) FROM o) AS order_level_total,
       (SELECT round(sum(total_amount) / 100.0, 2) FROM fl) AS filtered_li_total,
       (SELECT count(*) FROM fl) AS filtered_li_count
"""

_OATTR = f"""
oa AS (SELECT owner_id, key, value FROM attribute_versions WHERE type = 'order'
       AND key IN ('wms-sales-order-id', 'accounting-invoice-id', 'backorder-rescheduled')
       QUALIFY {latest_attr()}),
op AS (SELECT owner_id,
         max(CASE WHEN key = 'wms-sales-order-id' THEN
             CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
                  THEN json_extract_string(value::JSON, '$.sales_order.id')
                  ELSE {_JSON.format(c='value')} END END) AS wms_sales_order_id,
         max(CASE WHEN key = 'accounting-invoice-id' THEN {_JSON.format(c='value')} END) AS accounting_invoice_id,
         bool_or(key = 'backorder-rescheduled' AND lower({_JSON.format(c='value')}) = 'true') AS backorder
       FROM oa GROUP BY 1)
"""

CURRENT_ORDERS = f"""
WITH o AS (SELECT * FROM order_versions QUALIFY {latest('order_versions')}), {_OATTR}
SELECT o.id, o.updated_at, o.synced_at, o.order_number,
  CASE WHEN {_ENUM.format(c='o.state')} IN ('open','confirmed','complete','cancelled','draft')
       THEN {_ENUM.format(c='o.state')} END AS state,
  o.fulfillment_date,
  CASE WHEN {_ENUM.format(c='o.fulfillment_type')} IN ('delivery','pickup')
       THEN {_ENUM.format(c='o.fulfillment_type')} END AS fulfillment_type,
  o.net_terms, o.historical, o.customer_id, o.contact_id, o.contact_name, o.contact_email,
  o.location_id, o.location_name, o.location_address_line1, o.location_address_line2,
  o.location_address_line3, o.location_address_city, o.location_address_region,
  o.location_address_region_code, o.location_address_postal_code, o.location_address_country_code,
  o.customer_notes, o.internal_notes, o.invoice_notes, o.line_items_count,
  o.opened_at, o.confirmed_at, o.completed_at, o.cancelled_at,
  CAST(o.subtotal_amount / 100.0 AS DECIMAL(18,2)) AS subtotal,
  CAST(o.total_amount / 100.0 AS DECIMAL(18,2)) AS total,
  CAST(o.tax_amount / 100.0 AS DECIMAL(18,2)) AS tax,
  CAST(o.fulfillment_fee_amount / 100.0 AS DECIMAL(18,2)) AS fulfillment_fee,
  {_local('o.opened_at')} AS opened_at_local, {_local('o.confirmed_at')} AS confirmed_at_local,
  {_local('o.completed_at')} AS completed_at_local, {_local('o.cancelled_at')} AS cancelled_at_local,
  op.wms_sales_order_id, op.accounting_invoice_id, coalesce(op.backorder, false) AS backorder_rescheduled
FROM o LEFT JOIN op ON op.owner_id = o.id
"""


def _num(c: str) -> str:
    t = f"regexp_replace({c}, '^\\s+|\\s+$', '', 'g')"
    return f"CASE WHEN regexp_matches({t}, {_NUM}) THEN TRY_CAST({t} AS DOUBLE) END"


CURRENT_LINE_ITEMS = f"""
WITH o AS (SELECT * FROM order_versions QUALIFY {latest('order_versions', tiebreak=())}),
l AS (SELECT * FROM line_versions QUALIFY {latest('line_versions')})
SELECT l.id, l.order_id, l.product_id, l.variant_id, l.product_name, l.variant_name, l.variant_sku,
  l.variant_case_size, l.variant_unit, {_num('l.unit_quantity')} AS unit_quantity,
  CAST(l.unit_price_amount / 100.0 AS DECIMAL(18,2)) AS unit_price,
  CAST(l.subtotal_amount / 100.0 AS DECIMAL(18,2)) AS subtotal,
  CAST(l.total_amount / 100.0 AS DECIMAL(18,2)) AS total,
  CAST(l.tax_amount / 100.0 AS DECIMAL(18,2)) AS tax,
  CAST(l.stock_cost_amount / 100.0 AS DECIMAL(18,2)) AS stock_cost,
  {_num('l.tax_rate')} AS tax_rate, l.price_rule_type, l.price_rule_value, l.customer_notes,
  l.internal_notes, l.invoice_notes, l.updated_at, l.synced_at
FROM l JOIN o ON l.order_id = o.id WHERE l.synced_at >= o.updated_at
"""

CURRENT_FEE_ITEMS = f"""
SELECT id, order_id, type, regexp_replace(description, '^\\s+|\\s+$', '', 'g') AS description,
  CAST(subtotal_amount / 100.0 AS DECIMAL(18,2)) AS amount, percentage, inserted_at, updated_at, synced_at
FROM fee_versions QUALIFY {latest('fee_versions')}
"""

PRODUCT_CATALOG = f"""
SELECT id AS variant_id, product_id, sku, name AS variant_name, case_size, unit, lead_days,
  product_name, product_status, array_to_string(image_urls, ', ') AS image_urls
FROM variant_versions QUALIFY {latest('variant_versions')}
"""

CURRENT_CUSTOMERS = f"""
WITH c AS (SELECT * FROM customer_versions QUALIFY {latest('customer_versions')}),
a AS (SELECT owner_id, key, {_JSON.format(c='value')} AS v FROM attribute_versions
      WHERE type = 'customer' AND key IN ('pallet-account-number', 'delivery-method',
        'delivery-timing', 'notes', 'pallet-status', 'accounting-customer-id')
      QUALIFY {latest_attr()}),
p AS (SELECT owner_id,
        max(v) FILTER (WHERE key = 'pallet-account-number') AS pallet_account_number,
        max(v) FILTER (WHERE key = 'delivery-method') AS delivery_method,
        max(v) FILTER (WHERE key = 'delivery-timing') AS delivery_timing,
        max(v) FILTER (WHERE key = 'notes') AS notes,
        max(v) FILTER (WHERE key = 'pallet-status') AS pallet_status,
        max(v) FILTER (WHERE key = 'accounting-customer-id') AS accounting_customer_id
      FROM a GROUP BY 1)
SELECT c.*, p.pallet_account_number, p.delivery_method, p.delivery_timing, p.notes,
  p.pallet_status, p.accounting_customer_id
FROM c LEFT JOIN p ON p.owner_id = c.id
"""

CURRENT_CONTACTS = f"""
SELECT contact_id, customer_id, contact_name,
  lower(regexp_replace(contact_email, '^\\s+|\\s+$', '', 'g')) AS contact_email
FROM order_versions WHERE contact_id IS NOT NULL
QUALIFY {latest('order_versions', keys=('contact_id',), tiebreak=CONTACT_COLUMNS)}
"""

DISTINCT_LOCATIONS = f"""
WITH o AS (SELECT coalesce(location_name, '') a, coalesce(location_address_line1, '') b,
  coalesce(location_address_line2, '') c, coalesce(location_address_line3, '') d,
  coalesce(location_address_city, '') e, coalesce(location_address_region_code, '') f,
  coalesce(location_address_postal_code, '') g, coalesce(location_address_country_code, '') h
  FROM order_versions QUALIFY {latest('order_versions', tiebreak=LOCATION_FIELDS)})
SELECT sha256(concat_ws('|', a, b, c, d, e, f, g, h)) AS location_key, a AS location_name,
  b AS line1, c AS line2, d AS line3, e AS city, f AS region_code, g AS postal_code,
  h AS country_code, count(*) AS order_count
FROM o GROUP BY ALL
"""

MONTHLY_VOLUME = f"""
WITH o AS (SELECT id, strftime(fulfillment_date, '%Y-%m') AS month FROM order_versions
           QUALIFY {latest('order_versions', tiebreak=('fulfillment_date',))}),
od AS (SELECT * FROM o WHERE month IS NOT NULL),
l AS (SELECT id, order_id FROM line_versions QUALIFY {latest('line_versions', tiebreak=('order_id',))})
SELECT od.month, count(DISTINCT od.id) AS orders, count(DISTINCT l.id) AS lines,
  round(count(DISTINCT l.id) / count(DISTINCT od.id), 2) AS lines_per_order
FROM od LEFT JOIN l ON l.order_id = od.id GROUP BY 1
"""

ARCHIVE_SPLIT = f"""
SELECT id AS order_id, state, completed_at,
  CASE WHEN {_ENUM.format(c='state')} = 'complete'
            AND completed_at < TIMESTAMPTZ '2025-09-30 00:00:00+00' THEN 'archive' ELSE 'active' END AS segment
FROM order_versions QUALIFY {latest('order_versions', tiebreak=('state', 'completed_at'))}
"""

CHANGE_LOG = """
WITH v AS (SELECT DISTINCT id, updated_at, synced_at, state, CAST(fulfillment_date AS VARCHAR) fd,
             CAST(total_amount AS VARCHAR) ta, customer_id, customer_notes FROM order_versions),
p AS (SELECT *, row_number() OVER w AS n,
        lag(state) OVER w p_state, lag(fd) OVER w p_fd, lag(ta) OVER w p_ta,
        lag(customer_id) OVER w p_cid, lag(customer_notes) OVER w p_notes
      FROM v WINDOW w AS (PARTITION BY id ORDER BY updated_at NULLS FIRST, synced_at NULLS FIRST,
        state NULLS FIRST, fd NULLS FIRST, ta NULLS FIRST, customer_id NULLS FIRST,
        customer_notes NULLS FIRST))
SELECT id AS order_id, updated_at AS changed_at, 'state' AS field, p_state AS old_value, state AS new_value
  FROM p WHERE n > 1 AND state IS DISTINCT FROM p_state
UNION ALL SELECT id, updated_at, 'fulfillment_date', p_fd, fd FROM p WHERE n > 1 AND fd IS DISTINCT FROM p_fd
UNION ALL SELECT id, updated_at, 'total_amount', p_ta, ta FROM p WHERE n > 1 AND ta IS DISTINCT FROM p_ta
UNION ALL SELECT id, updated_at, 'customer_id', p_cid, customer_id FROM p WHERE n > 1 AND customer_id IS DISTINCT FROM p_cid
UNION ALL SELECT id, updated_at, 'customer_notes', p_notes, customer_notes FROM p
  WHERE n > 1 AND customer_notes IS DISTINCT FROM p_notes
"""

HISTORY_PROFILE = """
WITH t AS (
  SELECT 'order_versions' AS scope, count(*) AS total_rows, count(DISTINCT id) AS distinct_records FROM order_versions
  UNION ALL SELECT 'line_versions', count(*), count(DISTINCT id) FROM line_versions
  UNION ALL SELECT 'fee_versions', count(*), count(DISTINCT id) FROM fee_versions
  UNION ALL SELECT 'customer_versions', count(*), count(DISTINCT id) FROM customer_versions
  UNION ALL SELECT 'variant_versions', count(*), count(DISTINCT id) FROM variant_versions
  UNION ALL SELECT 'attribute_versions', count(*), count(DISTINCT id) FROM attribute_versions
  UNION ALL SELECT 'attribute:' || type || ':' || key, count(*), count(DISTINCT id)
            FROM attribute_versions GROUP BY type, key)
SELECT scope, total_rows, distinct_records, round(total_rows / distinct_records, 2) AS mean_versions FROM t
"""

ORDER_HISTORY_INGEST = """
SELECT *, coalesce(strftime(fulfillment_date, '%Y-%m'), 'none') AS fulfillment_month FROM order_versions
"""
