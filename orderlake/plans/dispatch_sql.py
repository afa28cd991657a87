"""Reference SQL (DuckDB dialect) stating what the dispatch jobs return."""

from orderlake.plans.dispatch import (DISPATCH_CUSTOMER_COLUMNS, DISPATCH_ORDER_COLUMNS,
                                      OUTBOUND_LINE_COLUMNS, RUN_SHEET_LINE_COLUMNS,
                                      RUN_SHEET_ORDER_COLUMNS)
from orderlake.plans.orderbook_sql import _JSON, _ENUM, latest, latest_attr

_UPD = ("updated_at", "synced_at")

_BASE = f"""
o AS (SELECT * FROM order_versions QUALIFY {latest('order_versions', _UPD, tiebreak=DISPATCH_ORDER_COLUMNS)}),
c AS (SELECT * FROM customer_versions QUALIFY {latest('customer_versions', _UPD, tiebreak=DISPATCH_CUSTOMER_COLUMNS)}),
p AS (SELECT owner_id, {_JSON.format(c='value')} AS pallet_status FROM attribute_versions
      WHERE type = 'customer' AND key = 'pallet-status' QUALIFY {latest_attr()}),
lk AS (SELECT owner_id, deleted_at,
         CASE WHEN json_valid(value) AND json_type(value::JSON) = 'OBJECT'
              THEN json_extract_string(value::JSON, '$.sales_order.id')
              ELSE {_JSON.format(c='value')} END AS sid
       FROM attribute_versions WHERE type = 'order' AND key = 'wms-sales-order-id' QUALIFY {latest_attr()})
"""

_COLUMNS = """
SELECT o.id AS order_id, o.order_number, c.name AS customer_name, o.state, o.fulfillment_date,
  o.fulfillment_type, o.customer_id, o.contact_id, o.location_name, o.location_address_country_code,
  o.location_address_region_code, o.location_address_city, o.location_address_postal_code,
  o.location_address_line1, o.location_address_line2, o.location_address_line3, o.internal_notes,
  o.invoice_notes, o.customer_notes, p.pallet_status,
  coalesce(o.contact_name, c.billing_contact_name, c.name) AS contact_name,
  coalesce(o.contact_email, c.billing_contact_email) AS contact_email
FROM o LEFT JOIN c ON c.id = o.customer_id LEFT JOIN p ON p.owner_id = o.customer_id
"""

ORDERS_DUE = f"""
WITH {_BASE}
{_COLUMNS}
WHERE {_ENUM.format(c='o.state')} = 'confirmed'
  AND o.fulfillment_date BETWEEN DATE '2025-11-15' AND DATE '2025-11-16'
  AND o.id NOT IN (SELECT owner_id FROM lk WHERE sid IS NOT NULL AND deleted_at IS NULL)
"""

LINKED_ORDERS = f"""
WITH {_BASE}
{_COLUMNS}
WHERE o.id IN (SELECT owner_id FROM attribute_versions WHERE type = 'order' AND key = 'wms-sales-order-id')
"""

RUN_SHEET = f"""
WITH o AS (SELECT * FROM order_versions QUALIFY {latest('order_versions', tiebreak=RUN_SHEET_ORDER_COLUMNS)}),
c AS (SELECT * FROM customer_versions QUALIFY {latest('customer_versions', tiebreak=('name',))}),
p AS (SELECT owner_id, value FROM attribute_versions
      WHERE type = 'customer' AND key = 'pallet-status' QUALIFY {latest_attr()}),
l AS (SELECT * FROM line_versions QUALIFY {latest('line_versions', tiebreak=RUN_SHEET_LINE_COLUMNS)})
SELECT o.id AS order_id, o.order_number, o.customer_id, c.name AS customer_name, o.fulfillment_date,
  o.location_name, o.location_address_line1, o.location_address_city, o.location_address_postal_code,
  o.customer_notes, o.internal_notes, p.value AS pallet_status_raw, l.id AS line_id, l.product_name,
  l.variant_name, l.unit_quantity, l.variant_unit
FROM o LEFT JOIN c ON c.id = o.customer_id LEFT JOIN p ON p.owner_id = o.customer_id
  LEFT JOIN l ON l.order_id = o.id
WHERE o.fulfillment_date = DATE '2025-11-16' AND o.customer_id IS NOT NULL
"""

OUTBOUND_ORDERS = f"""
WITH d AS ({ORDERS_DUE}),
l AS (SELECT * FROM line_versions QUALIFY {latest('line_versions', tiebreak=OUTBOUND_LINE_COLUMNS)}),
q AS (SELECT l.*, TRY_CAST(regexp_extract(regexp_replace(unit_quantity, '^\\s+|\\s+$', '', 'g'),
        '^([+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+))', 1) AS DOUBLE) AS n FROM l
      WHERE order_id IN (SELECT order_id FROM d)),
i AS (SELECT order_id, list({{'sku': variant_sku, 'name': concat_ws(' ', product_name, variant_name),
        'quantity': CASE WHEN n IS NULL OR n = 0 THEN 1.0 ELSE n END, 'unit': variant_unit,
        'bad_quantity': n IS NULL OR n = 0}} ORDER BY id) AS items FROM q GROUP BY 1)
SELECT d.order_id, d.order_number AS reference, d.customer_name,
  strftime(d.fulfillment_date, '%Y-%m-%d') AS delivery_date, len(i.items) AS item_count, i.items
FROM d JOIN i ON i.order_id = d.order_id WHERE d.order_number IS NOT NULL
"""

STREAM_ORDERS_DUE = f"""
WITH d AS ({ORDERS_DUE}),
lv AS (SELECT owner_id, updated_at FROM attribute_versions WHERE type = 'order' AND key = 'wms-sales-order-id'
       QUALIFY {latest_attr()})
SELECT d.order_id, lv.updated_at AS link_version, d.order_number, d.fulfillment_date, d.customer_name,
  d.contact_name, d.contact_email
FROM d LEFT JOIN lv ON lv.owner_id = d.order_id
"""

STREAM_DIMENSION_SYNC = f"""
SELECT * FROM customer_versions QUALIFY {latest('customer_versions', _UPD)}
"""
