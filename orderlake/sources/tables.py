"""Declared schemas of the landed tables and the readers that enforce them.

Every table is read with its declared schema, so no job depends on inference and a
file whose layout drifted is caught before any work is done.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

FOOTERS_AT_A_TIME = 32

_HISTORY = "id string, updated_at timestamp, synced_at timestamp"

SCHEMAS: dict[str, str] = {
    "order_versions": _HISTORY + ", order_number string, state string, fulfillment_date date, "
    "fulfillment_type string, net_terms int, historical boolean, subtotal_amount bigint, "
    "total_amount bigint, tax_amount bigint, fulfillment_fee_amount bigint, customer_id string, "
    "contact_id string, contact_name string, contact_email string, location_id string, "
    "location_name string, location_address_line1 string, location_address_line2 string, "
    "location_address_line3 string, location_address_city string, location_address_region string, "
    "location_address_region_code string, location_address_postal_code string, "
    "location_address_country_code string, customer_notes string, internal_notes string, "
    "invoice_notes string, line_items_count int, opened_at timestamp, confirmed_at timestamp, "
    "completed_at timestamp, cancelled_at timestamp",
    "line_versions": _HISTORY + ", order_id string, product_id string, variant_id string, "
    "product_name string, variant_name string, variant_sku string, variant_case_size string, "
    "variant_unit string, unit_quantity string, unit_price_amount bigint, subtotal_amount bigint, "
    "total_amount bigint, tax_amount bigint, stock_cost_amount bigint, tax_rate string, "
    "price_rule_type string, price_rule_value string, customer_notes string, internal_notes string, "
    "invoice_notes string",
    "fee_versions": _HISTORY + ", order_id string, type string, description string, "
    "subtotal_amount bigint, total_amount bigint, percentage double, inserted_at timestamp",
    "customer_versions": _HISTORY + ", name string, status string, net_terms int, "
    "billing_address_line1 string, billing_address_line2 string, billing_address_city string, "
    "billing_address_region string, billing_address_postal_code string, "
    "billing_address_country string, billing_contact_name string, billing_contact_email string, "
    "billing_contact_phone string",
    "attribute_versions": _HISTORY + ", type string, owner_id string, key string, value string, "
    "deleted_at timestamp",
    "variant_versions": _HISTORY + ", product_id string, sku string, name string, case_size string, "
    "unit string, lead_days int, product_name string, product_status string, "
    "image_urls array<string>",
    "invoice_lines": "line_id bigint, invoice string, customer_id bigint, customer_name string, "
    "item_id bigint, item_name string, txn_date date, txn_fy int, txn_fqtr int, qty double, "
    "unit_price double, amt double, qty_kg double",
    "forecast_months": "customer_id bigint, customer_name string, item_name string, "
    "forecast_month date, forecast_qty double, forecast_qtykg double, forecast_revenue double",
    "shipment_lines": "container_number string, shipping_agreement string, item_id bigint, "
    "item_name string, unit_name string, unit_price double, landed_cost double, txn_date date",
    "container_charges": "container_number string, charge_type string, amount double",
    "cost_sheet": "item_id bigint, product string, unit string, landed_cost double, "
    "recommended_price double, min_margin_pct double, costing_updated_at timestamp, "
    "max_per_container double, max_per_pallet double",
    "crm_records": "id string, kind string, name string, start_time bigint, end_time bigint, "
    "transcription string, is_logged boolean, is_cancelled boolean, agenda string, "
    "links struct<comments: array<string>, accounts: array<string>, contacts: array<string>>",
    "picks": "seq bigint, order_id string, sku string, lot string, expiry date, status string",
    "stops": "stop_id bigint, depot_id string, route_date date, order_id string, label string, "
    "longitude double, latitude double, confidence double",
    "depots": "depot_id string, name string, longitude double, latitude double",
}

# Tables whose size is fixed by the business (a catalogue, a cost sheet) rather than
# growing with the order book; joins may broadcast them after a row-count check.
FIXED_SIZE_TABLES = ("variant_versions", "cost_sheet")


def column_names(name: str) -> list[str]:
    """Top-level column names of a declared schema, without a Spark session."""
    names, depth, start, ddl = [], 0, 0, SCHEMAS[name] + ","
    for i, ch in enumerate(ddl):
        if ch == "<":
            depth += 1
        elif ch == ">":
            depth -= 1
        elif ch == "," and depth == 0:
            names.append(ddl[start:i].strip().split()[0])
            start = i + 1
    return names


def struct_of(name: str) -> T.StructType:
    """The declared schema of ``name`` as a StructType."""
    return T._parse_datatype_string(SCHEMAS[name])


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one landed table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(base, name))


def read_tables(spark: SparkSession, base: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, base, n) for n in names]


def schema_problems(actual: T.StructType, expected: T.StructType) -> list[str]:
    """Differences in column names, order or types between two schemas (nullability ignored)."""
    problems = []
    a_fields = [(f.name, f.dataType.simpleString()) for f in actual.fields]
    e_fields = [(f.name, f.dataType.simpleString()) for f in expected.fields]
    if [n for n, _ in a_fields] != [n for n, _ in e_fields]:
        missing = sorted(set(n for n, _ in e_fields) - set(n for n, _ in a_fields))
        extra = sorted(set(n for n, _ in a_fields) - set(n for n, _ in e_fields))
        problems.append(f"columns differ: missing {missing}, unexpected {extra}")
    exp = dict(e_fields)
    for n, t in a_fields:
        if n in exp and exp[n] != t:
            problems.append(f"{n}: {t} instead of {exp[n]}")
    return problems


def check_file_schemas(spark: SparkSession, path: str, name: str) -> dict[str, list[str]]:
    """Problems of every file under ``path``: its own footer schema against the declared one for ``name``."""
    expected = struct_of(name)
    files = sorted(spark.read.parquet(path).inputFiles())
    # Footers are small and wait on storage, so many are read at a time.
    with ThreadPoolExecutor(FOOTERS_AT_A_TIME) as pool:
        schemas = pool.map(lambda file: spark.read.parquet(file).schema, files)
        return {file: schema_problems(schema, expected) for file, schema in zip(files, schemas)}
