"""Complete order pages for a first import, and patches that bring imported pages up to date."""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.text import canonical_text, strip_ws
from orderlake.plans.pages import FEE_SYNC_FIELDS, LINE_SYNC_FIELDS, ORDER_SYNC_FIELDS, RICH_TEXT_LIMIT, resolve_relations
from orderlake.session import run_folder

NO_TITLE = "Untitled Order"
ORDER_PAGE_FIELDS = (
    "id", "customer_id", "contact_id", "state", "fulfillment_date", "fulfillment_type", "net_terms", "subtotal", "total", "tax",
    "fulfillment_fee", "line_items_count", "opened_at", "confirmed_at", "completed_at", "cancelled_at", "customer_notes",
    "internal_notes", "invoice_notes", "wms_sales_order_id", "accounting_invoice_id", "location_id", "location_name",
    "location_address_line1", "location_address_line2", "location_address_city", "location_address_region",
    "location_address_region_code", "location_address_postal_code")
# Times are compared and written as instants here.
PATCH_FIELDS = {"order": tuple(f.removesuffix("_local") for f in ORDER_SYNC_FIELDS), "line": LINE_SYNC_FIELDS, "fee": FEE_SYNC_FIELDS}


def plain_text(df: DataFrame, field: str) -> Column:
    """A field as text: times as whole Unix seconds, dates as yyyy-MM-dd, long text cut to the page store's limit."""
    kind = df.schema[field].dataType.typeName()
    if kind == "timestamp":
        return F.unix_seconds(field).cast("string")
    return F.substring(F.col(field).cast("string"), 1, RICH_TEXT_LIMIT)


def _text_map(entries: list[tuple[str, Column, Column]]) -> Column:
    """A map of names to texts, from names, texts and whether each is in it."""
    return F.map_from_entries(F.array_compact(F.array(*[F.when(shown, F.struct(F.lit(name).alias("name"), text.alias("text"))) for name, text, shown in entries])))


def order_pages(orders: DataFrame, customer_pages: DataFrame, contact_pages: DataFrame) -> DataFrame:
    """One complete page per current order, linked to the pages of its customer and contact.

    The page maps hold ``source_id`` and ``page_id``; contacts are keyed by e-mail address, trimmed and in
    lower case. ``orphans`` names the links that were given and found no page.
    """
    linked = resolve_relations(orders, {"customer": (customer_pages, F.col("customer_id")), "contact": (contact_pages, F.lower(strip_ws("contact_email")))})
    always = F.lit(True)
    title = F.when(F.coalesce(strip_ws("order_number"), F.lit("")) == "", F.lit(NO_TITLE)).otherwise(plain_text(orders, "order_number"))
    entries = [("order_number", title, always)]
    entries += [(flag, F.coalesce(F.col(flag), F.lit(False)).cast("string"), always) for flag in ("historical", "backorder_rescheduled")]
    entries += [(f, plain_text(orders, f), F.coalesce(strip_ws(F.col(f).cast("string")), F.lit("")) != "") for f in ORDER_PAGE_FIELDS]
    return linked.select(F.col("id").alias("order_id"), _text_map(entries).alias("properties"), F.col("customer").alias("customer_page"),
                         F.col("contact").alias("contact_page"), "orphans")


def written_pages(pages: DataFrame, job: str, *by: str) -> DataFrame:
    """Write pages or patches for the page store to a new folder, split ``by`` columns, and return them from there."""
    path = run_folder(pages.sparkSession, job)
    pages.write.partitionBy(*by).parquet(path)
    return pages.sparkSession.read.schema(pages.schema).parquet(path)


def _patch_text(df: DataFrame, field: str) -> Column:
    """A field as a patch holds it: numbers without trailing zeros, and '' for what counts as blank."""
    kind = df.schema[field].dataType.typeName()
    text = plain_text(df, field)
    if kind in ("decimal", "double"):
        number = F.col(field).cast("decimal(38,10)").cast("string")
        text = F.rtrim(F.rtrim(number, F.lit("0")), F.lit("."))
    return F.when(_compared(df, field) == "", F.lit("")).otherwise(text)


def _compared(df: DataFrame, field: str) -> Column:
    return canonical_text(F.unix_seconds(field) if df.schema[field].dataType.typeName() == "timestamp" else field)


def changed_fields(fresh: DataFrame, imported: DataFrame, fields: tuple[str, ...]) -> DataFrame:
    """``id, changes``: for records on both sides that differ, the changed fields with their new text."""
    old = imported.select("id", F.struct(*[_compared(imported, f).alias(f) for f in fields]).alias("_old"))
    new = fresh.select("id", F.struct(*[_compared(fresh, f).alias(f) for f in fields]).alias("_new"),
                       F.struct(*[_patch_text(fresh, f).alias(f) for f in fields]).alias("_text"))
    both = new.join(old, "id").filter(F.col("_new") != F.col("_old"))
    return both.select("id", _text_map([(f, F.col("_text")[f], F.col("_new")[f] != F.col("_old")[f]) for f in fields]).alias("changes"))


def page_patches(fresh: Mapping[str, DataFrame], imported: Mapping[str, DataFrame], pages: Mapping[str, DataFrame]) -> DataFrame:
    """Patches for the imported pages of orders, lines and fees, each with only the fields that changed.

    All three map an entity to its records; ``pages`` has the page of every imported record (``source_id``, ``page_id``).
    """
    parts = [changed_fields(fresh[entity], imported[entity], fields).join(pages[entity].withColumnRenamed("source_id", "id"), "id")
             .select(F.lit(entity).alias("entity"), "id", "page_id", "changes") for entity, fields in PATCH_FIELDS.items()]
    return reduce(DataFrame.unionByName, parts)
