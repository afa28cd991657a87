"""Syncing the order book into a page store: payloads, relations, import plans and the daily job.

Payloads are built with ``to_json`` over a struct of tagged properties (nulls are left
out), relations are left joins to id maps, and the daily job diffs the fresh state
against the last committed snapshot and writes every output to a new run folder, so a
rerun never overwrites what an earlier run, or a concurrent reader, is using.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import strip_ws
from orderlake.operators import sync as ops
from orderlake.operators.rollups import runs
from orderlake.plans.orderbook import current_fee_items, current_line_items, current_orders
from orderlake.session import prepare, run_folder
from orderlake.sources.tables import SCHEMAS, read_table

RICH_TEXT_LIMIT = 2000
# Pages archived in one run.
ARCHIVE_BATCH = 80
TITLE_PLACEHOLDER = "Untitled line"
# Fields whose change makes a page an update.
ORDER_SYNC_FIELDS = ("state", "fulfillment_date", "fulfillment_type", "net_terms", "historical", "subtotal", "total", "tax",
                     "fulfillment_fee", "customer_notes", "internal_notes", "invoice_notes", "line_items_count",
                     "opened_at_local", "confirmed_at_local", "completed_at_local", "cancelled_at_local",
                     "wms_sales_order_id", "accounting_invoice_id", "backorder_rescheduled", "location_name",
                     "location_address_line1", "location_address_city", "contact_name", "contact_email")
LINE_SYNC_FIELDS = ("product_name", "variant_name", "variant_sku", "variant_case_size", "variant_unit", "unit_quantity",
                    "unit_price", "subtotal", "total", "tax", "tax_rate", "stock_cost", "price_rule_type",
                    "price_rule_value", "customer_notes", "internal_notes", "invoice_notes")
FEE_SYNC_FIELDS = ("type", "description", "amount", "percentage")


# Page properties per entity: name, kind, and the fields that the value is made of.
PROPERTIES = {
    "order": (
        ("Order", "title", "order_number"), ("State", "select", "state"), ("Fulfillment", "select", "fulfillment_type"),
        ("Fulfillment date", "date", "fulfillment_date"), ("Net terms", "number", "net_terms"),
        ("Historical", "checkbox", "historical"), ("Subtotal", "number", "subtotal"), ("Total", "number", "total"),
        ("Tax", "number", "tax"), ("Fulfillment fee", "number", "fulfillment_fee"), ("Lines", "number", "line_items_count"),
        ("Opened", "date", "opened_at_local"), ("Confirmed", "date", "confirmed_at_local"),
        ("Completed", "date", "completed_at_local"), ("Cancelled", "date", "cancelled_at_local"),
        ("Customer notes", "rich_text", "customer_notes"), ("Internal notes", "rich_text", "internal_notes"),
        ("Invoice notes", "rich_text", "invoice_notes"), ("WMS order", "rich_text", "wms_sales_order_id"),
        ("Invoice", "rich_text", "accounting_invoice_id"), ("Backorder rescheduled", "checkbox", "backorder_rescheduled"),
        ("Location", "rich_text", "location_name"), ("Address", "rich_text", "location_address_line1"),
        ("Address line 2", "rich_text", "location_address_line2"), ("City", "rich_text", "location_address_city"),
        ("Region", "rich_text", "location_address_region_code"), ("Postal code", "rich_text", "location_address_postal_code"),
        ("Contact name", "rich_text", "contact_name"), ("Contact email", "rich_text", "contact_email"),
        ("Customer", "relation", "customer_page_id"), ("Contact", "relation", "contact_page_id")),
    "line": (
        ("Line", "title", "variant_sku", "product_name"), ("Product", "rich_text", "product_name"),
        ("Variant", "rich_text", "variant_name"), ("SKU", "rich_text", "variant_sku"),
        ("Case size", "number", "variant_case_size"), ("Unit", "rich_text", "variant_unit"),
        ("Quantity", "number", "unit_quantity"), ("Unit price", "number", "unit_price"), ("Subtotal", "number", "subtotal"),
        ("Total", "number", "total"), ("Tax", "number", "tax"), ("Tax rate", "number", "tax_rate"),
        ("Stock cost", "number", "stock_cost"), ("Price rule", "rich_text", "price_rule_type"),
        ("Price rule value", "rich_text", "price_rule_value"), ("Customer notes", "rich_text", "customer_notes"),
        ("Internal notes", "rich_text", "internal_notes"), ("Invoice notes", "rich_text", "invoice_notes"),
        ("Order", "relation", "order_page_id")),
    "fee": (
        ("Fee", "title", "description", "type"), ("Type", "select", "type"), ("Amount", "number", "amount"),
        ("Percentage", "number", "percentage"), ("Order", "relation", "order_page_id")),
}
FEE_TYPES = ("service", "fulfillment", "discount")


def _filled(c: str) -> Column:
    return F.when(F.coalesce(strip_ws(c), F.lit("")) != "", F.col(c).cast("string"))


def line_title(sku: Column, product: Column) -> Column:
    """'sku — product', else whichever is present, else a placeholder."""
    s = F.when(F.coalesce(strip_ws(sku), F.lit("")) != "", sku)
    p = F.when(F.coalesce(strip_ws(product), F.lit("")) != "", product)
    return F.coalesce(F.concat(s, F.lit(" — "), p), s, p, F.lit(TITLE_PLACEHOLDER))


def _title(entity: str) -> Column:
    if entity == "line":
        return line_title(F.col("variant_sku"), F.col("product_name"))
    return F.coalesce(_filled("description"), F.col("type")) if entity == "fee" else _filled("order_number")


def _value(kind: str, field: str) -> Column:
    """A field as a property value; text is cut to the page store's limit, and blank text is no value."""
    if kind == "number":
        return F.col(field).try_cast("double")
    if kind == "checkbox":
        return F.col(field).cast("boolean")
    return F.substring(_filled(field), 1, RICH_TEXT_LIMIT) if kind == "rich_text" else _filled(field)


def payload(df: DataFrame, entity: str, changed: Column | None = None) -> Column:
    """The page properties of each row of ``df`` as JSON; fields that ``df`` lacks are left out.

    A full payload leaves out properties without a value. With ``changed``, an array of field names,
    it is a patch: it holds the properties made of those fields, and one that lost its value has a
    type and nothing else.
    """
    props = []
    for name, kind, *fields in PROPERTIES[entity]:
        if not set(fields) <= set(df.columns):
            continue
        value = _title(entity) if kind == "title" else _value(kind, fields[0])
        if (entity, kind) == ("fee", "select"):
            value = F.when(value.isin(*FEE_TYPES), value)
        shown = value.isNotNull() if changed is None else F.arrays_overlap(changed, F.array(*map(F.lit, fields)))
        props.append(F.when(shown, F.struct(F.lit(kind).alias("type"), value.alias(kind))).alias(name))
    return F.to_json(F.struct(*props))


def entity_pages(df: DataFrame, entity: str) -> DataFrame:
    """``entity, source_id, payload`` for the current records of one entity."""
    return df.select(F.lit(entity).alias("entity"), F.col("id").alias("source_id"), payload(df, entity).alias("payload"))


def build_property_pages(orders: DataFrame, lines: DataFrame, fees: DataFrame) -> DataFrame:
    """Page payloads for current orders, live lines and fees, one row per record."""
    return (entity_pages(orders, "order").unionByName(entity_pages(lines, "line"))
            .unionByName(entity_pages(fees, "fee")))


def resolve_relations(df: DataFrame, relations: Mapping[str, tuple[DataFrame, Column]],
                      blank_is_orphan: bool = False) -> DataFrame:
    """Map foreign keys to target page ids through id maps; unresolved rows stay, flagged.

    ``relations`` maps an output column to (id map with source_id and page_id, key
    expression on ``df``). ``orphans`` lists the relations that did not resolve; a blank
    key counts as an orphan only when ``blank_is_orphan``.
    """
    out, flags = df, []
    for name, (id_map, key) in relations.items():
        m = id_map.select(F.col("source_id").alias(f"_k_{name}"), F.col("page_id").alias(name))
        out = out.withColumn(f"_key_{name}", key)
        out = out.join(m, out[f"_key_{name}"] == m[f"_k_{name}"], "left").drop(f"_k_{name}")
        blank = F.coalesce(strip_ws(F.col(f"_key_{name}")), F.lit("")) == ""
        unresolved = F.col(name).isNull() & (F.lit(True) if blank_is_orphan else ~blank)
        flags.append(F.when(unresolved, F.lit(name)))
        out = out.withColumn(f"_orphan_{name}", unresolved).drop(f"_key_{name}")
    names = list(relations)
    out = out.withColumn("orphans", F.array_compact(F.array(*[
        F.when(F.col(f"_orphan_{n}"), F.lit(n)) for n in names])))
    return out.drop(*[f"_orphan_{n}" for n in names])


def related_state(state: Mapping[str, DataFrame], id_maps: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Orders, lines and fees with the page ids of the records they point to, and their ``orphans``.

    ``id_maps`` has the maps of ``order``, ``customer`` and ``contact``; contacts are keyed by their
    e-mail address, trimmed and in lower case. A fee always belongs to an order.
    """
    email = F.lower(strip_ws("contact_email"))
    to_order = {"order_page_id": (id_maps["order"], F.col("order_id"))}
    return {"order": resolve_relations(state["order"], {"customer_page_id": (id_maps["customer"], F.col("customer_id")),
                                                        "contact_page_id": (id_maps["contact"], email)}),
            "line": resolve_relations(state["line"], to_order),
            "fee": resolve_relations(state["fee"], to_order, blank_is_orphan=True)}


def pending_rows(df: DataFrame, done: DataFrame, key: str = "source_id") -> DataFrame:
    """Rows not yet imported or archived, so a rerun resumes where the last stopped."""
    return df.join(done.select(F.col("source_id").alias(key)).distinct(), key, "left_anti")


def import_plan(pages: DataFrame, id_map: DataFrame, relations: DataFrame | None = None) -> DataFrame:
    """A bulk import's dry run: every record marked skip (already mapped) or create, with payload.

    ``relations`` optionally carries (entity, source_id, orphans) from ``resolve_relations``.
    """
    mapped = id_map.select(F.col("source_id"), F.lit(True).alias("_mapped")).distinct()
    j = pages.join(mapped, "source_id", "left")
    if relations is not None:
        j = j.join(relations.select("entity", "source_id", "orphans"), ["entity", "source_id"], "left")
    else:
        j = j.withColumn("orphans", F.array().cast("array<string>"))
    return j.select("entity", "source_id",
                    F.when(F.col("_mapped").isNotNull(), F.lit("skip")).otherwise(F.lit("create")).alias("action"),
                    F.coalesce("orphans", F.array().cast("array<string>")).alias("orphans"), "payload")


def archiving_runs(duplicates: DataFrame, archived: DataFrame | None = None, size: int = ARCHIVE_BATCH) -> DataFrame:
    """Surplus pages in numbered archiving runs, by key and then oldest first.

    Pages in ``archived`` (``page_id``) are left out, so a rerun goes on with what is left.
    """
    left = duplicates.select("page_id", "key", "created_time")
    if archived is not None:
        left = pending_rows(left, archived.select(F.col("page_id").alias("source_id")), "page_id").select(left.columns)
    return runs(left, ["key", "created_time", "page_id"], size)


def current_state(spark: SparkSession, base: str) -> dict[str, DataFrame]:
    """Fresh typed state of orders, live lines and fees from the landed histories."""
    prepare(spark)
    o, ln, f, a = (read_table(spark, base, n) for n in ("order_versions", "line_versions", "fee_versions",
                                                         "attribute_versions"))
    return {"order": current_orders(o, a), "line": current_line_items(ln, o), "fee": current_fee_items(f)}


SYNC_FIELDS = {"order": ORDER_SYNC_FIELDS, "line": LINE_SYNC_FIELDS, "fee": FEE_SYNC_FIELDS}


def write_snapshot_csv(df: DataFrame, path: str) -> None:
    """A headed CSV snapshot of a state (all values as text)."""
    (df.select(*[F.col(c).cast("string") for c in df.columns]).write.option("header", True).option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False).csv(path))


def write_changeset(changes: DataFrame, path: str) -> None:
    """One JSON dataset per entity and change type."""
    changes.write.partitionBy("entity", "change_type").json(path)


def _committed_runs(spark: SparkSession, root: str) -> list[str]:
    from orderlake.streaming.dimension_sync import _fs
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    runs = [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]
    done = [r for r in runs if fs.exists(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(
        f"{root}/{r}/_COMMITTED"))]
    return sorted(done)


def _kept(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def daily_sync(spark: SparkSession, fresh: Mapping[str, DataFrame], state_root: str,
               run_id: str | None = None, imported: Mapping[str, DataFrame] | None = None) -> DataFrame:
    """Diff fresh state against the last committed run, scan ghosts, write change files, advance.

    A run folder holds the change files, patches for updated pages (only the changed fields),
    the new snapshot (Parquet and a CSV copy) and the id map; it becomes the baseline only once its commit marker is written, after all
    outputs. Run folders are numbered, so the baseline is the last run whatever its id.
    ``imported`` holds, per entity, the pages that the target has acknowledged since
    (``source_id``, ``page_id``); a record stays new until its page is among them.
    Returns the per-entity counts of the run.
    """
    run_id = run_id or f"{uuid.uuid4().hex}"
    previous = _committed_runs(spark, state_root)
    number = int(previous[-1].split("-")[1]) + 1 if previous else 1
    run = f"{state_root}/run-{number:09d}-{run_id}"
    summaries, changes = [], []
    for entity, df in fresh.items():
        fields = SYNC_FIELDS.get(entity, tuple(c for c in df.columns if c != "id"))
        df.select("id", *[F.col(c).cast("string").alias(c) for c in fields]).write.parquet(f"{run}/snapshot/{entity}")
        snap = spark.read.parquet(f"{run}/snapshot/{entity}")
        if previous:
            last = f"{state_root}/{previous[-1]}"
            base = spark.read.parquet(f"{last}/snapshot/{entity}")
            id_map = spark.read.parquet(f"{last}/id_map/{entity}")
        else:
            base = snap.limit(0)
            id_map = snap.select(F.col("id").alias("source_id"), F.col("id").alias("page_id")).limit(0)
        if imported and entity in imported:
            # Each step below reads the id map, so both are worked out once and kept.
            pages_now = _kept(imported[entity].select("source_id", "page_id"), f"{run}/acknowledged/{entity}")
            id_map = _kept(id_map.join(pages_now, "source_id", "left_anti").unionByName(pages_now), f"{run}/mapped/{entity}")
        diff = ops.snapshot_diff(snap, base, id_map, fields)
        ghosts = ops.ghost_keys(id_map, snap)
        # The diff is computed once and written; the change files, counts and id map are
        # all read from that table.
        (diff.select(F.lit(entity).alias("entity"), F.col("id").alias("source_id"), "change_type", "changed_fields")
         .unionByName(ghosts.select(F.lit(entity).alias("entity"), "source_id", F.lit("ghost").alias("change_type"),
                                    F.array().cast("array<string>").alias("changed_fields")))
         .write.parquet(f"{run}/diff/{entity}"))
        done = spark.read.parquet(f"{run}/diff/{entity}")
        changes.append(done)
        summaries.append(ops.sync_counts(done, entity))
        write_snapshot_csv(snap, f"{run}/snapshot_csv/{entity}")
        if entity in PROPERTIES:
            updated = (done.filter(F.col("change_type") == "updated").select("source_id", "changed_fields")
                       .join(id_map, "source_id").join(snap.withColumnRenamed("id", "source_id"), "source_id"))
            (updated.select("source_id", "page_id", payload(snap, entity, F.col("changed_fields")).alias("payload"))
             .write.json(f"{run}/patches/{entity}"))
        gone = done.filter(F.col("change_type") == "ghost").select("source_id")
        id_map.join(gone, "source_id", "left_anti").write.parquet(f"{run}/id_map/{entity}")
    all_changes = changes[0]
    for c in changes[1:]:
        all_changes = all_changes.unionByName(c)
    write_changeset(all_changes, f"{run}/changes")
    summary = summaries[0]
    for s in summaries[1:]:
        summary = summary.unionByName(s)
    summary.write.parquet(f"{run}/summary")
    spark.createDataFrame([(run_id,)], "run string").write.text(f"{run}/_COMMITTED")
    return spark.read.parquet(f"{run}/summary")


def copy_counted(df: DataFrame, path: str) -> int:
    """Copy a table to ``path`` and return how many rows were read, counted while they are copied."""
    seen = Observation()
    df.observe(seen, F.count(F.lit(1)).alias("rows")).write.parquet(path)
    return seen.get["rows"]


def row_count_drift(source_rows: Mapping[str, int], copies: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows in the source, rows in its copy, and the difference."""
    parts = [copy.agg(F.count(F.lit(1)).alias("copy_rows")).select(
        F.lit(name).alias("table"), F.lit(source_rows[name]).cast("long").alias("source_rows"), "copy_rows") for name, copy in copies.items()]
    return reduce(DataFrame.unionByName, parts).withColumn("difference", F.col("copy_rows") - F.col("source_rows"))


# ---------------------------------------------------------------- jobs over landed tables

def run_build_property_pages(spark: SparkSession, base: str) -> DataFrame:
    s = current_state(spark, base)
    return build_property_pages(s["order"], s["line"], s["fee"])


def run_row_count_drift(spark: SparkSession, base: str) -> DataFrame:
    """Copy the order, line, fee and customer histories, counting on the way, and compare with what arrived."""
    prepare(spark)
    root = run_folder(spark, "history_copy")
    names = ("order_versions", "line_versions", "fee_versions", "customer_versions")
    counts = {n: copy_counted(read_table(spark, base, n), f"{root}/{n}") for n in names}
    return row_count_drift(counts, {n: spark.read.schema(SCHEMAS[n]).parquet(f"{root}/{n}") for n in names})
