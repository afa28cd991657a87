"""Current state of the order book, rebuilt from append-only version histories.

Each job reads the landed history tables, keeps the newest version of every record,
drops lines that a later order edit removed (ghosts) where the question needs it, and
rolls the result up. Plans shuffle on record ids and order ids only; the hot customer
and hot variant never become a partitioning key.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlake.functions.text import allowed, clean_enum, plain_number, strip_ws
from orderlake.functions.values import (cents_to_money, json_text, json_true, local_iso,
                                        money_sum_to_double, sales_order_id)
from orderlake.operators.versions import (BY_SYNC, BY_UPDATE, latest_attributes, latest_of,
                                          latest_version, live_children, pivot_attributes)
from orderlake.session import prepare
from orderlake.sources.tables import read_table

ORDER_STATES = ("open", "confirmed", "complete", "cancelled", "draft")
FULFILLMENT_TYPES = ("delivery", "pickup")
CLOSED_STATES = ("cancelled", "draft")
LOCAL_ZONE = "Australia/Sydney"

# Customer attribute keys carried into the customer table.
CUSTOMER_ATTRIBUTE_KEYS = ("pallet-account-number", "delivery-method", "delivery-timing",
                           "notes", "pallet-status", "accounting-customer-id")
# Order attribute keys carried into the order table.
ORDER_ATTRIBUTE_KEYS = ("wms-sales-order-id", "accounting-invoice-id", "backorder-rescheduled")

ORDER_COLUMNS = ("id", "updated_at", "synced_at", "order_number", "state", "fulfillment_date",
                 "fulfillment_type", "net_terms", "historical", "customer_id", "contact_id",
                 "contact_name", "contact_email", "location_id", "location_name",
                 "location_address_line1", "location_address_line2", "location_address_line3",
                 "location_address_city", "location_address_region",
                 "location_address_region_code", "location_address_postal_code",
                 "location_address_country_code", "customer_notes", "internal_notes",
                 "invoice_notes", "line_items_count", "opened_at", "confirmed_at",
                 "completed_at", "cancelled_at")
ORDER_TIMES = ("opened_at", "confirmed_at", "completed_at", "cancelled_at")


def month_of(c) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


def open_state(c: str = "state") -> F.Column:
    """Not cancelled or draft, compared trimmed and lower-cased."""
    return ~clean_enum(c).isin(*CLOSED_STATES)


def _order_amounts(lines: DataFrame, fees: DataFrame, amount_cols: Sequence[str]) -> DataFrame:
    """Latest lines and latest fees stacked as one amount stream keyed by order id."""
    ll = latest_of(lines, ["order_id", *amount_cols]).select(
        "order_id", "synced_at", F.lit("line").alias("kind"), *amount_cols)
    ff = latest_of(fees, ["order_id", "total_amount"]).select(
        "order_id", F.lit(None).cast("timestamp").alias("synced_at"), F.lit("fee").alias("kind"),
        *[(F.col("total_amount") if c == "total_amount" else F.lit(0).cast("bigint")).alias(c)
          for c in amount_cols])
    return ll.unionByName(ff)


def _live_amounts(orders: DataFrame, lines: DataFrame, fees: DataFrame,
                  amount_cols: Sequence[str], how: str = "inner") -> DataFrame:
    """Orders joined once to their live lines and their fees (fees have no ghost filter)."""
    amounts = _order_amounts(lines, fees, amount_cols).withColumnRenamed("order_id", "_oid")
    cond = ((amounts["_oid"] == orders["order_id"])
            & ((amounts["kind"] == "fee") | (amounts["synced_at"] >= orders["order_updated_at"])))
    return orders.join(amounts, cond, how)


def monthly_totals(orders: DataFrame, lines: DataFrame, fees: DataFrame) -> DataFrame:
    """Per fulfilment month: orders with live lines or fees, their line, fee and grand totals.

    Cancelled, draft and undated orders are left out. Lines and fees are summed per order
    before the monthly roll-up, so a fee is never counted once per line.
    """
    o = (latest_of(orders, ["state", "fulfillment_date"])
         .filter(open_state() & F.col("fulfillment_date").isNotNull())
         .select(F.col("id").alias("order_id"), F.col("updated_at").alias("order_updated_at"),
                 month_of("fulfillment_date").alias("month")))
    j = _live_amounts(o, lines, fees, ["total_amount"])
    per_order = j.groupBy("order_id", "month").agg(
        F.sum(F.when(F.col("kind") == "line", F.col("total_amount"))).alias("li"),
        F.sum(F.when(F.col("kind") == "fee", F.col("total_amount"))).alias("fee"))
    per_order = per_order.select("month", F.coalesce("li", F.lit(0)).alias("li"),
                                 F.coalesce("fee", F.lit(0)).alias("fee"))
    m = per_order.groupBy("month").agg(F.count(F.lit(1)).alias("order_count"),
                                       F.sum("li").alias("li"), F.sum("fee").alias("fee"))
    return m.select("month", "order_count", money_sum_to_double("li").alias("li_total_aud"),
                    money_sum_to_double("fee").alias("fee_total_aud"),
                    money_sum_to_double(F.col("li") + F.col("fee")).alias("total_aud"))


def order_rollup(orders: DataFrame, lines: DataFrame, fees: DataFrame) -> DataFrame:
    """Per current order in any state: live line sums and fees against the header total."""
    o = latest_of(orders, ["total_amount"]).select(F.col("id").alias("order_id"),
                                                   F.col("updated_at").alias("order_updated_at"),
                                                   F.col("total_amount").alias("header_cents"))
    cols = ["subtotal_amount", "tax_amount", "total_amount"]
    j = _live_amounts(o, lines, fees, cols, how="left")
    line = F.col("kind") == "line"
    sums = j.groupBy("order_id", "header_cents").agg(
        F.sum(F.when(line, F.col("subtotal_amount"))).alias("ls"),
        F.sum(F.when(line, F.col("tax_amount"))).alias("lt"),
        F.sum(F.when(line, F.col("total_amount"))).alias("ltot"),
        F.sum(F.when(F.col("kind") == "fee", F.col("total_amount"))).alias("fees"))

    def z(c):
        return F.coalesce(F.col(c), F.lit(0))

    return sums.select(
        "order_id", cents_to_money(z("ls")).alias("lines_subtotal"),
        cents_to_money(z("lt")).alias("lines_tax"), cents_to_money(z("ltot")).alias("lines_total"),
        cents_to_money(z("fees")).alias("fees_total"),
        cents_to_money(z("ltot") + z("fees")).alias("order_total"),
        cents_to_money("header_cents").alias("header_total"))


MONTH_ORDER_COLUMNS = ("order_number", "state", "fulfillment_date", "total_amount", "location_name")
LINE_TOTAL_COLUMNS = ("order_id", "total_amount")


def _month_orders(orders: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders (latest by content time) due in [first, last], not cancelled or draft."""
    return (latest_of(orders, MONTH_ORDER_COLUMNS, order_by=BY_UPDATE)
            .filter(F.col("fulfillment_date").between(F.lit(first), F.lit(last)) & open_state())
            .select(F.col("id").alias("order_id"), "order_number",
                    F.col("location_name").alias("customer"),
                    F.col("updated_at").alias("order_updated_at"),
                    F.col("total_amount").alias("order_cents")))


def _filtered_lines(lines: DataFrame, o: DataFrame) -> DataFrame:
    """Line rows synced at or after their order's latest edit, then newest per line id."""
    lines = lines.select("id", *BY_SYNC, *LINE_TOTAL_COLUMNS)
    kept = lines.join(o.select(F.col("order_id").alias("_oid"), "order_updated_at"),
                      lines["order_id"] == F.col("_oid"))
    kept = kept.filter(F.col("synced_at") >= F.col("order_updated_at")).drop("_oid")
    return latest_version(kept, order_by=BY_SYNC)


def ghost_audit(orders: DataFrame, lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """Orders of a period whose header total disagrees with all their lines.

    Compares the line totals with and without removed lines; the largest original gap
    comes first.
    """
    o = _month_orders(orders, first, last)
    all_l = (latest_of(lines, LINE_TOTAL_COLUMNS, order_by=BY_UPDATE).groupBy("order_id")
             .agg(F.count(F.lit(1)).alias("all_n"), F.sum("total_amount").alias("all_c")))
    filt = (_filtered_lines(lines, o).groupBy("order_id")
            .agg(F.count(F.lit(1)).alias("f_n"), F.sum("total_amount").alias("f_c")))
    j = o.join(all_l, "order_id", "left").join(filt, "order_id", "left")
    j = j.filter(F.col("order_cents") != F.coalesce(F.col("all_c"), F.lit(0)))
    out = j.select(
        "order_id", "order_number", "customer",
        money_sum_to_double("order_cents").alias("order_total"),
        F.col("all_n").alias("all_li_count"),
        money_sum_to_double("all_c").alias("all_li_total"),
        F.col("f_n").alias("filtered_li_count"),
        money_sum_to_double("f_c").alias("filtered_li_total"),
        money_sum_to_double(F.coalesce("f_c", F.lit(0)) - F.col("order_cents")).alias("remaining_diff"),
        F.abs(F.col("order_cents") - F.coalesce("all_c", F.lit(0))).alias("_gap"))
    return out.orderBy(F.col("_gap").desc(), "order_id").drop("_gap")


def ghost_audit_totals(orders: DataFrame, lines: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """One row for all orders of a period: header total against the total of live lines."""
    o = _month_orders(orders, first, last)
    rows = (o.select(F.lit(True).alias("is_order"), F.col("order_cents").alias("cents"))
            .unionByName(_filtered_lines(lines, o).select(
                F.lit(False).alias("is_order"), F.col("total_amount").alias("cents"))))
    agg = rows.agg(F.count_if("is_order").alias("order_count"),
                   F.sum(F.when(F.col("is_order"), F.col("cents"))).alias("o_c"),
                   F.sum(F.when(~F.col("is_order"), F.col("cents"))).alias("f_c"),
                   F.count_if(~F.col("is_order")).alias("filtered_li_count"))
    return agg.select(
        "order_count", money_sum_to_double("o_c").alias("order_level_total"),
        money_sum_to_double("f_c").alias("filtered_li_total"), "filtered_li_count")


def current_orders(orders: DataFrame, attrs: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Latest version of every order, typed, with local times and three order attributes."""
    o = latest_version(orders)
    piv = latest_attributes(attrs, "order", ORDER_ATTRIBUTE_KEYS, raw=True)
    piv = piv.select(F.col("owner_id").alias("_owner"),
                     sales_order_id("`wms-sales-order-id`").alias("wms_sales_order_id"),
                     json_text("`accounting-invoice-id`").alias("accounting_invoice_id"),
                     json_true("`backorder-rescheduled`").alias("backorder_rescheduled"))
    cols = []
    for c in ORDER_COLUMNS:
        if c == "state":
            cols.append(allowed(c, ORDER_STATES).alias(c))
        elif c == "fulfillment_type":
            cols.append(allowed(c, FULFILLMENT_TYPES).alias(c))
        else:
            cols.append(F.col(c))
    money = [cents_to_money(f"{m}_amount").alias(m)
             for m in ("subtotal", "total", "tax", "fulfillment_fee")]
    local = [local_iso(t, zone).alias(f"{t}_local") for t in ORDER_TIMES]
    typed = o.select(*cols, *money, *local)
    j = typed.join(piv, typed["id"] == piv["_owner"], "left").drop("_owner")
    return j.withColumn("backorder_rescheduled",
                        F.coalesce(F.col("backorder_rescheduled"), F.lit(False)))


LINE_OUTPUT = ("id", "order_id", "product_id", "variant_id", "product_name", "variant_name",
               "variant_sku", "variant_case_size", "variant_unit")


def current_line_items(lines: DataFrame, orders: DataFrame) -> DataFrame:
    """Live order lines: newest version of each line, ghosts left out, typed."""
    live = live_children(latest_version(lines), latest_of(orders, []))
    return live.select(
        *LINE_OUTPUT, plain_number("unit_quantity").alias("unit_quantity"),
        *[cents_to_money(f"{m}_amount").alias(m)
          for m in ("unit_price", "subtotal", "total", "tax", "stock_cost")],
        plain_number("tax_rate").alias("tax_rate"), "price_rule_type", "price_rule_value",
        "customer_notes", "internal_notes", "invoice_notes", "updated_at", "synced_at")


def current_fee_items(fees: DataFrame) -> DataFrame:
    """Newest version of every fee line; the amount is its subtotal. No ghost filter."""
    return latest_version(fees).select(
        "id", "order_id", "type", strip_ws("description").alias("description"),
        cents_to_money("subtotal_amount").alias("amount"), "percentage", "inserted_at",
        "updated_at", "synced_at")


def product_catalog(variants: DataFrame) -> DataFrame:
    """Every variant's newest version with its product fields and image links as one text."""
    return latest_version(variants).select(
        F.col("id").alias("variant_id"), "product_id", "sku", F.col("name").alias("variant_name"),
        "case_size", "unit", "lead_days", "product_name", "product_status",
        F.array_join("image_urls", ", ").alias("image_urls"))


def current_customers(customers: DataFrame, attrs: DataFrame,
                      keys: Sequence[str] = CUSTOMER_ATTRIBUTE_KEYS) -> DataFrame:
    """Newest version of every customer with customer attributes as columns."""
    return pivot_attributes(latest_version(customers), attrs, "customer", keys)


CONTACT_COLUMNS = ("customer_id", "contact_name", "contact_email")


def current_contacts(orders: DataFrame) -> DataFrame:
    """Contacts rebuilt from the contact fields carried on order versions."""
    rows = orders.filter(F.col("contact_id").isNotNull())
    return latest_of(rows, CONTACT_COLUMNS, "contact_id").select(
        "contact_id", "customer_id", "contact_name",
        F.lower(strip_ws("contact_email")).alias("contact_email"))


LOCATION_FIELDS = ("location_name", "location_address_line1", "location_address_line2",
                   "location_address_line3", "location_address_city",
                   "location_address_region_code", "location_address_postal_code",
                   "location_address_country_code")
LOCATION_NAMES = ("location_name", "line1", "line2", "line3", "city", "region_code",
                  "postal_code", "country_code")


def distinct_locations(orders: DataFrame) -> DataFrame:
    """A delivery location table keyed by a hash of the address fields of current orders."""
    o = latest_of(orders, LOCATION_FIELDS).select(
        *[F.coalesce(F.col(c), F.lit("")).alias(n) for c, n in zip(LOCATION_FIELDS, LOCATION_NAMES)])
    g = o.groupBy(*LOCATION_NAMES).agg(F.count(F.lit(1)).alias("order_count"))
    key = F.sha2(F.concat_ws("|", *[F.col(n) for n in LOCATION_NAMES]), 256)
    return g.select(key.alias("location_key"), *LOCATION_NAMES, "order_count")


def monthly_volume(orders: DataFrame, lines: DataFrame) -> DataFrame:
    """Per fulfilment month: current orders, their distinct lines (ghosts included), ratio."""
    o = (latest_of(orders, ["fulfillment_date"]).filter(F.col("fulfillment_date").isNotNull())
         .select(F.col("id").alias("order_id"), month_of("fulfillment_date").alias("month")))
    ln = latest_of(lines, ["order_id"]).select("order_id", F.col("id").alias("line_id"))
    per_order = (o.join(ln, "order_id", "left").groupBy("order_id", "month")
                 .agg(F.count("line_id").alias("n")))
    m = per_order.groupBy("month").agg(F.count(F.lit(1)).alias("orders"),
                                       F.sum("n").alias("lines"))
    return m.select("month", "orders", "lines",
                    F.round(F.col("lines") / F.col("orders"), 2).alias("lines_per_order"))


def archive_split(orders: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Label current orders 'archive' (completed before ``cutoff``) or 'active'."""
    o = latest_of(orders, ["state", "completed_at"])
    archive = (clean_enum("state") == "complete") & (F.col("completed_at") < F.lit(cutoff))
    return o.select(F.col("id").alias("order_id"), "state", "completed_at",
                    F.when(archive, F.lit("archive")).otherwise(F.lit("active")).alias("segment"))


def write_segments(df: DataFrame, path: str) -> None:
    """Write each segment to its own folder under ``path`` (``segment=archive`` / ``=active``)."""
    df.write.mode("errorifexists").partitionBy("segment").parquet(path)


CHANGE_FIELDS = ("state", "fulfillment_date", "total_amount", "customer_id", "customer_notes")


def _as_text(c: str) -> F.Column:
    col = F.col(c)
    return col.cast("string")


def change_log(orders: DataFrame, fields: Sequence[str] = CHANGE_FIELDS) -> DataFrame:
    """Audit trail of field changes across an order's distinct versions.

    One row per version after the first and per field whose value differs null-safely
    from the previous version's; values as text exactly as stored.
    """
    from pyspark.sql import Window
    v = orders.select("id", "updated_at", "synced_at", *[_as_text(c).alias(c) for c in fields]).distinct()
    w = Window.partitionBy("id").orderBy("updated_at", "synced_at", *fields)
    prev = v.select("id", "updated_at", *fields,
                    F.row_number().over(w).alias("_n"),
                    *[F.lag(c).over(w).alias(f"_prev_{c}") for c in fields])
    changes = F.array(*[
        F.when(~F.col(c).eqNullSafe(F.col(f"_prev_{c}")),
               F.struct(F.lit(c).alias("field"), F.col(f"_prev_{c}").alias("old_value"),
                        F.col(c).alias("new_value")))
        for c in fields])
    out = prev.filter(F.col("_n") > 1).select(
        F.col("id").alias("order_id"), F.col("updated_at").alias("changed_at"),
        F.explode(F.array_compact(changes)).alias("c"))
    return out.select("order_id", "changed_at", "c.field", "c.old_value", "c.new_value")


HISTORY_TABLES = ("order_versions", "line_versions", "fee_versions", "customer_versions",
                  "variant_versions", "attribute_versions")


def history_profile(tables: dict[str, DataFrame], attrs: DataFrame) -> DataFrame:
    """Rows, distinct records and mean versions per history table and per attribute key."""
    parts = []
    for name, df in tables.items():
        parts.append(df.agg(F.count(F.lit(1)).alias("total_rows"),
                            F.count_distinct("id").alias("distinct_records"))
                     .select(F.lit(name).alias("scope"), "*"))
    by_key = attrs.groupBy("type", "key").agg(F.count(F.lit(1)).alias("total_rows"),
                                              F.count_distinct("id").alias("distinct_records"))
    parts.append(by_key.select(
        F.concat(F.lit("attribute:"), F.col("type"), F.lit(":"), F.col("key")).alias("scope"),
        "total_rows", "distinct_records"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("mean_versions",
                          F.round(F.try_divide(F.col("total_rows"), F.col("distinct_records")), 2))


# ---------------------------------------------------------------- jobs over landed tables

MARCH_2026 = (dt.date(2026, 3, 1), dt.date(2026, 3, 31))
ARCHIVE_AS_OF = dt.date(2026, 3, 31)


def _t(spark: SparkSession, base: str, name: str) -> DataFrame:
    prepare(spark)
    return read_table(spark, base, name)


def run_monthly_totals(spark: SparkSession, base: str) -> DataFrame:
    return monthly_totals(_t(spark, base, "order_versions"), _t(spark, base, "line_versions"),
                          _t(spark, base, "fee_versions"))


def run_order_rollup(spark: SparkSession, base: str) -> DataFrame:
    return order_rollup(_t(spark, base, "order_versions"), _t(spark, base, "line_versions"),
                        _t(spark, base, "fee_versions"))


def run_ghost_audit(spark: SparkSession, base: str) -> DataFrame:
    return ghost_audit(_t(spark, base, "order_versions"), _t(spark, base, "line_versions"),
                       *MARCH_2026)


def run_ghost_audit_totals(spark: SparkSession, base: str) -> DataFrame:
    return ghost_audit_totals(_t(spark, base, "order_versions"), _t(spark, base, "line_versions"),
                              *MARCH_2026)


def run_current_orders(spark: SparkSession, base: str) -> DataFrame:
    return current_orders(_t(spark, base, "order_versions"), _t(spark, base, "attribute_versions"))


def run_current_line_items(spark: SparkSession, base: str) -> DataFrame:
    return current_line_items(_t(spark, base, "line_versions"), _t(spark, base, "order_versions"))


def run_current_fee_items(spark: SparkSession, base: str) -> DataFrame:
    return current_fee_items(_t(spark, base, "fee_versions"))


def run_product_catalog(spark: SparkSession, base: str) -> DataFrame:
    return product_catalog(_t(spark, base, "variant_versions"))


def run_current_customers(spark: SparkSession, base: str) -> DataFrame:
    return current_customers(_t(spark, base, "customer_versions"),
                             _t(spark, base, "attribute_versions"))


def run_current_contacts(spark: SparkSession, base: str) -> DataFrame:
    return current_contacts(_t(spark, base, "order_versions"))


def run_distinct_locations(spark: SparkSession, base: str) -> DataFrame:
    return distinct_locations(_t(spark, base, "order_versions"))


def run_monthly_volume(spark: SparkSession, base: str) -> DataFrame:
    return monthly_volume(_t(spark, base, "order_versions"), _t(spark, base, "line_versions"))


def run_archive_split(spark: SparkSession, base: str) -> DataFrame:
    """Label orders, write the two segments to separate folders and read them back."""
    from orderlake.functions.calendar import months_before
    from orderlake.session import run_folder
    cutoff_day = months_before(ARCHIVE_AS_OF, 6)
    cutoff = dt.datetime(cutoff_day.year, cutoff_day.month, cutoff_day.day, tzinfo=dt.timezone.utc)
    df = archive_split(_t(spark, base, "order_versions"), cutoff)
    path = run_folder(spark, "archive_split")
    write_segments(df, path)
    return spark.read.schema("order_id string, state string, completed_at timestamp, "
                             "segment string").parquet(path)


def run_change_log(spark: SparkSession, base: str) -> DataFrame:
    return change_log(_t(spark, base, "order_versions"))


def run_history_profile(spark: SparkSession, base: str) -> DataFrame:
    tables = {n: _t(spark, base, n) for n in HISTORY_TABLES}
    return history_profile(tables, tables["attribute_versions"])


def run_order_history_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Land the order, line and fee extracts in fresh history tables and read orders back."""
    from orderlake.session import run_folder
    from orderlake.sources.history import MONTH, ingest_order_history, read_history
    from orderlake.sources.tables import SCHEMAS, table_path
    prepare(spark)
    root = run_folder(spark, "order_history")
    names = ("order_versions", "line_versions", "fee_versions")
    results = ingest_order_history(spark, {n: table_path(base, n) for n in names}, root)
    # Rejected files are reported beside the tables; the good ones are loaded.
    report = [(r.table, r.path, r.accepted, r.problems) for r in results]
    spark.createDataFrame(report, "table string, path string, accepted boolean, problems array<string>").write.json(f"{root}/load_report")
    if not any(r.accepted for r in results if r.table == "order_versions"):
        return spark.createDataFrame([], f"{SCHEMAS['order_versions']}, {MONTH} string")
    return read_history(spark, f"{root}/order_versions", "order_versions")
