"""Column expressions for money, JSON attribute values and local times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import col

MONEY = "decimal(18,2)"


def cents_to_money(c) -> Column:
    """Integer cents as an exact decimal amount (null kept)."""
    return (col(c).cast("decimal(20,0)") / F.lit(100)).cast(MONEY)


def money_sum_to_double(cents_sum) -> Column:
    """A sum of cents as currency units rounded to 2 places, as double."""
    return F.round((col(cents_sum).cast("decimal(38,0)") / F.lit(100)).cast("double"), 2)


def json_text(c) -> Column:
    """The text of a JSON value.

    A JSON string gives its content without quotes or escapes, a number or boolean its
    literal text, an object or array its JSON text; JSON null or unparseable text gives null.
    """
    value = F.try_parse_json(col(c))
    kind = F.schema_of_variant(value)
    return (F.when(kind == "STRING", F.try_variant_get(value, "$", "string"))
            .when(kind != "VOID", F.regexp_replace(col(c), r"^[ \t\r\n]+|[ \t\r\n]+$", "")))


def json_is_object(c) -> Column:
    return F.schema_of_variant(F.try_parse_json(col(c))).startswith("OBJECT")


def sales_order_id(c) -> Column:
    """The warehouse sales order id of a link value.

    Links are written as ``{"sales_order": {"id", "uuid"}}``; older ones hold a bare scalar.
    """
    v = F.try_parse_json(col(c))
    return F.when(F.schema_of_variant(v).startswith("OBJECT"),
                  F.try_variant_get(v, "$.sales_order.id", "string")
                  ).otherwise(F.try_variant_get(v, "$", "string"))


def json_true(c) -> Column:
    """True for JSON true or the JSON string 'true' in any case; false otherwise."""
    return F.coalesce(F.lower(json_text(c)) == "true", F.lit(False))


def local_iso(c, zone: str) -> Column:
    """An instant as local 'yyyy-MM-ddTHH:mm:ss+hh:mm' text with the offset valid then."""
    ts = col(c)
    local = F.from_utc_timestamp(ts, zone)
    offset = F.unix_seconds(local) - F.unix_seconds(ts)
    sign = F.when(offset < 0, F.lit("-")).otherwise(F.lit("+"))
    mag = F.abs(offset)
    hh = F.lpad((mag / 3600).cast("int").cast("string"), 2, "0")
    mm = F.lpad(((mag % 3600) / 60).cast("int").cast("string"), 2, "0")
    text = F.concat(F.date_format(local, "yyyy-MM-dd'T'HH:mm:ss"), sign, hh, F.lit(":"), mm)
    return F.when(ts.isNotNull(), text)


EXACT = "decimal(24,6)"


def exact(c) -> Column:
    """A double measure held as a decimal so that sums and means are exact before rounding.

    Source measures carry a few decimals (cents, grams); summing them as doubles makes the
    last digit depend on the order of addition, which flips half-way roundings.
    """
    return col(c).cast(EXACT)


def rounded(c, places: int) -> Column:
    """Round half up and return a double."""
    return F.round(col(c), places).cast("double")
