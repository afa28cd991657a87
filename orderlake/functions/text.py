"""Column expressions for cleaning and comparing text.

All of these are built-in Spark expressions, so they stay inside generated code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional sign, digits, optional fraction, optional exponent.
PLAIN_NUMBER = r"^[+-]?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?$"

# The 3-by-3 pack spellings ('3x3', '3*3', '3 x 3 kg') folded to one canonical '3x3'.
PACK_3X3 = r"3 *[x*] *3( *kg)?"


def col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


# The white-space characters of the regular-expression class \s: space, tab, line feed,
# vertical tab, form feed and carriage return.
WHITE_SPACE = " \t\n\x0b\x0c\r"


def strip_ws(c) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks).

    A plain character trim rather than a regular expression, so it is cheap inside
    array lambdas as well.
    """
    return F.btrim(col(c), F.lit(WHITE_SPACE))


def clean_enum(c) -> Column:
    """Trimmed, lower-cased text, as enumerations are compared."""
    return F.lower(strip_ws(c))


def allowed(c, values) -> Column:
    """Trimmed, lower-cased value if it is one of ``values``, else null."""
    v = clean_enum(c)
    return F.when(v.isin(list(values)), v)


def normalize_product_name(c) -> Column:
    """Lower-case, then fold the 3-by-3 pack spellings to '3x3'. Idempotent."""
    return F.regexp_replace(F.lower(col(c)), PACK_3X3, "3x3")


def label_of_prefix(c, labels: Mapping[str, str]) -> Column:
    """The label of the longest prefix in ``labels`` that the text begins with, else the text itself.

    The prefixes are a map that is asked once per length, the longest first, however many there are.
    """
    if not labels:
        return col(c)
    index = F.create_map(*[F.lit(part) for pair in labels.items() for part in pair])
    lengths = sorted({len(prefix) for prefix in labels}, reverse=True)
    return F.coalesce(*[F.try_element_at(index, F.left(col(c), F.lit(n))) for n in lengths], col(c))


def plain_number(c) -> Column:
    """The trimmed text as a double when it is a plain decimal number, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))


def leading_number(c) -> Column:
    """The leading decimal number of the trimmed text ('2.5kg' gives 2.5), else null."""
    t = F.regexp_extract(strip_ws(c), r"^([+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+))", 1)
    return F.when(t != "", t.try_cast("double"))


def canonical_text(c) -> Column:
    """Text as two snapshots are compared.

    Trimmed; null, 'none' and 'null' in any case become ''; a plain decimal number is
    written with exactly two decimals, so '007' equals '7.00'.
    """
    t = strip_ws(col(c).cast("string"))
    blank = t.isNull() | F.lower(t).isin("none", "null")
    number = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    return (F.when(blank, F.lit(""))
            .when(number.isNotNull(), F.format_string("%.2f", number))
            .otherwise(t))


def contains_any(c, terms) -> Column:
    """True when the lower-cased text contains any of ``terms`` anywhere."""
    low = F.lower(col(c))
    out = F.lit(False)
    for t in terms:
        out = out | low.contains(t.lower())
    return out
