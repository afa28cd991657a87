"""Column-level operators: typing raw tables, local times, comparison text, date windows
and record checks.

Each is one ``select`` or ``filter`` of built-in expressions, so they stay inside generated
code and fold into the scans below them. Date windows are computed on the driver from one
``as_of`` date and reach the plan as literals, so the filters are pushed to Parquet.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlake.functions.calendar import as_date, months_before
from orderlake.functions.text import PLAIN_NUMBER, canonical_text, clean_enum, col, strip_ws
from orderlake.functions.values import local_iso

TRUE_WORDS = ("true", "t", "yes", "y", "1")
FALSE_WORDS = ("false", "f", "no", "n", "0")


def _number(c, bad_number) -> Column:
    t = strip_ws(col(c).cast("string"))
    v = F.when(t.rlike(PLAIN_NUMBER), t.try_cast("double"))
    return v if bad_number is None else F.coalesce(v, F.lit(float(bad_number)))


def coerce(c, kind) -> Column:
    """One raw column typed by ``kind``.

    Kinds: ``"double"``; ``"int"`` (a number truncated toward zero, so '2.9' is 2);
    ``"cents"`` and ``"percent"`` (a number divided by 100); ``"bool"`` (trimmed,
    lower-cased words); ``"text"`` (trimmed); ``("enum", values)`` (trimmed, lower-cased,
    null unless listed). Text that is not a plain number gives null.
    """
    return coerce_with(c, kind, None)


def coerce_with(c, kind, bad_number) -> Column:
    if isinstance(kind, tuple) and kind[0] == "enum":
        v = clean_enum(c)
        return F.when(v.isin(list(kind[1])), v)
    if kind == "double":
        return _number(c, bad_number)
    if kind == "int":
        n = _number(c, bad_number)
        return F.when(n.between(-9.2e18, 9.2e18), F.when(n < 0, F.ceil(n)).otherwise(F.floor(n)))
    if kind in ("cents", "percent"):
        return (_number(c, bad_number).cast("decimal(24,6)") / F.lit(100)).cast("double")
    if kind == "bool":
        v = clean_enum(col(c).cast("string"))
        return F.when(v.isin(*TRUE_WORDS), F.lit(True)).when(v.isin(*FALSE_WORDS), F.lit(False))
    if kind == "text":
        return strip_ws(col(c).cast("string"))
    raise ValueError(f"unknown column kind {kind!r}")


def coerce_columns(df: DataFrame, spec: Mapping[str, object], bad_number: float | None = None) -> DataFrame:
    """Type a raw table in one ``select``: columns in ``spec`` are coerced, others pass through.

    ``bad_number`` replaces unreadable numbers (reconciliation compares them as 0).
    """
    return df.select(*[coerce_with(c, spec[c], bad_number).alias(c) if c in spec else F.col(c)
                       for c in df.columns])


def parse_instant(c) -> Column:
    """A timestamp column, or text like '2026-03-01 10:00:00 UTC', '...T10:00:00Z' or zoneless
    (read as UTC), as an instant; unreadable text gives null."""
    t = strip_ws(col(c).cast("string"))
    t = F.regexp_replace(F.regexp_replace(t, r"(?i)\s*(UTC|Z)$", ""), "T", " ")
    return F.try_to_timestamp(F.concat(t, F.lit("+00:00")), F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS]XXX"))


def localize_timestamps(df: DataFrame, cols: Sequence[str], zone: str) -> DataFrame:
    """Add ``<c>_epoch`` (seconds), ``<c>_local_date`` and ``<c>_local`` (ISO text with the
    offset valid at that instant) for each instant column or instant text in ``cols``."""
    out = df
    for c in cols:
        ts = parse_instant(c)
        out = out.withColumns({
            f"{c}_epoch": F.unix_seconds(ts),
            f"{c}_local_date": F.to_date(F.from_utc_timestamp(ts, zone)),
            f"{c}_local": local_iso(ts, zone),
        })
    return out


def canonicalize_columns(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Prepare columns for comparing two snapshots: trimmed, null-like text as '', plain
    numbers at two decimals."""
    wanted = set(cols)
    return df.select(*[canonical_text(c).alias(c) if c in wanted else F.col(c) for c in df.columns])


def _month_bounds(month: str) -> tuple[dt.date, dt.date]:
    first = dt.date.fromisoformat(month + "-01")
    nxt = dt.date(first.year + first.month // 12, first.month % 12 + 1, 1)
    return first, nxt


def filter_month(orders: DataFrame, month: str, states: Sequence[str] | None = None,
                 date_field: str = "opened_at", fallback_field: str = "fulfillment_date",
                 state_col: str = "state") -> DataFrame:
    """Orders of one month (half-open, 'yyyy-MM').

    The month is read from ``date_field``, falling back to ``fallback_field`` when that is
    blank; asking for the fallback field uses it alone. States are compared trimmed and
    lower-cased: the listed ones are kept, or all but cancelled when none are listed.
    """
    first, nxt = _month_bounds(month)
    if date_field == fallback_field:
        day = F.to_date(F.col(date_field))
    else:
        day = F.coalesce(F.to_date(F.col(date_field)), F.to_date(F.col(fallback_field)))
    state = clean_enum(state_col)
    keep = state.isin(*[s.lower() for s in states]) if states else ~F.coalesce(state == "cancelled", F.lit(False))
    return orders.filter((day >= F.lit(first)) & (day < F.lit(nxt)) & keep)


def _shift(d: dt.date, offset) -> dt.date:
    """``offset`` is a number of days or a (number, 'days'|'months') pair."""
    if isinstance(offset, tuple):
        n, unit = offset
        if unit.startswith("month"):
            return months_before(d, -n)
        return d + dt.timedelta(days=n)
    return d + dt.timedelta(days=offset)


def relative_window(as_of, start, end=None) -> tuple[dt.date, dt.date | None]:
    """Inclusive first and last day around ``as_of``; ``end=None`` leaves it open above."""
    d = as_date(as_of)
    return _shift(d, start), (None if end is None else _shift(d, end))


def filter_relative_dates(df: DataFrame, date_col: str, as_of, start, end=None) -> DataFrame:
    """Rows whose date lies in an inclusive window around ``as_of``.

    ``(0, 1)`` is today and tomorrow, ``(1, 1)`` tomorrow only, ``((-6, "months"), None)``
    the last six months with no upper bound (lookbacks keep later rows).
    """
    first, last = relative_window(as_of, start, end)
    day = F.to_date(F.col(date_col))
    cond = day >= F.lit(first)
    if last is not None:
        cond = cond & (day <= F.lit(last))
    return df.filter(cond)


def _quarter_label(first: Column, last: Column) -> Column:
    return F.concat(F.date_format(first, "MMM"), F.lit(" - "), F.date_format(last, "MMM"),
                    F.lit(" '"), F.date_format(last, "yy"))


def quarter_bounds(df: DataFrame, date_col: str) -> DataFrame:
    """First and last days of the calendar quarter of each row's date and of the quarter
    before, with labels like "Oct - Dec '25". A quarter ends the day before the next begins."""
    d = F.to_date(F.col(date_col))
    cur_first = F.trunc(d, "quarter")
    cur_last = F.date_sub(F.add_months(cur_first, 3), 1)
    pri_first = F.add_months(cur_first, -3)
    pri_last = F.date_sub(cur_first, 1)
    return df.withColumns({
        "current_quarter_start": cur_first, "current_quarter_end": cur_last,
        "current_quarter_label": _quarter_label(cur_first, cur_last),
        "prior_quarter_start": pri_first, "prior_quarter_end": pri_last,
        "prior_quarter_label": _quarter_label(pri_first, pri_last),
    })


def validate_records(df: DataFrame, required: Sequence[str] = (),
                     parallel: Sequence[Sequence[str]] = ()) -> DataFrame:
    """Add ``problems``: the reasons a row cannot be used, empty when it can.

    A required field that is null or blank gives ``missing <field>``; array columns that
    must run in parallel but differ in length give ``length mismatch a/b``.
    """
    checks = []
    for c in required:
        blank = F.col(c).isNull() | (F.coalesce(strip_ws(F.col(c).cast("string")), F.lit("")) == "")
        checks.append(F.when(blank, F.lit(f"missing {c}")))
    for group in parallel:
        sizes = [F.coalesce(F.size(F.col(c)), F.lit(0)) for c in group]
        differ = F.lit(False)
        for s in sizes[1:]:
            differ = differ | (s != sizes[0])
        checks.append(F.when(differ, F.lit("length mismatch " + "/".join(group))))
    problems = F.array_compact(F.array(*checks)) if checks else F.array().cast("array<string>")
    return df.withColumn("problems", problems)


def split_valid(checked: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Rows with no problems (without the column), and the rows set aside with their reasons."""
    ok = checked.filter(F.size("problems") == 0).drop("problems")
    bad = checked.filter(F.size("problems") > 0)
    return ok, bad
