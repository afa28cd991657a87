"""Fiscal and calendar quarter arithmetic.

Fiscal years start on 1 July and are named for the calendar year in which they end;
fiscal quarter 1 is July to September. Quarter bounds are computed on the driver from
a single ``as_of`` date, so they reach the plan as literals and fold into the scans.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderlake.functions.text import col

FISCAL_START_MONTH = 7


def fiscal_year(c, start_month: int = FISCAL_START_MONTH) -> Column:
    """Fiscal year of a date, named for the year it ends."""
    return F.year(F.add_months(col(c), 12 - start_month + 1))


def fiscal_quarter(c, start_month: int = FISCAL_START_MONTH) -> Column:
    return F.quarter(F.add_months(col(c), 12 - start_month + 1))


def fiscal_columns(c, start_month: int = FISCAL_START_MONTH) -> dict[str, Column]:
    """Fiscal year, quarter, the quarter just before and its year, and a 'Q2 2026' label."""
    fy = fiscal_year(c, start_month)
    fq = fiscal_quarter(c, start_month)
    return {
        "fiscal_year": fy,
        "fiscal_quarter": fq,
        "prior_quarter": F.when(fq == 1, F.lit(4)).otherwise(fq - 1),
        "prior_quarter_year": F.when(fq == 1, fy - 1).otherwise(fy),
        "label": F.concat(F.lit("Q"), fq.cast("string"), F.lit(" "), fy.cast("string")),
    }


def _add_months(d: dt.date, months: int) -> dt.date:
    m = d.month - 1 + months
    return dt.date(d.year + m // 12, m % 12 + 1, 1)


@dataclass(frozen=True)
class Quarter:
    first: dt.date
    last: dt.date
    fiscal_year: int
    fiscal_quarter: int

    @property
    def fiscal_label(self) -> str:
        return f"Q{self.fiscal_quarter} {self.fiscal_year}"

    @property
    def calendar_label(self) -> str:
        """Like "Oct - Dec '25"."""
        return f"{self.first:%b} - {self.last:%b} '{self.last:%y}"


def quarter_of(d: dt.date, start_month: int = FISCAL_START_MONTH) -> Quarter:
    """The quarter holding ``d``; it ends on its true last day."""
    first = dt.date(d.year, 3 * ((d.month - 1) // 3) + 1, 1)
    last = _add_months(first, 3) - dt.timedelta(days=1)
    shifted = _add_months(first, 12 - start_month + 1)
    return Quarter(first, last, shifted.year, (shifted.month - 1) // 3 + 1)


def previous_quarter(q: Quarter, start_month: int = FISCAL_START_MONTH) -> Quarter:
    return quarter_of(q.first - dt.timedelta(days=1), start_month)


def quarter_end(c) -> Column:
    """Last day of the calendar quarter of a date."""
    return F.date_sub(F.add_months(F.trunc(col(c), "quarter"), 3), 1)


def as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def months_before(d: dt.date, months: int) -> dt.date:
    """The same day ``months`` earlier, clamped to the month's end."""
    m = d.month - 1 - months
    y, m = d.year + m // 12, m % 12 + 1
    import calendar
    return dt.date(y, m, min(d.day, calendar.monthrange(y, m)[1]))
