"""Date arithmetic as native Column expressions.

Durations count calendar boundaries crossed, not elapsed time: from 2018-12-31
to 2019-01-01 is one day, one month and one year.  Fiscal years start on
21 September, and fiscal quarters on 21 September, December, March and June.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def as_date(value) -> Column:
    """A literal date from a ``date`` or ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = _dt.date.fromisoformat(value)
    return F.lit(value)


def to_date_value(value) -> _dt.date:
    return _dt.date.fromisoformat(value) if isinstance(value, str) else value


def days_between(a, b) -> Column:
    """Days from ``a`` to ``b`` (b - a); NULL if either is NULL."""
    return F.datediff(as_date(b), as_date(a))


def months_between_boundaries(a, b) -> Column:
    """Month boundaries crossed from ``a`` to ``b``: 12*(year b - year a) + (month b - month a)."""
    a, b = as_date(a), as_date(b)
    return (F.year(b) - F.year(a)) * 12 + (F.month(b) - F.month(a))


def years_between_boundaries(a, b) -> Column:
    """Year boundaries crossed from ``a`` to ``b``."""
    a, b = as_date(a), as_date(b)
    return F.year(b) - F.year(a)


def _fiscal_shift(d: Column) -> Column:
    # 21 Sep -> 1 Jan of the next year, so calendar year and quarter of the
    # shifted date are the fiscal year and quarter.
    return F.add_months(F.date_sub(d, 20), 4)


def fiscal_year(d) -> Column:
    """Fiscal year of a date: the calendar year, plus one from 21 September."""
    return F.year(_fiscal_shift(as_date(d)))


def fiscal_quarter(d) -> Column:
    """Fiscal quarter 1-4; quarters start on 21 Sep, 21 Dec, 21 Mar and 21 Jun."""
    return F.quarter(_fiscal_shift(as_date(d)))


def shift(d, unit: str, n: int) -> Column:
    """Add ``n`` days, months or years; months clamp at the month end."""
    d = as_date(d)
    if unit == "days":
        return F.date_add(d, n)
    if unit == "months":
        return F.add_months(d, n)
    if unit == "years":
        return F.add_months(d, 12 * n)
    raise ValueError(unit)


def format_us(d) -> Column:
    """Text in the ``MM/dd/yyyy`` style used by the summary exports."""
    return F.date_format(as_date(d), "MM/dd/yyyy")


def interval_months(a, b) -> Column:
    """Whole months between two dates as round(days / (365/12))."""
    return F.round(days_between(a, b) / F.lit(365.0 / 12.0)).cast("int")


# English month abbreviations used by the text exports, in calendar order.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN",
                       "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_TEXT_DATE = r"^(\d{1,2})[-/]([A-Za-z]{3}|\d{1,2})[-/](\d{4}|\d{2})$"


def parse_text_date(text) -> Column:
    """Parse export text such as ``05-Mar-19 00:00:00``, ``05/03/2019`` or ``5-MAR-2019``.

    Everything from the first blank is dropped; day, month and year are
    separated by '-' or '/'; the month is a number or an English three-letter
    name; two-digit years 13 to 19 mean 2013 to 2019.  Anything else, an
    impossible day such as 31 April, or empty text gives NULL.
    """
    t = F.substring_index(text if isinstance(text, Column) else F.col(text), " ", 1)
    ok = t.rlike(_TEXT_DATE)
    day = F.regexp_extract(t, _TEXT_DATE, 1)
    mon = F.regexp_extract(t, _TEXT_DATE, 2)
    yr = F.regexp_extract(t, _TEXT_DATE, 3)
    names = F.create_map(*[x for i, m in enumerate(MONTH_ABBREVIATIONS)
                           for x in (F.lit(m), F.lit(str(i + 1)))])
    month_num = F.when(mon.rlike(r"^\d+$"), mon).otherwise(F.try_element_at(names, F.upper(mon)))
    year_full = (F.when(F.length(yr) == 4, yr)
                 .when(yr.rlike(r"^1[3-9]$"), F.concat(F.lit("20"), yr)))
    iso = F.concat_ws("-", F.lpad(year_full, 4, "0"), F.lpad(month_num, 2, "0"), F.lpad(day, 2, "0"))
    parsed = F.try_to_date(iso, "yyyy-MM-dd")
    return F.when(ok & year_full.isNotNull() & month_num.isNotNull(), parsed)
