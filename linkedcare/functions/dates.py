"""Dates as the feeds write them, and ages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


_DD_MON_YY = r"^([0-9]{1,2})-([A-Za-z]{3})-([0-9]{2})$"
_ISO_YMD = r"^([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})$"


def _as_date(value) -> Column:
    if isinstance(value, Column):
        return value
    if isinstance(value, str):
        value = dt.date.fromisoformat(value)
    return F.lit(value)


def _ymd(year: Column, month: Column, day: Column) -> Column:
    text = F.concat_ws("-", F.lpad(year.cast("string"), 4, "0"), month.cast("string"), day.cast("string"))
    return F.try_to_date(text, "yyyy-M-d")


def parse_dd_mon_yy(c: Column, as_of=None) -> Column:
    """Parse ``27-Jun-85`` (any-case English month) to a date; null when it does not parse.

    Without ``as_of``, two-digit years follow the C library rule: 69-99 are 19xx,
    00-68 are 20xx. With ``as_of``, the century is the latest that puts the date
    on or before ``as_of``. Spark reads ``yy`` as 20yy; earlier centuries are a
    1200-month shift, which keeps 29 February valid (both years are leap years).
    """
    matched = F.coalesce(c.rlike(_DD_MON_YY), F.lit(False))
    d = F.try_to_date(c, "d-MMM-yy")
    if as_of is None:
        shifted = F.when(F.year(d) >= 2069, F.add_months(d, -1200)).otherwise(d)
    else:
        shifted = F.when(d > _as_date(as_of), F.add_months(d, -1200)).otherwise(d)
    return F.when(matched, shifted)


def parse_iso_ymd(c: Column) -> Column:
    """Parse ``yyyy-m-d`` (4-digit year, 1-2 digit month and day, a real date)."""
    matched = F.coalesce(c.rlike(_ISO_YMD), F.lit(False))
    return F.when(matched, F.try_to_date(c, "yyyy-M-d"))


def age_years(dob: Column, as_of) -> Column:
    """Whole years from ``dob`` to ``as_of``, less one before the birthday.

    Comparing (month, day) makes a 29 February birthday fall on 1 March in other years.
    """
    ref = _as_date(as_of)
    before_birthday = (F.month(ref) < F.month(dob)) | (
        (F.month(ref) == F.month(dob)) & (F.dayofmonth(ref) < F.dayofmonth(dob)))
    return (F.year(ref) - F.year(dob) - F.when(before_birthday, 1).otherwise(0)).cast("int")


def parse_timestamp_text(c: Column) -> Column:
    """Timestamp without zone from ISO text; a trailing ``Z`` is dropped."""
    text = F.regexp_replace(c, r"Z$", "")
    guarded = text.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([T ][0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,6})?)?)?$")
    return F.when(F.coalesce(guarded, F.lit(False)), F.regexp_replace(text, "T", " ").try_cast("timestamp_ntz"))
