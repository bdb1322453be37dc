"""Column expressions shared by the operators.

All of these are built-in Spark expressions, so they stay inside
whole-stage code generation and never call Python per row.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def elapsed_micros(start: str | Column, end: str | Column) -> Column:
    """Whole microseconds from ``start`` to ``end`` (negative if end is earlier).

    Exact: no truncation to minutes or seconds happens before averaging.
    """
    return F.timestamp_diff("MICROSECOND", _col(start), _col(end))


def micros_to_minutes(total_micros: Column, count: Column | None = None) -> Column:
    """Fractional minutes from an exact microsecond total, optionally a mean.

    The total is converted to double once and divided, so the same integers
    always give the same double regardless of how rows were partitioned.
    """
    value = total_micros.cast("double")
    if count is not None:
        value = F.try_divide(value, count.cast("double"))
    return value / F.lit(float(MICROS_PER_MINUTE))


def padded_weekday(ts: str | Column) -> Column:
    """English weekday name padded with spaces to nine characters ('Friday   ')."""
    return F.rpad(F.date_format(_col(ts), "EEEE"), 9, " ")


def week_of_month(d: str | Column) -> Column:
    """Week of the month as text, '1' for days 1-7 up to '5' for days 29-31."""
    return (F.floor((F.dayofmonth(_col(d)) - 1) / 7) + 1).cast("string")


def as_date(value) -> Column:
    """A literal date from a ``datetime.date`` or an ISO text."""
    if isinstance(value, Column):
        return value
    if isinstance(value, _dt.datetime):
        value = value.date()
    if isinstance(value, _dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def weeks_from_anchor(d: str | Column, anchor) -> Column:
    """Seven-day period number: the anchor day starts week 1, earlier days give 0 or less."""
    return (F.floor(F.datediff(_col(d), as_date(anchor)) / 7) + 1).cast("long")


def week_start(week: str | Column, anchor) -> Column:
    """First day of a period numbered by :func:`weeks_from_anchor`."""
    return F.date_add(as_date(anchor), (_col(week) - 1).cast("int") * 7)


def last_day_of_month(month) -> Column:
    """Last day of the month given as 'YYYY-MM', 'YYYY-MM-DD' or a date."""
    if isinstance(month, str) and len(month) == 7:
        month = month + "-01"
    return F.last_day(as_date(month))


def changed_item(exclusions: str | Column = "exclusions", extras: str | Column = "extras") -> Column:
    """True when a pizza has any exclusion or extra.

    Lists are compared as whole text with '0' ('0' means none), untrimmed.
    Three-valued logic applies, so (null, '0') is neither changed nor plain.
    """
    return (_col(exclusions) != "0") | (_col(extras) != "0")


def plain_item(exclusions: str | Column = "exclusions", extras: str | Column = "extras") -> Column:
    """True when a pizza has neither exclusions nor extras (both exactly '0')."""
    return (_col(exclusions) == "0") & (_col(extras) == "0")


def fully_changed_item(exclusions: str | Column = "exclusions", extras: str | Column = "extras") -> Column:
    """True when a pizza has both exclusions and extras."""
    return (_col(exclusions) != "0") & (_col(extras) != "0")


ID_PIECE = r"^[0-9]+\z"


def list_pieces(text: str | Column) -> Column:
    """The comma-separated pieces of a text list, each trimmed of spaces.

    Spaces around commas are removed before splitting, so no per-element
    lambda is needed; callers explode the array and keep digit pieces with
    ``F.col(piece).rlike(ID_PIECE)``. Empty pieces come out as ''.
    """
    return F.split(F.regexp_replace(F.trim(_col(text)), " *, *", ","), ",")


def topping_ids(text: str | Column) -> Column:
    """Array of topping ids from a text list such as '2, 6' or '2,6'.

    Pieces are trimmed; empty and non-digit pieces are skipped, so '0',
    'null', '' and null give an empty array ('0' is the id 0 only in recipe
    lists, where it never occurs; callers drop the '0' marker themselves).
    """
    pieces = F.transform(F.split(F.coalesce(_col(text), F.lit("")), ","), lambda p: F.trim(p))
    digits = F.filter(pieces, lambda p: p.rlike(ID_PIECE))
    return F.array_compact(F.transform(digits, lambda p: p.try_cast("long")))
