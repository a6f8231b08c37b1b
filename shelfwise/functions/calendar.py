"""Calendar expressions shared by the facts and the generated calendar.

Weeks in the facts are ISO weeks (Monday to Sunday) labelled with the Sunday
that closes them; the source date dimension has its own Sunday-start weeks,
which the script-style facts keep.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def col_(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def week_end_sunday(d: str | Column) -> Column:
    """The Sunday that closes the ISO week holding ``d`` (``d`` itself on a Sunday)."""
    d = col_(d)
    # dayofweek: Sunday = 1 ... Saturday = 7, so (8 - dow) % 7 days remain to Sunday.
    return F.date_add(d, F.pmod(F.lit(8) - F.dayofweek(d), F.lit(7)))


def iso_year(d: str | Column) -> Column:
    """ISO 8601 week-numbering year as INT."""
    return F.extract(F.lit("YEAROFWEEK"), col_(d)).cast("int")


def iso_week(d: str | Column) -> Column:
    """ISO 8601 week number as INT."""
    return F.weekofyear(col_(d)).cast("int")


def yyyymmdd(d: str | Column) -> Column:
    """Integer date key such as 20210103."""
    d = col_(d)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def day_of_week_sunday0(d: str | Column) -> Column:
    """Day of week with Sunday = 0 ... Saturday = 6."""
    return (F.dayofweek(col_(d)) - 1).cast("int")


def month_key(d: str | Column) -> Column:
    """``yyyy-MM`` text used as the month partition of the fact tables."""
    return F.date_format(col_(d), "yyyy-MM")


def midnight(ts: str | Column) -> Column:
    """The day of ``ts`` at 00:00:00, as TIMESTAMP_NTZ."""
    return F.to_date(col_(ts)).cast("timestamp_ntz")
