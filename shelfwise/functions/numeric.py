"""Exact money sums and ratios.

Money is summed as DECIMAL and ratios are DECIMAL(38,6) quotients of whole
numbers. Spark rounds a decimal quotient half away from zero to the result
scale, which is the rounding the reports state.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from shelfwise.functions.calendar import col_

MONEY = "decimal(38,2)"
RATIO = "decimal(38,6)"


def money_sum(c: str | Column) -> Column:
    """SUM of a DECIMAL money column widened to DECIMAL(38,2); NULL if all inputs are NULL."""
    return F.sum(col_(c)).cast(MONEY)


def money_sum0(c: str | Column) -> Column:
    """SUM treating NULL as 0, as DECIMAL(38,2)."""
    return F.sum(F.coalesce(col_(c), F.lit(0))).cast(MONEY)


def count_sum0(c: str | Column) -> Column:
    """SUM of a whole-number column treating NULL as 0, as BIGINT."""
    return F.sum(F.coalesce(col_(c), F.lit(0))).cast("bigint")


def ratio6(num: str | Column, den: str | Column) -> Column:
    """num / den for whole numbers as DECIMAL(38,6), rounded half away from zero.

    NULL when the divisor is 0 or NULL.
    """
    n = col_(num).cast("decimal(38,0)")
    d = col_(den).cast("decimal(38,0)")
    return F.when(d != 0, (n / d).cast(RATIO))


def supply_below(inv: str | Column, qty: str | Column, weeks: int = 1) -> Column:
    """True when stock covers less than ``weeks`` of the week's quantity.

    Compares inv / qty < weeks without rounding: a zero quantity is never
    low, a negative quantity always is.
    """
    inv, qty = col_(inv), col_(qty)
    return (qty != 0) & ((qty < 0) | (inv < qty * F.lit(weeks)))
