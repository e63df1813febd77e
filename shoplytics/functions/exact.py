"""Exact money and ratio arithmetic.

Prices arrive as doubles. Summing doubles depends on row order and rounding
a double such as 1.005 to cents gives 1.0, so money is carried as
``decimal(18,6)``, summed exactly, and rounded half away from zero only at
the end. Means and percentages are rounded with integer arithmetic on the
exact numerator and denominator, so a value on a rounding boundary is never
pushed across it by an intermediate decimal division.

All results are returned as doubles, the type of every published column.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Precision and scale money is carried in.
MONEY_TYPE = "decimal(18,6)"
#: Wide type for exact numerators (sums of many prices times a power of ten).
WIDE_TYPE = "decimal(38,6)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def money(c: Column | str) -> Column:
    """A price as an exact decimal (1.005 stays 1.005)."""
    return _col(c).cast(MONEY_TYPE)


def round_money(c: Column | str, digits: int = 2) -> Column:
    """Round an exact decimal half away from zero, returned as double."""
    return F.round(_col(c).cast(WIDE_TYPE), digits).cast("double")


def rounded_price(c: Column | str, digits: int = 2) -> Column:
    """A raw double price rounded to cents as an exact decimal (``decimal(18,2)``)."""
    return F.round(money(c), digits).cast("decimal(18,2)")


def half_up_ratio(
    num: Column | str, den: Column | str, digits: int = 2, scale: int = 1
) -> Column:
    """``num * scale / den`` rounded half away from zero to ``digits`` decimals.

    ``num`` may be an integer or an exact decimal; ``den`` must be a positive
    or negative integer count. Returns NULL when either side is NULL or
    ``den`` is 0. The quotient is formed with integral division
    ``(2|n| + |d|) div 2|d|`` on exact values, then signed.
    """
    n = _col(num).cast(WIDE_TYPE) * F.lit(scale * 10**digits)
    d = _col(den).cast("decimal(38,0)")
    abs_n = F.abs(n)
    abs_d = F.abs(d)
    q = F.call_function("div", abs_n * 2 + abs_d, abs_d * 2)
    negative = (n < 0) != (d < 0)
    signed = F.when(negative, -q).otherwise(q)
    return F.when(d != 0, signed.cast("double") / F.lit(10**digits))


def percent(num: Column | str, den: Column | str, digits: int = 2) -> Column:
    """``num / den * 100`` rounded half away from zero; NULL when ``den`` is 0."""
    return half_up_ratio(num, den, digits, scale=100)


def exact_mean(total: Column | str, count: Column | str, digits: int = 2) -> Column:
    """Mean from an exact total and a row count, rounded half away from zero."""
    return half_up_ratio(total, count, digits)


def growth_pct(current: Column | str, prior: Column | str, digits: int = 1) -> Column:
    """``(current - prior) / prior * 100``; NULL when prior is NULL or 0.

    Both sides are exact decimals (already rounded money), so the division
    is done on cents: ``prior`` becomes an integer number of cents.
    """
    cur = _col(current).cast("decimal(38,2)")
    pri = _col(prior).cast("decimal(38,2)")
    diff_cents = (cur - pri) * 100
    prior_cents = pri * 100
    return half_up_ratio(diff_cents, prior_cents, digits, scale=100)
