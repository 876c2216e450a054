"""Exact rounding of shares and means, half away from zero, to 2 places.

Reports publish percentages and averages rounded the way exact decimal
arithmetic rounds them. Floating-point division followed by ``round`` can
land on the wrong side of a ``.xx5`` boundary, and Spark's decimal division
rounds to 6 places first, so both are computed here in whole hundredths with
exact integer division on ``DECIMAL(38, 0)`` operands, and only turned into a
double at the very end.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_BIG = "decimal(38,0)"


def int_div(a: Column, b: Column) -> Column:
    """Exact integer division, truncating toward zero (SQL ``div``)."""
    return F.call_function("div", a, b)


def hundredths(num: Column, den: Column, scale: int = 1) -> Column:
    """``scale * num / den`` in whole hundredths, half away from zero; den > 0."""
    n = num.cast(_BIG)
    d = den.cast(_BIG)
    magnitude = int_div(F.abs(n) * F.lit(200 * scale).cast(_BIG) + d, d * F.lit(2).cast(_BIG))
    return F.when(n < 0, -magnitude).otherwise(magnitude).cast("long")


def ratio_2dp(num: Column, den: Column, scale: int = 1) -> Column:
    """``round(scale * num / den, 2)`` computed exactly; 0 when den is 0 or null.

    ``num`` and ``den`` are integer-valued; ``den`` is a count.
    """
    return F.when(den.isNull() | (den == 0) | num.isNull(), F.lit(0.0)).otherwise(
        hundredths(num, den, scale).cast("double") / F.lit(100.0)
    )


def pct(part: Column, whole: Column) -> Column:
    """Percentage ``100 * part / whole`` rounded half away from zero to 2 places, 0 if whole is 0."""
    return ratio_2dp(part, whole, 100)


def mean_2dp(total: Column, count: Column) -> Column:
    """Mean ``total / count`` rounded half away from zero to 2 places, 0 if count is 0."""
    return ratio_2dp(total, count, 1)


def round_2dp(x: Column) -> Column:
    """Round a double to 2 places, half away from zero, 0 when null.

    Used for interpolated percentiles of whole seconds, whose exact values
    have at most one decimal, so the double's tiny error never crosses a
    rounding boundary.
    """
    return F.coalesce(F.round(x, 2), F.lit(0.0))
