"""Exact half-up rounding of ratios of integers.

Floating-point ``round(a / b, 2)`` can land on either side of an exact tie
(``41 / 40`` is stored just below 1.025).  Rounding in integers instead,
``(2 * 10^s * a + b) div (2 * b)``, gives the half-up result of the true ratio
in any engine.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def half_up_sql(numerator: str, denominator: str, scale: int = 2, multiplier: int = 1) -> str:
    """SQL text rounding ``multiplier * numerator / denominator`` half-up.

    Both arguments are SQL expressions of integer type; a zero or NULL
    denominator gives NULL.  ``scale`` 0 returns a whole number (bigint).
    """
    factor = 10**scale
    num = f"({2 * factor * multiplier} * ({numerator}) + ({denominator}))"
    den = f"nullif(2 * ({denominator}), 0)"
    if scale == 0:
        return f"({num} div {den})"
    return f"(({num} div {den}) / {factor}.0D)"


def half_up(numerator: str, denominator: str, scale: int = 2, multiplier: int = 1) -> Column:
    """Column form of :func:`half_up_sql` over named integer columns."""
    return F.expr(half_up_sql(numerator, denominator, scale, multiplier))
