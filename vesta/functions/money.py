"""Money arithmetic.

Amounts travel as doubles but are summed as decimals so that totals do not depend
on the order in which partitions are combined; rounding is half up and the cast
back to double happens last.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from vesta.functions.text import col_of

# Exact to 6 decimal places, 22 integer digits; a sum widens to decimal(38, 6).
MONEY = "decimal(28,6)"


def as_money(c) -> Column:
    return col_of(c).cast(MONEY)


def money_sum(c, scale: int = 2) -> Column:
    """Exact decimal sum rounded half up to ``scale`` places, as double (NULL if no values)."""
    return F.round(F.sum(as_money(c)), scale).cast("double")


def money_avg(c, scale: int = 2) -> Column:
    """Mean of the non-NULL values rounded half up, as double."""
    return F.round(F.avg(as_money(c)), scale).cast("double")


def half_up(c, scale: int) -> Column:
    """Round a double half up (on its shortest decimal form), as double."""
    return F.round(col_of(c).cast("double"), scale)


def half_up_exact(c, scale: int) -> Column:
    """Round through a decimal so that 1.005 becomes 1.01."""
    return F.round(col_of(c).cast("decimal(38,12)"), scale).cast("double")


def pct(num, den, scale: int | None = None) -> Column:
    """100 x num / den; 0 when den is 0 or NULL; optionally rounded half up."""
    v = F.coalesce(F.try_divide(col_of(num) * F.lit(100.0), col_of(den)), F.lit(0.0))
    return half_up_exact(v, scale) if scale is not None else v
