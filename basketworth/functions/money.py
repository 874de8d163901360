"""Exact sums of money.

Amounts arrive as doubles with a few decimals.  Added up as doubles, a purchase
and its return may leave a tiny rest, and the result depends on the order of
the rows.  As decimals they cancel out, in any order.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

AMOUNT_TYPE = "decimal(27,9)"
#: For totals that are kept and added to later; two of them add up without losing places.
TOTAL_TYPE = "decimal(36,9)"


def exact(amount: Column | str) -> Column:
    """The amount as a decimal that keeps nine places."""
    return (F.col(amount) if isinstance(amount, str) else amount).cast(AMOUNT_TYPE)


def exact_sum(amount: Column | str) -> Column:
    """The sum of an amount column, added up without rounding, as a double."""
    return F.sum(exact(amount)).cast("double")


def total(amount: Column) -> Column:
    """A sum of exact amounts or totals, in the type in which totals are kept."""
    return amount.cast(TOTAL_TYPE)


def or_nothing(name: str) -> Column:
    """A kept total, 0 where there is none yet."""
    return F.coalesce(name, F.lit(0).cast(TOTAL_TYPE))


def exact_mean(amount: Column | str) -> Column:
    """The mean of an amount column, the same whatever the order of the rows."""
    return F.avg(exact(amount)).cast("double")
