"""Exact money arithmetic.

Double sums depend on the order rows arrive in, so totals are summed as
``DECIMAL(38, 9)`` and only then turned into doubles. Means are that exact
sum over the count.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(38,9)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def as_money(x: Column | str) -> Column:
    """The value as ``DECIMAL(38, 9)``."""
    return _col(x).cast(MONEY)


def exact_sum(x: Column | str) -> Column:
    """Order-independent sum as ``DECIMAL(38, 9)``; NULLs ignored, NULL if
    all are NULL."""
    return F.sum(as_money(x)).cast(MONEY)


def exact_sum_double(x: Column | str) -> Column:
    """:func:`exact_sum` returned as a double."""
    return exact_sum(x).cast("double")


def exact_mean(x: Column | str) -> Column:
    """Mean of the non-NULL values: the exact sum as a double over their
    count."""
    return exact_sum_double(x) / F.count(_col(x)).cast("double")


def round_money(x: Column | str, scale: int = 2) -> Column:
    """Round half away from zero through a decimal, returned as a double."""
    return F.round(as_money(x), scale).cast("double")
