"""Money, ratios and flags."""

from __future__ import annotations

from pyspark.sql import Column, functions as F
from pyspark.sql.types import DecimalType

CENTS = DecimalType(18, 2)


def to_cents(c: Column | str) -> Column:
    """Double amount -> decimal(18,2), rounding half away from zero."""
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c, 2).cast(CENTS)


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double; NULL when either side is NULL or ``den`` is 0."""
    return F.try_divide(num.cast("double"), den.cast("double"))


def flag(predicate: Column) -> Column:
    """1 when the predicate holds, else 0 (an unknown result gives 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def complement_rate(rate: Column) -> Column:
    """``1 - rate``, where a missing rate counts as 0 (so the result is 1)."""
    return F.lit(1.0) - F.coalesce(rate, F.lit(0.0))


# Wide enough for coordinates and money summed over any realistic row count.
EXACT = DecimalType(38, 18)


def exact_sum(c: Column | str) -> Column:
    """Sum in decimal arithmetic: the same result in any order or grouping
    of the partial sums (doubles would differ in the last bits)."""
    c = F.col(c) if isinstance(c, str) else c
    return F.sum(c.cast(EXACT))


def mean_from(total: Column, n: Column) -> Column:
    """Mean from an exact sum and a count, as a double; NULL when n is 0."""
    return F.try_divide(total.cast("double"), n.cast("double"))


def exact_mean(c: Column | str) -> Column:
    """Mean of non-NULL values from an exact sum, so that batch and
    incremental (running-sum) computations agree exactly."""
    c = F.col(c) if isinstance(c, str) else c
    return mean_from(exact_sum(c), F.count(c))
