"""Exact rounding of ratios and shares of a total."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rollcall.functions.text import as_column

# Integer counts and sums are widened to this decimal before dividing. Spark
# then keeps 18 fractional digits, which is enough for HALF_UP rounding of the
# exact quotient for any denominator below 10**12.
_WIDE = "decimal(20,0)"


def ratio_half_up(num: Column | str, den: Column | str, scale: int, factor: int = 1) -> Column:
    """``factor * num / den`` rounded half up to ``scale`` decimals, as a double.

    Integer inputs are divided as decimals, so ``100 * 23 / 40`` is exactly
    57.5 and 0.575 rounds to 0.58, not to the 0.57 that binary floating point
    gives. NULL when ``den`` is NULL or zero.
    """
    n = (as_column(num).cast(_WIDE) * F.lit(factor)).cast(_WIDE)
    d = as_column(den).cast(_WIDE)
    return F.round(F.try_divide(n, d), scale).cast("double")


def share_of_total(counts: DataFrame, n_col: str, out_col: str, scale: int, factor: int = 1) -> DataFrame:
    """Add ``out_col`` = ``factor * n / sum(n)`` rounded half up, for grouped counts.

    The total is a scalar subquery over the same grouped rows, so it stays in
    the plan: no driver round trip, no cross join and no single-partition
    window over the groups.
    """
    total = counts.select(F.sum(n_col)).scalar()
    return counts.withColumn(out_col, ratio_half_up(F.col(n_col), total, scale, factor))
