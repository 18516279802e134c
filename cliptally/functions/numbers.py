"""Non-finite value handling and sums that are independent of row order."""

import math

from pyspark.sql import Column, WindowSpec
from pyspark.sql import functions as F

_ROUNDING_SCALE = 1000.0
_MAX_SCALABLE_VALUE = 1e12


def finite_or_null(number: Column) -> Column:
    """Return the number, or null if it is NaN or infinite."""
    return F.when(F.abs(number) < math.inf, number)


def finite_sum(number: Column, over: WindowSpec | None = None) -> Column:
    """Sum the finite values in a group or window, returning 0 if there are none.

    The last digits of a plain sum of doubles depend on row order, so batch, merge and streaming
    results would differ. Each value is therefore split into whole thousandths, which doubles add
    exactly, and a remainder that is zero for any value with up to three decimal places. The result
    splits the same way, so re-aggregated totals are also exact. Unlike a decimal sum, this cannot
    overflow: values with more decimal places and totals above 1e12 fall back to double precision.
    """
    scaled = F.when(
        F.abs(number) < _MAX_SCALABLE_VALUE, F.rint(number * _ROUNDING_SCALE)
    )
    scaled = scaled.otherwise(0.0)
    scaled_sum = F.sum(scaled)
    remainder = F.sum(finite_or_null(number) - scaled / _ROUNDING_SCALE)
    if over is not None:
        scaled_sum = scaled_sum.over(over)
        remainder = remainder.over(over)
    return F.coalesce(scaled_sum / _ROUNDING_SCALE + remainder, F.lit(0.0))


def count_sum(count: Column, over: WindowSpec | None = None) -> Column:
    """Sum the non-null counts in a group or window, returning 0 if there are none."""
    total = F.sum(count)
    return F.coalesce(total if over is None else total.over(over), F.lit(0))
