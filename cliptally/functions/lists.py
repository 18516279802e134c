"""List and set operations on array columns. Null arrays are treated as empty throughout."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def or_empty(items: Column) -> Column:
    """Return the array, or an empty array if it is null."""
    return F.coalesce(items, F.array())


def distinct_non_null(items: Column) -> Column:
    """Return the distinct non-null elements of an array. Order is not guaranteed."""
    return F.array_except(or_empty(items), F.array(F.lit(None)))


def distinct_size(items: Column) -> Column:
    """Count the distinct non-null elements of an array."""
    return F.size(distinct_non_null(items)).cast("long")


def join_with_commas(items: Column) -> Column:
    """Join the elements in order with commas, without escaping. Return '' for an empty array."""
    return F.array_join(or_empty(items), ",")


def pair_key(first: Column, second: Column) -> Column:
    """Build a collision-free composite string key, or return null if either part is null.

    Spark's array set functions hash strings but compare structs pairwise, which is quadratic.
    """
    return F.concat(F.octet_length(first).cast("string"), F.lit(":"), first, second)
