"""Distributed running totals that avoid moving a whole table or group to a single partition.

An unpartitioned window, or a window over one hot key, runs in a single task. These functions
instead range-partition the rows, aggregate each partition, and add the preceding partitions' totals.
"""

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from cliptally.functions.literals import typed_literal
from cliptally.functions.numbers import count_sum
from cliptally.operators.merge import union_by_name
from cliptally.sources.scratch import materialize


class RunningTotals(NamedTuple):
    """Rows with running total columns, and the grand total of each column."""

    rows: DataFrame
    grand_totals: dict[str, int]


def assign_range_partitions(
    df: DataFrame, order_by: Sequence[Column | str]
) -> DataFrame:
    """Split `df` into range partitions of similar size and add the partition id as `range_no`.

    The result is materialized so the sampled partition boundaries stay fixed.
    """
    partitioned = df.repartitionByRange(*order_by).withColumn(
        "range_no", F.spark_partition_id()
    )
    return materialize(partitioned, "ranges")


def compute_running_totals(
    df: DataFrame, order_by: Sequence[Column], **measures: Column
) -> RunningTotals:
    """Add a cumulative sum column for each integer measure, including the current row.

    `order_by` must not have ties. Only one subtotal row per partition is collected to the driver.
    """
    partitioned = assign_range_partitions(df, order_by)
    sum_exprs = [count_sum(measure).alias(name) for name, measure in measures.items()]
    subtotals = {
        row["range_no"]: row
        for row in partitioned.groupBy("range_no").agg(*sum_exprs).collect()
    }
    ordered_subtotals = [
        subtotals.get(range_no) for range_no in range(max(subtotals, default=0) + 1)
    ]

    running_window = Window.partitionBy("range_no").orderBy(*order_by)
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    columns, grand_totals = {}, {}
    for name, measure in measures.items():
        offsets = list(
            accumulate(
                (row[name] if row else 0 for row in ordered_subtotals), initial=0
            )
        )
        offset = F.get(typed_literal(offsets, "array<bigint>"), "range_no")
        columns[name] = offset + count_sum(measure, running_window)
        grand_totals[name] = offsets[-1]
    return RunningTotals(
        partitioned.withColumns(columns).drop("range_no"), grand_totals
    )


def compute_running_aggregates_by_key(
    df: DataFrame,
    key: str,
    step: str,
    aggregates: Mapping[str, Callable[..., Column]],
    include_current: bool = True,
) -> DataFrame:
    """Replace each column in `aggregates` with its running aggregate per `key`, ordered by `step`.

    Expects one row per key and non-null step. Each aggregate function takes a column and an optional
    window, like `count_sum`, and must accept its own partial results as input.

    A key with many rows spans several range partitions. In each, an extra first row carries forward
    the key's aggregate over the preceding partitions. The query plan does not depend on the number
    or distribution of steps.
    """

    def build_window_aggregates(
        window: WindowSpec, frame_end: int
    ) -> dict[str, Column]:
        window = window.rowsBetween(Window.unboundedPreceding, frame_end)
        return {
            name: aggregate(F.col(name), window)
            for name, aggregate in aggregates.items()
        }

    partitioned = assign_range_partitions(df, [key, step])
    preceding_aggregates = (
        partitioned.groupBy(key, "range_no")
        .agg(
            *[
                aggregate(F.col(name)).alias(name)
                for name, aggregate in aggregates.items()
            ]
        )
        .withColumns(
            build_window_aggregates(
                Window.partitionBy(key).orderBy("range_no"), frame_end=-1
            )
        )
    )
    partition_window = Window.partitionBy(key, "range_no").orderBy(
        F.asc_nulls_first(step)
    )
    return (
        union_by_name(partitioned, preceding_aggregates)
        .withColumns(
            build_window_aggregates(
                partition_window, frame_end=0 if include_current else -1
            )
        )
        .filter(F.col(step).isNotNull())
        .drop("range_no")
    )
