"""Compute statistics for every grouping set of publisher, country and day/night, with subtotals.

Distinct clip counts are not additive, so clips must be shuffled for every grouping set. To halve
the number of sets shuffled, day and night are aggregated as separate columns and only unpivoted
to rows at the end.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions import clock
from cliptally.functions.numbers import count_sum, finite_sum
from cliptally.operators.merge import union_by_name

DIMENSIONS = ("publisher_id", "country", "daynight")

_ALL_DAYPARTS = "all"
_DAYPARTS = (_ALL_DAYPARTS, clock.DAY, clock.NIGHT)
_GROUPING_SETS = ([], ["publisher_id"], ["country"], ["publisher_id", "country"])


def statistics_by_all_groupings(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """(grouped_by, *DIMENSIONS, views, viewable_time, count, unique_clips_count).

    `grouped_by` names the subset, or is 'total', and dimensions outside the subset hold '*'. An
    event is left out only of the subsets in which it lacks a value.
    """
    groups = _aggregate_per_group(_aggregate_per_clip(events, zone))
    is_grouped = {name: F.col(f"by_{name}") for name in DIMENSIONS}
    grouping_label = F.concat_ws(
        ",", *[F.when(is_grouped[name], name) for name in DIMENSIONS]
    )
    keys = [
        F.when(is_grouped[name], F.col(name)).otherwise("*").alias(name)
        for name in DIMENSIONS
    ]
    is_total = grouping_label == ""
    return (
        groups.filter((F.col("views") > 0) | is_total)
        .withColumn("grouped_by", F.when(is_total, "total").otherwise(grouping_label))
        .select(
            "grouped_by", *keys, "views", "viewable_time", "count", "unique_clips_count"
        )
        .dropna(subset=DIMENSIONS)
    )


def _aggregate_per_clip(events: DataFrame, zone: str) -> DataFrame:
    """Aggregate views, time and count for each of `_DAYPARTS`, per clip and grouping set."""
    measures = []
    for daypart in _DAYPARTS:
        in_daypart = (
            F.lit(True) if daypart == _ALL_DAYPARTS else F.col("daynight") == daypart
        )
        measures += [
            F.count_if(in_daypart).alias(f"{daypart}_views"),
            finite_sum(F.when(in_daypart, F.col("viewable_time"))).alias(
                f"{daypart}_time"
            ),
            F.count_if(in_daypart & F.isnotnull("event_id")).alias(f"{daypart}_count"),
        ]
    grouping_sets = [[*group_cols, "clip"] for group_cols in _GROUPING_SETS]
    return (
        events.withColumn("daynight", clock.day_night(F.col("timestamp"), zone))
        .groupingSets(grouping_sets, "publisher_id", "country", "clip")
        .agg(
            (F.grouping("publisher_id") == 0).alias("by_publisher_id"),
            (F.grouping("country") == 0).alias("by_country"),
            *measures,
        )
    )


def _aggregate_per_group(per_clip: DataFrame) -> DataFrame:
    """Roll up the per-clip measures of each group and unpivot its three dayparts into rows."""

    def aggregate_daypart(daypart: str) -> Column:
        is_viewed_clip = F.isnotnull("clip") & (F.col(f"{daypart}_views") > 0)
        return F.struct(
            F.lit(daypart != _ALL_DAYPARTS).alias("by_daynight"),
            F.lit(daypart).alias("daynight"),
            count_sum(F.col(f"{daypart}_views")).alias("views"),
            finite_sum(F.col(f"{daypart}_time")).alias("viewable_time"),
            count_sum(F.col(f"{daypart}_count")).alias("count"),
            F.count_if(is_viewed_clip).alias("unique_clips_count"),
        )

    # Add a placeholder row so that the grand total exists even when there are no events.
    grand_total = per_clip.sparkSession.sql(
        "SELECT false AS by_publisher_id, false AS by_country"
    )
    return (
        union_by_name(per_clip, grand_total)
        .groupBy("by_publisher_id", "by_country", "publisher_id", "country")
        .agg(F.inline(F.array(*map(aggregate_daypart, _DAYPARTS))))
    )
