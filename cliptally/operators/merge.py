"""Merge any number of partial statistics (stored totals, new batches or both) in any order.

Inputs are unioned and aggregated rather than joined. This preserves keys found in only one input
and needs a single shuffle regardless of the number of inputs.
"""

from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions import clock
from cliptally.functions.numbers import count_sum, finite_sum
from cliptally.operators import statistics
from cliptally.schemas import CLIP_PAIR_SCHEMA, DOUBLE, LONG, TEXT, build_schema

# Each row is keyed by publisher, (publisher, clip) or (country, daynight); other keys are null.
GROUP_KEYS = ("publisher_id", "clip", "country", "daynight")
_INCREMENT_SCHEMA = build_schema(
    **dict.fromkeys(GROUP_KEYS, TEXT), viewable_time=DOUBLE, count=LONG
)


class StoredTotals(NamedTuple):
    """The four statistics as separate tables, with the clip sets as lists."""

    viewable_time: DataFrame
    publisher_counts: DataFrame
    unique_clips: DataFrame
    country_counts: DataFrame


class Parts(NamedTuple):
    """The statistics as publisher totals, distinct (publisher_id, clip) and country counts."""

    publishers: DataFrame
    pairs: DataFrame
    countries: DataFrame

    @classmethod
    def of_reduced(cls, aggregated: DataFrame, within: Sequence[str] = ()) -> "Parts":
        """Build from the output of `aggregate_events`."""
        publisher_totals = aggregated.filter(is_publisher_total())
        country_counts = aggregated.filter(F.col("country").isNotNull())
        return cls(
            publisher_totals.select(*within, "publisher_id", "viewable_time", "count"),
            statistics.clip_pairs(aggregated, within),
            country_counts.select(*within, "country", "daynight", "count"),
        )

    @classmethod
    def of_stored(cls, stored: StoredTotals) -> "Parts":
        """Build from stored tables. A publisher gets a row from each table it appears in."""
        clip_publishers = stored.unique_clips.select("publisher_id")
        return cls(
            union_by_name(
                stored.viewable_time, stored.publisher_counts, clip_publishers
            ),
            statistics.clip_pairs(
                statistics.explode_clip_lists(stored.unique_clips)
            ).distinct(),
            stored.country_counts,
        )


def union_by_name(*parts: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), parts
    )


def build_increments(
    events: DataFrame, zone: str = "UTC", passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Explode batch or streaming events to (*passthrough_cols, *GROUP_KEYS, viewable_time, count).

    Each event produces a row for its publisher, one for its clip and one for its country and
    day/night label in `zone`, so a single aggregation by `GROUP_KEYS` covers all four statistics.
    Rows that contribute to no statistic have all-null keys.
    """

    def build_row(condition: Column, **values: Column) -> Column:
        typed_cols = (
            F.lit(values.get(f.name)).cast(f.dataType).alias(f.name)
            for f in _INCREMENT_SCHEMA
        )
        return F.when(condition, F.struct(*typed_cols))

    publisher, country, daynight = map(F.col, ("publisher_id", "country", "daynight"))
    viewable_time = F.col("viewable_time")
    has_publisher = publisher.isNotNull()
    increments = F.array(
        build_row(
            has_publisher,
            publisher_id=publisher,
            viewable_time=viewable_time,
            count=_count_increment(),
        ),
        build_row(has_publisher, publisher_id=publisher, clip=F.col("clip")),
        build_row(
            country.isNotNull() & daynight.isNotNull(),
            country=country,
            daynight=daynight,
            count=F.lit(1),
        ),
    )
    with_daynight = events.withColumn(
        "daynight", clock.day_night(F.col("timestamp"), zone)
    )
    return with_daynight.select(*passthrough_cols, F.inline(increments))


def aggregate_events(
    events: DataFrame, zone: str = "UTC", within: Sequence[str] = ()
) -> DataFrame:
    """Sum the output of `build_increments` by (*within, *GROUP_KEYS) in one pass over the events."""
    return _sum_by_keys(build_increments(events, zone, within), [*within, *GROUP_KEYS])


def is_publisher_total() -> Column:
    """Return whether a row keyed by `GROUP_KEYS` holds a publisher's viewable time and count."""
    return F.col("publisher_id").isNotNull() & F.col("clip").isNull()


def build_publisher_increments(
    events: DataFrame, passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return one (*passthrough_cols, publisher_id, viewable_time, count) increment per event."""
    return events.select(
        *passthrough_cols, "publisher_id", "viewable_time", _count_increment()
    )


def build_clip_increments(
    df: DataFrame, is_new_pair: Column | None = None
) -> DataFrame:
    """What each pair seen for the first time adds to its publisher's `unique_clips_count`.

    Every row is such a pair, unless `is_new_pair` picks some; the others then stay and add nothing.
    """
    increment = F.lit(1) if is_new_pair is None else F.when(is_new_pair, 1)
    return df.withColumn("unique_clips_count", increment.cast("long")).drop("clip")


def merge_publisher_totals(*parts: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Sum all non-key columns of `parts` by (*within, publisher_id).

    Null and non-finite values count as 0.
    """
    return _sum_by_keys(
        statistics.filter_publisher_events(union_by_name(*parts)),
        [*within, "publisher_id"],
    )


def merge_country_counts(*parts: DataFrame) -> DataFrame:
    """Add up (country, daynight, count) rows; those without a country or a label are left out."""
    keys = ["country", "daynight"]
    return _sum_by_keys(union_by_name(*parts).dropna(subset=keys), keys)


def merge_viewable_time(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Add the viewable time of new events to the stored (publisher_id, viewable_time) totals."""
    return merge_publisher_totals(
        stored, build_publisher_increments(events).drop("count")
    )


def merge_publisher_counts(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Return updated (publisher_id, count) for all publishers; a top-N limit would lose counts."""
    return merge_publisher_totals(
        stored, build_publisher_increments(events).drop("viewable_time")
    )


def merge_unique_clips(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Merge the clips of new events into the stored (publisher_id, unique_clips) sets."""
    event_clips = events.select("publisher_id", "clip")
    return statistics.unique_clips_by_publisher(
        union_by_name(statistics.explode_clip_lists(stored), event_clips)
    )


def merge_country_day_night(
    stored: DataFrame, events: DataFrame, zone: str = "UTC"
) -> DataFrame:
    """(country, daynight, count): the stored counts plus the views of new events."""
    return merge_country_counts(
        stored, statistics.views_by_country_day_night(events, zone)
    )


def union_clip_sets(stored: DataFrame, archived: DataFrame) -> DataFrame:
    """Union all clip lists per publisher into (publisher_id, unique_clips, archive_only).

    `archive_only` counts the clips missing from the publisher's stored list.
    """
    clip_pairs = union_by_name(
        statistics.explode_clip_lists(stored).withColumn("stored", F.lit(True)),
        statistics.explode_clip_lists(archived).withColumn("stored", F.lit(False)),
    )
    archive_only = F.count_if(F.col("clip").isNotNull() & ~F.col("stored"))
    return (
        statistics.filter_publisher_events(clip_pairs)
        .groupBy("publisher_id", "clip")
        .agg(F.bool_or("stored").alias("stored"))
        .groupBy("publisher_id")
        .agg(statistics.collect_sorted_clips(), archive_only.alias("archive_only"))
    )


def find_new_clip_pairs(pairs: DataFrame, known_pairs: DataFrame) -> DataFrame:
    """Return the rows of `pairs` whose (publisher_id, clip) is not in `known_pairs`.

    Uses a sort-merge join regardless of input size. If `known_pairs` is bucketed by the join key,
    only `pairs` is shuffled, and neither a high-volume publisher nor a popular clip causes skew.
    """
    return pairs.join(known_pairs.hint("merge"), CLIP_PAIR_SCHEMA.names, "left_anti")


def _count_increment() -> Column:
    return F.isnotnull("event_id").cast("long").alias("count")


def _sum_by_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    sum_exprs = [
        (finite_sum if dtype == "double" else count_sum)(F.col(name)).alias(name)
        for name, dtype in df.dtypes
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*sum_exprs)
