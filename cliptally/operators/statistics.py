"""Event aggregations for the four core statistics.

An event with a missing field is excluded only from statistics that need that field, and events are
not deduplicated. Sums and counts are partially aggregated before the shuffle, and distinct clips are
keyed by (publisher, clip), so a skewed publisher's traffic is spread over all tasks.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions import clock
from cliptally.functions.lists import join_with_commas
from cliptally.functions.numbers import count_sum, finite_sum
from cliptally.schemas import EVENT_SCHEMA, EVENT_FIELDS


def project_events(
    records: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Select the given fields and cast them to the event schema. Missing columns become null."""
    existing_cols = set(records.columns)
    values = {
        name: F.col(name) if name in existing_cols else F.lit(None) for name in fields
    }
    return records.select(
        [v.cast(EVENT_SCHEMA[name].dataType).alias(name) for name, v in values.items()]
    )


def filter_publisher_events(events: DataFrame) -> DataFrame:
    """Keep rows with a non-null `publisher_id`."""
    return events.filter(F.col("publisher_id").isNotNull())


def prepare_country_events(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Keep events with a country and a valid timestamp, and add their `daynight` label in `zone`."""
    timestamp = F.col("timestamp")
    valid_events = events.filter(
        F.col("country").isNotNull() & clock.is_valid_timestamp(timestamp)
    )
    return valid_events.withColumn("daynight", clock.day_night(timestamp, zone))


def prepare_daily_publisher_events(events: DataFrame) -> DataFrame:
    """Keep events with a publisher and a valid timestamp, and add their UTC `event_date`."""
    timestamp = F.col("timestamp")
    valid_events = filter_publisher_events(events).filter(
        clock.is_valid_timestamp(timestamp)
    )
    return valid_events.withColumn("event_date", clock.utc_date(timestamp))


def total_viewable_time() -> Column:
    """Sum finite `viewable_time` values, from either raw events or pre-aggregated totals."""
    return finite_sum(F.col("viewable_time")).alias("viewable_time")


def event_count() -> Column:
    """Return the number of events with a non-null id as `count`."""
    return F.count("event_id").alias("count")


def unique_clip_count() -> Column:
    """Aggregate `unique_clips_count`: the exact number of distinct clips."""
    return F.count_distinct("clip").alias("unique_clips_count")


def viewable_time_by_publisher(events: DataFrame) -> DataFrame:
    """Aggregate batch or streaming events into (publisher_id, viewable_time)."""
    return (
        filter_publisher_events(events)
        .groupBy("publisher_id")
        .agg(total_viewable_time())
    )


def event_count_by_publisher(
    events: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Aggregate batch or streaming events into (*within, publisher_id, count)."""
    return (
        filter_publisher_events(events)
        .groupBy(*within, "publisher_id")
        .agg(event_count())
    )


def unique_clip_count_by_publisher(events: DataFrame) -> DataFrame:
    """(publisher_id, unique_clips_count), without ever holding a set in one place."""
    return (
        filter_publisher_events(events).groupBy("publisher_id").agg(unique_clip_count())
    )


def clip_pairs(events: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Select (*within, publisher_id, clip) where both ids are non-null, keeping duplicates."""
    return events.select(*within, "publisher_id", "clip").filter(
        F.col("publisher_id").isNotNull() & F.col("clip").isNotNull()
    )


def explode_clip_lists(clip_lists: DataFrame) -> DataFrame:
    """Explode `unique_clips` into (publisher_id, clip) rows. An empty array yields a null clip."""
    return clip_lists.select(
        "publisher_id", F.explode_outer("unique_clips").alias("clip")
    )


def collect_sorted_clips() -> Column:
    """Collect already deduplicated clips into the sorted array `unique_clips`.

    This is the only place that collects a publisher's full clip set into one row. It is for outputs
    that require one list per publisher; state always stores sets as (publisher_id, clip) rows.
    """
    return F.sort_array(F.collect_list("clip")).alias("unique_clips")


def unique_clips_by_publisher(events: DataFrame) -> DataFrame:
    """Return (publisher_id, unique_clips) with a sorted array of each publisher's distinct clips."""
    pairs = filter_publisher_events(events).select("publisher_id", "clip").distinct()
    return pairs.groupBy("publisher_id").agg(collect_sorted_clips())


def build_clip_lists(pairs: DataFrame, clip_counts: DataFrame) -> DataFrame:
    """(publisher_id, unique_clips, unique_clips_count) from state kept as pairs and set sizes."""
    return (
        pairs.unionByName(clip_counts, allowMissingColumns=True)
        .groupBy("publisher_id")
        .agg(
            collect_sorted_clips(),
            F.sum("unique_clips_count").alias("unique_clips_count"),
        )
    )


def format_clip_sets(clip_sets: DataFrame) -> DataFrame:
    """Format the `unique_clips` array as a comma-separated string and add its element count."""
    clips = F.col("unique_clips")
    return clip_sets.withColumns(
        {
            "unique_clips": join_with_commas(clips),
            "unique_clips_count": F.size(clips).cast("long"),
        }
    )


def label_day_night(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Add `epoch_second`, `hour` and `daynight`, which are all null for invalid timestamps."""
    timestamp = F.col("timestamp")
    return events.withColumns(
        {
            "epoch_second": clock.epoch_second(timestamp),
            "hour": clock.hour_of_day(timestamp, zone),
            "daynight": clock.day_night(timestamp, zone),
        }
    )


def views_by_country_day_night(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """(country, daynight, count), over a table or a stream. One zone applies to all countries."""
    return prepare_country_events(events, zone).groupBy("country", "daynight").count()


def views_relabelled_by_zone(events: DataFrame, zone: str) -> DataFrame:
    """(country, daynight, count, relabelled) in `zone`; the last are those that UTC would flip."""
    differs_from_utc = F.col("daynight") != clock.day_night(F.col("timestamp"))
    return (
        prepare_country_events(events, zone)
        .groupBy("country", "daynight")
        .agg(
            F.count("*").alias("count"),
            F.count_if(differs_from_utc).alias("relabelled"),
        )
    )


def count_views_by_local_time(
    events: DataFrame, country_zones: Mapping[str, str]
) -> DataFrame:
    """Count views per (country, zone, daynight), using each country's local time.

    `country_zones` maps country codes to time zones. Unmapped countries default to UTC.
    """
    country = F.col("country")
    timestamp = F.col("timestamp")
    zone_name, label = F.lit("UTC"), F.col("daynight")
    for code, zone in country_zones.items():
        zone_name = F.when(country == code, zone).otherwise(zone_name)
        label = F.when(country == code, clock.day_night(timestamp, zone)).otherwise(
            label
        )
    keys = [country, zone_name.alias("zone"), label.alias("daynight")]
    return prepare_country_events(events).groupBy(keys).count()


def day_and_night_counts() -> list[Column]:
    """Return the `day` and `night` aggregate expressions for (daynight, count) rows."""
    return [
        count_sum(F.when(F.col("daynight") == label, F.col("count"))).alias(label)
        for label in (clock.DAY, clock.NIGHT)
    ]


def pivot_day_night(country_counts: DataFrame) -> DataFrame:
    """(country, day, night) from (country, daynight, count); a missing side is 0."""
    return country_counts.groupBy("country").agg(*day_and_night_counts())
