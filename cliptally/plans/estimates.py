"""Approximate queries backed by stored sketches. Error bounds are checked in the tests."""

from pyspark.sql import DataFrame, SparkSession

from cliptally.jobs import summaries
from cliptally.operators import statistics
from cliptally.plans.inputs import read_event_log
from cliptally.sources.scratch import scratch_location
from cliptally.sources.tables import read_table


def approx_merge_unique_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct clips per publisher from sketches of the stored sets and new events.

    A sketch uses at most 32 KiB regardless of the set's cardinality. Estimates are within 5%.
    """
    store = summaries.ClipSummaries(spark, scratch_location(spark, "clip-summaries"))
    stored_df = read_table(spark, folder, "stored_unique_clips")
    store.add(statistics.explode_clip_lists(stored_df), "stored-sets")
    store.add(read_event_log(spark, folder), "event-log")
    return store.estimates()


def approx_unique_clips_trailing_week(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct clips per publisher and event date over a trailing seven-day window.

    Daily sketches are merged, so a clip seen on several days counts once and no event is read
    twice.
    """
    store = summaries.DailyClipSummaries(
        spark, scratch_location(spark, "daily-summaries")
    )
    store.add(read_event_log(spark, folder), "event-log")
    return store.estimates(days=7)


def approx_top_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the top publishers and their event counts from a fixed-size sketch.

    Counts are accurate to within 0.1% of the total event count. Publishers whose counts differ by
    less than that may be ranked out of order.
    """
    store = summaries.PublisherFrequencies(
        spark, scratch_location(spark, "frequencies")
    )
    store.add(read_event_log(spark, folder), "event-log")
    return store.estimates()
