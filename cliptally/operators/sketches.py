"""Mergeable sketches for when exact clip sets or per-publisher counts are too expensive."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptally.operators import ranking
from cliptally.operators.merge import union_by_name
from cliptally.operators.statistics import filter_publisher_events

# HyperLogLog with 2^15 registers: at most 32 KiB per sketch and a standard error of 0.6%, which
# keeps every estimate within 5% even among billions. Small sets take a few bytes per clip.
_REGISTER_BITS = 15

# A frequent-items sketch of this size has a count error of at most 0.03% of all events.
MAX_TRACKED_PUBLISHERS = 10_000

# Per-task sketches are merged into this many groups before the final single-task merge.
_MERGE_GROUPS = 256

# Default for the largest top N that a frequency sketch supports.
MAX_TOP_N = 32

# One in this many hash buckets supplies a fallback publisher; see `build_frequency_sketches`.
_CLASSES_PER_SPARE = 16


def build_clip_sketches(pairs: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Build HLL sketches of distinct clips as (*within, publisher_id, sketch). Supports streaming."""
    # Add a prefix because the sketch ignores empty strings, which count as clip ids.
    prefixed_clip = F.concat(F.lit(":"), F.col("clip"))
    sketch = F.hll_sketch_agg(prefixed_clip, _REGISTER_BITS)
    return (
        filter_publisher_events(pairs)
        .groupBy(*within, "publisher_id")
        .agg(sketch.alias("sketch"))
    )


def merge_clip_sketches(*sketches: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Unite summaries of the same key. Merging the same clips again changes nothing."""
    merged_sketch = F.hll_union_agg("sketch").alias("sketch")
    return union_by_name(*sketches).groupBy(*within, "publisher_id").agg(merged_sketch)


def estimate_distinct_clips(sketch: Column) -> Column:
    """Return an HLL sketch's approximate distinct clip count as `estimated_clips`."""
    return F.hll_sketch_estimate(sketch).alias("estimated_clips")


def trailing_clip_estimates(daily_sketches: DataFrame, days: int = 7) -> DataFrame:
    """Return (publisher_id, event_date, estimated_clips) over a trailing window of `days` days.

    Each window holds one sketch per date, regardless of the publisher's event volume.
    """
    if days < 1:
        raise ValueError(f"a period lasts at least one day, not {days}")
    date_window = Window.partitionBy("publisher_id").orderBy(F.unix_date("event_date"))
    merged_sketch = F.hll_union_agg("sketch").over(
        date_window.rangeBetween(1 - days, 0)
    )
    return daily_sketches.select(
        "publisher_id", "event_date", estimate_distinct_clips(merged_sketch)
    )


def build_frequency_sketches(
    events: DataFrame, most_leaders: int = MAX_TOP_N
) -> DataFrame:
    """Build partial sketches of publisher frequency as at most a few hundred (sketch, spares) rows.

    Each task sketches its own rows, and the sketches are merged in groups. When traffic is spread
    evenly over more publishers than a sketch tracks, it reports no frequent items. A few small hash
    buckets therefore form their own groups, each supplying a fallback publisher for the leaderboard.
    """
    publisher = F.col("publisher_id")
    hash_bucket = F.pmod(F.xxhash64(publisher), _CLASSES_PER_SPARE * most_leaders)
    partition_group = most_leaders + F.spark_partition_id() % _MERGE_GROUPS
    return (
        filter_publisher_events(events)
        .filter(F.col("event_id").isNotNull())
        .withColumn(
            "group",
            F.when(hash_bucket < most_leaders, hash_bucket).otherwise(partition_group),
        )
        .groupBy("group")
        .agg(
            _top_k("accumulate", publisher).alias("sketch"),
            F.array(F.min(publisher)).alias("spares"),
        )
        .drop("group")
    )


def merge_frequency_sketches(
    *sketches: DataFrame, most_leaders: int = MAX_TOP_N
) -> DataFrame:
    """Merge frequency sketches into a single sketch with the same error bound."""
    fallback_ids = F.sort_array(F.array_distinct(F.flatten(F.collect_list("spares"))))
    # Without a grouping key, Spark's combine fails on empty partitions.
    return (
        union_by_name(*sketches)
        .groupBy(F.lit("all").alias("group"))
        .agg(
            _top_k("combine", F.col("sketch")).alias("sketch"),
            F.slice(fallback_ids, 1, most_leaders).alias("spares"),
        )
        .drop("group")
    )


def estimate_top_publishers(
    frequency_sketch: DataFrame, n: int = ranking.DEFAULT_TOP_N
) -> DataFrame:
    """Return (leader_rank, publisher_id, estimated_count) from a sketch with `most_leaders >= n`."""

    def build_fallback_entry(publisher_id: Column) -> Column:
        return F.struct(
            publisher_id.alias("item"), F.lit(1).cast("long").alias("count")
        )

    candidates = F.concat(
        _top_k("estimate", F.col("sketch")), F.transform("spares", build_fallback_entry)
    )
    counts = (
        frequency_sketch.select(F.inline(candidates))
        .groupBy(F.col("item").alias("publisher_id"))
        .agg(F.max("count").alias("count"))
    )
    return ranking.top_publishers(counts, n).withColumnRenamed(
        "count", "estimated_count"
    )


def _top_k(operation: str, value: Column) -> Column:
    """Call one of Spark's `approx_top_k_*` functions, which have no Python wrappers."""
    return F.call_function(
        f"approx_top_k_{operation}", value, F.lit(MAX_TRACKED_PUBLISHERS)
    )
