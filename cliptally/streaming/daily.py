"""Streaming publisher statistics per UTC date, in a table partitioned by `event_date`.

Dates are never finalized, since an event may arrive a year late. Spark's state store tracks the
clips seen per publisher and date, and each micro-batch appends only increments to the affected
partitions. It does not read the table; readers sum the increments per key (merge-on-read).
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cliptally.operators import merge, statistics
from cliptally.schemas import DATE, DOUBLE, LONG, TEXT, build_schema
from cliptally.sources.versioned import Draft, Table, VersionedOutput
from cliptally.streaming.distinct import deduplicate_stream
from cliptally.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    event_stream,
    start_versioned_stream,
)

DAILY_TOTALS_TABLE = Table(
    "publishers",
    build_schema(
        event_date=DATE,
        publisher_id=TEXT,
        viewable_time=DOUBLE,
        count=LONG,
        unique_clips_count=LONG,
    ),
    partition="event_date",
    appends=True,
    combine=partial(merge.merge_publisher_totals, within=["event_date"]),
)


def follow_daily_statistics(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Start the daily statistics stream. A micro-batch writes only affected publishers and dates."""

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Range partitioning gives a small date one file and spreads a large one over several tasks.
        changes_df = DAILY_TOTALS_TABLE.combine(batch_df).repartitionByRange(
            "event_date", "publisher_id"
        )
        draft.write(DAILY_TOTALS_TABLE, changes_df)

    events_df = statistics.prepare_daily_publisher_events(
        event_stream(spark, source, options)
    )
    new_pairs_df = deduplicate_stream(statistics.clip_pairs(events_df, ["event_date"]))
    increments_df = merge.union_by_name(
        merge.build_publisher_increments(events_df, ["event_date"]),
        merge.build_clip_increments(new_pairs_df),
    )
    return start_versioned_stream(increments_df, write_batch, state, output, options)


def current_daily_statistics(spark: SparkSession, output: str) -> DataFrame:
    """(event_date, publisher_id, viewable_time, count, unique_clips_count) of every date so far."""
    return VersionedOutput(spark, output).read(DAILY_TOTALS_TABLE)
