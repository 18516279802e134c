"""Streaming deduplication over the full history, for exact clip sets and duplicate events.

Spark's state store holds one small entry per distinct row, never a publisher's whole set. A
micro-batch looks up only its own rows and appends only new ones, so its cost does not grow with
the history.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cliptally.functions.event_json import event_fields
from cliptally.operators import merge, statistics
from cliptally.schemas import (
    CLIP_PAIR_SCHEMA,
    DOUBLE,
    LONG,
    PUBLISHER_CLIPS_SCHEMA,
    TEXT,
    build_schema,
)
from cliptally.sources.tables import stream_files
from cliptally.sources.versioned import Draft, Table, VersionedOutput
from cliptally.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    event_stream,
    start_versioned_stream,
)

CLIPS_TABLE = Table("clips", CLIP_PAIR_SCHEMA, appends=True)
CLIP_COUNTS_TABLE = Table(
    "sizes",
    build_schema(publisher_id=TEXT, unique_clips_count=LONG),
    appends=True,
    combine=merge.merge_publisher_totals,
)
DISTINCT_TOTALS_TABLE = Table(
    "publishers",
    build_schema(publisher_id=TEXT, count=LONG, viewable_time=DOUBLE),
    appends=True,
    combine=merge.merge_publisher_totals,
)


def deduplicate_stream(
    df: DataFrame, historical_df: DataFrame | None = None
) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Nulls compare equal.

    `dropDuplicates` would send all copies of a row to one task, whereas an aggregation combines
    them before the shuffle. Rows are tagged with the batch timestamp, which Spark fixes per
    micro-batch and restores on replay, and a row is new if it has no other timestamp. Rows in the
    `historical_df` stream are treated as already seen.
    """
    timestamped_df = (
        mark_as_current(df)
        if historical_df is None
        else mark_as_current(df).unionByName(mark_as_historical(historical_df))
    )
    flagged_df = timestamped_df.groupBy(df.columns).agg(is_first_seen().alias("is_new"))
    return flagged_df.filter("is_new").select(df.columns)


def mark_as_current(df: DataFrame) -> DataFrame:
    """Set `seen_at` to the timestamp of the current micro-batch."""
    return df.withColumn("seen_at", F.current_timestamp())


def mark_as_historical(df: DataFrame) -> DataFrame:
    """Set `seen_at` to the Unix epoch, which precedes every micro-batch."""
    return df.withColumn("seen_at", F.timestamp_seconds(F.lit(0)))


def is_first_seen() -> Column:
    """Return an aggregate over `seen_at` that is true for keys first seen in this micro-batch."""
    return (F.min("seen_at") == F.current_timestamp()) & (
        F.max("seen_at") == F.current_timestamp()
    )


def follow_unique_clips(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain all-time distinct (publisher_id, clip) pairs and exact counts per publisher."""

    def write_batch(draft: Draft, new_pairs_df: DataFrame) -> None:
        increments_df = new_pairs_df.groupBy("publisher_id").agg(
            F.count("clip").alias("unique_clips_count")
        )
        draft.write(CLIPS_TABLE, statistics.clip_pairs(new_pairs_df))
        draft.write(CLIP_COUNTS_TABLE, increments_df)

    # Keep null clips so that a publisher with no clips gets a count of 0.
    pairs_df = statistics.filter_publisher_events(
        event_stream(spark, source, options)
    ).select(CLIP_PAIR_SCHEMA.names)
    return start_versioned_stream(
        deduplicate_stream(pairs_df),
        write_batch,
        state,
        output,
        options,
        cache_updates=True,
    )


def read_unique_clips(spark: SparkSession, output: str) -> DataFrame:
    """(publisher_id, unique_clips, unique_clips_count) from the tables of `follow_unique_clips`."""
    versioned_output = VersionedOutput(spark, output)
    version = versioned_output.latest()
    return statistics.build_clip_lists(
        versioned_output.read(CLIPS_TABLE, version),
        versioned_output.read(CLIP_COUNTS_TABLE, version),
    )


def follow_new_clip_pairs(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    known_clips: str | None = None,
) -> StreamingQuery:
    """Append each (publisher_id, clip) once, in the micro-batch where it first appears.

    `known_clips` is the path of a Parquet table of clip lists to exclude from the output.
    It is fully loaded into the state store in the first micro-batch and is not read again.
    """
    known_pairs_df = None
    if known_clips is not None:
        clip_lists_df = stream_files(spark, PUBLISHER_CLIPS_SCHEMA, known_clips)
        known_pairs_df = statistics.clip_pairs(
            statistics.explode_clip_lists(clip_lists_df)
        )
    new_pairs_df = deduplicate_stream(
        statistics.clip_pairs(event_stream(spark, source, options)), known_pairs_df
    )
    return start_versioned_stream(
        new_pairs_df,
        lambda draft, batch_df: draft.write(CLIPS_TABLE, batch_df),
        state,
        output,
        options,
    )


def read_emitted_clip_pairs(spark: SparkSession, output: str) -> DataFrame:
    """Read every (publisher_id, clip) emitted by `follow_new_clip_pairs`."""
    return VersionedOutput(spark, output).read(CLIPS_TABLE)


def follow_totals_without_repeats(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain event count and viewable time per publisher, deduplicating on all six fields."""

    def write_batch(draft: Draft, new_events_df: DataFrame) -> None:
        increments_df = merge.merge_publisher_totals(
            merge.build_publisher_increments(new_events_df)
        )
        draft.write(DISTINCT_TOTALS_TABLE, increments_df)

    events_df = statistics.filter_publisher_events(
        event_stream(spark, source, options)
    ).select(event_fields())
    return start_versioned_stream(
        deduplicate_stream(events_df), write_batch, state, output, options
    )


def current_totals_without_repeats(spark: SparkSession, output: str) -> DataFrame:
    """Read (publisher_id, count, viewable_time) from `follow_totals_without_repeats` output."""
    return VersionedOutput(spark, output).read(DISTINCT_TOTALS_TABLE)
