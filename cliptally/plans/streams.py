"""Run each streaming query from empty state over all available input and read back its output."""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cliptally.jobs.publish import publish_events
from cliptally.jobs.snapshot import SnapshotStore
from cliptally.operators import keyed, messages, statistics
from cliptally.plans import sql_fragments as sql
from cliptally.plans import totals as table_totals
from cliptally.plans.inputs import read_event_log, read_stored_totals
from cliptally.sources.channel import read_channel
from cliptally.sources.scratch import scratch_location
from cliptally.sources.tables import table_location
from cliptally.streaming import daily, distinct, landing, publisher, subscriber, totals
from cliptally.streaming.runner import AVAILABLE_NOW_OPTIONS, StreamOptions


def _run_available_now(
    follow: Callable[..., StreamingQuery],
    spark: SparkSession,
    source: str,
    options: StreamOptions = AVAILABLE_NOW_OPTIONS,
    **arguments,
) -> str:
    """Run a streaming query over all available data at `source` and return its output path."""
    scratch_dir = scratch_location(spark, follow.__name__)
    output_path = f"{scratch_dir}/output"
    follow(
        spark, source, f"{scratch_dir}/state", output_path, options, **arguments
    ).awaitTermination()
    return output_path


def _events_location(folder: str) -> str:
    return table_location(folder, "view_events")


def _messages_location(folder: str) -> str:
    return table_location(folder, "channel_messages")


def stream_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return the subscriber's snapshot after it has consumed all messages.

    The rows match `first_snapshot`. Malformed messages are stored in the snapshot's rejects.
    """
    output_path = _run_available_now(
        subscriber.follow_snapshot, spark, _messages_location(folder)
    )
    return SnapshotStore(spark, output_path).rows()


STREAM_SNAPSHOT_SQL = sql.snapshot_rows(sql.MESSAGE_EVENTS)


def resume_stream_from_stored(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize a subscriber from the stored totals, consume all messages and return its snapshot.

    The stored totals are included exactly once, even if no message contains events.
    """
    stored_totals = read_stored_totals(spark, folder)
    output_path = _run_available_now(
        subscriber.follow_snapshot,
        spark,
        _messages_location(folder),
        stored=stored_totals,
    )
    return SnapshotStore(spark, output_path).rows()


RESUME_STREAM_FROM_STORED_SQL = sql.snapshot_rows(sql.MESSAGE_EVENTS, with_stored=True)


def publish_and_subscribe(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the event log to a channel, consume it and return the subscriber's snapshot.

    The subscriber reads only the channel, so a result that matches `first_snapshot` verifies end to
    end that no data was lost or modified in transit.
    """
    channel = scratch_location(spark, "channel")
    publish_events(read_event_log(spark, folder), channel)
    text_options = replace(AVAILABLE_NOW_OPTIONS, source_format="text")
    output_path = _run_available_now(
        subscriber.follow_snapshot, spark, channel, text_options
    )
    return SnapshotStore(spark, output_path).rows()


PUBLISH_AND_SUBSCRIBE_SQL = sql.snapshot_rows("view_events")


def stream_published_events(spark: SparkSession, folder: str) -> DataFrame:
    """Stream each event to a channel exactly once and return the channel's decoded events."""
    channel = _run_available_now(
        publisher.follow_and_publish, spark, _events_location(folder)
    )
    return messages.decode_messages(read_channel(spark, channel).select("value")).drop(
        "position"
    )


STREAM_PUBLISHED_EVENTS_SQL = f"SELECT * FROM {sql.FINITE_EVENTS}"


def read_event_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each message's events exactly once and return the table, partitioned by event date.

    Events are keyed by (message_id, position). Events without a valid timestamp have a null date.
    """
    return landing.read_landed_events(
        spark,
        _run_available_now(landing.follow_events, spark, _messages_location(folder)),
    )


READ_EVENT_STREAM_SQL = f"""
SELECT * EXCLUDE (received_at), {sql.EVENT_DATE} AS event_date FROM {sql.MESSAGE_EVENTS}
"""


def stream_keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the messages' events into a last-write-wins key-value store and return its entries.

    Unlike in `write_keyed_events`, conflicts are resolved by arrival order rather than timestamp.
    `message_id` identifies the message that last wrote each key.
    """
    output_path = _run_available_now(
        landing.follow_keyed_events, spark, _messages_location(folder)
    )
    return keyed.decode_entries(
        landing.read_current_keyed_events(spark, output_path), known_whole=True
    )


STREAM_KEYED_EVENTS_SQL = f"""
SELECT event_id AS key, message_id, {sql.FIELDS}
FROM {sql.MESSAGE_EVENTS} WHERE event_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY message_id DESC, position DESC) = 1
"""


def stream_viewable_time(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the all-time viewable time per publisher.

    The final result matches `viewable_time_by_publisher` regardless of how events were batched.
    """
    output_path = _run_available_now(
        totals.follow_viewable_time, spark, _events_location(folder)
    )
    return totals.current_rows(spark, output_path, totals.VIEWABLE_TIME_TABLE)


STREAM_VIEWABLE_TIME_SQL = table_totals.VIEWABLE_TIME_BY_PUBLISHER_SQL


def stream_top_publishers(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the all-time publisher leaderboard.

    Events received while a publisher was outside the top N still count, so the final result
    matches `top_publishers`.
    """
    output_path = _run_available_now(
        totals.follow_top_publishers, spark, _events_location(folder)
    )
    return totals.current_rows(spark, output_path, totals.LEADERBOARD_TABLE)


STREAM_TOP_PUBLISHERS_SQL = table_totals.TOP_PUBLISHERS_SQL


def stream_country_day_night(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute the all-time day and night view counts per country.

    Views are labelled by event time and are counted no matter how late they arrive.
    """
    output_path = _run_available_now(
        totals.follow_country_views, spark, _events_location(folder)
    )
    return totals.current_rows(spark, output_path, totals.COUNTRY_VIEWS_TABLE)


STREAM_COUNTRY_DAY_NIGHT_SQL = table_totals.VIEWS_BY_COUNTRY_DAY_NIGHT_SQL


def stream_approx_unique_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally estimate distinct clip counts, using bounded state per publisher.

    Prefer this to `stream_unique_clips` when cardinality is unbounded and 5% error is acceptable.
    """
    output_path = _run_available_now(
        totals.follow_clip_estimates, spark, _events_location(folder)
    )
    return totals.current_rows(spark, output_path, totals.CLIP_ESTIMATES_TABLE)


def stream_unique_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute each publisher's exact all-time clip set and its size.

    The stream stores one row per (publisher_id, clip) pair. Clips are sorted and concatenated only
    when building this result.
    """
    output_path = _run_available_now(
        distinct.follow_unique_clips, spark, _events_location(folder)
    )
    return statistics.format_clip_sets(distinct.read_unique_clips(spark, output_path))


STREAM_UNIQUE_CLIPS_SQL = f"""
SELECT publisher_id, {sql.CLIP_TEXT} AS unique_clips, count(DISTINCT clip) AS unique_clips_count
FROM {sql.PUBLISHER_EVENTS} GROUP BY ALL
"""


def stream_new_clip_pairs(spark: SparkSession, folder: str) -> DataFrame:
    """Return the (publisher_id, clip) pairs that the stream emitted on their first occurrence.

    Clips already in the publisher's stored set are excluded. No pair is emitted more than once.
    """
    stored_clips_path = table_location(folder, "stored_unique_clips")
    output_path = _run_available_now(
        distinct.follow_new_clip_pairs,
        spark,
        _events_location(folder),
        known_clips=stored_clips_path,
    )
    return distinct.read_emitted_clip_pairs(spark, output_path)


STREAM_NEW_CLIP_PAIRS_SQL = f"""
SELECT publisher_id, clip FROM {sql.PUBLISHER_EVENTS} WHERE clip IS NOT NULL
EXCEPT FROM {sql.STORED_PAIRS}
"""


def stream_totals_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute publisher totals, deduplicating redelivered events.

    Rows are duplicates only if all six fields are equal; a matching `event_id` is not enough.
    """
    output_path = _run_available_now(
        distinct.follow_totals_without_repeats, spark, _events_location(folder)
    )
    return distinct.current_totals_without_repeats(spark, output_path)


STREAM_TOTALS_WITHOUT_REPEATS_SQL = f"""
SELECT publisher_id, count(event_id) AS count, {sql.TIME_SUM} AS viewable_time
FROM (SELECT DISTINCT * FROM {sql.FINITE_EVENTS}) WHERE publisher_id IS NOT NULL GROUP BY ALL
"""


def stream_daily_publisher_statistics(spark: SparkSession, folder: str) -> DataFrame:
    """Incrementally compute daily publisher statistics, applying late events to their event date.

    The result has one row per UTC date and publisher, with the viewable time, event count and
    distinct clip count for that date.
    """
    output_path = _run_available_now(
        daily.follow_daily_statistics, spark, _events_location(folder)
    )
    return daily.current_daily_statistics(spark, output_path)


STREAM_DAILY_PUBLISHER_STATISTICS_SQL = f"""
SELECT {sql.EVENT_DATE} AS event_date, publisher_id, {sql.TIME_SUM} AS viewable_time,
       count(event_id) AS count, count(DISTINCT clip) AS unique_clips_count
FROM {sql.PUBLISHER_EVENTS} WHERE {sql.IS_VALID_TIMESTAMP} GROUP BY ALL
"""
