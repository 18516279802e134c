"""Queries that ingest and publish events through tables, files, messages and the channel."""

from pyspark.sql import DataFrame, SparkSession

from cliptally.jobs import publish, quarantine
from cliptally.jobs.ingest import IngestedEvents
from cliptally.operators import messages, packing, statistics
from cliptally.plans import sql_fragments as sql
from cliptally.plans.inputs import read_event_log, read_message_log
from cliptally.sources import channel, events
from cliptally.sources.scratch import scratch_location
from cliptally.sources.tables import file_chunk_id, read_table, table_location


def read_events(spark: SparkSession, folder: str) -> DataFrame:
    """Read the event log with the explicit six-field schema, ignoring any extra columns.

    Values are not validated or modified; see `validate_events` for validation.
    """
    return events.read_events(spark, table_location(folder, "view_events"))


READ_EVENTS_SQL = f"SELECT {sql.FIELDS} FROM view_events"


def project_events(spark: SparkSession, folder: str) -> DataFrame:
    """Select the two columns needed for viewable time; the rest are pruned from the scan."""
    return statistics.project_events(
        read_event_log(spark, folder), ["publisher_id", "viewable_time"]
    )


PROJECT_EVENTS_SQL = "SELECT publisher_id, viewable_time FROM view_events"


def generate_events(spark: SparkSession, folder: str, seed: int = 0) -> DataFrame:
    """Generate a reproducible table of uniformly random events, sized to match the event log.

    Intended for load tests at production volume. Only the log's row count is used.
    """
    row_count = read_event_log(spark, folder).count()
    return publish.write_generated_events(
        spark, scratch_location(spark, "generated"), row_count, seed
    )


def validate_events(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine invalid events and count validation failures per batch of the event log.

    Each `bad_` column counts the events that fail that field's rule, so one event may count in
    several columns. A batch with unusually many failures suggests a faulty producer.
    """
    location = scratch_location(spark, "validated")
    return quarantine.validate_events(read_event_log(spark, folder), location)


VALIDATE_EVENTS_SQL = f"""
WITH checked AS (
    SELECT batch_id, regexp_full_match(clip, '[0-9]+') AS clip_ok,
           country IN ('CH', 'DE', 'EN', 'FR', 'IT', 'JP', 'NE', 'RU', 'US') AS country_ok,
           regexp_full_match(event_id,
               '[0-9a-f]{{8}}-[0-9a-f]{{4}}-4[0-9a-f]{{3}}-[89ab][0-9a-f]{{3}}-[0-9a-f]{{12}}')
               AS id_ok,
           regexp_full_match(publisher_id, '[0-9]+') AS publisher_ok,
           viewable_time BETWEEN 0 AND 29.9 AS time_ok, {sql.IS_VALID_TIMESTAMP} AS timestamp_ok
    FROM view_events)
SELECT batch_id, count(*) AS events,
       count(*) FILTER (clip_ok AND country_ok AND id_ok AND publisher_ok AND time_ok
                        AND timestamp_ok) AS valid,
       count(*) FILTER (clip_ok IS NOT TRUE) AS bad_clip,
       count(*) FILTER (country_ok IS NOT TRUE) AS bad_country,
       count(*) FILTER (id_ok IS NOT TRUE) AS bad_event_id,
       count(*) FILTER (publisher_ok IS NOT TRUE) AS bad_publisher_id,
       count(*) FILTER (time_ok IS NOT TRUE) AS bad_viewable_time,
       count(*) FILTER (timestamp_ok IS NOT TRUE) AS bad_timestamp
FROM checked GROUP BY ALL
"""


def ingest_event_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the event files and return the typed events and quarantined lines.

    A line is 'accepted' if it is a single JSON object; otherwise it is 'rejected' and its raw text
    is retained. Blank lines are skipped.
    """
    table = IngestedEvents(spark, scratch_location(spark, "ingested"))
    table.add_lines(read_table(spark, folder, "event_lines"))
    return table.rows()


INGEST_EVENT_FILES_SQL = rf"""
SELECT file_name, CASE WHEN event IS NULL THEN 'rejected' ELSE 'accepted' END AS status,
       {sql.json_fields("event")}, CASE WHEN event IS NULL THEN line END AS rejected_line
FROM (SELECT *, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS event
      FROM (SELECT *, {sql.strict_json("line")} AS parsed FROM event_lines))
WHERE NOT regexp_full_match(line, '[ \t\n\v\f\r]*')
"""


def filter_data_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each message as data, an empty poll or list, a notice, or malformed.

    Malformed messages are quarantined. `event_count` is 0 for non-data messages. A missing field or
    type mismatch never causes a message to be rejected.
    """
    location = scratch_location(spark, "screened")
    classified_df = quarantine.classify_and_quarantine_messages(
        read_message_log(spark, folder), location
    )
    return classified_df.select("message_id", "status", "event_count")


FILTER_DATA_MESSAGES_SQL = f"""
SELECT message_id,
       CASE WHEN value IS NULL THEN 'poll' WHEN regexp_full_match(value, '[0-9]+') THEN 'notice'
            WHEN len(objects) = 0 THEN 'empty' WHEN len(objects) > 0 THEN 'data'
            ELSE 'rejected' END AS status,
       coalesce(len(objects), 0) AS event_count
FROM {sql.PARSED_MESSAGES}
"""


def decode_event_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Decode every message into typed events.

    Rows are keyed by (message_id, position). Polls, notices and malformed messages produce no rows.
    """
    return messages.decode_messages(read_message_log(spark, folder).drop("received_at"))


DECODE_EVENT_BATCHES_SQL = f"SELECT * EXCLUDE (received_at) FROM {sql.MESSAGE_EVENTS}"


def recover_rejected_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Recover events from messages quarantined only for containing Python literals such as `None`.

    These events are usable but are dropped by `decode_event_batches`. The output has the same
    schema as that query.
    """
    location = scratch_location(spark, "screened")
    quarantine.classify_and_quarantine_messages(
        read_message_log(spark, folder), location
    )
    return quarantine.recover_events(spark, location)


_PYTHON_WORDS_AS_NULL = (
    r"regexp_replace(token, '(None|True|False|nan|-?inf)\b', 'null', 'g')"
)
RECOVER_REJECTED_MESSAGES_SQL = f"""
WITH mended AS MATERIALIZED (
    SELECT message_id, received_at,
           CAST({sql.strict_json("value", unquoted=_PYTHON_WORDS_AS_NULL)} AS VARCHAR) AS value
    FROM {sql.PARSED_MESSAGES} WHERE objects IS NULL)
FROM (WITH channel_messages AS (FROM mended) {DECODE_EVENT_BATCHES_SQL})
"""


def repeated_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Find messages delivered more than once and count the resulting duplicate events.

    Returns one row per distinct payload, with its first and last message id. Only exact duplicates
    are detected.
    """
    return messages.repeated_messages(read_message_log(spark, folder))


REPEATED_MESSAGES_SQL = f"""
SELECT min(message_id) AS first_message_id, max(message_id) AS last_message_id,
       count(*) AS deliveries, max(len(objects)) AS event_count,
       (deliveries - 1) * event_count AS recounted_events
FROM {sql.PARSED_MESSAGES} WHERE len(objects) > 0 GROUP BY value HAVING deliveries > 1
"""


def event_lateness(spark: SparkSession, folder: str) -> DataFrame:
    """Measure event lateness to show which earlier dates each day's messages affect.

    Returns one row per arrival date and event date, with the event count, message count, and
    minimum and maximum delay in seconds.
    """
    return messages.event_lateness(read_message_log(spark, folder))


EVENT_LATENESS_SQL = f"""
SELECT {sql.RECEIVED_DATE} AS received_date, {sql.EVENT_DATE} AS event_date, count(*) AS count,
       count(DISTINCT message_id) AS messages, min(delay) AS min_delay, max(delay) AS max_delay
FROM (SELECT *, CAST(floor(epoch(received_at)) AS BIGINT) - {sql.EPOCH_SECOND} AS delay
      FROM {sql.MESSAGE_EVENTS})
WHERE delay IS NOT NULL GROUP BY ALL
"""


def encode_event_batches(
    spark: SparkSession, folder: str, events_per_message: int = 1_000
) -> DataFrame:
    """Encode each batch of the event log as numbered JSON messages; no message spans batches.

    Only the last message of a batch may be partially filled. JSON cannot represent NaN or
    infinity, so these values are omitted, as are nulls.
    """
    return packing.pack_batches(
        read_event_log(spark, folder), events_per_message, lane=file_chunk_id()
    )


def publish_event_batches(
    spark: SparkSession,
    folder: str,
    events_per_message: int = packing.EVENTS_PER_MESSAGE,
) -> DataFrame:
    """Publish the event log to a channel and read it back as a subscriber would.

    Each event is returned exactly once, with its `message_key`. The round trip is lossless except
    that NaN and infinite values become null.
    """
    location = scratch_location(spark, "channel")
    publish.publish_events(read_event_log(spark, folder), location, events_per_message)
    return messages.decode_messages(channel.read_channel(spark, location)).drop(
        "position"
    )
