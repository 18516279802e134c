"""Parse channel messages and event file lines. Each payload is parsed once, without a shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions import clock
from cliptally.functions.event_json import (
    event_fields,
    parse_event,
    parse_events,
    replace_python_literals_with_null,
)
from cliptally.schemas import EVENT_FIELDS

ACCEPTED = "accepted"
REJECTED = "rejected"


def classify_messages(messages: DataFrame, fields: Sequence[str] = ()) -> DataFrame:
    """Replace `value` with `status`, `events` (with the given fields) and `rejected_text`.

    The status is 'poll' for an empty poll, 'notice' for a subscription notice (digits only),
    'empty' for a list without events, 'data' for a list of events or a single event, and
    'rejected' for anything else. Only rejected messages keep their raw payload.
    """
    payload, events = F.col("value"), F.col("events")
    status = (
        F.when(payload.isNull(), "poll")
        .when(
            events.isNotNull(), F.when(F.size(events) == 0, "empty").otherwise("data")
        )
        .when(payload.rlike(r"\A[0-9]+\z"), "notice")
        .otherwise(REJECTED)
    )
    return (
        messages.withColumn("events", parse_events(payload, fields))
        .withColumns(
            {"status": status, "rejected_text": F.when(status == REJECTED, payload)}
        )
        .drop("value")
    )


def unpack_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return one row per event and one per rejected message, for jobs that need both.

    Events have a 1-based `position` in their message; rejected messages have a `rejected_text`.
    Both keep the other columns of their message.
    """
    passthrough_cols = [name for name in messages.columns if name != "value"]
    # An inner explode would make Spark add a filter that parses every message a second time.
    exploded = classify_messages(messages, fields).select(
        *passthrough_cols,
        "rejected_text",
        F.posexplode_outer("events").alias("place", "event"),
    )
    return exploded.select(
        *passthrough_cols,
        (F.col("place") + 1).alias("position"),
        *event_fields(F.col("event"), fields),
        "rejected_text",
    ).filter(is_event() | is_reject())


def is_event() -> Column:
    """Return whether a row from `unpack_messages` is an event."""
    return F.col("position").isNotNull()


def is_reject() -> Column:
    """Return whether a row from `unpack_messages` is a rejected message."""
    return F.col("rejected_text").isNotNull()


def decode_messages(
    messages: DataFrame, fields: Sequence[str] = EVENT_FIELDS
) -> DataFrame:
    """Return one row per event with its message's other columns, its `position` and its fields."""
    return unpack_messages(messages, fields).filter(is_event()).drop("rejected_text")


def get_rejected_messages(messages: DataFrame) -> DataFrame:
    """Return (message_id, rejected_text) for malformed messages, without converting event fields."""
    # `is_reject` selects the same rows, but Spark would push that predicate below the parsing step,
    # duplicating the parser and recomputing a derived `value` everywhere the predicate uses it.
    rejects = unpack_messages(messages, fields=()).filter(~is_event())
    return rejects.select("message_id", "rejected_text")


def repair_rejects(rejects: DataFrame) -> DataFrame:
    """Convert (message_id, rejected_text) rows to (message_id, value) for reprocessing.

    A producer that prints Python lists writes `None` or `nan` for missing values, and one such
    literal invalidates the whole message. The payload is repaired if that is its only error, and
    is otherwise left unchanged.
    """
    payload = F.col("rejected_text")
    repaired = replace_python_literals_with_null(payload)
    value = F.when(parse_events(repaired, fields=()).isNotNull(), repaired).otherwise(
        payload
    )
    return rejects.select("message_id", value.alias("value"))


def decode_lines(lines: DataFrame) -> DataFrame:
    """Parse each non-blank line into (file_name, status, event fields, rejected_line)."""
    line, event = F.col("line"), F.col("event")
    parsed = lines.filter(line.rlike(r"\S")).withColumn("event", parse_event(line))
    return parsed.select(
        "file_name",
        F.when(event.isNull(), REJECTED).otherwise(ACCEPTED).alias("status"),
        *event_fields(event),
        F.when(event.isNull(), line).alias("rejected_line"),
    )


def event_lateness(messages: DataFrame) -> DataFrame:
    """Return the event count, message count and min/max delay per received date and event date.

    Delays are in whole seconds, and are negative when the producer's clock is ahead.
    """
    timestamp = F.col("timestamp")
    received_at = F.col("received_at")
    delay = F.unix_seconds(received_at) - clock.epoch_second(timestamp)
    return (
        decode_messages(messages, ["timestamp"])
        .filter(clock.is_valid_timestamp(timestamp))
        .groupBy(
            clock.utc_date_of_instant(received_at).alias("received_date"),
            clock.utc_date(timestamp).alias("event_date"),
        )
        .agg(
            F.count("*").alias("count"),
            F.count_distinct("message_id").alias("messages"),
            F.min(delay).alias("min_delay"),
            F.max(delay).alias("max_delay"),
        )
    )


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Return one row per redelivered payload whose events were counted more than once.

    Duplicates are grouped by SHA-256 digest, so the payloads themselves are never shuffled.
    """
    duplicate_count = F.col("deliveries") - 1
    event_count = F.col("event_count")
    return (
        classify_messages(messages.withColumn("digest", F.sha2("value", 256)))
        .groupBy("digest")
        .agg(
            F.min("message_id").alias("first_message_id"),
            F.max("message_id").alias("last_message_id"),
            F.count("*").alias("deliveries"),
            F.max(F.array_size("events")).cast("long").alias("event_count"),
        )
        .filter((duplicate_count > 0) & (event_count > 0))
        .withColumn("recounted_events", duplicate_count * event_count)
        .drop("digest")
    )
