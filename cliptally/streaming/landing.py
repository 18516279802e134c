"""Streaming ingestion of raw events: partitioned by date, upserted by key, or from JSON Lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cliptally.functions import clock
from cliptally.functions.event_json import event_json
from cliptally.jobs import ingest, keyed_store
from cliptally.operators import keyed, messages
from cliptally.schemas import DATE, EVENT_SCHEMA, INT, LONG, TEXT, build_schema
from cliptally.sources.events import stream_event_lines
from cliptally.sources.tables import read_parquet
from cliptally.sources.versioned import Draft
from cliptally.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_versioned_stream,
    message_stream,
    start,
)

_LANDING_SCHEMA = build_schema(
    build_schema(message_id=LONG, position=INT),
    EVENT_SCHEMA,
    rejected_text=TEXT,
    status=TEXT,
    event_date=DATE,
)


def follow_events(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Land every event of the messages exactly once under `status=accepted/event_date=...`.

    Rejected messages land under `status=rejected` in the same commit. Events without a usable
    timestamp have a null date. An update writes one file for each of its dates, except that a date
    too large for one task is split among several.
    """
    status = F.when(messages.is_event(), messages.ACCEPTED).otherwise(messages.REJECTED)
    landing_df = messages.unpack_messages(
        message_stream(spark, source, options)
    ).withColumns({"status": status, "event_date": clock.utc_date(F.col("timestamp"))})
    partition_cols = "status", "event_date"
    writer = (
        landing_df.select(_LANDING_SCHEMA.names)
        .hint("rebalance", *partition_cols)
        .writeStream.format("parquet")
    )
    return start(
        writer.partitionBy(*partition_cols).option("path", output), state, options
    )


def read_landed_events(spark: SparkSession, output: str) -> DataFrame:
    """Read (message_id, position, event fields, event_date) committed by `follow_events`."""
    accepted_df = read_parquet(spark, _LANDING_SCHEMA, output).filter(
        F.col("status") == messages.ACCEPTED
    )
    return accepted_df.drop("status", "rejected_text")


def read_landed_rejects(spark: SparkSession, output: str) -> DataFrame:
    """Read (message_id, rejected_text) for the messages that `follow_events` could not parse."""
    rejected_df = read_parquet(spark, _LANDING_SCHEMA, output).filter(
        F.col("status") == messages.REJECTED
    )
    return rejected_df.select("message_id", "rejected_text")


def follow_keyed_events(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    key_field: str | None = None,
) -> StreamingQuery:
    """Upsert events as JSON into a new or existing key-value store (last write wins).

    Writes are ordered by message id, then by position within the message. Both are stored with the
    value, so messages may be read in any order. Each micro-batch writes only the keys it contains.
    """
    key_field = keyed_store.KeyedStore(spark, output).key_field(key_field)

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        latest_df = keyed.max_row_per_key(
            batch_df, [key_field], keyed_store.STREAM_ORDER_COLUMNS
        )
        entry_cols = {"key": F.col(key_field).cast("string"), "value": event_json()}
        keyed_store.append_writes(draft, latest_df.withColumns(entry_cols))

    events_df = messages.decode_messages(
        message_stream(spark, source, options).drop("received_at")
    )
    keyed_events_df = events_df.dropna(subset=key_field)
    return start_versioned_stream(
        keyed_events_df, write_batch, state, output, options, key_field=key_field
    )


def read_current_keyed_events(spark: SparkSession, output: str) -> DataFrame:
    """Read (key, message_id, value) from the store. The id is null for batch job writes."""
    entries_df = keyed_store.KeyedStore(spark, output).read(keyed_store.ENTRIES)
    return entries_df.select("key", "message_id", "value")


def follow_event_files(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Ingest JSON Lines files from a folder, reading only those added since the last run.

    Read the results with `IngestedEvents(spark, output)`.
    """
    lines_df = stream_event_lines(spark, source, **options.update_limit)
    return start_versioned_stream(lines_df, ingest.add_lines, state, output, options)
