"""A file-based pub/sub channel: a directory of text files with one message per line.

Unlike a broker's channel, the directory retains messages published while no subscriber is running.
Any number of publishers can share a channel. Each stages its files in a hidden outbox, then moves
them into the channel with a strictly increasing sequence number based on epoch milliseconds.

Subscribers can also consume a message log, a Parquet table of (message_id, received_at, value).
"""

import re
import time
import uuid
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.schemas import MESSAGE_SCHEMA, TEXT, build_schema
from cliptally.sources.events import file_name
from cliptally.sources.filesystem import Folder
from cliptally.sources.tables import STRICT_READ_OPTIONS, stream_files

# Subscribers load an entire file to number its lines, so publishers limit files to this size.
EVENTS_PER_FILE = 50_000
MAX_LINES_PER_FILE = 2**22

_SERIAL_DIGITS = 13
_SERIAL_PATTERN = rf"^part-(\d{{{_SERIAL_DIGITS}}})-"
# Message ids use 2020-01-01 as their epoch so that they fit in 64 bits for about 70 years.
_FIRST_SERIAL = 1_577_836_800_000


class StagedMessages(NamedTuple):
    """Messages staged in a channel's outbox, not visible to subscribers until published."""

    spark: SparkSession
    attempt: str


def stage_messages(
    messages: DataFrame, channel: str, per_file: int, publication: str
) -> StagedMessages:
    """Write the `value` column to a new outbox directory, with at most `per_file` rows per file."""
    attempt_dir = f"_outbox/{publication}/attempt-{uuid.uuid4().hex}"
    writer = messages.select("value").write.option("maxRecordsPerFile", per_file)
    writer.text(_channel_folder(messages.sparkSession, channel).path(attempt_dir))
    return StagedMessages(messages.sparkSession, attempt_dir)


def publish_messages(
    messages: DataFrame | StagedMessages,
    channel: str,
    per_file: int = 100,
    publication: str | None = None,
) -> None:
    """Publish the `value` column in row order, with at most `per_file` messages per file.

    Each file is published atomically. Passing a `publication` id (letters, digits and hyphens)
    makes the call idempotent: a retry publishes any remaining files without creating duplicates.
    Messages already staged in this channel are moved into place without being rewritten.
    """
    is_staged = isinstance(messages, StagedMessages)
    folder = _channel_folder(
        messages.spark if is_staged else messages.sparkSession, channel
    )
    publication = publication or uuid.uuid4().hex
    ready_marker = f"_outbox/{publication}/ready"
    if not folder.exists(ready_marker):
        staged = (
            messages
            if is_staged
            else stage_messages(messages, channel, per_file, publication)
        )
        folder.publish_text(ready_marker, staged.attempt)

    attempt_dir = folder.read_text(ready_marker)
    latest_file = folder.last_name(f"part-{'[0-9]' * _SERIAL_DIGITS}-*")
    sequence_number = (
        int(re.match(_SERIAL_PATTERN, latest_file)[1]) if latest_file else 0
    )
    for name in sorted(folder.names(attempt_dir), key=_parse_task_and_file_number):
        sequence_number = max(sequence_number + 1, time.time_ns() // 1_000_000)
        folder.move(
            f"{attempt_dir}/{name}",
            f"part-{sequence_number:0{_SERIAL_DIGITS}d}-{publication}.txt",
        )


def messages_per_file(events_per_message: int) -> int:
    """Return how many messages of this size fit within `EVENTS_PER_FILE`, with a minimum of 1."""
    return max(EVENTS_PER_FILE // events_per_message, 1)


def read_channel(spark: SparkSession, channel: str) -> DataFrame:
    """Read all published messages as (message_key, value). Keys are unique within a single read."""
    lines_df = spark.read.options(**STRICT_READ_OPTIONS).text(channel)
    message_key = F.concat_ws("#", file_name(), F.monotonically_increasing_id())
    return lines_df.select(message_key.alias("message_key"), "value")


def stream_messages(
    spark: SparkSession, source: str, file_format: str = "parquet", **options: int
) -> DataFrame:
    """Stream (message_id, received_at, value) from a message log, or a channel in 'text' format.

    For a channel, ids are derived from the file's sequence number and the line number. They
    increase in arrival order and are stable across subscribers and restarts. Files written by other
    programs use their modification time in milliseconds as the sequence number. If two files share
    a sequence number, a hash of each name offsets its ids within the `MAX_LINES_PER_FILE` range.
    """
    if file_format != "text":
        return stream_files(spark, MESSAGE_SCHEMA, source, file_format, **options)
    modified_at = F.col("_metadata.file_modification_time")
    lines = F.col("lines")
    sequence_number = F.regexp_extract(file_name(), _SERIAL_PATTERN, 1).try_cast("long")
    whole_text_df = stream_files(
        spark, build_schema(value=TEXT), source, "text", wholetext=True, **options
    )
    files_df = whole_text_df.select(
        (F.coalesce(sequence_number, F.unix_millis(modified_at)) - _FIRST_SERIAL).alias(
            "serial"
        ),
        F.xxhash64("_metadata.file_name").alias("name_hash"),
        modified_at.alias("received_at"),
        F.split("value", "\n").alias("lines"),
    )
    unused_id_count = MAX_LINES_PER_FILE - F.size(lines)
    line_limit_error = F.raise_error(
        f"a channel file must have under {MAX_LINES_PER_FILE} lines"
    )
    id_offset = F.when(
        unused_id_count > 0, F.pmod("name_hash", unused_id_count)
    ).otherwise(line_limit_error)
    file_columns = {
        "first_id": F.col("serial") * MAX_LINES_PER_FILE + id_offset,
        "last_line": F.size(lines) - 1,
    }
    numbered_lines_df = files_df.withColumns(file_columns).select(
        *file_columns, "received_at", F.posexplode_outer(lines).alias("line", "value")
    )
    return numbered_lines_df.filter("line < last_line OR value <> ''").select(
        (F.col("first_id") + F.col("line")).alias("message_id"),
        "received_at",
        F.rtrim("value", F.lit("\r")).alias("value"),
    )


def _channel_folder(spark: SparkSession, channel: str) -> Folder:
    folder = Folder(spark, channel)
    if folder.exists("_spark_metadata"):
        raise ValueError(
            f"{channel} belongs to a file sink, whose log would hide these messages"
        )
    return folder


def _parse_task_and_file_number(name: str) -> tuple[int, ...]:
    return tuple(map(int, re.fullmatch(r"part-(\d+)-.*c(\d+)\.txt", name).groups()))
