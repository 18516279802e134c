"""Publisher jobs: generate events and publish events to the channel."""

import uuid
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from cliptally.operators import generator, packing
from cliptally.sources.channel import (
    messages_per_file,
    publish_messages,
    stage_messages,
)
from cliptally.sources.tables import write_table


def write_generated_events(
    spark: SparkSession,
    output: str,
    count: int,
    seed: int = 0,
    clip_width: int = 4,
    publisher_width: int = 2,
) -> DataFrame:
    """Write `count` random events as a typed table. Output is deterministic for a given seed."""
    events = generator.generate_events(spark, count, seed, clip_width, publisher_width)
    return write_table(events, output)


def publish_events(
    events: DataFrame,
    channel: str,
    events_per_message: int = packing.EVENTS_PER_MESSAGE,
) -> None:
    """Pack all events into messages and publish them to the channel folder.

    Not idempotent: a second call republishes the events. `streaming.publisher` tracks what it sent.
    """
    per_file = messages_per_file(events_per_message)
    publication_id = uuid.uuid4().hex
    stage = partial(
        stage_messages, channel=channel, per_file=per_file, publication=publication_id
    )
    messages = packing.pack_events(events, events_per_message, stage)
    publish_messages(messages, channel, per_file, publication_id)
