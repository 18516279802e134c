"""Streaming publisher that forwards new events from a source folder to the channel."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cliptally.operators import packing
from cliptally.sources.channel import messages_per_file, publish_messages
from cliptally.sources.filesystem import Folder
from cliptally.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    event_stream,
    get_stream_id,
    start,
)


def follow_and_publish(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    events_per_message: int = packing.EVENTS_PER_MESSAGE,
) -> StreamingQuery:
    """Publish every event exactly once to the channel folder `output`, even across restarts.

    Each micro-batch is a regular publication, so the channel can be shared with other publishers.
    """

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        publication_id = f"{get_stream_id(batch_df)}-{batch_id}"
        publish_messages(
            batch_df, output, messages_per_file(events_per_message), publication_id
        )

    messages_df = packing.pack_partitions(
        event_stream(spark, source, options), events_per_message
    )
    Folder(spark, output).make()
    return start(messages_df.writeStream.foreachBatch(publish_batch), state, options)
