"""Shared streaming utilities: triggers, restarts and exactly-once micro-batch commits.

Every stream takes three locations: `source` is its input, `state` is Spark's checkpoint and
`output` is the table it maintains. The checkpoint and output must stay in sync: start with both
empty, and restart with both unchanged. No stream sets a watermark, so late events always count.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from cliptally.schemas import EVENT_SCHEMA
from cliptally.sources.channel import stream_messages
from cliptally.sources.scratch import get_state_partition_count
from cliptally.sources.tables import stream_files
from cliptally.sources.versioned import Draft, VersionedOutput

# All-time state never expires. Unless the session overrides these, keep it off-heap in RocksDB,
# checkpoint only the changelog, and disable row count tracking, which costs a lookup per write.
_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamOptions:
    """Source and trigger options for a stream.

    With `stop_when_caught_up` the stream processes the available input and stops, which suits a
    scheduled job; otherwise it triggers every `interval_seconds`. A backlog is processed in
    micro-batches of `bytes_per_update`, or of `files_per_update` if set, so an interruption loses
    at most one micro-batch of work.
    """

    interval_seconds: float = 10
    stop_when_caught_up: bool = False
    source_format: str = "parquet"
    files_per_update: int | None = None
    bytes_per_update: int = 256 * 1024**3

    @property
    def update_limit(self) -> dict[str, int]:
        """The rate limit option for Spark's file source, which accepts only one such limit."""
        if self.files_per_update is not None:
            return {"maxFilesPerTrigger": self.files_per_update}
        return {"maxBytesPerTrigger": self.bytes_per_update}


DEFAULT_STREAM_OPTIONS = StreamOptions()
AVAILABLE_NOW_OPTIONS = StreamOptions(stop_when_caught_up=True)


def event_stream(spark: SparkSession, source: str, options: StreamOptions) -> DataFrame:
    """Stream the six event fields from files arriving at `source`."""
    return stream_files(
        spark, EVENT_SCHEMA, source, options.source_format, **options.update_limit
    )


def message_stream(
    spark: SparkSession, source: str, options: StreamOptions
) -> DataFrame:
    """Stream (message_id, received_at, value) from a message log or, in text format, a channel."""
    return stream_messages(spark, source, options.source_format, **options.update_limit)


def start(
    writer: DataStreamWriter, state: str, options: StreamOptions
) -> StreamingQuery:
    """Start a streaming query, or resume it from the checkpoint at `state`."""
    writer = writer.option("checkpointLocation", state)
    if options.stop_when_caught_up:
        return writer.trigger(availableNow=True).start()
    return writer.trigger(
        processingTime=f"{options.interval_seconds:.3f} seconds"
    ).start()


def start_versioned_stream(
    stream: DataFrame,
    write_batch: Callable[[Draft, DataFrame], object],
    state: str,
    output: str,
    options: StreamOptions,
    cache_updates: bool = False,
    **settings: str | int,
) -> StreamingQuery:
    """Commit one version of `output` per micro-batch, written by `write_batch(draft, batch_df)`.

    A micro-batch holds the stream's new rows, or the changed rows if it aggregates. After a restart
    Spark may replay the last micro-batch; it is then recognised by its batch id and not reapplied.
    Every action recomputes the micro-batch, so set `cache_updates` if `write_batch` runs several.
    `settings` must stay the same across restarts; see `VersionedOutput.commit`.
    """
    versioned_output = VersionedOutput(stream.sparkSession, output)

    def commit_batch(batch_df: DataFrame, batch_id: int) -> None:
        stream_id = get_stream_id(batch_df)
        if _already_committed(versioned_output, batch_id, stream_id):
            # A replayed micro-batch must still be computed, or the state store would not advance.
            batch_df.write.format("noop").mode("append").save()
            return

        def write_with_stream_id(draft: Draft) -> None:
            draft.notes["stream_id"] = stream_id
            with _cached(batch_df) if cache_updates else nullcontext():
                write_batch(draft, batch_df)

        versioned_output.commit(
            _format_step_id(batch_id), write_with_stream_id, **settings
        )

    with _state_store_defaults(stream.sparkSession):
        return start(
            stream.writeStream.outputMode("update").foreachBatch(commit_batch),
            state,
            options,
        )


def get_stream_id(batch_df: DataFrame) -> str:
    """Return the query id, which is stable across restarts. Only valid inside `foreachBatch`."""
    return batch_df.sparkSession.sparkContext.getLocalProperty("sql.streaming.queryId")


def _format_step_id(batch_id: int) -> str:
    return f"stream-update-{batch_id}"


def _already_committed(
    versioned_output: VersionedOutput, batch_id: int, stream_id: str
) -> bool:
    """Return whether the micro-batch is committed. Raise if checkpoint and output do not match."""
    committed = versioned_output.version_of(_format_step_id(batch_id))
    last_commit = committed or versioned_output.version_of(
        _format_step_id(batch_id - 1)
    )
    matches_checkpoint = (
        batch_id == 0
        if last_commit is None
        else last_commit.notes["stream_id"] == stream_id
    )
    if not matches_checkpoint:
        raise ValueError(
            "the stream's state and output do not belong together; going on would lose or "
            "recount input, so restore the pair or start with both empty"
        )
    return committed is not None


@contextmanager
def _cached(rows: DataFrame) -> Iterator[None]:
    rows.persist()
    try:
        yield
    finally:
        rows.unpersist()


@contextmanager
def _state_store_defaults(spark: SparkSession) -> Iterator[None]:
    """Apply state store defaults temporarily, since a query copies the session config at startup."""
    defaults = _STATE_STORE_DEFAULTS | {
        "spark.sql.shuffle.partitions": get_state_partition_count(spark)
    }
    unset_keys = [key for key in defaults if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, defaults[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
