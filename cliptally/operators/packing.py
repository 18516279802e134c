"""Pack events into messages: single-line, strict JSON arrays with a bounded number of events."""

import math
from collections.abc import Callable, Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F

from cliptally.functions.event_json import event_json, event_list_json
from cliptally.functions.numbers import count_sum
from cliptally.schemas import EVENT_FIELDS
from cliptally.sources.channel import StagedMessages
from cliptally.sources.scratch import materialize
from cliptally.sources.tables import estimated_bytes, file_chunk_id

EVENTS_PER_MESSAGE = 10_000

_FEWEST_MESSAGES_PER_TASK = 4
# A UUID, two doubles and three short codes. Only used to choose how events are counted.
_USUAL_BYTES_PER_EVENT = 64
_MOST_LANES_PER_BATCH = 2**20
# A quarter of a full salt bucket (lane), so an unsalted batch never exceeds the bucket size limit.
_MOST_EVENTS_IN_SMALL_BATCH = 2**14
_MOST_LISTED_BATCHES = 10_000


def pack_events(
    events: DataFrame,
    events_per_message: int = EVENTS_PER_MESSAGE,
    stage_messages: Callable[[DataFrame], StagedMessages] | None = None,
) -> DataFrame | StagedMessages:
    """Pack a table into (event_count, value) messages of at most `events_per_message` events.

    Only the last message of a partition can be partial. If the partitions are so small that this
    would exceed the minimum message count by more than 25%, the events are repartitioned first.

    That check needs an extra pass to count the events. `stage_messages` avoids it when the
    partitions are estimated to be large enough: messages are staged immediately and counted during
    the write. They are returned if the count confirms the estimate, and repacked otherwise.
    """
    packed = pack_partitions(events, events_per_message)
    num_partitions = events.rdd.getNumPartitions()
    events_per_task = events_per_message * _FEWEST_MESSAGES_PER_TASK
    threshold_bytes = (num_partitions - 1) * events_per_task * _USUAL_BYTES_PER_EVENT
    if stage_messages is not None and estimated_bytes(events) > threshold_bytes:
        observation = Observation()
        packed = stage_messages(
            packed.observe(observation, count_sum(F.col("event_count")).alias("events"))
        )
        event_count = observation.get["events"]
    else:
        event_count = events.count()

    max_partitions = max(math.ceil(event_count / events_per_task), 1)
    if num_partitions <= max_partitions:
        return packed
    # `coalesce` would also reduce scan parallelism, and the input before filtering may be huge.
    return pack_partitions(events.repartition(max_partitions), events_per_message)


def pack_partitions(
    events: DataFrame, events_per_message: int = EVENTS_PER_MESSAGE
) -> DataFrame:
    """Pack batch or streaming events into (event_count, value) messages within each partition.

    It does not matter which events share a message, and grouping them would need a full shuffle.
    Spark therefore serializes each event to JSON, and Arrow only concatenates consecutive rows.
    """
    _validate_message_size(events_per_message)

    def build_message(json_objects: pa.Array) -> pa.RecordBatch:
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(json_objects)], json_objects), ","
        )
        return pa.record_batch({"event_count": [len(json_objects)], "objects": joined})

    def iter_messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = pa.array([], pa.string())
        for batch in batches:
            buffer = pa.concat_arrays([buffer, batch["object"].cast(pa.string())])
            while len(buffer) >= events_per_message:
                yield build_message(buffer[:events_per_message])
                buffer = buffer[events_per_message:]
        if len(buffer) > 0:
            yield build_message(buffer)

    return (
        events.select(event_json().alias("object"))
        .mapInArrow(iter_messages, "event_count bigint, objects string")
        .select(
            "event_count", F.concat(F.lit("["), "objects", F.lit("]")).alias("value")
        )
    )


def pack_batches(
    event_log: DataFrame, events_per_message: int, lane: Column | None = None
) -> DataFrame:
    """Pack each batch into (batch_id, message_no, event_count, value) messages.

    Only a batch's last message can be partial, which requires indexing its events. A small batch
    is shuffled once, to a task that both indexes and packs it. A large one would overload that
    task, so it is salted, indexed in parallel and shuffled again into messages. This call eagerly
    computes batch sizes to choose between the two; both produce the same messages. Rows with a
    null `batch_id` are dropped.

    `lane` is the salt expression. It must be deterministic across passes while still distributing
    identical rows. For a log read directly from Parquet, pass `file_chunk_id()`; if omitted, the
    log is materialized first.
    """
    _validate_message_size(events_per_message)
    if lane is None:
        event_log = materialize(event_log, "unpacked")
        lane = file_chunk_id()
    lane = F.pmod(F.xxhash64(lane), _MOST_LANES_PER_BATCH)
    salted = event_log.select("batch_id", lane.alias("lane"), *EVENT_FIELDS).filter(
        "batch_id IS NOT NULL"
    )

    def build_messages(indexed: DataFrame) -> DataFrame:
        message_no = F.floor(F.col("place") / events_per_message) + 1
        return indexed.groupBy(
            "batch_id", message_no.cast("int").alias("message_no")
        ).agg(F.count("*").alias("event_count"), event_list_json().alias("value"))

    needs_salting = _needs_salting(salted)
    small_batches = salted.filter(~needs_salting).withColumn(
        "place", _row_index_within("batch_id")
    )
    return build_messages(small_batches).unionByName(
        build_messages(_add_salted_row_index(salted.filter(needs_salting)))
    )


def _needs_salting(event_log: DataFrame) -> Column:
    """Return a predicate matching large batches, as an id list so that scans can skip row groups.

    All batches are salted if there are too many large ones to list, or if the large ones hold most
    of the events, since the small ones then do not justify a separate scan.
    """
    large_batch_id = F.when(
        F.col("count") > _MOST_EVENTS_IN_SMALL_BATCH, F.col("batch_id")
    )
    batch_sizes = (
        event_log.groupBy("batch_id").count().groupBy(large_batch_id).sum("count")
    )
    large_batch_sizes = dict(batch_sizes.take(_MOST_LISTED_BATCHES + 1))
    exceeds_list_limit = len(large_batch_sizes) > _MOST_LISTED_BATCHES
    small_batch_event_count = large_batch_sizes.pop(None, 0)
    if exceeds_list_limit or sum(large_batch_sizes.values()) > small_batch_event_count:
        return F.lit(True)
    return F.col("batch_id").isin(list(large_batch_sizes))


def _add_salted_row_index(salted: DataFrame) -> DataFrame:
    """Add each event's index in its batch as `place`, offset by the preceding salt bucket sizes."""
    window = Window.partitionBy("batch_id").orderBy("lane")
    offset = count_sum(
        F.col("count"), window.rowsBetween(Window.unboundedPreceding, -1)
    )
    bucket_offsets = (
        salted.groupBy("batch_id", "lane")
        .count()
        .withColumn("start", offset)
        .drop("count")
    )
    return (
        salted.withColumn("place", _row_index_within("lane", "batch_id"))
        .join(bucket_offsets.hint("merge"), ["lane", "batch_id"])
        .withColumn("place", F.col("start") + F.col("place"))
    )


def _row_index_within(*partition_cols: str) -> Column:
    # Order by every field so that row numbering is deterministic across task retries.
    order_cols = [
        name for name in ("lane", *reversed(EVENT_FIELDS)) if name not in partition_cols
    ]
    return (
        F.row_number().over(Window.partitionBy(*partition_cols).orderBy(*order_cols))
        - 1
    )


def _validate_message_size(events_per_message: int) -> None:
    if events_per_message < 1:
        raise ValueError(
            f"a message holds at least one event, not {events_per_message}"
        )
