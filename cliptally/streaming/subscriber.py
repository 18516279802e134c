"""Streaming subscriber that consumes messages and maintains the snapshot of all four statistics.

Each micro-batch commits one version with the statistics, clip sets, leaderboard, update time and
rejected messages, all consistent with the same input. Spark's state store has an entry for each
publisher, clip pair and country, so a micro-batch looks up only its own keys and appends only the
changed rows. It does not read the snapshot, regardless of the snapshot's size.

Batch jobs may also update the snapshot while the subscriber is stopped. On the next start, the
pairs they added and their publishers' counts are backfilled into the state store through a second
input stream. The backfill is idempotent.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cliptally.functions.numbers import count_sum
from cliptally.jobs import snapshot
from cliptally.jobs.snapshot import CLIPS, PUBLISHERS, REJECTS, STREAMED, SnapshotStore
from cliptally.operators import merge, ranking, statistics
from cliptally.operators.messages import decode_messages, get_rejected_messages
from cliptally.schemas import CLIP_PAIR_SCHEMA, LONG, build_schema
from cliptally.sources.filesystem import Folder
from cliptally.sources.tables import stream_files
from cliptally.sources.versioned import Draft, Version
from cliptally.streaming.distinct import (
    mark_as_historical,
    mark_as_current,
    is_first_seen,
)
from cliptally.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    start_versioned_stream,
    message_stream,
)

_BACKFILL_SCHEMA = build_schema(CLIP_PAIR_SCHEMA, batch_count=LONG, as_of_version=LONG)
_STREAMED_THROUGH_KEY = "streamed_through_version"


def follow_snapshot(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    stored: merge.StoredTotals | None = None,
    zone: str = "UTC",
) -> StreamingQuery:
    """Start the subscriber; read its results with `SnapshotStore(spark, output)`.

    `stored` totals are merged in before the first message and are not reapplied on restart.
    """
    if stored is not None:
        SnapshotStore(spark, output).add_stored_totals(stored)
    return start_snapshot_stream(
        message_stream(spark, source, options), state, output, options, zone
    )


def start_snapshot_stream(
    messages_df: DataFrame,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    zone: str = "UTC",
) -> StreamingQuery:
    """Start the subscriber on any replayable stream of (message_id, value), such as a broker's."""
    store = SnapshotStore(messages_df.sparkSession, output)
    start_version = store.latest()
    increments_df = mark_as_current(
        merge.build_increments(decode_messages(messages_df.select("value")), zone)
    )
    backfill_df = mark_as_historical(
        _backfill_batch_state(store, start_version, f"{state}/handed-over")
    )
    aggregated_df = (
        merge.union_by_name(increments_df, backfill_df)
        .groupBy(*merge.GROUP_KEYS)
        .agg(
            statistics.total_viewable_time(),
            count_sum(F.col("count")).alias("count"),
            F.zeroifnull(F.max_by("batch_count", "as_of_version")).alias("batch_count"),
            is_first_seen().alias("is_new"),
        )
    )
    # Rejected messages bypass the aggregation, which would keep their text in state indefinitely.
    updates_df = merge.union_by_name(aggregated_df, get_rejected_messages(messages_df))
    write_batch = partial(_apply_micro_batch, store, start_version.number)
    return start_versioned_stream(
        updates_df, write_batch, state, output, options, cache_updates=True, zone=zone
    )


def _backfill_batch_state(
    store: SnapshotStore, version: Version, location: str
) -> DataFrame:
    """Stage data added by batch jobs since the last micro-batch and return it as a stream."""
    folder = Folder(store.spark, location)
    success_marker = f"_through-version-{version.number}"
    folder.make()
    last_streamed_version = store.version(
        version.settings.get(_STREAMED_THROUGH_KEY, 0)
    )
    if last_streamed_version.number < version.number and not folder.exists(
        success_marker
    ):
        counts_df = store.read(PUBLISHERS, version).select(
            "publisher_id",
            F.col("count").alias("batch_count"),
            F.lit(version.number).alias("as_of_version"),
        )
        backfill_df = merge.union_by_name(
            store.read_since(CLIPS, last_streamed_version, version), counts_df
        )
        backfill_df.to(_BACKFILL_SCHEMA).write.mode("append").parquet(location)
        folder.make(success_marker)
    return stream_files(store.spark, _BACKFILL_SCHEMA, location)


def _apply_micro_batch(
    store: SnapshotStore, handed_over: int, draft: Draft, update: DataFrame
) -> None:
    new_pairs_df = statistics.clip_pairs(update.filter("is_new"))
    is_pair = F.col("clip").isNotNull()
    is_total = merge.is_publisher_total() | F.col("country").isNotNull()
    follows_batch_job = draft.previous.number > draft.settings.get(
        _STREAMED_THROUGH_KEY, 0
    )
    if follows_batch_job and draft.previous.number != handed_over:
        raise ValueError(
            "another job advanced the snapshot while the subscriber ran; restart it"
        )

    # The first micro-batch after a batch job may replay one that crashed before that job ran, in
    # which case its state lacks the backfill. Reconcile this micro-batch against the stored tables.
    if follows_batch_job:
        with draft.read_bucketed(CLIPS) as known_pairs_df:
            new_pairs_df = draft.write(
                CLIPS, merge.find_new_clip_pairs(new_pairs_df, known_pairs_df)
            )
        changes_df = merge.union_by_name(update.filter(is_total), new_pairs_df)
    else:
        draft.write(CLIPS, new_pairs_df)
        changes_df = update.filter(is_total | (is_pair & F.col("is_new")))

    versioned_df = changes_df.withColumn(
        "as_of_version", F.when(is_total, draft.number)
    )
    streamed_df = STREAMED.combine(merge.build_clip_increments(versioned_df, is_pair))
    draft.write_all(
        {STREAMED: streamed_df, REJECTS: update.dropna(subset="rejected_text")}
    )
    draft.settings[_STREAMED_THROUGH_KEY] = draft.number

    if follows_batch_job:
        leaderboard = ranking.collect_leaderboard(store.publishers(draft.so_far()))
    else:
        total_count = (F.col("count") + F.col("batch_count")).alias("count")
        counts_df = update.filter(merge.is_publisher_total()).select(
            "publisher_id", total_count
        )
        leaderboard = ranking.update_leaderboard(
            snapshot.get_leaderboard(draft.previous),
            ranking.collect_leaderboard(counts_df),
        )
    snapshot.note_leaders(draft, leaderboard)
