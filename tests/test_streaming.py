"""Streaming results must match a single batch run despite split input, out-of-order data and restarts."""

import json
import random
from dataclasses import replace
from datetime import date
from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from cliptally import schemas
from cliptally.jobs import snapshot
from cliptally.jobs.publish import publish_events
from cliptally.operators import keyed, statistics
from cliptally.plans import messaging, snapshots, streams
from cliptally.plans import totals as table_totals
from cliptally.plans.inputs import read_stored_totals
from cliptally.sources import versioned
from cliptally.sources.tables import TABLE_SCHEMAS, table_location
from cliptally.sources.versioned import VersionedOutput
from cliptally.streaming import daily, distinct, landing, publisher, subscriber, totals
from cliptally.streaming.runner import AVAILABLE_NOW_OPTIONS, StreamOptions
from tests.awkward_tables import TABLES
from tests.support import (
    DAY,
    FIRST_BATCH,
    NEW_YEAR,
    SECOND_BATCH,
    SNAPSHOT_AFTER_BOTH,
    SNAPSHOT_AFTER_FIRST,
    as_object,
    to_multiset,
    connect_duckdb,
    make_event,
    make_dataframe,
    write_rows,
)

ONE_FILE_PER_TRIGGER = replace(AVAILABLE_NOW_OPTIONS, files_per_update=1)


def snapshot_rows(spark, output):
    return snapshot.SnapshotStore(spark, output).rows()


def keyed_rows(spark, output):
    return keyed.decode_entries(landing.read_current_keyed_events(spark, output))


def clip_rows(spark, output):
    return statistics.format_clip_sets(distinct.read_unique_clips(spark, output))


def make_table_reader(table):
    return partial(totals.current_rows, table=table)


MESSAGE_STREAMS = {
    subscriber.follow_snapshot: (snapshot_rows, streams.STREAM_SNAPSHOT_SQL),
    landing.follow_keyed_events: (keyed_rows, streams.STREAM_KEYED_EVENTS_SQL),
}
EVENT_STREAMS = {
    totals.follow_viewable_time: (
        make_table_reader(totals.VIEWABLE_TIME_TABLE),
        streams.STREAM_VIEWABLE_TIME_SQL,
    ),
    totals.follow_top_publishers: (
        make_table_reader(totals.LEADERBOARD_TABLE),
        streams.STREAM_TOP_PUBLISHERS_SQL,
    ),
    totals.follow_country_views: (
        make_table_reader(totals.COUNTRY_VIEWS_TABLE),
        streams.STREAM_COUNTRY_DAY_NIGHT_SQL,
    ),
    totals.follow_clip_estimates: (
        make_table_reader(totals.CLIP_ESTIMATES_TABLE),
        table_totals.UNIQUE_CLIP_COUNT_BY_PUBLISHER_SQL,
    ),
    distinct.follow_unique_clips: (clip_rows, streams.STREAM_UNIQUE_CLIPS_SQL),
    distinct.follow_totals_without_repeats: (
        distinct.current_totals_without_repeats,
        streams.STREAM_TOTALS_WITHOUT_REPEATS_SQL,
    ),
    daily.follow_daily_statistics: (
        daily.current_daily_statistics,
        streams.STREAM_DAILY_PUBLISHER_STATISTICS_SQL,
    ),
}


class StreamHarness:
    """Source, checkpoint and output paths for a stream, with helpers to write input and run it."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.deliveries = 0
        self.source, self.state, self.output = (
            str(folder / name) for name in ("in", "state", "out")
        )
        (folder / "in").mkdir()

    def deliver(self, rows, schema=schemas.EVENT_SCHEMA):
        self.deliveries += 1
        write_rows(self.folder / "in" / f"{self.deliveries}.parquet", rows, schema)

    def start(self, follow, options=ONE_FILE_PER_TRIGGER, **kwargs):
        return follow(
            self.spark, self.source, self.state, self.output, options, **kwargs
        )

    def run(self, follow, options=ONE_FILE_PER_TRIGGER, **kwargs):
        self.start(follow, options, **kwargs).awaitTermination()

    def forget_first_update(self):
        """Delete the first micro-batch's commit marker so Spark treats it as incomplete and replays it."""
        for filename in ("0", ".0.crc"):
            (Path(self.state) / "commits" / filename).unlink()

    def run_through_a_crash(self, follow, table, **kwargs):
        """Stream a shuffled table in three micro-batches, crashing just after the second output commit."""
        rows = random.Random(1).sample(TABLES[table], len(TABLES[table]))
        original_commit = VersionedOutput.commit

        def commit_then_crash(output, step, fill, **settings):
            version = original_commit(output, step, fill, **settings)
            if step.endswith("-1"):
                raise OSError("crashed")
            return version

        self.deliver(rows[0::3], TABLE_SCHEMAS[table])
        self.deliver(rows[1::3], TABLE_SCHEMAS[table])
        with pytest.MonkeyPatch.context() as patch:
            patch.setattr(VersionedOutput, "commit", commit_then_crash)
            with pytest.raises(StreamingQueryException, match="crashed"):
                self.run(follow, **kwargs)
        self.deliver(rows[2::3], TABLE_SCHEMAS[table])
        self.run(follow, **kwargs)


@pytest.fixture
def deployment(spark, tmp_path, monkeypatch):
    """Return a harness that compacts output every second micro-batch to simulate a long-running stream."""
    monkeypatch.setattr(versioned, "FOLDERS_PER_REWRITE", 2)
    return StreamHarness(spark, tmp_path)


@pytest.fixture
def expected(awkward_folder):
    return lambda sql: to_multiset(
        connect_duckdb(awkward_folder).sql(sql).fetchall(), digits=8
    )


@pytest.mark.parametrize("follow", [*MESSAGE_STREAMS, *EVENT_STREAMS])
def test_processes_input_exactly_once_after_crash(spark, deployment, expected, follow):
    read_output, expected_sql = (MESSAGE_STREAMS | EVENT_STREAMS)[follow]
    table = "channel_messages" if follow in MESSAGE_STREAMS else "view_events"
    deployment.run_through_a_crash(follow, table)
    assert to_multiset(read_output(spark, deployment.output), digits=8) == expected(
        expected_sql
    )
    assert VersionedOutput(spark, deployment.output).latest().number == 3


@pytest.mark.parametrize("follow", [*MESSAGE_STREAMS, *EVENT_STREAMS])
def test_empty_source_produces_empty_tables(spark, deployment, follow):
    read_output, _ = (MESSAGE_STREAMS | EVENT_STREAMS)[follow]
    deployment.run(follow)
    assert read_output(spark, deployment.output).isEmpty()


REJECTED_MESSAGES_SQL = f"""
SELECT message_id, value FROM channel_messages JOIN ({messaging.FILTER_DATA_MESSAGES_SQL})
USING (message_id) WHERE status = 'rejected'
"""


def test_stored_totals_are_counted_once_across_restarts(
    spark, deployment, expected, awkward_folder
):
    stored_totals = read_stored_totals(spark, awkward_folder)
    store = snapshot.SnapshotStore(spark, deployment.output)
    deployment.run(subscriber.follow_snapshot, stored=stored_totals)
    assert to_multiset(store.rows(), digits=8) == expected(snapshots.WRITE_SNAPSHOT_SQL)
    deployment.run_through_a_crash(
        subscriber.follow_snapshot, "channel_messages", stored=stored_totals
    )
    assert to_multiset(store.rows(), digits=8) == expected(
        streams.RESUME_STREAM_FROM_STORED_SQL
    )
    assert to_multiset(store.read(snapshot.REJECTS)) == expected(REJECTED_MESSAGES_SQL)


def make_message(message_id, events):
    return message_id, None, json.dumps(list(map(as_object, events)))


def test_clip_sets_ignore_null_and_duplicate_clips(spark, deployment):
    null_events = [
        make_event(clip=None),
        make_event(publisher_id=None),
        make_event(None, publisher_id="02"),
        (None,) * 6,
    ]
    deployment.deliver(
        [make_message(1, [make_event(), make_event(), *null_events])],
        schemas.MESSAGE_SCHEMA,
    )
    deployment.deliver(
        [make_message(2, [make_event(), make_event(clip=""), *null_events])],
        schemas.MESSAGE_SCHEMA,
    )
    deployment.run(subscriber.follow_snapshot)
    assert to_multiset(snapshot_rows(spark, deployment.output)) == to_multiset(
        [
            ("publisher", "01", "all", 6.0, 6, 2, 1),
            ("publisher", "02", "all", 2.0, 2, 0, 2),
            ("country", "IT", "night", None, 10, None, None),
        ]
    )


@pytest.mark.parametrize("interrupted", [False, True])
def test_supports_batch_commits_between_subscriber_runs(spark, deployment, interrupted):
    """The batch and stream inputs have overlapping clips, and publisher 03 needs both to rank first."""
    store = snapshot.SnapshotStore(spark, deployment.output)
    stream_events = [SECOND_BATCH[0]]
    batch_events = SECOND_BATCH[1:]
    late_events = [make_event(clip="0005", publisher_id="03")] * 2
    deployment.deliver([make_message(1, FIRST_BATCH)], schemas.MESSAGE_SCHEMA)
    deployment.run(subscriber.follow_snapshot)
    deployment.deliver([make_message(2, stream_events)], schemas.MESSAGE_SCHEMA)
    if interrupted:
        with pytest.MonkeyPatch.context() as patch, pytest.raises(
            StreamingQueryException
        ):
            patch.delattr(snapshot, "note_leaders")
            deployment.run(subscriber.follow_snapshot)
    store.add_events(make_dataframe(spark, batch_events), "between")
    deployment.deliver([make_message(3, late_events)], schemas.MESSAGE_SCHEMA)
    deployment.run(subscriber.follow_snapshot)

    assert to_multiset(store.rows(store.version(3))) == to_multiset(SNAPSHOT_AFTER_BOTH)
    assert store.rows().filter("leader_rank = 1").first() == (
        "publisher",
        "03",
        "all",
        9.0,
        5,
        2,
        1,
    )
    assert store.read(snapshot.CLIPS).count() == 7


def test_concurrent_batch_commit_fails_running_subscriber(spark, deployment):
    query = deployment.start(
        subscriber.follow_snapshot, StreamOptions(interval_seconds=0.2)
    )
    try:
        snapshot.apply_batch(
            make_dataframe(spark, FIRST_BATCH), "meanwhile", deployment.output
        )
        write_rows(
            deployment.folder / "whole.parquet",
            [make_message(1, SECOND_BATCH)],
            schemas.MESSAGE_SCHEMA,
        )
        (deployment.folder / "whole.parquet").rename(
            f"{deployment.source}/whole.parquet"
        )
        with pytest.raises(StreamingQueryException, match="restart it"):
            query.awaitTermination(120)
    finally:
        query.stop()
    deployment.run(subscriber.follow_snapshot)
    assert to_multiset(snapshot_rows(spark, deployment.output)) == to_multiset(
        SNAPSHOT_AFTER_BOTH
    )


def test_emits_each_new_clip_pair_once(spark, deployment, expected, awkward_folder):
    known_clips_path = table_location(awkward_folder, "stored_unique_clips")
    deployment.run_through_a_crash(
        distinct.follow_new_clip_pairs, "view_events", known_clips=known_clips_path
    )
    emitted_df = distinct.read_emitted_clip_pairs(spark, deployment.output)
    assert to_multiset(emitted_df) == expected(streams.STREAM_NEW_CLIP_PAIRS_SQL)


def test_micro_batch_replay_does_not_duplicate_landed_events(
    spark, deployment, expected, tmp_path
):
    deployment.run(landing.follow_events)
    assert landing.read_landed_events(spark, deployment.output).isEmpty()
    deployment.deliver(TABLES["channel_messages"][1::2], schemas.MESSAGE_SCHEMA)
    deployment.run(landing.follow_events)
    deployment.forget_first_update()
    deployment.deliver(TABLES["channel_messages"][0::2], schemas.MESSAGE_SCHEMA)
    deployment.run(landing.follow_events)
    landed_df = landing.read_landed_events(spark, deployment.output)
    assert to_multiset(landed_df, digits=8) == expected(streams.READ_EVENT_STREAM_SQL)
    assert to_multiset(
        landing.read_landed_rejects(spark, deployment.output)
    ) == expected(REJECTED_MESSAGES_SQL)
    assert (tmp_path / "out" / "status=accepted" / "event_date=2024-01-01").is_dir()


def test_micro_batch_writes_one_file_per_date_partition(deployment, tmp_path):
    for message_id in range(4):
        deployment.deliver(
            [make_message(message_id, FIRST_BATCH + SECOND_BATCH)],
            schemas.MESSAGE_SCHEMA,
        )
    deployment.run(landing.follow_events, AVAILABLE_NOW_OPTIONS)
    assert len(list((tmp_path / "out").rglob("*.parquet"))) == 2


def test_messages_published_during_subscriber_downtime_are_counted_once(
    spark, deployment
):
    options = StreamOptions(interval_seconds=0.2, source_format="text")
    for batch, expected_rows in [
        (FIRST_BATCH, SNAPSHOT_AFTER_FIRST),
        (SECOND_BATCH, SNAPSHOT_AFTER_BOTH),
    ]:
        publish_events(
            make_dataframe(spark, batch), deployment.source, events_per_message=2
        )
        query = deployment.start(subscriber.follow_snapshot, options)
        try:
            query.processAllAvailable()
        finally:
            query.stop()
        assert to_multiset(snapshot_rows(spark, deployment.output)) == to_multiset(
            expected_rows
        )


def test_restarted_publisher_sends_each_event_once(spark, deployment, tmp_path):
    deployment.deliver(FIRST_BATCH)
    deployment.run(publisher.follow_and_publish, events_per_message=2)
    deployment.forget_first_update()
    deployment.deliver(SECOND_BATCH)
    deployment.run(publisher.follow_and_publish, events_per_message=2)

    checkpoint = str(tmp_path / "subscriber")
    output = str(tmp_path / "snapshot")
    text_options = replace(AVAILABLE_NOW_OPTIONS, source_format="text")
    subscriber.follow_snapshot(
        spark, deployment.output, checkpoint, output, text_options
    ).awaitTermination()
    assert to_multiset(snapshot_rows(spark, output)) == to_multiset(SNAPSHOT_AFTER_BOTH)


def test_byte_limit_splits_backlog_into_micro_batches(spark, deployment):
    deployment.deliver(FIRST_BATCH)
    deployment.deliver(SECOND_BATCH)
    deployment.run(
        totals.follow_viewable_time, replace(AVAILABLE_NOW_OPTIONS, bytes_per_update=1)
    )
    assert VersionedOutput(spark, deployment.output).latest().number == 2


def test_emits_clip_pair_in_first_micro_batch_containing_it(spark, deployment):
    for clips, expected_clips in [("aab", "ab"), ("bc", "abc"), ("ac", "abc")]:
        deployment.deliver([make_event(clip=clip) for clip in clips])
        deployment.run(distinct.follow_new_clip_pairs)
        actual_df = distinct.read_emitted_clip_pairs(spark, deployment.output)
        assert to_multiset(actual_df) == to_multiset(
            ("01", clip) for clip in expected_clips
        )


def test_leaderboard_counts_events_received_while_outside_top_n(spark, deployment):
    for batch, expected_leader in [
        (FIRST_BATCH, (1, "01", 3)),
        (SECOND_BATCH, (1, "02", 4)),
    ]:
        deployment.deliver(batch)
        deployment.run(totals.follow_top_publishers, n=1)
        assert totals.current_rows(
            spark, deployment.output, totals.LEADERBOARD_TABLE
        ).collect() == [expected_leader]


def test_redelivery_does_not_change_deduplicated_totals(spark, deployment, expected):
    for _ in range(2):
        deployment.deliver(TABLES["view_events"], schemas.EVENT_LOG_SCHEMA)
        deployment.run(distinct.follow_totals_without_repeats)
    actual_df = distinct.current_totals_without_repeats(spark, deployment.output)
    assert to_multiset(actual_df, digits=8) == expected(
        streams.STREAM_TOTALS_WITHOUT_REPEATS_SQL
    )


def test_small_micro_batch_deduplicates_clips_against_large_state(
    spark, deployment, expected
):
    for rows in (TABLES["view_events"][15:], TABLES["view_events"][:15]):
        deployment.deliver(rows, schemas.EVENT_LOG_SCHEMA)
        deployment.run(daily.follow_daily_statistics)
    actual_df = daily.current_daily_statistics(spark, deployment.output)
    assert to_multiset(actual_df, digits=8) == expected(
        streams.STREAM_DAILY_PUBLISHER_STATISTICS_SQL
    )


def test_late_event_rewrites_only_its_date_partition(spark, deployment):
    def ingest_and_list_files(rows):
        deployment.deliver(rows)
        deployment.run(daily.follow_daily_statistics)
        return set(
            daily.current_daily_statistics(spark, deployment.output).inputFiles()
        )

    files_before = ingest_and_list_files(
        [make_event(), make_event(at=NEW_YEAR + 365 * DAY)]
    )
    files_after = ingest_and_list_files([make_event(), make_event(clip="late")])
    assert [path.split("/")[-2] for path in files_before & files_after] == [
        "event_date=2024-12-31"
    ]
    assert to_multiset(
        daily.current_daily_statistics(spark, deployment.output)
    ) == to_multiset(
        [(date(2024, 1, 1), "01", 3.0, 3, 2), (date(2024, 12, 31), "01", 1.0, 1, 1)]
    )


@pytest.mark.parametrize("exchanged", ["state", "output"])
def test_rejects_mismatched_checkpoint_and_output(deployment, exchanged):
    deployment.deliver(FIRST_BATCH)
    deployment.run(totals.follow_viewable_time)
    deployment.deliver(SECOND_BATCH)
    setattr(deployment, exchanged, str(deployment.folder / "fresh"))
    with pytest.raises(StreamingQueryException, match="do not belong together"):
        deployment.run(totals.follow_viewable_time)


def test_totals_use_rocksdb_state_store_without_changing_session_config(
    spark, deployment
):
    deployment.deliver(FIRST_BATCH)
    query = deployment.start(totals.follow_viewable_time)
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    ("follow", "change"),
    [
        (totals.follow_country_views, {"zone": "Europe/Rome"}),
        (totals.follow_top_publishers, {"n": 20}),
    ],
)
def test_restart_rejects_settings_incompatible_with_state(deployment, follow, change):
    deployment.deliver(FIRST_BATCH)
    deployment.run(follow)
    deployment.deliver(SECOND_BATCH)
    with pytest.raises(StreamingQueryException, match="this output is kept with"):
        deployment.run(follow, **change)
