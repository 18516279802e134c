"""The cost of a small incremental update must not grow with the size of the existing state."""

import json
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from cliptally import schemas
from cliptally.jobs.replay import replay_message_log
from cliptally.jobs.snapshot import SnapshotStore
from cliptally.operators.generator import generate_events
from cliptally.streaming.daily import follow_daily_statistics
from cliptally.streaming.runner import AVAILABLE_NOW_OPTIONS
from cliptally.streaming.subscriber import follow_snapshot
from tests.event_log import measure, measured_as
from tests.support import NEW_YEAR, as_object, make_event, make_dataframe, write_rows

SMALL, LARGE = 300, 30_000
ONE_EVENT = json.dumps(as_object(make_event()))


def add_one_event(spark, folder, state_size):
    events_df = generate_events(spark, state_size, clip_width=9, publisher_width=9)
    events_df = events_df.withColumn("timestamp", F.lit(NEW_YEAR))
    store = SnapshotStore(spark, str(folder / "subscriber" / "out"))

    def run_stream(follow, stream_name):
        source, checkpoint, output = (
            str(folder / stream_name / subdir) for subdir in ("in", "state", "out")
        )
        follow(
            spark, source, checkpoint, output, AVAILABLE_NOW_OPTIONS
        ).awaitTermination()

    store.add_events(events_df, "history")
    write_rows(
        folder / "subscriber/in/1.parquet", [(1, None, "[]")], schemas.MESSAGE_SCHEMA
    )
    run_stream(follow_snapshot, "subscriber")
    write_rows(
        folder / "subscriber/in/2.parquet",
        [(2, None, ONE_EVENT)],
        schemas.MESSAGE_SCHEMA,
    )
    with measured_as(spark, f"subscriber {state_size}"):
        run_stream(follow_snapshot, "subscriber")

    events_df.write.parquet(str(folder / "daily/in"))
    run_stream(follow_daily_statistics, "daily")
    write_rows(folder / "daily/in/late.parquet", [make_event(clip="late")])
    with measured_as(spark, f"daily {state_size}"):
        run_stream(follow_daily_statistics, "daily")


def replay_dates(spark, folder, num_dates):
    rows = [
        (n, datetime(2024, 1, 1 + n, tzinfo=timezone.utc), ONE_EVENT)
        for n in range(num_dates)
    ]
    with measured_as(spark, f"replay {num_dates}"):
        replay_message_log(
            make_dataframe(spark, rows, schemas.MESSAGE_SCHEMA),
            str(folder / f"replay-{num_dates}"),
        )


def receive_new_clips(spark, folder):
    events = [as_object(make_event(clip=str(clip_id))) for clip_id in range(SMALL)]
    write_rows(
        folder / "in/1.parquet", [(1, None, json.dumps(events))], schemas.MESSAGE_SCHEMA
    )
    source, checkpoint, output = (
        str(folder / subdir) for subdir in ("in", "state", "out")
    )
    with measured_as(spark, "new clips"):
        follow_snapshot(
            spark, source, checkpoint, output, AVAILABLE_NOW_OPTIONS
        ).awaitTermination()


def run_steps(spark, folder):
    receive_new_clips(spark, folder / "new-clips")
    for state_size in (SMALL, LARGE):
        add_one_event(spark, folder / str(state_size), state_size)
    for num_dates in (2, 12):
        replay_dates(spark, folder, num_dates)


@pytest.fixture(scope="module")
def tasks(tmp_path_factory):
    return measure(
        run_steps, tmp_path_factory.mktemp("costs"), {"spark.sql.shuffle.partitions": 2}
    )


@pytest.mark.parametrize("stream", ["subscriber", "daily"])
def test_single_event_cost_is_independent_of_state_size(tasks, stream):
    small_state_counts, large_state_counts = (
        [sum(values) for values in zip(*tasks[f"{stream} {state_size}"])][1:]
        for state_size in (SMALL, LARGE)
    )
    assert small_state_counts == large_state_counts
    assert all(0 < row_count < 30 for row_count in large_state_counts)


def test_subscriber_does_not_reread_written_clip_pairs(tasks):
    assert sum(task.rows_written for task in tasks["new clips"]) >= SMALL
    assert sum(task.rows_read for task in tasks["new clips"]) < 30


def test_replay_job_count_is_independent_of_date_count(tasks):
    short_replay_jobs, long_replay_jobs = (
        {task.job for task in tasks[f"replay {num_dates}"]} for num_dates in (2, 12)
    )
    assert len(short_replay_jobs) == len(long_replay_jobs)
