"""Tests for message ordering and multiple publishers on a shared text channel."""

import json
import os
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from cliptally.jobs.publish import publish_events
from cliptally.operators import keyed, messages
from cliptally.sources.channel import publish_messages, read_channel
from cliptally.sources.filesystem import Folder
from cliptally.streaming import landing, publisher
from cliptally.streaming.runner import AVAILABLE_NOW_OPTIONS
from tests.support import (
    FIRST_BATCH,
    SECOND_BATCH,
    to_multiset,
    make_dataframe,
    write_rows,
)

TEXT_STREAM_OPTIONS = replace(AVAILABLE_NOW_OPTIONS, source_format="text")


@pytest.fixture
def channel(tmp_path):
    (tmp_path / "channel").mkdir()
    return tmp_path / "channel"


@pytest.fixture
def subscribe(spark, tmp_path, channel):
    def run_stream(start_stream):
        state_dir = str(tmp_path / "state")
        output_dir = str(tmp_path / "output")
        start_stream(
            spark, str(channel), state_dir, output_dir, TEXT_STREAM_OPTIONS
        ).awaitTermination()
        return output_dir

    return run_stream


def numbered_messages(spark, start, end):
    return spark.range(start, end, numPartitions=3).select(
        F.format_string('{"timestamp": %d}', "id").alias("value")
    )


def test_later_line_overwrites_earlier_line_with_same_key(spark, channel, subscribe):
    lines = [
        [{"event_id": "x"}, {"event_id": "k", "clip": "old"}],
        [{"event_id": "k", "clip": "new"}],
    ]
    (channel / "by hand.txt").write_text("\r\n".join(map(json.dumps, lines)))
    entries = landing.read_current_keyed_events(
        spark, subscribe(landing.follow_keyed_events)
    )
    clips = keyed.decode_entries(entries).select("key", "clip")
    assert to_multiset(clips) == to_multiset([("k", "new"), ("x", None)])


def test_message_ids_are_unique_and_increase_in_publish_order(
    spark, channel, subscribe
):
    for start in (0, 20):
        publish_messages(
            numbered_messages(spark, start, start + 20), str(channel), per_file=2
        )
        output_dir = subscribe(landing.follow_events)
    landed_rows = (
        landing.read_landed_events(spark, output_dir).orderBy("message_id").collect()
    )
    assert [row.timestamp for row in landed_rows] == list(range(40))
    assert len({row.message_id for row in landed_rows}) == 40


def test_manually_written_files_with_same_mtime_get_distinct_ids(
    spark, channel, subscribe
):
    for name in "abc":
        (channel / name).write_text("{}\n\n{}\n")
        os.utime(channel / name, (1, 1))
    output_dir = subscribe(landing.follow_events)
    assert (
        landing.read_landed_events(spark, output_dir)
        .select("message_id")
        .distinct()
        .count()
        == 6
    )
    assert (
        landing.read_landed_rejects(spark, output_dir).select("rejected_text").collect()
        == [("",)] * 3
    )


def test_streaming_and_batch_publishers_share_a_channel(
    spark, tmp_path, channel, subscribe
):
    source = write_rows(tmp_path / "events.parquet", FIRST_BATCH)
    state_dir = str(tmp_path / "sent")
    publisher.follow_and_publish(
        spark, source, state_dir, str(channel), AVAILABLE_NOW_OPTIONS
    ).awaitTermination()
    publish_events(make_dataframe(spark, SECOND_BATCH), str(channel))
    landed_df = landing.read_landed_events(
        spark, subscribe(landing.follow_events)
    ).orderBy("message_id")
    received = landed_df.drop("message_id", "position", "event_date").collect()
    assert (to_multiset(received[:5]), to_multiset(received[5:])) == (
        to_multiset(FIRST_BATCH),
        to_multiset(SECOND_BATCH),
    )


def test_interrupted_publish_resumes_without_duplicates(spark, channel, monkeypatch):
    original_move = Folder.move

    def fail_after_two_files(folder, relative, target):
        if len(folder.names()) == 2:
            raise OSError("stopped")
        original_move(folder, relative, target)

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(Folder, "move", fail_after_two_files)
        publish_messages(
            numbered_messages(spark, 0, 9), str(channel), 2, publication="nightly"
        )
    for _ in range(2):
        publish_messages(
            numbered_messages(spark, 0, 9), str(channel), 2, publication="nightly"
        )
    received = messages.decode_messages(read_channel(spark, str(channel))).collect()
    assert sorted(row.timestamp for row in received) == list(range(9))


def test_publish_rejects_directory_with_spark_metadata_log(spark, channel):
    (channel / "_spark_metadata").mkdir()
    with pytest.raises(ValueError, match="hide"):
        publish_messages(numbered_messages(spark, 0, 1), str(channel))
