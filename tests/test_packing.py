import json
import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from cliptally import schemas
from cliptally.jobs.publish import publish_events
from cliptally.operators import packing
from cliptally.operators.statistics import project_events
from cliptally.plans import messaging
from cliptally.plans.inputs import read_event_log
from cliptally.sources.channel import read_channel
from tests.support import (
    FIRST_BATCH,
    NAN,
    SECOND_BATCH,
    to_multiset,
    make_event,
    nullify_non_finite,
    make_dataframe,
    explain_plan,
    write_rows,
)


def parse_message_events(text):
    """Parse a message into event tuples, requiring strict single-line JSON with no extra fields."""
    objects = json.loads(text, parse_constant=pytest.fail)
    assert "\n" not in text and all(
        set(item) <= set(schemas.EVENT_FIELDS) for item in objects
    )
    return [tuple(map(item.get, schemas.EVENT_FIELDS)) for item in objects]


def assert_packed_by_batch(packed_df, log_rows, size):
    message_sizes, decoded = defaultdict(dict), []
    for batch_id, message_no, event_count, value in packed_df.collect():
        events = parse_message_events(value)
        assert len(events) == event_count and message_no not in message_sizes[batch_id]
        message_sizes[batch_id][message_no] = event_count
        decoded += [(batch_id, *row) for row in events]
    assert to_multiset(decoded) == to_multiset(nullify_non_finite(log_rows))
    for batch_id, row_count in Counter(row[0] for row in log_rows).items():
        expected = [min(size, row_count - start) for start in range(0, row_count, size)]
        assert message_sizes[batch_id] == dict(enumerate(expected, 1))


@pytest.mark.parametrize(
    ("tables", "size"),
    [("sample_folder", 1_000), ("awkward_folder", 7), ("empty_folder", 7)],
)
def test_encoded_batches_round_trip(spark, request, tables, size):
    folder = request.getfixturevalue(tables)
    packed_df = messaging.encode_event_batches(spark, folder, size)
    assert_packed_by_batch(packed_df, read_event_log(spark, folder).collect(), size)


def test_repartitioned_log_packs_into_full_messages(spark, awkward_folder):
    log_df = read_event_log(spark, awkward_folder)
    assert_packed_by_batch(
        packing.pack_batches(log_df.repartition(5), 10), log_df.collect(), 10
    )


def test_duplicate_rows_across_files_pack_into_full_messages(spark, tmp_path):
    file_rows = [(1, *make_event())] * 37 + [
        (2, *make_event(event_id=f"e{n}")) for n in range(4)
    ]
    for file_index in range(5):
        write_rows(
            tmp_path / f"view_events.parquet/{file_index}.parquet",
            file_rows,
            schemas.EVENT_LOG_SCHEMA,
        )
    assert_packed_by_batch(
        messaging.encode_event_batches(spark, str(tmp_path), 10), file_rows * 5, 10
    )


def write_skewed_log(folder, small_batches):
    """Write three files, each with rows from large batch 0, the small batches and a null batch ID."""
    edge_case_events = [make_event(), make_event(), make_event(time=NAN), (None,) * 6]
    log_rows = []
    for file_index in range(3):
        file_rows = [
            (batch_id, *row) for batch_id in (0, 1, None) for row in edge_case_events
        ]
        file_rows += [
            (0, *make_event(event_id=f"{file_index}-{n}", at=n % 7))
            for n in range(6_000)
        ]
        file_rows += [
            (1 + n // 700, *make_event(clip=f"{file_index}-{n}"))
            for n in range(700 * small_batches)
        ]
        write_rows(
            folder / f"view_events.parquet/{file_index}.parquet",
            file_rows,
            schemas.EVENT_LOG_SCHEMA,
        )
        log_rows += file_rows
    return log_rows


@pytest.mark.parametrize(("small_batches", "scans_for_large_only"), [(10, 2), (1, 0)])
def test_small_batches_skip_salting_when_they_hold_most_events(
    spark, tmp_path, small_batches, scans_for_large_only
):
    log_rows = write_skewed_log(tmp_path, small_batches)
    packed_df = messaging.encode_event_batches(spark, str(tmp_path))
    plan = explain_plan(packed_df, "formatted")
    assert_packed_by_batch(
        packed_df, [row for row in log_rows if row[0] is not None], 1_000
    )
    assert plan.count(" EqualTo(batch_id,0)") == scans_for_large_only


def test_messages_are_unchanged_when_all_batches_are_salted(
    spark, tmp_path, monkeypatch
):
    def collect_events_by_message():
        packed_rows = messaging.encode_event_batches(spark, str(tmp_path)).collect()
        return {
            (row.batch_id, row.message_no): to_multiset(parse_message_events(row.value))
            for row in packed_rows
        }

    write_skewed_log(tmp_path, small_batches=10)
    with_small_batches_unsalted = collect_events_by_message()
    monkeypatch.setattr(packing, "_MOST_LISTED_BATCHES", 0)
    assert collect_events_by_message() == with_small_batches_unsalted


def test_events_with_null_batch_id_produce_no_messages(spark):
    log_df = make_dataframe(
        spark, [(None, *make_event()), (1, *make_event())], schemas.EVENT_LOG_SCHEMA
    )
    assert_packed_by_batch(packing.pack_batches(log_df, 10), [(1, *make_event())], 10)


@pytest.mark.parametrize(
    ("tables", "size"),
    [
        ("sample_folder", 10_000),
        ("awkward_folder", 7),
        ("awkward_folder", 1),
        ("empty_folder", 7),
    ],
)
def test_published_events_round_trip(spark, request, tables, size):
    folder = request.getfixturevalue(tables)
    sent = read_event_log(spark, folder).drop("batch_id").collect()
    received = messaging.publish_event_batches(spark, folder, size).collect()
    message_sizes = Counter(row.message_key for row in received)
    assert to_multiset(row[1:] for row in received) == to_multiset(
        nullify_non_finite(sent)
    )
    assert all(count <= size for count in message_sizes.values())
    assert len(message_sizes) <= 1.25 * math.ceil(len(sent) / size)


@pytest.mark.parametrize(("partitions", "shuffled"), [(1, False), (2, True)])
def test_only_small_partitions_are_shuffled_to_fill_messages(
    spark, partitions, shuffled
):
    ids_df = spark.range(0, 40_000, numPartitions=partitions)
    events_df = project_events(ids_df.withColumnRenamed("id", "event_id"))
    packed_df = packing.pack_events(events_df, 15_000)
    messages = packed_df.collect()
    assert [message.event_count for message in messages] == [15_000, 15_000, 10_000]
    assert to_multiset(
        row for message in messages for row in parse_message_events(message.value)
    ) == to_multiset(events_df)
    assert ("Exchange" in explain_plan(packed_df)) == shuffled


def test_publishing_appends_to_channel(spark, tmp_path):
    for batch in (FIRST_BATCH, SECOND_BATCH):
        publish_events(
            make_dataframe(spark, batch), str(tmp_path), events_per_message=2
        )
    lines = [
        line
        for path in tmp_path.glob("part-*")
        for line in path.read_text().splitlines()
    ]
    assert sorted(len(parse_message_events(line)) for line in lines) == [
        1,
        1,
        2,
        2,
        2,
        2,
    ]
    assert to_multiset(
        row for line in lines for row in parse_message_events(line)
    ) == to_multiset(FIRST_BATCH + SECOND_BATCH)


def read_published_messages(channel):
    files = sorted(channel.glob("part-*"))
    return [
        parse_message_events(line)
        for path in files
        for line in path.read_text().splitlines()
    ]


@pytest.mark.parametrize("partitions", [1, 3])
def test_publishing_reads_each_event_once(spark, tmp_path, partitions):
    read_count = spark.sparkContext.accumulator(0)
    count_reads_udf = F.udf(lambda _: read_count.add(1) is None, "boolean")
    sent = [
        make_event(),
        make_event(),
        make_event(event_id=None),
        make_event(time=NAN),
        (None,) * 6,
    ] * 60
    events_df = spark.createDataFrame(
        spark.sparkContext.parallelize(sent, partitions), schemas.EVENT_SCHEMA
    )
    publish_events(
        events_df.filter(count_reads_udf("event_id")),
        str(tmp_path),
        events_per_message=7,
    )
    assert read_count.value == len(sent)
    assert to_multiset(sum(read_published_messages(tmp_path), [])) == to_multiset(
        nullify_non_finite(sent)
    )


@pytest.mark.parametrize(
    ("kept", "sizes"), [("clip = 'kept'", [5, 1]), ("clip = 'none'", [])]
)
def test_publishing_merges_partitions_that_are_small_after_filtering(
    spark, tmp_path, kept, sizes
):
    rows = ([make_event(clip="kept")] * 2 + [make_event()] * 100) * 3
    events_df = spark.createDataFrame(
        spark.sparkContext.parallelize(rows, 3), schemas.EVENT_SCHEMA
    )
    publish_events(events_df.filter(kept), str(tmp_path), events_per_message=5)
    assert read_published_messages(tmp_path) == [
        [make_event(clip="kept")] * size for size in sizes
    ]
    assert read_channel(spark, str(tmp_path)).count() == len(sizes)


def test_events_from_small_files_are_written_only_once(spark, tmp_path):
    for file_index in range(3):
        write_rows(tmp_path / f"events/{file_index}.parquet", FIRST_BATCH)
    channel = tmp_path / "channel"
    publish_events(spark.read.parquet(str(tmp_path / "events")), str(channel))
    assert [to_multiset(message) for message in read_published_messages(channel)] == [
        to_multiset(FIRST_BATCH * 3)
    ]
    assert not list(channel.glob("_outbox/**/part-*"))


def test_publishing_empty_input_sends_no_messages(spark, tmp_path):
    for events_df in (
        make_dataframe(spark, []),
        make_dataframe(spark, FIRST_BATCH).limit(0),
    ):
        publish_events(events_df, str(tmp_path))
    assert read_published_messages(tmp_path) == []


def test_zero_events_per_message_raises(spark):
    with pytest.raises(ValueError, match="at least one"):
        packing.pack_events(make_dataframe(spark, FIRST_BATCH), 0)
