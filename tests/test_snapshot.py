import json
import time
from datetime import date, datetime, timezone

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from cliptally import schemas
from cliptally.jobs import consolidate, export, snapshot
from cliptally.jobs.replay import replay_message_log
from cliptally.jobs.snapshot import SnapshotStore, apply_batch
from cliptally.operators import archive, documents
from cliptally.plans import archives, snapshots
from cliptally.plans.inputs import read_event_log, read_stored_totals
from tests.support import (
    FIRST_BATCH,
    SECOND_BATCH,
    SNAPSHOT_AFTER_BOTH,
    SNAPSHOT_AFTER_FIRST,
    as_object,
    to_multiset,
    connect_duckdb,
    make_event,
    make_dataframe,
)

JOB_FAILURE = (Py4JJavaError, PySparkException)


@pytest.fixture
def location(tmp_path):
    return str(tmp_path / "snapshot")


def test_apply_batch_accumulates_and_is_idempotent(spark, location):
    first_df = make_dataframe(spark, FIRST_BATCH)
    second_df = make_dataframe(spark, SECOND_BATCH)
    assert to_multiset(apply_batch(first_df, "1", location)) == to_multiset(
        SNAPSHOT_AFTER_FIRST
    )
    assert to_multiset(apply_batch(second_df, "2", location)) == to_multiset(
        SNAPSHOT_AFTER_BOTH
    )
    assert to_multiset(apply_batch(first_df, "1", location)) == to_multiset(
        SNAPSHOT_AFTER_FIRST
    )
    assert to_multiset(
        apply_batch(make_dataframe(spark, []), "3", location)
    ) == to_multiset(SNAPSHOT_AFTER_BOTH)


def test_version_stores_clip_sets_top_publishers_and_update_time(spark, location):
    store = SnapshotStore(spark, location)
    first_version = store.add_events(make_dataframe(spark, FIRST_BATCH), "1")
    second_version = store.add_events(
        make_dataframe(spark, SECOND_BATCH), "2", updated_at=5.0
    )
    assert first_version.notes["last_update_timestamp"] == pytest.approx(
        time.time(), abs=600
    )
    assert (
        second_version.notes["publishers"],
        second_version.notes["last_update_timestamp"],
    ) == ("02,01,03", 5.0)
    assert snapshot.get_top_publishers(second_version)[0] == {
        "publisher_id": "02",
        "count": 4,
    }
    clip_pairs = {(row[3], row[0]) for row in FIRST_BATCH + SECOND_BATCH}
    assert to_multiset(store.read(snapshot.CLIPS)) == to_multiset(clip_pairs)


@pytest.mark.parametrize("table", ["publishers", "clips", "countries"])
def test_add_events_fails_on_corrupt_state(spark, tmp_path, location, table):
    store = SnapshotStore(spark, location)
    store.add_events(make_dataframe(spark, FIRST_BATCH), "1")
    for path in (tmp_path / "snapshot" / table).rglob("*.parquet"):
        # Simulate file corruption.
        path.write_bytes(b"not a Parquet file")
    with pytest.raises(JOB_FAILURE):
        store.add_events(make_dataframe(spark, SECOND_BATCH), "2")
    assert store.latest().number == 1


def test_add_events_fails_on_missing_clips_directory(spark, tmp_path, location):
    store = SnapshotStore(spark, location)
    store.add_events(make_dataframe(spark, FIRST_BATCH), "1")
    (tmp_path / "snapshot" / "clips").rename(tmp_path / "elsewhere")
    with pytest.raises(FileNotFoundError):
        store.add_events(make_dataframe(spark, SECOND_BATCH), "2")


def test_apply_batch_rejects_time_zone_mismatch(spark, location):
    apply_batch(make_dataframe(spark, FIRST_BATCH), "1", location, "Europe/Rome")
    with pytest.raises(ValueError, match="Europe/Rome"):
        apply_batch(make_dataframe(spark, SECOND_BATCH), "2", location)


def make_message_log(spark):
    """Build a three-day log; day two has only an empty poll and a deliberately truncated message."""
    texts = [
        (1, repr(list(map(as_object, FIRST_BATCH)))),
        (2, None),
        (2, '[{"clip":'),
        (3, json.dumps(list(map(as_object, SECOND_BATCH)))),
    ]
    rows = [
        (message_id, datetime(2024, 1, day, 23, 59, tzinfo=timezone.utc), text)
        for message_id, (day, text) in enumerate(texts)
    ]
    return make_dataframe(spark, rows, schemas.MESSAGE_SCHEMA)


def test_interrupted_replay_resumes_and_applies_each_date_once(
    spark, location, monkeypatch
):
    original_note_leaders = snapshot.note_leaders

    def fail_on_third_date(draft, leaderboard):
        original_note_leaders(draft, leaderboard)
        if draft.number == 3:
            raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(snapshot, "note_leaders", fail_on_third_date)
        replay_message_log(make_message_log(spark), location)
    store = SnapshotStore(spark, location)
    assert to_multiset(store.rows()) == to_multiset(SNAPSHOT_AFTER_FIRST)

    expected = [
        (date(2024, 1, 1), 2, 45.5, 5, 4, "01,02", 3, 2),
        (date(2024, 1, 2), 2, 45.5, 5, 4, "01,02", 3, 2),
        (date(2024, 1, 3), 3, 56.7, 10, 7, "02,01,03", 5, 5),
    ]
    assert to_multiset(
        replay_message_log(make_message_log(spark), location)
    ) == to_multiset(expected)
    assert to_multiset(
        replay_message_log(make_message_log(spark), location)
    ) == to_multiset(expected)
    assert store.latest().number == 3
    assert store.read(snapshot.REJECTS).collect() == [(2, '[{"clip":')]


def test_replay_raises_on_new_messages_for_processed_date(spark, location):
    replay_message_log(make_message_log(spark).filter("message_id = 1"), location)
    with pytest.raises(ValueError, match="2024-01-02"):
        replay_message_log(make_message_log(spark), location)


def test_replay_rejects_out_of_order_date_without_changing_state(spark, location):
    log_with_gap_df = make_message_log(spark).filter("message_id IN (0, 3)")
    initial_report = replay_message_log(log_with_gap_df, location).collect()
    with pytest.raises(
        ValueError, match="2024-01-02 cannot be replayed after 2024-01-03"
    ):
        replay_message_log(make_message_log(spark), location)
    assert replay_message_log(log_with_gap_df, location).collect() == initial_report


def test_replay_extends_existing_state_with_complete_version_per_date(spark, location):
    store = SnapshotStore(spark, location)
    store.add_events(make_dataframe(spark, FIRST_BATCH), "1")
    report_df = replay_message_log(
        make_message_log(spark).filter("message_id > 0"), location
    )
    assert [(row["count"], row["clip_pairs"]) for row in report_df.collect()] == [
        (5, 4),
        (10, 7),
    ]
    assert to_multiset(store.rows(store.version(2))) == to_multiset(
        SNAPSHOT_AFTER_FIRST
    )
    assert to_multiset(store.rows(store.version(3))) == to_multiset(SNAPSHOT_AFTER_BOTH)
    next_version = store.add_events(
        make_dataframe(spark, SECOND_BATCH), "the same clips again"
    )
    assert store.read(snapshot.CLIPS, next_version).count() == 7


def test_repaired_messages_are_counted_once_and_removed_from_rejects(spark, location):
    value_with_none = F.replace(
        "value", F.lit("'clip'"), F.lit("'player': None, 'clip'")
    )
    replay_message_log(
        make_message_log(spark).withColumn("value", value_with_none), location
    )
    store = SnapshotStore(spark, location)
    assert store.read(snapshot.REJECTS).count() == 2
    for step_id in ("first try", "second try"):
        assert to_multiset(store.rows(store.recover_rejects(step_id))) == to_multiset(
            SNAPSHOT_AFTER_BOTH
        )
        assert store.read(snapshot.REJECTS).collect() == [(2, '[{"clip":')]


@pytest.fixture
def archived(spark, tmp_path):
    """Return a factory that tags the first batch's document with subscriber and snapshot IDs."""
    output_path = str(tmp_path / "document")
    document_df = export.export_snapshot(
        make_dataframe(spark, FIRST_BATCH), output_path, file_format="json"
    )
    return lambda **ids: document_df.withColumns(
        {name: F.lit(value) for name, value in ids.items()}
    )


def test_restore_recovers_all_but_event_counts_and_flags_them_as_partial(
    spark, archived, location
):
    for _ in range(2):
        merged_version = consolidate.merge_retired_subscribers(
            archived(subscriber_id=1, snapshot_id=1), "1", location
        )
    assert merged_version.settings[snapshot.COUNTS_SINCE_TAKEOVER]
    snapshot_df = apply_batch(make_dataframe(spark, SECOND_BATCH), "2", location)
    assert snapshot_df.columns[-2:] == ["count_since_takeover", "rank_since_takeover"]
    assert to_multiset(snapshot_df.filter("grain = 'country'")) == to_multiset(
        (*r, None) for r in SNAPSHOT_AFTER_BOTH[3:]
    )
    assert to_multiset(
        snapshot_df.filter("grain = 'publisher'").drop("grain", "daynight")
    ) == to_multiset(
        [
            ("01", 15.5, None, 2, 0, 3),
            ("02", 34.2, None, 3, 2, 2),
            ("03", 7.0, None, 2, 3, 1),
        ]
    )


def test_second_archive_merges_only_new_subscribers_once(spark, archived, location):
    first_df, second_df = (archived(subscriber_id=n, snapshot_id=n) for n in (1, 2))
    consolidate.merge_retired_subscribers(first_df, "first", location)
    with pytest.raises(ValueError, match="new step id"):
        consolidate.merge_retired_subscribers(second_df, "first", location)
    consolidate.merge_retired_subscribers(first_df.union(second_df), "second", location)
    with pytest.raises(ValueError, match="subscriber 1"):
        consolidate.merge_retired_subscribers(
            archived(subscriber_id=1, snapshot_id=3), "third", location
        )
    publishers_df = SnapshotStore(spark, location).parts().publishers
    assert to_multiset(publishers_df) == to_multiset(
        [("01", 31.0, 0, 2), ("02", 60.0, 0, 2)]
    )


def test_lookups_export_as_plain_json_objects(spark, tmp_path, location):
    store = SnapshotStore(spark, location)
    store.add_events(make_dataframe(spark, FIRST_BATCH), "1")
    export.export_lookups(
        store.parts(), str(tmp_path / "lookups"), 5.0, file_format="json"
    )
    text = "".join(path.read_text() for path in (tmp_path / "lookups").glob("part-*"))
    assert json.loads(text)["statistics"] == {
        "viewable_time_sum_per_publisher": {"01": 15.5, "02": 30.0},
        "top_n_publisher_by_count": {
            "data": [
                {"publisher_id": "01", "count": 3},
                {"publisher_id": "02", "count": 2},
            ],
            "publishers": "01,02",
        },
        "unique_clips_count_per_publisher": {
            "data": {"01": "0001,0002", "02": "0001,0003"},
            "counts": {"01": 2, "02": 2},
        },
        "clips_count_per_country_day_night": {
            "FR": {"day": 1, "night": 1},
            "IT": {"day": 2, "night": 1},
        },
    }


def test_small_snapshot_exports_as_single_valid_document(spark, tmp_path, location):
    store = SnapshotStore(spark, location)
    store.add_events(make_dataframe(spark, FIRST_BATCH), "1")
    chunks_df = export.export_snapshot(store, str(tmp_path / "document"))
    (document,) = chunks_df.collect()
    assert (
        chunks_df.schema["statistics"] == schemas.SNAPSHOT_DOCUMENT_SCHEMA["statistics"]
    )
    assert document.statistics == (
        [("01", 15.5), ("02", 30.0)],
        ([("01", 3), ("02", 2)], "01,02"),
        [("01", ["0001", "0002"], 2), ("02", ["0001", "0003"], 2)],
        [("FR", "day", 1), ("FR", "night", 1), ("IT", "day", 2), ("IT", "night", 1)],
    )
    assert document.last_update_timestamp == pytest.approx(time.time(), abs=600)
    validation_df = archive.validate_documents(
        chunks_df.withColumnRenamed("piece_no", "snapshot_id")
    )
    assert validation_df.collect() == [(0, 0, 0, 0, 0, True, True)]


def test_empty_snapshot_exports_document_with_empty_lists(spark, tmp_path, location):
    chunks_df = export.export_snapshot(
        SnapshotStore(spark, location), str(tmp_path / "document")
    )
    assert [row.statistics for row in chunks_df.collect()] == [([], ([], ""), [], [])]


def test_chunked_list_export_preserves_positions(
    spark, tmp_path, awkward_folder, uncoalesced
):
    store = SnapshotStore(spark, str(tmp_path / "snapshot"))
    store.add_events(read_event_log(spark, awkward_folder), "1")
    chunks_df = export.export_snapshot(
        store, str(tmp_path / "lists"), snapshots.APRIL_8_2024, 8
    )
    expected = (
        connect_duckdb(awkward_folder).sql(snapshots.BUILD_SNAPSHOT_SQL).fetchall()
    )
    assert chunks_df.count() > 10
    assert to_multiset(
        documents.flatten_list_document(chunks_df), digits=8
    ) == to_multiset(expected, digits=8)


def test_chunked_lookup_export_preserves_all_keys(spark, tmp_path, awkward_folder):
    stored_totals = read_stored_totals(spark, awkward_folder)
    chunks_df = export.export_lookups(
        stored_totals, str(tmp_path / "lookups"), piece_size=5
    )
    expected = (
        connect_duckdb(awkward_folder)
        .sql(snapshots.BUILD_KEYED_SNAPSHOT_SQL)
        .fetchall()
    )
    assert chunks_df.count() > 3
    assert to_multiset(documents.flatten_lookup_document(chunks_df)) == to_multiset(
        expected
    )


@pytest.mark.parametrize("as_lookups", [False, True])
def test_large_clip_set_is_split_across_chunks(spark, tmp_path, location, as_lookups):
    clips = sorted(["", *(f"{number},{number}" for number in range(99))])
    events = [
        *(make_event(clip=clip) for clip in clips),
        make_event(publisher_id="02", clip=None),
    ]
    store = SnapshotStore(spark, location)
    output_path = str(tmp_path / "document")
    store.add_events(make_dataframe(spark, events), "1")
    if as_lookups:
        chunks_df = export.export_lookups(store.parts(), output_path, piece_size=10)
        clip_counts = F.map_values("statistics.unique_clips_count_per_publisher.counts")
        clip_sets_df = documents.flatten_lookup_document(chunks_df).filter(
            "lookup = 'clips'"
        )
    else:
        chunks_df = export.export_snapshot(store, output_path, piece_size=10)
        clip_counts = F.col(
            "statistics.unique_clips_count_per_publisher.unique_clips_count"
        )
        clip_sets_df = documents.flatten_list_document(chunks_df).filter(
            "statistic = 'clips'"
        )
    assert max(sum(row[0]) for row in chunks_df.select(clip_counts).collect()) == 10
    assert to_multiset(clip_sets_df.select("members")) == to_multiset(
        [(",".join(clips),), ("",)]
    )


def test_missing_archive_reads_as_empty_but_corrupt_archive_raises(
    spark, tmp_path, empty_folder
):
    missing_df = archives.read_snapshot(spark, str(tmp_path))
    assert (
        missing_df.isEmpty()
        and missing_df.dtypes == archives.read_snapshot(spark, empty_folder).dtypes
    )
    # Simulate file corruption.
    (tmp_path / "snapshot_archive.parquet").write_bytes(b"not a Parquet file")
    with pytest.raises(JOB_FAILURE):
        archives.read_snapshot(spark, str(tmp_path)).collect()
