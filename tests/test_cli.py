import json

import pytest

from cliptally.cli import main
from cliptally.jobs.keyed_store import read_keyed_store
from cliptally.jobs.snapshot import CLIPS, SnapshotStore
from cliptally.schemas import EVENT_LOG_SCHEMA
from cliptally.sources.tables import table_location
from tests.awkward_tables import TABLES
from tests.support import FIRST_BATCH, as_object, to_multiset, make_event, write_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands @name to a path under `tmp_path` and returns stdout."""

    def run_command(command):
        main([arg.replace("@", f"{tmp_path}/") for arg in command.split()])
        return capsys.readouterr().out

    return run_command


def test_generate_publish_subscribe_and_export(spark, run, tmp_path):
    run("generate @events --count 2000 --publisher-width 1")
    run("publish @events @channel --events-per-message 1000")
    run(
        "follow snapshot @channel @state @streamed --source-format text --stop-when-caught-up"
    )
    run("apply-batch @events first @stepped")
    run("export @streamed @document")

    stream_store, batch_store = (
        SnapshotStore(spark, f"{tmp_path}/{n}") for n in ("streamed", "stepped")
    )
    assert to_multiset(stream_store.rows()) == to_multiset(batch_store.rows())
    status = json.loads(run("status @streamed"))
    assert sum(leader["count"] for leader in status["leaders"]) == 2000
    document = spark.read.parquet(f"{tmp_path}/document").first()
    assert (
        document.statistics.top_n_publisher_by_count.publishers == status["publishers"]
    )


def test_keyed_store_commands(spark, run, tmp_path):
    run("generate @old --count 30 --seed 1")
    run("generate @new --count 20 --seed 2")
    run("write-keyed @old @table")
    run("upsert-keyed @new first @store --initial @table")
    run("upsert-keyed @old second @store")
    assert read_keyed_store(spark, f"{tmp_path}/store").count() == 50
    run("upsert-keyed @new first @table")
    assert read_keyed_store(spark, f"{tmp_path}/table").count() == 50


def test_commands_on_standard_tables(spark, run, tmp_path, awkward_folder):
    log_path, messages_path = (
        table_location(awkward_folder, n) for n in ("view_events", "channel_messages")
    )
    assert "bad_clip" in run(f"validate {log_path} @validated")
    assert "2024-01-02" in run(f"replay {messages_path} @snapshot")
    assert "leader_rank" in run(f"query top_publishers {awkward_folder}")
    run(f"screen {messages_path} @screened")
    run(f"query read_events {awkward_folder} --output @copy")
    assert spark.read.parquet(f"{tmp_path}/screened").count() == len(
        TABLES["channel_messages"]
    )
    assert spark.read.parquet(f"{tmp_path}/copy").count() == len(TABLES["view_events"])


def test_archive_commands(spark, run, tmp_path, awkward_folder):
    archive_path = table_location(awkward_folder, "snapshot_archive")
    run(f"merge-subscribers {archive_path} first @merged")
    run(f"take-over {archive_path} archive @snapshot")
    run("recover first @snapshot")
    assert "publishers/version=000000001" in run("superseded @snapshot --keep 1")
    run("export @snapshot @lookups --lookups --format json")
    merged_store, imported_store = (
        SnapshotStore(spark, f"{tmp_path}/{n}") for n in ("merged", "snapshot")
    )
    assert to_multiset(merged_store.read(CLIPS)) == to_multiset(
        imported_store.read(CLIPS)
    )
    exported = json.loads(spark.read.text(f"{tmp_path}/lookups").first().value)
    assert (
        exported["last_update_timestamp"]
        == imported_store.latest().notes["last_update_timestamp"]
    )


def test_json_files_can_be_ingested_and_summarized(run, tmp_path):
    (tmp_path / "files").mkdir()
    lines = (json.dumps(as_object(row)) for row in FIRST_BATCH)
    (tmp_path / "files" / "monday.jsonl").write_text("\n".join(lines))
    run("ingest @files @ingested")
    assert json.loads(run("status @ingested"))["version"] == 1
    stdout = run("summarize publishers @files first @summary --events-format json")
    assert "1,01,3" in stdout.splitlines()


def test_long_report_is_printed_or_written_without_truncation(spark, run, tmp_path):
    log_path = write_rows(
        tmp_path / "log.parquet",
        [(n, *make_event()) for n in range(120)],
        EVENT_LOG_SCHEMA,
    )
    assert len(run(f"validate {log_path} @printed").splitlines()) == 121
    assert run(f"validate {log_path} @written --report @report") == ""
    assert spark.read.parquet(f"{tmp_path}/report").count() == 120


def test_replay_stops_before_cutoff_date(run, awkward_folder):
    messages_path = table_location(awkward_folder, "channel_messages")
    stdout = run(f"replay {messages_path} @snapshot --before 2024-01-02")
    assert "2024-01-01" in stdout and "2024-01-02" not in stdout


def test_rejects_unsupported_stream_option(run):
    with pytest.raises(SystemExit, match="--zone"):
        run("follow viewable-time @in @state @out --zone Europe/Rome")


@pytest.mark.parametrize(
    "command",
    ["apply-batch {} first @out", "follow snapshot {} @state @out", "replay {} @out"],
)
def test_rejects_schema_mismatch_before_committing(
    run, tmp_path, awkward_folder, command
):
    with pytest.raises(SystemExit, match="none of the columns"):
        run(command.format(table_location(awkward_folder, "snapshot_archive")))
    assert not (tmp_path / "out").exists()


@pytest.mark.parametrize(
    "command", ["export @typo @out", "recover first @typo", "status @typo"]
)
def test_missing_snapshot_is_not_treated_as_empty(run, command):
    with pytest.raises(SystemExit, match="nothing has been committed"):
        run(command)
