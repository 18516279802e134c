import pytest
from pyspark.sql import functions as F

from cliptally.schemas import LONG, TEXT, build_schema
from cliptally.sources import scratch, versioned
from cliptally.sources.versioned import Table, VersionedOutput
from tests.support import to_multiset, read_file_contents, make_dataframe

ROW_SCHEMA = build_schema(key=TEXT, amount=LONG)
OVERWRITE_TABLE = Table("replaced", ROW_SCHEMA)
PARTITIONED_TABLE = Table("by_key", ROW_SCHEMA, partition="key")
PARTITIONED_APPEND_TABLE = Table("appended", ROW_SCHEMA, partition="key", appends=True)
AGGREGATED_TABLE = Table(
    "summed",
    ROW_SCHEMA,
    appends=True,
    combine=lambda df: df.groupBy("key").agg(F.sum("amount").alias("amount")),
)


@pytest.fixture
def output(spark, tmp_path):
    return VersionedOutput(spark, str(tmp_path / "output"))


def put(output, step, table, rows):
    return output.commit(
        step,
        lambda draft: draft.write(
            table, make_dataframe(output.spark, rows, ROW_SCHEMA)
        ),
    )


def test_missing_table_reads_as_empty_dataframe_with_schema(output):
    df = output.read(OVERWRITE_TABLE)
    assert output.latest().number == 0
    assert (df.dtypes, df.collect()) == ([("key", "string"), ("amount", "bigint")], [])


def test_previous_versions_remain_unchanged_and_readable(output, tmp_path):
    first_version = put(output, "one", OVERWRITE_TABLE, [("a", 1)])
    contents_before = read_file_contents(tmp_path)
    put(output, "two", OVERWRITE_TABLE, [])
    assert contents_before.items() <= read_file_contents(tmp_path).items()
    assert output.read(OVERWRITE_TABLE, first_version).collect() == [("a", 1)]
    assert output.read(OVERWRITE_TABLE).collect() == []


def test_commit_is_idempotent_after_later_commits(output):
    first_version = put(output, "2024/01/01 *", AGGREGATED_TABLE, [("a", 1)])
    put(output, "next", AGGREGATED_TABLE, [("a", 2)])
    reopened = VersionedOutput(output.spark, output.root.location)
    assert (
        put(reopened, "2024/01/01 *", AGGREGATED_TABLE, [("a", 100)]) == first_version
    )
    assert reopened.read(AGGREGATED_TABLE).collect() == [("a", 3)]


def test_failure_before_publish_leaves_no_visible_changes(output, monkeypatch):
    def fail_publish(*args):
        raise OSError("stopped")

    with monkeypatch.context() as patch, pytest.raises(OSError, match="stopped"):
        patch.setattr(output.root, "publish_text", fail_publish)
        put(output, "unlucky", AGGREGATED_TABLE, [("a", 1)])
    assert output.read(AGGREGATED_TABLE).collect() == []
    put(output, "other", AGGREGATED_TABLE, [("a", 10)])
    assert output.version_of("unlucky") is None
    put(output, "unlucky", AGGREGATED_TABLE, [("a", 1)])
    assert output.read(AGGREGATED_TABLE).collect() == [("a", 11)]


def test_finds_latest_version_after_each_commit_and_manifest_cleanup(output, tmp_path):
    def get_latest_version_number():
        return VersionedOutput(output.spark, output.root.location).latest().number

    for version_number in range(1, 20):
        output.commit(str(version_number), lambda draft: None)
        assert get_latest_version_number() == version_number
    for manifest_path in sorted((tmp_path / "output" / "_versions").glob("*.json"))[
        :15
    ]:
        manifest_path.unlink()
    assert get_latest_version_number() == 19


def test_slower_concurrent_writer_fails_to_commit(output):
    concurrent_writer = VersionedOutput(output.spark, output.root.location)
    with pytest.raises(FileExistsError):
        output.commit(
            "slow",
            lambda draft: put(concurrent_writer, "fast", OVERWRITE_TABLE, [("a", 1)]),
        )
    assert output.latest().step == "fast"


def test_overwrites_only_written_partitions(output):
    put(output, "one", PARTITIONED_TABLE, [("a", 1), ("b", 2)])
    put(output, "two", PARTITIONED_TABLE, [("b", 3), ("c", 4)])
    assert to_multiset(output.read(PARTITIONED_TABLE)) == to_multiset(
        [("a", 1), ("b", 3), ("c", 4)]
    )
    assert output.read(PARTITIONED_TABLE, partitions=["a", "unknown"]).collect() == [
        ("a", 1)
    ]


@pytest.mark.parametrize(
    "table", [AGGREGATED_TABLE, PARTITIONED_APPEND_TABLE], ids=lambda table: table.name
)
def test_compacts_appends_into_fewer_folders(output, monkeypatch, table):
    monkeypatch.setattr(versioned, "FOLDERS_PER_REWRITE", 2)
    for step in range(7):
        put(output, f"step-{step}", table, [("a", 10**step)])
    (folders,) = output.latest().folders[table.name].values()
    assert list(folders.values()) == [4, 2, 1]
    assert output.read(table).agg(F.sum("amount")).first()[0] == 1_111_111


def test_folders_referenced_by_retained_versions_are_not_superseded(output):
    first_version = put(output, "one", PARTITIONED_TABLE, [("a", 1), ("b", 2)])
    put(output, "two", PARTITIONED_TABLE, [("b", 3)])
    assert output.superseded_folders(2) == []
    assert output.superseded_folders(1) == list(
        map(output.root.path, first_version.folders["by_key"]["b"])
    )


def test_failed_write_is_superseded_only_after_its_version_is_committed(output):
    def write_then_fail(draft):
        draft.write(
            OVERWRITE_TABLE, make_dataframe(output.spark, [("a", 1)], ROW_SCHEMA)
        )
        raise OSError("stopped")

    with pytest.raises(OSError, match="stopped"):
        output.commit("one", write_then_fail)
    assert output.superseded_folders(1) == []
    put(output, "one", OVERWRITE_TABLE, [("a", 2)])
    (orphaned_folder,) = output.superseded_folders(1)
    assert output.spark.read.parquet(orphaned_folder).collect() == [("a", 1)]


def test_materializes_scratch_tables_in_shared_checkpoint_dir(spark):
    df = scratch.materialize(spark.range(3), "example")
    checkpoint_dir = spark.conf.get(scratch.CHECKPOINT_DIR_KEY)
    assert df.count() == 3
    assert all(checkpoint_dir in path for path in df.inputFiles())
