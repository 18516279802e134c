"""Data skew tests: shuffles must stay balanced when a third of all documents share one text."""

import pytest
from pyspark.sql import functions as F

from cliptally.llm import mixing, near_duplicates, queries
from cliptally.schemas import INT, LONG, build_schema
from tests.event_log import measure, measured_as
from tests.llm.corpus import DOCUMENT_SCHEMA, generate_text
from tests.support import write_rows

DOCUMENT_COUNT = 12_000
FILES = 12
CROWD, SLICE_SIZE = 2_000, 100


def groups(spark, folder):
    return near_duplicates.group_near_duplicates(
        documents(spark, folder), max_distance=0
    )


def mix(spark, folder):
    config = mixing.Recipe([1], block_words=256)
    return mixing.count_selected_words(
        mixing.plan_mix(documents(spark, folder), config)
    )


def documents(spark, folder):
    return queries.read_corpus_table(spark, folder, "documents")


def links_in_one_bucket(spark):
    """Find edges among fingerprints that share their low 32 bits, one probe's entire bucket key."""
    fingerprints = spark.range(CROWD).select(
        F.shiftleft(F.xxhash64("id"), 32).alias("fingerprint")
    )
    neighbours = fingerprints.select(F.col("fingerprint").bitwiseXOR(2**40))
    return near_duplicates.find_spanning_edges(
        fingerprints.union(neighbours), 1, SLICE_SIZE
    )


JOBS = [groups, mix, queries.document_quality]


def run_jobs(spark, folder):
    """Run the jobs on a skewed corpus whose duplicates also share a source and language."""
    rows = [
        (doc_id, generate_text(seed, 8), "aa", f"source {seed % 500}", None)
        for doc_id in range(DOCUMENT_COUNT)
        for seed in [doc_id if doc_id % 3 else 0]
    ]
    rows_per_file = DOCUMENT_COUNT // FILES
    for part in range(FILES):
        file_rows = rows[part * rows_per_file : (part + 1) * rows_per_file]
        write_rows(
            folder / "documents.parquet" / f"{part}.parquet", file_rows, DOCUMENT_SCHEMA
        )
    write_rows(
        folder / "labels.parquet", [(1, 1)], build_schema(doc_id=LONG, quality=INT)
    )
    for job in JOBS:
        with measured_as(spark, job.__name__):
            job(spark, str(folder)).write.format("noop").mode("append").save()
    edges = links_in_one_bucket(spark)
    with measured_as(spark, "crowded bucket"):
        edges.write.parquet(str(folder / "links"))


@pytest.fixture(scope="module")
def tasks(tmp_path_factory):
    """Collect task metrics with auto-broadcast, AQE coalescing and AQE skew joins disabled."""
    settings = {
        "spark.sql.shuffle.partitions": 16,
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
        "spark.sql.adaptive.skewJoin.enabled": False,
    }
    return measure(run_jobs, tmp_path_factory.mktemp("copies"), settings)


@pytest.mark.parametrize("name", [job.__name__ for job in JOBS])
def test_skewed_group_is_distributed_across_tasks(tasks, name):
    assert 0 < max(task.rows_shuffled_in for task in tasks[name]) < DOCUMENT_COUNT / 5


def test_skewed_bucket_comparisons_are_distributed_across_tasks(tasks):
    edge_counts = [task.rows_written for task in tasks["crowded bucket"]]
    assert sum(edge_counts) >= CROWD and max(edge_counts) < sum(edge_counts) / 5
