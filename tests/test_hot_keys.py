"""Test that no task receives a large share of a shuffle when a third of events share one key."""

from pathlib import Path

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from cliptally.operators.generator import generate_events
from cliptally.plans.catalog import QUERIES
from cliptally.plans.inputs import read_event_log
from cliptally.schemas import EVENT_LOG_SCHEMA
from cliptally.sources.tables import TABLE_SCHEMAS, table_location
from tests.event_log import measure, measured_as
from tests.support import make_event, write_rows

EVENT_COUNT = 60_000
TASK_COUNT = 16

SHUFFLING_QUERIES = [
    "apply_batch",
    "build_keyed_snapshot",
    "build_snapshot",
    "clip_turnover_by_publisher",
    "encode_event_batches",
    "leaderboard_after_each_batch",
    "leaderboard_cut_audit",
    "publisher_scorecard",
    "publisher_totals_after_each_batch",
    "reconcile_keyed_store",
    "resume_stream_from_stored",
    "statistics_by_all_groupings",
    "statistics_without_repeats",
    "stream_daily_publisher_statistics",
    "stream_new_clip_pairs",
    "stream_totals_without_repeats",
    "top_publishers_by_country_day_night",
    "top_publishers_per_batch",
    "unique_clip_count_by_publisher",
    "upsert_keyed_events",
]
# Each document piece is one row, so the piece size is scaled down to match the test tables: the
# hot publisher's clips span ten pieces.
OPTIONS = dict.fromkeys(
    ["build_snapshot", "build_keyed_snapshot"], {"piece_size": EVENT_COUNT // 30}
)


def write_skewed_tables(spark, folder: Path) -> None:
    """Write input tables in which a third of the events are duplicates of one row.

    The remaining events vary except for one or two hot keys. In the stored state, the hot
    publisher's clip count is a third of the event count.
    """
    clip_counts = {"01": EVENT_COUNT // 3} | {f"{i:09d}": 3 for i in range(1_000)}
    state_tables = {
        "stored_unique_clips": [
            (p, list(map(str, range(n))), n) for p, n in clip_counts.items()
        ],
        "stored_publisher_counts": list(clip_counts.items()),
        "stored_viewable_time": [
            (publisher, 1.5 * n) for publisher, n in clip_counts.items()
        ],
        "keyed_events": [(key, "{}") for key in ["e", *clip_counts]],
    }
    for name in TABLE_SCHEMAS.keys() - {"view_events"}:
        write_rows(
            folder / f"{name}.parquet", state_tables.get(name, []), TABLE_SCHEMAS[name]
        )
    group = F.col("event_no") % 3
    hot_groups = {
        "publisher_id": 1,
        "event_id": 1,
        "batch_id": 2,
        "country": 2,
        "clip": 2,
    }
    skewed_cols = [
        F.when(group.isin(0, hot_groups.get(name, 0)), hot_value)
        .otherwise(F.col(name))
        .alias(name)
        for name, hot_value in zip(EVENT_LOG_SCHEMA.names, (0, *make_event()))
    ]
    events = generate_events(
        spark, EVENT_COUNT, clip_width=9, publisher_width=9
    ).repartition(4 * TASK_COUNT)
    event_log = events.withColumn("batch_id", F.col("event_no") % 100).select(
        skewed_cols
    )
    event_log.write.parquet(table_location(str(folder), "view_events"))


def numbered_by_batch(spark, folder):
    """Apply a skew-prone window as a control, to verify that the data and metrics expose skew."""
    row_number = F.row_number().over(
        Window.partitionBy("batch_id").orderBy("timestamp")
    )
    return read_event_log(spark, folder).select(row_number)


def run_queries(spark, folder: Path) -> None:
    write_skewed_tables(spark, folder)
    for query in [numbered_by_batch, *map(QUERIES.get, SHUFFLING_QUERIES)]:
        with measured_as(spark, query.__name__):
            result_df = query(spark, str(folder), **OPTIONS.get(query.__name__, {}))
            result_df.write.format("noop").mode("append").save()


@pytest.fixture(scope="module")
def rows_shuffled_to_tasks(tmp_path_factory) -> dict[str, list[int]]:
    spark_conf = {
        "spark.default.parallelism": 8,
        "spark.sql.shuffle.partitions": TASK_COUNT,
        "spark.sql.adaptive.coalescePartitions.enabled": False,
    }
    query_tasks = measure(run_queries, tmp_path_factory.mktemp("lopsided"), spark_conf)
    return {
        name: [task.rows_shuffled_in for task in tasks]
        for name, tasks in query_tasks.items()
    }


@pytest.mark.parametrize("name", SHUFFLING_QUERIES)
def test_distributes_hot_key_across_tasks(rows_shuffled_to_tasks, name):
    assert 0 < max(rows_shuffled_to_tasks[name]) < EVENT_COUNT / 5


def test_detects_skew_in_naive_window(rows_shuffled_to_tasks):
    assert max(rows_shuffled_to_tasks["numbered_by_batch"]) >= EVENT_COUNT / 3
