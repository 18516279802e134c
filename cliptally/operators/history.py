"""Compute the statistics as of each batch in an event log, without replaying the log."""

from collections import defaultdict
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

from cliptally.functions.numbers import count_sum, finite_sum
from cliptally.operators import merge, ranking, statistics
from cliptally.operators.ranking import update_leaderboard
from cliptally.operators.running import (
    compute_running_aggregates_by_key,
    assign_range_partitions,
)
from cliptally.schemas import INT, LONG, PUBLISHER_COUNT_SCHEMA, build_schema

_LEADERBOARD_SCHEMA = build_schema(
    build_schema(batch_id=LONG, leader_rank=INT), PUBLISHER_COUNT_SCHEMA
)


def publisher_totals_after_each_batch(event_log: DataFrame) -> DataFrame:
    """Return each publisher's cumulative totals and `new_clips` for every batch it appears in.

    The running distinct count is a running sum of first occurrences, which avoids building sets.
    """
    first_seen = (
        statistics.clip_pairs(event_log, ["batch_id"])
        .groupBy("publisher_id", "clip")
        .agg(F.min("batch_id").alias("batch_id"))
    )
    batch_increments = merge.merge_publisher_totals(
        merge.build_publisher_increments(event_log, ["batch_id"]),
        merge.build_clip_increments(first_seen),
        within=["batch_id"],
    )
    aggregates = {
        "viewable_time": finite_sum,
        "count": count_sum,
        "unique_clips_count": count_sum,
    }
    return compute_running_aggregates_by_key(
        batch_increments.withColumn("new_clips", F.col("unique_clips_count")),
        key="publisher_id",
        step="batch_id",
        aggregates=aggregates,
    )


def leaderboard_after_each_batch(
    event_log: DataFrame, n: int = ranking.DEFAULT_TOP_N
) -> DataFrame:
    """Return the cumulative leaderboard per batch as (batch_id, leader_rank, publisher_id, count).

    Counts never decrease, so each leaderboard depends only on the previous one and the top `n`
    running counts among that batch's publishers. These candidates are materialized once, split
    into equal-sized ranges regardless of the batch id distribution, and the ranges are processed
    in parallel. This avoids a cross join of batches and publishers.
    """
    # Keep the null publisher, ranked last, so a batch without publishers still gets a leaderboard.
    counts = event_log.groupBy("batch_id", "publisher_id").agg(statistics.event_count())
    running_counts = compute_running_aggregates_by_key(
        counts, "publisher_id", "batch_id", {"count": count_sum}
    )
    running_counts = running_counts.withColumn(
        "count", F.when(F.isnotnull("publisher_id"), F.col("count"))
    )
    candidates = assign_range_partitions(
        ranking.top_publishers_per_group(running_counts, ["batch_id"], n), ["batch_id"]
    )
    initial_leaderboards = _initial_leaderboards(candidates, n)
    schema = to_arrow_schema(_LEADERBOARD_SCHEMA)

    def compute_leaderboards(range_table: pa.Table) -> pa.Table:
        rows, ranked_rows = range_table.sort_by("batch_id").to_pylist(), []
        leaderboard = initial_leaderboards[
            min(rows[0]["range_no"], len(initial_leaderboards) - 1)
        ]
        for batch_id, entries in groupby(rows, itemgetter("batch_id")):
            candidate_counts = {
                e["publisher_id"]: e["count"] for e in entries if e["count"] is not None
            }
            leaderboard = update_leaderboard(leaderboard, candidate_counts, n)
            ranked_rows += [
                (batch_id, rank, *entry)
                for rank, entry in enumerate(leaderboard.items(), 1)
            ]
        return pa.Table.from_pylist(
            [dict(zip(schema.names, row)) for row in ranked_rows], schema
        )

    return candidates.groupBy("range_no").applyInArrow(
        compute_leaderboards, _LEADERBOARD_SCHEMA
    )


def _initial_leaderboards(candidates: DataFrame, n: int) -> list[ranking.Leaderboard]:
    """Return the leaderboard before each range and after the last one.

    Only `n` rows per range are collected to the driver.
    """
    max_counts = statistics.filter_publisher_events(candidates).groupBy(
        "range_no", "publisher_id"
    )
    max_counts = max_counts.agg(F.max("count").alias("count"))
    top_counts_by_range = defaultdict(dict)
    for row in ranking.top_publishers_per_group(max_counts, ["range_no"], n).collect():
        top_counts_by_range[row["range_no"]][row["publisher_id"]] = row["count"]
    leaderboards = [{}]
    for range_no in range(max(top_counts_by_range, default=-1) + 1):
        leaderboards.append(
            update_leaderboard(leaderboards[-1], top_counts_by_range[range_no], n)
        )
    return leaderboards
