"""Rank publishers by event count. Ties are broken by ascending id, so ranks are unique."""

import sys
from collections.abc import Mapping, Sequence

from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cliptally.functions.lists import join_with_commas
from cliptally.operators.running import compute_running_totals

DEFAULT_TOP_N = 10

# Maps each top publisher's id to its event count, in rank order.
Leaderboard = dict[str, int]

# Pickle by value: tasks call `update_leaderboard`, and executors may not have this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def rank_order(count_col: str = "count") -> list[Column]:
    """Return the ranking sort order: count descending with nulls last, then publisher id."""
    return [F.desc_nulls_last(count_col), F.asc("publisher_id")]


def rank_key(entry: Column) -> Column:
    """Build an ascending sort key matching `rank_order` from a struct's `count` and `publisher_id`."""
    count = entry["count"]
    return F.struct(
        count.isNull().alias("uncounted"),
        F.bitwise_not(count).alias("reversed_count"),
        entry["publisher_id"].alias("publisher_id"),
    )


def sort_by_rank(entries: Column) -> Column:
    """Sort an array of structs with `count` and `publisher_id` in rank order."""
    keyed_entries = F.transform(
        entries, lambda entry: F.struct(rank_key(entry), entry.alias("entry"))
    )
    return F.sort_array(keyed_entries)["entry"]


def get_top_n(
    counts: DataFrame, n: int = DEFAULT_TOP_N, count_col: str = "count"
) -> DataFrame:
    """Return the top `n` rows in rank order. Each task emits only its local top `n`."""
    _validate_top_n(n)
    return counts.orderBy(rank_order(count_col)).limit(n)


def collect_leaderboard(counts: DataFrame, n: int = DEFAULT_TOP_N) -> Leaderboard:
    """Collect the top `n` publishers and their counts to the driver."""
    return dict(get_top_n(counts.select("publisher_id", "count"), n).collect())


def update_leaderboard(
    leaderboard: Leaderboard, updated_counts: Mapping[str, int], n: int = DEFAULT_TOP_N
) -> Leaderboard:
    """Return the top `n` publishers after upserting the updated counts into the leaderboard.

    Counts never decrease, so `updated_counts` only needs the top `n` publishers that changed.
    """
    return dict(
        sorted({**leaderboard, **updated_counts}.items(), key=lambda e: (-e[1], e[0]))[
            :n
        ]
    )


def build_leaderboard(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return one row with the sorted top `n` in `leaders` and their comma-separated ids in `publishers`."""
    leaderboard = get_top_n(counts, n).agg(
        sort_by_rank(F.collect_list(F.struct("*"))).alias("leaders")
    )
    return leaderboard.withColumn(
        "publishers", join_with_commas(F.col("leaders.publisher_id"))
    )


def explode_leaderboards(
    leaderboards: DataFrame, within: Sequence[str] = ()
) -> DataFrame:
    """Explode the `leaders` arrays into one (*within, leader_rank, ...) row per entry."""
    entries = leaderboards.select(
        *within, F.posexplode("leaders").alias("place", "leader")
    )
    return entries.select(
        *within, (F.col("place") + 1).alias("leader_rank"), "leader.*"
    )


def top_publishers(counts: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Return the top `n` rows with their `leader_rank`."""
    return explode_leaderboards(build_leaderboard(counts, n))


def top_publishers_per_group(
    counts: DataFrame, within: Sequence[str], n: int = DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` rows per group, with `leader_rank` after the grouping columns.

    Spark also applies the limit before the shuffle, so a large group does not overload a task.
    """
    _validate_top_n(n)
    rank = F.row_number().over(Window.partitionBy(*within).orderBy(rank_order()))
    other_cols = [name for name in counts.columns if name not in within]
    ranked = counts.select(*within, rank.alias("leader_rank"), *other_cols)
    return ranked.filter(F.col("leader_rank") <= n)


def with_rank(counts: DataFrame, count_col: str, rank_col: str) -> DataFrame:
    """Add `rank_col`, each publisher's global rank by `count_col`, or null if the count is null."""
    ranked = compute_running_totals(
        counts, rank_order(count_col), **{rank_col: F.lit(1)}
    ).rows
    return ranked.withColumn(
        rank_col, F.when(F.col(count_col).isNotNull(), F.col(rank_col))
    )


def _validate_top_n(n: int) -> None:
    if n < 0:
        raise ValueError(f"the number of leaders cannot be negative: {n}")
