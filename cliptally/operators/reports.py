"""Reports that combine the statistics, break them down by dimension, or compare two states."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions import clock
from cliptally.functions.numbers import count_sum
from cliptally.operators import keyed, merge, ranking, statistics
from cliptally.operators.running import compute_running_totals


def publisher_scorecard(events: DataFrame, zone: str = "UTC") -> DataFrame:
    """Return all statistics per publisher, with its rank and its share of all counted events."""
    daynight = clock.day_night(F.col("timestamp"), zone)
    totals = (
        statistics.filter_publisher_events(events)
        .groupBy("publisher_id")
        .agg(
            statistics.total_viewable_time(),
            statistics.event_count(),
            statistics.unique_clip_count(),
            *[
                F.count_if(daynight == label).alias(label)
                for label in (clock.DAY, clock.NIGHT)
            ],
        )
    )
    ranked, grand_totals = compute_running_totals(
        totals, ranking.rank_order(), overall_rank=F.lit(1), count_so_far=F.col("count")
    )
    total_count = F.lit(grand_totals["count_so_far"])
    return ranked.select(
        *totals.columns,
        "overall_rank",
        F.try_divide("count", total_count).alias("share"),
        F.try_divide("count_so_far", total_count).alias("cumulative_share"),
    )


def leaderboard_movement(
    stored_counts: DataFrame, events: DataFrame, n: int = ranking.DEFAULT_TOP_N
) -> DataFrame:
    """Report which publishers enter, leave or stay in the top `n` after merging in new events.

    Only the old and new top `n` need ranks, which avoids a global sort: one aggregation counts the
    publishers ranked ahead of each of those at most `2 * n` candidates.
    """
    stored = stored_counts.withColumn("old_count", F.col("count"))
    counts = (
        statistics.filter_publisher_events(
            merge.union_by_name(stored, merge.build_publisher_increments(events))
        )
        .groupBy("publisher_id")
        .agg(F.sum("old_count").alias("old_count"), F.sum("count").alias("new_count"))
    )
    leaderboards = [
        ranking.get_top_n(counts, n, count_col)
        for count_col in ("old_count", "new_count")
    ]
    candidates = (
        merge.union_by_name(*leaderboards)
        .agg(F.collect_set(F.struct(*counts.columns)))
        .scalar()
    )

    def rank_by(count_col: str) -> Column:
        other_count = F.col(count_col)
        candidate_count = F.col("contender")[count_col]
        wins_tie = F.col("publisher_id") <= F.col("contender.publisher_id")
        return F.nullifzero(
            F.count_if(
                (other_count > candidate_count)
                | (other_count == candidate_count) & wins_tie
            )
        )

    ranked = (
        counts.withColumn("contenders", candidates)
        .withColumn("contender", F.explode_outer("contenders"))
        .groupBy("contender")
        .agg(
            rank_by("old_count").alias("old_rank"),
            rank_by("new_count").alias("new_rank"),
        )
        .select("contender.*", "old_rank", "new_rank")
    )
    was_top_n = F.col("old_rank") <= n
    is_top_n = F.col("new_rank") <= n
    movement = (
        F.when(was_top_n & is_top_n, "stayed")
        .when(is_top_n, "entered")
        .otherwise("left")
    )
    return ranked.filter(was_top_n | is_top_n).withColumn("movement", movement)


def leaderboard_cut_audit(
    event_log: DataFrame, n: int = ranking.DEFAULT_TOP_N
) -> DataFrame:
    """Compare exact counts and ranks with those from summing only each batch's top `n`.

    The difference shows why the stored state keeps a count for every publisher.
    """
    batch_counts = statistics.event_count_by_publisher(event_log, ["batch_id"])
    batch_top_n = ranking.top_publishers_per_group(batch_counts, ["batch_id"], n)
    counts = (
        merge.union_by_name(
            batch_counts, batch_top_n.withColumnRenamed("count", "cut_count")
        )
        .groupBy("publisher_id")
        .agg(
            F.sum("count").alias("count"),
            F.count("cut_count").alias("batches_on_board"),
            F.sum("cut_count").alias("cut_count"),
        )
    )
    audited = ranking.with_rank(counts, "count", "true_rank").filter(
        (F.col("batches_on_board") > 0) | (F.col("true_rank") <= n)
    )
    return ranking.with_rank(audited, "cut_count", "cut_rank").select(
        "publisher_id",
        "count",
        "true_rank",
        "batches_on_board",
        F.zeroifnull("cut_count").alias("cut_count"),
        "cut_rank",
    )


def clip_turnover_by_publisher(stored_clips: DataFrame, events: DataFrame) -> DataFrame:
    """Count each publisher's new, returning and unseen clips, and the views of its new clips."""
    clip_records = merge.union_by_name(
        statistics.explode_clip_lists(stored_clips).withColumn("stored", F.lit(True)),
        events.select("publisher_id", "clip", F.lit(False).alias("stored")),
    )
    is_stored = F.col("stored")
    has_clip = F.col("clip").isNotNull()
    has_views = F.col("views") > 0
    return (
        statistics.filter_publisher_events(clip_records)
        .groupBy("publisher_id", "clip")
        .agg(
            F.count_if(~is_stored).alias("views"), F.bool_or(is_stored).alias("stored")
        )
        .groupBy("publisher_id")
        .agg(
            F.count_if(has_clip & ~is_stored).alias("new_clips"),
            F.count_if(has_clip & is_stored & has_views).alias("returning_clips"),
            F.count_if(has_clip & ~has_views).alias("unseen_clips"),
            count_sum(F.when(has_clip & ~is_stored, F.col("views"))).alias(
                "new_clip_views"
            ),
        )
    )


def top_publishers_by_country_day_night(
    events: DataFrame, n: int = ranking.DEFAULT_TOP_N, zone: str = "UTC"
) -> DataFrame:
    """Return the top `n` publishers per (country, daynight), with viewable time and clip counts."""
    totals = (
        statistics.filter_publisher_events(
            statistics.prepare_country_events(events, zone)
        )
        .groupBy("country", "daynight", "publisher_id")
        .agg(
            statistics.event_count(),
            statistics.total_viewable_time(),
            statistics.unique_clip_count(),
        )
    )
    return ranking.top_publishers_per_group(totals, ["country", "daynight"], n)


def statistics_without_repeats(events: DataFrame) -> DataFrame:
    """Return each publisher's totals before and after deduplicating by event id.

    Deduplication keeps the same row as the keyed store, regardless of its publisher. Rows without
    an id cannot be deduplicated, so all of them are kept.
    """
    has_event_id = F.col("count") > 0
    raw_increments = merge.build_publisher_increments(events).withColumn(
        "kept_viewable_time", F.when(~has_event_id, F.col("viewable_time"))
    )
    deduplicated_increments = keyed.latest_event_per_key(events).select(
        "publisher_id",
        F.lit(1).alias("kept_count"),
        F.col("viewable_time").alias("kept_viewable_time"),
    )
    return merge.merge_publisher_totals(raw_increments, deduplicated_increments).select(
        "publisher_id", "count", "viewable_time", "kept_count", "kept_viewable_time"
    )
