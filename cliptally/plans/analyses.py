"""Report and history queries built on the four core statistics."""

from pyspark.sql import DataFrame, SparkSession

from cliptally.operators import drilldown, history, reports
from cliptally.plans import merges, totals
from cliptally.plans import sql_fragments as sql
from cliptally.plans.inputs import read_event_log
from cliptally.sources.tables import read_table


def publisher_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return all statistics per publisher, with its overall rank and share of traffic.

    `cumulative_share` accumulates in rank order, showing how concentrated traffic is among the top
    publishers. Both shares are null if no event has an id.
    """
    return reports.publisher_scorecard(read_event_log(spark, folder))


PUBLISHER_SCORECARD_SQL = f"""
SELECT *, row_number() OVER ({sql.ORDER_BY_RANK}) AS overall_rank,
       count / nullif(sum(count) OVER (), 0) AS share,
       sum(count) OVER ({sql.ORDER_BY_RANK}) / nullif(sum(count) OVER (), 0) AS cumulative_share
FROM (SELECT publisher_id, {sql.TIME_SUM} AS viewable_time, count(event_id) AS count,
             count(DISTINCT clip) AS unique_clips_count,
             count(*) FILTER ({sql.DAYNIGHT} = 'day') AS day,
             count(*) FILTER ({sql.DAYNIGHT} = 'night') AS night
      FROM {sql.PUBLISHER_EVENTS} GROUP BY publisher_id)
"""


def publisher_totals_after_each_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's running statistics after every batch it appears in.

    This reconstructs the state as of each batch without replaying the batches. `new_clips` counts
    the publisher's clips first seen in that batch.
    """
    return history.publisher_totals_after_each_batch(read_event_log(spark, folder))


PUBLISHER_TOTALS_AFTER_EACH_BATCH_SQL = f"""
SELECT *, unique_clips_count
          - lag(unique_clips_count, 1, 0) OVER (PARTITION BY publisher_id ORDER BY batch_id)
          AS new_clips
FROM (SELECT touched.batch_id, publisher_id, {sql.TIME_SUM} AS viewable_time,
             count(event_id) AS count, count(DISTINCT clip) AS unique_clips_count
      FROM (SELECT DISTINCT batch_id, publisher_id FROM view_events) AS touched
      JOIN view_events AS earlier USING (publisher_id)
      WHERE earlier.batch_id <= touched.batch_id GROUP BY ALL)
"""


def leaderboard_after_each_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Return a snapshot of the all-time leaderboard after each batch.

    A publisher's count carries forward through batches it is absent from, so the final snapshot
    matches `top_publishers`.
    """
    return history.leaderboard_after_each_batch(read_event_log(spark, folder))


LEADERBOARD_AFTER_EACH_BATCH_SQL = f"""
SELECT batch_id,
       CAST(row_number() OVER (PARTITION BY batch_id {sql.ORDER_BY_RANK}) AS INT) AS leader_rank,
       publisher_id, count
FROM (SELECT batches.batch_id, publisher_id, CAST(sum(count) AS BIGINT) AS count
      FROM (SELECT DISTINCT batch_id FROM view_events) AS batches
      JOIN {sql.BATCH_COUNTS} AS earlier ON earlier.batch_id <= batches.batch_id GROUP BY ALL)
QUALIFY leader_rank <= 10
"""


def leaderboard_movement(spark: SparkSession, folder: str) -> DataFrame:
    """Report leaderboard changes after merging the event log into the stored counts.

    Returns one row per publisher in the old or new top N. Ranks are global, so they also show a new
    entry's previous rank and a dropped publisher's new rank.
    """
    stored_counts = read_table(spark, folder, "stored_publisher_counts")
    return reports.leaderboard_movement(stored_counts, read_event_log(spark, folder))


LEADERBOARD_MOVEMENT_SQL = f"""
SELECT publisher_id, old_count, new_count, old_rank, new_rank,
       CASE WHEN old_rank <= 10 AND new_rank <= 10 THEN 'stayed'
            WHEN new_rank <= 10 THEN 'entered' ELSE 'left' END AS movement
FROM (SELECT publisher_id, count AS new_count, row_number() OVER ({sql.ORDER_BY_RANK}) AS new_rank
      FROM ({merges.MERGE_PUBLISHER_COUNTS_SQL}))
LEFT JOIN (SELECT publisher_id, count AS old_count, row_number() OVER ({sql.ORDER_BY_RANK}) AS old_rank
           FROM stored_publisher_counts) USING (publisher_id)
WHERE old_rank <= 10 OR new_rank <= 10
"""


def leaderboard_cut_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the exact leaderboard with one built by summing only each batch's top N.

    Returns one row per publisher in the top N of any batch or overall. `cut_count` and `cut_rank`
    are its count and rank when each batch is truncated to its top N.
    """
    return reports.leaderboard_cut_audit(read_event_log(spark, folder))


LEADERBOARD_CUT_AUDIT_SQL = f"""
SELECT publisher_id, count, true_rank, coalesce(boards, 0) AS batches_on_board,
       CAST(coalesce(board_count, 0) AS BIGINT) AS cut_count, cut_rank
FROM (SELECT *, row_number() OVER ({sql.ORDER_BY_RANK}) AS true_rank FROM {sql.PUBLISHER_COUNTS})
LEFT JOIN (SELECT publisher_id, count(*) AS boards, sum(count) AS board_count,
                  row_number() OVER (ORDER BY sum(count) DESC, publisher_id) AS cut_rank
           FROM ({totals.TOP_PUBLISHERS_PER_BATCH_SQL}) GROUP BY publisher_id) USING (publisher_id)
WHERE boards > 0 OR true_rank <= 10
"""


def clip_turnover_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Count each publisher's new, returning and unseen clips relative to the stored clip sets.

    The three counts sum to the size of the merged set. `new_clip_views` counts views of new clips.
    """
    stored_clips = read_table(spark, folder, "stored_unique_clips")
    return reports.clip_turnover_by_publisher(
        stored_clips, read_event_log(spark, folder)
    )


CLIP_TURNOVER_BY_PUBLISHER_SQL = f"""
SELECT publisher_id, count(clip) FILTER (is_stored IS NULL) AS new_clips,
       count(clip) FILTER (is_stored AND shown > 0) AS returning_clips,
       count(clip) FILTER (shown IS NULL) AS unseen_clips,
       CAST(coalesce(sum(shown) FILTER (is_stored IS NULL AND clip IS NOT NULL), 0) AS BIGINT)
           AS new_clip_views
FROM (SELECT DISTINCT *, true AS is_stored FROM {sql.STORED_PAIRS})
FULL JOIN (SELECT publisher_id, clip, count(*) AS shown FROM {sql.PUBLISHER_EVENTS} GROUP BY ALL)
     USING (publisher_id, clip)
GROUP BY publisher_id
"""


def top_publishers_by_country_day_night(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top publishers per (country, daynight), with viewable time and clip counts.

    Each group is ranked independently, and its metrics cover only that group's events.
    """
    return reports.top_publishers_by_country_day_night(read_event_log(spark, folder))


TOP_PUBLISHERS_BY_COUNTRY_DAY_NIGHT_SQL = f"""
SELECT country, daynight,
       CAST(row_number() OVER (PARTITION BY country, daynight {sql.ORDER_BY_RANK}) AS INT) AS leader_rank,
       publisher_id, count, viewable_time, unique_clips_count
FROM (SELECT country, daynight, publisher_id, count(event_id) AS count,
             {sql.TIME_SUM} AS viewable_time, count(DISTINCT clip) AS unique_clips_count
      FROM {sql.COUNTRY_EVENTS} WHERE publisher_id IS NOT NULL GROUP BY ALL)
QUALIFY leader_rank <= 10
"""


def statistics_by_all_groupings(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a cube of the statistics by publisher, country and day/night, with the grand total.

    Distinct clip counts are not additive, so a drill-down dashboard needs every level precomputed.
    `grouped_by` identifies the grouping set, and rolled-up dimensions are set to '*'.
    """
    return drilldown.statistics_by_all_groupings(read_event_log(spark, folder))


STATISTICS_BY_ALL_GROUPINGS_SQL = f"""
SELECT * FROM (
    SELECT coalesce(nullif(concat_ws(',', CASE grouping(p) WHEN 0 THEN 'publisher_id' END,
                                          CASE grouping(c) WHEN 0 THEN 'country' END,
                                          CASE grouping(d) WHEN 0 THEN 'daynight' END), ''),
                    'total') AS grouped_by,
           CASE grouping(p) WHEN 0 THEN p ELSE '*' END AS publisher_id,
           CASE grouping(c) WHEN 0 THEN c ELSE '*' END AS country,
           CASE grouping(d) WHEN 0 THEN d ELSE '*' END AS daynight,
           count(*) AS views, {sql.TIME_SUM} AS viewable_time, count(event_id) AS count,
           count(DISTINCT clip) AS unique_clips_count
    FROM (SELECT publisher_id AS p, country AS c, {sql.DAYNIGHT} AS d, clip, event_id, viewable_time
          FROM view_events)
    GROUP BY CUBE (p, c, d))
WHERE publisher_id IS NOT NULL AND country IS NOT NULL AND daynight IS NOT NULL
"""


def statistics_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's totals before and after deduplicating by event id.

    The difference between `count` and `kept_count` shows how much duplicate events inflate a
    publisher's metrics.
    """
    return reports.statistics_without_repeats(read_event_log(spark, folder))


STATISTICS_WITHOUT_REPEATS_SQL = f"""
SELECT publisher_id, count, viewable_time, coalesce(kept.events, 0) AS kept_count,
       coalesce(kept.total, 0) AS kept_viewable_time
FROM (SELECT publisher_id, count(event_id) AS count, {sql.TIME_SUM} AS viewable_time
      FROM {sql.PUBLISHER_EVENTS} GROUP BY ALL)
LEFT JOIN (SELECT publisher_id, count(event_id) AS events, {sql.TIME_SUM} AS total
           FROM (FROM {sql.LATEST_EVENTS} UNION ALL FROM {sql.FINITE_EVENTS} WHERE event_id IS NULL)
           GROUP BY ALL) AS kept USING (publisher_id)
"""
