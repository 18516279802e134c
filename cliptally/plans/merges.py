"""Queries that merge the event log, as one new batch, into individual stored statistics."""

from pyspark.sql import DataFrame, SparkSession

from cliptally.operators import archive, merge, statistics
from cliptally.plans import sql_fragments as sql
from cliptally.plans.inputs import read_event_log, snapshot_archive
from cliptally.sources.tables import read_table


def merge_viewable_time(spark: SparkSession, folder: str) -> DataFrame:
    """Add the viewable time of new events to each publisher's stored total.

    Publishers present in only one input are retained. A non-finite stored total is treated as 0.
    """
    stored_df = read_table(spark, folder, "stored_viewable_time")
    return merge.merge_viewable_time(stored_df, read_event_log(spark, folder))


MERGE_VIEWABLE_TIME_SQL = f"""
SELECT publisher_id, {sql.TIME_SUM} AS viewable_time
FROM (FROM stored_viewable_time UNION ALL BY NAME FROM {sql.PUBLISHER_EVENTS}) GROUP BY ALL
"""


def merge_publisher_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Add new event counts to each publisher's stored count.

    All publishers are retained, because one can reach the overall top N without being in the top N
    of any batch.
    """
    stored_df = read_table(spark, folder, "stored_publisher_counts")
    return merge.merge_publisher_counts(stored_df, read_event_log(spark, folder))


MERGE_PUBLISHER_COUNTS_SQL = f"""
SELECT publisher_id, coalesce(stored.count, 0) + coalesce(added.count, 0) AS count
FROM stored_publisher_counts AS stored
FULL JOIN {sql.PUBLISHER_COUNTS} AS added USING (publisher_id)
"""


def merge_unique_clips(spark: SparkSession, folder: str) -> DataFrame:
    """Union the stored clip sets with the clips of new events and recompute distinct counts.

    Stored counts may be stale, so they are ignored. The merge is idempotent.
    """
    stored_df = read_table(spark, folder, "stored_unique_clips")
    return statistics.format_clip_sets(
        merge.merge_unique_clips(stored_df, read_event_log(spark, folder))
    )


MERGE_UNIQUE_CLIPS_SQL = f"""
SELECT publisher_id, {sql.CLIP_TEXT} AS unique_clips, count(DISTINCT clip) AS unique_clips_count
FROM (FROM {sql.STORED_PAIRS} UNION ALL BY NAME FROM {sql.PUBLISHER_EVENTS}) GROUP BY ALL
"""


def merge_country_day_night(
    spark: SparkSession, folder: str, zone: str = "UTC"
) -> DataFrame:
    """Add new day and night views to each country's stored counts.

    Stored labels are not recomputed, so `zone` should match the time zone used to derive them.
    """
    stored_df = read_table(spark, folder, "stored_country_counts")
    return merge.merge_country_day_night(stored_df, read_event_log(spark, folder), zone)


MERGE_COUNTRY_DAY_NIGHT_SQL = f"""
SELECT country, daynight, coalesce(stored.count, 0) + coalesce(added.count, 0) AS count
FROM stored_country_counts AS stored
FULL JOIN (SELECT country, daynight, count(*) AS count FROM {sql.COUNTRY_EVENTS} GROUP BY ALL)
     AS added USING (country, daynight)
"""


def union_clip_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Union each publisher's stored clip set with its clips from all archived snapshots.

    Older documents are included because a state reset may have dropped clips. `archive_only` is
    the number of clips missing from the stored set.
    """
    stored_df = read_table(spark, folder, "stored_unique_clips")
    archived_df = archive.list_entries(snapshot_archive(spark, folder), "clips")
    merged_df = statistics.format_clip_sets(
        merge.union_clip_sets(stored_df, archived_df)
    )
    return merged_df.select(
        "publisher_id", "unique_clips", "unique_clips_count", "archive_only"
    )


UNION_CLIP_SETS_SQL = f"""
SELECT publisher_id, {sql.CLIP_TEXT} AS unique_clips, count(DISTINCT clip) AS unique_clips_count,
       count(DISTINCT clip) - count(DISTINCT clip) FILTER (is_stored) AS archive_only
FROM (SELECT *, true AS is_stored FROM {sql.STORED_PAIRS}
      UNION ALL
      SELECT entry.publisher_id, unnest(list_append(entry.unique_clips, NULL)), false
      FROM (SELECT unnest(statistics.unique_clips_count_per_publisher) AS entry
            FROM snapshot_archive))
WHERE publisher_id IS NOT NULL GROUP BY ALL
"""
