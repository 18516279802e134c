"""Batch queries that compute the four statistics over the full event log."""

from pyspark.sql import DataFrame, SparkSession

from cliptally.operators import ranking, statistics
from cliptally.plans import sql_fragments as sql
from cliptally.plans.inputs import read_event_log
from cliptally.schemas import COUNTRY_TIME_ZONES


def viewable_time_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Return the total viewable time per publisher.

    Every publisher in the log gets a row, with a total of 0 if it has no finite viewable times.
    """
    return statistics.viewable_time_by_publisher(read_event_log(spark, folder))


VIEWABLE_TIME_BY_PUBLISHER_SQL = f"""
SELECT publisher_id, {sql.TIME_SUM} AS viewable_time FROM {sql.PUBLISHER_EVENTS} GROUP BY ALL
"""


def event_count_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Return the event count for every publisher.

    Only events with a non-null `event_id` are counted, so a publisher's count can be 0.
    """
    return statistics.event_count_by_publisher(read_event_log(spark, folder))


EVENT_COUNT_BY_PUBLISHER_SQL = f"SELECT * FROM {sql.PUBLISHER_COUNTS}"


def top_publishers(
    spark: SparkSession, folder: str, n: int = ranking.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` publishers by event count, or all publishers if there are fewer.

    The output columns are (leader_rank, publisher_id, count).
    """
    return ranking.top_publishers(event_count_by_publisher(spark, folder), n)


TOP_PUBLISHERS_SQL = f"""
SELECT CAST(row_number() OVER ({sql.ORDER_BY_RANK}) AS INT) AS leader_rank, publisher_id, count
FROM {sql.PUBLISHER_COUNTS} QUALIFY leader_rank <= 10
"""


def top_publisher_list(
    spark: SparkSession, folder: str, n: int = ranking.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` publishers as a comma-separated string in rank order.

    The result always has exactly one row; `publishers` is '' if the log contains no publishers.
    """
    return ranking.build_leaderboard(event_count_by_publisher(spark, folder), n).select(
        "publishers"
    )


TOP_PUBLISHER_LIST_SQL = f"""
SELECT coalesce(string_agg(publisher_id, ',' ORDER BY leader_rank), '') AS publishers
FROM ({TOP_PUBLISHERS_SQL})
"""


def top_publishers_per_batch(
    spark: SparkSession, folder: str, n: int = ranking.DEFAULT_TOP_N
) -> DataFrame:
    """Return the top `n` publishers by event count within each batch.

    The output columns are (batch_id, leader_rank, publisher_id, count). Each batch is ranked
    independently; for the cumulative ranking as of each batch, see `leaderboard_after_each_batch`.
    """
    counts_df = statistics.event_count_by_publisher(
        read_event_log(spark, folder), ["batch_id"]
    )
    return ranking.top_publishers_per_group(counts_df, ["batch_id"], n)


TOP_PUBLISHERS_PER_BATCH_SQL = f"""
SELECT batch_id,
       CAST(row_number() OVER (PARTITION BY batch_id {sql.ORDER_BY_RANK}) AS INT) AS leader_rank,
       publisher_id, count
FROM {sql.BATCH_COUNTS} QUALIFY leader_rank <= 10
"""


def unique_clips_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Return each publisher's distinct clips as a sorted, comma-separated string.

    The string is for display only: commas inside a clip id are not escaped, and an empty set is ''.
    """
    clip_sets_df = statistics.unique_clips_by_publisher(read_event_log(spark, folder))
    return statistics.format_clip_sets(clip_sets_df).drop("unique_clips_count")


UNIQUE_CLIPS_BY_PUBLISHER_SQL = f"""
SELECT publisher_id, {sql.CLIP_TEXT} AS unique_clips FROM {sql.PUBLISHER_EVENTS} GROUP BY ALL
"""


def unique_clip_count_by_publisher(spark: SparkSession, folder: str) -> DataFrame:
    """Return the exact distinct clip count per publisher.

    Use this when only the counts are needed, since it avoids collecting each set into a single row.
    """
    return statistics.unique_clip_count_by_publisher(read_event_log(spark, folder))


UNIQUE_CLIP_COUNT_BY_PUBLISHER_SQL = f"""
SELECT publisher_id, count(DISTINCT clip) AS unique_clips_count
FROM {sql.PUBLISHER_EVENTS} GROUP BY ALL
"""


def label_day_night(spark: SparkSession, folder: str, zone: str = "UTC") -> DataFrame:
    """Return every event with its hour and its day or night label.

    Events with an invalid timestamp are retained, with null `epoch_second`, `hour` and `daynight`.
    """
    labelled_df = statistics.label_day_night(read_event_log(spark, folder), zone)
    return labelled_df.select("event_id", "country", "epoch_second", "hour", "daynight")


LABEL_DAY_NIGHT_SQL = f"""
SELECT event_id, country, {sql.EPOCH_SECOND} AS epoch_second, CAST(hour({sql.EVENT_TIMESTAMP}) AS INT) AS hour,
       {sql.DAYNIGHT} AS daynight
FROM view_events
"""


def views_by_country_day_night(
    spark: SparkSession, folder: str, zone: str = "UTC"
) -> DataFrame:
    """Count day and night views per country.

    `count` is the number of events, not clips. Groups with no views are omitted.
    """
    return statistics.views_by_country_day_night(read_event_log(spark, folder), zone)


VIEWS_BY_COUNTRY_DAY_NIGHT_SQL = f"""
SELECT country, daynight, count(*) AS count FROM {sql.COUNTRY_EVENTS} GROUP BY ALL
"""


def views_day_night_in_time_zone(
    spark: SparkSession, folder: str, zone: str = "Europe/Rome"
) -> DataFrame:
    """Count day and night views per country in `zone` and compare the labels with UTC.

    `relabelled` counts the views labelled differently in UTC, which shows how much a subscriber's
    results in `zone` differ from those in UTC. Daylight saving time is taken into account.
    """
    return statistics.views_relabelled_by_zone(read_event_log(spark, folder), zone)


VIEWS_DAY_NIGHT_IN_TIME_ZONE_SQL = f"""
SELECT country, local_label AS daynight, count(*) AS count,
       count(*) FILTER (local_label <> utc_label) AS relabelled
FROM (SELECT country, daynight AS utc_label,
             CASE WHEN hour(timezone('Europe/Rome', timezone('UTC', {sql.EVENT_TIMESTAMP})))
                  BETWEEN 7 AND 18 THEN 'day' ELSE 'night' END AS local_label
      FROM {sql.COUNTRY_EVENTS})
GROUP BY ALL
"""


def views_day_night_on_local_clocks(spark: SparkSession, folder: str) -> DataFrame:
    """Count day and night views per country in each country's local time.

    A single global time zone can label a morning view in Tokyo as night. Here `zone` is each
    country's primary time zone, falling back to UTC for unknown country codes.
    """
    return statistics.count_views_by_local_time(
        read_event_log(spark, folder), COUNTRY_TIME_ZONES
    )


VIEWS_DAY_NIGHT_ON_LOCAL_CLOCKS_SQL = f"""
SELECT country, zone,
       CASE WHEN hour(timezone(zone, timezone('UTC', {sql.EVENT_TIMESTAMP}))) BETWEEN 7 AND 18
            THEN 'day' ELSE 'night' END AS daynight,
       count(*) AS count
FROM (SELECT country, "timestamp", coalesce(MAP {COUNTRY_TIME_ZONES}[country], 'UTC') AS zone
      FROM {sql.COUNTRY_EVENTS})
GROUP BY ALL
"""


def country_day_night_wide(
    spark: SparkSession, folder: str, zone: str = "UTC"
) -> DataFrame:
    """Pivot the view counts to one row per country, with `day` and `night` columns.

    Missing counts are filled with 0.
    """
    return statistics.pivot_day_night(views_by_country_day_night(spark, folder, zone))


COUNTRY_DAY_NIGHT_WIDE_SQL = f"""
SELECT country, count(*) FILTER (daynight = 'day') AS day,
       count(*) FILTER (daynight = 'night') AS night
FROM {sql.COUNTRY_EVENTS} GROUP BY ALL
"""
