"""Queries over the snapshot documents archived by previous subscribers."""

from pyspark.sql import DataFrame, SparkSession

from cliptally.jobs import consolidate, snapshot
from cliptally.operators import archive
from cliptally.plans import sql_fragments as sql
from cliptally.plans.inputs import read_event_log, snapshot_archive
from cliptally.sources.scratch import scratch_location

_NEWEST = """(
    FROM snapshot_archive
    QUALIFY snapshot_id = max(snapshot_id) OVER (PARTITION BY subscriber_id))"""


def _entries_sql(statistic: str, relation: str = "snapshot_archive") -> str:
    """Build SQL that explodes a statistic's list into positions and fields, keeping null entries."""
    path = archive.LIST_PATHS[statistic]
    return f"""(
        SELECT subscriber_id, snapshot_id, '{statistic}' AS statistic, place, publishers,
               entry IS NOT NULL AS present, entry.*
        FROM (SELECT subscriber_id, snapshot_id, statistics.top_n_publisher_by_count.publishers,
                     unnest({path}) AS entry, generate_subscripts({path}, 1) AS place
              FROM {relation}))"""


def read_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten each subscriber's latest document into one row per list entry.

    Entries are returned as stored, including duplicates and entries with null keys. The only
    changes are that clip sets are cleaned and recounted, and non-finite totals become null.
    """
    latest_df = archive.get_latest_documents(snapshot_archive(spark, folder))
    return archive.document_entries(latest_df, ["subscriber_id", "snapshot_id"])


READ_SNAPSHOT_SQL = f"""
SELECT subscriber_id, snapshot_id, statistic, CAST(place AS INT) AS position,
       coalesce(publisher_id, country) AS id, daynight,
       CASE WHEN isfinite(viewable_time) THEN viewable_time END AS viewable_time,
       CASE statistic WHEN 'clips' THEN coalesce(len(list_distinct(unique_clips)), 0)
                      ELSE count END AS count,
       CASE WHEN statistic = 'leader' THEN publishers
            WHEN statistic = 'clips'
            THEN coalesce(array_to_string(list_sort(list_distinct(unique_clips)), ','), '')
            END AS members
FROM (FROM {_entries_sql("time", _NEWEST)} UNION ALL BY NAME FROM {_entries_sql("leader", _NEWEST)}
      UNION ALL BY NAME
      FROM {_entries_sql("clips", _NEWEST)} UNION ALL BY NAME FROM {_entries_sql("country", _NEWEST)})
WHERE present
"""


def merge_subscriber_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Merge every subscriber's latest document into one set of totals.

    Viewable times and views are summed, and clip sets are unioned. `subscribers` is the number of
    subscribers that report the publisher or country. `count` is null for publishers because
    documents only store counts for their top publishers.
    """
    return consolidate.merge_subscriber_snapshots(
        snapshot_archive(spark, folder),
        "archive",
        scratch_location(spark, "merged-subscribers"),
    )


MERGE_SUBSCRIBER_SNAPSHOTS_SQL = f"""
SELECT 'publisher' AS grain, publisher_id AS id, 'all' AS daynight, {sql.TIME_SUM} AS viewable_time,
       count(DISTINCT clip) AS unique_clips_count, CAST(NULL AS BIGINT) AS count,
       count(DISTINCT subscriber_id) AS subscribers
FROM (FROM {_entries_sql("time", _NEWEST)}
      UNION ALL BY NAME
      SELECT subscriber_id, publisher_id, unnest(list_append(unique_clips, NULL)) AS clip
      FROM {_entries_sql("clips", _NEWEST)})
WHERE publisher_id IS NOT NULL GROUP BY publisher_id
UNION ALL
SELECT 'country', country, daynight, NULL, NULL, CAST(coalesce(sum(count), 0) AS BIGINT),
       count(DISTINCT subscriber_id)
FROM {_entries_sql("country", _NEWEST)}
WHERE country IS NOT NULL AND daynight IS NOT NULL GROUP BY country, daynight
"""


def resume_from_archive(spark: SparkSession, folder: str) -> DataFrame:
    """Bootstrap a snapshot from the archived subscriber documents, then merge in the event log.

    Viewable times, clips and views accumulate on top of the archived totals, with rows as in
    `first_snapshot`. Documents lack event counts, so `count` is null for publishers;
    `count_since_takeover` and `rank_since_takeover` cover only the event log.
    """
    location = scratch_location(spark, "snapshot")
    consolidate.merge_retired_subscribers(
        snapshot_archive(spark, folder), "archive", location
    )
    return snapshot.apply_batch(read_event_log(spark, folder), "event-log", location)


RESUME_FROM_ARCHIVE_SQL = f"""
WITH stored_viewable_time AS (SELECT publisher_id, viewable_time FROM {_entries_sql("time", _NEWEST)}),
stored_publisher_counts AS (SELECT '' AS publisher_id, 0 AS count WHERE false),
stored_unique_clips AS (FROM {_entries_sql("clips", _NEWEST)}),
stored_country_counts AS (
    SELECT country, daynight, coalesce(count, 0) FROM {_entries_sql("country", _NEWEST)}
    WHERE country IS NOT NULL AND daynight IS NOT NULL)
SELECT grain, id, daynight, viewable_time, CASE grain WHEN 'country' THEN counted END AS count,
       unique_clips_count, CASE grain WHEN 'publisher' THEN counted END AS count_since_takeover,
       leader_rank AS rank_since_takeover
FROM (SELECT * RENAME (count AS counted)
      FROM ({sql.snapshot_rows("view_events", with_stored=True)}))
"""


def validate_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """Check every archived document for completeness and consistency.

    Run this before loading a document as state. A valid document has no missing lists, null keys,
    duplicate entries or incorrect clip counts, and its top publishers are in rank order and match
    its `publishers` string.
    """
    return archive.validate_documents(snapshot_archive(spark, folder))


VALIDATE_SNAPSHOTS_SQL = f"""
WITH entries AS (
    SELECT *, coalesce(publisher_id, country || daynight) IS NOT NULL AS keyed,
           row_number() OVER (PARTITION BY snapshot_id, statistic, publisher_id, country, daynight)
               AS occurrence
    FROM (FROM {_entries_sql("time")} UNION ALL BY NAME FROM {_entries_sql("leader")} UNION ALL BY NAME
          FROM {_entries_sql("clips")} UNION ALL BY NAME FROM {_entries_sql("country")})),
documents AS (
    SELECT snapshot_id, coalesce(statistics.top_n_publisher_by_count.publishers, '') AS leader_text,
           {" + ".join(f"CAST({path} IS NULL AS INT)" for path in archive.LIST_PATHS.values())}
               AS missing_lists
    FROM snapshot_archive)
SELECT snapshot_id, missing_lists, count(*) FILTER (NOT keyed) AS keyless_entries,
       count(*) FILTER (keyed AND occurrence > 1) AS repeated_entries,
       count(*) FILTER (keyed AND statistic = 'clips' AND unique_clips_count
                        IS DISTINCT FROM coalesce(len(list_distinct(unique_clips)), 0))
           AS wrong_clip_counts,
       list(place ORDER BY count DESC NULLS LAST, publisher_id, place)
           FILTER (keyed AND statistic = 'leader')
           IS NOT DISTINCT FROM list(place ORDER BY place) FILTER (keyed AND statistic = 'leader')
           AS leaders_ranked,
       leader_text = coalesce(string_agg(publisher_id, ',' ORDER BY place)
           FILTER (keyed AND statistic = 'leader'), '') AS leader_text_matches
FROM documents LEFT JOIN entries USING (snapshot_id)
GROUP BY snapshot_id, missing_lists, leader_text
"""


def snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Diff each document against its subscriber's previous one to find growth, data loss or resets.

    Reports the number of publishers and clip pairs added and removed, and the change in views. A
    subscriber's first document is compared with an empty one.
    """
    return archive.diff_documents(snapshot_archive(spark, folder))


SNAPSHOT_CHANGES_SQL = f"""
WITH items AS (
    SELECT DISTINCT snapshot_id, publisher_id, CAST(NULL AS VARCHAR) AS clip
    FROM {_entries_sql("time")} WHERE publisher_id IS NOT NULL
    UNION
    FROM (SELECT snapshot_id, publisher_id, unnest(unique_clips) AS clip FROM {_entries_sql("clips")})
    WHERE publisher_id IS NOT NULL AND clip IS NOT NULL),
links AS (
    SELECT snapshot_id, subscriber_id, lag(snapshot_id) OVER own AS previous_id,
           CAST(coalesce(total, 0) - coalesce(lag(total) OVER own, 0) AS BIGINT) AS views_change
    FROM snapshot_archive
    LEFT JOIN (SELECT snapshot_id, sum(count) AS total FROM {_entries_sql("country")} GROUP BY ALL)
         USING (snapshot_id)
    WINDOW own AS (PARTITION BY subscriber_id ORDER BY snapshot_id)),
inherited AS (
    SELECT links.snapshot_id, publisher_id, clip
    FROM links JOIN items ON items.snapshot_id = links.previous_id),
differences AS (
    SELECT *, true AS added FROM (FROM items EXCEPT FROM inherited)
    UNION ALL SELECT *, false FROM (FROM inherited EXCEPT FROM items))
SELECT snapshot_id, subscriber_id, previous_id,
       count(*) FILTER (added AND clip IS NULL) AS publishers_added,
       count(*) FILTER (NOT added AND clip IS NULL) AS publishers_lost,
       count(clip) FILTER (added) AS pairs_added, count(clip) FILTER (NOT added) AS pairs_lost,
       views_change, count(*) FILTER (NOT added) > 0 OR views_change < 0 AS regressed
FROM links LEFT JOIN differences USING (snapshot_id)
GROUP BY snapshot_id, subscriber_id, previous_id, views_change
"""
