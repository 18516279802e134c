"""Queries that build, incrementally update and export the snapshot of all four statistics."""

from pyspark.sql import DataFrame, SparkSession

from cliptally.jobs import export, replay, snapshot
from cliptally.operators import documents, validation
from cliptally.plans import sql_fragments as sql
from cliptally.plans import totals
from cliptally.plans.inputs import read_event_log, read_message_log, read_stored_totals
from cliptally.sources.events import read_events
from cliptally.sources.scratch import scratch_location
from cliptally.sources.tables import table_location

# A fixed update timestamp keeps the exported document deterministic.
APRIL_8_2024 = 1_712_534_400.0


def first_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Build a snapshot from the entire event log, for an initial load or a full rebuild.

    Rows are keyed by (grain, id, daynight). A 'publisher' row has the viewable time, event count,
    distinct clip count and, for top publishers, the rank. A 'country' row has only the view count
    for one day/night label.
    """
    events_df = read_events(spark, table_location(folder, "view_events"))
    return snapshot.apply_batch(
        events_df, "event-log", scratch_location(spark, "snapshot")
    )


FIRST_SNAPSHOT_SQL = sql.snapshot_rows("view_events")


def validate_stored_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Find publishers whose separately stored statistics are incomplete or inconsistent.

    Returns one row per publisher and `fault`; an empty result means the tables are consistent.
    """
    return validation.stored_total_faults(read_stored_totals(spark, folder))


VALIDATE_STORED_TOTALS_SQL = """
FROM (SELECT publisher_id, unnest([
          CASE WHEN viewable_time IS NULL THEN 'no_viewable_time' END,
          CASE WHEN count IS NULL THEN 'no_count' END,
          CASE WHEN unique_clips IS NULL THEN 'no_clip_list' END,
          CASE WHEN NOT isfinite(viewable_time) THEN 'viewable_time_not_finite' END,
          CASE WHEN count < 0 THEN 'negative_count' END,
          CASE WHEN len(unique_clips) <> len(list_distinct(unique_clips))
               THEN 'null_or_repeated_clips' END,
          CASE WHEN unique_clips_count <> len(list_distinct(unique_clips))
               THEN 'stale_clip_count' END]) AS fault
      FROM stored_viewable_time
      FULL JOIN stored_publisher_counts USING (publisher_id)
      FULL JOIN stored_unique_clips USING (publisher_id))
WHERE fault IS NOT NULL
"""


def write_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Write the four separately stored statistics as one consistent snapshot version.

    This bootstraps incremental state from existing totals. The schema matches `first_snapshot`.
    """
    store = snapshot.SnapshotStore(spark, scratch_location(spark, "snapshot"))
    return store.rows(store.add_stored_totals(read_stored_totals(spark, folder)))


WRITE_SNAPSHOT_SQL = sql.snapshot_rows("view_events WHERE false", with_stored=True)


def apply_batch(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the event log, as one incremental batch, into a snapshot of the stored totals.

    The stored totals become version 1 and the merge writes version 2, which is returned with the
    same schema as `first_snapshot`. Top publishers are ranked after the merge.
    """
    location = scratch_location(spark, "snapshot")
    snapshot.SnapshotStore(spark, location).add_stored_totals(
        read_stored_totals(spark, folder)
    )
    return snapshot.apply_batch(read_event_log(spark, folder), "event-log", location)


APPLY_BATCH_SQL = sql.snapshot_rows("view_events", with_stored=True)


def replay_message_log(spark: SparkSession, folder: str) -> DataFrame:
    """Replay archived messages in daily batches and return the cumulative totals after each day.

    Each UTC arrival date produces one snapshot version and one row, even if it has no events. The
    row holds the publisher count, viewable time, event count, clip pair count, top publishers, and
    day and night views.
    """
    location = scratch_location(spark, "snapshot")
    return replay.replay_message_log(read_message_log(spark, folder), location)


REPLAY_MESSAGE_LOG_SQL = f"""
WITH dates AS (SELECT DISTINCT {sql.RECEIVED_DATE} AS received_date FROM channel_messages),
so_far AS MATERIALIZED (
    FROM dates JOIN {sql.MESSAGE_EVENTS} ON {sql.RECEIVED_DATE} <= received_date),
per_publisher AS (
    SELECT received_date, publisher_id, {sql.TIME_SUM} AS viewable_time, count(event_id) AS count,
           count(DISTINCT clip) AS clips
    FROM so_far WHERE publisher_id IS NOT NULL GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY received_date {sql.ORDER_BY_RANK}) AS place
    FROM per_publisher),
labels AS (
    SELECT received_date, count(*) FILTER ({sql.DAYNIGHT} = 'day') AS by_day,
           count(*) FILTER ({sql.DAYNIGHT} = 'night') AS by_night
    FROM so_far WHERE country IS NOT NULL GROUP BY ALL)
SELECT received_date, count(publisher_id) AS publisher_count, {sql.TIME_SUM} AS viewable_time,
       CAST(coalesce(sum(count), 0) AS BIGINT) AS count,
       CAST(coalesce(sum(clips), 0) AS BIGINT) AS clip_pairs,
       coalesce(string_agg(publisher_id, ',' ORDER BY place) FILTER (place <= 10), '')
           AS publishers,
       coalesce(max(by_day), 0) AS day, coalesce(max(by_night), 0) AS night
FROM dates LEFT JOIN ranked USING (received_date) LEFT JOIN labels USING (received_date)
GROUP BY received_date
"""


def build_snapshot(
    spark: SparkSession,
    folder: str,
    updated_at: float = APRIL_8_2024,
    piece_size: int = documents.PIECE_SIZE,
) -> DataFrame:
    """Export the event log's statistics as a nested document of lists and return its entries.

    `statistic` names the list ('time', 'leader', 'clips' or 'country') and `position` is the
    entry's 1-based index. `members` holds a publisher's clips or, on 'leader' rows, the ids of all
    top publishers.
    """
    location = scratch_location(spark, "document")
    chunks_df = export.export_snapshot(
        read_event_log(spark, folder), location, updated_at, piece_size
    )
    return documents.flatten_list_document(chunks_df)


BUILD_SNAPSHOT_SQL = f"""
WITH publishers AS (
    SELECT row_number() OVER (ORDER BY publisher_id) AS place, publisher_id AS id,
           {sql.TIME_SUM} AS viewable_time, count(DISTINCT clip) AS count,
           {sql.CLIP_TEXT} AS members
    FROM {sql.PUBLISHER_EVENTS} GROUP BY publisher_id)
SELECT statistic, CAST(place AS INT) AS position, id, daynight, viewable_time, count, members,
       CAST({APRIL_8_2024} AS DOUBLE) AS last_update_timestamp
FROM (SELECT 'time' AS statistic, place, id, viewable_time FROM publishers
      UNION ALL BY NAME
      SELECT 'clips' AS statistic, place, id, count, members FROM publishers
      UNION ALL BY NAME
      SELECT 'leader' AS statistic, leader_rank AS place, publisher_id AS id, count,
             string_agg(publisher_id, ',') OVER (ORDER BY leader_rank
                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS members
      FROM ({totals.TOP_PUBLISHERS_SQL})
      UNION ALL BY NAME
      SELECT 'country' AS statistic, row_number() OVER (ORDER BY country, daynight) AS place,
             country AS id, daynight, count
      FROM ({totals.VIEWS_BY_COUNTRY_DAY_NIGHT_SQL}))
"""


def build_keyed_snapshot(
    spark: SparkSession, folder: str, piece_size: int = documents.PIECE_SIZE
) -> DataFrame:
    """Export the stored statistics as a document of key-value lookups and return its entries.

    Consumers can look up a publisher or country by key without scanning a list. Each row has a
    `lookup`, a `key`, and its value in `total`, `count` or `members`.
    """
    location = scratch_location(spark, "lookups")
    chunks_df = export.export_lookups(
        read_stored_totals(spark, folder), location, piece_size=piece_size
    )
    return documents.flatten_lookup_document(chunks_df)


BUILD_KEYED_SNAPSHOT_SQL = f"""
WITH leaders AS (FROM stored_publisher_counts {sql.ORDER_BY_RANK} LIMIT 10)
SELECT 'viewable_time' AS lookup, publisher_id AS key, {sql.TIME_SUM} AS total,
       CAST(NULL AS BIGINT) AS count, CAST(NULL AS VARCHAR) AS members
FROM stored_viewable_time GROUP BY publisher_id
UNION ALL
SELECT 'clips', publisher_id, NULL, NULL, {sql.CLIP_TEXT}
FROM {sql.STORED_PAIRS} GROUP BY publisher_id
UNION ALL
SELECT 'clip_count', publisher_id, NULL, count(DISTINCT clip), NULL
FROM {sql.STORED_PAIRS} GROUP BY publisher_id
UNION ALL
SELECT side, country, NULL, coalesce(max(count) FILTER (daynight = side), 0), NULL
FROM (SELECT *, unnest(['day', 'night']) AS side FROM stored_country_counts) GROUP BY side, country
UNION ALL
SELECT 'leader', publisher_id, NULL, count, NULL FROM leaders
UNION ALL
SELECT 'publishers', 'all', NULL, NULL, coalesce(string_agg(publisher_id, ',' {sql.ORDER_BY_RANK}), '')
FROM leaders
"""
