"""Queries that write the event log to the key-value event store and reconcile the two."""

from pyspark.sql import DataFrame, SparkSession

from cliptally.jobs import keyed_store
from cliptally.operators import keyed
from cliptally.plans import sql_fragments as sql
from cliptally.plans.inputs import read_event_log
from cliptally.sources.scratch import scratch_location
from cliptally.sources.tables import read_table

_STORED_EVENTS = f"""(
    SELECT key, event IS NOT NULL AS readable, {sql.json_fields("event")}
    FROM (SELECT key, CASE WHEN json_type(parsed) = 'OBJECT' THEN parsed END AS event
          FROM (SELECT key, {sql.strict_json("value")} AS parsed FROM keyed_events)))"""


def write_keyed_events(
    spark: SparkSession, folder: str, key_field: str = "event_id"
) -> DataFrame:
    """Write the latest event for each key to a new store and return the store's contents.

    Table rows have no arrival order, so deduplication keeps the highest timestamp, with the other
    fields as tie-breakers. Events with a null key are skipped.
    """
    location = scratch_location(spark, "keyed")
    entries_df = keyed_store.write_keyed_events(
        read_event_log(spark, folder), location, key_field
    )
    return keyed.decode_entries(entries_df, known_whole=True)


WRITE_KEYED_EVENTS_SQL = f"SELECT event_id AS key, * FROM {sql.LATEST_EVENTS}"


def upsert_keyed_events(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the event log into the existing store and return each entry with the action taken.

    `action` is 'inserted', 'replaced' or 'kept'. An incoming event overwrites the stored one even if
    the stored one is newer. An unparseable 'kept' value stays in the store and is returned with
    null fields.
    """
    entries_df = keyed_store.upsert_keyed_events(
        read_event_log(spark, folder),
        "event-log",
        scratch_location(spark, "keyed"),
        initial=read_table(spark, folder, "keyed_events"),
    )
    return keyed.decode_entries(entries_df)


UPSERT_KEYED_EVENTS_SQL = f"""
SELECT event_id AS key,
       CASE WHEN event_id IN (SELECT known.key FROM keyed_events AS known) THEN 'replaced'
            ELSE 'inserted' END AS action,
       {sql.FIELDS}
FROM {sql.LATEST_EVENTS}
UNION ALL
SELECT key, 'kept', {sql.FIELDS}
FROM {_STORED_EVENTS} ANTI JOIN (SELECT event_id AS key FROM view_events) USING (key)
"""


def reconcile_keyed_store(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile the store with the event log to find missing, extra, unreadable or mismatched entries.

    Each key in either input gets a `status` and a `log_rows` count. The status is 'same' if any log
    row for that key equals the stored event.
    """
    return keyed.reconcile_store_with_events(
        read_table(spark, folder, "keyed_events"), read_event_log(spark, folder)
    )


RECONCILE_KEYED_STORE_SQL = f"""
SELECT key,
       CASE WHEN readable IS NULL THEN 'log_only' WHEN NOT readable THEN 'unreadable'
            WHEN count(logged) = 0 THEN 'store_only'
            WHEN bool_or(held IS NOT DISTINCT FROM logged) THEN 'same'
            ELSE 'different' END AS status,
       count(logged) AS log_rows
FROM (SELECT key, readable, struct_pack({sql.FIELDS}) AS held FROM {_STORED_EVENTS})
FULL JOIN (SELECT event_id AS key, struct_pack({sql.FIELDS}) AS logged
           FROM {sql.FINITE_EVENTS} WHERE event_id IS NOT NULL) USING (key)
GROUP BY key, readable
"""
