"""Key-value event store shared by initial loads, batch upserts and streaming writes.

Each write appends only its own keys, and reads resolve each key by last-write-wins. Batch writes
are ordered by version. Streaming writes sort after the preceding batch write, and among themselves
by message id and position within the message.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.operators import keyed
from cliptally.schemas import INT, KEYED_EVENT_SCHEMA, LONG, build_schema
from cliptally.sources.versioned import Draft, Table, Version, VersionedOutput

DEFAULT_KEY_FIELD = "event_id"
STREAM_ORDER_COLUMNS = ("message_id", "position")

_LAST_BATCH = "last_batch_version"


def _get_latest_writes(writes: DataFrame) -> DataFrame:
    latest_write = F.max(
        F.struct("batch_version", *STREAM_ORDER_COLUMNS, "value")
    ).alias("last")
    created_version = F.min("created_in_version").alias("created_in_version")
    return (
        writes.groupBy("key")
        .agg(latest_write, created_version)
        .select("key", "last.*", "created_in_version")
    )


ENTRIES = Table(
    "entries",
    build_schema(
        KEYED_EVENT_SCHEMA,
        batch_version=LONG,
        message_id=LONG,
        position=INT,
        created_in_version=LONG,
    ),
    appends=True,
    combine=_get_latest_writes,
)


class KeyedStore(VersionedOutput):
    """Versioned key-value event store. Rejects a location that contains any other data."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        if set(self.root.names()) - {ENTRIES.name}:
            raise ValueError(
                f"{location} holds something other than a key-value event store"
            )

    def key_field(self, requested_field: str | None = None) -> str:
        """Return the event field used as the key. The first write sets it; others are rejected."""
        stored_field = self.latest().settings.get("key_field")
        if requested_field and stored_field and requested_field != stored_field:
            raise ValueError(
                f"this store is keyed by {stored_field}, not by {requested_field}"
            )
        return requested_field or stored_field or DEFAULT_KEY_FIELD

    def put(self, entries: DataFrame, step_id: str, key_field: str) -> Version:
        """Upsert (key, value) rows with unique keys, once per step id."""

        def populate_draft(draft: Draft) -> None:
            draft.settings[_LAST_BATCH] = draft.number
            null_order_columns = {
                name: F.lit(None).cast(ENTRIES.schema[name].dataType)
                for name in STREAM_ORDER_COLUMNS
            }
            append_writes(draft, entries.withColumns(null_order_columns))

        return self.commit(step_id, populate_draft, key_field=key_field)


def append_writes(draft: Draft, writes: DataFrame) -> None:
    """Append (key, value, message_id, position) rows with unique keys to the next version."""
    version_columns = {
        "batch_version": F.lit(draft.settings.get(_LAST_BATCH, 0)),
        "created_in_version": F.lit(draft.number),
    }
    draft.write(ENTRIES, writes.withColumns(version_columns))


def write_keyed_events(
    events: DataFrame, output: str, key_field: str = DEFAULT_KEY_FIELD
) -> DataFrame:
    """Create a store with the latest event per key as JSON, and return its (key, value) rows."""
    store = KeyedStore(events.sparkSession, output)
    if store.latest().number:
        raise FileExistsError(f"{output} already holds a store; upsert into it instead")
    store.put(keyed.get_latest_entries(events, key_field), "first-write", key_field)
    return read_keyed_store(store.spark, output)


def upsert_keyed_events(
    events: DataFrame,
    step_id: str,
    location: str,
    initial: DataFrame | None = None,
    key_field: str | None = None,
) -> DataFrame:
    """Upsert events into the store at `location` by its key field, writing only the affected keys.

    Returns (key, action, value) for the whole store, where `action` indicates whether this step
    'inserted', 'replaced' or 'kept' the key. `initial` provides (key, value) rows to seed a new
    store. Each write creates a new version, so the previous one stays readable if the job fails.
    """
    store = KeyedStore(events.sparkSession, location)
    key_field = store.key_field(key_field)
    if initial is not None and not store.version_of("initial-entries"):
        if store.latest().number:
            raise ValueError(
                f"{location} already has entries, so it cannot start from others"
            )
        store.put(initial, "initial-entries", key_field)
    version = store.put(keyed.get_latest_entries(events, key_field), step_id, key_field)
    action = (
        F.when(F.col("created_in_version") == version.number, "inserted")
        .when(F.col("batch_version") == version.number, "replaced")
        .otherwise("kept")
    )
    return store.read(ENTRIES, version).select("key", action.alias("action"), "value")


def read_keyed_store(spark: SparkSession, location: str) -> DataFrame:
    """Read the (key, value) rows of the latest committed version of a store."""
    return KeyedStore(spark, location).read(ENTRIES).select(KEYED_EVENT_SCHEMA.names)
