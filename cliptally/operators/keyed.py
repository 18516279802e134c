"""Represent events as a key-value table with one JSON object per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.event_json import event_fields, event_json, parse_event
from cliptally.operators.merge import union_by_name
from cliptally.schemas import EVENT_SCHEMA, EVENT_FIELDS

# Columns that determine the latest event per key, compared in this order, descending.
_DEDUP_ORDER_COLUMNS = (
    "timestamp",
    "viewable_time",
    "clip",
    "country",
    "publisher_id",
    "event_id",
)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the row with the greatest `order_cols` values for each key; nulls sort lowest.

    The remaining columns break ties. Each task aggregates its own rows first, so a hot key costs
    no more to shuffle than any other.
    """
    tiebreak_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    max_rows = df.groupBy(*keys).agg(
        F.max(F.struct(*order_cols, *tiebreak_cols)).alias("winner")
    )
    return max_rows.select(*keys, "winner.*").select(df.columns)


def latest_event_per_key(events: DataFrame, key_field: str = "event_id") -> DataFrame:
    """Deduplicate to the latest event per non-null `key_field`, regardless of input order."""
    if key_field not in EVENT_FIELDS:
        raise ValueError(f"the key must be one of {EVENT_FIELDS}, not {key_field!r}")
    candidates = events.select(event_fields()).filter(F.col(key_field).isNotNull())
    order_cols = [name for name in _DEDUP_ORDER_COLUMNS if name != key_field]
    return max_row_per_key(candidates, [key_field], order_cols)


def get_latest_entries(events: DataFrame, key_field: str = "event_id") -> DataFrame:
    """Return (key, value) with the latest event for each key serialized as JSON."""
    return latest_event_per_key(events, key_field).select(
        F.col(key_field).cast("string").alias("key"), event_json().alias("value")
    )


def upsert_entries(stored: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert `updates` into `stored`, leaving other keys unchanged, and return (key, action, value).

    `action` is 'inserted', 'replaced' or 'kept'. Keys must be unique in both inputs.
    """
    old_value = F.col("old_value")
    new_value = F.col("value")
    action = (
        F.when(new_value.isNull(), "kept")
        .when(old_value.isNull(), "inserted")
        .otherwise("replaced")
    )
    joined = updates.join(
        stored.select("key", F.col("value").alias("old_value")), "key", "full"
    )
    return joined.select(
        "key", action.alias("action"), F.coalesce(new_value, old_value).alias("value")
    )


def decode_entries(entries: DataFrame, known_whole: bool = False) -> DataFrame:
    """Replace `value` with the event fields, all null unless it is a single complete JSON object.

    Set `known_whole` to skip the check for malformed JSON when `event_json` wrote all the values.
    """
    value = F.col("value")
    event = F.from_json(value, EVENT_SCHEMA) if known_whole else parse_event(value)
    passthrough_cols = [name for name in entries.columns if name != "value"]
    return entries.withColumn("event", event).select(
        *passthrough_cols, *event_fields(F.col("event"))
    )


def reconcile_store_with_events(stored: DataFrame, events: DataFrame) -> DataFrame:
    """Compare each stored key with the events of that id and return (key, status, log_rows).

    The status is 'log_only', 'unreadable', 'store_only', 'same' (the stored event equals one of
    the logged ones) or 'different'. Rows are aggregated by key and content first, then by key
    alone, which avoids the skew a join would have when many events share an id.
    """
    event = F.col("event")
    is_logged = F.col("log_rows") > 0
    is_readable = F.col("readable")
    store_side = stored.withColumn("event", parse_event(F.col("value"))).select(
        "key", *event_fields(event), event.isNotNull().alias("readable")
    )
    log_side = events.filter(F.col("event_id").isNotNull()).select(
        F.col("event_id").alias("key"), *event_fields()
    )
    # The id almost always equals the key, so shuffle an equality flag instead of the id itself.
    content_cols = [name for name in EVENT_FIELDS if name != "event_id"]
    variants = (
        union_by_name(store_side, log_side)
        .groupBy("key", F.col("event_id").eqNullSafe(F.col("key")), *content_cols)
        .agg(
            F.count_if(is_readable.isNull()).alias("log_rows"),
            F.bool_or(is_readable).alias("readable"),
        )
    )
    per_key = variants.groupBy("key").agg(
        F.bool_or(is_readable & is_logged).alias("matched"),
        F.sum("log_rows").alias("log_rows"),
        F.bool_or(is_readable).alias("readable"),
    )
    status = (
        F.when(is_readable.isNull(), "log_only")
        .when(~is_readable, "unreadable")
        .when(~is_logged, "store_only")
        .when(F.col("matched"), "same")
        .otherwise("different")
    )
    return per_key.select("key", status.alias("status"), "log_rows")
