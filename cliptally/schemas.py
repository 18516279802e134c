"""Explicit schemas and value domains. No job relies on schema inference."""

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
TEXT = StringType()


def build_schema(*base_schemas: StructType, **fields: DataType) -> StructType:
    """Build a schema from the fields of `base_schemas`, appending `fields` as nullable columns."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields
        + [StructField(name, data_type) for name, data_type in fields.items()]
    )


# The country codes used by event producers. They are opaque labels, not ISO 3166 codes.
COUNTRIES = ("CH", "DE", "EN", "FR", "IT", "JP", "NE", "RU", "US")

# The primary time zone for each country code, based on where most of its viewers live.
COUNTRY_TIME_ZONES = {
    "CH": "Europe/Zurich",
    "DE": "Europe/Berlin",
    "EN": "Europe/London",
    "FR": "Europe/Paris",
    "IT": "Europe/Rome",
    "JP": "Asia/Tokyo",
    "NE": "Europe/Amsterdam",
    "RU": "Europe/Moscow",
    "US": "America/New_York",
}

# Viewable time is measured in tenths, from 0.0 to 29.9.
MAX_VIEWABLE_TENTHS = 299

# A single clip view. Ids are strings to preserve leading zeros; timestamp is in epoch seconds.
EVENT_SCHEMA = build_schema(
    clip=TEXT,
    country=TEXT,
    event_id=TEXT,
    publisher_id=TEXT,
    viewable_time=DOUBLE,
    timestamp=DOUBLE,
)
EVENT_FIELDS = tuple(EVENT_SCHEMA.names)
NUMERIC_EVENT_FIELDS = tuple(
    field.name for field in EVENT_SCHEMA if field.dataType == DOUBLE
)

EVENT_LOG_SCHEMA = build_schema(build_schema(batch_id=LONG), EVENT_SCHEMA)
MESSAGE_SCHEMA = build_schema(message_id=LONG, received_at=TimestampType(), value=TEXT)
EVENT_LINE_SCHEMA = build_schema(file_name=TEXT, line=TEXT)
KEYED_EVENT_SCHEMA = build_schema(key=TEXT, value=TEXT)

PUBLISHER_TIME_SCHEMA = build_schema(publisher_id=TEXT, viewable_time=DOUBLE)
PUBLISHER_COUNT_SCHEMA = build_schema(publisher_id=TEXT, count=LONG)
PUBLISHER_CLIPS_SCHEMA = build_schema(
    publisher_id=TEXT, unique_clips=ArrayType(TEXT), unique_clips_count=LONG
)
CLIP_PAIR_SCHEMA = build_schema(publisher_id=TEXT, clip=TEXT)
COUNTRY_COUNT_SCHEMA = build_schema(country=TEXT, daynight=TEXT, count=LONG)

SNAPSHOT_DOCUMENT_SCHEMA = build_schema(
    statistics=build_schema(
        viewable_time_sum_per_publisher=ArrayType(PUBLISHER_TIME_SCHEMA),
        top_n_publisher_by_count=build_schema(
            data=ArrayType(PUBLISHER_COUNT_SCHEMA), publishers=TEXT
        ),
        unique_clips_count_per_publisher=ArrayType(PUBLISHER_CLIPS_SCHEMA),
        clips_count_per_country_day_night=ArrayType(COUNTRY_COUNT_SCHEMA),
    ),
    last_update_timestamp=DOUBLE,
)
ARCHIVED_SNAPSHOT_SCHEMA = build_schema(
    build_schema(snapshot_id=LONG, subscriber_id=LONG), SNAPSHOT_DOCUMENT_SCHEMA
)
