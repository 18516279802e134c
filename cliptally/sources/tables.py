"""Batch and streaming I/O for file-based tables with explicit schemas."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cliptally import schemas
from cliptally.sources.filesystem import Folder

TABLE_SCHEMAS = {
    "view_events": schemas.EVENT_LOG_SCHEMA,
    "channel_messages": schemas.MESSAGE_SCHEMA,
    "event_lines": schemas.EVENT_LINE_SCHEMA,
    "keyed_events": schemas.KEYED_EVENT_SCHEMA,
    "stored_viewable_time": schemas.PUBLISHER_TIME_SCHEMA,
    "stored_publisher_counts": schemas.PUBLISHER_COUNT_SCHEMA,
    "stored_unique_clips": schemas.PUBLISHER_CLIPS_SCHEMA,
    "stored_country_counts": schemas.COUNTRY_COUNT_SCHEMA,
    "snapshot_archive": schemas.ARCHIVED_SNAPSHOT_SCHEMA,
}

# Always fail on corrupt or missing files, since partial input would silently produce wrong totals.
STRICT_READ_OPTIONS = {
    "ignoreCorruptFiles": "false",
    "ignoreMissingFiles": "false",
    "mode": "FAILFAST",
}


def table_location(folder: str, table_name: str) -> str:
    """Return the path of a standard table under `folder`."""
    return f"{folder}/{table_name}.parquet"


def read_table(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one of the standard tables defined in `TABLE_SCHEMAS`."""
    return read_parquet(
        spark, TABLE_SCHEMAS[table_name], table_location(folder, table_name)
    )


def read_parquet(
    spark: SparkSession, schema: StructType, *locations: str, **options: str
) -> DataFrame:
    """Read exactly the columns in `schema` from Parquet files or directories.

    Return an empty DataFrame if no locations are given.
    """
    if not locations:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in schema
        ]
        return spark.range(1).select(null_columns).limit(0)
    reader = spark.read.schema(schema).options(**STRICT_READ_OPTIONS, **options)
    quoted_columns = ["`" + name.replace("`", "``") + "`" for name in schema.names]
    return reader.parquet(*locations).select(quoted_columns)


def write_table(
    rows: DataFrame, location: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Write a new Parquet table and read it back. Fail if `location` already exists."""
    rows.write.partitionBy(*partition_by).parquet(location)
    return read_parquet(rows.sparkSession, rows.schema, location)


def write_json(rows: DataFrame, location: str) -> DataFrame:
    """Write a new JSON Lines table and read it back, for consumers without Parquet support."""
    rows.write.json(location)
    return (
        rows.sparkSession.read.schema(rows.schema)
        .options(**STRICT_READ_OPTIONS)
        .json(location)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions, such as writes, concurrently and return their results in order."""
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def read_archive(spark: SparkSession, location: str) -> DataFrame:
    """Read archived snapshot documents, or return an empty DataFrame if no archive exists yet."""
    existing_paths = [location] if Folder(spark, location).exists() else []
    return read_parquet(spark, schemas.ARCHIVED_SNAPSHOT_SCHEMA, *existing_paths)


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate (total file size for a table) without reading rows."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def file_chunk_id() -> Column:
    """Return a chunk id shared by up to 65,536 consecutive rows of a Parquet file.

    The id is independent of row contents and of how the scan is split into tasks.
    """
    return F.struct("_metadata.file_path", F.shiftright("_metadata.row_index", 16))


def stream_files(
    spark: SparkSession,
    schema: StructType,
    location: str,
    file_format: str = "parquet",
    **options: int,
) -> DataFrame:
    """Read a directory or a single file as a stream. Each file is processed once."""
    reader = spark.readStream.format(file_format).schema(schema)
    # Include late files: by default, Spark skips files more than a week older than the newest one.
    reader = reader.options(maxFileAge="36500d", **STRICT_READ_OPTIONS, **options)
    if Folder(spark, location).is_file():
        # The file source requires a directory or glob pattern, so convert the file path to a glob.
        parent, separator, name = location.rpartition("/")
        location = f"{parent}{separator}{{{name}}}"
    return reader.load(location).select(schema.names)
