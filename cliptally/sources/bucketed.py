"""Read and write Parquet directories bucketed by a join key, so joins do not shuffle them.

Spark stores bucketing metadata only in its catalog, so a table is registered over the directories
for as long as a job needs it. The table is external, so dropping it does not delete the files.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cliptally.sources.filesystem import Folder
from cliptally.sources.scratch import scratch_location
from cliptally.sources.tables import STRICT_READ_OPTIONS, read_parquet


def write_bucketed(
    df: DataFrame,
    location: str,
    key: Sequence[str],
    buckets: int,
    partition_by: str | None = None,
) -> None:
    """Write a new directory with one sorted file per bucket, or per bucket and partition."""
    spark = df.sparkSession
    writer = df.repartition(buckets, *key).write.bucketBy(buckets, *key).sortBy(*key)
    with _temporary_table_name(spark) as table_name:
        path = Folder(spark, location).qualified()
        writer.saveAsTable(table_name, "parquet", partitionBy=partition_by, path=path)


@contextmanager
def read_bucketed(
    spark: SparkSession,
    schema: StructType,
    locations: Sequence[str],
    key: Sequence[str],
    buckets: int,
) -> Iterator[DataFrame]:
    """Yield a DataFrame over `write_bucketed` output, valid only for jobs run within the context."""
    if not locations:
        yield read_parquet(spark, schema)
        return
    folders = [Folder(spark, location) for location in locations]
    # Fail fast, since the catalog would treat a missing directory as empty.
    if missing_paths := [folder.location for folder in folders if not folder.exists()]:
        raise FileNotFoundError(f"{missing_paths[0]} is missing")
    options_sql = ", ".join(
        f"{option} '{value}'" for option, value in STRICT_READ_OPTIONS.items()
    )
    partition_clauses = (
        f"PARTITION (folder = {index}) {_location_clause(folder)}"
        for index, folder in enumerate(folders)
    )
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema.toDDL()}, folder INT) USING parquet OPTIONS ({options_sql})"
            f" PARTITIONED BY (folder) CLUSTERED BY ({', '.join(key)}) INTO {buckets} BUCKETS"
            f" {_location_clause(Folder(spark, scratch_location(spark, 'bucketed')))}"
        )
        spark.sql(f"ALTER TABLE {table_name} ADD {' '.join(partition_clauses)}")
        yield spark.table(table_name).select(schema.names)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"cliptally_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


def _location_clause(folder: Folder) -> str:
    escaped_path = folder.qualified().replace("\\", "\\\\").replace("'", "\\'")
    return f"LOCATION '{escaped_path}'"
