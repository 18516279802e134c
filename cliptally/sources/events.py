"""Read events from typed tables or as raw lines from JSON Lines files."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.schemas import EVENT_SCHEMA, TEXT, build_schema
from cliptally.sources.tables import STRICT_READ_OPTIONS, stream_files


def read_events(
    spark: SparkSession, location: str, file_format: str = "parquet"
) -> DataFrame:
    """Read only the six event columns from a Parquet, ORC or JSON table.

    A malformed JSON line fails the job. Use `jobs.ingest` for unvalidated files.
    """
    return (
        spark.read.format(file_format)
        .schema(EVENT_SCHEMA)
        .options(**STRICT_READ_OPTIONS)
        .load(location)
    )


def read_event_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Read each line of the text files in `folder` as (file_name, line, file_path, file_size)."""
    return _select_lines_with_metadata(
        spark.read.options(**STRICT_READ_OPTIONS).text(folder)
    )


def stream_event_lines(spark: SparkSession, folder: str, **options: int) -> DataFrame:
    """Stream text files as they arrive in `folder`, with the same columns as `read_event_lines`."""
    return _select_lines_with_metadata(
        stream_files(spark, build_schema(value=TEXT), folder, "text", **options)
    )


def file_name() -> Column:
    """Return each row's source file name, with Spark's percent-encoding decoded."""
    return F.url_decode(
        F.replace(F.col("_metadata.file_name"), F.lit("+"), F.lit("%2B"))
    )


def _select_lines_with_metadata(text_df: DataFrame) -> DataFrame:
    metadata_columns = "_metadata.file_path", "_metadata.file_size"
    return text_df.select(
        file_name().alias("file_name"), F.col("value").alias("line"), *metadata_columns
    )
