"""Streaming aggregations with one small state value per key: sums, counts and sketches.

They run the same aggregations as the batch jobs, backed by Spark's state store. Events are
partially aggregated before the shuffle, and each micro-batch updates and writes only changed keys.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from cliptally.operators import keyed, merge, ranking, sketches, statistics
from cliptally.schemas import (
    COUNTRY_COUNT_SCHEMA,
    INT,
    LONG,
    PUBLISHER_COUNT_SCHEMA,
    PUBLISHER_TIME_SCHEMA,
    TEXT,
    build_schema,
)
from cliptally.sources.versioned import Draft, Table, VersionedOutput
from cliptally.streaming.runner import (
    DEFAULT_STREAM_OPTIONS,
    StreamOptions,
    event_stream,
    start_versioned_stream,
)


def _define_upsert_table(name: str, schema: StructType, keys: Sequence[str]) -> Table:
    """Define a table that resolves each key to the row with the highest `as_of_version`."""
    return Table(
        name,
        build_schema(schema, as_of_version=LONG),
        appends=True,
        combine=lambda df: keyed.max_row_per_key(df, keys, ["as_of_version"]),
    )


VIEWABLE_TIME_TABLE = _define_upsert_table(
    "viewable_time", PUBLISHER_TIME_SCHEMA, ["publisher_id"]
)
COUNTRY_VIEWS_TABLE = _define_upsert_table(
    "countries", COUNTRY_COUNT_SCHEMA, ["country", "daynight"]
)
CLIP_ESTIMATES_TABLE = _define_upsert_table(
    "clip_estimates",
    build_schema(publisher_id=TEXT, estimated_clips=LONG),
    ["publisher_id"],
)
LEADERBOARD_TABLE = Table(
    "leaders", build_schema(build_schema(leader_rank=INT), PUBLISHER_COUNT_SCHEMA)
)


def follow_viewable_time(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain each publisher's all-time viewable time in `VIEWABLE_TIME_TABLE`."""
    totals_df = statistics.viewable_time_by_publisher(
        event_stream(spark, source, options)
    )
    return _start_upsert_stream(totals_df, VIEWABLE_TIME_TABLE, state, output, options)


def follow_country_views(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    zone: str = "UTC",
) -> StreamingQuery:
    """Maintain each country's all-time day and night view counts in `COUNTRY_VIEWS_TABLE`."""
    views_df = statistics.views_by_country_day_night(
        event_stream(spark, source, options), zone
    )
    return _start_upsert_stream(
        views_df, COUNTRY_VIEWS_TABLE, state, output, options, zone=zone
    )


def follow_clip_estimates(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
) -> StreamingQuery:
    """Maintain `CLIP_ESTIMATES_TABLE`, using at most 32 KiB of state per publisher."""
    sketches_df = sketches.build_clip_sketches(event_stream(spark, source, options))
    estimates_df = sketches_df.select(
        "publisher_id", sketches.estimate_distinct_clips(F.col("sketch"))
    )
    return _start_upsert_stream(
        estimates_df, CLIP_ESTIMATES_TABLE, state, output, options
    )


def follow_top_publishers(
    spark: SparkSession,
    source: str,
    state: str,
    output: str,
    options: StreamOptions = DEFAULT_STREAM_OPTIONS,
    n: int = ranking.DEFAULT_TOP_N,
) -> StreamingQuery:
    """Maintain the top `n` publishers by all-time event count in `LEADERBOARD_TABLE`.

    The state store holds a count for every publisher. Counts only increase, so the new leaderboard
    is computed from the previous one and the publishers that just changed; `n` must therefore stay
    the same across restarts.
    """
    if n < 1:
        raise ValueError(f"a leaderboard to follow has at least one place, not {n}")

    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        candidates_df = merge.union_by_name(
            draft.read(LEADERBOARD_TABLE), ranking.get_top_n(batch_df, n)
        )
        counts_df = candidates_df.groupBy("publisher_id").agg(
            F.max("count").alias("count")
        )
        draft.write(LEADERBOARD_TABLE, ranking.top_publishers(counts_df, n))

    publisher_counts_df = statistics.event_count_by_publisher(
        event_stream(spark, source, options)
    )
    return start_versioned_stream(
        publisher_counts_df, write_batch, state, output, options, leaders=n
    )


def current_rows(spark: SparkSession, output: str, table: Table) -> DataFrame:
    """Read one of this module's tables as of the last committed micro-batch."""
    return VersionedOutput(spark, output).read(table).drop("as_of_version")


def _start_upsert_stream(
    totals: DataFrame,
    table: Table,
    state: str,
    output: str,
    options: StreamOptions,
    **settings: str,
) -> StreamingQuery:
    def write_batch(draft: Draft, batch_df: DataFrame) -> None:
        draft.write(table, batch_df.withColumn("as_of_version", F.lit(draft.number)))

    return start_versioned_stream(
        totals, write_batch, state, output, options, **settings
    )
