"""Readers for the input tables shared by several queries."""

from pyspark.sql import DataFrame, SparkSession

from cliptally.operators.merge import StoredTotals
from cliptally.sources.tables import read_archive, read_table, table_location


def read_event_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "view_events")


def read_message_log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "channel_messages")


def snapshot_archive(spark: SparkSession, folder: str) -> DataFrame:
    return read_archive(spark, table_location(folder, "snapshot_archive"))


def read_stored_totals(spark: SparkSession, folder: str) -> StoredTotals:
    return StoredTotals(
        viewable_time=read_table(spark, folder, "stored_viewable_time"),
        publisher_counts=read_table(spark, folder, "stored_publisher_counts"),
        unique_clips=read_table(spark, folder, "stored_unique_clips"),
        country_counts=read_table(spark, folder, "stored_country_counts"),
    )
