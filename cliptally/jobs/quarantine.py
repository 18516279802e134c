"""Split input into valid and quarantined records in a single pass, and write both."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cliptally.operators import messages, validation
from cliptally.schemas import LONG, TEXT, build_schema
from cliptally.sources.tables import read_parquet, write_table

_CLASSIFIED_MESSAGE_SCHEMA = build_schema(
    message_id=LONG, status=TEXT, event_count=LONG, rejected_text=TEXT
)


def classify_and_quarantine_messages(message_log: DataFrame, output: str) -> DataFrame:
    """Write and return (message_id, status, event_count, rejected_text), partitioned by status.

    The `status=rejected` partition is the quarantine; it holds each rejected payload unchanged.
    """
    event_count = F.zeroifnull(F.array_size("events"))
    classified = messages.classify_messages(message_log).withColumn(
        "event_count", event_count
    )
    return write_table(
        classified.to(_CLASSIFIED_MESSAGE_SCHEMA), output, partition_by=["status"]
    )


def recover_events(spark: SparkSession, location: str) -> DataFrame:
    """Return events from repairable messages rejected by `classify_and_quarantine_messages`."""
    rejects = read_parquet(spark, _CLASSIFIED_MESSAGE_SCHEMA, location).filter(
        F.col("status") == messages.REJECTED
    )
    return messages.decode_messages(messages.repair_rejects(rejects))


def validate_events(event_log: DataFrame, output: str) -> DataFrame:
    """Write `verdict=valid` and `verdict=quarantined` partitions and count violations per batch.

    Quarantined events keep all their fields and list the rules they violate in `broken_rules`.
    """
    verdict = F.when(F.col("broken_rules").isNull(), "valid").otherwise("quarantined")
    validated = validation.with_rule_violations(event_log).withColumn(
        "verdict", verdict
    )
    return validation.count_violations_per_batch(
        write_table(validated, output, partition_by=["verdict"])
    )
