"""Validate event fields against their allowed values and check stored totals for consistency."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cliptally.functions import clock
from cliptally.functions.lists import distinct_size
from cliptally.functions.numbers import finite_or_null
from cliptally.operators.merge import StoredTotals, union_by_name
from cliptally.schemas import COUNTRIES, EVENT_FIELDS, MAX_VIEWABLE_TENTHS

_DIGITS = r"\A[0-9]+\z"
_UUID_VERSION_4 = (
    r"\A[0-9a-f]{8}-[0-9a-f]{4}-4[0-9a-f]{3}-[89ab][0-9a-f]{3}-[0-9a-f]{12}\z"
)


def _validation_rules() -> dict[str, Column]:
    """Return the validation predicate for each field. Null values count as violations."""
    return {
        "clip": F.col("clip").rlike(_DIGITS),
        "country": F.col("country").isin(*COUNTRIES),
        "event_id": F.col("event_id").rlike(_UUID_VERSION_4),
        "publisher_id": F.col("publisher_id").rlike(_DIGITS),
        "viewable_time": F.col("viewable_time").between(0, MAX_VIEWABLE_TENTHS / 10),
        "timestamp": clock.is_valid_timestamp(F.col("timestamp")),
    }


def with_rule_violations(events: DataFrame) -> DataFrame:
    """Add `broken_rules`, an array of the fields that fail validation, or null for a valid event."""
    violations = [
        F.when(~is_valid.eqNullSafe(True), field)
        for field, is_valid in _validation_rules().items()
    ]
    # `concat_ws` drops nulls like `array_compact`, but supports codegen.
    validated_events = events.withColumn("broken_rules", F.concat_ws(",", *violations))
    invalid_fields = F.col("broken_rules")
    return validated_events.withColumn(
        "broken_rules", F.when(invalid_fields != "", F.split(invalid_fields, ","))
    )


def count_violations_per_batch(validated_events: DataFrame) -> DataFrame:
    """Count total events, valid events and violations of each rule per `batch_id`."""
    violations = F.col("broken_rules")
    return validated_events.groupBy("batch_id").agg(
        F.count("*").alias("events"),
        F.count_if(violations.isNull()).alias("valid"),
        *[
            F.count_if(F.array_contains(violations, name)).alias(f"bad_{name}")
            for name in EVENT_FIELDS
        ],
    )


def stored_total_faults(stored: StoredTotals) -> DataFrame:
    """Return a (publisher_id, fault) row for each failed consistency check on the stored totals.

    Merges tolerate these faults, but they indicate that the tables were not written together.
    """
    clip_count = distinct_size(F.col("unique_clips"))
    check_results = union_by_name(
        stored.viewable_time.withColumn(
            "time_ok", finite_or_null(F.col("viewable_time")).isNotNull()
        ),
        stored.publisher_counts.withColumn("count_ok", F.col("count") >= 0),
        stored.unique_clips.withColumns(
            {
                "clips_ok": F.size("unique_clips") == clip_count,
                "clip_count_ok": F.col("unique_clips_count") == clip_count,
            }
        ),
    )
    check_cols = [name for name in check_results.columns if name.endswith("_ok")]
    fault_conditions = {
        "no_viewable_time": F.isnull("time_ok"),
        "no_count": F.isnull("count_ok"),
        "no_clip_list": F.isnull("clips_ok"),
        "viewable_time_not_finite": ~F.col("time_ok"),
        "negative_count": ~F.col("count_ok"),
        "null_or_repeated_clips": ~F.col("clips_ok"),
        "stale_clip_count": ~F.col("clip_count_ok"),
    }
    faults = F.array_compact(
        F.array(
            *[F.when(condition, name) for name, condition in fault_conditions.items()]
        )
    )
    return (
        check_results.groupBy("publisher_id")
        .agg(*[F.bool_and(name).alias(name) for name in check_cols])
        .select("publisher_id", F.explode(faults).alias("fault"))
    )
