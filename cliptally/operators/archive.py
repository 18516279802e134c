"""Read, validate and compare snapshot documents written by subscribers.

Archived documents may contain null fields, null or duplicate entries and stale counts, so they are
treated as untrusted input. Each document is one row and is processed within it where possible.
"""

from collections.abc import Callable, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from cliptally.functions.lists import (
    distinct_non_null,
    join_with_commas,
    or_empty,
    pair_key,
    distinct_size,
)
from cliptally.functions.numbers import finite_or_null
from cliptally.operators import merge, ranking, statistics
from cliptally.operators.running import compute_running_aggregates_by_key
from cliptally.schemas import (
    DOUBLE,
    INT,
    LONG,
    PUBLISHER_CLIPS_SCHEMA,
    TEXT,
    build_schema,
)

# Nested column path of each of the four lists in a document.
LIST_PATHS = {
    "time": "statistics.viewable_time_sum_per_publisher",
    "leader": "statistics.top_n_publisher_by_count.data",
    "clips": "statistics.unique_clips_count_per_publisher",
    "country": "statistics.clips_count_per_country_day_night",
}
_TOP_PUBLISHERS_TEXT_PATH = "statistics.top_n_publisher_by_count.publishers"

_ENTRY_SCHEMA = build_schema(
    statistic=TEXT,
    position=INT,
    id=TEXT,
    daynight=TEXT,
    viewable_time=DOUBLE,
    count=LONG,
    members=TEXT,
    clips=PUBLISHER_CLIPS_SCHEMA["unique_clips"].dataType,
)


def get_latest_documents(archive: DataFrame) -> DataFrame:
    """Return each subscriber's latest document by `snapshot_id`, aggregating only the ids."""
    latest_ids = archive.groupBy("subscriber_id").agg(
        F.max("snapshot_id").alias("snapshot_id")
    )
    return archive.join(latest_ids.select("snapshot_id"), "snapshot_id", "left_semi")


def list_entries(documents: DataFrame, statistic: str) -> DataFrame:
    """Explode one of the `LIST_PATHS` lists from all documents, dropping entries with null keys."""
    entry = F.col("entry")
    entries = documents.select(F.explode(LIST_PATHS[statistic]).alias("entry"))
    return entries.filter(_entry_key(statistic, entry).isNotNull()).select("entry.*")


def document_entries(documents: DataFrame, keep_cols: Sequence[str]) -> DataFrame:
    """Flatten documents into one row per list entry.

    The columns are (*keep_cols, statistic, position, id, daynight, viewable_time, count, members).
    Null entries are dropped but still occupy a position. Clip lists are deduplicated, stripped of
    nulls and recounted.
    """

    def normalize_entries(statistic: str) -> Column:
        def to_struct(entry: Column, index: Column) -> Column:
            cols = {
                "statistic": statistic,
                "position": index + 1,
                **_entry_columns(statistic, entry),
            }
            fields = [
                F.lit(cols.get(f.name)).cast(f.dataType).alias(f.name)
                for f in _ENTRY_SCHEMA
            ]
            return F.when(entry.isNotNull(), F.struct(*fields))

        return F.transform(_list_column(statistic), to_struct)

    entries = F.concat(*map(normalize_entries, LIST_PATHS))
    derived_cols = {
        "count": F.coalesce("count", F.array_size("clips").cast("long")),
        "members": F.coalesce("members", F.array_join("clips", ",")),
    }
    rows = documents.select(*keep_cols, F.inline(entries)).filter(
        F.col("statistic").isNotNull()
    )
    return rows.withColumns(derived_cols).drop("clips")


def document_totals(documents: DataFrame) -> merge.Parts:
    """Extract the running totals of viewable time, clips and views as state to resume from.

    Documents have no event counts. Their top-N lists cover only ten publishers and one batch.
    """
    clip_publishers = list_entries(documents, "clips").select("publisher_id")
    return merge.Parts(
        publishers=merge.union_by_name(
            list_entries(documents, "time"), clip_publishers
        ),
        pairs=distinct_clip_pairs(documents),
        countries=list_entries(documents, "country"),
    )


def distinct_clip_pairs(documents: DataFrame) -> DataFrame:
    """Return the distinct (publisher_id, clip) pairs across all documents."""
    exploded_clips = statistics.explode_clip_lists(list_entries(documents, "clips"))
    return statistics.clip_pairs(exploded_clips).distinct()


def merge_publishers(documents: DataFrame, clip_pairs: DataFrame) -> DataFrame:
    """(publisher_id, viewable_time, unique_clips_count, subscribers), from one document each.

    Leader lists are cut short, so they cannot be merged and there is no event count.
    """
    publisher_ids = distinct_non_null(
        F.concat(
            _list_column("time")["publisher_id"], _list_column("clips")["publisher_id"]
        )
    )
    return merge.merge_publisher_totals(
        list_entries(documents, "time"),
        merge.build_clip_increments(clip_pairs),
        documents.select(
            F.explode(publisher_ids).alias("publisher_id"),
            F.lit(1).alias("subscribers"),
        ),
    )


def merge_countries(documents: DataFrame) -> DataFrame:
    """(country, daynight, count, subscribers), from one document per subscriber."""
    entries = documents.select("subscriber_id", F.inline(LIST_PATHS["country"]))
    return (
        entries.dropna(subset=["country", "daynight"])
        .groupBy("country", "daynight")
        .agg(
            F.zeroifnull(F.sum("count")).alias("count"),
            F.count_distinct("subscriber_id").alias("subscribers"),
        )
    )


def validate_documents(archive: DataFrame) -> DataFrame:
    """Report missing and inconsistent data for each `snapshot_id`, without a shuffle.

    Entries with a null key are counted once and excluded from the other checks.
    """

    def sum_over_lists(metric: Callable[[str], Column]) -> Column:
        return reduce(add, map(metric, LIST_PATHS))

    def count_null_keys(name: str) -> Column:
        return F.size(_list_column(name)) - F.size(name)

    def count_duplicates(name: str) -> Column:
        return F.size(name) - distinct_size(
            F.transform(name, lambda entry: _entry_key(name, entry))
        )

    def has_count_mismatch(entry: Column) -> Column:
        return ~entry["unique_clips_count"].eqNullSafe(
            distinct_size(entry["unique_clips"])
        )

    rank_keys = F.transform("leader", ranking.rank_key)
    leader_text = F.coalesce(_TOP_PUBLISHERS_TEXT_PATH, F.lit(""))
    return archive.withColumns(
        {name: _entries_with_key(name) for name in LIST_PATHS}
    ).select(
        "snapshot_id",
        sum_over_lists(lambda name: F.col(LIST_PATHS[name]).isNull().cast("int")).alias(
            "missing_lists"
        ),
        sum_over_lists(count_null_keys).cast("long").alias("keyless_entries"),
        sum_over_lists(count_duplicates).alias("repeated_entries"),
        F.size(F.filter("clips", has_count_mismatch))
        .cast("long")
        .alias("wrong_clip_counts"),
        (rank_keys == F.sort_array(rank_keys)).alias("leaders_ranked"),
        (leader_text == join_with_commas(F.col("leader.publisher_id"))).alias(
            "leader_text_matches"
        ),
    )


def diff_documents(archive: DataFrame) -> DataFrame:
    """Count each document's additions and removals relative to the subscriber's previous one.

    Running totals should never decrease, so any removal or drop flags the document as `regressed`.
    """

    def count_difference(left: str, right: str, field: str) -> Column:
        left_values, right_values = (
            or_empty(F.col(side)[field]) for side in (left, right)
        )
        return F.size(F.array_except(left_values, right_values)).cast("long")

    changes = _with_previous_document(archive).select(
        "snapshot_id",
        "subscriber_id",
        "previous_id",
        count_difference("now", "before", "publishers").alias("publishers_added"),
        count_difference("before", "now", "publishers").alias("publishers_lost"),
        count_difference("now", "before", "pairs").alias("pairs_added"),
        count_difference("before", "now", "pairs").alias("pairs_lost"),
        (F.col("now.views") - F.zeroifnull("before.views")).alias("views_change"),
    )
    has_removals = F.col("publishers_lost") + F.col("pairs_lost") > 0
    return changes.withColumn("regressed", has_removals | (F.col("views_change") < 0))


def _with_previous_document(archive: DataFrame) -> DataFrame:
    """Return each document's ids, `previous_id`, contents (`now`) and previous contents (`before`).

    Predecessors are computed from the ids alone. Contents are then joined on the snapshot id
    rather than on the subscriber.
    """
    predecessors = compute_running_aggregates_by_key(
        archive.select(
            "snapshot_id", "subscriber_id", F.col("snapshot_id").alias("previous_id")
        ),
        key="subscriber_id",
        step="snapshot_id",
        aggregates={"previous_id": _max_over},
        include_current=False,
    )
    # Force a sort-merge join: small files can hold large documents, which must not be broadcast.
    contents = archive.select("snapshot_id", _document_contents().alias("now")).hint(
        "merge"
    )
    # Join a subscriber's first document to itself to avoid skew: null keys all go to one task.
    join_key = F.coalesce("previous_id", "snapshot_id")
    return (
        predecessors.withColumn("partner_id", join_key)
        .join(contents, "snapshot_id")
        .join(contents.toDF("partner_id", "before"), "partner_id")
        .withColumn("before", F.when(F.isnotnull("previous_id"), F.col("before")))
    )


def _entry_columns(statistic: str, entry: Column) -> dict[str, Column]:
    """Map an entry from one of the `LIST_PATHS` lists to its output columns."""
    if statistic == "country":
        return {
            "id": entry["country"],
            "daynight": entry["daynight"],
            "count": entry["count"],
        }
    publisher = entry["publisher_id"]
    if statistic == "time":
        return {
            "id": publisher,
            "viewable_time": finite_or_null(entry["viewable_time"]),
        }
    if statistic == "leader":
        return {
            "id": publisher,
            "count": entry["count"],
            "members": F.col(_TOP_PUBLISHERS_TEXT_PATH),
        }
    return {
        "id": publisher,
        "clips": F.sort_array(distinct_non_null(entry["unique_clips"])),
    }


def _document_contents() -> Column:
    """Build a struct of a document's publishers, (publisher, clip) pairs and total views."""

    def to_pair_keys(entry: Column) -> Column:
        clips = or_empty(entry["unique_clips"])
        return F.transform(clips, lambda clip: pair_key(entry["publisher_id"], clip))

    counts = F.array_compact(_list_column("country")["count"])
    views = F.aggregate(
        counts, F.lit(0).cast("long"), lambda total, count: total + count
    )
    return F.struct(
        distinct_non_null(_list_column("time")["publisher_id"]).alias("publishers"),
        distinct_non_null(
            F.flatten(F.transform(_list_column("clips"), to_pair_keys))
        ).alias("pairs"),
        views.alias("views"),
    )


def _max_over(value: Column, over: WindowSpec | None = None) -> Column:
    return F.max(value) if over is None else F.max(value).over(over)


def _list_column(statistic: str) -> Column:
    return or_empty(F.col(LIST_PATHS[statistic]))


def _entry_key(statistic: str, entry: Column) -> Column:
    """Return an entry's key within its list, or null if the entry or any key field is null."""
    if statistic == "country":
        return pair_key(entry["country"], entry["daynight"])
    return entry["publisher_id"]


def _entries_with_key(statistic: str) -> Column:
    return F.filter(
        _list_column(statistic), lambda entry: _entry_key(statistic, entry).isNotNull()
    )
