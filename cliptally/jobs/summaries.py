"""Persisted sketches that are updated incrementally, without rereading earlier events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from cliptally.operators import ranking, sketches, statistics
from cliptally.schemas import BINARY, DATE, INT, TEXT, build_schema
from cliptally.sources.versioned import Draft, Table, Version, VersionedOutput

CLIP_SKETCHES = Table("clip_sketches", build_schema(publisher_id=TEXT, sketch=BINARY))
DAILY_SKETCHES = Table(
    "daily_clip_sketches",
    build_schema(event_date=DATE, publisher_id=TEXT, sketch=BINARY),
    appends=True,
    combine=lambda df: sketches.merge_clip_sketches(df, within=["event_date"]),
)

# The `sketch` struct matches Spark's state schema for `approx_top_k_accumulate`.
FREQUENCIES = Table(
    "publisher_frequencies",
    build_schema(
        sketch=build_schema(
            sketch=BINARY, maxItemsTracked=INT, itemDataType=TEXT, itemDataTypeDDL=TEXT
        ),
        spares=ArrayType(TEXT),
    ),
)


class ClipSummaries(VersionedOutput):
    """Stores one bounded-size sketch of all-time distinct clips per publisher."""

    def add(self, pairs: DataFrame, step: str) -> Version:
        """Update the sketches from rows with `publisher_id` and `clip` columns, such as events."""

        def write_draft(draft: Draft) -> None:
            existing_df = draft.read(CLIP_SKETCHES)
            new_df = sketches.build_clip_sketches(pairs)
            draft.write(
                CLIP_SKETCHES, sketches.merge_clip_sketches(existing_df, new_df)
            )

        return self.commit(step, write_draft)

    def estimates(self) -> DataFrame:
        """Return (publisher_id, estimated_clips) from the latest sketches."""
        estimate = sketches.estimate_distinct_clips(F.col("sketch"))
        return self.read(CLIP_SKETCHES).select("publisher_id", estimate)


class DailyClipSummaries(VersionedOutput):
    """Stores one bounded-size sketch of distinct clips per publisher and UTC date."""

    def add(self, events: DataFrame, step: str) -> Version:
        """Update the sketches from a batch; late-arriving events count toward their event date."""
        daily_df = sketches.build_clip_sketches(
            statistics.prepare_daily_publisher_events(events), ["event_date"]
        )
        return self.commit(step, lambda draft: draft.write(DAILY_SKETCHES, daily_df))

    def estimates(self, days: int = 7) -> DataFrame:
        """Return (publisher_id, event_date, estimated_clips) over a trailing `days`-day window."""
        return sketches.trailing_clip_estimates(self.read(DAILY_SKETCHES), days)


class PublisherFrequencies(VersionedOutput):
    """Stores one fixed-size frequency sketch for estimating the top publishers by event count."""

    def add(
        self, events: DataFrame, step: str, most_leaders: int = sketches.MAX_TOP_N
    ) -> Version:
        """Merge a batch of events into the sketch, unless `step` is already committed.

        `most_leaders` is the largest top N that can be queried and must not change between batches.
        """

        def write_draft(draft: Draft) -> None:
            sketch_dfs = draft.read(FREQUENCIES), sketches.build_frequency_sketches(
                events, most_leaders
            )
            merged_df = sketches.merge_frequency_sketches(
                *sketch_dfs, most_leaders=most_leaders
            )
            draft.write(FREQUENCIES, merged_df)

        return self.commit(step, write_draft, most_leaders=most_leaders)

    def estimates(self, n: int = ranking.DEFAULT_TOP_N) -> DataFrame:
        """Return (leader_rank, publisher_id, estimated_count) from the latest sketch."""
        version = self.latest()
        if n > (most_leaders := version.settings.get("most_leaders", n)):
            raise ValueError(
                f"this summary was made for at most {most_leaders} leaders, not {n}"
            )
        return sketches.estimate_top_publishers(self.read(FREQUENCIES, version), n)
