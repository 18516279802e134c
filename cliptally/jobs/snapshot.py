"""Incremental snapshot of the four all-time statistics, with one consistent version per step.

A step never rereads earlier events. Distinct clips are stored as (publisher, clip) rows bucketed by
that pair, so a batch step finds and appends only the new pairs without shuffling the existing ones.
`PUBLISHERS` and `COUNTRIES` hold the batch totals, and `STREAMED` holds the subscriber's totals.
Storing them separately lets batch and streaming update independently; they are summed on read.

Each version's notes contain `leaders` (id and count, in rank order), `publishers` (their ids,
comma-separated) and `last_update_timestamp`, so a dashboard can show them without Spark.
"""

import time

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.functions.literals import typed_literal
from cliptally.operators import merge, messages, ranking
from cliptally.schemas import (
    CLIP_PAIR_SCHEMA,
    COUNTRY_COUNT_SCHEMA,
    LONG,
    PUBLISHER_TIME_SCHEMA,
    TEXT,
    build_schema,
)
from cliptally.sources.scratch import materialize
from cliptally.sources.versioned import Draft, Table, Version, VersionedOutput

# Persistent setting: some traffic was imported without event counts, so counts and ranks omit it.
COUNTS_SINCE_TAKEOVER = "counts_since_takeover"

_PUBLISHER_TOTALS = build_schema(
    PUBLISHER_TIME_SCHEMA, count=LONG, unique_clips_count=LONG
)


def _merge_streamed_updates(rows: DataFrame) -> DataFrame:
    """Keep the latest viewable time and count for each key, and sum its clip count increments."""
    return rows.groupBy("publisher_id", "country", "daynight").agg(
        *(
            F.max_by(col_name, "as_of_version").alias(col_name)
            for col_name in ("viewable_time", "count")
        ),
        F.sum("unique_clips_count").alias("unique_clips_count"),
        F.max("as_of_version").alias("as_of_version"),
    )


PUBLISHERS = Table(
    "publishers", _PUBLISHER_TOTALS, appends=True, combine=merge.merge_publisher_totals
)
COUNTRIES = Table(
    "countries", COUNTRY_COUNT_SCHEMA, appends=True, combine=merge.merge_country_counts
)
STREAMED = Table(
    "streamed",
    build_schema(_PUBLISHER_TOTALS, country=TEXT, daynight=TEXT, as_of_version=LONG),
    appends=True,
    combine=_merge_streamed_updates,
)
CLIPS = Table(
    "clips", CLIP_PAIR_SCHEMA, appends=True, bucketed_by=tuple(CLIP_PAIR_SCHEMA.names)
)
REJECTS = Table(
    "rejected_messages", build_schema(message_id=LONG, rejected_text=TEXT), appends=True
)


class SnapshotStore(VersionedOutput):
    """Versioned snapshot storage. Missing state reads as empty; unreadable state fails the job."""

    def add_events(
        self,
        events: DataFrame,
        step: str,
        zone: str = "UTC",
        updated_at: float | None = None,
    ) -> Version:
        """Merge a batch of events into a new version, unless `step` is already committed.

        The events are read once. `zone` is the time zone used to classify them as day or night,
        and `updated_at` defaults to the current time.
        """

        def write_draft(draft: Draft) -> None:
            aggregated_df = materialize(merge.aggregate_events(events, zone), "batch")
            self.advance(draft, merge.Parts.of_reduced(aggregated_df), updated_at)

        return self.commit(step, write_draft, zone=zone)

    def add_stored_totals(
        self, stored: merge.StoredTotals, step: str = "stored-totals"
    ) -> Version:
        """Merge externally stored totals into the snapshot. Idempotent for a given `step`."""
        return self.commit(
            step, lambda draft: self.advance(draft, merge.Parts.of_stored(stored))
        )

    def recover_rejects(self, step: str, zone: str = "UTC") -> Version:
        """Repair rejected messages where possible and merge their events into the snapshot.

        Repaired messages are removed from the rejects in the same commit to avoid double counting.
        """

        def write_draft(draft: Draft) -> None:
            retried_df = messages.repair_rejects(draft.read(REJECTS))
            aggregated_df = materialize(aggregate_messages(retried_df, zone), "batch")
            draft.clear(REJECTS)
            draft.write(REJECTS, aggregated_df.filter(messages.is_reject()))
            self.advance(draft, merge.Parts.of_reduced(aggregated_df))

        return self.commit(step, write_draft, zone=zone)

    def advance(
        self, draft: Draft, increment: merge.Parts, updated_at: float | None = None
    ) -> None:
        """Write the previous version plus `increment` to `draft` and recompute the leaderboard."""
        with draft.read_bucketed(CLIPS) as existing_pairs:
            new_pairs = draft.write(
                CLIPS, merge.find_new_clip_pairs(increment.pairs, existing_pairs)
            )
        totals = {
            PUBLISHERS: merge.merge_publisher_totals(
                draft.read(PUBLISHERS),
                increment.publishers,
                merge.build_clip_increments(new_pairs),
            ),
            COUNTRIES: merge.merge_country_counts(
                draft.read(COUNTRIES), increment.countries
            ),
        }
        for table in totals:
            draft.clear(table)
        draft.write_all(totals)
        note_leaders(
            draft,
            ranking.collect_leaderboard(self.publishers(draft.so_far())),
            updated_at,
        )

    def publishers(self, version: Version) -> DataFrame:
        """(publisher_id, viewable_time, count, unique_clips_count) of every publisher."""
        return self._with_streamed(PUBLISHERS, version)

    def countries(self, version: Version) -> DataFrame:
        """(country, daynight, count) of every country and label."""
        return self._with_streamed(COUNTRIES, version)

    def parts(self, version: Version | None = None) -> merge.Parts:
        """Return the publisher, clip and country tables of a version (the latest by default)."""
        version = version or self.latest()
        return merge.Parts(
            self.publishers(version), self.read(CLIPS, version), self.countries(version)
        )

    def rows(self, version: Version | None = None) -> DataFrame:
        """Return a version as a flat table with one row per publisher and per (country, daynight).

        After a takeover, all-time publisher counts and ranks are unavailable: `count` is null, and
        `count_since_takeover` and `rank_since_takeover` replace `leader_rank`.
        """
        version = version or self.latest()
        leader_ids = list(get_leaderboard(version))
        position = F.array_position(
            typed_literal(leader_ids, "array<string>"), F.col("publisher_id")
        )
        publishers = self.publishers(version)
        rank = F.nullifzero(position).cast("int")
        if version.settings.get(COUNTS_SINCE_TAKEOVER):
            takeover_columns = {
                "count_since_takeover": F.col("count"),
                "rank_since_takeover": rank,
            }
            publishers = publishers.withColumns(
                takeover_columns | {"count": F.lit(None).cast("long")}
            )
        else:
            publishers = publishers.withColumn("leader_rank", rank)
        return union_by_grain(publishers, self.countries(version))

    def _with_streamed(self, table: Table, version: Version) -> DataFrame:
        totals_df = self.read(table, version)
        if STREAMED.name in version.folders:
            totals_df = table.combine(
                totals_df, self.read(STREAMED, version).select(table.schema.names)
            )
        return totals_df


def apply_batch(
    events: DataFrame, step: str, location: str, zone: str = "UTC"
) -> DataFrame:
    """Merge a batch into the snapshot at `location` and return the rows of that step's version.

    Creates the initial snapshot if the location has no state. Rerunning a step is a no-op.
    """
    store = SnapshotStore(events.sparkSession, location)
    return store.rows(store.add_events(events, step, zone))


def get_top_publishers(version: Version) -> list[dict]:
    """Return the `publisher_id` and `count` of the top publishers, in rank order."""
    return version.notes.get("leaders", [])


def get_leaderboard(version: Version) -> ranking.Leaderboard:
    """Return a version's top publishers as a mapping of id to count, in rank order."""
    return {
        leader["publisher_id"]: leader["count"]
        for leader in get_top_publishers(version)
    }


def note_leaders(
    draft: Draft, board: ranking.Leaderboard, updated_at: float | None = None
) -> None:
    """Record the leaderboard and update timestamp in the draft's notes."""
    draft.notes.update(
        leaders=[
            {"publisher_id": publisher, "count": count}
            for publisher, count in board.items()
        ],
        publishers=",".join(board),
        last_update_timestamp=time.time() if updated_at is None else updated_at,
    )


def aggregate_messages(
    messages_df: DataFrame, zone: str, within: tuple[str, ...] = ()
) -> DataFrame:
    """Unpack messages and apply `merge.aggregate_events`, keeping one row per rejected message."""
    rejected_id = F.when(messages.is_reject(), F.col("message_id"))
    unpacked_df = messages.unpack_messages(messages_df).withColumn(
        "message_id", rejected_id
    )
    return merge.aggregate_events(unpacked_df, zone, [*within, *REJECTS.schema.names])


def union_by_grain(publishers: DataFrame, countries: DataFrame) -> DataFrame:
    """Union publisher and country rows into one table keyed by (grain, id, daynight)."""
    return merge.union_by_name(
        publishers.selectExpr(
            "'publisher' AS grain", "publisher_id AS id", "'all' AS daynight", "*"
        ),
        countries.selectExpr("'country' AS grain", "country AS id", "*"),
    ).drop("publisher_id", "country")
