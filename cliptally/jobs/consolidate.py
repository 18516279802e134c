"""Consolidate archived snapshot documents from multiple subscribers.

Each subscriber processed separate traffic, and its latest document holds its running totals.
"""

from pyspark.sql import DataFrame

from cliptally.jobs import snapshot
from cliptally.operators import archive
from cliptally.schemas import (
    CLIP_PAIR_SCHEMA,
    COUNTRY_COUNT_SCHEMA,
    LONG,
    PUBLISHER_TIME_SCHEMA,
    build_schema,
)
from cliptally.sources.versioned import Draft, Table, Version, VersionedOutput

PUBLISHERS = Table(
    "publishers",
    build_schema(PUBLISHER_TIME_SCHEMA, unique_clips_count=LONG, subscribers=LONG),
)
CLIPS = Table("clips", CLIP_PAIR_SCHEMA)
COUNTRIES = Table("countries", build_schema(COUNTRY_COUNT_SCHEMA, subscribers=LONG))
MERGED_SUBSCRIBERS = Table(
    "taken_over", build_schema(subscriber_id=LONG, snapshot_id=LONG), appends=True
)


def merge_subscriber_snapshots(
    archived: DataFrame, step_id: str, location: str
) -> DataFrame:
    """Merge each subscriber's latest document into keyed tables and return them as one flat table.

    Intended for subscribers that are still active: each step overwrites the previous result.
    """
    output = VersionedOutput(archived.sparkSession, location)
    latest = archive.get_latest_documents(archived)

    def populate_draft(draft: Draft) -> None:
        written = draft.write_all(
            {
                CLIPS: archive.distinct_clip_pairs(latest),
                COUNTRIES: archive.merge_countries(latest),
            }
        )
        draft.write(PUBLISHERS, archive.merge_publishers(latest, written[CLIPS]))

    version = output.commit(step_id, populate_draft)
    merged = snapshot.union_by_grain(
        output.read(PUBLISHERS, version), output.read(COUNTRIES, version)
    )
    return merged.select(
        "grain",
        "id",
        "daynight",
        "viewable_time",
        "unique_clips_count",
        "count",
        "subscribers",
    )


def merge_retired_subscribers(
    archived: DataFrame, step_id: str, location: str
) -> Version:
    """Merge each retired subscriber's totals into the snapshot at `location` exactly once.

    `MERGED_SUBSCRIBERS` tracks them, so later steps can safely include them in their input. Raises
    `ValueError` if a merged subscriber has since written another document (so it was not retired),
    or if a step id is reused with new subscribers.

    Documents have no event counts. The version therefore records that the snapshot's counts and
    top publishers exclude this traffic, and `SnapshotStore.rows` names its columns accordingly.
    """
    store = snapshot.SnapshotStore(archived.sparkSession, location)
    latest = archive.get_latest_documents(archived)
    unmerged = latest.select(MERGED_SUBSCRIBERS.schema.names).subtract(
        store.read(MERGED_SUBSCRIBERS)
    )
    if store.version_of(step_id) and not unmerged.isEmpty():
        raise ValueError(
            f"the step {step_id!r} took over other documents; choose a new step id"
        )

    def populate_draft(draft: Draft) -> None:
        new_subscribers = draft.write(MERGED_SUBSCRIBERS, unmerged)
        if conflict := new_subscribers.join(
            draft.read(MERGED_SUBSCRIBERS), "subscriber_id", "left_semi"
        ).first():
            raise ValueError(
                f"subscriber {conflict.subscriber_id} was taken over from another document"
            )
        documents = archived.join(new_subscribers, "snapshot_id", "left_semi")
        store.advance(draft, archive.document_totals(documents))
        draft.settings[snapshot.COUNTS_SINCE_TAKEOVER] = True

    return store.commit(step_id, populate_draft)
