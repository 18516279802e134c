"""Export statistics as nested documents in Parquet or JSON-lines format."""

import time

from pyspark.sql import DataFrame

from cliptally.jobs import snapshot
from cliptally.operators import documents, merge
from cliptally.sources.tables import write_json, write_table

WRITERS = {"parquet": write_table, "json": write_json}


def export_snapshot(
    source: snapshot.SnapshotStore | DataFrame,
    output: str,
    updated_at: float | None = None,
    piece_size: int = documents.PIECE_SIZE,
    file_format: str = "parquet",
) -> DataFrame:
    """Write a document of arrays and return its chunks.

    The document holds the latest version of a snapshot, or the statistics of an event table.
    `updated_at` is in epoch seconds and defaults to the current time.
    """
    if isinstance(source, snapshot.SnapshotStore):
        totals = merge.union_by_name(*source.parts()).drop("unique_clips_count")
    else:
        totals = merge.aggregate_events(source)
    chunks = documents.build_list_document(
        totals, _timestamp_or_now(updated_at), piece_size
    )
    return WRITERS[file_format](chunks.to(documents.LIST_PIECE_SCHEMA), output)


def export_lookups(
    totals: merge.StoredTotals | merge.Parts,
    output: str,
    updated_at: float | None = None,
    piece_size: int = documents.PIECE_SIZE,
    file_format: str = "parquet",
) -> DataFrame:
    """Write stored totals or a snapshot's `parts` as a document of maps and return its chunks."""
    chunks = documents.build_lookup_document(
        totals, _timestamp_or_now(updated_at), piece_size
    )
    return WRITERS[file_format](chunks.to(documents.LOOKUP_PIECE_SCHEMA), output)


def _timestamp_or_now(updated_at: float | None) -> float:
    return time.time() if updated_at is None else updated_at
