"""Incrementally load JSON-lines event files into a typed table, each file exactly once.

Files are identified by full path and must not be modified after delivery: a batch load fails if a
previously loaded file has a different size, and a stream does not reread it.
"""

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cliptally.operators import messages
from cliptally.operators.merge import union_by_name
from cliptally.schemas import EVENT_SCHEMA, LONG, TEXT, build_schema
from cliptally.sources.events import read_event_lines
from cliptally.sources.versioned import Draft, Table, Version, VersionedOutput

FILES = Table(
    "files", build_schema(file_path=TEXT, file_size=LONG, lines=LONG), appends=True
)
EVENTS = Table(
    messages.ACCEPTED,
    build_schema(build_schema(file_name=TEXT), EVENT_SCHEMA),
    appends=True,
)
QUARANTINE = Table(
    messages.REJECTED, build_schema(file_name=TEXT, rejected_line=TEXT), appends=True
)


class IngestedEvents(VersionedOutput):
    """Versioned store of ingested events, quarantined lines and source file metadata."""

    def add_folder(self, folder: str) -> Version:
        """Load the JSON-lines files in a folder, skipping files that are already loaded."""
        return self.add_lines(read_event_lines(self.spark, folder))

    def add_lines(self, lines: DataFrame) -> Version:
        """Load (file_name, line) rows, skipping files that are already loaded.

        If the rows have no `file_path` and `file_size`, the file name is used as the path.
        """
        if "file_path" not in lines.columns:
            file_metadata = {
                "file_path": F.col("file_name"),
                "file_size": F.lit(None).cast("long"),
            }
            lines = lines.withColumns(file_metadata)
        return self.commit(uuid.uuid4().hex, lambda draft: add_lines(draft, lines))

    def rows(self) -> DataFrame:
        """Return (file_name, status, event fields, rejected_line) for every line loaded so far."""
        version = self.latest()
        dfs = [
            self.read(table, version).withColumn("status", F.lit(table.name))
            for table in (EVENTS, QUARANTINE)
        ]
        return union_by_name(*dfs).select(
            "file_name", "status", *EVENT_SCHEMA.names, "rejected_line"
        )


def add_lines(draft: Draft, lines: DataFrame) -> None:
    """Populate the draft with lines from files that have not been loaded yet.

    Lines are joined against the small set of new files rather than the growing list of all files.
    """
    input_files = lines.groupBy("file_path", "file_size").agg(
        F.count("*").alias("lines")
    )
    if (loaded_files := draft.read_if_any(FILES)) is None:
        draft.write(FILES, input_files)
    else:
        new_files = draft.write(FILES, input_files.subtract(loaded_files))
        if modified_file := loaded_files.join(
            new_files, "file_path", "left_semi"
        ).first():
            raise ValueError(
                f"{modified_file.file_path} has changed since it was loaded"
            )
        lines = lines.join(new_files, "file_path", "left_semi")
    draft.write_split(messages.decode_lines(lines), "status", [EVENTS, QUARANTINE])
