"""Versioned output tables that are committed together atomically.

Plain Parquet cannot be replaced atomically, so every step writes to new folders and then publishes
a small manifest that lists the folders making up the new version::

    clips/version=000000002/attempt=w5f0c1a9e/part-*.parquet
    _versions/000000002.json
    _steps/<digest of the step id>/2

Readers use the latest manifest and so never see a partial write. Nothing is overwritten or deleted,
and a version shares unchanged folders with the previous one. `_steps` indexes the versions that
each step attempted to commit, so a retried step is detected without scanning every manifest.
Each location supports only one writer at a time.
"""

import hashlib
import json
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import AbstractContextManager
from dataclasses import asdict, dataclass, field, replace
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cliptally.schemas import TEXT, build_schema
from cliptally.sources.bucketed import read_bucketed, write_bucketed
from cliptally.sources.filesystem import Folder
from cliptally.sources.scratch import get_state_partition_count
from cliptally.sources.tables import read_parquet, run_concurrently

# Compact once this many folders cover the same number of steps. A table appended to every few
# seconds then stays at a few dozen folders, while each row is rewritten only a handful of times.
FOLDERS_PER_REWRITE = 16

_UNPARTITIONED = ""


@dataclass(frozen=True, eq=False)
class Table:
    """Definition of a table in a versioned output, optionally partitioned by one column.

    By default a write overwrites the table, or only the affected partitions. With `appends`, rows
    are appended instead, and the optional `combine` function merges rows from multiple steps into
    one per key. A table can be joined on its `bucketed_by` columns without being shuffled.
    """

    name: str
    schema: StructType
    partition: str | None = None
    appends: bool = False
    combine: Callable[..., DataFrame] | None = None
    bucketed_by: tuple[str, ...] = ()


class StagedSlices(NamedTuple):
    """Rows staged for upcoming steps to append to a table, with one folder per step."""

    table: Table
    folders: dict[str, str]
    rows: DataFrame


@dataclass(frozen=True)
class Version:
    """Manifest of a committed step. Version 0 is the empty state before the first commit.

    `folders` is a nested mapping of table -> partition -> data folder (oldest first) -> number of
    steps covered by that folder. `notes` holds metadata for this commit, and `settings` holds
    values that later steps inherit.
    """

    number: int = 0
    step: str | None = None
    notes: dict = field(default_factory=dict)
    settings: dict = field(default_factory=dict)
    folders: dict[str, dict[str, dict[str, int]]] = field(default_factory=dict)


class VersionedOutput:
    """Reads and commits versions of the tables at one location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)
        self._newest_known = 0

    def latest(self) -> Version:
        """Return the latest committed version, using exponential search to avoid a file listing."""
        if self._newest_known == 0 and not self.root.exists(_record_path(1)):
            # Either nothing has been committed yet or the oldest manifests have been expired.
            latest_manifest = self.root.last_name("_versions/[0-9]*.json") or "0"
            self._newest_known = int(latest_manifest.removesuffix(".json"))
        stride = 1
        while stride:
            if self.root.exists(_record_path(self._newest_known + stride)):
                self._newest_known += stride
                stride *= 2
            else:
                stride //= 2
        return self.version(self._newest_known)

    def version(self, number: int) -> Version:
        """Load the version with the given number, which must exist."""
        if number == 0:
            return Version()
        return Version(**json.loads(self.root.read_text(_record_path(number))))

    def version_of(self, step: str) -> Version | None:
        """Return the version committed by `step`, or None if it has not committed."""
        attempted_numbers = map(int, self.root.names(_attempts_path(step)))
        versions = (
            self.version(n)
            for n in attempted_numbers
            if self.root.exists(_record_path(n))
        )
        return next((version for version in versions if version.step == step), None)

    def commit(
        self,
        step: str,
        write_tables: Callable[["Draft"], object],
        **settings: str | int,
    ) -> Version:
        """Build the next version with `write_tables` and publish it. Idempotent per `step`.

        `settings` determine how the stored values are interpreted, such as the time zone.
        A step that would change an existing setting is rejected.
        """
        if committed := self.version_of(step):
            return committed
        draft = self.draft(**settings)
        write_tables(draft)
        version = replace(draft.so_far(), step=step)
        self.root.make(f"{_attempts_path(step)}/{version.number}")
        self.root.publish_text(
            _record_path(version.number), json.dumps(asdict(version))
        )
        return version

    def draft(self, **settings: str | int) -> "Draft":
        """Start the next version with these settings. Readers cannot see it until it is committed."""
        previous = self.latest()
        if any(
            previous.settings.get(name, value) != value
            for name, value in settings.items()
        ):
            raise ValueError(
                f"this output is kept with {previous.settings}, not with {settings}"
            )
        return Draft(self, previous, settings)

    def read(
        self,
        table: Table,
        version: Version | None = None,
        partitions: Iterable[str] | None = None,
    ) -> DataFrame:
        """Read a table as of `version` (default: latest), optionally limited to `partitions`."""
        partition_folders = (version or self.latest()).folders.get(table.name, {})
        selected = [
            partition_folders.get(name, {})
            for name in (partition_folders if partitions is None else partitions)
        ]
        df = self.read_folders(
            table, [name for folders in selected for name in folders]
        )
        needs_merge = any(len(folders) > 1 for folders in selected)
        return table.combine(df) if table.combine and needs_merge else df

    def read_since(
        self, table: Table, base_version: Version, version: Version
    ) -> DataFrame:
        """Read rows appended after `base_version`, plus any older rows compacted with them."""
        new_folders = _data_folders([version], table) - _data_folders(
            [base_version], table
        )
        return self.read_folders(table, sorted(new_folders))

    def read_folders(self, table: Table, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders of a table without merging their rows."""
        read_options = (
            {"basePath": self.root.path(table.name)} if table.partition else {}
        )
        return read_parquet(
            self.spark, table.schema, *map(self.root.path, folders), **read_options
        )

    def superseded_folders(self, versions_to_retain: int) -> list[str]:
        """List folders that no retained version references, including those of failed steps."""
        if versions_to_retain < 1:
            raise ValueError("the newest version is always kept")
        latest_number = self.latest().number
        referenced = _data_folders(
            map(self.version, range(latest_number + 1)[-versions_to_retain:])
        )
        unreferenced = []
        for folder in set(self._written_folders(latest_number)) - referenced:
            partitions = {f"{folder}/{name}" for name in self.root.names(folder)}
            unreferenced += (
                partitions - referenced if partitions & referenced else [folder]
            )
        return sorted(map(self.root.path, unreferenced))

    def _written_folders(self, max_version: int) -> Iterator[str]:
        """Yield all attempt folders up to `max_version`; a later attempt may still be running."""
        for table in self.root.names():
            for version in self.root.names(table):
                prefix, _, number = version.partition("=")
                if prefix == "version" and int(number) <= max_version:
                    parent = f"{table}/{version}"
                    yield from (
                        f"{parent}/{attempt}" for attempt in self.root.names(parent)
                    )


class Draft:
    """An uncommitted version being written by a step. Unwritten tables carry over unchanged."""

    def __init__(self, output: VersionedOutput, previous: Version, settings: dict):
        self.previous = previous
        self.number = previous.number + 1
        self.notes: dict = {}
        self.settings = previous.settings | settings
        self.folders = dict(previous.folders)
        self._output = output

    def so_far(self) -> Version:
        """Return a `Version` reflecting the draft's writes so far."""
        return Version(self.number, None, self.notes, self.settings, self.folders)

    def buckets(self) -> int:
        """Return the bucket count for this output's tables, which is fixed on first use."""
        return self.settings.setdefault(
            "buckets", get_state_partition_count(self._output.spark)
        )

    def read(self, table: Table, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read a table as of the previous version."""
        return self._output.read(table, self.previous, partitions)

    def read_if_any(
        self, table: Table, partitions: Iterable[str] | None = None
    ) -> DataFrame | None:
        """Like `read`, but return None if the previous version does not have the table."""
        return (
            self.read(table, partitions)
            if self.previous.folders.get(table.name)
            else None
        )

    def read_bucketed(self, table: Table) -> AbstractContextManager[DataFrame]:
        """Like `read`, but within this context a join on the bucket columns needs no shuffle."""
        spark = self._output.spark
        root = self._output.root
        locations = sorted(map(root.path, _data_folders([self.previous], table)))
        return read_bucketed(
            spark, table.schema, locations, table.bucketed_by, self.buckets()
        )

    def write(self, table: Table, df: DataFrame) -> DataFrame:
        """Write `df` to a table and return it read back from storage, to avoid recomputation."""
        new_folders = self._save(table, df)
        self._include(table, new_folders)
        return self._output.read_folders(table, list(new_folders.values()))

    def write_all(self, table_dfs: Mapping[Table, DataFrame]) -> dict[Table, DataFrame]:
        """Call `write` concurrently for several independent tables."""
        writes = [partial(self.write, table, df) for table, df in table_dfs.items()]
        return dict(zip(table_dfs, run_concurrently(self._output.spark, *writes)))

    def write_split(self, df: DataFrame, column: str, tables: Sequence[Table]) -> None:
        """Write several tables in one pass, routing each row to the table named in `column`."""
        folder = self._new_folder(f"by_{column}")
        df.write.partitionBy(column).parquet(self._output.root.path(folder))
        new_folders = self._partitions(folder)
        for table in tables:
            table_folder = new_folders.get(table.name)
            self._include(table, {_UNPARTITIONED: table_folder} if table_folder else {})

    def write_ahead(
        self, table: Table, df: DataFrame, column: str, steps: int
    ) -> StagedSlices:
        """Stage rows for `steps` steps in one job; the string `column` gives each row's step."""
        staging_table = replace(
            table, schema=build_schema(table.schema, **{column: TEXT}), partition=column
        )
        folders = self._save(staging_table, df, last_step=self.number + steps - 1)
        return StagedSlices(
            table,
            folders,
            self._output.read_folders(staging_table, list(folders.values())),
        )

    def add_slice(self, slices: StagedSlices, step: str) -> None:
        """Append the rows that `write_ahead` staged for `step`, if any."""
        if step in slices.folders:
            self._include(slices.table, {_UNPARTITIONED: slices.folders[step]})

    def clear(self, table: Table) -> None:
        """Truncate a table in this draft. Earlier versions are unaffected."""
        self.folders.pop(table.name, None)

    def _save(
        self, table: Table, df: DataFrame, last_step: int | None = None
    ) -> dict[str, str]:
        """Write `df` to a new folder and return the data folder of each partition."""
        folder = self._new_folder(table.name, last_step)
        df = df.to(table.schema)
        location = self._output.root.path(folder)
        if table.bucketed_by:
            write_bucketed(
                df, location, table.bucketed_by, self.buckets(), table.partition
            )
        else:
            df.write.parquet(location, partitionBy=table.partition)
        return self._partitions(folder) if table.partition else {_UNPARTITIONED: folder}

    def _include(self, table: Table, new_folders: Mapping[str, str]) -> None:
        """Register new folders in the draft, appending to or replacing the existing ones."""
        partition_folders = (
            dict(self.folders.get(table.name, {}))
            if table.appends or table.partition
            else {}
        )
        for partition, folder in new_folders.items():
            existing_folders = (
                partition_folders.get(partition, {}) if table.appends else {}
            )
            partition_folders[partition] = self._compact(
                table, {**existing_folders, folder: 1}
            )
        self.folders[table.name] = partition_folders

    def _compact(self, table: Table, folders: dict[str, int]) -> dict[str, int]:
        """Compact the newest folders into one whenever enough of them have the same step count."""
        candidates = list(folders)[-FOLDERS_PER_REWRITE:]
        if (
            len(candidates) < FOLDERS_PER_REWRITE
            or folders[candidates[0]] != folders[candidates[-1]]
        ):
            return folders
        df = self._output.read_folders(table, candidates)
        (compacted,) = self._save(
            table, table.combine(df) if table.combine else df
        ).values()
        remaining = {
            name: steps for name, steps in folders.items() if name not in candidates
        }
        return self._compact(
            table, {**remaining, compacted: sum(folders[name] for name in candidates)}
        )

    def _new_folder(self, name: str, number: int | None = None) -> str:
        # The "w" prefix stops Spark from inferring a numeric type for an id such as 1e999999.
        return f"{name}/version={number or self.number:09d}/attempt=w{uuid.uuid4().hex[:8]}"

    def _partitions(self, folder: str) -> dict[str, str]:
        names = self._output.root.names(folder)
        return {name.partition("=")[2]: f"{folder}/{name}" for name in names}


def _data_folders(
    versions: Iterable[Version], table_filter: Table | None = None
) -> set[str]:
    return {
        folder
        for version in versions
        for table, partitions in version.folders.items()
        if table_filter is None or table == table_filter.name
        for folders in partitions.values()
        for folder in folders
    }


def _record_path(number: int) -> str:
    return f"_versions/{number:09d}.json"


def _attempts_path(step: str) -> str:
    return f"_steps/{hashlib.sha256(step.encode()).hexdigest()}"
