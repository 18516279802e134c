"""Basic file operations on any file system that Spark can write to."""

import posixpath
import uuid

from pyspark.sql import SparkSession


class Folder:
    """A directory accessed through the Hadoop FileSystem API. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location.rstrip("/")
        self._path_class = spark._jvm.org.apache.hadoop.fs.Path
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path_class(location).getFileSystem(hadoop_conf)

    def path(self, relative_path: str = "") -> str:
        """Return the full path for `relative_path`."""
        return f"{self.location}/{relative_path}" if relative_path else self.location

    def qualified(self) -> str:
        """Return the path with scheme and authority, independent of the default file system."""
        return self._files.makeQualified(self._hadoop_path("")).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI, for non-Hadoop readers."""
        return self._files.makeQualified(self._hadoop_path("")).toUri().toASCIIString()

    def exists(self, relative_path: str = "") -> bool:
        return self._files.exists(self._hadoop_path(relative_path))

    def is_file(self, relative_path: str = "") -> bool:
        return self._files.isFile(self._hadoop_path(relative_path))

    def names(self, relative_path: str = "") -> list[str]:
        """Return the sorted, non-hidden names in a subdirectory, or [] if it does not exist."""
        if not self.exists(relative_path):
            return []
        statuses = self._files.listStatus(self._hadoop_path(relative_path))
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name matching a glob pattern, or None if none match.

        Only that name is fetched from the JVM.
        """
        sorted_statuses = self._files.globStatus(self._hadoop_path(pattern))
        return sorted_statuses[-1].getPath().getName() if sorted_statuses else None

    def make(self, relative_path: str = "") -> None:
        """Create a subdirectory and its parents if they do not exist."""
        if not self._files.mkdirs(self._hadoop_path(relative_path)):
            raise OSError(f"cannot create {self.path(relative_path)}")

    def read_text(self, relative_path: str) -> str:
        stream = self._files.open(self._hadoop_path(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, relative_path: str, text: str) -> None:
        """Atomically write `text` to a new file. An existing file is never overwritten."""
        temp_path = posixpath.join(
            posixpath.dirname(relative_path), f"_unfinished-{uuid.uuid4().hex}"
        )
        stream = self._files.create(self._hadoop_path(temp_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def move(self, source_path: str, target_path: str) -> None:
        """Atomically rename a file. An existing file is never overwritten."""
        paths = self._hadoop_path(source_path), self._hadoop_path(target_path)
        if self.exists(target_path) or not self._files.rename(*paths):
            raise FileExistsError(
                f"{self.path(target_path)} was written by another job"
            )

    def _hadoop_path(self, relative_path: str):
        return self._path_class(self.path(relative_path))
