"""Access to small files on any file system that Spark can read."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


class HadoopFolder:
    """A directory accessed using the session's Hadoop configuration. File names are relative to the directory."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._path_type = getattr(spark.sparkContext._jvm, "org.apache.hadoop.fs.Path")
        self._root = self._path_type(self.path)
        self._files = self._root.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def _at(self, name: str):
        return self._path_type(f"{self.path}/{name}")

    def _glob(self, pattern: str):
        return self._files.globStatus(self._at(pattern)) or []

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        return [_get_relative_path(match, pattern) for match in self._glob(pattern)]

    def find_last(self, pattern: str) -> str | None:
        """Return the last match in sorted order, or None, without fetching the others from the JVM."""
        matches = self._glob(pattern)
        return (
            _get_relative_path(matches[len(matches) - 1], pattern) if matches else None
        )

    def full_path(self, name: str) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self._files.makeQualified(self._at(name)).toString()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._at(name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_text(self, name: str, text: str) -> bool:
        """Create a text file atomically. Return False if the target already exists."""
        temp_path = self._at(f".draft-{uuid.uuid4().hex}")
        target_path = self._at(name)
        stream = self._files.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return not self._files.exists(target_path) and self._files.rename(
            temp_path, target_path
        )

    def publish_folder(self, staging_dir: str, name: str) -> bool:
        """Atomically rename this run's staging directory to `name`. Return False if the target already exists."""
        return not self._files.exists(self._at(name)) and self._files.rename(
            self._at(staging_dir), self._at(name)
        )

    def remove(self, name: str) -> None:
        """Recursively delete a file or directory. Callers must only pass paths they wrote in this run."""
        self._files.delete(self._at(name), True)

    def remove_at_exit(self) -> None:
        """Delete this temporary directory when the application that created it exits."""
        self._files.deleteOnExit(self._root)


def _get_relative_path(file_status, pattern: str) -> str:
    return "/".join(
        file_status.getPath().toString().split("/")[-1 - pattern.count("/") :]
    )
