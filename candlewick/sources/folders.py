"""Utilities for small metadata files on any file system accessible to the Spark session."""

import json
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from candlewick.session import new_scratch_folder


class Location:
    """A file or directory, accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._to_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._to_path(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def make_new_folder(self) -> None:
        """Create the directory, failing if it exists so that new output never mixes with old files."""
        if self.exists():
            raise FileExistsError(self._path.toString())
        self.make_folder()

    def absolute(self) -> str:
        """Return the fully qualified path, including the scheme that executors need."""
        return self._system.makeQualified(self._path).toString()

    def depth(self) -> int:
        """Return the number of segments in the absolute path."""
        return self._system.makeQualified(self._path).depth()

    def size(self) -> int:
        """Return the size in bytes of the file, or of all files under the directory."""
        return self._system.getContentSummary(self._path).getLength()

    def names(self, pattern: str) -> list[str]:
        """List the names in this directory that match a glob pattern."""
        matches = self._system.globStatus(self._to_path(self._path, pattern))
        return [match.getPath().getName() for match in matches or ()]

    def last_name(self, pattern: str) -> str | None:
        """Return the lexicographically last name in this directory that matches a glob pattern."""
        matches = self._system.globStatus(self._to_path(self._path, pattern))
        return matches[len(matches) - 1].getPath().getName() if matches else None

    def read_text(self) -> str:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Create the file atomically. Never overwrites an existing file."""
        temp_path = self._to_path(self._path.getParent(), f".{uuid.uuid4().hex}.draft")
        stream = self._system.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._system.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())


@contextmanager
def work_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a shared temporary directory for large intermediate files, and delete it on exit."""
    path = new_scratch_folder(spark)
    folder = Location(spark, path)
    folder.make_new_folder()
    try:
        yield path
    finally:
        folder._system.delete(folder._path, True)


class VersionedDocument:
    """A JSON document stored as immutable numbered versions, of which the highest is current."""

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._folder = folder

    def latest(self) -> tuple[int, Any]:
        """Return the latest version number and content, or `(0, None)` if there is no version."""
        file_name = Location(self._spark, self._folder).last_name("[0-9]*.json")
        if file_name is None:
            return 0, None
        text = Location(self._spark, f"{self._folder}/{file_name}").read_text()
        return int(file_name.removesuffix(".json")), json.loads(text)

    def stream(self, schema: str) -> DataFrame:
        """Return a streaming DataFrame with one row per published version."""
        Location(self._spark, self._folder).make_folder()
        # By default, Spark skips files that are over a week older than the newest one.
        return self._spark.readStream.option("maxFileAge", "36500d").json(
            self._folder, schema
        )

    def publish(self, version: int, content: Any) -> None:
        """Publish `version`. Raises `FileExistsError` if another writer published it first."""
        Location(self._spark, f"{self._folder}/{version:010d}.json").create_text(
            json.dumps(content)
        )
