"""File system operations that Spark's readers and writers do not provide."""

from __future__ import annotations

import uuid
from functools import cached_property

from pyspark.sql import SparkSession


class Location:
    """A file or folder on any file system accessible through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    @property
    def name(self) -> str:
        return self.path.rpartition("/")[2]

    def with_suffix(self, suffix: str) -> Location:
        """Return a sibling location with ``suffix`` appended to the name."""
        return Location(self.spark, self.path + suffix)

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> Location:
        """Return this location as a fully qualified path, including its scheme."""
        return Location(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def make_folder(self) -> None:
        self.file_system.mkdirs(self.hadoop_path)

    def glob(self, pattern: str) -> list[str]:
        """Return the matching paths relative to this folder, in ascending order."""
        depth = pattern.count("/") + 1
        paths = (match.getPath().toString() for match in self._matches(pattern))
        return ["/".join(path.split("/")[-depth:]) for path in paths]

    def count(self, pattern: str) -> int:
        """Count the paths under this folder that match the pattern."""
        return len(self._matches(pattern))

    def last(self, pattern: str) -> Location | None:
        """Return the matching child whose name sorts last, or ``None`` if nothing matches."""
        matches = self._matches(pattern)
        return self / matches[-1].getPath().getName() if len(matches) else None

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file, failing if it already exists."""
        temp_file = self.with_suffix(f".{uuid.uuid4().hex}.draft")
        stream = self.file_system.create(temp_file.hadoop_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        temp_file.move_to(self)

    def move_to(self, target: Location) -> None:
        if target.exists():
            raise FileExistsError(target.path)
        if not self.file_system.rename(self.hadoop_path, target.hadoop_path):
            raise OSError(f"could not move {self.path} to {target.path}")

    def _matches(self, pattern: str):
        return self.file_system.globStatus((self / pattern).hadoop_path) or []
