"""File operations not covered by Spark's readers and writers, for any Hadoop-compatible file system."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import SparkSession

from fairskies.session import Stage, materialize, scratch_path


class Folder:
    """A folder on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark.sparkContext._jvm
        self._hadoop_path = self._jvm.org.apache.hadoop.fs.Path
        location = self._hadoop_path(str(path))
        self._file_system = location.getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )
        self.path = self._file_system.makeQualified(location).toString()

    @classmethod
    @contextmanager
    def temporary(cls, spark: SparkSession) -> Iterator["Folder"]:
        """Yield a uniquely named folder under the shared scratch folder, and delete it on exit."""
        temp_folder = cls(spark, scratch_path(spark, "temporary"))
        try:
            yield temp_folder
        finally:
            temp_folder._file_system.delete(
                temp_folder._hadoop_path(temp_folder.path), True
            )

    def __truediv__(self, relative_path: str) -> str:
        return f"{self.path}/{relative_path}"

    def _at(self, relative_path: str):
        return self._hadoop_path(self / relative_path)

    def exists(self, relative_path: str = ".") -> bool:
        """Return whether a file or folder exists."""
        return self._file_system.exists(self._at(relative_path))

    def glob(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern."""
        matches = self._file_system.globStatus(self._at(pattern)) or []
        return [
            matches[index].getPath().toString()[len(self.path) + 1 :]
            for index in range(len(matches))
        ]

    def last(self, pattern: str) -> str | None:
        """Return the name of the last glob match in sorted order, or None if nothing matches."""
        matches = self._file_system.globStatus(self._at(pattern))
        return matches[-1].getPath().getName() if matches else None

    def size(self) -> int:
        """Return the total size in bytes of all files under the folder."""
        return self._file_system.getContentSummary(self._at(".")).getLength()

    def read_text(self, relative_path: str) -> str:
        """Read a small file as text."""
        stream = self._file_system.open(self._at(relative_path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def publish_bytes(self, relative_path: str, content: bytes) -> None:
        """Write a small file atomically, using a temporary file and a rename."""
        temp_path = f"{relative_path}.{uuid.uuid4().hex}.draft"
        stream = self._file_system.create(self._at(temp_path), False)
        try:
            stream.write(content)
        finally:
            stream.close()
        self.move(temp_path, relative_path)

    def move(self, source: str, target: str) -> None:
        """Rename a file or folder, raising ``FileExistsError`` if the target exists or the rename fails."""
        destination = self._at(target)
        self._file_system.mkdirs(destination.getParent())
        if self.exists(target) or not self._file_system.rename(
            self._at(source), destination
        ):
            raise FileExistsError(self / target)


@contextmanager
def staging(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``materialize`` function for intermediate results, which are deleted on exit."""
    with Folder.temporary(spark) as folder:
        yield partial(materialize, folder=folder.path)
