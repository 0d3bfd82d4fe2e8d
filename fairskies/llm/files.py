"""Streaming binary file I/O for Spark tasks, on any file system that Arrow supports."""

import itertools
import uuid
from collections.abc import Callable, Iterable, Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from fairskies.llm.batches import Batches, map_batches
from fairskies.llm.storage import workspace
from fairskies.sources.folders import Folder


def _resolve_path(path: str) -> tuple[FileSystem, str]:
    """Resolve a Hadoop-style path (unescaped, with ``s3a://`` for S3) to an Arrow file system and location."""
    return FileSystem.from_uri(quote(path.replace("s3a://", "s3://", 1), safe=":/@"))


def open_file(path: str) -> pa.NativeFile:
    """Open a file for reading."""
    file_system, location = _resolve_path(path)
    return file_system.open_input_file(location)


def _write_atomically(path: str, content: Iterable[bytes]) -> None:
    file_system, location = _resolve_path(path)
    folder, _, name = location.rpartition("/")
    temp_path = f"{folder}/_{name}.{uuid.uuid4().hex}.draft"
    file_system.create_dir(folder)
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=1 << 20
    ) as stream:
        stream.writelines(content)
    file_system.move(temp_path, location)


def write_files(
    df: DataFrame,
    path: str,
    suffix: str,
    serialize: Callable[[Batches], Iterator[bytes]],
) -> None:
    """Serialize each partition to its own file, then write a ``_SUCCESS`` marker.

    Each file is written atomically, and a retried task overwrites the output of its earlier attempt.

    Raises:
        FileExistsError: The output directory is not empty, so old and new files would be mixed.
    """
    folder = Folder(df.sparkSession, path)
    if folder.last("*"):
        raise FileExistsError(folder.path)
    prefix = folder / "part"

    def write_partition(batches: Batches):
        content = serialize(batches)
        if first_chunk := next(content, None):
            file_path = f"{prefix}-{TaskContext.get().partitionId():08d}{suffix}"
            _write_atomically(file_path, itertools.chain([first_chunk], content))
            yield [[file_path]]

    with workspace(df.sparkSession) as stage:
        stage(map_batches(df, write_partition, "file string"))
    folder.publish_bytes("_SUCCESS", b"")


def list_files(spark: SparkSession, path: str, pattern: str) -> DataFrame:
    """Recursively list the ``path`` of each matching file, balanced across tasks by file size. No content is read."""
    return spark.read.load(
        str(path), "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    ).select("path")
