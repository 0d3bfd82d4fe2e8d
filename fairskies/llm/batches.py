"""Helpers for running vectorized code in Spark tasks on Arrow batches of bounded size."""

import io
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fairskies.session import scratch_path
from fairskies.sources.folders import Folder

# Approximate amount of text processed at a time. This bounds memory usage and keeps the arrays in the CPU cache.
CHUNK_BYTES = 1 << 19

Batches = Iterator[pa.RecordBatch]


@cache
def _add_library_archive(context: SparkContext) -> None:
    package_dir = Path(__file__).resolve().parents[1]
    if not package_dir.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package_dir.rglob("*.py"):
            zip_file.write(source, source.relative_to(package_dir.parent))
    spark = SparkSession.active()
    folder = Folder(spark, scratch_path(spark, "code"))
    name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
    folder.publish_bytes(name, archive.getvalue())
    context.addPyFile(folder / name)


def distribute_library(spark: SparkSession) -> None:
    """Ship this library to the executors. This is a no-op if it was already submitted as an archive."""
    _add_library_archive(spark.sparkContext)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterable[Sequence]], schema: str
) -> DataFrame:
    """Apply ``func`` to the Arrow batches of each partition. It must yield lists of columns in schema order."""
    distribute_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(batches: Batches) -> Batches:
        for columns in func(batches):
            arrays = [
                pa.array(column, field.type)
                for column, field in zip(columns, arrow_schema, strict=True)
            ]
            yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

    return df.mapInArrow(process_partition, schema)


def chunks(batches: Batches, column: str = "text", size: int = CHUNK_BYTES) -> Batches:
    """Split batches at row boundaries into chunks with about ``size`` bytes in ``column``."""
    for batch in batches:
        lengths = (
            pc.binary_length(batch[column]).fill_null(0).to_numpy().astype(np.int64) + 1
        )
        _, starts = np.unique((np.cumsum(lengths) - lengths) // size, return_index=True)
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def rebatch_by_key(batches: Batches, key: str) -> Batches:
    """Rebatch input sorted by ``key`` so that no group spans batches. The caller must bound the group size."""
    pending: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        last_group_start = pc.index(batch[key], batch[key][-1]).as_py()
        if last_group_start or (pending and pending[0][key][0] != batch[key][0]):
            yield pa.concat_batches([*pending, batch.slice(0, last_group_start)])
            pending = []
        pending.append(batch.slice(last_group_start))
    if pending:
        yield pa.concat_batches(pending)
