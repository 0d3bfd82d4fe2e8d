"""Disk-efficient materialization of corpus-scale intermediate results, so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from fairskies.session import Stage, scratch_path
from fairskies.sources.folders import Folder

_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
# Keep row groups small: a single row can reach a megabyte, and readers load a whole row group into memory.
_PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 << 20),
    "parquet.page.size.row.check.min": "4",
}


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count. Passing it explicitly stops AQE from coalescing compute-heavy partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def store(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialize a DataFrame as compressed Parquet in shared storage, clean up its shuffle files, and read it back."""
    spark = rows.sparkSession
    path = f"{folder}/{uuid.uuid4().hex}" if folder else scratch_path(spark, "result")
    previous_setting = spark.conf.get(_SHUFFLE_CLEANUP)
    spark.conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        rows.write.options(**_PARQUET_OPTIONS).parquet(path)
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP, previous_setting)
    return spark.read.schema(rows.schema).parquet(path)


@contextmanager
def workspace(spark: SparkSession) -> Iterator[Stage]:
    """Yield a ``store`` function bound to a temporary directory that is deleted on exit."""
    with Folder.temporary(spark) as folder:
        yield partial(store, folder=folder.path)
