"""Run streaming jobs over a landing directory, applying each micro-batch exactly once."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import pmod, xxhash64
from pyspark.sql.streaming import StreamingQuery

from fairskies.session import scratch_path
from fairskies.sources.folders import Folder
from fairskies.sources.warehouse import Transaction, Warehouse


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that applies micro-batches to a warehouse.

    Attributes:
        name: Identifies the job's checkpoint and its progress entry in the warehouse.
        schema: The declared schema of the input rows.
        fold: Applies one micro-batch within a transaction.
    """

    name: str
    schema: str
    fold: Callable[[Transaction, DataFrame], None]

    def landed_rows(
        self, spark: SparkSession, landing: str, file_format: str = "parquet", **options
    ) -> DataFrame:
        """Read a landing directory as a stream with the job's schema. ``options`` are passed to Spark's file source."""
        return spark.readStream.load(
            landing, format=file_format, schema=self.schema, **options
        )


def apply_batch(
    job: StreamJob, warehouse: Warehouse, batch: DataFrame, batch_id: int, query_id: str
) -> None:
    """Apply a micro-batch and commit its ID with the result, skipping batches that are already committed.

    Spark replays a batch if the query stopped before checkpointing it. Batch IDs are scoped to a query ID, so a stream
    restarted with a new checkpoint is not mistaken for a replay.
    """
    with warehouse.transaction() as transaction:
        progress = transaction.notes.setdefault("streams", {})
        last_commit = progress.get(job.name, {})
        if (
            last_commit.get("query_id") != query_id
            or last_commit["batch_id"] < batch_id
        ):
            job.fold(transaction, batch)
            progress[job.name] = {"query_id": query_id, "batch_id": batch_id}


def start(
    job: StreamJob, warehouse: Warehouse, rows: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Start a job on a streaming DataFrame, or resume it from its checkpoint under the warehouse root.

    With a trigger ``interval``, such as '5 minutes', it keeps running. Otherwise it processes available data and stops.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        query_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        apply_batch(job, warehouse, batch, batch_id, query_id)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return (
        rows.writeStream.foreachBatch(process_batch)
        .option("checkpointLocation", warehouse.root / f"_streams/{job.name}")
        .trigger(**trigger)
        .start()
    )


def backfill(
    job: StreamJob, warehouse: Warehouse, rows: DataFrame, deliveries: int = 3
) -> None:
    """Replay a stored table through a job in ``deliveries`` chunks, stopping and resuming the stream between them.

    Rows are assigned to chunks by hash, regardless of timestamp or batch, so they arrive out of order. Each chunk is
    filtered from the table separately, because a single partitioned write would make every task sort its whole input.
    """
    scratch_dir = Folder(warehouse.spark, scratch_path(warehouse.spark, "backfill"))
    for chunk_index in range(deliveries):
        chunk = rows.filter(pmod(xxhash64(*rows.columns), deliveries) == chunk_index)
        if chunk.isEmpty():
            continue
        chunk.write.parquet(scratch_dir / f"landing/{chunk_index}")
        stream = job.landed_rows(
            warehouse.spark, scratch_dir / "landing", recursiveFileLookup=True
        )
        start(job, warehouse, stream).awaitTermination()
