"""Merge jobs: upsert batches into the history tables, keeping the latest copy of each reading."""

import logging
from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, datediff, lit

from fairskies.datasets import ARCHIVE, DATASETS, FORECAST, Dataset
from fairskies.operators.frames import split_datasets, union_all
from fairskies.operators.history import get_latest_batch_per_city, with_batch_seq
from fairskies.plans.tables import HISTORY, LATEST_ARCHIVE, LATEST_FORECAST, RAW
from fairskies.session import run_in_parallel, small_scans
from fairskies.sources.inputs import nan_to_null
from fairskies.sources.raw_files import (
    batch_completeness,
    filter_files_by_date,
    read_rows,
)
from fairskies.sources.warehouse import Snapshot, Table, Transaction, Warehouse

logger = logging.getLogger(__name__)

# Metadata key for the highest batch number merged so far, if known. Avoids a scan of the history tables.
_LATEST_BATCH_KEY = "newest_batch"


class IncompleteBatchError(Exception):
    """Raised when a run date is missing a folder or a dataset's files, or no city could be extracted for it."""

    def __init__(self, run_date: date, status: str):
        super().__init__(f"The run date {run_date} cannot be merged: {status}")
        self.run_date = run_date
        self.status = status


def merge_rows(transaction: Transaction, rows: Mapping[Dataset, DataFrame]) -> None:
    """Upsert rows that already have a ``batch_seq``. A history table that does not exist yet is treated as empty."""

    def merge_dataset(dataset: Dataset) -> int | None:
        batch = nan_to_null(rows[dataset].selectExpr(*dataset.stored_columns), dataset)
        n_rows, max_seq = batch.selectExpr("count(*)", "max(batch_seq)").first()
        transaction.upsert(HISTORY[dataset], batch, n_rows=n_rows)
        return max_seq

    recorded_seq = transaction.notes.get(_LATEST_BATCH_KEY)
    is_max_known = recorded_seq is not None or not any(
        map(transaction.folders, HISTORY.values())
    )
    with small_scans(transaction.spark):
        merged_seqs = run_in_parallel(
            transaction.spark, [partial(merge_dataset, dataset) for dataset in rows]
        )
    batch_seqs = [seq for seq in (recorded_seq, *merged_seqs) if seq is not None]
    if is_max_known and batch_seqs:
        transaction.notes[_LATEST_BATCH_KEY] = max(batch_seqs)


def _max_batch_seq(snapshot: Snapshot, tables: Iterable[Table]) -> int:
    batch_seqs = union_all(
        snapshot.written_rows(table).select("batch_seq") for table in tables
    )
    return batch_seqs.selectExpr("coalesce(max(batch_seq), 0)").first()[0]


def next_batch_seq(snapshot: Snapshot) -> int:
    """Return a batch number greater than any in the history tables."""
    return (
        snapshot.notes.get(_LATEST_BATCH_KEY)
        or _max_batch_seq(snapshot, HISTORY.values())
    ) + 1


def merge_as_newest(
    transaction: Transaction, rows: Mapping[Dataset, DataFrame]
) -> None:
    """Merge rows as a single batch with the next ``batch_seq``, regardless of their run date."""
    batch_seq = next_batch_seq(transaction)
    merge_rows(
        transaction,
        {
            dataset: with_batch_seq(batch, dataset, batch_seq)
            for dataset, batch in rows.items()
        },
    )
    transaction.notes[_LATEST_BATCH_KEY] = batch_seq


def merge_extracted(transaction: Transaction, run_date: date) -> None:
    """Merge one run date from the warehouse's raw layer.

    Raises:
        IncompleteBatchError: No city was extracted for that date. Nothing has been written.
    """
    if not any(transaction.folders(table, [run_date]) for table in RAW.values()):
        raise IncompleteBatchError(run_date, "nothing_extracted")
    merge_as_newest(
        transaction,
        {dataset: transaction.read(RAW[dataset], [run_date]) for dataset in DATASETS},
    )


def merge_extractions(
    transaction: Transaction,
    run_dates: Sequence[date],
    only: DataFrame | None = None,
    since: int = 0,
) -> None:
    """Merge several run dates from the raw layer at once, assigning batch numbers in date order.

    Args:
        only: The ``city`` and ``run_date`` of the extractions to merge. Defaults to all extractions for those dates.
        since: A commit that precedes all of these extractions, used to skip older folders.
    """
    batch_seq = next_batch_seq(transaction) + datediff(
        "run_date", lit(min(run_dates, default=None))
    ).cast("bigint")

    def read_batches(dataset: Dataset) -> DataFrame:
        rows = transaction.stored_rows(RAW[dataset], run_dates, since).withColumn(
            "batch_seq", batch_seq
        )
        return (
            rows if only is None else rows.join(only, ["city", "run_date"], "left_semi")
        )

    merge_rows(transaction, {dataset: read_batches(dataset) for dataset in DATASETS})


def remerge_run_date(
    transaction: Transaction, batches: DataFrame, dataset: Dataset, run_date: date
) -> None:
    """Re-merge a past run date, e.g. after a repair. Each city's latest batch for that date becomes the newest."""
    merge_as_newest(
        transaction,
        {
            dataset: get_latest_batch_per_city(
                batches.filter(col("run_date") == run_date)
            )
        },
    )


def _merge_complete_date(warehouse: Warehouse, files: DataFrame) -> None:
    with warehouse.transaction() as transaction:
        merge_as_newest(
            transaction,
            split_datasets(
                transaction.stage_by(read_rows(files).drop("path"), "dataset")
            ),
        )


def merge_files_for_date(
    warehouse: Warehouse, files: DataFrame, run_date: date
) -> None:
    """Atomically merge one run date's raw CSV files into all three history tables.

    Raises:
        IncompleteBatchError: The date failed the completeness check. Nothing has been written.
    """
    files = filter_files_by_date(files, run_date)
    completeness = batch_completeness(files).first()
    status = completeness.status if completeness else "missing_folder"
    if status != "ok":
        raise IncompleteBatchError(run_date, status)
    _merge_complete_date(warehouse, files)


def merge_all_files(warehouse: Warehouse, files: DataFrame) -> dict[date, str]:
    """Merge every run date in a landing folder in order, skipping incomplete ones, and return each date's status."""
    statuses = dict(
        sorted(batch_completeness(files).select("run_date", "status").collect())
    )
    for run_date, status in statuses.items():
        if status == "ok":
            _merge_complete_date(warehouse, filter_files_by_date(files, run_date))
        else:
            logger.warning("%s", IncompleteBatchError(run_date, status))
    return statuses


def upsert_forecast_hours(transaction: Transaction, forecast: DataFrame) -> None:
    """Upsert forecasts, keeping one row per city and hour. Older batches never overwrite newer ones."""
    transaction.upsert(LATEST_FORECAST, nan_to_null(forecast, FORECAST))


def upsert_archive_days(transaction: Transaction, archive: DataFrame) -> None:
    """Upsert archive data, keeping one row per city and day and recording the batch that first delivered it."""
    transaction.upsert(
        LATEST_ARCHIVE,
        nan_to_null(archive, ARCHIVE).withColumn("first_batch_seq", col("batch_seq")),
    )


def upsert_extracted(transaction: Transaction, run_date: date) -> None:
    """Upsert one run date from the raw layer into the latest archive and forecast tables as the newest batch."""
    batch_seq = _max_batch_seq(transaction, (LATEST_ARCHIVE, LATEST_FORECAST)) + 1
    for dataset, upsert in (
        (ARCHIVE, upsert_archive_days),
        (FORECAST, upsert_forecast_hours),
    ):
        upsert(
            transaction,
            with_batch_seq(
                transaction.read(RAW[dataset], [run_date]), dataset, batch_seq
            ),
        )
