"""Streaming ingestion of raw CSV files: each is loaded exactly once into its dataset's table and logged."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr

from fairskies.datasets import DATASETS, build_ddl_schema
from fairskies.operators.frames import split_datasets
from fairskies.plans.tables import BY_RUN_DATE
from fairskies.session import run_in_parallel
from fairskies.sources.inputs import FILE_SCHEMA
from fairskies.sources.raw_files import IGNORED, read_rows, route_files
from fairskies.sources.warehouse import Table, Transaction
from fairskies.streaming.runner import StreamJob

INGESTED = {
    dataset: Table(
        f"ingested/{dataset.name}",
        f"path string, run_date date, {build_ddl_schema(dataset.columns)}",
        BY_RUN_DATE,
    )
    for dataset in DATASETS
}

LOAD_LOG = Table(
    "ingested/load_log",
    "path string, dataset string, run_date date, n_rows bigint, n_incomplete bigint",
    BY_RUN_DATE,
)


def ingest_files(transaction: Transaction, files: DataFrame) -> None:
    """Append rows from data files that are not yet in the load log, and record those files in the log."""
    data_files = route_files(files).filter(col("kind") != IGNORED)
    loaded_files = transaction.read(
        LOAD_LOG, transaction.partitions_of(LOAD_LOG, data_files)
    )
    new_files = data_files.dropDuplicates(["path"]).join(
        loaded_files, "path", "left_anti"
    )
    parsed_df = transaction.stage(read_rows(new_files))

    is_incomplete = " OR ".join(
        f"(dataset = '{dataset.name}' AND {measure} IS NULL)"
        for dataset in DATASETS
        for measure in dataset.measures
    )
    row_counts = parsed_df.groupBy("path").agg(
        count("*").alias("n_rows"), expr(f"count_if({is_incomplete}) AS n_incomplete")
    )
    log_entries = (
        new_files.selectExpr("path", "kind AS dataset", "run_date")
        .join(row_counts, "path", "left")
        .fillna(0)
    )

    dfs_by_table = {
        LOAD_LOG: log_entries,
        **{INGESTED[dataset]: df for dataset, df in split_datasets(parsed_df).items()},
    }
    run_in_parallel(
        transaction.spark,
        [partial(transaction.append, table, df) for table, df in dfs_by_table.items()],
    )


FILE_INGEST = StreamJob("file_ingest", FILE_SCHEMA, ingest_files)
