"""Validation: quarantine invalid readings before they reach the dashboard."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame

from fairskies.datasets import DATASETS, Dataset, build_ddl_schema
from fairskies.operators.frames import union_datasets
from fairskies.operators.validation import explode_violations, with_rule_violations
from fairskies.session import run_in_parallel
from fairskies.sources.inputs import nan_to_null
from fairskies.sources.warehouse import Snapshot, Table, Transaction

CLEAN = {
    d: Table(f"clean/{d.name}", build_ddl_schema(d.stored_columns)) for d in DATASETS
}
QUARANTINE = {
    d: Table(f"quarantine/{d.name}", f"{CLEAN[d].schema}, rules array<string>")
    for d in DATASETS
}


def validate(
    transaction: Transaction, dfs_by_dataset: Mapping[Dataset, DataFrame]
) -> None:
    """Write valid rows to the clean tables and quarantine the rest with their violated rules. Duplicates are kept."""
    write_tasks = []
    for dataset, df in dfs_by_dataset.items():
        validated_df = with_rule_violations(nan_to_null(df, dataset), dataset)
        write_tasks.append(
            partial(
                transaction.replace,
                CLEAN[dataset],
                validated_df.filter("size(rules) = 0"),
            )
        )
        write_tasks.append(
            partial(
                transaction.replace,
                QUARANTINE[dataset],
                validated_df.filter("size(rules) > 0"),
            )
        )
    run_in_parallel(transaction.spark, write_tasks)


def quarantine_report(snapshot: Snapshot) -> DataFrame:
    """Return one row per distinct quarantined reading and violated rule."""
    return union_datasets(
        {
            dataset: explode_violations(snapshot.read(QUARANTINE[dataset]), dataset)
            for dataset in DATASETS
        }
    )
