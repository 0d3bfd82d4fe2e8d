"""Migration: import history tables and city ids from a CSV-based installation or from this library's own export."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fairskies.datasets import DATASETS, Dataset
from fairskies.operators.frames import count_rows_by_key
from fairskies.operators.history import keep_last, with_batch_seq, exclude_existing_keys
from fairskies.plans.export import EXPORTS, STAR, export_csv
from fairskies.plans.merge import merge_rows
from fairskies.plans.star import refresh_star
from fairskies.plans.tables import DIMENSION, HISTORY, MART
from fairskies.sources.layer_files import read_folder_lines, parse_table_rows
from fairskies.sources.warehouse import Snapshot, Warehouse

# Imported rows sort before every batch merged by a run. Their run dates are unknown and stay null.
_IMPORTED_BATCH = 0


class InvalidDimensionError(ValueError):
    """Raised when a city has no id, or when an id or name appears in conflicting rows."""


def _validate_unique_members(members_df: DataFrame) -> None:
    if missing_id_row := members_df.filter("city_id IS NULL").first():
        raise InvalidDimensionError(f"The city {missing_id_row.city!r} has no id")
    for column in DIMENSION.columns:
        if duplicate := members_df.groupBy(column).count().filter("count > 1").first():
            raise InvalidDimensionError(
                f"The {column} {duplicate[0]!r} is given in {duplicate[1]} conflicting rows"
            )


def import_layers(warehouse: Warehouse, lines_df: DataFrame) -> None:
    """Import an installation's city ids and history rows, then refresh and publish the star schema, in one commit.

    The source's facts and mart are not read, and a table without files is treated as empty. Only rows missing from the
    warehouse are added, so the import is idempotent.

    Raises:
        InvalidDimensionError: Ids are missing, or conflict with each other or with those in the warehouse.
    """
    with warehouse.transaction() as transaction:
        lines_df = transaction.stage(lines_df)
        existing_members_df = transaction.read(DIMENSION)
        imported_members_df = parse_table_rows(
            lines_df, EXPORTS[DIMENSION].name, DIMENSION.columns
        ).drop("place")
        new_members_df = transaction.stage(
            imported_members_df.subtract(existing_members_df)
        )
        _validate_unique_members(existing_members_df.union(new_members_df))
        if not new_members_df.isEmpty():
            transaction.append(DIMENSION, new_members_df)

        def get_new_rows(dataset: Dataset) -> DataFrame:
            parsed_df = parse_table_rows(
                lines_df, EXPORTS[HISTORY[dataset]].name, dataset.columns
            )
            deduplicated_df = keep_last(
                parsed_df, dataset.history_key, ["place", *dataset.merge_order[1:]]
            )
            new_df = exclude_existing_keys(
                deduplicated_df, transaction.read(HISTORY[dataset]), dataset.history_key
            )
            return with_batch_seq(
                new_df.withColumn("run_date", lit(None).cast("date")),
                dataset,
                _IMPORTED_BATCH,
            )

        merge_rows(
            transaction, {dataset: get_new_rows(dataset) for dataset in DATASETS}
        )
        refresh_star(transaction)
        export_csv(transaction, STAR)


def import_folder(warehouse: Warehouse, folder: str) -> None:
    """Run ``import_layers`` on the folder containing an installation's ``processed`` and ``star_schema`` folders."""
    table_names = (EXPORTS[table].name for table in (DIMENSION, *HISTORY.values()))
    import_layers(warehouse, read_folder_lines(warehouse.spark, folder, table_names))


def run_import_job(spark: SparkSession, folder: str, root: str) -> None:
    """One-time migration entry point: run ``import_folder`` on the warehouse at ``root``."""
    import_folder(Warehouse(spark, root), folder)


def inventory_report(snapshot: Snapshot) -> DataFrame:
    """Return the id, history row counts and medians of each city in the dimension or any history table."""
    counts_df = count_rows_by_key(snapshot.read_each(HISTORY), ["city"])
    cities_df = (
        snapshot.read(DIMENSION)
        .join(counts_df, "city", "full")
        .fillna(0, counts_df.columns[1:])
    )
    return cities_df.join(snapshot.read(MART), "city_id", "left").select(
        *cities_df.columns, *MART.columns[1:]
    )
