"""City retirement: delete cities that are no longer in the city list from the history, fact and mart tables."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit

from fairskies.datasets import ARCHIVE, DATASETS
from fairskies.operators.dimension import distinct_cities
from fairskies.operators.frames import count_rows_by_key, union_all, with_row_counts
from fairskies.plans.export import EXPORTS, export_csv
from fairskies.plans.star import mark_star_current, refresh_star
from fairskies.plans.tables import DIMENSION, FACTS, HISTORY, MART
from fairskies.session import run_in_parallel, small_scans, unsorted_writes
from fairskies.sources.warehouse import Snapshot, Table, Transaction, Warehouse

# Maximum number of retired cities to broadcast. Broadcasting avoids a shuffle when rewriting the remaining rows.
MAX_BROADCAST_CITIES = 1_000_000


def _delete_retired_rows(
    transaction: Transaction,
    table: Table,
    retired_df: DataFrame,
    join_key: str,
    use_broadcast: bool,
) -> None:
    """Delete the rows of retired cities by rewriting only the affected partitions."""
    retired_df = broadcast(retired_df) if use_broadcast else retired_df
    to_delete_df = transaction.written_rows(table).join(
        retired_df, join_key, "left_semi"
    )
    if partitions := transaction.partitions_of(table, to_delete_df):
        remaining_df = transaction.stored_rows(table, partitions).join(
            retired_df, join_key, "left_anti"
        )
        is_sorted = use_broadcast and not transaction.overlaps(table, partitions)
        transaction.replace(
            table, remaining_df, partitions, arranged=use_broadcast, ordered=is_sorted
        )


def retire_unlisted(warehouse: Warehouse, city_list_df: DataFrame) -> int:
    """Delete the rows of unlisted cities from the tables and CSV exports, and return the number of cities retired.

    The dimension is left unchanged, so ids are never reused and a relisted city keeps its original id.
    """
    with warehouse.transaction() as transaction:
        cities_df = distinct_cities(
            union_all(
                transaction.written_rows(table).select("city")
                for table in HISTORY.values()
            )
        )
        retired_df = transaction.stage(
            cities_df.join(city_list_df, "city", "left_anti")
        )
        if not (n_retired := retired_df.count()):
            return 0
        refresh_star(transaction)
        retired_ids_df = transaction.stage(
            transaction.read(DIMENSION).join(retired_df, "city").select("city_id")
        )
        use_broadcast = n_retired <= MAX_BROADCAST_CITIES

        def delete_from_table(table: Table) -> None:
            if table is FACTS[ARCHIVE]:
                _delete_retired_rows(
                    transaction, table, retired_ids_df, "city_id", use_broadcast
                )
            else:
                _delete_retired_rows(
                    transaction, table, retired_df, "city", use_broadcast
                )

        mart_df = (
            transaction.read(MART)
            .join(retired_ids_df, "city_id", "left_anti")
            .orderBy("city_id")
        )
        delete_tasks = [
            partial(delete_from_table, table)
            for table in (*HISTORY.values(), *FACTS.values())
        ]
        with small_scans(warehouse.spark), unsorted_writes(warehouse.spark):
            run_in_parallel(
                warehouse.spark,
                [*delete_tasks, partial(transaction.replace, MART, mart_df)],
            )
        mark_star_current(transaction)
        export_csv(
            transaction,
            [
                table
                for table, export_table in EXPORTS.items()
                if transaction.has(export_table)
            ],
        )
    return n_retired


def run_retirement_job(spark: SparkSession, root: str, city_list_df: DataFrame) -> int:
    """Scheduler entry point: run ``retire_unlisted`` on the warehouse at ``root`` after the city list changes."""
    return retire_unlisted(Warehouse(spark, root), city_list_df)


def retirement_report(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return removed and remaining row counts and the ``retired`` and ``in_mart`` flags per city that had history."""
    count_columns = [f"n_{dataset.name}" for dataset in DATASETS]
    total_rows_sql = " + ".join(count_columns)
    before_counts_df = count_rows_by_key(
        before.read_each(HISTORY), ["city"]
    ).selectExpr("city", f"{total_rows_sql} AS n_before")
    return (
        with_row_counts(before_counts_df, ["city"], after.read_each(HISTORY))
        .join(after.read(DIMENSION), "city", "left")
        .join(
            after.read(MART).select("city_id", lit(True).alias("in_mart")),
            "city_id",
            "left",
        )
        .fillna({"in_mart": False})
        .withColumns(
            {
                "retired": expr(f"{total_rows_sql} = 0"),
                "n_removed": expr(f"n_before - ({total_rows_sql})"),
            }
        )
        .select("city", "city_id", "retired", "n_removed", *count_columns, "in_mart")
    )
