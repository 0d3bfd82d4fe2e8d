"""The star schema: the city dimension, three fact tables and the tourism mart, derived from the history tables.

Refreshes are incremental, but the result always equals a full rebuild. Facts are written only for batches merged since
the last refresh and for cities that have been assigned an id since then.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, lit

from fairskies.datasets import ARCHIVE, CURRENT, FORECAST, Dataset
from fairskies.operators.dimension import (
    distinct_cities,
    build_new_members,
    find_unknown_cities,
    with_city_id,
)
from fairskies.operators.frames import with_row_counts
from fairskies.operators.history import keep_last, exclude_existing_keys
from fairskies.operators.mart import mart_medians
from fairskies.plans.merge import merge_rows
from fairskies.plans.tables import DIMENSION, FACTS, HISTORY, MART
from fairskies.session import run_in_parallel, small_scans
from fairskies.sources.warehouse import Snapshot, Transaction, Warehouse

# Metadata key for the refresh watermark: the last commit reflected in the star schema.
_STAR_BUILT_KEY = "star_built"

# Broadcast threshold for the stored dimension: about a million cities.
SMALL_DIMENSION_BYTES = 16 * 2**20


def seed_dimension(transaction: Transaction, dimension_df: DataFrame) -> None:
    """Seed the warehouse with an existing dimension, preserving its ids.

    Raises:
        ValueError: The warehouse already has a city dimension.
    """
    if transaction.has(DIMENSION):
        raise ValueError(
            "The warehouse already has a city dimension, and ids never change"
        )
    transaction.replace(DIMENSION, dimension_df)


def initial_load(
    warehouse: Warehouse,
    dimension_df: DataFrame,
    dfs_by_dataset: Mapping[Dataset, DataFrame],
) -> None:
    """Load an existing dimension and all rows received so far into a new warehouse."""
    with warehouse.transaction() as transaction:
        seed_dimension(transaction, dimension_df)
        merge_rows(transaction, dfs_by_dataset)


def extend_dimension(transaction: Transaction, archive_df: DataFrame) -> None:
    """Assign ids to archive cities missing from the dimension. The write is skipped if there are none."""
    dimension_df = transaction.read(DIMENSION)
    new_cities_df = transaction.stage(find_unknown_cities(dimension_df, archive_df))
    if not new_cities_df.isEmpty():
        transaction.append(
            DIMENSION, build_new_members(dimension_df, new_cities_df, transaction.stage)
        )


def write_facts(
    transaction: Transaction, history_df: DataFrame, dataset: Dataset
) -> None:
    """Overwrite a fact table with the given history rows, looking up city ids in the stored dimension."""
    transaction.replace(
        FACTS[dataset], with_city_id(history_df, transaction.read(DIMENSION))
    )


def upsert_medians(transaction: Transaction, city_medians_df: DataFrame) -> None:
    """Upsert city medians into the mart by ``city_id``, keeping the mart sorted by ascending id."""
    mart_df = city_medians_df.join(transaction.read(DIMENSION), "city").drop("city")
    if transaction.has(MART):
        combined_df = (
            transaction.read(MART)
            .withColumn("turn", lit(0))
            .unionByName(mart_df.withColumn("turn", lit(1)))
        )
        mart_df = keep_last(combined_df, ["city_id"], ["turn"])
    transaction.replace(MART, mart_df.orderBy("city_id"))


def refresh_mart_cities(
    transaction: Transaction, cities_df: DataFrame | None = None
) -> None:
    """Refresh the mart for the given cities, reading only their history buckets. Defaults to all cities."""
    table = HISTORY[FORECAST]
    buckets = None if cities_df is None else transaction.partitions_of(table, cities_df)
    upsert_medians(
        transaction,
        mart_medians(
            transaction.stored_rows(table, buckets, cities=cities_df), transaction.stage
        ),
    )


class _StarRefresh:
    """Incremental refresh steps that apply history and dimension changes after a given commit to the star schema."""

    def __init__(self, transaction: Transaction, since: int):
        self._transaction = transaction
        self._since = since
        self._is_small = transaction.size(DIMENSION) <= SMALL_DIMENSION_BYTES
        self._newcomers = transaction.stored_rows(DIMENSION, since=since).select("city")

    def _batch(self, dataset: Dataset) -> DataFrame:
        return self._transaction.stored_rows(HISTORY[dataset], since=self._since)

    def _per_city(self, df: DataFrame) -> DataFrame:
        """Broadcast ``df`` if the dimension is small. Expects at most one row per dimension member."""
        return broadcast(df) if self._is_small else df

    def _with_ids(self, df: DataFrame) -> DataFrame:
        return with_city_id(df, self._per_city(self._transaction.read(DIMENSION)))

    def _identify_newcomers(self, dataset: Dataset) -> None:
        """Backfill null city ids for new dimension members, which may have earlier facts except in the archive."""
        transaction = self._transaction
        table = FACTS[dataset]
        if transaction.has(table) and transaction.changed_since(DIMENSION, self._since):
            buckets = transaction.partitions_of(table, self._newcomers)
            missing_id_df = transaction.stored_rows(
                table, buckets, cities=self._newcomers
            ).filter("city_id IS NULL")
            transaction.upsert(table, self._with_ids(missing_id_df.drop("city_id")))

    def _append_unseen(self, dataset: Dataset) -> None:
        transaction = self._transaction
        table = FACTS[dataset]
        partitions = transaction.changed_since(HISTORY[dataset], self._since)
        facts_df = self._with_ids(self._batch(dataset))
        if not transaction.folders(table, partitions):
            if partitions:
                transaction.append(table, facts_df, arranged=self._is_small)
            return
        if dataset is ARCHIVE:
            # A batch covers each city from some start date, so the facts to deduplicate against are about batch-sized.
            first_dates_df = self._per_city(
                facts_df.groupBy("city_id").agg(F.min("date").alias("first_date"))
            )
            existing_df = transaction.read(table, partitions).join(
                first_dates_df, "city_id", "left"
            )
            existing_df = existing_df.filter(
                "date >= first_date OR date IS NULL OR city_id IS NULL"
            )
        else:
            existing_df = transaction.stored_rows(table, partitions)
        transaction.append(
            table,
            exclude_existing_keys(
                facts_df,
                existing_df,
                table.columns if dataset is ARCHIVE else dataset.history_key,
            ),
        )

    def archive_facts(self) -> None:
        """Append facts for rows that are new to the archive history."""
        self._append_unseen(ARCHIVE)

    def current_facts(self) -> None:
        """Backfill city ids and append facts for rows that are new to the current-weather history."""
        self._identify_newcomers(CURRENT)
        self._append_unseen(CURRENT)

    def forecast_facts(self) -> None:
        """Backfill city ids and upsert the whole batch, since an existing reading may arrive with a later time."""
        self._identify_newcomers(FORECAST)
        if self._transaction.changed_since(HISTORY[FORECAST], self._since):
            self._transaction.upsert(
                FACTS[FORECAST],
                self._with_ids(self._batch(FORECAST)),
                arranged=self._is_small,
            )

    def mart(self) -> None:
        """Recompute the mart rows of cities with new forecasts or a newly assigned id."""
        transaction = self._transaction
        history_table = HISTORY[FORECAST]
        if (
            transaction.folders(history_table)
            and max(map(transaction.last_changed, (history_table, DIMENSION)))
            > self._since
        ):
            forecast_df = transaction.written_rows(history_table, self._since)
            affected_cities_df = distinct_cities(
                forecast_df.select("city").union(self._newcomers)
            )
            refresh_mart_cities(
                transaction,
                transaction.stage(affected_cities_df) if self._since else None,
            )


def mark_star_current(transaction: Transaction) -> None:
    """Advance the refresh watermark to the last commit that changed the history tables or the dimension."""
    if latest_version := max(
        map(transaction.last_changed, (*HISTORY.values(), DIMENSION))
    ):
        transaction.notes[_STAR_BUILT_KEY] = latest_version


def refresh_star(transaction: Transaction) -> None:
    """Refresh the dimension, facts and mart from the history tables. Call this after a transaction's merges."""
    watermark = transaction.notes.get(_STAR_BUILT_KEY, 0)
    if transaction.changed_since(HISTORY[ARCHIVE], watermark):
        extend_dimension(
            transaction, transaction.written_rows(HISTORY[ARCHIVE], since=watermark)
        )
    refresh = _StarRefresh(transaction, watermark)
    # The mart has the longest chain of stages, so it starts first.
    steps = [
        refresh.mart,
        refresh.archive_facts,
        refresh.forecast_facts,
        refresh.current_facts,
    ]
    with small_scans(transaction.spark):
        run_in_parallel(transaction.spark, steps)
    mark_star_current(transaction)


def star_report(snapshot: Snapshot) -> DataFrame:
    """Return each dimension member with its row count in each fact table and its medians."""
    members_df = with_row_counts(
        snapshot.read(DIMENSION), ["city_id"], snapshot.read_each(FACTS)
    )
    return members_df.join(snapshot.read(MART), "city_id", "left")
