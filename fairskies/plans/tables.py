"""Table definitions and partitioning for the raw, history and star layers.

Tables with a time column in their key are partitioned by it, so a two-week refetch does not touch older months. The
forecast and current history keys have no time column; those tables are hash-bucketed by city, so each of the frequent
extra single-city batches touches only one bucket.
"""

from functools import partial

from fairskies.datasets import (
    ARCHIVE,
    CURRENT,
    DATASETS,
    FORECAST,
    Dataset,
    build_ddl_schema,
)
from fairskies.operators.dimension import fact_columns
from fairskies.operators.history import (
    history,
    keep_last,
    keep_last_with_origin,
    latest,
)
from fairskies.operators.mart import MART_MEDIANS
from fairskies.sources.inputs import CITY_DIMENSION_SCHEMA
from fairskies.sources.warehouse import Partitioning, Table

BY_RUN_DATE = Partitioning("run", "run_date", few_per_write=True)
BY_MONTH = Partitioning("month", "trunc(date, 'month')")
BY_FORECAST_DAY = Partitioning("day", "date(time)")
BY_CITY = Partitioning("bucket", "pmod(xxhash64(city), {city_buckets})")

_HISTORY_PARTITIONING = {ARCHIVE: BY_MONTH, FORECAST: BY_CITY, CURRENT: BY_CITY}

ATTEMPTS = Table(
    "raw/attempts",
    "attempt_id bigint, city string, run_date date, ok boolean, reason string, n_responses int, "
    "latitude double, longitude double",
    BY_RUN_DATE,
    sort_by=("city", "attempt_id"),
)

RAW = {
    dataset: Table(
        f"raw/{dataset.name}",
        build_ddl_schema(("run_date", *dataset.columns)),
        BY_RUN_DATE,
        dataset.slot_key,
    )
    for dataset in DATASETS
}

HISTORY = {
    dataset: Table(
        f"history/{dataset.name}",
        build_ddl_schema(dataset.stored_columns),
        partitioning,
        sort_by=dataset.slot_key,
        reduce=partial(history, dataset=dataset),
        key=dataset.history_key,
    )
    for dataset, partitioning in _HISTORY_PARTITIONING.items()
}

LATEST_FORECAST = Table(
    "latest/forecast",
    build_ddl_schema(FORECAST.stored_columns),
    BY_FORECAST_DAY,
    sort_by=FORECAST.slot_key,
    reduce=partial(latest, dataset=FORECAST),
    key=FORECAST.slot_key,
)

LATEST_ARCHIVE = Table(
    "latest/archive",
    f"{build_ddl_schema(ARCHIVE.stored_columns)}, first_batch_seq bigint",
    BY_MONTH,
    sort_by=ARCHIVE.slot_key,
    reduce=partial(keep_last_with_origin, keys=ARCHIVE.slot_key),
    key=ARCHIVE.slot_key,
)

DIMENSION = Table("star/cities", CITY_DIMENSION_SCHEMA)


def _build_city_fact_table(dataset: Dataset) -> Table:
    """Define a fact table with hidden city and batch columns, so a later batch or id backfill can supersede rows."""
    return Table(
        f"star/{dataset.name}_facts",
        build_ddl_schema(fact_columns(dataset)),
        BY_CITY,
        sort_by=("city_id",),
        reduce=partial(
            keep_last, keys=dataset.history_key, order=(*dataset.merge_order, "city_id")
        ),
        hidden=build_ddl_schema(("city", "batch_seq")),
        key=dataset.history_key,
    )


# Fact tables are partitioned like their history tables. Archive facts are immutable, as ids derive from the archive.
FACTS = {
    ARCHIVE: Table(
        "star/archive_facts",
        build_ddl_schema(fact_columns(ARCHIVE)),
        BY_MONTH,
        sort_by=("city_id",),
    ),
    FORECAST: _build_city_fact_table(FORECAST),
    CURRENT: _build_city_fact_table(CURRENT),
}

MART = Table(
    "star/tourism_mart",
    "city_id bigint, " + ", ".join(f"{name} double" for name in MART_MEDIANS.values()),
)
