"""The exploration report: shapes, previews and statistics of the history tables, and plot data for the first cities."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import explode, lit

from fairskies.datasets import ARCHIVE, WEATHER_TYPES, Dataset, build_ddl_schema
from fairskies.operators.distributions import density_curves, histograms
from fairskies.operators.frames import union_datasets, with_null_columns
from fairskies.operators.quantiles import value_counts
from fairskies.operators.summaries import (
    describe_counts,
    first_cities,
    head,
    measure_availability,
    shape,
)
from fairskies.session import Stage, run_in_parallel, materialize
from fairskies.sources.warehouse import Table, Transaction

# The archive's rain column is ``rain_sum``. ``rain`` is also requested so that the report shows it as missing.
REQUESTED_MEASURES = ("temperature_2m_min", "temperature_2m_max", "rain", "rain_sum")

SHAPES = Table(
    "report/shapes", "dataset string, n_rows bigint, n_columns int, n_cities bigint"
)
PREVIEWS = Table(
    "report/previews", f"dataset string, pos int, {build_ddl_schema(WEATHER_TYPES)}"
)
STATISTICS = Table(
    "report/statistics",
    "dataset string, column_name string, n_values bigint, mean double, std double, "
    "min double, p25 double, p50 double, p75 double, max double",
)
PLOTS = Table(
    "report/plots",
    "city_rank int, city string, measure string, n_values bigint, status string",
)
HISTOGRAMS = Table(
    "report/histograms",
    "city string, measure string, bin int, lo double, hi double, n bigint",
)
DENSITIES = Table(
    "report/densities", "city string, measure string, i int, x double, density double"
)

Histories = Mapping[Dataset, DataFrame]


def shapes(histories: Histories) -> DataFrame:
    """Return the row, column and city counts of each history table."""
    return union_datasets(
        {dataset: shape(df, dataset) for dataset, df in histories.items()}
    )


def previews(histories: Histories) -> DataFrame:
    """Return the first five rows of each history table."""
    previews_df = union_datasets(
        {dataset: head(df, dataset) for dataset, df in histories.items()}
    )
    return previews_df.select(PREVIEWS.columns)


def statistics(histories: Histories, stage: Stage = materialize) -> DataFrame:
    """Compute exact summary statistics for every numeric column of each history table, including empty tables."""

    def count_values(dataset: Dataset, df: DataFrame) -> DataFrame:
        measure_col = explode(lit(list(dataset.numeric_columns))).alias("measure")
        zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
            measure_col, lit(None), lit(0)
        )
        return value_counts(df, [], dataset.numeric_columns).union(zero_counts_df)

    counts_df = union_datasets(
        {dataset: count_values(dataset, df) for dataset, df in histories.items()}
    )
    return describe_counts(stage(counts_df), ["dataset"]).withColumnRenamed(
        "measure", "column_name"
    )


def write_report(
    transaction: Transaction,
    histories: Histories,
    n_cities: int = 3,
    measures: Sequence[str] = REQUESTED_MEASURES,
) -> None:
    """Write the six report tables. A requested measure missing from the archive is reported instead of raising."""
    archive_df = histories[ARCHIVE]
    cities_df = transaction.stage(first_cities(archive_df, n_cities))
    plot_df = transaction.stage(
        with_null_columns(archive_df, measures).join(cities_df, "city", "left_semi")
    )
    table_builders = {
        STATISTICS: partial(statistics, histories, transaction.stage),
        SHAPES: partial(shapes, histories),
        PREVIEWS: partial(previews, histories),
        PLOTS: partial(
            measure_availability,
            plot_df.select(archive_df.columns),
            cities_df,
            measures,
        ),
        HISTOGRAMS: partial(histograms, plot_df, ["city"], measures),
        DENSITIES: partial(density_curves, plot_df, ["city"], measures),
    }

    def write_table(table: Table) -> None:
        transaction.replace(table, table_builders[table]())

    run_in_parallel(
        transaction.spark, [partial(write_table, table) for table in table_builders]
    )
