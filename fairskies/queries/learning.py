"""Queries that train a model, persist it, and return results from the persisted model."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_sub, lit

from fairskies.datasets import ARCHIVE, FORECAST
from fairskies.models import bias, seasonal, similarity, wet_days
from fairskies.models.climate_types import ClimateTypes, climate_features
from fairskies.operators.frames import get_latest_run_date
from fairskies.plans import training
from fairskies.queries.common import Views
from fairskies.session import materialize
from fairskies.sources.warehouse import Warehouse


def similar_climate_cities(
    spark: SparkSession, data_dir: str, count: int = 5
) -> DataFrame:
    """Find each destination's nearest neighbours by annual climate profile."""
    return similarity.find_nearest_neighbours(
        similarity.climate_profiles(Views(spark, data_dir).latest(ARCHIVE)), count
    )


def climate_clusters(spark: SparkSession, data_dir: str, n_types: int = 5) -> DataFrame:
    """Assign each destination to a climate cluster, so destinations can be browsed by climate type."""
    features_df = materialize(climate_features(Views(spark, data_dir).latest(ARCHIVE)))
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        training.train_climate_types(transaction, features_df, n_types)
    return ClimateTypes.from_table(warehouse.read(training.CLIMATE_TYPES)).assign(
        features_df
    )


def seasonal_temperature_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a seasonal curve to the daily highs of each city with at least a year of data."""
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        training.train_seasonal_curves(
            transaction, Views(spark, data_dir).latest(ARCHIVE)
        )
    return warehouse.read(training.SEASONAL_CURVES)


def expected_highs_beyond_forecast(
    spark: SparkSession, data_dir: str, n_days: int = 30
) -> DataFrame:
    """Predict daily highs from each city's seasonal curve for the travel dates after that city's last forecast hour.

    Cities without a forecast start the day after their last observed high. Cities without a fitted curve are excluded.
    """
    views = Views(spark, data_dir)
    curves_df = seasonal_temperature_model(spark, data_dir)
    prediction_dates_df = seasonal.days_beyond_forecast(
        views.rows(FORECAST), views.rows(ARCHIVE), n_days
    )
    return seasonal.predict_highs(curves_df, prediction_dates_df).filter(
        "expected_max IS NOT NULL"
    )


def forecast_bias_correction(
    spark: SparkSession, data_dir: str, unsettled_days: int = 4
) -> DataFrame:
    """Correct forecast highs for the provider's systematic bias.

    Archive data within `unsettled_days` of the latest run date is still subject to revision. The model is trained only
    on days before that cutoff and applied to days on or after it.
    """
    views = Views(spark, data_dir)
    cutoff = date_sub(lit(get_latest_run_date(views.rows(FORECAST))), unsettled_days)
    examples_df = materialize(
        bias.build_daily_high_examples(views.rows(FORECAST), views.latest(ARCHIVE))
    )
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        training.train_forecast_offsets(
            transaction, examples_df.filter(col("day") < cutoff)
        )
    corrected_df = bias.apply_bias_correction(
        warehouse.read(training.FORECAST_OFFSETS),
        examples_df.filter(col("day") >= cutoff),
    )
    return corrected_df.select(
        "batch_seq", "city", "day", "forecast_max", "corrected_max", "actual_max"
    )


def wet_day_probability(
    spark: SparkSession, data_dir: str, learn_before: date = date(2024, 1, 1)
) -> DataFrame:
    """Train on days before `learn_before` and predict the wet-day probability for each day on or after it."""
    archive_df = Views(spark, data_dir).latest(ARCHIVE)
    warehouse = Warehouse.scratch(spark)
    with warehouse.transaction() as transaction:
        training.train_wet_probabilities(
            transaction,
            wet_days.build_day_transitions(
                archive_df.filter(col("date") < learn_before)
            ),
        )
    holdout_df = wet_days.build_day_transitions(
        archive_df.filter(col("date") >= learn_before - timedelta(days=1))
    )
    return wet_days.predict_wet(
        warehouse.read(training.WET_PROBABILITIES), holdout_df
    ).drop("state")
