"""Training: fit the models and store them, so that later runs can score with them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import unix_date

from fairskies.datasets import ARCHIVE, FORECAST
from fairskies.models import bias, climate_types, seasonal, wet_days
from fairskies.operators.history import latest
from fairskies.plans.tables import HISTORY, RAW
from fairskies.sources.warehouse import Table, Transaction

CLIMATE_TYPES = Table("models/climate_types", climate_types.MODEL_SCHEMA)
FORECAST_OFFSETS = Table("models/forecast_offsets", "city string, offset double")
WET_PROBABILITIES = Table(
    "models/wet_chances", "city string, state string, probability double"
)
SEASONAL_CURVES = Table(
    "models/seasonal_curves",
    "city string, n_days int, intercept double, cos_weight double, sin_weight double, rmse double",
)


def train_climate_types(
    transaction: Transaction, features_df: DataFrame, n_clusters: int = 5
) -> None:
    """Fit and store the scaling parameters and cluster centroids from ``climate_features`` output."""
    transaction.replace(
        CLIMATE_TYPES,
        climate_types.fit_climate_clusters(features_df, n_clusters).to_table(
            transaction.spark
        ),
    )


def train_forecast_offsets(transaction: Transaction, examples_df: DataFrame) -> None:
    """Fit and store the forecast bias offsets from ``build_daily_high_examples`` output."""
    transaction.replace(FORECAST_OFFSETS, bias.fit_offsets(examples_df))


def train_wet_probabilities(
    transaction: Transaction, transitions_df: DataFrame
) -> None:
    """Fit and store the wet-day transition probabilities from ``build_day_transitions`` output."""
    transaction.replace(
        WET_PROBABILITIES, wet_days.fit_transition_probabilities(transitions_df)
    )


def train_seasonal_curves(transaction: Transaction, daily_df: DataFrame) -> None:
    """Fit and store the seasonal curves from the latest archive row per city and date."""
    transaction.replace(SEASONAL_CURVES, seasonal.fit_curves(daily_df))


def train_all(transaction: Transaction) -> None:
    """Train all four models on the data in the warehouse."""
    daily_df = transaction.stage(
        latest(
            transaction.read(HISTORY[ARCHIVE]).dropna(subset=ARCHIVE.slot_key), ARCHIVE
        )
    )
    # Deduplication drops hours from the forecast history, so read full days from the raw layer (one batch per run date).
    forecasts_df = transaction.read(RAW[FORECAST]).withColumn(
        "batch_seq", unix_date("run_date")
    )
    train_seasonal_curves(transaction, daily_df)
    train_wet_probabilities(transaction, wet_days.build_day_transitions(daily_df))
    train_climate_types(
        transaction, transaction.stage(climate_types.climate_features(daily_df))
    )
    train_forecast_offsets(
        transaction,
        transaction.stage(bias.build_daily_high_examples(forecasts_df, daily_df)),
    )
