"""Per-city Markov chain for the probability of a wet day given the previous day (Gabriel and Neumann, 1962).

The previous day's state is dry, damp or wet. For each state, a city's wet-day rate is smoothed towards the global
rate, which is also the fallback for cities with no history.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lag,
    lit,
    struct,
    try_element_at,
    when,
)

from fairskies.operators.climate import WET_DAY_MM

STATES = ("dry", "damp", "wet")

# Weight of the global prior, expressed in days of a city's own observations.
_PRIOR_DAYS = 10


def build_day_transitions(days: DataFrame) -> DataFrame:
    """Return the ``wet`` flag and previous day's ``state`` per city and date, where both days have rainfall data.

    Args:
        days: The latest archive row per city and date.
    """
    dry, damp, wet = STATES
    previous_day = lag(struct("date", "rain_sum")).over(
        Window.partitionBy("city").orderBy("date")
    )
    previous_rain = col("before.rain_sum")
    return (
        days.filter("rain_sum IS NOT NULL")
        .withColumn("before", previous_day)
        .filter("datediff(date, before.date) = 1")
        .select(
            "city",
            "date",
            (col("rain_sum") >= WET_DAY_MM).alias("wet"),
            when(previous_rain >= WET_DAY_MM, wet)
            .when(previous_rain > 0, damp)
            .otherwise(dry)
            .alias("state"),
        )
    )


def fit_transition_probabilities(transitions: DataFrame) -> DataFrame:
    """Estimate the wet-day ``probability`` per ``city`` and ``state``. Rows with a null city hold the fallback."""
    counts = transitions.groupBy("city", "state").agg(
        count("*").alias("n_days"), count_if("wet").alias("n_wet")
    )
    # One row for each of the three states, so it is safe to broadcast.
    priors = counts.groupBy("state").agg(
        expr("(sum(n_wet) + 1) / (sum(n_days) + 2) AS probability")
    )
    smoothed_sql = f"(n_wet + {_PRIOR_DAYS} * probability) / (n_days + {_PRIOR_DAYS}) AS probability"
    per_city = counts.join(broadcast(priors), "state").selectExpr(
        "city", "state", smoothed_sql
    )
    return per_city.unionByName(priors, allowMissingColumns=True)


def predict_wet(model: DataFrame, df: DataFrame) -> DataFrame:
    """Add the wet-day ``probability`` for each row's ``city`` and ``state``. Unseen states default to 0.5."""
    priors = model.filter("city IS NULL").agg(
        expr("map_from_entries(collect_list(struct(state, probability)))")
    )
    probability = coalesce(
        "probability", try_element_at(priors.scalar(), "state"), lit(0.5)
    )
    return df.join(model, ["city", "state"], "left").select(
        *df.columns, probability.alias("probability")
    )
