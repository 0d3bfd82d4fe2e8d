"""Data quality rules that detect physically impossible readings. Null values never violate a rule."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr

from fairskies.datasets import Dataset

# Maps each rule name to its violation condition and the columns it applies to.
_RANGE_RULES = {
    "negative_precipitation": ("< 0", ("rain", "rain_sum", "snowfall", "snowfall_sum")),
    "temperature_range": (
        "NOT BETWEEN -90 AND 60",
        ("temperature_2m", "temperature_2m_min", "temperature_2m_max"),
    ),
    "cloud_range": ("NOT BETWEEN 0 AND 100", ("cloud_cover",)),
}


def _violation_conditions(dataset: Dataset) -> dict[str, str]:
    conditions = {
        rule: " OR ".join(
            f"{column} {condition}" for column in columns if column in dataset.measures
        )
        for rule, (condition, columns) in _RANGE_RULES.items()
    }
    if "temperature_2m_min" in dataset.measures:
        conditions["min_above_max"] = "temperature_2m_min > temperature_2m_max"
    return {rule: condition for rule, condition in conditions.items() if condition}


def with_rule_violations(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Add a ``rules`` column listing the rules that each row violates. The array is empty for valid rows."""
    rule_checks = ", ".join(
        f"if({condition}, '{rule}', NULL)"
        for rule, condition in _violation_conditions(dataset).items()
    )
    return df.withColumn("rules", expr(f"array_compact(array({rule_checks}))"))


def nullify_invalid_values(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace invalid values with null. If the minimum temperature exceeds the maximum, both are set to null."""
    conditions = {
        column: f"{column} {condition}"
        for condition, columns in _RANGE_RULES.values()
        for column in columns
        if column in dataset.measures
    }
    for column in conditions.keys() & {"temperature_2m_min", "temperature_2m_max"}:
        conditions[column] += f" OR {_violation_conditions(dataset)['min_above_max']}"
    return df.withColumns(
        {
            name: expr(f"if({condition}, NULL, {name})")
            for name, condition in conditions.items()
        }
    )


def explode_violations(quarantined: DataFrame, dataset: Dataset) -> DataFrame:
    """Return one row per distinct reading and violated ``rule``, with its ``observed`` timestamp."""
    observed_at = (
        col(dataset.times[0] if dataset.times else "run_date")
        .cast("timestamp_ntz")
        .alias("observed")
    )
    return quarantined.select(
        "batch_seq", "city", observed_at, explode("rules").alias("rule")
    ).distinct()
