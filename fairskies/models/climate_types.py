"""Cluster cities into climate types with k-means on the mean and standard deviation of highs, and mean rainfall."""

from dataclasses import dataclass, replace

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    avg,
    col,
    count,
    least,
    lit,
    stddev_pop,
    struct,
    transform,
)

from fairskies.functions.vectors import squared_distance

FEATURES = ("mean_max", "std_max", "mean_rain")
MODEL_SCHEMA = "means array<double>, scales array<double>, centres array<array<double>>"

_CITIES_PER_TASK = 250_000
_MIN_TASKS = 4
_SEED = 0

# Round features to this precision so that results do not depend on floating-point summation order.
_DECIMALS = 9


def climate_features(days: DataFrame, min_days: int = 365) -> DataFrame:
    """Compute ``FEATURES`` for each city with at least ``min_days`` non-null highs and rainfall values.

    Args:
        days: The latest archive row per city and date.
    """
    return (
        days.groupBy("city")
        .agg(
            avg("temperature_2m_max").alias("mean_max"),
            stddev_pop("temperature_2m_max").alias("std_max"),
            avg("rain_sum").alias("mean_rain"),
            least(count("temperature_2m_max"), count("rain_sum")).alias("n_days"),
        )
        .filter(col("n_days") >= min_days)
        .drop("n_days")
    )


@dataclass(frozen=True)
class ClimateTypes:
    """A fitted k-means model: feature scaling parameters and cluster centroids in standardized units."""

    means: list[float]
    scales: list[float]
    centres: list[list[float]]

    @classmethod
    def from_table(cls, table: DataFrame) -> "ClimateTypes":
        """Load a model serialized by ``to_table``."""
        return cls(**table.first().asDict())

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as a single-row DataFrame with ``MODEL_SCHEMA``."""
        params = struct(lit(self.means), lit(self.scales), lit(self.centres)).cast(
            f"struct<{MODEL_SCHEMA}>"
        )
        return (
            spark.range(1, numPartitions=1)
            .select(params.alias("model"))
            .select("model.*")
        )

    def point(self) -> Column:
        """Return the standardized features as an array column."""
        scaling_params = zip(FEATURES, self.means, self.scales)
        return array(
            *(
                (F.round(name, _DECIMALS) - mean) * scale
                for name, mean, scale in scaling_params
            )
        )

    def nearest(self) -> Column:
        """Return a struct with the squared ``distance`` and ``cluster`` index of the centroid nearest to ``point``."""

        def compute_distance(centroid: Column, cluster: Column) -> Column:
            return struct(
                squared_distance(col("point"), centroid).alias("distance"),
                cluster.alias("cluster"),
            )

        return array_min(
            transform(lit(self.centres).cast("array<array<double>>"), compute_distance)
        )

    def assign(self, features: DataFrame) -> DataFrame:
        """Add a ``cluster`` column to the output of ``climate_features``, including cities unseen in training."""
        points = features.withColumn("point", self.point())
        return points.select(
            *features.columns, self.nearest()["cluster"].alias("cluster")
        )


def _reseed_empty_clusters(
    model: ClimateTypes, points: DataFrame, n_clusters: int
) -> ClimateTypes:
    """Drop empty clusters and reseed at the points farthest from their centroids, up to ``n_clusters`` clusters."""
    while True:
        clusters = (
            points.withColumn("nearest", model.nearest())
            .groupBy("nearest.cluster")
            .agg(F.max(struct("nearest.distance", "point")).alias("farthest"))
            .collect()
        )
        centroids = [
            model.centres[cluster]
            for cluster in sorted(row.cluster for row in clusters)
        ]
        max_distance, farthest_point = max(row.farthest for row in clusters)
        if len(centroids) == n_clusters or max_distance < 10 ** (-2 * _DECIMALS - 6):
            return replace(model, centres=centroids)
        model = replace(model, centres=[*centroids, farthest_point])


def fit_climate_clusters(features: DataFrame, n_clusters: int = 5) -> ClimateTypes:
    """Fit ``n_clusters`` non-empty clusters, or one per distinct point if fewer. Constant features are ignored."""
    feature_cols = [F.round(name, _DECIMALS) for name in FEATURES]
    n_cities, means, stddevs = features.agg(
        count("*"),
        array(*(F.round(avg(column), _DECIMALS) for column in feature_cols)),
        array(*(F.round(stddev_pop(column), _DECIMALS) for column in feature_cols)),
    ).first()
    if n_cities == 0:
        return ClimateTypes([0.0] * len(FEATURES), [0.0] * len(FEATURES), [])

    model = ClimateTypes(
        means, [1 / stddev if stddev else 0.0 for stddev in stddevs], []
    )
    points = features.select("city", model.point().alias("point"))

    # K-means initialization samples per partition, so partition and sort deterministically for reproducible results.
    partitioned = points.repartition(
        max(_MIN_TASKS, n_cities // _CITIES_PER_TASK), "city"
    ).sortWithinPartitions("city")
    k_means = KMeans(k=n_clusters, seed=_SEED, initSteps=3, maxIter=100, tol=0.01)
    k_means_model = k_means.fit(
        partitioned.select(array_to_vector("point").alias("features"))
    )
    centroids = [centroid.tolist() for centroid in k_means_model.clusterCenters()]
    return _reseed_empty_clusters(replace(model, centres=centroids), points, n_clusters)
