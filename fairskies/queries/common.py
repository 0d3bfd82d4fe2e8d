"""Views over the input tables, shared by many queries."""

from pyspark.sql import DataFrame

from fairskies.datasets import ARCHIVE, DATASETS, Dataset
from fairskies.operators.dimension import extend_dimension, filter_member_cities
from fairskies.operators.frames import repartition_by_key_range
from fairskies.operators.history import history, latest
from fairskies.sources.inputs import Inputs


class Views(Inputs):
    """A directory's input tables, plus derived views that match the jobs' output without persisting anything."""

    def history(self, dataset: Dataset) -> DataFrame:
        """Deduplicate a dataset, keeping the last occurrence of each distinct reading."""
        return history(self.rows(dataset), dataset)

    def histories(self) -> dict[Dataset, DataFrame]:
        """Return the history of each of the three datasets."""
        return {dataset: self.history(dataset) for dataset in DATASETS}

    def latest(self, dataset: Dataset) -> DataFrame:
        """Return the latest batch's row per city and day, city and hour, or city, depending on the dataset."""
        df = self.rows(dataset)
        # Without a time column, a hot city is a single key, so it must be deduplicated before the shuffle to avoid skew.
        return latest(
            repartition_by_key_range(df, dataset.slot_key) if dataset.times else df,
            dataset,
        )

    def extended_dimension(self) -> DataFrame:
        """Return the stored dimension extended with ids for the archive's new cities."""
        return extend_dimension(self.city_dimension(), self.rows(ARCHIVE))

    def of_members(self, df: DataFrame) -> DataFrame:
        """Filter to rows whose city is in the extended dimension."""
        return filter_member_cities(df, self.city_dimension(), self.rows(ARCHIVE))
