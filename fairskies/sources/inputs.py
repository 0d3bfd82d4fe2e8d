"""Read the ``<name>.parquet`` input tables of a data folder with explicit schemas."""

from pyspark.sql import DataFrame, SparkSession

from fairskies.datasets import DATASETS, Dataset, build_ddl_schema
from fairskies.session import enable_skew_join

CITY_LIST_SCHEMA = "city string"
CITY_DIMENSION_SCHEMA = "city_id bigint, city string"
FILE_SCHEMA = "path string, modified_at timestamp_ntz, content string"
LAYER_FILE_SCHEMA = "path string, content string"
RESPONSE_SCHEMA = "attempt_id bigint, city string, run_date date, endpoint string, status int, body string, fetched_at timestamp_ntz"


def nan_to_null(df: DataFrame, dataset: Dataset) -> DataFrame:
    """Replace NaN with null in measure columns. Operators rely on this because Spark sorts and counts NaN as a value."""
    return df.selectExpr(
        *(
            (
                f"nanvl({name}, NULL) AS {name}"
                if name in dataset.measures and data_type == "double"
                else name
            )
            for name, data_type in df.dtypes
        )
    )


class Inputs:
    """Reader for the input tables in a data folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        enable_skew_join(spark)
        self.spark = spark
        self.data_dir = str(data_dir).rstrip("/")

    def _read(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.data_dir}/{table_name}.parquet"
        )

    def city_list(self) -> DataFrame:
        """Read the manually maintained list of cities to extract daily. It may contain duplicates and nulls."""
        return self._read("city_list", CITY_LIST_SCHEMA)

    def city_dimension(self) -> DataFrame:
        """Read the most recently stored city dimension."""
        return self._read("city_dim", CITY_DIMENSION_SCHEMA)

    def responses(self) -> DataFrame:
        """Read the weather provider's HTTP responses, one per row."""
        return self._read("api_responses", RESPONSE_SCHEMA)

    def retry_responses(self) -> DataFrame:
        """Read the provider responses that retries replay in place of network calls."""
        return self._read("retry_responses", RESPONSE_SCHEMA)

    def layer_files(self) -> DataFrame:
        """Read the files of a legacy CSV-based installation, one row per file with its full content."""
        return self._read("layer_files", LAYER_FILE_SCHEMA)

    def files(self) -> DataFrame:
        """Read the landing folder's files, one row per file with its full content."""
        return self._read("raw_files", FILE_SCHEMA)

    def delivered(self, dataset: Dataset) -> DataFrame:
        """Read all of a dataset's raw merge input rows, unmodified."""
        return self._read(
            f"raw_{dataset.name}", build_ddl_schema(dataset.stored_columns)
        )

    def rows(self, dataset: Dataset) -> DataFrame:
        """Read a dataset's raw rows, replacing NaN measures with null."""
        return nan_to_null(self.delivered(dataset), dataset)

    def all_rows(self) -> dict[Dataset, DataFrame]:
        """Return the rows of all three datasets, keyed by dataset."""
        return {dataset: self.rows(dataset) for dataset in DATASETS}
