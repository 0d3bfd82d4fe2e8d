"""Read, normalize and deduplicate the corpus tables in a data directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    crc32,
    lit,
    max_by,
    struct,
    to_json,
    xxhash64,
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` Parquet table."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def deduplicate_by_id(
    df: DataFrame, id_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Drop rows with a null id and deduplicate by id, keeping the row whose content sorts last.

    Ids are usually unique. Checking that first scans only the id column and avoids shuffling the content.
    """
    valid_df = df.filter(col(id_col).isNotNull())
    if valid_df.groupBy(id_col).count().filter("count > 1").isEmpty():
        return valid_df
    row = struct("*")
    max_row = max_by(row, struct(content_col, to_json(row)))
    return valid_df.groupBy(id_col).agg(max_row.alias("row")).select("row.*")


def select_texts(df: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Select the id and text columns, deduplicated by id. Neither column contains nulls."""
    return deduplicate_by_id(
        df.select(col(id_col).cast("long"), text_or_empty().alias("text")), id_col
    )


def text_or_empty(column: str = "text") -> Column:
    """Cast a column to string, replacing nulls with the empty string."""
    return coalesce(col(column).cast("string"), lit(""))


def binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one ``label`` (0 or 1) per document. Other values are dropped, and conflicting labels resolve to 1."""
    typed_df = labels.select(
        col("doc_id").cast("long"), col(label_col).try_cast("int").alias("label")
    )
    return (
        typed_df.filter("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )


def sample_labels(labels: DataFrame, label_col: str, max_rows: int) -> DataFrame:
    """Deterministically sample at most ``max_rows`` rows of ``binary_labels`` by hashing the id."""
    return (
        binary_labels(labels, label_col)
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_rows)
    )


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout split whose labels are reserved for evaluation."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0
