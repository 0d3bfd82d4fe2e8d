"""Read the tables of a legacy CSV-based installation line by line, to support files of any size.

A table ``T`` consists of ``T.csv`` and all ``T/part-*.csv`` files, each with its own header. Each line becomes a row
with the file's ``path``, a ``position`` that increases within the file, and the ``line`` text.
"""

import re
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    lit,
    ltrim,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    split,
    struct,
)

from fairskies.datasets import COLUMN_TYPES
from fairskies.functions.text import split_csv_line, is_full_match, parse_as
from fairskies.sources.folders import Folder


def _path_pattern(table_name: str) -> str:
    return re.escape(table_name) + r"(?:/part-[^/]*)?\.csv"


def split_files_into_lines(files_df: DataFrame) -> DataFrame:
    """Explode rows of file ``path`` and full ``content`` into one row per line."""
    return files_df.select(
        "path", posexplode(split("content", r"\r?\n|\r\z")).alias("position", "line")
    )


def read_folder_lines(
    spark: SparkSession, folder: str, table_names: Iterable[str]
) -> DataFrame:
    """Read the given tables' files as lines. Materialize the result before use, as positions differ between reads.

    Raises:
        FileNotFoundError: If the folder does not exist.
    """
    root, table_names = Folder(spark, folder), list(table_names)
    if not root.exists():
        raise FileNotFoundError(root.path)
    patterns = [
        f"{name}{suffix}" for name in table_names for suffix in (".csv", "/part-*.csv")
    ]
    text_df = spark.read.text(
        [root / pattern for pattern in patterns if root.last(pattern)]
    )
    position = struct(
        "_metadata.file_block_start", monotonically_increasing_id().alias("line_id")
    )
    path = regexp_extract(
        "_metadata.file_path", rf"({'|'.join(map(_path_pattern, table_names))})\z", 1
    )
    return text_df.select(
        path.alias("path"), position.alias("position"), col("value").alias("line")
    )


def parse_table_rows(
    lines_df: DataFrame, table_name: str, columns: Sequence[str]
) -> DataFrame:
    """Parse a table's lines by header name, dropping rows with no city. ``place`` holds the source path and position.

    Missing, truncated, empty or unparsable values become null. Integers may be written as ``3.0``.
    """
    table_df = lines_df.filter(is_full_match(col("path"), _path_pattern(table_name)))
    header_names = split_csv_line(ltrim(col("header.line"), lit("\N{BYTE ORDER MARK}")))
    indexes = array(*(array_position(header_names, name) - 1 for name in columns)).cast(
        "array<int>"
    )
    headers_df = table_df.groupBy("path").agg(
        F.min(struct("position", "line")).alias("header")
    )
    fields_df = (
        table_df.join(
            headers_df.select(
                "path", col("header.position").alias("first"), indexes.alias("indexes")
            ),
            "path",
        )
        .filter("position > first")
        .select(
            struct("path", "position").alias("place"),
            "indexes",
            split_csv_line(col("line")).alias("fields"),
        )
    )
    raw_df = fields_df.selectExpr(
        "place",
        *(f"get(fields, indexes[{i}]) AS {name}" for i, name in enumerate(columns)),
    )
    typed_df = raw_df.withColumns(
        {name: parse_as(col(name), COLUMN_TYPES[name]) for name in columns}
    )
    return typed_df.filter("city IS NOT NULL")
