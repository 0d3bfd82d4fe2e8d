"""Raw CSV files in the landing folder: one small file per dataset, run date and city.

Headers drift between files, but Spark's CSV reader applies one schema to all files by position. Files are therefore
read whole, as ``(path, modified_at, content)`` rows, and each is parsed using its own header.
"""

import re
from collections.abc import Sequence
from datetime import date
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_position,
    col,
    collect_list,
    collect_set,
    concat,
    concat_ws,
    count_if,
    explode,
    expr,
    get,
    least,
    lit,
    posexplode,
    regexp_extract,
    replace,
    size,
    sort_array,
    split,
    struct,
    substr,
    when,
)

from fairskies.datasets import DATASETS, WEATHER_TYPES, Dataset
from fairskies.functions.names import raw_file_path
from fairskies.functions.text import (
    DATE_PATTERN,
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    split_csv_line,
    is_full_match,
    parse_as,
)
from fairskies.sources.csv_tables import to_csv_line
from fairskies.sources.folders import Folder

IGNORED = "ignored"

_FOLDERS = sorted({dataset.folder for dataset in DATASETS})
_DATE_FOLDER = rf"\Araw/({'|'.join(_FOLDERS)})/({DATE_PATTERN})/"
_SCHEME_AND_HOST = r"\A[\w+.-]+:(//[^/]*)?"
_NULL_TOKENS = ("", "n/a")
_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_landing_folder(
    spark: SparkSession, landing: str, run_date: date | None = None
) -> DataFrame:
    """Read the files under ``<landing>/raw``, optionally for a single run date.

    Spark lists zero-byte files but returns no rows for them, so they are added from its file listing with a null
    ``modified_at``.
    """
    root = Folder(spark, landing)
    folders = [
        root / folder
        for folder in root.glob(f"raw/*/{run_date}" if run_date else "raw")
    ]
    binary_files = spark.read.load(
        folders, format="binaryFile", recursiveFileLookup=True
    )
    files = _to_file_rows(binary_files, root)
    root_length = len(re.sub(_SCHEME_AND_HOST, "", root.path))
    paths = [
        unquote(re.sub(_SCHEME_AND_HOST, "", uri))[root_length + 1 :]
        for uri in binary_files.inputFiles()
    ]
    empty_files = spark.createDataFrame(
        pa.table({"path": pa.array(paths, pa.string())})
    ).join(files, "path", "left_anti")
    return files.unionByName(
        empty_files.withColumn("content", lit("")), allowMissingColumns=True
    )


def stream_landing_folder(spark: SparkSession, landing: str, **options) -> DataFrame:
    """Stream the files under ``<landing>/raw``, except zero-byte files. ``options`` are passed to the Spark source."""
    root = Folder(spark, landing)
    reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    return _to_file_rows(
        reader.load(root / "raw", recursiveFileLookup=True, **options), root
    )


def _to_file_rows(binary_files: DataFrame, root: Folder) -> DataFrame:
    """Convert rows from Spark's ``binaryFile`` source to file rows, with paths relative to the landing folder."""
    return binary_files.select(
        substr("path", lit(len(root.path) + 2)).alias("path"),
        col("modificationTime").cast("timestamp_ntz").alias("modified_at"),
        col("content").cast("string"),
    )


def filter_files_by_date(files: DataFrame, run_date: date) -> DataFrame:
    """Filter files to one run date's folders, using a predicate that is pushed down to the scan."""
    return files.filter(
        " OR ".join(
            f"startswith(path, 'raw/{folder}/{run_date}/')" for folder in _FOLDERS
        )
    )


def _folder_date() -> Column:
    return regexp_extract("path", _DATE_FOLDER, 2).try_cast("date")


def route_files(files: DataFrame) -> DataFrame:
    """Add ``kind``, ``run_date`` and ``file_city`` columns, derived only from each file's path.

    Notes, backups and misplaced copies get the kind 'ignored' and a null date and city.
    """
    kind = when(_folder_date().isNull(), IGNORED)
    for dataset in DATASETS:
        matches_dataset = is_full_match(
            col("path"),
            rf"raw/{dataset.folder}/{DATE_PATTERN}/{dataset.name}_meteo_[^/]*\.csv",
        )
        kind = kind.when(matches_dataset, dataset.name)
    is_data_file = col("kind") != IGNORED
    return files.withColumn("kind", kind.otherwise(IGNORED)).withColumns(
        {
            "run_date": when(is_data_file, _folder_date()),
            "file_city": when(
                is_data_file, regexp_extract("path", r"_meteo_([^/]*)\.csv\z", 1)
            ),
        }
    )


def batch_completeness(files: DataFrame) -> DataFrame:
    """Return the data file count per dataset and a completeness ``status`` for each run date.

    The status is 'missing_folder', 'missing_dataset' or 'ok'. A file without rows counts as present.
    """
    routed_files = route_files(files).select(
        _folder_date().alias("run_date"),
        regexp_extract("path", _DATE_FOLDER, 1).alias("folder"),
        "kind",
    )
    file_counts = {
        f"n_{dataset.name}_files": count_if(col("kind") == dataset.name)
        for dataset in DATASETS
    }
    status = (
        when(size(collect_set("folder")) < len(_FOLDERS), "missing_folder")
        .when(least(*file_counts.values()) == 0, "missing_dataset")
        .otherwise("ok")
    )
    return (
        routed_files.filter("run_date IS NOT NULL")
        .groupBy("run_date")
        .agg(
            *(count.alias(name) for name, count in file_counts.items()),
            status.alias("status"),
        )
    )


def _split_header_and_body(routed_files: DataFrame) -> DataFrame:
    """Split each file's content into ``header`` (column names, or null if absent) and the remaining ``body``."""
    first_line = regexp_extract("content", r"\A\x{FEFF}?([^\r\n]*)", 1)
    return routed_files.withColumn("first_line", first_line).select(
        "path",
        "kind",
        "run_date",
        when(col("first_line") != "", split_csv_line(col("first_line"))).alias(
            "header"
        ),
        get(split("content", "\n", 2), 1).alias("body"),
    )


def _explode_data_lines(split_files: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode each body into one row per non-blank line, split into ``fields``."""
    text = replace(concat("body", lit("\n")), lit("\r\n"), lit("\n"))
    lines = split_files.select(
        *passthrough_cols, explode(split(text, "\n")).alias("line")
    )
    return lines.filter(col("line").rlike(r"\S")).select(
        *passthrough_cols, split_csv_line(col("line")).alias("fields")
    )


def read_rows(files: DataFrame, datasets: Sequence[Dataset] = DATASETS) -> DataFrame:
    """Parse each data line into a typed row prefixed with ``path``, ``dataset`` and ``run_date``, in a single pass.

    A dataset's columns are matched by header name, and columns of other datasets are null. Missing, truncated, empty
    or unparsable values also become null, and the rest of the row is kept.
    """
    columns = list(
        dict.fromkeys(name for dataset in datasets for name in dataset.columns)
    )
    datasets_by_column = {
        name: [dataset.name for dataset in datasets if name in dataset.columns]
        for name in columns
    }
    positions = [
        when(
            col("kind").isin(datasets_by_column[name]),
            array_position("header", name) - 1,
        )
        for name in columns
    ]

    data_files = route_files(files).filter(
        col("kind").isin([dataset.name for dataset in datasets])
    )
    files_with_positions = _split_header_and_body(data_files).withColumn(
        "places", array(*positions).cast("array<int>")
    )
    field_exprs = [
        f"get(fields, places[{index}]) AS {name}" for index, name in enumerate(columns)
    ]
    return (
        _explode_data_lines(files_with_positions, "path", "kind", "run_date", "places")
        .selectExpr("path", "kind AS dataset", "run_date", *field_exprs)
        .withColumns(
            {name: parse_as(col(name), WEATHER_TYPES[name]) for name in columns}
        )
    )


def to_csv_files(df: DataFrame, dataset: Dataset, extractions: DataFrame) -> DataFrame:
    """Serialize rows in time order to one CSV ``path`` and ``content`` per run date and city.

    This is the inverse of ``read_rows``. In file names, slashes are escaped as ``%2F`` and percent signs as ``%25``.

    Args:
        df: Extracted rows. Each file holds the rows of a single response, which bounds its size.
        extractions: The ``run_date`` and ``city`` of each file. An extraction without rows gets a header-only file.
    """
    line = struct(*dataset.times[:1], to_csv_line(dataset.columns).alias("text"))
    lines = df.groupBy("run_date", "city").agg(
        sort_array(collect_list(line))["text"].alias("lines")
    )
    content = concat_ws("\n", lit(",".join(dataset.columns)), "lines", lit(""))
    path = raw_file_path(
        dataset, col("run_date"), expr("replace(replace(city, '%', '%25'), '/', '%2F')")
    )
    return extractions.join(lines, ["run_date", "city"], "left").select(
        path.alias("path"), content.alias("content")
    )


def infer_column_types(files: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each dataset column, and count the files that lack it."""
    data_files = _split_header_and_body(
        route_files(files).filter(col("kind") != IGNORED)
    )
    file_totals = data_files.groupBy("kind").agg(F.count("*").alias("n_all_files"))
    header_counts = (
        data_files.select(
            "kind", explode(array_distinct("header")).alias("column_name")
        )
        .groupBy("kind", "column_name")
        .agg(F.count("*").alias("n_files"))
    )

    types = ("integer", "double", "string")
    raw_value = get("fields", col("place"))
    type_index = (
        when(is_full_match(raw_value, INTEGER_PATTERN), 0)
        .when(is_full_match(raw_value, DECIMAL_PATTERN), 1)
        .otherwise(2)
    )
    value_stats = (
        _explode_data_lines(data_files, "kind", "header")
        .select("kind", "fields", posexplode("header").alias("place", "column_name"))
        .select(
            "kind",
            "column_name",
            when(~raw_value.isin(*_NULL_TOKENS), type_index).alias("fits"),
        )
        .groupBy("kind", "column_name")
        .agg(
            F.max("fits").alias("fits_all"),
            F.count("fits").alias("n_values"),
            F.count("*").alias("n_fields"),
        )
    )
    return (
        header_counts.join(value_stats, ["kind", "column_name"], "left")
        .join(file_totals, "kind")
        .fillna(0, ["n_values", "n_fields"])
        .select(
            col("kind").alias("dataset"),
            "column_name",
            get(lit(list(types)), col("fits_all")).alias("inferred_type"),
            "n_files",
            expr("n_all_files - n_files").alias("n_files_without"),
            "n_values",
            expr("n_fields - n_values").alias("n_missing"),
        )
    )
