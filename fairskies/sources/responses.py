"""Schemas, parsing and validation for landed HTTP responses from the weather provider.

Values are parsed with ``from_json``, which cannot distinguish a missing key from a JSON null. When a required field
is null, the body is parsed again as maps to tell the two apart. Complete bodies are parsed only once. Validation
results do not depend on the Spark session configuration.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from fairskies.datasets import ARCHIVE, CURRENT, FORECAST, Dataset
from fairskies.sources.inputs import RESPONSE_SCHEMA

# An attempt calls the endpoints in this order.
ENDPOINTS = ("geocoding", "archive", "forecast")
ATTEMPT_KEY = ("attempt_id", "city", "run_date")
FIRST_ERROR_STATUS = 400

NETWORK = "network"
MISSING_FIELD = "missing_field"
OTHER = "other"


@dataclass(frozen=True)
class Section:
    """The JSON object that holds a dataset, under a top-level ``key`` in an endpoint's response body.

    Datasets with time columns arrive as parallel arrays, and the others as scalar values.
    """

    dataset: Dataset
    endpoint: str
    key: str

    @property
    def is_series(self) -> bool:
        """Whether the fields are parallel arrays."""
        return bool(self.dataset.times)

    @property
    def fields(self) -> dict[str, str]:
        """A mapping from each required JSON key to its dataset column."""
        columns = (*self.dataset.times, *self.dataset.measures)
        return {"time" if column == "date" else column: column for column in columns}

    @property
    def data_type(self) -> str:
        """The section's type as DDL. Times are strings and all numbers are doubles until the section is flattened."""
        type_template = "array<{}>" if self.is_series else "{}"
        types = {
            key: "string" if column in self.dataset.times else "double"
            for key, column in self.fields.items()
        }
        return (
            "struct<"
            + ", ".join(
                f"{key}: {type_template.format(dtype)}" for key, dtype in types.items()
            )
            + ">"
        )


SECTIONS = {
    ARCHIVE: Section(ARCHIVE, "archive", "daily"),
    FORECAST: Section(FORECAST, "forecast", "hourly"),
    CURRENT: Section(CURRENT, "forecast", "current"),
}

_CANDIDATE_FIELDS = ("name", "latitude", "longitude")

# Top-level keys to parse for each endpoint, with their types. All other keys are ignored.
_BODY_TYPES = {
    "geocoding": {
        "results": "array<struct<name: string, latitude: double, longitude: double>>"
    },
    "archive": {"daily": SECTIONS[ARCHIVE].data_type},
    "forecast": {
        "hourly": SECTIONS[FORECAST].data_type,
        "current": SECTIONS[CURRENT].data_type,
        "timezone": "string",
    },
}

PARSED_SCHEMA = (
    "attempt_id bigint, city string, run_date date, endpoint string, response_fault string, content_fault string, "
    + ", ".join(
        f"{key} {data_type}"
        for body in _BODY_TYPES.values()
        for key, data_type in body.items()
    )
)

# Spark's JSON readers ignore trailing content after the first value. To detect it, wrap the body in an array with its
# checksum as the second element. The checksum is parsed at that position only if the body is a single JSON value.
_CHECKSUM = "string(xxhash64(json))"
_WRAPPED_BODY = f"""concat('{{"frame":[', json, ',{{"seal":"', {_CHECKSUM}, '"}}]}}')"""
_JSON_OBJECT_TYPE = "map<string, string>"
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)

# A check is a (SQL failure condition, reason) pair. The first matching condition determines the reported reason.
_Check = tuple[str, str]


def read_landed_responses(
    spark: SparkSession, landing_path: str, file_format: str = "parquet"
) -> DataFrame:
    """Read responses from a landing folder of Parquet or JSON Lines files, which may be partitioned by run date."""
    responses = spark.read.load(
        landing_path, format=file_format, schema=RESPONSE_SCHEMA
    )
    return responses.select(StructType.fromDDL(RESPONSE_SCHEMA).names)


def land_responses(responses: DataFrame, landing_path: str) -> None:
    """Append responses to a landing folder, partitioned by run date so a daily run reads only its own partition."""
    responses.write.mode("append").partitionBy("run_date").parquet(landing_path)


def _from_json_sql(json_expr: str, schema: str) -> str:
    return f"from_json({json_expr}, '{schema}', {_STRICT_JSON_OPTIONS})"


def _has_missing_keys(map_col: str, keys) -> str:
    return " OR ".join(f"NOT map_contains_key({map_col}, '{key}')" for key in keys)


def _first_failure(checks: list[_Check]) -> str:
    return (
        "CASE "
        + " ".join(f"WHEN {condition} THEN '{reason}'" for condition, reason in checks)
        + " END"
    )


def _case_by_endpoint(expressions: dict[str, str]) -> str:
    return (
        "CASE endpoint "
        + " ".join(f"WHEN '{name}' THEN {sql}" for name, sql in expressions.items())
        + " END"
    )


def _get_sections(endpoint: str) -> list[Section]:
    return [section for section in SECTIONS.values() if section.endpoint == endpoint]


def _parse_body_sql(endpoint: str) -> str:
    fields_ddl = ", ".join(
        f"{key}: {data_type}" for key, data_type in _BODY_TYPES[endpoint].items()
    )
    return _case_by_endpoint(
        {
            endpoint: _from_json_sql(
                "framed", f"frame array<struct<{fields_ddl}, seal: string>>"
            )
        }
    )


def _get_body_sql(endpoint: str) -> str:
    return f"get({endpoint}.frame, 0)"


def _has_valid_checksum(endpoint: str) -> str:
    return f"get({endpoint}.frame, 1).seal <=> seal"


def _has_required_null(endpoint: str) -> str:
    if endpoint == "geocoding":
        required_fields = [
            f"get({_get_body_sql(endpoint)}.results, 0).{key}"
            for key in _CANDIDATE_FIELDS
        ]
    else:
        required_fields = [
            f"{_get_body_sql(endpoint)}.{s.key}.{key}"
            for s in _get_sections(endpoint)
            for key in s.fields
        ]
    return " OR ".join(
        [
            f"NOT {_has_valid_checksum(endpoint)}",
            *(f"{field} IS NULL" for field in required_fields),
        ]
    )


def _revalidation_exprs() -> list[str]:
    """Build SQL that reparses a suspect body into a validity flag and a map per object (null for non-objects)."""
    trailing_element = (
        f"get({_from_json_sql('framed', 'frame array<string>')}.frame, 1)"
    )
    exprs = {
        "is_valid": f"""{trailing_element} <=> concat('{{"seal":"', seal, '"}}')""",
        "body_members": _from_json_sql("json", _JSON_OBJECT_TYPE),
        "place_members": f"get({_from_json_sql('json', f'results array<{_JSON_OBJECT_TYPE}>')}.results, 0)",
        **{
            f"{s.key}_members": f"{_from_json_sql('json', f'{s.key} {_JSON_OBJECT_TYPE}')}.{s.key}"
            for s in SECTIONS.values()
        },
    }
    return [f"if(suspect, {expr}, NULL) AS {name}" for name, expr in exprs.items()]


def _response_checks(endpoint: str) -> list[_Check]:
    """Return the checks that fail an attempt as soon as the response is received."""
    checks = [("NOT is_valid", NETWORK), ("body_members IS NULL", OTHER)]
    if endpoint != "geocoding":
        return [
            *checks,
            (
                _has_missing_keys(
                    "body_members", (section.key for section in _get_sections(endpoint))
                ),
                MISSING_FIELD,
            ),
        ]
    return [
        *checks,
        (_has_missing_keys("body_members", ["results"]), MISSING_FIELD),
        ("place_members IS NULL", OTHER),
        (_has_missing_keys("place_members", _CANDIDATE_FIELDS), MISSING_FIELD),
    ]


def _content_checks(section: Section) -> list[_Check]:
    """Return the checks for errors that prevent a section from being flattened into rows."""
    map_col = f"{section.key}_members"
    checks = [
        (f"suspect AND {map_col} IS NULL", OTHER),
        (f"suspect AND ({_has_missing_keys(map_col, section.fields)})", MISSING_FIELD),
    ]
    if section.is_series:
        section_expr = f"{_get_body_sql(section.endpoint)}.{section.key}"
        checks.append((f"{section_expr}.time IS NULL", OTHER))
        for key in list(section.fields)[1:]:
            checks.append(
                (
                    f"array_size({section_expr}.{key}) != array_size({section_expr}.time)",
                    OTHER,
                )
            )
            checks.append(
                (
                    f"{section_expr}.{key} IS NULL AND {map_col}['{key}'] IS NOT NULL",
                    OTHER,
                )
            )
    return checks


def parse_responses(responses: DataFrame) -> DataFrame:
    """Parse and validate each response independently, without a shuffle. Malformed bodies never fail the job.

    The result follows ``PARSED_SCHEMA``. ``response_fault`` is the reason the call itself failed, and ``content_fault``
    the reason its weather data cannot be flattened; each is 'network', 'missing_field', 'other' or null. The remaining
    columns hold the body's top-level keys, and are null for other endpoints, error statuses and invalid JSON.
    """
    response_fault_exprs = {
        name: f"if(suspect, {_first_failure(_response_checks(name))}, NULL)"
        for name in ENDPOINTS
    }
    content_fault_exprs = {
        name: _first_failure(
            [
                check
                for section in _get_sections(name)
                for check in _content_checks(section)
            ]
        )
        for name in ENDPOINTS
        if _get_sections(name)
    }
    value_exprs = [
        f"if({_has_valid_checksum(name)}, {_get_body_sql(name)}.{key}, NULL) AS {key}"
        for name in ENDPOINTS
        for key in _BODY_TYPES[name]
    ]
    return (
        responses.selectExpr(
            *ATTEMPT_KEY,
            "endpoint",
            f"if(status < {FIRST_ERROR_STATUS}, body, NULL) AS json",
        )
        .selectExpr("*", f"{_CHECKSUM} AS seal", f"{_WRAPPED_BODY} AS framed")
        .selectExpr("*", *(f"{_parse_body_sql(name)} AS {name}" for name in ENDPOINTS))
        .selectExpr(
            "*",
            f"{_case_by_endpoint({name: _has_required_null(name) for name in ENDPOINTS})} AS suspect",
        )
        .selectExpr("*", *_revalidation_exprs())
        .selectExpr(
            *ATTEMPT_KEY,
            "endpoint",
            f"{_case_by_endpoint(response_fault_exprs)} AS response_fault",
            f"{_case_by_endpoint(content_fault_exprs)} AS content_fault",
            *value_exprs,
        )
    )
