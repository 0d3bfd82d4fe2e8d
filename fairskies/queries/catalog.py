"""Query lookup by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from fairskies.queries import (
    climate,
    daily,
    destinations,
    exploration,
    extraction,
    histories,
    landing,
    learning,
    quality,
    star,
    streams,
    upkeep,
)

Query = Callable[[SparkSession, str], DataFrame]

_JOBS = (daily, extraction, landing, histories, star, upkeep, streams)
_ANALYSES = (exploration, quality, destinations, climate, learning)


def all_queries() -> dict[str, Query]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (*_JOBS, *_ANALYSES)
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }
