"""Shared fixtures for the corpus operator tests."""

import pytest

from fairskies.llm.queries import TOKENIZER
from fairskies.llm.tokenizing import tokenizer_file
from tests.comparing import settings


@pytest.fixture(scope="package", autouse=True)
def few_partitions(spark):
    """Use just enough shuffle partitions to exercise partition boundaries, since each one costs a Python task."""
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        yield


@pytest.fixture(scope="session")
def tokenizer_path() -> str:
    """Return the path to a tokenizer that discards whitespace."""
    return tokenizer_file(TOKENIZER)
