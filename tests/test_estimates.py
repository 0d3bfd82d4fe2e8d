"""Tests that approximate queries stay within their documented error bounds."""

import pandas as pd
import pytest

from fairskies.datasets import DATASETS
from fairskies.queries.exploration import approx_describe_histories
from fairskies.queries.quality import approx_history_sizes


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def table(data_dir: str, name: str) -> pd.DataFrame:
    return pd.read_parquet(f"{data_dir}/{name}.parquet")


def history(data_dir: str, dataset) -> pd.DataFrame:
    return table(data_dir, f"raw_{dataset.name}").drop_duplicates(
        list(dataset.history_key)
    )


def test_approximate_quartiles_are_within_error_bounds(spark, data_dir):
    histories = {dataset.name: history(data_dir, dataset) for dataset in DATASETS}
    result = approx_describe_histories(spark, data_dir).collect()
    assert len(result) == 19
    for row in result:
        non_null = histories[row.dataset][row.column_name].dropna()
        assert (row.n_values, row["min"], row["max"]) == (
            len(non_null),
            non_null.min(),
            non_null.max(),
        )
        for probability, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (non_null < estimate).sum() <= (probability + 0.005) * len(
                non_null
            ) + 1
            assert (non_null > estimate).sum() <= (1.005 - probability) * len(
                non_null
            ) + 1


def test_estimated_history_sizes_are_within_error_bounds(spark, data_dir):
    result = {
        (row.dataset, row.run_date): row
        for row in approx_history_sizes(spark, data_dir).collect()
    }
    for dataset in DATASETS:
        rows = table(data_dir, f"raw_{dataset.name}")
        for run_date in rows["run_date"].unique():
            cumulative_rows, row = rows[rows["run_date"] <= run_date], result.pop(
                (dataset.name, run_date)
            )
            n_readings = len(cumulative_rows.drop_duplicates(list(dataset.history_key)))
            assert row.n_raw_rows == len(cumulative_rows)
            assert row.est_history_rows == pytest.approx(n_readings, rel=0.05, abs=2)
            assert row.est_cities == pytest.approx(
                cumulative_rows["city"].nunique(), rel=0.05, abs=2
            )
    assert not result
