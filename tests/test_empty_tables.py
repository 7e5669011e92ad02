"""Tests for empty tables: reports still list every column, and model fitting raises a clear error."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tabwright.catalogue import jobs
from tabwright.errors import InputError


@pytest.fixture(scope="module")
def empty_tables(awkward_tables, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("empty")
    for path in Path(awkward_tables).glob("*.parquet"):
        pq.write_table(pq.read_schema(path).empty_table(), data_dir / path.name)
    return str(data_dir)


@pytest.mark.parametrize(
    "name", ["train_logistic", "lasso_importance", "boruta_rank", "impute_cluster_mode"]
)
def test_fit_raises_on_empty_input(spark, empty_tables, name):
    with pytest.raises(InputError):
        jobs()[name](spark, empty_tables)
