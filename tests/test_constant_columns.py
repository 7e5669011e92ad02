"""Tests for a column that is constant in the training split of a multi-file table.

Merging per-file partial sums leaves a standard deviation of about 1e-16, which must still be treated as 0.
"""

from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from tabwright.operators import selection
from tabwright.plans import cleaning, features, splits

TRAIN_FARE = 7.8958


@pytest.fixture(scope="module")
def layouts(tables, tmp_path_factory) -> dict[int, str]:
    """Data directories keyed by Parquet file count. Held-out rows have a fare of TRAIN_FARE + 1."""
    table = pq.read_table(Path(tables, "split_passengers.parquet"))
    fares = pc.if_else(pc.equal(table["split"], "train"), TRAIN_FARE, TRAIN_FARE + 1)
    table = table.set_column(table.column_names.index("fare"), "fare", fares)
    data_dirs = {num_files: tmp_path_factory.mktemp("constant") for num_files in (1, 4)}
    for num_files, data_dir in data_dirs.items():
        (data_dir / "split_passengers.parquet").mkdir()
        for i, row_indices in enumerate(
            np.array_split(np.arange(table.num_rows), num_files)
        ):
            pq.write_table(
                table.take(pa.array(row_indices)),
                data_dir / "split_passengers.parquet" / f"{i}.parquet",
            )
    return {num_files: str(data_dir) for num_files, data_dir in data_dirs.items()}


@pytest.mark.parametrize(
    "job",
    [features.standard_scale, features.robust_scale, features.prepare_features],
    ids=lambda job: job.__name__,
)
def test_constant_column_uses_unit_scale(spark, layouts, job):
    scaled = job(spark, layouts[4]).toPandas()
    assert set(scaled.fare[scaled.split == "train"]) == {0}
    np.testing.assert_allclose(scaled.fare[scaled.split != "train"], 1)


def test_held_out_cluster_distribution_matches_train(spark, layouts):
    imputed = cleaning.impute_cluster_mode(spark, layouts[4]).toPandas()
    cluster_shares = pd.crosstab(
        imputed.split == "train", imputed.cluster, normalize="index"
    )
    np.testing.assert_allclose(
        cluster_shares.loc[False], cluster_shares.loc[True], atol=0.05
    )


def test_constant_column_has_zero_variance(spark, layouts):
    train_df = spark.read.parquet(f"{layouts[4]}/split_passengers.parquet").where(
        "split = 'train'"
    )
    assert selection.variances(train_df, ["fare"]) == {"fare": 0}
