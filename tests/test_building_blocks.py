"""Tests for ranks, quantiles, lookups and batch sums: correctness on small and large inputs, and skew handling."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct, lit, spark_partition_id

from tabwright.errors import SettingsError
from tabwright.operators.blockwise import sum_over_batches
from tabwright.operators.lookup import LookupTable, lookup
from tabwright.operators.ordering import repeat_rows, running_totals, with_next
from tabwright.operators.quantiles import QUARTILES, Distribution, column_quantiles
from tests.support import column_frame, physical_plan, session_settings, values

NO_COALESCING = {"spark.sql.adaptive.coalescePartitions.enabled": False}


def largest_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.usefixtures("at_any_size")
def test_running_totals_match_cumulative_sum(spark):
    rng = np.random.default_rng(0)
    sort_keys = rng.permutation(
        np.concatenate([[0.0, 1e300, -1e300], rng.normal(size=697)])
    ).tolist()
    rows = [
        (id_, [None, "a", "b"][id_ % 3], sort_key, id_ % 5)
        for id_, sort_key in enumerate(sort_keys)
    ]
    df = spark.createDataFrame(rows, "id bigint, g string, at double, w int")
    result = running_totals(df, len(rows), ["g"], ["at"], {"total": "w"}).collect()
    assert len(result) == len(rows)
    for row in result:
        group = [
            (sort_key, weight)
            for _, group_key, sort_key, weight in rows
            if group_key == row.g
        ]
        assert row.total_before == sum(
            weight for sort_key, weight in group if sort_key < row.at
        )
        assert row.total_total == sum(weight for _, weight in group)


@pytest.mark.usefixtures("as_if_large")
def test_running_totals_distribute_a_large_group_across_partitions(spark):
    with session_settings(spark, NO_COALESCING):
        ranked = running_totals(
            spark.range(5000).withColumn("g", lit(1)), 5000, ["g"], ["id"], {"n": "1"}
        )
        assert largest_partition_share(ranked.filter("n_before = id")) < 0.5


@pytest.mark.usefixtures("at_any_size")
def test_with_next_crosses_block_boundaries(spark):
    result = with_next(
        spark.range(400).selectExpr("id", "1 as g", "id * 2 as x"), ["g"], "id", ["x"]
    )
    assert values(result, "next_x") == [*range(2, 800, 2), None]


@pytest.mark.usefixtures("at_any_size")
def test_repeat_rows_produces_requested_number_of_copies(spark):
    repeated = repeat_rows(
        column_frame(spark, [0, 1, 4096, 9000], "int"), "x", "copy", 9000
    )
    summary = repeated.groupBy("x").agg(
        count_distinct("copy"), count("*"), F.min("copy"), F.max("copy")
    )
    assert sorted(map(tuple, summary.collect())) == [
        (n, n, n, 1, n) for n in (1, 4096, 9000)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_repeat_rows_distributes_many_small_counts_across_partitions(spark):
    counts = spark.range(0, 100, 1, 1).withColumn("times", lit(100))
    assert (
        largest_partition_share(repeat_rows(counts, "times", "copy", 100 * 100)) < 0.5
    )
    assert repeat_rows(counts, "times", "copy", 100 * 100).rdd.getNumPartitions() == 84


@pytest.mark.usefixtures("at_any_size")
def test_quantiles_match_numpy(spark):
    data = np.concatenate(
        [np.random.default_rng(1).lognormal(size=600), np.full(300, 1.0), [0.0, -0.0]]
    )
    levels = {
        f"q{index}": level for index, level in enumerate([0, 0.05, 0.25, 0.5, 0.731, 1])
    }
    actual = column_quantiles(
        column_frame(spark, [*data.tolist(), None, math.nan]), ["x"], levels
    )["x"]
    assert list(actual.values()) == pytest.approx(
        np.quantile(data, list(levels.values())), rel=1e-12
    )


@pytest.mark.parametrize(
    ("data", "expected"),
    [
        ([1.0, 2.0, 4.0, 10.0], [1.75, 3, 5.5]),
        ([7.0], [7, 7, 7]),
        ([None, math.nan], [None] * 3),
        ([], [None] * 3),
    ],
)
def test_quartiles_of_small_and_empty_inputs(spark, data, expected):
    assert (
        list(
            column_quantiles(column_frame(spark, data), ["x"], QUARTILES)["x"].values()
        )
        == expected
    )


def test_out_of_range_quantile_level_is_rejected(spark):
    with pytest.raises(SettingsError):
        Distribution.of(column_frame(spark, [1.0]), "x").quantiles({"percent": 50})


@pytest.mark.usefixtures("at_any_size")
def test_lookup_does_not_drop_or_duplicate_rows(spark):
    keys = [["hot", None, f"key {id_ % 50}"][id_ % 3] for id_ in range(1500)]
    mapping = {"hot": 1, "key 2": 2, "unused": 3}
    lookup_df = spark.createDataFrame(
        [*mapping.items(), (None, 4)], "x string, found int"
    )
    assert values(
        lookup(column_frame(spark, keys, "string"), lookup_df, ["x"]), "found"
    ) == [mapping.get(key) for key in keys]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("key", ["1L", "bigint(null)"])
def test_lookup_distributes_a_skewed_key_across_partitions(spark, key):
    with session_settings(spark, NO_COALESCING):
        joined = lookup(
            spark.range(6000).selectExpr("id", f"{key} as x"),
            spark.range(9).selectExpr("id as x", "-id as y"),
            ["x"],
        )
        assert largest_partition_share(joined) < 0.5


def test_lookup_broadcasts_only_when_measured_size_is_below_threshold(spark):
    df = column_frame(spark, ["a"], "string")
    lookup_df = spark.range(1).selectExpr("'a' as x", "repeat('y', 5000) as y")
    table = LookupTable.build(lookup_df, ["x"])
    assert 5000 < table.size < 5200
    assert "SortMergeJoin" not in physical_plan(table.attach(df))
    with session_settings(
        spark,
        {
            "spark.tabwright.broadcastBytes": 4000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        assert "SortMergeJoin" in physical_plan(table.attach(df))


def test_prefiltering_a_large_lookup_table_avoids_a_shuffle_join(spark):
    table = LookupTable.build(
        spark.range(1000).selectExpr("id as x", "-id as y"), ["x"]
    )
    small_df = column_frame(spark, [7, 7, None, 5000], "bigint")
    with session_settings(
        spark,
        {
            "spark.tabwright.broadcastBytes": 4000,
            "spark.sql.autoBroadcastJoinThreshold": -1,
        },
    ):
        joined = table.narrowed_to(small_df).attach(small_df)
        assert "SortMergeJoin" not in physical_plan(joined)
        assert values(joined, "y") == [-7, -7, None, None]
        assert table.narrowed_to(table.frame) is table


@pytest.mark.usefixtures("at_any_size")
def test_sum_over_batches_covers_every_partition(spark):
    def count_and_sum(batch):
        return np.array([[batch.num_rows, batch["id"].to_numpy().sum()]])

    assert sum_over_batches(
        spark.range(0, 100, 1, 7), count_and_sum, (1, 2)
    ).tolist() == [[100, 4950]]
    assert sum_over_batches(
        spark.range(100).limit(0), count_and_sum, (1, 2)
    ).tolist() == [[0, 0]]
