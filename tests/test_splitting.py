import pytest
from pyspark.sql.functions import col, lit

from tabwright.errors import InputError
from tabwright.operators.splitting import assign_folds, class_counts, stratified_split
from tests.support import column_frame, physical_plan, values


def split_counts(df) -> dict:
    return {
        (row.x, row.split): row["count"]
        for row in df.groupBy("x", "split").count().collect()
    }


@pytest.mark.usefixtures("at_any_size")
@pytest.mark.parametrize(
    ("zeros", "ones", "expected"),
    [
        (60, 40, {"train": (42, 28), "val": (9, 6), "test": (9, 6)}),
        (624, 379, {"train": (437, 265), "val": (93, 57), "test": (94, 57)}),
        (10, 0, {"train": (7, 0), "val": (1, 0), "test": (2, 0)}),
        (0, 1, {"train": (0, 0), "val": (0, 0), "test": (0, 1)}),
        (0, 0, {"train": (0, 0), "val": (0, 0), "test": (0, 0)}),
    ],
)
def test_split_sizes_are_exact(spark, zeros, ones, expected):
    split = stratified_split(
        column_frame(spark, [0] * zeros + [1] * ones + [None, 9], "int"), "x", "id"
    )
    expected_counts = {
        (label, name): n
        for name, counts in expected.items()
        for label, n in enumerate(counts)
        if n
    }
    assert split_counts(split.rows) == expected_counts
    assert (split.sizes, split.left_out) == (
        {name: sum(counts) for name, counts in expected.items()},
        2,
    )


def test_split_is_random_reproducible_and_avoids_shuffle(spark):
    df = spark.range(2000).selectExpr("id", "int(id % 3 = 0) as x")
    split_df = stratified_split(df, "x", "id").rows
    assignments = values(split_df, "split")
    assert assignments == values(
        stratified_split(df.repartition(7), "x", "id").rows, "split"
    )
    assert assignments != values(stratified_split(df, "x", "id", seed=1).rows, "split")
    assert all(
        abs(assignments[start : start + 500].count("train") - 350) < 40
        for start in range(0, 2000, 500)
    )
    assert "Exchange" not in physical_plan(split_df)


@pytest.mark.usefixtures("at_any_size")
def test_appended_rows_are_assigned_to_last_folds(spark):
    base_df = spark.range(300).selectExpr("id", "0 as copy", "int(id % 3 = 0) as x")
    folds_df = assign_folds(
        base_df.union(base_df.filter("x = 1").withColumn("copy", lit(1))),
        "x",
        ["id", "copy"],
        4,
        col("copy") > 0,
    )
    rows = sorted(folds_df.collect(), key=lambda row: (row.copy, row.id))
    assert [row.plain_fold for row in rows] == [
        fold for fold in range(4) for _ in range(100)
    ]
    for label in (0, 1):
        assert [row.stratified_fold for row in rows if row.x == label] == [
            fold for fold in range(4) for _ in range(50)
        ]


def test_class_counts_rejects_non_binary_labels(spark):
    with pytest.raises(InputError, match="2 rows"):
        class_counts(column_frame(spark, [0, 1, 9, None], "int"), "x")


def test_seeded_folds_are_balanced_random_and_reproducible(spark):
    df = spark.range(1000).selectExpr("id", "int(id % 4 = 0) as x")
    folds_df = assign_folds(df, "x", ["id"], seed=3)
    sizes = {
        (row.x, row["count"])
        for row in folds_df.groupBy("x", "stratified_fold").count().collect()
    }
    assignments = values(folds_df, "plain_fold")
    assert sizes == {(0, 150), (1, 50)} and sorted(assignments) == [
        id_ // 200 for id_ in range(1000)
    ]
    assert all(25 < assignments[:200].count(fold) < 55 for fold in range(5))
    assert assignments == values(
        assign_folds(df.repartition(7), "x", ["id"], seed=3), "plain_fold"
    )


@pytest.mark.parametrize(
    ("labels", "stratified"),
    [([], []), ([1], [0]), ([1, 0, 1], [0, 2, 1]), ([0, 1, 1], [0, 1, 2])],
)
def test_fewer_rows_than_folds(spark, labels, stratified):
    folds_df = assign_folds(column_frame(spark, labels, "int"), "x", ["id"])
    assert (values(folds_df, "plain_fold"), values(folds_df, "stratified_fold")) == (
        list(range(len(labels))),
        stratified,
    )
