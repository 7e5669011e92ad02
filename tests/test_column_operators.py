"""Tests of the column-level operators against hand-computed values."""

import math
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tabwright.errors import InputError
from tabwright.functions.numeric import lower_normal_quantile
from tabwright.operators import columns, derive, impute, profile, sketches
from tabwright.operators.explore import Explorer
from tabwright.operators.outliers import OutlierBounds, log_transform
from tabwright.operators.scale import Scaler
from tests.support import column_frame, values


def test_select_and_drop_columns(spark):
    df = spark.range(1).selectExpr(
        "id", "1 as `a.b`", "2 as deck_b", "'x' as text", "3 as deck_c"
    )
    assert columns.select_columns(df, ["text", "a.b"], keep=["id"]).columns == [
        "id",
        "text",
        "a.b",
    ]
    assert columns.select_columns(df, prefixes=["deck_"]).columns == [
        "deck_b",
        "deck_c",
    ]
    assert columns.select_columns(df, prefixes=["deck_"], invert=True).columns == [
        "id",
        "a.b",
        "text",
    ]
    assert columns.select_numeric(df).columns == ["id", "a.b", "deck_b", "deck_c"]
    assert columns.drop_columns(df, ["a.b", "absent"]).columns == [
        "id",
        "deck_b",
        "text",
        "deck_c",
    ]
    with pytest.raises(InputError, match="absent"):
        columns.select_columns(df, ["absent"])


def test_nan_counts_as_missing(spark):
    df = column_frame(spark, [1.0, math.nan, None, 70.0])
    assert values(columns.filter_missing(df, "x"), "id") == [1, 2]
    assert values(columns.filter_missing(df, "x", missing=False), "id") == [0, 3]
    assert values(df.filter(columns.cohort({}, above={"x": 60})), "id") == [3]
    assert values(impute.impute_constant(df, {"x": 5.0, "absent": 0}), "x") == [
        1,
        5,
        5,
        70,
    ]


def test_profiles_of_an_empty_table(spark):
    df = column_frame(spark, []).withColumn("g", lit("a"))
    assert tuple(profile.null_report(df, ["x"]).first()) == ("x", 0, None, 1)
    assert tuple(profile.describe_numeric(df, ["x"]).first()) == ("x", 0, *[None] * 7)
    assert tuple(profile.box_stats(df, ["x"]).first()) == ("x", 0, *[None] * 5, 0, 0)
    assert tuple(profile.class_balance(df, "x", {"one": 1}, "g").first()) == (
        "all",
        0,
        None,
        0,
        None,
    )
    assert (
        profile.histogram(df, "x").count()
        == profile.value_counts(df, ["x"]).count()
        == 0
    )
    assert (
        profile.pair_density(df, ["id", "x"]).count()
        == sketches.approx_frequent_values(df, ["g"]).count()
        == 0
    )
    assert tuple(sketches.approx_distinct_counts(df, ["g"]).first()) == ("g", 0, 0)
    assert tuple(sketches.approx_quantiles(df, ["x"], [50]).first()) == (
        "x",
        50,
        0,
        None,
    )


def test_null_report_rounds_half_to_even_within_groups(spark):
    df = spark.range(1600).selectExpr(
        "id < 800 as g", "if(id in (0, 800, 801, 802), null, 1) as `a.b`", "1 as whole"
    )
    report = profile.null_report(df, ["whole", "a.b"], ["g"], only_missing=True)
    assert sorted(map(tuple, report.collect())) == [
        (False, "a.b", 3, 0.38, 1),
        (True, "a.b", 1, 0.12, 1),
    ]


def test_histogram_edges(spark):
    assert values(
        profile.histogram(column_frame(spark, [0.0, 5.0, 10.0, None]), "x", 2),
        "n",
        "bin",
    ) == [1, 2]
    constant_histogram = profile.histogram(column_frame(spark, [3.0, 3.0]), "x", 2)
    assert sorted(map(tuple, constant_histogram.collect())) == [
        (0, 2.5, 3.0, 0),
        (1, 3.0, 3.5, 2),
    ]


def test_sketches_are_within_error_bounds(spark):
    df = spark.range(0, 200_000, 1, 5).selectExpr(
        "double(id % 150000) as x",
        "case when id % 100 = 0 then '' when id % 250 = 1 then 'rare' when id % 2 = 1 then string(id) end as t",
    )
    sorted_values = np.sort(np.arange(200_000) % 150_000)
    for row in sketches.approx_quantiles(df, ["x"], [5, 50, 95]).collect():
        assert abs(np.searchsorted(sorted_values, row.value) - row.percent * 2000) <= 45
    estimate = sketches.approx_distinct_counts(df, ["x"]).first().n_distinct
    assert estimate == pytest.approx(150_000, rel=0.03)
    assert (
        sketches.approx_distinct_counts(df.union(df).repartition(3), ["x"])
        .first()
        .n_distinct
        == estimate
    )
    frequent = {
        row.value: row.n_estimate
        for row in sketches.approx_frequent_values(df, ["t"], share=0.016).collect()
    }
    assert frequent == {"": pytest.approx(2000, abs=160)}


def test_iqr_outlier_bounds(spark):
    boundary_df = column_frame(spark, [1.0, 2.0, 3.0, 4.0, 7.0, None])
    assert OutlierBounds.fences(boundary_df, "x").outliers(boundary_df).count() == 0
    df = column_frame(spark, [1.0, 2.0, 3.0, 4.0, 100.0, math.nan])
    bounds = OutlierBounds.fences(df, "x")
    assert values(bounds.cap(df), "x") == [1, 2, 3, 4, 7, None]
    assert values(bounds.cap(df, among=col("id") < 4), "x") == [1, 2, 3, 4, 100, None]
    assert values(bounds.remove(df), "id") == [0, 1, 2, 3]
    assert (
        values(OutlierBounds.fences(df.limit(0), "x").cap(df, flag="capped"), "capped")
        == [False] * 6
    )


def test_log_is_null_outside_its_domain(spark):
    transformed = log_transform(
        column_frame(spark, [0.0, math.e - 1, -1.0, -5.0, math.nan]), ["x"]
    )
    assert values(transformed, "x") == [0, 1, None, None, None]


def test_text_features(spark):
    names = column_frame(spark, ["A, Mr. B", "A Jr., Mr. B", "A B", None], "string")
    titles = derive.extract_pattern(names, "x", r" ([A-Za-z]+)\.", "title")
    assert values(titles, "title") == ["Mr", "Jr", None, None]
    assert values(derive.collapse_rare(titles, "title", ["Mr"], "Rare"), "title") == [
        "Mr",
        "Rare",
        "Rare",
        "Rare",
    ]
    cabins = column_frame(spark, ["C22 C26", "", None], "string")
    assert values(derive.extract_prefix(cabins, "x", "deck"), "deck") == [
        "C",
        None,
        None,
    ]
    assert values(derive.extract_prefix(cabins, "absent", "deck"), "deck") == [None] * 3


def test_key_frequency_and_imputation_by_key(spark):
    rows = [
        (0, "a", None),
        (1, "a", "Z"),
        (2, "a", "B"),
        (3, "b", None),
        (4, None, None),
        (5, None, "N"),
    ]
    df = spark.createDataFrame(rows, "id bigint, key string, x string")
    assert values(derive.add_key_frequency(df, "key", "n", "id"), "n") == [
        3,
        3,
        3,
        1,
        1,
        1,
    ]
    assert values(impute.impute_from_key(df, "x", "key", "id", "?"), "x") == [
        "Z",
        "Z",
        "B",
        "?",
        "?",
        "N",
    ]


def test_fallback_median_includes_group_imputed_values(spark):
    rows = [
        ("a", 10.0),
        ("a", None),
        ("a", None),
        ("b", 20.0),
        ("b", 30.0),
        ("c", None),
        (None, 5.0),
        (None, None),
    ]
    df = spark.createDataFrame(
        [(id_, *row) for id_, row in enumerate(rows)], "id bigint, g string, x double"
    )
    imputed = impute.impute_group_median(df, "x", ["g"], source="source")
    assert values(imputed, "x") == [10, 10, 10, 20, 30, 10, 5, 10]
    assert values(imputed, "source") == [
        "own",
        "group",
        "group",
        "own",
        "own",
        "table",
        "own",
        "table",
    ]


def test_cohort_mean_falls_back_to_the_overall_mean(spark):
    df = column_frame(spark, [2.0, 4.0, None])
    assert values(impute.impute_cohort_mean(df, "x", col("id") == 1), "x") == [2, 4, 4]
    assert values(impute.impute_cohort_mean(df, "x", col("id") > 9), "x") == [2, 4, 3]


@pytest.mark.parametrize(
    ("kind", "centre", "spread"),
    [("standard", 4.25, math.sqrt(12.1875)), ("minmax", 1, 9), ("robust", 3, 3.75)],
)
def test_scalers(spark, kind, centre, spread):
    def fit_and_scale(train, test):
        return values(
            Scaler.fit(column_frame(spark, train), **{kind: ["x"]}).transform(
                column_frame(spark, test)
            ),
            "x",
        )

    assert fit_and_scale([1.0, 2.0, 4.0, 10.0, math.nan], [50.0, None]) == [
        (50 - centre) / spread,
        None,
    ]
    assert fit_and_scale([2.0, 2.0], [2.0, 5.0]) == [0, 3]
    assert fit_and_scale([None], [2.0]) == [None]


def test_normal_quantiles(spark):
    levels = [1e-12, 1e-4, 0.02, 0.03, 0.3, 0.5]
    actual = values(
        column_frame(spark, levels).withColumn("z", lower_normal_quantile("x")), "z"
    )
    assert actual == pytest.approx(
        [NormalDist().inv_cdf(level) for level in levels], rel=2e-9
    )


@pytest.mark.parametrize(
    ("answers", "sections"),
    [
        # Hand-written mock LLM responses.
        (["Target.", "stop"], {"target"}),
        (["plot something", "outliers", "outliers"], {"outliers"}),
        (["numeric", "target", "outliers"], {"numeric", "target", "outliers"}),
    ],
)
def test_adviser_selects_analyses_without_row_data_in_prompts(spark, answers, sections):
    df = spark.range(4).selectExpr(
        "id % 2 as label", "id + 0.123D as x", "'hidden' as text"
    )
    prompts = []

    def mock_adviser(prompt: str) -> str:
        prompts.append(prompt)
        return answers[len(prompts) - 1]

    findings = Explorer(df, "label", {"no": 0, "yes": 1}, "x").guided_findings(
        mock_adviser
    )
    assert {finding.section for finding in findings} == {"shape", *sections}
    assert (
        len(prompts) == len(answers)
        and "label, x, text" in prompts[0]
        and "hidden" not in "".join(prompts)
    )


@pytest.mark.parametrize("width", [2, 60])
def test_statistics_of_narrow_and_wide_tables(spark, width):
    df = spark.range(4).selectExpr(
        *[f"if(id = 3, double('nan'), id * {n}) as `x.{n}`" for n in range(width)]
    )
    metrics = {"n": "count({x})", "mean": "avg({x})"}
    stats, empty_stats = (
        profile.column_statistics(input_df, df.columns, metrics)
        for input_df in (df, df.limit(0))
    )
    assert [(stats[name]["n"], stats[name]["mean"]) for name in df.columns] == [
        (3, n) for n in range(width)
    ]
    assert [
        (empty_stats[name]["n"], empty_stats[name]["mean"]) for name in df.columns
    ] == [(0, None)] * width
