"""Job tests on a small synthetic passenger dataset with manually calculated expected values."""

from datetime import date, datetime, timezone
from math import nan, sqrt

import pytest

from tabwright.operators import profile
from tabwright.plans import features, splits

PASSENGER_DETAILS_SCHEMA = (
    "pclass int, name string, sex string, age double, sibsp int, parch int, ticket string, fare double, cabin string, "
    "embarked string, home_dest string"
)
PASSENGER_ROWS = [
    (60, "val", 0, 3, None, "male", nan, 0, 0, None, None, "", "Q", None),
    (
        10,
        "train",
        1,
        1,
        "Ash, Mrs. A",
        "female",
        10.0,
        0,
        0,
        "A",
        100.0,
        "B1",
        "S",
        None,
    ),
    (20, "train", 0, 1, "Ash, Dr. B", "male", 20.0, 0, 0, "A", 4.0, "B2", "S", "York"),
    (30, "train", 0, 3, "Elm, Mr. C", "male", 30.0, 0, 0, "A", 3.0, "B3", "C", "Bath"),
    (40, "train", 0, 3, "Oak, Mr. D", "male", 40.0, 0, 0, "B", 2.0, None, None, "York"),
    (50, "val", 1, 2, "Yew, Miss. E", "female", None, 0, 0, "C", -9.0, "C1", "S", None),
]
PREDICTION_ROWS = [
    (1, "val", 1, 0.9),
    (1, "val", 1, 0.5),
    (1, "val", 0, 0.5),
    (1, "val", 0, 0.1),
    (1, "val", None, 0.7),
    (1, "val", 1, nan),
    (1, "test", 0, 0.6),
    (2, "val", 1, 0.6),
]
DAY, NEXT_DAY = date(2024, 3, 1), date(2024, 3, 2)
EVENING = datetime(2024, 3, 1, 23, tzinfo=timezone.utc)
MORNING = datetime(2024, 3, 2, 1, tzinfo=timezone.utc)


@pytest.fixture(scope="module")
def handful(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("handful")
    passengers_df = spark.createDataFrame(
        PASSENGER_ROWS,
        f"row_id bigint, split string, survived int, {PASSENGER_DETAILS_SCHEMA}",
    )
    # Every boarding event is duplicated, and one has a null boarding timestamp.
    boardings = [
        (row[0], None if row[0] == 60 else EVENING, MORNING, *row[3:])
        for row in PASSENGER_ROWS * 2
    ]
    lines = list(enumerate(['whole,gap,"a,b"', "1,2,3.5", "-4,NaN, 6", "too,short"], 1))
    tables = {
        "split_passengers": passengers_df,
        "passengers": passengers_df.drop("split").selectExpr(
            "*", "string(null) as boat", "double(null) as body"
        ),
        "boardings": (
            boardings,
            f"boarding_id bigint, boarded_at timestamp, sent_at timestamp, {PASSENGER_DETAILS_SCHEMA}",
        ),
        "manifest_lines": (
            [(1, *line) for line in lines * 2],
            "file_id bigint, line_no int, line string",
        ),
        "model_runs": (
            [(run_id, "logistic") for run_id in (1, 2, 3)],
            "run_id bigint, model_type string",
        ),
        "model_scores": (
            [
                (score_id, *score, EVENING)
                for score_id, score in enumerate(PREDICTION_ROWS)
            ],
            "score_id bigint, run_id bigint, split string, survived int, score double, scored_at timestamp",
        ),
    }
    for name, data in tables.items():
        (
            spark.createDataFrame(*data) if isinstance(data, tuple) else data
        ).write.parquet(f"{data_dir}/{name}.parquet")
    return str(data_dir)


def test_target_rate_rounds_half_to_even(spark):
    rows = [
        (deck, int(i < survivors))
        for deck, survivors in (("A", 1), ("B", 3))
        for i in range(16)
    ]
    rates_df = profile.target_rate(
        spark.createDataFrame(rows, "deck string, survived int"), "deck", "survived"
    )
    assert sorted(map(tuple, rates_df.collect())) == [
        ("A", 16, 0.062),
        ("B", 16, 0.188),
    ]


def test_destinations_with_at_most_ten_rows_collapse_to_other(spark, tmp_path):
    rows = [*[("A", "York")] * 10, ("A", None), *[("B", "Bath")] * 10, (None, None)]
    indexed_rows = [(row_id, *row) for row_id, row in enumerate(rows)]
    passengers_df = spark.createDataFrame(
        indexed_rows, "row_id long, ticket string, home_dest string"
    )
    passengers_df.write.parquet(f"{tmp_path}/passengers.parquet")
    actual = (
        features.collapse_by_frequency(spark, str(tmp_path))
        .groupBy("home_dest", "frequency")
        .count()
        .collect()
    )
    assert sorted(map(tuple, actual)) == [
        ("Other", 1, 1),
        ("Other", 10, 10),
        ("York", 11, 11),
    ]
