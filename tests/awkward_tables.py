"""Generate a copy of the small test tables with schema-valid edge cases that clean data lacks."""

from __future__ import annotations

import math
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

# All values below are synthetic test data.
_EDGE_CASE_VALUES = {
    "pclass": [None, 7],
    "name": [
        None,
        "",
        "Kor Jr., Mr. Tal",
        "Oda, Mrs. Ela",
        "Üz, Mré. Miss. A",
        "x" * 20_000 + " Master.",
    ],
    "sex": [None, "", "Male", "null", "it's `odd`, a.b ${x}"],
    "age": [None, math.nan, -0.0, 0.0, -1.0, 61.0],
    "sibsp": [None, -2],
    "parch": [None],
    "ticket": [None, "", "hot ", "HOT"],
    "fare": [None, math.nan, -1.0, -7.5, 0.0, 1e6],
    "cabin": [None, "", " C1", "b2", "\U0001f6a2 3", "～9", "Unknown"],
    "embarked": [None, "", "s", "S|1"],
    "home_dest": [None, "", "london", "Unknown", "Other"],
    "score": [None, math.nan, 0.5, -0.0, 0.0, 1.0],
    "boarded_at": [None],
}
_HEADER = "survived,pclass,name,age,ticket,fare,home.dest"
_EDGE_CASE_FILES = {
    1: [
        _HEADER,
        '1,3,"A ""B"", C",NaN,"",-0.5,',
        ",,,,,,",
        '"1","2",n,"3",t,4,d',
        "1,3,a,1.,t,2,d",
        "1,3,a,1,t,2",
        '1,3,a"b,1,t,2,d',
        '1,3,"a"b,1,t,2,d',
        "1234567890,3,a,1,t,2,d",
        " 1,3,a,1,t,2,d",
        "1,3,a,1,t,2\n,d",
        "",
        None,
        "NaN,3,a,1,t,2,d",
        "١,3,a,1,t,2,d",
        _HEADER,
        '1,3,"' + 'long, ""text"" ' * 5000 + '",1,t,2,d',
    ],
    2: [
        f'"age",{_HEADER},age,remarks,',
        "5,1,2,n,x,t,3,d,y,r,",
        "x,1,2,n,5,t,3,d,5,r,",
    ],
    3: ["Survived,pclass,name,age,ticket", "1,2,n,3,t"],
    4: ['"open,' + _HEADER, "1,2,n,3,t,4,d"],
    5: [None, "1,2,n,3,t,4,d"],
    6: [_HEADER],
    7: ["", ""],
}
_HEADERLESS_FILE = 8


def write_edge_case_tables(source_dir: Path, target_dir: Path) -> None:
    rng = random.Random(5)
    for name in (
        "passengers",
        "split_passengers",
        "boardings",
        "model_scores",
        "model_runs",
        "feature_rows",
        "manifest_lines",
    ):
        table = pq.read_table(source_dir / f"{name}.parquet")
        rows = table.to_pylist()
        if name == "manifest_lines":
            rows += _make_edge_case_lines() * 2
        elif name == "feature_rows":
            rows = [_make_edge_case_features(row, rng) for row in rows]
        elif name == "boardings":
            rows = [
                _make_edge_case_row(row, rng)
                for row in {row["boarding_id"]: row for row in rows}.values()
            ]
            rows += rng.choices(rows, k=60)
        elif name != "model_runs":
            rows = [_make_edge_case_row(row, rng) for row in rows]
        rng.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, table.schema), target_dir / f"{name}.parquet"
        )


def _make_edge_case_row(row: dict, rng: random.Random) -> dict:
    """Randomly inject data skew and edge case values.

    About a third of the rows share the same ticket, feature values, run and score. About 10% of the values are
    replaced with edge cases.
    """
    if rng.random() < 1 / 3:
        hot_keys = {
            "ticket": "hot",
            "pclass": 3,
            "age": 30.0,
            "fare": 8.0,
            "run_id": 1,
            "score": 0.25,
        }
        row = row | {name: value for name, value in hot_keys.items() if name in row}
    return row | {
        name: rng.choice(values)
        for name, values in _EDGE_CASE_VALUES.items()
        if name in row and rng.random() < 0.1
    }


def _make_edge_case_features(row: dict, rng: random.Random) -> dict:
    """Set one feature to null and one to an inexact float constant, and inject random missing values."""
    missing_values = {
        name: rng.choice([None, math.nan])
        for name in list(row)[3:]
        if rng.random() < 0.05
    }
    return row | {"deck_t": 0.1} | missing_values | {"dest_paris": None}


def _make_edge_case_lines() -> list[dict]:
    rows = [
        {"file_id": file_id, "line_no": line_no, "line": line}
        for file_id, lines in _EDGE_CASE_FILES.items()
        for line_no, line in enumerate(lines, 1)
    ]
    return [*rows, {"file_id": _HEADERLESS_FILE, "line_no": 2, "line": "1,2,n,3,t,4,d"}]
