import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tabwright.errors import SettingsError
from tabwright.llm.license_expressions import evaluate
from tabwright.llm.licenses import scan_licenses
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    with_conflicting_columns,
)

LICENSE_SCORES = {
    "MIT": 0.9,
    "GPL-3.0-or-later": 0.5,
    "CC0-1.0": 1.0,
    "CC-BY-NC-4.0": 0.2,
    "GPL-2.0+ WITH Font-exception": 0.7,
}


def joined(operator: str, parts: list[tuple[str, float]]) -> tuple[str, float]:
    """Return the combined expression and its openness score, adding parentheses only where precedence requires."""
    operands = [
        f"({text})" if operator == "AND" and " OR " in text else text
        for text, _ in parts
    ]
    return f" {operator} ".join(operands), (max if operator == "OR" else min)(
        score for _, score in parts
    )


@settings(deadline=None, database=None)
@given(
    st.recursive(
        st.sampled_from(list(LICENSE_SCORES.items())),
        lambda children: st.builds(
            joined,
            st.sampled_from(["AND", "OR"]),
            st.lists(children, min_size=2, max_size=3),
        ),
    )
)
def test_evaluation_matches_generated_expression_tree(case):
    text, openness = case
    result = evaluate(f"{text} */ and other text")
    assert (result.expression, result.openness) == (text, openness)


@pytest.mark.parametrize(
    "text", ["", "OR MIT", "MIT AND", "(MIT", "()", "MIT WITH (A OR B)", "MIT OR\nISC"]
)
def test_malformed_expressions_return_none(text):
    assert evaluate(text) is None


def test_handles_deep_nesting_unknown_licenses_and_license_exceptions():
    assert evaluate("(" * 5000 + "mit" + ")" * 5000).openness == 0.9
    assert evaluate("LicenseRef-Own and Apache-2.0 with LLVM-exception")[1:] == (
        {"licenseref-own", "apache-2"},
        0.1,
    )


# These license notices are synthetic test data.
DETECTION_CASES = [
    ("Released under\nthe  MIT-License.", ["mit"], 0.9),
    ("Copyright. All rights reserved.", ["all-rights-reserved"], 0.0),
    ("All rights reserved. BSD license.", ["all-rights-reserved", "bsd"], 0.9),
    ("GNU General Public License, version 3", ["gpl-3"], 0.5),
    ("CC BY-NC-SA 4.0", ["cc-by-nc-sa"], 0.2),
    ("Code under the MIT license. Text: CC BY-NC.", ["cc-by-nc", "mit"], 0.2),
    (
        "Use it under the MIT license or, at your option, CC BY-NC.",
        ["cc-by-nc", "mit"],
        0.9,
    ),
    (
        "é // SPDX-License-Identifier: (GPL-2.0-only OR MIT)\nAND more",
        ["gpl-2", "mit"],
        0.9,
    ),
    (
        "SPDX-License-Identifier: MIT\n# spdx-license-identifier: AGPL-3.0 -->",
        ["agpl-3", "mit"],
        0.4,
    ),
    ("SPDX-License-Identifier: MIT OR", ["unreadable-tag"], 0.1),
    (
        "An SPDX license identifier is short. Thunder the summit licensed occ by nc.",
        [],
        0.0,
    ),
    ("filler " * 300_000 + "cc by nc", ["cc-by-nc"], 0.2),
]


def test_detects_license_notices_and_spdx_tags(spark):
    actual = collect_sorted_by_id(
        scan_licenses(documents(spark, [text for text, _, _ in DETECTION_CASES]))
    )
    assert [(row.labels, row.openness) for row in actual] == [
        (labels, openness) for _, labels, openness in DETECTION_CASES
    ]
    assert actual[7].expressions == ["(GPL-2.0-only OR MIT)"]
    assert [tuple(notice) for notice in actual[-1].notices] == [
        (300_000, "cc by nc", "cc-by-nc")
    ]


def test_custom_notices_allow_overlapping_matches(spark):
    (row,) = scan_licenses(
        documents(spark, ["x no No NO"]), notices={"No, no": "refusal"}
    ).collect()
    assert [notice.word for notice in row.notices] == [1, 2] and row.labels == [
        "refusal"
    ]
    with pytest.raises(SettingsError):
        scan_licenses(documents(spark, []), notices={"...": "dots"})


def test_handles_edge_case_texts_duplicates_and_conflicting_columns(spark):
    docs = with_conflicting_columns(
        documents(spark, EDGE_CASE_TEXTS), "labels fields _fields"
    )
    actual = collect_sorted_by_id(scan_licenses(docs.union(docs)))
    assert [(row.labels, row.openness, row.fields) for row in actual] == [
        ([], 0.0, "theirs")
    ] * 2 * len(EDGE_CASE_TEXTS)
    assert [row.n_words for row in actual[:8]] == [0] * 6 + [1] * 2
    assert scan_licenses(docs.limit(0)).collect() == []
