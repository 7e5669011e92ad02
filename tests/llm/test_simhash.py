import numpy as np
import pandas as pd
import pytest
import xxhash

from tabwright.errors import SettingsError
from tabwright.llm import jobs
from tabwright.llm.components import connected_components
from tabwright.llm.simhash import SimHash
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    WORD,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    prose,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import session_settings


def reference_fingerprint(text: str | None) -> int:
    words = WORD.findall(lower_ascii(text))
    shingles = (
        [" ".join(words[start : start + 4]) for start in range(max(len(words) - 3, 1))]
        if words
        else []
    )
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_components(fingerprints: np.ndarray, max_distance: int) -> np.ndarray:
    """Return the smallest index in each fingerprint's connected component, using all-pairs Hamming distances."""
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    labels = np.arange(len(fingerprints))
    while (
        (new_labels := np.where(adjacency, labels, len(labels)).min(axis=1)) < labels
    ).any():
        labels = new_labels
    return labels


def make_clustered_fingerprints(rng: np.random.Generator) -> np.ndarray:
    """Generate chains with up to six bit flips per step, a dense cluster, and a group sharing per-segment popcounts."""
    fingerprints = []
    for fingerprint in rng.integers(0, 2**64, 40, np.uint64).tolist():
        for _ in range(12):
            fingerprint ^= sum(
                1 << bit
                for bit in rng.choice(64, rng.integers(1, 7), replace=False).tolist()
            )
            fingerprints.append(fingerprint)
    noisy_bits = rng.choice(64, 14, replace=False).tolist()
    fingerprints += [
        fingerprints[0] ^ sum(1 << bit for bit in noisy_bits if rng.random() < 0.3)
        for _ in range(250)
    ]
    fingerprints += [
        sum(int(rng.integers(1, 3)) << start for start in range(0, 16, 2))
        for _ in range(60)
    ]
    return np.unique(np.array(fingerprints, np.uint64).view(np.int64))


@pytest.mark.parametrize(
    ("method", "planned_for"),
    [
        (SimHash(), 1000),
        (SimHash(), 10**9),
        (SimHash(cell_rows=55), 1000),
        (SimHash(max_distance=3, segment_bits=8), 1000),
        (SimHash(max_distance=0), 1000),
    ],
    ids=["default", "fine grids", "divided cells", "wide segments", "copies only"],
)
def test_components_match_all_pairs_reference(spark, method, planned_for):
    fingerprints = make_clustered_fingerprints(np.random.default_rng(0))
    edges = method.links(
        spark.createDataFrame(pd.DataFrame({"fingerprint": fingerprints})), planned_for
    )
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 100}):
        roots = dict(connected_components(edges).collect())
    expected = fingerprints[
        reference_components(fingerprints.view(np.uint64), method.max_distance)
    ]
    assert [
        roots.get(fingerprint, fingerprint) for fingerprint in fingerprints.tolist()
    ] == expected.tolist()


def test_dense_cluster_yields_spanning_edges_instead_of_all_pairs(spark):
    cluster_df = spark.range(1024).selectExpr("id as fingerprint")
    assert SimHash().links(cluster_df, 1024).count() < 15 * 1024


def test_connected_components_of_long_chain_and_star_graphs(spark):
    chain = np.random.default_rng(1).permutation(200).tolist()
    edges = [
        *zip(chain, chain[1:]),
        *[(2000, leaf) for leaf in range(1000, 1300)],
        (5000, 5000),
    ]
    actual = dict(
        connected_components(
            spark.createDataFrame(edges * 2, "a bigint, b bigint")
        ).collect()
    )
    assert actual == dict.fromkeys(range(1, 200), 0) | dict.fromkeys(
        [*range(1001, 1300), 2000], 1000
    )


def test_fingerprints_match_reference_for_edge_case_and_long_texts(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "Three Words Only",
        "just four words here",
        prose(np.random.default_rng(2), 70_000),
    ]
    actual = collect_sorted_by_id(
        documents(spark, texts).withColumn("fingerprint", SimHash().fingerprint("text"))
    )
    assert [row.fingerprint % 2**64 for row in actual] == [
        reference_fingerprint(text) for text in texts
    ]


def test_job_matches_brute_force(spark, small_tables):
    texts = read_pandas_table(small_tables, "documents").text
    fingerprints = np.array([reference_fingerprint(text) for text in texts], np.uint64)
    expected = zip(
        texts.index,
        map("{:016x}".format, fingerprints),
        texts.index[reference_components(fingerprints, 4)],
    )
    assert list(
        map(
            tuple, collect_sorted_by_id(jobs.group_near_duplicates(spark, small_tables))
        )
    ) == list(expected)


@pytest.mark.usefixtures("as_if_large")
def test_keeps_one_row_per_component_when_most_rows_are_duplicates(spark):
    rng = np.random.default_rng(3)
    long_text = prose(rng, 3000)
    texts = [
        long_text,
        prose(rng, 50),
        f"{long_text} One more.",
        long_text.upper(),
        *["A copy."] * 600,
        None,
        " ",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts), "fingerprint component_id copy root id cell"
    )
    deduplicated_df = SimHash().drop_near_duplicates(docs.union(docs.limit(2)))
    assert deduplicated_df.columns == docs.columns
    assert [
        (row.doc_id, row.copy) for row in collect_sorted_by_id(deduplicated_df)
    ] == [(doc_id, "theirs") for doc_id in (0, 1, 4, 604)]


def test_handles_duplicates_and_null_ids(spark):
    rows = [(None, "alone"), (None, "shared"), (7, "shared"), (7, "shared")]
    components_df = (
        SimHash()
        .components(spark.createDataFrame(rows, "doc_id bigint, text string"))
        .fillna(-1)
    )
    assert sorted(
        (row.doc_id, row.component_id) for row in components_df.collect()
    ) == [(-1, -1), (-1, 7), (7, 7), (7, 7)]


def test_handles_empty_input(spark):
    assert SimHash().drop_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "wrong",
    [
        {"segment_bits": 3},
        {"segment_bits": 16},
        {"max_distance": -1},
        {"shingle_words": 0},
    ],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(SettingsError):
        SimHash(**wrong)
