import zlib
from collections import Counter
from functools import cache

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.errors import InputError
from tabwright.llm import jobs
from tabwright.llm.bpe import BpeCodec
from tabwright.llm.kernels.bins import BinGroup, best_fit_decreasing, fix_dominant_bins
from tabwright.llm.packing import assemble_sequences, split_into_pieces, pack_pieces
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose, with_conflicting_columns

CAPACITY = 30


@cache
def fewest_bins(sizes: tuple[int, ...], rooms: tuple[int, ...] = ()) -> int:
    """Return the optimal bin count by exhaustive search over item-to-bin assignments."""
    if not sizes:
        return len(rooms)
    size, remaining_sizes = sizes[0], sizes[1:]
    candidates = [
        (*rooms[:i], free_space - size, *rooms[i + 1 :])
        for i, free_space in enumerate((*rooms, CAPACITY))
        if free_space >= size
    ]
    return min(
        fewest_bins(remaining_sizes, tuple(sorted(candidate)))
        for candidate in candidates
    )


def reference_best_fit_loads(sizes: list[int], capacity: int = CAPACITY) -> list[int]:
    loads = []
    for size in sorted(sizes, reverse=True):
        best_load = max((load for load in loads if load + size <= capacity), default=0)
        loads = sorted(
            (
                Counter(loads) - Counter([best_load]) + Counter([best_load + size])
            ).elements()
        )
    return loads


def expand_runs(groups: list[BinGroup]) -> list[list[int]]:
    return [
        [size for size, item_count in group.contents for _ in range(item_count)]
        for group in groups
        for _ in range(group.count)
    ]


def assert_contiguous(packed: pd.DataFrame, capacity: int) -> None:
    ordered = packed.sort_values(["sequence_id", "offset"])
    end_offsets = ordered.groupby("sequence_id").length.cumsum()
    assert (end_offsets - ordered.length == ordered.offset).all() and (
        end_offsets <= capacity
    ).all()


@settings(deadline=None, max_examples=400, database=None)
@given(st.lists(st.integers(4, 18) | st.integers(1, CAPACITY), max_size=10))
def test_fixing_dominant_bins_preserves_optimality(sizes):
    fixed, remainder = fix_dominant_bins(Counter(sizes), CAPACITY)
    bins = expand_runs(fixed)
    remaining_sizes = sorted(Counter(remainder).elements(), reverse=True)
    assert sorted(sum(bins, remaining_sizes)) == sorted(sizes) and all(
        sum(contents) <= CAPACITY for contents in bins
    )
    assert len(bins) + fewest_bins(tuple(remaining_sizes)) == fewest_bins(
        tuple(sorted(sizes, reverse=True))
    )


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, CAPACITY), max_size=60))
def test_histogram_best_fit_matches_per_item_reference(sizes):
    bins = expand_runs(best_fit_decreasing(Counter(sizes), CAPACITY))
    assert sorted(map(sum, bins)) == reference_best_fit_loads(sizes) and sorted(
        sum(bins, [])
    ) == sorted(sizes)


def test_fixes_dominant_bins_of_up_to_three_items():
    fixed, remainder = fix_dominant_bins(
        {99: 2, 70: 10**12, 30: 10**12, 50: 1, 28: 1, 20: 1}, 100
    )
    assert fixed == [
        BinGroup(2, ((99, 1),)),
        BinGroup(10**12, ((70, 1), (30, 1))),
        BinGroup(1, ((50, 1), (28, 1), (20, 1))),
    ]
    assert remainder == {}


def test_splits_only_documents_exceeding_capacity(spark):
    rows = [(0, None), (1, []), (2, [5, 6, 7]), (3, [5, 6, 7, 8]), (None, [5] * 8)]
    encoded = with_conflicting_columns(
        spark.createDataFrame(rows, "doc_id bigint, ids array<int>"),
        "piece start length id",
    )
    assert sorted(
        map(tuple, split_into_pieces(encoded, 4, end_id=1).fillna(9).collect())
    ) == [
        (0, 0, 0, 1, [1]),
        (1, 0, 0, 1, [1]),
        (2, 0, 0, 4, [5, 6, 7, 1]),
        (3, 0, 0, 4, [5, 6, 7, 8]),
        (3, 1, 4, 1, [1]),
        (9, 0, 0, 4, [5] * 4),
        (9, 1, 4, 4, [5] * 4),
        (9, 2, 8, 1, [1]),
    ]


@pytest.mark.usefixtures("at_any_size")
def test_packing_skewed_lengths_is_efficient_and_partition_independent(spark):
    lengths = np.concatenate(
        [np.random.default_rng(0).integers(1, 101, 2000), np.full(1000, 17)]
    )
    pieces = spark.createDataFrame(
        pd.DataFrame({"doc_id": np.arange(3000), "piece": 0, "length": lengths})
    )
    packed, packed_coalesced = (
        pack_pieces(df, 100).toPandas().sort_values("doc_id")
        for df in (pieces, pieces.coalesce(1))
    )
    assert_contiguous(packed, 100)
    assert (
        packed.length.tolist() == lengths.tolist()
        and packed.values.tolist() == packed_coalesced.values.tolist()
    )
    assert packed.sequence_id.nunique() <= len(
        reference_best_fit_loads(lengths.tolist(), 100)
    )
    assert packed.fixed.any() and not packed.fixed.all()


def test_handles_duplicates_nulls_and_conflicting_columns(spark):
    rows = [(1, 0, 3), (1, 0, 3), (None, None, 4), (2, 0, None), (3, 0, 0)]
    pieces = spark.createDataFrame(rows, "doc_id bigint, piece int, length int")
    packed = pack_pieces(
        with_conflicting_columns(pieces, "rank salt order offset sequence_id count"), 10
    ).toPandas()
    assert_contiguous(packed, 10)
    assert (
        sorted(packed.length) == [3, 3, 4]
        and set(packed.sequence_id) == {0}
        and set(packed["rank"]) == {"theirs"}
    )
    with pytest.raises(InputError, match="longer than"):
        pack_pieces(pieces, 3)


@pytest.mark.parametrize(
    ("ids_type", "form", "width"), [("array<int>", list, 1), ("binary", bytes, 4)]
)
def test_sequences_contain_pieces_at_assigned_offsets(spark, ids_type, form, width):
    rows = [(doc_id, form([doc_id + 2] * doc_id * width)) for doc_id in range(12)]
    encoded = spark.createDataFrame(rows, f"doc_id bigint, ids {ids_type}")
    packed = pack_pieces(split_into_pieces(encoded, 8, end_id=1), 8)
    sequences = {row.sequence_id: row for row in assemble_sequences(packed).collect()}
    for piece in packed.collect():
        sequence = sequences[piece.sequence_id]
        assert (
            sequence.ids[piece.offset * width : (piece.offset + piece.length) * width]
            == piece.ids
        )
        assert piece.offset in sequence.offsets


def test_manifest_handles_edge_case_and_long_texts(spark):
    texts = [*EDGE_CASE_TEXTS, prose(np.random.default_rng(1), 9000)]
    tokenizer = Tokenizer.from_str(BpeCodec.load("word_bpe_49k.json").definition)
    expected = []
    for doc_id, text in enumerate(texts):
        ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4"
        )
        for piece, start in enumerate(range(0, len(ids), 4096)):
            expected.append(
                [
                    doc_id,
                    piece,
                    start,
                    len(ids[start : start + 4096]),
                    zlib.crc32(ids[start : start + 4096]),
                ]
            )
    manifest = jobs.packing_manifest(documents(spark, texts)).toPandas()
    assert (
        sorted(
            manifest[
                ["doc_id", "piece", "start", "length", "ids_crc32"]
            ].values.tolist()
        )
        == expected
    )
    assert_contiguous(manifest, 4096)


def test_handles_empty_input(spark):
    assert jobs.packing_manifest(documents(spark, [])).collect() == []
