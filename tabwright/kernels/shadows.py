"""Count the rows of one block that each candidate split sends to the left child.

Row sets are stored as bitsets, so a tree node is the bitwise AND of the splits above it. Each row's random values
derive from its own hash, so the counts summed over all blocks do not depend on how the rows are partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

from tabwright.kernels.arrays import splitmix64

_WORDS_PER_BATCH = 2**15


class Frontier(NamedTuple):
    """The level currently being grown in one forest.

    Split 0 keeps all rows, followed by the splits of the real features and then of the shadow features (shuffled
    copies). For each shadow feature, ``copy_shares`` holds the fractions of all rows that the real feature's splits
    send left. ``chosen`` holds the split of each node on the previous levels, and ``nodes`` and ``splits`` are parallel
    arrays of this level's candidates.
    """

    stream: int
    trees: int
    copy_shares: Sequence[np.ndarray]
    chosen: Sequence[np.ndarray]
    nodes: np.ndarray
    splits: np.ndarray


def to_bitsets(masks: np.ndarray) -> np.ndarray:
    """Pack each row of a boolean matrix into 64-bit words."""
    packed = np.packbits(masks, axis=1)
    return np.ascontiguousarray(
        np.pad(packed, ((0, 0), (0, -packed.shape[1] % 8)))
    ).view(np.uint64)


def count_left_rows(
    feature_splits: np.ndarray, row_hashes: np.ndarray, frontier: Frontier
) -> np.ndarray:
    """For each candidate split, count the block's rows that are in its node and go to the left child."""
    sampled = _sample_bitsets(row_hashes, frontier)
    splits = np.vstack([feature_splits, sampled[frontier.trees :]])
    node_bitsets = np.empty(
        (frontier.trees << len(frontier.chosen), splits.shape[1]), np.uint64
    )
    node_bitsets[: frontier.trees] = sampled[: frontier.trees]
    for level_splits in frontier.chosen:
        left = node_bitsets[: len(level_splits)]
        right = node_bitsets[len(level_splits) : 2 * len(level_splits)]
        left ^= np.bitwise_and(left, ~splits[level_splits], out=right)
    counts = np.empty(len(frontier.nodes), np.uint32)
    batch_size = _WORDS_PER_BATCH // splits.shape[1] + 1
    for start in range(0, len(counts), batch_size):
        left_bitsets = node_bitsets.take(
            frontier.nodes[start : start + batch_size], axis=0
        )
        left_bitsets &= splits.take(frontier.splits[start : start + batch_size], axis=0)
        counts[start : start + batch_size] = np.bitwise_count(left_bitsets).sum(
            axis=1, dtype=np.uint32
        )
    return counts


def _sample_bitsets(row_hashes: np.ndarray, frontier: Frontier) -> np.ndarray:
    """Return bitsets of each tree's sampled rows, followed by the rows that each shadow feature split sends left.

    A 50% subsample has the same variance as a bootstrap sample. A row's shadow value is the feature's value at a
    random rank. Ranks are generated for one tree or shadow feature at a time, so they stay in the CPU cache.
    """
    draws = splitmix64(row_hashes, frontier.stream)
    sizes = [1] * frontier.trees + [
        len(fractions) for fractions in frontier.copy_shares
    ]
    multipliers = splitmix64(np.arange(len(sizes)), frontier.stream) | np.uint64(1)
    fractions = np.concatenate([np.full(frontier.trees, 0.5), *frontier.copy_shares])
    thresholds = (fractions[:, None] * 2**32).astype(np.uint64) << np.uint64(32)
    masks = np.empty((len(thresholds), len(draws)), bool)
    ranks = np.empty_like(draws)
    for multiplier, (start, end) in zip(
        multipliers, pairwise(accumulate(sizes, initial=0))
    ):
        np.less(
            np.multiply(draws, multiplier, out=ranks),
            thresholds[start:end],
            out=masks[start:end],
        )
    return to_bitsets(masks)
