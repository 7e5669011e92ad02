"""Boruta feature selection (Kursa and Rudnicki, 2010): compare feature importances against shuffled shadow features.

Each round trains a new forest, with each tree grown on a random half of the full table. Trees grow one level per pass:
Spark aggregates the left-child class counts of every candidate split, and the best splits are chosen from those counts.
One pass covers all trees of several rounds, whereas MLlib would need separate passes for each forest.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tabwright.errors import InputError
from tabwright.functions.columns import column, vector
from tabwright.functions.numeric import seeded_hash
from tabwright.kernels.arrays import group_indices, to_matrix
from tabwright.kernels.shadows import Frontier, count_left_rows, to_bitsets
from tabwright.operators.blockwise import sum_over_batches
from tabwright.operators.quantiles import Distribution
from tabwright.operators.splitting import CLASSES, class_counts
from tabwright.session import rows_per_task, task_slots
from tabwright.sources.scratch import materialize

CONFIRMED = "confirmed"
TENTATIVE = "tentative"
REJECTED = "rejected"

_MIN_ROUNDS_PER_PASS = 8
# A noise feature's spurious correlation with the label persists across rounds, so it would score hits too often
# against only a few shadow features.
_MIN_SHADOW_FEATURES = 20
_MIN_ROWS_PER_TASK = 5000


class FeatureDecision(NamedTuple):
    """A feature's result. ``rounds`` counts the rounds it was tested in, ``hits`` those where it beat every shadow."""

    status: str
    hits: int
    rounds: int
    rank: int


def boruta_rank(
    df: DataFrame,
    features: Sequence[str],
    label: str,
    keys: Sequence[str],
    max_rounds: int = 100,
    trees: int = 32,
    depth: int = 5,
    bins: int = 32,
    alpha: float = 0.05,
    seed: int = 42,
) -> dict[str, FeatureDecision]:
    """Rank features with Boruta: 1 is confirmed, 2 is tentative, and rejected features follow by median importance.

    Each forest has ``trees`` trees of ``depth`` levels, split at the edges of ``bins`` quantile bins per feature.
    ``keys`` must uniquely identify rows, and features must have no missing values. Results are independent of
    partitioning.
    """
    binned = _BinnedRows.of(df, features, label, keys, bins, seed)
    status = np.full(len(features), TENTATIVE, object)
    hits = np.zeros(len(features), int)
    rounds = np.zeros(len(features), int)
    history = [[] for _ in features]
    rounds_done = 0
    while rounds_done < max_rounds and (status == TENTATIVE).any():
        active = np.flatnonzero(status != REJECTED)
        batch_size = min(
            max(_MIN_ROUNDS_PER_PASS, rounds_done), max_rounds - rounds_done
        )
        forests = [
            _Forest(binned.shares, active, trees, seed, i)
            for i in range(rounds_done, rounds_done + batch_size)
        ]
        for _ in range(depth):
            binned.grow(forests)
        for importances in (forest.importances() for forest in forests):
            rounds_done += 1
            real_importances = importances[: len(active)]
            shadow_max = importances[len(active) :].max()
            is_tentative = status == TENTATIVE
            hits[active] += is_tentative[active] & (real_importances > shadow_max)
            rounds[is_tentative] = rounds_done
            for feature, importance in zip(active, real_importances):
                history[feature].append(importance)
            status[is_tentative] = _run_binomial_tests(
                hits[is_tentative], rounds_done, alpha
            )
            # After a rejection, discard the batch's remaining forests because they include the rejected feature.
            if (status[active] == REJECTED).any() or not (status == TENTATIVE).any():
                break

    sort_keys = {
        index: (-np.median(history[index]), features[index])
        for index in np.flatnonzero(status == REJECTED)
    }
    ranks = np.where(status == CONFIRMED, 1, 2)
    ranks[sorted(sort_keys, key=sort_keys.get)] = np.arange(len(sort_keys)) + 3
    return dict(
        zip(
            features,
            map(
                FeatureDecision, status, hits.tolist(), rounds.tolist(), ranks.tolist()
            ),
        )
    )


class _Forest:
    """The random forest for one round, trained on the ``active`` features and their shadow features."""

    def __init__(
        self,
        left_fractions: list[np.ndarray],
        active: np.ndarray,
        trees: int,
        seed: int,
        number: int,
    ):
        self._random = np.random.default_rng([seed % 2**32, number])
        self._number = number
        self._trees = trees
        self._copy_shares = [
            left_fractions[feature]
            for feature in np.resize(active, max(len(active), _MIN_SHADOW_FEATURES))
        ]
        split_counts = np.array(
            [1, *map(len, left_fractions), *map(len, self._copy_shares)]
        )
        # Column 0 has one dummy split that sends all rows left. Every node evaluates it to get its own class counts.
        columns = np.concatenate(
            [[0], active + 1, np.arange(len(left_fractions) + 1, len(split_counts))]
        )
        self._split_counts = split_counts[columns]
        self._first_splits = (split_counts.cumsum() - split_counts)[columns]
        self._chosen = []
        self._removed = np.zeros((trees, len(columns)))

    def propose(self) -> Frontier:
        """Return the candidate splits for each frontier node: all splits of a random sqrt(n) of the n columns."""
        num_nodes = self._trees << len(self._chosen)
        num_cols = len(self._split_counts) - 1
        sampled_cols = np.pad(
            self._random.random((num_nodes, num_cols)).argsort(axis=1)[
                :, : math.isqrt(num_cols)
            ]
            + 1,
            ((0, 0), (1, 0)),
        )
        sizes = self._split_counts[sampled_cols].ravel()
        splits = np.repeat(
            self._first_splits[sampled_cols].ravel() - (sizes.cumsum() - sizes), sizes
        ) + np.arange(sizes.sum())
        node_ids = np.repeat(
            np.arange(num_nodes, dtype=np.int32),
            self._split_counts[sampled_cols].sum(axis=1),
        )
        return Frontier(
            self._number,
            self._trees,
            self._copy_shares,
            self._chosen,
            node_ids,
            splits.astype(np.int32),
        )

    def choose(self, frontier: Frontier, left_counts: np.ndarray) -> None:
        """Select each node's best split by Gini gain. ``left_counts`` has each candidate's left-child class counts."""
        node_offsets = np.flatnonzero(frontier.splits == 0)
        node_counts = left_counts[:, node_offsets[frontier.nodes]]
        gains = (
            _gini_impurity(node_counts)
            - _gini_impurity(left_counts)
            - _gini_impurity(node_counts - left_counts)
        )
        best = np.flatnonzero(
            gains == np.maximum.reduceat(gains, node_offsets)[frontier.nodes]
        )
        best = best[np.searchsorted(best, node_offsets)]
        columns = (
            np.searchsorted(self._first_splits, frontier.splits[best], "right") - 1
        )
        np.add.at(
            self._removed, (np.arange(len(best)) % self._trees, columns), gains[best]
        )
        self._chosen = [*self._chosen, frontier.splits[best]]

    def importances(self) -> np.ndarray:
        """Return each column's impurity decrease, normalised per tree and summed over the trees."""
        return (
            self._removed / np.maximum(self._removed.sum(axis=1, keepdims=True), 1e-300)
        ).sum(axis=0)[1:]


@dataclass(frozen=True)
class _BinnedRows:
    """Training rows packed into single-class blocks, each with the row hashes and a left-child bitset per split.

    ``shares`` holds, per feature, the fraction of all rows that each split sends left.
    """

    blocks: DataFrame
    shares: list[np.ndarray]

    @classmethod
    def of(
        cls,
        df: DataFrame,
        features: Sequence[str],
        label: str,
        keys: Sequence[str],
        bins: int,
        seed: int,
    ) -> _BinnedRows:
        spark = df.sparkSession
        num_rows = sum(class_counts(df, label).values())
        if not num_rows:
            raise InputError("there are no rows to rank the features on")
        is_bin_edge = f"(n_before * {bins} + n_total - 1) div n_total * n_total < (n_before + n) * {bins}"
        quantiles = (
            Distribution.of_columns(df, features)
            .ranked(expr(is_bin_edge))
            .filter("n_before + n < n_total")
        )
        quantiles = sorted(
            quantiles.selectExpr(
                "value", "(n_before + n) / n_total as share", "column_name"
            ).collect()
        )
        bin_edges, left_fractions = (
            [
                np.array([row[field] for row in quantiles if row.column_name == name])
                for name in features
            ]
            for field in ("value", "share")
        )

        def pack_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                x, hashes = to_matrix(batch["vector"]), batch["hash"].to_numpy()
                for class_id, rows in group_indices(batch["label"].to_numpy()):
                    left_masks = [
                        x[rows, feature] <= edges[:, None]
                        for feature, edges in enumerate(bin_edges)
                    ]
                    bitsets = to_bitsets(
                        np.vstack([np.ones(len(rows), bool), *left_masks])
                    ).tobytes()
                    yield pa.record_batch(
                        {
                            "label": [class_id],
                            "hashes": [hashes[rows].tobytes()],
                            "sets": [bitsets],
                        }
                    )

        row_hash = seeded_hash(seed, "rows", keys)
        train_df = df.select(vector(features), column(label), row_hash).toDF(
            "vector", "label", "hash"
        )
        num_tasks = max(
            1,
            min(task_slots(spark), num_rows // _MIN_ROWS_PER_TASK),
            num_rows // rows_per_task(spark),
        )
        blocks = materialize(
            train_df.mapInArrow(
                pack_blocks, "label bigint, hashes binary, sets binary"
            ).repartition(num_tasks)
        ).frame
        return cls(blocks, left_fractions)

    def grow(self, forests: Sequence[_Forest]) -> None:
        """Grow every tree by one level in a single pass over the data."""
        frontiers = [forest.propose() for forest in forests]
        end_offsets = np.cumsum([len(frontier.splits) for frontier in frontiers])
        shape = (len(CLASSES), int(end_offsets[-1]))

        def compute_left_counts(batch: pa.RecordBatch) -> np.ndarray:
            left_counts = np.zeros(shape)
            for block in batch.to_pylist():
                hashes = np.frombuffer(block["hashes"], np.uint64)
                bitsets = np.frombuffer(block["sets"], np.uint64).reshape(
                    -1, math.ceil(len(hashes) / 64)
                )
                left_counts[block["label"]] += np.concatenate(
                    [
                        count_left_rows(bitsets, hashes, frontier)
                        for frontier in frontiers
                    ]
                )
            return left_counts

        forest_counts = np.split(
            sum_over_batches(self.blocks, compute_left_counts, shape),
            end_offsets[:-1],
            axis=1,
        )
        for forest, frontier, left_counts in zip(forests, frontiers, forest_counts):
            forest.choose(frontier, left_counts)


def _gini_impurity(counts: np.ndarray) -> np.ndarray:
    return counts[0] * counts[1] / np.maximum(counts[0] + counts[1], 1)


def _run_binomial_tests(hits: np.ndarray, rounds: int, alpha: float) -> np.ndarray:
    """Return each feature's status from upper- and lower-tail binomial tests of its hits against p = 0.5."""
    cdf = np.cumsum([math.comb(rounds, k) / 2**rounds for k in range(rounds + 1)])
    status = np.full(len(hits), TENTATIVE, object)
    status[_is_significant(cdf[rounds - hits], rounds, alpha)] = CONFIRMED
    status[_is_significant(cdf[hits], rounds, alpha)] = REJECTED
    return status


def _is_significant(p_values: np.ndarray, rounds: int, alpha: float) -> np.ndarray:
    """Test significance with Benjamini-Hochberg correction across features and Bonferroni correction across rounds."""
    sorted_p = np.sort(p_values)
    discoveries = sorted_p[
        sorted_p <= alpha * np.arange(1, len(sorted_p) + 1) / len(sorted_p)
    ]
    return p_values <= min(discoveries.max(initial=-1), alpha / rounds)
