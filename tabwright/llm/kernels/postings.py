"""Exact nearest-neighbour search by cosine similarity, using a block-max inverted index (Ding and Suel, 2011)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

from tabwright.llm.kernels.runs import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    reduce_runs,
)
from tabwright.llm.kernels.terms import SparseVectors

_BLOCK_ROWS = 128
_QUERIES_PER_BATCH = 512
# Keeps the weight of a neighbour at distance 0 finite.
_MIN_DISTANCE = 0.1


class BlockMaxIndex:
    """An inverted index that splits posting lists into blocks of consecutive rows and stores their maximum weights."""

    def __init__(self, rows: SparseVectors, num_terms: int):
        self.blocks = len(rows.lengths) // _BLOCK_ROWS + 1
        block_ids, row_in_block = np.divmod(
            lengths_to_run_ids(rows.lengths), _BLOCK_ROWS
        )
        list_ids = rows.terms * self.blocks + block_ids
        order = np.argsort(list_ids, kind="stable")
        list_lengths = np.bincount(list_ids, minlength=num_terms * self.blocks)
        self.places = row_in_block[order].astype(np.uint8)
        self.weights = rows.values[order]
        self.bounds = lengths_to_offsets(list_lengths).astype(np.int32)
        self.maxima = reduce_runs(np.maximum, self.weights, list_lengths).reshape(
            num_terms, self.blocks
        )

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each query's top ``k`` rows by positive dot product, padded with -1, and their scores.

        Each query scans blocks in descending order of their score upper bound, and stops at the first that cannot
        reach its k-th best score. Ties are broken by lowest row index.
        """
        upper_bounds = reduce_runs(
            np.add,
            queries.values[:, None] * self.maxima[queries.terms],
            queries.lengths,
        )
        order = np.argsort(-upper_bounds, axis=1)
        top_rows = np.full((len(upper_bounds), k), -1)
        top_scores = np.zeros((len(upper_bounds), k))
        active = np.arange(len(upper_bounds))
        for step in range(self.blocks):
            active = active[
                upper_bounds[active, order[active, step]] * (1 + 1e-9)
                > top_scores[active, -1]
            ]
            if not len(active):
                break
            block_ids = order[active, step]
            scores = self._score(queries.take(active), block_ids)
            to_update = scores.max(axis=1) >= top_scores[active, -1]
            merged_scores = np.hstack(
                [top_scores[active[to_update]], scores[to_update]]
            )
            merged_rows = np.hstack(
                [
                    top_rows[active[to_update]],
                    block_ids[to_update, None] * _BLOCK_ROWS + np.arange(_BLOCK_ROWS),
                ]
            )
            top_indices = np.lexsort((merged_rows, -merged_scores))[:, :k]
            top_rows[active[to_update]] = np.take_along_axis(
                merged_rows, top_indices, axis=1
            )
            top_scores[active[to_update]] = np.take_along_axis(
                merged_scores, top_indices, axis=1
            )
        return top_rows, top_scores

    def _score(self, queries: SparseVectors, block_ids: np.ndarray) -> np.ndarray:
        """Compute each query's dot products with the rows of its block in ``block_ids``."""
        query_ids = lengths_to_run_ids(queries.lengths)
        list_ids = queries.terms * self.blocks + block_ids[query_ids]
        list_lengths = self.bounds[list_ids + 1] - self.bounds[list_ids]
        postings = concat_ranges(self.bounds[list_ids], list_lengths)
        score_indices = (
            np.repeat(query_ids * _BLOCK_ROWS, list_lengths) + self.places[postings]
        )
        products = np.repeat(queries.values, list_lengths) * self.weights[postings]
        return np.bincount(
            score_indices, products, len(block_ids) * _BLOCK_ROWS
        ).reshape(-1, _BLOCK_ROWS)


class Votes(NamedTuple):
    """The result of a k-NN vote.

    ``share`` is the weighted fraction of positive labels per query. The other fields hold each neighbour's example
    index (-1 for padding), cosine similarity and label.
    """

    share: np.ndarray
    example: np.ndarray
    cosine: np.ndarray
    label: np.ndarray


class KnnClassifier:
    """A k-NN classifier. Examples with identical vectors are deduplicated and vote with their mean label."""

    def __init__(self, counts: SparseVectors, labels: np.ndarray, idf: np.ndarray):
        vectors, inverse = counts.tf_idf(idf).distinct()
        self.idf = idf
        self.index = BlockMaxIndex(vectors, len(idf))
        _, first_indices, example_counts = np.unique(
            inverse, return_index=True, return_counts=True
        )
        # Each array ends with a sentinel entry for the padding row, -1.
        self.example = np.append(first_indices, -1)
        self.copies = np.append(example_counts, 0)
        self.labels = np.append(np.bincount(inverse, labels) / example_counts, 0)

    def vote(self, counts: SparseVectors, k: int) -> Votes:
        """Return the votes of the ``k`` nearest examples, weighted by inverse cosine distance (share 0 if none)."""
        queries, inverse = counts.tf_idf(self.idf).distinct()
        batches = np.array_split(
            np.arange(len(queries.lengths)),
            len(queries.lengths) // _QUERIES_PER_BATCH + 1,
        )
        rows, cosines = map(
            np.vstack,
            zip(*(self.index.nearest(queries.take(batch), k) for batch in batches)),
        )
        vote_counts = np.diff(
            np.minimum(np.cumsum(self.copies[rows], axis=1), k), prepend=0
        )
        weights = vote_counts / (1 - cosines + _MIN_DISTANCE)
        positive_share = (weights * self.labels[rows]).sum(axis=1) / np.maximum(
            weights.sum(axis=1), np.finfo(float).tiny
        )
        examples = np.where(vote_counts > 0, self.example[rows], -1)
        return Votes(
            positive_share[inverse],
            examples[inverse],
            cosines[inverse],
            self.labels[rows][inverse],
        )
