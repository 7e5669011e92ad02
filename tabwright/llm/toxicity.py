"""k-nearest-neighbour toxicity scoring, with the nearest labelled examples returned as evidence.

A toxic document consists mostly of ordinary words, so neighbours over the full vocabulary would only share its topic.
Marker terms for toxicity are therefore selected first by a likelihood-ratio test, and all other words map to a single
out-of-vocabulary (OOV) term. Documents are TF-IDF vectors over that vocabulary. Nearest examples are found by exact
cosine similarity in a block-max inverted index. Their distance-weighted vote is calibrated on examples held out from
both term selection and voting.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_max,
    arrays_zip,
    broadcast,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    min_by,
    monotonically_increasing_id,
    pmod,
    posexplode,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type

from tabwright.errors import SettingsError
from tabwright.functions.columns import column
from tabwright.kernels.arrays import to_list_array
from tabwright.llm.frames import spread, make_text_udf, sanitize_text, expand_struct
from tabwright.llm.kernels.postings import KnnClassifier
from tabwright.llm.kernels.runs import lengths_to_run_ids, reduce_runs
from tabwright.llm.kernels.terms import (
    SIGNATURE_LENGTH,
    SparseVectors,
    count_terms,
    describe_terms,
)
from tabwright.sources.scratch import materialize, scratch_scope, scratch_table
from tabwright.sources.tables import report_frame

_NUM_FOLDS = 4
# Marker thresholds: the toxic-to-clean frequency ratio, and the gain in the Bayesian information criterion (BIC).
_MIN_LIFT = 5
_MIN_STRENGTH = 2
# The OOV term occurs many times in nearly every text, so its weight is below the lowest possible marker IDF.
_OTHER_WORDS_IDF = 0.5
# Prior intercept and slope. With few examples, calibration shrinks towards using the vote share as the probability.
_PRIOR_CALIBRATION = (0.0, 1.0)
# Keeps the log odds of a unanimous vote finite.
_VOTE_SMOOTHING = 0.01


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: marker terms, indexed examples with their ids, and the calibration intercept and slope."""

    markers: pa.Array
    examples: KnnClassifier
    example_ids: pa.Array
    neighbours: int
    calibration: tuple[float, float]

    @classmethod
    def fit(
        cls,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        label_col: str = "toxic",
        neighbours: int = 25,
        max_examples: int = 50_000,
        max_markers: int = 4096,
    ) -> ToxicityModel:
        """Fit on the documents labelled 0 or 1 in ``labels``. Document frequencies come from all of ``docs``.

        The model is sent to every executor, so its size is capped at ``max_examples`` labelled documents, sampled by
        hash, and the ``max_markers`` strongest terms. Near-duplicates with the same label count once. Null labels and
        ids are ignored, and an id with conflicting labels is treated as toxic. Without examples, every text gets the
        same low score.
        """
        if min(neighbours, max_examples, max_markers) < 1:
            raise SettingsError(
                "neighbours, max_examples and max_markers must be at least 1"
            )
        texts = spread(docs).select(
            column(id_col).alias("id"), sanitize_text(text_col).alias("text")
        )
        doc_labels = labels.select(
            column(id_col).alias("id"), column(label_col).try_cast("int").alias("toxic")
        )
        with scratch_scope(docs.sparkSession):
            examples = _sample_examples(texts, doc_labels, max_examples)
            terms, is_marker = _select_markers(examples, max_markers)
            metadata, counts = _collect_examples(examples, terms)
        idf = _inverse_document_frequencies(texts, terms)
        toxic = metadata["toxic"].to_numpy()
        folds = metadata["fold"].to_numpy()

        votes = np.zeros(len(toxic))
        for fold in range(_NUM_FOLDS):
            holdout_idx = np.flatnonzero(folds == fold)
            train_idx = np.flatnonzero(folds != fold)
            marker_counts, weights = _restrict_to_markers(counts, idf, is_marker[fold])
            knn = KnnClassifier(
                marker_counts.take(train_idx), toxic[train_idx], weights
            )
            votes[holdout_idx] = knn.vote(
                marker_counts.take(holdout_idx), neighbours
            ).share
        marker_counts, weights = _restrict_to_markers(
            counts, idf, is_marker[_NUM_FOLDS]
        )
        knn = KnnClassifier(marker_counts, toxic, weights)
        ids = metadata["id"].combine_chunks()
        return cls(
            terms.filter(is_marker[_NUM_FOLDS]),
            knn,
            ids,
            neighbours,
            _calibrate(votes, toxic),
        )

    def verdict(self, text_col: str = "text") -> Column:
        """Return a struct of ``score`` (toxicity probability), the ``markers`` found in the text, and ``evidence``.

        The evidence lists the voting neighbours, nearest first: the example id, its cosine similarity, and the
        fraction of toxic labels among examples with the same vector. The result depends only on the text. A null or
        empty text has no neighbours and gets the lowest score.
        """
        markers = self.markers
        examples = self.examples
        ids = self.example_ids
        neighbours = self.neighbours
        intercept, slope = self.calibration

        def score_batch(texts: pa.Array) -> pa.Array:
            counts = count_terms(texts, markers)
            votes = examples.vote(counts, neighbours)
            has_vote = votes.example >= 0
            is_marker = counts.terms < len(markers)
            evidence = [
                ids.take(votes.example[has_vote]),
                votes.cosine[has_vote],
                votes.label[has_vote],
            ]
            fields = [
                1 / (1 + np.exp(-intercept - slope * _log_odds(votes.share))),
                to_list_array(
                    markers.take(counts.terms[is_marker]),
                    reduce_runs(np.add, is_marker, counts.lengths),
                ),
                to_list_array(
                    pa.StructArray.from_arrays(
                        evidence, ["example", "cosine", "toxic"]
                    ),
                    has_vote.sum(axis=1),
                ),
            ]
            return pa.StructArray.from_arrays(fields, ["score", "markers", "evidence"])

        evidence_type = f"struct<example: {from_arrow_type(ids.type).simpleString()}, cosine: double, toxic: double>"
        return make_text_udf(
            score_batch,
            f"score double, markers array<string>, evidence array<{evidence_type}>",
        )(sanitize_text(text_col))

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add the fields of :meth:`verdict` as columns, replacing any with the same names.

        Each row, including duplicates, is scored independently on its full text. The input may be empty.
        """
        return expand_struct(spread(docs), self.verdict(text_col))

    def drop_toxic(
        self, docs: DataFrame, text_col: str = "text", threshold: float = 0.5
    ) -> DataFrame:
        """Return the rows that score strictly below ``threshold``, with their columns unchanged."""
        return spread(docs).where(self.verdict(text_col)["score"] < threshold)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample labelled texts, extract their terms and drop near-duplicates.

    A text is kept only if most of its signature hashes appear in no earlier text with the same label.
    """
    labelled = (
        labels.where("toxic in (0, 1)").groupBy("id").agg(F.max("toxic").alias("toxic"))
    )
    sample = (
        labelled.join(texts, "id", "semi")
        .orderBy(xxhash64("id"), "id")
        .limit(max_examples)
    )
    terms_udf = make_text_udf(
        describe_terms,
        "terms array<string>, counts array<int>, signature array<bigint>",
    )
    key = struct(xxhash64("text").alias("content"), "toxic", "id").alias("key")
    tokenized = texts.join(broadcast(sample), "id").select(
        key, terms_udf("text").alias("found")
    )
    tokenized = scratch_table(
        tokenized.select("key", "found.*", monotonically_increasing_id().alias("row"))
    )

    hashes = tokenized.select(
        "key", "row", posexplode("signature").alias("place", "hash")
    )
    first_rows = hashes.groupBy("place", "hash", "key.toxic").agg(
        min_by("row", struct("key", "row")).alias("row")
    )
    unique_rows = (
        first_rows.groupBy("row")
        .count()
        .where(col("count") > SIGNATURE_LENGTH // 2)
        .select("row")
    )
    deduped = tokenized.join(
        broadcast(materialize(unique_rows.orderBy("row").limit(max_examples)).frame),
        "row",
    )
    return deduped.select(
        "row", "key.*", pmod("key.content", _NUM_FOLDS).alias("fold"), "terms", "counts"
    )


def _select_markers(
    examples: DataFrame, max_markers: int
) -> tuple[pa.Array, np.ndarray]:
    """Return candidate terms and a marker mask with one row per held-out fold and a final row for all examples."""
    sizes = {
        (fold, toxic): count
        for fold, toxic, count in examples.groupBy("fold", "toxic").count().collect()
    }
    strata = [(fold, toxic) for fold in range(_NUM_FOLDS) for toxic in (0, 1)]
    count_exprs = [
        expr(f"count_if(fold = {fold} and toxic = {toxic}) as n{fold}_{toxic}")
        for fold, toxic in strata
    ]
    terms = (
        examples.select("fold", "toxic", explode("terms").alias("term"))
        .groupBy("term")
        .agg(*count_exprs)
    )

    def build_strength_sql(holdout: int) -> str:
        folds = [fold for fold in range(_NUM_FOLDS) if fold != holdout]
        clean, toxic = (
            "double({})".format(" + ".join(f"n{fold}_{label}" for fold in folds))
            for label in (0, 1)
        )
        total_clean, total_toxic = (
            sum(sizes.get((fold, label), 0) for fold in folds) for label in (0, 1)
        )
        counts = [
            clean,
            toxic,
            f"{total_clean} - {clean}",
            f"{total_toxic} - {toxic}",
            total_clean + total_toxic,
        ]
        margins = [
            total_clean,
            total_toxic,
            f"{clean} + {toxic}",
            f"{total_clean + total_toxic} - {clean} - {toxic}",
        ]
        counts_sql, margins_sql = (
            " + ".join(f"({n}) * ln(greatest({n}, 1))" for n in part)
            for part in (counts, margins)
        )
        has_min_lift = (
            f"{toxic} * {total_clean} >= {_MIN_LIFT} * {clean} * {total_toxic}"
        )
        return f"if({has_min_lift}, 2 * ({counts_sql} - ({margins_sql})) - ln({total_clean + total_toxic + 1}), 0)"

    strengths = expr(
        "array({})".format(
            ", ".join(build_strength_sql(holdout) for holdout in range(_NUM_FOLDS + 1))
        )
    )
    scored = terms.select("term", strengths.alias("strengths")).withColumn(
        "strength", array_max("strengths")
    )
    top_terms = scored.orderBy(desc("strength"), "term").limit(max_markers).collect()
    selected = [row for row in top_terms if row.strength >= _MIN_STRENGTH]
    is_marker = (
        np.array([row.strengths for row in selected]).reshape(-1, _NUM_FOLDS + 1).T
        >= _MIN_STRENGTH
    )
    return pa.array([row.term for row in selected], pa.string()), is_marker


def _collect_examples(
    examples: DataFrame, terms: pa.Array
) -> tuple[pa.Table, SparseVectors]:
    """Collect the examples' ids, labels, folds and counts of ``terms``, ordered deterministically by content hash."""
    term_ids = report_frame(
        examples.sparkSession,
        enumerate(terms.to_pylist()),
        "number bigint, terms string",
    )
    entries = examples.select("row", inline(arrays_zip("terms", "counts")))
    entries = entries.join(broadcast(term_ids), "terms", "left").fillna(
        {"number": len(terms)}
    )
    row_ids, term_ids, counts = (
        values.to_numpy()
        for values in entries.groupBy("row", "number").sum("counts").toArrow().columns
    )
    metadata = examples.select("row", "id", "toxic", "fold", "content").toArrow()
    metadata = metadata.sort_by([("content", "ascending"), ("toxic", "ascending")])
    row_order = np.argsort(metadata["row"].to_numpy())
    positions = row_order[
        np.searchsorted(metadata["row"].to_numpy(), row_ids, sorter=row_order)
    ]
    return metadata, SparseVectors.summed(
        positions, term_ids, counts, metadata.num_rows
    )


def _inverse_document_frequencies(texts: DataFrame, terms: pa.Array) -> np.ndarray:
    """Compute each term's smoothed IDF: ``1 + ln((1 + documents) / (1 + documents with the term))``."""

    def extract_term_ids(batch: pa.Array) -> pa.Array:
        counts = count_terms(batch, terms)
        return to_list_array(pa.array(counts.terms), counts.lengths)

    all_docs_sentinel = -1
    term_ids = array_append(
        make_text_udf(extract_term_ids, "array<bigint>")("text"),
        lit(all_docs_sentinel).cast("bigint"),
    )
    doc_counts = dict(
        texts.select(term_ids.alias("terms"))
        .select(explode("terms"))
        .groupBy("col")
        .count()
        .collect()
    )
    frequencies = np.array(
        [doc_counts.get(term_id, 0) for term_id in range(len(terms))]
    )
    return 1 + np.log((1 + doc_counts.get(all_docs_sentinel, 0)) / (1 + frequencies))


def _restrict_to_markers(
    counts: SparseVectors, idf: np.ndarray, is_marker: np.ndarray
) -> tuple[SparseVectors, np.ndarray]:
    """Return counts and weights for the markers, with all other words merged into a single OOV term."""
    oov_id = is_marker.sum()
    id_map = np.append(np.where(is_marker, np.cumsum(is_marker) - 1, oov_id), oov_id)
    marker_counts = SparseVectors.summed(
        lengths_to_run_ids(counts.lengths),
        id_map[counts.terms],
        counts.values,
        len(counts.lengths),
    )
    return marker_counts, np.append(idf[is_marker], _OTHER_WORDS_IDF)


def _log_odds(votes: np.ndarray) -> np.ndarray:
    return np.log((votes + _VOTE_SMOOTHING) / (1 - votes + _VOTE_SMOOTHING))


def _calibrate(votes: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit Platt scaling (Platt, 1999) to the votes. The slope is clipped at 0 so a higher vote never scores lower."""
    design = np.column_stack([np.ones(len(votes)), _log_odds(votes)])
    prior = np.array(_PRIOR_CALIBRATION)
    coefficients, step = np.zeros(2), np.ones(2)
    while np.abs(step).max() > 1e-9:
        probabilities = 1 / (1 + np.exp(-design @ coefficients))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + np.eye(2)
        step = np.linalg.solve(
            hessian, design.T @ (labels - probabilities) + prior - coefficients
        )
        coefficients += step / (1 + np.abs(step).sum())
    return float(coefficients[0]), float(max(coefficients[1], 0))
