"""Score document quality with weak supervision.

A filter that requires every rule to pass drops a good document whenever one rule is wrong. Here each rule votes for a
document, votes against it, or abstains. Rule accuracies are estimated without labels from the agreement between rules,
using expectation-maximisation (Dawid and Skene, 1979; Ratner et al., 2016). A document's quality is the posterior
probability that it is good, given its votes.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, struct

from tabwright.errors import SettingsError
from tabwright.functions.columns import double_literal_sql, sum_sql
from tabwright.llm.frames import (
    spread,
    make_text_udf,
    sanitize_text,
    unique_column_name,
    expand_struct,
)
from tabwright.llm.kernels.signals import SIGNALS, measure

# The most common function words in English, German, French and Spanish.
STOP_WORDS = tuple("""
    the of and to a in is that it for was on with be as this by at are from have not
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les en un du une que est pour qui dans par sur au pas avec
    el y los se del las por con no una su para es al lo
    """.split())


@dataclass(frozen=True)
class Rule:
    """A labelling function that votes -1 if ``bad``, else 1 if ``good``, else 0. Both are SQL predicates on signals."""

    name: str
    bad: str | None = None
    good: str | None = None

    def vote_sql(self) -> str:
        return f"case when {self.bad or 'false'} then -1 when {self.good or 'false'} then 1 else 0 end"


# Exclude consecutive duplicate words, which are not evidence of prose.
_PLAIN = "n_plain_words - n_doubled_words"
_STOP = "n_stop_words - n_doubled_words"

RULES = (
    Rule(
        "plain_words",
        bad=f"{_PLAIN} < 0.65 * n_words",
        good=f"{_PLAIN} > 0.8 * n_words",
    ),
    Rule(
        "stop_words",
        bad=f"n_words >= 50 and {_STOP} < 0.02 * n_words",
        good=f"{_STOP} > 0.1 * n_words",
    ),
    Rule(
        "sentences",
        bad="n_sentence_lines < 0.2 * n_lines",
        good="n_sentence_lines > 0.6 * n_lines",
    ),
    Rule(
        "punctuation",
        bad="n_punctuation > 0.2 * word_chars",
        good="n_punctuation < 0.1 * word_chars",
    ),
    Rule("symbols", bad="n_symbols > 0.1 * n_words"),
    Rule("letterless_words", bad="n_letterless_words > 0.2 * n_words"),
    Rule("capitals", bad="n_capital_words > 0.5 * n_words"),
    Rule("exclamations", bad="n_exclamations > 0.3 * n_words"),
    Rule("word_length", bad="word_chars < 3 * n_words or word_chars > 12 * n_words"),
    Rule("repeated_lines", bad="n_dup_lines > 0.3 * n_lines"),
    Rule("repeated_passages", bad="n_repeat_words > 0.2 * n_words"),
    Rule("doubled_words", bad="n_doubled_words > 0.2 * n_words"),
    Rule(
        "few_distinct_words",
        bad="n_distinct_words < least(0.25 * n_words, 4 * sqrt(n_words))",
    ),
)

# Reject documents that are too short or too repetitive to train on, regardless of the votes.
HARD_REJECT_SQL = "n_words < 20 or 100 * n_repeat_words > 30 * n_words"

# Rules are assumed to be better than chance but imperfect. The prior is a pseudo-count of 8 correct votes out of 10.
_ACCURACY_RANGE = (0.55, 0.99)
_GOOD_SHARE_RANGE = (0.1, 0.9)
_PRIOR_VOTES, _PRIOR_ACCURACY = 10, 0.8
_MAX_VOTE_PATTERNS = 2_000_000
_TOLERANCE = 1e-9


@dataclass(frozen=True)
class QualityModel:
    """A fitted label model: the rules, their estimated accuracies and the estimated fraction of good documents."""

    rules: tuple[Rule, ...]
    accuracies: tuple[float, ...]
    good_share: float

    @classmethod
    def fit(cls, signals: DataFrame, rules: Sequence[Rule] = RULES) -> QualityModel:
        """Fit the model to the votes on all rows. Only the row counts per vote pattern are collected to the driver.

        A rule that always abstains, e.g. on empty input, keeps the prior accuracy.
        """
        if (
            np.prod([1.0 + bool(rule.bad) + bool(rule.good) for rule in rules])
            > _MAX_VOTE_PATTERNS
        ):
            raise SettingsError(
                f"these rules can vote in over {_MAX_VOTE_PATTERNS} ways; combine some of them"
            )
        patterns = (
            signals.groupBy(*[expr(rule.vote_sql()).cast("tinyint") for rule in rules])
            .count()
            .toArrow()
        )
        *votes, counts = (values.to_numpy() for values in patterns.columns)
        order = np.lexsort(votes)
        accuracies, good_share = estimate_accuracies(
            np.column_stack(votes)[order], counts[order]
        )
        return cls(tuple(rules), tuple(accuracies.tolist()), good_share)

    def quality(self) -> Column:
        """Return the posterior probability that a document is good. Equals ``good_share`` if all rules abstain."""
        weights = _log_odds(np.array(self.accuracies))
        terms = [
            f"{double_literal_sql(weight)} * {rule.vote_sql()}"
            for rule, weight in zip(self.rules, weights)
        ]
        return expr(
            f"1 / (1 + exp(-{sum_sql([double_literal_sql(_log_odds(self.good_share)), *terms])}))"
        )

    def judge(
        self, signals: DataFrame, threshold: float = 0.5, floor: str = HARD_REJECT_SQL
    ) -> DataFrame:
        """Add ``quality``, ``below_floor`` and ``kept`` (not rejected by ``floor``, and quality >= ``threshold``)."""
        scored = signals.withColumns(
            {"quality": self.quality(), "below_floor": expr(floor)}
        )
        return scored.withColumn(
            "kept", ~col("below_floor") & (col("quality") >= threshold)
        )


def with_signals(
    docs: DataFrame, text_col: str = "text", stop_words: Sequence[str] = STOP_WORDS
) -> DataFrame:
    """Add the quality signal columns available to rules, overwriting existing columns with the same names.

    Words are split on ASCII whitespace. ``word_chars`` counts their code points, ``n_symbols`` the characters in
    ``#*$%&|<>``, ``n_dup_lines`` the non-blank lines that duplicate an earlier line, and ``n_repeat_words`` the
    words in 8-grams that occur more than once in the text. See ``SIGNALS`` for the full list.

    Signals are computed per row, without truncation. All counts are 0 for a null or empty text.
    """
    stop_words = tuple(stop_words)
    signals_udf = make_text_udf(
        lambda texts: measure(texts, stop_words),
        ", ".join(f"{name} bigint" for name in SIGNALS),
    )
    return expand_struct(spread(docs), signals_udf(sanitize_text(text_col)))


def drop_low_quality(
    docs: DataFrame,
    text_col: str = "text",
    rules: Sequence[Rule] = RULES,
    threshold: float = 0.5,
    floor: str = HARD_REJECT_SQL,
) -> DataFrame:
    """Fit a model on all of ``docs`` and drop low-quality rows. Columns are preserved regardless of their names.

    Scans the texts twice and needs no join. Null and empty texts are rejected by the floor, identical texts get the
    same result, and ``threshold`` is inclusive. Empty input produces empty output.
    """
    row_col = unique_column_name(docs, "row")
    signals = with_signals(
        docs.select(sanitize_text(text_col).alias("text"), struct("*").alias(row_col))
    )
    return (
        QualityModel.fit(signals, rules)
        .judge(signals, threshold, floor)
        .filter("kept")
        .select(f"{row_col}.*")
    )


def estimate_accuracies(
    votes: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Estimate rule accuracies and the fraction of good documents by EM, from vote patterns (-1, 0, 1) and counts."""
    positive_votes = (votes > 0).T * counts
    negative_votes = (votes < 0).T * counts
    n_votes = (positive_votes + negative_votes).sum(axis=1)
    accuracies = np.full(votes.shape[1], _PRIOR_ACCURACY)
    good_share = 0.5
    while True:
        posterior = 1 / (
            1 + np.exp(-_log_odds(good_share) - votes @ _log_odds(accuracies))
        )
        n_correct = positive_votes @ posterior + negative_votes @ (1 - posterior)
        prev_params = np.append(accuracies, good_share)
        accuracies = np.clip(
            (n_correct + _PRIOR_VOTES * _PRIOR_ACCURACY) / (n_votes + _PRIOR_VOTES),
            *_ACCURACY_RANGE,
        )
        good_share = float(
            np.clip((counts @ posterior + 1) / (counts.sum() + 2), *_GOOD_SHARE_RANGE)
        )
        if np.abs(np.append(accuracies, good_share) - prev_params).max() < _TOLERANCE:
            return accuracies, good_share


def _log_odds(probability: np.ndarray | float) -> np.ndarray | float:
    return np.log(probability / (1 - probability))
