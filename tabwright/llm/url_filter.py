"""URL filtering with explicit allow/block rules, falling back to a classifier on the URL string.

The classifier is a logistic regression on hashed character n-grams of the host and path, so it generalises to hosts
that are not on any list. Classification is map-only: it needs no shuffle, and the model has a fixed size.
"""

from __future__ import annotations

import csv
import math
from collections.abc import Sequence
from dataclasses import dataclass
from importlib import resources

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when, xxhash64

from tabwright.errors import SettingsError
from tabwright.functions.columns import column
from tabwright.llm.frames import make_text_udf, url_host, url_path
from tabwright.llm.kernels.runs import lengths_to_run_ids
from tabwright.llm.kernels.words import texts_to_bytes
from tabwright.sources.tables import report_frame

ALLOW, BLOCK = "allow", "block"

_NGRAM_LENGTHS = (3, 4, 5)
_HASH_BITS = 18
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
# Map digits to 0 and ASCII punctuation to a space, so a word has the same n-grams anywhere in the URL.
_NORMALISATION_TABLE = np.array(
    [
        (
            byte
            if byte > 0x7F
            else ord(
                c.lower() if (c := chr(byte)).isalpha() else "0" if c.isdigit() else " "
            )
        )
        for byte in range(256)
    ],
    np.uint64,
)
_TOLERANCE = 1e-6


@dataclass(frozen=True)
class UrlRule:
    """An allow or block rule for URLs on ``host`` or its subdomains whose path starts with ``path``."""

    host: str
    path: str
    verdict: str

    def __post_init__(self):
        if self.verdict not in (ALLOW, BLOCK):
            raise SettingsError(
                f"a rule's verdict is {ALLOW} or {BLOCK}, not {self.verdict!r}"
            )

    def fits(self, host: Column, path: Column) -> Column:
        return concat(lit("."), host).endswith(
            f".{self.host.lower()}"
        ) & path.startswith(self.path)


@dataclass(frozen=True)
class UrlClassifier:
    """Logistic regression on URLs. ``weights`` holds one weight per n-gram hash bucket, followed by the intercept."""

    weights: np.ndarray

    @classmethod
    def fit(
        cls,
        labelled: DataFrame,
        url_col: str = "url",
        label_col: str = "blocked",
        penalty: float = 1e-4,
        max_examples: int = 20_000,
    ) -> UrlClassifier:
        """Fit by minimising the mean log loss plus ``penalty / 2`` times the squared weights. Label 1 means blocked.

        Uses at most ``max_examples`` distinct labelled URLs, sampled by hash. Duplicate rows count once, and rows
        without a host or a 0/1 label are ignored. With no rows, every URL scores 0.5.
        """
        if penalty <= 0:
            raise SettingsError("the penalty must be positive")
        examples = labelled.select(
            url_host(url_col), url_path(url_col), column(label_col).try_cast("int")
        )
        examples = (
            examples.toDF("host", "path", "label")
            .filter("host != '' and label in (0, 1)")
            .distinct()
        )
        sample = (
            examples.orderBy(xxhash64("host", "path", "label"))
            .limit(max_examples)
            .toArrow()
        )
        weights = np.zeros(2**_HASH_BITS + 1, np.float32)
        if sample.num_rows:
            url_ids, features, values = _features(
                sample["host"].combine_chunks(), sample["path"].combine_chunks()
            )
            used_buckets, features = np.unique(features, return_inverse=True)
            weights[used_buckets] = _fit_logistic_regression(
                url_ids, features, values, sample["label"].to_numpy(), penalty
            )
        return cls(weights)

    def block_probability(self, host: Column, path: Column) -> Column:
        weights = self.weights

        def predict_proba(paths: pa.Array, hosts: pa.Array) -> pa.Array:
            url_ids, features, values = _features(hosts, paths)
            return pa.array(_sigmoid(np.bincount(url_ids, values * weights[features])))

        return make_text_udf(predict_proba, "double")(path, host)


def get_seed_labels(spark: SparkSession) -> DataFrame:
    """Load a small seed dataset of ``url`` and ``blocked``, for use until a crawl has its own labels.

    The URLs are synthetic and use reserved example domains. Gambling, adult content, pharma spam, counterfeits,
    piracy, scams, link farms and advertising are labelled as blocked.
    """
    lines = (
        (resources.files(__package__) / "data" / "starter_urls.csv")
        .read_text(encoding="utf-8")
        .splitlines()
    )
    rows = [(row["url"], int(row["blocked"])) for row in csv.DictReader(lines)]
    return report_frame(spark, rows, "url string, blocked int")


def classify_urls(
    pages: DataFrame,
    classifier: UrlClassifier,
    rules: Sequence[UrlRule] = (),
    url_col: str = "url",
    threshold: float = 2 / 3,
) -> DataFrame:
    """Add ``host``, ``path``, ``rule`` (the matching rule or null), ``block_probability`` and ``verdict`` columns.

    The longest matching rule takes precedence, with ties broken by rule order. If no rule matches, a URL is blocked
    when its probability exceeds ``threshold``. The default makes a false positive twice as costly as a false negative.

    A null URL, or one without ``://``, has an empty host and path and is allowed. URLs are never truncated, and rows
    are classified independently. Existing columns with the same names are replaced. The input may be empty.
    """
    host, path = col("host"), col("path")
    sorted_rules = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    rule_names = [
        when(rule.fits(host, path), rule.host + rule.path) for rule in sorted_rules
    ]
    rule_verdicts = [when(rule.fits(host, path), rule.verdict) for rule in sorted_rules]
    predicted = when(
        (col("block_probability") > threshold) & (host != ""), BLOCK
    ).otherwise(ALLOW)
    return (
        pages.withColumns({"host": url_host(url_col), "path": url_path(url_col)})
        .withColumn("rule", coalesce(*rule_names, lit(None).cast("string")))
        .withColumn("block_probability", classifier.block_probability(host, path))
        .withColumn("verdict", coalesce(*rule_verdicts, predicted))
    )


def _features(
    hosts: pa.Array, paths: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse matrix of hashed n-grams in COO format: ``(url index, feature index, value)``.

    Host and path are hashed with different salts, and each is normalised for its length.
    """
    entries = [
        (np.arange(len(hosts)), np.full(len(hosts), 2**_HASH_BITS), np.ones(len(hosts)))
    ]
    for salt, texts in enumerate((hosts, paths), 1):
        data, offsets = texts_to_bytes(texts, ending="  ")
        # Shift right by one so each text is padded with a space on both sides.
        chars = np.roll(_NORMALISATION_TABLE[data], 1)
        char_url_ids = lengths_to_run_ids(np.diff(offsets))
        scale = 1 / np.sqrt(len(_NGRAM_LENGTHS) * np.diff(offsets))
        hashes = np.full(len(chars), salt, np.uint64)
        for length in range(1, max(_NGRAM_LENGTHS) + 1):
            last_chars = chars[length - 1 :]
            hashes = (
                hashes[: len(last_chars)] * _HASH_MULTIPLIER + last_chars
            ) * _HASH_MULTIPLIER
            if length in _NGRAM_LENGTHS:
                starts = np.flatnonzero(
                    char_url_ids[: len(hashes)] == char_url_ids[length - 1 :]
                )
                url_ids = char_url_ids[starts]
                entries.append(
                    (
                        url_ids,
                        (hashes[starts] >> (64 - _HASH_BITS)).astype(np.int64),
                        scale[url_ids],
                    )
                )
    return tuple(map(np.concatenate, zip(*entries)))


def _fit_logistic_regression(
    url_ids: np.ndarray,
    features: np.ndarray,
    values: np.ndarray,
    labels: np.ndarray,
    penalty: float,
):
    """Fit by Nesterov's accelerated gradient descent, with a safe step size derived from the matrix norms."""
    lipschitz = (
        np.bincount(features, values * np.bincount(url_ids, values)[url_ids]).max()
        / (4 * len(labels))
        + penalty
    )
    momentum = 1 - 2 / (math.sqrt(lipschitz / penalty) + 1)
    weights = lookahead = np.zeros(features.max() + 1)
    while True:
        errors = _sigmoid(np.bincount(url_ids, values * lookahead[features])) - labels
        gradient = (
            np.bincount(features, values * errors[url_ids]) / len(labels)
            + penalty * lookahead
        )
        if np.linalg.norm(gradient) < _TOLERANCE:
            return lookahead
        weights, prev_weights = lookahead - gradient / lipschitz, weights
        lookahead = weights + momentum * (weights - prev_weights)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
