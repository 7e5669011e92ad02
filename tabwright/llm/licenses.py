"""Detect licence notices and ``SPDX-License-Identifier`` tags in documents.

One Aho-Corasick automaton finds all phrases and tags in a single pass over a text's words, so the cost does not grow
with the number of phrases. The expression after a tag is parsed and evaluated. The scan is map-only, with no shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Mapping

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tabwright.errors import SettingsError
from tabwright.llm.frames import spread, make_text_udf, sanitize_text, expand_struct
from tabwright.llm.license_expressions import LicenseTerms, evaluate
from tabwright.llm.license_terms import (
    NOTICE_LABELS,
    ALL_RIGHTS_RESERVED,
    UNKNOWN_OPENNESS,
    get_openness,
)

UNREADABLE_TAG = "unreadable-tag"

_TAG_WORDS = "spdx license identifier"
_SPDX_TAG_PATTERN = re.compile(r"spdx-license-identifier[ \t]*:", re.IGNORECASE)
# Lowercase ASCII letters, keep digits and non-ASCII bytes, and replace every other byte with a space.
_NORMALISATION_TABLE = bytes(
    byte if byte > 0x7F or chr(byte).isalnum() else 0x20 for byte in range(256)
).lower()
# Two notices count as dual licensing if at most this many words separate them and one of those words is "or".
_MAX_WORDS_BETWEEN_CHOICES = 6
_FINDINGS_SCHEMA = (
    "n_words bigint, notices array<struct<word: bigint, phrase: string, label: string>>, "
    "expressions array<string>, labels array<string>, openness double"
)


def scan_licenses(
    docs: DataFrame, text_col: str = "text", notices: Mapping[str, str] = NOTICE_LABELS
) -> DataFrame:
    """Add columns describing the licences found in each text. ``notices`` maps each search phrase to its label.

    Words are runs of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. Adds:

    - ``n_words``, and ``notices``: every phrase match, with the zero-based index of its first word;
    - ``expressions``: the expressions of the text's SPDX tags, in order;
    - ``labels``: the sorted licence labels. Matches contained in a longer match are excluded, and a tag with a
      malformed expression is labelled ``unreadable-tag``;
    - ``openness``: a score from 0 (no rights granted) to 1 (no conditions). All licences apply unless offered as
      alternatives, and any licence overrides "all rights reserved".

    A null or empty text has no words, no findings and openness 0. Rows are scanned independently and without
    truncation. Existing columns with the same names are overwritten, and the input may be empty.
    """
    automaton = ahocorasick.Automaton()
    for phrase, label in {**notices, _TAG_WORDS: None}.items():
        normalised = _normalise_text(phrase.encode())
        if not normalised.strip():
            raise SettingsError(f"the notice phrase {phrase!r} has no words")
        automaton.add_word(normalised, (len(normalised), phrase, label))
    automaton.make_automaton()
    findings_type = to_arrow_type(StructType.fromDDL(_FINDINGS_SCHEMA))

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _scan_text(text, automaton)
                for text in texts.cast(pa.binary()).to_pylist()
            ],
            findings_type,
        )

    return expand_struct(
        spread(docs),
        make_text_udf(scan_batch, _FINDINGS_SCHEMA)(sanitize_text(text_col)),
    )


def _normalise_text(text: bytes) -> str:
    """Return the normalised words, joined and padded with single spaces and decoded as one character per byte."""
    return b" ".join([b"", *text.translate(_NORMALISATION_TABLE).split(), b""]).decode(
        "latin-1"
    )


def _scan_text(text: bytes, automaton: ahocorasick.Automaton) -> tuple:
    normalised = _normalise_text(text)
    matches = sorted(
        (end + 1 - size, -end, phrase, label)
        for end, (size, phrase, label) in automaton.iter(normalised)
    )
    notices = []
    tag_word_indices = []
    scores = []
    labels = set()
    word_index = prev_start = covered_end = prev_license_end = 0
    for start, negated_end, phrase, label in matches:
        word_index = word_index + normalised.count(" ", prev_start, start)
        prev_start = start
        if label is None:
            tag_word_indices.append(word_index)
            continue
        notices.append((word_index, phrase, label))
        if -negated_end > covered_end:
            covered_end = -negated_end
            labels.add(label)
            if label != ALL_RIGHTS_RESERVED:
                gap = normalised[prev_license_end : start + 1]
                is_choice = (
                    scores
                    and " or " in gap
                    and gap.count(" ") <= _MAX_WORDS_BETWEEN_CHOICES + 1
                )
                scores.append(
                    max(scores.pop(), get_openness(label))
                    if is_choice
                    else get_openness(label)
                )
                prev_license_end = covered_end

    tags = _parse_spdx_tags(text, tag_word_indices) if tag_word_indices else []
    labels.update(*(tag.labels for tag in tags))
    openness = min([*scores, *(tag.openness for tag in tags)], default=0.0)
    return (
        normalised.count(" ") - 1,
        notices,
        [tag.expression for tag in tags if tag.expression],
        sorted(labels),
        openness,
    )


def _parse_spdx_tags(text: bytes, word_indices: list[int]) -> list[LicenseTerms]:
    """Evaluate the tags starting at ``word_indices``. Uses the raw text, as parentheses and line breaks matter."""
    word_mask = np.frombuffer(text.translate(_NORMALISATION_TABLE), np.uint8) != 0x20
    starts = np.flatnonzero(np.diff(word_mask, prepend=False))[::2]
    raw_text = text.decode("latin-1")
    fallback = LicenseTerms("", frozenset([UNREADABLE_TAG]), UNKNOWN_OPENNESS)
    matches = (
        _SPDX_TAG_PATTERN.match(raw_text, start)
        for start in starts[word_indices].tolist()
    )
    return [evaluate(raw_text, match.end()) or fallback for match in matches if match]
