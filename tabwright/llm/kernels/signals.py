"""Compute the signals used by the quality rules for a batch of texts."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.kernels.runs import lengths_to_run_ids, reduce_runs
from tabwright.llm.kernels.words import make_byte_mask, split_words, texts_to_bytes

SIGNALS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_sentence_lines",
    "n_distinct_words",
    "n_doubled_words",
    "n_plain_words",
    "n_stop_words",
    "n_capital_words",
    "n_letterless_words",
    "n_punctuation",
    "n_exclamations",
)

_REPEAT_WINDOW = 8
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_IS_SYMBOL = make_byte_mask(b"#*$%&|<>")
_IS_EXCLAMATION = make_byte_mask(b"!?")
_IS_PUNCTUATION = make_byte_mask(b"""!"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~""")
# Letters, optionally joined by apostrophes or hyphens, surrounded by at most ordinary sentence punctuation.
_PLAIN_WORD_PATTERN = (
    r"""^[("'¿¡«“‘]?[\pL\pM]+(['’-][\pL\pM]+)*[)"'»”’]?[.,;:!?]?[)"'»”’]?$"""
)
_SENTENCE_END_PATTERN = r"""[\pL\pM\pN)"'»”’] ?[.!?。！？।][)"'»”’]?$"""


def measure(texts: pa.Array, stop_words: Sequence[str]) -> pa.Array:
    """Return a struct of the ``SIGNALS`` for each text."""
    signals = _compute_word_signals(texts, stop_words) | _compute_line_signals(texts)
    return pa.StructArray.from_arrays(
        [signals[name].astype(np.int64) for name in SIGNALS], SIGNALS
    )


def _compute_word_signals(
    texts: pa.Array, stop_words: Sequence[str]
) -> dict[str, np.ndarray]:
    """Compute word-level signals by evaluating each distinct word once and summing over its occurrences."""
    words, word_counts = split_words(texts)
    encoded = words.dictionary_encode()
    vocabulary = encoded.dictionary
    word_ids = encoded.indices.to_numpy()
    text_ids = lengths_to_run_ids(word_counts)
    data, offsets = texts_to_bytes(vocabulary)

    def sum_per_text(word_values: pa.Array | np.ndarray) -> np.ndarray:
        return reduce_runs(np.add, np.asarray(word_values).take(word_ids), word_counts)

    def count_matching_bytes(byte_mask: np.ndarray) -> np.ndarray:
        return sum_per_text(reduce_runs(np.add, byte_mask.take(data), np.diff(offsets)))

    repeats_previous = (word_ids[1:] == word_ids[:-1]) & (text_ids[1:] == text_ids[:-1])
    normalized = pc.utf8_lower(pc.ascii_rtrim(vocabulary, ".,;:"))
    return {
        "n_words": word_counts,
        "word_chars": sum_per_text(pc.utf8_length(vocabulary)),
        "n_symbols": count_matching_bytes(_IS_SYMBOL),
        "n_repeat_words": reduce_runs(
            np.add, _in_repeated_window(word_ids, text_ids), word_counts
        ),
        "n_distinct_words": _count_distinct_per_text(word_ids, text_ids, len(texts)),
        "n_doubled_words": np.bincount(
            text_ids[1:][repeats_previous], minlength=len(texts)
        ),
        "n_plain_words": sum_per_text(
            pc.match_substring_regex(vocabulary, _PLAIN_WORD_PATTERN)
        ),
        "n_stop_words": sum_per_text(
            pc.is_in(normalized, pa.array(stop_words, pa.string()))
        ),
        "n_capital_words": sum_per_text(pc.utf8_is_upper(vocabulary)),
        "n_letterless_words": sum_per_text(
            pc.invert(pc.match_substring_regex(vocabulary, r"\pL"))
        ),
        "n_punctuation": count_matching_bytes(_IS_PUNCTUATION),
        "n_exclamations": count_matching_bytes(_IS_EXCLAMATION),
    }


def _compute_line_signals(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute line-level signals, ignoring blank lines."""
    lines = pc.split_pattern(texts, "\n")
    trimmed = pc.ascii_rtrim_whitespace(lines.values)
    non_blank = pc.binary_length(trimmed).to_numpy() > 0
    text_ids = lengths_to_run_ids(lines.value_lengths().to_numpy())
    ends_sentence = np.asarray(pc.match_substring_regex(trimmed, _SENTENCE_END_PATTERN))
    line_ids = lines.values.dictionary_encode().indices.to_numpy()
    line_counts = np.bincount(text_ids[non_blank], minlength=len(texts))
    return {
        "n_lines": line_counts,
        "n_dup_lines": line_counts
        - _count_distinct_per_text(
            line_ids[non_blank], text_ids[non_blank], len(texts)
        ),
        "n_sentence_lines": np.bincount(text_ids[ends_sentence], minlength=len(texts)),
    }


def _count_distinct_per_text(
    value_ids: np.ndarray, text_ids: np.ndarray, num_texts: int
) -> np.ndarray:
    keys = np.sort(text_ids << 32 | value_ids)
    return np.bincount(keys[np.diff(keys, prepend=-1) != 0] >> 32, minlength=num_texts)


def _in_repeated_window(word_ids: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    """Return a mask of words in n-grams repeated within a text. Candidates are found by hash, then compared exactly."""
    starts = np.flatnonzero(
        text_ids[: 1 - _REPEAT_WINDOW] == text_ids[_REPEAT_WINDOW - 1 :]
    )
    hashes = text_ids[starts].astype(np.uint64)
    for shift in range(_REPEAT_WINDOW):
        hashes = hashes * _HASH_MULTIPLIER + word_ids[shift:].take(starts).view(
            np.uint32
        )
    starts = starts[_is_repeated(pa.array(hashes))]

    windows = np.column_stack(
        [
            text_ids[starts],
            *(word_ids[starts + shift] for shift in range(_REPEAT_WINDOW)),
        ]
    )
    window_type = pa.binary(windows.itemsize * windows.shape[1])
    starts = starts[
        _is_repeated(
            pa.Array.from_buffers(
                window_type, len(starts), [None, pa.py_buffer(windows)]
            )
        )
    ]
    covered = np.zeros(len(word_ids), bool)
    for shift in range(_REPEAT_WINDOW):
        covered[starts + shift] = True
    return covered


def _is_repeated(values: pa.Array) -> np.ndarray:
    ids = values.dictionary_encode().indices.to_numpy()
    return np.bincount(ids)[ids] > 1
