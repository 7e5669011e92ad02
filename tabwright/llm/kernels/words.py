"""Vectorised word tokenisation on the UTF-8 bytes of a batch of texts. The texts must not be null."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.llm.kernels.runs import lengths_to_offsets, iter_run_slices

_SLICE_BYTES = 2**20


def make_byte_mask(members: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table that is true for the bytes in ``members``."""
    return np.isin(np.arange(256), list(members))


IS_SPACE = make_byte_mask(b" \t\n\v\f\r")


def iter_slices(values: pa.Array) -> Iterator[slice]:
    """Yield consecutive slices of about 1 MB to limit a kernel's memory use. Values are never split across slices."""
    return iter_run_slices(pc.binary_length(values).to_numpy(), _SLICE_BYTES)


def texts_to_bytes(
    texts: pa.Array, ending: str = "\n"
) -> tuple[np.ndarray, np.ndarray]:
    """Append ``ending`` to each text and return the concatenated bytes and the text offsets."""
    terminated = pc.binary_join_element_wise(texts.cast(pa.string()), "", ending)
    offsets = lengths_to_offsets(pc.binary_length(terminated).to_numpy())
    return np.frombuffer(terminated.buffers()[2] or b"", np.uint8, offsets[-1]), offsets


def bytes_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )


def extract_words_by_mask(
    data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Extract each run of bytes selected by ``word_mask`` as a word. Return the words and the word count per text."""
    edges = np.flatnonzero(np.diff(word_mask, prepend=False, append=False))
    starts, stops = edges[::2], edges[1::2]
    return bytes_to_strings(
        data[word_mask], lengths_to_offsets(stops - starts)
    ), np.diff(np.searchsorted(starts, offsets))


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts on ASCII whitespace. Return the words and the word count per text."""
    data, offsets = texts_to_bytes(texts)
    return extract_words_by_mask(data, offsets, (~IS_SPACE).take(data))


def lower_case_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase ASCII letters, then tokenise with :func:`split_words`."""
    return split_words(pc.ascii_lower(texts))
