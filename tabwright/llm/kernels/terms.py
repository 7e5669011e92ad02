"""Convert texts to sparse term vectors. A term is a lowercased sequence of letters and digits."""

from __future__ import annotations

import string
import zlib
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tabwright.kernels.arrays import to_list_array
from tabwright.llm.kernels.runs import (
    lengths_to_offsets,
    lengths_to_run_ids,
    concat_ranges,
    reduce_runs,
)
from tabwright.llm.kernels.words import (
    make_byte_mask,
    extract_words_by_mask,
    texts_to_bytes,
)

SIGNATURE_LENGTH = 8

_IS_TERM_BYTE = make_byte_mask(
    (string.ascii_letters + string.digits).encode() + bytes(range(0x80, 0x100))
)
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class SparseVectors(NamedTuple):
    """Sparse rows in a CSR-like layout. Row i has ``lengths[i]`` entries in ``terms`` and ``values``, sorted by term."""

    lengths: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @classmethod
    def summed(
        cls, rows: np.ndarray, terms: np.ndarray, values: np.ndarray, num_rows: int
    ) -> SparseVectors:
        keys, inverse = np.unique(rows << 32 | terms, return_inverse=True)
        sums = np.bincount(inverse, values).astype(np.float64)
        return cls(np.bincount(keys >> 32, minlength=num_rows), keys & 0xFFFFFFFF, sums)

    def take(self, rows: np.ndarray) -> SparseVectors:
        indices = concat_ranges(
            lengths_to_offsets(self.lengths)[rows], self.lengths[rows]
        )
        return SparseVectors(
            self.lengths[rows], self.terms[indices], self.values[indices]
        )

    def tf_idf(self, idf: np.ndarray) -> SparseVectors:
        """Convert term counts to L2-normalized TF-IDF vectors, with weights ``(1 + ln count) * idf``."""
        weights = (1 + np.log(self.values)) * idf[self.terms]
        norms = np.sqrt(reduce_runs(np.add, weights * weights, self.lengths))
        return self._replace(values=weights / np.repeat(norms, self.lengths))

    def distinct(self) -> tuple[SparseVectors, np.ndarray]:
        """Return the distinct rows, sorted so that rows with the same terms are adjacent, and the inverse indices."""
        terms = self.terms.astype(">u4")
        keys = [
            (terms[a:b].tobytes(), self.values[a:b].tobytes())
            for a, b in pairwise(lengths_to_offsets(self.lengths))
        ]
        row_by_key = dict(sorted({key: row for row, key in enumerate(keys)}.items()))
        index_by_key = {key: index for index, key in enumerate(row_by_key)}
        return self.take(np.fromiter(row_by_key.values(), np.int64)), np.array(
            [index_by_key[key] for key in keys], np.int64
        )


def count_terms(texts: pa.Array, vocabulary: pa.Array) -> SparseVectors:
    """Count the terms in each text. All out-of-vocabulary terms share the index ``len(vocabulary)``."""
    token_terms, token_ids, token_counts = _split_terms(texts)
    term_ids = (
        pc.index_in(token_terms, vocabulary)
        .fill_null(len(vocabulary))
        .to_numpy()
        .take(token_ids)
    )
    in_vocabulary = term_ids < len(vocabulary)
    rows = lengths_to_run_ids(token_counts)[in_vocabulary]
    oov_counts = token_counts - np.bincount(rows, minlength=len(texts))
    oov_rows = np.flatnonzero(oov_counts)
    return SparseVectors.summed(
        np.concatenate([rows, oov_rows]),
        np.concatenate(
            [term_ids[in_vocabulary], np.full(len(oov_rows), len(vocabulary))]
        ),
        np.concatenate([np.ones(len(rows)), oov_counts[oov_rows]]),
        len(texts),
    )


def describe_terms(texts: pa.Array) -> pa.Array:
    """Return each text's distinct ``terms``, their ``counts``, and a MinHash ``signature`` of its term trigrams."""
    token_terms, token_ids, token_counts = _split_terms(texts)
    encoded = token_terms.dictionary_encode()
    term_ids = encoded.indices.to_numpy().take(token_ids)
    vectors = SparseVectors.summed(
        lengths_to_run_ids(token_counts), term_ids, np.ones(len(term_ids)), len(texts)
    )

    hashes = np.fromiter(
        map(zlib.crc32, encoded.dictionary.cast(pa.binary()).to_pylist()), np.uint64
    ).take(term_ids)
    positions = concat_ranges(0, token_counts)
    trigram_hashes = hashes
    for lag in (1, 2):
        trigram_hashes = trigram_hashes * _HASH_MULTIPLIER + np.roll(hashes, lag) * (
            positions >= lag
        )
    minhashes = []
    for _ in range(SIGNATURE_LENGTH):
        trigram_hashes = (trigram_hashes ^ (trigram_hashes >> 32)) * _HASH_MULTIPLIER
        minhashes.append(
            reduce_runs(np.minimum, trigram_hashes, token_counts).view(np.int64)
        )

    fields = {
        "terms": to_list_array(encoded.dictionary.take(vectors.terms), vectors.lengths),
        "counts": to_list_array(
            pa.array(vectors.values.astype(np.int32)), vectors.lengths
        ),
        "signature": to_list_array(
            pa.array(np.column_stack(minhashes).ravel()),
            np.full(len(texts), SIGNATURE_LENGTH),
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _split_terms(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the lowercased term of each distinct token, the token id at each position, and token counts per text."""
    data, offsets = texts_to_bytes(texts)
    in_term = _IS_TERM_BYTE.take(data)
    # Treat U+0080 to U+00BF and U+2000 to U+203F (typographic spaces, quotation marks and dashes) as separators.
    two_byte_starts = np.flatnonzero(data == 0xC2)
    three_byte_starts = np.flatnonzero(data == 0xE2)
    in_term[two_byte_starts[:, None] + np.arange(2)] = False
    in_term[
        three_byte_starts[data[three_byte_starts + 1] == 0x80, None] + np.arange(3)
    ] = False
    tokens, token_counts = extract_words_by_mask(data, offsets, in_term)
    encoded = tokens.dictionary_encode()
    return pc.utf8_lower(encoded.dictionary), encoded.indices.to_numpy(), token_counts
