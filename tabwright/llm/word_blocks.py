"""A corpus stored as dictionary-encoded blocks of texts, each block with its own list of distinct words.

Joining every token to a word table would shuffle several times the corpus size, and the most frequent word would skew
one task. Instead, only each block's distinct words are shuffled. The texts stay in a bucketed table as dictionary
indices (slots), and lookup results are mapped back by position. A word appears once per block regardless of frequency.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from tabwright.llm.frames import spread
from tabwright.llm.kernels.runs import (
    lengths_to_offsets,
    pack_integers,
    iter_run_slices,
    unpack_integers,
)
from tabwright.llm.kernels.words import iter_slices
from tabwright.sources.scratch import bucketed_table

Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]
Resolver = Callable[[np.ndarray, np.ndarray], list[pa.Array]]

_BLOCK_BYTES = 40 * 2**20
_WORDS_PER_RESOLVE_BATCH = 250_000
_BLOCK_SCHEMA = (
    "block bigint, words array<string>, counts array<int>, slots binary, lengths binary"
)


@dataclass(frozen=True)
class WordBlocks:
    """``table`` has one row per block: its distinct ``words``, their ``counts``, and its texts as packed slots."""

    table: DataFrame

    @classmethod
    def split(
        cls,
        docs: DataFrame,
        key: Column,
        text: Column,
        splitter: Splitter,
        counted: Column | None = None,
    ) -> WordBlocks:
        """Tokenize the texts once and store them as blocks.

        ``key`` is a struct of the columns to keep. ``counted`` selects the rows that contribute to the word counts.
        """
        is_counted = lit(False) if counted is None else coalesce(counted, lit(False))
        texts = spread(docs).select(
            key.alias("key"), text.alias("text"), is_counted.alias("counted")
        )
        schema = StructType.fromDDL(_BLOCK_SCHEMA).add(
            "keys", ArrayType(texts.schema["key"].dataType)
        )
        return cls(
            bucketed_table(
                texts.mapInArrow(
                    lambda batches: _iter_block_rows(batches, splitter), schema
                ),
                "block",
            )
        )

    def join_back(
        self,
        word_results: DataFrame,
        make_resolver: Callable[[pa.Table], Resolver],
        columns: str,
    ) -> DataFrame:
        """Join word-level results back to the texts. Returns one row per text: its key fields, then ``columns``.

        ``word_results`` holds results for each block's words and must have a ``block`` column. ``make_resolver`` takes
        one block's results and returns a function that maps the slots and word counts of a batch of texts to one array
        per output column.
        """
        added_schema = StructType.fromDDL(columns)
        schema = StructType(list(added_schema)).add(
            "key", self.table.schema["keys"].dataType.elementType
        )

        def resolve_block(block: pa.Table, block_results: pa.Table) -> pa.Table:
            slots, lengths = (
                unpack_integers(block[name][0].as_py()) for name in ("slots", "lengths")
            )
            resolve = make_resolver(block_results)
            offsets = lengths_to_offsets(lengths)
            resolved = [
                resolve(
                    slots[offsets[batch.start] : offsets[batch.stop]],
                    lengths[batch].astype(np.int64),
                )
                for batch in iter_run_slices(lengths, _WORDS_PER_RESOLVE_BATCH)
            ]
            arrays = map(pa.chunked_array, zip(*resolved))
            return pa.table(
                [*arrays, block["keys"][0].values], schema=to_arrow_schema(schema)
            )

        # word_results may derive from the same table, so alias the grouping key to avoid an ambiguous self-join.
        blocks = self.table.select(
            col("block").alias("number"), "keys", "slots", "lengths"
        ).groupBy("number")
        joined = blocks.cogroup(word_results.groupBy("block")).applyInArrow(
            resolve_block, schema
        )
        return joined.select("key.*", *added_schema.names)


class _TokenizedSlice(NamedTuple):
    """A slice of texts after tokenization."""

    keys: pa.Array
    counted: np.ndarray
    words: pa.Array
    lengths: np.ndarray


def _iter_block_rows(
    batches: Iterator[pa.RecordBatch], splitter: Splitter
) -> Iterator[pa.RecordBatch]:
    block_ids = count(TaskContext.get().partitionId() << 32)
    parts: list[_TokenizedSlice] = []
    for batch in batches:
        for rows in iter_slices(batch["text"]):
            # take() copies the keys, whereas a slice would keep the whole batch in memory.
            keys = batch["key"].take(np.arange(rows.start, rows.stop))
            parts.append(
                _TokenizedSlice(
                    keys,
                    np.asarray(batch["counted"][rows]),
                    *splitter(batch["text"][rows]),
                )
            )
            if (
                sum(part.words.nbytes + part.keys.nbytes for part in parts)
                >= _BLOCK_BYTES
            ):
                yield _build_block_row(next(block_ids), parts)
                parts.clear()
    if parts:
        yield _build_block_row(next(block_ids), parts)
        parts.clear()
    pa.default_memory_pool().release_unused()


def _build_block_row(number: int, parts: list[_TokenizedSlice]) -> pa.RecordBatch:
    chunks = pa.chunked_array([part.words for part in parts]).dictionary_encode().chunks
    words = chunks[-1].dictionary if chunks else pa.array([], pa.string())
    slots = np.concatenate(
        [np.zeros(0, np.int32), *(chunk.indices.to_numpy() for chunk in chunks)]
    )
    counts = np.zeros(len(words), np.int32)
    np.add.at(
        counts,
        slots[
            np.concatenate([np.repeat(part.counted, part.lengths) for part in parts])
        ],
        np.int32(1),
    )
    return pa.record_batch(
        {
            "block": [number],
            "words": _to_single_row_list(words),
            "counts": _to_single_row_list(pa.array(counts)),
            "slots": [pack_integers(slots)],
            "lengths": [
                pack_integers(np.concatenate([part.lengths for part in parts]))
            ],
            "keys": _to_single_row_list(
                pa.concat_arrays([part.keys for part in parts])
            ),
        }
    )


def _to_single_row_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays([0, len(values)], values)
