"""Byte-pair encoding (BPE) and decoding using lookup tables.

Merging pairs is the expensive step of BPE, and words repeat often in a corpus. Texts are therefore split into words,
each distinct word is encoded once, and its token ids are joined back to every occurrence.
Decoding joins the token ids with the vocabulary.
"""

from __future__ import annotations

import json
import math
import os
import string
import zlib
from array import array
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import approx_count_distinct, explode, struct
from pyspark.sql.types import StructType
from tokenizers import Tokenizer

from tabwright.errors import SettingsError
from tabwright.functions.columns import quote_identifiers, column
from tabwright.kernels.arrays import group_indices, to_blobs, to_list_array
from tabwright.llm.frames import sanitize_text
from tabwright.llm.kernels.runs import (
    pack_integers,
    reduce_runs,
    iter_run_slices,
    unpack_integers,
)
from tabwright.llm.kernels.words import (
    IS_SPACE,
    make_byte_mask,
    bytes_to_strings,
    texts_to_bytes,
)
from tabwright.llm.word_blocks import Resolver, WordBlocks
from tabwright.session import rows_per_task, task_slots

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MAY_BE_UNICODE_SPACE = make_byte_mask(b"\x80\x81\x9a\xc2")
_IS_LETTER = make_byte_mask(string.ascii_letters.encode())
# This byte never occurs in valid UTF-8.
_WORD_SEPARATOR = b"\xff"
_WORDS_PER_CALL = 1000
_IDS_PER_JOIN = 1_000_000
_PROBE_TEXT = "It's  a probe:\n\n  naïve words,  12 345 and\ttabs. \n"


@dataclass(frozen=True)
class BpeCodec:
    """A BPE encoder and decoder backed by a tokenizer definition in the ``tokenizers`` JSON format."""

    definition: str

    @classmethod
    def load(cls, file_name: str, folder: str | None = None) -> BpeCodec:
        """Load a tokenizer from ``folder`` (default: ``TOKENIZER_DIR``). Only the driver needs access to the file.

        Raises ``SettingsError`` if the token ids of a word depend on the surrounding words.
        """
        path = Path(folder or os.environ.get("TOKENIZER_DIR", ""), file_name)
        if not path.is_file():
            raise SettingsError(
                f"there is no tokenizer at {path}; name its folder or set TOKENIZER_DIR"
            )
        codec = cls(path.read_text(encoding="utf-8"))
        tokenizer = _load_tokenizer(codec.definition)
        probe = " ".join(
            [
                _PROBE_TEXT,
                *(
                    token.content
                    for token in tokenizer.get_added_tokens_decoder().values()
                ),
            ]
        )
        words = _pretokenize(pa.array([probe]))[0].to_pylist()
        probe_ids, *word_ids = (
            tokenizer.encode(text, add_special_tokens=False).ids
            for text in (probe, *words)
        )
        if probe_ids != [token for ids in word_ids for token in ids]:
            raise SettingsError(
                f"{path} does not encode words independently of each other"
            )
        return codec

    def encode(
        self,
        docs: DataFrame,
        id_col: str = "doc_id",
        text_col: str = "text",
        as_bytes: bool = False,
    ) -> DataFrame:
        """Tokenize each text without padding, truncation or extra special tokens, returning ``id_col`` and ``ids``.

        ``ids`` is an array or, with ``as_bytes``, packed little-endian uint32 values as read by training loaders.
        Each input row produces one output row, including duplicates and rows with a null id. Null or empty text
        produces no tokens, text length is unlimited, and empty input gives empty output. Other columns are ignored.
        """
        blocks = WordBlocks.split(
            docs, struct(column(id_col)), sanitize_text(text_col), _pretokenize
        )
        schema = "ids binary" if as_bytes else "ids array<int>"
        return blocks.join_back(
            self._encoded_words(blocks),
            lambda lookup: _make_id_resolver(lookup, as_bytes),
            schema,
        )

    def decode(
        self, encoded: DataFrame, ids_col: str = "ids", text_col: str = "text"
    ) -> DataFrame:
        """Replace ``ids_col`` with decoded ``text_col``. Special tokens are kept; end-of-word suffixes become spaces.

        Null or empty arrays decode to an empty string. Null or unknown ids are skipped, and invalid UTF-8 becomes
        U+FFFD. All rows and other columns are preserved, except that an existing ``text_col`` is overwritten.
        """
        vocab_bc = encoded.sparkSession.sparkContext.broadcast(self._pieces())
        passthrough_df = encoded.drop(ids_col, text_col)
        input_df = encoded.select(
            *quote_identifiers(passthrough_df.columns), column(ids_col).alias(text_col)
        )
        schema = StructType(list(passthrough_df.schema)).add(text_col, "string")
        return input_df.mapInArrow(
            lambda batches: _join_pieces(batches, vocab_bc.value), schema
        )

    def _encoded_words(self, blocks: WordBlocks) -> DataFrame:
        """Encode each block's words, hash-partitioning them so that each distinct word is encoded by only one task.

        Words and ids are shuffled as one compressed row per block and task, a third of the size of one row per word.
        """
        spark = blocks.table.sparkSession
        words_df = blocks.table.select("block", "words")
        n_distinct = (
            words_df.select(explode("words").alias("word"))
            .agg(approx_count_distinct("word"))
            .first()[0]
        )
        n_tasks = max(task_slots(spark), math.ceil(n_distinct / rows_per_task(spark)))
        definition_bc = spark.sparkContext.broadcast(self.definition)
        assigned_df = words_df.mapInArrow(
            lambda batches: _partition_words(batches, n_tasks),
            "task int, block bigint, gaps binary, words binary",
        )
        return assigned_df.repartitionById(n_tasks, "task").mapInArrow(
            lambda batches: _encode_with_cache(batches, definition_bc.value),
            "block bigint, gaps binary, lengths binary, ids binary",
        )

    def _pieces(self) -> pa.Table:
        """Map each token ``id`` to its bytes (``piece``). The table is vocabulary-sized, so it is safe to broadcast."""
        config = json.loads(self.definition)
        if "ByteLevel" not in json.dumps(config["pre_tokenizer"]):
            raise SettingsError("only the ids of a byte-level tokenizer can be decoded")
        # Byte-level vocabularies map printable bytes to themselves and the rest, in order, to U+0100 onwards.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        unicode_to_byte = dict(
            enumerate(sorted(set(range(0x100)) - set(printable_bytes)), 0x100)
        )
        word_suffix = config["model"].get("end_of_word_suffix") or " "
        pieces = {
            token_id: token.replace(word_suffix, " ")
            .translate(unicode_to_byte)
            .encode("latin-1", "replace")
            for token, token_id in config["model"]["vocab"].items()
        }
        pieces |= {
            token["id"]: token["content"].encode() for token in config["added_tokens"]
        }
        return pa.table({"id": list(pieces), "piece": list(pieces.values())})


def _load_tokenizer(definition: str) -> Tokenizer:
    # Spark already runs one task per core, so tokenizer threads would oversubscribe the CPU.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts at boundaries no token can span: between a word and whitespace, or a letter and a period or comma.

    The tokenizer splits each word further by its own rules, so skipping a boundary is always safe.
    """
    data, text_offsets = texts_to_bytes(texts, ending="")
    is_space = IS_SPACE.take(data)
    spaces = np.flatnonzero(is_space[1:] & ~is_space[:-1]) + 1
    punct = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[spaces], is_boundary[punct] = (
        ~_MAY_BE_UNICODE_SPACE[data[spaces - 2]],
        _IS_LETTER[data[punct - 1]],
    )
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return bytes_to_strings(data, word_offsets), np.diff(
        np.searchsorted(word_offsets, text_offsets)
    )


def _partition_words(
    batches: Iterator[pa.RecordBatch], n_tasks: int
) -> Iterator[pa.RecordBatch]:
    """Hash-partition each block's words across tasks, storing their delta-encoded slot indices in ``gaps``."""
    for batch in batches:
        for block, word_list in zip(batch["block"].to_pylist(), batch["words"]):
            words = word_list.values.cast(pa.binary()).to_numpy(zero_copy_only=False)
            slots_by_task = dict(
                group_indices(
                    np.fromiter(map(zlib.crc32, words), np.uint32, len(words)) % n_tasks
                )
            )
            if slots_by_task:
                yield pa.record_batch(
                    {
                        "task": pa.array(list(slots_by_task), pa.int32()),
                        "block": [block] * len(slots_by_task),
                        "gaps": [
                            pack_integers(np.diff(slots, prepend=0))
                            for slots in slots_by_task.values()
                        ],
                        "words": [
                            zstandard.compress(_WORD_SEPARATOR.join(words[slots]))
                            for slots in slots_by_task.values()
                        ],
                    }
                )


def _encode_with_cache(
    batches: Iterator[pa.RecordBatch], definition: str
) -> Iterator[pa.RecordBatch]:
    """Encode this task's words for every block, caching each word's token ids on first use."""
    tokenizer = _load_tokenizer(definition)
    cache: dict[bytes, bytes] = {}
    for batch in batches:
        lengths, ids = [], []
        for packed in batch["words"]:
            words = zstandard.decompress(packed.as_py()).split(_WORD_SEPARATOR)
            uncached = [word for word in words if word not in cache]
            for start in range(0, len(uncached), _WORDS_PER_CALL):
                chunk = uncached[start : start + _WORDS_PER_CALL]
                encodings = tokenizer.encode_batch_fast(
                    [word.decode() for word in chunk], add_special_tokens=False
                )
                cache.update(
                    zip(
                        chunk,
                        (array("I", encoding.ids).tobytes() for encoding in encodings),
                    )
                )
            encoded_words = [cache[word] for word in words]
            lengths.append(
                pack_integers(
                    np.fromiter(map(len, encoded_words), np.uint32, len(encoded_words))
                    // 4
                )
            )
            ids.append(pack_integers(np.frombuffer(b"".join(encoded_words), np.uint32)))
        yield pa.record_batch(
            {
                "block": batch["block"],
                "gaps": batch["gaps"],
                "lengths": lengths,
                "ids": ids,
            }
        )


def _make_id_resolver(lookup: pa.Table, as_bytes: bool) -> Resolver:
    def unpack_column(name: str) -> list[np.ndarray]:
        return [
            unpack_integers(packed).view(np.int32)
            for packed in lookup[name].to_pylist()
        ] or [np.zeros(0, "i4")]

    slot_to_row = np.argsort(
        np.concatenate([np.cumsum(deltas) for deltas in unpack_column("gaps")])
    )
    ids_per_word = np.concatenate(unpack_column("lengths"))
    word_ids = to_list_array(
        pa.array(np.concatenate(unpack_column("ids"))), ids_per_word
    )

    def resolve(slots: np.ndarray, words_per_text: np.ndarray) -> list[pa.Array]:
        rows = slot_to_row[slots]
        ids = word_ids.take(rows).values
        ids_per_text = reduce_runs(np.add, ids_per_word[rows], words_per_text)
        return [
            (
                to_blobs(ids.to_numpy().astype("<u4"), ids_per_text)
                if as_bytes
                else to_list_array(ids, ids_per_text)
            )
        ]

    return resolve


def _join_pieces(
    batches: Iterator[pa.RecordBatch], vocab: pa.Table
) -> Iterator[pa.RecordBatch]:
    """Decode the ids in the last column with a map-side hash join against ``vocab``, concatenating pieces in order.

    The ids stay in arrays because exploding and regrouping them would cost more than the entire encoding step.
    """
    for batch in batches:
        for chunk in iter_run_slices(
            pc.list_value_length(batch.columns[-1]).fill_null(0).to_numpy(),
            _IDS_PER_JOIN,
        ):
            *passthrough_cols, id_lists = batch[chunk].columns
            pieces = (
                vocab["piece"]
                .take(pc.index_in(id_lists.flatten(), vocab["id"]))
                .fill_null(b"")
                .combine_chunks()
            )
            joined = pc.binary_join(
                to_list_array(
                    pieces, pc.list_value_length(id_lists).fill_null(0).to_numpy()
                ),
                b"",
            )
            texts = pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()],
                pa.string(),
            )
            yield pa.record_batch([*passthrough_cols, texts], names=batch.column_names)
