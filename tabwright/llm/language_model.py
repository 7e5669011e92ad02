"""Score document likelihood with a neural language model trained on the corpus itself.

Spark counts every training token. The most frequent words get their own embeddings. The rest share embeddings by
hashed suffix, and a suffix bucket's probability is split among its words by frequency. Every known word, the
end-of-text token and the unknown token therefore have a probability, and these sum to 1 for any context.

Training runs for one epoch with iterative parameter mixing (McDonald et al., 2010). Texts are sharded by hash; each
round trains a subset of the shards in parallel from the current parameters, and Spark averages the results.
"""

from __future__ import annotations

import copy
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    broadcast,
    coalesce,
    col,
    count,
    crc32,
    desc,
    inline,
    lit,
    pmod,
    posexplode,
    right,
    struct,
    xxhash64,
)

from tabwright.errors import SettingsError
from tabwright.functions.columns import column
from tabwright.kernels.arrays import from_blobs, group_indices, to_blobs
from tabwright.llm.frames import make_text_udf, sanitize_text
from tabwright.llm.kernels.bilinear import END_TOKEN, LogBilinear, build_context_windows
from tabwright.llm.kernels.runs import reduce_runs, rebatch_by_key
from tabwright.llm.kernels.words import lower_case_words
from tabwright.llm.word_blocks import Resolver, WordBlocks
from tabwright.session import task_slots
from tabwright.sources.scratch import scratch_table
from tabwright.sources.tables import report_frame

_UNKNOWN_TOKEN = END_TOKEN + 1
_FIRST_SUFFIX_SYMBOL = _UNKNOWN_TOKEN + 1
_SUFFIX_LENGTH = 3
_SYMBOL_DTYPE = np.dtype("<u2")
_SHARDS_PER_TASK = 64
# Updates are quantised to multiples of this step before averaging, because integer sums are order-independent.
_PARAMETER_STEP = 2.0**-18


@dataclass(frozen=True)
class ModelSettings:
    """Model and training hyperparameters. ``symbols`` must be a perfect square; a quarter are suffix buckets."""

    symbols: int = 4096
    dimensions: int = 16
    context: int = 3
    smoothing: float = 0.1
    rounds: int = 4
    shard_tokens: int = 250_000
    seed: int = 42

    def __post_init__(self):
        if (
            not 16 <= self.symbols <= 2**16
            or math.isqrt(self.symbols) ** 2 != self.symbols
        ):
            raise SettingsError("symbols must be a square from 16 to 65536")
        if (
            min(
                self.dimensions,
                self.context,
                self.smoothing,
                self.rounds,
                self.shard_tokens,
            )
            <= 0
        ):
            raise SettingsError("the model's sizes and its smoothing must be positive")


@dataclass(frozen=True)
class _Vocabulary:
    """``words`` holds each training word's ``count`` and ``symbol``; ``masses`` holds each symbol's smoothed count."""

    words: DataFrame
    masses: np.ndarray
    texts: int
    tokens: int


def score_documents(
    docs: DataFrame,
    train_filter: Column,
    settings: ModelSettings = ModelSettings(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Train on the rows where ``train_filter`` is true, and score all rows.

    Texts are ASCII-lowercased, split on ASCII whitespace and terminated with an end token. Returns per row:

    - ``id_col``, ``learned`` (whether the row was used for training) and ``n_tokens``;
    - ``n_known``, its in-vocabulary token count, and ``train_tokens``, the total number of training tokens;
    - ``unigram_score``, the log10 probability of its tokens under their smoothed training frequencies;
    - ``score``, their log10 probability under the model, and the per-token ``perplexity``.

    A null or empty text consists of the end token only, and long texts are not truncated. Duplicate rows and null ids
    are counted and scored normally. With no training rows, every token is unknown and both scores are 0.
    Empty input produces empty output, and other columns are ignored. The model depends only on the training rows and
    the settings, not on the partitioning.
    """
    is_train = coalesce(train_filter, lit(False))
    key = struct(column(id_col).alias("id"), is_train.alias("learned"))
    blocks = WordBlocks.split(
        docs, key, sanitize_text(text_col), lower_case_words, counted=is_train
    )
    vocabulary = _build_vocabulary(blocks, settings)
    encoded = scratch_table(_encode_symbols(blocks, vocabulary, settings.smoothing))
    model = _train(encoded.filter("learned"), vocabulary, settings)

    def log10_probability(packed: pa.Array) -> pa.Array:
        symbols, lengths = _unpack_symbols(packed)
        log_probs = model.log_probabilities(
            build_context_windows(symbols, lengths, model.context), symbols
        )
        return pa.array(reduce_runs(np.add, log_probs, lengths) / math.log(10))

    scored = encoded.withColumn(
        "score",
        make_text_udf(log10_probability, "double")("symbols") + col("within_symbols"),
    )
    return scored.select(
        col("id").alias(id_col),
        "learned",
        "n_tokens",
        "n_known",
        lit(vocabulary.tokens).cast("bigint").alias("train_tokens"),
        "unigram_score",
        "score",
        F.pow(10, -col("score") / col("n_tokens")).alias("perplexity"),
    )


def _build_vocabulary(blocks: WordBlocks, settings: ModelSettings) -> _Vocabulary:
    spark = blocks.table.sparkSession
    block_counts = (
        blocks.table.select(inline(arrays_zip("words", "counts")))
        .toDF("word", "count")
        .filter("count > 0")
    )
    counts = scratch_table(
        block_counts.groupBy("word").agg(F.sum("count").alias("count"))
    )

    n_buckets = settings.symbols // 4
    first_word_id = _FIRST_SUFFIX_SYMBOL + n_buckets
    top_words = (
        counts.orderBy(desc("count"), "word")
        .limit(settings.symbols - first_word_id)
        .collect()
    )
    word_ids = report_frame(
        spark,
        enumerate((row.word for row in top_words), first_word_id),
        "symbol int, word string",
    )
    suffix_id = (
        crc32(right("word", lit(_SUFFIX_LENGTH))) % n_buckets + _FIRST_SUFFIX_SYMBOL
    ).cast("int")
    words = counts.join(broadcast(word_ids), "word", "left").withColumn(
        "symbol", coalesce("symbol", suffix_id)
    )

    tokens, types = np.zeros((2, settings.symbols), np.int64)
    for symbol, symbol_tokens, symbol_types in (
        words.groupBy("symbol").agg(F.sum("count"), count("*")).collect()
    ):
        tokens[symbol], types[symbol] = symbol_tokens, symbol_types
    n_texts = blocks.table.select(inline("keys")).filter("learned").count()
    tokens[END_TOKEN], types[END_TOKEN], types[_UNKNOWN_TOKEN] = n_texts, n_texts > 0, 1
    return _Vocabulary(
        words, tokens + settings.smoothing * types, n_texts, int(tokens.sum())
    )


def _encode_symbols(
    blocks: WordBlocks, vocabulary: _Vocabulary, smoothing: float
) -> DataFrame:
    """Encode each text as packed symbols and compute the statistics that depend only on word counts."""
    slots = blocks.table.select("block", posexplode("words").alias("slot", "word"))
    lookup = (
        slots.join(vocabulary.words, "word", "left")
        .drop("word")
        .fillna({"count": 0, "symbol": _UNKNOWN_TOKEN})
    )
    masses = vocabulary.masses
    end_is_known = vocabulary.texts > 0
    end_symbol = END_TOKEN if end_is_known else _UNKNOWN_TOKEN

    def make_resolver(block_vocab: pa.Table) -> Resolver:
        block_vocab = block_vocab.sort_by("slot")
        counts = block_vocab["count"].to_numpy()
        symbols = block_vocab["symbol"].to_numpy().astype(_SYMBOL_DTYPE)
        unigram_logp, conditional_logp = (
            np.log10((counts + smoothing) / mass)
            for mass in (masses.sum(), masses[symbols])
        )

        return lambda word_slots, lengths: [
            pa.array(lengths + 1),
            pa.array(
                reduce_runs(np.add, counts[word_slots] > 0, lengths) + end_is_known
            ),
            pa.array(
                reduce_runs(np.add, unigram_logp[word_slots], lengths)
                + np.log10(masses[end_symbol] / masses.sum())
            ),
            pa.array(reduce_runs(np.add, conditional_logp[word_slots], lengths)),
            to_blobs(
                np.insert(symbols[word_slots], np.cumsum(lengths), end_symbol),
                lengths + 1,
            ),
        ]

    schema = "n_tokens bigint, n_known bigint, unigram_score double, within_symbols double, symbols binary"
    return blocks.join_back(lookup, make_resolver, schema)


def _train(
    texts: DataFrame, vocabulary: _Vocabulary, settings: ModelSettings
) -> LogBilinear:
    model = LogBilinear(
        vocabulary.masses, settings.dimensions, settings.context, settings.seed
    )
    n_rounds = min(
        settings.rounds, math.ceil(vocabulary.tokens / settings.shard_tokens)
    )
    for round_index in range(n_rounds):
        n_shards = math.ceil(vocabulary.tokens / (n_rounds * settings.shard_tokens))
        n_tasks = max(
            min(n_shards, task_slots(texts.sparkSession)), n_shards // _SHARDS_PER_TASK
        )
        sharded = (
            texts.withColumn(
                "shard", pmod(xxhash64("id", "symbols"), n_rounds * n_shards)
            )
            .filter(
                col("shard").between(
                    round_index * n_shards, (round_index + 1) * n_shards - 1
                )
            )
            .repartitionById(n_tasks, (col("shard") % n_tasks).cast("int"))
        )
        sorted_shards = sharded.sortWithinPartitions("shard", "id", "symbols").select(
            "shard", "symbols"
        )
        model.state += _average_shard_updates(sorted_shards, model, settings.seed)
    return model


def _average_shard_updates(
    shards: DataFrame, model: LogBilinear, seed: int
) -> np.ndarray:
    """Train a copy of ``model`` on each shard and return the mean update to its state."""

    def train_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        update_sum = np.zeros(model.state.size, np.int64)
        n_shards = 0
        for table in rebatch_by_key(batches, "shard"):
            for shard, indices in group_indices(table["shard"].to_numpy()):
                local_model = copy.deepcopy(model)
                local_model.train(
                    *_unpack_symbols(table["symbols"].take(indices)),
                    np.random.default_rng([seed, shard]),
                )
                update_sum += np.rint(
                    (local_model.state - model.state).ravel() / _PARAMETER_STEP
                ).astype(np.int64)
                n_shards += 1
        if n_shards:
            yield pa.record_batch(
                {
                    "place": np.arange(len(update_sum) + 1),
                    "steps": np.append(update_sum, n_shards),
                }
            )

    sums = (
        shards.mapInArrow(train_shards, "place bigint, steps bigint")
        .groupBy("place")
        .agg(F.sum("steps"))
    )
    totals = sums.toArrow().sort_by("place").column(1).to_numpy()
    if not len(totals):
        return np.zeros_like(model.state)
    return (
        (totals[:-1] * _PARAMETER_STEP / totals[-1])
        .astype(np.float32)
        .reshape(model.state.shape)
    )


def _unpack_symbols(
    packed: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    return (
        from_blobs(packed, _SYMBOL_DTYPE),
        pc.binary_length(packed).to_numpy() // _SYMBOL_DTYPE.itemsize,
    )
