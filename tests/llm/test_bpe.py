import hashlib
import json

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tabwright.errors import SettingsError
from tabwright.llm import bpe, jobs, word_blocks
from tabwright.llm.bpe import BpeCodec
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_pandas_table,
    with_conflicting_columns,
)
from tests.support import physical_plan, session_settings

BYTE_LEVEL = "byte_bpe_50k.json"
WORD_LEVEL = "word_bpe_49k.json"
EDGE_CASE_FRAGMENTS = st.sampled_from(
    [*" \n\t\r\x1c\x85\xa0\u2003\u3000a'sÉΣ\u03011.", "<|endoftext|>"]
)


@pytest.fixture(scope="module", params=[BYTE_LEVEL, WORD_LEVEL])
def any_codec(request) -> tuple[BpeCodec, Tokenizer]:
    codec = BpeCodec.load(request.param)
    return codec, Tokenizer.from_str(codec.definition)


@pytest.fixture(scope="module")
def codec() -> BpeCodec:
    return BpeCodec.load(BYTE_LEVEL)


def encode_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, max_examples=300, database=None)
@given(st.lists(EDGE_CASE_FRAGMENTS | st.characters(codec="utf-8")))
def test_per_word_encoding_matches_full_text_encoding(any_codec, parts):
    _, tokenizer = any_codec
    text = "".join(parts)
    words = bpe._pretokenize(pa.array([text]))[0].to_pylist()
    assert "".join(words) == text
    assert [
        token for word in words for token in encode_ids(tokenizer, word)
    ] == encode_ids(tokenizer, text)


def test_encode_matches_reference_tokenizer_across_blocks(
    spark, any_codec, monkeypatch
):
    monkeypatch.setattr(word_blocks, "_BLOCK_BYTES", 1)
    codec, tokenizer = any_codec
    texts = [
        *EDGE_CASE_TEXTS,
        prose(np.random.default_rng(0), 200_000),
        *EDGE_CASE_TEXTS,
    ]
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 2}):
        actual = collect_sorted_by_id(codec.encode(documents(spark, texts)))
    assert [row.ids for row in actual] == [
        encode_ids(tokenizer, text) for text in texts
    ]


def test_round_trip_when_texts_span_batches(spark, codec):
    with session_settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        decoded = collect_sorted_by_id(
            codec.decode(codec.encode(documents(spark, EDGE_CASE_TEXTS)))
        )
    assert [row.text for row in decoded] == [text or "" for text in EDGE_CASE_TEXTS]


def test_decode_matches_reference_tokenizer_for_arbitrary_ids(spark, codec):
    rng = np.random.default_rng(1)
    tokenizer = Tokenizer.from_str(codec.definition)
    id_lists = [
        rng.integers(0, limit, 30).tolist() for limit in (256, 300, 50_257, 60_000)
    ] + [[50_256], []]
    df = spark.createDataFrame(
        list(enumerate([*id_lists, None, [None, 64]])), "doc_id int, ids array<int>"
    )
    expected = [tokenizer.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert [row.text for row in collect_sorted_by_id(codec.decode(df))] == [
        *expected,
        "",
        "a",
    ]


def test_end_of_word_markers_decode_as_spaces(spark):
    codec = BpeCodec.load(WORD_LEVEL)
    assert (
        codec.decode(codec.encode(documents(spark, ["Two  Wörds"])).select("ids"))
        .first()
        .text
        == "two wörds "
    )


def test_handles_duplicate_rows_null_ids_and_conflicting_columns(spark, codec):
    df = spark.createDataFrame(
        [("a", "one two"), ("a", "one two"), (None, "three")],
        "doc_id string, text string",
    )
    encoded_df = codec.encode(with_conflicting_columns(df, "ids key block slots words"))
    decoded = collect_sorted_by_id(
        codec.decode(with_conflicting_columns(encoded_df, "text id piece row position"))
    )
    assert [(row.doc_id, row.text, row.piece) for row in decoded] == [
        (None, "three", "theirs"),
        ("a", "one two", "theirs"),
        ("a", "one two", "theirs"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_input(spark, codec, texts):
    assert [
        row.text
        for row in codec.decode(codec.encode(documents(spark, texts))).collect()
    ] == [""] * len(texts)


def test_only_distinct_words_are_shuffled(spark, codec):
    plan = physical_plan(codec.decode(codec.encode(documents(spark, ["some words"]))))
    shuffles = [line for line in plan.splitlines() if " Exchange " in line]
    assert len(shuffles) == 2 and "Bucketed: true" in plan


def test_rejects_unsupported_or_missing_tokenizers(codec, tmp_path):
    definition = json.loads(codec.definition)
    definition["pre_tokenizer"]["add_prefix_space"] = True
    (tmp_path / "prefixed.json").write_text(json.dumps(definition))
    for name, expected_error in (
        ("prefixed.json", "independently"),
        ("absent.json", "no tokenizer"),
    ):
        with pytest.raises(SettingsError, match=expected_error):
            BpeCodec.load(name, str(tmp_path))


def test_job_digests(spark, small_tables, codec):
    def sha256_hex(text: str) -> str:
        return hashlib.sha256(text.encode()).hexdigest()

    tokenizer = Tokenizer.from_str(codec.definition)
    texts = read_pandas_table(small_tables, "documents").text
    encoded = [
        (doc_id, text, encode_ids(tokenizer, text)) for doc_id, text in texts.items()
    ]
    expected = [
        (doc_id, len(ids), sha256_hex(",".join(map(str, ids))), sha256_hex(text))
        for doc_id, text, ids in encoded
    ]
    assert (
        list(
            map(
                tuple, collect_sorted_by_id(jobs.encode_and_decode(spark, small_tables))
            )
        )
        == expected
    )
