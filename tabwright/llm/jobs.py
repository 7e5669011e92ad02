"""Jobs that run the corpus operators on a directory of tables and return row-level results.

The input tables are ``documents`` (doc_id, text), ``labels`` (doc_id, toxic), ``pages`` (page_id, url, html) and
``embeddings`` (vec_id, embedding).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    col,
    concat,
    crc32,
    length,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    to_json,
)

from tabwright.llm import (
    html_extraction,
    language_model,
    licenses,
    packing,
    quality,
    url_filter,
)
from tabwright.llm.bpe import BpeCodec
from tabwright.llm.frames import is_held_out
from tabwright.llm.graph_index import GraphIndex
from tabwright.llm.simhash import SimHash
from tabwright.llm.toxicity import ToxicityModel
from tabwright.llm.url_filter import ALLOW, BLOCK, UrlClassifier, UrlRule
from tabwright.sources.scratch import scratch_table
from tabwright.sources.tables import load_table, read_table

URL_RULES = (
    UrlRule("net", "/", BLOCK),
    UrlRule("example.net", "/en/", ALLOW),
    UrlRule("example.com", "/de/", BLOCK),
    UrlRule("org", "/fr/", ALLOW),
)
# Notice phrases whose occurrences are counted in the licence report.
BASE_PHRASES = ("under the mit license", "apache license version 2", "cc by nc")


def extract_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, along with the DOM path of its container."""
    pages_df = html_extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("bigint").alias("n_chars")
    return pages_df.select("page_id", "url", "text", n_chars, "path", "by_consensus")


def group_near_duplicates(
    spark: SparkSession, data_dir: str, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return each document's SimHash fingerprint and the smallest id in its near-duplicate cluster."""
    clusters_df = SimHash(shingle_words, max_distance).components(
        read_table(spark, data_dir, "documents")
    )
    return clusters_df.withColumn(
        "fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0")
    )


def report_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's detected licences, the positions of its base notices, and its openness ``score``."""

    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    scanned_df = licenses.scan_licenses(read_table(spark, data_dir, "documents"))
    return scanned_df.withColumn(
        "base", F.filter("notices", lambda notice: notice["phrase"].isin(*BASE_PHRASES))
    ).select(
        "doc_id",
        "n_words",
        size("base").cast("bigint").alias("n_base"),
        array_min("base.word").alias("first_word"),
        array_max("base.word").alias("last_word"),
        format_labels(col("base.label")).alias("base_labels"),
        format_labels(concat("base.label", "labels")).alias("labels"),
        col("openness").alias("score"),
        array_join("expressions", "; ").alias("expressions"),
    )


def judge_quality(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Return each document's basic counts, its probability of being high quality, and whether it passes the filter."""
    docs_df = quality.with_signals(read_table(spark, data_dir, "documents"))
    signals_df = scratch_table(docs_df.select("doc_id", *quality.SIGNALS))
    scored_df = (
        quality.QualityModel.fit(signals_df)
        .judge(signals_df, threshold)
        .withColumnRenamed("below_floor", "base_failed")
    )
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return scored_df.select("doc_id", *count_cols, "base_failed", "kept", "quality")


def filter_urls(
    spark: SparkSession, data_dir: str, labelled_urls: str | None = None
) -> DataFrame:
    """Allow or block each page's URL by rule, falling back to a classifier.

    ``labelled_urls`` is the path to a Parquet table with ``url`` and ``blocked`` columns. Defaults to the seed labels.
    """
    labels_df = (
        load_table(spark, labelled_urls)
        if labelled_urls
        else url_filter.get_seed_labels(spark)
    )
    classified_df = url_filter.classify_urls(
        read_table(spark, data_dir, "pages"), UrlClassifier.fit(labels_df), URL_RULES
    )
    return classified_df.select(
        "page_id", "host", "path", "rule", "verdict", "block_probability"
    )


def encode_and_decode(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = "byte_bpe_50k.json",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded text."""
    codec = BpeCodec.load(tokenizer, tokenizer_dir)
    encoded_df = codec.encode(read_table(spark, data_dir, "documents")).withColumns(
        {
            "n_tokens": size("ids").cast("bigint"),
            "ids_sha256": sha2(array_join(col("ids").cast("array<string>"), ","), 256),
        }
    )
    return codec.decode(encoded_df).select(
        "doc_id", "n_tokens", "ids_sha256", sha2("text", 256).alias("decoded_sha256")
    )


def score_language(
    spark: SparkSession, data_dir: str, hold_out_one_in: int = 10, seed: int = 42
) -> DataFrame:
    """Compute each document's log10 probability under a neural model trained on the corpus and a unigram baseline."""
    is_train = ~is_held_out("doc_id", hold_out_one_in)
    settings = language_model.ModelSettings(seed=seed)
    return language_model.score_documents(
        read_table(spark, data_dir, "documents"), is_train, settings
    ).select(
        "doc_id",
        (~col("learned")).alias("held_out"),
        "n_tokens",
        "n_known",
        "train_tokens",
        col("unigram_score").alias("base_score"),
        "score",
        "perplexity",
    )


def search_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the top ``k`` neighbours by inner product for each embedding whose id is a multiple of ``query_every``."""
    embeddings_df = read_table(spark, data_dir, "embeddings")
    queries_df = embeddings_df.filter(col("vec_id") % query_every == 0)
    return (
        GraphIndex.build(embeddings_df)
        .search(queries_df, k)
        .withColumnRenamed("id", "vec_id")
    )


def score_toxicity(
    spark: SparkSession, data_dir: str, hold_out_one_in: int = 5
) -> DataFrame:
    """Return each document's toxicity probability, with its marker terms and nearest labelled examples as evidence."""
    docs_df = read_table(spark, data_dir, "documents")
    held_out = is_held_out("doc_id", hold_out_one_in)
    model = ToxicityModel.fit(
        docs_df, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    return model.score(docs_df).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= 0.5).cast("int").alias("predicted"),
        array_join("markers", ",").alias("markers"),
        to_json("evidence").alias("evidence"),
    )


def pack_documents(
    spark: SparkSession,
    data_dir: str,
    capacity: int = 4096,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Return the position of each document chunk in the packed training sequences."""
    return packing_manifest(
        read_table(spark, data_dir, "documents"), capacity, tokenizer_dir=tokenizer_dir
    )


def packing_manifest(
    docs: DataFrame,
    capacity: int = 4096,
    end_id: int = 1,
    tokenizer: str = "word_bpe_49k.json",
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Tokenize, chunk and pack ``docs``. Each chunk's token ids are replaced by a checksum to avoid shuffling them."""
    encoded_df = BpeCodec.load(tokenizer, tokenizer_dir).encode(docs, as_bytes=True)
    chunks_df = packing.split_into_pieces(encoded_df, capacity, end_id)
    return packing.pack_pieces(
        chunks_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), capacity
    )
