"""Build training sequences from raw documents: drop toxic, low-quality and near-duplicate ones, then pack the rest.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of the corpus tables. Every stage except the last filters rows and leaves the columns unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabwright.llm.frames import is_held_out
from tabwright.llm.jobs import packing_manifest
from tabwright.llm.quality import drop_low_quality
from tabwright.llm.simhash import SimHash
from tabwright.llm.toxicity import ToxicityModel
from tabwright.sources.scratch import scratch_table
from tabwright.sources.tables import read_table


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents with a model fitted on the corpus labels, a fifth of which are held out for evaluation."""
    labels = read_table(spark, sf_dir, "labels").filter(~is_held_out("doc_id", 5))
    return ToxicityModel.fit(read_table(spark, sf_dir, "documents"), labels).drop_toxic(
        docs
    )


def remove_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or rejected by a weighted vote of the quality rules."""
    return drop_low_quality(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document of each cluster, linking SimHash fingerprints within a Hamming distance of four."""
    return SimHash(shingle_words=4, max_distance=4).drop_near_duplicates(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 4096-token sequences, splitting longer documents into chunks."""
    return packing_manifest(docs, capacity=4096)


STAGES = [
    ("toxicity", remove_toxic),
    ("quality_rules", remove_low_quality),
    ("simhash_near_dedup", remove_near_duplicates),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply the stages to ``documents``, materialising each result as Parquet in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir))
    return docs
