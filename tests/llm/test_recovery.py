"""Test that results are unchanged when Spark tasks fail mid-execution and are retried."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tabwright.llm.jobs import packing_manifest
from tabwright.llm.language_model import ModelSettings, score_documents
from tabwright.llm.quality import drop_low_quality
from tabwright.llm.simhash import SimHash
from tabwright.llm.toxicity import ToxicityModel
from tests.support import assert_same_rows, with_task_failure


def language_scores(docs: DataFrame) -> DataFrame:
    return score_documents(docs, col("doc_id") > 20, ModelSettings(symbols=256))


def toxicity_scores(docs: DataFrame) -> DataFrame:
    labels = docs.selectExpr("doc_id", "int(text like '%idiot%') as toxic")
    return ToxicityModel.fit(docs, labels).score(docs).select("doc_id", "score")


@pytest.mark.parametrize(
    "operator",
    [
        packing_manifest,
        language_scores,
        toxicity_scores,
        drop_low_quality,
        SimHash().components,
    ],
    ids=lambda operator: operator.__name__,
)
def test_task_retries_do_not_change_results(spark, small_tables, operator):
    docs = spark.read.parquet(f"{small_tables}/documents.parquet")
    assert_same_rows(
        operator(with_task_failure(docs)).toArrow(), operator(docs).toArrow()
    )
