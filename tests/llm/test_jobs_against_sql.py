"""Check that corpus job columns expressible in SQL exactly match the reference queries."""

import zlib
from importlib import resources

import duckdb
import pytest

from tabwright.llm import jobs
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import assert_same_rows

JOBS_BY_SQL_NAME = {
    "license_base_counts": jobs.report_licenses,
    "quality_base_counts": jobs.judge_quality,
    "url_parts_and_rules": jobs.filter_urls,
    "unigram_scores": jobs.score_language,
}
# Synthetic test data.
EDGE_CASE_URLS = [
    None,
    "",
    "bare",
    "://",
    "HTTP://A.Example.NET/en/X?a=/de/",
    "x://net",
    "a://net/#b://c",
    "a://İ.org/fr/",
]
NOTICES = [
    "CC-BY-NC cc by nc, (cc by NC-SA)",
    "Under the MIT_license: Apache License, Version 2.0",
    "écc by nc",
]


@pytest.fixture(scope="module")
def odd_corpus(spark, tmp_path_factory) -> str:
    data_dir = tmp_path_factory.mktemp("odd_corpus")
    documents(spark, [*EDGE_CASE_TEXTS, *NOTICES] * 2).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    pages_df = spark.createDataFrame(
        list(enumerate(EDGE_CASE_URLS)), "page_id bigint, url string"
    )
    pages_df.write.parquet(f"{data_dir}/pages.parquet")
    return str(data_dir)


@pytest.mark.parametrize("corpus", ["small_tables", "odd_corpus"])
@pytest.mark.parametrize("statement", JOBS_BY_SQL_NAME)
def test_job_output_matches_reference_sql(spark, request, corpus, statement):
    data_dir = request.getfixturevalue(corpus)
    with duckdb.connect() as connection:
        connection.create_function(
            "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
        )
        for table in ("documents", "pages"):
            connection.register(
                table, spark.read.parquet(f"{data_dir}/{table}.parquet").toArrow()
            )
        sql = (
            resources.files("tabwright.llm") / "sql" / f"{statement}.sql"
        ).read_text()
        expected = connection.sql(sql).to_arrow_table()
    assert_same_rows(
        JOBS_BY_SQL_NAME[statement](spark, data_dir)
        .select(expected.column_names)
        .toArrow(),
        expected,
    )
