import numpy as np
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from tabwright.__main__ import main
from tabwright.catalogue import discover_jobs
from tabwright.llm import jobs
from tabwright.sources.scratch import scratch_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    prose,
    read_pandas_table,
    with_conflicting_columns,
)


def test_each_stage_removes_only_targeted_documents(spark, tables):
    rng = np.random.default_rng(0)
    clean_texts = [prose(rng, n_words) for n_words in (2000, 60, 300, 6000)]
    labelled = read_pandas_table(tables, "documents").join(
        read_pandas_table(tables, "labels"), how="inner"
    )
    toxic_text = labelled.query(
        "toxic == 1 and quality == 1 and lang == 'en' and n_chars > 2000"
    ).text.iloc[0]
    # Deliberately corrupted for the test.
    corrupted_text = " ".join(f"{word}$$$" for word in clean_texts[2].split())
    docs = documents(
        spark,
        [
            *clean_texts,
            f"{clean_texts[0]} The end.",
            clean_texts[1],
            toxic_text,
            corrupted_text,
            *EDGE_CASE_TEXTS,
        ],
    )
    docs = with_conflicting_columns(docs, "score kept row copy fingerprint ids length")
    docs = docs.withColumn("lang", lit(None).cast("string"))
    docs = docs.union(docs.where("doc_id = 2"))

    expected_ids = [row.doc_id for row in collect_sorted_by_id(docs)]
    removed_ids_by_stage = [[6], range(7, 8 + len(EDGE_CASE_TEXTS)), [2, 4, 5]]
    for (_, stage), removed_ids in zip(corpus_pipeline.STAGES, removed_ids_by_stage):
        filtered_df = scratch_table(stage(spark, docs, tables))
        for doc_id in removed_ids:
            expected_ids.remove(doc_id)
        assert (
            filtered_df.dtypes == docs.dtypes and filtered_df.exceptAll(docs).isEmpty()
        )
        assert [row.doc_id for row in collect_sorted_by_id(filtered_df)] == expected_ids
        docs = filtered_df
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, tables).toPandas()
    assert (
        set(packed.doc_id) == {0, 1, 2, 3}
        and packed.groupby("sequence_id").length.sum().max() == 4096
    )


@pytest.mark.parametrize(
    ("name", "stage"),
    corpus_pipeline.STAGES,
    ids=[name for name, _ in corpus_pipeline.STAGES],
)
def test_stages_handle_empty_input(spark, small_tables, name, stage):
    assert stage(spark, documents(spark, []), small_tables).collect() == []


def test_pipeline_packs_clean_documents_without_duplicates(spark, tables):
    packed = corpus_pipeline.run(spark, tables).toPandas()
    docs = read_pandas_table(tables, "documents").join(
        read_pandas_table(tables, "labels")
    )
    docs["packed"] = docs.index.isin(packed.doc_id)
    assert (
        not docs[docs.packed].text.duplicated().any()
        and not packed.duplicated(["doc_id", "piece"]).any()
    )
    assert (
        docs.query("quality == 0").packed.mean() < 0.05
        and docs.query("toxic == 1").packed.mean() < 0.3
    )
    unique_docs = docs[~docs.text.duplicated() & (docs.n_chars > 200)]
    assert unique_docs.query("quality == 1 and toxic == 0").packed.mean() > 0.95


def test_cli_writes_license_report(spark, small_tables, tmp_path):
    assert (
        main(
            ["report_licenses", small_tables, "--result", f"{tmp_path}/report"],
            discover_jobs(jobs),
        )
        == 0
    )
    assert spark.read.parquet(f"{tmp_path}/report").count() == len(
        read_pandas_table(small_tables, "documents")
    )
