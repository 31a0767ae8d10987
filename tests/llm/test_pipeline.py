"""Integration tests for the pipeline stages and for behavior shared by all jobs."""

import os

import pyarrow as pa
import pytest

import corpus_pipeline
from cartilha.llm.__main__ import JOBS, main
from cartilha.llm.quality import quality_report
from cartilha.llm.secret_scan import secret_report
from cartilha.llm.sharding import shard_report
from cartilha.session import materialize
from tests.comparison import get_query_plan
from tests.llm.corpus import (
    assert_columns_preserved,
    make_documents,
    make_toxic_text,
    make_prose,
    write_documents,
    write_table,
)

pytestmark = [
    pytest.mark.side_by_side,
    pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs TOKENIZER_DIR"),
]

NATIVE_REPORTS = [quality_report, secret_report, shard_report]


@pytest.mark.parametrize(
    "job", [*JOBS, corpus_pipeline.run], ids=lambda job: job.__name__
)
def test_empty_input_returns_empty_result(spark, tmp_path, job):
    empty_ints = pa.array([], pa.int64())
    empty_strings = pa.array([], pa.string())
    write_table(tmp_path, "labels", doc_id=empty_ints, toxic=empty_ints)
    write_table(tmp_path, "benchmark", item_id=empty_ints, text=empty_strings)
    write_table(
        tmp_path, "pages", page_id=empty_ints, url=empty_strings, html=empty_strings
    )
    result = job(spark, write_documents(tmp_path, []))
    assert result.collect() == [] and result.columns[0] in ("doc_id", "page_id")
    assert job not in NATIVE_REPORTS or not any(
        name in get_query_plan(result) for name in ("Python", "Arrow")
    )


def test_cli_writes_job_output(spark, tmp_path, lake_dir):
    data_dir = write_documents(tmp_path, ["Under the MIT License."])
    main(["license_report", "--data-dir", data_dir, "--output", lake_dir])
    assert spark.read.parquet(lake_dir).first().labels == "mit"


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    benchmark_item = make_prose(5000, 30)
    long_text = make_prose(5001, 30_000)
    labelled_texts = [
        make_prose(i, 80) if i % 4 else make_toxic_text(i) for i in range(400)
    ]
    write_table(
        tmp_path, "labels", doc_id=range(400), toxic=[i % 4 == 0 for i in range(400)]
    )
    write_table(tmp_path, "benchmark", item_id=[1], text=[benchmark_item])
    data_dir = write_documents(tmp_path, labelled_texts)
    # The password below is fake.
    rows = [
        (1, make_toxic_text(5002)),
        (2, long_text),
        (2, long_text),
        (3, f"{long_text} more"),
        (4, f"Quiz: {benchmark_item}"),
    ]
    rows += [
        (5, "Use password=opensesame here."),
        (6, None),
        (7, ""),
        (None, make_prose(5003, 40)),
    ]
    ids, texts = zip(*rows)
    docs, ids_by_stage = make_documents(spark, texts, ids), []
    for _, stage in corpus_pipeline.STAGES[:-1]:
        input_dtypes, docs = docs.dtypes, materialize(stage(spark, docs, data_dir))
        assert docs.dtypes == input_dtypes
        ids_by_stage.append(
            sorted(row.doc_id or 0 for row in assert_columns_preserved(docs))
        )
    assert ids_by_stage == [
        [0, 2, 2, 3, 4, 5, 6, 7],
        [0, 2, 4, 5, 6],
        [0, 2, 5, 6],
        [0, 2, 5, 6],
    ]
    assert docs.filter("doc_id = 5").first().text == "Use [REDACTED] here."
    first_chunks_df = corpus_pipeline.pack(spark, docs, data_dir).filter("piece = 0")
    assert (
        sorted(row.doc_id or 0 for row in first_chunks_df.collect()) == ids_by_stage[-1]
    )
