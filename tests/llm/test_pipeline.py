"""Test the pipeline on injected cases and every query on empty tables. The credential is fake."""

import random
from functools import partial

import pyarrow as pa
import pyarrow.parquet as pq
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from keycadence.llm.__main__ import main
from keycadence.llm.execution import staged
from keycadence.llm.queries import PIECE_MODEL, QUERIES, tokenizer_file
from keycadence.workspace import run_concurrently
from tests.llm.corpus import (
    documents,
    apply_random_edits,
    edge_case_texts,
    random_text,
    write_corpus,
)
from tests.support import values


def test_pipeline_drops_bad_documents_redacts_secrets_and_preserves_clean_text(
    spark, tmp_path
):
    rng = random.Random(1)
    clean_docs = {n: random_text(rng, rng.randint(100, 300)) for n in range(10, 40)}
    benchmark_text = random_text(rng, 30)
    secret_prefix = random_text(rng, 90)
    injected_docs = {
        1: None,
        2: "12 34 !!",
        50: clean_docs[10],
        51: apply_random_edits(rng, clean_docs[11], 2),
        52: f"{random_text(rng, 90)} {benchmark_text}",
        53: f"{secret_prefix} password=7c1e9b40d3a85f26",
    }
    rows = [(n, text, "en") for n, text in (clean_docs | injected_docs).items()]
    folder = write_corpus(tmp_path, documents=rows, benchmark=[(1, benchmark_text)])
    tokenizer = SentencePieceProcessor(model_file=tokenizer_file(PIECE_MODEL))
    encoded = values(corpus_pipeline.run(spark, folder), "doc_id", "ids")
    expected = clean_docs | {53: f"{secret_prefix} password=<SECRET>"}
    assert [(n, tokenizer.decode(ids)) for n, ids in encoded] == list(expected.items())


def test_each_stage_handles_edge_case_rows_and_extra_columns(spark, odd_folder):
    rows = [(n, text, "en") for n, text in enumerate(edge_case_texts())]
    input_df = documents(
        spark, [*rows, *rows, *((None, text) for text in edge_case_texts())]
    )

    def run_stage(stage_fn) -> tuple[int, bool]:
        result_df = staged(stage_fn(spark, input_df, odd_folder))
        return result_df.count(), result_df.dtypes == input_df.dtypes

    actual = run_concurrently(
        spark, *(partial(run_stage, stage_fn) for _, stage_fn in corpus_pipeline.STAGES)
    )
    assert actual == [(21, True), (21, True), (33, True), (33, True), (33, False)]


def count_rows(spark, folder: str, query) -> int:
    return query(spark, folder).toArrow().num_rows


def test_empty_tables_return_no_rows(spark, empty_folder):
    queries = (*QUERIES, corpus_pipeline.run)
    count_tasks = (partial(count_rows, spark, empty_folder, query) for query in queries)
    assert run_concurrently(spark, *count_tasks) == [0] * 11


def test_queries_tolerate_invalid_utf8(spark, tmp_path):
    folder = write_corpus(tmp_path, benchmark=[(1, "rights reserved")])
    # The invalid bytes are synthetic test data.
    text = pa.array([b"caf\xe9 All rights reserved \xff " * 9] * 2).view(pa.string())
    metadata = {"doc_id": [1, 2], "lang": ["en", "en"], "source": ["a", "b"]}
    pq.write_table(pa.table({**metadata, "text": text}), f"{folder}/documents.parquet")
    counts = run_concurrently(
        spark, *(partial(count_rows, spark, folder, query) for query in QUERIES)
    )
    assert sorted(counts) == [0] + [2] * 9


def test_cli_writes_query_output(spark, configure, odd_folder, tmp_path):
    # The CLI sets the session time zone. Setting it through the fixture restores it on teardown.
    configure({"spark.sql.session.timeZone": "UTC"})
    main(["license_statements", odd_folder, f"{tmp_path}/found"])
    assert set(values(spark.read.parquet(f"{tmp_path}/found"), "category")) == {
        "permissive",
        None,
    }
