"""Tests for the corpus pipeline on synthetic data. The toxic terms and the credential are fake."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

import corpus_pipeline
from afterbell.llm.bpe import decode_tokens
from afterbell.llm.queries import multilingual_codec
from tests.llm.texts import CLASHING_COLUMNS, sort_rows, edge_case_documents, make_text

BENCHMARK_ITEM = make_text(1, 20)
FAKE_SECRET = hashlib.sha1(b"made up").hexdigest()
CLEAN_DOCS = [(n, make_text(n, 90)) for n in range(100, 200)]
TOXIC_DOCS = [(n, f"{make_text(n, 90)} grr{n % 2} grr{n % 2}") for n in range(200, 240)]
INJECTED_DOCS = [
    (300, make_text(100, 90).upper()),
    (301, f"{make_text(301, 50)} {BENCHMARK_ITEM}."),
    (302, f"Question: {BENCHMARK_ITEM}"),
    (303, f'{make_text(303, 50)} token = "{FAKE_SECRET}"'),
]
DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


@pytest.fixture(scope="module")
def corpus_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {"doc_id": n, "text": text}
        for n, text in CLEAN_DOCS + TOXIC_DOCS + INJECTED_DOCS + edge_case_documents()
    ]
    table = pa.Table.from_pylist(rows, DOCUMENT_SCHEMA)
    for name in CLASHING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table)))
    labels = [{"doc_id": n, "toxic": int(n >= 200)} for n in range(110, 230)]
    pq.write_table(table, data_dir / "documents.parquet")
    pq.write_table(pa.Table.from_pylist(labels), data_dir / "labels.parquet")
    pq.write_table(
        pa.table({"item_id": [1], "text": [BENCHMARK_ITEM]}),
        data_dir / "benchmark.parquet",
    )
    return str(data_dir)


def test_applies_all_stages_and_preserves_clean_documents(spark, corpus_dir):
    rows = decode_tokens(
        corpus_pipeline.run(spark, corpus_dir), multilingual_codec()
    ).collect()
    edge_cases = {
        (n, text) for n, text in edge_case_documents() if text and not text.isspace()
    } | {(900, "")}
    redacted_docs = [
        (301, f"{make_text(301, 50)} ."),
        (303, f'{make_text(303, 50)} token = "[SECRET]"'),
    ]
    assert sort_rows((row.doc_id, row.decoded.decode()) for row in rows) == sort_rows(
        [*CLEAN_DOCS, *redacted_docs, *edge_cases]
    )
    assert all(row.round_trips and row.n_tokens == len(row.token_ids) for row in rows)
    assert {row.doc_id: row.n_chars for row in rows if row.n_chars} == {
        n: len(text) for n, text in redacted_docs
    }


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_accept_empty_input_and_return_no_extra_columns(
    spark, corpus_dir, name, stage
):
    empty_df = spark.createDataFrame(DOCUMENT_SCHEMA.empty_table())
    result_df = stage(
        spark, empty_df.withColumns(dict.fromkeys(CLASHING_COLUMNS, lit(1))), corpus_dir
    )
    assert result_df.collect() == []
    assert result_df.dtypes == empty_df.dtypes or name == "byte_bpe"


@pytest.mark.parametrize(
    "name", ["toxicity", "benchmark_decontamination", "secret_scan"]
)
def test_filters_preserve_duplicate_null_and_very_long_rows(spark, corpus_dir, name):
    docs_df = spark.read.parquet(f"{corpus_dir}/documents.parquet")
    filtered_df = dict(corpus_pipeline.STAGES)[name](spark, docs_df, corpus_dir)
    edge_cases_df = filtered_df.where(
        "doc_id IS NULL OR doc_id NOT BETWEEN 100 AND 400"
    ).select("doc_id", "text")
    assert sort_rows(edge_cases_df.collect()) == sort_rows(edge_case_documents())
