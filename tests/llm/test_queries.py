"""Test the built-in reports on the sample corpus against SQL or Python reference results."""

import hashlib
import html
import re
import zlib

import duckdb
import pyarrow.parquet as pq
import pytest

from afterbell.llm import queries
from afterbell.sources.export import table_path
from tests.comparison import assert_same_rows
from tests.llm.texts import plain_words, ngrams, spaced_words


def read_column_by_key(data_dir, table_name, key_column, value_column):
    table = pq.read_table(table_path(data_dir, table_name))
    return dict(zip(table[key_column].to_pylist(), table[value_column].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_dir):
    return read_column_by_key(sample_dir, "documents", "doc_id", "text")


@pytest.mark.parametrize(
    "name",
    [
        "benchmark_contamination",
        "repeated_substrings",
        "hard_negative_triples",
        "benchmark_rankings",
    ],
)
def test_query_matches_reference_sql(spark, sample_dir, name):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark", "embeddings"):
            connection.read_parquet(table_path(sample_dir, table)).create_view(table)
        expected = connection.sql(queries.get_report_sql(name)).to_arrow_table()
    assert_same_rows(getattr(queries, name)(spark, sample_dir), expected)


def test_language_model_beats_unigram_baseline_on_held_out_fold(
    spark, sample_dir, texts
):
    rows = queries.language_model_scores(spark, sample_dir).collect()
    held_out_ids = {
        doc_id for doc_id in texts if zlib.crc32(str(doc_id).encode()) % 7 == 2
    }
    train_tokens = sum(
        len(spaced_words(texts[doc_id])) + 1 for doc_id in texts.keys() - held_out_ids
    )
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    assert {row.train_tokens for row in rows} == {train_tokens}
    assert (
        sum(
            row.score - row.base_score - 0.1 * row.n_tokens
            for row in rows
            if row.held_out
        )
        > 0
    )


def test_token_ids_decode_to_original_text(spark, sample_dir, texts):
    rows = queries.token_round_trip(spark, sample_dir).collect()
    assert {row.doc_id: row.decoded_sha256 for row in rows} == {
        doc_id: hashlib.sha256(text.encode()).hexdigest()
        for doc_id, text in texts.items()
    }


def test_held_out_toxicity_accuracy_exceeds_95_percent(spark, sample_dir):
    labels = read_column_by_key(sample_dir, "labels", "doc_id", "toxic")
    rows = queries.toxicity_scores(spark, sample_dir).where("held_out").collect()
    is_correct = [
        row.predicted == labels[row.doc_id] for row in rows if row.doc_id in labels
    ]
    assert sum(is_correct) > 0.95 * len(is_correct)


def test_extracted_text_matches_article_element(spark, sample_dir):
    html_by_page = read_column_by_key(sample_dir, "pages", "page_id", "html")
    rows = queries.page_articles(spark, sample_dir).collect()
    assert len(rows) == len(html_by_page)
    for row in rows:
        inner_html = re.search(
            "<article>(.*)</article>", html_by_page[row.page_id], re.DOTALL
        )[1]
        blocks = (
            " ".join(html.unescape(text).split())
            for text in re.split("<[^>]*>", inner_html)
        )
        assert row.text == "\n\n".join(filter(None, blocks))
        assert row.n_chars == len(row.text)


def test_only_token_assignments_are_flagged_as_secrets(spark, sample_dir, texts):
    for row in queries.secret_findings(spark, sample_dir).collect():
        assignments = re.finditer(r'(?i)token = "(\w+)"', texts[row.doc_id])
        assert [start for start, _, _ in row.secrets] == [
            match.start(1) for match in assignments
        ]


def test_reports_base_license_phrase_counts_and_positions(spark, sample_dir, texts):
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2"}
    phrases["cc by nc"] = "cc-by-nc"
    for row in queries.license_notices(spark, sample_dir).collect():
        words = plain_words(texts[row.doc_id])
        candidates = (
            (pos, " ".join(ngram))
            for n in (3, 4)
            for pos, ngram in enumerate(ngrams(words, n))
        )
        labels_by_pos = {
            pos: phrases[phrase] for pos, phrase in candidates if phrase in phrases
        }
        position_bounds = min(labels_by_pos, default=None), max(
            labels_by_pos, default=None
        )
        assert row[1:5] == (len(words), len(labels_by_pos), *position_bounds)
        assert row.base_labels == ",".join(sorted(set(labels_by_pos.values())))
        assert set(labels_by_pos.values()) <= set(row.labels.split(","))


def test_every_document_gets_a_slot_and_moves_only_to_new_shard(
    spark, sample_dir, texts
):
    rows = queries.document_shards(spark, sample_dir).collect()
    assert {row.doc_id: (row.size, row.text_crc32, row.law) for row in rows} == {
        doc_id: (len(text.encode()) + 1, zlib.crc32(text.encode()), "key")
        for doc_id, text in texts.items()
    }
    for shard in range(16):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots))) and len(slots) > len(rows) / 32
    assert {row.grown_shard for row in rows if row.grown_shard != row.shard} == {16}
