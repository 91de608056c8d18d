"""Corpus pipeline: filter, deduplicate, decontaminate, redact and tokenize raw documents.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the corpus directory that also holds
``labels`` and ``benchmark``. Its output is written as Parquet and read back as the next stage's
``docs``, so losing an executor requires recomputing at most one stage.

Every stage except the last returns the ``documents`` columns and drops all others, regardless of
name. Unaffected documents pass through unchanged, including nulls, and empty input produces empty
output. No stage truncates its input text, however long. Duplicate rows are preserved by every stage
except near-deduplication.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from afterbell.llm.bpe import encode_texts
from afterbell.llm.corpus import read_corpus_table, read_documents, read_texts
from afterbell.llm.decontamination import decontaminate
from afterbell.llm.queries import multilingual_codec
from afterbell.llm.secret_scan import scan_secrets, train_secret_filter
from afterbell.llm.simhash import drop_near_duplicates
from afterbell.llm.starter_findings import generate_starter_findings
from afterbell.llm.toxicity import score_toxicity, train_toxicity_model
from afterbell.sources.scratch import scratch_path

DOCUMENT_COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]

TOXICITY_THRESHOLD = 0.5
MAX_BENCHMARK_OVERLAP = 0.5


def _replace_text_where(
    docs: DataFrame, condition: Column, new_text_col: str
) -> DataFrame:
    """Replace ``text`` with ``new_text_col`` and update ``n_chars`` where ``condition`` is true."""
    updates = {
        "text": when(condition, col(new_text_col)).otherwise(col("text")),
        "n_chars": when(condition, length(new_text_col)).otherwise(col("n_chars")),
    }
    return docs.withColumns(updates).select(*DOCUMENT_COLUMNS)


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents scoring at or above ``TOXICITY_THRESHOLD``. Keep all if there are no labels.

    Null or empty text is scored with the class prior of the labelled documents.
    """
    model = train_toxicity_model(docs, read_corpus_table(spark, sf_dir, "labels"))
    scored = score_toxicity(docs, model)
    return scored.where(col("toxicity") < TOXICITY_THRESHOLD).select(*DOCUMENT_COLUMNS)


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, that of the smallest id, of each group. Null and empty texts form one group."""
    return drop_near_duplicates(
        docs.select(*DOCUMENT_COLUMNS), shingle_words=3, max_distance=3
    )


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans matching benchmark items and drop documents above ``MAX_BENCHMARK_OVERLAP``."""
    scanned = decontaminate(docs, read_corpus_table(spark, sf_dir, "benchmark"))
    filtered = scanned.where(col("n_hit") <= MAX_BENCHMARK_OVERLAP * col("n_words"))
    return _replace_text_where(filtered, col("n_hit") > 0, "clean_text")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact detected credentials without dropping any documents."""
    scanned = scan_secrets(
        docs, train_secret_filter(generate_starter_findings(spark)), path="source"
    )
    return _replace_text_where(scanned, size("secrets") > 0, "redacted_text")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize each document and flag whether it round-trips. Null text yields no tokens."""
    encoded = encode_texts(docs, multilingual_codec(), round_trip=True)
    return encoded.selectExpr(
        "doc_id",
        "lang",
        "source",
        "n_chars",
        "n_tokens",
        "token_ids",
        "decoded = binary(coalesce(text, '')) AS round_trips",
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("benchmark_decontamination", cut_benchmark_passages),
    ("secret_scan", mask_secrets),
    ("byte_bpe", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, writing their tables under ``spark.checkpoint.dir``."""
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = read_texts(spark, path)
    return docs
