"""Built-in corpus reports, each a function of ``(spark, data_dir)``.

Each report runs one operator on a full table and returns the complete result, with digests in place
of long outputs. The ``.sql`` files next to this module provide equivalent DuckDB queries for some
of the reports.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32, length, lit

from afterbell.llm.bpe import BytePairCodec, encode_texts, read_ranks
from afterbell.llm.columns import utf8
from afterbell.llm.corpus import read_corpus_table, read_documents, read_pages
from afterbell.llm.decontamination import decontaminate
from afterbell.llm.hard_negatives import mine_hard_negatives
from afterbell.llm.html_templates import extract_articles
from afterbell.llm.language_model import train_language_model
from afterbell.llm.lexical_search import rank_documents
from afterbell.llm.license_templates import BASE_PHRASES, DEFAULT_TEMPLATES
from afterbell.llm.licenses import scan_licenses
from afterbell.llm.secret_scan import scan_secrets, train_secret_filter
from afterbell.llm.sharding import ShardTree, assign_shards
from afterbell.llm.simhash import find_near_duplicates
from afterbell.llm.starter_findings import generate_starter_findings
from afterbell.llm.substrings import remove_repeated_substrings
from afterbell.llm.toxicity import score_toxicity, train_toxicity_model

MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"


def get_report_sql(name: str) -> str:
    """Return a report's DuckDB query, which expects views named after the corpus tables."""
    return Path(__file__).with_name(f"{name}.sql").read_text(encoding="utf-8")


def multilingual_codec(tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    directory = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    return BytePairCodec(read_ranks(directory / MULTILINGUAL_RANKS))


def _is_in_fold(fold: int, num_folds: int) -> Column:
    """Return whether the CRC32 of ``doc_id`` maps to the given fold. False for null IDs."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's model and unigram log probabilities, training on 6/7 of the corpus."""
    documents = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(2, 7)
    model = train_language_model(documents.where(~is_held_out))
    return model.score(documents).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return decontaminate(read_documents(spark, data_dir), benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(item_ids) AS LONG) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def simhash_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's SimHash, and the smallest id that links of up to three bits lead to."""
    components = find_near_duplicates(
        read_documents(spark, data_dir), shingle_words=3, max_distance=3
    )
    return components.selectExpr(
        "doc_id",
        "lower(lpad(hex(fingerprint), 16, '0')) AS fingerprint",
        "component_id",
    )


def token_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's BPE token count, with digests of the token IDs and decoded text."""
    codec = multilingual_codec(tokenizer_dir)
    encoded = encode_texts(
        read_documents(spark, data_dir), codec, packed=True, round_trip=True
    )
    return encoded.selectExpr(
        "doc_id",
        "n_tokens",
        "sha2(token_ids, 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
    )


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 35-word spans and return each document's removed word count and output digest."""
    documents = read_documents(spark, data_dir)
    return remove_repeated_substrings(
        documents, window=35, single_spaced=True
    ).selectExpr(
        "doc_id", "n_words", "n_removed", "sha2(kept_text, 256) AS kept_sha256"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 80% of the labels."""
    documents = read_documents(spark, data_dir)
    is_held_out = _is_in_fold(0, 5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    scored = score_toxicity(documents, train_toxicity_model(documents, labels))
    return scored.select(
        "doc_id",
        is_held_out.alias("held_out"),
        col("toxicity").alias("score"),
        (col("toxicity") >= 0.5).cast("int").alias("predicted"),
    )


def page_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_articles(read_pages(spark, data_dir)).selectExpr(
        "page_id", "url", "text", "CAST(char_length(text) AS LONG) AS n_chars"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of secrets in each document and a digest of its redacted text."""
    forest = train_secret_filter(generate_starter_findings(spark))
    return scan_secrets(
        read_documents(spark, data_dir), forest, path="source"
    ).selectExpr(
        "doc_id",
        "n_candidates",
        "CAST(size(secrets) AS LONG) AS n_secrets",
        "secrets",
        "sha2(coalesce(redacted_text, ''), 256) AS redacted_sha256",
    )


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's license matches, for the three base phrases and for all templates."""
    scanned = scan_licenses(read_documents(spark, data_dir), DEFAULT_TEMPLATES)
    base_matches = F.filter(
        "licenses", lambda match: match["template"] < len(BASE_PHRASES)
    )
    return scanned.withColumn("base", base_matches).selectExpr(
        "doc_id",
        "n_words",
        "CAST(size(base) AS LONG) AS n_base",
        "array_min(base.first_word) AS first_word",
        "array_max(base.first_word) AS last_word",
        "array_join(array_sort(array_distinct(base.label)), ',') AS base_labels",
        "array_join(array_sort(array_distinct(licenses.label)), ',') AS labels",
        "coalesce(array_max(licenses.score), 0D) AS score",
    )


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Return each document's shard and slot, keyed by ID, and its shard after adding one more."""
    tree = ShardTree.regular(shards)
    expanded_tree = tree.grown(ShardTree.regular(shards + 1).shards[-1])
    digests = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id",
        (length(utf8()).cast("long") + 1).alias("size"),
        crc32(utf8()).alias("text_crc32"),
    )
    return assign_shards(digests, tree).select(
        *digests.columns,
        lit("key").alias("law"),
        "shard",
        "slot",
        expanded_tree.place("doc_id")["shard"].alias("grown_shard"),
        "region",
        "rack",
    )


def hard_negative_triples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine three hard negatives for each of the top five positives of every 50th vector."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    return mine_hard_negatives(embeddings, is_anchor=col("vec_id") % 50 == 0)


def benchmark_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item, ranked by BM25."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return rank_documents(read_documents(spark, data_dir), benchmark, top=50)
