"""Readers for a corpus stored as one ``<table>.parquet`` per table."""

from pyspark.sql import DataFrame, SparkSession

from afterbell.sources.export import table_path
from afterbell.sources.filesystem import Folder

# Spark does not create file splits smaller than this.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table without repartitioning it."""
    return spark.read.parquet(table_path(data_dir, name))


def read_texts(spark: SparkSession, path: str) -> DataFrame:
    """Read a text table, repartitioning it if it is too small for Spark to split over all cores."""
    df = spark.read.parquet(path)
    parallelism = spark.sparkContext.defaultParallelism
    if Folder(spark, path).size_in_bytes() < parallelism * _MIN_SPLIT_BYTES:
        return df.repartition(parallelism)
    return df


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``documents`` table: ``doc_id``, ``text``, ``lang``, ``source`` and ``n_chars``."""
    return read_texts(spark, table_path(data_dir, "documents"))


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the ``pages`` table: ``page_id``, ``url`` and ``html``."""
    return read_texts(spark, table_path(data_dir, "pages"))
