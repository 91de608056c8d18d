"""Column expressions shared by the operators. All of them are evaluated in the JVM."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, inline, lit, when, xxhash64

from afterbell.functions.sql import unused_name


def utf8(text: str | Column = "text") -> Column:
    """Cast a text column to UTF-8 bytes, treating null as an empty string."""
    return coalesce(text, lit("")).cast("binary")


def document_key() -> Column:
    """Build a key from the id and text hash, to distinguish documents with null or duplicate ids.

    Both fields are nullable, to match their schema once written to a table. Otherwise a join with
    that table would cast the key and could not reuse a shuffle from other joins.
    """
    doc_id, text = col("doc_id"), col("text")
    return F.struct(
        when(doc_id.isNotNull(), doc_id).alias("doc_id"),
        when(text.isNotNull(), xxhash64(text)).alias("text_hash"),
    )


def with_struct_fields(
    df: DataFrame, struct: Column, names: Sequence[str]
) -> DataFrame:
    """Expand a struct's fields into columns, replacing existing columns of the same name.

    The struct is wrapped in a generator so that an expensive expression is evaluated only once.
    Spark inlines plain expressions into downstream filters and projections, but not generators.
    """
    temp_to_final = {unused_name(name): name for name in names}
    expanded_df = df.select("*", inline(array(struct)).alias(*temp_to_final))
    return expanded_df.drop(*names).withColumnsRenamed(temp_to_final)
