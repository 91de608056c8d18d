"""Synthetic test documents and reference implementations of the word splitters."""

import random
import re
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

Document = tuple[int | None, str | None]

# Extra columns whose names collide with the operators' output and intermediate columns.
CLASHING_COLUMNS = (
    "anchor count document fingerprint first host intervals item_ids key kept_text licenses "
    "n_candidates n_tokens N_WORDS row salt score secrets spans tail template token_ids toxic "
    "toxicity"
).split()


def make_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random words."""
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def edge_case_documents() -> list[Document]:
    """Return nulls, blanks, unusual whitespace and Unicode, long texts, and duplicate ids/rows."""
    return [
        (900, None),
        (901, ""),
        (902, " \t\r\n\x0b\x0c"),
        (903, "One"),
        (904, "oNE  two"),
        (
            905,
            "İstanbul ÉTÉ été 股票 𠀋 a\xa0b c\u2028d e\x1cf g\x00h, snake_case! \x85",
        ),
        (906, make_text(906, 60_000, vocabulary=200_000)),
        (907, "x" * 100_000),
        (None, make_text(908, 50)),
        (None, None),
        (909, make_text(909, 60)),
        (909, make_text(909, 60)),
        (910, make_text(910, 40)),
        (910, make_text(911, 40)),
        (-(2**63), "the smallest id"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[Document], id_column: str = "doc_id"
) -> DataFrame:
    """Build a three-partition DataFrame with extra columns to expose column name collisions."""
    schema = pa.schema({id_column: pa.int64(), "text": pa.string()})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = dict.fromkeys([*CLASHING_COLUMNS, "passed.on"], lit("extra"))
    return spark.createDataFrame(table).repartition(3).withColumns(extra_columns)


def ascii_lower(text: str | None) -> str:
    """Lowercase only the ASCII letters in the text."""
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    """Split the text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def plain_words(text: str | None) -> list[str]:
    """Lowercase ASCII letters and split on non-alphanumeric ASCII characters."""
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))


def ngrams(words: list[str], size: int) -> list[tuple[str, ...]]:
    """Return all n-grams of ``size`` consecutive words."""
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    """Return the rows as a sorted list of tuples, nulls first."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )
