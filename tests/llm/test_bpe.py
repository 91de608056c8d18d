"""Tests for BPE encoding against tiktoken and for round-trip decoding."""

import os
import random
import struct
import time
import unicodedata
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm import bpe
from afterbell.llm.queries import MULTILINGUAL_RANKS
from tests.llm.texts import documents, sort_rows, edge_case_documents

EDGE_CASE_CHARS = "aeinst l'\n\t\r\x1c\x85\xa0\u20281²é股😀.<|>"


@pytest.fixture(scope="module")
def ranks():
    return bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS))


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.BytePairCodec(ranks)


@pytest.fixture(scope="module")
def library(ranks):
    options = {
        "pat_str": bpe.SPLIT_PATTERN,
        "mergeable_ranks": ranks,
        "special_tokens": {},
    }
    return tiktoken.Encoding("multilingual", **options).encode_ordinary


def naive_bpe_merge(piece, ranks):
    parts = [piece] if piece in ranks else [bytes([byte]) for byte in piece]
    while True:
        pairs = (left + right for left, right in zip(parts, parts[1:]))
        if not (
            candidates := [
                (ranks[pair], i) for i, pair in enumerate(pairs) if pair in ranks
            ]
        ):
            return [ranks[part] for part in parts]
        _, i = min(candidates)
        parts[i : i + 2] = [parts[i] + parts[i + 1]]


@given(st.text(st.sampled_from(EDGE_CASE_CHARS) | st.characters(max_codepoint=0x52F)))
@settings(deadline=None, max_examples=300)
def test_token_ids_match_tiktoken(codec, library, text):
    assert codec.encode([text.encode()])[0].tolist() == library(text)


def test_new_unicode_letters_and_digits_match_tiktoken(codec, library):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x40000)])
    unassigned_chars = [
        char for char in characters if unicodedata.category(char) == "Cn"
    ]
    for text in ("\u088f's", "".join(f"{char}'s " for char in unassigned_chars)):
        assert codec.encode([text.encode()])[0].tolist() == library(text)


@given(
    st.lists(st.text("ab", min_size=2, max_size=5), unique=True),
    st.text("ab", min_size=1),
)
@settings(deadline=None, max_examples=500)
def test_merges_by_rank_then_position_even_if_long_tokens_rank_first(tokens, text):
    ranks = {
        token.encode(): 97 * rank for rank, token in enumerate(["a", "b", *tokens])
    }
    queue = bpe.RankQueue(97 * len(ranks))
    for piece in (text.encode(), text.encode() * 7):
        assert bpe.merge_bytes(piece, ranks, queue) == naive_bpe_merge(piece, ranks)


def test_encodes_long_pre_token_in_linear_time(codec):
    def time_encoding(length):
        word = "".join(random.Random(1).choices("etaoinshr", k=length)).encode()
        start_time = time.thread_time()
        codec.encode([word])
        return time.thread_time() - start_time

    assert time_encoding(300_000) < 40 * time_encoding(30_000)


def test_edge_case_texts_round_trip(spark, codec, library):
    rows = [(n, text[:5000] if n == 907 else text) for n, text in edge_case_documents()]
    rows.append((1, "<|endoftext|> is plain text"))
    encoded = bpe.encode_texts(documents(spark, rows), codec)
    actual = bpe.decode_tokens(encoded, codec).select(
        "doc_id", "n_tokens", "token_ids", "decoded"
    )
    expected_ids = [library(text or "") for _, text in rows]
    assert sort_rows(actual.collect()) == sort_rows(
        (n, len(ids), ids, (text or "").encode())
        for (n, text), ids in zip(rows, expected_ids)
    )
    packed = bpe.encode_texts(
        documents(spark, rows), codec, packed=True, round_trip=True
    )
    assert sort_rows(packed.select("token_ids", "decoded").collect()) == sort_rows(
        (struct.pack(f"<{len(ids)}I", *ids), (text or "").encode())
        for (_, text), ids in zip(rows, expected_ids)
    )
    assert bpe.encode_texts(documents(spark, []), codec).collect() == []


def test_unknown_ids_decode_to_null(spark, codec, ranks):
    id_lists = [[ranks[b"a"]], [], None, [-1], [ranks[b"a"], 10**6], [None]]
    df = spark.createDataFrame(list(enumerate(id_lists)), "n int, token_ids array<int>")
    decoded = [
        row.decoded for row in bpe.decode_tokens(df, codec).orderBy("n").collect()
    ]
    assert decoded == [b"a", b"", b"", None, None, None]
