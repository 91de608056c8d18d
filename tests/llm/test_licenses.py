"""Tests for license matching against a brute-force reference and on edited notices."""

import math
import random
import re
from collections import Counter
from itertools import accumulate

from afterbell.llm.license_templates import (
    BASE_PHRASES,
    DEFAULT_TEMPLATES,
    LicenseTemplate,
)
from afterbell.llm.licenses import scan_licenses
from tests.llm.texts import (
    documents,
    edge_case_documents,
    plain_words,
    make_text,
    ngrams,
)

BSD = (
    "Redistribution and use in source and binary forms, with or without modification, "
    "are permitted provided that the following conditions are met"
)


def test_finds_every_phrase_occurrence(spark):
    templates = [
        *BASE_PHRASES,
        LicenseTemplate("one", "nc"),
        LicenseTemplate("echo", "cc cc cc"),
    ]
    fragments = "under the|MIT|License,|apache license|version 2|2.0|CC BY-NC|cc|by|nc|mité".split(
        "|"
    )
    rng = random.Random(1)
    rows = [
        (n, " ".join(rng.choices(fragments, k=rng.randrange(60)))) for n in range(400)
    ]
    actual = scan_licenses(
        documents(spark, rows + edge_case_documents()), templates
    ).collect()
    assert len(actual) == len(rows + edge_case_documents())
    assert {match.template for row in actual for match in row.licenses} == set(range(5))
    for row in actual:
        words = plain_words(row.text)
        expected = [
            (start, start + len(ngram), template_id, label, 1.0)
            for template_id, (label, phrase) in enumerate(templates)
            for start, ngram in enumerate(ngrams(words, len(plain_words(phrase))))
            if " ".join(ngram) == phrase.lower().replace(",", "").replace("-", " ")
        ]
        assert (row.n_words, row.licenses) == (len(words), sorted(expected))


def match_at(words, start, parts, idf):
    """Align a template at `start` and return (first key phrase position, score), or None."""

    def find_nearest(phrase, offset, min_pos=0):
        shifts = sorted(range(-4, 5), key=abs)
        positions = (
            start + offset + shift
            for shift in shifts
            if start + offset + shift >= min_pos
        )
        return next(
            (i for i in positions if words[i : i + len(phrase)] == phrase), None
        )

    offset, min_pos, positions, matched_words = 0, 0, [], []
    for part_index, part in enumerate(parts):
        if part_index % 2 == 0:
            matched_words += [
                w
                for i, w in enumerate(part, offset)
                if find_nearest([w], i) is not None
            ]
        elif (pos := find_nearest(part, offset, min_pos)) is None:
            return None
        else:
            min_pos, positions, matched_words = (
                pos + len(part),
                [*positions, pos],
                matched_words + part,
            )
        offset += len(part)
    return positions[0], sum(map(idf, matched_words)) / sum(
        idf(word) for part in parts for word in part
    )


def rarest_offsets(parts, idf):
    """Return the template's rarest words, keyed by offset.

    Selects the six rarest (at most half the words), plus the two rarest in the longest key phrase.
    """
    ends = list(accumulate(map(len, parts)))
    words = sum(parts, [])
    longest_phrase = max((range(*pair) for pair in zip(ends[::2], ends[1::2])), key=len)
    by_idf = sorted(range(len(words)), key=lambda offset: -idf(words[offset]))
    offsets = (
        by_idf[: min(6, len(words) // 2)]
        + [i for i in by_idf if i in longest_phrase][:2]
    )
    return {offset: words[offset] for offset in offsets}


def test_labels_and_scores_match_brute_force(spark):
    rng, texts = random.Random(2), []
    for template in DEFAULT_TEMPLATES * 2:
        edits = (
            rng.choices([word, "", f"{word} x"], [12, 1, 1])
            for word in template.text.split()
        )
        texts.append(
            " ".join([make_text(1, rng.randrange(4)), *(word for (word,) in edits)])
        )
    doc_freqs = Counter(word for text in texts for word in set(plain_words(text)))

    def idf(word):
        return 1 + math.log((1 + len(texts)) / (1 + doc_freqs[word]))

    rows = scan_licenses(documents(spark, enumerate(texts))).collect()
    assert any(match.score < 1 for row in rows for match in row.licenses)
    for row in rows:
        words, best_scores = plain_words(row.text), {}
        for template_id, (label, text) in enumerate(DEFAULT_TEMPLATES):
            parts = list(
                map(
                    plain_words, re.split(r"[][]", text if "[" in text else f"[{text}]")
                )
            )
            rare_words = rarest_offsets(parts, idf)
            starts = {
                i - n
                for i, word in enumerate(words)
                for n in rare_words
                if rare_words[n] == word
            }
            candidates = (match_at(words, start, parts, idf) for start in starts)
            for pos, score in filter(None, candidates):
                best_scores[template_id, label, pos] = max(
                    score, best_scores.get((template_id, label, pos), 0)
                )
        expected = sorted(
            (*key[:2], round(best_scores[key], 9))
            for key in best_scores
            if best_scores[key] >= 0.7
        )
        assert (
            sorted((m.template, m.label, round(m.score, 9)) for m in row.licenses)
            == expected
        )


def test_tolerates_edits_only_outside_key_phrases(spark):
    texts = [
        f"{make_text(1, 30_000)}\n * {BSD}",
        BSD.replace(
            "with or without modification", "whether with or without any change"
        ),
        BSD.replace("are permitted", "are not permitted"),
        "the GNU General Public License, either version 3",
        "the GNU General Public License has had more than one version, 3 in fact",
    ]
    rows = scan_licenses(documents(spark, enumerate(texts))).orderBy("doc_id").collect()
    assert [[match.label for match in row.licenses] for row in rows] == [
        ["bsd"],
        ["bsd"],
        [],
        ["gpl-3"],
        [],
    ]
    assert rows[0].licenses[0][:2] == (30_000, 30_000 + len(plain_words(BSD)))
    assert 0.7 < rows[1].licenses[0].score < rows[0].licenses[0].score == 1


def test_each_default_template_matches_only_its_own_label(spark):
    corpus = documents(
        spark, enumerate(template.text for template in DEFAULT_TEMPLATES)
    )
    for row in scan_licenses(corpus).collect():
        assert {match.label for match in row.licenses} == {
            DEFAULT_TEMPLATES[row.doc_id].label
        }


def test_empty_documents_or_templates_return_no_matches(spark):
    assert scan_licenses(documents(spark, [])).collect() == []
    assert (
        scan_licenses(documents(spark, [(1, BSD)]), templates=[]).first().licenses == []
    )
