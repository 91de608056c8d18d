"""License notice detection using a positional index of each template's rarest words.

The first pass computes the document frequency of each template word. Each template is then indexed
by its highest-IDF words only, with their offsets. The second pass looks up those words in each
document, and postings that imply roughly the same start position for a template form a candidate.
Only candidates are compared word by word, to verify the key phrases and score the remaining words.
Documents are never shuffled.
"""

import math
import re
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from afterbell.llm.arrays import concat_ranges
from afterbell.llm.batches import with_text_columns, share
from afterbell.llm.columns import utf8
from afterbell.llm.frequencies import inverse_document_frequencies
from afterbell.llm.license_templates import DEFAULT_TEMPLATES, LicenseTemplate
from afterbell.llm.words import Vocabulary, split_alphanumeric_words

_MATCH_TYPE = "struct<first_word: long, end_word: long, template: int, label: string, score: double>"
_RESULT_SCHEMA = f"n_words long, licenses array<{_MATCH_TYPE}>"


class _CompiledTemplate:
    """A template encoded as term IDs, with their IDF weights and the key phrase offsets."""

    def __init__(
        self, template: LicenseTemplate, vocabulary: Vocabulary, idf: np.ndarray
    ):
        parts = re.split(r"\[(.*?)\]", template.text, flags=re.DOTALL)
        words = split_alphanumeric_words(
            [part.encode() for part in (parts if parts[1:] else ["", *parts, ""])]
        )
        terms = vocabulary.numbers(words.hashes())
        self.label = template.label
        self.terms = terms.tolist()
        self.weights = idf[terms].tolist()
        self.phrases = list(
            zip(words.bounds[1:-1:2].tolist(), words.bounds[2::2].tolist())
        )
        if any(start == end for start, end in self.phrases):
            raise ValueError(
                f"a key phrase of the template {template.text!r} has no words"
            )

    def indexed_offsets(self, count: int) -> list[int]:
        """Return the offsets of the template's rarest words.

        Two of them come from the same key phrase so that no match is missed.
        """

        def select_rarest(offsets: range, limit: int) -> list[int]:
            return sorted(offsets, key=lambda offset: -self.weights[offset])[:limit]

        longest_phrase = max((range(*phrase) for phrase in self.phrases), key=len)
        rarest_overall = select_rarest(
            range(len(self.terms)), min(count, len(self.terms) // 2)
        )
        return sorted({*select_rarest(longest_phrase, 2), *rarest_overall})

    def votes_needed(self) -> int:
        """Return the number of postings that every match is guaranteed to hit."""
        return min(2, max(end - start for start, end in self.phrases))

    def verify(
        self, terms: list[int], candidate_start: int, slack: int
    ) -> tuple | None:
        """Verify a candidate and return its first key phrase position, score and matched span.

        Return None if a key phrase is missing.
        """
        shifts = sorted(range(-slack, slack + 1), key=abs)

        def find_span(
            start: int, end: int, expected_pos: int, min_pos: int
        ) -> int | None:
            target = self.terms[start:end]
            positions = (
                expected_pos + shift
                for shift in shifts
                if expected_pos + shift >= min_pos
            )
            return next(
                (pos for pos in positions if terms[pos : pos + len(target)] == target),
                None,
            )

        alignment: dict[int, int | None] = {}
        min_pos = 0
        for start, end in self.phrases:
            pos = find_span(start, end, candidate_start + start, min_pos)
            if pos is None:
                return None
            min_pos = pos + end - start
            alignment.update(zip(range(start, end), range(pos, min_pos)))
        for offset in range(len(self.terms)):
            if offset not in alignment:
                alignment[offset] = find_span(
                    offset, offset + 1, candidate_start + offset, 0
                )
        matched = {offset: pos for offset, pos in alignment.items() if pos is not None}
        score = math.fsum(self.weights[offset] for offset in matched) / math.fsum(
            self.weights
        )
        return (
            alignment[self.phrases[0][0]],
            score,
            min(matched.values()),
            max(matched.values()) + 1,
        )


class _LicenseIndex:
    """An inverted index from the templates' rarest words to ``(template, offset)`` postings."""

    def __init__(
        self,
        patterns: list[_CompiledTemplate],
        vocabulary: Vocabulary,
        num_rare_words: int,
    ):
        self._patterns = patterns
        self._vocabulary = vocabulary
        postings = sorted(
            (pattern.terms[offset], template_idx, offset)
            for template_idx, pattern in enumerate(patterns)
            for offset in pattern.indexed_offsets(num_rare_words)
        )
        terms, self._templates, self._offsets = (
            np.array(postings, np.int64).reshape(-1, 3).T
        )
        # The last entry is an empty posting list for term -1 (out-of-vocabulary words).
        self._firsts = np.searchsorted(terms, np.arange(len(vocabulary) + 1))
        self._sizes = np.append(np.diff(self._firsts), 0)
        self._one_vote = np.array(
            [pattern.votes_needed() == 1 for pattern in patterns], bool
        )

    def _candidates(
        self, terms: np.ndarray, bounds: np.ndarray, slack: int
    ) -> Iterator[list[int]]:
        """Return sorted ``[text, template, start]`` candidates supported by enough postings."""
        positions = np.flatnonzero(self._sizes[terms])
        sizes = self._sizes[terms[positions]]
        postings = concat_ranges(self._firsts[terms[positions]], sizes)
        positions = np.repeat(positions, sizes)
        text_indices = np.searchsorted(bounds, positions, side="right") - 1
        starts = positions - bounds[text_indices] - self._offsets[postings]
        votes = np.stack([text_indices, self._templates[postings], starts], axis=1)
        votes = votes[np.lexsort(votes.T[::-1])]
        deltas = np.diff(votes, axis=0)
        agrees_with_next = (
            (deltas[:, 0] == 0) & (deltas[:, 1] == 0) & (deltas[:, 2] <= slack)
        )
        is_supported = self._one_vote[votes[:, 1]]
        is_supported[1:] |= agrees_with_next
        is_supported[:-1] |= agrees_with_next
        return iter(np.unique(votes[is_supported], axis=0).tolist())

    def scan(self, texts: list[bytes], slack: int, min_score: float) -> tuple:
        """Return the word count and license matches for each text."""
        words = split_alphanumeric_words(texts)
        terms = self._vocabulary.numbers(words.hashes())
        best_matches: list[dict] = [{} for _ in texts]
        current_idx, text_terms = None, []
        for text_idx, template_idx, candidate_start in self._candidates(
            terms, words.bounds, slack
        ):
            if text_idx != current_idx:
                current_idx = text_idx
                text_terms = terms[
                    slice(*words.bounds[text_idx : text_idx + 2])
                ].tolist()
            pattern = self._patterns[template_idx]
            if match := pattern.verify(text_terms, candidate_start, slack):
                phrase_pos, score, start, end = match
                if (
                    score
                    >= best_matches[text_idx].get(
                        (template_idx, phrase_pos), [min_score]
                    )[-1]
                ):
                    best_matches[text_idx][template_idx, phrase_pos] = (
                        start,
                        end,
                        template_idx,
                        pattern.label,
                        score,
                    )
        return words.counts(), [sorted(matches.values()) for matches in best_matches]


def scan_licenses(
    documents: DataFrame,
    templates: Sequence[LicenseTemplate] = DEFAULT_TEMPLATES,
    min_score: float = 0.7,
    num_rare_words: int = 6,
    slack: int = 4,
) -> DataFrame:
    """Add ``n_words`` and a ``licenses`` column listing every template match in each text.

    Matching ignores ASCII case and punctuation. A template is aligned to the text on one of its
    rarest words. A match must contain all key phrases in order, each within ``slack`` words of its
    expected position. Its ``score`` is the IDF-weighted fraction of template words found within the
    same tolerance, and must be at least ``min_score``. Each match also includes its ``label``, its
    ``template`` index and its half-open word span. Matches are sorted by span.
    ``num_rare_words`` is the number of words used to index a long template.

    Null text is treated as empty and has no matches. If several templates match at the same
    position, all are reported. Duplicate rows are preserved, and each counts toward the IDF. Texts
    are never truncated, and empty input produces empty output. Existing columns with an output
    column's name are overwritten; other columns pass through.
    """
    hashes = split_alphanumeric_words(
        [template.text.encode() for template in templates]
    ).hashes()
    vocabulary = Vocabulary(np.unique(hashes))
    idf = inverse_document_frequencies(documents, vocabulary)
    patterns = [_CompiledTemplate(template, vocabulary, idf) for template in templates]
    index = share(
        documents.sparkSession, _LicenseIndex(patterns, vocabulary, num_rare_words)
    )
    return with_text_columns(
        documents,
        _RESULT_SCHEMA,
        lambda texts: index.value.scan(texts, slack, min_score),
        utf8(),
    )
