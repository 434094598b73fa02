"""Rule-based quality filtering: remove low-quality lines and reject documents that lose too much content."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    factorize,
    offsets_to_parent_indices,
    sums,
)
from leadflow.llm.rows import sanitize_text, with_struct_fields
from leadflow.llm.words import Words, split_words

SYMBOL = "[#*$%&|<>]"

# Per-word patterns: sentence-ending punctuation, consecutive symbols, and navigation menu separators.
_SENTENCE_END = r"""[.!?…؟।]["'”’»)\]]*$|[。！？]"""
_MARK_RUN = r"[!?#*$%&<>=~^_]{2,}"
_SEPARATOR = r"^[|¦>›»•·/\\]+$"

# Common website boilerplate, in lowercase.
BOILERPLATE_PHRASES = (
    "all rights reserved",
    "privacy policy",
    "terms of use",
    "terms of service",
    "cookie policy",
    "use cookies",
    "uses cookies",
    "enable javascript",
    "skip to content",
    "subscribe to our newsletter",
    "lorem ipsum",
    "tous droits réservés",
    "politique de confidentialité",
    "alle rechte vorbehalten",
    "datenschutzerklärung",
    "todos los derechos reservados",
    "política de privacidad",
)

_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "n_punctuation_lines long, n_navigation_lines long, n_boilerplate_lines long, "
    "lost_share double, base_failed boolean, kept boolean, clean_text string"
)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Line-level shares are fractions of the line's word count.

    A line fails the *punctuation* rule if it has no sentence ending, or if more than ``max_marked_share`` of its
    words contain consecutive symbols such as ``!!`` or ``###``. It is *navigation* if more than
    ``max_separator_share`` of its words are separators such as ``|``. It is *boilerplate* if it duplicates an
    earlier line in the document, or has at most ``max_notice_words`` words and contains one of ``phrases``.

    A document is rejected if its failed lines account for more than ``max_lost_share`` of its word characters.
    Before cleaning, it must also have at least ``min_words`` words, with at most ``max_repeat_share`` of them
    in trigrams that repeat within the document.
    """

    max_marked_share: float = 0.3
    max_separator_share: float = 0.2
    max_notice_words: int = 30
    phrases: tuple[str, ...] = BOILERPLATE_PHRASES
    max_lost_share: float = 0.4
    min_words: int = 50
    max_repeat_share: float = 0.5


def assess_quality(
    docs: DataFrame, rules: QualityRules = QualityRules(), *, text_col: str = "text"
) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and ``clean_text`` (the text without failed lines) to each document.

    Metrics are computed on the original text: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, the failed line count per rule, ``lost_share``, and ``base_failed`` (too short or too
    repetitive). They overwrite existing columns of the same name.

    A null text is treated as empty and therefore rejected. Lines with no words are never removed. Texts are
    never truncated, and rows are assessed independently, so duplicate rows get the same result. A share
    equal to its threshold passes. Empty input produces empty output.
    """

    @F.arrow_udf(_METRICS_SCHEMA)
    def assess(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk_slice in iter_chunk_slices(texts):
                yield _assess_batch(texts[chunk_slice], rules)

    return with_struct_fields(docs, assess(sanitize_text(text_col)))


def _assess_batch(texts: pa.Array, rules: QualityRules) -> pa.StructArray:
    lines_by_doc = pc.split_pattern(texts, "\n")
    lines = lines_by_doc.flatten()
    line_offsets = lengths_to_offsets(lines_by_doc.value_lengths().to_numpy())
    words = split_words(lines)
    word_offsets = words.bounds[line_offsets]
    has_word = np.diff(words.bounds) > 0

    is_duplicate = has_word & _flag_duplicates(
        factorize(lines) * len(texts) + offsets_to_parent_indices(line_offsets)
    )
    failures = {
        rule: has_word & failed
        for rule, failed in _flag_failed_lines(
            lines, words, is_duplicate, rules
        ).items()
    }
    is_removed = np.logical_or.reduce(list(failures.values()))

    line_chars = _sum_per_line(words, pc.utf8_length(words.vocabulary))
    n_words = np.diff(word_offsets)
    word_chars = sums(line_chars, line_offsets)
    n_repeat_words = sums(
        _flag_repeated_trigrams(words.codes, word_offsets), word_offsets
    )
    lost_share = sums(line_chars * is_removed, line_offsets) / np.maximum(word_chars, 1)
    base_failed = (n_words < rules.min_words) | (
        n_repeat_words > rules.max_repeat_share * n_words
    )
    clean_lines = to_list_array(
        lines.filter(~is_removed).cast(pa.string()),
        lengths_to_offsets(sums(~is_removed, line_offsets)),
    )
    return pa.record_batch(
        {
            "n_words": n_words,
            "word_chars": word_chars,
            "n_symbols": sums(
                _sum_per_line(
                    words, pc.count_substring_regex(words.vocabulary, SYMBOL)
                ),
                line_offsets,
            ),
            "n_dup_lines": sums(is_duplicate, line_offsets),
            "n_repeat_words": n_repeat_words,
            **{
                f"n_{rule}_lines": sums(failed, line_offsets)
                for rule, failed in failures.items()
            },
            "lost_share": lost_share,
            "base_failed": base_failed,
            "kept": ~base_failed & (lost_share <= rules.max_lost_share),
            "clean_text": pc.binary_join(clean_lines, "\n"),
        }
    ).to_struct_array()


def _flag_failed_lines(
    lines: pa.Array, words: Words, is_duplicate: np.ndarray, rules: QualityRules
) -> dict[str, np.ndarray]:
    def count_matches(pattern: str) -> np.ndarray:
        return _sum_per_line(words, pc.match_substring_regex(words.vocabulary, pattern))

    n_words = np.diff(words.bounds)
    is_short = n_words <= rules.max_notice_words
    lowercase_lines = pc.utf8_lower(lines.filter(is_short))
    has_boilerplate = np.zeros(len(lines), bool)
    for phrase in rules.phrases:
        has_boilerplate[is_short] |= np.asarray(
            pc.match_substring(lowercase_lines, phrase)
        )
    return {
        "punctuation": (count_matches(_SENTENCE_END) == 0)
        | (count_matches(_MARK_RUN) > rules.max_marked_share * n_words),
        "navigation": count_matches(_SEPARATOR) > rules.max_separator_share * n_words,
        "boilerplate": is_duplicate | has_boilerplate,
    }


def _sum_per_line(words: Words, vocab_values: pa.Array) -> np.ndarray:
    return sums(np.asarray(vocab_values)[words.codes], words.bounds)


def _flag_duplicates(values: np.ndarray) -> np.ndarray:
    is_duplicate = np.ones(len(values), bool)
    is_duplicate[np.unique(values, return_index=True)[1]] = False
    return is_duplicate


def _flag_repeated_trigrams(codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Flag words in trigrams that repeat within their document. Trigrams are factorized, not hashed."""
    doc_indices = offsets_to_parent_indices(offsets)
    base = len(codes) + len(offsets)
    starts = np.flatnonzero(doc_indices[:-2] == doc_indices[2:])
    trigram_ids = doc_indices[starts]
    for i in range(3):
        trigram_ids = factorize(trigram_ids * base + codes[starts + i])
    repeat_starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    flags = np.zeros(len(codes), bool)
    flags[repeat_starts[:, None] + np.arange(3)] = True
    return flags
