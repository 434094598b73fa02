"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split, from left to right, into the longest phrases that occur in a language's reference text.
The phrase count times the logarithm of the reference length estimates the cross-entropy, and the language with
the lowest estimate is predicted. A suffix automaton of the reference finds each longest match in one step per byte.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.computed import with_column_no_pushdown
from leadflow.llm.batches import (
    WorkerLocal,
    lengths_to_offsets,
    iter_chunk_slices,
    sums,
)
from leadflow.llm.rows import sanitize_text, with_struct_fields
from leadflow.operators.skew import top_n_per_key, skew_join
from leadflow.sources.scratch import materialize

UNDETERMINED = "und"

# Texts are split into segments for vectorized parsing. Neither of these two lengths affects the phrase counts.
SEGMENT_BYTES = 512
LEAD_IN_BYTES = 64

PASSAGE_BYTES = 128

_LETTER = r"\p{L}"


def sample_references(
    labelled_docs: DataFrame,
    *,
    rows_per_language: int = 1000,
    reference_bytes: int = 2**18,
    text_col: str = "text",
    lang_col: str = "lang",
) -> dict[str, bytes]:
    """Train a model, consisting of one reference text per language, on a bounded sample of the labelled rows.

    Up to ``rows_per_language`` distinct texts are sampled by hash and split into passages. The ``reference_bytes``
    budget is divided equally among the languages, with at least one passage each, and filled with distinct
    passages sampled by hash. Rows with no label or no letters are skipped, and empty input produces an empty model.
    """
    docs = labelled_docs.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text")
    )
    docs = docs.filter(F.col("lang").isNotNull() & F.col("text").rlike(_LETTER))
    language_counts = materialize(
        docs.groupBy("lang").agg(F.approx_count_distinct("text").alias("texts"))
    )
    passages_per_language = max(
        reference_bytes // PASSAGE_BYTES // max(language_counts.count(), 1), 1
    )

    def sample_by_hash(df: DataFrame, column: str, count: int) -> DataFrame:
        return top_n_per_key(df, ["lang"], [F.xxhash64(column), column], count, "place")

    # Only the texts with the lowest hashes can be sampled, so filter out the rest before the shuffle.
    expected_rank = (F.xxhash64("text") / 2.0**64 + 0.5) * F.col("texts")
    candidates = skew_join(docs, language_counts, "lang", row_id="text").filter(
        expected_rank <= 1.5 * rows_per_language + 30
    )
    sampled_docs = sample_by_hash(
        candidates.select("lang", "text").distinct(), "text", rows_per_language
    )
    passages = (
        with_column_no_pushdown(sampled_docs, "letters", _letters("text"))
        .withColumn(
            "start",
            F.explode(F.sequence(F.lit(1), F.length("letters"), F.lit(PASSAGE_BYTES))),
        )
        .select(
            "lang",
            F.substring("letters", F.col("start"), PASSAGE_BYTES).alias("passage"),
        )
        .distinct()
    )
    references = defaultdict(bytes)
    for lang, passage, _ in sorted(
        sample_by_hash(passages, "passage", passages_per_language).collect()
    ):
        references[lang] += passage
    return dict(references)


def identify_language(
    docs: DataFrame, references: Mapping[str, bytes], *, text_col: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its confidence ``score`` from 0 to 1, a softmax over the negated phrase counts.

    Texts are lowercased, reduced to their letters and parsed without truncation. A text that is null or has no
    letters gets ``und`` with score 0, as does every text if the model is empty. Ties go to the first language in
    code point order. Rows are classified independently, empty input produces empty output, and existing columns
    with the same names are overwritten.
    """
    labels = np.array([*sorted(references), UNDETERMINED])
    parsers = WorkerLocal(
        docs.sparkSession,
        _build_parsers,
        [references[lang] for lang in sorted(references)],
    )

    def classify_batch(texts: list[bytes | None]) -> pa.StructArray:
        label_idx = np.full(len(texts), -1)
        scores = np.zeros(len(texts))
        non_null_idx = np.flatnonzero([text is not None for text in texts])
        if len(non_null_idx) and parsers.get():
            segments, offsets = split_segments([texts[row] for row in non_null_idx])
            bits = np.array(
                [
                    parser.count_phrases(segments, offsets) * parser.phrase_bits
                    for parser in parsers.get()
                ]
            )
            normalized_counts = bits / np.mean(
                [parser.phrase_bits for parser in parsers.get()]
            )
            label_idx[non_null_idx] = normalized_counts.argmin(axis=0)
            scores[non_null_idx] = 1 / np.exp(
                normalized_counts.min(axis=0) - normalized_counts
            ).sum(axis=0)
        return pa.record_batch(
            {"lang_pred": labels[label_idx].tolist(), "score": scores}
        ).to_struct_array()

    @F.arrow_udf("lang_pred string, score double")
    def identify(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for chunk in iter_chunk_slices(texts):
                yield classify_batch(texts[chunk].to_pylist())

    return with_struct_fields(
        docs, identify(F.when(F.col(text_col).rlike(_LETTER), _letters(text_col)))
    )


class CrossParser:
    """A reference text's suffix automaton as a dense transition table, where a mismatch starts the next phrase."""

    def __init__(self, reference: bytes):
        self.phrase_bits = np.log2(len(reference) + 1)
        # Column 0 is reserved for padding and column 1 for bytes that do not occur in the reference.
        alphabet = sorted(set(reference) - {0})
        self._columns = np.ones(256, np.int32)
        self._columns[[0, *alphabet]] = [0, *range(2, len(alphabet) + 2)]

        automaton = build_suffix_automaton(self._columns[list(reference)].tolist())
        table = np.zeros((len(automaton), len(alphabet) + 2), np.int32)
        for state, transitions in enumerate(automaton):
            table[state, list(transitions)] = list(transitions.values())

        # Copy the states reached by a phrase's first byte to the top rows, so a low state id signals a new phrase.
        self._width = width = table.shape[1]
        phrase_start_rows = table[table[0]]
        phrase_start_rows[:2] = 0
        table = np.vstack([phrase_start_rows, table])
        self._table = (
            np.where(table > 0, table + width, np.arange(width, dtype=np.int32)) * width
        ).ravel()

    def count_phrases(self, segments: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Count the phrases in each text from ``split_segments``. A byte missing from the reference is one phrase.

        Parses that start at different positions converge quickly, so each segment's start state is guessed
        from the bytes just before it, and only segments with a wrong guess are reparsed.
        """
        is_continuation = np.ones(offsets[-1] + 1, bool)
        is_continuation[offsets] = False
        guessed_states, _ = self._parse_all(
            segments[-LEAD_IN_BYTES:], np.zeros(offsets[-1], np.int32)
        )
        start_states = np.roll(guessed_states, 1) * is_continuation[:-1]
        end_states, phrase_counts = self._parse_all(segments, start_states)
        for idx in np.flatnonzero(
            is_continuation[:-1] & (start_states != np.roll(end_states, 1))
        ):
            while is_continuation[idx] and start_states[idx] != end_states[idx - 1]:
                start_states[idx] = end_states[idx - 1]
                end_states[idx], phrase_counts[idx] = self._parse_one(
                    segments[:, idx], int(start_states[idx])
                )
                idx += 1
        return sums(phrase_counts - (segments == 0).sum(axis=0), offsets)

    def _parse_all(
        self, segments: np.ndarray, states: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each segment's final state and the number of phrases that start in it."""
        phrase_counts = np.zeros_like(states)
        for symbols in segments:
            states = self._table.take(states + self._columns.take(symbols))
            phrase_counts += states < self._width**2
        return states, phrase_counts

    def _parse_one(self, segment: np.ndarray, state: int) -> tuple[int, int]:
        table = self._table.data
        phrase_start_limit = self._width**2
        phrase_count = 0
        for column in self._columns.take(segment).tolist():
            state = table[state + column]
            phrase_count += state < phrase_start_limit
        return state, phrase_count


def build_suffix_automaton(text: list[int]) -> list[dict[int, int]]:
    """Return each state's transitions in the minimal automaton matching all substrings (Blumer et al., 1985)."""
    transitions = [{}]
    suffix_links = [-1]
    max_lengths = [0]
    last = 0

    def add_state(
        state_transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        transitions.append(state_transitions)
        suffix_links.append(suffix_link)
        max_lengths.append(length)
        return len(transitions) - 1

    for symbol in text:
        state = last
        last = add_state({}, 0, max_lengths[last] + 1)
        while state >= 0 and symbol not in transitions[state]:
            transitions[state][symbol] = last
            state = suffix_links[state]
        if state >= 0:
            suffix_links[last] = target = transitions[state][symbol]
            if max_lengths[target] > max_lengths[state] + 1:
                suffix_links[target] = suffix_links[last] = add_state(
                    dict(transitions[target]),
                    suffix_links[target],
                    max_lengths[state] + 1,
                )
                while state >= 0 and transitions[state][symbol] == target:
                    transitions[state][symbol] = suffix_links[last]
                    state = suffix_links[state]
    return transitions


def split_segments(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Split texts into zero-padded segments. Return a matrix with one column per segment, and each text's offsets."""
    counts = [-(-len(text) // SEGMENT_BYTES) for text in texts]
    padded = b"".join(
        text.ljust(count * SEGMENT_BYTES, b"\0") for text, count in zip(texts, counts)
    )
    return np.frombuffer(padded, np.uint8).reshape(
        -1, SEGMENT_BYTES
    ).T.copy(), lengths_to_offsets(counts)


def _build_parsers(references: list[bytes]) -> list[CrossParser]:
    return [CrossParser(reference) for reference in references]


def _letters(text_col: str) -> Column:
    """Normalize the text to lowercase UTF-8 letters, with a single space around each run of letters."""
    padded = F.concat(F.lit(" "), F.lower(sanitize_text(text_col)), F.lit(" "))
    return F.regexp_replace(padded, r"[^\p{L}\p{M}]+", " ").cast("binary")
