import random
import zlib

import pytest

from leadflow.llm import jobs
from leadflow.llm.language import (
    SEGMENT_BYTES,
    CrossParser,
    split_segments,
    identify_language,
    sample_references,
)
from tests.llm.support import create_df, with_conflicting_columns
from tests.support import collect_dicts, collect_sorted_tuples

LABELLED_TEXT_SCHEMA = "text string, lang string"


def brute_force_phrase_count(text, reference):
    count = start = 0
    while start < len(text):
        stop = start + 1
        while stop < len(text) and text[start : stop + 1] in reference:
            stop += 1
        count, start = count + 1, stop
    return count


@pytest.mark.parametrize("length", [1, 2, 30, 3000])
def test_phrase_counts_match_brute_force(length):
    rng = random.Random(length)
    reference = bytes(rng.choices(b"abc ", k=length))
    texts = [
        bytes(rng.choices(b"abc z", (9, 9, 9, 3, 1), k=size))
        for size in (1, 7, SEGMENT_BYTES, 1500)
    ]
    texts += [b"", reference, reference[:7] * 1000]
    phrase_counts = CrossParser(reference).count_phrases(*split_segments(texts))
    assert phrase_counts.tolist() == [
        brute_force_phrase_count(text, reference) for text in texts
    ]


def test_phrase_count_is_exact_when_segment_parses_never_synchronize():
    assert CrossParser(b"a" * 7).count_phrases(
        *split_segments([b"a" * 70_000, b"a" * 70_001])
    ).tolist() == [10000, 10001]


def test_handles_non_alphabetic_text_ties_and_long_text(spark):
    labelled_rows = [
        ("abab baba", "ab"),
        ("cdcd dcdc", "cd"),
        ("efef", None),
        (None, "xx"),
        ("123", "yy"),
    ] * 2
    references = sample_references(
        with_conflicting_columns(
            create_df(spark, labelled_rows, LABELLED_TEXT_SCHEMA), "place"
        )
    )
    assert references == {"ab": b" abab baba ", "cd": b" cdcd dcdc "}

    texts = [None, "", "12 + 3!", "DCDC!!", "中", "abab " * 1000 + "cdcd " * 500_000]
    result = identify_language(
        with_conflicting_columns(create_df(spark, enumerate(texts)), "score"),
        references,
    )
    _, langs, scores = zip(
        *collect_sorted_tuples(result, "doc_id", "lang_pred", "score")
    )
    assert langs == ("und", "und", "und", "cd", "ab", "cd")
    assert scores == pytest.approx([0, 0, 0, 1, 0.5, 1], abs=0.01)


def test_handles_empty_references_and_empty_input(spark):
    references = sample_references(create_df(spark, [], LABELLED_TEXT_SCHEMA))
    assert collect_sorted_tuples(
        identify_language(create_df(spark, [(None, "word")]), references)
    ) == [(None, "word", "und", 0.0)]
    assert identify_language(create_df(spark, []), {"ab": b"ab"}).isEmpty()


def test_references_are_size_bounded_and_independent_of_partitioning(spark, medium_dir):
    docs = jobs.read_table(spark, medium_dir, "documents")
    references = sample_references(docs, rows_per_language=20, reference_bytes=8192)
    assert len(references) == 4 and 4096 < sum(map(len, references.values())) <= 8192
    assert references == sample_references(
        docs.repartition(5), rows_per_language=20, reference_bytes=8192
    )


def test_accuracy_on_held_out_documents(spark, medium_dir, documents):
    predictions = {
        row["doc_id"]: row
        for row in collect_dicts(jobs.predict_document_languages(spark, medium_dir))
    }
    held_out = [
        doc for doc in documents if zlib.crc32(str(doc["doc_id"]).encode()) % 5 == 0
    ]
    assert {doc["doc_id"] for doc in held_out} == {
        doc_id for doc_id, row in predictions.items() if row["held_out"]
    }
    assert sum(
        predictions[doc["doc_id"]]["lang_pred"] == doc["lang"] for doc in held_out
    ) >= 0.98 * len(held_out)
