from collections import Counter

from leadflow.llm import jobs
from leadflow.llm.quality import assess_quality
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import read_rows, collect_sorted_tuples

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def test_removes_low_quality_lines_and_rejects_heavily_filtered_documents(spark):
    good_line = " ".join(random_words(1, 60)) + "."
    bad_lines = [
        "Home | News | About us.",
        "Read more",
        "BUY!! NOW!! today.",
        "We use cookies.",
        "Thanks.",
        "Thanks.",
    ]
    texts = [
        "\n".join([*bad_lines, "", good_line]),
        good_line + "\n" + " | ".join(random_words(2, 60)) + ".",
        good_line + " see page 4",
    ]
    result = assess_quality(create_df(spark, enumerate(texts)))
    line_count_columns = (
        "n_punctuation_lines",
        "n_navigation_lines",
        "n_boilerplate_lines",
    )
    assert collect_sorted_tuples(
        result, "doc_id", *line_count_columns, "base_failed", "kept", "clean_text"
    ) == [
        (0, 2, 1, 2, False, True, f"Thanks.\n\n{good_line}"),
        (1, 0, 1, 0, False, False, good_line),
        (2, 0, 0, 0, False, True, texts[2]),
    ]


def test_metrics_match_reference_for_edge_cases_and_boundaries(spark):
    boundary_texts = [
        " ".join(words)
        for words in (
            random_words(1, 49),
            random_words(1, 50),
            random_words(1, 15) * 2 + random_words(2, 30),
        )
    ]
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                *boundary_texts,
                "a a a a\n\n\na a a a",
                " ".join(random_words(3, 400_000)),
            ]
        ),
        (3, "x"),
    ]
    result = assess_quality(
        with_conflicting_columns(create_df(spark, rows), "kept", "n_words")
    )
    assert collect_sorted_tuples(result, *BASE_COLUMNS) == sorted(
        reference_quality_metrics(*row) for row in rows
    )
    assert (
        result.columns.count("kept") == 1
        and assess_quality(create_df(spark, [])).isEmpty()
    )


def test_sample_corpus_matches_reference_metrics_and_labels(
    spark, medium_dir, documents
):
    assessments = collect_sorted_tuples(
        jobs.assess_document_quality(spark, medium_dir), *BASE_COLUMNS, "kept"
    )
    assert [row[:-1] for row in assessments] == sorted(
        reference_quality_metrics(doc["doc_id"], doc["text"]) for doc in documents
    )
    quality_by_id = {
        label["doc_id"]: label["quality"] for label in read_rows(medium_dir, "labels")
    }
    confusion_matrix = Counter(
        (quality_by_id[row[0]], row[-1])
        for row in assessments
        if row[0] in quality_by_id and not row[-2]
    )
    assert (
        confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
        and confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
    )
