import random

from leadflow.llm import jobs
from leadflow.llm.line_dedup import dedup_lines
from tests.llm.support import (
    CONFLICTING_COLUMNS,
    create_df,
    with_conflicting_columns,
    split_words,
)
from tests.support import executed_plan, collect_sorted_tuples


def reference_line_dedup(rows):
    seen = set()
    for doc_id, text in sorted(rows):
        lines, removed_indices = text.split("\n"), set()
        for start, window in enumerate(zip(lines, lines[1:], lines[2:])):
            if window in seen and split_words(" ".join(window)):
                removed_indices |= {start, start + 1, start + 2}
            seen.add(window)
        yield doc_id, "\n".join(
            line for i, line in enumerate(lines) if i not in removed_indices
        ), len(removed_indices)


def test_removes_duplicate_windows_and_merges_spans(spark):
    texts = ["a b c d", "x a b c d y b c d", "a b", "a b c d", "p q r p q r"]
    result = dedup_lines(
        create_df(spark, [(n, text.replace(" ", "\n")) for n, text in enumerate(texts)])
    )
    assert collect_sorted_tuples(result) == [
        (0, "a\nb\nc\nd", 4, 0, []),
        (1, "x\ny", 9, 7, [(1, 4), (6, 8)]),
        (2, "a\nb", 2, 0, []),
        (3, "", 4, 4, [(0, 3)]),
        (4, "p\nq\nr", 6, 3, [(3, 5)]),
    ]
    assert "Python" not in executed_plan(result) and "Arrow" not in executed_plan(
        result
    )


def test_skewed_window_and_long_document_match_reference(spark, no_broadcast):
    rng = random.Random(1)
    rows = [
        (n, "\n".join(rng.choices("abcdefghijklmnop ", k=rng.randrange(9))))
        for n in range(4000)
    ]
    rows += [(n, f"{n}\nhot\nhot line\nhot end") for n in range(4000, 6000)]
    rows.append((-1, "\n".join(str(rng.randrange(40)) for _ in range(60_000))))
    assert collect_sorted_tuples(
        dedup_lines(create_df(spark, rows)), "doc_id", "text", "n_removed_lines"
    ) == list(reference_line_dedup(rows))


def test_handles_nulls_duplicate_rows_and_conflicting_columns(spark):
    rows = [
        (None, "a\nb\nc"),
        (1, None),
        (2, ""),
        (3, "\n\n\n\n"),
        (4, "a\nb\nc"),
        (4, "a\nb\nc"),
    ]
    result = dedup_lines(with_conflicting_columns(create_df(spark, rows), "N_LINES"))
    assert result.columns == [
        "doc_id",
        "text",
        *CONFLICTING_COLUMNS,
        "n_lines",
        "n_removed_lines",
        "removed_spans",
    ]
    assert collect_sorted_tuples(result, "doc_id", "text", "lines") == [
        (*row, "mine") for row in [(None, ""), *rows[1:]]
    ]
    assert dedup_lines(create_df(spark, [])).isEmpty()


def test_sample_corpus_matches_reference(spark, medium_dir, documents):
    expected = list(
        reference_line_dedup((doc["doc_id"], doc["text"]) for doc in documents)
    )
    assert any(n_removed for _, _, n_removed in expected)
    assert (
        collect_sorted_tuples(
            jobs.deduplicate_document_lines(spark, medium_dir),
            "doc_id",
            "text",
            "n_removed_lines",
        )
        == expected
    )
