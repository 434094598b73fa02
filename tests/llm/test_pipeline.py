from collections import Counter

import pyarrow as pa
import pyarrow.parquet as pq

import corpus_pipeline
from tests.llm.support import create_df, random_words, with_conflicting_columns
from tests.support import run_with_shuffle_loss, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def random_sentence(seed, n_words=60):
    return " ".join(random_words(seed, n_words)) + "."


def test_each_stage_processes_previous_stage_output(spark, tmp_path):
    passage = "\n".join(random_sentence(seed, 20) for seed in range(3))
    rows = [
        (None, None, None),
        (1, "Too short.", "a"),
        (2, f"Home | Shop | Contact\n{passage}", "a"),
        (3, passage, "a"),
        (4, f"{passage}\n{random_sentence(4)}", "a"),
        (5, random_sentence(5), "a"),
        (6, random_sentence(5) + " Indeed.", "b"),
        (7, random_sentence(7), "a"),
        (8, random_sentence(8), "b"),
        (8, random_sentence(8), "b"),
        (9, random_sentence(9), "b"),
    ]
    docs_df = create_df(
        spark,
        [(n, text, None, source, None) for n, text, source in rows],
        DOCUMENTS_SCHEMA,
    )
    docs_df = with_conflicting_columns(docs_df, "kept", "others", "n_lines", "epoch")
    results = [docs_df]
    for name, stage in corpus_pipeline.STAGES:
        assert results[-1].dtypes == docs_df.dtypes
        stage(spark, results[-1], str(tmp_path)).write.parquet(str(tmp_path / name))
        results.append(spark.read.parquet(str(tmp_path / name)))

    _, cleaned_df, line_deduped_df, doc_deduped_df, mixed_df, encoded_df = results
    assert collect_sorted_tuples(cleaned_df, "doc_id", "text", "kept")[:2] == [
        (2, passage, "mine"),
        (3, passage, "mine"),
    ]
    assert collect_sorted_tuples(line_deduped_df, "doc_id", "n_chars")[:2] == [
        (2, len(passage)),
        (4, len(random_sentence(4))),
    ]
    assert [n for (n,) in collect_sorted_tuples(doc_deduped_df, "doc_id")] == [
        2,
        4,
        5,
        7,
        8,
        9,
    ]
    assert Counter(collect_sorted_tuples(mixed_df, "source")) == {("a",): 2, ("b",): 4}
    assert collect_sorted_tuples(encoded_df, "doc_id", "round_trips") == [
        (n, True) for (n,) in collect_sorted_tuples(mixed_df, "doc_id")
    ]


def test_empty_corpus_returns_no_rows(spark, small_dir, tmp_path):
    schema = pq.read_schema(f"{small_dir}/documents.parquet")
    pq.write_table(pa.Table.from_pylist([], schema), tmp_path / "documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()


def test_tokens_are_unchanged_after_shuffle_loss(spark, small_dir):
    recovered_rows = collect_sorted_tuples(
        run_with_shuffle_loss(spark, corpus_pipeline.run, small_dir, pause=2)
    )
    assert recovered_rows and recovered_rows == collect_sorted_tuples(
        corpus_pipeline.run(spark, small_dir)
    )
