from collections import defaultdict
from itertools import accumulate

import pytest

from leadflow.llm import jobs
from leadflow.llm.mixing import (
    apply_mix,
    named_weights,
    round_robin_weights,
    schedule_mix,
)
from tests.llm.support import create_df, with_conflicting_columns, split_words
from tests.support import collect_dicts, collect_sorted_tuples

DOCS_WITH_SOURCE_SCHEMA = "doc_id long, text string, source string"


def test_schedule_matches_weighted_fair_queuing_regardless_of_partitioning(
    spark, no_broadcast
):
    sources = ["hot"] * 1500 + ["Zed"] * 20 + ["é"] * 300 + [None] * 180
    docs_df = create_df(
        spark,
        [(n, "w " * (1 + n % 19), source) for n, source in enumerate(sources)],
        DOCS_WITH_SOURCE_SCHEMA,
    )
    schedule = sorted(
        collect_dicts(schedule_mix(docs_df, round_robin_weights(1, 2, 3))),
        key=lambda row: row["start"],
    )

    budget = sum(row["size"] for row in schedule) // 3
    small_source_cap = sum(row["size"] for row in schedule if row["source"] == "Zed")
    unit_share = (budget - small_source_cap) / 6
    targets = {
        "Zed": small_source_cap,
        "hot": 2 * unit_share,
        "é": 3 * unit_share,
        None: unit_share,
    }
    second_source_cap = 3 * next(
        row["source_size"] for row in schedule if row["source"] == "é"
    )
    assert (
        targets["é"] > second_source_cap
    ), "resharing pushes a second source over its limit"
    targets |= {
        "é": second_source_cap,
        "hot": (budget - small_source_cap - second_source_cap) * 2 / 3,
        None: (budget - small_source_cap - second_source_cap) / 3,
    }
    assert {row["source"]: row["target"] for row in schedule} == pytest.approx(targets)

    scheduled_words = defaultdict(int)
    selected_words = defaultdict(int)
    for row in schedule:
        scheduled_words[row["source"]] += row["size"]
        selected_words[row["source"]] += row["size"] * row["taken"]
        assert row["finish"] == pytest.approx(
            scheduled_words[row["source"]] * budget / row["target"]
        )
    assert [row["start"] for row in schedule[1:]] == list(
        accumulate(row["size"] for row in schedule[:-1])
    )
    assert all(
        a["finish"] <= b["finish"] and a["taken"] >= b["taken"]
        for a, b in zip(schedule, schedule[1:])
    )
    assert selected_words == pytest.approx(targets, abs=19) and sum(
        selected_words.values()
    ) == pytest.approx(budget, abs=10)

    repartitioned_result = schedule_mix(
        docs_df.repartition(3), round_robin_weights(1, 2, 3)
    )
    assert collect_sorted_tuples(repartitioned_result, "start", "doc_id") == [
        (row["start"], row["doc_id"]) for row in schedule
    ]


def test_apply_mix_repeats_edge_case_rows_per_selected_epoch(spark):
    rows = [
        (1, "a b", "x"),
        (1, "a b", "x"),
        (None, "c", None),
        (2, None, "x"),
        (3, "", "x"),
        (4, "d", "unwanted"),
    ]
    docs_df = with_conflicting_columns(
        create_df(spark, [*rows, (5, "w " * 200_000, "x")], DOCS_WITH_SOURCE_SCHEMA),
        "epoch",
        "queue",
    )
    schedule_df = schedule_mix(
        docs_df, named_weights({"x": 1, None: 1}), budget=10**9, max_epochs=2
    )
    mixed_rows = collect_sorted_tuples(
        apply_mix(docs_df, schedule_df), "doc_id", "epoch", "key"
    )
    assert mixed_rows == [
        (n, epoch, "mine")
        for n, copies in ((None, 1), (1, 2), (5, 1))
        for epoch in sorted([0, 1] * copies)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_selects_nothing_from_corpus_without_words(spark, rows):
    assert collect_sorted_tuples(
        schedule_mix(
            create_df(spark, rows, DOCS_WITH_SOURCE_SCHEMA), round_robin_weights(1)
        ),
        "taken",
    ) == [(False,)] * 3 * len(rows)


def test_sample_corpus_mix_approximates_source_targets(spark, medium_dir, documents):
    mix = collect_dicts(jobs.source_mix(spark, medium_dir))
    word_counts = {doc["doc_id"]: len(split_words(doc["text"])) for doc in documents}
    assert {row["doc_id"]: row["size"] for row in mix} == word_counts
    for source in {row["source"] for row in mix}:
        source_rows = [row for row in mix if row["source"] == source]
        assert abs(
            sum(row["taken"] for row in source_rows) - source_rows[0]["target"]
        ) <= max(row["size"] for row in source_rows)
        assert all(row["taken"] <= 3 * row["size"] for row in source_rows)
