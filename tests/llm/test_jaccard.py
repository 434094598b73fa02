import itertools
import random
import string
from fractions import Fraction
from unittest import mock

import pytest

from leadflow.llm import jobs, linking
from leadflow.llm.jaccard import (
    choose_size_boundary,
    drop_near_duplicates,
    jaccard_join,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    create_df,
    reference_connected_components,
    random_words,
    with_conflicting_columns,
    split_words,
)
from tests.support import collect_sorted_tuples

COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")
ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force_jaccard_components(rows, shingle_size=5, threshold=Fraction(4, 5)):
    shingle_sets = {}
    for doc_id, text in rows:
        words = split_words((text or "").translate(ASCII_LOWERCASE_TABLE))
        shingle_sets[doc_id] = {
            tuple(words[n : n + shingle_size])
            for n in range(max(len(words) - shingle_size + 1, bool(words)))
        }
    edges = [
        (left_id, right_id)
        for (left_id, a), (right_id, b) in itertools.combinations(
            shingle_sets.items(), 2
        )
        if not a.isdisjoint(b) and len(a & b) >= threshold * len(a | b)
    ]
    components = reference_connected_components(shingle_sets, edges)
    return [
        (doc_id, len(shingle_sets[doc_id]), *components[doc_id])
        for doc_id in sorted(shingle_sets)
    ]


def make_near_duplicate_docs():
    """Build near-duplicates above and below the threshold, a chain, a shared passage and a text repeated in 1/3 of rows."""
    rng, texts = random.Random(2), []
    for seed, (length, num_copies) in enumerate(
        [(12, 10), (60, 60), (150, 80), (4000, 4)]
    ):
        for _ in range(num_copies):
            words = random_words(seed, length)
            for _ in range(rng.randrange(2 + length // 40)):
                words[rng.randrange(length)] = rng.choice("abc")
            texts.append(words)
    texts += [random_words(10, 400)[start : start + 100] for start in range(0, 300, 9)]
    texts += [random_words(11, 100) + random_words(100 + n, n) for n in range(40)]
    texts += [random_words(12, 30)] * (len(texts) // 2)
    rng.shuffle(texts)
    return list(
        enumerate(
            [
                *map(" ".join, texts),
                *EDGE_CASE_TEXTS,
                *EDGE_CASE_TEXTS,
                "One TWO",
                "one  two",
                "É",
                "é",
            ]
        )
    )


@pytest.mark.parametrize("boundary", [None, 0, 8, 10**6])
def test_matches_brute_force_for_any_size_boundary(spark, boundary):
    result = jaccard_join(
        create_df(spark, make_near_duplicate_docs()).repartition(3),
        boundary=boundary,
        block_nodes=16,
    )
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force_jaccard_components(
        make_near_duplicate_docs()
    )


@pytest.mark.parametrize("boundary", [0, 10**6])
def test_components_are_unchanged_without_link_counts(
    spark, no_broadcast, monkeypatch, boundary
):
    monkeypatch.setattr(linking, "SAMPLE_ONE_IN", 2)
    monkeypatch.setattr(linking, "STRIP_ENTRIES", 4)
    result = jaccard_join(
        create_df(spark, make_near_duplicate_docs()),
        boundary=boundary,
        count_links=False,
        block_nodes=4,
    )
    assert collect_sorted_tuples(result, "doc_id", "component_id") == [
        (doc_id, component_id)
        for doc_id, _, _, component_id in brute_force_jaccard_components(
            make_near_duplicate_docs()
        )
    ]


def test_deduplicating_large_cluster_uses_few_tiles_per_document(spark):
    def make_near_duplicate(doc_id):
        words = random_words(0, 400)
        words[doc_id % 400], words[doc_id * 7 % 397] = "changed", "too"
        return doc_id, " ".join(words)

    def verify_tiles_spy(nodes, partners, comparison):
        assignment_counts.append(partners.count())
        return verify_tiles(nodes, partners, comparison)

    assignment_counts = []
    verify_tiles = linking.verify_tiles
    with mock.patch.object(linking, "verify_tiles", verify_tiles_spy):
        deduplicated = drop_near_duplicates(
            create_df(spark, map(make_near_duplicate, range(2000))), block_nodes=16
        )
    # Counting links would assign each document to about 2000 / 16 tiles.
    assert (
        collect_sorted_tuples(deduplicated, "doc_id") == [(0,)]
        and sum(assignment_counts) < 10 * 2000
    )


def test_unigrams_with_custom_threshold_match_brute_force(spark, no_broadcast):
    rng = random.Random(3)
    rows = [
        (doc_id, " ".join(rng.choices(string.ascii_lowercase, k=rng.randrange(12))))
        for doc_id in range(300)
    ]
    result = jaccard_join(create_df(spark, rows), threshold=0.6, words=1, boundary=4)
    assert collect_sorted_tuples(result, *COLUMNS) == brute_force_jaccard_components(
        rows, 1, Fraction(3, 5)
    )


def test_drop_near_duplicates_keeps_one_row_per_component(spark):
    words = random_words(1, 15)
    near_duplicate = " ".join(words[:12])
    original = " ".join(words[:14])
    long_text = " ".join(random_words(2, 600_000))
    rows = [
        (None, original),
        (5, original),
        (2, near_duplicate),
        (2, near_duplicate),
        (None, "alone"),
        (7, None),
        (8, None),
    ]
    deduplicated = drop_near_duplicates(
        with_conflicting_columns(
            create_df(spark, [*rows, (11, long_text), (10, long_text + " more")]),
            "kept",
        )
    )
    assert collect_sorted_tuples(deduplicated, "doc_id", "kept") == [
        (doc_id, "mine") for doc_id in (None, 2, 7, 8, 10)
    ]


def test_empty_input_returns_no_rows(spark):
    assert jaccard_join(create_df(spark, [])).isEmpty()


def test_size_boundary_enumerates_small_frequent_sets_and_scans_large_sets(spark):
    def make_set_row(block, elements):
        weighted = [
            {"element": element, "weight": 1, "rest": len(elements) - n}
            for n, element in enumerate(elements)
        ]
        return block, len(elements) * 4 // 5, weighted

    rows = [make_set_row(block, range(4)) for block in range(400)] + [
        make_set_row(block, range(100, 300)) for block in range(3)
    ]
    sets_df = create_df(
        spark,
        rows,
        "block long, need long, elements array<struct<element long, weight int, rest int>>",
    )
    assert choose_size_boundary(sets_df) == 4


def test_jaccard_groups_matches_brute_force_on_sample_corpus(
    spark, medium_dir, documents
):
    expected = brute_force_jaccard_components(
        (doc["doc_id"], doc["text"]) for doc in documents
    )
    assert (
        collect_sorted_tuples(jobs.jaccard_groups(spark, medium_dir), *COLUMNS)
        == expected
    )
