import math

import numpy as np
import pytest

from leadflow.llm import jobs, linking
from leadflow.llm.lattice import NEIGHBORS, LatticeIndex, link_embeddings, nearest_e8
from tests.llm.support import (
    create_df,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import settings, collect_sorted_tuples

VECTORS_SCHEMA = "vec_id long, embedding array<double>"


def l2_normalize(vectors):
    return vectors / np.linalg.norm(vectors, axis=-1, keepdims=True)


def make_pairs_with_cosine(cosine, count, seed=0):
    base, noise = l2_normalize(np.random.default_rng(seed).normal(size=(2, count, 64)))
    orthogonal = l2_normalize(noise - (noise * base).sum(axis=1, keepdims=True) * base)
    return base, cosine * base + math.sqrt(1 - cosine**2) * orthogonal


def test_nearest_e8_returns_nearest_lattice_point():
    points = np.random.default_rng(0).normal(size=(2000, 8)) * 3
    nearest = nearest_e8(points)
    assert (
        len(NEIGHBORS) == 240
        and (nearest.sum(axis=1) % 2 == 0).all()
        and (np.ptp(nearest % 1, axis=1) == 0).all()
    )
    assert ((points - nearest) @ NEIGHBORS.T <= 1 + 1e-9).all()


@pytest.mark.parametrize("rows", [500, 10**5, 10**9])
def test_planned_index_maintains_recall_across_table_sizes(rows):
    index = LatticeIndex.planned(rows, 0.9, 0.98)
    left_cells, right_cells = map(index.cells, make_pairs_with_cosine(0.9, 1000))
    assert (left_cells == right_cells[:, :, :1]).any(axis=(1, 2)).mean() >= 0.95


def test_high_recall_above_threshold_and_no_links_below(spark):
    vectors = np.vstack(
        [
            *make_pairs_with_cosine(0.9001, 1000),
            *make_pairs_with_cosine(0.8999, 1000, seed=1),
        ]
    )
    _, link_counts = zip(
        *collect_sorted_tuples(
            link_embeddings(create_df(spark, enumerate(vectors), VECTORS_SCHEMA)),
            "vec_id",
            "n_links",
        )
    )
    assert (
        np.mean(link_counts[:2000]) >= 0.97
        and max(link_counts) == 1
        and not any(link_counts[2000:])
    )


def test_large_clusters_and_chain_match_brute_force(spark, no_broadcast):
    rng = np.random.default_rng(2)
    centers = l2_normalize(rng.normal(size=(4, 64)))
    angles = np.linspace(0, 2, 8)[:, None]
    chain = np.cos(angles) * np.eye(64)[0] + np.sin(angles) * np.eye(64)[1]
    near_duplicates = centers[0] + 0.015 * rng.normal(size=(300, 64))
    exact_duplicates = np.tile(centers[1], (300, 1))
    vectors = rng.permutation(
        np.vstack(
            [
                near_duplicates,
                exact_duplicates,
                5 * centers,
                chain,
                rng.normal(size=(300, 64)),
            ]
        )
    )
    edges = np.argwhere(
        np.triu(l2_normalize(vectors) @ l2_normalize(vectors).T >= 0.9, 1)
    ).tolist()
    components = reference_connected_components(range(len(vectors)), edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        result = link_embeddings(
            create_df(spark, enumerate(vectors), VECTORS_SCHEMA), block_nodes=32
        )
    assert collect_sorted_tuples(result) == [
        (n, count, min_id, n == min_id) for n, (count, min_id) in components.items()
    ]


def test_splitting_hot_keys_preserves_links_in_dense_cluster(spark, monkeypatch):
    rng = np.random.default_rng(3)
    dense_cluster = l2_normalize(rng.normal(size=64)) + 0.055 * rng.normal(
        size=(500, 64)
    )
    vectors_df = create_df(
        spark,
        enumerate(np.vstack([dense_cluster, rng.normal(size=(1000, 64))])),
        VECTORS_SCHEMA,
    )
    expected = collect_sorted_tuples(link_embeddings(vectors_df, block_nodes=2))
    monkeypatch.setattr(linking, "STRIP_ENTRIES", 30)
    assert collect_sorted_tuples(
        link_embeddings(vectors_df, block_nodes=2)
    ) == expected and any(n_links for _, n_links, *_ in expected)


def test_zero_and_invalid_vectors_are_not_linked(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [math.inf, 1.0],
    ] * 2
    valid_rows = [
        (None, [1.0, 1.0]),
        (20, [1e300, 1e300]),
        (20, [1e300, 1e300]),
        (21, [1.0, 1.0, 0.0]),
        (22, [-1.0, -1.0]),
    ]
    result = link_embeddings(
        with_conflicting_columns(
            create_df(
                spark, [*enumerate(invalid_vectors), *valid_rows], VECTORS_SCHEMA
            ),
            "vector",
            "kept",
        )
    )
    singletons = [(n, 0, n, True) for n in (*range(len(invalid_vectors)), 21, 22)]
    assert set(collect_sorted_tuples(result)) == {
        *singletons,
        (None, 2, 20, False),
        (20, 2, 20, False),
        (20, 2, 20, True),
    }


def test_embedding_groups_flags_all_rows_with_kept_id(spark, out):
    rows = [(1, [1.0, 0.0]), (1, [1.0, 0.0]), (2, [2.0, 0.0])]
    create_df(spark, rows, VECTORS_SCHEMA).write.parquet(f"{out}/embeddings.parquet")
    assert collect_sorted_tuples(jobs.embedding_groups(spark, out)) == [
        (1, 2, 1, True),
        (1, 2, 1, True),
        (2, 2, 1, False),
    ]


def test_empty_input_returns_no_rows(spark):
    assert link_embeddings(create_df(spark, [], VECTORS_SCHEMA)).isEmpty()
