"""Near-duplicate embedding detection using E8 lattice LSH (Jégou, Amsaleg, Schmid and Gros, 2008).

Each hash table randomly projects the unit vectors onto one or more groups of eight coordinates, and quantizes each
group to the nearest point of E8, the densest packing in eight dimensions. A vector is indexed in that cell, and also
probes the neighbouring cells with the closest boundaries. Its candidates are the vectors indexed in those cells.

Postings store a sign-bit sketch instead of the vector, which filters out nearly all random collisions. Full
vectors are shuffled only for the remaining candidates, which are verified by exact cosine similarity.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm import linking
from leadflow.llm.batches import to_list_array, flatten_list_array
from leadflow.llm.linking import BLOCK_NODES, Comparison
from leadflow.llm.rows import with_struct_fields
from leadflow.sources.scratch import materialize, scratch_space

# The 240 shortest vectors of E8: the offsets from a lattice point to the cells that share a facet with its own.
NEIGHBORS = np.array(
    [point for point in itertools.product((-1, 0, 1), repeat=8) if point.count(0) == 6]
    + [
        point
        for point in itertools.product((-0.5, 0.5), repeat=8)
        if point.count(0.5) % 2 == 0
    ]
)

SKETCH_WORDS = 4
# Allowed Hamming distance between sketches, in standard deviations above the mean for a pair at the threshold.
_SKETCH_MARGIN = 5
_BATCH_ROWS = 1024
_TRIAL_PAIRS = 4000


@dataclass(frozen=True)
class LatticeIndex:
    """LSH index of ``tables`` tables, each with ``groups`` lattices at scale ``width`` and ``probes`` extra probes."""

    tables: int
    groups: int
    width: float
    probes: int
    seed: int = 0

    @classmethod
    def planned(
        cls,
        num_rows: int,
        threshold: float,
        recall: float,
        *,
        rows_per_cell: int = 48,
        probes: int = 8,
        seed: int = 0,
    ) -> LatticeIndex:
        """Build an index with about ``rows_per_cell`` unrelated vectors per cell and enough tables for ``recall``.

        For any data, the projections of two unit vectors are normal variables whose correlation is their cosine
        similarity. The recall of a single table at the threshold is therefore estimated by simulating such variables.
        """
        collision_prob = min(rows_per_cell / max(num_rows, 1), 0.05)
        distance = min(math.sqrt(2 - 2 * threshold), 0.75)
        for groups in itertools.count(1):
            # In a single lattice, two unrelated vectors collide with probability (width^2 / (4 * pi))^4.
            width = math.sqrt(4 * math.pi) * collision_prob ** (1 / (8 * groups))
            if width >= 3 * distance:
                break
        single_table = cls(1, groups, width, probes, seed)
        left, noise = np.random.default_rng(seed).standard_normal(
            (2, _TRIAL_PAIRS, 8 * groups)
        )
        right = threshold * left + math.sqrt(1 - threshold**2) * noise
        hit_rate = (
            (single_table.probe(left, 0) == single_table.probe(right, 0)[:, :1])
            .any(axis=1)
            .mean()
        )
        miss_rate = 1 - np.clip(hit_rate, 1 / _TRIAL_PAIRS, 1 - 1 / _TRIAL_PAIRS)
        return replace(
            single_table, tables=math.ceil(math.log(1 - recall) / math.log(miss_rate))
        )

    def cells(self, unit_vectors: np.ndarray) -> np.ndarray:
        """Return the cell keys of unit vectors, indexed by row, table and probe. A vector's own cell comes first."""
        shape = (unit_vectors.shape[1], 8 * self.groups)
        projections = (
            np.random.default_rng([self.seed, 1, table]).normal(size=shape)
            for table in range(self.tables)
        )
        return np.stack(
            [
                self.probe(unit_vectors @ projection, table)
                for table, projection in enumerate(projections)
            ],
            axis=1,
        )

    def probe(self, projected: np.ndarray, table: int) -> np.ndarray:
        """Return the key of each projected vector's cell, followed by the keys of its nearest neighbouring cells."""
        rng = np.random.default_rng([self.seed, 2, table])
        points = projected.reshape(-1, self.groups, 8) / self.width + rng.uniform(
            0, 2, (self.groups, 8)
        )
        centers = nearest_e8(points)
        neighbor_scores = ((points - centers).reshape(-1, 8) @ NEIGHBORS.T).reshape(
            len(points), -1
        )
        nearest_idx = np.argpartition(-neighbor_scores, self.probes - 1, axis=1)[
            :, : self.probes
        ]

        # The key is linear in the doubled coordinates, so computing a neighbour's key takes a single addition.
        coefficients = rng.integers(-(2**63), 2**63, (self.groups, 8))
        cell_keys = ((2 * centers).astype(np.int64) * coefficients).sum(axis=(1, 2))[
            :, None
        ] + table
        key_deltas = (coefficients @ (2 * NEIGHBORS).astype(np.int64).T).ravel()
        return np.hstack([cell_keys, cell_keys + key_deltas[nearest_idx]])


def nearest_e8(points: np.ndarray) -> np.ndarray:
    """Quantize the last axis to E8: integers with an even sum, optionally offset by 1/2 (Conway and Sloane, 1982)."""

    def round_to_even_sum(values: np.ndarray) -> np.ndarray:
        rounded = np.rint(values)
        error = values - rounded
        is_max_error = np.abs(error).argmax(axis=-1, keepdims=True) == np.arange(8)
        return rounded + np.copysign(
            is_max_error & (rounded.sum(axis=-1, keepdims=True) % 2 == 1), error
        )

    int_points = round_to_even_sum(points)
    half_int_points = round_to_even_sum(points - 0.5) + 0.5
    int_sq_dist, half_int_sq_dist = (
        ((points - candidate) ** 2).sum(axis=-1, keepdims=True)
        for candidate in (int_points, half_int_points)
    )
    return np.where(int_sq_dist <= half_int_sq_dist, int_points, half_int_points)


def link_embeddings(
    vectors: DataFrame,
    *,
    threshold: float = 0.9,
    recall: float = 0.98,
    index: LatticeIndex | None = None,
    block_nodes: int = BLOCK_NODES,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors whose cosine similarity, computed in double precision, is at least ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at it is found with probability ``recall`` at any
    input size, and more similar pairs are almost always found. ``index`` overrides the index tuned for that recall.

    Returns one row per input row: the id, ``n_links`` (other rows linked directly), ``component_id`` (the
    smallest id in the connected component) and ``kept`` (true for one row per component).

    Vectors that are null, empty or all zeros, or that contain a null or non-finite value, are never linked. Neither
    are vectors of different dimensions. Duplicate rows are linked to each other, and one of them is kept. Null ids
    sort last. Empty input produces empty output, and other columns are ignored.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError(
            "threshold must be above 0 and at most 1, and recall between 0 and 1"
        )
    with scratch_space(vectors.sparkSession) as scratch:
        input_df = vectors.select(
            F.col(id_col).alias("id"), F.col(vector_col).alias("vector")
        )
        identity_cols = {
            "serial": F.monotonically_increasing_id(),
            "content": _hash_vector("vector"),
        }
        rows = scratch.keep(input_df.withColumns(identity_cols))
        num_rows = rows.count()
        index = index or LatticeIndex.planned(num_rows, threshold, recall)
        nodes = linking.collapse_exact_duplicates(rows, "vector")
        nodes = scratch.keep(
            with_struct_fields(nodes, _build_lsh_hasher(index)("vector"))
        )

        # A vector shares its leading bits with about 1/16 unrelated vectors on average, but with most near-duplicates.
        leading_bits = F.shiftrightunsigned(
            F.col("sketch")[0], max(60 - num_rows.bit_length(), 0)
        )
        hashed = nodes.drop("content", "leader").withColumn("length", F.size("vector"))
        hashed = hashed.withColumn("affinity", F.concat_ws("/", "length", leading_bits))
        hashed = scratch.keep(
            linking.assign_blocks(hashed, F.col("length"), block_nodes)
        )

        node_vectors = hashed.select("node", "block", "copies", "vector")
        links = linking.verify_tiles(
            node_vectors,
            _generate_candidates(hashed, threshold),
            partial(_build_cosine_comparison, threshold),
        )
        labelled = linking.label_components(scratch, rows.drop("vector"), nodes, links)
        return materialize(
            labelled.select(
                F.col("id").alias(id_col), "n_links", "component_id", "kept"
            )
        )


def _hash_vector(vector_col: str) -> Column:
    """Return a 128-bit hash, or null if the vector is null, empty, all zeros, or has a null or non-finite value."""
    is_finite = F.forall(
        vector_col, lambda value: F.coalesce(F.abs(value) < math.inf, F.lit(False))
    )
    hash_parts = (F.hex(F.xxhash64(F.lit(salt), vector_col)) for salt in range(2))
    return F.when(
        is_finite & F.exists(vector_col, lambda value: value != 0),
        F.concat_ws("/", *hash_parts),
    )


def _build_lsh_hasher(index: LatticeIndex):
    """Build a UDF that maps a vector to its ``sketch``, probe keys (``visits``) and index keys (``resides``)."""

    def hash_batch(vectors: pa.Array) -> pa.StructArray:
        dims = np.asarray(vectors.value_lengths())
        sketches = np.zeros((len(vectors), SKETCH_WORDS), np.int64)
        cells = np.zeros((len(vectors), index.tables, index.probes + 1), np.int64)
        for dim in np.unique(dims):
            dim_mask = dims == dim
            unit_vectors = _normalize_vectors(vectors.filter(dim_mask))[0].reshape(
                -1, dim
            )
            hyperplanes = np.random.default_rng([index.seed, 3]).normal(
                size=(dim, 64 * SKETCH_WORDS)
            )
            sketches[dim_mask] = np.packbits(
                unit_vectors @ hyperplanes > 0, axis=1
            ).view(np.int64)
            cells[dim_mask] = index.cells(unit_vectors)
        fields = {
            "sketch": sketches,
            "visits": cells.reshape(len(vectors), -1),
            "resides": cells[:, :, 0],
        }
        row_offsets = np.arange(len(vectors) + 1)
        list_arrays = {
            name: to_list_array(matrix.ravel(), row_offsets * matrix.shape[1])
            for name, matrix in fields.items()
        }
        return pa.record_batch(list_arrays).to_struct_array()

    @F.arrow_udf("sketch array<long>, visits array<long>, resides array<long>")
    def compute_hashes(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for vectors in batches:
            for start in range(0, len(vectors), _BATCH_ROWS):
                yield hash_batch(vectors[start : start + _BATCH_ROWS])

    return compute_hashes


def _generate_candidates(hashed: DataFrame, threshold: float) -> DataFrame:
    """Find candidate blocks, pruning by a lower bound on the Hamming distance between sketches.

    The bound counts the bits that are set in every node of one entry and in no node of the other.
    """

    def build_postings(cells_col: str) -> DataFrame:
        return hashed.select(
            F.explode(cells_col).alias("key"), "node", "block", "length", "sketch"
        )

    agg_exprs = [F.min("length").alias("length")]
    min_distance = F.lit(0)
    for word in range(SKETCH_WORDS):
        bits = F.col("sketch")[word]
        agg_exprs += [
            F.bit_and(bits).alias(f"all{word}"),
            F.bit_or(bits).alias(f"any{word}"),
        ]
        differing_bits = f"(visitor.all{word} & ~resident.any{word}) | (resident.all{word} & ~visitor.any{word})"
        min_distance += F.bit_count(F.expr(differing_bits))

    flip_prob = math.acos(threshold) / math.pi
    expected_distance = 64 * SKETCH_WORDS * flip_prob
    is_close = min_distance <= math.ceil(
        expected_distance
        + _SKETCH_MARGIN * math.sqrt(expected_distance * (1 - flip_prob))
    )
    may_link = is_close & F.expr("visitor.length = resident.length")
    return linking.find_candidate_blocks(
        build_postings("visits"), build_postings("resides"), agg_exprs, may_link
    )


def _build_cosine_comparison(threshold: float, nodes: pa.Table) -> Comparison:
    values, offsets = _normalize_vectors(nodes["vector"])

    def get_unit_vectors(rows: slice) -> np.ndarray:
        return values[offsets[rows.start] : offsets[rows.stop]].reshape(
            rows.stop - rows.start, -1
        )

    return (
        lambda left, right: get_unit_vectors(left) @ get_unit_vectors(right).T
        >= threshold
    )


def _normalize_vectors(
    vectors: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened L2-normalized vectors and their offsets. Max-abs scaling first prevents overflow."""
    values, offsets = flatten_list_array(vectors)
    starts, lengths = offsets[:-1], np.diff(offsets)
    values = values.astype(np.float64) / np.repeat(
        np.maximum.reduceat(np.abs(values), starts), lengths
    )
    return (
        values / np.repeat(np.sqrt(np.add.reduceat(values**2, starts)), lengths),
        offsets,
    )
