"""Exact Jaccard self-join on word shingles, using the size-aware method of Deng, Tao and Li (SIGMOD 2018).

All sets sort their elements in one global order, rarest first. If two sets match, their first common element is
in the *prefix* of both: the elements from which enough weight remains to reach the threshold.

- A **small** set enumerates the two-element subsets that could be its first two common elements with another set.
  Two small sets become a candidate pair only if they share such a subset, which is rare for unrelated sets.
- A **large** set would have too many subsets, so it scans the inverted lists of its prefix, which index all sets.

The size boundary between the two is chosen to minimize the estimated cost. It never affects the result,
since every candidate is verified exactly.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from leadflow.llm import linking
from leadflow.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from leadflow.llm.linking import BLOCK_NODES, Comparison
from leadflow.llm.rows import lookup_rows, row_key, sanitize_text
from leadflow.llm.shingles import build_reduced_sets
from leadflow.sources.scratch import materialize, scratch_space

log = logging.getLogger(__name__)

# Number of columns (set elements) per chunk when multiplying a tile's incidence matrices.
_MATRIX_COLUMNS = 2048


def jaccard_join(
    docs: DataFrame,
    *,
    threshold: float = 0.8,
    words: int = 5,
    boundary: int | None = None,
    count_links: bool = True,
    block_nodes: int = BLOCK_NODES,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Link documents whose sets of ``words``-word shingles have a Jaccard similarity of at least ``threshold``.

    ASCII letters are lowercased. A text with fewer than ``words`` words is treated as a single shingle.
    ``boundary`` sets the maximum number of elements in a small set, overriding the cost-based choice.

    Returns one row per input row: the id, ``key`` (see ``row_key``), ``n_shingles``, ``n_links`` (other rows
    linked directly), ``component_id`` (the smallest id in the connected component) and ``kept`` (true for one row
    per component). If ``count_links`` is false, ``n_links`` is omitted. The components are the same, but the cost
    of a large cluster of near-duplicates is linear in its size rather than quadratic.

    Null texts and texts without words have no shingles and are never linked. Long texts are not truncated.
    Duplicate rows are linked to each other, and one of them is kept. Null ids sort last. Empty input produces
    empty output, and other columns are ignored.
    """
    if not 0 < threshold <= 1 or words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and words at least 1"
        )
    ratio = Fraction(threshold).limit_denominator(10**6)
    texts = docs.select(
        row_key(id_col, text_col).alias("key"), sanitize_text(text_col).alias("text")
    )
    build_comparison = partial(_build_jaccard_comparison, ratio)

    def find_candidates(sets: DataFrame) -> DataFrame:
        size_boundary = choose_size_boundary(sets) if boundary is None else boundary
        log.info(
            "sets of up to %d elements enumerate subsets, and larger ones scan lists",
            size_boundary,
        )
        return _generate_candidates(sets, ratio, size_boundary)

    with scratch_space(docs.sparkSession) as scratch:
        rows = scratch.keep(
            _prepare_sets(build_reduced_sets(texts, words), ratio)
        ).withColumn("id", F.col("key.id"))
        nodes = scratch.keep(
            linking.collapse_exact_duplicates(
                rows, "size", "need", "elements", "affinity"
            )
        )
        sets = nodes.filter(F.col("affinity").isNotNull()).drop("content", "leader")
        if not count_links:
            sets = linking.assign_large_clusters(
                scratch,
                sets,
                F.size("elements"),
                find_candidates,
                build_comparison,
                block_nodes,
            )
        sets = scratch.keep(
            linking.assign_blocks(sets, F.size("elements"), block_nodes)
        )

        links = linking.verify_tiles(sets, find_candidates(sets), build_comparison)
        if not count_links:
            links = links.union(linking.build_cluster_links(sets))
        labelled = linking.label_components(
            scratch, rows.select("id", "key", "serial", "size", "content"), nodes, links
        )
        base_cols = F.col("id").alias(id_col), "key", F.col("size").alias("n_shingles")
        link_count_cols = ["n_links"] if count_links else []
        return materialize(
            labelled.select(*base_cols, *link_count_cols, "component_id", "kept")
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", **options
) -> DataFrame:
    """Deduplicate with ``jaccard_join``, returning the full row with the smallest id in each connected component."""
    components = jaccard_join(
        docs, count_links=False, id_col=id_col, text_col=text_col, **options
    )
    return lookup_rows(docs, row_key(id_col, text_col), components.filter("kept"))


def choose_size_boundary(sets: DataFrame) -> int:
    """Return the maximum size of a small set that minimizes the estimated cost: 0 or a power of two.

    A set's scan cost is the total length of its inverted lists, which have one entry per block. Its enumeration
    cost is its number of subsets times the entries that each subset matches. The match count lies between one and
    the list length of the subset's first element, and is estimated as the geometric mean of the two.
    """
    size_bucket = F.pow(2, F.ceil(F.log2(F.size("elements")))).cast("long")
    # Each later element has a weight of at least 1, which bounds the number of possible second elements.
    num_subsets = F.least(
        F.size("elements") - F.col("place"), F.col("first.rest") - F.col("need") + 1
    )
    costs = (
        _prefixes(sets)
        .groupBy("first.element", size_bucket.alias("limit"))
        .agg(
            F.count("*").alias("sets"),
            F.sum(num_subsets).alias("subsets"),
            F.count_distinct("block").alias("blocks"),
        )
        .withColumn("entries", F.sum("blocks").over(Window.partitionBy("element")))
        .groupBy("limit")
        .agg(
            F.sum(F.col("subsets") * F.sqrt("entries")).alias("small"),
            F.expr("sum(sets * entries)").alias("large"),
        )
        .collect()
    )

    def estimate_cost(boundary: int) -> float:
        return sum(
            cost.small if cost.limit <= boundary else cost.large for cost in costs
        )

    return min(
        sorted([0, *(cost.limit for cost in costs)], reverse=True), key=estimate_cost
    )


def _prepare_sets(sets: DataFrame, ratio: Fraction) -> DataFrame:
    """Add the minimum required overlap as ``need``, and null out ``elements`` for sets that cannot reach it.

    The other sets get an ``affinity``: a weighted MinHash of their more frequent elements, shared by near-duplicates.
    """
    min_overlap = F.expr(
        f"(size * {ratio.numerator} + {ratio.denominator - 1}) div {ratio.denominator}"
    )

    def build_minhash_key(entry: Column) -> Column:
        uniform = (F.pmod(entry["element"], F.lit(2**32)) + 1) / 2**32
        return F.struct(
            -F.log(uniform) / entry["weight"], entry["element"].alias("element")
        )

    frequent_elements = F.filter(
        "elements", lambda entry: entry["rest"] - entry["weight"] < F.col("need")
    )
    return (
        sets.withColumn("need", min_overlap)
        .withColumn(
            "elements",
            F.when(F.get("elements", 0)["rest"] >= F.col("need"), F.col("elements")),
        )
        .withColumn(
            "affinity",
            F.array_min(F.transform(frequent_elements, build_minhash_key))["element"],
        )
    )


def _prefixes(sets: DataFrame) -> DataFrame:
    """Explode each set's prefix: one row per element that could be the ``first`` it shares with a matching set."""
    prefix = F.filter("elements", lambda entry: entry["rest"] >= F.col("need"))
    return sets.select("*", F.posexplode(prefix).alias("place", "first"))


def _generate_candidates(sets: DataFrame, ratio: Fraction, boundary: int) -> DataFrame:
    def build_postings(df: DataFrame, key: Column, max_overlap: Column) -> DataFrame:
        # The overlap bounds the combined size of a matching pair, and hence the size of the other set.
        max_combined_size = F.floor(
            max_overlap.cast("long")
            * (ratio.numerator + ratio.denominator)
            / ratio.numerator
        )
        placement_cols = linking.get_placement_columns(df)
        return df.select(
            key.alias("key"),
            "node",
            *placement_cols,
            "size",
            (max_combined_size - F.col("size")).alias("reach"),
        )

    def build_inverted_lists(df: DataFrame) -> DataFrame:
        return build_postings(
            _prefixes(df), F.col("first.element"), F.col("first.rest")
        )

    # Append a zero-weight sentinel to act as the second element when one common element meets the threshold alone.
    sentinel = F.struct(
        F.lit(0).cast("long").alias("element"),
        F.lit(0).alias("weight"),
        F.lit(0).alias("rest"),
    )
    second_elements = F.filter(
        F.array_append("elements", sentinel),
        lambda entry, pos: (pos > F.col("place"))
        & (F.col("first.weight") + entry["rest"] >= F.col("need")),
    )
    is_small = F.size("elements") <= boundary
    subset_postings = build_postings(
        _prefixes(sets.filter(is_small)).withColumn(
            "second", F.explode(second_elements)
        ),
        F.xxhash64("first.element", "second.element"),
        F.col("first.weight") + F.col("second.rest"),
    )
    return linking.find_candidate_blocks(
        visitors=subset_postings.union(build_inverted_lists(sets.filter(~is_small))),
        residents=subset_postings.union(build_inverted_lists(sets)),
        summaries=[F.min("size").alias("size"), F.max("reach").alias("reach")],
        may_link=F.expr(
            "visitor.size <= resident.reach AND resident.size <= visitor.reach"
        ),
    )


def _build_jaccard_comparison(ratio: Fraction, sets: pa.Table) -> Comparison:
    """Build an exact Jaccard check that multiplies incidence matrices over the elements common to both sides."""
    entries = pc.list_flatten(sets["elements"])
    sizes = sets["size"].to_numpy()
    elements, weights = (
        np.asarray(pc.struct_field(entries, name)) for name in ("element", "weight")
    )
    offsets = lengths_to_offsets(np.asarray(pc.list_value_length(sets["elements"])))
    parent_idx = offsets_to_parent_indices(offsets)

    def get_entry_slice(rows: slice) -> slice:
        return slice(offsets[rows.start], offsets[rows.stop])

    def iter_incidence_chunks(rows: slice, common: np.ndarray) -> Iterator[np.ndarray]:
        """Yield the weighted incidence matrix (sets by common elements) in column chunks."""
        entry_slice = get_entry_slice(rows)
        col_idx = np.searchsorted(common, elements[entry_slice])
        chunk_ids = np.where(
            common.take(col_idx, mode="clip") == elements[entry_slice],
            col_idx // _MATRIX_COLUMNS,
            -1,
        )
        for chunk_id, start_col in enumerate(range(0, len(common), _MATRIX_COLUMNS)):
            entry_idx = np.flatnonzero(chunk_ids == chunk_id)
            matrix = np.zeros(
                (rows.stop - rows.start, min(len(common) - start_col, _MATRIX_COLUMNS))
            )
            matrix[
                parent_idx[entry_slice][entry_idx] - rows.start,
                col_idx[entry_idx] - start_col,
            ] = weights[entry_slice][entry_idx]
            yield matrix

    def are_similar(left: slice, right: slice) -> np.ndarray:
        common = np.intersect1d(
            elements[get_entry_slice(left)], elements[get_entry_slice(right)]
        )
        chunks = (
            zip(
                iter_incidence_chunks(left, common),
                iter_incidence_chunks(right, common),
            )
            if len(common)
            else ()
        )
        overlap = sum(
            left_chunk @ np.sign(right_chunk).T for left_chunk, right_chunk in chunks
        )
        return (
            overlap * ratio.denominator
            >= (np.add.outer(sizes[left], sizes[right]) - overlap) * ratio.numerator
        )

    return are_similar
