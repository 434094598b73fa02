"""Turn hash keys into exact link counts and connected components without materializing candidate pairs.

Shared by the near-duplicate operators. Rows with identical content collapse into one *node*, and nodes that
are likely to be similar are grouped into a *block* of bounded size. Keys are joined at block level, so a key
shared by a thousand near duplicates produces only a few entries. The candidate nodes of a pair of blocks form
a *tile*, which one task compares as a matrix. Each pair of nodes belongs to only one tile, so links are counted
once, and a tile returns at most one row per node. Hot keys are salted across a grid of tasks.

Exact link counts for g distinct near duplicates require (g / BLOCK_NODES)^2 tiles, distributed evenly across
executors. When only components are needed, the group is first connected into a *large cluster* (the ``crowd``
column) using g / BLOCK_NODES tiles, and its members are then compared only with nodes outside it. Exact
duplicates add no comparisons.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import find_run_offsets
from leadflow.operators.components import connected_components
from leadflow.operators.skew import SAMPLE_ONE_IN, skew_join
from leadflow.sources.scratch import ScratchSpace, materialize

# Target node count and total array elements per block. Blocks are hash-bucketed, so these hold on average.
BLOCK_NODES = 512
BLOCK_ELEMENTS = 2**18

# A key with more entries than this on one side of the join is salted into buckets of about this size.
STRIP_ENTRIES = 2048

# Safe as a sentinel: a cluster's ID is its minimum node ID, and node IDs are never negative.
NO_CROWD = -1

# Takes two row slices of a table and returns a boolean matrix of the links between them.
Comparison = Callable[[slice, slice], np.ndarray]


def assign_blocks(
    nodes: DataFrame, element_count: Column, block_nodes: int = BLOCK_NODES
) -> DataFrame:
    """Assign each ``node`` a ``block`` based on its ``affinity``, splitting oversized affinity groups."""
    return _split_affinity_groups(nodes, element_count, block_nodes).drop(
        "affinity", "pieces", "piece"
    )


def assign_large_clusters(
    scratch: ScratchSpace,
    nodes: DataFrame,
    element_count: Column,
    find_candidates: Callable[[DataFrame], DataFrame],
    comparison: Callable[[pa.Table], Comparison],
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Add a ``crowd`` column with the ID of each node's large cluster, or ``NO_CROWD`` if it has none.

    A large cluster has more than ``block_nodes`` nodes connected by verified links. The buckets of an affinity
    group form a binary tree, and each is compared with its parent. Tree roots are compared with each other
    where ``find_candidates`` pairs them. The cluster ID replaces the ``affinity`` of its members.
    """
    split_nodes = scratch.keep(
        _split_affinity_groups(nodes, element_count, block_nodes).filter(
            F.col("pieces") > 1
        )
    )
    bucket = F.col("piece")
    tree_partners = (
        split_nodes.withColumn(
            "relative",
            F.explode(
                F.array(F.shiftright(bucket - 1, 1), 2 * bucket + 1, 2 * bucket + 2)
            ),
        )
        .filter(F.col("relative").between(0, F.col("pieces") - 1))
        .select("node", F.xxhash64("affinity", "relative").alias("partner"))
    )
    links = verify_tiles(
        split_nodes,
        tree_partners.union(find_candidates(split_nodes.filter(bucket == 0))),
        comparison,
    )
    components = _find_components(links)
    large_components = (
        components.groupBy("component")
        .agg(F.min("node").alias("crowd"), F.count("*").alias("members"))
        .filter(F.col("members") > block_nodes)
    )
    clusters = skew_join(
        components, large_components, "component", row_id="node"
    ).select("node", "crowd")
    cluster_columns = {
        "affinity": F.coalesce("crowd", "affinity"),
        "crowd": F.coalesce("crowd", F.lit(NO_CROWD)),
    }
    return nodes.join(scratch.keep(clusters), "node", "left").withColumns(
        cluster_columns
    )


def build_cluster_links(nodes: DataFrame) -> DataFrame:
    """Link each member of a large cluster to the cluster's minimum node.

    The schema matches ``verify_tiles``, but ``links`` is a placeholder rather than an actual link count.
    """
    return nodes.filter(F.col("crowd") != NO_CROWD).selectExpr(
        "node", "crowd AS neighbor", "1L AS links"
    )


def find_candidate_blocks(
    visitors: DataFrame,
    residents: DataFrame,
    summaries: Sequence[Column],
    may_link: Column,
) -> DataFrame:
    """Return the ``partner`` blocks that each ``node`` must be compared against.

    Both inputs have ``key``, ``node`` and ``block`` columns and are aggregated per key and block using
    ``summaries``. The ``may_link`` predicate refers to two aggregated entries as ``visitor`` and ``resident``,
    and must be true if any pair of their nodes can link. If the inputs have a ``crowd`` column, members of
    the same large cluster are not paired.
    """

    def aggregate_postings(postings: DataFrame) -> DataFrame:
        nodes = F.sort_array(F.collect_set("node")).alias("nodes")
        return postings.groupBy("key", *get_placement_columns(postings)).agg(
            nodes, *summaries
        )

    def build_candidate(side: str, other_side: str) -> Column:
        return F.struct(
            f"{side}.block",
            F.col(f"{other_side}.block").alias("partner"),
            f"{side}.nodes",
        )

    is_self_match = (F.size("visitor.nodes") == 1) & (
        F.col("visitor.nodes") == F.col("resident.nodes")
    )
    return (
        _join_postings(aggregate_postings(visitors), aggregate_postings(residents))
        .filter(may_link & ~is_self_match)
        .select(
            F.inline(
                F.array(
                    build_candidate("visitor", "resident"),
                    build_candidate("resident", "visitor"),
                )
            )
        )
        .groupBy("block", "partner")
        .agg(F.array_distinct(F.flatten(F.collect_set("nodes"))).alias("nodes"))
        .select(F.explode("nodes").alias("node"), "partner")
    )


def split_hot_keys(
    visitors: DataFrame, residents: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Salt ``key`` to reduce join skew while still matching the same pairs of entries exactly once.

    Both sides of a hot key are bucketed by ``block``, and each pair of buckets gets its own join key.
    Key frequencies are estimated from a sample, which affects only partitioning, not the join result.
    """

    def sample_keys(entries: DataFrame, side: str) -> DataFrame:
        is_sampled = F.pmod(F.xxhash64(F.lit("sample"), "block"), SAMPLE_ONE_IN) == 0
        return entries.filter(is_sampled).select("key", F.lit(side).alias("side"))

    def estimate_buckets(side: str) -> Column:
        return F.ceil(
            F.count_if(F.col("side") == side) * SAMPLE_ONE_IN / STRIP_ENTRIES
        ).alias(side)

    def salt_keys(entries: DataFrame, this_side: str, other_side: str) -> DataFrame:
        num_buckets, num_other_buckets = (
            F.greatest(side, F.lit(1)) for side in (this_side, other_side)
        )
        return (
            skew_join(entries, hot_keys, "key", "left", row_id="block")
            .withColumn(
                this_side, F.pmod(F.xxhash64(F.lit("strip"), "block"), num_buckets)
            )
            .withColumn(
                other_side, F.explode(F.sequence(F.lit(0), num_other_buckets - 1))
            )
            .withColumn("key", F.xxhash64("key", "across", "down"))
            .drop("across", "down")
        )

    sample = sample_keys(visitors, "across").union(sample_keys(residents, "down"))
    hot_keys = materialize(
        sample.groupBy("key")
        .agg(estimate_buckets("across"), estimate_buckets("down"))
        .filter("across > 1 OR down > 1")
    )
    return salt_keys(visitors, "across", "down"), salt_keys(residents, "down", "across")


def get_placement_columns(nodes: DataFrame) -> list[str]:
    """Return the block and cluster columns present in ``nodes``, which its postings must also include."""
    return [name for name in ("block", "crowd") if name in nodes.columns]


def verify_tiles(
    nodes: DataFrame, partners: DataFrame, comparison: Callable[[pa.Table], Comparison]
) -> DataFrame:
    """Compare the nodes within each tile and return the verified links.

    ``comparison`` builds a comparison function from a table of complete tiles. ``nodes`` must have ``node``,
    ``block``, ``copies`` and any columns the comparison reads. The result has one row per tile and linked
    ``node``, with its link count in that tile as ``links`` and the minimum node ID of its connected component
    within the tile as ``neighbor``.
    """

    def verify_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_tile(batches):
            compare = comparison(table)
            node_ids, block_ids, copies = (
                table[name].to_numpy() for name in ("node", "block", "copies")
            )
            neighbor_ids = node_ids.copy()
            link_counts = np.zeros_like(copies)
            for start, stop in itertools.pairwise(_find_tile_offsets(table).tolist()):
                boundary = start + int(
                    np.searchsorted(block_ids[start:stop], block_ids[start], "right")
                )
                matches = compare(
                    slice(start, boundary),
                    slice(boundary if boundary < stop else start, stop),
                )
                if matches.any():
                    adjacency = _build_symmetric_adjacency(matches, stop - start)
                    link_counts[start:stop] = adjacency @ copies[start:stop]
                    neighbor_ids[start:stop] = _min_component_labels(
                        adjacency, node_ids[start:stop]
                    )
            yield pa.record_batch(
                {"node": node_ids, "neighbor": neighbor_ids, "links": link_counts}
            ).filter(link_counts > 0)

    tile_keys = {
        "low": F.least("block", "partner"),
        "high": F.greatest("block", "partner"),
    }
    tiles = partners.join(nodes, "node").withColumns(tile_keys).drop("partner")
    sorted_tiles = tiles.repartition(*tile_keys).sortWithinPartitions(
        *tile_keys, "block"
    )
    return sorted_tiles.mapInArrow(
        verify_partition, "node long, neighbor long, links long"
    )


def collapse_exact_duplicates(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Deduplicate rows into one ``node`` per distinct ``content``.

    ``df`` must have an ``id`` and a unique ``serial``. Each node has its row count as ``copies``, its
    first-ranked row as ``leader``, and one non-null value for each of ``extra_columns``. Rows with null
    content cannot link and are excluded.
    """
    sort_key = F.struct(
        F.col("id").isNull().alias("unnamed"), "id", "content", "serial"
    )
    extra_aggs = (F.any_value(name, True).alias(name) for name in extra_columns)
    return (
        df.filter(F.col("content").isNotNull())
        .groupBy("content")
        .agg(F.min(sort_key).alias("leader"), F.count("*").alias("copies"), *extra_aggs)
        .withColumn("node", F.col("leader.serial"))
    )


def label_components(
    scratch: ScratchSpace, df: DataFrame, nodes: DataFrame, links: DataFrame
) -> DataFrame:
    """Add ``n_links``, ``component_id`` (the component's minimum ID) and ``kept`` (true for one row per component)."""
    links = scratch.keep(links)
    linked_nodes = (
        links.groupBy("node")
        .agg(F.sum("links").alias("links"))
        .join(_find_components(links), "node")
    )
    members = scratch.keep(
        nodes.join(linked_nodes, "node", "left")
        .select(
            "content",
            "leader",
            F.coalesce("component", "node").alias("component"),
            (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
        )
        .filter(F.col("n_links") > 0)
    )
    leaders = members.groupBy("component").agg(F.min("leader").alias("leader"))
    labels = scratch.keep(
        skew_join(members.drop("leader"), leaders, "component", row_id="content")
    )
    return skew_join(df, labels, "content", "left", row_id="serial").select(
        *df.columns,
        F.coalesce("n_links", F.lit(0)).alias("n_links"),
        F.coalesce("leader.id", "id").alias("component_id"),
        (F.coalesce("leader.serial", "serial") == F.col("serial")).alias("kept"),
    )


def _split_affinity_groups(
    nodes: DataFrame, element_count: Column, block_nodes: int
) -> DataFrame:
    """Add ``block`` and, for oversized affinity groups, the bucket count ``pieces`` and bucket index ``piece``."""
    num_buckets = F.ceil(
        F.greatest(F.count("*") / block_nodes, F.sum(element_count) / BLOCK_ELEMENTS)
    )
    oversized_groups = (
        nodes.groupBy("affinity")
        .agg(num_buckets.alias("pieces"))
        .filter(F.col("pieces") > 1)
    )
    return (
        skew_join(nodes, oversized_groups, "affinity", "left", row_id="node")
        .withColumn("piece", F.pmod(F.xxhash64(F.lit("piece"), "node"), "pieces"))
        .withColumn("block", F.xxhash64("affinity", "piece"))
    )


def _join_postings(visitors: DataFrame, residents: DataFrame) -> DataFrame:
    """Join postings on ``key``.

    ``visitors`` is joined to its candidate clusters first, so pairs within a large cluster are never generated.
    """
    if "crowd" in visitors.columns:
        key_clusters = residents.select("key", F.col("crowd").alias("host")).distinct()
        is_outside_cluster = (F.col("host") != F.col("crowd")) | (
            F.col("host") == NO_CROWD
        )
        visitors = (
            visitors.join(key_clusters, "key")
            .filter(is_outside_cluster)
            .withColumn("key", F.xxhash64("key", "host"))
        )
        residents = residents.withColumn("key", F.xxhash64("key", "crowd"))
    visitors, residents = split_hot_keys(visitors, residents)
    return visitors.alias("visitor").join(residents.alias("resident"), "key")


def _find_components(links: DataFrame) -> DataFrame:
    return connected_components(
        links.filter(F.col("node") != F.col("neighbor")).select("node", "neighbor")
    )


def _rebatch_by_tile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Align sorted batches to tile boundaries, buffering the last tile as it may continue in the next batch."""
    pending = []
    for batch in batches:
        table = pa.concat_tables([*pending, pa.table(batch)])
        last_tile_start = _find_tile_offsets(table)[-2]
        if last_tile_start:
            yield table[:last_tile_start]
        pending = [table[last_tile_start:]]
    yield from pending


def _find_tile_offsets(table: pa.Table) -> np.ndarray:
    return np.union1d(
        find_run_offsets(table["low"].to_numpy()),
        find_run_offsets(table["high"].to_numpy()),
    )


def _build_symmetric_adjacency(matches: np.ndarray, size: int) -> np.ndarray:
    """Build a tile's symmetric adjacency matrix from the matches between its leading and trailing rows."""
    adjacency = np.zeros((size, size), bool)
    adjacency[: matches.shape[0], -matches.shape[1] :] = matches
    np.fill_diagonal(adjacency, False)
    return adjacency | adjacency.T


def _min_component_labels(adjacency: np.ndarray, names: np.ndarray) -> np.ndarray:
    labels = names.copy()
    unvisited = adjacency.any(axis=1)
    while unvisited.any():
        component = frontier = np.flatnonzero(unvisited)[:1]
        while len(frontier):
            unvisited[frontier] = False
            frontier = np.flatnonzero(adjacency[frontier].any(axis=0) & unvisited)
            component = np.concatenate([component, frontier])
        labels[component] = names[component].min()
    return labels
