"""Connected components for graphs that may contain long paths and very high-degree nodes.

Uses randomized contraction (Bögeholz, Brand and Todor, "In-database connected component
analysis", 2020). Each node merges into the lowest-ranked node among itself and its neighbors,
which removes a constant fraction of the nodes per step regardless of topology. A step is one
aggregation and two joins, so no task has to hold a node's adjacency list.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.skew import skew_join
from leadflow.sources.scratch import materialize, scratch_space


def build_star_links(node_tokens: DataFrame) -> DataFrame:
    """Build an edge from each ``node`` to the smallest node that shares its ``token``.

    The number of edges per token is linear in its node count, whereas linking all pairs would be quadratic.
    """
    shared_tokens = (
        node_tokens.groupBy("token")
        .agg(F.min("node").alias("neighbor"), F.count("*").alias("holders"))
        .filter(F.col("holders") > 1)
    )
    edges = skew_join(
        node_tokens, shared_tokens.drop("holders"), "token", row_id="node"
    )
    return edges.filter(F.col("node") != F.col("neighbor")).select("node", "neighbor")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node in ``edges`` (``node``, ``neighbor``) with a ``component``.

    The label is an arbitrary node of the component. The graph is contracted until no edges remain. Each step is
    checkpointed to shared storage, which truncates lineage and limits recomputation after executor loss to one step.
    """
    with scratch_space(edges.sparkSession) as scratch:
        edges = scratch.keep(edges)
        merges: list[DataFrame] = []
        while not merges or not edges.isEmpty():
            merges.append(scratch.keep(_choose_merges(edges, step=len(merges))))
            edges = scratch.keep(_contract_graph(edges, merges[-1]))

        labels = merges.pop().withColumnRenamed("into", "component")
        for step_merges in reversed(merges):
            next_step_labels = scratch.keep(labels).withColumnRenamed("node", "into")
            resolved = skew_join(
                step_merges, next_step_labels, "into", "left", row_id="node"
            )
            labels = resolved.select(
                "node", F.coalesce("component", "into").alias("component")
            )
        return materialize(labels)


def _choose_merges(edges: DataFrame, step: int) -> DataFrame:
    """Choose each node's merge target. Step 0 ranks by value to collapse stars at once; later steps rank by hash."""

    def build_rank_key(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(F.lit(step), endpoint) if step else F.lit(0),
            F.col(endpoint).alias("into"),
        )

    min_endpoint = F.least(build_rank_key("node"), build_rank_key("neighbor"))
    return (
        edges.select(
            min_endpoint.alias("lower"),
            F.explode(F.array("node", "neighbor")).alias("node"),
        )
        .groupBy("node")
        .agg(F.min("lower")["into"].alias("into"))
    )


def _contract_graph(edges: DataFrame, merges: DataFrame) -> DataFrame:
    """Replace both endpoints of each edge with their merge targets, then drop self-loops and duplicate edges."""
    original_edges = edges.withColumn("link", F.xxhash64("node", "neighbor"))
    edges = original_edges
    for endpoint in ("node", "neighbor"):
        targets = merges.select(
            F.col("node").alias(endpoint), F.col("into").alias(f"{endpoint}_into")
        )
        edges = skew_join(
            edges, targets, endpoint, row_id="link", origin=original_edges
        )
    target_cols = ("node_into", "neighbor_into")
    contracted = edges.select(
        F.greatest(*target_cols).alias("node"), F.least(*target_cols).alias("neighbor")
    )
    return contracted.filter(F.col("node") != F.col("neighbor")).distinct()
