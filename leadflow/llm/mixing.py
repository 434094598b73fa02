"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of shuffled documents, repeated for a few epochs. A document's virtual finish time is
its queue's inclusive running token total divided by the source's share of the budget. Sorting all queues by
finish time interleaves them so that every segment of the stream has the target proportions, and the stream is
truncated at the budget. Both sorts are range-partitioned, so a large source is spread across tasks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.rows import lookup_rows, row_key
from leadflow.llm.totals import with_running_totals
from leadflow.llm.words import word_count
from leadflow.operators.skew import skew_join
from leadflow.sources.scratch import ScratchSpace, materialize, scratch_space

# Maps a source's name and rank to its weight. Ranks are zero-based, with names in code point order, nulls last.
Weights = Callable[[Column, Column], Column]


def named_weights(
    weights: Mapping[str | None, float], default_weight: float = 0.0
) -> Weights:
    """Assign weights by source name, using ``default_weight`` for unlisted sources."""

    def get_weight(source: Column, rank: Column) -> Column:
        cases = (
            F.when(source.eqNullSafe(name), float(weight))
            for name, weight in weights.items()
        )
        return F.coalesce(*cases, F.lit(float(default_weight)))

    return get_weight


def round_robin_weights(*weights: float) -> Weights:
    """Assign weights round-robin to sources sorted by name."""
    return lambda source, rank: F.get(
        F.lit(list(map(float, weights))), (rank % len(weights)).cast("int")
    )


def schedule_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    budget: int | None = None,
    max_epochs: int = 3,
    size: Column | None = None,
    seed: int = 0,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Schedule every document ``max_epochs`` times and flag the occurrences selected for the mix.

    ``size`` is a document's token count and defaults to its word count; ``budget`` defaults to the sum of all
    sizes. The budget is allocated to sources by weight. Each target is capped at ``max_epochs`` times the
    source's size, and the excess is redistributed to the other sources by weight.

    Returns one row per document and epoch: the id, ``key`` (see ``row_key``), ``serial`` (unique per input row),
    ``source``, ``size``, ``source_size``, ``target``, ``epoch``, ``finish``, ``start`` (its token offset in the
    stream) and ``taken`` (whether its midpoint is within the budget). Documents are never truncated.

    Null is treated as its own source. Documents with no tokens (including null texts) and sources without a
    positive weight are never selected. Duplicate rows and rows with null ids count as separate documents. Ties
    in finish time are broken by source name. The order depends on ``seed`` and the rows, not on partitioning.
    Empty input produces an empty schedule, and other columns are ignored.
    """
    if max_epochs < 1 or (budget or 0) < 0:
        raise ValueError("max_epochs must be at least 1 and budget at least 0")
    source = F.col(source_col).cast("string")
    with scratch_space(docs.sparkSession) as scratch:
        doc_sizes = scratch.keep(
            docs.select(
                row_key(id_col, source_col, text_col).alias("key"),
                F.monotonically_increasing_id().alias("serial"),
                source.alias("source"),
                # Non-null source key that sorts the null source last.
                F.coalesce(F.concat(F.lit("0"), source), F.lit("1")).alias("queue"),
                F.greatest(word_count(text_col) if size is None else size, F.lit(0))
                .cast("long")
                .alias("size"),
            )
        )
        sources = doc_sizes.groupBy("queue").agg(
            F.sum("size").alias("source_size"), F.lit(1).alias("one")
        )
        sources = with_running_totals(
            scratch, sources, ["queue"], rank="one", earlier_sources="source_size"
        )
        source_name = F.when(F.col("queue") != "1", F.substr("queue", F.lit(2)))
        sources = sources.withColumn(
            "weight",
            F.greatest(weights(source_name, F.col("rank")).cast("double"), F.lit(0.0)),
        )
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0
        sources = scratch.keep(_with_token_targets(sources, budget, max_epochs))

        epoch_queue = _build_epoch_queue(
            scratch, doc_sizes, sources, budget, max_epochs, seed
        )
        stream = with_running_totals(
            scratch,
            epoch_queue,
            ["finish", "queue", "size", "key", "epoch", "serial"],
            start="size",
        )
        within_budget = 2 * F.col("start") + F.col("size") <= 2 * budget
        is_selected = (F.col("size") > 0) & (F.col("target") > 0) & within_budget
        return materialize(
            stream.select(
                F.col("key.id").alias(id_col), "*", is_selected.alias("taken")
            ).drop("queue")
        )


def apply_mix(
    docs: DataFrame,
    schedule: DataFrame,
    *,
    id_col: str = "doc_id",
    source_col: str = "source",
    text_col: str = "text",
) -> DataFrame:
    """Return one row of ``docs`` per selected schedule entry, with its ``epoch`` and ``start`` offset in the stream."""
    return lookup_rows(
        docs,
        row_key(id_col, source_col, text_col),
        schedule.filter("taken"),
        ["epoch", "start"],
    )


def _with_token_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's token ``target`` using water-filling.

    Tokens per unit of weight are increased until the non-exhausted sources fill the remaining budget.
    """
    capacity = F.col("source_size") * max_epochs
    weight = F.col("weight")
    level = 0.0
    while True:
        is_exhausted = weight * level >= capacity
        allocated, active_weight = sources.agg(
            F.sum(F.when(is_exhausted, capacity)), F.sum(F.when(~is_exhausted, weight))
        ).first()
        next_level = (
            (budget - (allocated or 0)) / active_weight if active_weight else level
        )
        if next_level <= level:
            return sources.withColumn(
                "target", F.least(weight * level, capacity.cast("double"))
            )
        level = next_level


def _build_epoch_queue(
    scratch: ScratchSpace,
    doc_sizes: DataFrame,
    sources: DataFrame,
    budget: int,
    max_epochs: int,
    seed: int,
) -> DataFrame:
    sort_keys = ["queue", F.xxhash64(F.lit(seed), "key"), "serial"]
    queued_docs = with_running_totals(scratch, doc_sizes, sort_keys, earlier="size")
    cumulative_tokens = (
        F.col("epoch") * F.col("source_size")
        + F.col("earlier")
        - F.col("earlier_sources")
        + F.col("size")
    )
    budget_share = F.try_divide("target", F.lit(budget))
    return (
        skew_join(queued_docs, sources, "queue", row_id="serial", origin=doc_sizes)
        .withColumn("epoch", F.explode(F.sequence(F.lit(0), F.lit(max_epochs - 1))))
        .withColumn(
            "finish",
            F.coalesce(
                F.try_divide(cumulative_tokens, budget_share), F.lit(float("inf"))
            ),
        )
        .select(
            "key",
            "serial",
            "queue",
            "source",
            "size",
            "source_size",
            "target",
            "epoch",
            "finish",
        )
    )
