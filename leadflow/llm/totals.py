"""Compute global running totals without shuffling all rows into a single partition."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.llm.batches import lengths_to_offsets
from leadflow.sources.scratch import ScratchSpace


def with_running_totals(
    scratch: ScratchSpace,
    df: DataFrame,
    sort_keys: Sequence[Column | str],
    **totals: str,
) -> DataFrame:
    """For each ``name=column``, add ``name`` as the sum of that integer column over all preceding rows.

    Rows are range-partitioned and each task computes a local exclusive prefix sum. The result is materialised
    so the partitioning cannot change, then offset by the totals of earlier partitions (one row per partition).
    """

    def add_partition_prefix_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        running_totals = dict.fromkeys(totals, 0)
        for batch in batches:
            for name, column in totals.items():
                prefix_sums = running_totals[name] + lengths_to_offsets(
                    batch[column].to_numpy()
                )
                batch, running_totals[name] = (
                    batch.append_column(name, pa.array(prefix_sums[:-1])),
                    prefix_sums[-1],
                )
            yield batch

    schema = df.withColumns(dict.fromkeys(totals, F.lit(None).cast("long"))).schema
    sorted_df = df.repartitionByRange(*sort_keys).sortWithinPartitions(*sort_keys)
    local_sums_df = scratch.keep(
        sorted_df.mapInArrow(add_partition_prefix_sums, schema).withColumn(
            "_range", F.spark_partition_id()
        )
    )

    partition_totals = local_sums_df.groupBy("_range").agg(
        *(F.sum(column).alias(name) for name, column in totals.items())
    )
    partition_totals = partition_totals.toArrow().sort_by("_range")
    offsets = {
        f"_{name}": lengths_to_offsets(np.asarray(partition_totals[name]))[:-1]
        for name in totals
    }
    offsets_df = scratch.spark.createDataFrame(
        pa.table({"_range": partition_totals["_range"].combine_chunks(), **offsets})
    )
    global_sums = {name: F.col(name) + F.col(f"_{name}") for name in totals}
    return (
        local_sums_df.join(F.broadcast(offsets_df), "_range")
        .withColumns(global_sums)
        .drop("_range", *offsets)
    )
