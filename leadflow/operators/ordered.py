"""Skew-resistant as-of joins and exact medians that avoid collecting all rows for a key in one task."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from leadflow.operators.skew import with_previous_values, skew_join
from leadflow.sources.scratch import materialize


def as_of_join(
    events: DataFrame,
    key: str,
    event_time_column: str,
    **histories: tuple[DataFrame, str],
) -> DataFrame:
    """Join each event to the latest row for its key in each history, as of ``event_time_column``.

    Each history is a (DataFrame, timestamp column) pair. The matched row is added as a struct column
    named after the history, or null if there is no match. The time bound is inclusive, the highest
    ``id`` breaks ties, and history rows with a null key or timestamp are ignored. Events must also
    have a unique ``id``.

    Events and histories are unioned into one timeline per key, which avoids joining each event to
    every history row for its key.
    """

    def to_timeline(df: DataFrame, time_column: str, rank: int, name: str) -> DataFrame:
        payload = F.struct(
            *(column for column in df.columns if column not in (key, time_column, "id"))
        )
        return df.select(
            key,
            F.col(time_column).alias(event_time_column),
            F.lit(rank).alias("rank"),
            "id",
            payload.alias(name),
        )

    timelines = [
        to_timeline(df.dropna(subset=[key, time_column]), time_column, rank, name)
        for rank, (name, (df, time_column)) in enumerate(histories.items())
    ]
    timelines.append(events.withColumn("rank", F.lit(len(histories))))
    merged = reduce(partial(DataFrame.unionByName, allowMissingColumns=True), timelines)
    return (
        with_previous_values(merged, key, [event_time_column, "rank", "id"], *histories)
        .filter(F.col("rank") == len(histories))
        .select(
            *events.columns,
            *(F.col(f"previous_{name}").alias(name) for name in histories),
        )
    )


def exact_median(df: DataFrame, key: str, value_column: str, row_id: str) -> DataFrame:
    """Compute the exact ``median`` of non-null values per key, averaging the middle two for even counts.

    Spark's built-in exact median collects a key's values into one buffer, so this uses row numbers instead.
    """
    df = materialize(
        df.select(key, value_column, row_id).dropna(subset=[key, value_column])
    )
    counts = df.groupBy(key).agg(F.count("*").alias("size"))
    numbered = skew_join(
        with_previous_values(df, key, [value_column, row_id]),
        counts,
        key,
        row_id=row_id,
        origin=df,
    )
    is_median_row = F.abs(2 * F.col("position") - F.col("size") - 1) <= 1
    return (
        numbered.filter(is_median_row)
        .groupBy(key)
        .agg(F.avg(value_column).alias("median"))
    )
