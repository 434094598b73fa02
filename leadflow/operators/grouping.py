"""Shared aggregation helpers. Using aggregates lets Spark combine rows map-side before the shuffle."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.operators.skew import prefilter_by_keys

# Placeholder for a rolled-up dimension in subtotal rows.
ALL_VALUES = "*"


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *columns: str
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the last row per key, ordered by ``order_by`` with nulls first."""
    return (
        df.groupBy(*keys)
        .agg(F.max_by(F.struct(*columns), F.struct(*order_by)).alias("row"))
        .select(*keys, "row.*")
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], *columns: str
) -> DataFrame:
    """Return ``keys`` and ``columns`` from the first row per key, ordered by ``order_by`` with nulls first."""
    return (
        df.groupBy(*keys)
        .agg(F.min_by(F.struct(*columns), F.struct(*order_by)).alias("row"))
        .select(*keys, "row.*")
    )


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def sum_or_zero(column: Column | str) -> Column:
    """Sum ``column``, returning 0 instead of null for empty or all-null input."""
    return F.coalesce(F.sum(column), F.lit(0))


def with_subtotals(
    df: DataFrame, first_dim: str, second_dim: str, *measures: Column
) -> DataFrame:
    """Aggregate ``measures`` at four levels: both dimensions, each one alone, and the grand total ('all').

    ``df`` should be pre-aggregated to one row per dimension pair, as each row is aggregated four times.
    The 'all' row is returned even if ``df`` is empty.
    """
    first_rolled_up = F.grouping(first_dim) == 1
    second_rolled_up = F.grouping(second_dim) == 1
    level = (
        F.when(first_rolled_up, second_dim)
        .when(second_rolled_up, first_dim)
        .otherwise(f"{first_dim}_{second_dim}")
    )
    grouped = df.groupingSets(
        [[first_dim, second_dim], [first_dim], [second_dim]], first_dim, second_dim
    )
    subtotals = grouped.agg(level.alias("level"), *measures)
    grand_total = df.agg(F.lit("all").alias("level"), *measures)
    totals = subtotals.unionByName(grand_total, allowMissingColumns=True).fillna(
        ALL_VALUES, [first_dim, second_dim]
    )
    return totals.select("level", *totals.drop("level").columns)


def filter_new_rows(df: DataFrame, history: DataFrame, key: str) -> DataFrame:
    """Return the rows whose numeric ``key`` is not in ``history``, which must be unique on ``key``.

    Only history within the key range of ``df`` is read. Keys increase monotonically, so for a small
    new batch Parquet min/max statistics skip nearly all of a large history table.
    """
    min_key, max_key = df.agg(F.min(key), F.max(key)).first()
    return df.join(
        history.filter(F.col(key).between(F.lit(min_key), F.lit(max_key))),
        key,
        "left_anti",
    )


def select_upserts(
    existing: DataFrame, incoming: DataFrame, key: str, rank: Column
) -> DataFrame:
    """Return incoming rows whose key is new or whose ``rank`` sorts before the existing row's.

    Both inputs must be unique on ``key``.
    """
    existing_rank = F.col("held_rank")
    joined = incoming.join(
        prefilter_by_keys(existing, incoming, key).select(key, rank.alias("held_rank")),
        key,
        "left",
    )
    return joined.filter(existing_rank.isNull() | (rank < existing_rank)).select(
        incoming.columns
    )
