"""Skew-resistant joins and window operations.

Aggregations need no skew handling because Spark partially aggregates before the shuffle. Joins and
windows send all rows of a key to one task. Adaptive Query Execution (AQE) splits that task only when
both join inputs come directly from a shuffle, which excludes an input reduced to one row per key.
It never splits window partitions.

This module detects hot keys from a sample and splits each into buckets in proportion to its frequency.
Sampling affects only partitioning, never the result.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

# Sampling rate (1 in N rows), and the minimum occurrences in the sample for a key to count as hot.
SAMPLE_ONE_IN = 100
MIN_SIGHTINGS = 8

# Bucket budget per shuffle partition, shared by all rows. Buckets are hashed to partitions, so they must be
# small to balance the load. The cap bounds the data that this module collects, broadcasts or replicates.
PIECES_PER_PARTITION = 32
MAX_PIECES = 8192


@dataclass(frozen=True)
class SkewProfile:
    """The bucket count for each hot key value, and the target number of rows per bucket."""

    key: Column
    pieces: dict[Any, int]
    piece_rows: int

    def pieces_of_row(self) -> Column:
        """Return the bucket count for each row's key, which is 1 unless the key is hot."""
        values_by_count = defaultdict(list)
        for value, count in self.pieces.items():
            if value is not None:
                values_by_count[count].append(value)
        num_buckets = F.when(self.key.isNull(), self.pieces.get(None, 1))
        for count, values in values_by_count.items():
            num_buckets = num_buckets.when(self.key.isin(values), count)
        return num_buckets.otherwise(1)

    def salt(
        self, skewed_df: DataFrame, few: DataFrame, row_id: str, name: str
    ) -> tuple[DataFrame, DataFrame]:
        """Assign a salt to each row of ``skewed_df`` and replicate each row of ``few`` for every salt of its key.

        The salt is a hash rather than a random number, so task retries are deterministic.
        """
        num_buckets = self.pieces_of_row()
        return (
            skewed_df.withColumn(
                name, F.pmod(F.xxhash64(row_id), num_buckets).cast("int")
            ),
            few.withColumn(name, F.explode(F.sequence(F.lit(0), num_buckets - 1))),
        )


def measure_crowding(
    rows: DataFrame, on: Sequence[str], row_id: str
) -> SkewProfile | None:
    """Profile the hot keys, including null, that would fill at least half a shuffle partition.

    Returns None if there are no hot keys. Rows are sampled by a hash of ``row_id``. Spark pushes that
    filter down to the scan, so expensive columns are computed only for the sample.
    """
    key = F.col(*on) if len(on) == 1 else F.concat_ws("/", *on)
    num_partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket_budget = min(PIECES_PER_PARTITION * num_partitions, MAX_PIECES)
    max_hot_keys = min(2 * num_partitions, bucket_budget // 2)
    # The rollup's grand total sorts first, so one job yields both the sample size and the most frequent keys.
    key_counts = (
        rows.filter(_hash_sample(SAMPLE_ONE_IN, F.col(row_id)))
        .select(key.alias("key"))
        .rollup("key")
        .count()
        .orderBy(F.desc("count"), F.asc_nulls_first("key"))
        .limit(max_hot_keys + 1)
        .collect()
    )
    sample_size = key_counts[0]["count"] if key_counts else 0
    min_count = max(MIN_SIGHTINGS, sample_size / max_hot_keys)
    shares = {
        value: count * bucket_budget // sample_size
        for value, count in key_counts[1:]
        if count >= min_count
    }
    # Round down to powers of two so each row needs only a few isin checks, regardless of the number of hot keys.
    bucket_counts = {
        value: 2 ** (share.bit_length() - 1) for value, share in shares.items()
    }
    return (
        SkewProfile(
            key, bucket_counts, max(sample_size * SAMPLE_ONE_IN // bucket_budget, 1)
        )
        if bucket_counts
        else None
    )


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    *,
    row_id: str,
    origin: DataFrame | None = None,
) -> DataFrame:
    """Run an inner, left, semi or anti join where ``left`` may be skewed on the join key.

    If ``right`` is small enough to broadcast, no skew handling is needed. Otherwise left rows with a
    hot key are salted by ``row_id``, and the matching right rows are replicated for each salt.

    ``origin`` is an upstream DataFrame of ``left`` that contains all of its keys. It is profiled
    instead of ``left`` to avoid running the upstream joins twice.
    """
    on = [on] if isinstance(on, str) else list(on)
    origin = left if origin is None else origin
    if fits_broadcast(right):
        return left.join(right, on, how)
    if fits_broadcast(origin):
        right = prefilter_by_keys(right, origin, on)
    return _salted_join(
        left, right, on, how, row_id, measure_crowding(origin, on, row_id)
    )


def two_sided_skew_join(
    left: DataFrame,
    right: DataFrame,
    key: str,
    how: str = "inner",
    *,
    left_id: str,
    right_id: str,
    left_like: DataFrame | None = None,
) -> DataFrame:
    """Run a many-to-many inner or left join where either or both sides may be skewed.

    Each side is salted for its own hot keys and replicated for the other side's, which distributes each
    key's cross product over a grid of tasks. ``right_id`` must be non-null. ``left_like`` is a DataFrame
    that has the same hot keys as ``left`` but is cheaper to sample.
    """
    right = right.filter(F.col(key).isNotNull())
    if fits_broadcast(right):
        return left.join(right, key, how)
    left_skew = measure_crowding(
        left if left_like is None else left_like, [key], left_id
    )
    right_skew = measure_crowding(right, [key], right_id)
    if right_skew is None:
        return _salted_join(left, right, [key], how, left_id, left_skew)
    right, left = right_skew.salt(right, left, right_id, "_right_salt")
    joined = _salted_join(left, right, [key, "_right_salt"], how, left_id, left_skew)
    # Right-side hot keys always have matches, so drop the spurious unmatched rows caused by empty salt buckets.
    return joined.filter(
        F.col(right_id).isNotNull() | (right_skew.pieces_of_row() == 1)
    ).drop("_right_salt")


def with_previous_values(
    rows: DataFrame, key: str, order_by: Sequence[str], *lag_cols: str
) -> DataFrame:
    """Add row numbers and previous values per key, sorted by ``order_by``, which must have no ties.

    Adds a 1-based ``position`` and, for each of ``lag_cols``, ``previous_<name>``: the last non-null
    value in the key's preceding rows. Hot keys are split into range buckets that are processed in
    parallel. Each bucket's results are then adjusted using one summary row per preceding bucket.
    """
    skew_profile = measure_crowding(rows, [key], order_by[-1])
    if skew_profile is None:
        return _apply_lag_window(rows, key, order_by, lag_cols)

    is_hot_key = skew_profile.pieces_of_row() > 1
    rows = rows.withColumn("_place", F.struct(key, *order_by))
    bucket_id = F.when(
        is_hot_key, _range_bucket_id(rows.filter(is_hot_key), skew_profile.piece_rows)
    )
    rows = rows.withColumn(
        "_stretch", F.struct(F.col(key).alias("key"), bucket_id.alias("number"))
    )

    last_values = (
        F.max_by(name, F.when(F.col(name).isNotNull(), F.col("_place"))).alias(name)
        for name in lag_cols
    )
    preceding = (
        Window.partitionBy("_stretch.key")
        .orderBy("_stretch.number")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    previous_values = (
        F.last(name, ignorenulls=True).over(preceding).alias(name) for name in lag_cols
    )
    # One row per bucket, so the size is bounded by the number of range boundaries plus hot keys.
    bucket_starts = (
        rows.filter(is_hot_key)
        .groupBy("_stretch")
        .agg(F.count("*").alias("_rows"), *last_values)
        .select(
            "_stretch",
            F.struct(
                F.sum("_rows").over(preceding).alias("_rows"), *previous_values
            ).alias("_start"),
        )
    )
    return (
        _apply_lag_window(rows, "_stretch", order_by, lag_cols)
        .join(F.broadcast(bucket_starts), "_stretch", "left")
        .withColumn(
            "position", F.col("position") + F.coalesce("_start._rows", F.lit(0))
        )
        .withColumns(
            {
                f"previous_{name}": F.coalesce(f"previous_{name}", f"_start.{name}")
                for name in lag_cols
            }
        )
        .drop("_place", "_stretch", "_start")
    )


def top_n_per_key(
    rows: DataFrame,
    key: Sequence[str],
    order_by: Sequence[Column | str],
    n: int,
    name: str,
) -> DataFrame:
    """Return the first ``n`` rows per key, with a 1-based row number in column ``name``.

    The last entry of ``order_by`` must name a unique column. Up to ``windowGroupLimitThreshold``, Spark
    applies the limit in each task before the shuffle. For larger ``n``, a salted first pass does the same.
    """

    def rank_and_limit(
        candidates: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        row_number = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates.withColumn(name, row_number).filter(F.col(name) <= n)

    conf = rows.sparkSession.conf
    if n > int(conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = F.pmod(
            F.xxhash64(order_by[-1]),
            F.lit(int(conf.get("spark.sql.shuffle.partitions"))),
        )
        rows = rank_and_limit(rows, *key, salt)
    return rank_and_limit(rows, *key)


def prefilter_by_keys(
    table: DataFrame, batch_df: DataFrame, on: str | Sequence[str]
) -> DataFrame:
    """Filter a large table to the join keys of a small ``batch_df`` using a semi join.

    An outer or anti join cannot broadcast its left side, so even a tiny batch would shuffle the whole
    table. The semi join only scans it. The table is returned unchanged if it is already small enough
    to broadcast, or if the keys are too large to broadcast.
    """
    keys = batch_df.select(on).distinct()
    return (
        table.join(keys, keys.columns, "left_semi")
        if fits_broadcast(keys) and not fits_broadcast(table)
        else table
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate for ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        threshold >= 0
        and int(str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= threshold
    )


def _hash_sample(one_in: int, value: Column) -> Column:
    """Return a deterministic predicate that samples about ``1 / one_in`` of the values, independently of the salt."""
    return F.xxhash64(F.lit("sample"), value) <= -(2**63) + (2**64 - 1) // one_in


def _salted_join(
    left: DataFrame,
    right: DataFrame,
    on: list[str],
    how: str,
    row_id: str,
    skew_profile: SkewProfile | None,
) -> DataFrame:
    if skew_profile is None:
        return left.join(right, on, how)
    left, right = skew_profile.salt(left, right, row_id, "_salt")
    return left.join(right, [*on, "_salt"], how).drop("_salt")


def _apply_lag_window(
    rows: DataFrame,
    partition_col: str,
    order_by: Sequence[str],
    lag_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(partition_col).orderBy(*order_by)
    cumulative, preceding = (
        window.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1)
    )
    previous_values = {
        f"previous_{name}": F.last(name, ignorenulls=True).over(preceding)
        for name in lag_cols
    }
    return rows.withColumns(
        {"position": F.count("*").over(cumulative), **previous_values}
    )


def _range_bucket_id(hot_key_rows: DataFrame, rows_per_bucket: int) -> Column:
    """Return each row's range bucket ID: the number of sampled boundaries at or below its ``_place`` sort key.

    The boundaries are passed as one JSON literal, which Spark constant-folds, and are binary-searched per row.
    """
    boundary_sample = (
        hot_key_rows.select("_place")
        .filter(_hash_sample(rows_per_bucket, F.col("_place")))
        .orderBy(F.xxhash64("_place"))
        .limit(MAX_PIECES)
        .agg(
            F.to_json(F.collect_list("_place")).alias("as_json"),
            F.count("*").alias("size"),
        )
        .first()
    )
    boundaries = F.sort_array(
        F.from_json(
            F.lit(boundary_sample.as_json),
            ArrayType(hot_key_rows.schema["_place"].dataType),
        )
    )
    search_steps = F.lit(
        [2**bit for bit in range(boundary_sample.size.bit_length(), -1, -1)]
    )
    return F.aggregate(
        search_steps,
        F.lit(0),
        lambda acc, step: F.when(
            F.get(boundaries, acc + step - 1) <= F.col("_place"), acc + step
        ).otherwise(acc),
    )
