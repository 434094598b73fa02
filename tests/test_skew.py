"""Tests that skew-aware operators match their standard equivalents and split a hot key holding a third of all rows."""

import statistics
from collections import defaultdict

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from leadflow.operators.ordered import as_of_join, exact_median
from leadflow.operators.skew import (
    with_previous_values,
    measure_crowding,
    skew_join,
    two_sided_skew_join,
)
from tests.support import executed_plan, settings, collect_sorted_tuples

NUM_ROWS = 30_000


@pytest.fixture(autouse=True)
def fixed_partitions(spark, no_broadcast):
    with settings(
        spark,
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "16"},
    ):
        yield


@pytest.fixture
def crowded(spark):
    """Return skewed rows: a third have the key 'hot' (half of them tied on time) and a sixth have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "hot").when(
        row_id % 6 != 1, (row_id % 2000).cast("string")
    )
    time = F.when(row_id % 6 == 0, 500).otherwise(F.pmod(F.hash(row_id), F.lit(1000)))
    return spark.range(NUM_ROWS).select(
        row_id,
        key.alias("key"),
        time.alias("time"),
        F.when(row_id % 997 < 3, row_id).alias("rare"),
    )


@pytest.fixture
def lookup(spark):
    key = F.when(F.col("id") < 2, "hot").when(
        F.col("id") > 2, (F.col("id") * 3).cast("string")
    )
    return spark.range(900).select(key.alias("key"), F.col("id").alias("other"))


def largest_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_detects_only_hot_keys(spark, crowded):
    assert set(measure_crowding(crowded, ["key"], "id").pieces) == {"hot", None}
    assert set(
        measure_crowding(crowded.filter("key = 'hot'"), ["key"], "id").pieces
    ) == {"hot"}
    assert not measure_crowding(crowded, ["key", "id"], "id")
    assert not measure_crowding(crowded.limit(0), ["key"], "id")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_standard_join(crowded, lookup, how):
    assert collect_sorted_tuples(
        skew_join(crowded, lookup, "key", how, row_id="id")
    ) == collect_sorted_tuples(crowded.join(lookup, "key", how))


def test_skew_join_balances_partitions(crowded, lookup):
    assert largest_partition_fraction(crowded.join(lookup, "key", "left")) > 0.33
    assert (
        largest_partition_fraction(
            skew_join(crowded, lookup, "key", "left", row_id="id")
        )
        < 0.17
    )


def test_small_right_side_is_broadcast_without_salting(spark, crowded, lookup):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10MB"}):
        plan = executed_plan(skew_join(crowded, lookup, "key", "left", row_id="id"))
    assert "BroadcastHashJoin" in plan and "_salt" not in plan


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_small_left_side_prefilters_right_side_with_semi_join(
    spark, crowded, lookup, how
):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100KB"}):
        joined_df = skew_join(lookup, crowded, "key", how, row_id="other")
        assert "LeftSemi, BuildRight" in executed_plan(joined_df)
        assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
            lookup.join(crowded, "key", how)
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_two_sided_skew_join_balances_skewed_right_side(crowded, lookup, how):
    joined_df = two_sided_skew_join(
        lookup, crowded, "key", how, left_id="other", right_id="id"
    )
    assert collect_sorted_tuples(joined_df) == collect_sorted_tuples(
        lookup.join(crowded, "key", how)
    )
    assert largest_partition_fraction(joined_df) < 0.17


def test_hot_key_on_both_sides_produces_each_pair_once(crowded):
    left_df = crowded.filter("id < 4500").select("key", F.col("id").alias("other"))
    right_df = crowded.filter("id between 4500 and 9000")
    checksum_aggs = F.count("*"), F.bit_xor(F.xxhash64("other", "id"))
    joined_df = two_sided_skew_join(
        left_df, right_df, "key", "left", left_id="other", right_id="id"
    )
    assert "_right_salt" in executed_plan(joined_df) and " _salt" in executed_plan(
        joined_df
    )
    assert (
        joined_df.agg(*checksum_aggs).first()
        == left_df.join(right_df, "key", "left").agg(*checksum_aggs).first()
    )


def test_with_previous_values_matches_standard_window(crowded):
    window = Window.partitionBy("key").orderBy("time", "id")
    last_rare = F.last("rare", True).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    expected_df = crowded.select(
        "*", F.row_number().over(window), F.lag("id").over(window), last_rare
    )
    actual_df = with_previous_values(crowded, "key", ["time", "id"], "id", "rare")
    assert collect_sorted_tuples(actual_df) == collect_sorted_tuples(expected_df)
    assert largest_partition_fraction(actual_df.filter("position > 0")) < 0.2


def test_exact_median(crowded):
    values_by_key = defaultdict(list)
    df = crowded.withColumn("value", F.when(F.col("id") % 11 > 0, F.hash("id")))
    for key, value in collect_sorted_tuples(
        df.dropna(subset=["key", "value"]), "key", "value"
    ):
        values_by_key[key].append(value)
    expected = {k: statistics.median(v) for k, v in values_by_key.items()}
    assert (
        dict(collect_sorted_tuples(exact_median(df, "key", "value", "id"))) == expected
    )


def test_as_of_join_matches_latest_row_at_or_before_each_event(crowded):
    events_df = crowded.filter("id < 6000").select("id", "key", "time")
    history_df = crowded.select(
        "id",
        "key",
        F.nullif("time", F.lit(7)).alias("since"),
        F.col("id").alias("seen"),
    )
    latest_ids = defaultdict(dict)
    for row_id, key, since, _ in collect_sorted_tuples(history_df.dropna()):
        latest_ids[key][since] = row_id

    def get_expected_id(key, time):
        return latest_ids[key].get(
            max((since for since in latest_ids[key] if since <= time), default=None)
        )

    actual = collect_sorted_tuples(
        as_of_join(events_df, "key", "time", past=(history_df, "since")),
        "id",
        "past.seen",
    )
    assert actual == [
        (row_id, get_expected_id(key, time))
        for row_id, key, time in collect_sorted_tuples(events_df)
    ]
