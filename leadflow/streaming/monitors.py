"""Streaming jobs that monitor intake volume, submission bursts and scoring latency."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from leadflow.functions.times import seconds_between, time_bucket
from leadflow.operators.grouping import first_per_key
from leadflow.operators.intake import screen_submissions, deduplicate_submissions
from leadflow.sources.warehouse import Warehouse
from leadflow.streaming.runner import StreamRun, StreamSettings

BURST_GAP_SECONDS = 30 * 60
SCORING_DEADLINE_SECONDS = 10 * 60


def stream_intake_volume(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Maintain ``intake_volume``: counts of received, accepted and quarantined submissions per clock hour."""
    run = StreamRun(
        "intake_volume",
        Warehouse(spark, data_dir),
        Warehouse(spark, output_dir),
        settings,
    )
    hourly_counts = (
        _screen_and_deduplicate(run.feed("submissions"), "accepted")
        .groupBy(F.window("received_at", "1 hour")["start"].alias("hour_start"))
        .agg(
            F.count("*").alias("received"),
            F.count_if("accepted").alias("accepted"),
            F.count_if(~F.col("accepted")).alias("quarantined"),
        )
    )
    return run.keep_table(hourly_counts, "intake_volume", ["hour_start"])


def stream_submission_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Detect double submits and bots: two or more submissions from one email address, at most 30 minutes apart.

    The stream maintains ``submission_slots``, one row per email and 30-minute slot, which is sessionized
    into bursts. A late submission updates only one slot, even when it merges two bursts.
    """
    run = StreamRun(
        "submission_bursts",
        Warehouse(spark, data_dir),
        Warehouse(spark, output_dir),
        settings,
    )
    slots = (
        _screen_and_deduplicate(run.feed("submissions"), "email")
        .filter(F.col("email").isNotNull())
        .groupBy(
            F.lower("email").alias("email"),
            time_bucket("received_at", BURST_GAP_SECONDS).alias("slot"),
        )
        .agg(
            F.min("received_at").alias("first_at"),
            F.max("received_at").alias("last_at"),
            F.count("*").alias("submission_count"),
        )
    )
    return merge_slots_into_bursts(
        run.keep_table(slots, "submission_slots", ["email", "slot"])
    )


def stream_scoring_lag(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: StreamSettings = StreamSettings(),
    salts: int = 4,
) -> DataFrame:
    """Maintain ``scoring_lag``: each submission with its first scoring reply within ten minutes, or nulls.

    This is a stream-stream join in which either side may arrive first. The join key includes the reply's
    ten-minute slot and one of ``salts`` salt values, so a submission with many replies does not skew state
    toward one partition. Submissions are replicated once per salt. Do not change ``salts`` when resuming a stream.
    """
    output = Warehouse(spark, output_dir)
    run = StreamRun("scoring_lag", Warehouse(spark, data_dir), output, settings)
    submissions = run.feed("submissions").select("ingest_id", "received_at")
    replies = run.feed("score_replies").select("ingest_id", "reply_id", "fetched_at")

    received_slot = time_bucket("received_at", SCORING_DEADLINE_SECONDS)
    lag = seconds_between("received_at", "fetched_at")
    salt = F.pmod(F.xxhash64("reply_id"), F.lit(salts)).cast("int")
    extra_join_keys = {
        "slot": time_bucket("fetched_at", SCORING_DEADLINE_SECONDS),
        "salt": salt,
    }
    matches = (
        _deduplicate_stream(submissions)
        .withColumn("slot", F.explode(F.array(received_slot, received_slot + 1)))
        .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(salts - 1))))
        .join(replies.withColumns(extra_join_keys), ["ingest_id", *extra_join_keys])
        .filter(lag.between(0, SCORING_DEADLINE_SECONDS))
        .drop(*extra_join_keys)
    )
    # An outer join would need a watermark. Instead, emit each submission immediately and let a match overwrite it.
    candidates = matches.unionByName(submissions, allowMissingColumns=True)
    sort_key = F.struct(
        F.col("reply_id").isNull().alias("unanswered"), "fetched_at", "reply_id"
    )

    def upsert_batch(batch: DataFrame) -> None:
        first_replies = first_per_key(
            batch, ["ingest_id"], [sort_key], "received_at", "reply_id", "fetched_at"
        )
        run.upsert_if_better(first_replies, "scoring_lag", "ingest_id", sort_key)

    run.for_each_batch(candidates, upsert_batch)
    lag_df = output.read_or_empty("scoring_lag", candidates.schema)
    return lag_df.select(
        "ingest_id",
        "received_at",
        "reply_id",
        F.floor(lag * 1000).cast("bigint").alias("lag_ms"),
    )


def merge_slots_into_bursts(slots: DataFrame) -> DataFrame:
    """Sessionize adjacent slots into bursts. Each email has at most 48 slots a day, which bounds partition skew."""
    email_window = Window.partitionBy("email").orderBy("slot")
    starts_burst = F.coalesce(
        seconds_between("previous_at", "first_at") > BURST_GAP_SECONDS, F.lit(True)
    )
    return (
        slots.withColumn("previous_at", F.lag("last_at").over(email_window))
        .withColumn("burst", F.count_if(starts_burst).over(email_window))
        .groupBy("email", "burst")
        .agg(
            F.min("first_at").alias("first_at"),
            F.max("last_at").alias("last_at"),
            F.sum("submission_count").alias("submission_count"),
        )
        .filter(F.col("submission_count") >= 2)
        .drop("burst")
    )


def _screen_and_deduplicate(submissions: DataFrame, column: str) -> DataFrame:
    """Screen submissions before deduplicating them, so only three narrow columns are shuffled."""
    return _deduplicate_stream(
        screen_submissions(submissions).select("ingest_id", "received_at", column)
    )


def _deduplicate_stream(submissions: DataFrame) -> DataFrame:
    """Remove redelivered submissions from a stream.

    Unlike a batch job, a stream shuffles every duplicate to the task that holds the state for its ID. Each Arrow
    batch is therefore deduplicated before the shuffle, so a sender stuck in a retry loop cannot overload that task.
    """

    def deduplicate_batches(batches):
        for batch in batches:
            yield from pa.table(batch).group_by(
                batch.schema.names, use_threads=False
            ).aggregate([]).to_batches()

    return deduplicate_submissions(
        submissions.mapInArrow(deduplicate_batches, submissions.schema)
    )
