"""Intermediate tables in the cluster's shared checkpoint directory.

A result used by several downstream steps is written once and read back. Unlike a cached or locally
checkpointed DataFrame, it survives executor loss.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.sources.filesystem import Files

# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``.

    Only a session on one machine may leave it unset. It then gets a folder that goes when the application ends.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    temp_uri = Path(tempfile.gettempdir()).as_uri()
    sc.setCheckpointDir(Files(spark, temp_uri).session_folder(temp_uri))
    return sc.getCheckpointDir()


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/leadflow-{purpose}-{uuid.uuid4().hex}"


class ScratchSpace:
    """A directory of intermediate tables."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def keep(self, df: DataFrame, partition_by: str | None = None) -> DataFrame:
        """Materialize ``df`` to Parquet and return a DataFrame that reads it back."""
        path = f"{self.folder}/{uuid.uuid4().hex}"
        df.write.parquet(path, partitionBy=partition_by)
        return self.spark.read.schema(df.schema).parquet(path)

    def keep_numbered(
        self, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Like ``keep``, but add a ``serial`` column of unique positive integers, possibly with gaps.

        Numbers are interleaved across partitions, which avoids a shuffle and keeps them close to
        the row count. They are persisted, so they stay stable when a downstream task is retried.
        """
        materialized_df = self.keep(
            df.withColumn("serial", F.monotonically_increasing_id()), partition_by
        )
        partition_id = F.shiftright("serial", _ROW_BITS)
        row_index = F.col("serial").bitwiseAND(2**_ROW_BITS - 1)
        num_partitions = (materialized_df.agg(F.max(partition_id)).first()[0] or 0) + 1
        return materialized_df.withColumn(
            "serial", row_index * num_partitions + partition_id + 1
        )


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[ScratchSpace]:
    """Yield a scratch space whose tables are deleted when the ``with`` block exits."""
    checkpoint_dir = get_checkpoint_dir(spark)
    with Files(spark, checkpoint_dir).temporary_folder(checkpoint_dir) as temp_dir:
        yield ScratchSpace(spark, temp_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` for the application's lifetime, so DataFrames returned to callers can depend on it."""
    spark = df.sparkSession
    checkpoint_dir = get_checkpoint_dir(spark)
    return ScratchSpace(
        spark, Files(spark, checkpoint_dir).session_folder(checkpoint_dir)
    ).keep(df)
