"""Read raw text files line by line, so that a malformed line cannot corrupt other lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.times import timestamp_literal

FILE_KEY = ["file_name", "delivered_at"]
LINE_ORDER_COLUMNS = ["block_start", "place"]


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return the ``FILE_KEY`` of every file under ``path`` without reading file contents."""
    return spark.read.format("binaryFile").load(path).select(*_file_key_columns())


def read_lines(spark: SparkSession, path: str, since: datetime) -> DataFrame:
    """Read files delivered at or after ``since`` into ``line_text`` rows. Older files are not opened.

    ``FILE_KEY`` identifies a line's file, and ``LINE_ORDER_COLUMNS`` orders the lines of a file split across tasks.
    """
    lines_df = spark.read.text(path).select(
        *_file_key_columns(),
        F.col("_metadata.file_block_start").alias("block_start"),
        F.make_valid_utf8("value").alias("line_text"),
    )
    return lines_df.filter(
        F.col("delivered_at") >= timestamp_literal(since)
    ).withColumn("place", F.monotonically_increasing_id())


def _file_key_columns() -> list[Column]:
    since_epoch = F.unix_millis("_metadata.file_modification_time") * F.expr(
        "INTERVAL 1 MILLISECOND"
    )
    delivered_at = F.expr("TIMESTAMP_NTZ '1970-01-01'") + since_epoch
    return [
        F.col("_metadata.file_path").alias("file_name"),
        delivered_at.alias("delivered_at"),
    ]
