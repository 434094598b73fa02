"""Spark session setup for the CLI."""

from __future__ import annotations

from pyspark.sql import SparkSession


def get_session(app_name: str = "leadflow") -> SparkSession:
    """Return the active session or create one. Master and resources come from ``spark-submit``."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        # Parquet data is several times larger in memory; account for that in broadcast join size estimates.
        .config("spark.sql.sources.fileCompressionFactor", "4")
        # Capturing the Python call site of every column expression makes large plans slow to build.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .getOrCreate()
    )
