"""Parquet directories bucketed by a key, so that joins and aggregations on it avoid a shuffle.

Spark reads bucketing metadata only from its catalog, so each directory is registered as an
external table with a name derived from its path.
"""

from __future__ import annotations

import hashlib
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadflow.sources.filesystem import Files


class BucketSpec(NamedTuple):
    key: str
    number: int

    def write(self, df: DataFrame, path: str) -> None:
        """Write one sorted file per bucket."""
        table_name, location = _catalog_entry(df.sparkSession, path)
        writer = (
            df.repartition(self.number, self.key)
            .write.bucketBy(self.number, self.key)
            .sortBy(self.key)
        )
        writer.saveAsTable(table_name, format="parquet", path=location)

    def read(self, spark: SparkSession, path: str, schema: StructType) -> DataFrame:
        table_name, location = _catalog_entry(spark, path)
        escaped_path = location.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table_name} ({schema.toDDL()}) USING parquet "
            f"CLUSTERED BY ({self.key}) SORTED BY ({self.key}) INTO {self.number} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


def _catalog_entry(spark: SparkSession, path: str) -> tuple[str, str]:
    location = Files(spark, path).qualified(path)
    return f"leadflow_{hashlib.sha256(location.encode()).hexdigest()[:24]}", location
