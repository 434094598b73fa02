"""Manifest-based I/O for file formats that Spark has no writer for.

Tasks write files directly, under names unique to each task attempt, and return one row per file.
Spark commits those rows as the directory's manifest. Readers only open files in the manifest, so orphan files
from failed or retried tasks are ignored. A directory without a manifest is incomplete.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator
from typing import Any
from urllib.parse import quote

import pyarrow as pa
import pyarrow.fs as arrow_fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from leadflow.sources.filesystem import Files

MANIFEST = "manifest.parquet"

# Hadoop URI schemes mapped to their Arrow equivalents.
_SCHEMES = {"s3a": "s3", "s3n": "s3"}


def prepare_output_dir(spark: SparkSession, output_dir: str) -> str:
    """Return the fully qualified URI of the output directory. Raise if it already holds committed output."""
    filesystem = Files(spark, output_dir)
    if filesystem.exists(f"{output_dir}/{MANIFEST}"):
        raise FileExistsError(f"{output_dir} already holds finished output")
    return filesystem.qualified(output_dir)


def open_part_file(
    output_uri: str, file_index: int, suffix: str
) -> tuple[str, pa.NativeFile]:
    """Open a part file for the current task and return its name and stream. Names sort by partition, then index."""
    filename = f"part-{TaskContext.get().partitionId():07d}-{file_index:06d}-{uuid.uuid4().hex[:12]}{suffix}"
    filesystem, path = _resolve_filesystem(output_uri)
    filesystem.create_dir(path)
    return filename, filesystem.open_output_stream(
        f"{path}/{filename}", compression=None, buffer_size=2**20
    )


def write_manifest(manifest_df: DataFrame, output_dir: str) -> DataFrame:
    """Commit the manifest, which has one row per ``file`` in the directory, and read it back."""
    manifest_df.write.parquet(f"{output_dir}/{MANIFEST}")
    return read_manifest(manifest_df.sparkSession, output_dir)


def read_manifest(spark: SparkSession, input_dir: str) -> DataFrame:
    return spark.read.parquet(f"{input_dir}/{MANIFEST}")


def read_files(
    manifest_df: DataFrame,
    input_dir: str,
    read_fn: Callable[[pa.NativeFile, dict[str, Any]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Distribute the files across tasks and call ``read_fn`` with each open file and its manifest entry."""
    spark = manifest_df.sparkSession
    input_uri = Files(spark, input_dir).qualified(input_dir)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, path = _resolve_filesystem(input_uri)
        for batch in batches:
            for entry in batch.to_pylist():
                with filesystem.open_input_file(
                    f"{path}/{entry['file']}"
                ) as input_file:
                    yield from read_fn(input_file, entry)

    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return manifest_df.repartitionByRange(num_partitions, "file").mapInArrow(
        read_partition, schema
    )


def _resolve_filesystem(uri: str) -> tuple[arrow_fs.FileSystem, str]:
    scheme, _, rest = uri.partition(":")
    if scheme == "file":
        return arrow_fs.LocalFileSystem(), "/" + rest.lstrip("/")
    return arrow_fs.FileSystem.from_uri(
        f"{_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
