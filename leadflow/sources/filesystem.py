"""File operations missing from the DataFrame API, for any file system Spark is configured to use."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


class Files:
    """Wrapper around the file system for ``path``, resolved from the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._gateway = spark.sparkContext._gateway
        self._hadoop = self._gateway.jvm.org.apache.hadoop.fs
        self._path = self._hadoop.Path
        self._fs = self._path(path).getFileSystem(spark._jsc.hadoopConfiguration())

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def qualified(self, path: str) -> str:
        return self._fs.makeQualified(self._path(path)).toString()

    def parent(self, path: str) -> str:
        return self._path(self.qualified(path)).getParent().toString()

    def names(self, directory: str) -> list[str]:
        """Return the sorted entry names in a directory, or an empty list if it does not exist."""
        if not self.is_folder(directory):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def starts_with(self, path: str, prefix: str) -> bool:
        stream = self._fs.open(self._path(path))
        try:
            return stream.readNBytes(len(prefix.encode())) == prefix.encode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._fs.create(self._path(path), True)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()

    def publish(self, staged_path: str, target_path: str) -> None:
        """Move a staged file or directory to its final path. A file overwrites any existing version."""
        self._fs.mkdirs(self._path(self.parent(target_path)))
        if not self.exists(target_path) and self._fs.rename(
            self._path(staged_path), self._path(target_path)
        ):
            return
        options = self._gateway.new_array(self._hadoop.Options.Rename, 1)
        options[0] = self._hadoop.Options.Rename.OVERWRITE
        context = self._hadoop.FileContext.getFileContext(
            self._fs.getUri(), self._fs.getConf()
        )
        context.rename(self._path(staged_path), self._path(target_path), options)

    @contextmanager
    def temporary_folder(self, parent: str) -> Iterator[str]:
        """Create a directory under ``parent`` and delete it when the ``with`` block exits."""
        directory = self._new_folder(parent)
        try:
            yield directory
        finally:
            self._fs.delete(self._path(directory), True)

    def session_folder(self, parent: str) -> str:
        """Create a directory under ``parent`` that is deleted when the Spark application exits."""
        directory = self._new_folder(parent)
        self._fs.deleteOnExit(self._path(directory))
        return directory

    def _new_folder(self, parent: str) -> str:
        directory = f"{parent}/_leadflow-{uuid.uuid4().hex}"
        self._fs.mkdirs(self._path(directory))
        return directory
