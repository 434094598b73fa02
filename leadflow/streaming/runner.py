"""Shared streaming infrastructure: file sources, checkpointing and micro-batch execution."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from leadflow.operators.grouping import select_upserts
from leadflow.operators.intake import parse_envelopes
from leadflow.schema import TABLES
from leadflow.sources.scratch import scratch_space
from leadflow.sources.warehouse import Upsert, Warehouse

BACKFILL_BATCHES = 3

# Without a watermark, state grows unbounded, so store it on disk rather than on the heap.
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)
_STATE_STORE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": _ROCKSDB_PROVIDER,
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamSettings:
    """Source, checkpoint, trigger and compaction settings for a stream.

    source_dir: landing directory with one subdirectory per table, such as ``submissions/``.
        If unset, the stored table is backfilled through the stream in a few batches.
    progress_dir: checkpoint root for offsets and state; defaults to ``_progress`` in the output directory.
    every: a trigger interval such as '30 seconds', to run until stopped. If unset, the stream stops
        after processing the available input.
    files_per_batch: maximum number of files per table in each micro-batch.
    compact_every: compact each output table into a single part after this many batches. The newest
        parts are merged regardless of this setting, so each batch reads only a few.
    """

    source_dir: str | None = None
    progress_dir: str | None = None
    every: str | None = None
    files_per_batch: int = 1000
    compact_every: int | None = None


class StreamRun:
    """A single run of the streaming job ``name``. Resumes from any checkpoint in its progress directory."""

    def __init__(
        self, name: str, data: Warehouse, output: Warehouse, settings: StreamSettings
    ):
        self.spark = data.spark
        self.data = data
        self.output = output
        self.settings = settings
        self.progress_dir = (
            f"{settings.progress_dir or output.root + '/_progress'}/{name}"
        )

    def feed(self, table: str) -> DataFrame:
        """Read the table as a stream with its declared schema."""
        if self.settings.source_dir:
            input_dir = f"{self.settings.source_dir}/{table}"
            files_per_batch = self.settings.files_per_batch
        else:
            input_dir, file_count = self._backfill_folder(table)
            files_per_batch = min(
                math.ceil(file_count / BACKFILL_BATCHES), self.settings.files_per_batch
            )
        return (
            self._reader(files_per_batch)
            .schema(TABLES[table].schema)
            .parquet(input_dir)
        )

    def for_each_delivery(
        self, handler: Callable[[DataFrame], None], json_lines: bool
    ) -> None:
        """Call ``handler`` on each batch of submissions. Invalid JSON lines are quarantined in ``unreadable_lines``."""
        if not (json_lines and self.settings.source_dir):
            return self.for_each_batch(self.feed("submissions"), handler)

        def parse_and_route(batch: DataFrame) -> None:
            with scratch_space(self.spark) as scratch:
                parsed = scratch.keep(parse_envelopes(batch))
                unreadable = parsed.filter(~F.col("readable")).select(batch.columns)
                if not unreadable.isEmpty():
                    self.output.commit(
                        upsert={
                            "unreadable_lines": Upsert(
                                unreadable.distinct(), batch.columns
                            )
                        }
                    )
                handler(
                    parsed.filter("readable").select(TABLES["submissions"].schema.names)
                )

        raw_lines = self._reader(self.settings.files_per_batch).text(
            f"{self.settings.source_dir}/submissions"
        )
        line_columns = F.col("_metadata.file_path").alias(
            "file_name"
        ), F.make_valid_utf8("value").alias("line_text")
        self.for_each_batch(
            raw_lines.filter(F.col("value") != "").select(*line_columns),
            parse_and_route,
        )

    def for_each_batch(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame], None],
        mode: str = "append",
    ) -> None:
        """Run the stream until it terminates. After a restart, ``handler`` may receive the last batch again."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            handler(batch)
            if (
                self.settings.compact_every
                and (batch_id + 1) % self.settings.compact_every == 0
            ):
                self.output.compact()
            self.output.fold()

        trigger = (
            {"processingTime": self.settings.every}
            if self.settings.every
            else {"availableNow": True}
        )
        writer = (
            stream.writeStream.outputMode(mode)
            .foreachBatch(process_batch)
            .trigger(**trigger)
        )
        with _with_default_conf(self.spark, _STATE_STORE_CONF):
            query = writer.option(
                "checkpointLocation", f"{self.progress_dir}/checkpoint"
            ).start()
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def keep_table(
        self, agg_df: DataFrame, table: str, key: Sequence[str]
    ) -> DataFrame:
        """Run a streaming aggregation to completion, upserting each batch's changed groups. Returns the table."""
        self.for_each_batch(
            agg_df,
            lambda batch: self.output.commit(upsert={table: Upsert(batch, key)}),
            "update",
        )
        return self.output.read_or_empty(table, agg_df.schema)

    def upsert_if_better(
        self, df: DataFrame, table: str, key: str, sort_key: Column
    ) -> None:
        """Upsert rows that have a new key or sort strictly before the existing row by ``sort_key``."""
        with scratch_space(self.spark) as scratch:
            df = scratch.keep(df)
            upserts = select_upserts(
                self.output.read_or_empty(table, df.schema, df.select(key)),
                df,
                key,
                sort_key,
            )
            self.output.commit(upsert={table: Upsert(upserts, [key])})

    def _reader(self, files_per_batch: int) -> DataStreamReader:
        return self.spark.readStream.option(
            "maxFilesPerTrigger", files_per_batch
        ).option("maxFileAge", "36500d")

    def _backfill_folder(self, table: str) -> tuple[str, int]:
        """Return the directory and file count of the table's backfill snapshot.

        The snapshot is created on the first run and stored next to the checkpoint. A restart must see the same
        files; otherwise, rows from a table rewritten between runs would be treated as new.
        """
        snapshots = Warehouse(self.spark, f"{self.progress_dir}/backfill")
        if not snapshots.has(table):
            df = self.data.read(table)
            min_files = BACKFILL_BATCHES * self.spark.sparkContext.defaultParallelism
            snapshots.save(
                table,
                df if len(df.inputFiles()) >= min_files else df.repartition(min_files),
            )
        return snapshots.live_paths(table)[0], len(snapshots.read(table).inputFiles())


@contextmanager
def _with_default_conf(
    spark: SparkSession, defaults: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults to unset session config keys. A query retains the config it starts with."""
    unset_keys = [name for name in defaults if spark.conf.get(name, None) is None]
    for name in unset_keys:
        spark.conf.set(name, defaults[name])
    try:
        yield
    finally:
        for name in unset_keys:
            spark.conf.unset(name)
