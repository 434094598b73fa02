"""A directory of Parquet tables with atomic multi-table commits.

A table starts as a plain ``<table>.parquet`` file or directory, or does not exist. Each job run
writes parts alongside it and then creates one empty commit marker::

    leads.parquet
    leads/00000001-5f0c9a1e.append/
    scores/00000001-5f0c9a1e.append/
    _commits/00000001-5f0c9a1e

Readers see only parts from runs with a commit marker. An interrupted run therefore leaves every table
unchanged, even on object stores, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import takewhile
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.operators.skew import prefilter_by_keys
from leadflow.schema import STORED_TABLES, TABLES
from leadflow.sources.buckets import BucketSpec
from leadflow.sources.filesystem import Files
from leadflow.sources.scratch import new_scratch_path, scratch_space

log = logging.getLogger(__name__)

# ``fold`` compacts an incrementally written table once it has more than this many parts.
MAX_PARTS = 8

# Lookups push down an IN filter for up to this many keys, and a range filter otherwise.
_MAX_IN_LIST_KEYS = 256

# Part modes that hold a full snapshot. 'copy' also indicates that the base warehouse's rows are included.
_FULL_TABLE_MODES = ("replace", "copy")


class Upsert(NamedTuple):
    """Rows to insert or update by key. The key must be non-null and unique within ``rows``."""

    rows: DataFrame
    key: Sequence[str]


class _TablePart(NamedTuple):
    """One run's output for one table, in a directory named ``<run>.<mode>[.<detail>...][~<since>]``.

    ``details`` holds the key columns of an upsert, or the bucket spec of a bucketed snapshot.
    A part with ``since`` supersedes all preceding parts from that run onward.
    """

    path: str
    run: str = ""
    mode: str = "replace"
    details: Sequence[str] = ()
    since: str = ""

    @classmethod
    def named(cls, table_dir: str, name: str) -> _TablePart:
        stem, _, since = name.partition("~")
        run_id, _, kind = stem.partition(".")
        mode, *details = kind.split(".")
        return cls(f"{table_dir}/{name}", run_id, mode, details, since)

    @property
    def kind(self) -> str:
        return ".".join([self.mode, *self.details])

    @property
    def buckets(self) -> BucketSpec | None:
        return (
            BucketSpec(self.details[0], int(self.details[1]))
            if self.mode in _FULL_TABLE_MODES and self.details
            else None
        )


class Warehouse:
    """A snapshot of the tables under ``root`` at the time it was opened, plus this instance's own commits.

    ``root`` defaults to a new directory under the cluster's checkpoint directory. A missing table is
    read from ``base`` and copied on first write, so ``base`` is never modified.
    If an earlier job created the table here without a base, its rows are treated as appends to ``base``.
    A warehouse supports a single writer at a time and any number of readers.
    """

    def __init__(
        self, spark: SparkSession, root: str | None = None, base: str | None = None
    ):
        self.spark = spark
        self.root = str(root).rstrip("/") if root else new_scratch_path(spark, "output")
        self._files = Files(spark, self.root)
        has_separate_base = base and Files(spark, base).qualified(
            base
        ) != self._files.qualified(self.root)
        self._base = Warehouse(spark, base) if has_separate_base else None
        self._runs = self._committed_runs()
        self._histories: dict[str, list[_TablePart]] = {}
        self._schemas: dict[str, StructType] = {}

    @property
    def last_run(self) -> int:
        """The 1-based number of the latest committed run, or 0 if there is none."""
        return int(self._runs[-1].partition("-")[0]) if self._runs else 0

    def has(self, table: str) -> bool:
        return bool(self._history(table)) or self._needs_base(table)

    def holds(self, table: str) -> bool:
        """Return whether the table is stored entirely under ``root``."""
        return bool(self._history(table)) and not self._needs_base(table)

    def read(
        self,
        table: str,
        schema: StructType | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Read the table's current rows using its declared schema, falling back to ``schema``, then inference.

        ``keys`` holds the key values to look up and allows other rows to be pruned: Parquet statistics skip
        data where possible, and for small key sets the remaining unmatched rows are dropped before the merge.
        """
        if self._needs_base(table):
            return self._with_base(table, schema)
        if not self._history(table):
            raise FileNotFoundError(
                f"no table {table!r} in {(self._base or self).root}"
            )
        return self._merge(table, self._live_parts(table), schema, keys)

    def read_all(self, *tables: str) -> list[DataFrame]:
        return [self.read(table) for table in tables]

    def read_or_empty(
        self,
        table: str,
        schema: StructType | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        """Like ``read``, but return an empty DataFrame with the given or declared schema if the table is missing."""
        if self.has(table):
            return self.read(table, schema, keys)
        columns = [
            F.lit(None).cast(field.dataType).alias(field.name)
            for field in schema or TABLES[table].schema
        ]
        return self.spark.range(0).select(columns).limit(0)

    def highest_ids(self, *tables: str) -> dict[str, int]:
        """Return each table's maximum id, used as the offset for new ids. The id is the first column.

        The latest part provides a lower bound. Filtering for greater ids then lets Parquet
        statistics skip the remaining parts.
        """
        parts = {table: self._live_parts(table) for table in tables}
        latest_dfs = {
            table: self._scan(table, parts[table][-1:])
            for table in tables
            if len(parts[table]) > 1
        }
        lower_bounds = _get_max_ids(latest_dfs, at_least=dict.fromkeys(tables, 0))
        return _get_max_ids(
            {table: self.read(table) for table in tables if self.has(table)},
            at_least=lower_bounds,
        )

    def with_new_ids(self, table: str, numbered_df: DataFrame) -> DataFrame:
        """Assign new ids by adding the table's maximum id to ``serial`` from ``ScratchSpace.keep_numbered``."""
        return numbered_df.withColumn(
            TABLES[table].fields[0].name,
            F.col("serial") + self.highest_ids(table)[table],
        )

    def commit(
        self,
        *,
        append: Mapping[str, DataFrame] | None = None,
        replace: Mapping[str, DataFrame] | None = None,
        upsert: Mapping[str, Upsert] | None = None,
        buckets: Mapping[str, BucketSpec] | None = None,
    ) -> None:
        """Write changes to several tables in parallel and commit them atomically.

        ``buckets`` gives the bucket spec for each declared table in ``replace`` that should be bucketed.
        """
        writes = [(table, "append", df) for table, df in (append or {}).items()]
        writes += [
            (table, ".".join(["upsert", *key_cols]), df)
            for table, (df, key_cols) in (upsert or {}).items()
        ]
        base_copies = {
            table: self.read(table) for table, _, _ in writes if self._needs_base(table)
        }
        for table, df in {**base_copies, **(replace or {})}.items():
            mode = "copy" if self._needs_base(table) else "replace"
            writes.append(
                (table, ".".join([mode, *map(str, (buckets or {}).get(table, ()))]), df)
            )
        self._commit(writes)

    def save(self, table: str, df: DataFrame) -> DataFrame:
        """Replace one table and return a DataFrame that reads it back."""
        self.commit(replace={table: df})
        return self.read(table)

    def append_numbered(self, table: str, df: DataFrame) -> None:
        """Append rows to a declared table, assigning each a new id. ``df`` is evaluated exactly once."""
        with scratch_space(self.spark) as scratch:
            self.commit(
                append={table: self.with_new_ids(table, scratch.keep_numbered(df))}
            )

    def compact(self, min_parts: int = 2) -> list[str]:
        """Compact each table with at least ``min_parts`` parts into one to speed up reads. Return their names."""
        fragmented_tables = [
            table
            for table in self._written_tables()
            if len(self.live_paths(table)) >= min_parts
        ]
        if fragmented_tables:
            self.commit(
                replace={table: self.read(table) for table in fragmented_tables}
            )
        return fragmented_tables

    def fold(self) -> None:
        """Incrementally compact the latest parts of each table that has more than ``MAX_PARTS``.

        A part is rewritten only once the combined size of later parts reaches its own, so the cost of compacting
        after every batch scales with the new data, not the table size. Upserts are sorted by key
        so that a lookup reads only the Parquet pages containing its keys.
        """
        writes = []
        for table in self._written_tables():
            parts = self._live_parts(table)
            mergeable_parts = list(
                takewhile(lambda part: part.kind == parts[-1].kind, reversed(parts))
            )[::-1]
            if len(parts) > MAX_PARTS and len(mergeable_parts) > 1:
                sizes = [self._files.size(part.path) for part in mergeable_parts]
                start = next(
                    (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
                    len(sizes) - 2,
                )
                oldest_part = mergeable_parts[start]
                df = self._merge(table, mergeable_parts[start:])
                df = (
                    df.orderBy(*oldest_part.details)
                    if oldest_part.mode == "upsert"
                    else df.hint("rebalance")
                )
                writes.append(
                    (
                        table,
                        f"{oldest_part.kind}~{oldest_part.since or oldest_part.run}",
                        df,
                    )
                )
        if writes:
            self._commit(writes)

    def live_paths(self, table: str) -> list[str]:
        """Return the paths of the table's live parts. Other parts are superseded or left by interrupted runs."""
        return [part.path for part in self._live_parts(table)]

    def _commit(self, writes: Sequence[tuple[str, str, DataFrame]]) -> None:
        run_id = f"{self.last_run + 1:08d}-{uuid.uuid4().hex[:8]}"

        def write_part(table: str, kind: str, df: DataFrame) -> None:
            if table in TABLES:
                df = df.to(TABLES[table].schema)
            self._schemas[table] = df.schema
            part = _TablePart.named(f"{self.root}/{table}", f"{run_id}.{kind}")
            if part.buckets:
                part.buckets.write(df, part.path)
            else:
                df.write.parquet(part.path)

        with ThreadPoolExecutor(max(len(writes), 1)) as pool:
            for future in [
                pool.submit(inheritable_thread_target(self.spark)(write_part), *args)
                for args in writes
            ]:
                future.result()
        if self._committed_runs() != self._runs:
            raise RuntimeError(
                f"another job wrote to {self.root} meanwhile; nothing was committed"
            )
        self._files.write_text(f"{self.root}/_commits/{run_id}", "")
        self._runs.append(run_id)
        changed_tables = sorted({table for table, _, _ in writes})
        self._histories = {
            table: parts
            for table, parts in self._histories.items()
            if table not in changed_tables
        }
        log.info("committed run %s of %s in %s", run_id, changed_tables, self.root)

    def _written_tables(self) -> list[str]:
        return [
            name
            for name in self._files.names(self.root)
            if name.isidentifier() and not name.startswith("_")
        ]

    def _committed_runs(self) -> list[str]:
        return self._files.names(f"{self.root}/_commits")

    def _needs_base(self, table: str) -> bool:
        """Return whether the base warehouse has rows for this table that have not been copied here."""
        history = self._history(table)
        is_self_contained = history and (
            history[0].mode == "replace" or any(part.mode == "copy" for part in history)
        )
        return (
            not is_self_contained and self._base is not None and self._base.has(table)
        )

    def _with_base(self, table: str, schema: StructType | None) -> DataFrame:
        """Union the base rows with those added here, offsetting the added ids by the base's maximum id."""
        base_df = self._base.read(table, schema)
        if not self._history(table):
            return base_df
        if table in STORED_TABLES or table not in TABLES:
            for written_table in self._written_tables():
                if (
                    written_table not in TABLES
                    and self._history(written_table)
                    and self._needs_base(written_table)
                ):
                    raise ValueError(
                        f"{self.root} and {self._base.root} each have their own {written_table!r}, so the same work may "
                        "be in both; use a new output folder"
                    )
        added_df = self._merge(table, self._live_parts(table))
        if added_df.columns[0] in ("id", "reply_id"):
            added_df = added_df.withColumn(
                added_df.columns[0], added_df[0] + self._base.highest_ids(table)[table]
            )
        return base_df.unionByName(added_df)

    def _history(self, table: str) -> list[_TablePart]:
        """Return every committed part of the table, oldest first."""
        if table not in self._histories:
            table_dir = f"{self.root}/{table}"
            committed_runs = set(self._runs)
            initial_parts = (
                [_TablePart(f"{table_dir}.parquet")]
                if self._files.exists(f"{table_dir}.parquet")
                else []
            )
            run_parts = (
                [
                    _TablePart.named(table_dir, name)
                    for name in self._files.names(table_dir)
                ]
                if committed_runs
                else []
            )
            # A run that copies a table from the base also changes it, and the copy must come first.
            run_parts.sort(
                key=lambda part: (part.run, part.mode not in _FULL_TABLE_MODES)
            )
            self._histories[table] = initial_parts + [
                part for part in run_parts if part.run in committed_runs
            ]
        return self._histories[table]

    def _live_parts(self, table: str) -> list[_TablePart]:
        """Return the table's latest full snapshot and subsequent changes, oldest first."""
        parts = []
        for part in self._history(table):
            if part.mode in _FULL_TABLE_MODES or part.since:
                parts = [
                    earlier_part
                    for earlier_part in parts
                    if earlier_part.run < part.since
                ]
            parts.append(part)
        return parts

    def _merge(
        self,
        table: str,
        parts: Sequence[_TablePart],
        schema: StructType | None = None,
        keys: DataFrame | None = None,
    ) -> DataFrame:
        pushdown_filter = None if keys is None else _build_pushdown_filter(keys)

        def apply_key_filter(df: DataFrame) -> DataFrame:
            return (
                df
                if keys is None
                else prefilter_by_keys(
                    df.filter(pushdown_filter), keys, keys.columns
                ).select(df.columns)
            )

        upsert_parts = [part for part in parts[1:] if part.mode == "upsert"]
        target_df = apply_key_filter(
            self._scan(
                table,
                [parts[0], *(part for part in parts[1:] if part.mode == "append")],
                schema,
            )
        )
        if not upsert_parts:
            return target_df
        key_cols = upsert_parts[0].details
        run_order = F.substring_index("_metadata.file_path", "/", -2)
        upserts_df = apply_key_filter(
            self._scan(table, upsert_parts, target_df.schema).withColumn(
                "_run", run_order
            )
        )
        latest_df = upserts_df.groupBy(key_cols).agg(
            F.max_by(F.struct(target_df.columns), "_run").alias("row")
        )
        return latest_df.select("row.*").unionByName(
            target_df.join(latest_df, key_cols, "left_anti")
        )

    def _scan(
        self, table: str, parts: Sequence[_TablePart], schema: StructType | None = None
    ) -> DataFrame:
        schema = (
            TABLES[table].schema
            if table in TABLES
            else schema or self._schemas.get(table)
        )
        if len(parts) == 1 and parts[0].buckets:
            return parts[0].buckets.read(self.spark, parts[0].path, schema)
        return (self.spark.read.schema(schema) if schema else self.spark.read).parquet(
            *(part.path for part in parts)
        )


def _build_pushdown_filter(keys: DataFrame) -> Column:
    """Build a predicate that matches all ``keys`` and can be pushed down to the Parquet reader."""
    key_col = keys.columns[-1]
    key_values = [
        value
        for (value,) in keys.select(key_col).distinct().take(_MAX_IN_LIST_KEYS + 1)
    ]
    if len(key_values) <= _MAX_IN_LIST_KEYS:
        return F.col(key_col).isin(key_values)
    return F.col(key_col).between(*keys.agg(F.min(key_col), F.max(key_col)).first())


def _get_max_ids(
    tables: Mapping[str, DataFrame], at_least: dict[str, int]
) -> dict[str, int]:
    if not tables:
        return at_least
    higher_id_dfs = (
        df.filter(df[0] > at_least[name]).select(F.lit(name), df[0])
        for name, df in tables.items()
    )
    return at_least | dict(
        reduce(DataFrame.union, higher_id_dfs)
        .toDF("table", "id")
        .groupBy("table")
        .max("id")
        .collect()
    )
