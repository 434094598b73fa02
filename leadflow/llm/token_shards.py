"""Store a tokenised corpus as shards of grammar-compressed token IDs.

Each shard is a NumPy ``.npz`` file containing the ``Grammar`` arrays for its concatenated token IDs, the
``doc_ids``, their null mask (``unnamed``), and the token offsets of each document (``bounds``).
The folder's manifest records each shard's global token offset as ``start``.
"""

from __future__ import annotations

import io
from collections.abc import Iterator
from pathlib import Path
from typing import Any, BinaryIO

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.llm.batches import (
    WorkerLocal,
    to_list_array,
    iter_chunk_slices,
    flatten_list_array,
)
from leadflow.llm.files import (
    prepare_output_dir,
    open_part_file,
    read_files,
    read_manifest,
    write_manifest,
)
from leadflow.llm.grammar import Grammar, compress
from leadflow.llm.rows import sanitize_text
from leadflow.llm.tokenizing import TextEncoder
from leadflow.llm.totals import with_running_totals
from leadflow.sources.scratch import scratch_space


def write_token_shards(
    docs: DataFrame,
    folder: str,
    tokenizer_path: str,
    *,
    end_id: int,
    shard_tokens: int = 2**20,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each, and write them to a new folder in ascending ID order.

    Returns the manifest, with columns ``file``, ``documents``, ``n_tokens``, ``bytes`` and ``start``. A shard is
    closed at the first document boundary at or past ``shard_tokens``, so documents never span shards.

    Null text is treated as empty and stored as just ``end_id``. Null IDs sort last, ties on ID are broken by
    a hash of the text, and duplicate rows are preserved. Empty input produces no shards. Other columns are
    ignored.
    """
    spark = docs.sparkSession
    output_dir = prepare_output_dir(spark, folder)
    encoders = WorkerLocal(
        spark, TextEncoder, Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenise_batch(batch: pa.RecordBatch) -> pa.Table:
        token_ids, offsets = encoders.get().encode(batch["text"])
        terminated_ids = to_list_array(
            np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(len(offsets))
        )
        return pa.table({"doc_id": batch["doc_id"], "ids": terminated_ids})

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenised = (
            tokenise_batch(batch[chunk])
            for batch in batches
            for chunk in iter_chunk_slices(batch["text"])
        )
        for shard_index, shard in enumerate(
            _split_into_shards(tokenised, shard_tokens)
        ):
            name, sink = open_part_file(output_dir, shard_index, ".repair.npz")
            with sink:
                n_tokens, size = _write_shard(shard, sink)
            yield pa.record_batch(
                {
                    "file": [name],
                    "documents": [len(shard)],
                    "n_tokens": [n_tokens],
                    "bytes": [size],
                }
            )

    sort_keys = F.asc_nulls_last("doc_id"), F.xxhash64("text")
    df = docs.select(
        F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")
    )
    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn("text", sanitize_text("text"))
    )
    with scratch_space(spark) as scratch:
        shards_df = scratch.keep(
            sorted_df.mapInArrow(
                write_partition,
                "file string, documents long, n_tokens long, bytes long",
            )
        )
        return write_manifest(
            with_running_totals(scratch, shards_df, ["file"], start="n_tokens"), folder
        )


def read_token_shards(
    spark: SparkSession, folder: str, *, start: int = 0, stop: int = 2**62
) -> DataFrame:
    """Read the documents overlapping the global token range ``[start, stop)``, or all documents by default.

    Only overlapping shards are opened, and only matching documents are decompressed. Returns ``doc_id``, ``start``
    (the document's global token offset), ``n_tokens`` and ``ids`` (packed as little-endian uint32).
    """

    def read_file(
        source: pa.NativeFile, entry: dict[str, Any]
    ) -> Iterator[pa.RecordBatch]:
        grammar, doc_ids, offsets = read_shard(source)
        first_doc = max(
            np.searchsorted(offsets, start - entry["start"], "right") - 1, 0
        )
        offsets = offsets[
            first_doc : np.searchsorted(offsets, stop - entry["start"]) + 1
        ]
        ids_per_doc = np.split(
            grammar.extract(offsets[0], offsets[-1]), offsets[1:-1] - offsets[0]
        )
        yield pa.record_batch(
            {
                "doc_id": doc_ids[first_doc : first_doc + len(ids_per_doc)],
                "start": entry["start"] + offsets[:-1],
                "n_tokens": np.diff(offsets),
                "ids": pa.array(
                    [token_ids.tobytes() for token_ids in ids_per_doc], pa.binary()
                ),
            }
        )

    overlaps = F.greatest("start", F.lit(start)) < F.least(
        F.col("start") + F.col("n_tokens"), F.lit(stop)
    )
    shards_df = read_manifest(spark, folder).filter(overlaps)
    return read_files(
        shards_df,
        folder,
        read_file,
        "doc_id long, start long, n_tokens long, ids binary",
    )


def read_shard(source: BinaryIO) -> tuple[Grammar, pa.Array, np.ndarray]:
    """Load a shard's grammar, document IDs, and the document offsets to pass to ``Grammar.extract``."""
    with np.load(io.BytesIO(source.read())) as arrays:
        grammar = Grammar(*(arrays[name] for name in Grammar._fields))
        return (
            grammar,
            pa.array(arrays["doc_ids"], mask=arrays["unnamed"]),
            arrays["bounds"],
        )


def _write_shard(shard: pa.Table, sink: BinaryIO) -> tuple[int, int]:
    """Compress and write a shard, returning the number of tokens and bytes written."""
    token_ids, offsets = flatten_list_array(shard["ids"])
    doc_ids, buffer = shard["doc_id"], io.BytesIO()
    index = {
        "doc_ids": doc_ids.fill_null(0).to_numpy(),
        "unnamed": doc_ids.is_null().to_numpy(),
        "bounds": offsets,
    }
    np.savez(buffer, **compress(token_ids)._asdict(), **index)
    return len(token_ids), sink.write(buffer.getvalue())


def _split_into_shards(
    tokenised: Iterator[pa.Table], shard_tokens: int
) -> Iterator[pa.Table]:
    buffered, remaining = [], shard_tokens
    for docs in tokenised:
        while len(docs):
            end_offsets = flatten_list_array(docs["ids"])[1][1:]
            n_docs = min(np.searchsorted(end_offsets, remaining) + 1, len(docs))
            buffered = [*buffered, docs[:n_docs]]
            docs = docs[n_docs:]
            remaining = remaining - end_offsets[n_docs - 1]
            if remaining <= 0:
                yield pa.concat_tables(buffered)
                buffered, remaining = [], shard_tokens
    if buffered:
        yield pa.concat_tables(buffered)
