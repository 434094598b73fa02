"""Build compact shingle sets for a similarity join.

A shingle unique to one document counts toward that document's set size but not toward any intersection.
Shingles that occur in exactly the same documents are merged into one weighted *element*. This reduces two
long near-duplicates to sets of one or two elements while preserving every intersection size.

Computing document frequencies (the ``holders`` column) requires a corpus-wide aggregation. Each task first
deduplicates the shingles in a chunk of texts, and groups those that occur in the same documents of the chunk
into *cliques*. The chunk sends one request row of arrays to each hash bucket, and gets back one response row
listing the elements in each clique. A very frequent shingle is therefore shuffled once per chunk, not once
per document.

Words, shingles and document sets are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadflow.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    iter_chunk_slices,
    factorize,
    flatten_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    find_run_offsets,
    sums,
)
from leadflow.llm.words import split_words

# Bytes of input text per map-side chunk and per shingle aggregation bucket.
CHUNK_BYTES = 2**22
BUCKET_BYTES = 2**23

# A request holds either shingles for a bucket to count, or the chunk's documents, which pass through unchanged.
_REQUEST_SCHEMA = pa.schema(
    {
        "bucket": pa.int64(),
        "chunk": pa.int64(),
        "shingle": pa.list_(pa.int64()),
        "clique": pa.list_(pa.int32()),
        "holders": pa.list_(pa.int32()),
        "documents": pa.binary(),
    }
)
_RESPONSE_SCHEMA = pa.schema(
    {
        "chunk": pa.int64(),
        "clique": pa.list_(pa.int32()),
        "element": pa.list_(pa.int64()),
        "holders": pa.list_(pa.int64()),
        "weight": pa.list_(pa.int32()),
        "documents": pa.binary(),
    }
)


def build_reduced_sets(docs: DataFrame, shingle_size: int) -> DataFrame:
    """Convert rows with a ``key`` and non-null ``text`` into reduced sets of ``shingle_size``-word shingles.

    Returns ``key``, a unique ``serial``, the set's ``size``, its digest as ``content`` (null for an empty set)
    and its ``elements``. Elements follow the same global order in every set, rarest first. Each has a
    ``weight`` and the inclusive suffix sum of the weights (``rest``).
    """
    text_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_buckets = max(
        math.ceil(text_bytes / BUCKET_BYTES),
        int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")),
    )

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        serial = TaskContext.get().partitionId() << 33
        for batch in batches:
            for chunk_slice in iter_chunk_slices(batch["text"], CHUNK_BYTES):
                yield from _build_shingle_requests(
                    batch[chunk_slice],
                    serial + chunk_slice.start,
                    shingle_size,
                    n_buckets,
                )
            serial += len(batch)

    output_schema = docs.select("key").schema.toDDL() + (
        ", serial long, size long, content string, elements array<struct<element long, weight int, rest int>>"
    )
    return (
        # Sort so that a retried task produces the same chunks and stays consistent with existing responses.
        docs.sortWithinPartitions("key.id", "key.contents")
        .mapInArrow(build_requests, from_arrow_schema(_REQUEST_SCHEMA))
        .groupBy("bucket")
        .applyInArrow(_resolve_shingle_requests, from_arrow_schema(_RESPONSE_SCHEMA))
        .groupBy("chunk")
        .applyInArrow(_assemble_sets, output_schema)
    )


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> list[np.ndarray]:
    """Return each text's sorted, distinct shingle hashes. A text shorter than a shingle yields one if it has words."""
    codes, offsets, vocabulary = split_words(pc.ascii_lower(texts))
    vocab_bytes = np.asarray(vocabulary.cast(pa.large_binary()))
    word_hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocab_bytes), np.uint64, len(vocab_bytes)
    )

    # Zero-pad each text so that a short one still fills a complete shingle.
    lengths = np.diff(offsets)
    padded_offsets = lengths_to_offsets(lengths + shingle_size - 1)
    padded = np.zeros(padded_offsets[-1] + shingle_size - 1, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], lengths)] = word_hashes[codes]
    window_hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_size):
        window_hashes = _splitmix64(window_hashes + padded[i : i + len(window_hashes)])

    counts = np.maximum(lengths - shingle_size + 1, lengths > 0)
    sorted_shingles = (
        np.sort(window_hashes[start : start + count])
        for start, count in zip(padded_offsets, counts)
    )
    return [shingles[find_run_offsets(shingles)[:-1]] for shingles in sorted_shingles]


def _build_shingle_requests(
    docs: pa.RecordBatch, chunk: int, shingle_size: int, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    """Yield a chunk's document metadata and per-bucket requests. ``chunk`` is the serial of its first document."""
    shingle_sets = build_shingle_sets(docs["text"], shingle_size)
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    shingles = np.concatenate(shingle_sets)
    order = np.argsort(shingles)
    shingles, doc_indices = (
        shingles[order],
        offsets_to_parent_indices(lengths_to_offsets(sizes))[order],
    )
    run_offsets = find_run_offsets(shingles)
    shingles, doc_freqs = shingles[run_offsets[:-1]], np.diff(run_offsets)
    clique = factorize(_fingerprints(doc_indices, run_offsets))

    # All shingles in a clique occur in the same documents, so one representative is enough.
    representatives = np.zeros(clique.max(initial=-1) + 1, np.int64)
    representatives[clique] = np.arange(len(clique))
    clique_docs = doc_indices[
        concat_ranges(run_offsets[representatives], doc_freqs[representatives])
    ]
    cliques_by_doc = offsets_to_parent_indices(
        lengths_to_offsets(doc_freqs[representatives])
    )[np.argsort(clique_docs)]
    documents = {
        "key": docs["key"],
        "serial": chunk + np.arange(len(docs)),
        "size": sizes,
        "content": pa.array(
            [
                xxhash.xxh3_128_hexdigest(hashes) if len(hashes) else None
                for hashes in shingle_sets
            ],
            pa.string(),
        ),
        "cliques": to_list_array(
            cliques_by_doc,
            lengths_to_offsets(np.bincount(clique_docs, minlength=len(docs))),
        ),
    }
    metadata_bucket = xxhash.xxh3_64_intdigest(str(chunk).encode()) % n_buckets
    yield _rows(
        _REQUEST_SCHEMA,
        bucket=[metadata_bucket],
        chunk=[chunk],
        documents=[_serialize_table(pa.table(documents))],
    )

    # Sort by clique within each bucket, since runs of equal ids compress very well in the shuffle.
    bucket = (shingles % np.uint64(n_buckets)).astype(np.int64)
    order = np.argsort(bucket * len(representatives) + clique)
    row_offsets = find_run_offsets(bucket[order])
    columns = {
        "shingle": shingles.view(np.int64),
        "clique": clique,
        "holders": doc_freqs,
    }
    list_cols = {
        name: to_list_array(values[order], row_offsets)
        for name, values in columns.items()
    }
    yield _rows(
        _REQUEST_SCHEMA,
        bucket=bucket[order[row_offsets[:-1]]],
        chunk=np.full(len(row_offsets) - 1, chunk),
        **list_cols,
    )


def _resolve_shingle_requests(bucket: pa.Table) -> pa.Table:
    """Compute a bucket's document frequencies and derive each shared shingle's element id from its cliques."""
    shingles, row_offsets = flatten_list_array(bucket["shingle"])
    order = np.argsort(shingles)
    run_offsets = find_run_offsets(shingles[order])
    doc_freqs = sums(flatten_list_array(bucket["holders"])[0][order], run_offsets)

    shared = np.flatnonzero(doc_freqs > 1)
    lengths = run_offsets[shared + 1] - run_offsets[shared]
    indices = order[concat_ranges(run_offsets[shared], lengths)]
    chunk = bucket["chunk"].to_numpy()[
        np.searchsorted(row_offsets, indices, "right") - 1
    ]
    clique = flatten_list_array(bucket["clique"])[0][indices]
    element = _fingerprints(
        _splitmix64(chunk.view(np.uint64)).view(np.int64) + clique,
        lengths_to_offsets(lengths),
    )

    resolved = {
        "element": np.repeat(element, lengths),
        "holders": np.repeat(doc_freqs[shared], lengths),
    }
    resolved = _sum_weights(
        pa.table(
            {
                "chunk": chunk,
                "clique": clique,
                **resolved,
                "weight": np.ones_like(clique),
            }
        )
    )
    row_offsets = find_run_offsets(resolved["chunk"])
    chunk_ids = resolved.pop("chunk")[row_offsets[:-1]]
    responses = _rows(
        _RESPONSE_SCHEMA,
        chunk=chunk_ids,
        **{
            name: to_list_array(values, row_offsets)
            for name, values in resolved.items()
        },
    )
    passthrough = bucket.select(["chunk", "documents"]).drop_null()
    return pa.Table.from_batches(
        [responses, _rows(_RESPONSE_SCHEMA, **passthrough.to_pydict())]
    )


def _assemble_sets(chunk: pa.Table) -> pa.Table:
    """Build the reduced set of each document in the chunk from the elements of its cliques."""
    documents = pa.ipc.open_stream(chunk["documents"].drop_null()[0].as_py()).read_all()
    resolved = _sum_weights(
        pa.table(
            {
                name: pc.list_flatten(chunk[name])
                for name in _RESPONSE_SCHEMA.names[1:-1]
            }
        )
    )

    cliques, offsets = flatten_list_array(documents["cliques"])
    starts = np.searchsorted(resolved["clique"], cliques)
    counts = np.searchsorted(resolved["clique"], cliques, "right") - starts
    offsets = lengths_to_offsets(sums(counts, offsets))
    indices = concat_ranges(starts, counts)
    doc_indices = offsets_to_parent_indices(offsets)
    indices = indices[
        np.lexsort(
            (resolved["element"][indices], resolved["holders"][indices], doc_indices)
        )
    ]

    weight = resolved["weight"][indices]
    prefix_sums = lengths_to_offsets(weight)
    suffix_sums = prefix_sums[offsets[1:]][doc_indices] - prefix_sums[:-1]
    fields = {
        "element": resolved["element"][indices],
        "weight": weight.astype(np.int32),
        "rest": suffix_sums.astype(np.int32),
    }
    elements = to_list_array(pa.record_batch(fields).to_struct_array(), offsets)
    return documents.drop_columns("cliques").append_column("elements", elements)


def _sum_weights(table: pa.Table) -> dict[str, np.ndarray]:
    """Sum the last column, ``weight``, grouped by all other columns, and sort by the first column."""
    keys = table.column_names[:-1]
    summed = (
        table.group_by(keys, use_threads=False)
        .aggregate([("weight", "sum")])
        .sort_by(keys[0])
    )
    return {
        name.removesuffix("_sum"): summed[name].to_numpy()
        for name in summed.column_names
    }


def _fingerprints(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute an order-independent hash of each segment of distinct integers."""
    return sums(_splitmix64(values.view(np.uint64)).view(np.int64), offsets)


def _splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply one step of SplitMix64 (Steele, Lea and Flood, 2014)."""
    values = values + np.uint64(0x9E3779B97F4A7C15)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        values ^= values >> np.uint64(shift)
        values *= np.uint64(factor)
    values ^= values >> np.uint64(31)
    return values


def _rows(schema: pa.Schema, **columns) -> pa.RecordBatch:
    """Build a record batch with the given schema, filling missing columns with nulls."""
    nulls = pa.nulls(len(columns["chunk"]))
    return pa.record_batch(
        {name: columns.get(name, nulls) for name in schema.names}
    ).cast(schema)


def _serialize_table(table: pa.Table) -> bytes:
    sink = pa.BufferOutputStream()
    with pa.ipc.new_stream(sink, table.schema) as writer:
        writer.write_table(table)
    return sink.getvalue().to_pybytes()
