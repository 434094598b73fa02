"""WARC 1.1 archives compressed with a Zstandard dictionary, as in the IIPC's "Zstandard Compression for WARC Files".

Each file begins with a skippable frame containing a dictionary trained on the file's first records. Each
record is then compressed as a separate frame. This allows random access by offset, while markup and headers
shared between records are still stored only once.

In addition to the standard fields, records have a ``Page-ID`` and revisit records have a ``Refers-To-Page-ID``.
"""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import struct
import uuid
from collections.abc import Iterable, Iterator, Mapping
from datetime import UTC, datetime
from typing import Any, BinaryIO
from urllib.parse import quote

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from leadflow.llm.batches import iter_chunk_slices
from leadflow.llm.files import (
    prepare_output_dir,
    open_part_file,
    read_files,
    read_manifest,
    write_manifest,
)
from leadflow.llm.rows import sanitize_text
from leadflow.operators.skew import skew_join
from leadflow.sources.scratch import scratch_space

# Magic number and header layout of the dictionary frame, and the profile URI for revisit records.
DICTIONARY_MAGIC = 0x184D2A5D
_FRAME_HEADER = "<II"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_URI_CHARACTERS = "%/:?#[]@!$&'()*+,;="
_TRAINING_BYTES = 2**21
_MIN_TRAINING_SAMPLES = 16
_BATCH_BYTES = 2**22

_RECORD_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.string(),
        "record_id": pa.string(),
        "record_type": pa.string(),
        "refers_to": pa.int64(),
        "payload_bytes": pa.int64(),
        "payload_digest": pa.string(),
        "payload": pa.binary(),
    }
)


def write_archives(
    pages: DataFrame,
    folder: str,
    *,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = 1000,
    file_bytes: int = 2**28,
    dictionary_bytes: int = 2**16,
    level: int = 3,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
) -> DataFrame:
    """Write one WARC record per page to a new folder and return the manifest (``file``, ``records``, ``bytes``).

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest ID is the
    response and the rest are revisit records. Files roll over at ``file_bytes``. ``captured_at`` defaults to now.

    Null HTML becomes an empty payload, and payloads are never truncated. A null URL is written as ``about:blank``,
    and invalid URI characters are percent-encoded. Null IDs sort first, and all rows tied for the largest ID
    are written as responses. Empty input produces no files. Other columns are ignored.
    """
    output_dir = prepare_output_dir(pages.sparkSession, folder)
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_chunk_slices(batch["payload"])
        )
        records = (
            _format_record(row, warc_date)
            for chunk in chunks
            for row in chunk.to_pylist()
        )
        for file_index, training_records in enumerate(
            _batched(records, len, min(_TRAINING_BYTES, file_bytes))
        ):
            dictionary = _train_dictionary(training_records, dictionary_bytes, level)
            compressor = zstandard.ZstdCompressor(
                level=level, dict_data=dictionary, write_checksum=True
            )
            name, sink = open_part_file(output_dir, file_index, ".warc.zst")
            with sink:
                compressed_dict = zstandard.ZstdCompressor(
                    write_checksum=True
                ).compress(dictionary.as_bytes())
                count, size = 0, sink.write(
                    struct.pack(_FRAME_HEADER, DICTIONARY_MAGIC, len(compressed_dict))
                    + compressed_dict
                )
                for record in itertools.chain(training_records, records):
                    count, size = count + 1, size + sink.write(
                        compressor.compress(record)
                    )
                    if size >= file_bytes and count >= len(training_records):
                        break
            yield pa.record_batch({"file": [name], "records": [count], "bytes": [size]})

    payloads_df = pages.select(
        F.struct(
            F.col(id_col).cast("long").alias("id"), sanitize_text(url_col).alias("url")
        ).alias("page"),
        sanitize_text(html_col).cast("binary").alias("payload"),
    ).withColumn("digest", F.sha1("payload"))
    with scratch_space(pages.sparkSession) as scratch:
        digests_df = scratch.keep(
            payloads_df.select("page", "digest", F.length("payload").alias("size"))
        )
        originals_df = scratch.keep(
            digests_df.where(F.col("size") >= min_revisit_bytes)
            .groupBy("digest")
            .agg(F.max("page").alias("original"), F.count("*").alias("copies"))
            .where(F.col("copies") > 1)
            .drop("copies")
        )
        joined_df = skew_join(
            payloads_df,
            originals_df,
            "digest",
            "left",
            row_id="page",
            origin=digests_df,
        )
        return write_manifest(
            joined_df.mapInArrow(
                write_partition, "file string, records long, bytes long"
            ),
            folder,
        )


def read_archives(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``write_archives``. Files are streamed, and a corrupt file fails the job.

    Returns ``page_id``, ``url``, ``record_id``, ``record_type``, ``refers_to`` (a revisit's original page ID),
    ``payload_bytes`` and ``payload_digest`` (hex SHA-1) of the full payload, and ``payload`` (null for a revisit).
    """

    def read_file(
        source: pa.NativeFile, entry: dict[str, Any]
    ) -> Iterator[pa.RecordBatch]:
        count = 0
        for records in _batched(
            read_records(source),
            lambda record: len(record["payload"] or "") + 512,
            _BATCH_BYTES,
        ):
            count += len(records)
            yield pa.RecordBatch.from_pylist(records, _RECORD_SCHEMA)
        if count != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {count} of its {entry['records']} records"
            )

    return read_files(
        read_manifest(spark, folder),
        folder,
        read_file,
        from_arrow_schema(_RECORD_SCHEMA).toDDL(),
    )


def read_dictionary(source: BinaryIO) -> zstandard.ZstdCompressionDict:
    """Read the compression dictionary from an archive's first frame."""
    magic, size = struct.unpack(
        _FRAME_HEADER, source.read(struct.calcsize(_FRAME_HEADER))
    )
    if magic != DICTIONARY_MAGIC:
        raise ValueError("the archive does not begin with a dictionary frame")
    data = source.read(size)
    return zstandard.ZstdCompressionDict(
        zstandard.decompress(data) if data[:4] == zstandard.FRAME_HEADER else data
    )


def read_records(source: BinaryIO) -> Iterator[dict[str, Any]]:
    """Yield the records of an open archive, validating each response against its payload digest."""
    decompressor = zstandard.ZstdDecompressor(dict_data=read_dictionary(source))
    stream = io.BufferedReader(
        decompressor.stream_reader(source, read_across_frames=True, closefd=False)
    )
    while stream.peek(1):
        fields = _read_header(stream)
        block = io.BytesIO(stream.read(int(fields["Content-Length"])))
        stream.read(len(b"\r\n\r\n"))
        size = int(_read_header(block)["Content-Length"])
        digest = base64.b32decode(fields["WARC-Payload-Digest"].removeprefix("sha1:"))
        payload = block.read() if fields["WARC-Type"] == "response" else None
        if payload is not None and (len(payload), hashlib.sha1(payload).digest()) != (
            size,
            digest,
        ):
            raise ValueError(
                f"the payload of {fields['WARC-Record-ID']} does not match its digest"
            )
        page_id, refers_to = (
            fields.get(name) and int(fields[name])
            for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id,
            "url": fields["WARC-Target-URI"],
            "record_id": fields["WARC-Record-ID"],
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to,
            "payload_bytes": size,
            "payload_digest": digest.hex(),
            "payload": payload,
        }


def _format_record(row: Mapping[str, Any], warc_date: str) -> bytes:
    def encode_uri(page: Mapping[str, Any]) -> str:
        return quote(page["url"], safe=_URI_CHARACTERS) or "about:blank"

    def make_record_id(page: Mapping[str, Any]) -> str:
        # IDs are deterministic so that a revisit can reference a response written by another task.
        name = f"{page['url']} {page['id']} {row['digest']} {warc_date}"
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, name).urn}>"

    page = row["page"]
    original = row["original"]
    payload = row["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": make_record_id(page),
        "WARC-Date": warc_date,
        "WARC-Target-URI": encode_uri(page),
        "WARC-Payload-Digest": "sha1:"
        + base64.b32encode(bytes.fromhex(row["digest"])).decode(),
        "Page-ID": page["id"],
    }
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _format_header("HTTP/1.1 200 OK", http_fields)
    if original is None or original["id"] == page["id"]:
        block += payload
    else:
        fields |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": make_record_id(original),
            "WARC-Refers-To-Target-URI": encode_uri(original),
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": original["id"],
        }
    fields |= {
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    return _format_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _format_header(start_line: str, fields: Mapping[str, Any]) -> bytes:
    lines = (f"{name}: {value}" for name, value in fields.items() if value is not None)
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _read_header(stream: BinaryIO) -> dict[str, str]:
    """Skip the start line and parse header fields up to the next blank line."""
    stream.readline()
    lines = iter(lambda: stream.readline().rstrip(b"\r\n"), b"")
    return dict(line.decode().split(": ", 1) for line in lines)


def _train_dictionary(
    records: list[bytes], size: int, level: int
) -> zstandard.ZstdCompressionDict:
    """Train a Zstandard dictionary, repeating the samples if there are too few for the trainer to accept."""
    samples = [record[:_TRAINING_BYTES] for record in records]
    size = min(size, max(sum(map(len, samples)) // 16, 1024))
    samples *= -(-_MIN_TRAINING_SAMPLES // len(samples))
    return zstandard.train_dictionary(
        size, samples, k=256, d=8, split_point=1.0, level=level
    )


def _batched(items: Iterable, size_fn, target_bytes: int) -> Iterator[list]:
    """Yield each batch as soon as it reaches ``target_bytes``, then any remainder. Never reads ahead."""
    batch, size = [], 0
    for item in items:
        batch.append(item)
        size += size_fn(item)
        if size >= target_bytes:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch
