"""Distributed calls to an external provider, one per row of a request DataFrame."""

from __future__ import annotations

import math
import time
from collections.abc import Iterator, Sequence
from concurrent.futures import ALL_COMPLETED, FIRST_COMPLETED, ThreadPoolExecutor, wait
from datetime import UTC, datetime

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructField, StructType

from leadflow.schema import REPLY_FIELDS
from leadflow.sources.providers import Provider
from leadflow.sources.scratch import scratch_space

# How long a task waits for a timed-out call to finish, as a multiple of the provider timeout.
TIMEOUT_MULTIPLIER = 10


def call_in_batches(
    requests: DataFrame, key: str | Sequence[str], provider: Provider
) -> Iterator[DataFrame]:
    """Yield the provider's responses in one or more batches. Write each batch before requesting the next.

    Calls are slow and billable. Batching limits how many are repeated after an executor or job failure.
    """
    key = [key] if isinstance(key, str) else key
    with scratch_space(requests.sparkSession) as scratch:
        requests = scratch.keep(requests)
        num_batches = max(
            math.ceil(
                requests.count()
                / (_num_workers(requests, provider) * provider.calls_per_wave)
            ),
            1,
        )
        requests = requests.withColumn(
            "wave", F.pmod(F.xxhash64(*key), F.lit(num_batches))
        )
        if num_batches > 1:
            requests = scratch.keep(requests.repartition("wave"), partition_by="wave")
        for batch_id in range(num_batches):
            yield call_provider(
                requests.where(F.col("wave") == batch_id).drop("wave"), key, provider
            )


def call_provider(
    requests: DataFrame, key: str | Sequence[str], provider: Provider
) -> DataFrame:
    """Return one row per request: the key, ``fetched_at``, ``http_status``, ``latency_ms``, ``body`` and ``error``.

    A call that raises or times out produces a row with an ``error`` and a null body, and is not retried.
    Every evaluation of the result calls the provider again, so write it out before using it.

    In-flight calls cannot be cancelled, so a timed-out call holds its thread until it finishes. If no thread
    is available within ``TIMEOUT_MULTIPLIER`` times the timeout, requests fail without being sent until one is.
    """
    key = [key] if isinstance(key, str) else key
    schema = StructType(
        [
            *requests.select(key).schema,
            *(StructField(field.name, field.type) for field in REPLY_FIELDS),
        ]
    )
    arrow_schema = to_arrow_schema(schema)
    call = provider.call
    timeout = provider.timeout
    delay = provider.pause
    max_concurrency = provider.slots

    def wait_for_calls(in_flight, return_when):
        if in_flight:
            deadline = max(in_flight.values()) + TIMEOUT_MULTIPLIER * timeout
            for future in wait(
                in_flight, max(deadline - time.monotonic(), 0), return_when
            ).done:
                del in_flight[future]

    def call_with_timeout(request, pool, in_flight):
        if timeout is None:
            return call(request)
        if len(in_flight) == max_concurrency:
            wait_for_calls(in_flight, FIRST_COMPLETED)
        if len(in_flight) == max_concurrency:
            raise TimeoutError("not sent, as the provider has not ended earlier calls")
        future = pool.submit(call, request)
        in_flight[future] = time.monotonic()
        return future.result(timeout)

    def fetch_response(request, pool, in_flight):
        start_time = time.monotonic()
        try:
            # Encode here so that a non-string response fails only this request rather than the whole task.
            response = {
                "http_status": 200,
                "body": str.encode(
                    call_with_timeout(request, pool, in_flight), errors="replace"
                ),
            }
        except Exception as error:
            status = getattr(error, "code", None)
            response = {
                "http_status": status if status in range(100, 600) else None,
                "error": ascii(error),
            }
        response["latency_ms"] = round(
            (time.monotonic() - max([start_time, *in_flight.values()])) * 1000
        )
        response["fetched_at"] = datetime.now(UTC).replace(tzinfo=None)
        if delay:
            time.sleep(delay)
        return {name: request[name] for name in key} | response

    def process_partition(batches):
        pool = ThreadPoolExecutor(max_concurrency)
        in_flight = {}
        for batch in batches:
            responses = [
                fetch_response(request, pool, in_flight)
                for request in batch.to_pylist()
            ]
            yield pa.RecordBatch.from_pylist(responses, arrow_schema)
        wait_for_calls(in_flight, ALL_COMPLETED)
        pool.shutdown(wait=False)

    return requests.repartition(_num_workers(requests, provider), *key).mapInArrow(
        process_partition, schema
    )


def _num_workers(requests: DataFrame, provider: Provider) -> int:
    return provider.workers or requests.sparkSession.sparkContext.defaultParallelism
