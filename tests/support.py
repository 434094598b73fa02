"""Helpers to build small tables and compare results. All people, companies and addresses are fictional."""

import importlib
import importlib.util
import itertools
import json
import time
from collections import Counter
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema

from leadflow.schema import TABLES
from leadflow.sources.filesystem import Files

START = datetime(2025, 12, 1)

# Disable automatic broadcast joins so query plans match those for large tables on a cluster.
NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}

INPUT_TABLES = [
    name for name in TABLES if name not in ("research_replies", "rescore_replies")
]


def at(**offset):
    return START + timedelta(**offset)


def make_arrow_table(name, rows):
    """Build an Arrow table with the named table's schema. IDs default to the 1-based row number."""
    schema = to_arrow_schema(TABLES[name].schema)
    return pa.Table.from_pylist(
        [
            {schema.names[0]: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ],
        schema,
    )


def write_tables(data_dir, rows_by_table):
    for name in INPUT_TABLES:
        pq.write_table(
            make_arrow_table(name, rows_by_table.get(name, [])),
            f"{data_dir}/{name}.parquet",
        )
    return str(data_dir)


def read_rows(data_dir, name):
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_sorted_tuples(df, *columns):
    """Collect a DataFrame's rows as sorted tuples, with nulls first."""
    return sorted(
        map(tuple, (df.select(*columns) if columns else df).collect()), key=_null_safe
    )


def collect_dicts(df):
    return df.toArrow().to_pylist()


def payload(**fields):
    record = {
        "full_name": "Ada Test",
        "email": "ada@acme.example",
        "company": "Acme",
        "role": "CTO",
        **fields,
    }
    return json.dumps(record)


def submission(ingest_id, received_at=START, **fields):
    return {
        "ingest_id": ingest_id,
        "received_at": received_at,
        "payload": payload(**fields),
    }


def make_verification_body(score=90, **fields):
    return json.dumps({"data": {"score": score, "status": "valid", **fields}})


def make_research_body(content="Acme makes anvils."):
    return json.dumps({"choices": [{"message": {"content": content}}]})


def make_score_body(**fields):
    assessment = {
        "score": 85,
        "tier": "A",
        "fit_score": 80,
        "intent_score": 70,
        "timing_score": 60,
    }
    return json.dumps(
        {
            **assessment,
            "rationale": "Fits.",
            "personalization_hook": "Anvils.",
            **fields,
        }
    )


def make_reply(body, fetched_at=START, **key_columns):
    return {"body": body, "fetched_at": fetched_at, **key_columns}


def lead(lead_id, **columns):
    return {"lead_id": lead_id, "full_name": f"Person {lead_id}", **columns}


def write(operation, table_name, body=None, queued_at=START, **columns):
    body_text = json.dumps(body) if isinstance(body, dict) else body
    return {
        "operation": operation,
        "table_name": table_name,
        "body": body_text,
        "queued_at": queued_at,
        **columns,
    }


def get_reference_sql(job):
    """Return the reference SQL query for a job's expected result, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name):
        return getattr(
            importlib.import_module(module_name), f"{job.__name__.upper()}_SQL", None
        )
    return None


def run_sql(query, data_dir):
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{table_path}'"
            )
        return pa.table(connection.sql(query))


def assert_matches_sql(df, query, data_dir):
    """Assert that the DataFrame and the DuckDB query have the same columns, types and rows, ignoring row order."""
    actual, expected = df.toArrow(), run_sql(query, data_dir)
    assert (
        actual.schema.names == expected.schema.names
        and actual.schema.types == expected.schema.types
    )
    actual, expected = (
        Counter(tuple(row.values()) for row in table.to_pylist())
        for table in (actual, expected)
    )
    unexpected = sorted(actual - expected, key=str)
    missing = sorted(expected - actual, key=str)
    assert (
        not unexpected and not missing
    ), f"surplus {unexpected[:3]}, missing {missing[:3]}"


def optimized_plan(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


@contextmanager
def stopping_before_commit(commit=1):
    """Inject a failure at the n-th commit and assert that the job raises, leaving its data written but uncommitted."""
    commit_counter = itertools.count(1)
    original_write_text = Files.write_text

    def fail_on_commit(fs, path, text):
        if "/_commits/" in path and next(commit_counter) == commit:
            raise OSError("stopped for the test")
        original_write_text(fs, path, text)

    with mock.patch.object(Files, "write_text", fail_on_commit), pytest.raises(
        Exception, match="stopped for the test"
    ):
        yield


def run_with_shuffle_loss(spark, job, data_dir, pause=0.4):
    """Run a job, dropping all shuffle output up to three times. Spark aborts a stage on its fourth failure."""
    spark_env = spark._jsc.sc().env()
    status_tracker = spark.sparkContext.statusTracker()
    with ThreadPoolExecutor(1) as pool:
        future, loss_count = pool.submit(job, spark, data_dir), 0
        while loss_count < 3 and not future.done():
            if status_tracker.getActiveStageIds():
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )
                loss_count += 1
                time.sleep(pause)
            time.sleep(0.05)
    assert loss_count > 0
    return future.result()


def _null_safe(row):
    return [(value is not None, value) for value in row]
