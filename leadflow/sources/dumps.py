"""Read tables dumped from PostgreSQL with ``COPY ... TO ... (FORMAT csv, HEADER)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from leadflow.schema import STORED_TABLES

_DUMP_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "multiLine": True,
    "lineSep": "\n",
    "escape": '"',
    # A dump writes null as an empty field and an empty string as "". Spark distinguishes them only if
    # nullValue is non-empty, so use a character that PostgreSQL cannot store.
    "nullValue": "\0",
}


def read_dump(spark: SparkSession, path: str, table: str) -> DataFrame:
    """Read a stored table's dump with its declared schema. Fails on a mismatched header or malformed record.

    Values may span lines, so each file is read by a single task. Split large dumps by id range.
    """
    fields = STORED_TABLES[table].fields
    # The CSV reader cannot parse PostgreSQL's 't' and 'f' booleans, so read them as strings and cast.
    csv_fields = [
        StructField(field.name, StringType() if field.kind == "flag" else field.type)
        for field in fields
    ]
    reader = spark.read.schema(StructType(csv_fields)).options(**_DUMP_OPTIONS)
    df = reader.option("timestampNTZFormat", "yyyy-MM-dd HH:mm:ss[.SSSSSS]").csv(path)
    return df.select([F.col(field.name).cast(field.type) for field in fields])
