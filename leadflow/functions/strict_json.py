"""Strict, typed parsing of JSON payloads from submitters and providers.

``from_json`` accepts single quotes and trailing text, coerces numbers to strings and cannot distinguish
a missing key from a null. All of these affect how a lead is handled, so documents are parsed to
Spark's variant type instead. A missing key is then SQL null and a JSON null is a variant null.
None of these functions raise on malformed input.
"""

from __future__ import annotations

import secrets

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.computed import with_column_no_pushdown
from leadflow.functions.text import matches_fully

OBJECT_SCHEMA = "map<string,variant>"
ARRAY_SCHEMA = "array<variant>"

# Spark's parser stops after the first value, so input is parsed as [text, marker]. The marker is the second
# element only if the text is exactly one value. It is random so that a payload cannot forge it.
_END_MARKER = secrets.token_hex(12)

_STRING_OR_NUMBER = r'"((?:[^"\\]++|\\.)*+)"|(-?[0-9][0-9.eE+-]*+)'

_SURROGATE = r"\\u[dD][89a-fA-F]\p{XDigit}{2}"
_SURROGATE_PAIR = r"\\u[dD][89abAB]\p{XDigit}{2}\\u[dD][c-fC-F]\p{XDigit}{2}"
_UP_TO_LONE_SURROGATE = (
    rf"\G((?:[^\\]++|{_SURROGATE_PAIR}|(?!{_SURROGATE})\\.)*+){_SURROGATE}"
)


def build_object_schema(*keys: str) -> str:
    """Build a struct schema that selects only the given keys of a JSON object, each as a variant."""
    return "struct<" + ",".join(f"{key}:variant" for key in keys) + ">"


def with_json(
    df: DataFrame, output_col: str, json_col: str, schema: str = OBJECT_SCHEMA
) -> DataFrame:
    """Parse ``json_col`` into ``output_col``; null unless it is exactly one JSON value matching ``schema``.

    For duplicate keys, the last value is used. Spark exposes this only as a session-level config,
    which this function enables.
    """
    df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    wrapped = F.try_parse_json(
        F.concat(
            F.lit("["), _replace_lone_surrogates(json_col), F.lit(f',"{_END_MARKER}"]')
        )
    )
    is_single_value = F.try_variant_get(output_col, "$[1]", "string") == _END_MARKER
    return with_column_no_pushdown(
        df.withColumn(output_col, wrapped),
        output_col,
        F.when(is_single_value, F.try_variant_get(output_col, "$[0]", schema)),
    )


def get_path(value: Column, path: str) -> Column:
    """Return the value at a JSON path such as ``$.a[0].b``, or SQL null if the path does not exist."""
    return F.try_variant_get(value, path, "variant")


def try_cast_variant(value: Column, spark_type: str) -> Column:
    """Cast a JSON value, returning null if the cast fails. Decimals round half away from zero."""
    return F.try_variant_get(value, "$", spark_type)


def is_null(value: Column) -> Column:
    """Return whether the value is an explicit JSON null; false for a missing value."""
    return F.is_variant_null(value)


def is_string(value: Column) -> Column:
    return F.schema_of_variant(value) == "STRING"


def is_boolean(value: Column) -> Column:
    return F.schema_of_variant(value) == "BOOLEAN"


def is_number(value: Column) -> Column:
    return F.substring_index(F.schema_of_variant(value), "(", 1).isin(
        "BIGINT", "DECIMAL", "DOUBLE"
    )


def as_string(value: Column) -> Column:
    """Return the content of a JSON string, or null for any other type."""
    return F.when(is_string(value), try_cast_variant(value, "string"))


def as_rounded_int(value: Column, or_quoted: bool = False) -> Column:
    """Round a JSON number to an integer; null on 32-bit overflow or for any other type.

    With ``or_quoted``, a string of digits with an optional sign is also accepted.
    """
    is_numeric = is_number(value)
    if or_quoted:
        is_numeric |= matches_fully(try_cast_variant(value, "string"), "[+-]?[0-9]+")
    return F.when(is_numeric, try_cast_variant(value, "decimal(10,0)").try_cast("int"))


def extract_integer_literal(value: Column, json_col: str, key: Column) -> Column:
    """Return the source text of the number at ``key`` in ``json_col`` if it has no fraction or exponent.

    A variant does not preserve the original literal for -0, 1.0 or integers beyond 64 bits. For
    these, the document is parsed again with all its numbers quoted.
    """
    digits = try_cast_variant(value, "string")
    quoted_json = F.try_parse_json(
        F.regexp_replace(
            _replace_lone_surrogates(json_col), _STRING_OR_NUMBER, '"$1$2"'
        )
    )
    raw_literal = F.try_element_at(
        try_cast_variant(quoted_json, "map<string,string>"), key
    )
    return F.when(
        (F.schema_of_variant(value) == "BIGINT") & (digits != "0"), digits
    ).when(is_number(value), F.regexp_substr(raw_literal, F.lit(r"\A-?[0-9]+\z")))


def to_json_object(*columns: Column | str) -> Column:
    """Serialise columns as one JSON object, including null fields."""
    return F.to_json(F.struct(*columns), {"ignoreNullFields": "false"})


def to_json_string(text_col: str) -> Column:
    """Quote and escape a text column as a JSON string, preserving nulls."""
    return F.when(
        F.col(text_col).isNotNull(), F.btrim(F.to_json(F.array(text_col)), F.lit("[]"))
    )


def _replace_lone_surrogates(json_col: str) -> Column:
    """Replace unpaired surrogate escapes with U+FFFD.

    Spark would convert each to '?' only after checking for duplicate keys. Two such keys then produce
    an object that raises on every read, so a single payload could fail the whole job.
    """
    text = F.col(json_col)
    sanitized = F.regexp_replace(
        text, _UP_TO_LONE_SURROGATE, "$1\N{REPLACEMENT CHARACTER}"
    )
    return F.when(text.contains("\\ud") | text.contains("\\uD"), sanitized).otherwise(
        text
    )
