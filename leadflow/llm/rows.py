"""Helpers for attaching operator results to input DataFrames with arbitrary schemas."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(F.col(text_col).cast("string"), F.lit("")))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Append the fields of a struct as columns, replacing existing columns of the same name.

    The struct is expanded with a generator so that a downstream filter cannot cause it to be evaluated twice.
    """
    fields = F.inline_outer(F.array(struct_col))
    field_names = df.select(fields).columns
    combined = df.select(F.struct("*").alias("_given"), fields).select(
        "_given", F.struct(*field_names).alias("_added")
    )
    replaced_names = {name.lower() for name in field_names}
    passthrough_cols = (
        F.col("_given")[name].alias(name)
        for name in df.columns
        if name.lower() not in replaced_names
    )
    return combined.select(*passthrough_cols, "_added.*")


def row_key(id_col: str, *content_cols: str) -> Column:
    """Build a non-null composite key of id and content hash, to distinguish rows with null or duplicate ids."""
    return F.struct(
        F.col(id_col).alias("id"), F.xxhash64(*content_cols).alias("contents")
    )


def lookup_rows(
    df: DataFrame, key: Column, selection: DataFrame, extra_cols: Sequence[str] = ()
) -> DataFrame:
    """Look up one row of ``df`` by ``key`` for each row of ``selection``, appending the latter's ``extra_cols``."""
    # Match the selection's key type exactly so the join reuses the window's partitioning and rows are shuffled once.
    keyed = df.select(
        key.cast(selection.schema["key"].dataType).alias("key"),
        F.struct("*").alias("row"),
    )
    deduplicated = keyed.withColumn(
        "copy", F.row_number().over(Window.partitionBy("key").orderBy("key"))
    ).filter("copy = 1")
    replaced_names = {name.lower() for name in extra_cols}
    passthrough_cols = (
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in replaced_names
    )
    return deduplicated.join(selection.select("key", *extra_cols), "key").select(
        *passthrough_cols, *extra_cols
    )
