"""Avoid repeated evaluation of expensive column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_column_no_pushdown(df: DataFrame, col_name: str, expr: Column) -> DataFrame:
    """Add an expensive column like ``withColumn``, but block predicate pushdown for filters on it.

    Catalyst inlines a column's expression into every filter it pushes down, so the expression would
    be evaluated once per reference. Generator output is not inlined.
    """
    return df.withColumn(col_name, expr).withColumn(
        col_name, F.explode_outer(F.array(col_name))
    )
