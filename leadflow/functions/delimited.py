"""Strict parsing of delimited records.

Spark's CSV reader is permissive: it pads short records, closes unterminated quotes and drops some
control characters. Malformed uploads must be rejected and exports must round-trip exactly, so
records are parsed with regular expressions instead.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from leadflow.functions.text import matches_fully

_QUOTED_CELL_PATTERN = r'"(?:[^"]++|"")*+"'


def split_cells(record: Column | str, separator: str, num_cells: int) -> Column:
    """Split a record into cells, keeping quotes; null unless there are ``num_cells`` and every quote is closed."""
    cell_pattern = rf'({_QUOTED_CELL_PATTERN}|(?!")[^{separator}]*+){separator}'
    terminated = F.concat(record, F.lit(separator))
    return F.when(
        matches_fully(terminated, f"(?:{cell_pattern}){{{num_cells}}}"),
        F.regexp_extract_all(terminated, F.lit(cell_pattern), 1),
    )


def unquote(cell: Column) -> Column:
    """Strip a cell's enclosing quotes and unescape doubled quotes. Quotes in an unquoted cell are literal."""
    inner = cell.substr(F.lit(2), F.length(cell) - 2)
    return F.when(
        cell.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))
    ).otherwise(cell)
