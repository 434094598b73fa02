"""Test data and helpers for the corpus tests. All texts, pages and addresses in these tests are synthetic."""

import random
import re
from collections import defaultdict

import pyarrow as pa
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

DOCS_SCHEMA = "doc_id long, text string"

# Column names that the operators use internally, plus two that require quoting.
CONFLICTING_COLUMNS = (
    "key",
    "row",
    "id",
    "serial",
    "size",
    "content",
    "node",
    "lines",
    "spans",
    "_given",
    "a.b",
    "a`b",
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "It's  two\u00a0words\u2003here, isn't it?  \n\n",
    "ÉCOLE école e\u0301cole ΟΔΟΣ İ ß 中文。 🙂👩‍👩‍👧 \x00\x1c\x85",
    "<|endoftext|> 1234567890 ### 2^3 ^",
    "a" * 5000,
    " " * 3000 + "end",
]


def create_df(spark, rows, schema=DOCS_SCHEMA):
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        ),
        schema,
    )


def with_conflicting_columns(df, *extra_columns):
    return df.selectExpr(
        "*",
        *(
            f"'mine' AS `{name.replace('`', '``')}`"
            for name in (*CONFLICTING_COLUMNS, *extra_columns)
        ),
    )


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def random_words(seed, count):
    rng = random.Random(seed)
    return [f"w{rng.randrange(10**6)}" for _ in range(count)]


def reference_connected_components(node_ids, edges):
    """Map each node ID to its degree and the smallest ID in its connected component."""
    neighbors = defaultdict(set)
    for src, dst in edges:
        neighbors[src].add(dst)
        neighbors[dst].add(src)
    component_ids = {}
    for root in sorted(node_ids):
        frontier = {root} - component_ids.keys()
        while frontier:
            component_ids |= dict.fromkeys(frontier, root)
            frontier = (
                set().union(*(neighbors[node] for node in frontier))
                - component_ids.keys()
            )
    return {node: (len(neighbors[node]), component_ids[node]) for node in node_ids}
