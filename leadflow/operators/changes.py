"""Apply queued inserts, updates and deletes in bulk, matching a database's row-by-row semantics."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.text import null_if_empty
from leadflow.operators.constraints import (
    PARENT_KEYS,
    get_child_tables,
    cast_to_field_type,
    format_violations,
    with_violations,
)
from leadflow.operators.skew import prefilter_by_keys, skew_join
from leadflow.schema import STORED_TABLES

# The columns that a queued update may change.
LEAD_CORRECTIONS = ("first_name", "last_name", "email", "phone")
MEMBER_FEEDBACK = ("touch_number", "status", "sent_at", "replied_at", "bounce_reason")


def classify_inserts(
    inserts: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Assign each insert the first matching ``outcome``. The input must include ``violations`` and the key columns.

    In order: 'invalid' if it has any violation, 'orphan' if a referenced parent is neither stored nor loaded,
    'duplicate' if its unique key is already stored or taken by a lower ``write_id``, otherwise 'loaded'.
    """
    writes = inserts.select(
        "write_id",
        "table_name",
        *PARENT_KEYS.values(),
        (F.size("violations") == 0).alias("valid"),
    )
    table_name = F.col("table_name")
    joined = writes
    is_orphan = F.lit(False)
    is_duplicate = F.lit(False)
    for table, schema in STORED_TABLES.items():
        if not schema.unique:
            continue
        owners = _resolve_key_owners(
            stored_tables[table],
            writes.filter(F.col("valid") & (table_name == table)),
            schema.unique,
        )
        owners = owners.withColumnRenamed("holder", table)
        joined = skew_join(
            joined, owners, schema.unique, "left", row_id="write_id", origin=writes
        )
        owner = F.col(table)
        is_duplicate |= (table_name == table) & (
            owner["is_stored"] | (owner["write_id"] < F.col("write_id"))
        )
        if table in PARENT_KEYS:
            is_orphan |= (
                table_name.isin(get_child_tables(table))
                & F.col(PARENT_KEYS[table]).isNotNull()
                & owner.isNull()
            )
    outcome = (
        F.when(~F.col("valid"), "invalid")
        .when(is_orphan, "orphan")
        .when(is_duplicate, "duplicate")
        .otherwise("loaded")
    )
    return joined.select("write_id", outcome.alias("outcome"))


def validate_updates(
    updates: DataFrame, stored_rows: DataFrame, table: str, columns: Sequence[str]
) -> DataFrame:
    """Add a rejection ``reason`` to invalid updates, and a ``<column>_patch`` for each column.

    The entire update is rejected if any of ``columns`` violates a constraint or no stored row matches its
    key. A patch is null if the body omits the column. Otherwise it is a struct of ``queued_at``,
    ``write_id`` and the new value, so taking the maximum gives last-write-wins semantics.
    """
    schema = STORED_TABLES[table]
    existing_keys = (
        stored_rows.select(*schema.unique).distinct().withColumn("known", F.lit(True))
    )
    joined = skew_join(updates, existing_keys, schema.unique, "left", row_id="write_id")
    reason = F.coalesce(
        null_if_empty(format_violations()),
        F.when(F.col("known").isNull(), "no such row"),
    )

    def build_patch(name: str) -> Column:
        raw_value = F.col("fields")[name]
        value = cast_to_field_type(schema[name], raw_value)
        return F.when(
            raw_value.isNotNull(),
            F.struct("queued_at", "write_id", value.alias("value")),
        )

    return (
        with_violations(joined, columns)
        .withColumns(
            {
                "reason": reason,
                **{f"{name}_patch": build_patch(name) for name in columns},
            }
        )
        .drop("fields", "known", "violations")
    )


def get_rejected_updates(validated_updates: DataFrame) -> DataFrame:
    rejected = validated_updates.filter(F.col("reason").isNotNull())
    return rejected.select(
        "write_id", "queued_at", "lead_id", "campaign_id", "body", "reason"
    )


def get_valid_updates(validated_updates: DataFrame) -> DataFrame:
    return validated_updates.filter(F.col("reason").isNull())


def latest_patch_aggregates(columns: Sequence[str]) -> list[Column]:
    """Return aggregate expressions that select the latest patch per column, regardless of order or duplicates."""
    return [F.max(f"{name}_patch").alias(f"{name}_patch") for name in columns]


def apply_patches(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Overwrite each column that has a patch. A patch may set the column to null."""
    patches = {name: F.col(f"{name}_patch") for name in columns}
    return df.withColumns(
        {
            name: F.when(patch.isNull(), F.col(name)).otherwise(patch["value"])
            for name, patch in patches.items()
        }
    )


def aggregate_lead_patches(validated_updates: DataFrame) -> DataFrame:
    """Aggregate each lead's valid updates into its latest patches, an ``updates`` count and the last queue time."""
    return (
        get_valid_updates(validated_updates)
        .groupBy("lead_id")
        .agg(
            *latest_patch_aggregates(LEAD_CORRECTIONS),
            F.count("*").alias("updates"),
            F.max("queued_at").alias("patched_at"),
        )
    )


def apply_lead_patches(leads: DataFrame, patches: DataFrame) -> DataFrame:
    """Apply ``patches`` and return only the patched leads."""
    patched = apply_patches(leads.join(patches, "lead_id"), LEAD_CORRECTIONS)
    return patched.withColumn("updated_at", F.col("patched_at")).select(leads.columns)


def get_delete_requests(pending: DataFrame, table: str) -> DataFrame:
    """Return the distinct keys of the leads or campaigns queued for deletion."""
    condition = (F.col("operation") == "delete") & (F.col("table_name") == table)
    return pending.filter(condition).select(PARENT_KEYS[table]).dropna().distinct()


def classify_deletes(
    requests: DataFrame, parents: DataFrame, members: DataFrame
) -> DataFrame:
    """Return each key's ``members`` count and ``outcome``: 'unknown', 'blocked' by a membership, or 'deleted'."""
    (key,) = requests.columns
    counts = with_row_counts(requests, key, {"stored": parents, "members": members})
    outcome = (
        F.when(F.col("stored") == 0, "unknown")
        .when(F.col("members") > 0, "blocked")
        .otherwise("deleted")
    )
    return counts.select(key, outcome.alias("outcome"), "members")


def with_row_counts(
    keys: DataFrame, key: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Add one column per table with its row count for each of the distinct ``keys``."""
    counts = keys
    for name, df in tables.items():
        counts = counts.join(
            prefilter_by_keys(df, keys, key).groupBy(key).agg(F.count("*").alias(name)),
            key,
            "left",
        )
    return counts.fillna(0, list(tables))


def exclude_keys(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Anti-join a stored table against ``keys``. Rows with a null key are kept."""
    return skew_join(df, keys, keys.columns, "left_anti", row_id="id")


def _resolve_key_owners(
    stored_rows: DataFrame, valid_inserts: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a ``holder`` struct for each key present after the load: ``is_stored`` and its lowest ``write_id``."""
    all_keys = stored_rows.select(*key_cols).unionByName(
        valid_inserts.select(*key_cols, "write_id"), allowMissingColumns=True
    )
    owner = F.struct(
        F.bool_or(F.col("write_id").isNull()).alias("is_stored"),
        F.min("write_id").alias("write_id"),
    )
    return (
        all_keys.dropna(subset=key_cols).groupBy(*key_cols).agg(owner.alias("holder"))
    )
