"""Bulk checks for the constraints in ``leadflow.schema``: types, limits, defaults, unique keys and foreign keys."""

from __future__ import annotations

import json
from collections.abc import Callable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import strict_json as J
from leadflow.functions.computed import with_column_no_pushdown
from leadflow.functions.keys import stable_uuid
from leadflow.functions.text import matches_fully
from leadflow.functions.times import timestamp_literal
from leadflow.operators.grouping import union_all
from leadflow.operators.skew import skew_join
from leadflow.schema import NOW, SPARK_TYPES, STORED_TABLES, TIERS, Field

INT_RANGE = (-(2**31), 2**31 - 1)

# Maps each parent table to the column that foreign keys reference.
PARENT_KEYS = {"leads": "lead_id", "campaigns": "campaign_id"}

_TIME_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

_COLUMN_RULES_SCHEMA = "struct<name:string,kind:string,max_length:int,required:boolean,default:string,low:int,high:int>"


def get_queued_writes(pending: DataFrame, operation: str, *tables: str) -> DataFrame:
    """Return the ``operation`` writes to ``tables`` (default: all stored tables), deduplicated by ``write_id``."""
    condition = (F.col("operation") == operation) & F.col("table_name").isin(
        *(tables or STORED_TABLES)
    )
    return pending.filter(condition).dropDuplicates(["write_id"])


def conform_to_schema(df: DataFrame, table: str, now: datetime) -> DataFrame:
    """Project typed rows onto a stored table's schema. Missing columns get their default; explicit nulls are kept."""
    input_cols = set(df.columns)
    fields = STORED_TABLES[table].fields
    columns = [
        (
            field.name
            if field.name in input_cols
            else _default_value(field, now).alias(field.name)
        )
        for field in fields
    ]
    return df.select(columns)


def violates_constraints(field: Field) -> Column:
    """Return whether the field's text column violates its length limit or not-null constraint."""
    return F.coalesce(F.length(field.name) > field.limit, F.lit(field.required))


def with_violations(
    writes: DataFrame, subset: Sequence[str] | None = None
) -> DataFrame:
    """Add ``violations``: an array with the ``column_name`` and violated ``rule`` of each invalid body column.

    Column rules are looked up per row by ``table_name``, so one expression validates all tables in a single
    pass. ``subset`` restricts validation to the given columns. The parsed body is kept in ``fields``.
    """
    fields = F.col("fields")

    def check_column(spec: Column) -> Column:
        return F.struct(
            spec["name"].alias("column_name"),
            _first_violated_rule(spec, fields[spec["name"]]).alias("rule"),
        )

    not_an_object = F.array(
        F.struct(F.lit("body").alias("column_name"), F.lit("not_object").alias("rule"))
    )
    column_specs = _lookup_column_rules(
        lambda field: field.kind != "json" and (subset is None or field.name in subset)
    )
    results = F.transform(column_specs, check_column)
    violations = F.when(fields.isNull(), not_an_object).otherwise(
        F.filter(results, lambda v: v.rule.isNotNull())
    )
    return with_column_no_pushdown(
        J.with_json(writes, "fields", "body"), "violations", violations
    )


def format_violations() -> Column:
    return F.array_join(
        F.transform("violations", lambda v: F.concat_ws(": ", v.column_name, v.rule)),
        ", ",
    )


def cast_to_field_type(field: Field, value: Column) -> Column:
    """Cast a validated JSON value to the field's declared type."""
    if field.kind == "json":
        return F.when(~J.is_null(value), F.to_json(value))
    return J.try_cast_variant(value, field.type.simpleString())


def to_typed_rows(inserts: DataFrame, table: str, now: datetime) -> DataFrame:
    """Convert validated inserts, which must have an ``id``, to rows of ``table``. Omitted fields get their default."""
    fields = F.col("fields")
    values = {
        field.name: F.when(
            fields[field.name].isNull(), _default_value(field, now)
        ).otherwise(cast_to_field_type(field, fields[field.name]))
        for field in STORED_TABLES[table].body_fields
    }
    return conform_to_schema(
        J.with_json(inserts, "fields", "body").withColumns(values), table, now
    )


def resolve_defaults(inserts: DataFrame, load_time: datetime) -> DataFrame:
    """Return the resolved string ``value`` and a ``defaulted`` flag for each insert and column that has a default."""
    name = F.col("column.name")
    default = F.col("column.default")
    raw_value = F.col("fields")[name]
    as_text = F.when(
        J.is_string(raw_value) | J.is_boolean(raw_value),
        J.try_cast_variant(raw_value, "string"),
    ).otherwise(J.extract_integer_literal(raw_value, "body", name))
    default = F.when(
        default == NOW, timestamp_literal(load_time).cast("string")
    ).otherwise(default)
    return (
        J.with_json(inserts, "fields", "body")
        .filter(F.col("fields").isNotNull())
        .withColumn(
            "column",
            F.explode(_lookup_column_rules(lambda field: field.default is not None)),
        )
        .select(
            "write_id",
            "table_name",
            name.alias("column_name"),
            F.when(raw_value.isNull(), default).otherwise(as_text).alias("value"),
            raw_value.isNull().alias("defaulted"),
        )
    )


def with_assigned_keys(inserts: DataFrame) -> DataFrame:
    """Generate a deterministic key from ``write_id`` for new leads and campaigns that lack one."""
    new_key = stable_uuid("write", "write_id")
    return inserts.withColumns(
        {
            key: F.coalesce(key, F.when(F.col("table_name") == table, new_key))
            for table, key in PARENT_KEYS.items()
        }
    )


def get_assigned_keys(inserts: DataFrame) -> DataFrame:
    """Return the ``row_key`` of each new lead and campaign, with an ``assigned`` flag for generated keys."""
    row_key = F.coalesce(
        *(
            F.when(F.col("table_name") == table, F.col(key))
            for table, key in PARENT_KEYS.items()
        )
    )
    parents = inserts.filter(F.col("table_name").isin(*PARENT_KEYS)).withColumn(
        "assigned", row_key.isNull()
    )
    return with_assigned_keys(parents).select(
        "write_id", "table_name", row_key.alias("row_key"), "assigned"
    )


def find_duplicate_keys(
    inserts: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find unique key violations across stored rows and inserts. Keys containing a null are ignored."""
    keys = {
        table: _format_key(*schema.unique)
        for table, schema in STORED_TABLES.items()
        if schema.unique
    }
    insert_key = F.coalesce(
        *(F.when(F.col("table_name") == table, key) for table, key in keys.items())
    )
    key_dfs = [
        inserts.select(
            "table_name", insert_key.alias("key_value"), F.lit(False).alias("is_stored")
        )
    ]
    key_dfs += [
        stored_tables[table].select(
            F.lit(table).alias("table_name"),
            key.alias("key_value"),
            F.lit(True).alias("is_stored"),
        )
        for table, key in keys.items()
    ]
    return (
        union_all(key_dfs)
        .filter(F.col("key_value").isNotNull())
        .groupBy("table_name", "key_value")
        .agg(
            F.count_if("is_stored").alias("stored_rows"),
            F.count_if(~F.col("is_stored")).alias("pending_rows"),
        )
        .filter(F.col("stored_rows") + F.col("pending_rows") > 1)
    )


def find_foreign_key_violations(
    inserts: DataFrame, stored_tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Find stored rows and inserts that reference a lead or campaign that is neither stored nor queued.

    All child tables of a parent are checked in a single join against its keys.
    """
    violations = []
    for parent, key in PARENT_KEYS.items():
        child_tables = get_child_tables(parent)
        references = [
            stored_tables[table].select(
                F.lit("stored").alias("origin"),
                F.lit(table).alias("table_name"),
                "id",
                key,
            )
            for table in child_tables
        ]
        references.append(
            inserts.filter(F.col("table_name").isin(child_tables)).select(
                F.lit("pending").alias("origin"),
                "table_name",
                F.col("write_id").alias("id"),
                key,
            )
        )
        queued_parents = inserts.filter(F.col("table_name") == parent).select(key)
        parent_keys = (
            stored_tables[parent]
            .select(key)
            .union(queued_parents)
            .distinct()
            .withColumn("known", F.lit(True))
        )
        # Use a left join: Catalyst would push an anti-join into every union branch and rescan the parents for each.
        joined = skew_join(
            union_all(references).filter(F.col(key).isNotNull()),
            parent_keys,
            key,
            "left",
            row_id="id",
        )
        violations.append(
            joined.filter(F.col("known").isNull()).select(
                "origin",
                "table_name",
                F.col("id").alias("row_id"),
                F.lit(key).alias("column_name"),
                F.col(key).alias("missing_key"),
            )
        )
    return union_all(violations)


def get_child_tables(parent: str) -> list[str]:
    """Return the names of the stored tables with a foreign key to ``parent``."""
    return [
        name
        for name, table in STORED_TABLES.items()
        if any(field.parent == parent for field in table.fields)
    ]


def _default_value(field: Field, now: datetime) -> Column:
    return (
        timestamp_literal(now)
        if field.default == NOW
        else F.lit(field.default).cast(field.type.simpleString())
    )


def _format_key(first_col: str, *other_cols: str) -> Column:
    return F.concat(first_col, *(F.concat(F.lit("/"), name) for name in other_cols))


def _lookup_column_rules(predicate: Callable[[Field], bool]) -> Column:
    """Look up the rules for body columns matching ``predicate`` in a literal map keyed by ``table_name``."""
    rules = {
        name: [
            {
                "name": field.name,
                "kind": field.kind,
                "max_length": field.limit,
                "required": field.required,
                "default": field.default,
                **dict(zip(("low", "high"), field.bounds or INT_RANGE)),
            }
            for field in filter(predicate, table.body_fields)
        ]
        for name, table in STORED_TABLES.items()
    }
    return F.from_json(
        F.lit(json.dumps(rules)), f"map<string,array<{_COLUMN_RULES_SCHEMA}>>"
    )[F.col("table_name")]


def _first_violated_rule(spec: Column, value: Column) -> Column:
    """Return the first rule in the column spec that a JSON value violates, or null if the value is valid."""
    text = J.try_cast_variant(value, "string")
    int_literal = J.extract_integer_literal(value, "body", spec["name"])
    in_bounds = (
        J.try_cast_variant(value, "int")
        .between(spec["low"], spec["high"])
        .eqNullSafe(True)
    )
    is_timestamp = (
        J.is_string(value)
        & matches_fully(text, _TIME_PATTERN)
        & text.try_cast("timestamp_ntz").isNotNull()
    )
    fits_decimal = J.try_cast_variant(
        value, SPARK_TYPES["decimal"].simpleString()
    ).isNotNull()
    rule_by_kind = {
        "text": F.when(~J.is_string(value), "wrong_type").when(
            F.length(text) > spec["max_length"], "too_long"
        ),
        "tier": F.when(~J.is_string(value), "wrong_type").when(
            ~text.isin(*TIERS), "bad_tier"
        ),
        "int": F.when(int_literal.isNull(), "wrong_type").when(
            ~in_bounds, "out_of_range"
        ),
        "decimal": F.when(~J.is_number(value), "wrong_type").when(
            ~fits_decimal, "out_of_range"
        ),
        "flag": F.when(~J.is_boolean(value), "wrong_type"),
        "time": F.when(~is_timestamp, "wrong_type"),
    }
    rule = F.when(
        value.isNull() | J.is_null(value), F.when(spec["required"], "not_null")
    )
    for kind, violation in rule_by_kind.items():
        rule = rule.when(spec["kind"] == kind, violation)
    return rule
