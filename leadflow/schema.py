"""Table schemas, with their length limits, defaults and keys declared as metadata.

Parquet does not enforce these constraints. Readers take the column types from here, and
``leadflow.operators.constraints`` turns the remaining metadata into table-level checks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql.types import (
    BooleanType,
    DataType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# Allowed values for stored tiers and scores.
TIERS = ("A", "B", "C")
SCORE_RANGE = (0, 100)

# Placeholder for the write timestamp in a column default.
NOW = "now"

SPARK_TYPES = {
    "text": StringType(),
    "json": StringType(),
    "tier": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "decimal": DecimalType(4, 2),
    "flag": BooleanType(),
    "time": TimestampNTZType(),
}


@dataclass(frozen=True)
class Field:
    """A column definition: its logical type (``kind``, a key of ``SPARK_TYPES``) and constraints."""

    name: str
    kind: str = "text"
    limit: int | None = None
    required: bool = False
    default: str | None = None
    bounds: tuple[int, int] | None = None
    parent: str | None = None

    @property
    def type(self) -> DataType:
        return SPARK_TYPES[self.kind]


@dataclass(frozen=True)
class Table:
    """A table definition: its ordered columns and the columns that form its unique key."""

    fields: tuple[Field, ...]
    unique: tuple[str, ...] = ()

    def __getitem__(self, name: str) -> Field:
        return {field.name: field for field in self.fields}[name]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )

    @property
    def body_fields(self) -> list[Field]:
        """The columns in a queued write's JSON body: all except the surrogate id and the keys."""
        return [
            field
            for field in self.fields
            if field.name not in ("id", "lead_id", "campaign_id")
        ]


_ID_FIELD = Field("id", "bigint")
_LEAD_ID_FIELD = Field("lead_id", parent="leads")

STORED_TABLES = {
    "leads": Table(
        (
            _ID_FIELD,
            Field("lead_id"),
            Field("full_name", limit=255, required=True),
            Field("first_name", limit=100),
            Field("last_name", limit=100),
            Field("email", limit=255),
            Field("phone", limit=50),
            Field("linkedin_url"),
            Field("company", limit=255),
            Field("role", limit=255),
            Field("seniority", limit=50),
            Field("sector", limit=100),
            Field("company_size", limit=50),
            Field("location", limit=100),
            Field("source", limit=100),
            Field("raw_data", "json"),
            Field("created_at", "time", default=NOW),
            Field("updated_at", "time", default=NOW),
        ),
        unique=("lead_id",),
    ),
    "scores": Table(
        (
            _ID_FIELD,
            _LEAD_ID_FIELD,
            Field("score", "int", bounds=SCORE_RANGE),
            Field("tier", "tier"),
            Field("fit_score", "int"),
            Field("intent_score", "int"),
            Field("timing_score", "int"),
            Field("rationale"),
            Field("personalization_hook"),
            Field("model_used", limit=100),
            Field("scored_at", "time", default=NOW),
        )
    ),
    "validations": Table(
        (
            _ID_FIELD,
            _LEAD_ID_FIELD,
            Field("email_status", limit=50),
            Field("hunter_score", "int"),
            Field("mbv_score", "decimal"),
            Field("is_catch_all", "flag", default="false"),
            Field("mx_found", "flag", default="false"),
            Field("deliverable", "flag", default="false"),
            Field("validated_at", "time", default=NOW),
        )
    ),
    "enrichments": Table(
        (
            _ID_FIELD,
            _LEAD_ID_FIELD,
            Field("provider", limit=50),
            Field("company_desc"),
            Field("recent_news", "json"),
            Field("tech_stack", "json"),
            Field("funding_info", "json"),
            Field("employee_count", "int"),
            Field("revenue_range", limit=50),
            Field("raw_response", "json"),
            Field("enriched_at", "time", default=NOW),
        )
    ),
    "campaigns": Table(
        (
            _ID_FIELD,
            Field("campaign_id"),
            Field("name", limit=255, required=True),
            Field("segment", limit=100),
            Field("status", limit=50, default="draft"),
            Field("touch_count", "int", default="3"),
            Field("interval_days", "int", default="7"),
            Field("created_at", "time", default=NOW),
        ),
        unique=("campaign_id",),
    ),
    "campaign_leads": Table(
        (
            _ID_FIELD,
            Field("campaign_id", parent="campaigns"),
            _LEAD_ID_FIELD,
            Field("touch_number", "int", default="1"),
            Field("status", limit=50, default="pending"),
            Field("sent_at", "time"),
            Field("replied_at", "time"),
            Field("bounce_reason"),
        ),
        unique=("campaign_id", "lead_id"),
    ),
}

# Deleting a lead cascades to these tables. A campaign membership blocks the delete instead.
LEAD_DETAIL_TABLES = ("scores", "validations", "enrichments")

# Fields logged for each provider call. ``error`` is the failure reason; logs from other tools may omit it.
REPLY_FIELDS = (
    Field("fetched_at", "time"),
    Field("http_status", "int"),
    Field("latency_ms", "int"),
    Field("body"),
    Field("error"),
)


def _reply_log_schema(request_key: Field) -> Table:
    """Build a reply log schema.

    ``occasion`` distinguishes requests with the same key, so a job can tell which it has already sent.
    """
    return Table(
        (Field("reply_id", "bigint"), request_key, *REPLY_FIELDS, Field("occasion"))
    )


FEED_TABLES = {
    "submissions": Table(
        (Field("ingest_id", "bigint"), Field("received_at", "time"), Field("payload"))
    ),
    "csv_lines": Table(
        (
            Field("line_id", "bigint"),
            Field("file_name"),
            Field("line_no", "int"),
            Field("uploaded_at", "time"),
            Field("line_text"),
        )
    ),
    "verify_replies": _reply_log_schema(Field("email")),
    "enrich_replies": _reply_log_schema(Field("company")),
    "score_replies": _reply_log_schema(Field("ingest_id", "bigint")),
    "research_replies": _reply_log_schema(Field("company")),
    "rescore_replies": _reply_log_schema(Field("lead_id")),
    "pending_writes": Table(
        (
            Field("write_id", "bigint"),
            Field("queued_at", "time"),
            Field("operation"),
            Field("table_name"),
            Field("lead_id"),
            Field("campaign_id"),
            Field("body", "json"),
        )
    ),
}

TABLES = {**STORED_TABLES, **FEED_TABLES}

# Contact column names expected by the CRM.
NAME_COLUMNS = ("EMAIL", "PRENOM", "NOM")
PHONE_COLUMNS = ("SMS", "LANDLINE_NUMBER", "WHATSAPP")
