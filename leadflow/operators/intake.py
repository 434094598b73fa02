"""Parse and validate incoming JSON submissions and uploaded CSV lead lists."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions import strict_json as J
from leadflow.functions.computed import with_column_no_pushdown
from leadflow.functions.contact_fields import (
    normalize_intake_email,
    is_well_formed_email,
)
from leadflow.functions.delimited import split_cells, unquote
from leadflow.functions.text import null_if_empty
from leadflow.schema import TABLES

# Submitted lead fields and their defaults when omitted.
LEAD_DEFAULTS = {
    "full_name": "",
    "email": "",
    "company": "",
    "role": "",
    "sector": "",
    "source": "webhook",
}
LEAD_FIELDS = tuple(LEAD_DEFAULTS)
REQUIRED_FIELDS = ("full_name", "email", "company", "role")

# Acknowledgement message for an accepted submission.
RECEIPT_MESSAGE = "Lead %s queued for processing"


def deduplicate_submissions(submissions: DataFrame) -> DataFrame:
    """Deduplicate by ``ingest_id``. Duplicates are exact copies, so it does not matter which is kept."""
    return submissions.dropDuplicates(["ingest_id"])


def parse_envelopes(lines: DataFrame) -> DataFrame:
    """Parse each ``line_text`` as JSON using the ``submissions`` schema.

    A line is ``readable`` if it has an ``ingest_id`` and ``received_at``. Only unreadable lines keep their text.
    """
    is_readable = (
        F.col("envelope.ingest_id").isNotNull()
        & F.col("envelope.received_at").isNotNull()
    )
    return (
        with_column_no_pushdown(
            lines, "envelope", F.from_json("line_text", TABLES["submissions"].schema)
        )
        .withColumns(
            {
                "readable": is_readable,
                "line_text": F.when(~is_readable, F.col("line_text")),
            }
        )
        .select(*lines.columns, "readable", "envelope.*")
    )


def screen_submissions(submissions: DataFrame) -> DataFrame:
    """Validate each payload against the lead endpoint's rules.

    Adds ``accepted``, the six lead fields and ``faults`` (read by ``collect_validation_errors``). Accepted
    rows have parsed fields and a null payload. Rejected rows keep the payload and have null fields.
    """
    fields = F.col("fields")
    field_errors = F.array(
        *(_error_struct(name, _field_error(name, fields[name])) for name in LEAD_FIELDS)
    )
    errors = F.when(fields.isNull(), _not_object_error()).otherwise(field_errors)
    is_valid = F.array_max("faults.fault").isNull()
    validated = with_column_no_pushdown(
        _parse_payload_fields(submissions).withColumn("faults", errors),
        "accepted",
        is_valid,
    )

    is_accepted = F.col("accepted")
    return (
        validated.withColumns(
            {
                name: F.when(is_accepted, _default_if_absent(name, fields[name]))
                for name in LEAD_FIELDS
            }
        )
        .withColumns(
            {name: F.when(~is_accepted, F.col(name)) for name in ("payload", "faults")}
        )
        .withColumn("email", normalize_intake_email("email"))
        .drop("fields")
    )


def screen_direct_records(submissions: DataFrame) -> DataFrame:
    """Like ``screen_submissions``, but accept any JSON object, for callers that bypass the endpoint.

    Values are not normalized, non-string values become null, and every row keeps its payload.
    """
    fields = F.col("fields")
    is_accepted = fields.isNotNull()
    return (
        _parse_payload_fields(submissions)
        .withColumns(
            {
                "faults": F.when(~is_accepted, _not_object_error()),
                "accepted": is_accepted,
            }
        )
        .withColumns(
            {
                name: F.when(is_accepted, _default_if_absent(name, fields[name]))
                for name in LEAD_FIELDS
            }
        )
        .drop("fields")
    )


def accepted_leads(submissions: DataFrame) -> DataFrame:
    """Return the deduplicated submissions that pass endpoint validation, with their lead fields."""
    return screen_submissions(deduplicate_submissions(submissions)).filter("accepted")


def raw_data() -> Column:
    """Return an accepted row's original payload if retained, otherwise its six lead fields serialized as JSON."""
    return F.coalesce("payload", J.to_json_object(*LEAD_FIELDS)).alias("raw_data")


def collect_validation_errors() -> Column:
    """Return a rejected row's validation errors as an array of (``field``, ``fault``) structs."""
    return F.filter("faults", lambda error: error.fault.isNotNull())


def format_rejection_reason() -> Column:
    """The faults of a refused row in words, such as 'email: bad_syntax, role: missing'."""
    return F.array_join(
        F.transform(
            collect_validation_errors(),
            lambda error: F.concat_ws(": ", error.field, error.fault),
        ),
        ", ",
    )


def quarantined(validated: DataFrame) -> DataFrame:
    """Return the rejected submissions with their payload and rejection reason."""
    return validated.filter(~F.col("accepted")).select(
        "ingest_id", "received_at", "payload", format_rejection_reason().alias("reason")
    )


def receipts(validated: DataFrame) -> DataFrame:
    """Build a receipt for each accepted submission. ``lead_id`` is null because the lead is not stored yet."""
    return validated.filter("accepted").select(
        "ingest_id",
        F.lit("accepted").alias("status"),
        receipt_message().alias("message"),
        F.lit(None).cast("string").alias("lead_id"),
    )


def receipt_message() -> Column:
    return F.format_string(RECEIPT_MESSAGE, "full_name")


def validate_csv_lines(lines: DataFrame) -> DataFrame:
    """Validate each CSV data line, adding a ``status`` and, if 'accepted', the six lead fields.

    A line is 'malformed' unless it has exactly six properly quoted cells, and 'invalid' if it fails endpoint
    validation. Empty cells are treated as missing. The header (line 1) and empty lines are skipped.
    """
    data_lines = lines.filter((F.col("line_no") != 1) & (F.col("line_text") != ""))
    parsed = with_column_no_pushdown(
        data_lines, "cells", split_cells("line_text", ",", len(LEAD_FIELDS))
    )
    cells = {
        name: null_if_empty(unquote(F.get("cells", index)))
        for index, name in enumerate(LEAD_FIELDS)
    }
    is_valid = F.concat(*REQUIRED_FIELDS).isNotNull() & is_well_formed_email("email")
    status = (
        F.when(F.col("cells").isNull(), "malformed")
        .when(is_valid, "accepted")
        .otherwise("invalid")
    )
    is_accepted = F.col("status") == "accepted"
    return (
        with_column_no_pushdown(parsed.withColumns(cells), "status", status)
        .withColumns(
            {
                name: F.when(is_accepted, F.coalesce(name, F.lit(LEAD_DEFAULTS[name])))
                for name in LEAD_FIELDS
            }
        )
        .withColumn("email", normalize_intake_email("email"))
        .drop("cells")
    )


def line_ingest_id() -> Column:
    """Derive the ingest id as ``-1 - line_id``, which is deterministic and cannot collide with endpoint ids."""
    return F.bitwise_not("line_id").alias("ingest_id")


def csv_lines_to_submissions(validated_lines: DataFrame) -> DataFrame:
    """Convert accepted CSV lines to the ``submissions`` schema."""
    return validated_lines.filter(F.col("status") == "accepted").select(
        line_ingest_id(),
        F.col("uploaded_at").alias("received_at"),
        J.to_json_object(*LEAD_FIELDS).alias("payload"),
    )


def _parse_payload_fields(submissions: DataFrame) -> DataFrame:
    return J.with_json(
        submissions, "fields", "payload", J.build_object_schema(*LEAD_FIELDS)
    )


def _field_error(name: str, value: Column) -> Column:
    if name not in REQUIRED_FIELDS:
        return F.when(~J.is_null(value) & ~J.is_string(value), "wrong_type")
    error = (
        F.when(value.isNull(), "missing")
        .when(J.is_null(value), "null")
        .when(~J.is_string(value), "wrong_type")
    )
    return (
        error.when(
            ~is_well_formed_email(J.try_cast_variant(value, "string")), "bad_syntax"
        )
        if name == "email"
        else error
    )


def _error_struct(field: str, error: Column) -> Column:
    return F.struct(F.lit(field).alias("field"), error.alias("fault"))


def _not_object_error() -> Column:
    return F.array(_error_struct("payload", F.lit("not_object")))


def _default_if_absent(name: str, value: Column) -> Column:
    """Apply the default only if the field is absent; an explicit JSON null stays null."""
    return F.when(value.isNull(), LEAD_DEFAULTS[name]).otherwise(J.as_string(value))
