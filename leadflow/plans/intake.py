"""Lead ingestion jobs: land raw files in feed tables, then accept or quarantine each record."""

from __future__ import annotations

from collections.abc import Callable
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.contact_fields import (
    normalize_intake_email,
    is_well_formed_email,
)
from leadflow.operators import intake
from leadflow.operators.grouping import filter_new_rows
from leadflow.operators.skew import with_previous_values, skew_join
from leadflow.sources.raw_files import (
    FILE_KEY,
    LINE_ORDER_COLUMNS,
    list_files,
    read_lines,
)
from leadflow.sources.scratch import scratch_space
from leadflow.sources.warehouse import Warehouse


def ingest_json(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the raw JSON submissions and report each as 'accepted' or 'quarantined'.

    Writes ``accepted_leads`` with defaults applied, one ``receipts`` row per accepted lead, and
    ``intake_quarantine`` with each rejected payload and its reason. Redeliveries are deduplicated.
    """
    submissions = intake.deduplicate_submissions(
        Warehouse(spark, data_dir).read("submissions")
    )
    output = Warehouse(spark, output_dir)
    with scratch_space(spark) as scratch:
        validated = scratch.keep(intake.screen_submissions(submissions))
        accepted = validated.filter("accepted").select(
            "ingest_id", "received_at", *intake.LEAD_FIELDS, intake.raw_data()
        )
        output.commit(
            replace={
                "accepted_leads": accepted,
                "receipts": intake.receipts(validated),
                "intake_quarantine": intake.quarantined(validated),
            }
        )
    accepted_outcomes = output.read("accepted_leads").select(
        "ingest_id",
        F.lit("accepted").alias("status"),
        *intake.LEAD_FIELDS,
        intake.receipt_message().alias("message"),
        "raw_data",
    )
    quarantined_outcomes = output.read("intake_quarantine").select(
        "ingest_id", F.lit("quarantined").alias("status")
    )
    return accepted_outcomes.unionByName(quarantined_outcomes, allowMissingColumns=True)


def ingest_csv(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load uploaded lead lists and report each data line as 'accepted', 'invalid' or 'malformed'.

    Accepted lines not already in ``submissions`` are appended to it, ready for qualification.
    Rejected lines go to ``csv_quarantine`` with their file name, line number and text.
    """
    output = Warehouse(spark, output_dir)
    lines = Warehouse(spark, output.root, data_dir).read("csv_lines")
    with scratch_space(spark) as scratch:
        validated = scratch.keep(intake.validate_csv_lines(lines))
        existing_ids = (
            output.read_or_empty("submissions").select("ingest_id").distinct()
        )
        rejected = validated.filter(F.col("status") != "accepted")
        output.commit(
            append={
                "submissions": filter_new_rows(
                    intake.csv_lines_to_submissions(validated),
                    existing_ids,
                    "ingest_id",
                )
            },
            replace={
                "csv_quarantine": rejected.select(
                    "line_id", "file_name", "line_no", "line_text", "status"
                ),
                "csv_outcomes": validated.select(
                    "line_id", "file_name", "line_no", "status", *intake.LEAD_FIELDS
                ),
            },
        )
    return output.read("csv_outcomes").drop("line_no")


def validate_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the field-level validation errors of each rejected submission so senders can fix their feeds."""
    submissions = intake.deduplicate_submissions(
        Warehouse(spark, data_dir).read("submissions")
    )
    return intake.screen_submissions(submissions).select(
        "ingest_id", F.inline(intake.collect_validation_errors())
    )


def check_email_syntax(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each stored lead's email passes intake validation and, if so, its normalized form."""
    leads = (
        Warehouse(spark, data_dir)
        .read("leads")
        .withColumn("well_formed", is_well_formed_email("email"))
    )
    normalized = F.when(F.col("well_formed"), normalize_intake_email("email"))
    return leads.select("lead_id", "well_formed", normalized.alias("normalized"))


def land_json_files(spark: SparkSession, data_dir: str, *, source: str) -> DataFrame:
    """Append the payloads in the JSON Lines files under ``source`` to ``submissions``.

    Each non-empty line gets a new ingest ID and its file's timestamp. Previously landed files are skipped.
    """

    def to_submissions(lines: DataFrame) -> DataFrame:
        non_empty_lines = lines.filter(F.col("line_text") != "")
        return non_empty_lines.withColumnsRenamed(
            {"delivered_at": "received_at", "line_text": "payload"}
        )

    return _land_files(
        Warehouse(spark, data_dir), source, "submissions", to_submissions
    )


def land_csv_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, source: str
) -> DataFrame:
    """Append the lines of the UTF-8 CSV files under ``source`` to ``csv_lines``, skipping previously landed files.

    The table is updated in place unless ``output_dir`` is given.
    """

    def to_csv_lines(lines: DataFrame) -> DataFrame:
        numbered = with_previous_values(
            lines.withColumn("file", F.concat_ws(" ", *FILE_KEY)),
            "file",
            LINE_ORDER_COLUMNS,
        )
        return numbered.withColumnsRenamed(
            {"position": "line_no", "delivered_at": "uploaded_at"}
        )

    return _land_files(
        Warehouse(spark, output_dir or data_dir, data_dir),
        source,
        "csv_lines",
        to_csv_lines,
    )


def _land_files(
    tables: Warehouse,
    source: str,
    table: str,
    transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    files = list_files(tables.spark, source)
    with scratch_space(tables.spark) as scratch:
        new_files = scratch.keep(
            files.join(
                tables.read_or_empty("landed_files", files.schema),
                FILE_KEY,
                "left_anti",
            )
        )
        lines = read_lines(
            tables.spark,
            source,
            new_files.agg(F.min("delivered_at")).first()[0] or datetime.max,
        )
        lines = scratch.keep_numbered(
            skew_join(lines, new_files, FILE_KEY, "left_semi", row_id="place")
        )
        tables.commit(
            append={
                table: transform(tables.with_new_ids(table, lines)),
                "landed_files": new_files,
            }
        )
    return tables.read(table)
