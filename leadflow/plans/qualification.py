"""Jobs that qualify submissions using logged provider replies and persist the results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.scoring import ASSESSMENT_FIELDS
from leadflow.functions.times import utc_now
from leadflow.operators import history, intake, qualification
from leadflow.operators.grouping import filter_new_rows
from leadflow.operators.qualification import (
    DEFAULT_MODEL_LABEL,
    OUTCOME_COLUMNS,
    ParsedReplies,
    QualificationPolicy,
)
from leadflow.operators.replies import DEFAULT_DELIVERABILITY_THRESHOLD, ReplyLogs
from leadflow.schema import LEAD_DETAIL_TABLES
from leadflow.sources.scratch import materialize, scratch_space
from leadflow.sources.warehouse import Upsert, Warehouse

FILLED_TABLES = ("leads", *LEAD_DETAIL_TABLES)
REPLY_LOGS = ("verify_replies", "enrich_replies", "score_replies")
LETTER_KEY = ["ingest_id", "stage"]
DIRECT_RECORD_COLUMNS = (
    "ingest_id",
    *intake.LEAD_FIELDS,
    "status",
    "score",
    "tier",
    "stored",
)


def qualify_leads(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
) -> DataFrame:
    """Run intake, email verification, enrichment and scoring on all submissions and store the results.

    Returns each submission's outcome: 'quarantined', 'rejected' or 'processed', with its score, tier
    and, if it was stored, its ``lead_id``. Submissions that already have an outcome in ``output_dir``
    are skipped, so reruns are idempotent.
    """
    output = qualify_feed(
        data_dir,
        Warehouse(spark, output_dir),
        QualificationPolicy(threshold, model_label),
    )
    return output.read("outcomes").select(*OUTCOME_COLUMNS)


def resume_qualification(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
) -> DataFrame:
    """Process submissions with no outcome in ``output_dir`` and return all outcomes with their run number.

    Only committed outcomes count as complete, so partial work from an interrupted run is reprocessed.
    """
    output = qualify_feed(
        data_dir,
        Warehouse(spark, output_dir),
        QualificationPolicy(threshold, model_label),
    )
    return output.read("outcomes").select(*OUTCOME_COLUMNS, "run_number")


def replay_dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
) -> DataFrame:
    """Retry submissions affected by a provider failure, using the current reply logs.

    Retries submissions with an unresolved dead letter from a stage after intake. Those that now succeed are
    stored as usual. A lead stored with the fallback score or without enrichment gets the real score or the
    enrichment under its existing ``lead_id``. Dead letters whose failure does not recur are marked ``resolved``.
    Returns the current outcomes of the retried submissions. Records that bypassed the endpoint are skipped.
    """
    data = Warehouse(spark, output_dir, data_dir)
    output = Warehouse(spark, output_dir)
    retryable = get_retryable_submissions(data.read("submissions"), output)
    return requalify(
        retryable,
        read_reply_logs(data),
        output,
        QualificationPolicy(threshold, model_label),
    )


def persist_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
) -> DataFrame:
    """Qualify the submissions and return each stored lead with its latest score, validation and enrichment."""
    output = qualify_feed(
        data_dir,
        Warehouse(spark, output_dir),
        QualificationPolicy(threshold, model_label),
    )
    leads, scores, validations, enrichments = output.read_all(*FILLED_TABLES)
    stored_leads = (
        output.read("outcomes")
        .filter("stored")
        .select("ingest_id", "lead_id")
        .join(leads.select("lead_id", *intake.LEAD_FIELDS), "lead_id")
        .join(
            history.get_latest_scores(scores, *ASSESSMENT_FIELDS, "model_used"),
            "lead_id",
        )
        .join(
            history.get_latest_validations(validations, "email_status", "hunter_score"),
            "lead_id",
        )
        .join(history.get_latest_enrichments(enrichments, "company_desc"), "lead_id")
    )
    return stored_leads.select("ingest_id", *stored_leads.drop("ingest_id").columns)


def qualify_direct_records(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
) -> DataFrame:
    """Qualify and store records from a trusted caller, skipping the endpoint's validation.

    Any JSON object is accepted as is; other payloads are quarantined. Returns each record with its outcome.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    qualify_and_store(
        data.read("submissions"),
        read_reply_logs(data),
        output,
        QualificationPolicy(threshold, model_label),
        direct=True,
    )
    return output.read("direct_records")


def dead_letters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
) -> DataFrame:
    """Write one row per submission and failed stage to ``open_dead_letters``, using the current reply logs.

    No leads are stored. The separate ``dead_letters`` table maintained by qualification records failures
    as of processing time, and whether a replay has ``resolved`` them.
    """
    failures = qualification.dead_letters(
        dry_run(Warehouse(spark, data_dir), threshold)
    )
    return Warehouse(spark, output_dir).save("open_dead_letters", failures)


def qualification_funnel(
    spark: SparkSession,
    data_dir: str,
    *,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
) -> DataFrame:
    """Count the drop-off at each stage and the resulting tier A and B leads, by day and source."""
    return qualification.funnel(dry_run(Warehouse(spark, data_dir), threshold))


def reject_catch_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each stored lead passes a deliverability check that also rejects catch-all domains."""
    return qualification.catch_all_gate(
        *Warehouse(spark, data_dir).read_all("leads", "validations")
    )


def read_reply_logs(tables: Warehouse) -> ReplyLogs:
    return ReplyLogs(*tables.read_all(*REPLY_LOGS))


def dry_run(
    data: Warehouse, threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD
) -> DataFrame:
    """Return the full qualification result for every submission without writing anything."""
    validated = intake.screen_submissions(
        intake.deduplicate_submissions(data.read("submissions"))
    )
    return qualification.qualify(
        validated,
        ParsedReplies.from_logs(read_reply_logs(data), QualificationPolicy(threshold)),
    )


def get_unprocessed_submissions(submissions: DataFrame, output: Warehouse) -> DataFrame:
    """Return deduplicated submissions that have no committed outcome in ``output``."""
    deduplicated = intake.deduplicate_submissions(submissions)
    return (
        filter_new_rows(deduplicated, output.read("outcomes"), "ingest_id")
        if output.has("outcomes")
        else deduplicated
    )


def get_retryable_submissions(submissions: DataFrame, output: Warehouse) -> DataFrame:
    """Return deduplicated, validated endpoint submissions with an unresolved dead letter after intake."""
    failed_ids = (
        _unresolved_dead_letters(output)
        .filter(F.col("stage") != "intake")
        .select("ingest_id")
    )
    if output.has("direct_records"):
        failed_ids = failed_ids.join(
            output.read("direct_records"), "ingest_id", "left_anti"
        )
    retryable = intake.deduplicate_submissions(submissions).join(
        materialize(failed_ids), "ingest_id", "left_semi"
    )
    return materialize(intake.screen_submissions(retryable))


def qualify_feed(
    data_dir: str, output: Warehouse, policy: QualificationPolicy
) -> Warehouse:
    """Qualify the submissions in ``data_dir`` and any loaded into ``output``, then return ``output``."""
    data = Warehouse(output.spark, output.root, data_dir)
    qualify_and_store(data.read("submissions"), read_reply_logs(data), output, policy)
    return output


def qualify_and_store(
    submissions: DataFrame,
    logs: ReplyLogs,
    output: Warehouse,
    policy: QualificationPolicy,
    direct: bool = False,
) -> None:
    """Validate unprocessed submissions, parsing each payload once, and pass them to ``store_validated``."""
    validate = intake.screen_direct_records if direct else intake.screen_submissions
    with scratch_space(output.spark) as scratch:
        store_validated(
            scratch.keep(validate(get_unprocessed_submissions(submissions, output))),
            logs,
            output,
            policy,
            direct,
        )


def store_validated(
    validated: DataFrame,
    logs: ReplyLogs,
    output: Warehouse,
    policy: QualificationPolicy,
    direct: bool = False,
) -> None:
    """Qualify a materialized table of validated submissions and append all results in one atomic commit.

    The commit covers the leads with their scores, validations and enrichments, plus the ``outcomes``,
    ``quarantine`` and ``dead_letters`` tables. A lead is therefore never partially stored, and a
    submission only counts as complete once all of its rows are committed.
    """
    if (
        all(
            map(
                output.holds,
                [*FILLED_TABLES, "direct_records" if direct else "outcomes"],
            )
        )
        and validated.isEmpty()
    ):
        return
    replies = ParsedReplies.from_logs(logs.about(validated), policy)
    with scratch_space(output.spark) as scratch:
        results = scratch.keep_numbered(qualification.qualify(validated, replies))
        audit_tables = {
            "outcomes": _build_outcomes(results, output),
            "quarantine": intake.quarantined(results),
            "dead_letters": _build_dead_letters(results),
        }
        if direct:
            audit_tables["direct_records"] = results.filter("accepted").select(
                *DIRECT_RECORD_COLUMNS, intake.raw_data()
            )
        max_ids = output.highest_ids(*FILLED_TABLES)
        inserts = qualification.build_insert_rows(
            results, replies.research, max_ids, policy.model_label, utc_now()
        )
        output.commit(append=inserts | audit_tables)


def requalify(
    validated: DataFrame,
    logs: ReplyLogs,
    output: Warehouse,
    policy: QualificationPolicy,
) -> DataFrame:
    """Reprocess completed submissions in a single commit and return their outcomes.

    A stored lead is never degraded by a retry: only its missing score or enrichment is backfilled.
    """
    replies = ParsedReplies.from_logs(logs.about(validated), policy)
    previous_outcomes = output.read("outcomes").select(
        "ingest_id", (~F.col("stored")).alias("is_new")
    )
    with scratch_space(output.spark) as scratch:
        attempts = qualification.qualify(validated, replies).join(
            previous_outcomes, "ingest_id"
        )
        results = scratch.keep_numbered(
            attempts.filter(F.col("is_new") | F.col("stored"))
        )
        failures = _build_dead_letters(results)
        retried = _unresolved_dead_letters(output).join(
            results, "ingest_id", "left_semi"
        )
        resolved = scratch.keep(
            retried.join(failures, LETTER_KEY, "left_anti").withColumn(
                "resolved", F.lit(True)
            )
        )

        def get_results_to_write(stage: str | None) -> DataFrame:
            recovered = results.join(
                resolved.filter(F.col("stage") == stage), "ingest_id", "left_semi"
            )
            return results.filter("is_new").unionByName(
                recovered.filter(~F.col("is_new"))
            )

        insert_metadata = (
            output.highest_ids(*FILLED_TABLES),
            policy.model_label,
            utc_now(),
        )
        stage_by_table = {
            "leads": None,
            "validations": None,
            "scores": "score",
            "enrichments": "enrich",
        }
        dead_letter_updates = resolved.unionByName(
            _build_dead_letters(results.filter("is_new"))
        )
        output.commit(
            append={
                table: qualification.build_insert_rows(
                    get_results_to_write(stage), replies.research, *insert_metadata
                )[table]
                for table, stage in stage_by_table.items()
            },
            upsert={
                "outcomes": Upsert(
                    _build_outcomes(get_results_to_write("score"), output),
                    ["ingest_id"],
                ),
                "dead_letters": Upsert(dead_letter_updates, LETTER_KEY),
            },
        )
    return (
        output.read("outcomes")
        .join(validated, "ingest_id", "left_semi")
        .select(*OUTCOME_COLUMNS)
    )


def _build_outcomes(results: DataFrame, output: Warehouse) -> DataFrame:
    return results.select(
        *OUTCOME_COLUMNS, F.lit(output.last_run + 1).alias("run_number"), "received_at"
    )


def _build_dead_letters(results: DataFrame) -> DataFrame:
    return qualification.dead_letters(results).withColumn("resolved", F.lit(False))


def _unresolved_dead_letters(output: Warehouse) -> DataFrame:
    return output.read("dead_letters").filter(~F.col("resolved"))
