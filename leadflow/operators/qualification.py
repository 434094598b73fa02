"""Qualify screened submissions: check email deliverability, add research and a score, and decide what to store.

Each provider's replies arrive as a table, so every lookup is a left join and a missing row means a failed call.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from leadflow.functions.keys import stable_uuid
from leadflow.functions.scoring import ASSESSMENT_FIELDS, FALLBACK_ASSESSMENT
from leadflow.functions.text import null_if_empty, or_empty
from leadflow.functions.times import calendar_day
from leadflow.operators import replies
from leadflow.operators.constraints import violates_constraints, conform_to_schema
from leadflow.operators.intake import LEAD_FIELDS, raw_data, format_rejection_reason
from leadflow.operators.skew import prefilter_by_keys, skew_join
from leadflow.schema import STORED_TABLES

OUTCOME_SCHEMA = "ingest_id bigint, status string, reason string, score int, tier string, stored boolean, lead_id string"
OUTCOME_COLUMNS = tuple(column.split()[0] for column in OUTCOME_SCHEMA.split(","))

DEFAULT_MODEL_LABEL = "lead-scorer"
RESEARCH_PROVIDER_LABEL = "company-research"


@dataclass(frozen=True)
class QualificationPolicy:
    """Settings for the minimum verifier score, the model label on stored scores, and catch-all domain rejection."""

    threshold: float = replies.DEFAULT_DELIVERABILITY_THRESHOLD
    model_label: str = DEFAULT_MODEL_LABEL
    reject_catch_all: bool = False

    def __post_init__(self) -> None:
        validate_model_label(self.model_label)


class ParsedReplies(NamedTuple):
    """Parsed provider replies, with one row per email, company and ingest id respectively."""

    verdicts: DataFrame
    research: DataFrame
    assessments: DataFrame

    @classmethod
    def from_logs(
        cls, logs: replies.ReplyLogs, policy: QualificationPolicy
    ) -> ParsedReplies:
        return cls(
            replies.gate_verdicts(
                logs.verify, policy.threshold, policy.reject_catch_all
            ),
            replies.company_research(logs.enrich),
            replies.lead_assessments(logs.score),
        )


def attach_verdicts(
    leads: DataFrame, verdicts: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Left join ``verdicts`` on email. ``email_status`` and ``verify_failed`` are null if there is no reply."""
    verdicts = verdicts.withColumnsRenamed(
        {"status": "email_status", "failed": "verify_failed"}
    )
    joined = skew_join(
        leads, verdicts, "email", "left", row_id="ingest_id", origin=origin
    )
    return joined.fillna(False, ["deliverable"])


def filter_deliverable_leads(leads: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Return the leads with a deliverable address. Only these need research and scoring."""
    return skew_join(
        leads,
        verdicts.filter("deliverable").select("email"),
        "email",
        row_id="ingest_id",
    )


def attach_research(
    leads: DataFrame, research: DataFrame, origin: DataFrame | None = None
) -> DataFrame:
    """Left join ``research`` on company. ``research_outcome`` is 'no_reply' for unmatched leads."""
    research = research.withColumnRenamed("outcome", "research_outcome")
    joined = skew_join(
        leads, research, "company", "left", row_id="ingest_id", origin=origin
    )
    return joined.fillna("no_reply", ["research_outcome"])


def research_text_columns() -> list[Column]:
    """Return the joined research columns to store: the text ('' if there is no reply) and the raw response."""
    text = F.when(F.col("research_outcome") == "no_reply", "").otherwise(
        F.col("content")
    )
    return [text.alias("company_desc"), F.col("raw_response")]


def truncate_status(status_col: str) -> Column:
    """Truncate the verifier status to the ``validations`` column limit, so a long status does not drop the lead."""
    return F.substring(
        status_col, 1, STORED_TABLES["validations"]["email_status"].limit
    ).alias("email_status")


def attach_assessments(leads: DataFrame, assessments: DataFrame) -> DataFrame:
    """Add the model's assessment as an ``answer`` struct, which is null if there is no reply."""
    answers = assessments.select(
        "ingest_id",
        F.struct(*ASSESSMENT_FIELDS, "fallback", "storable").alias("answer"),
    )
    return leads.join(
        prefilter_by_keys(answers, leads, "ingest_id"), "ingest_id", "left"
    )


def qualify(screened: DataFrame, parsed_replies: ParsedReplies) -> DataFrame:
    """Return one wide row per screened submission, with its fields, verdict, assessment and outcome.

    ``status`` is 'quarantined' if it failed intake validation, 'rejected' if its address is not deliverable
    and 'processed' otherwise. A processed lead is ``stored``, and gets a ``lead_id``, unless the lead or its
    assessment violates a schema constraint. It gets the ``fallback`` score if the model gave no usable
    reply or could not be called because the research reply contained no text.
    """
    # Join assessments first, as deduplication has just partitioned the rows by ingest_id.
    # Only the research outcome is needed here. The large text columns are joined at write time.
    joined = attach_assessments(screened, parsed_replies.assessments)
    joined = attach_verdicts(joined, parsed_replies.verdicts, origin=screened)
    joined = attach_research(
        joined, parsed_replies.research.select("company", "outcome"), origin=screened
    )

    accepted = F.col("accepted")
    processed = F.col("deliverable")
    answer = F.col("answer")
    fallback = F.col("fallback")
    stored = F.col("stored")
    violations = [
        F.when(violates_constraints(STORED_TABLES["leads"][name]), name)
        for name in LEAD_FIELDS
    ]
    violations.append(F.when(~fallback & ~answer["storable"], "assessment"))
    assessment = {
        name: F.when(fallback, default).when(processed, answer[name])
        for name, default in FALLBACK_ASSESSMENT.items()
    }
    return (
        joined.withColumns(
            {
                "status": F.when(processed, "processed")
                .when(accepted, "rejected")
                .otherwise("quarantined"),
                "reason": F.when(
                    accepted & ~processed,
                    F.coalesce("rejection", F.lit("email_invalid")),
                ),
                "fallback": processed & _fallback_cause().isNotNull(),
                "fallback_cause": F.when(processed, _fallback_cause()),
            }
        )
        .withColumns(
            {
                **assessment,
                "refused_values": F.when(
                    processed, null_if_empty(F.concat_ws(", ", *violations))
                ),
            }
        )
        .withColumn("stored", processed & F.col("refused_values").isNull())
        .withColumn("lead_id", F.when(stored, stable_uuid("submission", "ingest_id")))
        .drop("answer", "rejection")
    )


def dead_letters(results: DataFrame) -> DataFrame:
    """Return one row per submission and failed stage. A low verifier score does not count as a failure."""
    accepted = F.col("accepted")
    processed = F.col("status") == "processed"
    verify_failed = F.col("verify_failed")
    research_outcome = F.col("research_outcome")
    reasons = {
        "intake": F.when(~accepted, format_rejection_reason()),
        "verify": F.when(accepted & verify_failed.isNull(), "no_reply").when(
            verify_failed, "failed"
        ),
        "enrich": F.when(processed & (research_outcome != "ok"), research_outcome),
        "score": F.col("fallback_cause"),
        "store": F.concat(F.lit("refused: "), "refused_values"),
    }
    by_stage = results.select(
        "ingest_id",
        "received_at",
        *(reason.alias(stage) for stage, reason in reasons.items()),
    )
    failures = F.array(
        *(
            F.struct(F.lit(stage).alias("stage"), F.col(stage).alias("reason"))
            for stage in reasons
        )
    )
    return (
        by_stage.select("ingest_id", "received_at", F.inline(failures))
        .filter(F.col("reason").isNotNull())
        .select("ingest_id", "stage", "received_at", "reason")
    )


def build_insert_rows(
    results: DataFrame,
    research: DataFrame,
    max_ids: Mapping[str, int],
    model_label: str,
    now: datetime,
) -> dict[str, DataFrame]:
    """Build exactly one new row per stored lead for each of leads, scores, validations and enrichments.

    Ids are generated by adding the ``serial`` column of ``results`` to each table's current maximum id.
    """
    stored = results.filter("stored")
    enriched = attach_research(
        stored.select("serial", "lead_id", "ingest_id", "company"), research
    )
    sources = {
        "leads": (stored, [*LEAD_FIELDS, raw_data()]),
        "scores": (
            stored,
            [*ASSESSMENT_FIELDS, F.lit(model_label).alias("model_used")],
        ),
        "validations": (
            stored,
            [truncate_status("email_status"), "hunter_score", "deliverable"],
        ),
        "enrichments": (
            enriched,
            [
                F.lit(RESEARCH_PROVIDER_LABEL).alias("provider"),
                *research_text_columns(),
            ],
        ),
    }
    return {
        table: conform_to_schema(
            df.select(
                (F.col("serial") + max_ids[table]).alias("id"), "lead_id", *columns
            ),
            table,
            now,
        )
        for table, (df, columns) in sources.items()
    }


def validate_model_label(model_label: str) -> None:
    """Raise ``ValueError`` if the label is empty or too long for the scores table."""
    limit = STORED_TABLES["scores"]["model_used"].limit
    if not 0 < len(model_label) <= limit:
        raise ValueError(f"the model label needs 1 to {limit} characters")


def funnel(results: DataFrame) -> DataFrame:
    """Count drop-offs at each stage, and fallbacks and top tiers among stored leads, per day and source."""
    status, stored = F.col("status"), F.col("stored")
    return results.groupBy(
        calendar_day("received_at").alias("day"), or_empty("source").alias("source")
    ).agg(
        F.count("*").alias("received"),
        F.count_if(status == "quarantined").alias("quarantined"),
        F.count_if(status == "rejected").alias("rejected"),
        F.count_if((status == "processed") & ~stored).alias("not_stored"),
        F.count_if(stored).alias("stored"),
        F.count_if(stored & F.col("fallback")).alias("fallbacks"),
        F.count_if(stored & (F.col("tier") == "A")).alias("tier_a"),
        F.count_if(stored & (F.col("tier") == "B")).alias("tier_b"),
    )


def is_catch_all() -> Column:
    """Return whether a validation found that the domain accepts any address. Null is treated as false."""
    return F.col("is_catch_all").eqNullSafe(True)


def catch_all_gate(leads: DataFrame, validations: DataFrame) -> DataFrame:
    """Apply the stricter check: a lead passes if any validation found it deliverable on a non-catch-all domain."""
    deliverable = F.col("deliverable")
    validation_counts = validations.groupBy("lead_id").agg(
        F.count_if(deliverable).alias("deliverable"),
        F.count_if(deliverable & ~is_catch_all()).alias("trusted"),
    )
    reason = (
        F.when(deliverable.isNull(), "not_validated")
        .when(deliverable == 0, "email_invalid")
        .when(F.col("trusted") == 0, "catch_all")
    )
    joined = leads.join(validation_counts, "lead_id", "left")
    return joined.select(
        "lead_id", reason.isNull().alias("passes"), reason.alias("reason")
    )


def _fallback_cause() -> Column:
    return (
        F.when(F.col("research_outcome") == "no_text", "no_research_text")
        .when(F.col("answer").isNull(), "no_reply")
        .when(F.col("answer.fallback"), "failed")
    )
