"""Jobs that make live provider calls.

Replies are committed to their log before they are used, so a downstream failure, a lost executor
or a rerun never pays for a usable reply twice. Only calls from uncommitted batches
are repeated.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from leadflow.functions.scoring import ASSESSMENT_FIELDS
from leadflow.functions.times import timestamp_literal, utc_now
from leadflow.operators import replies, requests
from leadflow.operators.backfill import as_enrichments
from leadflow.operators.constraints import conform_to_schema
from leadflow.operators.history import get_latest_research_texts
from leadflow.operators.intake import screen_submissions
from leadflow.operators.lookup import call_in_batches
from leadflow.operators.qualification import (
    DEFAULT_MODEL_LABEL,
    OUTCOME_COLUMNS,
    ParsedReplies,
    QualificationPolicy,
    validate_model_label,
    filter_deliverable_leads,
)
from leadflow.operators.skew import prefilter_by_keys, skew_join
from leadflow.plans.qualification import (
    REPLY_LOGS,
    get_retryable_submissions,
    requalify,
    store_validated,
    get_unprocessed_submissions,
)
from leadflow.sources.providers import Provider, Providers
from leadflow.sources.scratch import materialize, scratch_space
from leadflow.sources.warehouse import Warehouse

# Default TTL for cached research, which covers recent news and so goes stale.
RESEARCH_SHELF_LIFE = timedelta(days=30)


def batch_lookup(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    provider: Provider,
    column: str = "email",
) -> DataFrame:
    """Call ``provider`` once per distinct value of ``column`` in the stored leads, recording failures as rows.

    Each request is ``{column: value}``. Replies are appended to ``<column>_lookups``, and values
    already in that table are skipped.
    """
    keys = Warehouse(spark, data_dir).read("leads").select(column).dropna().distinct()
    output = Warehouse(spark, output_dir)
    table = f"{column}_lookups"
    if output.has(table):
        keys = keys.join(output.read(table), column, "left_anti")
    for reply_batch in call_in_batches(keys, column, provider):
        output.commit(append={table: reply_batch})
    failed = F.col("error").isNotNull()
    return output.read(table).select(
        F.col(column).alias("request_key"), "body", failed.alias("failed"), "error"
    )


def qualify_leads_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    verifier: Provider,
    researcher: Provider,
    scorer: Provider,
    threshold: float = replies.DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
) -> DataFrame:
    """Qualify leads like ``qualify_leads``, calling the three providers for replies missing from the output logs."""
    output = Warehouse(spark, output_dir)
    submissions = Warehouse(spark, output.root, data_dir).read("submissions")
    qualify_with_providers(
        submissions,
        output,
        Providers(verifier, researcher, scorer),
        QualificationPolicy(threshold, model_label),
    )
    return output.read("outcomes").select(*OUTCOME_COLUMNS)


def replay_dead_letters_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    verifier: Provider,
    researcher: Provider,
    scorer: Provider,
    threshold: float = replies.DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
) -> DataFrame:
    """Retry failed provider calls, then replay submissions like ``replay_dead_letters``. Run this after an outage."""
    output = Warehouse(spark, output_dir)
    policy = QualificationPolicy(threshold, model_label)
    retryable = get_retryable_submissions(
        Warehouse(spark, output_dir, data_dir).read("submissions"), output
    )
    logs = fetch_replies(
        retryable,
        output,
        Providers(verifier, researcher, scorer),
        policy,
        repeat_failed=True,
    )
    return requalify(retryable, logs, output, policy)


def live_company_research(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    researcher: Provider,
    reuse_since: datetime | None = None,
) -> DataFrame:
    """Research each company in the stored leads once and append the text to ``enrichments`` for all its leads.

    Successful replies logged at or after ``reuse_since`` (default: 30 days ago) are reused, and no reply
    is appended twice for the same lead. Returns each company's lead count, outcome and research text.
    """
    reuse_since = reuse_since or utc_now() - RESEARCH_SHELF_LIFE
    tables = Warehouse(spark, output_dir, data_dir)
    leads = tables.read("leads").filter(F.col("company") != "")
    requests_df = requests.research_requests(leads)

    def read_research() -> DataFrame:
        log = tables.read_or_empty("research_replies").filter(
            F.col("fetched_at") >= timestamp_literal(reuse_since)
        )
        return replies.parse_research(replies.get_latest_replies(log, "company"))

    _fetch_missing_replies(
        researcher,
        requests_df,
        read_research().filter(F.col("outcome") == "ok"),
        ["company"],
        tables,
        "research_replies",
    )
    latest = materialize(read_research())
    enrichments = skew_join(
        leads.select("lead_id", "company"),
        as_enrichments(latest),
        "company",
        row_id="lead_id",
    )
    _append_if_absent(enrichments, tables, "enrichments", "enriched_at")
    return requests_df.join(latest, "company").select(
        "company", "lead_count", "outcome", "content"
    )


def live_lead_rescoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    scorer: Provider,
    model_label: str = DEFAULT_MODEL_LABEL,
    reuse_since: datetime = datetime.min,
) -> DataFrame:
    """Rescore every stored lead from its latest research text and append the assessments to ``scores``.

    A failed or unstorable reply is reported but not appended, since it would mask the lead's previous
    score, and is retried on the next run. A valid reply logged at or after ``reuse_since`` is reused only for
    the same lead, model label and prompt, so a new model or newer research triggers a new call. Returns each
    lead's assessment and whether it was ``stored``.
    """
    validate_model_label(model_label)
    tables = Warehouse(spark, output_dir, data_dir)
    leads = tables.read("leads")
    leads_with_research = leads.join(
        get_latest_research_texts(tables.read("enrichments")), "lead_id", "left"
    )
    key = ["lead_id", "occasion"]
    request_hash = F.sha2(F.concat_ws("\n", F.lit(model_label), "prompt"), 256)

    with scratch_space(spark) as scratch:
        requests_df = scratch.keep(
            requests.scoring_prompts(leads_with_research, "lead_id").withColumn(
                "occasion", request_hash
            )
        )

        def read_assessments() -> DataFrame:
            log = tables.read_or_empty("rescore_replies").filter(
                F.col("fetched_at") >= timestamp_literal(reuse_since)
            )
            parsed = replies.parse_assessment(
                replies.get_latest_replies(
                    log.join(requests_df, key, "left_semi"), "lead_id"
                )
            )
            return parsed.withColumn("stored", F.col("storable") & ~F.col("fallback"))

        _fetch_missing_replies(
            scorer,
            requests_df,
            read_assessments().filter("stored"),
            key,
            tables,
            "rescore_replies",
        )
        latest = materialize(
            read_assessments().select(
                "lead_id", *ASSESSMENT_FIELDS, "stored", "fetched_at"
            )
        )
    scores = latest.filter("stored").withColumnRenamed("fetched_at", "scored_at")
    _append_if_absent(
        scores.withColumn("model_used", F.lit(model_label)),
        tables,
        "scores",
        "scored_at",
    )
    return latest.drop("fetched_at")


def qualify_with_providers(
    submissions: DataFrame,
    output: Warehouse,
    providers: Providers,
    policy: QualificationPolicy,
) -> None:
    """Qualify and store unprocessed submissions, calling the providers for replies missing from ``output``."""
    with scratch_space(output.spark) as scratch:
        validated = scratch.keep(
            screen_submissions(get_unprocessed_submissions(submissions, output))
        )
        store_validated(
            validated,
            fetch_replies(validated, output, providers, policy),
            output,
            policy,
        )


def fetch_replies(
    validated: DataFrame,
    output: Warehouse,
    providers: Providers,
    policy: QualificationPolicy,
    repeat_failed: bool = False,
) -> replies.ReplyLogs:
    """Fetch missing replies for materialized, validated submissions and return the updated logs in ``output``.

    Providers are called in sequence, each only for leads that reached its stage and have no usable reply yet.
    A failed call is retried for a later submission, but not for the original one unless ``repeat_failed``
    is set. Resuming an interrupted run therefore repeats no logged call.
    """

    def read_logs() -> replies.ReplyLogs:
        return replies.ReplyLogs(*map(output.read_or_empty, REPLY_LOGS))

    def call_provider(
        provider: Provider,
        requests_df: DataFrame,
        cached_replies: DataFrame,
        key: str,
        log: str,
    ) -> None:
        requests_df = requests_df.withColumn(
            "occasion", F.col("ingest_id").cast("string")
        )
        if output.has(log) and not repeat_failed:
            requests_df = requests_df.join(
                prefilter_by_keys(output.read(log), validated, key),
                [key, "occasion"],
                "left_anti",
            )
        _fetch_missing_replies(
            provider, requests_df, cached_replies, [key, "occasion"], output, log
        )

    def get_min_ingest_ids(leads: DataFrame, key: str) -> DataFrame:
        return leads.groupBy(key).agg(F.min("ingest_id").alias("ingest_id"))

    accepted = validated.filter("accepted")
    cached = ParsedReplies.from_logs(read_logs().about(validated), policy)
    call_provider(
        providers.verifier,
        get_min_ingest_ids(accepted, "email"),
        cached.verdicts.filter("NOT failed"),
        "email",
        "verify_replies",
    )
    verdicts = replies.gate_verdicts(
        read_logs().about(validated).verify, policy.threshold, policy.reject_catch_all
    )
    with scratch_space(output.spark) as scratch:
        deliverable = scratch.keep(filter_deliverable_leads(accepted, verdicts))
        companies = requests.research_requests(deliverable).join(
            get_min_ingest_ids(deliverable, "company"), "company"
        )
        call_provider(
            providers.researcher,
            companies,
            cached.research.filter("outcome = 'ok'"),
            "company",
            "enrich_replies",
        )

        prompts = requests.scoring_requests(
            deliverable, replies.company_research(read_logs().about(deliverable).enrich)
        )
        scored = cached.assessments.filter("storable AND NOT fallback")
        call_provider(providers.scorer, prompts, scored, "ingest_id", "score_replies")
    return read_logs()


def _fetch_missing_replies(
    provider: Provider,
    requests_df: DataFrame,
    cached_replies: DataFrame,
    key: list[str],
    output: Warehouse,
    log: str,
) -> None:
    """Send the requests that have no cached reply for their first ``key`` column and commit the replies to ``log``."""
    for reply_batch in call_in_batches(
        requests_df.join(cached_replies, key[0], "left_anti"), key, provider
    ):
        output.append_numbered(log, reply_batch)


def _append_if_absent(df: DataFrame, tables: Warehouse, table: str, time: str) -> None:
    """Append rows not already in ``table``, matching on ``lead_id`` and the ``time`` column that identifies the reply."""
    key = ["lead_id", time]
    new_rows = conform_to_schema(df, table, utc_now()).join(
        tables.read_or_empty(table).select(key).distinct(), key, "left_anti"
    )
    tables.append_numbered(table, new_rows)
