"""Streaming jobs that incrementally update the warehouse tables, dashboard totals and CRM contacts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from leadflow.functions.scoring import GOOD_TIERS, check_tiers
from leadflow.operators import changes, contacts, statistics
from leadflow.operators.campaigns import MEMBER_KEY
from leadflow.operators.constraints import get_queued_writes
from leadflow.operators.qualification import (
    DEFAULT_MODEL_LABEL,
    OUTCOME_COLUMNS,
    OUTCOME_SCHEMA,
    QualificationPolicy,
)
from leadflow.operators.replies import DEFAULT_DELIVERABILITY_THRESHOLD
from leadflow.operators.skew import skew_join
from leadflow.plans.live import qualify_with_providers
from leadflow.plans.qualification import qualify_and_store, read_reply_logs
from leadflow.sources.providers import Provider, Providers
from leadflow.sources.scratch import scratch_space
from leadflow.sources.warehouse import Upsert, Warehouse
from leadflow.streaming.runner import StreamRun, StreamSettings


def stream_qualify(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: StreamSettings = StreamSettings(),
    json_lines: bool = False,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
) -> DataFrame:
    """Qualify and store incoming submissions using the reply logs in ``data_dir``. Returns all outcomes.

    Each micro-batch runs the batch job against the current reply logs. A submission that already has an outcome
    is skipped, whether it is redelivered, replayed or was processed by ``qualify_leads``.
    Input files are Parquet, or JSON Lines if ``json_lines`` is set (see ``stream_qualify_live``).
    """
    output = Warehouse(spark, output_dir)
    policy = QualificationPolicy(threshold, model_label)
    run = StreamRun("qualify", Warehouse(spark, data_dir), output, settings)

    def qualify_batch(batch: DataFrame) -> None:
        qualify_and_store(
            batch, read_reply_logs(Warehouse(spark, data_dir)), output, policy
        )

    run.for_each_delivery(qualify_batch, json_lines)
    return _read_outcomes(output).select(*OUTCOME_COLUMNS)


def stream_qualify_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    verifier: Provider,
    researcher: Provider,
    scorer: Provider,
    settings: StreamSettings = StreamSettings(),
    json_lines: bool = True,
    threshold: float = DEFAULT_DELIVERABILITY_THRESHOLD,
    model_label: str = DEFAULT_MODEL_LABEL,
) -> DataFrame:
    """Qualify and store incoming submissions, calling the providers for each micro-batch.

    Each input line is a JSON object with ``ingest_id``, ``received_at`` and ``payload``; if ``json_lines`` is false,
    the files are Parquet. Every call is logged before its reply is used, later batches reuse successful replies, and
    logged calls are not repeated after a restart. Returns all outcomes, each with its ``scoring_calls`` count.
    """
    output = Warehouse(spark, output_dir)
    policy = QualificationPolicy(threshold, model_label)
    providers = Providers(verifier, researcher, scorer)
    run = StreamRun("qualify_live", Warehouse(spark, data_dir), output, settings)
    run.for_each_delivery(
        lambda batch: qualify_with_providers(batch, output, providers, policy),
        json_lines,
    )

    call_counts = output.read_or_empty("score_replies").groupBy("ingest_id").count()
    scoring_calls = F.coalesce("count", F.lit(0)).cast("int").alias("scoring_calls")
    outcomes = _read_outcomes(output).join(call_counts, "ingest_id", "left")
    return outcomes.select(
        "ingest_id", "received_at", *OUTCOME_COLUMNS[1:], scoring_calls
    )


def stream_lead_stats(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Update ``dashboard_totals`` after every micro-batch of scores.

    The stream maintains per-lead aggregates. Each batch adjusts the totals by the delta between its leads'
    current and stored aggregates, so replaying a batch is idempotent. The set of leads is assumed
    to be static; use a new output directory when it changes.
    """
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    run = StreamRun("lead_stats", data, output, settings)
    leads = data.read("leads").select("lead_id")
    tallies = statistics.score_tallies(run.feed("scores"))
    if not output.has("dashboard_totals"):
        output.save("dashboard_totals", statistics.unscored_totals(leads))

    def update_totals(batch: DataFrame) -> None:
        with scratch_space(spark) as scratch:
            current = scratch.keep(batch)
            previous = output.read_or_empty(
                "score_tallies", tallies.schema, current.select("lead_id")
            )
            totals = statistics.apply_metric_deltas(
                output.read("dashboard_totals"), leads, previous, current
            )
            output.commit(
                replace={"dashboard_totals": totals},
                upsert={"score_tallies": Upsert(current, ["lead_id"])},
            )

    run.for_each_batch(tallies, update_totals, "update")
    return statistics.drop_avg_inputs(output.read("dashboard_totals"))


def stream_crm_contacts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: StreamSettings = StreamSettings(),
    tiers: Sequence[str] = GOOD_TIERS,
) -> DataFrame:
    """Upsert the top-ranked lead per email into ``contacts`` as scores arrive, using the CRM export's ranking.

    Leads and validations are read once, when the stream starts.
    """
    check_tiers(tiers)
    data = Warehouse(spark, data_dir)
    output = Warehouse(spark, output_dir)
    run = StreamRun("crm_contacts", data, output, settings)
    scores = run.feed("scores")

    with scratch_space(spark) as scratch:
        reachable_leads = scratch.keep(
            contacts.get_reachable_leads(*data.read_all("leads", "validations"))
        )

        def get_best_contacts(batch: DataFrame) -> DataFrame:
            candidates = reachable_leads.join(
                contacts.get_best_scores(batch, tiers), "lead_id"
            )
            return contacts.best_per_email(candidates).drop("any_phone")

        sort_key = contacts.precedence_sort_key("lead_id")
        run.for_each_batch(
            scores,
            lambda batch: run.upsert_if_better(
                get_best_contacts(batch), "contacts", "EMAIL", sort_key
            ),
        )
        return output.read_or_empty("contacts", get_best_contacts(scores).schema)


def stream_member_updates(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: StreamSettings = StreamSettings(),
) -> DataFrame:
    """Merge send, reply and bounce feedback into ``campaign_leads``, handling out-of-order updates.

    ``member_patches`` tracks which write last set each column, so a late-arriving older update never
    overwrites a newer value. Invalid and unmatched updates go to ``refused_member_updates``.
    """
    output = Warehouse(spark, output_dir, data_dir)
    run = StreamRun("member_updates", Warehouse(spark, data_dir), output, settings)
    members = output.read("campaign_leads")
    columns = changes.MEMBER_FEEDBACK

    def merge_batch(batch: DataFrame) -> None:
        with scratch_space(spark) as scratch:
            updates = get_queued_writes(batch, "update", "campaign_leads")
            validated = scratch.keep(
                changes.validate_updates(updates, members, "campaign_leads", columns)
            )
            incoming = (
                changes.get_valid_updates(validated)
                .groupBy(MEMBER_KEY)
                .agg(*changes.latest_patch_aggregates(columns))
            )
            existing = output.read_or_empty(
                "member_patches", incoming.schema, validated.select(MEMBER_KEY)
            )
            combined = incoming.unionByName(
                existing.join(incoming, MEMBER_KEY, "left_semi")
            )
            patches = scratch.keep(
                combined.groupBy(MEMBER_KEY).agg(
                    *changes.latest_patch_aggregates(columns)
                )
            )
            patched = changes.apply_patches(
                skew_join(members, patches, MEMBER_KEY, row_id="id"), columns
            )
            output.commit(
                upsert={
                    "campaign_leads": Upsert(patched, ["id"]),
                    "member_patches": Upsert(patches, MEMBER_KEY),
                    "refused_member_updates": Upsert(
                        changes.get_rejected_updates(validated), ["write_id"]
                    ),
                }
            )

    run.for_each_batch(run.feed("pending_writes"), merge_batch)
    return output.read("campaign_leads").select(
        F.col("id").alias("member_id"), *columns
    )


def _read_outcomes(output: Warehouse) -> DataFrame:
    return output.read_or_empty(
        "outcomes", StructType.fromDDL(f"{OUTCOME_SCHEMA}, received_at timestamp_ntz")
    )
