"""Tests for the physical plan properties that determine how the jobs scale."""

import re
from unittest import mock

import pytest
from pyspark.sql import DataFrameWriter

from leadflow.operators import contacts, listings, skew
from leadflow.operators.qualification import QualificationPolicy
from leadflow.plans import (
    campaigns,
    crm,
    live,
    maintenance,
    models,
    providers,
    qualification,
    reports,
)
from leadflow.sources.providers import Provider, Providers
from leadflow.sources.warehouse import Warehouse
from tests.support import (
    INPUT_TABLES,
    assert_matches_sql,
    executed_plan,
    optimized_plan,
    read_rows,
    settings,
    get_reference_sql,
    submission,
    collect_sorted_tuples,
    write_tables,
)

# The JVM interprets methods with more than this many bytes of bytecode and never JIT-compiles them.
JIT_LIMIT = 8000


@pytest.fixture(autouse=True)
def static_plans(spark, no_broadcast):
    with settings(
        spark,
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.maxMetadataStringLength": "1000",
        },
    ):
        yield


def shuffle_keys(df):
    return re.findall(r"Exchange hashpartitioning\((\w+)", executed_plan(df))


@pytest.mark.parametrize(
    "job",
    [
        qualification.qualification_funnel,
        providers.parse_scores,
        crm.export_exclusions,
        maintenance.check_rows,
        maintenance.check_references,
        campaigns.campaign_touches,
        campaigns.reply_rate_by_tier,
        reports.leads_scored,
        reports.gate_threshold_sweep,
        reports.tech_stack_tiers,
    ],
)
def test_runs_as_compiled_jvm_code_with_equi_joins_only(spark, small_dir, capsys, job):
    result = job(spark, small_dir)
    assert not re.search(
        "Python|MapInArrow|CartesianProduct|NestedLoop", executed_plan(result)
    )
    result.explain("codegen")
    method_sizes = [
        int(size)
        for size in re.findall(r"maxMethodCodeSize:(-?\d+)", capsys.readouterr().out)
    ]
    assert 0 < min(method_sizes) and max(method_sizes) < JIT_LIMIT


def test_export_pushes_down_filters_and_prunes_columns(spark, small_dir):
    tables = Warehouse(spark, small_dir).read_all(*crm.EXPORT_TABLES)
    deduplicated = contacts.best_per_email(contacts.get_export_candidates(*tables))
    plan = executed_plan(deduplicated)
    assert "In(tier, [A,B])" in plan and "EqualTo(deliverable,true)" in plan
    assert "raw_data" not in plan and "rationale" not in plan
    assert len(shuffle_keys(deduplicated)) == 4


def test_profiles_shuffle_each_table_once(spark, small_dir):
    tables = Warehouse(spark, small_dir).read_all(
        "leads", "scores", "validations", "enrichments", "campaign_leads"
    )
    assert shuffle_keys(listings.current_profiles(*tables)) == ["lead_id"] * 5


def test_bucketed_tables_are_joined_without_a_shuffle(spark, medium_dir, tmp_path):
    folder = tmp_path / "it's a folder"
    folder.mkdir()
    rows = {name: read_rows(medium_dir, name) for name in INPUT_TABLES}
    rows["validations"] += [{"id": -n, "lead_id": "crowded"} for n in range(1, 3000)]
    data_dir = write_tables(folder, rows)
    assert collect_sorted_tuples(
        maintenance.bucket_tables(spark, data_dir, buckets=8).filter("not bucketed")
    ) == [("validations", False)]

    # Simulate a new Spark application, which starts without the catalog entries.
    for table in spark.catalog.listTables(pattern="leadflow_*"):
        spark.sql(f"DROP TABLE {table.name}")
    queue = reports.refresh_queue(spark, data_dir)
    assert (
        shuffle_keys(queue) == ["lead_id"]
        and shuffle_keys(reports.lead_stats(spark, data_dir)) == []
    )
    assert_matches_sql(queue, get_reference_sql(reports.refresh_queue), medium_dir)

    for job in (maintenance.merge_lead_updates, maintenance.load_pending_rows):
        assert_matches_sql(
            job(spark, data_dir, data_dir), get_reference_sql(job), medium_dir
        )
    assert Warehouse(spark, data_dir).read("leads").count() > len(rows["leads"])


def test_qualification_parses_each_document_once(spark, small_dir):
    results = qualification.dry_run(Warehouse(spark, small_dir)).filter("stored")
    assert optimized_plan(results).count("parseJson") == 4
    assert (
        sorted(shuffle_keys(results))
        == ["company"] * 2 + ["email"] * 2 + ["ingest_id"] * 2
    )


@pytest.fixture
def written_plans(monkeypatch):
    """Capture the optimized plan of every DataFrame written to Parquet."""
    plans, write_parquet = [], DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **options):
        plans.append(optimized_plan(writer._df))
        write_parquet(writer, *args, **options)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize("asking", [False, True], ids=["logged", "live"])
def test_small_batch_pushes_semi_join_down_to_each_reply_log_scan(
    spark, medium_dir, tables, written_plans, asking
):
    logs = {name: read_rows(medium_dir, name) for name in qualification.REPLY_LOGS}
    warehouse = Warehouse(spark, tables(submissions=[submission(1)], **logs))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20000"}):
        if asking:
            live.qualify_with_providers(
                warehouse.read("submissions"),
                warehouse,
                Providers(*[Provider(str)] * 3),
                QualificationPolicy(),
            )
        else:
            qualification.qualify_and_store(
                warehouse.read("submissions"),
                qualification.read_reply_logs(warehouse),
                warehouse,
                QualificationPolicy(),
            )

    nodes = [
        node
        for plan in written_plans
        for node in plan.splitlines()
        if not re.search("- (Project|Filter) ", node)
    ]
    scans = [
        (re.search(r"Relation \[reply_id#\w+,(\w+)", node), parent)
        for parent, node in zip(nodes, nodes[1:])
    ]
    assert {scan[1] for scan, _ in scans if scan} == {"email", "company", "ingest_id"}
    assert all("Join LeftSemi" in parent for scan, parent in scans if scan)


def test_payloads_are_read_once_and_no_table_is_sampled_twice(
    spark, small_dir, written_plans
):
    with mock.patch.object(
        skew, "measure_crowding", wraps=skew.measure_crowding
    ) as skew_spy:
        qualification.qualify_leads(spark, small_dir)
        plans = written_plans + [
            optimized_plan(call.args[0]) for call in skew_spy.call_args_list
        ]
        assert (
            len(
                re.findall(
                    r"Relation \[ingest_id#\w+,received_at#\w+,payload#\w+\]",
                    "".join(plans),
                )
            )
            == 1
        )
        skew_spy.reset_mock()
        maintenance.delete_leads(spark, small_dir)
    sampled_files = [
        tuple(call.args[0].inputFiles()) for call in skew_spy.call_args_list
    ]
    assert len(sampled_files) == len(set(sampled_files)) == 4


@pytest.mark.parametrize(
    "job", [reports.top_leads_per_sector, models.score_review_sample]
)
def test_top_n_limit_is_applied_before_shuffle(spark, small_dir, job):
    assert re.search(
        r"WindowGroupLimit .*, Partial", executed_plan(job(spark, small_dir))
    )
    expected = collect_sorted_tuples(job(spark, small_dir))
    with settings(spark, {"spark.sql.optimizer.windowGroupLimitThreshold": "10"}):
        fallback_result = job(spark, small_dir)
        assert (
            executed_plan(fallback_result).count("Window [") == 2
            and collect_sorted_tuples(fallback_result) == expected
        )
