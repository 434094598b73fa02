from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from leadflow.plans.maintenance import compact_tables
from leadflow.sources.scratch import scratch_space, get_checkpoint_dir
from leadflow.sources.warehouse import MAX_PARTS, Upsert, Warehouse
from tests.support import executed_plan, lead, settings, collect_sorted_tuples


def make_range_df(spark, start, end, label="a"):
    return spark.range(start, end, numPartitions=2).withColumn("label", F.lit(label))


def test_appends_upserts_and_replacements_apply_in_order(spark, out):
    warehouse = Warehouse(spark, out)
    warehouse.commit(append={"t": make_range_df(spark, 90, 99)})
    warehouse.commit(replace={"t": make_range_df(spark, 0, 3)})
    warehouse.commit(upsert={"t": Upsert(make_range_df(spark, 1, 4, "c"), ["id"])})
    warehouse.commit(upsert={"t": Upsert(make_range_df(spark, 2, 3, "b"), ["id"])})
    warehouse.commit(append={"t": make_range_df(spark, 4, 5)})
    expected = [(0, "a"), (1, "c"), (2, "b"), (3, "c"), (4, "a")]
    assert collect_sorted_tuples(Warehouse(spark, out).read("t")) == expected

    assert (
        collect_sorted_tuples(compact_tables(spark, out)) == [("t",)]
        and compact_tables(spark, out).isEmpty()
    )
    assert len(Warehouse(spark, out).live_paths("t")) == 1
    assert collect_sorted_tuples(Warehouse(spark, out).read("t")) == expected


def test_commit_is_atomic_when_a_write_fails(spark, out):
    warehouse = Warehouse(spark, out)
    warehouse.commit(append={"t": make_range_df(spark, 0, 2)})
    failing_df = spark.range(1).select(
        F.raise_error("made to fail").cast("string").alias("x")
    )
    with pytest.raises(PySparkException, match="made to fail"):
        warehouse.commit(
            replace={"t": make_range_df(spark, 5, 9)}, append={"other": failing_df}
        )
    reopened = Warehouse(spark, out)
    assert reopened.read("t").count() == 2 and not reopened.has("other")


def test_reads_are_snapshot_isolated_and_conflicting_commit_is_rejected(spark, out):
    Warehouse(spark, out).commit(append={"t": make_range_df(spark, 0, 2)})
    stale_warehouse = Warehouse(spark, out)
    Warehouse(spark, out).commit(replace={"t": make_range_df(spark, 0, 7)})
    assert stale_warehouse.read("t").count() == 2
    with pytest.raises(RuntimeError, match="another job"):
        stale_warehouse.commit(append={"t": make_range_df(spark, 2, 3)})
    assert Warehouse(spark, out).read("t").count() == 7


def test_base_table_is_copied_on_write(spark, tables, out):
    data_dir = tables(leads=[lead("a", id=41)])
    Warehouse(spark, out, data_dir).append_numbered(
        "leads", spark.range(1).select(F.lit("b").alias("lead_id"))
    )
    (_, old_id), (_, new_id) = collect_sorted_tuples(
        Warehouse(spark, out).read("leads"), "lead_id", "id"
    )
    assert old_id == 41 < new_id
    assert Warehouse(spark, data_dir).read("leads").count() == 1


def test_rows_appended_without_base_are_combined_with_base_rows_exactly_once(
    spark, tables, out
):
    data_dir = tables(leads=[lead("a", id=1)])
    for lead_id, base_dir in (
        ("b", None),
        ("c", None),
        ("d", data_dir),
        ("e", data_dir),
        ("f", None),
        ("g", out),
    ):
        Warehouse(spark, out, base_dir).append_numbered(
            "leads", spark.range(1).select(F.lit(lead_id).alias("lead_id"))
        )
        Warehouse(spark, out).compact()
        lead_ids, ids = zip(
            *collect_sorted_tuples(
                Warehouse(spark, out, data_dir).read("leads"), "lead_id", "id"
            )
        )
        assert "".join(lead_ids) == "abcdefg".partition(lead_id)[0] + lead_id and len(
            set(ids)
        ) == len(ids)


def test_incremental_compaction_bounds_part_count_and_skips_large_old_part(spark, out):
    warehouse = Warehouse(spark, out)
    warehouse.commit(upsert={"state": Upsert(make_range_df(spark, 0, 100_000), ["id"])})
    (large_part_path,) = warehouse.live_paths("state")
    for batch_id in range(50):
        batch_df = make_range_df(spark, batch_id, batch_id + 2, str(batch_id))
        warehouse.commit(
            upsert={"state": Upsert(batch_df, ["id"])}, append={"log": batch_df}
        )
        warehouse.fold()
        assert (
            max(len(warehouse.live_paths(name)) for name in ("state", "log"))
            <= MAX_PARTS
        )
    reopened = Warehouse(spark, out)
    assert (
        reopened.live_paths("state")[0] == large_part_path
        and reopened.read("log").count() == 100
    )
    assert collect_sorted_tuples(reopened.read("state").filter("id <= 51")) == [
        *((n, str(min(n, 49))) for n in range(51)),
        (51, "a"),
    ]


@pytest.mark.parametrize(
    ("count", "pushed"), [(3, "In(id, [5,6,7])"), (1000, "LessThanOrEqual(id,1004)")]
)
def test_key_lookup_pushes_down_filters_to_every_file_scan(spark, out, count, pushed):
    warehouse = Warehouse(spark, out)
    for end, label in ((2000, "old"), (6, "new")):
        warehouse.commit(
            upsert={"t": Upsert(make_range_df(spark, 0, end, label), ["id"])}
        )
    with settings(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
        matched_df = warehouse.read(
            "t", keys=spark.range(5, 5 + count, numPartitions=1)
        )
        assert all(
            pushed in line
            for line in executed_plan(matched_df).splitlines()
            if "FileScan" in line
        )
    assert collect_sorted_tuples(matched_df) == [
        (5, "new"),
        *((n, "old") for n in range(6, 5 + count)),
    ]


def test_missing_table_error_includes_table_name(spark, out):
    with pytest.raises(FileNotFoundError, match="'leads'"):
        Warehouse(spark, out).read("leads")


def test_scratch_space_assigns_nearly_contiguous_ids_and_cleans_up(spark):
    with scratch_space(spark) as scratch:
        row_ids = [
            row_id
            for row_id, in collect_sorted_tuples(
                scratch.keep_numbered(spark.range(1000, numPartitions=7)), "serial"
            )
        ]
        assert scratch.folder.startswith(get_checkpoint_dir(spark))
    assert len(set(row_ids)) == 1000 and 1 <= row_ids[0] and row_ids[-1] <= 1007
    assert not Path(scratch.folder.removeprefix("file:")).exists()


def test_cluster_requires_configured_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///c/"}, sparkContext=spark_context
    )
    assert get_checkpoint_dir(configured_session) == "hdfs:///c"
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))
