import pytest

from leadflow import cli
from leadflow.llm import jobs
from tests.support import (
    assert_matches_sql,
    read_rows,
    get_reference_sql,
    collect_sorted_tuples,
)


@pytest.mark.parametrize("job", [jobs.jaccard_groups, jobs.warc_archive])
def test_job_matches_reference_sql(spark, large_dir, job):
    assert_matches_sql(job(spark, large_dir), get_reference_sql(job), large_dir)


def test_job_runs_from_cli(spark, small_dir, out):
    cli.run(
        spark,
        cli.build_parser([jobs]).parse_args(
            ["embedding_groups", small_dir, "--save", out]
        ),
    )
    expected_ids = sorted(
        (row["vec_id"],) for row in read_rows(small_dir, "embeddings")
    )
    assert collect_sorted_tuples(spark.read.parquet(out), "vec_id") == expected_ids
