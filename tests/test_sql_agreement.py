"""Tests that every job with a reference SQL query returns exactly the same result as that query."""

from concurrent.futures import ThreadPoolExecutor
from unittest import mock

import pytest

from leadflow.cli import discover_jobs
from leadflow.operators import skew
from leadflow.plans import stages
from tests.hostile import write_adversarial_copy
from tests.support import (
    NO_BROADCAST_CONF,
    assert_matches_sql,
    settings,
    get_reference_sql,
    write_tables,
)

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if get_reference_sql(job)
}
END_TO_END_JOBS = [
    name for name, job in JOBS_WITH_SQL.items() if job.__module__ != stages.__name__
]


def compare_concurrently(request, spark, data_dir):
    """Run the SQL comparisons for the selected tests in a thread pool, since one small job leaves most cores idle."""

    def compare(job):
        assert_matches_sql(job(spark, data_dir), get_reference_sql(job), data_dir)

    selected_tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    job_names = [test.callspec.params["name"] for test in selected_tests]
    with ThreadPoolExecutor(6) as pool:
        return {name: pool.submit(compare, JOBS_WITH_SQL[name]) for name in job_names}


@pytest.fixture(scope="module")
def on_samples(request, spark, medium_dir):
    return compare_concurrently(request, spark, medium_dir)


@pytest.fixture(scope="module")
def on_hostile_tables(request, spark, medium_dir, tmp_path_factory):
    data_dir = write_adversarial_copy(medium_dir, tmp_path_factory.mktemp("hostile"))
    # Tables this small need a higher sampling rate for their hot keys to be detected and split.
    with settings(spark, NO_BROADCAST_CONF), mock.patch.object(
        skew, "SAMPLE_ONE_IN", 4
    ):
        return compare_concurrently(request, spark, data_dir)


@pytest.fixture(scope="module")
def on_empty_tables(request, spark, tmp_path_factory):
    return compare_concurrently(
        request, spark, write_tables(tmp_path_factory.mktemp("empty"), {})
    )


@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_matches_sql_on_sample_tables(on_samples, name):
    on_samples[name].result()


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_matches_sql_with_hot_keys_nulls_extremes_and_duplicates(
    on_hostile_tables, name
):
    on_hostile_tables[name].result()


@pytest.mark.parametrize("name", END_TO_END_JOBS)
def test_matches_sql_on_empty_tables(on_empty_tables, name):
    on_empty_tables[name].result()
