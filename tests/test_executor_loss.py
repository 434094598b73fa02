"""Test that job results are unchanged when all shuffle output is lost mid-run, simulating executor failure."""

import pytest

from leadflow.plans import duplicates, maintenance, qualification
from leadflow.streaming import leads
from tests.support import assert_matches_sql, run_with_shuffle_loss, get_reference_sql


@pytest.mark.parametrize(
    "job",
    [
        qualification.qualify_leads,
        maintenance.load_pending_rows,
        duplicates.resolve_lead_identities,
        leads.stream_lead_stats,
    ],
)
def test_recovers_from_lost_shuffle_output(spark, medium_dir, no_broadcast, job):
    assert_matches_sql(
        run_with_shuffle_loss(spark, job, medium_dir),
        get_reference_sql(job),
        medium_dir,
    )
