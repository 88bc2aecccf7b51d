"""Check that every job with a reference SQL query returns the same rows as that query."""

import pytest

from cardsieve.plans import statements
from cardsieve.plans.registry import get_all_jobs
from tests.comparing import assert_same_rows

REFERENCE_SQL_JOBS = [name for name in get_all_jobs() if name in statements.names()]


@pytest.mark.parametrize("job", REFERENCE_SQL_JOBS)
@pytest.mark.parametrize("data", ["sample", "awkward"], indirect=True)
def test_job_matches_reference_sql(data, job):
    expected = data.stated(job)
    assert expected, "the tables give this job nothing to find"
    assert_same_rows(data.result(job), expected)


@pytest.mark.parametrize(
    "job",
    [
        "amount_drift",
        "backlog_replay",
        "card_inquiry",
        "fraud_by_geography",
        "history_dump_load",
        "ledger_archive",
        "limit_parameter_sweep",
        "policy_what_if_replay",
        "profile_text_tables",
        "stream_dump_ingest",
        "stream_restart_recovery",
    ],
)
@pytest.mark.parametrize("data", ["empty"], indirect=True)
def test_job_handles_empty_tables(data, job):
    assert_same_rows(data.result(job), data.stated(job))
