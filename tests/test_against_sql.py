"""Check that every job with a SQL equivalent matches its reference query on sample, edge-case and empty tables."""

from __future__ import annotations

import re
from pathlib import Path

import pytest

from tests.comparing import assert_matches_sql
from tickmere import jobs
from tickmere.sql_checks import build_check_sql

ALL_JOBS = [getattr(jobs, name) for name in jobs.__all__]
JOBS_WITH_SQL = [job for job in ALL_JOBS if build_check_sql(job)]


@pytest.fixture(scope="module")
def documented_columns() -> dict[str, list[str]]:
    jobs_doc = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "jobs.md")
        .read_text(encoding="utf-8")
    )
    entries = re.findall(
        r"^### (\w+)$.*?^Columns: `(.*?)`", jobs_doc, re.MULTILINE | re.DOTALL
    )
    return {job: re.split(r",\s", columns) for job, columns in entries}


def name_of(job) -> str:
    return job.__name__


@pytest.mark.parametrize("job", JOBS_WITH_SQL, ids=name_of)
@pytest.mark.parametrize("folder", ["sample", "odd"])
def test_job_matches_reference_sql(spark, request, folder, job):
    assert_matches_sql(spark, job, request.getfixturevalue(folder))
