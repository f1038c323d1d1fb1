"""Stats jobs agree with their SQL statements on the test tables."""

from __future__ import annotations

import pytest

from pushtrail.plans import job_sql
from pushtrail.plans import stats as jobs
from tests.oracle import assert_same, duck

NAMES = [
    "commit_repo_key",
    "web_commits",
    "commit_hour_key",
    "file_extensions",
    "file_changes",
    "hourly_commit_stats",
    "per_commit_stats",
    "latest_stats",
    "stats_with_timestamp",
    "commits_processed",
]


@pytest.mark.parametrize("name", ["running_commit_stats", "stats_snapshots", "merge_stats"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_cumulative_matches_sql(spark, data_root, name, folder):
    import os

    tables = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, tables), duck(tables), job_sql(name))
