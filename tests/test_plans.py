"""Physical plans: no cartesian or nested-loop joins, and no Python evaluation in batch jobs."""

from __future__ import annotations

import os

import pytest

from pushtrail.plans import analytics, attribution, feed, stats

FORBIDDEN = [
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "BatchEvalPython",
    "ArrowEvalPython",
    "FlatMapGroupsInPandas",
    "MapInPandas",
]

JOBS = [
    attribution.enrich_commits,
    attribution.push_retention,
    attribution.push_commit_coverage,
    stats.hourly_commit_stats,
    stats.running_commit_stats,
    stats.stats_snapshots,
    stats.merge_stats,
    feed.decode_commits,
    feed.duplicate_feed_records,
    analytics.committer_activity,
    analytics.fork_shared_commits,
    analytics.validate_pushes,
]


@pytest.mark.parametrize("job", JOBS, ids=lambda j: j.__name__)
def test_plan_shape(spark, data_root, job):
    df = job(spark, os.path.join(data_root, "sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    for node in FORBIDDEN:
        assert node not in plan, node
