"""Attribution jobs agree with their SQL statements on the test tables."""

from __future__ import annotations

import os

import pytest

from pushtrail.plans import attribution as jobs

NAMES = [
    "minimize_pushes",
    "large_pushes",
    "enrich_commits",
    "match_by_sha",
    "attribute_web_commits",
    "match_large_push",
    "enrichment_counters",
    "push_retention",
    "push_lag_by_repository",
    "unattributed_commits_hourly",
    "enrichment_by_repository",
    "repository_attribution_trend",
    "push_commit_coverage",
    "large_push_report",
    "repair_attribution",
    "retained_push_state_size",
    "commits_to_refetch",
]


def test_a_repaired_table_needs_no_second_repair(spark, data_root, tmp_path):
    tables, published = os.path.join(data_root, "sf0.01"), str(tmp_path / "enriched")
    jobs.enrich_commits(spark, tables).write.parquet(published)
    found = jobs.repair_attribution(spark, tables, published)
    assert found.count() > 0
    repaired = spark.read.parquet(f"{published}-repaired")
    assert repaired.count() == repaired.select("seq").distinct().count() == spark.read.parquet(published).count()
    assert jobs.repair_attribution(spark, tables, f"{published}-repaired").count() == 0
