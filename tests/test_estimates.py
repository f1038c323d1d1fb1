"""Approximate, graph and document jobs checked against exact brute-force answers."""

from __future__ import annotations

import json
import math
import os

import pytest

from pushtrail.plans import analytics, documents, job_sql, stats
from tests.oracle import duck, norm


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def tables(request, data_root):
    return os.path.join(data_root, request.param)


def test_distinct_committer_estimates(spark, tables):
    exact = {r["hour"]: r["committers"] for r in analytics.distinct_committers_hourly(spark, tables).collect()}
    est = {r["hour"]: r["committers_est"] for r in analytics.approx_distinct_committers_hourly(spark, tables).collect()}
    assert set(exact) == set(est)
    for hour, n in exact.items():
        assert abs(est[hour] - n) <= 0.05 * n, (hour, n, est[hour])


def test_heavy_repositories(spark, tables):
    con = duck(tables)
    counts = dict(con.sql(job_sql("commit_repo_key")).aggregate("repo, count(*)").filter("repo IS NOT NULL").fetchall())
    n = sum(counts.values())
    got = {r["repo"]: r["est_commits"] for r in analytics.approx_top_repositories(spark, tables).collect()}
    for repo, c in counts.items():
        if c >= 0.01 * n:
            assert repo in got
        if c < 0.005 * n:
            assert repo not in got
    for repo, e in got.items():
        assert abs(e - counts[repo]) <= 0.001 * n


def test_fork_families_brute_force(spark, tables):
    con = duck(tables)
    pairs = con.sql(job_sql("commit_repo_key")).set_alias("k").join(
        con.sql("SELECT seq, sha FROM commits").set_alias("c"), "k.seq = c.seq"
    ).filter("repo IS NOT NULL").select("sha, repo").distinct().fetchall()
    parent: dict[str, str] = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_sha: dict[str, list[str]] = {}
    for sha, repo in pairs:
        by_sha.setdefault(sha, []).append(repo)
    for repos in by_sha.values():
        for r in repos[1:]:
            a, b = find(repos[0]), find(r)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members: dict[str, list[str]] = {}
    for r in list(parent):
        members.setdefault(find(r), []).append(r)
    expected = {r: min(m) for m in members.values() if len(m) >= 2 for r in m}
    got = {r["repo"]: r["family"] for r in analytics.fork_families(spark, tables).collect()}
    assert got == expected


def test_documents_are_the_hourly_stats(spark, tables):
    hourly = {r["date"]: r for r in stats.hourly_commit_stats(spark, tables).collect()}
    for job in (stats.to_documents, documents.append_stats_documents):
        docs = {r["date"]: json.loads(r["doc"]) for r in job(spark, tables).collect()}
        assert set(docs) == set(hourly)
        for date, doc in docs.items():
            h = hourly[date]
            assert doc["date"] == date.replace(" ", "T") + ":00:00Z"
            assert doc["commitStats"]["totalCommits"] == h["totalCommits"]
            assert doc["commitStats"]["filesEdited"] == [e.asDict() for e in h["filesEdited"]]


def test_stats_snapshots_end_at_hourly(spark, tables):
    snaps = stats.stats_snapshots(spark, tables).collect()
    last = {}
    for r in snaps:
        if r["date"] not in last or r["window_end"] > last[r["date"]]["window_end"]:
            last[r["date"]] = r
    hourly = {r["date"]: r for r in stats.hourly_commit_stats(spark, tables).collect()}
    assert {d: (r["totalCommits"], norm(r["filesEdited"])) for d, r in last.items()} == {
        d: (r["totalCommits"], norm(r["filesEdited"])) for d, r in hourly.items()
    }
