"""The SHA rule against a plain search, on made-up pushes that deliver the same commits again and again."""

from __future__ import annotations

import random
from datetime import datetime, timedelta

import pytest

from pushtrail.operators import attribution as A

PUSHES = "seq long, arrival_ts timestamp, repo string, push_id long, shas array<string>, commit_size int, created_at timestamp"
VIEW = (
    "seq long, arrival_ts timestamp, sha string, repo string, committer_date timestamp, committer_name string, committer_email string"
)
START = datetime(2024, 1, 1)


@pytest.mark.parametrize(("retention_s", "step_ms"), [(64, 400), (64, 30_000), (3600, 1_000), (7, 90)])
def test_first_visible_push_that_lists_the_commit(spark, retention_s, step_ms):
    draw = random.Random(retention_s * step_ms)
    pushes, commits, now = [], [], START
    for seq in range(1200):
        # Some rows share an instant, and some stand exactly one retention apart.
        now += timedelta(milliseconds=draw.choice([0, step_ms, step_ms, 1000 * retention_s if draw.random() < 0.02 else step_ms]))
        repo, sha = draw.choice(["o/a", "o/b", None]), draw.choice(["x", "x", "y", None])
        if draw.random() < 0.5:
            pushes.append((seq, now, repo, 10_000 + seq, draw.choice([[sha], [sha, "x", sha], [], None]), 1, now))
        else:
            commits.append((seq, now, sha, repo, now, "n", "e"))
    expected = {}
    for seq, at, sha, repo, *_ in commits:
        for p in pushes:
            listed = sha is not None and repo is not None and p[2] == repo and sha in (p[4] or [])
            if listed and p[0] < seq and at < p[1] + timedelta(seconds=retention_s):
                expected[seq] = p[3]
                break
    view, pushed = spark.createDataFrame(commits, VIEW), spark.createDataFrame(pushes, PUSHES)
    found = [(r["seq"], r["push_id"]) for r in A.match_by_sha(view, pushed, retention_s).collect()]
    assert sorted(found) == sorted(expected.items())
    assert A.enrich_commits(view, pushed, retention_s).count() == len(commits)
