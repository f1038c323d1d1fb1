"""Checks on the typed topics: records that break what the jobs expect, lateness, repeats.

Per-row checks are projections (no shuffle).  Repeat detection groups by the
record's identity and joins the first occurrence back; a group of copies is
reduced map-side before its shuffle and AQE splits a skewed join partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushtrail.operators.attribution import LARGE_PUSH_MIN

LATE_PUSH_MINUTES = 10
OLD_COMMIT_DAYS = 365
LATE_COMMIT_HOURS = 24


def _flags(checks: list[tuple[str, Column]], name: str) -> Column:
    """The names of the checks that fire, as one exploded column."""
    fired = F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(label)) for label, cond in checks])
    return F.explode(F.filter(fired, lambda x: x.isNotNull())).alias(name)


def validate_commits(view: DataFrame) -> DataFrame:
    """One row per commit row and failed check."""
    date, arrival = F.col("committer_date"), F.col("arrival_ts")
    checks = [
        ("no_repo", F.col("repo").isNull()),
        ("future_date", date > arrival),
        ("old_date", date < arrival - F.make_dt_interval(days=F.lit(OLD_COMMIT_DAYS))),
        ("empty_files", F.size("files") == 0),
        ("null_filename", F.exists("files", lambda f: f["filename"].isNull())),
        ("null_status", F.exists("files", lambda f: f["status"].isNull())),
    ]
    return view.select("seq", _flags(checks, "check"))


def validate_pushes(pushes: DataFrame) -> DataFrame:
    """One row per push row and raised flag; 'redelivered' when an earlier row has the same push id."""
    first = (
        pushes.where(F.col("payload.push_id").isNotNull())
        .groupBy(F.col("payload.push_id").alias("pid"))
        .agg(F.min("seq").alias("first_seq"))
    )
    p = pushes.join(first, pushes["payload.push_id"] == first["pid"], "left")
    commits, size = F.col("payload.commits"), F.col("payload.size")
    checks = [
        ("no_repo", F.col("repo.name").isNull() | (F.col("repo.name") == "")),
        ("no_commits", commits.isNull()),
        ("size_below_listed", commits.isNotNull() & (size < F.size(commits))),
        ("truncated", size > LARGE_PUSH_MIN),
        ("late", F.col("arrival_ts") > F.col("created_at") + F.make_dt_interval(mins=F.lit(LATE_PUSH_MINUTES))),
        ("redelivered", F.col("seq") > F.col("first_seq")),
    ]
    return p.select("seq", _flags(checks, "flag"))


def late_commits(view: DataFrame, hours: int = LATE_COMMIT_HOURS) -> DataFrame:
    """Commit rows arriving more than ``hours`` after their committer date, with whole hours of lateness."""
    late_us = F.unix_micros("arrival_ts") - F.unix_micros("committer_date")
    return view.where(late_us > F.lit(hours * 3_600_000_000)).select(
        "seq",
        "sha",
        "repo",
        F.col("committer_date"),
        "arrival_ts",
        F.floor(late_us / F.lit(3_600_000_000)).cast("long").alias("lateness_hours"),
    )


def duplicate_commit_deliveries(view: DataFrame) -> DataFrame:
    """Groups of (repository, SHA) delivered more than once."""
    g = view.groupBy("repo", "sha").agg(
        F.count(F.lit(1)).alias("deliveries"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )
    return g.where(F.col("deliveries") > 1)


def dedupe_commits(view: DataFrame) -> DataFrame:
    """The first delivery of each commit in each repository: seq, repo, sha."""
    return view.groupBy("repo", "sha").agg(F.min("seq").alias("seq")).select("seq", "repo", "sha")
