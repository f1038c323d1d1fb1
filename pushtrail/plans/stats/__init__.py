"""Jobs over the commit topic: keys, file changes and hourly statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.functions import hour_key, is_web_commit
from pushtrail.operators import stats as S
from pushtrail.session import use_utc
from pushtrail.sources.tables import read_table


def commits_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return S.commit_view(read_table(spark, tables_dir, "commits"))


def commit_repo_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each commit's repository, owner/name, taken from its API URL."""
    return commits_view(spark, tables_dir).select("seq", "repo")


def web_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flag commits written in the site's web editor, known by its committer identity."""
    return commits_view(spark, tables_dir).select(
        "seq", is_web_commit("committer_name", "committer_email").alias("is_web")
    )


def commit_hour_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each commit keyed by the UTC hour of its committer date, as text."""
    return commits_view(spark, tables_dir).select("seq", hour_key("committer_date").alias("hour"))


def file_extensions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The extension of every changed file of every commit."""
    return S.file_extensions(commits_view(spark, tables_dir))


def file_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every changed file as line counts and added/removed/modified flags."""
    return S.file_changes(commits_view(spark, tables_dir))


def hourly_commit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of committer date: commits and per-extension changes."""
    return S.hourly_commit_stats(commits_view(spark, tables_dir))


def per_commit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each commit as a partial hourly stats record."""
    return S.per_commit_stats(commits_view(spark, tables_dir))


def merge_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored hourly documents merged with freshly computed hourly stats."""
    store = S.store_partials(read_table(spark, tables_dir, "stats_store"))
    return S.merge_stats(store, S.hourly_commit_stats(commits_view(spark, tables_dir)))


def latest_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's most recent snapshot in the appended stats index."""
    use_utc(spark)
    return S.latest_stats(read_table(spark, tables_dir, "stats_index"))


def stats_with_timestamp(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored hourly documents with their hour text turned into an instant."""
    use_utc(spark)
    return S.stats_with_timestamp(read_table(spark, tables_dir, "stats_store"))


def commits_processed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many commit records the stats job processed."""
    return S.commits_processed(commits_view(spark, tables_dir))


def running_commit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """After each commit, its hour's cumulative stats so far, in arrival order."""
    return S.running_commit_stats(commits_view(spark, tables_dir))


def stats_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every five minutes of arrival time, a cumulative snapshot of each touched hour."""
    return S.stats_snapshots(commits_view(spark, tables_dir))


def to_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly stats serialised as JSON documents for the document store."""
    return S.to_documents(hourly_commit_stats(spark, tables_dir))


