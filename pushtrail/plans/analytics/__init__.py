"""Reports over commits, pushes and write results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pushtrail.operators import activity as AC
from pushtrail.operators import forks as FK
from pushtrail.operators import quality as Q
from pushtrail.operators import writes as WR
from pushtrail.operators.stats import commit_view
from pushtrail.session import fresh_dir, use_utc
from pushtrail.sources.tables import read_table


def _view(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return commit_view(read_table(spark, tables_dir, "commits"))


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    use_utc(spark)
    return read_table(spark, tables_dir, name)


def daily_extension_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily file-change totals per extension, plus an all-extension row per day."""
    return AC.daily_extension_rollup(_view(spark, tables_dir))


def top_extensions_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five extensions with the most changed lines on each day."""
    return AC.top_extensions_per_day(_view(spark, tables_dir))


def top_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty repositories with the most commit records."""
    return AC.top_repositories(_view(spark, tables_dir))


def web_editor_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories ranked by the share of their commits made in the web editor."""
    return AC.web_editor_repositories(_view(spark, tables_dir))


def approx_top_repositories(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Heavy-hitter repositories by commit records."""
    return AC.heavy_repositories(_view(spark, tables_dir))


def committer_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per committer: volume, distinct commits, repositories, web-editor use, active period."""
    return AC.committer_activity(_view(spark, tables_dir))


def distinct_committers_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct committers per hour of committer date."""
    return AC.distinct_committers_hourly(_view(spark, tables_dir))


def approx_distinct_committers_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct committers per hour (HyperLogLog++, 1% standard error)."""
    return AC.approx_distinct_committers_hourly(_view(spark, tables_dir))


def web_commit_share_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily share of commits made in the web editor."""
    return AC.web_commit_share_daily(_view(spark, tables_dir))


def extension_churn_by_repository(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Changed files and lines per repository and extension."""
    return AC.extension_churn_by_repository(_view(spark, tables_dir))


def repository_hourly_churn(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits and changed lines per repository and hour."""
    return AC.repository_hourly_churn(_view(spark, tables_dir))


def repo_push_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily pushes, declared commits and distinct pushers per repository."""
    return AC.repo_push_activity(_table(spark, tables_dir, "pushes"))


def validate_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit records that break what attribution and stats expect, one row per failed check."""
    return Q.validate_commits(_view(spark, tables_dir))


def validate_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Push records that are incomplete, inconsistent, late or delivered again."""
    return Q.validate_pushes(_table(spark, tables_dir, "pushes"))


def late_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit records arriving more than a day after their committer date."""
    return Q.late_commits(_view(spark, tables_dir))


def duplicate_commit_deliveries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits delivered more than once to the same repository."""
    return Q.duplicate_commit_deliveries(_view(spark, tables_dir))


def dedupe_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The first delivery of each commit per repository, written as a table and read back."""
    path = fresh_dir(spark, "dedupe_commits")
    Q.dedupe_commits(_view(spark, tables_dir)).write.parquet(path)
    return spark.read.parquet(path)


def fork_shared_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that appear in more than one repository."""
    return FK.fork_shared_commits(_view(spark, tables_dir))


def fork_families(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repositories grouped into families connected by shared commits."""
    return FK.fork_families(_view(spark, tables_dir))


def triage_write_failures(spark: SparkSession, tables_dir: str, rejects: str | None = None) -> DataFrame:
    """Each document write result classified as ok, retry, drop or log.

    Failed writes are kept in the table ``rejects`` (by default a new one), with their causes and next action.
    """
    results = _table(spark, tables_dir, "write_results")
    WR.next_action(results).write.mode("append").parquet(rejects or f"{fresh_dir(spark, 'rejected-writes')}/rejects")
    return WR.triage_write_failures(results)


def unwritten_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Documents whose latest write did not succeed."""
    return WR.unwritten_documents(_table(spark, tables_dir, "write_results"))


def write_failure_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily document writes per index and outcome."""
    return WR.write_failure_summary(_table(spark, tables_dir, "write_results"))


def write_retry_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Failed document writes with the next action; a write retried too often is logged, so retries end."""
    return WR.next_action(_table(spark, tables_dir, "write_results"))
