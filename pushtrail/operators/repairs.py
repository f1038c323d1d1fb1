"""Find what live jobs missed, once all records are there: attributions, undelivered commits, wrong index documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushtrail.operators.stats import latest_stats

COMMIT_ADDRESS = "https://api.codehost.example/repos/"


def _first_listings(pushes: DataFrame, keys: list[str]) -> DataFrame:
    """For each listed SHA (per ``keys``), the first-arrived push that lists it; aggregated before the shuffle."""
    listed = pushes.where("repo is not null").select("repo", "seq", "push_id", "created_at", F.explode(F.array_distinct("shas")).alias("sha"))
    push = F.struct(F.col("seq").alias("push_seq"), "push_id", "created_at", F.col("repo").alias("push_repo"))
    return listed.where("sha is not null").groupBy(*keys).agg(F.min_by(push, "seq").alias("push"))


def attribution_repairs(enriched: DataFrame, pushes: DataFrame) -> DataFrame:
    """Commits that a push lists although live attribution did not use it.

    ``enriched`` is a table of attributed commits, ``pushes`` minimized pushes of any time.
    ``cause`` says why the push was missed: it came later, or had expired.
    """
    missed = enriched.where("match_rule <> 'sha' and repo is not null and sha is not null")
    found = missed.join(_first_listings(pushes, ["repo", "sha"]), ["repo", "sha"])
    return found.select(
        "seq", "sha", "repo", F.col("match_rule").alias("old_rule"), F.col("push.push_id"), F.col("push.created_at").alias("push_date"),
        F.when(F.col("push.push_seq") > F.col("seq"), "push_later").otherwise("push_expired").alias("cause"),
    )


def with_repairs(enriched: DataFrame, repairs: DataFrame) -> DataFrame:
    """The attributed commits, each once, with the repairs applied."""
    fixes = repairs.select("seq", F.col("push_id").alias("fixed_id"), F.col("push_date").alias("fixed_date"), F.lit(True).alias("fixed"))
    is_fixed = F.col("fixed").isNotNull()
    return enriched.join(fixes, "seq", "left").select(
        "seq", "sha", "repo", F.when(is_fixed, "sha").otherwise(F.col("match_rule")).alias("match_rule"),
        F.when(is_fixed, F.col("fixed_id")).otherwise(F.col("push_id")).alias("push_id"),
        F.when(is_fixed, F.col("fixed_date")).otherwise(F.col("push_date")).alias("push_date"),
        F.when(is_fixed, F.lit(False)).otherwise(F.col("pushed_from_web")).alias("pushed_from_web"),
    )


def commits_to_refetch(pushes: DataFrame, commits: DataFrame) -> DataFrame:
    """SHAs that pushes list and no commit record has, with the address to fetch each from."""
    missing = _first_listings(pushes, ["sha"]).join(commits.select("sha"), "sha", "left_anti")
    return missing.select(
        "sha", F.col("push.push_repo").alias("repo"), "push.push_id", F.col("push.created_at").alias("pushed_at"),
        F.concat(F.lit(COMMIT_ADDRESS), F.col("push.push_repo"), F.lit("/commits/"), F.col("sha")).alias("url"),
    )


def index_repairs(hourly: DataFrame, index: DataFrame) -> DataFrame:
    """Hours whose latest index document is missing or differs from ``hourly``: date, status and the right stats.

    ``last_indexed`` is when that document was written; null for a missing one.
    """
    latest = latest_stats(index.withColumn("date", F.date_format("date", "yyyy-MM-dd HH"))).select(
        "date", F.col("indexed_at").alias("last_indexed"), F.col("totalCommits").alias("old_total"), F.col("filesEdited").alias("old_files"), F.lit(True).alias("known"),
    )
    agrees = (F.col("old_total") == F.col("totalCommits")) & (F.col("old_files") == F.sort_array("filesEdited"))
    return hourly.join(latest, "date", "left").where(~F.coalesce(agrees, F.lit(False))).select(
        "date", F.when(F.col("known"), "stale").otherwise("missing").alias("status"), "totalCommits", "filesEdited", "last_indexed"
    )
