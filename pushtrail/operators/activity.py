"""Reports over commit and push activity: volumes, committers, extensions, repositories.

All of them are aggregates on small keys (day, hour, repository, extension,
committer), partially aggregated before their shuffle; rankings run on the
aggregated rows only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushtrail.functions import committer_email_key, hour_key, is_web_commit
from pushtrail.operators.joins import join_groups
from pushtrail.operators.stats import change_struct
from pushtrail.session import checkpoint_root


def _dated(view: DataFrame) -> DataFrame:
    return view.where(F.col("committer_date").isNotNull())


def _changes_with(view: DataFrame, *cols: str) -> DataFrame:
    """File changes joined to commit columns without a join: explode next to them."""
    rows = view.select("seq", *cols, F.posexplode("files").alias("pos", "f"))
    c = change_struct(F.col("f"))
    return rows.select(
        "seq",
        *cols,
        "pos",
        c["name"].alias("extension"),
        *[c[k].alias(k) for k in ["additions", "deletions", "added", "removed", "modified"]],
    )


def daily_extension_rollup(view: DataFrame) -> DataFrame:
    """Per UTC day and extension, file entries and summed changes, plus an all-extension row per day."""
    ch = _changes_with(_dated(view), "committer_date").withColumn("day", F.to_date("committer_date"))
    rolled = ch.rollup("day", "extension").agg(
        F.count(F.lit(1)).alias("files"),
        *[F.sum(k).alias(k) for k in ["additions", "deletions", "added", "removed", "modified"]],
    )
    return rolled.where(F.col("day").isNotNull()).select(
        "day", "extension", "files", "additions", "deletions", "added", "removed", "modified"
    )


def top_extensions_per_day(view: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` extensions with the most changed lines on each UTC day."""
    ch = _changes_with(_dated(view), "committer_date")
    churn = ch.groupBy(F.to_date("committer_date").alias("day"), "extension").agg(
        (F.sum(F.coalesce("additions", F.lit(0))) + F.sum(F.coalesce("deletions", F.lit(0)))).alias("churn")
    )
    w = Window.partitionBy("day").orderBy(F.col("churn").desc(), F.col("extension").asc())
    ranked = churn.select("*", F.row_number().over(w).alias("rank"))
    return ranked.where(F.col("rank") <= k).select("day", F.col("rank").cast("int"), "extension", F.col("churn").cast("long"))


def repo_commit_counts(view: DataFrame) -> DataFrame:
    return view.where(F.col("repo").isNotNull()).groupBy("repo").agg(F.count(F.lit(1)).alias("commits"))


def top_repositories(view: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` repositories with the most commit rows (ties by name), ranked.

    A top-k over the per-repository counts: each partition keeps its best ``k``
    before they are merged.
    """
    top = repo_commit_counts(view).orderBy(F.col("commits").desc(), F.col("repo").asc()).limit(k)
    w = Window.orderBy(F.col("commits").desc(), F.col("repo").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "repo", "commits")


def heavy_repositories(view: DataFrame, share: float = 0.0075) -> DataFrame:
    """Repositories holding at least ``share`` of all commit rows with a repository.

    Counts are exact (per-repository counts are small after map-side
    combining), so the estimate error is zero.  The default cut lies between
    the 0.5% no repository below may cross and the 1% every repository above
    must reach.
    """
    counts = repo_commit_counts(view)
    total = counts.agg(F.sum("commits").alias("n")).first()["n"] or 0
    return counts.where(F.col("commits") >= F.lit(share * total)).select(
        "repo", F.col("commits").cast("long").alias("est_commits")
    )


def web_editor_repositories(view: DataFrame) -> DataFrame:
    """Every repository with its web-editor commits, ranked by their share; equal shares have equal rank.

    Ranks are counted over the distinct shares, in a thousand ranges of share at once, so
    that no task sorts all repositories.
    """
    checkpoint_root(view.sparkSession)
    web = is_web_commit("committer_name", "committer_email")
    repos = view.where(F.col("repo").isNotNull()).groupBy("repo").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(web).cast("long").alias("web"),
        F.min(F.when(web, F.col("committer_date"))).alias("first_web"),
        F.max(F.when(web, F.col("committer_date"))).alias("last_web"),
    ).withColumn("share", F.col("web") / F.col("commits")).checkpoint()
    shares = repos.groupBy("share").agg(F.count(F.lit(1)).alias("equal")).withColumn("range", F.floor(F.col("share") * 1000))
    above = Window.orderBy(F.col("range").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranges = shares.groupBy("range").agg(F.sum("equal").alias("n")).select("range", F.coalesce(F.sum("n").over(above), F.lit(0)).alias("above"))
    within = Window.partitionBy("range").orderBy(F.col("share").desc()).rowsBetween(Window.unboundedPreceding, -1)
    ranked = shares.withColumn("within", F.coalesce(F.sum("equal").over(within), F.lit(0))).join(F.broadcast(ranges), "range")
    ranks = ranked.select("share", "equal", (1 + F.col("above") + F.col("within")).alias("rank"))
    return join_groups(repos, ranks, "share", "equal", repos.count()).select(
        "rank", "repo", "commits", "web", "share", "first_web", "last_web"
    )


def committer_activity(view: DataFrame) -> DataFrame:
    """Per normalised committer email: commits, distinct SHAs, repositories, web commits, active period."""
    v = view.select(
        committer_email_key("committer_email").alias("email"),
        "sha",
        "repo",
        "committer_date",
        is_web_commit("committer_name", "committer_email").alias("is_web"),
    ).where(F.col("email").isNotNull())
    return v.groupBy("email").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_distinct("sha").alias("distinct_shas"),
        F.count_distinct("repo").alias("repos"),
        F.count_if("is_web").cast("long").alias("web_commits"),
        F.min("committer_date").alias("first_date"),
        F.max("committer_date").alias("last_date"),
    )


def distinct_committers_hourly(view: DataFrame) -> DataFrame:
    """Per hour of committer date: commit rows and the exact number of distinct committer emails."""
    v = _dated(view).select(hour_key("committer_date").alias("hour"), committer_email_key("committer_email").alias("e"))
    return v.groupBy("hour").agg(F.count(F.lit(1)).alias("commits"), F.count_distinct("e").alias("committers"))


def approx_distinct_committers_hourly(view: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per hour, a HyperLogLog++ estimate of distinct committers (relative standard deviation ``rsd``)."""
    v = _dated(view).select(hour_key("committer_date").alias("hour"), committer_email_key("committer_email").alias("e"))
    return v.groupBy("hour").agg(F.approx_count_distinct("e", rsd).cast("double").alias("committers_est"))


def web_commit_share_daily(view: DataFrame) -> DataFrame:
    """Per UTC day of committer date, the share of commits made in the web editor."""
    v = _dated(view).select(
        F.to_date("committer_date").alias("day"), is_web_commit("committer_name", "committer_email").alias("w")
    )
    return v.groupBy("day").agg(
        F.count(F.lit(1)).alias("commits"), F.count_if("w").cast("long").alias("web")
    ).select("day", "commits", "web", (F.col("web") / F.col("commits")).cast("double").alias("share"))


def extension_churn_by_repository(view: DataFrame) -> DataFrame:
    """Per repository (null is a group) and extension: file entries and line sums."""
    ch = _changes_with(view, "repo")
    return ch.groupBy("repo", "extension").agg(
        F.count(F.lit(1)).alias("files"), F.sum("additions").alias("additions"), F.sum("deletions").alias("deletions")
    )


def repository_hourly_churn(view: DataFrame) -> DataFrame:
    """Per repository and hour of committer date: commits, file entries and line sums."""
    rows = _dated(view).select(
        "repo", hour_key("committer_date").alias("hour"), F.posexplode_outer("files").alias("pos", "f")
    )
    return rows.groupBy("repo", "hour").agg(
        F.count_if(F.coalesce(F.col("pos"), F.lit(0)) == 0).cast("long").alias("commits"),
        F.count("pos").alias("files"),
        F.sum("f.additions").alias("additions"),
        F.sum("f.deletions").alias("deletions"),
    )


def repo_push_activity(pushes: DataFrame) -> DataFrame:
    """Per repository and UTC day of creation: pushes (first deliveries), declared commits, distinct pushers."""
    first = (
        pushes.where(F.col("payload.push_id").isNotNull() & F.col("repo.name").isNotNull())
        .groupBy(F.col("payload.push_id").alias("push_id"))
        .agg(
            F.min_by(
                F.struct(
                    F.col("repo.name").alias("repo"),
                    F.col("created_at"),
                    F.col("payload.size").alias("size"),
                    F.col("actor.id").alias("actor"),
                ),
                F.col("seq"),
            ).alias("p")
        )
    )
    return first.groupBy(F.col("p.repo").alias("repo"), F.to_date("p.created_at").alias("day")).agg(
        F.count(F.lit(1)).alias("pushes"),
        F.sum("p.size").cast("long").alias("commits_declared"),
        F.count_distinct("p.actor").alias("actors"),
    )
