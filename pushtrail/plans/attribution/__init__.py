"""Jobs that attribute commits to pushes, and reports over the attribution."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.functions import hour_key
from pushtrail.operators import attribution as A
from pushtrail.operators import repairs as R
from pushtrail.operators.stats import commit_view
from pushtrail.session import fresh_dir, use_utc
from pushtrail.sources.tables import read_table


def _inputs(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    use_utc(spark)
    view = commit_view(read_table(spark, tables_dir, "commits"))
    pushes = A.minimize_pushes(read_table(spark, tables_dir, "pushes"))
    return view, pushes


def minimize_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each push reduced to repository, id, listed SHAs, declared size and creation time."""
    use_utc(spark)
    return A.minimize_pushes(read_table(spark, tables_dir, "pushes"))


def large_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pushes declaring more than 20 commits, whose commit lists are incomplete."""
    use_utc(spark)
    return A.large_pushes(read_table(spark, tables_dir, "pushes"))


def enrich_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every commit attributed to the push that delivered it, with the deciding rule."""
    return A.enrich_commits(*_inputs(spark, tables_dir))


def match_by_sha(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits listed by a retained, earlier push of their repository."""
    return A.match_by_sha(*_inputs(spark, tables_dir))


def attribute_web_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Web-editor commits no push lists, given the stand-in push -1."""
    return A.attribute_web_commits(*_inputs(spark, tables_dir))


def match_large_push(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits matched to the first retained large push created after them."""
    return A.match_large_push(*_inputs(spark, tables_dir))


def enrichment_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits linked to a push and commits left unlinked."""
    return A.enrichment_counters(enrich_commits(spark, tables_dir))


def push_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each push's one-hour usable span and the commits of its repo arriving in it."""
    return A.push_retention(*_inputs(spark, tables_dir))


def _sha_lags(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = A.enrich_commits_dated(*_inputs(spark, tables_dir))
    lag = F.unix_seconds("push_date") - F.unix_seconds("committer_date")
    return e.where(F.col("match_rule") == "sha").select("repo", lag.alias("lag"))


def push_lag_by_repository(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, seconds from committer date to the delivering push (SHA matches)."""
    return _sha_lags(spark, tables_dir).groupBy("repo").agg(
        F.count(F.lit(1)).alias("matched"),
        F.min("lag").alias("min_lag"),
        F.max("lag").alias("max_lag"),
        F.avg("lag").cast("double").alias("avg_lag"),
    )


def approx_push_lag_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, approximate median, 90th and 99th percentile push lag.

    ``percentile_approx`` keeps a bounded sketch per group (accuracy 1/10000 of
    the rank), partially aggregated before the shuffle.
    """
    q = F.percentile_approx("lag", [0.5, 0.9, 0.99], 10000)
    return (
        _sha_lags(spark, tables_dir)
        .groupBy("repo")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
        .select("repo", "n", *[F.col("q")[i].cast("long").alias(n) for i, n in enumerate(["p50", "p90", "p99"])])
    )


def unattributed_commits_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per hour of committer date, the share of commits no push could be found for."""
    e = A.enrich_commits_dated(*_inputs(spark, tables_dir)).where(F.col("committer_date").isNotNull())
    return (
        e.groupBy(hour_key("committer_date").alias("hour"))
        .agg(F.count(F.lit(1)).alias("commits"), F.count_if(F.col("match_rule") == "none").cast("long").alias("unattributed"))
        .select("hour", "commits", "unattributed", (F.col("unattributed") / F.col("commits")).cast("double").alias("share"))
    )


def enrichment_by_repository(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository, commits attributed by each rule and those left unattributed."""
    e = enrich_commits(spark, tables_dir)
    rule = F.col("match_rule")
    return e.groupBy("repo").agg(
        F.count(F.lit(1)).alias("commits"),
        F.count_if(rule == "sha").cast("long").alias("by_sha"),
        F.count_if(rule == "web").cast("long").alias("by_web"),
        F.count_if(rule == "large_push").cast("long").alias("by_large_push"),
        F.count_if(rule == "none").cast("long").alias("unmatched"),
    )


def repository_attribution_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and day of arrival, the share of commits attributed by each rule.

    A falling ``sha_share`` shows a repository whose pushes stop listing their commits.
    """
    e = A.enrich_commits_dated(*_inputs(spark, tables_dir))
    rules = ["sha", "web", "large_push", "none"]
    return e.groupBy("repo", F.to_date("arrival_ts").alias("day")).agg(
        F.count(F.lit(1)).alias("commits"),
        *[(F.count_if(F.col("match_rule") == rule) / F.count(F.lit(1))).alias(f"{rule}_share") for rule in rules],
    )


def _first_delivery(pushes: DataFrame) -> DataFrame:
    """One row per push id, from the delivery with the smallest seq."""
    return (
        pushes.where(F.col("push_id").isNotNull())
        .groupBy("push_id")
        .agg(F.min_by(F.struct("repo", "commit_size", "shas", "listed_raw"), F.col("seq")).alias("f"))
        .select("push_id", "f.*")
    )


def push_commit_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per push: listed SHAs, how many of them arrived as commits, and commits attributed to it."""
    view, pushes = _inputs(spark, tables_dir)
    first = _first_delivery(pushes.withColumn("listed_raw", F.lit(0)))
    listed = first.select(
        "push_id", "repo", "commit_size", F.array_distinct(F.filter("shas", lambda s: s.isNotNull())).alias("u")
    )
    shas = listed.where(F.col("repo").isNotNull()).select("push_id", "repo", F.explode("u").alias("sha"))
    seen = view.where(F.col("repo").isNotNull()).select("repo", "sha").distinct()
    arrived = shas.join(seen, ["repo", "sha"], "left_semi").groupBy("push_id").agg(F.count(F.lit(1)).alias("arrived"))
    e = A.enrich_commits(view, pushes)
    attributed = (
        e.where(F.col("match_rule").isin("sha", "large_push"))
        .groupBy("push_id")
        .agg(F.count(F.lit(1)).alias("attributed"))
    )
    return (
        listed.join(arrived, "push_id", "left")
        .join(attributed, "push_id", "left")
        .select(
            "push_id",
            "repo",
            "commit_size",
            F.size("u").cast("long").alias("listed"),
            F.coalesce("arrived", F.lit(0)).cast("long").alias("arrived"),
            F.coalesce("attributed", F.lit(0)).cast("long").alias("attributed"),
        )
    )


def large_push_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per large push: commits it left unlisted and commits the large-push rule gave it."""
    use_utc(spark)
    raw = read_table(spark, tables_dir, "pushes")
    view = commit_view(read_table(spark, tables_dir, "commits"))
    pushes = A.minimize_pushes(raw).withColumn(
        "listed_raw", F.when(F.col("shas").isNull(), 0).otherwise(F.size("shas"))
    )
    first = _first_delivery(pushes.where(F.col("commit_size") > A.LARGE_PUSH_MIN))
    e = A.enrich_commits(view, A.minimize_pushes(raw))
    attributed = (
        e.where(F.col("match_rule") == "large_push").groupBy("push_id").agg(F.count(F.lit(1)).alias("attributed_large"))
    )
    return first.join(attributed, "push_id", "left").select(
        "push_id",
        "repo",
        "commit_size",
        F.col("listed_raw").cast("int").alias("listed"),
        F.greatest(F.col("commit_size") - F.col("listed_raw"), F.lit(0)).cast("int").alias("unlisted"),
        F.coalesce("attributed_large", F.lit(0)).cast("long").alias("attributed_large"),
    )


def retained_push_state_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per repository and hour, how many pushes attribution keeps retained, in all and at most at once."""
    use_utc(spark)
    return A.retained_push_state_size(A.minimize_pushes(read_table(spark, tables_dir, "pushes")))


def commits_to_refetch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits that pushes announced but that never arrived, with their addresses."""
    use_utc(spark)
    return R.commits_to_refetch(A.minimize_pushes(read_table(spark, tables_dir, "pushes")), read_table(spark, tables_dir, "commits"))


def repair_attribution(spark: SparkSession, tables_dir: str, published: str | None = None) -> DataFrame:
    """Commits linked after the fact to a push that lists them; returns the corrections.

    ``published`` is the folder of a table of attributed commits, by default a new one made
    here.  The corrected table is written beside it as ``<published>-repaired``, every commit
    once.  Repairing that table again changes nothing.
    """
    use_utc(spark)
    pushes = A.minimize_pushes(read_table(spark, tables_dir, "pushes"))
    if published is None:
        published = fresh_dir(spark, "enriched-commits")
        enrich_commits(spark, tables_dir).write.parquet(published)
    enriched = spark.read.parquet(published)
    corrections = f"{published}-corrections"
    R.attribution_repairs(enriched, pushes).write.mode("overwrite").parquet(corrections)
    found = spark.read.parquet(corrections)
    R.with_repairs(enriched, found).write.mode("overwrite").parquet(f"{published}-repaired")
    return found
