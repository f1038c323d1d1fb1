"""Jobs over the raw event feed: ingest, route, decode, quarantine, mirror, publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.functions import repo_key
from pushtrail.operators import attribution as A
from pushtrail.operators import feed as FD
from pushtrail.operators import stats as S
from pushtrail.sinks import documents as D
from pushtrail.session import fresh_dir, use_utc
from pushtrail.sinks import topics as TP
from pushtrail.sources.tables import ingest_records as read_feed
from pushtrail.sources.tables import table_path


def feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return read_feed(spark, table_path(tables_dir, "feed_records"))


def classified(spark: SparkSession, tables_dir: str) -> DataFrame:
    return FD.classify(feed(spark, tables_dir))


def ingest_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The raw feed exactly as stored, read with its declared envelope schema."""
    return feed(spark, tables_dir)


def route_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The event route every feed record's key sends it to, or unrouted."""
    return FD.route_records(feed(spark, tables_dir))


def decode_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commit records of the feed decoded into typed commits."""
    return FD.decoded_commits(classified(spark, tables_dir))


def decode_pushes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Push records of the feed decoded into typed pushes."""
    return FD.decoded_pushes(classified(spark, tables_dir))


def decode_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of the other eighteen routes decoded into one event table keyed by route."""
    return FD.decoded_events(classified(spark, tables_dir))


def dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Routed records their decoder rejects, with the reason; written beside the typed tables."""
    path = fresh_dir(spark, "mirror")
    TP.write_mirror(classified(spark, tables_dir), path)
    return TP.read_dead_letters(spark, path)


def mirror_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror the feed in one pass: typed table per route, rejects and unrouted records.

    The result is read back from the written mirror: one status row per record.
    """
    path = fresh_dir(spark, "mirror")
    TP.write_mirror(classified(spark, tables_dir), path)
    return TP.read_mirror(spark, path).select("seq", "route", "status", "reason")


def publish_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted records published to the topic of their route, read back from storage."""
    path = fresh_dir(spark, "topics")
    TP.write_topics(classified(spark, tables_dir), path)
    return TP.read_topic(spark, path).select("topic", "key", "value")


def duplicate_feed_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records whose key and body equal those of an earlier record, with the first seq.

    Bodies are compared through their SHA-256 digest and length, so only the
    small key travels through the shuffles; a group of copies is reduced
    map-side before its shuffle, however large it is.
    """
    f = feed(spark, tables_dir).select(
        "seq", "routing_key", F.sha2("body", 256).alias("h"), F.length("body").alias("n")
    )
    first = f.groupBy("routing_key", "h", "n").agg(F.min("seq").alias("first_seq"))
    cond = (
        f["routing_key"].eqNullSafe(first["routing_key"])
        & f["h"].eqNullSafe(first["h"])
        & f["n"].eqNullSafe(first["n"])
    )
    return f.join(first, cond).where(f["seq"] > first["first_seq"]).select(f["seq"], first["first_seq"])


def feed_volume_hourly(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records per arrival hour and route, with decoded and rejected counts."""
    c = classified(spark, tables_dir)
    return volume_by_hour(c)


def volume_by_hour(c: DataFrame) -> DataFrame:
    return c.groupBy(F.date_trunc("hour", "arrival_ts").alias("hour"), "route").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "decoded").cast("long").alias("decoded"),
        F.count_if(F.col("status") == "rejected").cast("long").alias("rejected"),
    )


def reject_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantined records per route and reason, with the first and last seq."""
    d = FD.dead_letters(classified(spark, tables_dir))
    return d.groupBy("route", "reason").agg(
        F.count(F.lit(1)).alias("records"), F.min("seq").alias("first_seq"), F.max("seq").alias("last_seq")
    )


def feed_event_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, seconds from an event's creation to its arrival in the feed."""
    return FD.lags_by_route(FD.event_lags(classified(spark, tables_dir))).drop("latest_lag")


def issue_and_pull_request_states(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The current state of every issue and pull request that the feed has events of."""
    return FD.issue_and_pull_request_states(classified(spark, tables_dir))


def _decode_once(spark: SparkSession, tables_dir: str, run_dir: str) -> tuple[DataFrame, DataFrame]:
    """Mirror the feed once under ``run_dir``; return the decoded commit and push views read from it."""
    mirror = f"{run_dir}/mirror"
    TP.write_mirror(classified(spark, tables_dir), mirror)
    commits = TP.read_route(spark, mirror, FD.COMMIT_ROUTE).withColumn("repo", repo_key("url"))
    pushes = TP.read_route(spark, mirror, FD.PUSH_ROUTE)
    return commits, pushes


def enrich_commits_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode commits and pushes from the feed, attribute commits, publish them with their counters."""
    run = fresh_dir(spark, "enrich_from_feed")
    commits, pushes = _decode_once(spark, tables_dir, run)
    enriched = A.enrich_commits(commits, pushes)
    enriched.write.parquet(f"{run}/topics/topic=enriched_commit")
    published = spark.read.parquet(f"{run}/topics/topic=enriched_commit")
    A.enrichment_counters(published).write.parquet(f"{run}/counters")
    return published


def hourly_stats_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode commits from the feed (rejects quarantined) and compute hourly commit stats."""
    run = fresh_dir(spark, "stats_from_feed")
    commits, _ = _decode_once(spark, tables_dir, run)
    return S.hourly_commit_stats(commits)


def enrich_and_stats_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Backfill form of the end-to-end job: one decode of the feed feeding both outputs,
    enriched commits and stats snapshots in the index.  The streaming form, with
    checkpointed restarts, is ``plans.streams.enrich_and_stats_from_feed``."""
    run = fresh_dir(spark, "enrich_and_stats")
    commits, pushes = _decode_once(spark, tables_dir, run)
    enriched = A.enrich_commits(commits, pushes)
    enriched.write.parquet(f"{run}/topics/topic=enriched_commit")
    snapshots = S.stats_snapshots(commits)
    D.append_documents(
        snapshot_documents(snapshots), f"{run}/index", batch_id=0, results_path=f"{run}/write_results"
    )
    return spark.read.parquet(f"{run}/topics/topic=enriched_commit")


def snapshot_documents(snapshots: DataFrame) -> DataFrame:
    """Snapshots as index documents: the hour as its starting instant, serialised like the stats documents."""
    doc = S.document(F.col("date"), F.col("totalCommits"), F.col("filesEdited"))
    return snapshots.select("window_end", "date", "totalCommits", "filesEdited", doc.alias("doc"))
