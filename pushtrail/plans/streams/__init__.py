"""Streaming jobs: each reads its tables as streams, runs until the available input is processed,
and returns what it wrote.  Output, state and checkpoints live in a fresh folder below the
shared checkpoint folder.  The ``run_*`` helpers start the same queries with any trigger and
return the running query, for continuous use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.operators.attribution import minimize_pushes
from pushtrail.operators.stats import commit_view
from pushtrail.session import fresh_dir, use_utc
from pushtrail.sinks import documents as D
from pushtrail.sinks import topics as TP
from pushtrail.sinks import versioned as V
from pushtrail.sources.tables import ingest_records, read_table, read_table_stream, table_path
from pushtrail.streaming import enrich_stream as ES
from pushtrail.streaming import feed_streams as FS
from pushtrail.streaming import stats_streams as SS
from pushtrail.streaming.runner import run

S_COLUMNS = ["date", "totalCommits", "filesEdited"]

# The batch job whose result each stream's final output equals.
BATCH_EQUIVALENT = {
    "stream_mirror_feed": "mirror_feed",
    "stream_dead_letters": "dead_letters",
    "stream_feed_volume": "feed_volume_hourly",
    "stream_hourly_stats": "hourly_commit_stats",
    "stream_running_commit_stats": "running_commit_stats",
    "publish_stats_snapshots": "stats_snapshots",
    "stream_enrich_commits": "enrich_commits",
    "stream_enrichment_counters": "enrichment_counters",
}


#: Files of a backlog that one micro-batch reads at most.
FILES_PER_BATCH = 1_000


def _feed_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return ingest_records(spark, table_path(tables_dir, "feed_records"), stream=True, options={"maxFilesPerTrigger": FILES_PER_BATCH})


def _commit_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    use_utc(spark)
    return commit_view(read_table_stream(spark, tables_dir, "commits", max_files_per_trigger=FILES_PER_BATCH))


def run_mirror(feed: DataFrame, out: str, trigger: dict | None = None):
    return run(
        FS.mirror_stream(feed).writeStream.format("parquet").partitionBy("status", "route").outputMode("append"),
        f"{out}/_checkpoint",
        trigger,
        path=f"{out}/mirror",
    )


def stream_mirror_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mirror the feed continuously into typed tables, rejects and unrouted records."""
    out = fresh_dir(spark, "stream_mirror")
    run_mirror(_feed_stream(spark, tables_dir), out)
    return TP.read_mirror(spark, f"{out}/mirror").select("seq", "route", "status", "reason")


def stream_dead_letters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quarantine rejected feed records as they arrive, once each."""
    out = fresh_dir(spark, "stream_dead_letters")
    run(
        FS.dead_letter_stream(_feed_stream(spark, tables_dir)).writeStream.format("parquet").outputMode("append"),
        f"{out}/_checkpoint",
        path=f"{out}/dead_letters",
    )
    return spark.read.parquet(f"{out}/dead_letters")


def stream_feed_volume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Feed volume per arrival hour and route, updated with each micro-batch."""
    out = fresh_dir(spark, "stream_feed_volume")
    agg = FS.volume_stream(_feed_stream(spark, tables_dir))
    run(agg.writeStream.outputMode("update").foreachBatch(FS.totals_sink(f"{out}/volume", ["hour", "route"])), f"{out}/_checkpoint")
    return V.read_latest(spark, f"{out}/volume").select("hour", "route", "records", "decoded", "rejected")


def run_event_lag(feed: DataFrame, out: str, trigger: dict | None = None):
    sink = FS.totals_sink(f"{out}/lags", ["route"])
    return run(FS.lag_stream(feed).writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint", trigger)


def stream_feed_event_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per route, seconds from an event's creation to its arrival, brought up to date with each micro-batch."""
    out = fresh_dir(spark, "stream_event_lag")
    run_event_lag(_feed_stream(spark, tables_dir), out)
    return V.read_latest(spark, f"{out}/lags")


def run_store_stream(view: DataFrame, out: str, trigger: dict | None = None):
    agg = SS.stats_aggregate(view)
    sink = SS.store_sink(f"{out}/flat", f"{out}/store")
    return run(agg.writeStream.outputMode("update").foreachBatch(sink), f"{out}/_checkpoint", trigger)


def stream_hourly_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hourly stats kept current from the commit stream; touched hours republished whole."""
    out = fresh_dir(spark, "stream_hourly_stats")
    run_store_stream(_commit_stream(spark, tables_dir), out)
    store = D.read_store(spark, f"{out}/store")
    SS.processed_total(spark, f"{out}/flat").write.mode("overwrite").parquet(f"{out}/counters")
    return store.select(
        "date", F.col("commitStats.totalCommits").alias("totalCommits"), F.col("commitStats.filesEdited").alias("filesEdited")
    )


def stream_upsert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stats store, starting from the stored documents, upserted after every micro-batch."""
    out = fresh_dir(spark, "stream_upsert_stats")
    D.init_store(read_table(spark, tables_dir, "stats_store"), f"{out}/store")
    run_store_stream(_commit_stream(spark, tables_dir), out)
    return D.read_store(spark, f"{out}/store")


def stream_running_commit_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each hour's cumulative stats emitted after every arriving commit."""
    out = fresh_dir(spark, "stream_running_stats")
    sink = SS.running_sink(f"{out}/state", f"{out}/running")
    run(_commit_stream(spark, tables_dir).writeStream.foreachBatch(sink), f"{out}/_checkpoint")
    return spark.read.parquet(f"{out}/running").select("seq", *S_COLUMNS)


def run_snapshots(view: DataFrame, out: str, trigger: dict | None = None):
    sink = SS.snapshot_sink(f"{out}/state", f"{out}/index")
    query = run(view.writeStream.foreachBatch(sink), f"{out}/_checkpoint", trigger)
    if not trigger:
        SS.flush_snapshots(view.sparkSession, f"{out}/state", f"{out}/index")
    return query


def publish_stats_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every five minutes of arrival time, each touched hour's cumulative stats appended to the index."""
    out = fresh_dir(spark, "publish_snapshots")
    run_snapshots(_commit_stream(spark, tables_dir), out)
    return SS.read_snapshots(spark, f"{out}/index")


def _enrich(spark: SparkSession, tables_dir: str, out: str, trigger: dict | None = None):
    use_utc(spark)
    view = commit_view(read_table_stream(spark, tables_dir, "commits"))
    pushes = minimize_pushes(read_table_stream(spark, tables_dir, "pushes"))
    stream = ES.tagged_stream(view, pushes)
    sink = ES.EnrichSink(f"{out}/state", out)
    query = run(stream.writeStream.foreachBatch(sink), f"{out}/_checkpoint", trigger)
    if not trigger:
        sink.flush(spark)
    return query


def stream_enrich_commits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Commits attributed to pushes from two streams, each commit answered once on arrival."""
    out = fresh_dir(spark, "stream_enrich")
    _enrich(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/topic=enriched_commit").select(
        "seq", "sha", "repo", "match_rule", "push_id", "push_date", "pushed_from_web"
    )


def stream_enrichment_counters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Attribution counters summed over all micro-batches of the enrichment stream."""
    out = fresh_dir(spark, "stream_enrich")
    _enrich(spark, tables_dir, out)
    return spark.read.parquet(f"{out}/counters").agg(
        F.coalesce(F.sum("commits_with_push"), F.lit(0)).cast("long").alias("commits_with_push"),
        F.coalesce(F.sum("commits_without_push"), F.lit(0)).cast("long").alias("commits_without_push"),
    )


def run_feed_outputs(feed: DataFrame, out: str, trigger: dict | None = None):
    sink = FS.FeedOutputsSink(out)
    query = run(feed.writeStream.foreachBatch(sink), f"{out}/_checkpoint", trigger)
    if not trigger:
        sink.flush(feed.sparkSession)
    return query


def enrich_and_stats_from_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The attribution entry point end to end: the feed decoded once per micro-batch feeds the
    mirror, the enriched-commit topic with its counters, and the stats-snapshot index.
    Returns the enriched commits."""
    out = fresh_dir(spark, "enrich_and_stats")
    run_feed_outputs(_feed_stream(spark, tables_dir), out)
    return spark.read.parquet(f"{out}/topics/topic=enriched_commit").select(
        "seq", "sha", "repo", "match_rule", "push_id", "push_date", "pushed_from_web"
    )
