"""Streams over several micro-batches, stopped and resumed from their checkpoints, end equal to batch.

The tables are cut into seq-ordered chunk files; each trigger takes one file of
each source, and the query is stopped after half of the files and started again.
"""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import time

import pytest
from pyspark.sql import functions as F

from pushtrail.operators import attribution as A
from pushtrail.operators import feed as FD
from pushtrail.operators import stats as S
from pushtrail.operators.stats import commit_view
from pushtrail.functions import repo_key
from pushtrail.plans.streams import run_event_lag, run_feed_outputs, run_mirror, run_snapshots, run_store_stream
from pushtrail.sinks import documents as D
from pushtrail.sinks import topics as TP
from pushtrail.sinks import versioned as V
from pushtrail.sources.tables import ingest_records, read_table, read_table_stream, table_path
from pushtrail.streaming import enrich_stream as ES
from pushtrail.streaming import feed_streams as FSS
from pushtrail.streaming import stats_streams as SS
from pushtrail.streaming.runner import run
from tests.oracle import spark_rows

CHUNKS = 4


@pytest.fixture(scope="module")
def source(spark, data_root):
    return os.path.join(data_root, "sf0.01")


def bounds(spark, source):
    seqs = read_table(spark, source, "commits").select("seq").unionByName(read_table(spark, source, "pushes").select("seq"))
    lo, hi = seqs.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // CHUNKS + 1
    return [(lo + i * step, lo + (i + 1) * step) for i in range(CHUNKS)]


def add_chunks(spark, source, target, names, parts):
    for lo, hi in parts:
        for name in names:
            rows = read_table(spark, source, name).where((F.col("seq") >= lo) & (F.col("seq") < hi))
            rows.coalesce(1).write.mode("append").parquet(table_path(target, name))
        time.sleep(0.05)


def staged(spark, source, names):
    target = tempfile.mkdtemp(prefix="chunks-")
    parts = bounds(spark, source)
    add_chunks(spark, source, target, names, parts[: CHUNKS // 2])
    return target, parts[CHUNKS // 2 :]


def test_enrichment_resumes_and_takes_files_in_any_order(spark, source):
    # The pushes of a time are read after its commits, and each source's files in another order than they arrived.
    target, parts = tempfile.mkdtemp(prefix="chunks-"), bounds(spark, source)
    out = tempfile.mkdtemp(prefix="enrich-")
    arrival = F.unix_micros("arrival_ts")
    low, high = read_table(spark, source, "commits").agg(F.min(arrival), F.max(arrival)).first()
    sink = ES.EnrichSink(f"{out}/state", out, disorder=dt.timedelta(microseconds=(high - low) // 2))

    def once():
        view = commit_view(read_table_stream(spark, target, "commits", max_files_per_trigger=1))
        pushes = A.minimize_pushes(read_table_stream(spark, target, "pushes", max_files_per_trigger=1))
        run(ES.tagged_stream(view, pushes).writeStream.foreachBatch(sink), f"{out}/_checkpoint")

    add_chunks(spark, source, target, ["commits"], [parts[1], parts[0]])
    add_chunks(spark, source, target, ["pushes"], [parts[0], parts[2]])
    once()
    add_chunks(spark, source, target, ["commits"], [parts[2], parts[3]])
    add_chunks(spark, source, target, ["pushes"], [parts[1], parts[3]])
    once()
    assert spark.read.parquet(f"{out}/topic=enriched_commit").where("batch >= 0").count() > 0
    sink.flush(spark)
    sink.flush(spark)
    got = spark.read.parquet(f"{out}/topic=enriched_commit").drop("batch")
    want = A.enrich_commits(commit_view(read_table(spark, source, "commits")), A.minimize_pushes(read_table(spark, source, "pushes")))
    assert spark_rows(got) == spark_rows(want)
    totals = spark.read.parquet(f"{out}/counters").agg(F.sum("commits_with_push"), F.sum("commits_without_push")).first()
    want_totals = A.enrichment_counters(want).first()
    assert tuple(totals) == tuple(want_totals)


def test_stats_store_resumes(spark, source):
    target, rest = staged(spark, source, ["commits"])
    out = tempfile.mkdtemp(prefix="store-")
    D.init_store(read_table(spark, source, "stats_store"), f"{out}/store")

    def once():
        run_store_stream(commit_view(read_table_stream(spark, target, "commits", max_files_per_trigger=1)), out)

    once()
    add_chunks(spark, source, target, ["commits"], rest)
    once()
    got = D.read_store(spark, f"{out}/store").drop("updated_at")
    hourly = S.hourly_commit_stats(commit_view(read_table(spark, source, "commits")))
    check = tempfile.mkdtemp(prefix="store-check-")
    D.init_store(read_table(spark, source, "stats_store"), check)
    D.upsert_store(hourly, check)
    assert spark_rows(got) == spark_rows(D.read_store(spark, check).drop("updated_at"))
    processed = SS.processed_total(spark, f"{out}/flat").first()[0]
    assert processed == read_table(spark, source, "commits").count()


def test_running_stats_resume(spark, source):
    target, rest = staged(spark, source, ["commits"])
    out = tempfile.mkdtemp(prefix="running-")

    def once():
        view = commit_view(read_table_stream(spark, target, "commits", max_files_per_trigger=1))
        run(view.writeStream.foreachBatch(SS.running_sink(f"{out}/state", f"{out}/running")), f"{out}/_checkpoint")

    once()
    add_chunks(spark, source, target, ["commits"], rest)
    once()
    want = S.running_commit_stats(commit_view(read_table(spark, source, "commits")))
    assert spark_rows(spark.read.parquet(f"{out}/running").drop("batch")) == spark_rows(want)


def test_snapshots_resume(spark, source):
    target, rest = staged(spark, source, ["commits"])
    out = tempfile.mkdtemp(prefix="snapshots-")
    view = lambda: commit_view(read_table_stream(spark, target, "commits", max_files_per_trigger=1))
    run(view().writeStream.foreachBatch(SS.snapshot_sink(f"{out}/state", f"{out}/index")), f"{out}/_checkpoint")
    add_chunks(spark, source, target, ["commits"], rest)
    run_snapshots(view(), out)
    got = D.read_index(spark, f"{out}/index").select("window_end", "date", "totalCommits", "filesEdited")
    want = S.stats_snapshots(commit_view(read_table(spark, source, "commits")))
    assert spark_rows(got) == spark_rows(want)


def test_snapshots_of_files_read_out_of_order(spark, source):
    view = commit_view(read_table(spark, source, "commits"))
    out = tempfile.mkdtemp(prefix="late-snapshots-")
    sink = SS.snapshot_sink(f"{out}/state", f"{out}/index")
    parts = bounds(spark, source)
    for batch_id, part in enumerate([2, 0, 3, 1]):
        lo, hi = parts[part]
        sink(view.where((F.col("seq") >= lo) & (F.col("seq") < hi)), batch_id)
    SS.flush_snapshots(spark, f"{out}/state", f"{out}/index")
    assert spark_rows(SS.read_snapshots(spark, f"{out}/index")) == spark_rows(S.stats_snapshots(view))


def test_mirror_resumes(spark, source):
    target = tempfile.mkdtemp(prefix="feed-")
    feed = read_table(spark, source, "feed_records")
    lo, hi = feed.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // CHUNKS + 1
    parts = [(lo + i * step, lo + (i + 1) * step) for i in range(CHUNKS)]
    add_chunks(spark, source, target, ["feed_records"], parts[:2])
    out = tempfile.mkdtemp(prefix="mirror-")
    stream = lambda: ingest_records(spark, table_path(target, "feed_records"), stream=True, options={"maxFilesPerTrigger": 1})
    run_mirror(stream(), out)
    add_chunks(spark, source, target, ["feed_records"], parts[2:])
    run_mirror(stream(), out)
    got = TP.read_mirror(spark, f"{out}/mirror").select("seq", "route", "status", "reason")
    want = FD.mirror_status(FD.classify(ingest_records(spark, table_path(source, "feed_records"))))
    assert spark_rows(got) == spark_rows(want)


def test_replayed_batches_change_nothing(spark, source):
    view = commit_view(read_table(spark, source, "commits"))
    out = tempfile.mkdtemp(prefix="replay-")
    snapshot = SS.snapshot_sink(f"{out}/state", f"{out}/index")
    snapshot(view, 0)
    first = spark_rows(D.read_index(spark, f"{out}/index"))
    snapshot(view, 0)
    assert spark_rows(D.read_index(spark, f"{out}/index")) == first

    store = SS.store_sink(f"{out}/flat", f"{out}/store")
    rows = SS.stats_aggregate(view)
    store(rows, 0)
    once = spark_rows(D.read_store(spark, f"{out}/store").drop("updated_at"))
    store(rows, 0)
    assert spark_rows(D.read_store(spark, f"{out}/store").drop("updated_at")) == once
    assert SS.processed_total(spark, f"{out}/flat").first()[0] == read_table(spark, source, "commits").count()


def test_replayed_enrichment_batch_changes_nothing(spark, source):
    view = commit_view(read_table(spark, source, "commits"))
    pushes = A.minimize_pushes(read_table(spark, source, "pushes"))
    batch = ES.tagged_stream(view, pushes)
    out = tempfile.mkdtemp(prefix="replay-enrich-")
    sink = ES.EnrichSink(f"{out}/state", out)
    sink(batch, 0)
    first = spark_rows(spark.read.parquet(f"{out}/topic=enriched_commit")), spark_rows(spark.read.parquet(f"{out}/counters"))
    sink(batch, 0)
    again = spark_rows(spark.read.parquet(f"{out}/topic=enriched_commit")), spark_rows(spark.read.parquet(f"{out}/counters"))
    assert first == again


def test_feed_outputs_resume(spark, source):
    target = tempfile.mkdtemp(prefix="feed-outputs-")
    feed = read_table(spark, source, "feed_records")
    lo, hi = feed.agg(F.min("seq"), F.max("seq")).first()
    step = (hi - lo) // CHUNKS + 1
    parts = [(lo + i * step, lo + (i + 1) * step) for i in range(CHUNKS)]
    add_chunks(spark, source, target, ["feed_records"], parts[:2])
    out = tempfile.mkdtemp(prefix="outputs-")
    stream = lambda: ingest_records(spark, table_path(target, "feed_records"), stream=True, options={"maxFilesPerTrigger": 1})
    run(stream().writeStream.foreachBatch(FSS.FeedOutputsSink(out)), f"{out}/_checkpoint")
    add_chunks(spark, source, target, ["feed_records"], parts[2:])
    run_feed_outputs(stream(), out)

    classified = FD.classify(ingest_records(spark, table_path(source, "feed_records")))
    commits = FD.decoded_commits(classified).withColumn("repo", repo_key("url"))
    pushes = FD.decoded_pushes(classified)
    enriched = spark.read.parquet(f"{out}/topics/topic=enriched_commit").drop("batch")
    assert spark_rows(enriched) == spark_rows(A.enrich_commits(commits, pushes))
    index = D.read_index(spark, f"{out}/index").select("window_end", "date", "totalCommits", "filesEdited")
    assert spark_rows(index) == spark_rows(S.stats_snapshots(commits))
    mirror = spark.read.parquet(f"{out}/mirror").select("seq", "route", "status", "reason")
    assert spark_rows(mirror) == spark_rows(FD.mirror_status(classified))


def test_event_lags_resume(spark, source):
    target, out = tempfile.mkdtemp(prefix="lags-"), tempfile.mkdtemp(prefix="lag-state-")
    feed = read_table(spark, source, "feed_records")
    low, middle, high = feed.agg(F.min("seq"), F.percentile_approx("seq", 0.5), F.max("seq")).first()
    stream = lambda: ingest_records(spark, table_path(target, "feed_records"), stream=True, options={"maxFilesPerTrigger": 1})
    # The later half is read first.
    for part in [(middle, high + 1), (low, middle)]:
        add_chunks(spark, source, target, ["feed_records"], [part])
        run_event_lag(stream(), out)
    found = V.read_latest(spark, f"{out}/lags")
    assert spark_rows(found) == spark_rows(FD.lags_by_route(FD.event_lags(FD.classify(feed))))
