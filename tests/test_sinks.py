"""Sink behaviours: a topic read alone as a stream, and caller write options on the index."""

from __future__ import annotations

import glob
import json
import os
import tempfile

from pushtrail.operators import feed as FD
from pushtrail.operators import stats as S
from pushtrail.operators.stats import commit_view
from pushtrail.plans.analytics import triage_write_failures
from pushtrail.plans.documents import append_stats_documents
from pushtrail.sinks import documents as D
from pushtrail.sinks import topics as TP
from pushtrail.sources.tables import ingest_records, read_table, table_path
from pushtrail.streaming.runner import run
from tests.oracle import spark_rows


def test_topic_reads_alone_as_batch_and_stream(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    path = tempfile.mkdtemp(prefix="topics-") + "/topics"
    classified = FD.classify(ingest_records(spark, table_path(tables, "feed_records")))
    TP.write_topics(classified, path)
    assert glob.glob(f"{path}/topic=push/*.gz.parquet")
    batch = TP.read_topic(spark, path, "push")
    out = tempfile.mkdtemp(prefix="topic-stream-")
    run(TP.read_topic(spark, path, "push", stream=True).writeStream.format("parquet"), f"{out}/_cp", path=f"{out}/rows")
    streamed = spark.read.parquet(f"{out}/rows")
    assert spark_rows(streamed.select("topic", "key", "value")) == spark_rows(batch.select("topic", "key", "value"))
    assert spark_rows(batch.select("topic", "key", "value")) == spark_rows(
        FD.topic_rows(classified).where("topic = 'push'")
    )


def test_index_honours_caller_options(spark, data_root):
    tables = os.path.join(data_root, "sf0.001")
    docs = S.to_documents(S.hourly_commit_stats(commit_view(read_table(spark, tables, "commits"))))
    root = tempfile.mkdtemp(prefix="index-")
    path = D.append_documents(docs, root, batch_id=7, index_name="stats_archive", fmt="json",
                              options={"compression": "gzip"})
    assert path.endswith("index=stats_archive/batch=7")
    assert glob.glob(f"{path}/*.json.gz")
    back = D.read_index(spark, root, "stats_archive", fmt="json").select("date", "doc")
    assert spark_rows(back) == spark_rows(docs)
    for row in back.limit(3).collect():
        assert json.loads(row["doc"])["date"].endswith(":00:00Z")
    D.append_documents(docs, root, batch_id=7, index_name="stats_archive", fmt="json", options={"compression": "gzip"})
    assert D.read_index(spark, root, "stats_archive", fmt="json").count() == docs.count()


def test_failed_index_write_is_recorded(spark, data_root):
    import pytest

    tables = os.path.join(data_root, "sf0.001")
    docs = S.to_documents(S.hourly_commit_stats(commit_view(read_table(spark, tables, "commits"))))
    root = tempfile.mkdtemp(prefix="index-fail-")
    # An unknown writer format makes every attempt fail; its cause is not worth a retry.
    with pytest.raises(Exception):
        D.append_documents(docs, root, batch_id=3, fmt="no_such_format", results_path=f"{root}/_write_results")
    failures = spark.read.parquet(f"{root}/_write_results")
    assert failures.count() == docs.count()
    assert failures.select("attempt").distinct().collect()[0][0] == 1
    assert all(len(r["causes"]) > 0 for r in failures.select("causes").collect())


def test_runs_append_to_one_index(spark, data_root):
    tables, root = os.path.join(data_root, "sf0.001"), tempfile.mkdtemp(prefix="index-runs-")
    first = append_stats_documents(spark, tables, root)
    append_stats_documents(spark, tables, root)
    append_stats_documents(spark, tables, root, batch_id=1)  # the second run, repeated
    assert D.read_index(spark, root).count() == 2 * first.count() > 0


def test_failed_writes_are_kept(spark, data_root):
    tables, rejects = os.path.join(data_root, "sf0.01"), tempfile.mkdtemp(prefix="rejects-") + "/table"
    failed = triage_write_failures(spark, tables, rejects).where("outcome <> 'ok'")
    kept = spark.read.parquet(rejects)
    assert spark_rows(kept.select("seq")) == spark_rows(failed.select("seq"))
    assert kept.where("action = 'retry' and attempt >= 5").isEmpty()
