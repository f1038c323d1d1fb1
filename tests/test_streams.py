"""Streaming jobs end equal to their batch counterparts."""

from __future__ import annotations

import os

import pytest

from pushtrail.plans import attribution, documents, feed, stats, streams
from tests.oracle import spark_rows

PAIRS = [
    ("stream_mirror_feed", feed.mirror_feed),
    ("stream_dead_letters", feed.dead_letters),
    ("stream_feed_volume", feed.feed_volume_hourly),
    ("stream_hourly_stats", stats.hourly_commit_stats),
    ("stream_running_commit_stats", stats.running_commit_stats),
    ("publish_stats_snapshots", stats.stats_snapshots),
    ("stream_enrich_commits", attribution.enrich_commits),
    ("stream_enrichment_counters", attribution.enrichment_counters),
]


@pytest.mark.parametrize("name,batch_job", PAIRS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_equals_batch(spark, data_root, name, batch_job, folder):
    tables = os.path.join(data_root, folder)
    got = getattr(streams, name)(spark, tables)
    want = batch_job(spark, tables)
    assert spark_rows(got.select(*want.columns)) == spark_rows(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_stream_upsert_equals_batch(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = streams.stream_upsert_stats(spark, tables).drop("updated_at")
    want = documents.upsert_stats(spark, tables).drop("updated_at")
    assert spark_rows(got) == spark_rows(want)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_feed_outputs_stream_equals_batch(spark, data_root, folder):
    tables = os.path.join(data_root, folder)
    got = streams.enrich_and_stats_from_feed(spark, tables)
    want = feed.enrich_commits_from_feed(spark, tables)
    assert spark_rows(got) == spark_rows(want)
