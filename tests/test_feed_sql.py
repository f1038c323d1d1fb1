"""Feed jobs agree with their SQL statements on the test tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from pushtrail.operators import feed as FD
from pushtrail.plans import feed as jobs

NAMES = [
    "ingest_records",
    "route_records",
    "decode_commits",
    "decode_pushes",
    "decode_events",
    "dead_letters",
    "mirror_feed",
    "publish_topics",
    "duplicate_feed_records",
    "feed_volume_hourly",
    "reject_summary",
    "feed_event_lag",
    "issue_and_pull_request_states",
    "enrich_commits_from_feed",
    "hourly_stats_from_feed",
    "enrich_and_stats_from_feed",
]

# Event payloads are compared as JSON values, not as text.
JSON_TEXT = {"decode_events"}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_feed_jobs_equal_table_jobs_on_decoded_rows(spark, data_root, folder):
    """From the feed: one row per decoded commit, stats over decoded commits."""
    tables = os.path.join(data_root, folder)
    decoded = jobs.decode_commits(spark, tables)
    enriched = jobs.enrich_commits_from_feed(spark, tables)
    assert enriched.count() == decoded.count()
    assert sorted(r[0] for r in enriched.select("seq").collect()) == sorted(r[0] for r in decoded.select("seq").collect())
    both = jobs.enrich_and_stats_from_feed(spark, tables)
    assert sorted(map(tuple, both.collect())) == sorted(map(tuple, enriched.collect()))
    hourly = jobs.hourly_stats_from_feed(spark, tables)
    total = hourly.agg({"totalCommits": "sum"}).first()[0]
    assert total == decoded.where("committer_date IS NOT NULL").count()


def test_states_do_not_depend_on_the_order_of_events(spark, data_root):
    feed = jobs.feed(spark, os.path.join(data_root, "sf0.01"))
    states = FD.issue_and_pull_request_states(FD.classify(feed))
    shuffled = FD.issue_and_pull_request_states(FD.classify(feed.repartition(7).orderBy(F.hash("body"))))
    assert states.count() > 0 and sorted(map(tuple, states.collect()), key=str) == sorted(map(tuple, shuffled.collect()), key=str)


def test_text_after_a_body_makes_it_malformed(spark):
    # Invented bodies that close their brackets early.
    event = '{"id": "1", "type": "WatchEvent", "created_at": "2026-03-02T00:00:00Z"}'
    bodies = [event, event + "] xyz", event + '],[{"a":1}', event + "} xyz", event + ', "w": 1', event + "]} xyz", event + " "]
    rows = [(n, None, "evt.watch.insert", body) for n, body in enumerate(bodies)]
    found = FD.classify(spark.createDataFrame(rows, "seq long, arrival_ts timestamp, routing_key string, body string")).orderBy("seq")
    assert [row["reason"] for row in found.select("reason").collect()] == [None, *["malformed"] * 5, None]
