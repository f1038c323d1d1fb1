"""Declared schemas of the records the jobs read and write.

Schemas are fixed, never inferred: the feed envelope, the stats documents and the
typed records the decoders produce.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Raw feed envelope: one record as delivered, with its delivery position and time.
FEED_SCHEMA = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("arrival_ts", T.TimestampType(), False),
        T.StructField("routing_key", T.StringType(), True),
        T.StructField("body", T.StringType(), True),
    ]
)

# One file extension inside an hour's stats.
EXTENSION_STATS = T.StructType(
    [
        T.StructField("name", T.StringType(), True),
        T.StructField("additions", T.LongType(), True),
        T.StructField("deletions", T.LongType(), True),
        T.StructField("added", T.LongType(), True),
        T.StructField("removed", T.LongType(), True),
        T.StructField("modified", T.LongType(), True),
    ]
)

COMMIT_STATS = T.StructType(
    [
        T.StructField("totalCommits", T.LongType(), True),
        T.StructField("filesEdited", T.ArrayType(EXTENSION_STATS, True), True),
    ]
)

# The five summed counters of an extension, in document order.
COUNTERS = ["additions", "deletions", "added", "removed", "modified"]

# Files of a decoded commit, in body order.
DECODED_FILE = T.StructType(
    [
        T.StructField("filename", T.StringType(), True),
        T.StructField("status", T.StringType(), True),
        T.StructField("additions", T.LongType(), True),
        T.StructField("deletions", T.LongType(), True),
    ]
)

# Attribution result of one commit row.
ENRICHED_COMMIT = T.StructType(
    [
        T.StructField("seq", T.LongType(), False),
        T.StructField("sha", T.StringType(), True),
        T.StructField("repo", T.StringType(), True),
        T.StructField("match_rule", T.StringType(), False),
        T.StructField("push_id", T.LongType(), True),
        T.StructField("push_date", T.TimestampType(), True),
        T.StructField("pushed_from_web", T.BooleanType(), True),
    ]
)
