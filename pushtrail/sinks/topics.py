"""Writers for the mirrored feed and the per-route topics.

The mirror is written in a single pass over the feed: one table partitioned by
``status`` and ``route`` whose rows carry the typed columns of their route in a
struct (``commit``, ``push`` or ``event``).  Each route's typed table is then a
partition-pruned read of that folder, so no route costs another scan of the feed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.operators import feed as FD

MIRROR_COMPRESSION = "zstd"
TOPIC_COMPRESSION = "gzip"


def mirror_rows(classified: DataFrame) -> DataFrame:
    """Every classified record with its route's typed columns in one struct column."""
    decoded = F.col("status") == "decoded"
    route = F.col("route")
    return classified.select(
        "seq",
        "arrival_ts",
        "routing_key",
        "route",
        "status",
        "reason",
        "body",
        F.when(decoded & (route == FD.COMMIT_ROUTE), F.struct(*FD.commit_columns())).alias("commit"),
        F.when(decoded & (route == FD.PUSH_ROUTE), F.struct(*FD.push_columns())).alias("push"),
        F.when(decoded & route.isin(*FD.OTHER_EVENT_ROUTES), F.struct(*FD.event_columns())).alias("event"),
    )


def write_mirror(classified: DataFrame, path: str, mode: str = "append") -> None:
    """Write the mirror once, partitioned by status and route."""
    (
        mirror_rows(classified)
        .write.mode(mode)
        .option("compression", MIRROR_COMPRESSION)
        .partitionBy("status", "route")
        .parquet(path)
    )


def read_mirror(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def read_route(spark: SparkSession, path: str, route: str) -> DataFrame:
    """The typed table of one route (partition pruned)."""
    m = read_mirror(spark, path).where((F.col("status") == "decoded") & (F.col("route") == route))
    if route == FD.COMMIT_ROUTE:
        return m.select("seq", "arrival_ts", "commit.*", "body")
    if route == FD.PUSH_ROUTE:
        return m.select("seq", "arrival_ts", "push.*", "body")
    return m.select("seq", "route", "event.*")


def read_dead_letters(spark: SparkSession, path: str) -> DataFrame:
    return read_mirror(spark, path).where(F.col("status") == "rejected").select(
        "seq", "routing_key", "route", "reason", "body"
    )


def read_unrouted(spark: SparkSession, path: str) -> DataFrame:
    return read_mirror(spark, path).where(F.col("status") == "unrouted").select(
        "seq", "arrival_ts", "routing_key", "body"
    )


def write_topics(classified: DataFrame, path: str, mode: str = "append") -> None:
    """Accepted records as (topic, key, value), compressed, one folder per topic."""
    (
        FD.topic_rows(classified)
        .write.mode(mode)
        .option("compression", TOPIC_COMPRESSION)
        .partitionBy("topic")
        .parquet(path)
    )


def read_topic(spark: SparkSession, path: str, topic: str | None = None, stream: bool = False) -> DataFrame:
    """Published topic rows, one topic alone or all, as batch or stream."""
    if stream:
        schema = spark.read.parquet(path).schema
        df = spark.readStream.schema(schema).parquet(path)
    else:
        df = spark.read.parquet(path)
    return df.where(F.col("topic") == topic) if topic else df
