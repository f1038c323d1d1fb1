"""The raw feed as a stream: mirror, quarantine and volume counters kept current.

The mirror and the reject table use the built-in file sink, which commits each
micro-batch exactly once through its own log, so a restart neither loses nor
repeats rows.  Feed volume is a built-in streaming aggregation in update mode
whose changed rows replace their keys in a versioned table per batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.functions import repo_key
from pushtrail.operators import feed as FD
from pushtrail.session import checkpoint_root
from pushtrail.sinks import topics as TP
from pushtrail.sinks import versioned as V
from pushtrail.streaming import enrich_stream as ES
from pushtrail.streaming import stats_streams as SS


def mirror_stream(feed: DataFrame) -> DataFrame:
    """Every record of the feed stream routed, decoded into its route's struct, or quarantined."""
    return TP.mirror_rows(FD.classify(feed))


def dead_letter_stream(feed: DataFrame) -> DataFrame:
    return FD.dead_letters(FD.classify(feed))


def volume_stream(feed: DataFrame) -> DataFrame:
    """Per (arrival hour, route): records, decoded and rejected, as running totals."""
    c = FD.classify(feed)
    return c.groupBy(F.date_trunc("hour", "arrival_ts").alias("hour"), "route").agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(F.col("status") == "decoded").cast("long").alias("decoded"),
        F.count_if(F.col("status") == "rejected").cast("long").alias("rejected"),
    )


def lag_stream(feed: DataFrame) -> DataFrame:
    """Per route, the lags from creation to arrival so far; late records count like others."""
    return FD.lags_by_route(FD.event_lags(FD.classify(feed)))


def totals_sink(table_path: str, keys: list[str]):
    """foreachBatch sink: changed totals replace those of their keys."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        V.replace_by_key(batch.sparkSession, table_path, batch, keys, version=batch_id)

    return sink


class FeedOutputsSink:
    """foreachBatch sink: decode a feed micro-batch once and feed every output from it.

    The batch is classified and written to the mirror (typed routes, rejects,
    unrouted) under its batch id; its decoded commits and pushes go to the
    attribution step (enriched commits and counters) and its decoded commits to
    the five-minute snapshot step.  Every write is keyed by the batch id, so a
    replayed batch rewrites the same rows.
    """

    def __init__(self, out_dir: str) -> None:
        self.out_dir = out_dir
        self.enrich = ES.EnrichSink(f"{out_dir}/state/enrich", f"{out_dir}/topics")
        self.snapshots = SS.snapshot_sink(f"{out_dir}/state/snapshots", f"{out_dir}/index")

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        checkpoint_root(batch.sparkSession)
        classified = FD.classify(batch).checkpoint()
        mirror = f"{self.out_dir}/mirror/batch={batch_id}"
        TP.mirror_rows(classified).write.mode("overwrite").partitionBy("status", "route").parquet(mirror)
        commits = FD.decoded_commits(classified).withColumn("repo", repo_key("url"))
        self.enrich(ES.tagged_stream(commits, FD.decoded_pushes(classified)), batch_id)
        self.snapshots(commits, batch_id)

    def flush(self, spark: SparkSession) -> None:
        """Publish what waits for later records, once a bounded run has read everything."""
        self.enrich.flush(spark)
        SS.flush_snapshots(spark, f"{self.out_dir}/state/snapshots", f"{self.out_dir}/index")
