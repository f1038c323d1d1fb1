"""Hourly stats kept current from the commit stream.

``stats_store_stream``: one built-in streaming aggregation by (hour, extension)
in update mode, with no watermark, so a commit of any age still updates its
hour.  Update mode emits only the changed (hour, extension) rows, so each
micro-batch replaces them in a flat table and rebuilds every touched hour whole
from it before upserting the hour's document; unchanged extensions of earlier
batches are kept.  Every write is versioned by batch id, so a replayed batch
rewrites the same versions.

``running_sink``: after every commit, its hour's cumulative stats.  Each
micro-batch runs the batch scan over its commits, seeded with the hour totals
of earlier batches; the output per commit is the whole cumulative record,
which is the result itself.

``snapshot_sink``: every five minutes of arrival time, each touched hour's
cumulative stats appended as a document.  A window is published once a record
arriving at or after its end has been seen.  Files may be read out of order: a
commit of a window already published corrects it and the hour's later windows by
new documents, and readers take the newest document of each window and hour.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.functions import hour_key
from pushtrail.operators import stats as S
from pushtrail.schemas import COUNTERS
from pushtrail.sinks import documents as D
from pushtrail.session import checkpoint_root
from pushtrail.sinks import versioned as V

FLAT_KEYS = ["date", "is_elem", "name"]


def flat_changes(view: DataFrame, extra: dict | None = None) -> DataFrame:
    """Commit rows as (hour, is_elem, extension, commit marker, counters); undated commits keep a null hour.

    ``extra`` maps further output names to columns of the commit row.
    """
    extra = extra or {}
    rows = view.select(
        hour_key("committer_date").alias("date"),
        *[c.alias(n) for n, c in extra.items()],
        F.posexplode_outer("files").alias("pos", "f"),
    )
    c = S.change_struct(F.col("f"))
    return rows.select(
        "date",
        *extra.keys(),
        F.col("pos").isNotNull().alias("is_elem"),
        F.when(F.col("pos").isNotNull(), c["name"]).alias("name"),
        F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, 1).otherwise(0).alias("one"),
        *[c[k].alias(k) for k in COUNTERS],
    )


def stats_aggregate(view: DataFrame) -> DataFrame:
    """Streaming (hour, extension) totals; emitted rows carry their full running values."""
    return flat_changes(view).groupBy(*FLAT_KEYS).agg(
        F.sum("one").alias("commits"), *[F.sum(k).alias(k) for k in COUNTERS]
    )


def hours_from_flat(flat: DataFrame, touched: DataFrame) -> DataFrame:
    """Whole stats records of the touched hours, from the flat totals."""
    return S._nest(flat.join(touched, "date", "left_semi"), ["date"]).select(*S.STATS_COLUMNS)


def store_sink(flat_path: str, store_path: str):
    """foreachBatch sink: replace changed (hour, extension) totals, then upsert the touched hours whole."""

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        V.replace_by_key(spark, flat_path, batch, FLAT_KEYS, version=batch_id)
        flat = V.read_latest(spark, flat_path)
        touched = batch.where(F.col("date").isNotNull()).select("date").distinct()
        D.upsert_store(hours_from_flat(flat, touched), store_path, version=batch_id + 1)

    return sink


def processed_total(spark: SparkSession, flat_path: str) -> DataFrame:
    """total_commits_processed: every commit row the stream took, undated ones included."""
    flat = V.read_latest(spark, flat_path)
    return flat.agg(F.coalesce(F.sum("commits"), F.lit(0)).cast("long").alias("total_commits_processed"))


def running_sink(state_dir: str, out_dir: str):
    """foreachBatch sink: after each commit of the batch, its hour's cumulative stats.

    The batch's commits are scanned in seq order with ``cumulative_snapshots``,
    seeded per hour with the totals of all earlier batches (a starting point
    before every seq).  The new totals are written as version ``batch_id`` and
    the rows under the batch id; a replay reads the totals before its id and
    rewrites both the same way.
    """
    totals_path = f"{state_dir}/totals"

    def sink(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        totals = V.read_before(spark, totals_path, batch_id, TOTALS_STATE)
        dated = batch.where(F.col("committer_date").isNotNull())
        fresh = flat_changes(dated, {"at": F.col("seq"), "arrival": F.unix_micros("arrival_ts")})
        start = F.lit(-(2**63)).cast("long")
        seeded = totals.select(start.alias("at"), start.alias("arrival"), *TOTALS_STATE_COLS).unionByName(
            fresh.select("at", "arrival", "date", "is_elem", "name", F.col("one").alias("commits"), *COUNTERS)
        ).checkpoint()
        points = seeded.groupBy("date", "at").agg(F.sum("commits").alias("commits"), F.max("arrival").alias("arrival"))
        deltas = seeded.where("is_elem").groupBy("date", "at", "name").agg(*[F.sum(k).alias(k) for k in COUNTERS])
        snaps = S.cumulative_snapshots(points, deltas, "at").where(F.col("at") > start)
        snaps.select(F.col("at").alias("seq"), *S.STATS_COLUMNS).write.mode("overwrite").parquet(
            f"{out_dir}/batch={batch_id}"
        )
        new_totals = seeded.groupBy(*TOTAL_KEYS).agg(F.sum("commits").alias("commits"), *[F.sum(k).alias(k) for k in COUNTERS])
        V.write_version(new_totals.select(*TOTALS_STATE_COLS), totals_path, batch_id)

    return sink


TOTAL_KEYS = ["date", "is_elem", "name"]
TOTALS_STATE = (
    "date string, is_elem boolean, name string, commits bigint, additions bigint, deletions bigint, "
    "added bigint, removed bigint, modified bigint"
)
TOTALS_STATE_COLS = [*TOTAL_KEYS, "commits", *COUNTERS]
WINDOW_SUMS = f"window_end timestamp, {TOTALS_STATE}, seen bigint, v bigint"


def window_sums(commits: DataFrame, minutes: int = 5) -> DataFrame:
    """Sums per (window of arrival, hour, extension), with the latest arrival in each in microseconds."""
    dated = commits.where(F.col("committer_date").isNotNull())
    extra = {"window_end": S.window_end(F.col("arrival_ts"), minutes), "arrival": F.unix_micros("arrival_ts")}
    return flat_changes(dated, extra).groupBy("window_end", *TOTAL_KEYS).agg(
        F.sum("one").alias("commits"), *[F.sum(k).alias(k) for k in COUNTERS], F.max("arrival").alias("seen")
    )


def _publish(spark: SparkSession, state_dir: str, index_root: str, batch_id: int, flush: bool = False) -> None:
    """Append the snapshots that batch ``batch_id`` closes or changes; with ``flush`` also those still open.

    The state is one small table of window sums per batch.  For each hour, sums before
    its first window to publish are merged into one starting point.  All depends on
    the batches up to ``batch_id`` alone, so a replay writes the same documents.
    """
    checkpoint_root(spark)
    sums = spark.read.schema(WINDOW_SUMS).parquet(f"{state_dir}/windows").where(F.col("v") <= batch_id)
    seen = sums.agg(F.max("seen").alias("now"), F.max(F.when(F.col("v") < batch_id, F.col("seen"))).alias("before")).first()
    end = F.unix_micros("window_end")
    closed = sums if flush else sums.where(end <= F.lit(seen["now"]))
    due = F.col("v") == batch_id
    due = due | (end > F.lit(seen["before"])) if seen["before"] is not None else F.lit(True)
    first = closed.where(due).groupBy("date").agg(F.min("window_end").alias("first"))
    start = F.lit(0).cast("timestamp")
    at = F.when(F.col("window_end") < F.col("first"), start).otherwise(F.col("window_end")).alias("at")
    rows = closed.join(first, "date").groupBy(at, *TOTAL_KEYS).agg(
        F.sum("commits").alias("commits"), *[F.sum(k).alias(k) for k in COUNTERS]
    ).checkpoint()
    points = rows.groupBy("date", "at").agg(F.sum("commits").alias("commits")).withColumn("arrival", F.unix_micros("at"))
    deltas = rows.where("is_elem").select("date", "at", "name", *COUNTERS)
    snaps = S.cumulative_snapshots(points, deltas, "at", S.SNAPSHOT_CHUNK_US).where(F.col("at") > start)
    docs = snaps.select(
        F.col("at").alias("window_end"),
        *S.STATS_COLUMNS,
        S.document(F.col("date"), F.col("totalCommits"), F.col("filesEdited")).alias("doc"),
    )
    D.append_documents(docs, index_root, batch_id, results_path=f"{index_root}/_write_results")


def snapshot_sink(state_dir: str, index_root: str, minutes: int = 5):
    """foreachBatch sink for commits: append documents for every window that has closed or changed."""

    def sink(commits: DataFrame, batch_id: int) -> None:
        V.write_version(window_sums(commits, minutes), f"{state_dir}/windows", batch_id)
        _publish(commits.sparkSession, state_dir, index_root, batch_id)

    return sink


def flush_snapshots(spark: SparkSession, state_dir: str, index_root: str) -> None:
    """At the end of a bounded run, publish the windows still open (no later arrival will close them)."""
    last = V.latest_version(spark, f"{state_dir}/windows")
    if last is not None:
        _publish(spark, state_dir, index_root, last + 1, flush=True)


def read_snapshots(spark: SparkSession, index_root: str) -> DataFrame:
    """The newest document of every window and hour."""
    newest = F.max_by(F.struct("totalCommits", "filesEdited"), "batch").alias("s")
    return D.read_index(spark, index_root).groupBy("window_end", "date").agg(newest).select("window_end", "date", "s.*")
