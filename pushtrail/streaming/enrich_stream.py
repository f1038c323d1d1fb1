"""Attribution as a stream: each commit is answered once, from the pushes that arrived before it.

Commits and pushes are read as two streams and unioned into one.  Neither the two streams
nor the files of one of them need to be read in the order of arrival.  A commit waits until both
streams have got past its arrival time (by ``disorder``, if files may be read out of order).
Then every push that it may see has been read, and the answer is that of the batch job.  If
the pushes may stand still, ``patience`` says how much of the commits' arrival time one waits at
most.  ``flush`` answers the rest once a bounded run has read everything.

Every micro-batch runs the batch attribution (``operators.attribution``) on the commits that
are due, with no per-repository state held by one task.  A push is kept until no commit
still to come can see it.

Waiting commits, retained pushes and the progress of both streams are tables versioned by
batch id; a batch reads the version before its own id and writes its own, so a replayed
batch recomputes the same rows.  Enriched commits and the batch's counters are written under
the batch id and overwritten on a replay, so totals survive restarts without double
counting.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.operators import attribution as A
from pushtrail.session import checkpoint_root
from pushtrail.sinks import versioned as V

COMMIT_COLUMNS = ["seq", "arrival_ts", "sha", "repo", "committer_name", "committer_email", "committer_date"]
PUSH_COLUMNS = ["seq", "arrival_ts", "repo", "push_id", "shas", "commit_size", "created_at"]
RETAINED = (
    "seq bigint, arrival_ts timestamp, repo string, push_id bigint, shas array<string>, commit_size int, "
    "created_at timestamp"
)
WAITING = (
    "seq bigint, arrival_ts timestamp, sha string, repo string, committer_name string, committer_email string, "
    "committer_date timestamp"
)
PROGRESS = "commits timestamp, pushes timestamp"


def tagged_stream(commit_view: DataFrame, pushes: DataFrame) -> DataFrame:
    """Commits and pushes as one stream of rows tagged ``is_push``."""
    c = commit_view.select(*COMMIT_COLUMNS, F.lit(False).alias("is_push"))
    p = pushes.select(*PUSH_COLUMNS, F.lit(True).alias("is_push"))
    return c.unionByName(p, allowMissingColumns=True)


class EnrichSink:
    """foreachBatch sink: attribute the commits that are due, publish them and their counters, keep what later ones need."""

    def __init__(
        self, state_dir: str, out_dir: str, retention_s: int = A.RETENTION_SECONDS, min_size: int = A.LARGE_PUSH_MIN,
        disorder: dt.timedelta = dt.timedelta(0), patience: dt.timedelta | None = None,
    ) -> None:
        self.out_dir, self.retention_s, self.min_size, self.disorder, self.patience = out_dir, retention_s, min_size, disorder, patience
        self.pushes = V.StateTable(f"{state_dir}/retained_pushes", RETAINED)
        self.waiting = V.StateTable(f"{state_dir}/waiting_commits", WAITING)
        self.progress = V.StateTable(f"{state_dir}/progress", PROGRESS)

    def flush(self, spark: SparkSession) -> None:
        """Answer all waiting commits.  No query may be running; a later one goes on from here."""
        versions = V.versions(spark, self.waiting.path)
        if versions:
            last = versions[-1]
            commits = self.waiting.before(spark, last + 1).checkpoint()
            if commits.isEmpty():
                return
            # The flushed rows of a batch stand beside its own, under a number that no batch has.
            self._publish(spark, self._enriched(commits, self.pushes.before(spark, last + 1)), -1 - last)
            self.waiting.write(commits.where("false"), last)

    def _enriched(self, commits: DataFrame, pushes: DataFrame) -> DataFrame:
        return A.enrich_commits(commits, pushes, self.retention_s, self.min_size)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        checkpoint_root(spark)
        batch = batch.checkpoint()
        fresh = batch.where("is_push").select(*PUSH_COLUMNS)
        pushes = self.pushes.before(spark, batch_id).unionByName(fresh.where("repo is not null")).checkpoint()
        commits = self.waiting.before(spark, batch_id).unionByName(batch.where("not is_push").select(*COMMIT_COLUMNS)).checkpoint()

        of_kind = [F.when(F.col("is_push") == is_push, F.col("arrival_ts")).alias(name) for name, is_push in (("commits", False), ("pushes", True))]
        reached = self.progress.before(spark, batch_id).unionByName(batch.select(*of_kind))
        reached = reached.agg(F.max("commits").alias("commits"), F.max("pushes").alias("pushes")).checkpoint()
        by_both = F.when(F.col("commits").isNotNull() & F.col("pushes").isNotNull(), F.least("commits", "pushes"))
        by_patience = F.lit(None) if self.patience is None else F.col("commits") - F.lit(self.patience)
        mark = reached.select(F.greatest(by_both, by_patience) - F.lit(self.disorder)).first()[0]

        is_due = F.lit(False) if mark is None else F.col("arrival_ts") < F.lit(mark)
        self._publish(spark, self._enriched(commits.where(is_due), pushes), batch_id)
        expires = F.col("arrival_ts") + F.make_dt_interval(secs=F.lit(self.retention_s))
        self.pushes.write(pushes if mark is None else pushes.where(expires > F.lit(mark)), batch_id)
        self.waiting.write(commits.where(~is_due), batch_id)
        self.progress.write(reached, batch_id)

    def _publish(self, spark: SparkSession, enriched: DataFrame, batch: int) -> None:
        topic = f"{self.out_dir}/topic=enriched_commit/batch={batch}"
        enriched.write.mode("overwrite").parquet(topic)
        A.enrichment_counters(spark.read.parquet(topic)).write.mode("overwrite").parquet(f"{self.out_dir}/counters/batch={batch}")
