"""Publishing hourly stats: an append-only document index and a one-document-per-hour store.

Index: documents carry no id, so each run appends new copies.  A run writes one
folder per batch id and overwrites it when the same batch is retried, so a
retry never writes a document twice.  Failed writes are retried only for
causes worth retrying, at most ``max_attempts`` times, and every failure is kept
with its cause chain in a write-results table for triage.

Store: documents are replaced whole by ``doc_id`` (the hour key) through a
versioned table, so readers never see a half-replaced store and a replay leaves
it unchanged.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.operators.writes import DROP_CAUSE, RETRY_CAUSE
from pushtrail.schemas import COMMIT_STATS
from pushtrail.session import checkpoint_root
from pushtrail.sinks import versioned as V

STATS_INDEX = "stats_commits"


def batch_path(index_root: str, index_name: str, batch_id: int) -> str:
    return f"{index_root.rstrip('/')}/index={index_name}/batch={batch_id}"


def _snake(name: str) -> str:
    return re.sub(r"(?<!^)(?=[A-Z])", "_", name).lower()


def cause_chain(error: BaseException) -> list[str]:
    """Names of the causes of a failed write, outermost first (Java causes included)."""
    causes: list[str] = []
    java = getattr(error, "java_exception", None)
    while java is not None:
        name = _snake(java.getClass().getSimpleName()).removesuffix("_exception")
        if "RejectedExecution" in java.getClass().getName():
            name = RETRY_CAUSE
        elif "Parse" in java.getClass().getSimpleName() or "JsonProcessing" in java.getClass().getSimpleName():
            name = DROP_CAUSE
        causes.append(name)
        java = java.getCause()
    if not causes:
        causes.append(_snake(type(error).__name__))
    return causes


def _record_failures(
    spark: SparkSession, docs: DataFrame, results_path: str, index_name: str, batch_id: int, attempt: int,
    error: BaseException,
) -> None:
    causes = cause_chain(error)
    detail = str(error)
    rows = docs.select(
        F.lit(batch_id).cast("long").alias("batch_id"),
        F.current_timestamp().alias("written_at"),
        F.lit(index_name).alias("index_name"),
        F.col("date").alias("doc_key"),
        F.lit(attempt).alias("attempt"),
        F.lit(None).cast("int").alias("status_code"),
        F.array(*[F.lit(c) for c in causes]).alias("causes"),
        F.lit(detail).alias("detail"),
    )
    rows.write.mode("append").parquet(results_path)


def append_documents(
    docs: DataFrame,
    index_root: str,
    batch_id: int,
    index_name: str = STATS_INDEX,
    fmt: str = "parquet",
    options: dict | None = None,
    results_path: str | None = None,
    max_attempts: int = 3,
) -> str:
    """Append documents (``date``, ``doc`` and any other columns) to an index as batch ``batch_id``.

    ``fmt`` and ``options`` (compression, for example) go to the writer as given.  The
    documents are computed once, before the first attempt, so that an attempt fails only
    for reasons of writing and its documents can be recorded.
    """
    path = batch_path(index_root, index_name, batch_id)
    spark = docs.sparkSession
    checkpoint_root(spark)
    docs = docs.checkpoint()
    for attempt in range(1, max_attempts + 1):
        try:
            writer = docs.write.mode("overwrite").format(fmt)
            for k, v in (options or {}).items():
                writer = writer.option(k, v)
            writer.save(path)
            return path
        except Exception as error:  # a failed write is recorded, then retried or given up
            if results_path:
                _record_failures(spark, docs, results_path, index_name, batch_id, attempt, error)
            if RETRY_CAUSE not in cause_chain(error) or attempt == max_attempts:
                raise
    return path


def next_batch(spark: SparkSession, index_root: str, index_name: str = STATS_INDEX) -> int:
    """The batch id after all that an index holds, finished or not."""
    return 1 + max(V.numbers(spark, f"{index_root.rstrip('/')}/index={index_name}", "batch=", finished=False), default=-1)


def read_index(spark: SparkSession, index_root: str, index_name: str = STATS_INDEX, fmt: str = "parquet") -> DataFrame:
    return spark.read.format(fmt).load(f"{index_root.rstrip('/')}/index={index_name}")


def store_documents(stats: DataFrame) -> DataFrame:
    """Stats records as store documents: doc_id = date = hour key, stamped now."""
    return stats.select(
        F.col("date").alias("doc_id"),
        "date",
        F.struct("totalCommits", "filesEdited").cast(COMMIT_STATS).alias("commitStats"),
        F.current_timestamp().alias("updated_at"),
    )


def init_store(store: DataFrame, store_path: str) -> None:
    """Start a store from existing documents (version 0)."""
    V.write_version(store.select("doc_id", "date", F.col("commitStats").cast(COMMIT_STATS), "updated_at"), store_path, 0)


def upsert_store(stats: DataFrame, store_path: str, version: int | None = None) -> int:
    """Replace each hour's document whole; other hours stay as they are."""
    return V.replace_by_key(stats.sparkSession, store_path, store_documents(stats), ["doc_id"], version)


def read_store(spark: SparkSession, store_path: str) -> DataFrame:
    return V.read_latest(spark, store_path)
