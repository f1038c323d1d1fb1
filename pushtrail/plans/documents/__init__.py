"""Jobs that publish hourly stats to the document index and the document store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.functions import hour_start
from pushtrail.operators import repairs as R
from pushtrail.operators import stats as S
from pushtrail.plans.stats import commits_view
from pushtrail.schemas import COMMIT_STATS
from pushtrail.session import fresh_dir, use_utc
from pushtrail.sinks import documents as D
from pushtrail.sources.tables import read_table


def append_stats_documents(
    spark: SparkSession, tables_dir: str, index_root: str | None = None, batch_id: int | None = None,
    index_name: str = D.STATS_INDEX, fmt: str = "parquet", options: dict | None = None,
) -> DataFrame:
    """Append one JSON document per hour to the stats index; returns this run's documents.

    Runs that name the same ``index_root`` add to one index; without it a new one is made.
    A run that repeats a failed one passes its ``batch_id``, and so writes nothing twice; so must
    runs at the same time.  ``fmt`` and ``options`` (compression, for example) go to the writer.
    """
    docs = S.to_documents(S.hourly_commit_stats(commits_view(spark, tables_dir)))
    root = index_root or fresh_dir(spark, "stats_index")
    batch_id = D.next_batch(spark, root, index_name) if batch_id is None else batch_id
    path = D.append_documents(docs, root, batch_id, index_name, fmt, options, results_path=f"{root}/_write_results")
    return spark.read.format(fmt).schema(docs.schema).options(**(options or {})).load(path).select("date", "doc")


def repair_stats_index(spark: SparkSession, tables_dir: str, index_root: str | None = None, batch_id: int | None = None) -> DataFrame:
    """Append a right document for every hour that the index lacks or holds wrongly; returns what was appended.

    ``index_root`` is the folder of an index that earlier runs repaired; a new one starts with the
    documents of the stats_index table.  Only differences are appended, so a second run appends
    nothing.  Failed writes are kept with their causes in ``_write_results``.
    """
    use_utc(spark)
    root = index_root or fresh_dir(spark, "repaired-index")
    if not D.next_batch(spark, root):
        D.append_documents(read_table(spark, tables_dir, "stats_index"), root, 0, results_path=f"{root}/_write_results")
    batch_id = D.next_batch(spark, root) if batch_id is None else batch_id
    # A retried run compares with what was there before it.
    before = D.read_index(spark, root).where(F.col("batch") < batch_id)
    repairs = R.index_repairs(S.hourly_commit_stats(commits_view(spark, tables_dir)), before)
    after_last = F.greatest(F.current_timestamp(), F.col("last_indexed") + F.expr("interval 1 millisecond"))
    documents = repairs.select(
        F.expr("uuid()").alias("doc_id"), after_last.alias("indexed_at"), hour_start("date").alias("date"),
        F.struct("totalCommits", "filesEdited").cast(COMMIT_STATS).alias("commitStats"), "status",
    )
    path = D.append_documents(documents, root, batch_id, results_path=f"{root}/_write_results")
    return spark.read.schema(documents.schema).parquet(path).select(
        index_hour().alias("date"), "status", F.col("commitStats.totalCommits").alias("totalCommits"), F.col("commitStats.filesEdited").alias("filesEdited")
    )


def upsert_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The document store after replacing every computed hour's document whole."""
    store_path = fresh_dir(spark, "stats_store")
    D.init_store(read_table(spark, tables_dir, "stats_store"), store_path)
    D.upsert_store(S.hourly_commit_stats(commits_view(spark, tables_dir)), store_path)
    return D.read_store(spark, store_path)


def index_hour(col: str = "date") -> F.Column:
    return F.date_format(col, "yyyy-MM-dd HH")


def rebuild_store_from_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A fresh one-document-per-hour store built from each hour's latest index snapshot."""
    use_utc(spark)
    latest = S.latest_stats(read_table(spark, tables_dir, "stats_index"))
    stats = latest.select(index_hour().alias("date"), "totalCommits", "filesEdited")
    store_path = fresh_dir(spark, "stats_store")
    D.upsert_store(stats, store_path)
    return D.read_store(spark, store_path).select(
        "doc_id", "date", F.col("commitStats.totalCommits").alias("totalCommits"),
        F.col("commitStats.filesEdited").alias("filesEdited"),
    )


def reconcile_index_and_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Hour by hour, whether the index's latest snapshot and the store's document agree."""
    use_utc(spark)
    latest = S.latest_stats(read_table(spark, tables_dir, "stats_index")).select(
        index_hour().alias("hour"), F.col("totalCommits").alias("index_total"), F.col("filesEdited").alias("i_files"),
        F.lit(True).alias("in_index"),
    )
    store = read_table(spark, tables_dir, "stats_store").select(
        F.col("doc_id").alias("hour"),
        F.col("commitStats.totalCommits").alias("store_total"),
        F.sort_array("commitStats.filesEdited").alias("s_files"),
        F.lit(True).alias("in_store"),
    )
    j = latest.join(store, "hour", "full_outer")
    status = (
        F.when(F.col("in_store").isNull(), "index_only")
        .when(F.col("in_index").isNull(), "store_only")
        .when(
            F.col("index_total").eqNullSafe(F.col("store_total")) & F.col("i_files").eqNullSafe(F.col("s_files")),
            "match",
        )
        .otherwise("differs")
    )
    return j.select("hour", status.alias("status"), "index_total", "store_total")
