"""What the operators share: written intermediates and running totals that a hot key cannot overload."""

from __future__ import annotations

import gc
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from pushtrail.session import fresh_dir

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"

#: Rows that one task numbers or sums at a time.
CHUNK_ROWS = 5_000

BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
#: Texts that a Python worker gets at a time.
BATCH_BYTES = 4 * 1024**2


@contextmanager
def small_batches(spark: SparkSession) -> Iterator[None]:
    """Jobs run within this hand texts to Python workers a few megabytes at a time.

    Batches are limited by rows otherwise.  Ten thousand long texts at once take up memory
    several times, in the executor and in each of its Python workers.
    """
    before = spark.conf.get(BATCH_BYTES_KEY)
    spark.conf.set(BATCH_BYTES_KEY, str(BATCH_BYTES))
    try:
        yield
    finally:
        spark.conf.set(BATCH_BYTES_KEY, before)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write a table to the shared work folder and read it back.

    This cuts the lineage: later jobs read the files, also after executors are lost.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def bucketed(df: DataFrame, key: str, name: str) -> Iterator[DataFrame]:
    """Write one row of each ``key``, in buckets of it, and read them back; joins on the key leave them where they are.

    The files are deleted at the end of the block, so what outlasts it must be written by then.
    """
    spark = df.sparkSession
    buckets, path = int(spark.conf.get("spark.sql.shuffle.partitions")), fresh_dir(spark, name)
    table = path.rsplit("/", 1)[-1].replace("-", "_")
    try:
        df.repartition(buckets, key).dropDuplicates([key]).write.option("path", path).bucketBy(buckets, key).saveAsTable(table)
        yield spark.table(table)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)


def release_shuffles(spark: SparkSession) -> None:
    """Let Spark delete the shuffle files of finished jobs.

    They stay until both Python and the driver's JVM have collected the tables that made
    them, which may take half an hour.  A job that shuffles whole texts should not add to them.
    """
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def row_name() -> Column:
    """A column that names each row of a table read from Parquet files: (file, row), in the order of writing.

    This lets a job decide on rows without their texts and attach these once, by ``attached``.
    """
    # Files are numbered in the order of their rows; a number of more digits makes a longer name.
    path = F.struct(F.length("_metadata.file_path").alias("length"), F.col("_metadata.file_path").alias("path"))
    return F.struct(path.alias("file"), F.col("_metadata.row_index").alias("row"))


def attached(found: DataFrame, docs: DataFrame) -> DataFrame:
    """Add the rows of ``docs`` as column doc to ``found``, whose column ``at`` names them.

    The texts are shuffled once and not sorted: the small side of the join is kept in memory.
    """
    release_shuffles(docs.sparkSession)
    rows = docs.select(row_name().alias("at"), F.struct(*[F.col(f"`{c}`") for c in docs.columns]).alias("doc"))
    return rows.join(found.hint("shuffle_hash"), "at")


def keyed_rows(docs: DataFrame) -> DataFrame:
    """(doc, doc_id, text_key): all columns of a document in one, its id, and the hash of its text."""
    doc = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    return docs.select(doc.alias("doc"), F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64(F.col("text").cast("string")).alias("text_key"))


def with_defaults(docs: DataFrame, **types: str) -> DataFrame:
    """Only the named columns, cast to their types; a column the table lacks is null."""
    return docs.select(
        *[(F.col(f"`{c}`") if c in docs.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    )


def running_total(
    df: DataFrame, groups: list[str], order: list[str], value: Column, name: str, chunk: Column | None = None
) -> DataFrame:
    """Add the sum of ``value`` over the rows before this one in its group.

    Rows stand in the order of a hash of the ``order`` columns, which makes the
    order random but the same on every run; equal rows are interchangeable.  The
    hash range is cut into chunks of about CHUNK_ROWS rows, whatever their group,
    so a group with most of the rows is spread like any other.  ``groups`` must not
    be null.  With ``value`` 1 this numbers each group's rows from 0 without gaps.

    With ``chunk``, rows stand in the order of that value, then of the ``order`` columns
    themselves.  Few rows should share a value of it.
    """
    rows, sort = df.withColumn("_value", value.cast("long")), order
    if chunk is None:
        chunks = df.count() // CHUNK_ROWS + 1
        place = F.shiftrightunsigned("_hash", 33)
        rows, sort = rows.withColumn("_hash", F.xxhash64(*order)), ["_hash", *order]
        chunk = F.floor(place * F.lit(chunks) / F.lit(2**31)).cast("long")
    rows = rows.withColumn("_chunk", chunk)
    totals = rows.groupBy(*groups, "_chunk").agg(F.sum("_value").alias("_total"))
    earlier = Window.partitionBy(*groups).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    before = totals.select(*groups, "_chunk", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = (
        Window.partitionBy("_chunk", *groups)
        .orderBy(*sort)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Partitioned by chunk alone: the window needs no further shuffle and no task holds a whole group.
    inside = rows.repartition("_chunk").withColumn("_inside", F.coalesce(F.sum("_value").over(within), F.lit(0)))
    return (
        inside.join(before, [*groups, "_chunk"])
        .withColumn(name, F.col("_before") + F.col("_inside"))
        .select(*df.columns, name)
    )
