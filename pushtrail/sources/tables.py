"""Readers for the typed topic tables and the raw feed, as batch or stream.

Tables are Parquet files or folders named ``<table>.parquet`` inside one folder.
Parquet carries its schema, so nothing is inferred from data; streams reuse the
schema of the batch reader, so batch and stream see the same columns.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pushtrail.schemas import FEED_SCHEMA


def table_path(tables_dir: str, name: str) -> str:
    return os.path.join(tables_dir, f"{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Split a batch scan that yields fewer partitions than the cluster runs tasks at once.

    A feed stored as one large row group is read by one task; parsing every
    body after it would then use one core.  A large feed already has many
    splits and is left alone.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of the folder as a batch DataFrame."""
    return spark.read.parquet(table_path(tables_dir, name))


def _stream_location(spark: SparkSession, path: str) -> tuple[str, dict]:
    """A stream source needs a folder: a single-file table is read from its folder, filtered to its name."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(p) and fs.getFileStatus(p).isFile():
        return os.path.dirname(path.rstrip("/")), {"pathGlobFilter": os.path.basename(path.rstrip("/"))}
    return path, {}


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """One table of the folder as a stream of its files, with the batch schema."""
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    location, options = _stream_location(spark, path)
    reader = spark.readStream.schema(schema).options(**options)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(location)


def ingest_records(
    spark: SparkSession, path: str, fmt: str = "parquet", stream: bool = False, options: dict | None = None
) -> DataFrame:
    """The raw feed with its declared envelope schema: seq, arrival_ts, routing_key, body.

    The same reader serves batch and stream.  Records are returned exactly as
    stored: nothing is dropped, deduplicated, trimmed or parsed.  ``fmt`` is any
    file format Spark reads with a schema (``parquet``, ``json``, ``orc``).
    """
    options = dict(options or {})
    if stream:
        path, located = _stream_location(spark, path)
        options.update(located)
    reader = (spark.readStream if stream else spark.read).format(fmt).schema(FEED_SCHEMA)
    for key, value in options.items():
        reader = reader.option(key, value)
    feed = reader.load(path).select(*FEED_SCHEMA.fieldNames())
    return feed if stream else spread(feed)
