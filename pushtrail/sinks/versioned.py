"""Small keyed tables replaced by key, with whole-version commits.

Plain Parquet gives readers no atomic swap, so a table here is a folder of
versions ``v=<n>``; a writer builds the next version completely and readers take
the newest version that finished (it has ``_SUCCESS``).  A replayed write of the
same version number overwrites that version with the same rows, so replays
change nothing.

These tables hold per-hour documents or per-(hour, route) counters: their size
follows the number of hours, not the input, so rewriting a version is cheap.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pushtrail.session import checkpoint_root


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def numbers(spark: SparkSession, path: str, prefix: str, finished: bool = True) -> list[int]:
    """Numbers of the folders ``<prefix><number>`` below ``path``, in ascending order."""
    fs, root = _fs(spark, path)
    found = [status.getPath() for status in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(
        int(folder.getName().removeprefix(prefix))
        for folder in found
        if folder.getName().startswith(prefix) and (not finished or fs.exists(folder.suffix("/_SUCCESS")))
    )


def versions(spark: SparkSession, path: str) -> list[int]:
    """Finished versions of a table, oldest first."""
    return numbers(spark, path, "v=")


def latest_version(spark: SparkSession, path: str) -> int | None:
    v = versions(spark, path)
    return v[-1] if v else None


def read_before(spark: SparkSession, path: str, version: int, schema=None) -> DataFrame | None:
    """The newest finished version older than ``version``: the state a replayed version started from."""
    older = [v for v in versions(spark, path) if v < version]
    if not older:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(version_path(path, older[-1]))


def version_path(path: str, version: int) -> str:
    return f"{path.rstrip('/')}/v={version:012d}"


def read_latest(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The newest finished version, or None (or an empty frame of ``schema``) when there is none."""
    v = latest_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema) if schema is not None else None
    return spark.read.parquet(version_path(path, v))


def write_version(df: DataFrame, path: str, version: int) -> None:
    df.write.mode("overwrite").parquet(version_path(path, version))


class StateTable:
    """The state of a stream, one version for each micro-batch, of which only the newest are kept.

    A replayed batch needs the version before its own.  Older ones are deleted if this object
    wrote them; those of earlier runs stay.
    """

    KEPT = 3

    def __init__(self, path: str, schema: str) -> None:
        self.path, self.schema, self.written = path, schema, []

    def before(self, spark: SparkSession, version: int) -> DataFrame:
        return read_before(spark, self.path, version, self.schema)

    def write(self, df: DataFrame, version: int) -> None:
        write_version(df, self.path, version)
        self.written = [v for v in self.written if v != version] + [version]
        while len(self.written) > self.KEPT:
            fs, folder = _fs(df.sparkSession, version_path(self.path, self.written.pop(0)))
            fs.delete(folder, True)


def replace_by_key(
    spark: SparkSession, path: str, rows: DataFrame, keys: list[str], version: int | None = None
) -> int:
    """Write a new version: the current rows whose key is not in ``rows``, plus ``rows``.

    Keys match null-safely, so a null key is a value of its own.

    ``version`` defaults to the next number; passing a micro-batch id makes a
    replayed batch rewrite its own version.  Returns the version written.
    """
    checkpoint_root(spark)
    current = read_latest(spark, path)
    if version is None:
        last = latest_version(spark, path)
        version = 0 if last is None else last + 1
    if current is None:
        merged = rows
    else:
        incoming = rows.select(*[F.col(k).alias(f"_k_{k}") for k in keys])
        same = None
        for k in keys:
            c = current[k].eqNullSafe(incoming[f"_k_{k}"])
            same = c if same is None else same & c
        merged = current.join(incoming, same, "left_anti").unionByName(rows, allowMissingColumns=True)
    # The new version reads the old one; materialise before writing so a
    # same-numbered replay never reads the folder it overwrites.
    merged = merged.checkpoint(eager=True)
    write_version(merged, path, version)
    return version
