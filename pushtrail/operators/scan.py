"""Running sums and carried-forward values per key, in order, that a hot key cannot overload.

A window ``partitionBy(key).orderBy(...)`` puts every row of a key in one task.
Here a key's rows are cut into chunks of consecutive rows (arrival-time
buckets, or ranges from range partitioning), so a key holding a third of the
data is spread over many tasks.  Each chunk runs
the window on its own rows; a small table of what each chunk carries out (its
total, its last value) gives every chunk what the key's earlier chunks carry
in, and one join adds it.  The chunk-local result is checkpointed, because both
branches read it, and so are range-partitioned chunks, so that every evaluation sees
the same ones.  Nothing is cached: a later run over a table that has grown reads it anew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushtrail.session import checkpoint_root

#: Arrival time in one chunk, in microseconds.  One task sorts a key's rows of a minute, and one
#: sums up what its minutes carry: half a million rows for a year.
CHUNK_US = 60_000_000


def _sort(name: str, ascending: bool) -> Column:
    return F.col(name).asc_nulls_first() if ascending else F.col(name).desc_nulls_last()


def prefix_scan(
    df: DataFrame,
    keys: list[str],
    order: list[tuple[str, bool]],
    sums: dict[str, str] | None = None,
    lasts: dict[str, str] | None = None,
    chunks: int | None = None,
    chunk: Column | None = None,
    keep: list[str] | None = None,
) -> DataFrame:
    """Add running columns over each key's rows in ``order`` (current row included).

    ``order`` is a list of ``(column, ascending)`` that orders a key's rows
    completely.  ``sums`` maps an output name to a column whose running sum it
    gets (nulls ignored; null while only nulls were seen).  ``lasts`` maps an
    output name to a column whose last non-null value so far it gets.

    ``chunk`` may give the chunks directly: a long column that never decreases
    along ``order`` within a key (an arrival-time bucket, say).  That costs one
    hash shuffle and no sampling pass.  Without it, chunks come from range
    partitioning by (key, order), which splits any distribution of rows.

    ``keep`` names the columns of ``df`` that the result has, all by default.  The rows are
    written once on the way, so columns not needed further cost space.
    """
    checkpoint_root(df.sparkSession)
    sums, lasts = sums or {}, lasts or {}
    sort = [_sort(c, asc) for c, asc in order]
    if chunk is not None:
        rows = df.withColumn("_chunk", chunk.cast("long"))
    else:
        n = chunks or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        # Range bounds are sampled per evaluation; keep one assignment of rows to chunks.
        rows = (
            df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys], *sort)
            .withColumn("_chunk", F.spark_partition_id().cast("long"))
            .checkpoint()
        )
    w = Window.partitionBy("_chunk", *keys).orderBy(*sort)
    running = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keep = df.columns if keep is None else keep
    local = rows.select(
        *dict.fromkeys([*keep, *keys, "_chunk"]),
        F.row_number().over(w).alias("_rn"),
        *[F.sum(src).over(running).alias(f"_s_{name}") for name, src in sums.items()],
        *[F.last(src, ignorenulls=True).over(running).alias(f"_l_{name}") for name, src in lasts.items()],
    ).checkpoint()
    carried_out = local.groupBy("_chunk", *keys).agg(
        *[F.max_by(f"_s_{name}", "_rn").alias(f"_t_{name}") for name in sums],
        *[F.max_by(f"_l_{name}", "_rn").alias(f"_z_{name}") for name in lasts],
    )
    before = Window.partitionBy(*keys).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried_in = carried_out.select(
        *[F.col(c).alias(f"_k_{c}") for c in ["_chunk", *keys]],
        *[F.sum(f"_t_{name}").over(before).alias(f"_o_{name}") for name in sums],
        *[F.last(f"_z_{name}", ignorenulls=True).over(before).alias(f"_p_{name}") for name in lasts],
    )
    cond = None
    for c in ["_chunk", *keys]:
        same = local[c].eqNullSafe(carried_in[f"_k_{c}"])
        cond = same if cond is None else cond & same
    joined = local.join(carried_in, cond, "left")
    return joined.select(
        *[F.col(c) for c in keep],
        *[
            F.when(F.col(f"_s_{name}").isNull(), F.col(f"_o_{name}"))
            .when(F.col(f"_o_{name}").isNull(), F.col(f"_s_{name}"))
            .otherwise(F.col(f"_s_{name}") + F.col(f"_o_{name}"))
            .alias(name)
            for name in sums
        ],
        *[F.coalesce(F.col(f"_l_{name}"), F.col(f"_p_{name}")).alias(name) for name in lasts],
    )
