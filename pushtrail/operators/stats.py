"""Hourly commit statistics: commit counts and per-extension line changes.

A stats record is ``(date, totalCommits, filesEdited)`` where ``date`` is the hour
key of the committer date and ``filesEdited`` holds one element per file
extension with five summed counters, sorted by name.

The operators take a *commit view*: one row per commit record with ``seq``,
``arrival_ts``, ``committer_date`` and ``files`` (``filename``, ``status``,
``additions``, ``deletions``).  ``commit_view`` builds it from the typed commit
topic; decoded feed commits already have that layout.

Scale notes: every aggregate groups by small keys (hour, extension) and is
partially aggregated before its shuffle, so a hot hour or a hot extension costs
no more than a cold one.  Per-commit stats are built with array functions inside
the row, with no shuffle at all.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushtrail.functions import change_flag, file_extension, hour_key, hour_start, repo_key
from pushtrail.operators.scan import CHUNK_US, prefix_scan
from pushtrail.schemas import COUNTERS, EXTENSION_STATS

STATS_COLUMNS = ["date", "totalCommits", "filesEdited"]


def commit_view(commits: DataFrame) -> DataFrame:
    """Flatten the typed commit topic to the columns the jobs read.

    Only the nested fields named here are read from Parquet (nested column pruning).
    """
    return commits.select(
        "seq",
        "arrival_ts",
        "sha",
        "url",
        repo_key("url").alias("repo"),
        F.col("commit.committer.name").alias("committer_name"),
        F.col("commit.committer.email").alias("committer_email"),
        F.col("commit.committer.date").alias("committer_date"),
        F.transform(
            "files",
            lambda f: F.struct(
                f["filename"].alias("filename"),
                f["status"].alias("status"),
                f["additions"].alias("additions"),
                f["deletions"].alias("deletions"),
            ),
        ).alias("files"),
    )


def change_struct(f: Column) -> Column:
    """One file entry as an extension element with its line counts and flags."""
    return F.struct(
        file_extension(f["filename"]).alias("name"),
        f["additions"].alias("additions"),
        f["deletions"].alias("deletions"),
        change_flag(f["status"], "added").alias("added"),
        change_flag(f["status"], "removed").alias("removed"),
        change_flag(f["status"], "modified").alias("modified"),
    )


def file_changes(view: DataFrame) -> DataFrame:
    """One row per file entry: seq, pos, extension, additions, deletions and 0/1 flags."""
    exploded = view.select("seq", F.posexplode("files").alias("pos", "f"))
    c = change_struct(F.col("f"))
    return exploded.select(
        "seq",
        F.col("pos").cast("int").alias("pos"),
        c["name"].alias("extension"),
        *[c[k].alias(k) for k in COUNTERS],
    )


def file_extensions(view: DataFrame) -> DataFrame:
    """One row per file entry: seq, pos and the file's extension."""
    return file_changes(view).select("seq", "pos", "extension")


def _sum_elements(elements: Column) -> Column:
    """Per-extension sums of an array of extension elements, sorted by name.

    Runs inside the row with array functions: no shuffle.
    """
    names = F.array_sort(F.array_distinct(F.transform(elements, lambda e: e["name"])))

    def summed(n: Column) -> Column:
        same = F.filter(elements, lambda e: e["name"] == n)
        zero = F.struct(n.alias("name"), *[F.lit(None).cast("long").alias(k) for k in COUNTERS])

        def add(acc: Column, e: Column) -> Column:
            return F.struct(
                acc["name"].alias("name"),
                *[
                    F.when(acc[k].isNull(), e[k])
                    .when(e[k].isNull(), acc[k])
                    .otherwise(acc[k] + e[k])
                    .alias(k)
                    for k in COUNTERS
                ],
            )

        return F.aggregate(same, zero, add)

    return F.transform(names, summed)


def per_commit_stats(view: DataFrame) -> DataFrame:
    """One partial stats record per commit row with a committer date: one commit and its files by extension."""
    return view.where(F.col("committer_date").isNotNull()).select(
        "seq",
        hour_key("committer_date").alias("date"),
        F.lit(1).cast("long").alias("totalCommits"),
        _sum_elements(F.transform("files", change_struct)).alias("filesEdited"),
    )


def _element(prefix: str = "") -> Column:
    return F.struct(F.col(f"{prefix}name").alias("name"), *[F.col(f"{prefix}{k}").alias(k) for k in COUNTERS])


def _nest(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Collapse ``(keys, is_elem, name, commits, counters)`` rows to one stats record per key."""
    return rows.groupBy(*keys).agg(
        F.sum("commits").cast("long").alias("totalCommits"),
        F.sort_array(F.collect_list(F.when(F.col("is_elem"), _element()))).alias("filesEdited"),
    )


def hourly_commit_stats(view: DataFrame) -> DataFrame:
    """Per hour of committer date: commit count and per-extension sums.

    Two aggregates on small keys.  The first groups file entries by (hour,
    extension) and is partially aggregated before its shuffle; a commit is counted
    once through its first file (or its empty file list).  The second nests the
    few rows of each hour into a sorted array.
    """
    exploded = view.where(F.col("committer_date").isNotNull()).select(
        hour_key("committer_date").alias("date"), F.posexplode_outer("files").alias("pos", "f")
    )
    c = change_struct(F.col("f"))
    flat = exploded.select(
        "date",
        F.col("pos").isNotNull().alias("is_elem"),
        F.when(F.col("pos").isNotNull(), c["name"]).alias("name"),
        F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, 1).otherwise(0).alias("one"),
        *[c[k].alias(k) for k in COUNTERS],
    )
    by_ext = flat.groupBy("date", "is_elem", "name").agg(
        F.sum("one").alias("commits"), *[F.sum(k).alias(k) for k in COUNTERS]
    )
    return _nest(by_ext, ["date"]).select(*STATS_COLUMNS)


def explode_stats(stats: DataFrame, keys: list[str]) -> DataFrame:
    """Stats records to ``(keys, is_elem, name, commits, counters)`` rows; totals ride on the first element."""
    exploded = stats.select(*keys, "totalCommits", F.posexplode_outer("filesEdited").alias("pos", "e"))
    return exploded.select(
        *keys,
        F.col("pos").isNotNull().alias("is_elem"),
        F.col("e.name").alias("name"),
        F.when(F.coalesce(F.col("pos"), F.lit(0)) == 0, F.col("totalCommits")).otherwise(0).alias("commits"),
        *[F.col(f"e.{k}").alias(k) for k in COUNTERS],
    )


def merge_stats(*partials: DataFrame) -> DataFrame:
    """Merge partial stats with equal date keys: add totals, and per extension name the five counters.

    Keys and names are opaque text compared exactly.  Associative and commutative.
    """
    union = None
    for p in partials:
        p = p.select(*STATS_COLUMNS)
        union = p if union is None else union.unionByName(p)
    flat = explode_stats(union, ["date"])
    by_ext = flat.groupBy("date", "is_elem", "name").agg(
        F.sum("commits").alias("commits"), *[F.sum(k).alias(k) for k in COUNTERS]
    )
    return _nest(by_ext, ["date"]).select(*STATS_COLUMNS)


def store_partials(store: DataFrame) -> DataFrame:
    """Documents of the one-per-hour store as partial stats keyed by their date text."""
    return store.select(
        "date", F.col("commitStats.totalCommits").alias("totalCommits"), F.col("commitStats.filesEdited").alias("filesEdited")
    )


def latest_stats(index: DataFrame) -> DataFrame:
    """Per hour, the appended snapshot with the greatest indexed_at (ties: the greater total).

    An arg-max aggregate, partially aggregated before the shuffle.
    """
    best = index.groupBy("date").agg(
        F.max_by(
            F.struct("indexed_at", "commitStats"),
            F.struct("indexed_at", F.col("commitStats.totalCommits")),
        ).alias("b")
    )
    return best.select(
        "date",
        F.col("b.indexed_at").alias("indexed_at"),
        F.col("b.commitStats.totalCommits").alias("totalCommits"),
        F.sort_array(F.col("b.commitStats.filesEdited")).alias("filesEdited"),
    )


def stats_with_timestamp(store: DataFrame) -> DataFrame:
    """Stored documents keyed by hour text, with the hour turned into its starting instant."""
    return store.select(
        "doc_id",
        hour_start("date").alias("date_ts"),
        F.col("commitStats.totalCommits").alias("totalCommits"),
        F.col("commitStats.filesEdited").alias("filesEdited"),
    )


def commits_processed(view: DataFrame) -> DataFrame:
    """The number of commit records the stats job processed, every row included."""
    return view.agg(F.count(F.lit(1)).alias("total_commits_processed"))


def document(date: Column, total: Column, files: Column, extra: list[Column] | None = None) -> Column:
    """One stats document as JSON text: {"date": "<hour>T..Z", "commitStats": {...}}."""
    doc = F.struct(
        *(extra or []),
        F.date_format(hour_start(date), "yyyy-MM-dd'T'HH:00:00'Z'").alias("date"),
        F.struct(total.alias("totalCommits"), files.alias("filesEdited")).alias("commitStats"),
    )
    return F.to_json(doc)


def to_documents(stats: DataFrame) -> DataFrame:
    """Stats records as UTF-8 JSON documents: {"date": "<hour>T..Z", "commitStats": {...}}.

    A top-level ``_id`` column is written as ``idd``.
    """
    if "_id" in stats.columns:
        stats = stats.withColumnRenamed("_id", "idd")
    extra = [F.col(c) for c in stats.columns if c not in STATS_COLUMNS]
    return stats.select(
        "date", document(F.col("date"), F.col("totalCommits"), F.col("filesEdited"), extra).alias("doc")
    )


#: Snapshots are minutes apart, so their running sums are cut into days of arrival.
SNAPSHOT_CHUNK_US = 86_400_000_000


def cumulative_snapshots(points: DataFrame, deltas: DataFrame, at: str, chunk_us: int = CHUNK_US) -> DataFrame:
    """Cumulative stats of each hour at chosen points of an order column ``at``.

    ``points``: ``(date, at, commits, arrival)``, one row per snapshot point with
    the number of commits that arrive at that point and its arrival time in
    microseconds (never decreasing with ``at``; it cuts the scans into chunks).  ``deltas``: ``(date, at, name,
    counters)``, the per-extension change at each point.  Every snapshot holds the
    running totals of all extensions seen up to its point, carrying unchanged
    ones forward; extensions first seen later are absent.

    The grid of points by extensions of the hour is the output itself, so the
    work is proportional to the result.  Running totals use ``prefix_scan``, so
    a hot hour (or a hot extension within it) is spread over many tasks.
    """
    chunk = F.floor(F.col("arrival") / F.lit(chunk_us))
    totals = prefix_scan(points, ["date"], [(at, True)], sums={"totalCommits": "commits"}, chunk=chunk, keep=["date", at])
    first_seen = deltas.groupBy("date", "name").agg(F.min(at).alias("first_at"))
    grid = (
        points.select("date", at, "arrival")
        .join(first_seen, "date")
        .where(F.col("first_at") <= F.col(at))
        .select("date", at, "arrival", "name")
        .join(deltas, ["date", at, "name"], "left")
    )
    running = prefix_scan(
        grid, ["date", "name"], [(at, True)], sums={f"r_{k}": k for k in COUNTERS}, chunk=chunk, keep=["date", at, "name"]
    ).select(
        "date", at, "name", *[F.col(f"r_{k}").alias(k) for k in COUNTERS]
    )
    arrays = running.groupBy("date", at).agg(F.sort_array(F.collect_list(_element())).alias("filesEdited"))
    empty = F.array().cast(f"array<{EXTENSION_STATS.simpleString()}>")
    return totals.join(arrays, ["date", at], "left").select(
        at, "date", F.col("totalCommits").cast("long").alias("totalCommits"), F.coalesce("filesEdited", empty).alias("filesEdited")
    )


def _extension_deltas(view: DataFrame, at: Column) -> DataFrame:
    """Per (hour, point, extension) sums of file entries; empty file lists add nothing."""
    exploded = view.where(F.col("committer_date").isNotNull()).select(
        hour_key("committer_date").alias("date"), at.alias("at"), F.explode("files").alias("f")
    )
    c = change_struct(F.col("f"))
    return exploded.groupBy("date", "at", c["name"].alias("name")).agg(*[F.sum(c[k]).alias(k) for k in COUNTERS])


def running_commit_stats(view: DataFrame) -> DataFrame:
    """After each commit row, in seq order, the cumulative stats of its hour so far."""
    dated = view.where(F.col("committer_date").isNotNull())
    points = dated.select(
        hour_key("committer_date").alias("date"),
        F.col("seq").alias("at"),
        F.lit(1).alias("commits"),
        F.unix_micros("arrival_ts").alias("arrival"),
    )
    snaps = cumulative_snapshots(points, _extension_deltas(view, F.col("seq")), "at")
    return snaps.select(F.col("at").alias("seq"), *STATS_COLUMNS)


def window_end(ts, minutes: int = 5) -> Column:
    """End of the tumbling window of ``minutes`` (aligned to whole hours) that holds ``ts``."""
    return F.window(ts, f"{minutes} minutes").end


def stats_snapshots(view: DataFrame, minutes: int = 5) -> DataFrame:
    """Every ``minutes`` of arrival time, one cumulative snapshot per hour that received commits.

    Commits are first reduced to per-window deltas, so the grid grows with the
    touched (window, hour) pairs, not with commits.
    """
    dated = view.where(F.col("committer_date").isNotNull())
    end = window_end(F.col("arrival_ts"), minutes)
    points = dated.groupBy(hour_key("committer_date").alias("date"), end.alias("at")).agg(
        F.count(F.lit(1)).alias("commits"), F.unix_micros(F.max(end)).alias("arrival")
    )
    snaps = cumulative_snapshots(points, _extension_deltas(view, end), "at", SNAPSHOT_CHUNK_US)
    return snaps.select(F.col("at").alias("window_end"), *STATS_COLUMNS)
