"""Pack groups of documents that must stay together into as few shards of a fixed capacity as fit.

Best-fit decreasing: groups, largest first, enter the shard whose remaining
capacity is the tightest that still holds them.  The order and the fit depend on
sizes alone, so the packing runs over a histogram of group sizes, which stays small
however many groups there are.  Spark builds the histogram, numbers the groups
within each size class and looks up the shard that the packing gave to that number.
"""

from __future__ import annotations

from bisect import bisect_left, insort

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushtrail.llm.common import CHUNK_ROWS, attached, row_name, running_total, written
from pushtrail.operators.joins import join_groups

#: Sizes are rounded up to so many significant bits: a class is exact or within 1 / 2048.
SIZE_BITS = 11


class CapacityTree:
    """Shards by remaining capacity: a balanced tree of two levels, sorted leaves of bounded length under a sorted root."""

    LEAF = 512

    def __init__(self) -> None:
        self.leaves: list[list[tuple[int, int]]] = []
        self.root: list[tuple[int, int]] = []  # the largest entry of each leaf

    def add(self, room: int, shard: int) -> None:
        entry = (room, shard)
        if not self.leaves:
            self.leaves, self.root = [[entry]], [entry]
            return
        at = min(bisect_left(self.root, entry), len(self.root) - 1)
        leaf = self.leaves[at]
        insort(leaf, entry)
        self.root[at] = leaf[-1]
        if len(leaf) > self.LEAF:
            half = len(leaf) // 2
            self.leaves[at : at + 1] = [leaf[:half], leaf[half:]]
            self.root[at : at + 1] = [leaf[half - 1], leaf[-1]]

    def take_tightest(self, size: int) -> tuple[int, int] | None:
        """Remove and return the shard with the least room that holds ``size``; None if no shard does."""
        at = bisect_left(self.root, (size, -1))
        if at == len(self.root):
            return None
        leaf = self.leaves[at]
        entry = leaf.pop(bisect_left(leaf, (size, -1)))
        if leaf:
            self.root[at] = leaf[-1]
        else:
            del self.leaves[at], self.root[at]
        return entry


def pack(histogram: list[tuple[int, int]], capacity: int) -> tuple[int, list[tuple[int, int, int]]]:
    """Best-fit decreasing over (size, number of groups); returns the shards used and runs (size, groups, shard).

    A shard that took a group is still the tightest for the next group of that size
    as long as it has room, so a run of equal groups is placed at once.  A group
    above the capacity gets a shard of its own.
    """
    tree, shards, runs = CapacityTree(), 0, []
    for size, left in sorted(histogram, reverse=True):
        while left:
            found = tree.take_tightest(size)
            room, shard = found or (max(capacity, size), shards)
            shards += found is None
            placed = min(left, room // size)
            left -= placed
            runs.append((size, placed, shard))
            tree.add(room - placed * size, shard)
    return shards, runs


def smallest_capacity(histogram: list[tuple[int, int]], shards: int) -> int:
    """The least capacity, to one part in 10,000, at which the packing needs at most ``shards`` shards."""
    total = sum(size * n for size, n in histogram)
    low = max(-(-total // shards), max((size for size, _ in histogram), default=1))
    high = low
    while pack(histogram, high)[0] > shards:
        low, high = high, high + max(1, high // 8)
    while high - low > max(1, high // 10_000):
        middle = (low + high) // 2
        low, high = (low, middle) if pack(histogram, middle)[0] <= shards else (middle, high)
    return high


def size_class(size: Column) -> Column:
    """The size rounded up to SIZE_BITS + 1 significant bits."""
    step = F.pow(F.lit(2.0), F.greatest(F.floor(F.log2(size.cast("double"))) - SIZE_BITS, F.lit(0)))
    return (F.ceil(size / step) * step).cast("long")


def assign_shards(
    docs: DataFrame, carry: list[str] | None = None, shards: int | None = 8, capacity: int | None = None, in_order: bool = False
) -> DataFrame:
    """One row per document with its shard; documents with equal texts stay in one shard.

    Returns doc (the ``carry`` columns, by default all), size (UTF-8 bytes of the text
    plus 1), text_crc32, shard and slot (position in the shard, from 0 without gaps).
    Give either ``capacity``, the bytes that a shard holds, or ``shards``: then the
    capacity is the smallest that needs no more shards, so their sizes are near
    equal.  A group above the capacity fills a shard of its own.  A null text counts
    as an empty one.  An empty table gives no rows.

    Slots are in random order.  With ``in_order`` they keep the order in which the rows were
    written; ``docs`` must then be read from the files of one written table.
    """
    text = F.coalesce(F.col("text").cast("string"), F.lit("")) if "text" in docs.columns else F.lit("")
    carried = docs.select(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)])
    doc = row_name() if in_order else F.struct(*[F.col(f"`{c}`") for c in carried.columns])
    doc_id = F.col("doc_id") if "doc_id" in docs.columns else F.lit(None)
    rows = docs.select(
        doc.alias("doc"), doc_id.cast("long").alias("doc_id"), (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"), F.md5(text.cast("binary")).alias("group"),
    )
    groups = written(
        rows.groupBy("group")
        .agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("members"))
        .withColumn("size_class", size_class(F.col("bytes"))),
        "shard-groups",
    )
    classes = groups.groupBy("size_class").agg(F.count(F.lit(1)).alias("n"), F.sum("members").alias("members")).collect()
    histogram = [(row["size_class"], row["n"]) for row in classes]
    _, runs = pack(histogram, capacity or smallest_capacity(histogram, shards))
    ends: dict[int, list[tuple[int, int]]] = {}
    for size, placed, shard in runs:
        before = ends.setdefault(size, [])
        before.append(((before[-1][0] if before else 0) + placed, shard))
    plan = groups.sparkSession.createDataFrame(
        list(ends.items()), "size_class long, runs array<struct<end: long, shard: int>>"
    )
    numbered = running_total(groups, ["size_class"], ["group"], F.lit(1), "number")
    run = F.filter("runs", lambda r: r["end"] > F.col("number"))
    # One row for each size class, so the plan is bounded by SIZE_BITS whatever the corpus.
    placed = numbered.join(F.broadcast(plan), "size_class").select(
        "group", "members", F.element_at(run, 1)["shard"].alias("shard")
    )
    total = sum(row["members"] for row in classes)
    sharded = join_groups(rows, placed, "group", "members", total)
    if not in_order:
        slotted = running_total(sharded, ["shard"], ["doc_id", "group"], F.lit(1), "slot")
        return slotted.select("doc", "size", "text_crc32", "shard", "slot")
    chunk = F.struct("doc.file", F.floor(F.col("doc.row") / CHUNK_ROWS).alias("part"))
    slotted = running_total(sharded.withColumn("row", F.col("doc.row")), ["shard"], ["row"], F.lit(1), "slot", chunk)
    placed = written(slotted.select(F.col("doc").alias("at"), "size", "text_crc32", "shard", "slot"), "shard-slots")
    return attached(placed, carried).select("doc", "size", "text_crc32", "shard", "slot")
