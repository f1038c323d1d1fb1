"""Find texts that are exactly equal by sorting the corpus by content.

Sampled splitters cut the corpus into ranges of content, Spark sorts each range (on disk
where memory does not suffice), and so equal texts stand next to each other.  Every text is
compared with its neighbour in full; the first of equal ones stays.

A text's place in the order is made of its first bytes, the digest of all of them and the
id.  The splitters are therefore short even if texts are long, and copies of one text may
spread over many ranges: those that meet at the border of two ranges are joined afterwards.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushtrail.llm.common import written

#: Bytes of the text that lead its place in the order.
HEAD_BYTES = 32
#: Ranges for each shuffle partition, so that the partitions get nearly equal shares.
RANGES_PER_PARTITION = 3
#: Rows sampled for each range.
SAMPLED_PER_RANGE = 8


def _place(keep_largest: bool) -> Column:
    """Text that sorts rows by ``text`` and, among equal ones, the row to keep first; null ids are last."""
    doc_id = F.col("doc_id")
    rank = F.bitwise_not(doc_id) if keep_largest else doc_id
    # The sign bit is turned, so that negative numbers come first in hexadecimal notation too.
    rank = F.lpad(F.hex(rank.bitwiseXOR(F.lit(-(2**63)))), 16, "0")
    head = F.hex(F.substring(F.col("text").cast("binary"), 1, HEAD_BYTES))
    return F.concat(head, F.lit("-"), F.sha2(F.col("text").cast("binary"), 256), F.coalesce(rank, F.lit("X")))


def _range_number(place: Column, splitters: list[str]) -> Column:
    """How many splitters are not above ``place``, by halving steps."""
    if not splitters:
        return F.lit(0)
    known = F.split(F.lit(",".join(splitters)), ",")
    steps = F.array(*[F.lit(1 << k) for k in reversed(range(len(splitters).bit_length()))])

    def advance(at: Column, step: Column) -> Column:
        passed = (at + step <= len(splitters)) & (F.get(known, at + step - 1) <= place)
        return F.when(F.coalesce(passed, F.lit(False)), at + step).otherwise(at)

    return F.aggregate(steps, F.lit(0), advance)


def _joined_at_borders(ends: DataFrame) -> DataFrame:
    """Runs of equal texts that cross a border between ranges: (range, run, continued, size, keep).

    ``ends`` has the first and the last row of each range, with their texts.
    """
    first = ends.where("is_first").select("range", F.col("text").alias("first_text"), F.col("run_size").alias("first_size"))
    last = ends.where("is_last").select(
        "range", F.col("text").alias("last_text"), F.col("run").alias("runs"), F.col("run_size").alias("last_size"), F.col("run_keep").alias("last_keep")
    )
    before = last.select((F.col("range") + 1).alias("range"), F.col("last_text").alias("text_before"))
    ranges = written(
        first.join(last, "range").join(before, "range", "left").select(
            "range", "runs", "first_size", "last_size", "last_keep",
            F.coalesce(F.col("first_text") == F.col("text_before"), F.lit(False)).alias("continued"),
        ),
        "content-ranges",
    )
    # One small row for each range: the run that a continued one began in is the last one of the nearest
    # earlier range that has another beginning.
    earlier = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    begins = F.when(~(F.col("continued") & (F.col("runs") == 1)), F.col("range"))
    chained = ranges.withColumn("root", F.last(begins, ignorenulls=True).over(earlier)).where("continued")
    added = chained.groupBy("root").agg(F.sum("first_size").alias("added"))
    roots = added.join(ranges, added["root"] == ranges["range"]).select(
        "root", "runs", (F.col("last_size") + F.col("added")).alias("size"), F.col("last_keep").alias("keep")
    )
    of_root = roots.select(F.col("root").alias("range"), F.col("runs").alias("run"), F.lit(False).alias("continued"), "size", "keep")
    of_rest = chained.select("range", "root").join(roots, "root").select(
        "range", F.lit(1).cast("long").alias("run"), F.lit(True).alias("continued"), "size", "keep"
    )
    return written(of_root.unionByName(of_rest), "joined-runs")


def exact_duplicates(
    docs: DataFrame,
    carry: Sequence[str] | None = None,
    normalise: Callable[[Column], Column] = lambda text: text,
    keep_largest: bool = False,
) -> DataFrame:
    """One row per document with the one that stays for it.

    Returns doc (the ``carry`` columns, by default all), keep_id, group_size, kept and
    text_sha256, the digest of the normalised text.  Of texts that are equal once ``normalise``
    is applied, the row of the smallest doc_id stays, or of the largest with ``keep_largest``.

    A null text counts as an empty one, and all empty texts are equal.  A null doc_id stays only
    if its whole group has none.  Of rows that repeat both id and text, one stays.  An empty
    table gives no rows.  Columns of any name may be carried.
    """
    spark = docs.sparkSession
    text = F.col("text").cast("string") if "text" in docs.columns else F.lit(None).cast("string")
    doc_id = F.col("doc_id") if "doc_id" in docs.columns else F.lit(None)
    doc = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)])
    rows = docs.select(
        doc.alias("doc"), doc_id.cast("long").alias("doc_id"), F.coalesce(normalise(text), F.lit("")).alias("text")
    ).withColumn("place", _place(keep_largest))

    ranges = RANGES_PER_PARTITION * int(spark.conf.get("spark.sql.shuffle.partitions"))
    share = min(1.0, SAMPLED_PER_RANGE * ranges / max(docs.count(), 1))
    sampled = sorted({row["place"] for row in rows.sample(share, seed=1).select("place").collect()})
    splitters = sampled[SAMPLED_PER_RANGE::SAMPLED_PER_RANGE]

    order = Window.partitionBy("range").orderBy("place")
    before, after = F.lag("text").over(order), F.lead("place").over(order)
    compared = (
        rows.withColumn("range", _range_number(F.col("place"), splitters))
        .withColumns({"before": before, "is_last": after.isNull()})
        .select(
            "range", "place", "doc", "doc_id", "is_last",
            F.col("before").isNull().alias("is_first"),
            (F.col("before").isNull() | (F.col("before") != F.col("text"))).alias("begins"),
            F.when(F.col("before").isNull() | F.col("is_last"), F.col("text")).alias("text"),
        )
        .withColumn("run", F.sum(F.col("begins").cast("long")).over(order.rowsBetween(Window.unboundedPreceding, 0)))
    )
    run = Window.partitionBy("range", "run")
    runs = compared.withColumns(
        {"run_size": F.count(F.lit(1)).over(run), "run_keep": F.max(F.when(F.col("begins"), F.col("doc_id"))).over(run)}
    )
    digest = F.substring(F.substring_index("place", "-", -1), 1, 64)
    runs = written(runs.withColumn("text_sha256", F.lower(digest)).drop("place"), "sorted-texts")

    # A border joins two runs at most, so these rows are bounded by the number of ranges.
    joined = _joined_at_borders(runs.where("is_first or is_last"))
    found = runs.join(F.broadcast(joined), ["range", "run"], "left")
    is_joined = F.col("size").isNotNull()
    return found.select(
        "doc",
        F.when(is_joined, F.col("keep")).otherwise(F.col("run_keep")).alias("keep_id"),
        F.coalesce("size", "run_size").alias("group_size"),
        (F.col("begins") & ~F.coalesce("continued", F.lit(False))).alias("kept"),
        "text_sha256",
    )
