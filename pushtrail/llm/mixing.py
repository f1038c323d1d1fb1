"""Mix sources to target weights along a curriculum whose weights change during training.

A source's share of the mix sets how many of its words are taken.  Its schedule
says when: the integral of the schedule, scaled to the source's target, is the
number of words demanded up to a point of the training run.  Inverting that demand
at a document's offset within its source gives the document's training position,
and sorting by position gives the training order.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pushtrail.llm.common import CHUNK_ROWS, WORD, attached, row_name, running_total, written
from pushtrail.operators.joins import BROADCAST_GROUPS

#: Weights of the sources in code point order, repeated as often as needed.
WEIGHTS = (3.0, 1.0, 2.0)
#: Schedules, repeated likewise: knots (time from 0 to 1, weight), linear between them.
SCHEDULES = (
    ((0.0, 1.0), (1.0, 1.0)),
    ((0.0, 0.2), (0.5, 1.0), (1.0, 1.8)),
    ((0.0, 1.8), (0.5, 1.0), (1.0, 0.2)),
)


def source_targets(
    sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = 1.5, most: float = 2.0
) -> DataFrame:
    """Words to take from each source: (source, source_no, source_size, target).

    The targets sum to ``share`` times all words, in proportion to the weights.
    None exceeds ``most`` times its source; what that cuts off goes to the others by
    weight.  This is one level L with target = min(weight * L, most * size): sources
    that hit their cap come first when sorted by cap / weight, so L follows from
    running sums over the sources.  A null source is the last one.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    by_cap = Window.orderBy("cap_level", "source_no")
    earlier = by_cap.rowsBetween(Window.unboundedPreceding, -1)
    onward = by_cap.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy(F.lit(1))
    cycle = F.array(*[F.lit(float(w)) for w in weights])
    level = (F.col("wanted") - F.coalesce(F.sum("cap").over(earlier), F.lit(0.0))) / F.sum("weight").over(onward)
    return (
        sizes.groupBy("source")
        .agg(F.sum("size").alias("source_size"))
        .withColumn("source_no", F.row_number().over(by_name) - 1)
        .withColumn("weight", F.element_at(cycle, (F.col("source_no") % len(weights) + 1).cast("int")))
        .withColumn("cap", F.col("source_size") * F.lit(float(most)))
        .withColumn("cap_level", F.col("cap") / F.col("weight"))
        .withColumn("wanted", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        # The first source below its cap sets the level of all that follow.
        .withColumn("level", F.min(F.when(F.col("cap_level") > F.col("level"), F.struct("cap_level", "source_no", "level"))).over(everything)["level"])
        .select(
            "source", "source_no", "source_size",
            F.least("cap", F.coalesce(F.col("weight") * F.col("level"), F.col("cap"))).alias("target"),
        )
    )


def _segments(schedule: Sequence[tuple[float, float]]) -> Column:
    """The schedule's linear pieces with the demand before each, as shares of the whole demand."""
    area, pieces = 0.0, []
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False):
        pieces.append((t0, w0, (w1 - w0) / (t1 - t0), area))
        area += (w0 + w1) / 2 * (t1 - t0)
    names = ("start", "weight", "slope", "before")
    return F.array(
        *[F.struct(*[F.lit(float(v)).alias(n) for n, v in zip((*names, "area"), (*p, area), strict=True)]) for p in pieces]
    )


def _position(demand: Column, schedules: Sequence) -> Column:
    """Time at which the integrated schedule of the row's source reaches this share of its demand."""
    pieces = F.element_at(
        F.array(*[_segments(s) for s in schedules]), (F.col("source_no") % len(schedules) + 1).cast("int")
    )
    area = F.element_at(pieces, 1)["area"]
    piece = F.element_at(F.filter(pieces, lambda p: p["before"] <= demand * area), -1)
    rest = demand * area - piece["before"]
    # Solves weight * x + slope * x^2 / 2 = rest in the form that stays exact for a slope of 0.
    root = F.sqrt(F.greatest(piece["weight"] * piece["weight"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    step = F.when(rest > 0, 2 * rest / (piece["weight"] + root)).otherwise(0.0)
    return F.least(piece["start"] + step, F.lit(1.0))


def plan_curriculum(
    docs: DataFrame,
    carry: Sequence[str] | Column | None = None,
    weights: Sequence[float] = WEIGHTS,
    schedules: Sequence = SCHEDULES,
    share: float = 1.5,
    most: float = 2.0,
) -> DataFrame:
    """One row per document: what the mix takes of it and when.

    Returns doc (the ``carry`` columns, by default all, or one column), size (words), source_size,
    target, taken (words, repeats counted) and positions (one time from 0 to 1 for
    each use).  Documents of a source stand in a fixed random order; the mix walks
    through them, again from the start if the target exceeds the source, and stops
    within half a document of the target.  Null and empty texts have size 0, are
    never taken and have no positions.  A null source is a source like any other.
    Repeated rows count as documents of their own.
    """
    doc = carry if isinstance(carry, Column) else F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)])
    column = {c: F.col(c) if c in docs.columns else F.lit(None) for c in ("doc_id", "source", "text")}
    sizes = docs.select(
        doc.alias("doc"),
        column["doc_id"].cast("long").alias("doc_id"),
        column["source"].cast("string").alias("source"),
        F.xxhash64(column["text"].cast("string")).alias("text_hash"),
        F.coalesce(F.regexp_count(column["text"].cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
    )
    targets = written(source_targets(sizes, weights, share, most), "mix-targets")
    same = sizes["source"].eqNullSafe(targets["source"])
    few = targets.count() <= BROADCAST_GROUPS
    placed = sizes.join(F.broadcast(targets) if few else targets, same).drop(targets["source"])
    placed = running_total(placed, ["source_no"], ["doc_id", "text_hash", "size"], F.col("size"), "offset")
    passes = math.ceil(most)
    uses = F.array(*[F.col("offset") + F.lit(k) * F.col("source_size") for k in range(passes)])
    taken = F.filter(uses, lambda start: (F.col("size") > 0) & (start + F.col("size") / 2 < F.col("target")))
    return placed.withColumn("uses", taken).select(
        "doc", "size", "source_size", "target",
        (F.size("uses") * F.col("size")).cast("long").alias("taken"),
        F.transform("uses", lambda start: _position(start / F.col("target"), schedules)).alias("positions"),
    )


def training_order(plan: DataFrame) -> DataFrame:
    """Put the uses of all documents of a plan in the order of the training run.

    Returns the plan with ``taken`` as counted in that order, and ``places``: the number of each use
    in the whole run, from 0 without gaps.  Uses at the same position stand by ``doc``, which must tell the rows apart.
    """
    plan = written(plan, "mix-plan")
    uses = plan.select("*", F.explode("positions").alias("position"))
    chunks = uses.count() // CHUNK_ROWS + 1
    chunk = F.floor(F.col("position") * chunks)
    placed = running_total(uses, [], ["position", "doc"], F.lit(1), "place", chunk).drop("position")
    unused = plan.where(F.size("positions") == 0).withColumn("place", F.lit(None).cast("long"))
    taken = F.coalesce(F.sum(F.when(F.col("place").isNotNull(), F.col("size"))), F.lit(0))
    return placed.unionByName(unused).groupBy("doc").agg(
        *[F.any_value(c).alias(c) for c in ("size", "source_size", "target")],
        taken.alias("taken"), F.any_value("positions").alias("positions"), F.sort_array(F.collect_list("place")).alias("places"),
    )


def mixed(docs: DataFrame, stored: bool = False, **options) -> DataFrame:
    """The documents in training order: each as often as the mix uses it, range-sorted by position.

    Returns the columns of ``docs``; ``options`` are those of ``plan_curriculum``.  Null and
    empty texts are never used, so they are left out.  ``stored`` says that ``docs`` is read from
    Parquet files as it is; other tables are written first.
    """
    docs = docs if stored else written(docs, "mixed-documents")
    plan = written(plan_curriculum(docs, carry=row_name(), **options).select(F.col("doc").alias("at"), "positions").where("size(positions) > 0"), "mix-plan")
    uses = attached(plan, docs).select("doc", F.explode("positions").alias("position"))
    return uses.orderBy("position").select("doc.*")
