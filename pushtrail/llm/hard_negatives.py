"""Mine hard negatives: rows of another label that are nearly as similar to an anchor as its positives are.

Similarity is the inner product of integer vectors.  The best rows are found by the threshold
algorithm.  For each dimension the rows are sorted by that component.  All lists are read from
both ends at once, and every row met is scored in full.  A row not yet met is at most as good as
the components where the lists were left, taken together.  Once that falls below the last row
that an anchor's answer needs, no other row can enter it.  What is met at which depth is the same
for all anchors, so many of them read the lists together, as products of matrices.

The table is cut into blocks, so that lists fit in memory, and so are the anchors.  Every block of
anchors searches every block of rows, and the best of all blocks are put together.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pushtrail.llm.common import written
from pushtrail.llm.vectors import as_integers, is_finite, longest

SCALE = 256
#: Rows and anchors of a block.
BLOCK_ROWS, BLOCK_ANCHORS = 50_000, 20_000
#: Anchors that read the lists together, and the rows they meet before they first look at the threshold; then ever more.
ANCHORS_AT_ONCE, FIRST_ROWS, MOST_ROWS = 256, 1_024, 8_192
#: Components are cut to this size, and scores to that of a long.
LARGEST_COMPONENT, LARGEST_SCORE = 2**62, 2**63 - 1


class Vectors(NamedTuple):
    """Rows of a block: their ids, labels and integer vectors."""

    ids: np.ndarray
    labels: np.ndarray
    x: np.ndarray

    def at(self, places: np.ndarray) -> Vectors:
        return Vectors(*(column[places] for column in self))


def _scores(anchors: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Inner products of all anchors with all rows, whole numbers cut to LARGEST_SCORE."""
    if anchors.dtype == float:
        return anchors @ rows.T
    # A sum that fits a long comes out right even if parts of it do not fit.
    about, whole = anchors.astype(float) @ rows.astype(float).T, anchors @ rows.T
    return np.where(np.abs(about) < 2.0**63, whole, np.where(about > 0, LARGEST_SCORE, -LARGEST_SCORE))


def _best_of_each(found: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``count`` best of each anchor among the columns (anchor, score, id), and which of them are the last allowed."""
    found = found[:, np.lexsort((found[2], -found[1], found[0]))]
    rank = np.arange(found.shape[1]) - np.searchsorted(found[0], found[0])
    return found[:, rank < count], rank[rank < count] == count - 1


def top_scores(rows: Vectors, anchors: Vectors, windows: np.ndarray, same_label: bool, count: int) -> Iterator[tuple[int, np.ndarray]]:
    """The best rows of each anchor in each of its windows of scores, ties by smaller id.

    ``windows`` holds (low, high) by anchor and window.  Yields the number of a window and columns
    of three: an anchor's place, a score and the row's id.
    """
    n = len(rows.ids)
    by_component = np.argsort(rows.x, axis=0)
    lists = np.take_along_axis(rows.x, by_component, axis=0).astype(float)
    place = np.argsort(by_component, axis=0)
    depth = np.minimum(place, n - 1 - place).min(axis=1)
    met = np.argsort(depth, kind="stable")
    rows, depth = rows.at(met), depth[met]
    low, high = windows[:, :, 0].copy(), windows[:, :, 1]
    for begin in range(0, len(anchors.ids), ANCHORS_AT_ONCE):
        asking = np.arange(begin, min(begin + ANCHORS_AT_ONCE, len(anchors.ids)))
        best = [np.zeros((3, 0), np.int64) for _ in range(windows.shape[1])]
        done, step = 0, FIRST_ROWS
        while len(asking):
            new, own = rows.at(slice(done, done + step)), anchors.at(asking)
            scores = _scores(own.x, new.x)
            useful = (scores >= low[asking].min(axis=1)[:, None]) & (scores <= high[asking].max(axis=1)[:, None])
            who, which = np.nonzero(useful & ((own.labels[:, None] == new.labels) == same_label) & (own.ids[:, None] != new.ids))
            found = np.stack([asking[who], scores[who, which].astype(np.int64), new.ids[which]])
            for window in range(len(best)):
                inside = (found[1] >= low[found[0], window]) & (found[1] <= high[found[0], window])
                if inside.any():
                    best[window], last = _best_of_each(np.hstack([best[window], found[:, inside]]), count)
                    # From now on only a row as good as the last one can enter.
                    low[best[window][0, last], window] = best[window][1, last]
            done, step = done + step, min(2 * step, MOST_ROWS)
            if done >= n:
                break
            lower, upper = lists[depth[done]], lists[n - 1 - depth[done]]
            x = own.x.astype(float)
            threshold = np.maximum(x, 0) @ upper + np.minimum(x, 0) @ lower
            rounding = 1e-12 * (np.abs(x) @ np.maximum(np.abs(lower), np.abs(upper)))
            asking = asking[threshold + rounding >= low[asking].min(axis=1)]
        yield from enumerate(best)


def _by_size(vectors: Vectors) -> Iterator[tuple[np.ndarray, Vectors]]:
    """The vectors of small components as doubles, whose products are exact and fast, and the others as they are."""
    small = (np.abs(vectors.x) <= isqrt(2**53 // vectors.x.shape[1])).all(axis=1)
    for places, kind in ((np.flatnonzero(small), float), (np.flatnonzero(~small), np.int64)):
        if len(places):
            part = vectors.at(places)
            yield places, part._replace(x=part.x.astype(kind))


def _search(anchors: DataFrame, rows: DataFrame, same_label: bool, count: int, width: int) -> DataFrame:
    """Search all blocks of ``rows`` for each of the ``anchors`` (vec_id, label, x, windows).

    Returns anchor_id, window (its number), vec_id and score, ``count`` rows a window at most.
    """
    row_blocks, anchor_blocks = (max(1, -(-t.count() // size)) for t, size in ((rows, BLOCK_ROWS), (anchors, BLOCK_ANCHORS)))

    def spread(table: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return table.withColumns(
            {own: F.pmod(F.xxhash64("vec_id"), F.lit(own_blocks)), other: F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1)))}
        )

    def vectors(table: pa.Table) -> Vectors:
        lists = table["x"].combine_chunks()
        x = np.zeros((len(lists), max(width, 1)), np.int64)
        x[np.arange(x.shape[1]) < pc.list_value_length(lists).to_numpy()[:, None]] = lists.flatten().to_numpy()
        return Vectors(table["vec_id"].to_numpy(), table["label"].to_numpy(), x)

    def search(asking: pa.Table, table: pa.Table) -> pa.Table:
        answers = [(np.zeros(0, np.int32), *np.zeros((3, 0), np.int64))]
        if len(asking) and len(table):
            listed = asking["windows"].to_pylist()
            # Anchors with fewer windows than others get some that hold no score.
            windows = np.array([w + [[LARGEST_SCORE, -LARGEST_SCORE]] * (max(map(len, listed)) - len(w)) for w in listed], np.int64)
            parts = list(_by_size(vectors(table)))
            for places, asked in _by_size(vectors(asking)):
                for _, part in parts:
                    if part.x.dtype != asked.x.dtype:
                        part, some = part._replace(x=part.x.astype(np.int64)), asked._replace(x=asked.x.astype(np.int64))
                    else:
                        some = asked
                    for window, (anchor, score, vec_id) in top_scores(part, some, windows[places], same_label, count):
                        answers.append((np.full(len(anchor), window, np.int32), some.ids[anchor], vec_id, score))
        window, anchor_id, vec_id, score = map(np.concatenate, zip(*answers, strict=True))
        return pa.table({"anchor_id": anchor_id, "window": window, "vec_id": vec_id, "score": score})

    asking = spread(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks)
    table = spread(rows, "row_block", row_blocks, "anchor_block", anchor_blocks)
    keys = ["anchor_block", "row_block"]
    found = asking.groupBy(*keys).cogroup(table.groupBy(*keys)).applyInArrow(search, "anchor_id long, window int, vec_id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(
    embeddings: DataFrame, is_anchor: str, positives: int = 5, negatives: int = 5, low_percent: int = 80, high_percent: int = 100
) -> DataFrame:
    """The best negatives for each anchor and each of its positives.

    ``embeddings`` has vec_id, label and embedding; ``is_anchor`` is a condition on vec_id and
    label.  An anchor's positives are the best other rows of its label.  A negative has another label and
    scores from ``low_percent`` to ``high_percent`` of the positive.  Returns anchor_id,
    positive_id, rank (from 1), negative_id, positive_score and negative_score.  Equal scores stand
    by smaller vec_id.

    Rows with a null vec_id, label or vector, or with a null or non-finite component, take no
    part.  Rows that share a vec_id count as one: the least by label and vector.  A shorter
    vector counts as ending in zeros.  Scores are exact as far as a long holds them.  An anchor without positives or negatives, and an empty
    table, give no rows.  Other columns are ignored.
    """
    usable = F.col("vec_id").isNotNull() & F.col("label").isNotNull() & is_finite(F.col("embedding"))
    row = F.struct(F.col("label").cast("long").alias("label"), as_integers(F.col("embedding"), SCALE, largest=LARGEST_COMPONENT).alias("x"))
    rows = embeddings.where(usable).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min(row).alias("row"))
    rows = written(rows.select("vec_id", "row.*"), "integer-vectors")
    width, anchors = longest(rows, "x"), rows.where(is_anchor)
    everything = F.array(F.array(F.lit(-LARGEST_SCORE), F.lit(LARGEST_SCORE)))
    anchors = written(anchors.withColumn("windows", everything), "anchors")
    found = written(_search(anchors, rows, True, positives, width), "positives")

    score = F.col("score")
    # Whole scores s with low_percent * positive <= 100 * s <= high_percent * positive.
    percent = score.cast("decimal(20)")
    window = F.array(F.ceil(percent * low_percent / 100).cast("long"), F.floor(percent * high_percent / 100).cast("long"))
    listed = found.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.sort_array(F.collect_list(F.struct("rank", window.alias("window")))).alias("listed"))
    asking = written(anchors.drop("windows").join(listed, "vec_id").withColumn("windows", F.col("listed.window")).drop("listed"), "asking-anchors")
    mined = _search(asking, rows, False, negatives, width)
    of_positive = found.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("vec_id").alias("positive_id"), score.alias("positive_score"))
    return mined.join(of_positive, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
