"""Reject documents whose statistics are far from what is usual for their language and source.

What is usual comes from the documents themselves, so it must not be bent by the
junk among them.  The minimum-covariance-determinant estimate is the mean and
covariance of the three quarters of a group's documents that lie closest together.
It is found by concentration steps: measure all distances with the current estimate,
keep the nearest three quarters, estimate again, until no determinant falls any more.  Each step is two aggregations over
all documents of all groups at once; only one small row per group goes between them.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushtrail.llm.common import small_batches, written
from pushtrail.llm.text_statistics import COUNTS, text_counts
from pushtrail.operators.joins import BROADCAST_GROUPS, join_groups

#: A statistic: log of the mean word length; symbols, repeated words and duplicate lines as shares.
DIMENSIONS = 4
#: Share of a group's documents that the estimate rests on.
CORE = 0.75
#: Steps go on while the log determinant of any group falls by more than this.
STILL_FALLING = 0.001
#: Smallest standard deviation of a statistic.  Most text has no symbols or repeats at all,
#: and a deviation below this is no sign of junk.
LEAST_DEVIATION = 0.05
#: So many typical words (and a tenth as many lines) are added to each document, which steadies short texts.
TYPICAL_WORDS = 20
#: A document is rejected beyond this Mahalanobis distance.
FARTHEST = 8.0

ESTIMATE = "struct<mean: array<double>, inverse: array<double>, log_determinant: double>"


def _chi_square_share(x: float, even_degrees: int) -> float:
    """Chi-square distribution function for an even number of degrees of freedom."""
    return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(even_degrees // 2))


def _chi_square_limit(share: float, even_degrees: int) -> float:
    low, high = 0.0, 1_000.0
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if _chi_square_share(middle, even_degrees) < share else (low, middle)
    return low


def _widening(share: float) -> float:
    """The nearest ``share`` of normal vectors has a covariance too small by this factor."""
    return share / _chi_square_share(_chi_square_limit(share, DIMENSIONS), DIMENSIONS + 2)


def _moments(vector: list[Column], chosen: Column) -> Column:
    pairs = [(i, j) for i in range(DIMENSIONS) for j in range(i, DIMENSIONS)]
    values = [F.lit(1.0), *vector, *[vector[i] * vector[j] for i, j in pairs]]
    return F.array(*[F.sum(F.when(chosen, value).otherwise(0.0)) for value in values])


def _estimator(widening: float):
    """A function of a column of moments: mean, inverse covariance and its log determinant."""

    def estimates(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        rows, columns = np.triu_indices(DIMENSIONS)
        for batch in batches:
            out = []
            for moments in batch:
                count, mean = max(moments[0], 1.0), np.array(moments[1 : DIMENSIONS + 1]) / max(moments[0], 1.0)
                covariance = np.zeros((DIMENSIONS, DIMENSIONS))
                covariance[rows, columns] = np.array(moments[DIMENSIONS + 1 :]) / count
                covariance = (np.triu(covariance) + np.triu(covariance, 1).T - np.outer(mean, mean)) * widening
                covariance += np.eye(DIMENSIONS) * LEAST_DEVIATION**2
                out.append((mean, np.linalg.inv(covariance).ravel(), np.linalg.slogdet(covariance)[1]))
            yield pd.DataFrame(out, columns=["mean", "inverse", "log_determinant"])

    return F.pandas_udf(estimates, ESTIMATE)


def _distance(vector: list[Column], estimate: Column) -> Column:
    """Squared Mahalanobis distance."""
    off = [x - estimate["mean"][i] for i, x in enumerate(vector)]
    inverse = estimate["inverse"]
    terms = [off[i] * off[j] * inverse[i * DIMENSIONS + j] for i in range(DIMENSIONS) for j in range(DIMENSIONS)]
    return sum(terms[1:], terms[0])


def robust_estimates(vectors: DataFrame, total: int, few: bool) -> DataFrame:
    """(group, members, estimate): the reweighted estimate of each group of ``vectors`` (group, x0, x1, ...).

    Two starts are concentrated side by side, one from the medians and one from all
    documents; the one that ends with the smaller determinant counts.  Then the
    estimate is taken once more, from all documents within the 97.5 % ellipsoid.
    """
    vector = [F.col(f"x{i}") for i in range(DIMENSIONS)]
    half = F.lit(0.5)
    middle = written(
        vectors.groupBy("group").agg(
            F.count(F.lit(1)).alias("members"), F.array(*[F.percentile_approx(x, half) for x in vector]).alias("mean"),
            _moments(vector, F.lit(True)).alias("moments"),
        ),
        "outlier-medians",
    )
    spread = join_groups(vectors, middle, "group", "members", total, few).groupBy("group").agg(
        F.first("members").alias("members"), F.first("mean").alias("mean"), F.first("moments").alias("moments"),
        F.array(*[F.percentile_approx(F.abs(x - F.col("mean")[i]), half) for i, x in enumerate(vector)]).alias("mad"),
    )
    precision = [1 / (F.pow(F.col("mad")[i] * 1.4826, 2) + LEAST_DEVIATION**2) for i in range(DIMENSIONS)]
    diagonal = F.array(*[precision[i] if i == j else F.lit(0.0) for i in range(DIMENSIONS) for j in range(DIMENSIONS)])
    # The starts are no estimates from a core yet, so the first step always counts as an improvement.
    unknown = F.lit(math.inf).alias("log_determinant")
    from_medians = F.struct("mean", diagonal.alias("inverse"), unknown)
    from_all = F.struct("all.mean", "all.inverse", unknown)
    starts = spread.select("*", _estimator(1.0)("moments").alias("all"))
    estimates = written(starts.select("group", "members", from_medians.alias("a"), from_all.alias("b")), "outlier-starts")
    core, falling = _estimator(_widening(CORE)), total > 0

    def better(old: str, new: str) -> Column:
        return F.when(F.col(f"{old}.log_determinant") <= F.col(f"{new}.log_determinant"), F.col(old)).otherwise(F.col(new))

    while falling:
        measured = join_groups(vectors, estimates, "group", "members", total, few).select(
            "group", "members", *vector, _distance(vector, F.col("a")).alias("da"), _distance(vector, F.col("b")).alias("db")
        )
        limits = measured.groupBy("group").agg(
            F.percentile_approx("da", F.lit(CORE)).alias("la"), F.percentile_approx("db", F.lit(CORE)).alias("lb"),
            F.first("members").alias("n"),
        )
        nearest = join_groups(measured, limits, "group", "n", total, few).groupBy("group").agg(
            F.first("members").alias("members"),
            _moments(vector, F.col("da") <= F.col("la")).alias("a"), _moments(vector, F.col("db") <= F.col("lb")).alias("b"),
        )
        found = nearest.select("group", core("a").alias("new_a"), core("b").alias("new_b"))
        fall = [F.col(f"{start}.log_determinant") - F.col(f"new_{start}.log_determinant") for start in "ab"]
        estimates = written(
            estimates.join(found, "group").select(
                "group", "members", better("a", "new_a").alias("a"), better("b", "new_b").alias("b"), F.greatest(*fall).alias("fall")
            ),
            "outlier-step",
        )
        # Determinants cannot fall for ever: LEAST_DEVIATION holds them up.
        falling = not estimates.where(F.col("fall") > STILL_FALLING).isEmpty()
    final = join_groups(vectors, estimates.select("group", "members", better("a", "b").alias("best")), "group", "members", total, few)
    inside = _distance(vector, F.col("best")) <= _chi_square_limit(0.975, DIMENSIONS)
    weighted = final.groupBy("group").agg(F.first("members").alias("members"), _moments(vector, inside).alias("moments"))
    return weighted.select("group", "members", _estimator(_widening(0.975))("moments").alias("estimate"))


def judge_documents(docs: DataFrame, carry: list[str] | None = None, farthest: float = FARTHEST) -> DataFrame:
    """One row per document: doc (the ``carry`` columns, by default all), its counts, distance and ``outlier``.

    Documents are compared within their language and source; a null is a value of its
    own.  A group of one document, or of equal ones, has no outliers.  Null and empty
    texts have counts of 0 and sit at their group's average.  An empty table gives no rows.
    """

    def count(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for texts in batches:
            yield pd.DataFrame([text_counts(text) for text in texts], columns=list(COUNTS))

    counted = F.pandas_udf(count, ", ".join(f"{name} long" for name in COUNTS))
    lang, source, text = (F.col(c) if c in docs.columns else F.lit(None).cast("string") for c in ("lang", "source", "text"))
    doc = F.struct(*[F.col(f"`{c}`") for c in (docs.columns if carry is None else carry)])
    rows = docs.select(
        doc.alias("doc"), F.to_json(F.struct(lang.alias("lang"), source.alias("source"))).alias("group"),
        counted(text.cast("string")).alias("counts"),
    ).select("doc", "group", "counts.*")
    with small_batches(docs.sparkSession):
        rows = written(rows, "outlier-counts")
    groups = written(
        rows.groupBy("group").agg(
            F.count(F.lit(1)).alias("members"), (F.sum("word_chars") / F.greatest(F.sum("n_words"), F.lit(1))).alias("length")
        ),
        "outlier-groups",
    )
    total, few = rows.count(), groups.count() <= BROADCAST_GROUPS
    words, lines = F.col("n_words") + TYPICAL_WORDS, F.col("n_lines") + TYPICAL_WORDS / 10
    statistics = [
        F.log((F.col("word_chars") + TYPICAL_WORDS * F.greatest("length", F.lit(1.0))) / words),
        F.sqrt(F.col("n_symbols") / words),
        F.col("n_repeat_words") / words,
        F.col("n_dup_lines") / lines,
    ]
    vector = [statistic.alias(f"x{i}") for i, statistic in enumerate(statistics)]
    vectors = written(
        join_groups(rows.drop("doc"), groups, "group", "members", total, few).select("group", *vector), "outlier-vectors"
    )
    estimates = written(
        robust_estimates(vectors, total, few).join(groups.select("group", "length"), "group"), "outlier-estimates"
    )
    distance = F.sqrt(_distance(statistics, F.col("estimate")))
    return (
        join_groups(rows, estimates, "group", "members", total, few)
        .select("doc", *COUNTS, distance.alias("distance"))
        .withColumn("outlier", F.col("distance") > farthest)
    )
