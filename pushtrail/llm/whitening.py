"""Whiten embeddings: project them on the main directions of their covariance, each with variance 1.

Spark sums the vectors and then the products of their centred components, so the
covariance covers every row.  It is as large as the vectors are long, however many there are,
and its largest eigenvalues and their directions are found by contour integration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushtrail.llm.eigenpairs import largest_eigenpairs
from pushtrail.llm.vectors import as_integers, is_finite, longest

#: Components become whole numbers: scaled, rounded down and shifted.
SCALE, OFFSET = 1024, 100_000


def _matrix(column: pa.Array, width: int, fill: int) -> np.ndarray:
    """Lists of integers as rows of one array; short ones are filled up."""
    lengths = np.diff(column.offsets.to_numpy())
    found = np.full((len(column), width), fill, np.int64)
    found[np.arange(width) < lengths[:, None]] = column.flatten().to_numpy(zero_copy_only=False)
    return found


def _products(rows: DataFrame, read) -> DataFrame:
    """(i, j, value): sums over all rows of the products of the arrays' columns that ``read`` makes of a batch."""

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            part = read(batch)
            total = total + part.T @ part
        if np.ndim(total):
            i, j = np.indices(total.shape)
            yield pa.RecordBatch.from_arrays([pa.array(i.ravel()), pa.array(j.ravel()), pa.array(total.ravel())], ["i", "j", "value"])

    return rows.mapInArrow(add_up, "i long, j long, value double").groupBy("i", "j").agg(F.sum("value").alias("value"))


def _collected(products: DataFrame, width: int) -> np.ndarray:
    found = np.zeros((width, width))
    for i, j, value in products.collect():
        found[i, j] = value
    return found


@dataclass(frozen=True)
class Whitening:
    """What makes a vector white: its integer form, minus the mean, times ``directions``.

    ``sums`` are exact.  ``eigenvalues`` fall; ``explained`` are their shares of the whole variance.
    """

    count: int
    sums: list[int]
    eigenvalues: np.ndarray
    explained: np.ndarray
    directions: np.ndarray

    def centred(self, x: np.ndarray) -> np.ndarray:
        """Rows minus the mean: first its whole part, exactly, and then the rest."""
        whole = [s // self.count for s in self.sums]
        rest = [(s - w * self.count) / self.count for s, w in zip(self.sums, whole, strict=True)]
        return (x - np.array(whole, np.int64)).astype(float) - np.array(rest)

    def project(self, x: np.ndarray) -> np.ndarray:
        return self.centred(x) @ (self.directions / np.sqrt(self.eigenvalues))

    def deviations(self, x: np.ndarray) -> list[int | None]:
        """Sum of (count * x - sum)^2 over a row, exactly; None where it exceeds 64 bits."""
        sums = np.array(self.sums, object)
        largest = self.count * int(np.abs(x).max(initial=0)) + max(map(abs, self.sums), default=0)
        if largest < 2**62:
            apart = self.count * x - sums.astype(np.int64)
            if int(np.abs(apart).max(initial=0)) ** 2 * max(x.shape[1], 1) < 2**63:
                return (apart * apart).sum(axis=1).tolist()
        apart = self.count * x.astype(object) - sums
        return [total if total < 2**63 else None for total in map(int, (apart * apart).sum(axis=1))]


def integer_vectors(embeddings: DataFrame, vector: str = "embedding") -> DataFrame:
    """The rows whose vector is finite, with their columns in ``row`` and the vector's integer form in ``x``."""
    row = F.struct(*[F.col(f"`{c}`") for c in embeddings.columns])
    return embeddings.where(is_finite(F.col(vector))).select(row.alias("row"), as_integers(F.col(vector), SCALE, OFFSET).alias("x"))


def fit(vectors: DataFrame, components: int = 8) -> Whitening | None:
    """Fit the whitening to all ``vectors`` (x); None if there are none."""
    width, x = longest(vectors, "x"), vectors.select("x")
    count = x.count()
    if not count:
        return None
    by_place = {place: (total, n) for place, total, n in x.select(F.posexplode("x")).groupBy("pos").agg(F.sum(F.col("col").cast("decimal(20,0)")), F.count("col")).collect()}
    sums = [int(by_place[k][0]) + OFFSET * (count - by_place[k][1]) for k in range(width)]
    mean = Whitening(count, sums, np.ones(width), np.ones(width), np.eye(width))
    covariance = _collected(_products(x, lambda batch: mean.centred(_matrix(batch.column(0), width, OFFSET))), width) / count
    covariance = (covariance + covariance.T) / 2
    eigenvalues, directions = largest_eigenpairs(covariance, components)
    return Whitening(count, sums, eigenvalues, eigenvalues / (np.trace(covariance) or 1.0), directions)


def identity_error(vectors: DataFrame, model: Whitening) -> float:
    """How far the covariance of the whitened ``vectors`` is from the identity, at most in any entry."""
    width, kept = len(model.sums), len(model.eigenvalues)

    def whitened(batch: pa.RecordBatch) -> np.ndarray:
        # A column of ones adds up the whitened values themselves.
        return np.c_[model.project(_matrix(batch.column(0), width, OFFSET)), np.ones(batch.num_rows)]

    products = _collected(_products(vectors.select("x"), whitened), kept + 1) / model.count
    mean = products[-1, :-1]
    return float(np.abs(products[:-1, :-1] - np.outer(mean, mean) - np.eye(kept)).max(initial=0))


def whitened_embeddings(embeddings: DataFrame, vector: str = "embedding", components: int = 8) -> DataFrame:
    """One row for each embedding and component, up to ``components``, the largest variance first.

    Returns row (all columns of ``embeddings``), component (from 1), n (vectors fitted), deviation
    (sum of (n * x - S)^2, S being the sums of all x; null if beyond 64 bits), whitened, explained
    (share of the whole variance) and identity_error (the same on every row).

    A vector that is null or has a null or non-finite component is left out.  A vector shorter
    than others counts as ending in zeros.  Components without variance are left out, so equal
    vectors alone, or an empty table, give no rows.  Repeated rows count as often as they occur.
    """
    vectors = integer_vectors(embeddings, vector)
    model = fit(vectors, components)
    if model is None or not len(model.eigenvalues):
        return vectors.where(F.lit(False)).selectExpr(
            "row", "0 component", "0L n", "0L deviation", "0D whitened", "0D explained", "0D identity_error"
        )
    width, error = len(model.sums), identity_error(vectors, model)

    @F.pandas_udf("struct<deviation: long, whitened: array<double>>")
    def apply(x: pd.Series) -> pd.DataFrame:
        rows = _matrix(pa.array(x, pa.list_(pa.int64())), width, OFFSET)
        return pd.DataFrame({"deviation": pd.array(model.deviations(rows), "Int64"), "whitened": list(model.project(rows))})

    explained = F.array(*[F.lit(float(share)) for share in model.explained])
    return (
        vectors.select("row", apply("x").alias("found"))
        .select("row", "found.deviation", F.posexplode("found.whitened").alias("place", "whitened"))
        .select(
            "row", (F.col("place") + 1).alias("component"), F.lit(model.count).cast("long").alias("n"), "deviation", "whitened",
            F.get(explained, F.col("place")).alias("explained"), F.lit(error).alias("identity_error"),
        )
    )
