"""What the operators on embeddings share: which rows count, and their components as integers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Scaled components are cut to this size, so that sums of them stay whole numbers.
LARGEST = 2**40


def is_finite(vector: Column) -> Column:
    """True for a vector without null or non-finite components; a null vector is not one."""
    low, high = F.lit(float("-inf")), F.lit(float("inf"))
    return F.coalesce(F.forall(vector, lambda c: c.isNotNull() & ~F.isnan(c) & (c > low) & (c < high)), F.lit(False))


def as_integers(vector: Column, scale: int, offset: int = 0, largest: int = LARGEST) -> Column:
    """Each component, as a double, times ``scale``, rounded down, cut to ``largest``, plus ``offset``."""
    most = float(largest)
    return F.transform(
        vector,
        lambda c: F.floor(F.greatest(F.least(c.cast("double") * scale, F.lit(most)), F.lit(-most))) + F.lit(offset).cast("long"),
    )


def longest(vectors: DataFrame, column: str) -> int:
    """Components of the longest vector; shorter ones count as ending in zeros."""
    return vectors.agg(F.max(F.size(column))).first()[0] or 0
