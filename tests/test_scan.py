"""The hot-key-proof prefix scan equals a plain window, however the rows are chunked."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from pushtrail.operators.scan import prefix_scan


@pytest.mark.parametrize("ascending", [True, False])
def test_scan_matches_window(spark, ascending):
    rnd = random.Random(7)
    rows = []
    for i in range(3000):
        key = "hot" if i % 3 else rnd.choice(["a", "b", None])
        value = None if rnd.random() < 0.2 else rnd.randint(-5, 9)
        rows.append((key, i, value))
    df = spark.createDataFrame(rows, "k string, o long, v long")
    got = prefix_scan(df, ["k"], [("o", ascending)], sums={"s": "v"}, lasts={"l": "v"}, chunks=16)
    order = F.col("o").asc() if ascending else F.col("o").desc()
    w = Window.partitionBy("k").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("*", F.sum("v").over(w).alias("s"), F.last("v", ignorenulls=True).over(w).alias("l"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


@pytest.mark.parametrize("ascending", [True, False])
def test_scan_with_given_chunks(spark, ascending):
    rnd = random.Random(11)
    rows = [("hot" if i % 4 else rnd.choice(["a", None]), i, None if rnd.random() < 0.3 else rnd.randint(0, 9)) for i in range(2000)]
    df = spark.createDataFrame(rows, "k string, o long, v long")
    chunk = F.floor(F.col("o") / 37) if ascending else -F.floor(F.col("o") / 37)
    got = prefix_scan(df, ["k"], [("o", ascending)], sums={"s": "v"}, lasts={"l": "v"}, chunk=chunk)
    order = F.col("o").asc() if ascending else F.col("o").desc()
    w = Window.partitionBy("k").orderBy(order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    want = df.select("*", F.sum("v").over(w).alias("s"), F.last("v", ignorenulls=True).over(w).alias("l"))
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(map(tuple, want.collect()), key=repr)


def test_scan_keeps_the_named_columns_only(spark):
    df = spark.createDataFrame([("a", 1, 5, 3), ("a", 2, 6, 4), (None, 1, 7, 5)], "k string, o long, v long, w long")
    got = prefix_scan(df, ["k"], [("o", True)], sums={"s": "v"}, chunk=F.col("o"), keep=["o"])
    assert got.columns == ["o", "s"] and sorted(map(tuple, got.collect())) == [(1, 5), (1, 7), (2, 11)]
