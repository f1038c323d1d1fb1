"""Exact duplicates against a plain dictionary of texts."""

from __future__ import annotations

from collections import Counter, defaultdict
from hashlib import sha256

from pyspark.sql import functions as F

from pushtrail.llm.content_sort import exact_duplicates

SCHEMA = "doc_id long, text string, range string, kept long"


def expected(rows, keep):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[text or ""].append(doc_id)
    found, kept = Counter(), Counter()
    for text, ids in groups.items():
        first = keep((i for i in ids if i is not None), default=None)
        kept[first] += 1
        for doc_id in ids:
            found[doc_id, first, len(ids), sha256(text.encode()).hexdigest()] += 1
    return found, kept


def check(spark, rows, keep_largest):
    found = exact_duplicates(spark.createDataFrame(rows, SCHEMA).repartition(4), keep_largest=keep_largest)
    found = found.select("doc.doc_id", "keep_id", "group_size", "text_sha256", "kept").collect()
    want, kept = expected(rows, max if keep_largest else min)
    assert Counter(tuple(row)[:4] for row in found) == want
    assert Counter(row["keep_id"] for row in found if row["kept"]) == kept
    assert all(row["doc_id"] == row["keep_id"] for row in found if row["kept"])


def test_a_group_spread_over_many_ranges_stays_whole(spark):
    # Over half of all rows have one text, so most borders between ranges fall into it.
    rows = [(i, "copied " * 50 if i % 5 < 3 else f"text {i // 10}", None, None) for i in range(-300, 300)]
    check(spark, rows, keep_largest=True)
    check(spark, rows, keep_largest=False)


def test_odd_rows(spark):
    long = "word " * 100_000
    rows = [
        (1, None, "x", 1), (2, "", "y", 2), (3, " ", None, None), (4, long, None, None), (5, long + "end", None, None), (6, long, None, None),
        (None, "nobody", None, None), (7, "nobody", None, None), (None, "alone", None, None), (8, "a,b-c", None, None), (8, "a,b-c", None, None),
        (9, "Ünïcode\x00", None, None), (-4, "Ünïcode\x00", None, None),
    ]
    check(spark, rows, keep_largest=True)
    check(spark, rows, keep_largest=False)
    check(spark, [], keep_largest=True)


def test_normalised_texts_and_carried_columns(spark):
    docs = spark.createDataFrame([(1, "A  b", "r", 5), (2, "a b", "s", 6)], SCHEMA)
    found = exact_duplicates(docs, normalise=lambda text: F.lower(F.regexp_replace(text, r"\s+", " "))).orderBy("doc.doc_id").collect()
    assert [(row["doc"]["range"], row["doc"]["kept"], row["keep_id"], row["kept"]) for row in found] == [("r", 5, 1, True), ("s", 6, 1, False)]
