"""Hand-built cases for every branch and boundary of attribution, the scalar keys and the stats merge.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pushtrail.functions import file_extension, is_web_commit, repo_key
from pushtrail.operators import attribution as A
from pushtrail.operators import stats as S
from pushtrail.operators.components import connected_components
from pushtrail.operators.feed import classify
from pushtrail.operators.scan import prefix_scan
from pushtrail.schemas import DECODED_FILE, EXTENSION_STATS

DAY = dt.datetime(2026, 3, 2, tzinfo=dt.timezone.utc)


def at(h: int, m: int) -> dt.datetime:
    return DAY + dt.timedelta(hours=h, minutes=m)


VIEW = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("sha", T.StringType()),
        T.StructField("url", T.StringType()),
        T.StructField("repo", T.StringType()),
        T.StructField("committer_name", T.StringType()),
        T.StructField("committer_email", T.StringType()),
        T.StructField("committer_date", T.TimestampType()),
        T.StructField("files", T.ArrayType(DECODED_FILE)),
    ]
)
PUSHES = T.StructType(
    [
        T.StructField("seq", T.LongType()),
        T.StructField("arrival_ts", T.TimestampType()),
        T.StructField("repo", T.StringType()),
        T.StructField("push_id", T.LongType()),
        T.StructField("shas", T.ArrayType(T.StringType())),
        T.StructField("commit_size", T.IntegerType()),
        T.StructField("created_at", T.TimestampType()),
    ]
)

WEB = ("WebEditor", "noreply@codehost.example")
DEV = ("dev", "dev@example.com")


def commit(seq, arrival, repo, sha, committed, who=DEV):
    return (seq, arrival, sha, f"https://h/repos/{repo}/commits/{sha}", repo, who[0], who[1], committed, [])


@pytest.fixture(scope="module")
def cascade(spark):
    pushes = spark.createDataFrame(
        [
            (2, at(10, 0), "o/r", 100, ["a", "b"], 2, at(10, 0)),
            (3, at(10, 1), "o/r", 101, ["a", "w"], 20, at(10, 1)),
            (8, at(10, 10), "o/r", 102, ["x"], 21, at(10, 9)),
            (9, at(10, 11), "o/r", 103, ["y"], 30, at(10, 5)),
        ],
        PUSHES,
    )
    commits = spark.createDataFrame(
        [
            commit(1, at(9, 59), "o/r", "b", at(9, 50)),
            commit(4, at(10, 2), "o/r", "a", at(9, 50)),
            commit(5, at(10, 3), "o/r", "w", at(9, 50), WEB),
            commit(6, at(10, 4), "o/r", "c", at(9, 50)),
            commit(7, at(10, 5), "o/other", "a", at(9, 50)),
            commit(10, at(10, 12), "o/r", "d", at(10, 0)),
            commit(11, at(10, 13), "o/r", "e", at(10, 9)),
            commit(12, at(10, 14), "o/r", "f", at(10, 0), WEB),
            commit(13, at(10, 15), "o/r", "a", at(9, 50)),
            commit(14, at(11, 0), "o/r", "b", at(10, 30)),
            (15, at(10, 20), "s", None, None, "x", "y", at(9, 0), []),
            (16, at(10, 21), "t", "https://h/users/o", None, WEB[0], WEB[1], at(9, 0), []),
        ],
        VIEW,
    )
    rows = A.enrich_commits(commits, pushes).collect()
    return {r["seq"]: r for r in rows}


EXPECTED = {
    1: ("none", None),
    4: ("sha", 100),
    5: ("sha", 101),
    6: ("none", None),
    7: ("none", None),
    10: ("large_push", 102),
    11: ("none", None),
    12: ("web", -1),
    13: ("sha", 100),
    14: ("none", None),
    15: ("none", None),
    16: ("web", -1),
}


@pytest.mark.parametrize("seq", sorted(EXPECTED))
def test_cascade_rule(cascade, seq):
    assert (cascade[seq]["match_rule"], cascade[seq]["push_id"]) == EXPECTED[seq]


def test_cascade_one_row_per_commit(cascade):
    assert sorted(cascade) == sorted(EXPECTED)


def test_web_push_is_dated_at_commit(cascade):
    assert cascade[12]["pushed_from_web"] is True
    assert cascade[12]["push_date"].replace(tzinfo=None) == at(10, 0).replace(tzinfo=None)
    assert cascade[4]["pushed_from_web"] is False
    assert cascade[1]["pushed_from_web"] is None


def test_scalar_keys(spark):
    names = ["a.js", "a.tar.gz", ".gitignore", "lib.so.1", "Makefile", "a.JS", "a.Rmd", "a.c++", "d.d/file", "a.", "",
             None, "x.js\n"]
    df = spark.createDataFrame([(n,) for n in names], "f string")
    got = [r[0] for r in df.select(file_extension("f")).collect()]
    assert got == ["js", "gz", "gitignore", "1"] + ["unknown"] * 9

    urls = ["https://h/repos/o/r/commits/1", "https://h/repos/myrepos/tool/commits/1", "https://h/users/o", "",
            None, "https://h/repos/o", "https://h/repos/o/", "https://h/repos//r"]
    df = spark.createDataFrame([(u,) for u in urls], "u string")
    got = [r[0] for r in df.select(repo_key("u")).collect()]
    assert got == ["o/r", "myrepos/tool", None, None, None, None, None, None]

    ids = [WEB, ("WebEditor", "other@x"), ("x", WEB[1]), ("webeditor", WEB[1]), ("WebEditor ", WEB[1]), (None, None)]
    df = spark.createDataFrame(ids, "n string, e string")
    assert [r[0] for r in df.select(is_web_commit("n", "e")).collect()] == [True] + [False] * 5


def stats_df(spark, rows):
    schema = T.StructType(
        [
            T.StructField("date", T.StringType()),
            T.StructField("totalCommits", T.LongType()),
            T.StructField("filesEdited", T.ArrayType(EXTENSION_STATS)),
        ]
    )
    return spark.createDataFrame(rows, schema)


def test_merge_example(spark):
    left = stats_df(spark, [("ha", 1, [("java", 1, 2, 3, 0, 1), ("blabla", 1, 2, 3, 0, 1)])])
    right = stats_df(spark, [("ha", 1, [("java", 2, 3, 4, 0, 0)])])
    (row,) = S.merge_stats(left, right).collect()
    assert row["date"] == "ha" and row["totalCommits"] == 2
    assert [tuple(e) for e in row["filesEdited"]] == [("blabla", 1, 2, 3, 0, 1), ("java", 3, 5, 7, 0, 1)]


def test_merge_is_commutative_and_associative(spark):
    a = stats_df(spark, [("h1", 1, [("js", 1, 1, 1, 0, 0)]), ("h2", 2, [])])
    b = stats_df(spark, [("h1", 3, [("css", 2, 0, 0, 1, 0), ("js", 5, 5, 0, 0, 1)])])
    c = stats_df(spark, [("h2", 1, [("py", 1, 0, 0, 0, 1)])])

    def rows(df):
        return sorted((r["date"], r["totalCommits"], [tuple(e) for e in r["filesEdited"]]) for r in df.collect())

    assert rows(S.merge_stats(a, b, c)) == rows(S.merge_stats(c, b, a))
    assert rows(S.merge_stats(S.merge_stats(a, b), c)) == rows(S.merge_stats(a, S.merge_stats(b, c)))


def test_documented_example(spark):
    files = [("web/app.js", "modified", 28, 23), ("web/site.css", "modified", 1, 2)]
    view = spark.createDataFrame(
        [(1, at(12, 0), "s", "u", "o/r", "n", "e", dt.datetime(2013, 2, 6, 11, 5, tzinfo=dt.timezone.utc), files)], VIEW
    )
    (row,) = S.hourly_commit_stats(view).collect()
    assert row["date"] == "2013-02-06 11" and row["totalCommits"] == 1
    assert [tuple(e) for e in row["filesEdited"]] == [("css", 1, 2, 0, 0, 1), ("js", 28, 23, 0, 0, 1)]


def test_snapshot_windows(spark):
    view = spark.createDataFrame(
        [
            (1, at(10, 1), "s1", "u", "o/r", "n", "e", at(10, 0), [("a.js", "added", 1, 0)]),
            (2, at(10, 12), "s2", "u", "o/r", "n", "e", at(10, 30), [("b.css", None, 2, 2)]),
            (3, at(10, 13), "s3", "u", "o/r", "n", "e", at(10, 40), []),
        ],
        VIEW,
    )
    rows = sorted(S.stats_snapshots(view).collect(), key=lambda r: r["window_end"])
    assert [(r["window_end"].minute, r["totalCommits"]) for r in rows] == [(5, 1), (15, 3)]
    assert [e["name"] for e in rows[1]["filesEdited"]] == ["css", "js"]


def test_push_retention_half_open(spark):
    pushes = spark.createDataFrame([(2, at(10, 0), "o/r", 100, ["a"], 1, at(10, 0))], PUSHES)
    commits = spark.createDataFrame(
        [
            commit(1, at(9, 59), "o/r", "x", at(9, 0)),
            commit(3, at(10, 0), "o/r", "x", at(9, 0)),
            commit(4, at(10, 59), "o/r", "x", at(9, 0)),
            commit(5, at(11, 0), "o/r", "x", at(9, 0)),
            commit(6, at(10, 30), "o/q", "x", at(9, 0)),
        ],
        VIEW,
    )
    (row,) = A.push_retention(commits, pushes).collect()
    assert row["commits_seen"] == 2


def test_a_body_is_one_object_with_nothing_after_it(spark):
    # Bodies made up for the test.
    bodies = ['{"id": "1", "type": "T", "created_at": "2026-03-02T00:00:00Z"}', '{"a": 1} xyz', '{"a": 1}, {"a": 2}', '{"a": 1, "a": 2}', "[1]"]
    rows = [(i, None, "evt.watch.insert", body) for i, body in enumerate(bodies)]
    feed = spark.createDataFrame(rows, "seq long, arrival_ts timestamp, routing_key string, body string")
    reasons = {r["seq"]: r["reason"] for r in classify(feed).collect()}
    assert reasons == {0: None, 1: "malformed", 2: "malformed", 3: "malformed", 4: "malformed"}


def test_a_later_run_sees_new_rows(spark, tmp_path):
    path = str(tmp_path / "rows")
    for n in (1, 2):
        spark.createDataFrame([(1, n, n)], "k int, t long, v long").coalesce(1).write.mode("append").parquet(path)
        summed = prefix_scan(spark.read.parquet(path), ["k"], [("t", True)], sums={"total": "v"}, chunk=F.col("t"))
        assert summed.count() == n
    assert spark.sparkContext._jsc.getPersistentRDDs().size() == 0


def test_a_long_chain_of_forks_is_one_family(spark):
    links = spark.createDataFrame([(f"r{i:03}", f"r{i + 1:03}") for i in range(200)], "a string, b string")
    found = connected_components(links).collect()
    assert len(found) == 201 and {r["component"] for r in found} == {"r000"}
