"""Attribute each commit to the push that delivered it.

A push row ``p`` is *visible* to a commit row ``c`` when both name the same
repository, ``p`` arrived first (``p.seq < c.seq``) and is still retained
(``c.arrival_ts < p.arrival_ts + retention``).  The rules, first that applies:

1. ``sha``: the first-arrived visible push that lists the commit's SHA.
2. ``web``: a web-editor commit gets a stand-in push ``(-1, committer date, true)``.
3. ``large_push``: the first-arrived visible push declaring more than 20 commits
   (so its list is incomplete) created strictly after the committer date.
4. ``none``.

Inputs are a commit view (``seq``, ``arrival_ts``, ``sha``, ``repo``,
``committer_date`` and the committer name and email) and a minimized push view
(``seq``, ``arrival_ts``, ``repo``, ``push_id``, ``shas``, ``commit_size``,
``created_at``).  ``seq`` grows with ``arrival_ts`` and commits and pushes share
one clock, so "first to arrive" is "smallest seq".

Scale: nothing is joined on the repository alone and no commit is paired with
pushes it does not take.  The SHA rule joins each commit with one row per
(repository, SHA) and bucket of time.  The large-push rule numbers
each repository's large pushes, turns a commit's visibility into an index range
and finds the first qualifying push in it by doubling over block maxima; it
runs only for commits the first two rules left open.  Ordered scans use
``prefix_scan``, which cuts a hot key into many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushtrail.functions import is_web_commit
from pushtrail.operators.scan import CHUNK_US, prefix_scan
from pushtrail.session import checkpoint_root

RETENTION_SECONDS = 3600
LARGE_PUSH_MIN = 20  # a push is large when it declares more than this many commits
_US = 1_000_000
_MAX_LONG = 2**63 - 1
SLOTS = 64  # pushes of one SHA are reduced to so many slots of time per retention


def minimize_pushes(pushes: DataFrame) -> DataFrame:
    """The push fields attribution needs, copied unchanged."""
    commits = F.col("payload.commits")
    return pushes.select(
        "seq",
        "arrival_ts",
        F.col("repo.name").alias("repo"),
        F.col("payload.push_id").alias("push_id"),
        F.when(commits.isNull(), F.array().cast("array<string>"))
        .otherwise(F.transform(commits, lambda x: x["sha"]))
        .alias("shas"),
        F.col("payload.size").alias("commit_size"),
        "created_at",
    )


def large_pushes(pushes: DataFrame, min_size: int = LARGE_PUSH_MIN) -> DataFrame:
    """Pushes declaring more than ``min_size`` commits, with how many they list."""
    listed = F.when(F.col("payload.commits").isNull(), 0).otherwise(F.size("payload.commits"))
    return pushes.where(F.col("payload.size") > min_size).select(
        "seq",
        F.col("payload.push_id").alias("push_id"),
        F.col("repo.name").alias("repo"),
        F.col("payload.size").alias("commit_size"),
        listed.cast("int").alias("listed"),
    )


def commit_probe(view: DataFrame) -> DataFrame:
    """The commit columns attribution reads, with the web-editor flag."""
    return view.select(
        "seq",
        "sha",
        "repo",
        "arrival_ts",
        "committer_date",
        is_web_commit("committer_name", "committer_email").alias("is_web"),
    )


def _micros(ts) -> Column:
    return F.unix_micros(F.col(ts) if isinstance(ts, str) else ts)


def _tagged_by_sha(probe: DataFrame, pushes: DataFrame, retention_s: int) -> DataFrame:
    """The probe commits, each once, with push_seq, push_id and push_date of the push that lists them (null when none).

    The pushes of a (repository, SHA) are first reduced to the first and the last arrival
    in each slot of time.  A commit reads the slots of its own and the previous bucket, at
    most ``2 * SLOTS`` of them, which cover the retention.  The push it takes is the first
    one of a slot, unless a slot has several pushes and the retention ends between them;
    only such commits go to ``_scanned_by_sha``.
    """
    checkpoint_root(probe.sparkSession)
    slot_us = -(-retention_s * _US // SLOTS)
    push = F.struct(_micros("arrival_ts").alias("t"), "seq", "push_id", "created_at")
    listed = pushes.where(F.col("repo").isNotNull()).select(
        "repo", F.explode(F.array_distinct("shas")).alias("sha"), push.alias("push")
    ).where(F.col("sha").isNotNull())
    slots = listed.groupBy("repo", "sha", F.floor(F.col("push.t") / F.lit(slot_us)).alias("slot")).agg(
        F.min("push").alias("first"), F.max("push.t").alias("last")
    )
    bucket = F.floor(F.col("slot") / F.lit(SLOTS))
    near = slots.select(
        "repo", "sha", F.explode(F.array(bucket, bucket + 1)).alias("bucket"), F.struct("first", "last").alias("slot")
    ).groupBy("repo", "sha", "bucket").agg(F.sort_array(F.collect_list("slot")).alias("slots"))

    # The hash makes Spark shuffle both sides for the join itself, and only then can it split a SHA with very many commits.
    keys = ["repo", "sha", "bucket"]
    of_commit = F.floor(F.floor(_micros("arrival_ts") / F.lit(slot_us)) / F.lit(SLOTS))
    # Commits without a repository or SHA match nothing and are spread evenly.
    nameless = F.col("repo").isNull() | F.col("sha").isNull()
    place = F.when(nameless, F.xxhash64("seq")).otherwise(F.xxhash64(*keys))
    rows = probe.withColumn("bucket", of_commit).withColumn("place", place)
    expired = _micros("arrival_ts") - F.lit(retention_s * _US)
    slot = F.get(F.filter("slots", lambda s: s["last"] > expired), F.lit(0))
    first = F.col("slot.first")
    taken = (first["t"] > expired) & (first["seq"] < F.col("seq"))
    tagged = (
        rows.join(near.withColumn("place", F.xxhash64(*keys)), ["place", *keys], "left")
        .select(*probe.columns, slot.alias("slot"))
        .select(
            *probe.columns,
            F.when(taken, first["seq"]).alias("push_seq"),
            F.when(taken, first["push_id"]).alias("push_id"),
            F.when(taken, first["created_at"]).alias("push_date"),
            F.coalesce(first["t"] <= expired, F.lit(False)).alias("undecided"),
        )
        .checkpoint()
    )
    undecided = tagged.where("undecided").select(*probe.columns)
    if undecided.isEmpty():
        return tagged.drop("undecided")
    listed = listed.join(undecided.select("repo", "sha").distinct(), ["repo", "sha"], "left_semi")
    scanned = undecided.join(_scanned_by_sha(undecided, listed, retention_s), "seq", "left")
    return tagged.where("not undecided").drop("undecided").unionByName(scanned)


def _scanned_by_sha(probe: DataFrame, listed: DataFrame, retention_s: int) -> DataFrame:
    """(seq, push_seq, push_id, push_date) of the probe commits that a visible push lists, whatever the pushes' times.

    ``listed`` rows (repo, sha, push) and commits are scanned together per (repo, sha) in
    descending arrival order.  Each commit looks for the nearest push that
    arrived after ``arrival - retention``; if that push also arrived before the
    commit, it is the match.  A (repo, sha) with many copies is split over many tasks.
    """
    c = probe.select(
        "repo",
        "sha",
        (_micros("arrival_ts") - F.lit(retention_s * _US)).alias("t"),
        F.lit(1).alias("kind"),
        F.col("seq").alias("k"),
        F.lit(None).cast(listed.schema["push"].dataType).alias("push"),
    )
    p = listed.select("repo", "sha", F.col("push.t").alias("t"), F.lit(0).alias("kind"), F.col("push.seq").alias("k"), "push")
    found = prefix_scan(
        c.unionByName(p),
        ["repo", "sha"],
        [("t", False), ("kind", False), ("k", False)],
        lasts={"nearest": "push"},
        chunk=-F.floor(F.col("t") / F.lit(CHUNK_US)),
    )
    return found.where((F.col("kind") == 1) & (F.col("nearest.seq") < F.col("k"))).select(
        F.col("k").alias("seq"),
        F.col("nearest.seq").alias("push_seq"),
        F.col("nearest.push_id").alias("push_id"),
        F.col("nearest.created_at").alias("push_date"),
    )


def match_by_sha(view: DataFrame, pushes: DataFrame, retention_s: int = RETENTION_SECONDS) -> DataFrame:
    """Commits that a visible push lists: seq, push_seq, push_id, push_date."""
    tagged = _tagged_by_sha(commit_probe(view), pushes, retention_s)
    return tagged.where("push_seq is not null").select("seq", "push_seq", "push_id", "push_date")


def count_before(counted: DataFrame, probes: DataFrame) -> DataFrame:
    """For each probe ``(repo, t, k, probe_id)``: how many counted rows ``(repo, t, k)`` of its repo sort before it.

    Order is ``(t, k)``; a counted row equal to a probe counts as before it.  A
    running count over the repo's rows, computed by ``prefix_scan`` so a hot
    repository is cut into many chunks and nothing is paired.
    """
    u = counted.select("repo", "t", "k", F.lit(0).alias("kind"), F.lit(None).cast("string").alias("probe_id")).unionByName(
        probes.select("repo", "t", "k", F.lit(1).alias("kind"), F.col("probe_id").cast("string"))
    ).withColumn("one", 1 - F.col("kind"))
    scanned = prefix_scan(
        u, ["repo"], [("t", True), ("k", True), ("kind", True)], sums={"n": "one"}, chunk=F.floor(F.col("t") / F.lit(CHUNK_US))
    )
    return scanned.where(F.col("kind") == 1).select("probe_id", F.coalesce("n", F.lit(0)).cast("long").alias("n"))


def _large_lookup(commits: DataFrame, pushes: DataFrame, retention_s: int, min_size: int) -> DataFrame:
    """For each commit ``(seq, repo, arrival_ts, committer_date)``: the first visible large push created after it.

    The repository's large pushes are numbered 0, 1, ... in seq order.  A
    commit's visible pushes are then one index range ``[lo, hi]``: ``hi`` counts
    the large pushes with a smaller seq, ``lo`` those that arrived a retention
    or more before it.  The answer is the first index in the range whose
    ``created_at`` is after the committer date.  It is found by doubling: level
    ``k`` holds the latest ``created_at`` of every block of ``2**k`` consecutive
    pushes, and each commit walks down the levels, skipping every block whose
    latest creation is not after its date.  Each level is one join with one row
    per commit, levels grow with log2 of the largest range, and no commit is
    ever paired with the pushes it skips.
    """
    checkpoint_root(commits.sparkSession)
    width = retention_s * _US
    big = _MAX_LONG
    lp = pushes.where(
        (F.col("commit_size") > min_size) & F.col("repo").isNotNull() & F.col("created_at").isNotNull()
    ).select("repo", F.col("seq").alias("k"), _micros("arrival_ts").alias("t"), "push_id", "created_at")
    c = commits.where(F.col("repo").isNotNull() & F.col("committer_date").isNotNull()).select(
        "seq", "repo", _micros("arrival_ts").alias("t"), _micros("committer_date").alias("d")
    )
    counted = lp.select("repo", "t", "k")
    tag = F.substring("probe_id", 1, 1)
    ident = F.substring("probe_id", 2, 40).cast("long")
    # Pushes only: each large push's index, and the index of the first push of its
    # repository that arrived less than a retention before it.  A commit's range
    # ends at some push and spans at most one retention, so the widest trailing
    # window bounds every commit's range; the level count needs no commit.
    push_probes = lp.select("repo", "t", "k", F.concat(F.lit("p"), F.col("k").cast("string")).alias("probe_id")).unionByName(
        lp.select(
            "repo", (F.col("t") - F.lit(width)).alias("t"), F.lit(big).alias("k"),
            F.concat(F.lit("w"), F.col("k").cast("string")).alias("probe_id"),
        )
    )
    pcounts = count_before(counted, push_probes).checkpoint()
    ranked = (
        pcounts.where(tag == "p")
        .select(ident.alias("k"), (F.col("n") - 1).alias("i"))
        .join(lp, "k")
        .select("repo", "i", F.col("k").alias("p_seq"), "push_id", "created_at", _micros("created_at").alias("mx"))
        .checkpoint()
    )
    trailing = pcounts.where(tag == "w").select(ident.alias("p_seq"), F.col("n").alias("lo"))
    widest = ranked.join(trailing, "p_seq").agg(F.max(F.col("i") - F.col("lo") + 1)).first()[0]
    commit_probes = c.select(
        "repo", "t", F.col("seq").alias("k"), F.concat(F.lit("h"), F.col("seq").cast("string")).alias("probe_id")
    ).unionByName(
        c.select(
            "repo",
            (F.col("t") - F.lit(width)).alias("t"),
            F.lit(big).alias("k"),
            F.concat(F.lit("l"), F.col("seq").cast("string")).alias("probe_id"),
        )
    )
    counts = count_before(counted, commit_probes)
    bounds = counts.groupBy(ident.alias("seq")).agg(
        F.max(F.when(tag == "h", F.col("n") - 1)).alias("hi"), F.max(F.when(tag == "l", F.col("n"))).alias("lo")
    )
    cur = c.join(bounds, "seq").where(F.col("lo") <= F.col("hi")).select("seq", "repo", "d", "hi", F.col("lo").alias("pos"))
    if widest is None:
        return c.select("seq", F.lit(None).cast("long").alias("p_seq"), F.lit(None).cast("long").alias("push_id"),
                        F.lit(None).cast("timestamp").alias("created_at")).where(F.lit(False))
    levels = [ranked.select("repo", "i", "mx")]
    while (1 << len(levels)) <= widest:
        half = 1 << (len(levels) - 1)
        prev = levels[-1]
        nxt = prev.select("repo", (F.col("i") - half).alias("i"), F.col("mx").alias("mx2"))
        level = prev.join(nxt, ["repo", "i"]).select("repo", "i", F.greatest("mx", "mx2").alias("mx"))
        levels.append(level.checkpoint())
    for k in range(len(levels) - 1, -1, -1):
        step = 1 << k
        block = levels[k].select("repo", F.col("i").alias("pos"), F.col("mx").alias("block_mx"))
        skip = (F.col("pos") + (step - 1) <= F.col("hi")) & F.coalesce(F.col("block_mx") <= F.col("d"), F.lit(False))
        cur = cur.join(block, ["repo", "pos"], "left").select(
            "seq", "repo", "d", "hi", F.when(skip, F.col("pos") + step).otherwise(F.col("pos")).alias("pos")
        )
    hit = cur.join(ranked.withColumnRenamed("i", "pos"), ["repo", "pos"]).where(
        (F.col("pos") <= F.col("hi")) & (F.col("mx") > F.col("d"))
    )
    return hit.select("seq", "p_seq", "push_id", "created_at")


def match_large_push(
    view: DataFrame, pushes: DataFrame, retention_s: int = RETENTION_SECONDS, min_size: int = LARGE_PUSH_MIN
) -> DataFrame:
    """For every commit, the first-arrived visible large push created after its committer date."""
    found = _large_lookup(view, pushes, retention_s, min_size)
    return found.select(
        "seq", F.col("p_seq").alias("push_seq"), "push_id", F.col("created_at").alias("push_date")
    )


_OUT = ["seq", "sha", "repo", "match_rule", "push_id", "push_date", "pushed_from_web"]


def enrich_commits(
    view: DataFrame, pushes: DataFrame, retention_s: int = RETENTION_SECONDS, min_size: int = LARGE_PUSH_MIN
) -> DataFrame:
    """Exactly one attribution row per commit row (the rule cascade above)."""
    return enrich_commits_dated(view, pushes, retention_s, min_size).select(*_OUT)


def enrich_commits_dated(
    view: DataFrame, pushes: DataFrame, retention_s: int = RETENTION_SECONDS, min_size: int = LARGE_PUSH_MIN
) -> DataFrame:
    """``enrich_commits`` plus each commit's ``committer_date`` and ``arrival_ts``, for reports that need them.

    The SHA rule tags every commit; only commits it leaves open that are not web
    commits go to the large-push lookup; one left join brings those answers back
    and a single projection applies the cascade, so each commit row leaves
    exactly once.
    """
    tagged = _tagged_by_sha(commit_probe(view), pushes, retention_s)
    open_ = tagged.where(F.col("push_seq").isNull() & ~F.col("is_web"))
    large = _large_lookup(open_, pushes, retention_s, min_size).select(
        "seq", F.col("p_seq").alias("l_seq"), F.col("push_id").alias("l_id"), F.col("created_at").alias("l_date")
    )
    t = tagged.join(large, "seq", "left")
    by_sha, by_large = F.col("push_seq").isNotNull(), F.col("l_seq").isNotNull()
    web = F.col("is_web")
    return t.select(
        "seq",
        "sha",
        "repo",
        F.when(by_sha, "sha").when(web, "web").when(by_large, "large_push").otherwise("none").alias("match_rule"),
        F.when(by_sha, F.col("push_id")).when(web, F.lit(-1).cast("long")).when(by_large, F.col("l_id")).alias("push_id"),
        F.when(by_sha, F.col("push_date")).when(web, F.col("committer_date")).when(by_large, F.col("l_date")).alias("push_date"),
        F.when(by_sha | by_large, F.lit(False)).when(web, F.lit(True)).alias("pushed_from_web"),
        "committer_date",
        "arrival_ts",
    )


def attribute_web_commits(view: DataFrame, pushes: DataFrame, retention_s: int = RETENTION_SECONDS) -> DataFrame:
    """Web-editor commits no visible push lists, with their stand-in push."""
    tagged = _tagged_by_sha(commit_probe(view).where("is_web"), pushes, retention_s)
    return tagged.where("push_seq is null").select(
        "seq",
        F.lit(-1).cast("long").alias("push_id"),
        F.col("committer_date").alias("push_date"),
        F.lit(True).alias("pushed_from_web"),
    )


def enrichment_counters(enriched: DataFrame) -> DataFrame:
    """Commits attribution linked to a push (web included) and those it could not link."""
    return enriched.agg(
        F.count_if(F.col("match_rule") != "none").cast("long").alias("commits_with_push"),
        F.count_if(F.col("match_rule") == "none").cast("long").alias("commits_without_push"),
    )


def push_retention(view: DataFrame, pushes: DataFrame, retention_s: int = RETENTION_SECONDS) -> DataFrame:
    """For each push, its retention span and how many commits of its repo arrive within it.

    A range count: the commits of the repo that sort before the span's end
    (``arrival + retention``, exclusive) minus those that sort before the push
    itself, both from ``count_before`` in the repo's (arrival, seq) order.
    """
    width = retention_s * _US
    commits = view.where(F.col("repo").isNotNull()).select("repo", _micros("arrival_ts").alias("t"), F.col("seq").alias("k"))
    p = pushes.where(F.col("repo").isNotNull()).select("seq", "repo", _micros("arrival_ts").alias("t"))
    probes = p.select("repo", "t", F.col("seq").alias("k"), F.concat(F.lit("l"), F.col("seq").cast("string")).alias("probe_id")).unionByName(
        p.select(
            "repo",
            (F.col("t") + F.lit(width)).alias("t"),
            F.lit(-_MAX_LONG - 1).alias("k"),
            F.concat(F.lit("h"), F.col("seq").cast("string")).alias("probe_id"),
        )
    )
    counts = count_before(commits, probes)
    tag = F.substring("probe_id", 1, 1)
    seen = counts.groupBy(F.substring("probe_id", 2, 40).cast("long").alias("push_seq")).agg(
        (F.max(F.when(tag == "h", F.col("n"))) - F.max(F.when(tag == "l", F.col("n")))).alias("seen")
    )
    out = pushes.select(
        "seq",
        "push_id",
        "repo",
        (F.col("arrival_ts") + F.make_dt_interval(secs=F.lit(retention_s))).alias("retained_until"),
    )
    return out.join(seen, out["seq"] == seen["push_seq"], "left").select(
        "seq", "push_id", "repo", "retained_until", F.coalesce(F.col("seen"), F.lit(0)).cast("long").alias("commits_seen")
    )


def retained_push_state_size(pushes: DataFrame, retention_s: int = RETENTION_SECONDS) -> DataFrame:
    """Per repository and clock hour, how many pushes are retained at all (retained) and at one moment (peak).

    A sweep along each repository's time adds one where a push arrives and takes one away where
    it expires; an expiry comes before an arrival of the same instant.  Every hour also gets
    a mark at its start, for what it takes over.  The running sum is a ``prefix_scan``, so a
    hot repository is spread over many tasks.
    """
    hour_us, width = 3600 * _US, retention_s * _US
    p = pushes.where("repo is not null").select("repo", _micros("arrival_ts").alias("t"))
    hour = F.floor(F.col("t") / hour_us)
    hours = F.sequence(hour, F.floor((F.col("t") + width - 1) / hour_us))
    sizes = p.select("repo", F.explode(hours).alias("hour")).groupBy("repo", "hour").agg(F.count(F.lit(1)).alias("retained"))
    arrivals = p.select("repo", "t", F.lit(1).alias("change"), F.lit(1).alias("turn"))
    expiries = p.select("repo", F.col("t") + width, F.lit(-1), F.lit(0))
    starts = sizes.select("repo", F.col("hour") * hour_us, F.lit(0), F.lit(2))
    swept = prefix_scan(
        arrivals.union(expiries).union(starts), ["repo"], [("t", True), ("turn", True)], sums={"now": "change"}, chunk=F.floor(F.col("t") / F.lit(CHUNK_US))
    )
    peaks = swept.groupBy("repo", hour.alias("hour")).agg(F.max("now").alias("peak"))
    return sizes.join(peaks, ["repo", "hour"]).select(
        "repo", F.timestamp_seconds(F.col("hour") * 3600).alias("hour"), "retained", F.col("peak").cast("long").alias("peak")
    )
