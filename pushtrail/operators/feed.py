"""Route the raw feed by key, decode each route's records, quarantine rejects.

Every record is parsed once into a VARIANT (``try_parse_json``); the routes'
checks and typed columns are then cheap path lookups on that binary value, all
inside one projection.  JSON types are checked exactly (a number written as a
string is not a number), which ``from_json`` cannot do because it coerces
values into the requested type.

Decoded, rejected and unrouted records partition the feed: ``classify`` gives
every record exactly one ``status``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pushtrail.schemas import DECODED_FILE

COMMIT_KEY = "ent.commits.insert"
PUSH_ROUTE = "push"
COMMIT_ROUTE = "commit"
UNROUTED = "unrouted"

# Event types of the feed that have a decoder, in routing-key order; the key of
# each is 'evt.<type>.insert'.  'pagebuild' and 'status' have no decoder.
EVENT_TYPES = [
    "commitcomment",
    "create",
    "delete",
    "deployment",
    "deploymentstatus",
    "fork",
    "gollum",
    "issuecomment",
    "issues",
    "member",
    "membership",
    "public",
    "pullrequest",
    "pullrequestreviewcomment",
    "push",
    "release",
    "repository",
    "teamadd",
    "watch",
]

ROUTES: dict[str, str] = {COMMIT_KEY: COMMIT_ROUTE, **{f"evt.{t}.insert": t for t in EVENT_TYPES}}
OTHER_EVENT_ROUTES = [t for t in EVENT_TYPES if t != PUSH_ROUTE]

# An ISO-8601 instant: date, 'T', time with optional fraction, and a zone.
INSTANT_PATTERN = r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d{1,9})?(Z|[+-]\d{2}:\d{2})\z"


def route_column(routing_key: Column) -> Column:
    """The route a key sends a record to; exact match, else 'unrouted'."""
    pairs = []
    for key, route in ROUTES.items():
        pairs += [F.lit(key), F.lit(route)]
    return F.coalesce(F.try_element_at(F.create_map(*pairs), routing_key), F.lit(UNROUTED))


def route_records(feed: DataFrame) -> DataFrame:
    """seq, routing_key and route of every record; the body is not read."""
    return feed.select("seq", "routing_key", route_column(F.col("routing_key")).alias("route"))


def _get(v: Column, path: str) -> Column:
    return F.variant_get(v, path, "variant")


def _kind(v: Column, path: str) -> Column:
    """JSON type of a member: 'STRING', 'BIGINT', 'VOID' (JSON null), 'OBJECT<..>', ...; null when absent."""
    return F.schema_of_variant(_get(v, path))


def _is_string(v: Column, path: str) -> Column:
    return F.coalesce(_kind(v, path) == "STRING", F.lit(False))


def _is_integer(v: Column, path: str) -> Column:
    return F.coalesce(_kind(v, path) == "BIGINT", F.lit(False))


def _string(v: Column, path: str) -> Column:
    return F.when(_is_string(v, path), F.try_variant_get(v, path, "string"))


def _instant(v: Column, path: str) -> Column:
    """The member as a timestamp when it is an ISO-8601 instant string, else null."""
    text = F.try_variant_get(v, path, "string")
    ok = _is_string(v, path) & F.coalesce(F.regexp_like(text, F.lit(INSTANT_PATTERN)), F.lit(False))
    return F.when(ok, F.try_variant_get(v, path, "timestamp"))


def _array(v: Column, path: str) -> Column:
    return F.try_variant_get(v, path, "array<variant>")


def _commit_valid(v: Column) -> Column:
    files = _array(v, "$.files")
    files_ok = F.forall(
        files,
        lambda e: _is_integer(e, "$.additions")
        & _is_integer(e, "$.deletions")
        & F.coalesce(_kind(e, "$.filename").isin("STRING", "VOID"), _get(e, "$.filename").isNull())
        & F.coalesce(_kind(e, "$.status").isin("STRING", "VOID"), _get(e, "$.status").isNull()),
    )
    return (
        _is_string(v, "$.sha")
        & _is_string(v, "$.url")
        & _is_string(v, "$.commit.committer.name")
        & _is_string(v, "$.commit.committer.email")
        & _instant(v, "$.commit.committer.date").isNotNull()
        & files.isNotNull()
        & F.coalesce(files_ok, F.lit(False))
    )


def _push_valid(v: Column) -> Column:
    commits = _array(v, "$.payload.commits")
    return (
        _is_string(v, "$.repo.name")
        & _is_integer(v, "$.payload.push_id")
        & _is_integer(v, "$.payload.size")
        & commits.isNotNull()
        & F.coalesce(F.forall(commits, lambda e: _is_string(e, "$.sha")), F.lit(False))
        & _instant(v, "$.created_at").isNotNull()
    )


def _event_valid(v: Column) -> Column:
    return _is_string(v, "$.id") & _is_string(v, "$.type") & _instant(v, "$.created_at").isNotNull()


def classify(feed: DataFrame) -> DataFrame:
    """Every record with its route, status ('decoded', 'rejected', 'unrouted') and reject reason.

    Keeps the parsed body (``v``) for the decoders.  ``reason`` is 'empty' for a
    null or blank body, 'malformed' when the body is not one JSON object with
    different member names and nothing after it, and 'invalid' when a required member of the route is missing or mistyped.
    """
    route = route_column(F.col("routing_key"))
    body = F.col("body")
    # The parser ignores what follows a value, but not within brackets.  A body that closes one kind
    # of bracket early cannot close the other, so it must be right within both.
    whole = F.try_parse_json(F.concat(F.lit("["), body, F.lit("]")))
    whole = F.when(F.try_parse_json(F.concat(F.lit('{"v":'), body, F.lit("}"))).isNotNull(), whole)
    only = F.when(_get(F.col("whole"), "$[1]").isNull(), _get(F.col("whole"), "$[0]"))
    envelope = ["seq", "arrival_ts", "routing_key", "body"]
    # Exploding an array of one value keeps Spark from copying the parser into every later use of it.
    # Filters on the route still go below it, so bodies of other routes are not parsed.
    staged = feed.select(*envelope, route.alias("route"), F.explode(F.array(whole)).alias("whole")).select(
        *envelope, "route", F.explode(F.array(only)).alias("v")
    )
    r, v = F.col("route"), F.col("v")
    blank = body.isNull() | F.regexp_like(body, F.lit(r"(?U)^\s*\z"))
    is_object = v.isNotNull() & F.regexp_like(body, F.lit(r"^\s*\{"))
    valid = (
        F.when(r == COMMIT_ROUTE, _commit_valid(v))
        .when(r == PUSH_ROUTE, _push_valid(v))
        .otherwise(_event_valid(v))
    )
    reason = (
        F.when(r == UNROUTED, F.lit(None))
        .when(blank, F.lit("empty"))
        .when(~is_object, F.lit("malformed"))
        .when(~valid, F.lit("invalid"))
    )
    status = F.when(r == UNROUTED, "unrouted").when(reason.isNull(), "decoded").otherwise("rejected")
    return staged.select("*", reason.alias("reason"), status.alias("status"))


def commit_columns() -> list[Column]:
    """Typed columns of a commit record, read from the parsed body ``v``."""
    v = F.col("v")
    files = F.transform(
        _array(v, "$.files"),
        lambda e: F.struct(
            F.try_variant_get(e, "$.filename", "string").alias("filename"),
            F.try_variant_get(e, "$.status", "string").alias("status"),
            F.try_variant_get(e, "$.additions", "bigint").alias("additions"),
            F.try_variant_get(e, "$.deletions", "bigint").alias("deletions"),
        ),
    ).cast(f"array<{DECODED_FILE.simpleString()}>")
    return [
        _string(v, "$.sha").alias("sha"),
        _string(v, "$.url").alias("url"),
        _string(v, "$.commit.committer.name").alias("committer_name"),
        _string(v, "$.commit.committer.email").alias("committer_email"),
        _instant(v, "$.commit.committer.date").alias("committer_date"),
        files.alias("files"),
    ]


def push_columns() -> list[Column]:
    """Typed columns of a push record, read from the parsed body ``v``."""
    v = F.col("v")
    shas = F.transform(_array(v, "$.payload.commits"), lambda e: F.try_variant_get(e, "$.sha", "string"))
    return [
        _string(v, "$.repo.name").alias("repo"),
        F.try_variant_get(v, "$.payload.push_id", "bigint").alias("push_id"),
        F.try_variant_get(v, "$.payload.size", "int").alias("commit_size"),
        shas.alias("shas"),
        _instant(v, "$.created_at").alias("created_at"),
    ]


def event_columns() -> list[Column]:
    """Typed columns of another event record, read from the parsed body ``v``."""
    v = F.col("v")
    payload = _get(v, "$.payload")
    return [
        _string(v, "$.id").alias("event_id"),
        _string(v, "$.type").alias("event_type"),
        _string(v, "$.repo.name").alias("repo_name"),
        _string(v, "$.actor.login").alias("actor_login"),
        _instant(v, "$.created_at").alias("created_at"),
        F.when(payload.isNotNull(), F.to_json(payload)).alias("payload"),
    ]


def _accepted(classified: DataFrame, routes: list[str]) -> DataFrame:
    return classified.where(F.col("route").isin(*routes) & (F.col("status") == "decoded"))


def decoded_commits(classified: DataFrame) -> DataFrame:
    """Typed commits of accepted commit records, raw body kept beside them."""
    return _accepted(classified, [COMMIT_ROUTE]).select("seq", "arrival_ts", *commit_columns(), "body")


def decoded_pushes(classified: DataFrame) -> DataFrame:
    """Typed pushes of accepted push records, raw body kept beside them."""
    return _accepted(classified, [PUSH_ROUTE]).select("seq", "arrival_ts", *push_columns(), "body")


def decoded_events(classified: DataFrame) -> DataFrame:
    """Accepted records of the other event routes, one table keyed by route."""
    return _accepted(classified, OTHER_EVENT_ROUTES).select("seq", "route", *event_columns())


def dead_letters(classified: DataFrame) -> DataFrame:
    """Routed records their decoder rejects, with the reason and the body unchanged."""
    return classified.where(F.col("status") == "rejected").select("seq", "routing_key", "route", "reason", "body")


def mirror_status(classified: DataFrame) -> DataFrame:
    """One row per record: seq, route, status and reason."""
    return classified.select("seq", "route", "status", "reason")


def unrouted_records(classified: DataFrame) -> DataFrame:
    """Records no decoder takes, key and body unchanged."""
    return classified.where(F.col("status") == "unrouted").select("seq", "arrival_ts", "routing_key", "body")


def topic_rows(classified: DataFrame) -> DataFrame:
    """Accepted records as (topic, key, value): the route, seq as text and the body."""
    return classified.where(F.col("status") == "decoded").select(
        F.col("route").alias("topic"), F.col("seq").cast("string").alias("key"), F.col("body").alias("value")
    )


def event_lags(classified: DataFrame) -> DataFrame:
    """Seconds from creation to arrival of accepted push and event records (commits have no creation time)."""
    v = F.col("v")
    created = _instant(v, "$.created_at")
    lag = (F.unix_micros("arrival_ts") - F.unix_micros(created)) / F.lit(1_000_000.0)
    return classified.where(
        (F.col("status") == "decoded") & (F.col("route") != COMMIT_ROUTE)
    ).select("route", "seq", lag.cast("double").alias("lag"))


def lags_by_route(lags: DataFrame) -> DataFrame:
    """Per route: records, the least, greatest and average lag, and that of the newest record; batch or stream."""
    return lags.groupBy("route").agg(
        F.count(F.lit(1)).alias("records"), F.min("lag").alias("min_lag"), F.max("lag").alias("max_lag"), F.avg("lag").alias("avg_lag"),
        F.max_by("lag", "seq").alias("latest_lag"),
    )


def issue_and_pull_request_states(classified: DataFrame) -> DataFrame:
    """The current state of each issue and pull request, whatever the order of its events.

    An event that was delivered again counts once.  Both steps are aggregates that shrink
    before their shuffle, so a busy issue is no burden on one task.
    """
    v, is_issue = F.col("v"), F.col("route") == "issues"
    number_at = {True: "$.payload.issue.number", False: "$.payload.number"}
    number = F.when(is_issue, F.when(_is_integer(v, number_at[True]), F.try_variant_get(v, number_at[True], "bigint"))).otherwise(
        F.when(_is_integer(v, number_at[False]), F.try_variant_get(v, number_at[False], "bigint"))
    )
    events = _accepted(classified, ["issues", "pullrequest"]).select(
        "seq", "route", _string(v, "$.id").alias("event_id"), _string(v, "$.repo.name").alias("repo"), number.alias("number"),
        _string(v, "$.payload.action").alias("action"), _instant(v, "$.created_at").alias("created_at"),
        F.when(_kind(v, "$.payload.pull_request.merged") == "BOOLEAN", F.try_variant_get(v, "$.payload.pull_request.merged", "boolean")).alias("merged"),
    ).where("repo is not null and number is not null and action in ('opened', 'closed', 'reopened')")
    columns = ["seq", "repo", "number", "action", "created_at", "merged"]
    once = events.groupBy("route", "event_id").agg(F.min_by(F.struct(*columns), "seq").alias("e")).select("route", "e.*")
    kind = F.when(is_issue, "issue").otherwise("pull_request")
    last = F.max_by(F.struct("action", "created_at", "merged"), F.struct("created_at", "seq"))
    states = once.groupBy("repo", kind.alias("kind"), "number").agg(
        last.alias("last"), F.min(F.when(F.col("action") == "opened", F.col("created_at"))).alias("opened_at")
    )
    closed = F.col("last.action") == "closed"
    merged = closed & (F.col("kind") == "pull_request") & F.coalesce("last.merged", F.lit(False))
    return states.select(
        "repo", "kind", "number", F.when(merged, "merged").when(closed, "closed").otherwise("open").alias("state"), "opened_at",
        F.when(closed, F.col("last.created_at")).alias("closed_at"),
    )
