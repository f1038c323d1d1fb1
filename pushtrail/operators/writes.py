"""Outcomes of document writes to the stats index: triage, failures still open, daily summary.

A write result carries its cause chain, outermost first.  Triage decides, in
order: no cause means 'ok'; a rejected execution anywhere in the chain is worth
a 'retry'; a parse error will fail again, so 'drop'; anything else, or an
unknown chain, is kept for a human as 'log'.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RETRY_CAUSE = "rejected_execution"
DROP_CAUSE = "parse_exception"
MAX_ATTEMPTS = 5


def outcome(causes: Column) -> Column:
    """Triage of one cause chain: 'ok', 'retry', 'drop' or 'log'."""
    def has(name: str) -> Column:
        return F.coalesce(F.array_contains(causes, name), F.lit(False))

    return (
        F.when(causes.isNull(), "log")
        .when(F.size(causes) == 0, "ok")
        .when(has(RETRY_CAUSE), "retry")
        .when(has(DROP_CAUSE), "drop")
        .otherwise("log")
    )


def triage_write_failures(results: DataFrame) -> DataFrame:
    """seq, doc_key and outcome of every write result."""
    return results.select("seq", "doc_key", outcome(F.col("causes")).alias("outcome"))


def next_action(results: DataFrame, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Failed writes with what to do next; a retry beyond ``max_attempts`` becomes 'log', so retries end."""
    o = outcome(F.col("causes"))
    action = F.when((o == "retry") & (F.col("attempt") >= max_attempts), "log").otherwise(o)
    return results.where(o != "ok").select("seq", "index_name", "doc_key", "attempt", "causes", "detail", action.alias("action"))


def unwritten_documents(results: DataFrame) -> DataFrame:
    """Documents whose latest write (greatest seq) did not succeed, with their attempt count."""
    g = results.groupBy("index_name", "doc_key").agg(
        F.max("seq").alias("last_seq"),
        F.max_by(outcome(F.col("causes")), F.col("seq")).alias("outcome"),
        F.count(F.lit(1)).alias("attempts"),
    )
    return g.where(F.col("outcome") != "ok").select("index_name", "doc_key", "last_seq", "outcome", "attempts")


def write_failure_summary(results: DataFrame) -> DataFrame:
    """Writes per index, UTC day and outcome."""
    return results.groupBy(
        "index_name", F.to_date("written_at").alias("day"), outcome(F.col("causes")).alias("outcome")
    ).agg(F.count(F.lit(1)).alias("writes"))
