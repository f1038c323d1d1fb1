"""Find credentials in text and tell live-looking ones from copied examples by who uses them.

A key in a tutorial turns up in the text of many owners; a real one is found at its
owner's only.  All candidates of the corpus are hashed and counted by distinct owners
and repositories, and each candidate is judged by its counts.  Secrets themselves are
never stored, only their hashes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushtrail.llm.common import written
from pushtrail.operators.joins import join_groups

#: Kinds of candidates in the order of their listing: pattern, group of the secret, its least length.
KINDS = {
    "assign": (
        re.compile(
            r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII
        ), 2, 12,
    ),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 18),
    # The same runs as [0-9a-f]+ with 16 or more characters, found without stopping at each short one.
    "hex": (re.compile(r"[0-9a-f]{16,}"), 0, 16),
}
#: Spans that the ownership counts add: candidates that look like somebody's live credential.
LIVE = "live"
#: A secret used by so many owners is a copied example.
EXAMPLE_OWNERS = 3
#: So is one in so many repositories, even if few owners have them.
EXAMPLE_REPOSITORIES = 5
#: A live-looking secret mixes letters and digits and has at least so many different characters.
LEAST_VARIETY = 8

SPANS = "kinds array<string>, starts array<int>, ends array<int>, secrets array<string>"


def candidates(text: str) -> list[tuple[str, int, int, str]]:
    """Leftmost non-overlapping matches of each kind: (kind, start, end, secret), in code points, end exclusive."""
    return [
        (kind, match.start(), match.end(), match[group])
        for kind, (pattern, group, least) in KINDS.items()
        for match in pattern.finditer(text)
        if len(match[group]) >= least
    ]


def _looks_live(secret: str) -> bool:
    return len(set(secret)) >= LEAST_VARIETY and not secret.isalpha() and not secret.isdigit()



def _spans(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    for texts in batches:
        rows = []
        for text in texts:
            found = candidates(text or "")
            # A hash of a secret that cannot be live starts with "-".
            hashes = [("" if _looks_live(s) else "-") + hashlib.sha256(s.encode()).hexdigest() for *_, s in found]
            rows.append(([f[0] for f in found], [f[1] for f in found], [f[2] for f in found], hashes))
        yield pd.DataFrame(rows, columns=["kinds", "starts", "ends", "secrets"])


def find_secrets(
    docs: DataFrame, owner: str, repository: str, example_owners: int = EXAMPLE_OWNERS, example_repositories: int = EXAMPLE_REPOSITORIES
) -> DataFrame:
    """One row per document with its candidates and their ownership.

    Returns doc_id and spans, an array of (start, kind_no, kind, end, owners,
    repositories, live) by start and then kind.  ``owners`` and ``repositories`` count who
    uses the secret anywhere in the corpus; ``live`` marks a live-looking secret of fewer
    than ``example_owners`` owners and ``example_repositories`` repositories.  ``owner`` and ``repository`` are SQL expressions over
    ``docs``; a null is one owner of its own.  Null and empty texts have no spans;
    repeated rows are returned as often as they occur.  Long texts are searched whole, and an
    empty table gives no rows.
    """
    found = written(
        docs.select(
            F.col("doc_id").cast("long").alias("doc_id"),
            F.coalesce(F.expr(owner).cast("string"), F.lit("")).alias("owner"),
            F.coalesce(F.expr(repository).cast("string"), F.lit("")).alias("repository"),
            F.pandas_udf(_spans, SPANS)(F.col("text").cast("string")).alias("found"),
        ).select(
            F.monotonically_increasing_id().alias("row"), "doc_id", "owner", "repository",
            F.arrays_zip("found.kinds", "found.starts", "found.ends", "found.secrets").alias("found"),
        ),
        "secret-candidates",
    )
    each = found.select("row", "owner", "repository", F.explode("found").alias("f")).select(
        "row", "owner", "repository", "f.kinds", "f.starts", "f.ends", "f.secrets"
    )
    use = (
        each.groupBy("secrets", "owner", "repository").agg(F.count(F.lit(1)).alias("uses"))
        .groupBy("secrets").agg(
            F.count_distinct("owner").alias("owners"), F.count(F.lit(1)).alias("repositories"), F.sum("uses").alias("uses")
        )
    )
    judged = join_groups(each.drop("owner", "repository"), use, "secrets", "uses", each.count())
    kind_no = F.array_position(F.array(*[F.lit(k) for k in KINDS]), F.col("kinds")).cast("int")
    live = ~F.col("secrets").startswith("-") & (F.col("owners") < example_owners) & (F.col("repositories") < example_repositories)
    span = F.struct(
        F.col("starts").alias("start"), kind_no.alias("kind_no"), F.col("kinds").alias("kind"), F.col("ends").alias("end"),
        "owners", "repositories", live.alias("live"),
    )
    spans = judged.groupBy("row").agg(F.array_sort(F.collect_list(span)).alias("spans"))
    return found.select("row", "doc_id").join(spans, "row", "left").select(
        "doc_id", F.coalesce("spans", F.from_json(F.lit("[]"), spans.schema["spans"].dataType)).alias("spans")
    )
