"""Fork detection: commits shared by repositories, and families of connected repositories.

Two repositories are linked when both hold a commit with the same SHA.  Links
are built as stars (every repository of a SHA to the smallest one), never as
all pairs, so a SHA shared by many forks costs one edge per fork.  Families are
the connected components of that graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pushtrail.operators.components import connected_components


def repos_by_sha(view: DataFrame) -> DataFrame:
    """Distinct (sha, repo) pairs with a repository."""
    return view.where(F.col("repo").isNotNull() & F.col("sha").isNotNull()).select("sha", "repo").distinct()


def fork_shared_commits(view: DataFrame) -> DataFrame:
    """SHAs found in at least two repositories, with the sorted repositories."""
    g = repos_by_sha(view).groupBy("sha").agg(F.sort_array(F.collect_list("repo")).alias("repos"))
    return g.select("sha", "repos", F.size("repos").cast("long").alias("n_repos")).where(F.col("n_repos") >= 2)


def star_edges(view: DataFrame) -> DataFrame:
    """Links as (a, b): each repository of a shared SHA to the SHA's smallest repository."""
    pairs = repos_by_sha(view)
    hub = pairs.groupBy("sha").agg(F.min("repo").alias("hub"))
    return pairs.join(hub, "sha").where("repo <> hub").select(F.col("repo").alias("a"), F.col("hub").alias("b")).distinct()


def fork_families(view: DataFrame) -> DataFrame:
    """Repositories in a fork family of at least two, with the family's smallest repository."""
    return connected_components(star_edges(view)).select(
        F.col("node").alias("repo"), F.col("component").alias("family")
    )
