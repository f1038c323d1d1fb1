"""End-to-end jobs: each reads a folder of tables and returns its result.

Every job is a function ``(spark, tables_dir) -> DataFrame``.  Where a job's
result can also be stated in SQL, the statement sits beside the job as
``<job>.sql`` (DuckDB dialect, tables registered as views under their names);
the test suite runs both and compares them.  ``{{other_job}}`` in a statement stands for
the statement of another job.
"""

from __future__ import annotations

import re
from importlib import resources

_GROUPS = ("stats", "attribution", "feed", "analytics", "documents", "streams")


def job_sql(name: str) -> str | None:
    """The SQL statement of a job, or None when its result has no SQL form.

    A stream's statement is that of the batch job its final output equals.
    """
    from pushtrail.plans.streams import BATCH_EQUIVALENT

    name = BATCH_EQUIVALENT.get(name, name)
    for group in _GROUPS:
        f = resources.files(f"pushtrail.plans.{group}").joinpath(f"{name}.sql")
        if f.is_file():
            return re.sub(r"\{\{(\w+)\}\}", lambda other: f"({job_sql(other[1])})", f.read_text())
    return None


def all_job_sql() -> dict[str, str]:
    from pushtrail.plans.streams import BATCH_EQUIVALENT

    out: dict[str, str] = {}
    for group in _GROUPS:
        for f in resources.files(f"pushtrail.plans.{group}").iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = job_sql(f.name[:-4])
    for stream, batch in BATCH_EQUIVALENT.items():
        if batch in out:
            out[stream] = out[batch]
    return out
