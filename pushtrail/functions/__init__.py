"""Column expressions shared by the jobs.

All of them are built-in Spark expressions, so they run inside whole-stage code
generation and Catalyst can push them next to the scan.
"""

from pushtrail.functions.keys import (
    WEB_EDITOR_EMAIL,
    WEB_EDITOR_NAME,
    change_flag,
    committer_email_key,
    file_extension,
    hour_key,
    hour_start,
    is_web_commit,
    repo_key,
)

__all__ = [
    "WEB_EDITOR_EMAIL",
    "WEB_EDITOR_NAME",
    "change_flag",
    "committer_email_key",
    "file_extension",
    "hour_key",
    "hour_start",
    "is_web_commit",
    "repo_key",
]
