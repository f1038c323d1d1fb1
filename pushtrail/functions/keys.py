"""Keys and flags derived from single commit and file values.

Session time zone is UTC (see ``pushtrail.session.use_utc``), so the hour key and
calendar days are UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Committer identity that the hosting site's web editor writes into commits.
WEB_EDITOR_NAME = "WebEditor"
WEB_EDITOR_EMAIL = "noreply@codehost.example"

# Hour key format of the stats documents, e.g. '2013-02-06 11'.
HOUR_FORMAT = "yyyy-MM-dd HH"

# An extension is a non-empty run of lower-case ASCII letters and digits after the
# last dot, up to the very end of the name (\z, so a trailing newline never matches).
EXTENSION_PATTERN = r"\.([0-9a-z]+)\z"

# Unicode white space at either end of a text.
EDGE_SPACE_PATTERN = r"(?U)^\s+|\s+$"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def repo_key(url) -> Column:
    """``owner/name``: the two path parts after the first ``repos/`` of an API URL.

    Null when the URL has no ``repos/``, fewer than two parts follow, or either
    part is empty.  Case, blanks and Unicode are kept.
    """
    url = _col(url)
    at = F.instr(url, "repos/")
    after = F.substr(url, at + F.lit(6))
    owner = F.split_part(after, F.lit("/"), F.lit(1))
    name = F.split_part(after, F.lit("/"), F.lit(2))
    ok = (at > 0) & (owner != "") & (name != "")
    return F.when(ok, F.concat(owner, F.lit("/"), name))


def hour_key(ts) -> Column:
    """The UTC hour of an instant as text, ``yyyy-MM-dd HH``; null stays null."""
    return F.date_format(_col(ts), HOUR_FORMAT)


def hour_start(key) -> Column:
    """The instant an hour key names (start of the hour, UTC); null when it does not parse."""
    return F.try_to_timestamp(_col(key), F.lit(HOUR_FORMAT))


def file_extension(filename) -> Column:
    """File-type extension of a path, or ``unknown``."""
    ext = F.regexp_extract(_col(filename), EXTENSION_PATTERN, 1)
    return F.coalesce(F.nullif(ext, F.lit("")), F.lit("unknown"))


def is_web_commit(name, email, web_name: str = WEB_EDITOR_NAME, web_email: str = WEB_EDITOR_EMAIL) -> Column:
    """True exactly when the committer is the web editor; never null."""
    return _col(name).eqNullSafe(F.lit(web_name)) & _col(email).eqNullSafe(F.lit(web_email))


def change_flag(status, value: str) -> Column:
    """1 when a file's status equals ``value`` exactly, else 0 (null status included)."""
    return _col(status).eqNullSafe(F.lit(value)).cast("long")


def committer_email_key(email) -> Column:
    """Committer email trimmed of Unicode white space and lower-cased; null stays null."""
    return F.lower(F.regexp_replace(_col(email), EDGE_SPACE_PATTERN, ""))
