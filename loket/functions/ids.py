"""Canonical UUID text from whatever a form submitted."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def canonical_uuid(c: Column | str) -> Column:
    """Lower-case hyphenated UUID, or NULL when the text is not a whole id.

    Every ``urn:`` and then every ``uuid:`` is removed (any case), then braces at
    either end, then all hyphens; exactly 32 hexadecimal digits must remain.
    A partial id or ``''`` gives NULL, so it can never match a stored key.
    """
    c = F.col(c) if isinstance(c, str) else c
    s = F.regexp_replace(c, "(?i)urn:", "")
    s = F.regexp_replace(s, "(?i)uuid:", "")
    s = F.regexp_replace(s, r"^[{}]+|[{}]+$", "")
    s = F.lower(F.regexp_replace(s, "-", ""))
    canon = F.concat_ws(
        "-",
        F.substring(s, 1, 8),
        F.substring(s, 9, 4),
        F.substring(s, 13, 4),
        F.substring(s, 17, 4),
        F.substring(s, 21, 12),
    )
    return F.when(s.rlike(r"^[0-9a-f]{32}\z"), canon)


def uuid_from_hash(*parts: Column | str) -> Column:
    """A deterministic UUID-shaped id from the SHA-256 of the given parts.

    Ids of rows created by a batch derive from the request, so a rerun of the
    same requests creates the same ids.
    """
    cols = [F.col(p) if isinstance(p, str) else p for p in parts]
    h = F.sha2(F.concat_ws("\u0001", *cols), 256)
    return F.concat_ws(
        "-",
        F.substring(h, 1, 8),
        F.substring(h, 9, 4),
        F.concat(F.lit("4"), F.substring(h, 14, 3)),
        F.concat(F.lit("8"), F.substring(h, 18, 3)),
        F.substring(h, 21, 12),
    )
