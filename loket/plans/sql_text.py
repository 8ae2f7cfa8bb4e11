"""Pieces of DuckDB SQL shared by the reference queries of the jobs.

They spell out in SQL the same value rules the Column functions implement:
ASCII-only case folding, Python whitespace stripping, Jakarta dates, display
names and canonical ids.
"""

from __future__ import annotations

from loket.functions.text import PY_WHITESPACE


def fold_sql(x: str) -> str:
    return f"translate({x}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"


def jakarta_date_sql(ts: str) -> str:
    return f"CAST(make_timestamp(epoch_us({ts}) + 25200000000) AS DATE)"


def display_sql(alias: str) -> str:
    return (
        f"coalesce(CASE WHEN {alias}.role = 'organizer' THEN nullif({alias}.organizer_name, '') END, "
        f"nullif({alias}.full_name, ''), {alias}.username)"
    )


WHITESPACE_SQL = "||".join(f"chr({ord(c)})" for c in PY_WHITESPACE)


def strip_sql(x: str) -> str:
    return f"trim({x}, {WHITESPACE_SQL})"


def canon_sql(x: str) -> str:
    s = f"replace(regexp_replace(regexp_replace(regexp_replace({x}, 'urn:', '', 'gi'), 'uuid:', '', 'gi'), '^[{{}}]+|[{{}}]+$', '', 'g'), '-', '')"
    return (
        f"CASE WHEN regexp_full_match({s}, '[0-9a-fA-F]{{32}}') THEN "
        f"lower(substr({s},1,8)||'-'||substr({s},9,4)||'-'||substr({s},13,4)||'-'||substr({s},17,4)||'-'||substr({s},21,12)) END"
    )

