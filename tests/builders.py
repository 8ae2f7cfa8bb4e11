"""Small hand-made tables and request logs for write tests.

Every row here is made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from loket.sources.schemas import ENTITY_SCHEMAS, FORM_FIELDS, FORM_POSTS, ORDER_POSTS
from loket.sources.tables import Tables

T0 = dt.datetime(2024, 3, 1, 3, 0, tzinfo=dt.timezone.utc)


def uid(n: int, kind: int = 0) -> str:
    return f"{kind:08d}-0000-4000-8000-{n:012d}"


def tables(spark: SparkSession, **rows: list[tuple]) -> Tables:
    return Tables(**{
        name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in ENTITY_SCHEMAS.items()
    })


def account(n: int, role: str, username: str | None = None, email: str | None = None) -> tuple:
    return (uid(n, 1), username or f"user{n}", email or f"user{n}@example.test", role, f"Name {n}", "0812",
            f"Org {n}" if role == "organizer" else "", "desk@example.test", role == "admin", T0)


def forms(spark: SparkSession, rows: list[dict]):
    """Form requests; each dict has seq, action and optionally actor, target, form, artist_ids."""
    out = []
    for r in rows:
        f = r.get("form", {})
        out.append((
            r.get("request_id", f"req-{r['seq']}"), r["seq"], T0 + dt.timedelta(minutes=r["seq"]),
            T0 + dt.timedelta(minutes=r["seq"], seconds=1), r.get("actor"), r["action"], r.get("target"),
            tuple(f.get(k) for k in FORM_FIELDS), r.get("artist_ids"),
        ))
    return spark.createDataFrame(out, FORM_POSTS)


def order_posts(spark: SparkSession, rows: list[dict]):
    out = [
        (r.get("request_id", f"ord-{r['seq']}"), r["seq"], r.get("ts", T0 + dt.timedelta(minutes=r["seq"])),
         r.get("logged_at", T0 + dt.timedelta(minutes=r["seq"], seconds=1)), r.get("actor"), r.get("category_id"),
         r.get("quantity"), r.get("promo_code"))
        for r in rows
    ]
    return spark.createDataFrame(out, ORDER_POSTS)


MONEY = Decimal
