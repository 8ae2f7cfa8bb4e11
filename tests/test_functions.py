"""Column functions on hand-written values, including odd ones."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from loket.functions.ids import canonical_uuid
from loket.functions.labels import local_date, money_label, time_label, local_hour_start
from loket.functions.pricing import discounted_total, subtotal
from loket.functions.text import icontains, strip


def one_col(spark, values, fn, dtype="string"):
    df = spark.createDataFrame([(v,) for v in values], f"v {dtype}")
    return [r[0] for r in df.select(fn(F.col("v"))).collect()]


def test_canonical_uuid(spark):
    u = "0a1b2c3d-4e5f-4a6b-8c7d-9e0f1a2b3c4d"
    got = one_col(spark, [
        u, u.upper(), u.replace("-", "").upper(), "{" + u + "}", "urn:uuid:" + u, "URN:UUID:" + u,
        u[:8], "", None, u + "0", "0a1b-2c3d4e5f-4a6b8c7d-9e0f1a2b3c4d",
    ], canonical_uuid)
    assert got[:6] == [u] * 6
    assert got[6:10] == [None, None, None, None]
    assert got[10] == u


def test_strip_python_whitespace(spark):
    got = one_col(spark, ["  a b\t\n", "　x ", "", None], strip)
    assert got == ["a b", "x", "", None]


def test_icontains_ascii_only_and_literal(spark):
    df = spark.createDataFrame([("100% Live",), ("Live",), ("ÉTÉ",), ("été",)], "t string")
    pct = [r[0] for r in df.filter(icontains("t", "%")).collect()]
    assert pct == ["100% Live"]
    accents = [r[0] for r in df.filter(icontains("t", "été")).collect()]
    assert accents == ["été"]


def test_discounted_total(spark):
    rows = [
        (Decimal("100.00"), 3, None, None),
        (Decimal("100.00"), 3, "percent", Decimal("10.00")),
        (Decimal("100.00"), 3, "nominal", Decimal("50.00")),
        (Decimal("100.00"), 3, "percent", Decimal("150.00")),
        (Decimal("0.25"), 1, "percent", Decimal("50.00")),
    ]
    df = spark.createDataFrame(rows, "price decimal(12,2), qty int, t string, v decimal(12,2)")
    got = [r[0] for r in df.select(discounted_total(subtotal("price", "qty"), "t", "v")).collect()]
    assert got == [Decimal("300.00"), Decimal("270.00"), Decimal("250.00"), Decimal("0.00"), Decimal("0.12")]


def test_labels(spark):
    ts = dt.datetime(2024, 5, 3, 0, 5, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(ts, Decimal("1500.00"))], "ts timestamp, amt decimal(12,2)")
    r = df.select(time_label("ts"), money_label("amt"), local_date("ts")).first()
    assert r[0] == "03 Mei 2024 07:05"
    assert r[1] == "Rp1500,00"
    assert r[2] == dt.date(2024, 5, 3)


def test_jakarta_date_turns_at_17_utc(spark):
    a = dt.datetime(2024, 1, 1, 16, 59, 59, tzinfo=dt.timezone.utc)
    b = dt.datetime(2024, 1, 1, 17, 0, 0, tzinfo=dt.timezone.utc)
    df = spark.createDataFrame([(a,), (b,)], "ts timestamp")
    got = [r[0] for r in df.select(local_date("ts")).collect()]
    assert got == [dt.date(2024, 1, 1), dt.date(2024, 1, 2)]
    hours = [r[0] for r in df.select(local_hour_start("ts")).collect()]
    assert hours[1].hour == 17 or hours[1].hour == 0


def test_promotion_value_label(spark):
    from loket.functions.labels import promotion_value_label

    df = spark.createDataFrame([("percent", Decimal("12.50")), ("nominal", Decimal("25000.00"))],
                               "t string, v decimal(12,2)")
    assert [r[0] for r in df.select(promotion_value_label("t", "v")).collect()] == ["12,50%", "Rp25000,00"]


def test_key_lookup_marks_missing(spark):
    from loket.operators.common import key_lookup

    scoped = spark.createDataFrame([("a", 1), ("b", 2)], "id string, n int")
    keys = spark.createDataFrame([("a",), ("z",)], "key string")
    got = {r["key"]: (r["found"], r["n"]) for r in key_lookup(scoped, keys).collect()}
    assert got == {"a": (True, 1), "z": (False, None)}
