"""Plan checks: read queries stay on the JVM, with no cartesian products, and filters reach the scan."""

from __future__ import annotations

import contextlib
import inspect
import io
import re

import pytest
from pyspark.sql import functions as F

from builders import MONEY, account, forms, order_posts, tables, uid
from loket.operators.orders import finish_order_outcomes, judge_order_requests
from loket.operators.replay import _state_at
from loket.operators.requests import form_log
from loket.plans import reports
from loket.sources.tables import read_table

READS = [
    name for name, fn in inspect.getmembers(reports, inspect.isfunction)
    if fn.__module__ == reports.__name__ and not name.startswith("_")
]


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


@pytest.mark.parametrize("name", READS)
def test_no_python_or_cartesian(spark, small, name):
    plan = plan_text(getattr(reports, name)(spark, small))
    for forbidden in ("CartesianProduct", "BroadcastNestedLoopJoin", "ArrowEvalPython", "BatchEvalPython"):
        assert forbidden not in plan, forbidden


def test_viewer_filter_reaches_the_scan(spark, small):
    plan = plan_text(reports.order_list(spark, small))
    assert "EqualTo(organizer_id," in plan


def test_status_filter_reaches_the_ticket_scan(spark, small):
    plan = plan_text(reports.ticket_list(spark, small))
    assert "EqualTo(status,active)" in plan


@pytest.mark.parametrize("name", ["category_sales", "show_sales", "dashboard_counts"])
def test_ticket_counts_read_few_columns(spark, small, name):
    plan = plan_text(getattr(reports, name)(spark, small))
    assert "created_at" not in plan and "code:string" not in plan


def test_action_filter_reaches_the_form_log_scan(spark, small):
    forms = read_table(spark, small, "form_posts")
    assert "PushedFilters: [In(action" in plan_text(form_log(forms, "seat_create", "seat_update"))


@pytest.fixture
def large_tables(spark):
    """Joins as Spark plans them for tables too large to broadcast by themselves."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield
    spark.conf.set(name, before)


def test_whole_tickets_are_moved_to_their_category_and_order_only(spark, small, large_tables):
    plan = plan_text(reports.ticket_details(spark, small))
    moves = re.findall(r"\) Exchange\nInput \[\d+\]: \[([^\]]*\bcode#[^\]]*)\]", plan)
    # The third is that of tickets with a seat.
    assert len(moves) == 3, moves


def test_looking_up_a_state_does_not_repeat_what_made_the_requests(spark):
    requests = spark.range(1, 7).select(F.col("id").cast("string").alias("request_id"), F.col("id").alias("seq"),
                                        F.when(F.col("id") != 6, F.concat(F.lit("k"), F.col("id") % 2)).alias("k"))
    changes = spark.createDataFrame([("k1", 2, "a"), ("k1", 4, None), ("k0", 5, "b")], "key string, seq long, value string")
    found = _state_at(_state_at(requests, F.col("k"), changes, "once"), F.col("k"), changes, "twice")
    assert "Range (" not in plan_text(found)
    # A request without a key has no state, and a change to NULL leaves the value before it.
    assert [(r["seq"], r["once"], r["twice"]) for r in found.orderBy("seq").collect()] == [
        (1, None, None), (2, None, None), (3, "a", "a"), (4, None, None), (5, "a", "a"), (6, None, None)]


def test_order_requests_are_moved_and_sorted_by_what_their_form_says(spark, large_tables):
    db = tables(spark, accounts=[account(3, "customer")], ticket_categories=[(uid(1, 7), uid(1, 6), "VIP", 10, MONEY("10.00"))])
    asked = [(uid(3, 1), None, "1"), (uid(3, 1), "", "1"), (uid(3, 1), "{" + uid(1, 7).upper() + "}", None), (uid(3, 1), "no id", "1"),
             (uid(3, 1), uid(1, 7), ""), (uid(3, 1), uid(1, 7), "11"), (None, uid(1, 7), "1")]
    judged = judge_order_requests(db, order_posts(spark, [
        {"seq": i, "actor": actor, "category_id": category, "quantity": quantity} for i, (actor, category, quantity) in enumerate(asked)]))
    keys = re.findall(r"^(?:Arguments|Left keys).*", plan_text(judged), re.MULTILINE)
    assert keys and not [k for k in keys if "regexp_replace" in k]
    assert [r["pre_reason"] for r in judged.orderBy("seq").collect()] == [
        "bad_input", "bad_input", None, "not_found", "bad_input", "quantity_range", "forbidden"]


def test_only_requests_that_compete_for_promotions_are_joined_to_them(spark, large_tables):
    judged = spark.createDataFrame(
        [("plain", None, None), ("refused", "forbidden", "x"), ("served", None, "x"), ("late", None, "x")], "request_id string, pre_reason string, code_key string").selectExpr(
        "*", "1L seq", "current_timestamp() ts", "'a' actor_id", "'c' c_id", "'s' c_show", "1L qty", "CAST(IF(pre_reason IS NULL, 10, NULL) AS decimal(14,2)) subtotal")
    redeemed = spark.createDataFrame([("served", "p", "percent", MONEY("10.00"))], "request_id string, p_id string, discount_type string, discount_value decimal(12,2)")
    done = finish_order_outcomes(judged, redeemed)
    assert "Union" in plan_text(done)
    assert {r["request_id"]: (r["reason"], r["promotion_id"], r["order_total"]) for r in done.collect()} == {
        "plain": (None, None, MONEY("10.00")), "refused": ("forbidden", None, None), "served": (None, "p", MONEY("9.00")), "late": ("promo_unavailable", None, None)}
