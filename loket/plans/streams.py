"""Streaming jobs over the request logs, run until the available input is handled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loket.operators.ticket_desk import ACTIONS, apply_ticket_requests
from loket.sources.tables import Edit, Tables
from loket.streaming.apply import stream_apply
from loket.streaming.hourly import hourly_requests_stream
from loket.streaming.order_updates import order_updates_stream
from loket.streaming.orders_stream import place_orders_stream
from loket.streaming.tickets_stream import issue_tickets_stream


def stream_place_orders(spark: SparkSession, path: str) -> DataFrame:
    """Order placement from the order request stream; outcomes of every request."""
    return place_orders_stream(spark, path)


def stream_issue_tickets(spark: SparkSession, path: str) -> DataFrame:
    """Ticket issue from the ticket-creation form stream; outcomes of every request."""
    return issue_tickets_stream(spark, path)


def stream_hourly_requests(spark: SparkSession, path: str) -> DataFrame:
    """Distinct submissions per action and Jakarta hour from both logs as streams."""
    return hourly_requests_stream(spark, path)


def stream_order_updates(spark: SparkSession, path: str) -> DataFrame:
    """Payment-status changes from both form streams; the last write of every changed order."""
    return order_updates_stream(spark, path)


def stream_desk_tickets(spark: SparkSession, path: str, run_dir: str | None = None, source_root: str | None = None,
                        files_per_batch: int | None = None) -> DataFrame:
    """The service desk's ticket changes as they land; a seat that one ticket gives up can go to the next request."""

    def operator(db: Tables, batch: DataFrame) -> tuple[DataFrame, dict[str, Edit]]:
        outcomes, tickets = apply_ticket_requests(db, batch)
        return outcomes, {"tickets": tickets}

    return stream_apply(spark, path, operator, ACTIONS, run_dir, source_root, files_per_batch, log="desk_posts",
                        outcome_schema="request_id string, seq bigint, action string, reason string, seat_after string")
