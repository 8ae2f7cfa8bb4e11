"""Streams over several micro-batches and a restart give the serial outcome."""

from __future__ import annotations

import os
import time

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from loket.operators.ticket_desk import ACTIONS
from loket.plans.streams import stream_desk_tickets
from loket.plans.writes import (STREAM_HOURLY_REQUESTS_SQL, STREAM_ISSUE_TICKETS_SQL, STREAM_ORDER_UPDATES_SQL,
                                STREAM_PLACE_ORDERS_SQL)
from loket.sources.snapshots import open_snapshot, snapshot_tables
from loket.sources.tables import Tables, read_table
from loket.streaming.common import run_history, state_folders
from loket.streaming.hourly import hourly_requests_stream
from loket.streaming.order_updates import order_updates_stream
from loket.streaming.orders_stream import place_orders_stream
from loket.streaming.tickets_stream import issue_tickets_stream
from history_model import Site
from oracle import diff, duck, rows_of_duck, rows_of_spark
from test_history import crowded_site


def split_by_landing(src: str, dst: str, table: str, parts: int) -> list[str]:
    """Cut one log into files in landing order (file k lands after file k-1)."""
    t = pq.read_table(os.path.join(src, f"{table}.parquet"))
    times = pa.timestamp("us", "UTC")
    t = t.cast(pa.schema([f.with_type(times) if pa.types.is_timestamp(f.type) else f for f in t.schema])).sort_by([("logged_at", "ascending"), ("seq", "ascending")])
    n = t.num_rows
    paths = []
    for k in range(parts):
        piece = t.slice(k * n // parts, (k + 1) * n // parts - k * n // parts)
        path = os.path.join(dst, f"{table}-{k:03d}.parquet")
        paths.append((path, piece))
    return paths


def land(paths, dst_table_dir):
    for path, piece in paths:
        pq.write_table(piece, path)
        time.sleep(0.05)


def test_order_stream_restart_equals_serial(spark, small, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    files = split_by_landing(small, str(logs), "order_posts", 4)
    run = str(tmp_path / "run")
    land(files[:2], logs)
    first = place_orders_stream(spark, small, run_dir=run, source_root=str(logs), files_per_batch=1).count()
    land(files[2:], logs)
    out = place_orders_stream(spark, small, run_dir=run, source_root=str(logs), files_per_batch=1)
    assert 0 < first < out.count()
    want = rows_of_duck(duck(small), STREAM_PLACE_ORDERS_SQL)
    got = rows_of_spark(out)
    assert not diff(got, want), diff(got, want)


def test_ticket_stream_restart_sells_no_seat_twice(spark, small, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    files = split_by_landing(small, str(logs), "form_posts", 7)
    run = str(tmp_path / "run")
    land(files[:3], logs)
    issue_tickets_stream(spark, small, run_dir=run, source_root=str(logs), files_per_batch=1)
    land(files[3:], logs)
    out = issue_tickets_stream(spark, small, run_dir=run, source_root=str(logs), files_per_batch=1)
    got, want = rows_of_spark(out), rows_of_duck(duck(small), STREAM_ISSUE_TICKETS_SQL)
    assert not diff(got, want), diff(got, want)
    tickets = snapshot_tables(spark, open_snapshot(spark, small, run_history(run))).tickets
    stored = read_table(spark, small, "tickets")
    assert tickets.count() == stored.count() + out.filter("reason IS NULL").count()
    # Seven batches are three spans: 0-4, 4-6 and 6-7.
    assert [p.rsplit("/", 1)[1] for p in state_folders("x", 7)] == ["0-to-4", "4-to-6", "6-to-7"]


def test_order_updates_stream_keeps_the_last_write_across_restarts(spark, small, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    files = split_by_landing(small, str(logs), "form_posts", 3) + split_by_landing(small, str(logs), "desk_posts", 2)
    run = str(tmp_path / "run")
    land(files[::-2], logs)  # later writes land first
    order_updates_stream(spark, small, run_dir=run, source_root=str(logs), files_per_batch=1)
    land(files[1::2], logs)
    out = order_updates_stream(spark, small, run_dir=run, source_root=str(logs), files_per_batch=1)
    got, want = rows_of_spark(out), rows_of_duck(duck(small), STREAM_ORDER_UPDATES_SQL)
    assert want and not diff(got, want), diff(got, want)
    orders = snapshot_tables(spark, open_snapshot(spark, small, run_history(run))).ticket_orders
    now = {r["id"]: r["payment_status"] for r in orders.collect()}
    assert all(now[r["order_id"]] == r["payment_status"] for r in out.collect()) and len(now) == read_table(spark, small, "ticket_orders").count()


def test_hourly_stream_restart_counts_once(spark, small, tmp_path):
    logs = tmp_path / "logs"
    logs.mkdir()
    files = split_by_landing(small, str(logs), "order_posts", 3) + split_by_landing(small, str(logs), "form_posts", 2)
    run = str(tmp_path / "run")
    land(files[:2], logs)
    hourly_requests_stream(spark, str(logs), run_dir=run, files_per_batch=1).count()
    land(files[2:], logs)
    got = rows_of_spark(hourly_requests_stream(spark, str(logs), run_dir=run, files_per_batch=1))
    want = rows_of_duck(duck(small), STREAM_HOURLY_REQUESTS_SQL)
    assert not diff(got, want), diff(got, want)


def test_desk_tickets_across_batches_and_a_restart_equal_serial(spark, tmp_path):
    """Made-up requests that fight for twelve seats, some of them delivered twice."""
    site = crowded_site(spark, str(tmp_path / "site"), 11)
    root, logs = tmp_path / "desk", tmp_path / "logs"
    root.mkdir()
    logs.mkdir()
    for name in Tables.names():
        (root / f"{name}.parquet").symlink_to(f"{site}/{name}.parquet")
    posts = read_table(spark, site, "form_posts").unionByName(read_table(spark, site, "desk_posts")).filter(F.col("action").isin(*ACTIONS))
    posts.coalesce(1).write.parquet(f"{root}/desk_posts.parquet")
    for name in ("order_posts", "form_posts"):
        read_table(spark, site, name).limit(0).write.parquet(f"{root}/{name}.parquet")
    files = split_by_landing(str(root), str(logs), "desk_posts", 4)
    files[2] = (files[2][0], pa.concat_tables([files[2][1], files[0][1].slice(0, 9)]))
    run = str(tmp_path / "run")
    land(files[:2], logs)
    stream_desk_tickets(spark, str(root), run, str(logs), files_per_batch=1)
    land(files[2:], logs)
    got = stream_desk_tickets(spark, str(root), run, str(logs), files_per_batch=1).collect()

    serial = Site(str(root))
    assert len(got) == len(serial.outcomes)
    wrong = [(r, serial.outcomes[r["request_id"]]) for r in got if (r["seq"], r["action"], r["reason"]) != serial.outcomes[r["request_id"]][:3]]
    assert not wrong, (len(wrong), wrong[:5])
    now = open_snapshot(spark, str(root), run_history(run))
    assert now.version == 4
    rows = snapshot_tables(spark, now).tickets.collect()
    assert {r["id"]: (r["order_id"], r["category_id"], r["seat_id"], r["status"]) for r in rows} == {
        i: (t["order_id"], t["category_id"], t["seat_id"], t["status"]) for i, t in serial.t["tickets"].items()}
    assert len({r["code"] for r in rows}) == len(rows)
