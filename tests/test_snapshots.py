"""Published snapshots: complete, current only when written, and appends kept as parts."""

from __future__ import annotations

import os
import shutil
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F
from loket.plans import writes
from loket.sources.snapshots import SnapshotConflict, open_snapshot, publish, read_locations, snapshot_tables
from loket.sources.tables import read_table, read_tables
from builders import forms


def copy_tables(src: str, dst) -> str:
    dst.mkdir()
    for f in os.listdir(src):
        if f.endswith(".parquet"):
            shutil.copy(os.path.join(src, f), dst / f)
    return str(dst)


def test_place_orders_publishes_orders_promotions_and_outcomes(spark, small, tmp_path):
    root = copy_tables(small, tmp_path / "data")
    before = open_snapshot(spark, root, "site").locations
    assert before["ticket_orders"] == [os.path.join(root, "ticket_orders.parquet")]
    out = writes.place_orders(spark, root, history="site")
    accepted = out.filter("reason IS NULL").count()
    now = open_snapshot(spark, root, "site").locations
    assert len(now["ticket_orders"]) == 2 and now["ticket_orders"][0] != now["ticket_orders"][1]
    orders = read_locations(spark, now["ticket_orders"], "ticket_orders")
    assert orders.count() == read_table(spark, root, "ticket_orders").count() + accepted
    used = read_locations(spark, now["promotions"], "promotions").groupBy().sum("usage_count").first()[0]
    stored = read_table(spark, root, "promotions").groupBy().sum("usage_count").first()[0]
    with_promo = out.filter("reason IS NULL AND promotion_id IS NOT NULL").count()
    assert used == stored + with_promo
    assert "order_outcomes" in now and now["accounts"] == before["accounts"]


def test_load_snapshot_drops_verbatim_repeats(spark, odd, tmp_path):
    root = copy_tables(odd, tmp_path / "data")
    rows = {r["table_name"]: (r["rows_read"], r["rows_written"]) for r in writes.load_snapshot(spark, root, history="site").collect()}
    assert all(w <= r for r, w in rows.values())
    now = open_snapshot(spark, root, "site").locations
    tickets = read_locations(spark, now["tickets"], "tickets")
    assert tickets.count() == tickets.distinct().count() == rows["tickets"][1]


def test_jobs_of_one_history_build_on_each_other(spark, small, tmp_path):
    root = copy_tables(small, tmp_path / "data")
    tables = lambda history=None: snapshot_tables(spark, open_snapshot(spark, root, history))
    counts = lambda db: [getattr(db, n).count() for n in ("ticket_orders", "artists", "tickets")]
    exports = counts(tables())
    added = [job(spark, root, history="site").filter("reason IS NULL").count() for job in (writes.place_orders, writes.create_artists)]
    # A made-up request for a ticket of an order that only this history has.
    new = tables("site").ticket_orders.join(tables().ticket_orders, "id", "left_anti")
    order = new.join(tables().ticket_categories.selectExpr("id AS category_id", "show_id"), "show_id").first()
    admin = tables().accounts.filter("role = 'admin'").first()["id"]
    request = {"seq": 1, "action": "ticket_create", "actor": admin, "form": {"order_id": order["id"], "category_id": order["category_id"]}}
    forms(spark, [request]).write.mode("overwrite").parquet(f"{root}/form_posts.parquet")
    assert writes.issue_tickets(spark, root, history="site").first()["reason"] is None
    after = [n + more for n, more in zip(exports, [*added, 1])]
    assert all(added) and counts(tables("site")) == after
    # A job without a history starts from the exports and changes no other.
    assert writes.issue_tickets(spark, root).first()["reason"] == "order_not_found"
    assert counts(tables("site")) == after


def test_a_job_never_replaces_a_newer_snapshot(spark, small, tmp_path):
    root = copy_tables(small, tmp_path / "data")
    start = open_snapshot(spark, root, "site")
    artists = snapshot_tables(spark, start).artists
    first = publish(spark, start, {"artists": artists.limit(1)})
    with pytest.raises(SnapshotConflict):
        publish(spark, start, {"artists": artists.limit(2)})
    assert open_snapshot(spark, root, "site") == first


def test_a_slow_clock_hides_no_snapshot(spark, small, tmp_path, monkeypatch):
    root = copy_tables(small, tmp_path / "data")
    artists = snapshot_tables(spark, open_snapshot(spark, root, "site")).artists
    publish(spark, open_snapshot(spark, root, "site"), {"artists": artists.limit(1)})
    monkeypatch.setattr("loket.sources.snapshots.time.time", lambda: 1.0)
    publish(spark, open_snapshot(spark, root, "site"), {"artists": artists.limit(2)})
    now = open_snapshot(spark, root, "site")
    assert now.version == 2 and snapshot_tables(spark, now).artists.count() == 2


def test_a_job_stopped_before_its_commit_changes_nothing(spark, small, tmp_path, monkeypatch):
    root = copy_tables(small, tmp_path / "data")
    start = open_snapshot(spark, root, "site")
    with monkeypatch.context() as stopped:
        # The manifest is written, but the job ends before it gets its name.
        stopped.setattr("loket.sources.snapshots.MANIFEST", "_manifest/_attempt-x")
        publish(spark, start, {"artists": snapshot_tables(spark, start).artists.limit(1)})
    assert open_snapshot(spark, root, "site") == start


def test_of_writers_at_the_same_time_one_wins(spark, small, tmp_path):
    root = copy_tables(small, tmp_path / "data")
    start = open_snapshot(spark, root, "site")
    artists = snapshot_tables(spark, start).artists

    def write(rows: int) -> int | None:
        try:
            return publish(spark, start, {"artists": artists.limit(rows)}) and rows
        except SnapshotConflict:
            return None

    with ThreadPoolExecutor(6) as pool:
        won = [rows for rows in pool.map(write, range(1, 7)) if rows]
    now = open_snapshot(spark, root, "site")
    assert len(won) == 1 and now.version == 1
    assert snapshot_tables(spark, now).artists.count() == won[0]


def spread_site(spark, src: str, path: str, files: int) -> str:
    """The tables with orders and tickets in many files, as a large export has them, each id in one of them."""
    for name, rows in read_tables(spark, src).as_dict().items():
        if name in ("ticket_orders", "tickets"):
            rows = rows.repartition(files, "id")
        rows.write.parquet(f"{path}/{name}.parquet")
    return path


def part_files(place: str) -> set[str]:
    return {f"file:{place}/{f}" for f in os.listdir(place) if f.startswith("part-")}


def test_edits_write_only_files_with_changed_rows(spark, small, tmp_path):
    root = spread_site(spark, small, str(tmp_path / "data"), 40)
    db = read_tables(spark, root)
    orders = db.ticket_orders.join(db.tickets.selectExpr("order_id AS id"), "id", "left_semi").orderBy("id").limit(4).collect()
    admin = db.accounts.filter("role = 'admin'").first()["id"]
    # Made-up requests: two orders are marked, then one of them and another go.
    status = "paid" if orders[0]["payment_status"] != "paid" else "cancelled"
    update = [{"seq": i, "action": "order_update", "actor": admin, "target": o["id"], "form": {"payment_status": status}} for i, o in enumerate(orders[:2])]
    delete = [{"seq": i, "action": "order_delete", "actor": admin, "target": o["id"]} for i, o in enumerate(orders[1:3], 5)]
    forms(spark, update + delete).write.parquet(f"{root}/form_posts.parquet")
    want_orders = {r["id"]: r.asDict() for r in db.ticket_orders.collect()}
    want_tickets = sorted(db.tickets.filter(~F.col("order_id").isin([o["id"] for o in orders[1:3]])).collect(), key=str)

    writes.update_orders(spark, root, history="site")
    now = open_snapshot(spark, root, "site")
    assert 1 <= len(now.replaced["ticket_orders"]) <= 2 and set(now.replaced["ticket_orders"]) <= part_files(f"{root}/ticket_orders.parquet")
    written = spark.read.parquet(now.locations["ticket_orders"][-1]).count()
    assert written == spark.read.parquet(*now.replaced["ticket_orders"]).count() < len(want_orders) / 5
    for order in orders[:2]:
        want_orders[order["id"]]["payment_status"] = status
    assert {r["id"]: r.asDict() for r in snapshot_tables(spark, now).ticket_orders.collect()} == want_orders

    writes.delete_orders(spark, root, history="site")
    after = open_snapshot(spark, root, "site")
    for order in orders[1:3]:
        del want_orders[order["id"]]
    assert {r["id"]: r.asDict() for r in snapshot_tables(spark, after).ticket_orders.collect()} == want_orders
    assert sorted(snapshot_tables(spark, after).tickets.collect(), key=str) == want_tickets
    assert after.locations["ticket_orders"][:2] == now.locations["ticket_orders"] and len(after.replaced["tickets"]) < 40
    # Both orders are gone, so the same requests change nothing and write nothing.
    writes.delete_orders(spark, root, history="site")
    last = open_snapshot(spark, root, "site")
    assert (last.locations["tickets"], last.replaced) == (after.locations["tickets"], after.replaced)


def test_replaced_files_are_not_opened(spark, small, tmp_path):
    root = spread_site(spark, small, str(tmp_path / "data"), 8)
    files = sorted(part_files(f"{root}/ticket_orders.parquet"))
    rows = read_locations(spark, [f"{root}/ticket_orders.parquet"], "ticket_orders", files[1:])
    os.remove(files[1].removeprefix("file:"))
    assert rows.count() == spark.read.parquet(files[0]).count()


def test_a_purge_removes_what_belongs_to_the_account_and_nothing_else(spark, small):
    db = read_tables(spark, small)
    who = db.accounts.filter(F.col("username") == writes.BULK_BUYER).select("id")
    theirs = db.ticket_orders.join(who.toDF("customer_id"), "customer_id", "left_semi").select(F.col("id").alias("order_id"))
    writes.purge_account(spark, small, history="purged")
    after = snapshot_tables(spark, open_snapshot(spark, small, "purged"))
    want = {"accounts": db.accounts.join(who, "id", "left_anti"), "ticket_orders": db.ticket_orders.join(theirs.toDF("id"), "id", "left_anti"),
            "tickets": db.tickets.join(theirs, "order_id", "left_anti"), "shows": db.shows}
    assert not theirs.isEmpty()
    for name, rows in want.items():
        got, rows = getattr(after, name), rows.select(*getattr(db, name).columns)
        assert got.exceptAll(rows).isEmpty() and rows.exceptAll(got).isEmpty(), name
