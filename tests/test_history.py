"""One history of requests of all kinds, against the same requests handled one at a time."""

from __future__ import annotations

import datetime as dt
import os
import random

import pytest

from builders import MONEY, T0, account, forms, order_posts, tables, uid
from history_model import KEYED, Site
from loket.plans import writes
from loket.sources.snapshots import open_snapshot, snapshot_tables


def crowded_site(spark, path: str, seed: int, stored_codes: list[str] | None = None) -> str:
    """A small made-up site on which a thousand requests keep changing the same few rows.

    ``stored_codes`` are those of its promotions, which may share them.
    """
    stored_codes = stored_codes or ["P0", "P1", "P2"]
    pick = random.Random(seed)
    ids = lambda kind, n: [uid(i, kind) for i in range(1, n + 1)]
    people, venues, artists, shows, cats = ids(1, 5), ids(4, 4), ids(5, 4), ids(6, 5), ids(7, 8)
    codes, seats, orders, tickets = ids(8, len(stored_codes)), ids(9, 12), ids(10, 12), ids(11, 12)
    roles = ["admin", "organizer", "organizer", "customer", "customer"]
    day = T0.date()
    db = tables(
        spark, accounts=[account(i, role) for i, role in enumerate(roles, 1)],
        venues=[(v, "Hall", "Street", "City", 60, "reserved") for v in venues], artists=[(a, "Band", "rock") for a in artists],
        shows=[(s, "Show", day, "19:00:00", pick.choice(venues), pick.choice(people[1:3]), "") for s in shows],
        show_artists=[(s, pick.choice(artists)) for s in shows], ticket_categories=[(c, pick.choice(shows), "VIP", 5, MONEY("10.00")) for c in cats],
        promotions=[(p, code, "percent", MONEY("10.00"), day, day + dt.timedelta(30), 6, 0) for i, (p, code) in enumerate(zip(codes, stored_codes))],
        seats=[(s, pick.choice(venues), "A", "1", str(i)) for i, s in enumerate(seats)],
        ticket_orders=[(o, T0, "paid", MONEY("10.00"), people[3], pick.choice(shows), pick.choice([None, *codes])) for o in orders],
        tickets=[(t, f"TKT-{i:010d}", pick.choice(orders), pick.choice(cats), s if i % 2 else None, "active", T0) for i, (t, s) in enumerate(zip(tickets, seats))])
    for name, rows in db.as_dict().items():
        rows.write.parquet(f"{path}/{name}.parquet")
    actions = {"venue": venues, "artist": artists, "show": shows, "category": cats, "promotion": codes, "seat": seats, "order": orders, "ticket": tickets}

    def form() -> dict:
        return {"name": "n", "address": "a", "city": "c", "capacity": str(pick.randrange(80)), "seating_type": "reserved", "genre": "", "title": "t",
                "date": "2024-05-01", "time": "20:00", "venue_id": pick.choice(venues), "show_id": pick.choice(shows), "quota": str(pick.randint(1, 30)),
                "price": str(pick.randint(0, 20)), "promo_code": f"p{pick.randrange(5)}", "discount_type": "nominal", "discount_value": "1.5",
                "start_date": "2024-03-01", "end_date": "2024-04-01", "usage_limit": str(pick.randint(1, 25)), "section": "A", "row": "1",
                "number": str(pick.randrange(14)), "payment_status": pick.choice(["paid", "cancelled", None]), "order_id": pick.choice(orders),
                "category_id": pick.choice(cats), "seat_id": pick.choice([*seats, *seats, "", None]), "status": pick.choice(["used", None]),
                "role": "customer", "username": f"u{pick.randrange(60)}", "email": f"user{pick.randrange(60)}@example.test", "full_name": "F", "phone": "1"}

    posts, placed = [], []
    for seq in range(1000):
        if seq % 3 == 0:
            placed.append({"seq": seq, "actor": pick.choice(people[3:]), "category_id": pick.choice(cats), "quantity": str(pick.randint(1, 3)),
                           "promo_code": pick.choice([None, *(f"p{i}" for i in range(5))])})
            continue
        entity = pick.choice([*actions, "ticket", "ticket", "seat", "category", "promotion", "account"])
        verb = pick.choices(["create", "update", "delete"], [4, 12, entity != "show"])[0]
        action = pick.choice(["register", "profile_update"]) if entity == "account" else f"{entity}_{'update' if entity == 'order' and verb == 'create' else verb}"
        actor = None if action == "register" else pick.choice([people[0]] * 4 + people[1:3])
        posts.append({"seq": seq, "action": action, "actor": actor, "target": pick.choice(actions.get(entity, [None])), "form": form(),
                      "artist_ids": pick.sample(artists, 1)})
    order_posts(spark, placed).write.parquet(f"{path}/order_posts.parquet")
    forms(spark, posts[::2]).write.parquet(f"{path}/form_posts.parquet")
    forms(spark, posts[1::2]).write.parquet(f"{path}/desk_posts.parquet")
    return path


SHARED_CODES = ["P0", "P0", "p0", "P1", "P1", "P2", "P3"]


@pytest.mark.parametrize("data", ["sf0.01", "odd", "crowded", "shared codes"])
def test_all_requests_match_serial(spark, data_dir, tmp_path, data):
    crowded = {"crowded": None, "shared codes": SHARED_CODES}
    root = crowded_site(spark, str(tmp_path), 5, crowded[data]) if data in crowded else os.path.join(data_dir, data)
    got = writes.replay_requests(spark, root, history=f"all-{data}".replace(" ", "-")).collect()
    site = Site(root)
    assert len(got) == len(site.outcomes) and {r["request_id"] for r in got} == site.outcomes.keys()
    wrong = [(r, site.outcomes[r["request_id"]]) for r in got if tuple(r)[1:] != site.outcomes[r["request_id"]]]
    assert not wrong, (len(wrong), wrong[:5])
    after = snapshot_tables(spark, open_snapshot(spark, root, f"all-{data}".replace(" ", "-")))
    assert {tuple(r) for r in after.show_artists.select("show_id", "artist_id").collect()} == site.lineup
    for name in KEYED:
        columns = [c for c in getattr(after, name).columns if c != "code"]
        rows = {r["id"]: tuple(r) for r in getattr(after, name).select(columns).toLocalIterator()}
        want = {i: tuple(plain(row[c]) for c in columns) for i, row in site.t[name].items()}
        rows = {i: tuple(map(plain, row)) for i, row in rows.items()}
        different = [(rows.get(i), want.get(i)) for i in rows.keys() | want.keys() if rows.get(i) != want.get(i)]
        assert not different, (name, len(different), different[:3])


def plain(value):
    """Times without their zone, as Spark hands them over."""
    return value.replace(tzinfo=None) if hasattr(value, "tzinfo") else value
