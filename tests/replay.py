"""One-request-at-a-time models of the write rules, in plain Python.

Each model reads the exported tables with pyarrow, walks the distinct
requests in ``seq`` order and keeps the state in dictionaries, exactly as a
serial replay would. Tests compare the Spark operators with them.
"""

from __future__ import annotations

import datetime as dt
import os
import re
from decimal import ROUND_HALF_EVEN, Decimal, InvalidOperation

import pyarrow.parquet as pq

from loket.sources.schemas import FORM_FIELDS


def table(root: str, name: str) -> list[dict]:
    return pq.read_table(os.path.join(root, f"{name}.parquet")).to_pylist()


def requests(root: str, *actions: str) -> list[dict]:
    seen, out = set(), []
    for r in table(root, "form_posts"):
        if r["request_id"] in seen:
            continue
        seen.add(r["request_id"])
        if r["action"] in actions:
            if r["form"] is None:
                r = {**r, "form": dict.fromkeys(FORM_FIELDS)}
            out.append(r)
    return sorted(out, key=lambda r: r["seq"])


def canon(raw: str | None) -> str | None:
    if raw is None:
        return None
    s = re.sub("urn:", "", raw, flags=re.I)
    s = re.sub("uuid:", "", s, flags=re.I)
    s = s.strip("{}").replace("-", "")
    if not re.fullmatch(r"[0-9a-fA-F]{32}", s):
        return None
    s = s.lower()
    return f"{s[:8]}-{s[8:12]}-{s[12:16]}-{s[16:20]}-{s[20:]}"


def roles(root: str) -> dict[str, str]:
    return {a["id"]: a["role"] for a in table(root, "accounts")}


def role_of(r: dict, by_id: dict[str, str]) -> str:
    role = by_id.get(r["actor_id"]) if r["actor_id"] is not None else None
    return role if role in ("customer", "organizer", "admin") else "guest"


def present(v: str | None) -> bool:
    return v is not None and v != ""


def clean(v: str | None) -> str:
    return (v or "").strip()


def parse_int(v: str | None) -> int | None:
    if v is None:
        return None
    s = v.strip()
    if not re.fullmatch(r"[+-]?\d+(_\d+)*", s):
        return None
    return int(s)


def parse_money(v: str | None) -> Decimal | None:
    if v is None:
        return None
    s = v.strip()
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", s):
        return None
    try:
        return Decimal(s).quantize(Decimal("0.01"), rounding=ROUND_HALF_EVEN)
    except InvalidOperation:
        return None


def parse_date(v: str | None) -> dt.date | None:
    if v is None or not re.fullmatch(r"[0-9]{4}-[0-9]{2}-[0-9]{2}", v):
        return None
    try:
        return dt.date.fromisoformat(v)
    except ValueError:
        return None


def register_accounts(root: str) -> dict:
    users = {a["username"] for a in table(root, "accounts")}
    emails = {a["email"] for a in table(root, "accounts")}
    out = {}
    for r in requests(root, "register"):
        f = r["form"]
        role = f["role"] if f["role"] is not None else "customer"
        v = {k: clean(f[k]) for k in ("username", "email", "full_name", "phone", "organizer_name", "contact_email")}
        if r["actor_id"] is not None:
            reason = "forbidden"
        elif role not in ("admin", "organizer", "customer"):
            reason = "invalid_role"
        elif not v["username"] or not v["email"]:
            reason = "required"
        elif v["username"] in users:
            reason = "duplicate_username"
        elif v["email"] in emails:
            reason = "duplicate_email"
        elif (role == "customer" and not (v["full_name"] and v["phone"])) or (
            role == "organizer" and not (v["organizer_name"] and v["contact_email"])
        ) or (role == "admin" and not v["full_name"]):
            reason = "profile_required"
        else:
            reason = None
            users.add(v["username"])
            emails.add(v["email"])
        out[r["request_id"]] = (reason, v["username"] if reason is None else None, role if reason is None else None)
    return out


def _promotion_form_reason(f: dict) -> tuple[str | None, str]:
    code = clean(f["promo_code"]).upper()
    fields = ("discount_type", "discount_value", "start_date", "end_date", "usage_limit")
    if not code or not all(present(f[k]) for k in fields):
        return "required", code
    if f["discount_type"] not in ("percent", "nominal"):
        return "invalid_type", code
    if parse_money(f["discount_value"]) is None or parse_int(f["usage_limit"]) is None:
        return "not_numeric", code
    if Decimal(f["discount_value"].strip()) <= 0:
        return "value_not_positive", code
    if parse_int(f["usage_limit"]) <= 0:
        return "limit_not_positive", code
    start, end = parse_date(f["start_date"]), parse_date(f["end_date"])
    if start is None or end is None:
        return "bad_date", code
    if end < start:
        return "date_order", code
    return None, code


def create_promotions(root: str) -> dict:
    by_id = roles(root)
    codes = {p["promo_code"] for p in table(root, "promotions")}
    out = {}
    for r in requests(root, "promotion_create"):
        reason, code = _promotion_form_reason(r["form"])
        if role_of(r, by_id) != "admin":
            reason = "forbidden"
        elif reason is None and code in codes:
            reason = "duplicate"
        if reason is None:
            codes.add(code)
        out[r["request_id"]] = (reason, code if reason is None else None)
    return out


def update_promotions(root: str) -> dict:
    by_id = roles(root)
    code_of = {p["id"]: p["promo_code"] for p in table(root, "promotions")}
    out = {}
    for r in requests(root, "promotion_update"):
        target = canon(r["target_id"])
        reason, code = _promotion_form_reason(r["form"])
        if role_of(r, by_id) != "admin":
            reason = "forbidden"
        elif target not in code_of:
            reason = "not_found"
        elif reason is None and any(c == code and i != target for i, c in code_of.items()):
            reason = "duplicate"
        if reason is None:
            code_of[target] = code
        out[r["request_id"]] = (reason, code if reason is None else None)
    return out


def update_seats(root: str) -> dict:
    by_id = roles(root)
    venues = {v["id"] for v in table(root, "venues")}
    key_of = {s["id"]: (s["venue_id"], s["section"], s["row"], s["number"]) for s in table(root, "seats")}
    holder = {}
    for i, k in key_of.items():
        holder.setdefault(k, set()).add(i)
    out = {}
    for r in requests(root, "seat_update"):
        f = r["form"]
        target = canon(r["target_id"])
        sec, row, num = (None if f[k] is None else f[k].strip() for k in ("section", "row", "number"))
        venue = canon(f["venue_id"])
        key = (venue, sec, row, num)
        if role_of(r, by_id) not in ("organizer", "admin"):
            reason = "forbidden"
        elif target not in key_of:
            reason = "not_found"
        elif not present(f["venue_id"]) or not sec or not row or not num:
            reason = "required"
        elif venue not in venues:
            reason = "venue_not_found"
        elif holder.get(key, set()) - {target}:
            reason = "duplicate"
        else:
            reason = None
            holder[key_of[target]].discard(target)
            key_of[target] = key
            holder.setdefault(key, set()).add(target)
        out[r["request_id"]] = (reason,) + (key if reason is None else (None, None, None, None))
    return out


def update_tickets(root: str) -> dict:
    by_id = roles(root)
    tickets = {}
    for t in table(root, "tickets"):
        tickets.setdefault(t["id"], t)
    show_of_order = {o["id"]: o["show_id"] for o in table(root, "ticket_orders")}
    venue_of_show = {s["id"]: s["venue_id"] for s in table(root, "shows")}
    seat_venue = {s["id"]: s["venue_id"] for s in table(root, "seats")}
    seat = {i: t["seat_id"] for i, t in tickets.items()}
    status = {i: t["status"] for i, t in tickets.items()}
    out = {}
    for r in requests(root, "ticket_update"):
        f = r["form"]
        target = canon(r["target_id"])
        if role_of(r, by_id) != "admin":
            reason = "forbidden"
        elif target not in tickets:
            reason = "not_found"
        else:
            reason = None
            new_seat = None
            if present(f["seat_id"]):
                new_seat = canon(f["seat_id"])
                venue = venue_of_show.get(show_of_order.get(tickets[target]["order_id"]))
                held = any(s == new_seat and i != target for i, s in seat.items())
                if new_seat not in seat_venue or venue is None or seat_venue[new_seat] != venue or held:
                    reason = "seat_not_found"
            if reason is None:
                seat[target] = new_seat
                if f["status"] is not None:
                    status[target] = f["status"]
        ok = reason is None
        out[r["request_id"]] = (reason, status[target] if ok else None, seat[target] if ok else None)
    return out


def create_categories(root: str) -> dict:
    by_id = roles(root)
    shows = {s["id"]: s for s in table(root, "shows")}
    capacity = {v["id"]: v["capacity"] for v in table(root, "venues")}
    total = {}
    for c in table(root, "ticket_categories"):
        total[c["show_id"]] = total.get(c["show_id"], 0) + c["quota"]
    out = {}
    for r in requests(root, "category_create"):
        f = r["form"]
        role = role_of(r, by_id)
        show = canon(f["show_id"])
        quota, price = parse_int(f["quota"]), parse_money(f["price"])
        if role not in ("organizer", "admin"):
            reason = "forbidden"
        elif not present(f["show_id"]) or not present(f["quota"]) or not present(f["price"]) or not clean(f["name"]):
            reason = "required"
        elif show not in shows or (role == "organizer" and shows[show]["organizer_id"] != r["actor_id"]):
            reason = "invalid_show"
        elif quota is None or price is None:
            reason = "not_numeric"
        elif quota <= 0:
            reason = "quota_not_positive"
        elif price < 0:
            reason = "price_negative"
        elif shows[show]["venue_id"] in capacity and total.get(show, 0) + quota > capacity[shows[show]["venue_id"]]:
            reason = "over_capacity"
        else:
            reason = None
            total[show] = total.get(show, 0) + quota
        out[r["request_id"]] = (reason, show if show in shows and (role != "organizer" or shows[show]["organizer_id"] == r["actor_id"]) else None, quota if reason is None else None)
    return out


def update_categories(root: str) -> dict:
    by_id = roles(root)
    shows = {s["id"]: s for s in table(root, "shows")}
    capacity = {v["id"]: v["capacity"] for v in table(root, "venues")}
    cats = {c["id"]: dict(c) for c in table(root, "ticket_categories")}
    out = {}
    for r in requests(root, "category_update"):
        f = r["form"]
        role = role_of(r, by_id)
        target = canon(r["target_id"])
        show = canon(f["show_id"])
        quota, price = parse_int(f["quota"]), parse_money(f["price"])
        if role not in ("organizer", "admin"):
            reason = "forbidden"
        elif target not in cats or (
            role == "organizer" and shows.get(cats[target]["show_id"], {}).get("organizer_id") != r["actor_id"]
        ):
            reason = "not_found"
        elif not present(f["show_id"]) or not present(f["quota"]) or not present(f["price"]) or not clean(f["name"]):
            reason = "required"
        elif show not in shows or (role == "organizer" and shows[show]["organizer_id"] != r["actor_id"]):
            reason = "invalid_show"
        elif quota is None or price is None:
            reason = "not_numeric"
        elif quota <= 0:
            reason = "quota_not_positive"
        elif price < 0:
            reason = "price_negative"
        else:
            venue = shows[show]["venue_id"]
            others = sum(c["quota"] for i, c in cats.items() if c["show_id"] == show and i != target)
            if venue in capacity and others + quota > capacity[venue]:
                reason = "over_capacity"
            else:
                reason = None
                cats[target].update(show_id=show, quota=quota)
        ok = reason is None
        out[r["request_id"]] = (reason, show if ok else None, quota if ok else None)
    return out


def parse_form_numbers(root: str) -> dict:
    out = {}
    for r in requests(root, *{x["action"] for x in table(root, "form_posts")}):
        for field, parse in (("quota", parse_int), ("usage_limit", parse_int), ("capacity", parse_int),
                             ("price", parse_money), ("discount_value", parse_money)):
            raw = r["form"][field]
            if raw is None:
                continue
            v = parse(raw)
            value = None if v is None else Decimal(v).quantize(Decimal("0.01"))
            out[(r["request_id"], field)] = (raw, value, value is not None)
    return out


def write_venues(root: str) -> dict:
    by_id = roles(root)
    venues = {v["id"] for v in table(root, "venues")}
    deleted = set()
    out = {}
    for r in requests(root, "venue_create", "venue_update", "venue_delete"):
        f, act = r["form"], r["action"]
        target = canon(r["target_id"])
        vals = [clean(f[k]) for k in ("name", "address", "city", "capacity", "seating_type")]
        cap = parse_int(f["capacity"])
        if role_of(r, by_id) not in ("organizer", "admin"):
            reason = "forbidden"
        elif act != "venue_create" and (target not in venues or target in deleted):
            reason = "not_found"
        elif act == "venue_delete":
            reason = None
            deleted.add(target)
        elif not all(vals):
            reason = "required"
        elif cap is None:
            reason = "not_numeric"
        elif cap < 0:
            reason = "capacity_negative"
        elif vals[4] not in ("reserved", "free"):
            reason = "invalid_type"
        else:
            reason = None
        out[r["request_id"]] = (act, reason, None if act == "venue_create" else target)
    return out


def write_shows(root: str) -> dict:
    by_id = roles(root)
    organizer_of = {s["id"]: s["organizer_id"] for s in table(root, "shows")}
    venues = {v["id"] for v in table(root, "venues")}
    artists = {a["id"] for a in table(root, "artists")}
    out = {}
    for r in requests(root, "show_create", "show_update"):
        f, act = r["form"], r["action"]
        role = role_of(r, by_id)
        target = canon(r["target_id"])
        title, date, time_ = clean(f["title"]), clean(f["date"]), clean(f["time"])
        venue_raw = None if f["venue_id"] is None else f["venue_id"].strip()
        lineup = [canon(a) for a in (r["artist_ids"] or [])]
        if role not in ("organizer", "admin"):
            reason = "forbidden"
        elif act == "show_update" and (
            target not in organizer_of or (role == "organizer" and organizer_of[target] != r["actor_id"])
        ):
            reason = "not_found"
        elif not title or not date or not time_:
            reason = "required"
        elif parse_date(date) is None or not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?", time_):
            reason = "bad_date"
        elif present(venue_raw) and canon(venue_raw) not in venues:
            reason = "venue_not_found"
        elif any(a not in artists for a in lineup):
            reason = "artist_not_found"
        else:
            reason = None
        out[r["request_id"]] = (act, reason, len(set(lineup)) if reason is None else None)
    return out
