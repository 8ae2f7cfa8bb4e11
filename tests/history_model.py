"""All requests of all kinds handled one at a time, in plain Python, on dictionaries of rows."""

from __future__ import annotations

import datetime as dt
import hashlib
import re
from decimal import ROUND_HALF_EVEN, Decimal

from loket.sources.schemas import FORM_FIELDS
from replay import _promotion_form_reason, canon, clean, parse_date, parse_int, parse_money, present, table

MAX_INT, MAX_MONEY = 2**31 - 1, Decimal("9999999999.99")
KEYED = ("accounts", "venues", "artists", "shows", "ticket_categories", "promotions", "seats", "ticket_orders", "tickets")


def new_id(kind: str, request_id: str) -> str:
    h = hashlib.sha256(f"{kind}\x01{request_id}".encode()).hexdigest()
    return f"{h[:8]}-{h[8:12]}-4{h[13:16]}-8{h[17:20]}-{h[20:32]}"


def ascii_lower(text: str) -> str:
    return re.sub("[A-Z]", lambda m: m[0].lower(), text)


class Site:
    def __init__(self, root: str):
        self.t = {name: {row["id"]: row for row in table(root, name)} for name in KEYED}
        self.lineup = {(r["show_id"], r["artist_id"]) for r in table(root, "show_artists")}
        self.role_of = {a["id"]: a["role"] for a in self.t["accounts"].values()}
        log = {r["request_id"]: r | {"action": "order_create"} for r in table(root, "order_posts")}
        for name in ("form_posts", "desk_posts"):
            log |= {r["request_id"]: r | {"form": r["form"] or dict.fromkeys(FORM_FIELDS)} for r in table(root, name)}
        self.total = None
        self.outcomes = {}
        for r in sorted(log.values(), key=lambda r: r["seq"]):
            self.total = None
            reason = self.handle(r)
            self.outcomes[r["request_id"]] = (r["seq"], r["action"], reason, self.total)

    def handle(self, r: dict) -> str | None:
        role = self.role_of.get(r["actor_id"])
        role = role if role in ("customer", "organizer", "admin") else "guest"
        entity, verb = r["action"].split("_")[0], r["action"].split("_")[-1]
        if r["action"] == "order_create":
            return "forbidden" if role != "customer" else self.order(r)
        if r["action"] == "register":
            return self.register(r)
        if r["action"] == "profile_update":
            return self.profile(r)
        only_admin = entity in ("order", "artist", "promotion") or r["action"] in ("ticket_update", "ticket_delete")
        if role != "admin" and (only_admin or role != "organizer"):
            return "forbidden"
        rows = self.t[{"order": "ticket_orders", "category": "ticket_categories"}.get(entity, entity + "s")]
        target = canon(r["target_id"])
        if verb != "create" and target not in rows:
            return "not_found"
        scope = r["actor_id"] if role == "organizer" else None
        return getattr(self, entity)(r, verb, new_id(entity, r["request_id"]) if verb == "create" else target, r.get("form"), scope)

    def register(self, r: dict) -> str | None:
        f = r["form"]
        role = f["role"] if f["role"] is not None else "customer"
        v = {k: clean(f[k]) for k in ("username", "email", "full_name", "phone", "organizer_name", "contact_email")}
        needs = {"customer": ("full_name", "phone"), "organizer": ("organizer_name", "contact_email"), "admin": ("full_name",)}
        if r["actor_id"] is not None:
            return "forbidden"
        if role not in needs:
            return "invalid_role"
        if not v["username"] or not v["email"]:
            return "required"
        for field in ("username", "email"):
            if any(a[field] == v[field] for a in self.t["accounts"].values()):
                return f"duplicate_{field}"
        if not all(v[k] for k in needs[role]):
            return "profile_required"
        i = new_id("account", r["request_id"])
        self.t["accounts"][i] = {"id": i, **v, "role": role, "is_staff": role == "admin", "date_joined": r["ts"]}

    def profile(self, r: dict) -> str | None:
        account = self.t["accounts"].get(r["actor_id"])
        if account is None or r["actor_id"] not in self.role_of:
            return "forbidden"
        fields = {"organizer": ("organizer_name", "contact_email"), "customer": ("full_name", "phone")}.get(account["role"], ("full_name", "email"))
        account.update({k: r["form"][k].strip() for k in fields if r["form"][k] is not None})

    def artist(self, r, verb, row, f, scope) -> str | None:
        if verb == "delete":
            del self.t["artists"][row]
            self.lineup = {x for x in self.lineup if x[1] != row}
            return None
        if not clean(f["name"]):
            return "required"
        self.t["artists"][row] = {"id": row, "name": clean(f["name"]), "genre": clean(f["genre"])}

    def venue(self, r, verb, row, f, scope) -> str | None:
        if verb == "delete":
            del self.t["venues"][row]
            gone = {i for i, s in self.t["seats"].items() if s["venue_id"] == row}
            for i in gone:
                del self.t["seats"][i]
            for t in self.t["tickets"].values():
                t["seat_id"] = None if t["seat_id"] in gone else t["seat_id"]
            for s in self.t["shows"].values():
                s["venue_id"] = None if s["venue_id"] == row else s["venue_id"]
            return None
        v = {k: clean(f[k]) for k in ("name", "address", "city", "capacity", "seating_type")}
        if not all(v.values()):
            return "required"
        capacity = parse_int(f["capacity"])
        if capacity is None:
            return "not_numeric"
        if capacity < 0:
            return "capacity_negative"
        if v["seating_type"] not in ("reserved", "free"):
            return "invalid_type"
        if capacity > MAX_INT:
            return "not_numeric"
        self.t["venues"][row] = {"id": row, **v, "capacity": capacity}

    def show(self, r, verb, row, f, scope) -> str | None:
        old = self.t["shows"].get(row)
        if verb == "update" and scope and old["organizer_id"] != scope:
            return "not_found"
        title, date, time = clean(f["title"]), clean(f["date"]), clean(f["time"])
        if not title or not date or not time:
            return "required"
        if parse_date(date) is None or not re.fullmatch(r"([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?", time):
            return "bad_date"
        if present(f["venue_id"]) and canon(f["venue_id"]) not in self.t["venues"]:
            return "venue_not_found"
        artists = {canon(a) for a in r["artist_ids"] or []}
        if artists - set(self.t["artists"]):
            return "artist_not_found"
        self.t["shows"][row] = {"id": row, "title": title, "date": parse_date(date), "time": time if len(time) > 5 else time + ":00",
                                "venue_id": canon(f["venue_id"]), "organizer_id": old["organizer_id"] if old else scope, "description": clean(f["description"])}
        self.lineup = {x for x in self.lineup if x[0] != row} | {(row, a) for a in artists}

    def owner(self, show: str | None) -> str | None:
        return self.t["shows"].get(show, {}).get("organizer_id")

    def category(self, r, verb, row, f, scope) -> str | None:
        cats = self.t["ticket_categories"]
        if verb != "create" and scope and self.owner(cats[row]["show_id"]) != scope:
            return "not_found"
        if verb == "delete":
            del cats[row]
            self.t["tickets"] = {i: t for i, t in self.t["tickets"].items() if t["category_id"] != row}
            return None
        show, quota, price = canon(f["show_id"]), parse_int(f["quota"]), parse_money(f["price"])
        if not all(present(f[k]) for k in ("show_id", "quota", "price")) or not clean(f["name"]):
            return "required"
        if show not in self.t["shows"] or (scope and self.owner(show) != scope):
            return "invalid_show"
        if quota is None or price is None:
            return "not_numeric"
        if quota <= 0:
            return "quota_not_positive"
        if price < 0:
            return "price_negative"
        venue = self.t["venues"].get(self.t["shows"][show]["venue_id"])
        if venue and quota + sum(c["quota"] for i, c in cats.items() if c["show_id"] == show and i != row) > venue["capacity"]:
            return "over_capacity"
        if quota > MAX_INT or price > MAX_MONEY:
            return "not_numeric"
        cats[row] = {"id": row, "show_id": show, "name": clean(f["name"]), "quota": quota, "price": price}

    def promotion(self, r, verb, row, f, scope) -> str | None:
        promotions = self.t["promotions"]
        if verb == "delete":
            del promotions[row]
            for o in self.t["ticket_orders"].values():
                o["promotion_id"] = None if o["promotion_id"] == row else o["promotion_id"]
            return None
        reason, code = _promotion_form_reason(f)
        if reason:
            return reason
        if any(p["promo_code"] == code and i != row for i, p in promotions.items()):
            return "duplicate"
        value, limit = parse_money(f["discount_value"]), parse_int(f["usage_limit"])
        if value > MAX_MONEY or limit > MAX_INT:
            return "not_numeric"
        promotions[row] = {"id": row, "promo_code": code, "discount_type": f["discount_type"], "discount_value": value, "start_date": parse_date(f["start_date"]),
                           "end_date": parse_date(f["end_date"]), "usage_limit": limit, "usage_count": promotions[row]["usage_count"] if verb == "update" else 0}

    def seat(self, r, verb, row, f, scope) -> str | None:
        seats = self.t["seats"]
        if verb == "delete":
            if any(t["seat_id"] == row for t in self.t["tickets"].values()):
                return "seat_assigned"
            del seats[row]
            return None
        place = {"venue_id": canon(f["venue_id"]), **{k: clean(f[k]) for k in ("section", "row", "number")}}
        if not present(f["venue_id"]) or not all((place["section"], place["row"], place["number"])):
            return "required"
        if place["venue_id"] not in self.t["venues"]:
            return "venue_not_found"
        if any({k: s[k] for k in place} == place and i != row for i, s in seats.items()):
            return "duplicate"
        seats[row] = {"id": row, **place}

    def seat_refused(self, seat: str | None, show: str | None, ticket: str) -> bool:
        venue = self.t["shows"].get(show, {}).get("venue_id")
        return (seat not in self.t["seats"] or venue is None or self.t["seats"][seat]["venue_id"] != venue
                or any(t["seat_id"] == seat and i != ticket for i, t in self.t["tickets"].items()))

    def ticket(self, r, verb, row, f, scope) -> str | None:
        tickets, orders, cats = self.t["tickets"], self.t["ticket_orders"], self.t["ticket_categories"]
        if verb == "delete":
            del tickets[row]
            return None
        seat = canon(f["seat_id"]) if present(f["seat_id"]) else None
        if verb == "update":
            show = orders.get(tickets[row]["order_id"], {}).get("show_id")
            if present(f["seat_id"]) and self.seat_refused(seat, show, row):
                return "seat_not_found"
            tickets[row].update(seat_id=seat, status=tickets[row]["status"] if f["status"] is None else f["status"])
            return None
        order, category = canon(f["order_id"]), canon(f["category_id"])
        if not present(f["order_id"]) or not present(f["category_id"]):
            return "required"
        if order not in orders or (scope and self.owner(orders[order]["show_id"]) != scope):
            return "order_not_found"
        if category not in cats or cats[category]["show_id"] != orders[order]["show_id"]:
            return "category_not_found"
        if present(f["seat_id"]) and self.seat_refused(seat, orders[order]["show_id"], row):
            return "seat_not_found"
        tickets[row] = {"id": row, "order_id": order, "category_id": category, "seat_id": seat, "status": "active", "created_at": r["ts"]}

    def order(self, r, verb="create", row=None, f=None, scope=None) -> str | None:
        orders = self.t["ticket_orders"]
        if verb == "update":
            orders[row]["payment_status"] = orders[row]["payment_status"] if f["payment_status"] is None else f["payment_status"]
            return None
        if verb == "delete":
            del orders[row]
            self.t["tickets"] = {i: t for i, t in self.t["tickets"].items() if t["order_id"] != row}
            return None
        quantity, category = r["quantity"], self.t["ticket_categories"].get(canon(r["category_id"]))
        if not present(r["category_id"]) or (quantity is not None and not re.fullmatch(r"\d+", quantity)):
            return "bad_input"
        quantity = 1 if quantity is None else int(quantity)
        if not 1 <= quantity <= 10:
            return "quantity_range"
        if category is None:
            return "not_found"
        code, day, promotion = clean(r["promo_code"]), (r["ts"] + dt.timedelta(hours=7)).date(), None
        if code:
            fits = [p for p in self.t["promotions"].values() if ascii_lower(p["promo_code"]) == ascii_lower(code) and p["start_date"] <= day <= p["end_date"]
                    and p["usage_count"] < p["usage_limit"]]
            if not fits:
                return "promo_unavailable"
            promotion = min(fits, key=lambda p: (p["promo_code"], p["id"]))
        total = category["price"] * quantity
        if promotion:
            off = promotion["discount_value"]
            total -= total * off / 100 if promotion["discount_type"] == "percent" else off
            promotion["usage_count"] += 1
        self.total = max(total.quantize(Decimal("0.01"), ROUND_HALF_EVEN), Decimal("0.00"))
        i = new_id("order", r["request_id"])
        orders[i] = {"id": i, "order_date": r["ts"], "payment_status": "pending", "total_amount": self.total, "customer_id": r["actor_id"],
                     "show_id": category["show_id"], "promotion_id": promotion and promotion["id"]}
