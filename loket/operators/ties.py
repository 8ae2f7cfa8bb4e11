"""Deciding requests that depend on each other, exactly as one at a time would.

Some requests compete for keys: two sign-ups with one email, a rename that
frees a code which a later one takes, edits that share a venue's capacity.
Requests and stored rows that share a key, directly or through others, are
tied. All that are tied come to one task in ``seq`` order and pass through a
small ledger, which is forgotten before the next group comes. So a batch takes
the same few jobs however long its chains are, requests that nobody competes
with are spread over all tasks, and memory holds one group's keys.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loket.operators.common import broadcast_if_small, settle

VERDICT = pa.schema([("request_id", pa.string()), ("reason", pa.string()), ("key_before", pa.string())])


def _fingerprint(links: DataFrame) -> tuple:
    """The number of links and the sum of their hashes: equal for equal sets of links."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first())


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For every node of ``links`` (columns ``a``, ``b``), the smallest node that links lead to.

    Alternates two steps until nothing changes: every node hands its smallest
    neighbour to its larger neighbours, then to its smaller ones. Links only
    ever point closer to the smallest node, their number never grows, and the
    rounds grow with the logarithm of the longest chain. Each round is
    written to the shared folder, so a lost executor costs one round at most.
    """
    edges = settle(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    state = _fingerprint(edges)
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = edges.select(F.col("b").alias("n"), F.col("a").alias("v")).join(least.withColumnRenamed("a", "n"), "n").select("v", "m").distinct()
        # Now to the smaller neighbours: all larger-to-smaller links of a node meet at its smallest one.
        small = large.groupBy("v").agg(F.min("m").alias("low"))
        joined = large.join(small, "v")
        after = settle(joined.select(F.col("m").alias("a"), F.col("low").alias("b"))
                       .union(small.select(F.col("v").alias("a"), F.col("low").alias("b"))).filter("a <> b").distinct())
        before, state = state, _fingerprint(after)
        edges = after
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("smallest")).union(
                edges.select("b", "b").distinct())


def replay_tied(events: DataFrame, ledger: Callable[[], object]) -> DataFrame:
    """Pass ``events`` through ledgers, one for each group of tied events.

    ``events`` has ``request_id`` (NULL for stored rows, which come first),
    ``seq``, ``keys`` (an array of text; NULLs in it don't tie) and whatever the ledger
    reads. ``ledger().apply(event)`` gets each event as a dictionary and returns
    the reason why a request is refused, or None, and the key that its row had
    before. Returns ``request_id``, ``reason`` and ``key_before`` per request.
    """
    # Keys with equal hashes would only put two groups into one.
    tied = events.withColumn("_keys", F.transform(F.array_compact("keys"), lambda k: F.xxhash64(k))).withColumn(
        "_first", F.coalesce(F.try_element_at("_keys", F.lit(1)), F.xxhash64("request_id")))
    links = tied.select(F.col("_first").alias("a"), F.explode("_keys").alias("b"))
    groups = smallest_reachable(links).select(F.col("node").alias("_first"), F.col("smallest").alias("_group"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, book = None, None
        for batch in batches:
            verdicts = []
            for event in batch.to_pylist():
                if event["_group"] != group:
                    group, book = event["_group"], ledger()
                verdict = book.apply(event)
                if event["request_id"] is not None:
                    verdicts.append(dict(zip(VERDICT.names, (event["request_id"], *verdict))))
            yield pa.RecordBatch.from_pylist(verdicts, VERDICT)

    grouped = tied.join(groups, "_first", "left").withColumn("_group", F.coalesce("_group", "_first")).drop("_first", "_keys", "keys")
    ordered = grouped.repartition("_group").sortWithinPartitions("_group", F.col("request_id").isNotNull(), "seq")
    return settle(ordered.mapInArrow(run, "request_id string, reason string, key_before string"))


def stored_events(rows: DataFrame, keys: Column, *wanted: DataFrame) -> DataFrame:
    """Of ``rows``, those that share one of their ``keys`` with the requests in ``wanted``, each as a stored event.

    Requests are few beside stored rows, so their keys go to the rows.
    """
    asked = broadcast_if_small(reduce(DataFrame.union, [w.select(F.explode("keys").alias("_k")) for w in wanted]).filter("_k is not null").distinct())
    held = rows.withColumn("keys", keys)
    near = held.select("*", F.explode("keys").alias("_k")).join(asked, "_k", "left_semi").drop("_k").distinct()
    return near.withColumn("request_id", F.lit(None).cast("string")).withColumn("seq", F.lit(None).cast("long"))


class UniqueKeys:
    """Rows that move between keys which only one row may hold.

    A request names a row (``row_id``) and the key it is to have. ``fail`` is a
    reason known beforehand, ``late`` one that counts only if the row exists.
    Requests with ``action`` ``create`` add the row, with ``delete`` they remove it.
    """

    def __init__(self) -> None:
        self.key_of: dict[str, str | None] = {}
        self.holders: dict[str | None, set[str]] = defaultdict(set)

    def apply(self, event: dict) -> tuple[str | None, str | None]:
        row, key, action = event["row_id"], event["key"], event["action"]
        before = self.key_of.get(row)
        if event["request_id"] is not None:
            if event["fail"]:
                return event["fail"], None
            if action != "create" and row not in self.key_of:
                return "not_found", None
            if event["late"] and action != "delete":
                return event["late"], None
            if action != "delete" and key is not None and self.holders[key] - {row}:
                return "duplicate", None
            if action != "delete" and event["last"]:
                return event["last"], None
        if row in self.key_of:
            self.holders[before].discard(row)
        if action == "delete":
            del self.key_of[row]
        else:
            self.key_of[row] = key
            self.holders[key].add(row)
        return None, before


class FirstCome:
    """Sign-ups that need several keys at once, none of which an earlier accepted one has."""

    def __init__(self) -> None:
        self.taken: set[str] = set()

    def apply(self, event: dict) -> tuple[str | None, None]:
        wanted = set(event["wanted"])
        if wanted & self.taken:
            return "taken", None
        self.taken |= wanted
        return None, None


class CategoryQuotas:
    """Ticket categories whose quotas share the capacity of their show's venue.

    ``show``, ``owner`` and ``quota`` are what a category is to have;
    ``scope`` is the organizer that sends the request, NULL for others, and
    ``capacity`` that of the venue at that moment, NULL without one.
    """

    def __init__(self) -> None:
        self.categories: dict[str, tuple] = {}
        self.totals: dict[str, int] = defaultdict(int)

    def apply(self, event: dict) -> tuple[str | None, str | None]:
        row, action, show, quota = event["row_id"], event["action"], event["show"], event["quota"]
        had_show, had_owner, had_quota = self.categories.get(row, (None, None, 0))
        if event["request_id"] is not None:
            if event["fail"]:
                return event["fail"], None
            if action != "create" and (row not in self.categories or event["scope"] not in (None, had_owner)):
                return "not_found", None
            if action != "delete":
                if event["late"]:
                    return event["late"], None
                others = self.totals[show] - (had_quota if had_show == show else 0)
                if event["capacity"] is not None and others + quota > event["capacity"]:
                    return "over_capacity", None
                if event["last"]:
                    return event["last"], None
        self.totals[had_show] -= had_quota
        if action == "delete":
            del self.categories[row]
        else:
            self.categories[row] = (show, event["owner"], quota)
            self.totals[show] += quota
        return None, had_show


class AccountNames:
    """Sign-ups under usernames and emails that no account has, while profile edits change emails.

    A sign-up has ``username`` and ``email``, a profile edit the account
    (``row_id``) and its new ``email``. Stored accounts may share an email.
    """

    def __init__(self) -> None:
        self.usernames: set[str] = set()
        self.emails: dict[str, int] = defaultdict(int)
        self.email_of: dict[str, str] = {}

    def apply(self, event: dict) -> tuple[str | None, None]:
        row, email = event["row_id"], event["email"]
        if event["action"] == "register":
            reason = (event["fail"] or (event["username"] in self.usernames and "duplicate_username")
                      or (self.emails[email] > 0 and "duplicate_email") or event["late"])
            if reason:
                return reason, None
        if row in self.email_of:
            self.emails[self.email_of[row]] -= 1
        self.emails[email] += 1
        self.email_of[row] = email
        if event["username"] is not None:
            self.usernames.add(event["username"])
        return None, None


class Seating:
    """Seats with their places, and the tickets that hold them.

    Stored rows have ``action`` ``seat`` or ``ticket``. ``gone_at`` is when a
    ticket goes with its order or category, or a seat with its venue. ``venue`` is where
    a seat is to be, or where a ticket's show takes place at that moment.
    """

    def __init__(self) -> None:
        self.seats: dict[str, tuple] = {}
        self.at_place: dict[str, set[str]] = defaultdict(set)
        self.tickets: dict[str, tuple] = {}
        self.holders: dict[str | None, set[str]] = defaultdict(set)

    @staticmethod
    def _there(rows: dict[str, tuple], row: str | None, now: int) -> bool:
        return row in rows and (rows[row][0] is None or now < rows[row][0])

    def _put_seat(self, event: dict) -> None:
        row = event["row_id"]
        if row in self.seats:
            self.at_place[self.seats[row][2]].discard(row)
        self.seats[row] = (event["gone_at"], event["venue"], event["place"])
        self.at_place[event["place"]].add(row)

    def _put_ticket(self, event: dict, gone_at: int | None) -> None:
        row = event["row_id"]
        if row in self.tickets:
            self.holders[self.tickets[row][1]].discard(row)
        self.tickets[row] = (gone_at, event["seat"])
        self.holders[event["seat"]].add(row)

    def apply(self, event: dict) -> tuple[str | None, None]:
        action, row, now = event["action"], event["row_id"], event["seq"]
        if action == "seat":
            self._put_seat(event)
        elif action == "ticket":
            self._put_ticket(event, event["gone_at"])
        else:
            return event["fail"] or (self._seat if action.startswith("seat") else self._ticket)(action, row, now, event), None
        return None, None

    def _seat(self, action: str, row: str, now: int, event: dict) -> str | None:
        if action != "seat_create" and not self._there(self.seats, row, now):
            return "not_found"
        if action == "seat_delete":
            if any(self._there(self.tickets, t, now) for t in self.holders[row]):
                return "seat_assigned"
            self.at_place[self.seats.pop(row)[2]].discard(row)
            return None
        if event["late"]:
            return event["late"]
        if any(s != row and self._there(self.seats, s, now) for s in self.at_place[event["place"]]):
            return "duplicate"
        return self._put_seat(event)

    def _ticket(self, action: str, row: str, now: int, event: dict) -> str | None:
        if action != "ticket_create" and not self._there(self.tickets, row, now):
            return "not_found"
        if action == "ticket_delete":
            self.holders[self.tickets.pop(row)[1]].discard(row)
            return None
        seat = event["seat"]
        if event["seat_given"] and (not self._there(self.seats, seat, now) or event["venue"] is None or self.seats[seat][1] != event["venue"]
                                    or any(t != row and self._there(self.tickets, t, now) for t in self.holders[seat])):
            return "seat_not_found"
        return self._put_ticket(event, event["gone_at"] if action == "ticket_create" else self.tickets[row][0])
