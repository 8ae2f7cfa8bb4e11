"""Requests of all kinds in one serial history, each building on what earlier ones changed.

No request can name a row that another one creates, and the kinds depend on
each other in one direction only: shows on venues and artists, categories on shows and
venues, tickets and seats on all of these, orders on categories and
promotions. So one kind after the other is decided for the whole history. What it
changes is kept with the time (``seq``) of each change, and later kinds look up the
state at the moment of each of their requests. Within a kind, requests that compete
are decided in order (see :mod:`loket.operators.ties`).
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loket.functions.ids import canonical_uuid, uuid_from_hash
from loket.functions.text import clean, fold_ascii, present, strip
from loket.operators import accounts, catalog, orders
from loket.operators.category_updates import category_keys
from loket.operators.common import settle, spread_null_key
from loket.operators.ordering import carry_last
from loket.operators.redemption import redeem, stored_offers
from loket.operators.requests import actor_role, merged_log
from loket.operators.ties import AccountNames, CategoryQuotas, Seating, UniqueKeys, replay_tied, smallest_reachable, stored_events
from loket.operators.tickets import finish_new_tickets
from loket.operators.updates import apply_last, seat_key
from loket.sources.tables import Tables, distinct_tickets


def _role() -> Column:
    return F.col("actor_role")


def _action() -> Column:
    return F.col("action")


def _staff() -> Column:
    return _role().isin(*catalog.STAFF_ROLES)


def _verb() -> Column:
    """``create``, ``update`` or ``delete``."""
    return F.substring_index("action", "_", -1)


def _no_text() -> Column:
    return F.lit(None).cast("string")


def _of(log: DataFrame, *entities: str) -> DataFrame:
    return log.filter(F.substring_index("action", "_", 1).isin(*entities))


def _state_at(requests: DataFrame, key: Column, changes: DataFrame, out: str) -> DataFrame:
    """Adds ``out``: the ``value`` of the last of ``changes`` (``key``, ``seq``, ``value``) before each request, NULL if there is none.

    The requests are written first, as finding their state reads them several times.
    """
    requests = settle(requests)
    asked = requests.select("request_id", "seq", key.alias("key"), F.lit(None).cast(changes.schema["value"].dataType).alias("value"))
    both = asked.filter(F.col("key").isNotNull()).unionByName(changes.select(_no_text().alias("request_id"), "seq", "key", "value"))
    found = carry_last(both, "key", F.col("value"), "seq", out).filter(F.col("request_id").isNotNull()).select("request_id", out)
    return requests.join(found, "request_id", "left")


def _before(gone_at: str) -> Column:
    return F.col(gone_at).isNull() | (F.col("seq") < F.col(gone_at))


def _removals(log: DataFrame, table: DataFrame, action: str, allowed: Column) -> DataFrame:
    """``id`` and ``gone_at`` of stored rows that a request removes: the first permitted one does."""
    return settle(log.filter((_action() == action) & allowed).groupBy(F.col("target").alias("id")).agg(F.min("seq").alias("gone_at")).join(
        table.select("id"), "id", "left_semi"))


def _accepted_removals(judged: DataFrame, action: str) -> DataFrame:
    return judged.filter(F.col("reason").isNull() & (_action() == action)).select(F.col("target").alias("id"), F.col("seq").alias("gone_at"))


def _without(table: DataFrame, gone: DataFrame, column: str = "id") -> DataFrame:
    return table.join(gone.select(F.col("id").alias(column)), column, "left_anti").select(*table.columns)


def _cleared(table: DataFrame, column: str, gone: DataFrame) -> DataFrame:
    """``table`` with references in ``column`` to removed rows set to NULL."""
    ids = gone.select(F.col("id").alias("_gone"))
    joined = table.join(ids, spread_null_key(table[column], table["id"]) == F.col("_gone"), "left")
    return joined.select(*[F.when(F.col("_gone").isNull(), F.col(c)).alias(c) if c == column else F.col(c) for c in table.columns])


def _decide(r: DataFrame, events: DataFrame, ledger: type) -> DataFrame:
    # Written first: the events are read once to find those that are tied and once to decide them.
    verdicts = replay_tied(settle(events), ledger)
    return settle(r.join(verdicts, "request_id", "left"))


def _simple_reasons(log: DataFrame, db: Tables, gone_orders: DataFrame, gone_artists: DataFrame) -> DataFrame:
    """Orders and artists: their edits and removals compete with nothing but an earlier removal."""
    rows = db.ticket_orders.select("id").join(gone_orders, "id", "left").union(db.artists.select("id").join(gone_artists, "id", "left"))
    r = _of(log, "order", "artist").filter(_action() != "order_create").join(rows.withColumnRenamed("id", "target").withColumn("found", F.lit(True)), "target", "left")
    # The removal itself still finds its row.
    there = F.col("found").isNotNull() & (F.col("gone_at").isNull() | (F.col("seq") <= F.col("gone_at")))
    reason = (F.when(_role() != "admin", "forbidden").when((_verb() != "create") & ~there, "not_found")
              .when(_action().isin("artist_create", "artist_update") & (clean("form.name") == ""), "required"))
    return settle(r.withColumn("reason", reason))


def _judge_categories(log: DataFrame, db: Tables, show_venue: DataFrame, capacity: DataFrame, gone_venues: DataFrame) -> DataFrame:
    shows = db.shows.select(F.col("id").alias("show"), F.col("organizer_id").alias("owner"), "venue_id")
    r = catalog.category_form(_of(log, "category")).join(shows, canonical_uuid("form.show_id") == F.col("show"), "left")
    r = _venue_now(r, show_venue, gone_venues)
    r = _state_at(r, F.col("venue_now"), capacity, "new_capacity").join(
        db.venues.select(F.col("id").alias("venue_now"), F.col("capacity").alias("old_capacity")), "venue_now", "left")
    not_owner = (_role() == "organizer") & ~F.coalesce(F.col("owner") == F.col("actor_id"), F.lit(False))
    late = F.coalesce(catalog.category_field_reason(), F.when(F.col("show").isNull() | not_owner, "invalid_show"), catalog.category_value_reason())
    r = settle(r.withColumn("late", late).withColumn("row_id", F.when(_verb() == "create", uuid_from_hash(F.lit("category"), F.col("request_id"))).otherwise(F.col("target"))))
    events = r.select(
        "request_id", "seq", _verb().alias("action"), "row_id", "show", "owner", F.least("quota_v", F.lit(catalog.MAX_INT + 1)).cast("long").alias("quota"),
        F.when(_role() == "organizer", F.col("actor_id")).alias("scope"), F.coalesce("new_capacity", "old_capacity").cast("long").alias("capacity"),
        F.when(~_staff(), "forbidden").alias("fail"), "late",
        F.when((F.col("quota_v") > catalog.MAX_INT) | (F.col("price_v") > catalog.MAX_MONEY), "not_numeric").alias("last"),
        category_keys(F.col("row_id"), F.when(F.col("late").isNull() & (_verb() != "delete"), F.col("show"))).alias("keys"))
    stored = db.ticket_categories.select(F.col("id").alias("row_id"), F.col("show_id").alias("show"), F.col("quota").cast("long").alias("quota")).join(
        shows.drop("venue_id"), "show", "left")
    keys = category_keys(F.col("row_id"), F.col("show"))
    named = stored_events(stored, keys, events)
    return _decide(r, events.unionByName(stored_events(stored, keys, events, named), allowMissingColumns=True), CategoryQuotas)


def _venue_now(r: DataFrame, show_venue: DataFrame, gone_venues: DataFrame, show: str = "show", stored: str = "venue_id") -> DataFrame:
    """Adds ``venue_now``: where the show takes place at the moment of each request, NULL for nowhere."""
    r = _state_at(r, F.col(show), show_venue, "moved")
    place = F.when(F.col("moved").isNotNull(), F.col("moved.venue")).otherwise(F.col(stored))
    gone = gone_venues.select(F.col("id").alias("g_venue"), F.col("gone_at").alias("g_at"))
    r = r.withColumn("place_now", place).join(gone, F.col("place_now") == F.col("g_venue"), "left")
    return r.withColumn("venue_now", F.when(_before("g_at"), F.col("place_now"))).drop("moved", "place_now", "g_venue", "g_at", stored)


def _judge_promotions(log: DataFrame, db: Tables) -> DataFrame:
    r = catalog.promotion_form(_of(log, "promotion"))
    r = settle(r.withColumn("row_id", F.when(_verb() == "create", uuid_from_hash(F.lit("promotion"), F.col("request_id"))).otherwise(F.col("target"))))
    keys = lambda row, code: F.array(F.concat(F.lit("row"), row), F.concat(F.lit("code"), code))
    events = r.select("request_id", "seq", _verb().alias("action"), "row_id", F.col("code").alias("key"), F.when(_role() != "admin", "forbidden").alias("fail"),
                      F.col("form_reason").alias("late"), F.col("form_last").alias("last"),
                      keys(F.col("row_id"), F.when(_verb() != "delete", F.col("code"))).alias("keys"))
    stored = db.promotions.select(F.col("id").alias("row_id"), F.col("promo_code").alias("key"))
    stored = stored_events(stored, keys(F.col("row_id"), F.col("key")), events)
    return _decide(r, events.unionByName(stored, allowMissingColumns=True), UniqueKeys)


def _judge_accounts(log: DataFrame, db: Tables) -> DataFrame:
    """Sign-ups, and profile edits, which are refused only to those without an account."""
    r = settle(accounts.signup_form(log.filter(_action().isin("register", "profile_update"))).join(
        db.accounts.select(F.col("id").alias("actor_id"), F.col("role").alias("stored_role")), "actor_id", "left"))
    name, email, row = (lambda column, kind=kind: F.concat(F.lit(kind), column) for kind in ("name", "email", "row"))
    signups = r.filter(_action() == "register").select(
        "request_id", "seq", "action", F.col("request_id").alias("row_id"), F.col("v_username").alias("username"), F.col("v_email").alias("email"),
        F.col("static").alias("fail"), F.when(F.col("profile_bad"), "profile_required").alias("late"),
        F.when(F.col("static").isNull(), F.array(name(F.col("v_username")), email(F.col("v_email")))).otherwise(F.array(row(F.col("request_id")))).alias("keys"))
    # Only accounts that are neither customer nor organizer change their email.
    moves = r.filter((_action() == "profile_update") & ~F.col("stored_role").isin("customer", "organizer") & F.col("form.email").isNotNull()).select(
        "request_id", "seq", "action", F.col("actor_id").alias("row_id"), F.col("v_email").alias("email"),
        F.array(row(F.col("actor_id")), email(F.col("v_email"))).alias("keys"))
    events = signups.unionByName(moves, allowMissingColumns=True)
    stored = stored_events(db.accounts.select(F.col("id").alias("row_id"), "username", "email"),
                           F.array(row(F.col("row_id")), name(F.col("username")), email(F.col("email"))), events)
    r = _decide(r, events.unionByName(stored, allowMissingColumns=True), AccountNames)
    return r.withColumn("reason", F.when((_action() == "profile_update") & F.col("stored_role").isNull(), "forbidden").otherwise(F.col("reason")))


def _judge_seats_and_tickets(log: DataFrame, db: Tables, categories: DataFrame, show_venue: DataFrame, gone: dict[str, DataFrame]) -> DataFrame:
    """Seats and tickets together: a seat goes only when no ticket holds it, and a ticket needs a seat that is there."""
    gone_as = lambda kind, key, at: gone[kind].select(F.col("id").alias(key), F.col("gone_at").alias(at))
    stored = distinct_tickets(db.tickets, "order_id", "category_id", "seat_id").join(gone_as("orders", "order_id", "o_gone"), "order_id", "left").join(
        gone_as("categories", "category_id", "c_gone"), "category_id", "left").withColumn("gone_at", F.least("o_gone", "c_gone"))
    r = _of(log, "seat", "ticket").join(stored.select(F.col("id").alias("target"), F.col("order_id").alias("t_order")), "target", "left")
    # The order that a ticket is made for, or belongs to, says where its show takes place.
    known = db.ticket_orders.select(F.col("id").alias("order_id"), F.col("show_id").alias("show")).join(gone_as("orders", "order_id", "o_gone"), "order_id", "left")
    known = known.join(db.shows.select(F.col("id").alias("show"), F.col("organizer_id").alias("owner"), F.col("venue_id").alias("stored_venue")), "show", "left")
    r = r.withColumn("wanted_order", F.coalesce(F.when(_action() == "ticket_create", canonical_uuid("form.order_id")), "t_order"))
    r = r.join(known, F.col("wanted_order") == F.col("order_id"), "left")
    r = _venue_now(r, show_venue, gone["venues"], stored="stored_venue")
    category = canonical_uuid("form.category_id")
    moved = categories.filter(F.col("reason").isNull() & (_action() == "category_update")).select(F.col("target").alias("key"), "seq", F.struct("show").alias("value"))
    r = _state_at(r, F.when(_action() == "ticket_create", category), moved, "c_moved").join(
        db.ticket_categories.select(F.col("id").alias("category_id_"), F.col("show_id").alias("c_show")).join(
            gone_as("categories", "category_id_", "c_gone"), "category_id_", "left"), category == F.col("category_id_"), "left")
    venues = db.venues.select(F.col("id").alias("v_id")).join(gone_as("venues", "v_id", "v_gone"), "v_id", "left")
    r = r.join(venues, canonical_uuid("form.venue_id") == F.col("v_id"), "left")
    for column, field in (("sec", "section"), ("rw", "row"), ("num", "number")):
        r = r.withColumn(column, strip(f"form.{field}"))
    empty = reduce(Column.__or__, [F.coalesce(F.col(c), F.lit("")) == "" for c in ("sec", "rw", "num")])
    not_owner = (_role() == "organizer") & ~F.coalesce(F.col("owner") == F.col("actor_id"), F.lit(False))
    c_show = F.coalesce("c_moved.show", "c_show")
    creating = (F.when(~present("form.order_id") | ~present("form.category_id"), "required")
                .when(F.col("order_id").isNull() | ~_before("o_gone") | not_owner, "order_not_found")
                .when(F.col("category_id_").isNull() | ~_before("c_gone") | ~F.coalesce(c_show == F.col("show"), F.lit(False)), "category_not_found"))
    seat_form = F.when(~present("form.venue_id") | empty, "required").when(F.col("v_id").isNull() | ~_before("v_gone"), "venue_not_found")
    for_seat = _action().startswith("seat")
    fail = (F.when(F.when(_action().isin("ticket_update", "ticket_delete"), _role() != "admin").otherwise(~_staff()), "forbidden")
            .when(_action() == "ticket_create", creating).when(_action() == "seat_create", seat_form))
    place = seat_key(F.col("v_id"), F.col("sec"), F.col("rw"), F.col("num"))
    seat = F.when(~for_seat & present("form.seat_id"), F.coalesce(canonical_uuid("form.seat_id"), F.lit("")))
    r = settle(r.withColumn("fail", fail).withColumn("late", F.when(for_seat, seat_form)).withColumn("place", F.when(for_seat, place)).withColumn("seat", seat)
               .withColumn("row_id", F.when(_verb() == "create", uuid_from_hash(F.substring_index("action", "_", 1), F.col("request_id"))).otherwise(F.col("target"))))
    keys = lambda seat, ticket, place: F.array(*(F.concat(F.lit(k), c) for k, c in (("seat", seat), ("ticket", ticket), ("place", place))))
    events = r.select(
        "request_id", "seq", "action", "row_id", "fail", "late", "place", "seat", present("form.seat_id").alias("seat_given"),
        F.when(for_seat, F.col("v_id")).otherwise(F.col("venue_now")).alias("venue"),
        F.when(for_seat, F.col("v_gone")).otherwise(F.least("o_gone", "c_gone")).alias("gone_at"),
        keys(F.when(for_seat, F.col("row_id")).otherwise(F.nullif("seat", F.lit(""))), F.when(~for_seat, F.col("row_id")),
             F.when(_action() != "seat_delete", F.col("place"))).alias("keys"))
    held = stored_events(stored.select(F.col("id").alias("row_id"), F.col("seat_id").alias("seat"), "gone_at"),
                         keys(F.col("seat"), F.col("row_id"), _no_text()), events).withColumn("action", F.lit("ticket"))
    seats = db.seats.select(F.col("id").alias("row_id"), F.col("venue_id").alias("venue"), seat_key(*map(F.col, ("venue_id", "section", "row", "number"))).alias("place"))
    seats = stored_events(seats.join(gone_as("venues", "venue", "gone_at"), "venue", "left"), keys(F.col("row_id"), _no_text(), F.col("place")), events)
    events = events.unionByName(held, allowMissingColumns=True).unionByName(seats.withColumn("action", F.lit("seat")), allowMissingColumns=True)
    return _decide(r, events, Seating)


def _judge_orders(log: DataFrame, db: Tables, categories: DataFrame, gone_categories: DataFrame, promotions: DataFrame) -> DataFrame:
    """Order requests at the prices, shows, codes and limits of their moment."""
    ok = F.col("reason").isNull()
    cats = db.ticket_categories.select(F.col("id").alias("c_id"), F.col("show_id").alias("old_show"), F.col("price").alias("old_price")).join(
        gone_categories.withColumnRenamed("id", "c_id"), "c_id", "left")
    priced = categories.filter(ok & (_action() == "category_update")).select(
        F.col("target").alias("key"), "seq", F.struct("show", F.col("price_v").try_cast("decimal(12,2)").alias("price")).alias("value"))
    r = orders.read_order_form(log.filter(_action() == "order_create")).join(cats, (F.col("category") == F.col("c_id")) & _before("gone_at"), "left")
    r = _state_at(r, F.col("c_id"), priced, "edited").withColumn("c_show", F.coalesce("edited.show", "old_show")).withColumn(
        "price", F.coalesce("edited.price", "old_price"))
    r = settle(orders.apply_order_rules(r.drop("edited")))
    # Every new state of a promotion, and the codes that it touches: after each, requests have another choice.
    terms = dict(zip(catalog.PROMOTION_FIELDS, catalog.promotion_values()))
    changes = promotions.filter(ok).select(
        "seq", F.col("row_id").alias("p_id"), F.when(_verb() != "delete", fold_ascii("code")).alias("code_key"), fold_ascii("key_before").alias("key_before"),
        *(value.alias(name) for name, value in terms.items())).withColumn("usage_limit", F.col("usage_limit").cast("long"))
    touched = changes.select("seq", F.explode(F.array_distinct(F.array_compact(F.array("code_key", "key_before")))).alias("key")).withColumn("value", F.col("seq"))
    asked = _state_at(orders.competing(r), F.col("code_key"), touched, "changed")
    offers = settle(stored_offers(db.promotions).unionByName(changes.drop("key_before"), allowMissingColumns=True))
    # A promotion that gets another code takes its uses along, so both codes are served in one history.
    row, code = F.concat(F.lit("row"), "p_id"), F.concat(F.lit("code"), "code_key")
    groups = settle(smallest_reachable(offers.filter(F.col("code_key").isNotNull()).select(row.alias("a"), code.alias("b"))).withColumnRenamed("smallest", "group"))
    asked, offers = (df.join(groups, F.col("node") == node).drop("node") for df, node in ((asked, code), (offers, row)))
    return settle(orders.finish_order_outcomes(r, redeem(asked, offers, changed=F.col("changed"))))


def replay_requests(db: Tables, order_posts: DataFrame, form_posts: DataFrame) -> tuple[DataFrame, Tables]:
    """Apply every distinct request of every kind in ``seq`` order; returns the outcomes and all ten tables.

    The outcomes have ``request_id``, ``seq``, ``action``, ``reason`` (NULL when
    accepted) and ``order_total`` (of accepted orders). A refused request changes nothing.
    """
    log = settle(actor_role(merged_log(order_posts, form_posts), db.accounts).withColumn("target", canonical_uuid("target_id")))
    venue_log, with_venues = catalog.write_venues(db, log)
    venue_log = settle(venue_log.withColumnRenamed("venue_id", "target"))
    gone = {"venues": settle(_accepted_removals(venue_log, "venue_delete")),
            "orders": _removals(log, db.ticket_orders, "order_delete", _role() == "admin"),
            "artists": _removals(log, db.artists, "artist_delete", _role() == "admin")}
    simple = _simple_reasons(log, db, gone["orders"], gone["artists"])
    shows = catalog.judge_shows(db, _of(log, "show").drop("actor_role"), gone["venues"].union(gone["artists"]))
    show_venue = settle(shows.filter(F.col("reason").isNull() & (_action() == "show_update")).select(
        F.col("s_id").alias("key"), "seq", F.struct(F.when(F.col("venue_given"), F.col("v_id")).alias("venue")).alias("value")))
    capacity = settle(log.join(venue_log.filter(F.col("reason").isNull() & (_action() == "venue_update")).select("request_id"), "request_id", "left_semi").select(
        F.col("target").alias("key"), "seq", catalog.parse_int("form.capacity").cast("int").alias("value")))
    # Kinds that don't read each other's changes are decided side by side.
    with ThreadPoolExecutor(3) as pool:
        promotions, people = pool.submit(_judge_promotions, log, db), pool.submit(_judge_accounts, log, db)
        categories = _judge_categories(log, db, show_venue, capacity, gone["venues"])
        promotions, people = promotions.result(), people.result()
        gone["categories"] = settle(_accepted_removals(categories, "category_delete"))
        gone["promotions"] = settle(_accepted_removals(promotions, "promotion_delete"))
        placed = pool.submit(_judge_orders, log, db, categories, gone["categories"], promotions)
        seating = _judge_seats_and_tickets(log, db, categories, show_venue, gone)
        placed = placed.result()
    no_total = F.lit(None).cast("decimal(12,2)").alias("order_total")
    judged = [r.select("request_id", "seq", "action", "reason", no_total) for r in (simple, venue_log, shows, categories, promotions, people, seating)]
    outcomes = reduce(DataFrame.unionByName, judged, placed.select("request_id", "seq", F.lit("order_create").alias("action"), "reason", "order_total"))
    return outcomes, _tables_after(db, with_venues.venues, log, gone, simple, shows, categories, promotions, people, seating, placed)


def _tables_after(db: Tables, venues: DataFrame, log: DataFrame, gone: dict[str, DataFrame], simple: DataFrame, shows: DataFrame, categories: DataFrame,
                  promotions: DataFrame, people: DataFrame, seating: DataFrame, placed: DataFrame) -> Tables:
    """All ten tables as the last accepted request leaves them."""
    accepted = lambda r, action: r.filter(F.col("reason").isNull() & (_action() == action))
    _, profiles = accounts.update_profiles(db, log.drop("actor_role"))
    _, new_artists = catalog.create_artists(db, log.drop("actor_role"))
    edits = accepted(simple, "artist_update").select("target", "seq", clean("form.name").alias("new_name"), clean("form.genre").alias("new_genre"))
    artists = apply_last(_without(db.artists, gone["artists"]), edits, ["name", "genre"]).unionByName(new_artists)
    after_shows = catalog.apply_shows(db, shows)

    values = [F.col("show").alias("show_id"), F.col("nm").alias("name"), F.col("quota_v").try_cast("int").alias("quota"),
              F.col("price_v").try_cast("decimal(12,2)").alias("price")]
    names = ["show_id", "name", "quota", "price"]
    created = accepted(categories, "category_create").select(F.col("row_id").alias("id"), *values)
    edits = accepted(categories, "category_update").select("target", "seq", *(v.alias(f"new_{n}") for v, n in zip(values, names)))
    new_categories = apply_last(_without(db.ticket_categories, gone["categories"]), edits, names).unionByName(created)

    new_orders = orders.order_rows(placed)
    values, names = catalog.promotion_values(), catalog.PROMOTION_FIELDS
    created = accepted(promotions, "promotion_create").select(F.col("row_id").alias("id"), *values, F.lit(0).alias("usage_count"))
    edits = accepted(promotions, "promotion_update").select("target", "seq", *(v.alias(f"new_{n}") for v, n in zip(values, names)))
    codes = apply_last(db.promotions, edits, names).unionByName(created)
    codes = _without(orders.count_uses(codes, new_orders), gone["promotions"])

    status = accepted(simple, "order_update").filter(F.col("form.payment_status").isNotNull()).select(
        "target", "seq", F.col("form.payment_status").alias("new_payment_status"))
    kept = apply_last(_without(db.ticket_orders, gone["orders"]), status, ["payment_status"])

    place = [F.col("v_id").alias("venue_id"), F.col("sec").alias("section"), F.col("rw").alias("row"), F.col("num").alias("number")]
    names = ["venue_id", "section", "row", "number"]
    edits = accepted(seating, "seat_update").select("target", "seq", *(v.alias(f"new_{n}") for v, n in zip(place, names)))
    removed = accepted(seating, "seat_delete").select(F.col("target").alias("id"))
    seats = apply_last(_without(db.seats, removed), edits, names).unionByName(accepted(seating, "seat_create").select(F.col("row_id").alias("id"), *place))
    lost = seats.join(gone["venues"].select(F.col("id").alias("venue_id")), "venue_id", "left_semi").select("id")

    new = accepted(seating, "ticket_create").select(
        "request_id", F.col("row_id").alias("id"), "order_id", F.col("category_id_").alias("category_id"), F.col("seat").alias("seat_id"),
        F.lit("active").alias("status"), F.col("ts").alias("created_at"))
    moves = accepted(seating, "ticket_update")
    tickets = apply_last(_without(db.tickets, accepted(seating, "ticket_delete").select(F.col("target").alias("id"))),
                         moves.select("target", "seq", F.col("seat").alias("new_seat_id")), ["seat_id"])
    tickets = apply_last(tickets, moves.filter(F.col("form.status").isNotNull()).select("target", "seq", F.col("form.status").alias("new_status")), ["status"])
    tickets = tickets.unionByName(finish_new_tickets(db, new))
    tickets = _without(_without(tickets, gone["orders"], "order_id"), gone["categories"], "category_id")

    return Tables(
        accounts=profiles.unionByName(accounts.new_accounts(accepted(people, "register"))), venues=venues, artists=artists,
        shows=_cleared(after_shows.shows, "venue_id", gone["venues"]), show_artists=_without(after_shows.show_artists, gone["artists"], "artist_id"),
        ticket_categories=new_categories, promotions=codes, seats=_without(seats, gone["venues"], "venue_id"),
        ticket_orders=_cleared(kept.unionByName(new_orders), "promotion_id", gone["promotions"]), tickets=_cleared(tickets, "seat_id", lost))
