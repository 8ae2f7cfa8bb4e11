"""Write jobs: apply a request log to the exported tables and publish the result.

Each job takes the request log under ``path``, computes the outcome of every
request and the changed tables, and publishes changed tables and outcomes
together as one new snapshot (see :mod:`loket.sources.snapshots`). Jobs that
name the same ``history`` build on each other's tables; without one a job
starts from the exports and leaves every other job's result alone. It returns
the outcomes read back from the snapshot, so the caller's DataFrame starts
from written files rather than from the whole computation.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loket.functions.numbers import ASCII_OF_DIGITS, UNICODE_DIGITS
from loket.operators import accounts, catalog, fulfilment, orders, replay, tickets, updates
from loket.operators.common import settle
from loket.operators.requests import merged_log
from loket.plans.sql_text import canon_sql, fold_sql, jakarta_date_sql, strip_sql
from loket.sources.snapshots import Snapshot, open_snapshot, publish, snapshot_tables
from loket.sources.tables import Edit, Tables, read_table, read_tables

BULK_BUYER = "borong.tiket88"


def publish_outcome(spark: SparkSession, start: Snapshot, outcome: str, outcomes: DataFrame,
                    changed: dict[str, DataFrame | Edit], appended: dict[str, DataFrame] | None = None) -> DataFrame:
    """Publish ``changed`` tables and ``appended`` rows with the outcome table; return the outcomes as written."""
    after = publish(spark, start, {**changed, outcome: outcomes}, appended)
    return spark.read.parquet(*after.locations[outcome])


def open_tables(spark: SparkSession, path: str, history: str | None) -> tuple[Tables, Snapshot]:
    """The tables a write job starts from, and the snapshot that holds them."""
    start = open_snapshot(spark, path, history)
    return snapshot_tables(spark, start), start


def _forms(spark: SparkSession, path: str) -> DataFrame:
    return read_table(spark, path, "form_posts")


def load_snapshot(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Typed read of the ten exports, verbatim repeats kept once, published as one snapshot."""
    db = read_tables(spark, path)
    changed = {n: df.distinct() for n, df in db.as_dict().items()}
    after = publish(spark, open_snapshot(spark, path, history), changed)
    rows = None
    for n, df in db.as_dict().items():
        one = df.agg(F.count(F.lit(1)).alias("rows_read")).select(F.lit(n).alias("table_name"), "rows_read")
        written = spark.read.parquet(*after.locations[n]).agg(F.count(F.lit(1)).alias("rows_written")).select(
            F.lit(n).alias("w_name"), "rows_written"
        )
        one = one.join(written, F.col("table_name") == F.col("w_name")).drop("w_name")
        rows = one if rows is None else rows.unionByName(one)
    return rows


def ingest_request_logs(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Both request logs merged, deduplicated and written partitioned by Jakarta date."""
    # Written first, as finding the ranges below reads the log once more.
    log = settle(merged_log(read_table(spark, path, "order_posts"), _forms(spark, path)))
    # Range-partitioned on (date, seq): each file holds a run of days, and a
    # busy day is split across several files instead of landing in one task.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions", "200"))
    log = log.repartitionByRange(parts, "local_date", "seq")
    after = publish(spark, open_snapshot(spark, path, history), {"request_log": log},
                    partition_by={"request_log": ["local_date"]})
    return spark.read.parquet(*after.locations["request_log"]).select(
        "request_id", "seq", "action", "actor_id", "ts", "local_date", "late"
    )


def place_orders(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Apply every order request serially; publish orders, promotions and outcomes."""
    db, start = open_tables(spark, path, history)
    res = orders.place_orders(db, read_table(spark, path, "order_posts"))
    out = publish_outcome(spark, start, "order_outcomes", res.outcomes, {"promotions": res.promotions},
                          appended={"ticket_orders": res.new_orders})
    return out.drop("ts")


def fulfil_orders(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Order placement that issues the tickets of every accepted order with it, seated while seats are left."""
    db, start = open_tables(spark, path, history)
    placed = orders.place_orders(db, read_table(spark, path, "order_posts"))
    issued = fulfilment.issue_with_orders(db, placed.accepted)
    coded = tickets.assign_codes(issued, db.tickets.select("code"), "id")
    out = issued.select("request_id", "ticket_no", "category_id", F.col("seat_id").isNotNull().alias("seated"), "seat_id")
    return publish_outcome(spark, start, "fulfilment", out, {"promotions": placed.promotions},
                           appended={"ticket_orders": placed.new_orders, "tickets": coded.select(*db.tickets.columns)})


def replay_requests(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Every request of every kind in one serial history; publishes all ten tables with the outcomes."""
    db, start = open_tables(spark, path, history)
    forms = _forms(spark, path).unionByName(read_table(spark, path, "desk_posts"))
    out, after = replay.replay_requests(db, read_table(spark, path, "order_posts"), forms)
    return publish_outcome(spark, start, "replay_outcomes", out, after.as_dict())


def order_outcome_daily(spark: SparkSession, path: str) -> DataFrame:
    """Accepted requests and failures by reason per Jakarta day."""
    db = read_tables(spark, path)
    res = orders.place_orders(db, read_table(spark, path, "order_posts"))
    return orders.order_outcome_daily(res.outcomes)


def update_orders(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Admin payment-status changes in seq order."""
    db, start = open_tables(spark, path, history)
    out, new_orders = orders.update_orders(db, _forms(spark, path))
    return publish_outcome(spark, start, "order_update_outcomes", out, {"ticket_orders": new_orders})


def delete_orders(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Order deletes with their tickets, freeing seats; promotion usage is not refunded."""
    db, start = open_tables(spark, path, history)
    out, o, t = orders.delete_orders(db, _forms(spark, path))
    return publish_outcome(spark, start, "order_delete_outcomes", out, {"ticket_orders": o, "tickets": t})


def issue_tickets(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Ticket issue in seq order with no seat sold twice; new tickets get unique codes."""
    db, start = open_tables(spark, path, history)
    out, new = tickets.issue_tickets(db, _forms(spark, path))
    new_rows = tickets.finish_new_tickets(db, new)
    return publish_outcome(spark, start, "ticket_issue_outcomes", out, {}, appended={"tickets": new_rows})


def update_tickets(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Admin ticket edits: status changes and seat moves in seq order."""
    db, start = open_tables(spark, path, history)
    out, t = updates.update_tickets(db, _forms(spark, path))
    return publish_outcome(spark, start, "ticket_update_outcomes", out, {"tickets": t})


def delete_tickets(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Admin ticket deletes, freeing their seats."""
    db, start = open_tables(spark, path, history)
    out, t = tickets.delete_tickets(db, _forms(spark, path))
    return publish_outcome(spark, start, "ticket_delete_outcomes", out, {"tickets": t})


def create_categories(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Category creation within venue capacity, rejections consuming nothing."""
    db, start = open_tables(spark, path, history)
    out, c = catalog.create_categories(db, _forms(spark, path))
    return publish_outcome(spark, start, "category_create_outcomes", out, {}, appended={"ticket_categories": c})


def update_categories(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Category edits, moves between shows included, within venue capacity."""
    from loket.operators import category_updates

    db, start = open_tables(spark, path, history)
    out, c = category_updates.update_categories(db, _forms(spark, path))
    return publish_outcome(spark, start, "category_update_outcomes", out, {"ticket_categories": c})


def delete_categories(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Category deletes within the actor's scope, with their tickets."""
    db, start = open_tables(spark, path, history)
    out, c, t = catalog.delete_categories(db, _forms(spark, path))
    return publish_outcome(spark, start, "category_delete_outcomes", out, {"ticket_categories": c, "tickets": t})


def create_seats(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Seat creation under the unique venue-section-row-number key."""
    db, start = open_tables(spark, path, history)
    out, s = catalog.create_seats(db, _forms(spark, path))
    return publish_outcome(spark, start, "seat_create_outcomes", out, {}, appended={"seats": s})


def update_seats(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Seat edits where a change may free a natural key a later edit takes."""
    db, start = open_tables(spark, path, history)
    out, s = updates.update_seats(db, _forms(spark, path))
    return publish_outcome(spark, start, "seat_update_outcomes", out, {"seats": s})


def delete_seats(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Deletes of seats that no ticket holds."""
    db, start = open_tables(spark, path, history)
    out, s = catalog.delete_seats(db, _forms(spark, path))
    return publish_outcome(spark, start, "seat_delete_outcomes", out, {"seats": s})


def create_promotions(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Promotion creation with validated fields and unique upper-cased codes."""
    db, start = open_tables(spark, path, history)
    out, p = catalog.create_promotions(db, _forms(spark, path))
    return publish_outcome(spark, start, "promotion_create_outcomes", out, {}, appended={"promotions": p})


def update_promotions(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Promotion edits where a rename may free a code a later edit takes."""
    db, start = open_tables(spark, path, history)
    out, p = updates.update_promotions(db, _forms(spark, path))
    return publish_outcome(spark, start, "promotion_update_outcomes", out, {"promotions": p})


def delete_promotions(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Promotion deletes that detach orders; discounted totals stay."""
    db, start = open_tables(spark, path, history)
    out, p, o = catalog.delete_promotions(db, _forms(spark, path))
    return publish_outcome(spark, start, "promotion_delete_outcomes", out, {"promotions": p, "ticket_orders": o})


def create_artists(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Admin artist creation; publishes the new artists table."""
    db, start = open_tables(spark, path, history)
    out, a = catalog.create_artists(db, _forms(spark, path))
    return publish_outcome(spark, start, "artist_create_outcomes", out, {}, appended={"artists": a})


def update_artists(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Admin artist edits overwriting name and genre."""
    db, start = open_tables(spark, path, history)
    out, a = catalog.update_artists(db, _forms(spark, path))
    return publish_outcome(spark, start, "artist_update_outcomes", out, {"artists": a})


def delete_artists(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Artist deletes with their line-up rows; shows stay."""
    db, start = open_tables(spark, path, history)
    out, a, l = catalog.delete_artists(db, _forms(spark, path))
    return publish_outcome(spark, start, "artist_delete_outcomes", out, {"artists": a, "show_artists": l})


def register_accounts(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Sign-ups under unique usernames and emails and role-specific profile rules."""
    db, start = open_tables(spark, path, history)
    out, a = accounts.register_accounts(db, _forms(spark, path))
    return publish_outcome(spark, start, "register_outcomes", out, {}, appended={"accounts": a})


def update_profiles(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Self-service profile edits limited to each role's own fields."""
    db, start = open_tables(spark, path, history)
    out, a = accounts.update_profiles(db, _forms(spark, path))
    return publish_outcome(spark, start, "profile_outcomes", out, {"accounts": a})


def purge_account(spark: SparkSession, path: str, username: str = BULK_BUYER, history: str | None = None) -> DataFrame:
    """Remove one account and its cascade; publish the changed tables together."""
    db, start = open_tables(spark, path, history)
    who = db.accounts.filter(F.col("username") == username).select("id")
    summary, changed = accounts.purge_account(db, who)
    return publish_outcome(spark, start, "purge_summary", summary, changed)


def write_venues(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Venue creation, edits and deletes with the delete cascade."""
    db, start = open_tables(spark, path, history)
    out, changed = catalog.venue_changes(db, _forms(spark, path))
    return publish_outcome(spark, start, "venue_outcomes", out, changed)


def write_shows(spark: SparkSession, path: str, history: str | None = None) -> DataFrame:
    """Show creation and edits with venue and line-up."""
    db, start = open_tables(spark, path, history)
    out, new = catalog.write_shows(db, _forms(spark, path))
    return publish_outcome(spark, start, "show_outcomes", out, {"shows": new.shows, "show_artists": new.show_artists})


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) for the outcomes of the write jobs whose rules
# plain SQL can state; tests compare the jobs above with them.



def _role(alias: str = "acc") -> str:
    return f"CASE WHEN {alias}.role IN ('customer','organizer','admin') THEN {alias}.role ELSE 'guest' END"


def _order_outcomes_sql(order_by: str) -> str:
    digits = f"translate(quantity, '{UNICODE_DIGITS}', '{ASCII_OF_DIGITS}')"
    return f"""
WITH RECURSIVE r AS (SELECT DISTINCT ON (request_id) * FROM order_posts),
a AS (SELECT r.*, {_role()} AS actor_role, k.id AS c_id, k.price,
             {strip_sql('r.promo_code')} AS code, {jakarta_date_sql('r.ts')} AS day,
             r.quantity IS NULL OR regexp_full_match(r.quantity, '\\p{{Nd}}+') AS well
      FROM r LEFT JOIN accounts acc ON r.actor_id = acc.id
      LEFT JOIN ticket_categories k ON k.id = {canon_sql('r.category_id')}),
b AS (SELECT a.*, CASE WHEN quantity IS NULL THEN 1
                       WHEN well AND length(ltrim({digits}, '0')) <= 18 THEN CAST({digits} AS BIGINT) END AS qty
      FROM a),
c AS (SELECT b.*, CASE WHEN actor_role <> 'customer' THEN 'forbidden'
                       WHEN category_id IS NULL OR category_id = '' OR NOT well THEN 'bad_input'
                       WHEN qty IS NULL OR qty NOT BETWEEN 1 AND 10 THEN 'quantity_range'
                       WHEN c_id IS NULL THEN 'not_found' END AS pre,
             coalesce(code, '') <> '' AS code_given
      FROM b),
p AS (SELECT *, {fold_sql('promo_code')} AS code_key,
             row_number() OVER (PARTITION BY {fold_sql('promo_code')} ORDER BY promo_code, id) AS place
      FROM promotions),
-- Promotions with one code take turns: what the first can't serve in request order goes to the second.
turns AS (SELECT request_id, seq, logged_at, day, {fold_sql('code')} AS code_key, 0::BIGINT AS place, NULL::VARCHAR AS p_id
          FROM c WHERE pre IS NULL AND code_given
          UNION ALL
          SELECT request_id, seq, logged_at, day, code_key, place, CASE WHEN valid AND rk <= room THEN id END
          FROM (SELECT t.request_id, t.seq, t.logged_at, t.day, t.code_key, p.place, p.id, p.usage_limit - p.usage_count AS room,
                       t.day BETWEEN p.start_date AND p.end_date AS valid,
                       row_number() OVER (PARTITION BY p.id, t.day BETWEEN p.start_date AND p.end_date ORDER BY {order_by}) AS rk
                FROM turns t JOIN p ON p.code_key = t.code_key AND p.place = t.place + 1 WHERE t.p_id IS NULL)),
g AS (SELECT c.*, p.id AS p_id, p.discount_type, p.discount_value, p.id IS NOT NULL AS use_promo
      FROM c LEFT JOIN (SELECT * FROM turns WHERE p_id IS NOT NULL) t ON t.request_id = c.request_id LEFT JOIN p ON p.id = t.p_id),
h AS (SELECT g.*, CASE WHEN pre IS NOT NULL THEN pre WHEN code_given AND NOT use_promo THEN 'promo_unavailable' END
               AS reason
      FROM g)
SELECT request_id, seq, reason, c_id AS category_id,
       CASE WHEN reason IS NULL AND use_promo THEN p_id END AS promotion_id,
       CASE WHEN reason IS NULL THEN CAST(greatest(round_even(
            price * CAST(qty AS DECIMAL(4,0)) - CASE WHEN NOT use_promo THEN 0
                 WHEN discount_type = 'percent' THEN price * CAST(qty AS DECIMAL(4,0)) * discount_value * 0.01
                 ELSE discount_value END, 2), 0) AS DECIMAL(12,2)) END AS order_total,
       day
FROM h
"""


PLACE_ORDERS_SQL = f"""
SELECT request_id, seq, reason, category_id, promotion_id, order_total
FROM ({_order_outcomes_sql('seq')})
"""

ORDER_OUTCOME_DAILY_SQL = f"""
SELECT day AS local_date, coalesce(reason, 'accepted') AS outcome, count(*)::BIGINT AS requests
FROM ({_order_outcomes_sql('seq')}) GROUP BY 1, 2
"""

STREAM_PLACE_ORDERS_SQL = f"""
SELECT request_id, seq, reason, promotion_id, order_total
FROM ({_order_outcomes_sql('logged_at, seq')})
"""


def _form_requests(action_filter: str) -> str:
    return f"""r AS (SELECT DISTINCT ON (request_id) * FROM form_posts WHERE {action_filter}),
ra AS (SELECT r.*, {_role()} AS actor_role FROM r LEFT JOIN accounts acc ON r.actor_id = acc.id)"""


UPDATE_ORDERS_SQL = f"""
WITH {_form_requests("action = 'order_update'")},
a AS (SELECT ra.request_id, ra.seq, ra.form.payment_status AS ps, ra.actor_role, o.id AS o_id,
             o.payment_status AS stored
      FROM ra LEFT JOIN ticket_orders o ON o.id = {canon_sql('ra.target_id')}),
b AS (SELECT a.*, CASE WHEN actor_role <> 'admin' THEN 'forbidden' WHEN o_id IS NULL THEN 'not_found' END AS reason
      FROM a)
SELECT request_id, seq, reason, o_id AS order_id,
       CASE WHEN reason IS NULL THEN coalesce(last_value(ps IGNORE NULLS) OVER (
            PARTITION BY o_id, reason IS NULL ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), stored)
       END AS status_after
FROM b
"""


def _first_delete(table: str, action: str, allowed: str, extra_cols: str = "", scope: str = "true",
                  joins: str = "") -> str:
    return f"""
WITH {_form_requests(f"action = '{action}'")},
a AS (SELECT ra.*, t.id AS t_id {extra_cols} FROM ra LEFT JOIN {table} t ON t.id = {canon_sql('ra.target_id')} {joins}),
b AS (SELECT a.*, actor_role IN ({allowed}) AS allowed, t_id IS NOT NULL AND ({scope}) AS valid FROM a),
c AS (SELECT b.*, CASE WHEN allowed AND valid THEN row_number() OVER (PARTITION BY t_id, allowed AND valid ORDER BY seq)
                  END AS k FROM b)
"""


DELETE_ORDERS_SQL = _first_delete("ticket_orders", "order_delete", "'admin'") + """
, n AS (SELECT order_id, count(DISTINCT id) AS n FROM tickets GROUP BY 1)
SELECT request_id, seq, CASE WHEN NOT allowed THEN 'forbidden' WHEN k IS DISTINCT FROM 1 THEN 'not_found' END AS reason,
       (CASE WHEN allowed AND k = 1 THEN coalesce(n.n, 0) ELSE 0 END)::BIGINT AS tickets_removed
FROM c LEFT JOIN n ON n.order_id = c.t_id
"""

DELETE_TICKETS_SQL = _first_delete("(SELECT DISTINCT id, seat_id FROM tickets)", "ticket_delete", "'admin'",
                                   ", t.seat_id AS t_seat") + """
SELECT request_id, seq, CASE WHEN NOT allowed THEN 'forbidden' WHEN k IS DISTINCT FROM 1 THEN 'not_found' END AS reason,
       CASE WHEN allowed AND k = 1 THEN t_seat END AS seat_freed
FROM c
"""

DELETE_PROMOTIONS_SQL = _first_delete("promotions", "promotion_delete", "'admin'") + """
, n AS (SELECT promotion_id, count(*) AS n FROM ticket_orders WHERE promotion_id IS NOT NULL GROUP BY 1)
SELECT request_id, seq, CASE WHEN NOT allowed THEN 'forbidden' WHEN k IS DISTINCT FROM 1 THEN 'not_found' END AS reason,
       (CASE WHEN allowed AND k = 1 THEN coalesce(n.n, 0) ELSE 0 END)::BIGINT AS orders_detached
FROM c LEFT JOIN n ON n.promotion_id = c.t_id
"""

DELETE_ARTISTS_SQL = _first_delete("artists", "artist_delete", "'admin'") + """
, n AS (SELECT artist_id, count(*) AS n FROM show_artists GROUP BY 1)
SELECT request_id, seq, CASE WHEN NOT allowed THEN 'forbidden' WHEN k IS DISTINCT FROM 1 THEN 'not_found' END AS reason,
       (CASE WHEN allowed AND k = 1 THEN coalesce(n.n, 0) ELSE 0 END)::BIGINT AS lineup_rows_removed
FROM c LEFT JOIN n ON n.artist_id = c.t_id
"""

DELETE_CATEGORIES_SQL = _first_delete(
    "ticket_categories", "category_delete", "'organizer', 'admin'", ", s.organizer_id AS s_org",
    scope="actor_role = 'admin' OR s_org = actor_id", joins="LEFT JOIN shows s ON s.id = t.show_id",
) + """
, n AS (SELECT category_id, count(DISTINCT id) AS n FROM tickets GROUP BY 1)
SELECT request_id, seq, CASE WHEN NOT allowed THEN 'forbidden' WHEN k IS DISTINCT FROM 1 THEN 'not_found' END AS reason,
       (CASE WHEN allowed AND k = 1 THEN coalesce(n.n, 0) ELSE 0 END)::BIGINT AS tickets_removed
FROM c LEFT JOIN n ON n.category_id = c.t_id
"""

DELETE_SEATS_SQL = _first_delete(
    "seats", "seat_delete", "'organizer', 'admin'", ", t.id IN (SELECT seat_id FROM tickets WHERE seat_id IS NOT NULL) AS held",
    scope="NOT held",
) + """
SELECT request_id, seq,
       CASE WHEN NOT allowed THEN 'forbidden' WHEN t_id IS NULL THEN 'not_found' WHEN held THEN 'seat_assigned'
            WHEN k IS DISTINCT FROM 1 THEN 'not_found' END AS reason,
       CASE WHEN NOT allowed OR held OR k = 1 THEN t_id END AS seat_id
FROM c
"""

CREATE_ARTISTS_SQL = f"""
WITH {_form_requests("action = 'artist_create'")},
a AS (SELECT ra.*, {strip_sql("coalesce(ra.form.name, '')")} AS n, {strip_sql("coalesce(ra.form.genre, '')")} AS g FROM ra),
b AS (SELECT a.*, CASE WHEN actor_role <> 'admin' THEN 'forbidden' WHEN n = '' THEN 'required' END AS reason FROM a)
SELECT request_id, seq, reason, CASE WHEN reason IS NULL THEN n END AS name, CASE WHEN reason IS NULL THEN g END AS genre
FROM b
"""

UPDATE_ARTISTS_SQL = f"""
WITH {_form_requests("action = 'artist_update'")},
a AS (SELECT ra.*, t.id AS a_id, {strip_sql("coalesce(ra.form.name, '')")} AS n, {strip_sql("coalesce(ra.form.genre, '')")} AS g
      FROM ra LEFT JOIN artists t ON t.id = {canon_sql('ra.target_id')}),
b AS (SELECT a.*, CASE WHEN actor_role <> 'admin' THEN 'forbidden' WHEN a_id IS NULL THEN 'not_found'
                       WHEN n = '' THEN 'required' END AS reason FROM a)
SELECT request_id, seq, reason, a_id AS artist_id, CASE WHEN reason IS NULL THEN n END AS name_after,
       CASE WHEN reason IS NULL THEN g END AS genre_after
FROM b
"""

CREATE_SEATS_SQL = f"""
WITH {_form_requests("action = 'seat_create'")},
a AS (SELECT ra.*, v.id AS v_id, {strip_sql('ra.form.section')} AS sec, {strip_sql('ra.form."row"')} AS rw,
             {strip_sql('ra.form.number')} AS num
      FROM ra LEFT JOIN venues v ON v.id = {canon_sql('ra.form.venue_id')}),
b AS (SELECT a.*, CASE WHEN actor_role NOT IN ('organizer','admin') THEN 'forbidden'
                       WHEN coalesce(form.venue_id, '') = '' OR coalesce(sec, '') = '' OR coalesce(rw, '') = ''
                            OR coalesce(num, '') = '' THEN 'required'
                       WHEN v_id IS NULL THEN 'venue_not_found'
                       WHEN EXISTS (SELECT 1 FROM seats s WHERE s.venue_id = a.v_id AND s.section = a.sec
                                    AND s."row" = a.rw AND s.number = a.num) THEN 'duplicate' END AS pre
      FROM a),
c AS (SELECT b.*, CASE WHEN pre IS NULL THEN row_number() OVER (PARTITION BY v_id, sec, rw, num, pre IS NULL ORDER BY seq)
                  END AS k FROM b)
SELECT request_id, seq, coalesce(pre, CASE WHEN k > 1 THEN 'duplicate' END) AS reason, v_id AS venue_id,
       sec AS section, rw AS "row", num AS number
FROM c
"""


def _issue_sql(order_by: str) -> str:
    return f"""
WITH {_form_requests("action = 'ticket_create'")},
held AS (SELECT DISTINCT seat_id FROM tickets WHERE seat_id IS NOT NULL),
a AS (SELECT ra.*, o.id AS o_id, o.show_id AS o_show, s.organizer_id AS sh_org, s.venue_id AS sh_venue,
             k.id AS c_id, k.show_id AS c_show, st.id AS s_id, st.venue_id AS s_venue,
             coalesce(ra.form.seat_id, '') <> '' AS seat_given,
             st.id IN (SELECT seat_id FROM held) AS is_held
      FROM ra LEFT JOIN ticket_orders o ON o.id = {canon_sql('ra.form.order_id')}
      LEFT JOIN shows s ON s.id = o.show_id
      LEFT JOIN ticket_categories k ON k.id = {canon_sql('ra.form.category_id')}
      LEFT JOIN seats st ON st.id = {canon_sql('ra.form.seat_id')}),
b AS (SELECT a.*, CASE WHEN actor_role NOT IN ('organizer','admin') THEN 'forbidden'
                       WHEN coalesce(form.order_id, '') = '' OR coalesce(form.category_id, '') = '' THEN 'required'
                       WHEN o_id IS NULL OR (actor_role = 'organizer' AND sh_org IS DISTINCT FROM actor_id)
                            THEN 'order_not_found'
                       WHEN c_id IS NULL OR c_show IS DISTINCT FROM o_show THEN 'category_not_found'
                       WHEN seat_given AND (s_id IS NULL OR coalesce(is_held, false) OR sh_venue IS NULL
                            OR s_venue IS DISTINCT FROM sh_venue) THEN 'seat_not_found' END AS pre
      FROM a),
c AS (SELECT b.*, CASE WHEN pre IS NULL AND seat_given
                       THEN row_number() OVER (PARTITION BY s_id, pre IS NULL AND seat_given ORDER BY {order_by}) END AS k
      FROM b)
SELECT request_id, seq, coalesce(pre, CASE WHEN seat_given AND k > 1 THEN 'seat_not_found' END) AS reason,
       CASE WHEN pre IS NULL AND seat_given AND k = 1 THEN s_id END AS seat_id
FROM c
"""


ISSUE_TICKETS_SQL = _issue_sql("seq")
STREAM_ISSUE_TICKETS_SQL = _issue_sql("logged_at, seq")

INGEST_REQUEST_LOGS_SQL = f"""
WITH u AS (SELECT request_id, seq, 'order_create' AS action, actor_id, ts, logged_at FROM order_posts
           UNION ALL SELECT request_id, seq, action, actor_id, ts, logged_at FROM form_posts)
SELECT DISTINCT request_id, seq, action, actor_id, ts, {jakarta_date_sql('ts')} AS local_date,
       logged_at > ts + INTERVAL 1 HOUR AS late
FROM u
"""

STREAM_HOURLY_REQUESTS_SQL = """
WITH u AS (SELECT DISTINCT request_id, 'order_create' AS action, ts FROM order_posts
           UNION ALL SELECT DISTINCT request_id, action, ts FROM form_posts)
SELECT action, make_timestamp((epoch_us(ts) + 25200000000) // 3600000000 * 3600000000 - 25200000000) AS hour_start,
       count(*)::BIGINT AS requests
FROM u GROUP BY 1, 2
"""

STREAM_ORDER_UPDATES_SQL = f"""
SELECT o.id AS order_id, arg_max(r.form.payment_status, r.seq) AS payment_status, max(r.seq) AS seq
FROM (SELECT * FROM form_posts UNION ALL BY NAME SELECT * FROM desk_posts) r
JOIN accounts a ON r.actor_id = a.id AND a.role = 'admin' JOIN ticket_orders o ON {canon_sql('r.target_id')} = o.id
WHERE r.action = 'order_update' AND r.form.payment_status IS NOT NULL GROUP BY 1
"""

LOAD_SNAPSHOT_SQL = """
SELECT 'accounts' AS table_name, (SELECT count(*) FROM accounts)::BIGINT AS rows_read,
       (SELECT count(*) FROM (SELECT DISTINCT * FROM accounts))::BIGINT AS rows_written
UNION ALL SELECT 'venues', (SELECT count(*) FROM venues), (SELECT count(*) FROM (SELECT DISTINCT * FROM venues))
UNION ALL SELECT 'artists', (SELECT count(*) FROM artists), (SELECT count(*) FROM (SELECT DISTINCT * FROM artists))
UNION ALL SELECT 'shows', (SELECT count(*) FROM shows), (SELECT count(*) FROM (SELECT DISTINCT * FROM shows))
UNION ALL SELECT 'show_artists', (SELECT count(*) FROM show_artists),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM show_artists))
UNION ALL SELECT 'ticket_categories', (SELECT count(*) FROM ticket_categories),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_categories))
UNION ALL SELECT 'promotions', (SELECT count(*) FROM promotions),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM promotions))
UNION ALL SELECT 'seats', (SELECT count(*) FROM seats), (SELECT count(*) FROM (SELECT DISTINCT * FROM seats))
UNION ALL SELECT 'ticket_orders', (SELECT count(*) FROM ticket_orders),
                 (SELECT count(*) FROM (SELECT DISTINCT * FROM ticket_orders))
UNION ALL SELECT 'tickets', (SELECT count(*) FROM tickets), (SELECT count(*) FROM (SELECT DISTINCT * FROM tickets))
"""

PURGE_ACCOUNT_SQL = f"""
WITH g AS (SELECT id FROM accounts WHERE username = '{BULK_BUYER}'),
o AS (SELECT id FROM ticket_orders WHERE customer_id IN (SELECT id FROM g))
SELECT 'accounts' AS table_name, (SELECT count(*) FROM g)::BIGINT AS rows_removed, 0::BIGINT AS rows_changed
UNION ALL SELECT 'ticket_orders', (SELECT count(*) FROM o), 0
UNION ALL SELECT 'tickets', (SELECT count(DISTINCT id) FROM tickets WHERE order_id IN (SELECT id FROM o)), 0
UNION ALL SELECT 'shows', 0, (SELECT count(*) FROM shows WHERE organizer_id IN (SELECT id FROM g))
"""

UPDATE_PROFILES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) r.*, a.role AS a_role FROM form_posts r JOIN accounts a ON r.actor_id = a.id
           WHERE r.action = 'profile_update'),
v AS (SELECT actor_id,
        arg_max({strip_sql('form.full_name')}, seq) FILTER (WHERE form.full_name IS NOT NULL AND a_role <> 'organizer') AS full_name,
        arg_max({strip_sql('form.phone')}, seq) FILTER (WHERE form.phone IS NOT NULL AND a_role = 'customer') AS phone,
        arg_max({strip_sql('form.organizer_name')}, seq) FILTER (WHERE form.organizer_name IS NOT NULL AND a_role = 'organizer')
          AS organizer_name,
        arg_max({strip_sql('form.contact_email')}, seq) FILTER (WHERE form.contact_email IS NOT NULL AND a_role = 'organizer')
          AS contact_email,
        arg_max({strip_sql('form.email')}, seq) FILTER (WHERE form.email IS NOT NULL AND a_role NOT IN ('organizer', 'customer'))
          AS email
      FROM r GROUP BY actor_id)
SELECT a.id AS account_id, coalesce(v.full_name, a.full_name) AS full_name, coalesce(v.phone, a.phone) AS phone,
       coalesce(v.organizer_name, a.organizer_name) AS organizer_name,
       coalesce(v.contact_email, a.contact_email) AS contact_email, coalesce(v.email, a.email) AS email
FROM accounts a JOIN v ON v.actor_id = a.id
"""
