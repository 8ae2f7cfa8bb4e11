"""Read-only jobs: each takes a session and the folder of the exported tables.

Every job scans the exports with their declared schemas and returns a lazy
DataFrame; nothing is collected except the single account row that a
viewer-specific page is computed for.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loket.operators import audits, listings, relations, requests, summaries
from loket.operators.common import lookup_viewer
from loket.plans.sql_text import canon_sql, display_sql, fold_sql, jakarta_date_sql, strip_sql
from loket.sources.tables import read_table, read_tables

ORGANIZER = "gema.nusantara.live"
ADMIN = "admin.utama"
BULK_BUYER = "borong.tiket88"


def organizer_order_summary(spark: SparkSession, path: str, organizer: str = ORGANIZER) -> DataFrame:
    """Order count, paid and pending counts and paid revenue of one organizer's shows."""
    db = read_tables(spark, path)
    return summaries.organizer_order_summary(db, lookup_viewer(db.accounts, organizer))


def order_summary(spark: SparkSession, path: str) -> DataFrame:
    """The order page's figures for every customer and organizer at once."""
    return summaries.order_summary(read_tables(spark, path))


def order_details(spark: SparkSession, path: str) -> DataFrame:
    """Each order with its customer, show, organizer, venue and promotion."""
    return relations.order_details(read_tables(spark, path))


def ticket_details(spark: SparkSession, path: str) -> DataFrame:
    """Each ticket with its order, customer, the order's show, category, venue and seat."""
    return relations.ticket_details(read_tables(spark, path))


def category_details(spark: SparkSession, path: str) -> DataFrame:
    """Each ticket category with its show, venue capacity and organizer."""
    return relations.category_details(read_tables(spark, path))


def show_details(spark: SparkSession, path: str) -> DataFrame:
    """Each show with its optional venue and organizer."""
    return relations.show_details(read_tables(spark, path))


def seat_status(spark: SparkSession, path: str) -> DataFrame:
    """Every seat with its venue, whether a ticket holds it, and which."""
    return relations.seat_status(read_tables(spark, path))


def filled_seats(spark: SparkSession, path: str) -> DataFrame:
    """Seats held by some ticket, of any status."""
    return relations.filled_seats(read_tables(spark, path))


def available_seats(spark: SparkSession, path: str) -> DataFrame:
    """Seats no ticket holds, labelled for selection, in venue and seat order."""
    return relations.available_seats(read_tables(spark, path))


def reassignable_seats(spark: SparkSession, path: str, customer: str = BULK_BUYER) -> DataFrame:
    """Seats each ticket of one customer's orders may move to."""
    db = read_tables(spark, path)
    who = lookup_viewer(db.accounts, customer)
    orders = db.ticket_orders.filter(F.col("customer_id") == F.lit(who.id)).select(F.col("id").alias("oid"))
    chosen = db.tickets.join(orders, db.tickets["order_id"] == orders["oid"], "left_semi").select(
        F.col("id").alias("ticket_id")
    )
    return relations.reassignable_seats(db, chosen)


def resolve_promotions(spark: SparkSession, path: str) -> DataFrame:
    """For each order request naming a code, the promotion valid for it on stored counters."""
    return requests.resolve_promotions(read_table(spark, path, "order_posts"), read_table(spark, path, "promotions"))


def accounts_by_email(spark: SparkSession, path: str) -> DataFrame:
    """Every email submitted in forms resolved to the account holding it: found, missing or ambiguous."""
    return requests.accounts_by_email(read_table(spark, path, "form_posts"), read_table(spark, path, "accounts"))


def order_list(spark: SparkSession, path: str, viewer: str = ORGANIZER, q: str = "live", status: str = "") -> DataFrame:
    """Role-scoped, searchable order listing, newest first."""
    db = read_tables(spark, path)
    return listings.order_list(db, lookup_viewer(db.accounts, viewer), q, status)


def ticket_list(spark: SparkSession, path: str, viewer: str = ADMIN, q: str = "tkt-0", status: str = "active") -> DataFrame:
    """Role-scoped, searchable ticket listing with seat labels, newest first."""
    db = read_tables(spark, path)
    return listings.ticket_list(db, lookup_viewer(db.accounts, viewer), q, status)


def category_list(spark: SparkSession, path: str, viewer: str = ORGANIZER, q: str = "vip", show_id: str = "") -> DataFrame:
    """Ticket categories visible to a viewer, searched by name or show title."""
    db = read_tables(spark, path)
    return listings.category_list(db, lookup_viewer(db.accounts, viewer), q, show_id)


def seat_list(spark: SparkSession, path: str, q: str = "1", venue_id: str = "", status: str = "available") -> DataFrame:
    """Searchable seat listing with venue and filled or available status."""
    return listings.seat_list(read_tables(spark, path), q, venue_id, status)


def promotion_list(spark: SparkSession, path: str, q: str = "gema", discount_type: str = "") -> DataFrame:
    """All promotion codes with type, value, dates and usage, searched by code."""
    return listings.promotion_list(read_tables(spark, path), q, discount_type)


def artist_list(spark: SparkSession, path: str, q: str = "", genre: str = "rock") -> DataFrame:
    """Artists searched by name and filtered by genre ignoring ASCII case, '-' for a blank genre."""
    return listings.artist_list(read_tables(spark, path), q, genre)


def artist_genres(spark: SparkSession, path: str) -> DataFrame:
    """Sorted distinct non-empty genres of all artists, for the genre filter."""
    return listings.artist_genres(read_tables(spark, path))


def account_profiles(spark: SparkSession, path: str) -> DataFrame:
    """Profile card of every account: role label, display name and the role's contact detail."""
    return listings.account_profiles(read_tables(spark, path))


def show_list(spark: SparkSession, path: str, q: str = "festival", venue_id: str = "", artist_id: str = "") -> DataFrame:
    """Show cards with venue and sorted line-up, searched by title, in date order."""
    return listings.show_list(read_tables(spark, path), q, venue_id, artist_id)


def venue_list(spark: SparkSession, path: str) -> DataFrame:
    """All venues as stored with the seating label, by name."""
    return listings.venue_list(read_tables(spark, path))


def venue_options(spark: SparkSession, path: str) -> DataFrame:
    """Venue choices for seat forms labelled name and city."""
    return listings.venue_options(read_tables(spark, path))


def show_options(spark: SparkSession, path: str, viewer: str = ORGANIZER) -> DataFrame:
    """Shows a viewer may attach categories to, labelled title and venue."""
    db = read_tables(spark, path)
    return listings.show_options(db, lookup_viewer(db.accounts, viewer))


def category_options(spark: SparkSession, path: str) -> DataFrame:
    """Every category as an order-form choice labelled show, name and price."""
    return listings.category_options(read_tables(spark, path))


def promotion_options(spark: SparkSession, path: str) -> DataFrame:
    """Every promotion code with its discount type label, for the order form."""
    return listings.promotion_options(read_tables(spark, path))


def order_options(spark: SparkSession, path: str, viewer: str = ORGANIZER) -> DataFrame:
    """Orders a viewer may issue tickets for, labelled id, customer and show."""
    db = read_tables(spark, path)
    return listings.order_options(db, lookup_viewer(db.accounts, viewer))


def entity_labels(spark: SparkSession, path: str) -> DataFrame:
    """One display label for every row of every entity table."""
    return listings.entity_labels(read_tables(spark, path))


def order_display_fields(spark: SparkSession, path: str) -> DataFrame:
    """Jakarta date, Indonesian date-time text, rupiah text and status label per order."""
    return listings.order_display_fields(read_tables(spark, path))


def order_price_quotes(spark: SparkSession, path: str) -> DataFrame:
    """Price of every well-formed order request against its category and named promotion."""
    return requests.order_price_quotes(
        read_table(spark, path, "order_posts"), read_table(spark, path, "ticket_categories"),
        read_table(spark, path, "promotions"),
    )


def canonical_form_ids(spark: SparkSession, path: str) -> DataFrame:
    """Every id submitted in forms in canonical lower-case hyphenated form, or NULL."""
    return requests.canonical_form_ids(read_table(spark, path, "order_posts"), read_table(spark, path, "form_posts"))


def parse_form_numbers(spark: SparkSession, path: str) -> DataFrame:
    """Numeric fields of category, promotion and venue forms, parsed or flagged."""
    return requests.parse_form_numbers(read_table(spark, path, "form_posts"))


def authorize_requests(spark: SparkSession, path: str) -> DataFrame:
    """Whether each submitted request's actor role may perform its action at all."""
    return requests.authorize_requests(
        read_table(spark, path, "order_posts"), read_table(spark, path, "form_posts"),
        read_table(spark, path, "accounts"),
    )


def visible_orders(spark: SparkSession, path: str) -> DataFrame:
    """Which orders each customer and organizer may see, for all accounts at once."""
    return summaries.visible_orders(read_tables(spark, path))


def seat_summary(spark: SparkSession, path: str) -> DataFrame:
    """Seats per venue: total, filled and available."""
    return summaries.seat_summary(read_tables(spark, path))


def promotion_summary(spark: SparkSession, path: str) -> DataFrame:
    """Number of codes, summed stored usage and number of percentage codes."""
    return summaries.promotion_summary(read_tables(spark, path))


def dashboard_counts(spark: SparkSession, path: str) -> DataFrame:
    """Per-account dashboard tiles: tickets, orders, shows and seats the role may count."""
    return summaries.dashboard_counts(read_tables(spark, path))


def show_quota(spark: SparkSession, path: str) -> DataFrame:
    """Per show: summed category quota, venue capacity and headroom."""
    return summaries.show_quota(read_tables(spark, path))


def show_sales(spark: SparkSession, path: str) -> DataFrame:
    """Per show: orders by status, paid revenue, tickets by status and seated tickets."""
    return summaries.show_sales(read_tables(spark, path))


def category_sales(spark: SparkSession, path: str) -> DataFrame:
    """Tickets per category by status against the category's quota."""
    return summaries.category_sales(read_tables(spark, path))


def promotion_performance(spark: SparkSession, path: str) -> DataFrame:
    """Per promotion: orders naming it, paid orders and revenue against stored usage."""
    return summaries.promotion_performance(read_tables(spark, path))


def organizer_daily_revenue(spark: SparkSession, path: str) -> DataFrame:
    """Paid orders and revenue per organizer per Jakarta business day."""
    return summaries.organizer_daily_revenue(read_tables(spark, path))


def approx_show_buyers(spark: SparkSession, path: str) -> DataFrame:
    """Distinct customers per show, estimated with a sketch and exact for small shows."""
    return summaries.approx_show_buyers(read_tables(spark, path))


# ----------------------------------------------------------------------------
# Reference SQL (DuckDB dialect) stating what each report returns, over views
# named after the tables. Tests compare the jobs above with these queries.

ORGANIZER_ORDER_SUMMARY_SQL = f"""
SELECT count(*)::BIGINT AS total_orders,
       (count(*) FILTER (WHERE o.payment_status = 'paid'))::BIGINT AS paid_count,
       (count(*) FILTER (WHERE o.payment_status = 'pending'))::BIGINT AS pending_count,
       coalesce(sum(o.total_amount) FILTER (WHERE o.payment_status = 'paid'), 0)::DECIMAL(22,2) AS revenue
FROM ticket_orders o JOIN shows s ON o.show_id = s.id
WHERE s.organizer_id = (SELECT id FROM accounts WHERE username = '{ORGANIZER}')
"""

ORDER_SUMMARY_SQL = """
WITH cust AS (
  SELECT customer_id AS k, count(*) n, count(*) FILTER (WHERE payment_status='paid') p,
         count(*) FILTER (WHERE payment_status='pending') q,
         sum(total_amount) FILTER (WHERE payment_status='paid') r
  FROM ticket_orders GROUP BY 1),
org AS (
  SELECT s.organizer_id AS k, count(*) n, count(*) FILTER (WHERE payment_status='paid') p,
         count(*) FILTER (WHERE payment_status='pending') q,
         sum(total_amount) FILTER (WHERE payment_status='paid') r
  FROM ticket_orders o JOIN shows s ON o.show_id = s.id WHERE s.organizer_id IS NOT NULL GROUP BY 1)
SELECT a.id AS account_id, a.role,
  coalesce(CASE WHEN a.role='customer' THEN c.n ELSE g.n END, 0)::BIGINT AS total_orders,
  coalesce(CASE WHEN a.role='customer' THEN c.p ELSE g.p END, 0)::BIGINT AS paid_count,
  coalesce(CASE WHEN a.role='customer' THEN c.q ELSE g.q END, 0)::BIGINT AS pending_count,
  coalesce(CASE WHEN a.role='customer' THEN c.r ELSE g.r END, 0)::DECIMAL(22,2) AS revenue
FROM accounts a LEFT JOIN cust c ON a.id = c.k LEFT JOIN org g ON a.id = g.k
WHERE a.role IN ('customer', 'organizer')
"""

ORDER_DETAILS_SQL = """
SELECT o.id AS order_id, o.order_date, o.payment_status, o.total_amount, o.customer_id,
       c.username AS customer_username, o.show_id, s.title AS show_title,
       org.username AS organizer_username, v.name AS venue_name, p.promo_code
FROM ticket_orders o JOIN accounts c ON o.customer_id = c.id JOIN shows s ON o.show_id = s.id
LEFT JOIN accounts org ON s.organizer_id = org.id LEFT JOIN venues v ON s.venue_id = v.id
LEFT JOIN promotions p ON o.promotion_id = p.id
"""

TICKET_DETAILS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets)
SELECT t.id AS ticket_id, t.code, t.status, t.created_at, t.order_id, c.username AS customer_username,
       o.show_id, s.title AS show_title, k.name AS category_name, k.price, v.name AS venue_name,
       st.id AS seat_id, st.section, st."row", st.number
FROM t JOIN ticket_orders o ON t.order_id = o.id JOIN accounts c ON o.customer_id = c.id
JOIN shows s ON o.show_id = s.id JOIN ticket_categories k ON t.category_id = k.id
LEFT JOIN venues v ON s.venue_id = v.id LEFT JOIN seats st ON t.seat_id = st.id
"""

CATEGORY_DETAILS_SQL = """
SELECT k.id AS category_id, k.name, k.quota, k.price, k.show_id, s.title AS show_title,
       v.name AS venue_name, v.capacity, a.id AS organizer_id
FROM ticket_categories k JOIN shows s ON k.show_id = s.id LEFT JOIN venues v ON s.venue_id = v.id
LEFT JOIN accounts a ON s.organizer_id = a.id
"""

SHOW_DETAILS_SQL = """
SELECT s.id AS show_id, s.title, s.date, s.time, v.name AS venue_name, v.city AS venue_city, v.capacity,
       a.username AS organizer_username,
       CASE WHEN a.id IS NOT NULL THEN coalesce(nullif(a.organizer_name, ''), nullif(a.full_name, ''), a.username) END
         AS organizer_display
FROM shows s LEFT JOIN venues v ON s.venue_id = v.id LEFT JOIN accounts a ON s.organizer_id = a.id
"""

SEAT_STATUS_SQL = """
WITH h AS (SELECT seat_id, min(id) AS holder FROM tickets WHERE seat_id IS NOT NULL GROUP BY 1)
SELECT st.id AS seat_id, st.venue_id, v.name AS venue_name, st.section, st."row", st.number,
       h.holder IS NOT NULL AS is_filled, h.holder AS holder_ticket_id
FROM seats st JOIN venues v ON st.venue_id = v.id LEFT JOIN h ON h.seat_id = st.id
"""

FILLED_SEATS_SQL = """
SELECT id AS seat_id, venue_id, section, "row", number FROM seats
WHERE id IN (SELECT seat_id FROM tickets WHERE seat_id IS NOT NULL)
"""

AVAILABLE_SEATS_SQL = """
SELECT st.id AS seat_id, st.venue_id,
       v.name || ' - ' || st.section || ' - Baris ' || st."row" || ', No. ' || st.number AS label
FROM seats st JOIN venues v ON st.venue_id = v.id
WHERE st.id NOT IN (SELECT seat_id FROM tickets WHERE seat_id IS NOT NULL)
ORDER BY v.name, st.section, st."row", st.number, st.id
"""

REASSIGNABLE_SEATS_SQL = f"""
WITH t AS (SELECT DISTINCT t.id, t.seat_id, s.venue_id
           FROM tickets t JOIN ticket_orders o ON t.order_id = o.id JOIN shows s ON o.show_id = s.id
           WHERE o.customer_id IN (SELECT id FROM accounts WHERE username = '{BULK_BUYER}')
             AND s.venue_id IS NOT NULL),
h AS (SELECT seat_id, min(id) AS holder FROM tickets WHERE seat_id IS NOT NULL GROUP BY 1)
SELECT t.id AS ticket_id, st.id AS seat_id, coalesce(t.seat_id = st.id, false) AS is_current
FROM t JOIN seats st ON st.venue_id = t.venue_id LEFT JOIN h ON h.seat_id = st.id
WHERE h.holder IS NULL OR h.holder = t.id
"""

RESOLVE_PROMOTIONS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, {strip_sql('promo_code')} AS code, {jakarta_date_sql('ts')} AS day
           FROM order_posts),
m AS (SELECT r.request_id, r.code, p.id, p.promo_code
      FROM r LEFT JOIN promotions p ON {fold_sql('p.promo_code')} = {fold_sql('r.code')}
        AND p.start_date <= r.day AND r.day <= p.end_date AND p.usage_count < p.usage_limit
      WHERE r.code IS NOT NULL AND r.code <> '')
SELECT request_id, code, arg_min(id, promo_code) AS promotion_id FROM m GROUP BY request_id, code
"""

ACCOUNTS_BY_EMAIL_SQL = f"""
WITH e AS (SELECT DISTINCT {strip_sql('form.email')} AS email FROM form_posts),
h AS (SELECT email, count(*) AS n, min(id) AS id FROM accounts GROUP BY email)
SELECT e.email, CASE WHEN h.n = 1 THEN 'found' WHEN h.n > 1 THEN 'ambiguous' ELSE 'missing' END AS resolution,
       CASE WHEN h.n = 1 THEN h.id END AS account_id, coalesce(h.n, 0)::BIGINT AS holders
FROM e LEFT JOIN h ON e.email = h.email WHERE e.email IS NOT NULL AND e.email <> ''
"""

ORDER_LIST_SQL = f"""
WITH v AS (SELECT id, role FROM accounts WHERE username = '{ORGANIZER}')
SELECT o.id AS order_id, o.order_date, {display_sql('c')} AS customer_name, s.title AS show_title,
       o.payment_status, o.total_amount
FROM ticket_orders o JOIN accounts c ON o.customer_id = c.id JOIN shows s ON o.show_id = s.id, v
WHERE ((v.role = 'admin') OR (v.role = 'customer' AND o.customer_id = v.id)
       OR (v.role = 'organizer' AND s.organizer_id = v.id))
  AND (contains({fold_sql('s.title')}, 'live') OR contains({fold_sql('c.full_name')}, 'live'))
ORDER BY o.order_date DESC, o.id
"""

TICKET_LIST_SQL = f"""
WITH v AS (SELECT id, role FROM accounts WHERE username = '{ADMIN}'),
t AS (SELECT DISTINCT * FROM tickets)
SELECT t.id AS ticket_id, t.status, t.code, s.title AS show_title, k.name AS category_name, k.price,
       {display_sql('c')} AS customer_name, vn.name AS venue_name,
       CASE WHEN st.id IS NULL THEN 'Tanpa Kursi'
            ELSE st.section || ' - Baris ' || st."row" || ', No. ' || st.number END AS seat_label
FROM t JOIN ticket_orders o ON t.order_id = o.id JOIN accounts c ON o.customer_id = c.id
JOIN shows s ON o.show_id = s.id JOIN ticket_categories k ON t.category_id = k.id
LEFT JOIN venues vn ON s.venue_id = vn.id LEFT JOIN seats st ON t.seat_id = st.id, v
WHERE ((v.role = 'admin') OR (v.role = 'customer' AND o.customer_id = v.id)
       OR (v.role = 'organizer' AND s.organizer_id = v.id))
  AND (contains({fold_sql('t.code')}, 'tkt-0') OR contains({fold_sql('s.title')}, 'tkt-0'))
  AND t.status = 'active'
ORDER BY t.created_at DESC, t.id
"""

CATEGORY_LIST_SQL = f"""
WITH v AS (SELECT id, role FROM accounts WHERE username = '{ORGANIZER}')
SELECT k.id AS category_id, k.name, k.quota, k.price, s.title AS show_title, vn.name AS venue_name
FROM ticket_categories k JOIN shows s ON k.show_id = s.id LEFT JOIN venues vn ON s.venue_id = vn.id
WHERE (NOT EXISTS (SELECT 1 FROM v WHERE v.role = 'organizer')
       OR s.organizer_id IN (SELECT id FROM v WHERE v.role = 'organizer'))
  AND (contains({fold_sql('k.name')}, 'vip') OR contains({fold_sql('s.title')}, 'vip'))
ORDER BY s.title, k.name, k.id
"""

SEAT_LIST_SQL = f"""
WITH held AS (SELECT DISTINCT seat_id FROM tickets WHERE seat_id IS NOT NULL)
SELECT st.id AS seat_id, v.name AS venue_name, st.section, st."row", st.number, 'available' AS seat_status
FROM seats st JOIN venues v ON st.venue_id = v.id
WHERE st.id NOT IN (SELECT seat_id FROM held)
  AND (contains({fold_sql('st.section')}, '1') OR contains({fold_sql('st."row"')}, '1')
       OR contains({fold_sql('st.number')}, '1') OR contains({fold_sql('v.name')}, '1'))
ORDER BY v.name, st.section, st."row", st.number, st.id
"""

PROMOTION_LIST_SQL = f"""
SELECT promo_code, discount_type, discount_value, start_date, end_date, usage_count, usage_limit,
       CAST(usage_count AS VARCHAR) || ' / ' || CAST(usage_limit AS VARCHAR) AS usage_label
FROM promotions WHERE contains({fold_sql('promo_code')}, 'gema') ORDER BY promo_code
"""

ARTIST_LIST_SQL = f"""
SELECT id AS artist_id, name, CASE WHEN genre = '' THEN '-' ELSE genre END AS genre_label
FROM artists WHERE {fold_sql('genre')} = 'rock' ORDER BY name, id
"""

ARTIST_GENRES_SQL = "SELECT DISTINCT genre FROM artists WHERE genre <> '' ORDER BY genre"

ACCOUNT_PROFILES_SQL = f"""
SELECT id AS account_id, username, email,
       CASE role WHEN 'admin' THEN 'Administrator' WHEN 'organizer' THEN 'Organizer'
                 WHEN 'customer' THEN 'Customer' ELSE role END AS role_label,
       {display_sql('a')} AS display_name,
       CASE role WHEN 'customer' THEN phone WHEN 'organizer' THEN contact_email END AS contact
FROM accounts a
"""

SHOW_LIST_SQL = f"""
WITH l AS (SELECT sa.show_id, list_sort(list(a.name)) AS names
           FROM show_artists sa JOIN artists a ON sa.artist_id = a.id GROUP BY 1)
SELECT s.id AS show_id, s.title, s.date, s.time, v.name AS venue_name,
       coalesce(l.names, []::VARCHAR[]) AS artist_names
FROM shows s LEFT JOIN venues v ON s.venue_id = v.id LEFT JOIN l ON l.show_id = s.id
WHERE contains({fold_sql('s.title')}, 'festival')
ORDER BY s.date, s.time, s.id
"""

VENUE_LIST_SQL = """
SELECT id AS venue_id, name, address, city, capacity, seating_type,
       CASE seating_type WHEN 'reserved' THEN 'Reserved Seating' WHEN 'free' THEN 'Free Seating'
            ELSE seating_type END AS seating_label
FROM venues ORDER BY name, id
"""

VENUE_OPTIONS_SQL = "SELECT id AS venue_id, name || ' - ' || city AS label FROM venues ORDER BY name, id"

SHOW_OPTIONS_SQL = f"""
WITH v AS (SELECT id, role FROM accounts WHERE username = '{ORGANIZER}')
SELECT s.id AS show_id, s.title || ' - ' || coalesce(vn.name, 'Venue belum dipilih') AS label
FROM shows s LEFT JOIN venues vn ON s.venue_id = vn.id
WHERE NOT EXISTS (SELECT 1 FROM v WHERE v.role = 'organizer')
   OR s.organizer_id IN (SELECT id FROM v WHERE v.role = 'organizer')
ORDER BY s.title, s.id
"""

CATEGORY_OPTIONS_SQL = """
SELECT k.id AS category_id,
       s.title || ' - ' || k.name || ' - Rp' || replace(CAST(k.price AS VARCHAR), '.', ',') AS label
FROM ticket_categories k JOIN shows s ON k.show_id = s.id ORDER BY s.title, k.name, k.id
"""

PROMOTION_OPTIONS_SQL = """
SELECT promo_code, CASE discount_type WHEN 'percent' THEN 'Persentase' WHEN 'nominal' THEN 'Nominal'
                   ELSE discount_type END AS type_label
FROM promotions ORDER BY promo_code
"""

ORDER_OPTIONS_SQL = f"""
WITH v AS (SELECT id, role FROM accounts WHERE username = '{ORGANIZER}')
SELECT o.id AS order_id, o.id || ' - ' || {display_sql('c')} || ' - ' || s.title AS label
FROM ticket_orders o JOIN accounts c ON o.customer_id = c.id JOIN shows s ON o.show_id = s.id, v
WHERE v.role = 'admin' OR (v.role = 'organizer' AND s.organizer_id = v.id)
"""

ENTITY_LABELS_SQL = """
SELECT 'accounts' AS table_name, id AS row_id, username || ' (' || role || ')' AS label FROM accounts
UNION ALL SELECT 'venues', id, name || ' - ' || city FROM venues
UNION ALL SELECT 'artists', id, name FROM artists
UNION ALL SELECT 'shows', id, title FROM shows
UNION ALL SELECT 'ticket_categories', k.id, s.title || ' - ' || k.name
          FROM ticket_categories k JOIN shows s ON k.show_id = s.id
UNION ALL SELECT 'promotions', id, promo_code FROM promotions
UNION ALL SELECT 'seats', st.id, v.name || ' - ' || st.section || ' - Baris ' || st."row" || ', No. ' || st.number
          FROM seats st JOIN venues v ON st.venue_id = v.id
UNION ALL SELECT 'ticket_orders', o.id, o.id || ' - ' || a.username || ' (' || a.role || ')'
          FROM ticket_orders o JOIN accounts a ON o.customer_id = a.id
UNION ALL SELECT DISTINCT 'tickets', id, code FROM tickets
"""

ORDER_DISPLAY_FIELDS_SQL = """
WITH o AS (SELECT id, make_timestamp(epoch_us(order_date) + 25200000000) AS lt, total_amount, payment_status
           FROM ticket_orders)
SELECT id AS order_id, CAST(lt AS DATE) AS local_date,
       strftime(lt, '%d') || ' ' || ['Jan','Feb','Mar','Apr','Mei','Jun','Jul','Agu','Sep','Okt','Nov','Des'][month(lt)]
         || ' ' || strftime(lt, '%Y %H:%M') AS time_label,
       'Rp' || replace(CAST(total_amount AS VARCHAR), '.', ',') AS amount_label,
       CASE payment_status WHEN 'pending' THEN 'Pending' WHEN 'paid' THEN 'Paid' WHEN 'cancelled' THEN 'Cancelled'
            ELSE payment_status END AS status_label
FROM o
"""

ORDER_PRICE_QUOTES_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM order_posts),
q AS (SELECT r.request_id, CASE WHEN r.quantity IS NULL THEN 1 ELSE CAST(r.quantity AS BIGINT) END AS qty,
             k.price, {strip_sql('r.promo_code')} AS code
      FROM r JOIN ticket_categories k ON k.id = {canon_sql('r.category_id')}
      WHERE r.quantity IS NULL OR (regexp_full_match(r.quantity, '[0-9]+') AND length(ltrim(r.quantity, '0')) <= 2)),
m AS (SELECT q.*, arg_min(p.id, p.promo_code) AS pid, arg_min(p.discount_type, p.promo_code) AS dtype,
             arg_min(p.discount_value, p.promo_code) AS dval
      FROM q LEFT JOIN promotions p ON q.code <> '' AND {fold_sql('p.promo_code')} = {fold_sql('q.code')}
      WHERE q.qty BETWEEN 1 AND 10
      GROUP BY ALL)
SELECT request_id, CAST(qty AS INTEGER) AS quantity, CAST(price * qty AS DECIMAL(14,2)) AS subtotal,
       pid AS promotion_id,
       CAST(greatest(round_even(price * qty - CASE WHEN dtype IS NULL THEN 0
                                                WHEN dtype = 'percent' THEN price * qty * dval * 0.01
                                                ELSE dval END, 2), 0) AS DECIMAL(14,2)) AS total
FROM m
"""

CANONICAL_FORM_IDS_SQL = f"""
WITH o AS (SELECT DISTINCT ON (request_id) * FROM order_posts),
f AS (SELECT DISTINCT ON (request_id) * FROM form_posts),
raw AS (
  SELECT request_id, 'category_id' AS field, category_id AS raw_value FROM o
  UNION ALL SELECT request_id, 'target_id', target_id FROM f
  UNION ALL SELECT request_id, 'order_id', form.order_id FROM f
  UNION ALL SELECT request_id, 'category_id', form.category_id FROM f
  UNION ALL SELECT request_id, 'seat_id', form.seat_id FROM f
  UNION ALL SELECT request_id, 'show_id', form.show_id FROM f
  UNION ALL SELECT request_id, 'venue_id', form.venue_id FROM f
  UNION ALL SELECT request_id, 'artist_ids', unnest(artist_ids) FROM f)
SELECT DISTINCT request_id, field, raw_value, {canon_sql('raw_value')} AS canonical
FROM raw WHERE raw_value IS NOT NULL
"""

AUTHORIZE_REQUESTS_SQL = """
WITH r AS (SELECT DISTINCT request_id, actor_id, 'order_create' AS action FROM order_posts
           UNION ALL SELECT DISTINCT request_id, actor_id, action FROM form_posts),
g AS (SELECT r.request_id, r.action,
             CASE WHEN a.role IN ('customer','organizer','admin') THEN a.role ELSE 'guest' END AS actor_role
      FROM r LEFT JOIN accounts a ON r.actor_id = a.id)
SELECT request_id, action, actor_role,
  CASE WHEN action = 'order_create' THEN actor_role = 'customer'
       WHEN action IN ('order_update','order_delete','ticket_update','ticket_delete','promotion_create',
                       'promotion_update','promotion_delete','artist_create','artist_update','artist_delete')
         THEN actor_role = 'admin'
       WHEN action IN ('ticket_create','category_create','category_update','category_delete','seat_create',
                       'seat_update','seat_delete','venue_create','venue_update','venue_delete',
                       'show_create','show_update')
         THEN actor_role IN ('organizer','admin')
       WHEN action = 'register' THEN actor_role = 'guest'
       WHEN action = 'profile_update' THEN actor_role <> 'guest'
       ELSE false END AS allowed
FROM g
"""

VISIBLE_ORDERS_SQL = """
SELECT a.id AS account_id, o.id AS order_id, 'customer' AS via
FROM ticket_orders o JOIN accounts a ON o.customer_id = a.id WHERE a.role = 'customer'
UNION ALL
SELECT a.id, o.id, 'organizer'
FROM ticket_orders o JOIN shows s ON o.show_id = s.id JOIN accounts a ON s.organizer_id = a.id
WHERE a.role = 'organizer'
"""

SEAT_SUMMARY_SQL = """
WITH held AS (SELECT DISTINCT seat_id FROM tickets WHERE seat_id IS NOT NULL),
per AS (SELECT st.venue_id, count(*) AS total, count(h.seat_id) AS filled
        FROM seats st LEFT JOIN held h ON h.seat_id = st.id GROUP BY 1)
SELECT v.id AS venue_id, coalesce(per.total, 0)::BIGINT AS total, coalesce(per.filled, 0)::BIGINT AS filled,
       (coalesce(per.total, 0) - coalesce(per.filled, 0))::BIGINT AS available
FROM venues v LEFT JOIN per ON per.venue_id = v.id
"""

PROMOTION_SUMMARY_SQL = """
SELECT count(*)::BIGINT AS total_promos, coalesce(sum(usage_count), 0)::BIGINT AS total_usage,
       (count(*) FILTER (WHERE discount_type = 'percent'))::BIGINT AS percent_count
FROM promotions
"""

DASHBOARD_COUNTS_SQL = """
WITH t AS (SELECT DISTINCT id, order_id FROM tickets),
ot AS (SELECT o.id, o.customer_id, o.show_id, count(t.id) AS n FROM ticket_orders o LEFT JOIN t ON t.order_id = o.id
       GROUP BY ALL),
org AS (SELECT s.organizer_id AS k, sum(ot.n) AS tk, count(*) AS od FROM ot JOIN shows s ON ot.show_id = s.id
        GROUP BY 1),
orgs AS (SELECT organizer_id AS k, count(*) AS sh FROM shows GROUP BY 1),
cust AS (SELECT customer_id AS k, sum(n) AS tk, count(*) AS od FROM ot GROUP BY 1)
SELECT a.id AS account_id, a.role,
  (CASE a.role WHEN 'admin' THEN (SELECT count(*) FROM t) WHEN 'customer' THEN coalesce(c.tk, 0)
               ELSE coalesce(g.tk, 0) END)::BIGINT AS tickets_count,
  (CASE a.role WHEN 'admin' THEN (SELECT count(*) FROM ticket_orders) WHEN 'customer' THEN coalesce(c.od, 0)
               ELSE coalesce(g.od, 0) END)::BIGINT AS orders_count,
  (CASE a.role WHEN 'organizer' THEN coalesce(h.sh, 0) ELSE (SELECT count(*) FROM shows) END)::BIGINT AS shows_count,
  (SELECT count(*) FROM seats)::BIGINT AS seats_count
FROM accounts a LEFT JOIN cust c ON c.k = a.id LEFT JOIN org g ON g.k = a.id LEFT JOIN orgs h ON h.k = a.id
WHERE a.role IN ('customer', 'organizer', 'admin')
"""

SHOW_QUOTA_SQL = """
WITH q AS (SELECT show_id, sum(quota) AS tq FROM ticket_categories GROUP BY 1)
SELECT s.id AS show_id, coalesce(q.tq, 0)::BIGINT AS total_quota, v.capacity,
       (v.capacity - coalesce(q.tq, 0))::BIGINT AS headroom
FROM shows s LEFT JOIN q ON q.show_id = s.id LEFT JOIN venues v ON s.venue_id = v.id
"""

SHOW_SALES_SQL = """
WITH o AS (SELECT show_id, count(*) n, count(*) FILTER (WHERE payment_status='paid') p,
                  count(*) FILTER (WHERE payment_status='pending') q,
                  sum(total_amount) FILTER (WHERE payment_status='paid') r
           FROM ticket_orders GROUP BY 1),
t AS (SELECT o.show_id, count(*) n, count(*) FILTER (WHERE t.status='active') a,
             count(*) FILTER (WHERE t.status='used') u, count(t.seat_id) st
      FROM (SELECT DISTINCT * FROM tickets) t JOIN ticket_orders o ON t.order_id = o.id GROUP BY 1)
SELECT s.id AS show_id, coalesce(o.n,0)::BIGINT AS orders, coalesce(o.p,0)::BIGINT AS paid_orders,
       coalesce(o.q,0)::BIGINT AS pending_orders, coalesce(o.r,0)::DECIMAL(22,2) AS revenue,
       coalesce(t.n,0)::BIGINT AS tickets, coalesce(t.a,0)::BIGINT AS active_tickets,
       coalesce(t.u,0)::BIGINT AS used_tickets, coalesce(t.st,0)::BIGINT AS seated_tickets
FROM shows s LEFT JOIN o ON o.show_id = s.id LEFT JOIN t ON t.show_id = s.id
"""

CATEGORY_SALES_SQL = """
WITH t AS (SELECT category_id, count(*) n, count(*) FILTER (WHERE status='active') a,
                  count(*) FILTER (WHERE status='used') u, count(*) FILTER (WHERE status='cancelled') c
           FROM (SELECT DISTINCT * FROM tickets) GROUP BY 1)
SELECT k.id AS category_id, k.quota, coalesce(t.n,0)::BIGINT AS tickets, coalesce(t.a,0)::BIGINT AS active,
       coalesce(t.u,0)::BIGINT AS used, coalesce(t.c,0)::BIGINT AS cancelled,
       (coalesce(t.n,0) - coalesce(t.a,0) - coalesce(t.u,0) - coalesce(t.c,0))::BIGINT AS other_status,
       (k.quota - (coalesce(t.n,0) - coalesce(t.c,0)))::BIGINT AS remaining
FROM ticket_categories k LEFT JOIN t ON t.category_id = k.id
"""

PROMOTION_PERFORMANCE_SQL = """
WITH o AS (SELECT promotion_id, count(*) n, count(*) FILTER (WHERE payment_status='paid') p,
                  sum(total_amount) FILTER (WHERE payment_status='paid') r
           FROM ticket_orders WHERE promotion_id IS NOT NULL GROUP BY 1)
SELECT p.id AS promotion_id, p.promo_code, coalesce(o.n,0)::BIGINT AS orders, coalesce(o.p,0)::BIGINT AS paid_orders,
       coalesce(o.r,0)::DECIMAL(22,2) AS paid_revenue, p.usage_count, p.usage_limit,
       greatest(p.usage_limit - p.usage_count, 0)::INTEGER AS remaining
FROM promotions p LEFT JOIN o ON o.promotion_id = p.id
"""

ORGANIZER_DAILY_REVENUE_SQL = f"""
SELECT s.organizer_id, {jakarta_date_sql('o.order_date')} AS local_date, count(*)::BIGINT AS paid_orders,
       sum(o.total_amount)::DECIMAL(22,2) AS revenue
FROM ticket_orders o JOIN shows s ON o.show_id = s.id
WHERE o.payment_status = 'paid' AND s.organizer_id IS NOT NULL
GROUP BY 1, 2
"""


def integrity_audit(spark: SparkSession, path: str) -> DataFrame:
    """Every stored row that breaks a key, uniqueness, reference, choice or sign constraint."""
    return audits.integrity_audit(read_tables(spark, path))


def rule_audit(spark: SparkSession, path: str) -> DataFrame:
    """Stored data that breaks a write-time business rule."""
    return audits.rule_audit(read_tables(spark, path))


def _dup_sql(table: str, key: str, value: str, rule: str) -> str:
    return f"""SELECT '{table}', '{rule}', k FROM (SELECT DISTINCT {key} AS k, {value} AS v FROM {table}) x
  WHERE v IN (SELECT v FROM (SELECT DISTINCT {key} AS k, {value} AS v FROM {table}) y
              WHERE v IS NOT NULL GROUP BY v HAVING count(*) > 1)"""


_REFS = [
    ("shows", "venue_id", "venues"), ("shows", "organizer_id", "accounts"), ("show_artists", "show_id", "shows"),
    ("show_artists", "artist_id", "artists"), ("ticket_categories", "show_id", "shows"), ("seats", "venue_id", "venues"),
    ("ticket_orders", "customer_id", "accounts"), ("ticket_orders", "show_id", "shows"),
    ("ticket_orders", "promotion_id", "promotions"), ("tickets", "order_id", "ticket_orders"),
    ("tickets", "category_id", "ticket_categories"), ("tickets", "seat_id", "seats"),
]
_TABLES = ["accounts", "venues", "artists", "shows", "show_artists", "ticket_categories", "promotions", "seats",
           "ticket_orders", "tickets"]


def _key_sql(table: str) -> str:
    return "show_id || '|' || artist_id" if table == "show_artists" else "id"


INTEGRITY_AUDIT_SQL = "SELECT DISTINCT * FROM (\n" + "\nUNION ALL ".join(
    [f"SELECT '{t}' AS table_name, 'duplicate:id' AS rule, {_key_sql(t)} AS row_key FROM {t} "
     f"GROUP BY {_key_sql(t)} HAVING count(*) > 1" for t in _TABLES]
    + [
        _dup_sql("accounts", "id", "username", "duplicate:username"),
        _dup_sql("promotions", "id", "promo_code", "duplicate:promo_code"),
        _dup_sql("tickets", "id", "code", "duplicate:code"),
        _dup_sql("seats", "id", "venue_id || chr(1) || section || chr(1) || \"row\" || chr(1) || number",
                 "duplicate:natural_key"),
        _dup_sql("tickets", "id", "seat_id", "duplicate:seat_id"),
    ]
    + [f"SELECT '{c}', 'missing_parent:{col}', {_key_sql(c)} FROM {c} WHERE {col} IS NOT NULL "
       f"AND {col} NOT IN (SELECT id FROM {p} WHERE id IS NOT NULL)" for c, col, p in _REFS]
    + [f"SELECT '{t}', 'bad_choice:{col}', id FROM {t} WHERE {col} IS NULL OR {col} NOT IN ({vals})"
       for t, col, vals in [
           ("accounts", "role", "'customer','organizer','admin'"), ("venues", "seating_type", "'reserved','free'"),
           ("promotions", "discount_type", "'percent','nominal'"),
           ("ticket_orders", "payment_status", "'pending','paid','cancelled'"),
           ("tickets", "status", "'active','used','cancelled'")]]
    + [f"SELECT '{t}', 'negative:{col}', id FROM {t} WHERE {col} < 0" for t, col in [
        ("venues", "capacity"), ("ticket_categories", "quota"), ("ticket_categories", "price"),
        ("promotions", "discount_value"), ("promotions", "usage_limit"), ("promotions", "usage_count")]]
) + "\n)"

RULE_AUDIT_SQL = """
WITH t AS (SELECT DISTINCT id, order_id, category_id, seat_id FROM tickets)
SELECT DISTINCT * FROM (
  SELECT 'category_other_show' AS rule, t.id AS row_key
  FROM t JOIN ticket_orders o ON t.order_id = o.id JOIN ticket_categories k ON t.category_id = k.id
  WHERE k.show_id IS DISTINCT FROM o.show_id
  UNION ALL
  SELECT 'seat_other_venue', t.id
  FROM t JOIN ticket_orders o ON t.order_id = o.id JOIN seats st ON t.seat_id = st.id
  LEFT JOIN shows s ON o.show_id = s.id
  WHERE s.venue_id IS NULL OR s.venue_id <> st.venue_id
  UNION ALL
  SELECT 'quota_over_capacity', s.id
  FROM shows s JOIN venues v ON s.venue_id = v.id
  JOIN (SELECT show_id, sum(quota) AS total FROM ticket_categories GROUP BY 1) q ON q.show_id = s.id
  WHERE q.total > v.capacity
  UNION ALL
  SELECT 'usage_over_limit', id FROM promotions WHERE usage_count > usage_limit
  UNION ALL
  SELECT 'repeated_email', email FROM accounts GROUP BY email HAVING count(*) > 1
)
"""


def order_page_figures(spark: SparkSession, path: str, viewer: str = ORGANIZER, q: str = "live",
                       status: str = "") -> DataFrame:
    """The order page's headline figures over the viewer's orders as searched and filtered."""
    db = read_tables(spark, path)
    return summaries.listing_order_figures(listings.order_list(db, lookup_viewer(db.accounts, viewer), q, status))


def seat_page_figures(spark: SparkSession, path: str, q: str = "a", venue_id: str = "", status: str = "") -> DataFrame:
    """The seat page's total, filled and available counts over the seats as searched and filtered."""
    return summaries.listing_seat_figures(listings.seat_list(read_tables(spark, path), q, venue_id, status))


def promotion_page_figures(spark: SparkSession, path: str, q: str = "", discount_type: str = "") -> DataFrame:
    """The promotion page's figures over the codes as searched and filtered by type."""
    return summaries.listing_promotion_figures(listings.promotion_list(read_tables(spark, path), q, discount_type))


ORDER_PAGE_FIGURES_SQL = f"""
WITH v AS (SELECT id, role FROM accounts WHERE username = '{ORGANIZER}'),
o AS (SELECT o.* FROM ticket_orders o JOIN accounts c ON o.customer_id = c.id JOIN shows s ON o.show_id = s.id, v
      WHERE ((v.role = 'admin') OR (v.role = 'customer' AND o.customer_id = v.id)
             OR (v.role = 'organizer' AND s.organizer_id = v.id))
        AND (contains({fold_sql('s.title')}, 'live') OR contains({fold_sql('c.full_name')}, 'live')))
SELECT count(*)::BIGINT AS total_orders,
       (count(*) FILTER (WHERE payment_status = 'paid'))::BIGINT AS paid_count,
       (count(*) FILTER (WHERE payment_status = 'pending'))::BIGINT AS pending_count,
       coalesce(sum(total_amount) FILTER (WHERE payment_status = 'paid'), 0)::DECIMAL(22,2) AS revenue
FROM o
"""

SEAT_PAGE_FIGURES_SQL = f"""
WITH held AS (SELECT DISTINCT seat_id FROM tickets WHERE seat_id IS NOT NULL),
s AS (SELECT st.id, st.id IN (SELECT seat_id FROM held) AS filled
      FROM seats st JOIN venues v ON st.venue_id = v.id
      WHERE contains({fold_sql('st.section')}, 'a') OR contains({fold_sql('st."row"')}, 'a')
         OR contains({fold_sql('st.number')}, 'a') OR contains({fold_sql('v.name')}, 'a'))
SELECT count(*)::BIGINT AS total, (count(*) FILTER (WHERE filled))::BIGINT AS filled,
       (count(*) FILTER (WHERE NOT filled))::BIGINT AS available
FROM s
"""

PROMOTION_PAGE_FIGURES_SQL = """
SELECT count(*)::BIGINT AS total_promos, coalesce(sum(usage_count), 0)::BIGINT AS total_usage,
       (count(*) FILTER (WHERE discount_type = 'percent'))::BIGINT AS percent_count
FROM promotions
"""


def show_occupancy(spark: SparkSession, path: str) -> DataFrame:
    """Per show at a venue: the venue's seats, seated tickets sold for the show, and their ratio."""
    return summaries.show_occupancy(read_tables(spark, path))


SHOW_OCCUPANCY_SQL = """
WITH sh AS (SELECT s.id, s.venue_id FROM shows s JOIN venues v ON s.venue_id = v.id),
vs AS (SELECT venue_id, count(*) AS n FROM seats GROUP BY 1),
sold AS (SELECT o.show_id, count(DISTINCT t.id) AS n
         FROM tickets t JOIN ticket_orders o ON t.order_id = o.id JOIN seats st ON t.seat_id = st.id
         JOIN sh ON sh.id = o.show_id AND sh.venue_id = st.venue_id
         GROUP BY 1)
SELECT sh.id AS show_id, sh.venue_id, coalesce(vs.n, 0)::BIGINT AS venue_seats,
       coalesce(sold.n, 0)::BIGINT AS seated_tickets,
       CASE WHEN coalesce(vs.n, 0) > 0 THEN coalesce(sold.n, 0) / vs.n END AS occupancy
FROM sh LEFT JOIN vs ON vs.venue_id = sh.venue_id LEFT JOIN sold ON sold.show_id = sh.id
"""


def viewer_order_figures(spark: SparkSession, path: str, q: str = "live", status: str = "") -> DataFrame:
    """The order page's searched and filtered figures for every customer, organizer and admin at once."""
    return summaries.viewer_order_figures(read_tables(spark, path), q, status)


VIEWER_ORDER_FIGURES_SQL = f"""
WITH o AS (SELECT o.*, s.organizer_id FROM ticket_orders o JOIN accounts c ON o.customer_id = c.id
           JOIN shows s ON o.show_id = s.id
           WHERE contains({fold_sql('s.title')}, 'live') OR contains({fold_sql('c.full_name')}, 'live')),
f AS (SELECT a.id, a.role, o.payment_status, o.total_amount
      FROM accounts a JOIN o ON (a.role = 'admin') OR (a.role = 'customer' AND o.customer_id = a.id)
                             OR (a.role = 'organizer' AND o.organizer_id = a.id))
SELECT a.id AS account_id, a.role,
       count(f.id)::BIGINT AS total_orders,
       (count(f.id) FILTER (WHERE f.payment_status = 'paid'))::BIGINT AS paid_count,
       (count(f.id) FILTER (WHERE f.payment_status = 'pending'))::BIGINT AS pending_count,
       coalesce(sum(f.total_amount) FILTER (WHERE f.payment_status = 'paid'), 0)::DECIMAL(22,2) AS revenue
FROM accounts a LEFT JOIN f ON f.id = a.id AND f.role = a.role
WHERE a.role IN ('customer', 'organizer', 'admin')
GROUP BY a.id, a.role
"""
