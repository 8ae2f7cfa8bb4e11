"""Read-only jobs for planning and support: sales over time, seats side by side, printed fields, lookups by id."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from loket.operators import listings, order_money, requests, trends
from loket.plans.sql_text import canon_sql, jakarta_date_sql
from loket.sources.tables import read_table, read_tables


def booking_curve(spark: SparkSession, path: str) -> DataFrame:
    """How early each show sells: orders and paid revenue accumulated by days before the show."""
    return trends.booking_curve(read_tables(spark, path))


def customer_cohorts(spark: SparkSession, path: str) -> DataFrame:
    """Of the customers who first ordered in a month, how many ordered again in each later month."""
    return trends.customer_cohorts(read_tables(spark, path))


def peak_demand(spark: SparkSession, path: str) -> DataFrame:
    """The busiest ten minutes of order requests for each show."""
    return trends.peak_demand(read_table(spark, path, "order_posts"), read_table(spark, path, "ticket_categories"))


def fulfilment_gaps(spark: SparkSession, path: str) -> DataFrame:
    """Orders whose tickets contradict their payment."""
    return trends.fulfilment_gaps(read_tables(spark, path))


def free_seat_blocks(spark: SparkSession, path: str) -> DataFrame:
    """Runs of neighbouring free seats, for seating groups side by side."""
    return trends.free_seat_blocks(read_tables(spark, path))


def promotion_display_fields(spark: SparkSession, path: str) -> DataFrame:
    """Every promotion's type and value as the promotion page prints them."""
    return listings.promotion_display_fields(read_tables(spark, path))


def ticket_display_fields(spark: SparkSession, path: str) -> DataFrame:
    """Every ticket's status and category as the ticket page prints them."""
    return listings.ticket_display_fields(read_tables(spark, path))


def scoped_lookups(spark: SparkSession, path: str) -> DataFrame:
    """The order, ticket or category that each form names, if its sender may see it."""
    forms = read_table(spark, path, "form_posts").unionByName(read_table(spark, path, "desk_posts"))
    return requests.scoped_lookups(forms, read_tables(spark, path))


def shows_bought_together(spark: SparkSession, path: str) -> DataFrame:
    """For each show, the ten others whose buyers overlap most with its own."""
    return trends.shows_bought_together(read_table(spark, path, "ticket_orders"))


def revenue_by_category(spark: SparkSession, path: str) -> DataFrame:
    """Paid revenue per ticket category, each order's total divided among its tickets to the cent."""
    return order_money.revenue_by_category(read_tables(spark, path))


def order_status_history(spark: SparkSession, path: str) -> DataFrame:
    """Which payment status every order had from when to when."""
    forms = read_table(spark, path, "form_posts").unionByName(read_table(spark, path, "desk_posts"))
    return order_money.order_status_history(read_tables(spark, path), forms)


# Reference SQL (DuckDB dialect) for the jobs above.

BOOKING_CURVE_SQL = f"""
WITH d AS (SELECT s.id AS show_id, s.date - {jakarta_date_sql('o.order_date')} AS days_before, o.payment_status, o.total_amount
           FROM ticket_orders o JOIN shows s ON o.show_id = s.id),
k AS (SELECT DISTINCT show_id, days_before FROM d)
SELECT k.show_id, k.days_before::INT AS days_before, count(*) FILTER (WHERE d.days_before = k.days_before) AS orders,
       count(*) FILTER (WHERE d.days_before >= k.days_before) AS orders_so_far,
       coalesce(sum(d.total_amount) FILTER (WHERE d.days_before >= k.days_before AND d.payment_status = 'paid'), 0) AS revenue_so_far,
       count(*) FILTER (WHERE d.days_before >= k.days_before) / count(*) AS share_so_far
FROM k JOIN d ON k.show_id = d.show_id GROUP BY 1, k.days_before
"""

CUSTOMER_COHORTS_SQL = f"""
WITH m AS (SELECT DISTINCT customer_id, date_trunc('month', {jakarta_date_sql('order_date')})::DATE AS month FROM ticket_orders),
f AS (SELECT customer_id, min(month) AS cohort_month FROM m GROUP BY 1),
s AS (SELECT cohort_month, count(*) AS cohort_size FROM f GROUP BY 1)
SELECT cohort_month, date_diff('month', cohort_month, month)::INT AS months_later, any_value(cohort_size) AS cohort_size,
       count(*) AS active_customers, count(*) / any_value(cohort_size) AS retention
FROM m JOIN f USING (customer_id) JOIN s USING (cohort_month) GROUP BY cohort_month, month
"""

PEAK_DEMAND_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, ts, {canon_sql('category_id')} AS category FROM order_posts),
p AS (SELECT k.show_id, r.request_id, r.ts FROM r JOIN ticket_categories k ON r.category = k.id),
w AS (SELECT a.show_id, a.request_id, a.ts, count(*) AS reached
      FROM p a JOIN p b ON a.show_id = b.show_id AND b.ts >= a.ts AND b.ts < a.ts + INTERVAL 10 MINUTE GROUP BY ALL),
m AS (SELECT show_id, count(*) AS requests, max(reached) AS peak_requests FROM w GROUP BY 1)
SELECT m.show_id, requests, peak_requests, min(ts) AS peak_start
FROM m JOIN w ON m.show_id = w.show_id AND reached = peak_requests GROUP BY 1, 2, 3
"""

FULFILMENT_GAPS_SQL = """
WITH t AS (SELECT DISTINCT * FROM tickets),
g AS (SELECT o.id AS order_id, o.payment_status, o.total_amount, count(t.id) AS tickets, count(t.seat_id) AS seats_held,
             count(*) FILTER (WHERE t.status <> 'cancelled') AS usable, count(*) FILTER (WHERE t.status = 'active') AS active
      FROM ticket_orders o LEFT JOIN t ON t.order_id = o.id GROUP BY 1, 2, 3)
SELECT order_id, CASE payment_status WHEN 'paid' THEN 'unissued' ELSE 'still_live' END AS problem, tickets, seats_held, total_amount
FROM g WHERE (payment_status = 'paid' AND usable = 0) OR (payment_status = 'cancelled' AND active > 0)
"""

FREE_SEAT_BLOCKS_SQL = """
WITH p AS (SELECT DISTINCT venue_id, section, "row", number::BIGINT AS place FROM seats
           WHERE regexp_full_match(number, '[0-9]{1,18}') AND id NOT IN (SELECT seat_id FROM tickets WHERE seat_id IS NOT NULL)),
starts AS (SELECT * FROM p WHERE (venue_id, section, "row", place - 1) NOT IN (SELECT (venue_id, section, "row", place) FROM p)),
ends AS (SELECT * FROM p WHERE (venue_id, section, "row", place + 1) NOT IN (SELECT (venue_id, section, "row", place) FROM p))
SELECT s.venue_id, s.section, s."row", s.place AS first_place, min(e.place) AS last_place, min(e.place) - s.place + 1 AS places
FROM starts s JOIN ends e ON s.venue_id = e.venue_id AND s.section = e.section AND s."row" = e."row" AND e.place >= s.place
GROUP BY 1, 2, 3, 4
"""

PROMOTION_DISPLAY_FIELDS_SQL = """
SELECT id AS promotion_id, CASE discount_type WHEN 'percent' THEN 'Persentase' WHEN 'nominal' THEN 'Nominal' ELSE discount_type END AS type_label,
       CASE WHEN discount_type = 'percent' THEN replace(discount_value::VARCHAR, '.', ',') || '%'
            ELSE 'Rp' || replace(discount_value::VARCHAR, '.', ',') END AS value_label
FROM promotions
"""

TICKET_DISPLAY_FIELDS_SQL = """
SELECT t.id AS ticket_id, CASE t.status WHEN 'active' THEN 'Aktif' WHEN 'used' THEN 'Digunakan' WHEN 'cancelled' THEN 'Dibatalkan'
                               ELSE t.status END AS status_label,
       k.name || ' - Rp' || replace(k.price::VARCHAR, '.', ',') AS category_label
FROM (SELECT DISTINCT * FROM tickets) t LEFT JOIN ticket_categories k ON t.category_id = k.id
"""

SCOPED_LOOKUPS_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) request_id, actor_id, split_part(action, '_', 1) AS entity, {canon_sql('target_id')} AS key
           FROM (SELECT * FROM form_posts UNION ALL BY NAME SELECT * FROM desk_posts)
           WHERE target_id IS NOT NULL AND split_part(action, '_', 1) IN ('order', 'ticket', 'category') AND contains(action, '_')),
o AS (SELECT o.id, o.customer_id, s.id AS show_id, s.organizer_id FROM ticket_orders o JOIN shows s ON o.show_id = s.id),
e AS (SELECT 'order' AS entity, * FROM o
      UNION ALL SELECT 'ticket', t.id, o.customer_id, o.show_id, o.organizer_id
                FROM (SELECT DISTINCT id, order_id FROM tickets) t JOIN o ON t.order_id = o.id
      UNION ALL SELECT 'category', k.id, NULL, s.id, s.organizer_id FROM ticket_categories k JOIN shows s ON k.show_id = s.id),
f AS (SELECT r.request_id, e.id, e.show_id FROM r JOIN e ON r.entity = e.entity AND r.key = e.id LEFT JOIN accounts a ON r.actor_id = a.id
      WHERE CASE WHEN a.role = 'organizer' THEN e.organizer_id = a.id WHEN r.entity = 'category' THEN true
                 WHEN a.role = 'customer' THEN e.customer_id = a.id ELSE a.role = 'admin' END)
SELECT r.request_id, r.entity, f.id IS NOT NULL AS found, f.id AS row_id, f.show_id FROM r LEFT JOIN f ON r.request_id = f.request_id
"""

SHOWS_BOUGHT_TOGETHER_SQL = """
WITH b AS (SELECT DISTINCT customer_id, show_id FROM ticket_orders WHERE payment_status = 'paid'),
n AS (SELECT show_id, count(*) AS buyers FROM b GROUP BY 1),
p AS (SELECT x.show_id, y.show_id AS other_show_id, count(*) AS shared_buyers
      FROM b x JOIN b y ON x.customer_id = y.customer_id AND x.show_id <> y.show_id GROUP BY 1, 2),
o AS (SELECT p.*, shared_buyers / (n.buyers + m.buyers - shared_buyers) AS overlap
      FROM p JOIN n USING (show_id) JOIN n m ON m.show_id = p.other_show_id),
r AS (SELECT *, row_number() OVER (PARTITION BY show_id ORDER BY overlap DESC, shared_buyers DESC, other_show_id)::INT AS rank FROM o)
SELECT show_id, rank, other_show_id, shared_buyers, overlap FROM r WHERE rank <= 10
"""

REVENUE_BY_CATEGORY_SQL = """
WITH o AS (SELECT id, CAST(coalesce(total_amount, 0) * 100 AS HUGEINT) AS total FROM ticket_orders WHERE payment_status = 'paid'),
t AS (SELECT DISTINCT t.id, t.order_id, t.category_id, CAST(greatest(coalesce(c.price, 0), 0) * 100 AS HUGEINT) AS price
      FROM tickets t JOIN ticket_categories c ON c.id = t.category_id),
j AS (SELECT o.id AS order_id, o.total, t.id, t.category_id, t.price, sum(t.price) OVER w AS prices, count(t.id) OVER w AS n
      FROM o LEFT JOIN t ON t.order_id = o.id WINDOW w AS (PARTITION BY o.id)),
s AS (SELECT *, total * CASE WHEN prices > 0 THEN price ELSE 1 END AS part, CAST(CASE WHEN prices > 0 THEN prices ELSE greatest(n, 1) END AS HUGEINT) AS whole FROM j),
f AS (SELECT *, (part - ((part % whole) + whole) % whole) // whole AS share FROM s),
c AS (SELECT *, share + CASE WHEN row_number() OVER (PARTITION BY order_id ORDER BY id) <= total - sum(share) OVER (PARTITION BY order_id)
                        THEN 1 ELSE 0 END AS cents FROM f)
SELECT coalesce(category_id, '') AS category_id, count(DISTINCT order_id) AS orders, count(id) AS tickets,
       CAST(CAST(sum(cents) AS DECIMAL(24,0)) * 0.01 AS DECIMAL(22,2)) AS revenue
FROM c GROUP BY 1
"""

ORDER_STATUS_HISTORY_SQL = f"""
WITH r AS (SELECT DISTINCT ON (request_id) * FROM (FROM form_posts UNION ALL FROM desk_posts) WHERE action IN ('order_update', 'order_delete')),
e AS (SELECT o.id AS order_id, r.seq, r.ts, r.action = 'order_delete' AS ends, r.form.payment_status AS status
      FROM r JOIN accounts a ON a.id = r.actor_id AND a.role = 'admin' JOIN ticket_orders o ON o.id = {canon_sql('r.target_id')}
      WHERE r.action = 'order_delete' OR r.form.payment_status IS NOT NULL
      UNION ALL SELECT id, -1, NULL, false, payment_status FROM ticket_orders),
d AS (SELECT order_id, min(seq) AS gone FROM e WHERE ends GROUP BY 1),
k AS (SELECT e.*, lag(status) OVER (PARTITION BY e.order_id ORDER BY seq) AS before FROM e LEFT JOIN d USING (order_id) WHERE gone IS NULL OR seq <= gone),
v AS (SELECT order_id, row_number() OVER w AS version, status, ts, lead(ts) OVER w AS until, ends
      FROM k WHERE ends OR seq = -1 OR status IS DISTINCT FROM before WINDOW w AS (PARTITION BY order_id ORDER BY seq))
SELECT order_id, CAST(version AS INT) AS version, status AS payment_status, ts AS valid_from, until AS valid_to FROM v WHERE NOT ends
"""
