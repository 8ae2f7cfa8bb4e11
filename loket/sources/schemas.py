"""Declared schemas of the entity exports and the two request logs.

Every read goes through these schemas, so no column type is ever inferred
from data and a drifted export fails at read time instead of deep inside a
join.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

MONEY = DecimalType(12, 2)


def _s(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


ACCOUNTS = StructType(
    _s("id", "username", "email", "role", "full_name", "phone", "organizer_name", "contact_email")
    + [StructField("is_staff", BooleanType(), True), StructField("date_joined", TimestampType(), True)]
)
VENUES = StructType(
    _s("id", "name", "address", "city")
    + [StructField("capacity", IntegerType(), True)]
    + _s("seating_type")
)
ARTISTS = StructType(_s("id", "name", "genre"))
SHOWS = StructType(
    _s("id", "title")
    + [StructField("date", DateType(), True)]
    + _s("time", "venue_id", "organizer_id", "description")
)
SHOW_ARTISTS = StructType(_s("show_id", "artist_id"))
TICKET_CATEGORIES = StructType(
    _s("id", "show_id", "name")
    + [StructField("quota", IntegerType(), True), StructField("price", MONEY, True)]
)
PROMOTIONS = StructType(
    _s("id", "promo_code", "discount_type")
    + [
        StructField("discount_value", MONEY, True),
        StructField("start_date", DateType(), True),
        StructField("end_date", DateType(), True),
        StructField("usage_limit", IntegerType(), True),
        StructField("usage_count", IntegerType(), True),
    ]
)
SEATS = StructType(_s("id", "venue_id", "section", "row", "number"))
TICKET_ORDERS = StructType(
    _s("id")
    + [StructField("order_date", TimestampType(), True)]
    + _s("payment_status")
    + [StructField("total_amount", MONEY, True)]
    + _s("customer_id", "show_id", "promotion_id")
)
TICKETS = StructType(
    _s("id", "code", "order_id", "category_id", "seat_id", "status")
    + [StructField("created_at", TimestampType(), True)]
)

# Fields a submitted form may carry; every value is a raw nullable string.
FORM_FIELDS = (
    "payment_status", "order_id", "category_id", "seat_id", "status", "show_id", "name", "quota",
    "price", "venue_id", "section", "row", "number", "promo_code", "discount_type",
    "discount_value", "start_date", "end_date", "usage_limit", "genre", "role", "username",
    "email", "full_name", "phone", "organizer_name", "contact_email", "address", "city",
    "capacity", "seating_type", "title", "date", "time", "description",
)
FORM = StructType(_s(*FORM_FIELDS))

_REQUEST_HEAD = [
    StructField("request_id", StringType(), True),
    StructField("seq", LongType(), True),
    StructField("ts", TimestampType(), True),
    StructField("logged_at", TimestampType(), True),
    StructField("actor_id", StringType(), True),
]
ORDER_POSTS = StructType(_REQUEST_HEAD + _s("category_id", "quantity", "promo_code"))
FORM_POSTS = StructType(
    _REQUEST_HEAD
    + _s("action", "target_id")
    + [StructField("form", FORM, True), StructField("artist_ids", ArrayType(StringType()), True)]
)

ENTITY_SCHEMAS: dict[str, StructType] = {
    "accounts": ACCOUNTS,
    "venues": VENUES,
    "artists": ARTISTS,
    "shows": SHOWS,
    "show_artists": SHOW_ARTISTS,
    "ticket_categories": TICKET_CATEGORIES,
    "promotions": PROMOTIONS,
    "seats": SEATS,
    "ticket_orders": TICKET_ORDERS,
    "tickets": TICKETS,
}
LOG_SCHEMAS: dict[str, StructType] = {"order_posts": ORDER_POSTS, "form_posts": FORM_POSTS, "desk_posts": FORM_POSTS}
ALL_SCHEMAS: dict[str, StructType] = {**ENTITY_SCHEMAS, **LOG_SCHEMAS}
