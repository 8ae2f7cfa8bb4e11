"""Display values the application prints: names, labels, money and local time.

The business time zone is Asia/Jakarta. Sessions run in UTC, so a stored
instant converts to Jakarta wall-clock time with ``from_utc_timestamp``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BUSINESS_TZ = "Asia/Jakarta"

# Labels of the choice columns: stored value -> printed label.
ROLE_LABELS = {"admin": "Administrator", "organizer": "Organizer", "customer": "Customer"}
SEATING_LABELS = {"reserved": "Reserved Seating", "free": "Free Seating"}
DISCOUNT_LABELS = {"percent": "Persentase", "nominal": "Nominal"}
PAYMENT_LABELS = {"pending": "Pending", "paid": "Paid", "cancelled": "Cancelled"}
TICKET_STATUS_LABELS = {"active": "Aktif", "used": "Digunakan", "cancelled": "Dibatalkan"}

# Indonesian month abbreviations, January to December.
MONTHS_ID = ["Jan", "Feb", "Mar", "Apr", "Mei", "Jun", "Jul", "Agu", "Sep", "Okt", "Nov", "Des"]

NO_SEAT = "Tanpa Kursi"
NO_VENUE = "Venue belum dipilih"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def choice_label(c: Column | str, labels: dict[str, str]) -> Column:
    """The label of a known value; an unknown value passes through unchanged."""
    c = _col(c)
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, c), c)


def display_name(role: Column | str, organizer_name: Column | str, full_name: Column | str,
                 username: Column | str) -> Column:
    """Organizer name for an organizer that has one, else full name, else username."""
    return F.coalesce(
        F.when(_col(role) == "organizer", F.nullif(_col(organizer_name), F.lit(""))),
        F.nullif(_col(full_name), F.lit("")),
        _col(username),
    )


def seat_label(section: Column | str, row: Column | str, number: Column | str) -> Column:
    """``<section> - Baris <row>, No. <number>``."""
    return F.concat(_col(section), F.lit(" - Baris "), _col(row), F.lit(", No. "), _col(number))


def money_label(amount: Column | str) -> Column:
    """``Rp`` and the amount with two decimals, a decimal comma and no grouping."""
    plain = _col(amount).cast("decimal(38,2)").cast("string")
    return F.concat(F.lit("Rp"), F.translate(plain, ".", ","))


def business_time(ts: Column | str) -> Column:
    """Jakarta wall-clock time of a stored UTC instant."""
    return F.from_utc_timestamp(_col(ts), BUSINESS_TZ)


def local_date(ts: Column | str) -> Column:
    """Calendar date in Jakarta; it turns over at 17:00 UTC."""
    return F.to_date(business_time(ts))


def local_hour_start(ts: Column | str) -> Column:
    """Start of the Jakarta clock hour holding ``ts``, as an instant."""
    return F.to_utc_timestamp(F.date_trunc("hour", business_time(ts)), BUSINESS_TZ)


def time_label(ts: Column | str) -> Column:
    """Jakarta time as ``03 Mei 2024 07:05``."""
    local = business_time(ts)
    months = F.array(*[F.lit(m) for m in MONTHS_ID])
    return F.concat(
        F.date_format(local, "dd"),
        F.lit(" "),
        F.element_at(months, F.month(local)),
        F.lit(" "),
        F.date_format(local, "yyyy HH:mm"),
    )


def promotion_value_label(discount_type: Column | str, value: Column | str) -> Column:
    """A percentage as ``25,00%``; any other discount as rupiah text."""
    v = _col(value)
    return F.when(_col(discount_type) == "percent", F.concat(F.translate(v.cast("string"), ".", ","), F.lit("%"))).otherwise(money_label(v))
