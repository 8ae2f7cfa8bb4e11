"""Order pricing with an optional promotion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def subtotal(price: Column | str, quantity: Column | str) -> Column:
    """Unit price times quantity, exact, as ``DECIMAL(14,2)``."""
    return (_col(price) * _col(quantity).cast(DecimalType(10, 0))).cast(DecimalType(14, 2))


def discounted_total(sub: Column, discount_type: Column | str, discount_value: Column | str) -> Column:
    """Subtotal less the promotion's discount, rounded half-even to cents, never below 0.

    ``percent`` takes ``subtotal * value / 100`` off; any other type takes
    ``value`` off once per order; no promotion (NULL type) takes nothing off.
    The division is a multiplication by the exact decimal 0.01 so no binary
    floating point enters the amount.
    """
    dtype, value = _col(discount_type), _col(discount_value)
    pct = F.lit(0.01).cast(DecimalType(3, 2))
    discount = (
        F.when(dtype.isNull(), F.lit(0).cast(DecimalType(12, 2)))
        .when(dtype == "percent", sub * value * pct)
        .otherwise(value)
    )
    return F.greatest(F.bround(sub - discount, 2), F.lit(0).cast(DecimalType(14, 2))).try_cast(
        DecimalType(14, 2)
    )
