"""Text matching and cleaning as native Column expressions.

Search in the application ignores ASCII case only (``É`` does not match
``é``), and form values are stripped of every character Python counts as
whitespace, not only spaces. Both are expressed with ``translate`` and
``btrim`` so they stay inside whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters for which Python's str.isspace() is true; form values are stripped of these.
PY_WHITESPACE = "".join(chr(c) for c in range(0x110000) if chr(c).isspace())

# ASCII case folding table: upper-case letters and their lower-case forms.
ASCII_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
ASCII_LOWER = "abcdefghijklmnopqrstuvwxyz"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def fold_ascii(c: Column | str) -> Column:
    """Lower-case ASCII letters only; every other character is kept as is."""
    return F.translate(_col(c), ASCII_UPPER, ASCII_LOWER)


def strip(c: Column | str) -> Column:
    """Remove surrounding whitespace as Python's ``str.strip()`` does."""
    return F.btrim(_col(c), F.lit(PY_WHITESPACE))


def strip_text(text: str | None) -> str:
    """Driver-side twin of :func:`strip` for query parameters."""
    return (text or "").strip()


def icontains(c: Column | str, text: str) -> Column:
    """Literal substring match ignoring ASCII case; ``%`` and ``_`` are plain characters."""
    return fold_ascii(c).contains(F.lit(text.translate(str.maketrans(ASCII_UPPER, ASCII_LOWER))))


def iexact(c: Column | str, other: Column | str) -> Column:
    """Equality ignoring ASCII case."""
    return fold_ascii(c) == fold_ascii(other)


def clean(c: Column | str) -> Column:
    """An absent form value becomes ``''`` and surrounding whitespace is removed."""
    return strip(F.coalesce(_col(c), F.lit("")))


def present(c: Column | str) -> Column:
    """True when a raw form value was submitted and is not the empty string."""
    c = _col(c)
    return c.isNotNull() & (c != "")


def blank_to(c: Column | str, text: str = "-") -> Column:
    """Replace NULL and ``''`` by ``text``."""
    return F.coalesce(F.nullif(_col(c), F.lit("")), F.lit(text))
