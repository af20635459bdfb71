"""Text-to-value rules for raw offer fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Every character from U+0000 to U+0020: what the field trim removes from both ends.
CONTROL_AND_SPACE = "".join(chr(code) for code in range(0x21))

# Leading year-month-day with 1 to 4 digits per part, read leniently (2022-02-30 is 2 March).
LENIENT_DATE_PATTERN = r"^(\d{1,4})-(\d{1,4})-(\d{1,4})(?!\d)"

# Optional sign and ASCII digits.
INT_PATTERN = r"^[+-]?[0-9]+\z"

# Whole-field tokens that the profile loader reads as missing.
NULL_TOKENS = ["NA", "N/A", "NULL", "null", "NaN", "nan", "None", "n/a"]

LIST_SEPARATOR = r"\|\|"

_INT_MIN = -(2**31)
_INT_MAX = 2**31 - 1


def control_trim(c: Column | str) -> Column:
    """Strip characters U+0000-U+0020 from both ends; ``trim`` alone leaves tabs.

    Most fields need no trimming, which two first- and last-character checks
    establish more cheaply than the trim itself.
    """
    text = _col(c)
    padded = (F.ascii(text) <= 32) | (F.ascii(F.substring(text, -1, 1)) <= 32)
    return F.when(padded, F.btrim(text, F.lit(CONTROL_AND_SPACE))).otherwise(text)


def lenient_date(c: Column | str) -> Column:
    """Date of a leading ``Y-M-D`` read leniently: January 1 of Y, plus M-1 months, plus D-1 days.

    Trailing text is ignored; anything else gives null. Canonical
    ``yyyy-MM-dd`` text of a real calendar date, nearly every value, takes
    Spark's native date cast, which gives the same date; only other text goes
    through the pattern match and the month and day arithmetic.
    """
    text = _col(c)
    canonical = (F.length(text) == 10) & (F.substring(text, 5, 1) == "-") & (F.substring(text, 8, 1) == "-")
    fast = F.when(canonical, text.try_cast("date"))
    head = F.regexp_extract(text, LENIENT_DATE_PATTERN, 0)
    parts = F.split(head, "-")
    y = F.try_element_at(parts, F.lit(1)).cast("int")
    m = F.try_element_at(parts, F.lit(2)).cast("int")
    d = F.try_element_at(parts, F.lit(3)).cast("int")
    start = F.make_date(F.coalesce(y, F.lit(2000)), F.lit(1), F.lit(1))
    slow = F.when(head != "", F.date_add(F.add_months(start, m - 1), d - 1))
    return F.coalesce(fast, slow)


def to_int32(c: Column | str) -> Column:
    """An optionally signed ASCII integer that fits in 32 bits; anything else is null.

    Spark's integer cast accepts exactly that form, around surrounding white
    space, which the pattern check rules out.
    """
    text = _col(c)
    return F.when(text.rlike(INT_PATTERN), text.try_cast("int"))


def to_int64(c: Column | str) -> Column:
    """An optionally signed ASCII integer that fits in 64 bits; anything else is null."""
    text = _col(c)
    return F.when(text.rlike(INT_PATTERN), text.try_cast("long"))


def to_int32_trimmed(c: Column | str) -> Column:
    """``to_int32`` for text already trimmed of control characters and spaces.

    The cast would also ignore a DEL character, the one control character beyond those.
    """
    text = _col(c)
    return F.when(~text.contains("\x7f"), text.try_cast("int"))


def is_int32_text(c: Column | str) -> Column:
    """True when the text is an optionally signed integer that fits in 32 bits."""
    return F.coalesce(to_int32(c).isNotNull(), F.lit(False))


def strict_bool(c: Column | str) -> Column:
    """``true``/``false`` in any letter case; anything else is null."""
    low = F.lower(_col(c))
    return F.when(low == "true", F.lit(True)).when(low == "false", F.lit(False))


def to_finite_double(c: Column | str) -> Column:
    """Double of a finite decimal number (optional sign, fraction and exponent); else null.

    Spark's double cast also reads NaN, Infinity, hexadecimal and ``1.5d``-style
    text and ignores surrounding white space. A decimal number starts with a
    sign, a digit or a point, ends with a digit or a point and has no ``x``,
    so checking those characters and finiteness leaves exactly the decimal forms.
    """
    text = _col(c)
    value = text.try_cast("double")
    first, last = F.ascii(text), F.ascii(F.substring(text, -1, 1))
    decimal_form = (
        (((first >= 48) & (first <= 57)) | first.isin(43, 45, 46))
        & (((last >= 48) & (last <= 57)) | (last == 46))
        & ~text.contains("x")
        & ~text.contains("X")
    )
    return F.when(decimal_form & (F.abs(value) < F.lit(float("inf"))), value)


def is_finite_decimal(c: Column | str) -> Column:
    return to_finite_double(c).isNotNull()


def split_list(c: Column | str) -> Column:
    """Split a leg list on ``||``; empty tokens stay ``''`` and null stays null."""
    return F.split(_col(c), LIST_SEPARATOR)


def null_tokens_to_null(c: Column | str) -> Column:
    """Empty text and the usual missing-value tokens become null."""
    text = _col(c)
    return F.when(~((text == "") | text.isin(NULL_TOKENS)), text)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
