"""Date, time and duration expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 duration: P, optional days, then optional T with hours, minutes, seconds in order.
ISO_DURATION_PATTERN = r"^P(?=.*[0-9])(?:([0-9]+)D)?(?:T(?:([0-9]+)H)?(?:([0-9]+)M)?(?:([0-9]+)S)?)?\z"


# ISO-8601 local time with its offset.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.][0-9]+)?)?(Z|[+-][0-9]{2}:?[0-9]{2})\z"


def iso_to_utc(c: Column | str) -> Column:
    """ISO local time with an offset (``2022-04-17T12:57:00.000-04:00``) as a UTC instant.

    Date, time and offset must all be there; any other text gives null.
    """
    text = _col(c)
    return F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp"))


def iso_duration_seconds(c: Column | str) -> Column:
    """Whole seconds of an ISO-8601 duration such as ``PT2H29M`` or ``P1DT2H``; null otherwise."""
    text = _col(c)
    ok = text.rlike(ISO_DURATION_PATTERN)
    total = F.lit(0).cast("long")
    for group, unit in ((1, 86400), (2, 3600), (3, 60), (4, 1)):
        digits = F.regexp_extract(text, ISO_DURATION_PATTERN, group)
        part = F.when(digits == "", F.lit(0).cast("long")).otherwise(digits.try_cast("long"))
        total = F.try_add(total, F.try_multiply(part, F.lit(unit).cast("long")))
    return F.when(ok, total)


def lead_days(flight_date: Column | str, search_date: Column | str) -> Column:
    """Signed whole days from the search to the flight."""
    return F.datediff(_col(flight_date), _col(search_date))


def year_month(c: Column | str) -> Column:
    """Calendar month of a date or UTC instant as ``yyyy-MM``."""
    return F.date_format(_col(c), "yyyy-MM")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c
