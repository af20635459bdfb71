"""Column expressions built only from Spark's built-in functions.

Every helper here returns a ``Column`` and runs inside whole-stage code
generation; none of them calls Python per row.
"""

from farelens.functions.text import (
    control_trim,
    is_finite_decimal,
    is_int32_text,
    lenient_date,
    null_tokens_to_null,
    split_list,
    strict_bool,
    to_finite_double,
)
from farelens.functions.time import iso_duration_seconds, iso_to_utc, lead_days, year_month

__all__ = [
    "control_trim",
    "is_finite_decimal",
    "is_int32_text",
    "iso_duration_seconds",
    "iso_to_utc",
    "lead_days",
    "lenient_date",
    "null_tokens_to_null",
    "split_list",
    "strict_bool",
    "to_finite_double",
    "year_month",
]
