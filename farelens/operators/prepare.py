"""Preparation of the offer table for profiling.

The typed offer table is cleaned into a wide table: the two epoch-second lists
are dropped (they repeat the ISO time lists), every remaining leg list is split
on ``||`` into one column per leg position, dates and leg times become UTC
instants, leg seconds and miles become numbers, and the ISO travel duration
becomes whole seconds. With five positions the table has 65 columns.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import null_tokens_to_null, split_list
from farelens.functions.time import iso_duration_seconds, iso_to_utc
from farelens.schema import (
    DATE_COLUMNS,
    DURATION_COLUMN,
    MAX_LEGS,
    OFFER_COLUMNS,
    REDUNDANT_COLUMNS,
    SEGMENT_COLUMNS,
    SEGMENT_NUMBER_COLUMNS,
    SEGMENT_TIME_COLUMNS,
)


def drop_redundant_columns(df: DataFrame) -> DataFrame:
    """Removes the epoch-second lists, which repeat the ISO time lists."""
    return df.drop(*REDUNDANT_COLUMNS)


def list_widths(df: DataFrame, cols: list[str] = SEGMENT_COLUMNS) -> dict[str, int]:
    """Longest list of each column, found with one aggregate (a single small row)."""
    row = df.agg(*[F.max(F.size(split_list(c))).alias(c) for c in cols]).first()
    return {c: max(int(row[c] or 0), 1) for c in cols}


def segment_token(c: str, position: int) -> Column:
    """Token ``position`` (from 1) of a leg list; null past the end or for a null list."""
    return F.try_element_at(split_list(c), F.lit(position))


def _convert_token(c: str, token: Column) -> Column:
    if c in SEGMENT_TIME_COLUMNS:
        return iso_to_utc(token)
    if c in SEGMENT_NUMBER_COLUMNS:
        return null_tokens_to_null(token).try_cast("double")
    return token


def widened_columns(c: str, width: int) -> list[Column]:
    return [_convert_token(c, segment_token(c, i)).alias(f"{c}_{i}") for i in range(1, width + 1)]


def prepare_itineraries(df: DataFrame, width: int | dict[str, int] | None = MAX_LEGS) -> DataFrame:
    """The wide, typed table the profile runs on.

    ``width`` gives the number of leg positions: one number for every list, a
    width per list, or None to use each list's longest length (one extra pass).
    """
    if width is None:
        widths = list_widths(df)
    elif isinstance(width, int):
        widths = {c: width for c in SEGMENT_COLUMNS}
    else:
        widths = width
    return drop_redundant_columns(df).select(*_wide_projection(tuple(widths[c] for c in SEGMENT_COLUMNS)))


@lru_cache(maxsize=16)
def _wide_projection(widths: tuple[int, ...]) -> tuple[Column, ...]:
    """The wide table's column expressions; they depend only on the widths, so they are built once."""
    scalars = [c for c in OFFER_COLUMNS if c not in REDUNDANT_COLUMNS and c not in SEGMENT_COLUMNS]
    out: list[Column] = []
    for c in scalars:
        if c in DATE_COLUMNS:
            out.append(F.col(c).cast("timestamp").alias(c))
        elif c == DURATION_COLUMN:
            out.append(iso_duration_seconds(c).alias(c))
        else:
            out.append(F.col(c))
    for c, width in zip(SEGMENT_COLUMNS, widths):
        out.extend(widened_columns(c, width))
    return tuple(out)


def wide_columns_of(wide: DataFrame, kind: str) -> list[str]:
    """Columns of the wide table by kind: ``numeric`` (numbers and durations), ``timestamp``, ``string``, ``boolean``."""
    names = []
    for field in wide.schema.fields:
        t = field.dataType.simpleString()
        if kind == "numeric" and t in ("int", "bigint", "double", "float", "smallint", "tinyint"):
            names.append(field.name)
        elif kind == "timestamp" and t in ("timestamp", "timestamp_ntz"):
            names.append(field.name)
        elif kind == "string" and t == "string":
            names.append(field.name)
        elif kind == "boolean" and t == "boolean":
            names.append(field.name)
    return names


def select_by_type(df: DataFrame, kind: str) -> DataFrame:
    """Keeps the columns of one kind: ``numeric`` (durations included, booleans not), ``string``,
    ``boolean`` or ``timestamp``."""
    return df.select(*wide_columns_of(df, kind))


def exclude_columns(df: DataFrame, names: list[str] = (), pattern: str | None = None) -> DataFrame:
    """Drops columns by name or by an unanchored regular expression; the rest come back sorted."""
    import re

    rx = re.compile(pattern) if pattern else None
    keep = [c for c in df.columns if c not in set(names) and not (rx and rx.search(c))]
    return df.select(*sorted(keep))
