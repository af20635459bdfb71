"""Bulk ingest of landed CSV lines into typed offers.

A line is cut at every comma after trailing commas are stripped (quotes mean
nothing here), its fields are taken by position and trimmed, and the line is
valid only when all 27 fields exist and all ten typed fields convert. Invalid
lines (headers, blanks, short or malformed lines) are never repaired: the job
either keeps a line whole or rejects it, so the fare results only ever see
complete offers.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import (
    control_trim,
    lenient_date,
    strict_bool,
    to_finite_double,
    to_int32_trimmed,
)
from farelens.schema import FLIGHT_MONTH, LINE_KEY, N_OFFER_FIELDS, OFFER_FIELDS

_FIELDS = "_fields"
VALID = "is_valid"


def _split_line(value: Column) -> Column:
    """Fields of a line, cut at every comma once trailing commas are removed."""
    return F.split(F.rtrim(value, F.lit(",")), ",")


def _field(i: int) -> Column:
    return control_trim(F.try_element_at(F.col(_FIELDS), F.lit(i + 1)))


def _typed(kind: str, text: Column) -> Column:
    if kind == "date":
        return lenient_date(text)
    if kind == "int":
        return to_int32_trimmed(text)
    if kind == "boolean":
        return strict_bool(text)
    if kind == "double":
        return to_finite_double(text)
    return text


def _validity(typed: dict[str, Column]) -> Column:
    checks = [F.size(F.col(_FIELDS)) >= F.lit(N_OFFER_FIELDS)]
    checks += [typed[name].isNotNull() for name, kind in OFFER_FIELDS if kind != "string"]
    cond = checks[0]
    for c in checks[1:]:
        cond = cond & c
    return F.coalesce(cond, F.lit(False))


def parse_offer_lines(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Every landed line with its 27 typed fields and ``is_valid``.

    ``keep`` names the columns of ``lines`` carried along (default: the line key).
    Typed fields are null where they do not convert; text fields are trimmed.
    The split happens once per line in its own projection, and the fields are
    read from the resulting array.
    """
    keep = LINE_KEY if keep is None else keep
    staged = lines.select(*keep, _split_line(F.col("value")).alias(_FIELDS))
    return staged.select(*keep, *_typed_projection())


@lru_cache(maxsize=1)
def _typed_projection() -> tuple[Column, ...]:
    """The 27 typed fields and the validity flag, built once: they depend on nothing but the layout."""
    typed = {name: _typed(kind, _field(i)) for i, (name, kind) in enumerate(OFFER_FIELDS)}
    return (*[typed[name].alias(name) for name, _ in OFFER_FIELDS], _validity(typed).alias(VALID))


def _keep_where(flagged: DataFrame, flag: Column, cols: list[str]) -> DataFrame:
    """Rows of ``cols`` where ``flag`` holds, as a table function yielding 0 or 1 row per line.

    The kept values are the generator's own output, so no later filter (one
    written by a user, or one the optimizer infers for a join) can be pushed
    below it into the projection that splits the line, which would repeat the
    split and the conversions inside the predicate.
    """
    one = F.array(F.struct(*[F.col(c) for c in cols]))
    return flagged.select(F.inline(F.when(flag, one)))


def ingest_offer_lines(
    lines: DataFrame, keep: list[str] | None = None, fields: list[str] | None = None
) -> DataFrame:
    """Typed offers of the valid lines, keyed by file_name and line_no; repeats kept.

    ``fields`` limits the offer fields returned (all 27 by default); validation
    always checks every field, but only returned fields are converted for output.
    """
    keep = LINE_KEY if keep is None else keep
    fields = [name for name, _ in OFFER_FIELDS] if fields is None else fields
    parsed = parse_offer_lines(lines, keep)
    return _keep_where(parsed, F.col(VALID), [*keep, *fields])


def line_validity(lines: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Each line with ``is_valid`` only: the cheapest form for counting."""
    keep = LINE_KEY if keep is None else keep
    return parse_offer_lines(lines, keep).select(*keep, VALID)


def rejected_offer_lines(lines: DataFrame) -> DataFrame:
    """Quarantine: the lines the ingest drops, with their text unchanged."""
    flagged = line_validity(lines, ["file_name", "line_no", "value"])
    return _keep_where(flagged, ~F.col(VALID), ["file_name", "line_no", "value"])


def valid_line_count(lines: DataFrame) -> DataFrame:
    """One row: all landed lines and the valid ones."""
    flagged = line_validity(lines, [])
    return flagged.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col(VALID)).alias("n_valid"),
    )


def valid_line_count_by_file(lines: DataFrame) -> DataFrame:
    """Per landed file: its landing time, its lines and its valid lines."""
    flagged = line_validity(lines, ["file_name", "landed_at"])
    return flagged.groupBy("file_name").agg(
        F.min("landed_at").alias("landed_at"),
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col(VALID)).alias("n_valid"),
    )


def extract_months(offers: DataFrame) -> DataFrame:
    """Adds searchMonth and flightMonth, the calendar months (1-12) of the two dates; years are discarded."""
    return offers.withColumn("searchMonth", F.month("searchDate")).withColumn(FLIGHT_MONTH, F.month("flightDate"))
