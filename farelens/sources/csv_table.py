"""Headered, quote-aware load of landed CSV lines into the nullable offer table.

This is the loader the profile uses. Unlike the bulk ingest, it keeps every
data line: fields are split at commas outside double quotes (a doubled quote
inside quotes is one quote), missing trailing fields are null, extra fields are
ignored, and values that do not convert become null instead of rejecting the
line. Line 1 of each file is its header and is skipped, as are blank lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from farelens.functions.text import null_tokens_to_null, strict_bool, to_finite_double, to_int32
from farelens.schema import LINE_KEY, OFFER_FIELDS

# Stands for a comma that separates fields while quoted ones are still in the line.
_SEPARATOR = "\x00,\x00"
# Calendar-date pattern for the profile loader: 4-digit year, 1- or 2-digit month and day.
CALENDAR_DATE_FORMAT = "yyyy-M-d"


def _convert(kind: str, text: Column) -> Column:
    if kind == "date":
        return F.try_to_date(text, CALENDAR_DATE_FORMAT)
    if kind == "int":
        return to_int32(text)
    if kind == "boolean":
        return strict_bool(text)
    if kind == "double":
        return to_finite_double(text)
    return text


def split_quoted(line: Column) -> Column:
    """Fields of a line, cut at the commas outside double quotes.

    A quote may open or close anywhere in a field and is removed; a doubled quote
    inside quotes is one quote. Of the pieces between quotes every second one is
    quoted, and an empty unquoted piece between two of them is a doubled quote.
    """
    pieces = F.split(line, '"')

    def unquoted(piece: Column, i: Column) -> Column:
        doubled = (piece == "") & (i > 0) & (i < F.size(pieces) - 1)
        return (
            F.when(i % 2 == 1, piece)
            .when(doubled, F.lit('"'))
            .otherwise(F.replace(piece, F.lit(","), F.lit(_SEPARATOR)))
        )

    marked = F.array_join(F.transform(pieces, unquoted), "")
    return F.when(line.contains('"'), F.split(marked, _SEPARATOR)).otherwise(F.split(line, ","))


def load_itinerary_csv(lines: DataFrame) -> DataFrame:
    """(file_name, line_no, 27 offer columns) for every non-header, non-blank line."""
    body = lines.filter((F.col("line_no") != 1) & (F.col("value") != ""))
    parsed = body.select(*LINE_KEY, split_quoted(F.col("value")).alias("_r"))
    return parsed.select(
        *LINE_KEY,
        *[_convert(kind, null_tokens_to_null(F.get("_r", F.lit(i)))).alias(name)
          for i, (name, kind) in enumerate(OFFER_FIELDS)],
    )


def read_itinerary_csv(spark: SparkSession, uri: str) -> DataFrame:
    """The nullable 27-column offer table from headered CSV files, by Spark's CSV reader.

    The same rules as ``load_itinerary_csv`` apply to each value (missing-value
    tokens, typed conversion to null on failure); the reader skips each file's
    header line and blank lines, and splits the files across the cluster.
    """
    raw_schema = T.StructType([T.StructField(name, T.StringType(), True) for name, _ in OFFER_FIELDS])
    raw = (
        spark.read.schema(raw_schema)
        .option("header", "true")
        .option("quote", '"')
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("nullValue", "")
        .csv(uri)
    )
    return raw.select(
        *[_convert(kind, null_tokens_to_null(F.col(name))).alias(name) for name, kind in OFFER_FIELDS]
    )
