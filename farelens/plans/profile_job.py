"""The whole exploration run as one job: every profile section in one long table.

The offer table is prepared once and written as Parquet under the checkpoint
root; every section then reads only the columns it needs from that copy
instead of re-deriving the wide table. Sections are aggregates of the whole
table, so the report is small whatever the input size.

Report rows are (section, column_name, item, value): for example
("null_count", "totalTravelDistance", "n_null", 512.0) or
("airport_rank", "startingAirport", "LAX", 1.0).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelens.operators import prepare, profile, segments
from farelens.schema import AIRPORT_COLUMNS, CORRELATION_COLUMNS, FLAG_COLUMNS
from farelens.session import prepare_session, settled
from farelens.sources.tables import read_itineraries

REPORT_COLUMNS = ["section", "column_name", "item", "value"]


def _long(df: DataFrame, section: str, column_name, item, value) -> DataFrame:
    def as_col(x, cast):
        return (F.lit(x) if not hasattr(x, "alias") else x).cast(cast)

    return df.select(
        F.lit(section).alias("section"),
        as_col(column_name, "string").alias("column_name"),
        as_col(item, "string").alias("item"),
        as_col(value, "double").alias("value"),
    )


def _stats(df: DataFrame, section: str, stats: list[str]) -> DataFrame:
    return df.select(
        F.lit(section).alias("section"),
        "column_name",
        F.inline(F.array(*[F.struct(F.lit(s).alias("item"), F.col(s).cast("double").alias("value")) for s in stats])),
    )


def _items(df: DataFrame, section: str, values: list[tuple[Column, Column]]) -> DataFrame:
    """Several report rows for each row of ``df``, from one reading of it."""
    pairs = [F.struct(item.alias("item"), value.cast("double").alias("value")) for item, value in values]
    return df.select(F.lit(section).alias("section"), "column_name", F.inline(F.array(*pairs)))


def profile_report(raw: DataFrame, wide: DataFrame) -> DataFrame:
    """Every profile section of an offer table and its wide form, as report rows."""
    numeric = prepare.wide_columns_of(wide, "numeric")
    timestamps = prepare.wide_columns_of(wide, "timestamp")
    hist_cols = [c for c in wide.columns if c in numeric + timestamps and c != "travelDuration"]
    legs = sum(c.startswith("segmentsDepartureAirportCode_") for c in wide.columns)
    parts = [
        _long(profile.table_shape(raw, wide), "shape", F.col("stage"), "n_rows", F.col("n_rows")),
        _long(profile.table_shape(raw, wide), "shape", F.col("stage"), "n_columns", F.col("n_columns")),
        *[
            _long(profile.column_info(table), f"{stage}_type", F.col("column_name"), F.col("data_type"), F.col("n_non_null"))
            for stage, table in (("raw", raw), ("wide", wide))
        ],
        _long(profile.duplicate_count(raw), "duplicates", None, "n_duplicates", F.col("n_duplicates")),
        _long(profile.null_counts(wide), "null_count", F.col("column_name"), "n_null", F.col("n_null")),
        _stats(profile.describe_columns(wide, numeric), "describe", ["n", "mean", "std", "min", "p25", "p50", "p75", "max"]),
        _items(
            profile.histograms(wide, hist_cols), "histogram",
            [(F.concat_ws(" ", F.lit("bin"), "bin", F.lit(x)), F.col(x)) for x in ("lo", "hi", "n")],
        ),
        _items(
            profile.value_shares(raw, FLAG_COLUMNS + AIRPORT_COLUMNS), "value_frequency",
            [(F.concat_ws(" ", "value", F.lit(x)), F.col(x)) for x in ("n", "pct")],
        ),
        _long(
            profile.rank_frequencies(profile.airport_counts(raw, AIRPORT_COLUMNS)),
            "airport_rank",
            F.col("column_name"),
            F.col("value"),
            F.col("rank"),
        ),
        _long(
            segments.top_segment_routes(segments.segment_route_counts(wide, legs), 10),
            "top_segment_route",
            F.concat(F.lit("segment "), F.col("segment").cast("string")),
            F.col("route"),
            F.col("n"),
        ),
        _long(profile.monthly_volume(raw), "monthly_volume", None, F.col("year_month"), F.col("n")),
        _stats(
            profile.lead_time_box(raw).withColumn("column_name", F.lit("lead_days")),
            "lead_time",
            ["n", "q1", "median", "q3", "whisker_lo", "whisker_hi", "n_outliers"],
        ),
        _long(profile.correlation_matrix(wide, CORRELATION_COLUMNS), "correlation", F.col("column_a"), F.col("column_b"), F.col("r")),
    ]
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    return report


def itinerary_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The exploration run over the folder's offer table."""
    prepare_session(spark)
    raw = read_itineraries(spark, tables_dir)
    longest = max(prepare.list_widths(raw).values())
    return profile_report(raw, settled(prepare.prepare_itineraries(raw, longest), "wide-offers"))
