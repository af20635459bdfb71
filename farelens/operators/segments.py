"""Per-leg views of multi-leg offers.

A trip's legs are stored as parallel ``||``-separated lists, one token per leg
in travel order. These operators read those lists position by position.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.text import null_tokens_to_null, split_list
from farelens.functions.time import iso_to_utc
from farelens.schema import MAX_LEGS

MISSING_SIDE = "nan"


def _route_label(dep: Column, arr: Column) -> Column:
    return F.concat(F.coalesce(dep, F.lit(MISSING_SIDE)), F.lit(" -> "), F.coalesce(arr, F.lit(MISSING_SIDE)))


def segment_route_labels(wide: DataFrame, positions: int = MAX_LEGS, key: str = "legId") -> DataFrame:
    """``DEP -> ARR`` of every leg position of every offer; an absent side prints as ``nan``."""
    structs = [
        F.struct(
            F.lit(i).alias("segment"),
            _route_label(
                F.col(f"segmentsDepartureAirportCode_{i}"), F.col(f"segmentsArrivalAirportCode_{i}")
            ).alias("route"),
        )
        for i in range(1, positions + 1)
    ]
    return wide.select(key, F.inline(F.array(*structs)))


def segment_route_counts(wide: DataFrame, positions: int = MAX_LEGS) -> DataFrame:
    """Offers per leg position and route label, absent legs counted as ``nan -> nan``."""
    labels = segment_route_labels(wide, positions)
    return labels.groupBy("segment", "route").agg(F.count(F.lit(1)).alias("n"))


def top_segment_routes(counts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` commonest labels per position; ties go to the label that sorts first."""
    w = Window.partitionBy("segment").orderBy(F.desc("n"), F.asc("route"))
    ranked = counts.select("segment", F.row_number().over(w).alias("rank"), "route", "n")
    return ranked.filter(F.col("rank") <= k)


def segment_distance_duration(wide: DataFrame, positions: int = MAX_LEGS) -> DataFrame:
    """Distinct (miles, seconds) points per leg position with their number of legs."""
    structs = [
        F.struct(
            F.lit(i).alias("segment"),
            F.col(f"segmentsDistance_{i}").alias("distance"),
            F.col(f"segmentsDurationInSeconds_{i}").alias("duration_seconds"),
        )
        for i in range(1, positions + 1)
    ]
    points = wide.select(F.inline(F.array(*structs))).filter(
        F.col("distance").isNotNull()
        & ~F.isnan("distance")
        & F.col("duration_seconds").isNotNull()
        & ~F.isnan("duration_seconds")
    )
    return points.groupBy("segment", "distance", "duration_seconds").agg(F.count(F.lit(1)).alias("n"))


def itinerary_legs(offers: DataFrame) -> DataFrame:
    """One typed row per leg, from the parallel leg lists of each offer.

    Legs are numbered from 1 to the length of the departure-code list; a list
    that is shorter, or a token that does not convert, gives null.
    """
    legs = offers.select(
        "legId",
        "searchDate",
        F.posexplode(split_list("segmentsDepartureAirportCode")).alias("_i", "departure_airport"),
        *[
            split_list(c).alias(c)
            for c in (
                "segmentsArrivalAirportCode",
                "segmentsDepartureTimeRaw",
                "segmentsArrivalTimeRaw",
                "segmentsAirlineName",
                "segmentsAirlineCode",
                "segmentsEquipmentDescription",
                "segmentsCabinCode",
                "segmentsDurationInSeconds",
                "segmentsDistance",
            )
        ],
    )
    leg = F.col("_i") + 1

    def token(c: str) -> Column:
        return F.try_element_at(F.col(c), leg)

    return legs.select(
        "legId",
        "searchDate",
        leg.cast("int").alias("leg"),
        "departure_airport",
        token("segmentsArrivalAirportCode").alias("arrival_airport"),
        iso_to_utc(token("segmentsDepartureTimeRaw")).alias("departure_utc"),
        iso_to_utc(token("segmentsArrivalTimeRaw")).alias("arrival_utc"),
        token("segmentsAirlineName").alias("airline_name"),
        token("segmentsAirlineCode").alias("airline_code"),
        token("segmentsEquipmentDescription").alias("equipment"),
        token("segmentsCabinCode").alias("cabin"),
        null_tokens_to_null(token("segmentsDurationInSeconds")).try_cast("double").alias("duration_seconds"),
        null_tokens_to_null(token("segmentsDistance")).try_cast("double").alias("distance"),
    )
