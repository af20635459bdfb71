"""Consistency rules that every scraped offer should meet."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import split_list, to_finite_double, to_int64
from farelens.functions.time import iso_duration_seconds

BROKEN_RULES = "broken_rules"
_MILES_TOLERANCE = 0.01


def _finite(c: str) -> Column:
    return F.when(F.abs(c) < F.lit(float("inf")), F.col(c))


def consistency_rules() -> dict[str, Column]:
    """Per rule: true if the offer keeps it, false if it breaks it, null if a value is missing."""
    departures, arrivals = split_list("segmentsDepartureAirportCode"), split_list("segmentsArrivalAirportCode")
    starts, ends = split_list("segmentsDepartureTimeEpochSeconds"), split_list("segmentsArrivalTimeEpochSeconds")
    # Comparing structs' fields one by one would let a false part hide a missing one.
    end_points = [F.col("startingAirport"), F.get(departures, F.lit(0)),
                  F.col("destinationAirport"), F.element_at(arrivals, -1)]
    all_known = end_points[0].isNotNull()
    for point in end_points[1:]:
        all_known &= point.isNotNull()
    miles = F.aggregate(
        F.transform(split_list("segmentsDistance"), to_finite_double), F.lit(0.0), lambda total, leg: total + leg
    )
    seconds = F.try_subtract(to_int64(F.element_at(ends, -1)), to_int64(F.get(starts, F.lit(0))))
    return {
        "search_date": F.col("searchDate") <= F.col("flightDate"),
        "fare": _finite("baseFare") <= _finite("totalFare"),
        "non_stop": F.col("isNonStop") == (F.array_size(departures) == 1),
        "end_points": F.when(all_known, (end_points[0] == end_points[1]) & (end_points[2] == end_points[3])),
        "connections": F.slice(departures, F.lit(2), F.array_size(departures))
        == F.slice(arrivals, F.lit(1), F.array_size(arrivals) - 1),
        "distance": F.abs(_finite("totalTravelDistance") - miles) <= _MILES_TOLERANCE,
        "duration": iso_duration_seconds("travelDuration") == seconds,
    }


def audit_counts(offers: DataFrame) -> DataFrame:
    """Per rule, how many offers could be checked and how many of them break it."""
    rules = consistency_rules()
    counts = offers.select(*[kept.alias(rule) for rule, kept in rules.items()]).agg(
        *[F.struct(F.lit(rule).alias("rule"), F.count(rule).alias("n_checked"),
                   F.count_if(~F.col(rule)).alias("n_broken")).alias(rule) for rule in rules]
    )
    return counts.select(F.inline(F.array(*rules)))


def contradictory_offers(offers: DataFrame) -> DataFrame:
    """The offers that break a rule, in all their columns, with the names of those rules."""
    broken = F.array_compact(F.array(*[F.when(~kept, F.lit(rule)) for rule, kept in consistency_rules().items()]))
    return offers.withColumn(BROKEN_RULES, broken).where(F.size(BROKEN_RULES) > 0)
