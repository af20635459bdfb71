"""How offers and carriers stand against each other: fares in force and unbeaten offers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.text import split_list
from farelens.functions.time import iso_duration_seconds

_MARKET = ["startingAirport", "destinationAirport", "flightDate"]
_ROUTE = ["startingAirport", "destinationAirport"]


def fares_in_force(offers: DataFrame) -> DataFrame:
    """Each carrier's lowest fare per market and search day, beside its rivals' lowest fare in force.

    Offers are first reduced to one fare per carrier and day. Such a fare stays in force on
    all search days of its market until the carrier's next one. On each day, the two lowest
    answer for all carriers; so the table grows by the number of carriers of a market, never
    by pairs of offers.
    """
    carrier = F.get(split_list("segmentsAirlineCode"), F.lit(0))
    daily = (
        offers.select(*_MARKET, carrier.alias("airline_code"), "searchDate", "totalFare")
        .where("airline_code != ''")
        .groupBy(*_MARKET, "airline_code", "searchDate")
        .agg(F.min("totalFare").alias("fare"))
    )
    # As structs, days without a date count as well and come first.
    day = F.struct("searchDate")
    in_turn = Window.partitionBy(*_MARKET, "airline_code").orderBy("searchDate")
    days = F.collect_set(day).over(Window.partitionBy(*_MARKET))
    lasts = F.filter("days", lambda d: (d >= day) & (F.col("next_day").isNull() | (d < F.col("next_day"))))
    # Once a market's fares are together, no later step has to shuffle them again.
    in_force = (
        daily.repartition(*_MARKET)
        .withColumn("next_day", F.lead(day).over(in_turn))
        .withColumn("days", days)
        .select(*_MARKET, F.struct("fare", "airline_code", "searchDate").alias("force"), F.explode(lasts).alias("day"))
    )
    all_day = Window.partitionBy(*_MARKET, "day").orderBy("force").rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    best, second = (F.nth_value("force", place).over(all_day) for place in (1, 2))
    rival = F.when(best["airline_code"] == F.col("force.airline_code"), second).otherwise(best)
    return in_force.withColumn("rival", rival).where(F.equal_null("force.searchDate", "day.searchDate")).select(
        *_MARKET, "force.airline_code", "force.searchDate", F.col("force.fare").alias("lowest_fare"),
        F.col("rival.fare").alias("rival_fare"), F.col("rival.airline_code").alias("rival_code"),
        F.col("rival.searchDate").alias("rival_date"),
    )


def unbeaten_offers(offers: DataFrame) -> DataFrame:
    """Offers that no other offer of their route beats on fare, travel time and legs.

    Offers are first reduced to the lowest fare per route, legs and travel time. Sorted by
    time, such a point is beaten when an earlier one with as few legs is no dearer: one
    running minimum per route and number of legs. The few points left select the offers.
    """
    legs = F.size(split_list("segmentsDepartureAirportCode"))
    measured = offers.where("segmentsDepartureAirportCode is not null").select(
        *_ROUTE, "legId", "searchDate", "flightDate", "totalFare",
        iso_duration_seconds("travelDuration").alias("travel_seconds"), legs.alias("n_legs"),
    ).where("travel_seconds is not null")
    points = measured.groupBy(*_ROUTE, "n_legs", "travel_seconds").agg(F.min("totalFare").alias("totalFare"))
    # A point is compared at its own number of legs and stands by at every higher one of its route.
    levels = F.collect_set("n_legs").over(Window.partitionBy(*_ROUTE))
    higher = F.filter("levels", lambda n: n >= F.col("n_legs"))
    compared = points.withColumn("levels", levels).withColumn("level", F.explode(higher))
    before = Window.partitionBy(*_ROUTE, "level").orderBy("travel_seconds", "totalFare", "n_legs")
    lowest = F.min("totalFare").over(before.rowsBetween(Window.unboundedPreceding, -1))
    best = (
        compared.withColumn("lowest", lowest)
        .where("n_legs = level and (lowest is null or lowest > totalFare)")
        .select(*_ROUTE, "n_legs", "travel_seconds", "totalFare")
    )
    same = [F.equal_null(measured[c], best[c]) for c in (*_ROUTE, "n_legs", "travel_seconds", "totalFare")]
    return measured.join(best, same, "left_semi").select(
        *_ROUTE, "legId", "searchDate", "flightDate", "totalFare", "travel_seconds", "n_legs"
    )
