"""Trips made of two tickets bought separately, with a change of 2 to 24 hours between them."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.text import split_list, to_int64
from farelens.operators.fares import fare_cents

_MIN_CHANGE, _MAX_CHANGE = 2 * 3600, 24 * 3600  # seconds
_PERIOD = _MAX_CHANGE - _MIN_CHANGE + 1


def split_ticket_fares(offers: DataFrame) -> DataFrame:
    """The cheapest two-ticket trip per search day, flight day and route, beside the cheapest single ticket.

    Time is cut into periods as long as the span in which a second ticket may leave. So that
    span is the rest of one period and the beginning of the next. Only tickets that are
    cheaper than all better timed ones of their period are paired, for either case.
    """
    arrival = to_int64(F.element_at(split_list("segmentsArrivalTimeEpochSeconds"), -1))
    departure = to_int64(F.get(split_list("segmentsDepartureTimeEpochSeconds"), F.lit(0)))
    tickets = offers.select(
        "searchDate", "flightDate", "startingAirport", "destinationAirport",
        fare_cents().alias("fare"), arrival.alias("arrival"), departure.alias("departure"),
    )
    usable = tickets.where("startingAirport != '' and destinationAirport != '' and startingAirport != destinationAirport")
    # A first ticket counts in the period in which the next one can leave at the earliest.
    first = (
        usable.withColumn("ready", F.try_add("arrival", F.lit(_MIN_CHANGE))).where("ready is not null")
        .groupBy("searchDate", "flightDate", "startingAirport", F.col("destinationAirport").alias("via_airport"), "ready")
        .agg(F.min("fare").alias("first_fare"))
    )
    second = (
        usable.where("departure is not null")
        .groupBy("searchDate", F.col("startingAirport").alias("via_airport"), "destinationAirport", "departure")
        .agg(F.min("fare").alias("second_fare"))
    )
    first = _cheaper_than_better_timed(first, ["flightDate", "startingAirport"], "ready", "first_fare", F.asc, F.desc)
    second = _cheaper_than_better_timed(second, ["destinationAirport"], "departure", "second_fare", F.desc, F.asc)
    second = second.withColumn("period", F.col("period") - F.col("in_next").cast("int"))
    change = ["searchDate", "via_airport", "period", "in_next"]
    trip = ["searchDate", "flightDate", "startingAirport", "destinationAirport"]
    in_time = (F.col("departure") - F.col("ready")).between(0, _PERIOD - 1)
    trips = (
        first.join(second, change)
        .where(in_time & (F.col("startingAirport") != F.col("destinationAirport")))
        .groupBy(*change, *trip[1:])
        .agg(F.min(F.col("first_fare") + F.col("second_fare")).alias("fare"))
        .select(*trip, F.struct("fare", "via_airport").alias("split"), F.lit(None).cast("decimal(28,2)").alias("single"))
    )
    singles = tickets.select(*trip, F.lit(None).cast(trips.schema["split"].dataType).alias("split"),
                             F.col("fare").alias("single"))
    return (
        singles.union(trips)
        .groupBy(*trip)
        .agg(F.min("split").alias("split"), F.min("single").alias("single"))
        .where("split is not null")
        .select(*trip, "split.via_airport", F.col("split.fare").cast("double").alias("split_fare"),
                F.col("single").cast("double").alias("single_fare"))
    )


def _cheaper_than_better_timed(
    tickets: DataFrame, route: list[str], time: str, fare: str,
    best_in_same: Callable[[str], Column], best_in_next: Callable[[str], Column],
) -> DataFrame:
    """Tickets worth pairing within their ``period``, and with ``in_next`` those worth pairing across its end.

    ``best_in_same`` and ``best_in_next`` sort the times of either case, best first.
    """
    # Integer division rounds towards zero, periods before 1970 must be rounded down.
    period = F.expr(f"{time} div {_PERIOD} - int({time} % {_PERIOD} < 0)")
    alike = Window.partitionBy("searchDate", "via_airport", *route, "period")

    def cheaper(order: Column) -> Column:
        lowest = F.min(fare).over(alike.orderBy(order).rowsBetween(Window.unboundedPreceding, -1))
        return lowest.isNull() | (F.col(fare) < lowest)

    return (
        tickets.withColumn("period", period)
        .withColumns({"same": cheaper(best_in_same(time)), "next": cheaper(best_in_next(time))})
        .withColumn("in_next", F.explode(F.array(F.lit(False), F.lit(True))))
        .where(F.when(F.col("in_next"), F.col("next")).otherwise(F.col("same")))
        .drop("same", "next")
    )
