"""A weekly price index that compares like with like."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from farelens.functions.time import lead_days
from farelens.operators.fares import fare_cents
from farelens.schema import ROUTE_COLUMNS


def weekly_fare_index(offers: DataFrame) -> DataFrame:
    """Per week of search: offers, mean fare, and the fares as a percentage of what such offers usually cost.

    Offers are alike if they have the same route and are booked the same number of whole
    weeks ahead. A shift towards long routes or late bookings thus moves the mean fare but
    not the index. Searches after the flight are left out. Offers are first added up per
    route, lead and week, so only those sums are shuffled.
    """
    ahead = lead_days("flightDate", "searchDate")
    week = F.date_trunc("week", "searchDate").cast("date")
    cells = (
        offers.where(ahead >= 0)
        .groupBy(*ROUTE_COLUMNS, F.floor(ahead / 7).alias("weeks_ahead"), week.alias("week"))
        .agg(F.sum(fare_cents()).alias("fares"), F.count(F.lit(1)).alias("n"))
    )
    alike = Window.partitionBy(*ROUTE_COLUMNS, "weeks_ahead")
    usual = F.sum("fares").over(alike).cast("double") / F.sum("n").over(alike)
    weeks = cells.withColumn("usual", usual * F.col("n")).groupBy("week").agg(
        F.sum("n").alias("n_offers"), F.sum("fares").cast("double").alias("fares"), F.sum("usual").alias("usual")
    )
    return weeks.select(
        "week", "n_offers", (F.col("fares") / F.col("n_offers")).alias("avg_fare"),
        F.when(F.col("usual") != 0, 100 * F.col("fares") / F.col("usual")).alias("fare_index"),
    )
