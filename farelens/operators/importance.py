"""Which airports hold the flight network together."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farelens.functions.text import split_list
from farelens.session import settled

_STEPS_PER_JOB = 10


def flight_links(offers: DataFrame) -> DataFrame:
    """(origin, destination, weight): the number of different flights with a leg between two airports."""
    legs = offers.select(
        "legId", F.posexplode(split_list("segmentsDepartureAirportCode")).alias("leg", "origin"),
        split_list("segmentsArrivalAirportCode").alias("stops"),
    ).select("legId", "origin", F.get("stops", F.col("leg")).alias("destination"))
    usable = legs.where("origin != '' and destination != '' and origin != destination").distinct()
    return usable.groupBy("origin", "destination").agg(F.count("legId").alias("weight"))


def airport_importance(links: DataFrame, damping: float = 0.85, precision: float = 1e-7) -> DataFrame:
    """(airport, score) by link analysis; scores are positive and add up to 1.

    An airport passes the ``damping`` part of its score on along its links, by weight; the
    rest, and all of an airport that no link leaves, goes to all airports alike. What goes to
    all alike only scales the scores, so they are summed up without it and scaled to 1 at the
    end. A step works on one row per link, and several steps share a job.
    """
    links = settled(links, "flight-links")
    leaving = links.groupBy("origin").agg(F.sum("weight").alias("total"))
    shares = settled(
        links.join(leaving, "origin").select("origin", "destination", (damping * F.col("weight") / F.col("total")).alias("share")),
        "link-shares",
    )
    airports = settled(
        links.select(F.explode(F.array("origin", "destination")).alias("airport")).distinct().withColumn("score", F.lit(1.0)), "airports"
    )
    scores, left = airports, 1.0
    while left > precision:
        for _ in range(_STEPS_PER_JOB):
            passed = shares.join(scores, shares.origin == scores.airport).select(
                F.col("destination").alias("airport"), (F.col("share") * F.col("score")).alias("score")
            )
            scores = passed.union(airports).groupBy("airport").agg(F.sum("score").alias("score"))
            left *= damping
        scores = settled(scores, "airport-scores")
    total = scores.agg(F.sum("score")).first()[0] or 1.0
    return scores.select("airport", (F.col("score") / total).alias("score"))
