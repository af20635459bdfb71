"""Offer audit, split tickets and fare forecasts on small invented offers."""

import datetime as dt
import random

from pyspark.sql import functions as F

from farelens.operators.audit import audit_counts, contradictory_offers
from farelens.operators.fare_model import learn_fares, predict_fares
from farelens.operators.split_tickets import split_ticket_fares
from farelens.plans.flight_queries import fare_forecast
from rows import offer_row


def _offers(spark, sf_tiny, *rows):
    schema = spark.read.parquet(f"{sf_tiny}/itineraries.parquet").schema
    return spark.createDataFrame(list(rows), schema)


def test_audit_counts_and_quarantines_contradictions(spark, sf_tiny):
    offers = _offers(
        spark, sf_tiny,
        offer_row(travelDuration="PT4H30M", segmentsDepartureTimeEpochSeconds="0||9000", segmentsArrivalTimeEpochSeconds="1||16200"),
        offer_row(legId="late", searchDate=dt.date(2022, 5, 1), isNonStop=True, travelDuration="P"),
        offer_row(legId="torn", segmentsArrivalAirportCode="JFK||ATL", segmentsDistance="190||None", travelDuration=None),
        offer_row(legId="start", startingAirport="SFO", baseFare=None, totalTravelDistance=951.0, travelDuration=None),
        # A wrong end with an unknown start can't be checked.
        offer_row(legId="unknown", startingAirport=None, destinationAirport="SFO", baseFare=float("nan"), travelDuration=None),
    )
    counts = {r.rule: (r.n_checked, r.n_broken) for r in audit_counts(offers).collect()}
    assert counts == {
        "search_date": (5, 1), "fare": (3, 0), "non_stop": (5, 1), "end_points": (4, 1),
        "connections": (5, 1), "distance": (4, 1), "duration": (1, 0),
    }
    broken = {r.legId: r.broken_rules for r in contradictory_offers(offers).collect()}
    assert broken == {"late": ["search_date", "non_stop"], "torn": ["connections"], "start": ["end_points", "distance"]}
    assert {r.n_checked for r in audit_counts(offers.limit(0)).collect()} == {0}


def test_changes_between_split_tickets_take_2_to_24_hours(spark, sf_tiny):
    def ticket(start, end, departure, arrival, fare):
        return offer_row(
            startingAirport=start, destinationAirport=end, totalFare=fare,
            segmentsDepartureTimeEpochSeconds=str(departure), segmentsArrivalTimeEpochSeconds=str(arrival),
        )

    arrival = 1_000_000
    for change, fits in ((7199, False), (7200, True), (10_800, True), (43_210, True), (86_400, True), (86_401, False)):
        rows = _offers(
            spark, sf_tiny,
            ticket("AAA", "BBB", 0, arrival, 100.0), ticket("BBB", "CCC", arrival + change, arrival + 90_000, 50.0),
            ticket("BBB", "AAA", arrival + 8000, arrival + 90_000, 1.0), ticket("AAA", "CCC", 0, 1, 170.0),
        )
        got = [(r.startingAirport, r.via_airport, r.destinationAirport, r.split_fare, r.single_fare)
               for r in split_ticket_fares(rows).collect()]
        assert got == ([("AAA", "BBB", "CCC", 150.0, 170.0)] if fits else []), change


def test_split_tickets_are_the_cheapest_of_all_pairs(spark, sf_tiny):
    draw = random.Random(5)
    days = [dt.date(2022, 4, 17), dt.date(2022, 4, 18), None]
    # Invented tickets: times on both sides of 1970, few distinct fares, repeated rows, and gaps.
    tickets = [
        (draw.choice(days), *draw.choices(["AAA", "BBB", "CCC", "DDD", "", None], [6, 6, 6, 6, 1, 1], k=2),
         draw.choice([None, *range(-200_000, 200_000, 1800)]), draw.choice([None, *range(-200_000, 200_000, 1800)]),
         float(draw.randint(50, 70)))
        for _ in range(300)
    ]
    rows = _offers(spark, sf_tiny, *(
        offer_row(
            flightDate=day, startingAirport=start, destinationAirport=end, totalFare=fare,
            segmentsDepartureTimeEpochSeconds=None if departure is None else f"{departure}||x",
            segmentsArrivalTimeEpochSeconds=None if arrival is None else f"x||{arrival}",
        )
        for day, start, end, departure, arrival, fare in [*tickets, *tickets[:50]]
    ))
    best, single = {}, {}
    for day, start, via, _, arrival, fare in tickets:
        single[day, start, via] = min(fare, single.get((day, start, via), fare))
        for _, change, end, departure, _, onward in tickets:
            if (start and via and end and via == change and len({start, via, end}) == 3 and arrival is not None
                    and departure is not None and 7200 <= departure - arrival <= 86_400):
                best[day, start, end] = min((fare + onward, via), best.get((day, start, end), (fare + onward, via)))
    found = split_ticket_fares(rows)
    got = {(r.flightDate, r.startingAirport, r.destinationAirport): (r.split_fare, r.via_airport, r.single_fare) for r in found.collect()}
    assert len(best) > 20
    assert got == {trip: (*cheapest, single.get(trip)) for trip, cheapest in best.items()}


def test_split_tickets_are_not_copied_for_every_hour(spark, sf_tiny):
    plan = split_ticket_fares(_offers(spark, sf_tiny, offer_row()))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join Inner") == 1
    assert "sequence(" not in plan


def test_forecast_beats_route_means_and_ignores_the_fares_it_predicts(spark, sf_small):
    predicted = fare_forecast(spark, sf_small)
    offers = spark.read.parquet(f"{sf_small}/itineraries.parquet")
    earlier = offers.where("searchDate < date'2022-09-01'")
    route = ["startingAirport", "destinationAirport"]
    means = earlier.groupBy(*route).agg(F.avg("totalFare").alias("mean"))
    overall = earlier.agg(F.avg("totalFare")).first()[0]
    error = predicted.join(means, route, "left").agg(
        F.avg(F.abs(F.col("predicted_fare") - F.col("totalFare"))).alias("model"),
        F.avg(F.abs(F.coalesce("mean", F.lit(overall)) - F.col("totalFare"))).alias("routes"),
    ).first()
    assert error.model <= 0.9 * error.routes
    model = learn_fares(earlier)
    later = offers.where("searchDate >= date'2022-09-01'").limit(50)
    changed = later.withColumn("totalFare", F.lit(1.0)).withColumn("baseFare", F.lit(None).cast("double"))
    fares = [sorted(r.predicted_fare for r in predict_fares(rows, model).collect()) for rows in (later, changed)]
    assert fares[0] == fares[1]


def test_forecast_handles_missing_and_unseen_values(spark, sf_tiny):
    model = learn_fares(_offers(spark, sf_tiny, offer_row(), offer_row(totalFare=-5.0), offer_row(segmentsCabinCode=None)))
    odd = _offers(spark, sf_tiny, offer_row(startingAirport=None, flightDate=None, segmentsCabinCode=None), offer_row(startingAirport="ZZZ"))
    assert all(0 < r.predicted_fare < float("inf") for r in predict_fares(odd, model).collect())
