"""Ticket chains, rivals, repricing and traffic against reference SQL and brute force."""

import datetime as dt
import os
import random
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import data_root
from farelens.operators.competition import fares_in_force
from farelens.operators.importance import airport_importance
from farelens.operators.price_index import weekly_fare_index
from farelens.operators.repricing import cut_history
from farelens.operators.route_chains import cheapest_chains
from farelens.operators.wait_model import fall_chances
from farelens.plans import market_queries as MQ
from farelens.schema import OFFER_SCHEMA
from oracle import assert_same_rows, duckdb_rows
from rows import offer_row

CASES = [
    (MQ.cheapest_route_chains, MQ.CHEAPEST_ROUTE_CHAINS_SQL),
    (MQ.fare_in_force, MQ.FARE_IN_FORCE_SQL),
    (MQ.offer_skyline, MQ.OFFER_SKYLINE_SQL),
    (MQ.concurrent_flights, MQ.CONCURRENT_FLIGHTS_SQL),
    (MQ.carrier_combinations, MQ.CARRIER_COMBINATIONS_SQL),
    (MQ.fare_index, MQ.FARE_INDEX_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_query_matches_reference_sql(spark, folder, query, sql):
    tables = os.path.join(data_root(), folder)
    if not os.path.isdir(tables):
        pytest.skip(f"no folder {folder}")
    assert assert_same_rows(query(spark, tables), tables, sql) > 0


def test_fares_in_force_shuffle_a_market_once_and_keep_unknown_days(spark):
    # Invented fares of one market: repeated rows, carriers that come later, and a search without a day.
    offers = [("AA", 1, 90.0), ("AA", 1, 80.0), ("AA", 4, 120.0), ("BB", 2, 100.0), ("BB", 2, 100.0), ("CC", 4, 100.0), ("CC", None, 70.0)]
    rows = spark.createDataFrame(
        [(None, "ATL", None, f"{code}||ZZ", day and dt.date(2022, 5, day), fare) for code, day, fare in offers],
        "startingAirport string, destinationAirport string, flightDate date, segmentsAirlineCode string, searchDate date, totalFare double",
    )
    found = fares_in_force(rows)
    got = {
        (r.airline_code, r.searchDate and r.searchDate.day): (r.lowest_fare, r.rival_fare, r.rival_code, r.rival_date and r.rival_date.day)
        for r in found.collect()
    }
    assert got == {
        ("CC", None): (70.0, None, None, None), ("AA", 1): (80.0, 70.0, "CC", None), ("BB", 2): (100.0, 70.0, "CC", None),
        ("AA", 4): (120.0, 100.0, "BB", 2), ("CC", 4): (100.0, 100.0, "BB", 2),
    }
    assert fares_in_force(rows)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 2


def invented_tickets(spark, n, fare):
    """Offers of one search day between eight airports, leaving over two days."""
    draw = [F.pmod(F.xxhash64("id", F.lit(i)), F.lit(size)) for i, size in enumerate((8, 7, 2 * 86400, 50))]
    known = {
        "startingAirport": F.concat(F.lit("A"), draw[0]),
        "destinationAirport": F.concat(F.lit("A"), (draw[0] + draw[1] + 1) % 8),
        "segmentsDepartureTimeEpochSeconds": (draw[2] + 1_650_000_000).cast("string"),
        "segmentsArrivalTimeEpochSeconds": (draw[2] + 1_650_007_200).cast("string"),
        "totalFare": ((draw[3] + 1) * fare).cast("double"),
    }
    day = F.lit("2022-04-15").cast("date")
    return spark.range(n).select(day.alias("searchDate"), day.alias("flightDate"), *(v.alias(k) for k, v in known.items()))


def test_chains_of_a_busy_day_take_no_time_by_their_combinations(spark):
    started = time.monotonic()
    trips = cheapest_chains(invented_tickets(spark, 60_000, 1)).collect()
    assert time.monotonic() - started < 60
    assert len(trips) == 56 and all((t.total_fare, t.n_tickets) == (1, 1) for t in trips)


def test_chains_add_very_high_fares_exactly(spark):
    usual = {r[:4]: r[4:] for r in cheapest_chains(invented_tickets(spark, 40, 1)).collect()}
    high = {r[:4]: r[4:] for r in cheapest_chains(invented_tickets(spark, 40, 10**12)).collect()}
    assert high == {trip: (fare * 10**12, *rest) for trip, (fare, *rest) in usual.items()}
    assert {n for _, n, _ in usual.values()} == {1, 2, 3, 4}


def every_cut(fares, penalty):
    """(cost, stretches, starts) of the best of all cuts, tried one by one."""
    found = []
    for n in range(len(fares)):
        for starts in combinations(range(1, len(fares)), n):
            borders, cost = [0, *starts, len(fares)], penalty * n
            for low, high in zip(borders, borders[1:]):
                part = sorted(fares[low:high])
                cost += sum(abs(f - part[(len(part) - 1) // 2]) for f in part)
            found.append((cost, n, list(starts)))
    return min(found)


def test_histories_are_cut_at_the_least_cost():
    draw = random.Random(6)
    for _ in range(400):
        fares = [draw.choice([0, 1, 5, 10, 11, 30]) for _ in range(draw.randrange(1, 10))]
        cut = cut_history(fares, 10)
        assert [first for first, _, _ in cut][1:] == every_cut(fares, 10)[2], fares


def test_stretches_cover_every_search(spark):
    tables = os.path.join(data_root(), "sf0.01")
    _, searches = duckdb_rows(
        tables,
        "SELECT legId, flightDate, searchDate, CAST(round(CAST(min(totalFare) AS DECIMAL(28, 2)) * 100) AS BIGINT) "
        "FROM itineraries WHERE isfinite(totalFare) GROUP BY ALL ORDER BY ALL",
    )
    flights = {}
    for leg, flight, day, fare in searches:
        flights.setdefault((leg, flight), []).append((day, fare))
    expected = set()
    for (leg, flight), history in flights.items():
        before = None
        for first, end, level in cut_history([fare for _, fare in history]):
            change = None if before is None else (level - before) / 100
            expected.add((leg, flight, history[first][0], history[end - 1][0], end - first, level / 100, change))
            before = level
    found = MQ.fare_change_points(spark, tables).collect()
    assert {tuple(row) for row in found} == expected and len(found) == len(expected)
    assert len(found) > len(flights)


def test_importance_agrees_with_a_dense_solution(spark):
    draw = random.Random(2)
    # Airport 0 is never left, 1 is never reached.
    links = {(a, b): draw.randrange(1, 9) for a in range(1, 12) for b in range(12) if b not in (a, 1) and draw.random() < 0.4}
    names = sorted({x for pair in links for x in pair})
    n = len(names)
    system = np.eye(n)
    for a in names:
        total = sum(w for (x, _), w in links.items() if x == a)
        for b in names:
            system[names.index(b), names.index(a)] -= 0.85 * (links.get((a, b), 0) / total if total else 1 / n)
    expected = np.linalg.solve(system, np.full(n, 0.15 / n))
    rows = [(f"A{a:02}", f"A{b:02}", w) for (a, b), w in links.items()]
    found = airport_importance(spark.createDataFrame(rows, "origin string, destination string, weight long")).orderBy("airport").collect()
    assert [r.airport for r in found] == [f"A{x:02}" for x in names]
    assert [r.score for r in found] == pytest.approx(expected.tolist(), abs=1e-7)
    assert sum(r.score for r in found) == pytest.approx(1)


def test_importance_of_all_airports(spark):
    found = MQ.airport_importance(spark, os.path.join(data_root(), "odd")).collect()
    assert found and min(r.score for r in found) > 0
    none = spark.createDataFrame([], "origin string, destination string, weight long")
    assert airport_importance(none).count() == 0


def test_index_ignores_what_is_on_offer(spark):
    # Two invented routes at constant fares; the dear one is offered more and more.
    offers = [
        offer_row(searchDate=day, flightDate=day + dt.timedelta(3), destinationAirport=stop, totalFare=fare)
        for week in range(4)
        for stop, fare, n in (("ATL", 100.0, 3), ("SEA", 400.0, 1 + week))
        for day in [dt.date(2022, 5, 2 + 7 * week)] * n
    ]
    weeks = weekly_fare_index(spark.createDataFrame(offers, OFFER_SCHEMA)).orderBy("week").collect()
    assert [w.fare_index for w in weeks] == pytest.approx([100] * 4)
    assert weeks[0].avg_fare < weeks[3].avg_fare


def test_waiting_is_judged_better_than_by_the_usual_share(spark):
    tables = os.path.join(data_root(), "sf0.1")
    columns, searches = duckdb_rows(
        tables,
        "SELECT legId, flightDate, searchDate, min(totalFare) FROM itineraries WHERE isfinite(totalFare) GROUP BY ALL",
    )
    border = dt.date(2022, 9, 1)

    def outcomes(rows):
        flights = {}
        for leg, flight, day, fare in rows:
            flights.setdefault((leg, flight), []).append((day, fare))
        found = {}
        for flight, days in flights.items():
            for day, fare in days:
                later = [f for d, f in days if 1 <= (d - day).days <= 14]
                found[*flight, day] = min(later) < fare if later else None
        return found

    earlier = [o for o in outcomes(r for r in searches if r[2] < border).values() if o is not None]
    share = sum(earlier) / len(earlier)
    expected = {k: o for k, o in outcomes(searches).items() if k[2] >= border}
    found = MQ.buy_or_wait(spark, tables).collect()
    assert {(r.legId, r.flightDate, r.searchDate): r.fell for r in found} == expected and len(found) == len(expected)
    assert all(0 <= r.fall_probability <= 1 for r in found)
    known = [r for r in found if r.fell is not None]
    error = sum((r.fall_probability - r.fell) ** 2 for r in known)
    assert error < 0.85 * sum((share - r.fell) ** 2 for r in known)


def test_chances_without_known_outcomes(spark):
    day = F.lit("2022-04-17").cast("date")
    rows = [offer_row(), offer_row(searchDate=dt.date(2022, 4, 17), totalFare=150.0)]
    offers = spark.createDataFrame(rows, OFFER_SCHEMA)
    assert [(r.fell, r.fall_probability) for r in fall_chances(offers, day).collect()] == [(None, 0.5)]
    assert fall_chances(offers.where("totalFare = 150"), day).count() == 0
