import datetime as dt
import glob
import os

import pytest

from farelens.operators import fares
from farelens.operators.ingest import ingest_offer_lines
from farelens.plans.seasonal_job import RESULT_SCHEMA, run_seasonal_job, seasonal_result
from rows import VALID_FIELDS

LABELS = ["short", "medium", "long"]

# Hand-computed case: (origin, destination, flight month, distance, total fare), invented for the tests.
CASE = [
    ("BOS", "LGA", 4, "100", "100.00"),
    ("BOS", "LGA", 4, "300", "50.50"),
    ("BOS", "LGA", 5, "200", "80.00"),
    ("LGA", "BOS", 4, "999", "120.25"),
    ("ATL", "DEN", 4, "1000", "200.00"),
    ("ATL", "DEN", 5, "1000", "210.10"),
    ("ORD", "LAX", 4, "1800", "300.00"),
    ("JFK", "SFO", 4, "900", "400.50"),
    ("JFK", "SFO", 5, "4300", "500.00"),
    ("JFK", "SFO", 5, "", "9999.99"),
]
EXPECTED = {
    (4, "short"): 90.25, (4, "medium"): 200.0, (4, "long"): 350.25,
    (5, "short"): 80.0, (5, "medium"): 210.1, (5, "long"): 500.0,
}


def _line(origin, dest, month, distance, fare):
    f = list(VALID_FIELDS)
    f[3], f[4], f[2], f[14], f[12] = origin, dest, f"2022-{month:02d}-10", distance, fare
    return ",".join(f)


def _lines(spark, cases):
    return spark.createDataFrame(
        [("f.csv", i + 1, dt.datetime(2022, 5, 1), _line(*c)) for i, c in enumerate(cases)],
        "file_name string, line_no bigint, landed_at timestamp, value string",
    )


def _facts(spark, cases):
    return fares.route_facts(ingest_offer_lines(_lines(spark, cases), []))


def _result(df):
    return {(r.month, r.distance_class): r.avg_fare for r in df.collect()}


@pytest.mark.parametrize("job", [1, 2])
@pytest.mark.parametrize("rule", [fares.INDEX_RULE, fares.THRESHOLD_RULE])
def test_hand_computed_case(spark, job, rule):
    got = _result(seasonal_result(_lines(spark, CASE), LABELS, job, rule))
    assert got.keys() == EXPECTED.keys()
    for k, v in EXPECTED.items():
        assert got[k] == pytest.approx(v, abs=1e-9)


def test_bounds_come_from_route_means(spark):
    routes = fares.route_avg_distance(_facts(spark, CASE))
    b = fares.distance_bounds(routes).first()
    assert (b.min_distance, b.max_distance, b.width) == (200.0, 2600.0, 800.0)
    classes = {(r.startingAirport, r.destinationAirport): r.distance_class
               for r in fares.classify_routes(routes, LABELS).collect()}
    assert classes == {("BOS", "LGA"): "short", ("LGA", "BOS"): "short", ("ATL", "DEN"): "medium",
                       ("ORD", "LAX"): "long", ("JFK", "SFO"): "long"}


def test_classified_offers_keep_every_valid_line(spark):
    facts = _facts(spark, CASE)
    classes = fares.route_distance_classes(facts, LABELS)
    attached = fares.attach_distance_class(facts, classes)
    assert attached.count() == facts.count() == 9
    # An offer inherits its route's class whatever its own distance.
    short_on_long = attached.filter("startingAirport = 'JFK' AND totalTravelDistance = 900").first()
    assert short_on_long.distance_class == "long"


@pytest.mark.parametrize("rule,expected", [(fares.INDEX_RULE, "short"), (fares.THRESHOLD_RULE, "long")])
def test_zero_width_rules_differ(spark, rule, expected):
    routes = fares.route_avg_distance(_facts(spark, CASE[:3]))
    assert {r.distance_class for r in fares.classify_routes(routes, LABELS, rule).collect()} == {expected}


@pytest.mark.parametrize("rule,expected", [(fares.INDEX_RULE, "short"), (fares.THRESHOLD_RULE, "medium")])
def test_rounding_at_an_edge(spark, rule, expected):
    routes = spark.createDataFrame(
        [("A", "B", 100.1), ("C", "D", 152.1), ("E", "F", 256.1)],
        "startingAirport string, destinationAirport string, avg_distance double",
    )
    got = {r.startingAirport: r.distance_class for r in fares.classify_routes(routes, LABELS, rule).collect()}
    assert got["C"] == expected


@pytest.mark.parametrize("job", [1, 2])
def test_no_valid_lines_give_no_rows(spark, job):
    assert seasonal_result(_lines(spark, [("A", "B", 4, "", "1.00")]), LABELS, job).collect() == []


def test_fares_are_rounded_half_up_to_cents_once(spark):
    cases = [("A", "B", 4, "100", "1.005"), ("A", "B", 4, "100", "2.675"), ("A", "B", 4, "100", "0.125")]
    totals = fares.monthly_fare_totals(
        fares.attach_distance_class(_facts(spark, cases), fares.route_distance_classes(_facts(spark, cases), LABELS))
    ).first()
    assert str(totals.fare_sum) == "3.82" and totals.n == 3


def test_matrix_and_seasonality(spark):
    result = fares.seasonal_fares_single_scan(_facts(spark, CASE), LABELS)
    matrix = {r.month: (r.short, r.medium, r.long) for r in fares.fare_matrix(result, LABELS).collect()}
    assert matrix[4] == pytest.approx((90.25, 200.0, 350.25))
    season = {r.distance_class: r for r in fares.fare_seasonality(result).collect()}
    assert season["short"].peak_month == 4 and season["short"].low_month == 5
    assert season["long"].spread == pytest.approx(149.75)
    assert season["medium"].mean_fare == pytest.approx(205.05)


def test_seasonality_ties_go_to_the_earliest_month(spark):
    result = spark.createDataFrame(
        [(3, "short", 10.0), (1, "short", 10.0), (2, "short", 5.0), (4, "short", 5.0)],
        "month int, distance_class string, avg_fare double",
    )
    r = fares.fare_seasonality(result).first()
    assert (r.peak_month, r.low_month, r.spread) == (1, 2, 5.0)


def test_job_writes_one_headerless_csv_and_overwrites(spark, tmp_dir):
    out = os.path.join(tmp_dir, "result")
    for _ in range(2):
        run_seasonal_job(spark, 2, _lines(spark, CASE), LABELS, out)
    parts = glob.glob(os.path.join(out, "part-*"))
    assert len(parts) == 1
    with open(parts[0]) as fh:
        text = fh.read().splitlines()
    assert len(text) == 6 and not text[0].startswith("month")
    back = _result(spark.read.schema(RESULT_SCHEMA).csv(out))
    assert back == pytest.approx(EXPECTED)


def test_route_monthly_fares_add_up_to_the_seasonal_result(spark):
    facts = _facts(spark, CASE)
    per_route = fares.route_monthly_fares(facts, LABELS).collect()
    assert {(r.startingAirport, r.month): r.distance_class for r in per_route}[("JFK", 4)] == "long"
    totals = {}
    for r in per_route:
        s, n = totals.get((r.month, r.distance_class), (0.0, 0))
        totals[(r.month, r.distance_class)] = (s + r.avg_fare * r.n, n + r.n)
    for k, (s, n) in totals.items():
        assert s / n == pytest.approx(EXPECTED[k])


def test_command_line_job_reads_landed_text_and_writes_one_csv(spark, tmp_dir):
    from farelens.plans.seasonal_job import main

    landing = os.path.join(tmp_dir, "landing")
    os.makedirs(landing)
    from rows import HEADER_LINE

    half = len(CASE) // 2
    for k, part in enumerate((CASE[:half], CASE[half:])):
        with open(os.path.join(landing, f"itineraries_{k:03d}.csv"), "w") as fh:
            fh.write("\n".join([HEADER_LINE] + [_line(*c) for c in part]) + "\n")
    out = os.path.join(tmp_dir, "out")
    for job in ("1", "2"):
        assert main([job, landing, out]) == 0
        assert _result(spark.read.schema(RESULT_SCHEMA).csv(out)) == pytest.approx(EXPECTED)
    assert len(glob.glob(os.path.join(out, "part-*"))) == 1


def test_jobs_agree_on_fractional_miles_and_huge_fares(spark):
    from farelens.operators import fares

    schema = "startingAirport string, destinationAirport string, totalTravelDistance double, flightMonth int, totalFare double"
    rows = [("A", "B", d, m, 1e17) for m, d in enumerate((0.1, 0.2, 0.3, 0.7, 1e9 + 0.1), 1)]
    rows += [("A", "C", 100.1, 1, 10.005), ("A", "D", 4e8, 2, 20.0)]
    labels = ["short", "medium", "long"]
    results = []
    for order in (rows, rows[::-1]):
        facts = spark.createDataFrame(order, schema)
        results += [sorted(map(tuple, job(facts, labels).collect())) for job in (fares.seasonal_fares, fares.seasonal_fares_single_scan)]
    assert all(r == results[0] for r in results)
    assert max(r[2] for r in results[0]) == 1e17
