"""Streaming jobs: files landing in stages, stops and restarts."""

import datetime as dt
import os
import random

from pyspark.sql import functions as F

from rows import VALID_FIELDS, with_field

from farelens.operators.ingest import ingest_offer_lines
from farelens.plans.seasonal_job import seasonal_result
from farelens.schema import LANDED_LINES_SCHEMA, LINE_KEY
from farelens.session import settled, temporary_tables
from farelens.sources.tables import read_offer_lines
from farelens.streaming import jobs
from farelens.streaming.alerts import FareDropWriter, fare_drops, read_fare_drops
from farelens.streaming.coverage import CoverageWriter, read_late_lines, read_sessions
from farelens.streaming.publishing import KEPT_VERSIONS, Publisher, read_published

LABELS = ["short", "medium", "long"]


def _land(spark, lines, landing, names):
    """Copies the lines of the named files into the landing folder, one Parquet file each."""
    for name in names:
        part = lines.filter(F.col("file_name") == name).coalesce(1)
        part.write.mode("overwrite").parquet(os.path.join(landing, name.replace("/", "_")))


def _staged(spark, sf_tiny, tmp_dir):
    lines = read_offer_lines(spark, sf_tiny)
    names = [r.file_name for r in lines.select("file_name").distinct().orderBy("file_name").collect()]
    thirds = [names[: len(names) // 3], names[len(names) // 3: 2 * len(names) // 3], names[2 * len(names) // 3:]]
    return lines, thirds, os.path.join(tmp_dir, "landing")


def _run(start, spark, landing, *args):
    stream = jobs.landed_lines_stream(spark, f"{landing}/*", max_files_per_trigger=25)
    start(stream, *args).awaitTermination()


def test_ingest_restarts_without_loss_or_repeats(spark, sf_tiny, tmp_dir):
    lines, thirds, landing = _staged(spark, sf_tiny, tmp_dir)
    table, ckpt = os.path.join(tmp_dir, "offers"), os.path.join(tmp_dir, "ckpt")
    for stage in thirds:
        _land(spark, lines, landing, stage)
        _run(jobs.start_offer_ingest, spark, landing, table, ckpt)
    got = spark.read.parquet(table)
    want = ingest_offer_lines(lines, LINE_KEY)
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0


def test_streaming_fares_equal_the_batch_job_after_restarts(spark, sf_tiny, tmp_dir):
    lines, thirds, landing = _staged(spark, sf_tiny, tmp_dir)
    out, ckpt = os.path.join(tmp_dir, "fares"), os.path.join(tmp_dir, "ckpt")
    for stage in thirds:
        _land(spark, lines, landing, stage)
        _run(jobs.start_seasonal_fares, spark, landing, LABELS, out, ckpt)
    got = {(r.month, r.distance_class): r.avg_fare for r in read_published(spark, out).collect()}
    want = {(r.month, r.distance_class): r.avg_fare for r in seasonal_result(lines, LABELS, 2).collect()}
    assert got == want


def test_counts_survive_restarts(spark, sf_tiny, tmp_dir):
    lines, thirds, landing = _staged(spark, sf_tiny, tmp_dir)
    vol, vol_ckpt = os.path.join(tmp_dir, "volume"), os.path.join(tmp_dir, "vckpt")
    parts, parts_ckpt = os.path.join(tmp_dir, "partials"), os.path.join(tmp_dir, "pckpt")
    for stage in thirds:
        _land(spark, lines, landing, stage)
        _run(jobs.start_monthly_volume, spark, landing, vol, vol_ckpt)
        _run(jobs.start_daily_landed_counts, spark, landing, parts, parts_ckpt)
    valid = ingest_offer_lines(lines, [])
    want = {r.ym: r["count"] for r in valid.groupBy(F.date_format("flightDate", "yyyy-MM").alias("ym")).count().collect()}
    assert {r.year_month: r.n for r in read_published(spark, vol).collect()} == want
    daily = jobs.daily_landed_counts(spark.read.parquet(parts)).agg(
        F.sum("n_files").alias("f"), F.sum("n_lines").alias("l")
    ).first()
    assert daily.l == lines.count()
    assert daily.f == lines.select("file_name").distinct().count()


def test_fare_drops_do_not_depend_on_batches_and_restarts(spark, tmp_dir):
    landing, table, ckpt = (os.path.join(tmp_dir, name) for name in ("landing", "alerts", "ckpt"))
    # Invented landings of one flight: (day, fares); the second day's lines come in two batches.
    batches = [[(1, [200.0])], [(2, [190.0, 190.0])], [(2, [180.0]), (3, [180.0])], [(4, [185.0]), (5, [150.0, 170.0])]]
    for number, batch in enumerate(batches):
        lines = [
            (f"file-{number}-{day}", i, dt.datetime(2022, 5, day), with_field(12, str(fare)))
            for day, fares in batch for i, fare in enumerate(fares, 1)
        ]
        spark.createDataFrame(lines, LANDED_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, str(number)))
        _run(jobs.start_fare_drop_alerts, spark, landing, table, ckpt)
    written = spark.read.parquet(table)
    got = sorted((r.legId, r.landed_at.day, r.new_fare, r.previous_fare) for r in read_fare_drops(written).collect())
    assert got == [(VALID_FIELDS[0], 2, 180.0, 200.0), (VALID_FIELDS[0], 5, 150.0, 180.0)]


def test_fare_drops_of_many_flights_in_any_order(spark, tmp_dir):
    draw = random.Random(3)
    table, seen, want = os.path.join(tmp_dir, "alerts"), {}, []
    for batch in range(4):
        # Invented offers of twelve flights: most land in order, some late, some in two batches, some twice.
        rows = [
            (f"leg{draw.randrange(12)}", dt.date(2022, 6, 1), float(draw.randint(100, 130)), 3 * batch + draw.choice([-2, 1, 2, 2, 3, 4]))
            for _ in range(40)
        ]
        rows += rows[:5]
        lowest = {}
        for leg, _, fare, day in rows:
            lowest[leg, day] = min(fare, lowest.get((leg, day), fare))
        newest = {leg: max(days) for leg, days in seen.items()}
        for (leg, day), fare in sorted(lowest.items()):
            days = seen.setdefault(leg, {})
            before = [f for d, f in days.items() if d < day]
            if day >= newest.get(leg, day) and fare < days.get(day, fare + 1) and before and fare < min(before):
                want.append((leg, day + 3, fare, min(before)))
            days[day] = min(fare, days.get(day, fare))
        offers = spark.createDataFrame(
            [(leg, flight, fare, dt.datetime(2022, 5, day + 3)) for leg, flight, fare, day in rows]
            + [("leg0", dt.date(2022, 6, 1), 1.0, None)],
            "legId string, flightDate date, totalFare double, landed_at timestamp",
        )
        FareDropWriter(table).add(offers, batch)
        FareDropWriter(table).add(offers, batch)
    got = [(r.legId, r.landed_at.day, r.new_fare, r.previous_fare) for r in spark.read.parquet(table).collect()]
    assert len(want) > 10
    assert sorted(got) == sorted(want)


def test_fare_drops_take_one_shuffle_and_no_python(spark):
    offers = spark.createDataFrame([], "legId string, flightDate date, totalFare double, landed_at timestamp")
    plan = fare_drops(offers, fare_drops(offers))._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Pandas" not in plan
    assert fare_drops(offers)._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1


def _land_searches(spark, landing, number, landed, searches):
    """One landed file of invented searches (day of May, fare) of the same flight."""
    fields = [VALID_FIELDS[:1] + [f"2022-05-{day:02}"] + VALID_FIELDS[2:12] + [str(fare)] + VALID_FIELDS[13:] for day, fare in searches]
    lines = [(f"file-{number}", i, dt.datetime(2022, 5, landed, 12), ",".join(f)) for i, f in enumerate(fields, 1)]
    spark.createDataFrame(lines, LANDED_LINES_SCHEMA).coalesce(1).write.parquet(os.path.join(landing, str(number)))


def test_sessions_are_published_once_final(spark, tmp_dir):
    landing, out, late, ckpt = (os.path.join(tmp_dir, name) for name in ("landing", "sessions", "late", "ckpt"))
    batches = [(3, [1, 2, 2]), (8, [7, 8]), (9, [4, 1]), (20, [20, 12, 13]), (24, [24])]
    final = []
    for number, (landed, days) in enumerate(batches):
        _land_searches(spark, landing, number, landed, [(day, 200.0) for day in days])
        _run(jobs.start_search_sessions, spark, landing, out, late, ckpt)
        final.append([(r.first_day.day, r.last_day.day) for r in read_sessions(spark, out, with_open=False).collect()])
    # The fourth of May joins two sessions; they are final once a week and three days have passed.
    assert [sorted(f) for f in final] == [[], [], [], [(1, 8)], [(1, 8), (13, 13)]]
    found = sorted((r.first_day.day, r.last_day.day, r.n_days, r.n_offers) for r in read_sessions(spark, out).collect())
    assert found == [(1, 8, 5, 6), (13, 13, 1, 1), (20, 20, 1, 1), (24, 24, 1, 1)]
    assert sorted((r.file_name, r.line_no) for r in read_late_lines(spark, late).collect()) == [("file-2", 2), ("file-3", 2)]


def test_a_repeated_batch_changes_no_session(spark, tmp_dir):
    out, late = os.path.join(tmp_dir, "sessions"), os.path.join(tmp_dir, "late")
    lines = [("f", i, dt.datetime(2022, 5, 4), "", "BOS", "ATL", dt.date(2022, 5, i)) for i in (1, 2, 3)]
    searches = spark.createDataFrame(
        lines, "file_name string, line_no long, landed_at timestamp, value string, "
        "startingAirport string, destinationAirport string, searchDate date"
    )
    for batch in (0, 0, 1):
        CoverageWriter(out, late).add(searches, batch)
    assert [(r.n_days, r.n_offers) for r in read_sessions(spark, out).collect()] == [(3, 6)]


def test_current_fares_follow_the_latest_search_in_any_order(spark, tmp_dir):
    searches = [(1, [(1, 200.0), (1, 190.0)]), (6, [(5, 300.0), (5, 300.0)]), (7, [(3, 100.0)]), (8, [(5, 290.0)])]
    for order in (searches, searches[::-1]):
        place = os.path.join(tmp_dir, str(order[0][0]))
        landing, out, ckpt = (os.path.join(place, name) for name in ("landing", "fares", "ckpt"))
        for number, (landed, fares) in enumerate(order):
            _land_searches(spark, landing, number, landed, fares)
            _run(jobs.start_current_fares, spark, landing, out, ckpt)
        assert [(r.n_flights, r.avg_fare) for r in read_published(spark, out).collect()] == [(1, 290.0)]


def test_readers_find_the_last_complete_version(spark, tmp_dir):
    out = os.path.join(tmp_dir, "published")
    publisher = Publisher(out)
    for n in range(KEPT_VERSIONS + 2):
        publisher.publish(spark.range(n, n + 1))
    assert len(os.listdir(out)) == KEPT_VERSIONS
    # A version whose writing was broken off has files but no completion mark.
    spark.range(99).write.parquet(os.path.join(out, "000000000099-broken"))
    os.remove(os.path.join(out, "000000000099-broken", "_SUCCESS"))
    assert [r.id for r in read_published(spark, out).collect()] == [KEPT_VERSIONS + 1]
    # A new publisher, as after a restart, goes on from there and leaves older folders alone.
    Publisher(out).publish(spark.range(7, 8))
    assert [r.id for r in read_published(spark, out).collect()] == [7]


def test_temporary_tables_are_removed(spark):
    with temporary_tables(spark):
        table = settled(spark.range(3), "short-lived")
        folder = os.path.dirname(table.inputFiles()[0].removeprefix("file://"))
        assert table.count() == 3 and os.path.exists(folder)
    assert not os.path.exists(folder)
